"""Daily visit counts from the weekly facility-level snapshots."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.labels import canonical_disease
from trendspark.functions.numbers import total
from trendspark.functions.rules import explode_literals
from trendspark.functions.times import lookback_start
from trendspark.vocabulary import (
    DAY_KEY,
    DISEASE_ALIASES,
    DISEASES,
    NATIONAL_GEO_VALUE,
    VISIT_METRIC,
    DAYS_PER_WEEK,
)

SNAPSHOT_DAY_KEY = ["report_date", *DAY_KEY]
CURRENT_COUNT_COL = "raw_obs_data"
PREVIOUS_COUNT_COL = "raw_obs_data_prev_wk"


def get_previous_week_date(report_date: date) -> date:
    """Return the date of the comparison snapshot, one week before ``report_date``."""
    return report_date - timedelta(days=DAYS_PER_WEEK)


def filter_snapshot(snapshots: DataFrame, report_date: date) -> DataFrame:
    """Filter to the snapshot for ``report_date``."""
    return snapshots.filter(F.col("report_date") == report_date)


def get_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the distinct report dates in ascending order. Safe to collect, as there is at most one per day."""
    return sorted(
        row.report_date for row in snapshots.select("report_date").distinct().collect()
    )


def build_date_array(dates: Sequence[date]) -> Column:
    """Build an array literal from report dates."""
    return F.array(*[F.lit(day) for day in dates]).cast("array<date>")


def clean_snapshot(
    snapshot: DataFrame,
    cutoff: Column | date | None = None,
    diseases: Sequence[str] = DISEASES,
) -> DataFrame:
    """Filter to emergency visits for ``diseases`` on or after ``cutoff`` and normalize the disease names."""
    # Filter on the raw names before normalizing so that the predicate is pushed down to the Parquet scan.
    raw_names = [
        *diseases,
        *[
            alias
            for alias, canonical in DISEASE_ALIASES.items()
            if canonical in diseases
        ],
    ]
    visits = snapshot.filter(
        (F.col("metric") == VISIT_METRIC) & F.col("disease").isin(raw_names)
    )
    if cutoff is not None:
        visits = visits.filter(F.col("reference_date") >= cutoff)
    return visits.withColumn("disease", canonical_disease(F.col("disease")))


def aggregate_daily_counts(
    snapshot: DataFrame,
    output_col: str,
    cutoff: Column | date | None = None,
    keys: Sequence[str] = DAY_KEY,
) -> DataFrame:
    """Sum visits per key into ``output_col``. Duplicate rows and negative values are included as is."""
    return (
        clean_snapshot(snapshot, cutoff)
        .groupBy(*keys)
        .agg(total("value").alias(output_col))
    )


def aggregate_review_counts(
    snapshots: DataFrame, output_col: str = CURRENT_COUNT_COL
) -> DataFrame:
    """Apply :func:`aggregate_daily_counts` to multiple snapshots, each over its own review period."""
    keys = ["report_date", "reference_date", "geo_value", "disease"]
    return aggregate_daily_counts(
        snapshots, output_col, lookback_start(F.col("report_date")), keys
    )


def aggregate_location_counts(snapshots: DataFrame) -> DataFrame:
    """Sum ``visits`` per snapshot, series and day, excluding rows with a null location or reference date."""
    valid_rows = snapshots.filter(
        F.col("geo_value").isNotNull() & F.col("reference_date").isNotNull()
    )
    return aggregate_daily_counts(valid_rows, "visits", keys=SNAPSHOT_DAY_KEY)


def get_mature_counts(
    snapshots: DataFrame, min_age_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return the latest snapshot's count per series and day as ``truth``, for days at least ``min_age_days`` old."""
    latest_date = snapshots.agg(F.max("report_date")).first()[0]
    is_mature = F.col("reference_date") <= F.date_sub("report_date", min_age_days)
    counts = aggregate_location_counts(
        filter_snapshot(snapshots, latest_date).filter(is_mature)
    )
    return counts.select(*DAY_KEY, F.col("visits").alias("truth"))


def compare_snapshots(
    current: DataFrame, previous: DataFrame, keys: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Left join the current counts to the previous week's. Keys found only in ``previous`` are dropped."""
    return current.join(previous, list(keys), "left")


def with_national_totals(
    counts: DataFrame,
    columns: Sequence[str] = (CURRENT_COUNT_COL, PREVIOUS_COUNT_COL),
    replace_national: bool = False,
) -> DataFrame:
    """Add rows that sum ``columns`` over all locations, flagged ``is_total``. Input keys must be unique.

    Existing national rows are always excluded from the sum. They are kept alongside the totals unless
    ``replace_national`` is set. One aggregation yields both detail and total rows, so the input is computed once.
    """
    location = F.col("geo_value")
    is_total = F.col("is_total")
    if replace_national:
        counts = counts.filter(~location.eqNullSafe(NATIONAL_GEO_VALUE))
    keys = [name for name in counts.columns if name not in columns]
    return (
        counts.withColumn("is_total", explode_literals([False, True]))
        .filter(~is_total | (location != NATIONAL_GEO_VALUE))
        .withColumn(
            "geo_value", F.when(is_total, NATIONAL_GEO_VALUE).otherwise(location)
        )
        .groupBy(*keys, "is_total")
        .agg(
            *[
                F.when(is_total, total(name)).otherwise(F.sum(name)).alias(name)
                for name in columns
            ]
        )
    )


def compute_national_totals(
    counts: DataFrame, columns: Sequence[str] = (CURRENT_COUNT_COL, PREVIOUS_COUNT_COL)
) -> DataFrame:
    """Return only the national totals. Nulls count as 0, so a day missing from the previous week totals 0."""
    return with_national_totals(counts, columns).filter("is_total").drop("is_total")


def compute_snapshot_revisions(
    current: DataFrame, previous: DataFrame, report_date: date
) -> DataFrame:
    """Return the current and previous week's counts over the review period, per location and nationally."""
    cutoff = lookback_start(F.lit(report_date))
    return with_national_totals(
        compare_snapshots(
            aggregate_daily_counts(current, CURRENT_COUNT_COL, cutoff),
            aggregate_daily_counts(previous, PREVIOUS_COUNT_COL, cutoff),
        )
    )


def compute_weekly_revisions(snapshots: DataFrame) -> DataFrame:
    """Compute revisions as in :func:`compute_snapshot_revisions` for every snapshot that has one a week earlier."""
    shifted = snapshots.withColumn(
        "report_date", F.date_add("report_date", DAYS_PER_WEEK)
    )
    revisions = compare_snapshots(
        aggregate_review_counts(snapshots),
        aggregate_review_counts(shifted, PREVIOUS_COUNT_COL),
        SNAPSHOT_DAY_KEY,
    )
    return with_national_totals(
        revisions.filter(
            F.col("report_date").isin(get_dates_with_previous_week(snapshots))
        )
    )


def get_dates_with_previous_week(snapshots: DataFrame) -> list[date]:
    """Return the report dates that have a snapshot exactly one week earlier."""
    dates = get_snapshot_dates(snapshots)
    return [day for day in dates if get_previous_week_date(day) in dates]
