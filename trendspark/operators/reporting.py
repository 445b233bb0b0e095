"""Detect data quality issues in facility reporting that can be mistaken for changes in transmission."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.functions import bits
from trendspark.functions.numbers import sorted_quantile, total
from trendspark.functions.rules import all_matching_rules, any_of
from trendspark.functions.times import release_friday
from trendspark.operators.joins import broadcast_if_small
from trendspark.operators.snapshots import (
    SNAPSHOT_DAY_KEY,
    clean_snapshot,
    build_date_array,
)
from trendspark.vocabulary import (
    DAY_KEY,
    DISEASE_ALIASES,
    DISEASES,
    LOOKBACK_DAYS,
    NATIONAL_GEO_VALUE,
    SERIES_KEY,
    VISIT_METRIC,
    DAYS_PER_WEEK,
)

SKETCH_COLUMNS = {
    "report_date": "date",
    "disease": "string",
    "week_ending": "date",
    "n_rows": "bigint",
    "facilities": "binary",
}


def count_invalid_visit_rows(
    snapshots: DataFrame, max_age_days: int = 180
) -> DataFrame:
    """Count the rows and visits that cleaning would silently drop or miscount, per snapshot and violated rule.

    For exact duplicates, every copy but one counts as ``repeated_row``.
    """
    known_diseases = [*DISEASES, *DISEASE_ALIASES]
    disease = F.col("disease")
    violations = {
        "no_disease": disease.isNull(),
        "misspelled_disease": ~disease.isin(known_diseases),
        "no_day": F.col("reference_date").isNull(),
        "implausible_day": ~F.datediff("report_date", "reference_date").between(
            0, max_age_days
        ),
        "no_place": F.col("geo_value").isNull(),
        "filed_under_nation": F.col("geo_value") == NATIONAL_GEO_VALUE,
        "no_count": F.col("value").isNull(),
        "negative_count": F.col("value") < 0,
        "repeated_row": F.col("copies") > 1,
    }
    is_in_scope = disease.isNull() | F.lower(F.trim(disease)).isin(
        [name.lower() for name in known_diseases]
    )
    n_rows = F.col("copies") - (F.col("flaw") == "repeated_row").cast("int")
    return (
        snapshots.filter((F.col("metric") == VISIT_METRIC) & is_in_scope)
        .groupBy(*SNAPSHOT_DAY_KEY, "facility_id", "value")
        .agg(F.count("*").alias("copies"))
        .filter(any_of(violations.values()))
        .withColumn("flaw", F.explode(F.split(all_matching_rules(violations), ",")))
        .withColumn("visits", n_rows * F.col("value"))
        .groupBy("report_date", "flaw")
        .agg(F.sum(n_rows).alias("n_rows"), total("visits").alias("visits"))
    )


def find_facility_dropouts(
    snapshots: DataFrame, report_dates: Sequence[date], min_days: int = 3
) -> DataFrame:
    """Find each facility's reporting gaps in every snapshot's lookback window, from its first snapshot onward.

    Reported days are aggregated into one bitmask per facility and snapshot, so missing days never become rows.
    """
    # Offset 0 is the day before the report date, and offsets increase backward in time.
    day_offset = F.datediff("report_date", "reference_date") - 1
    is_reported = day_offset.between(0, LOOKBACK_DAYS - 1) & F.col("value").isNotNull()
    facilities = (
        snapshots.filter(F.col("facility_id").isNotNull())
        .groupBy("facility_id", "report_date")
        .agg(F.bit_or(F.when(is_reported, bits.bit_mask(day_offset))).alias("reported"))
        .groupBy("facility_id")
        .agg(
            F.min("report_date").alias("first_seen"),
            F.map_from_entries(
                F.collect_list(F.struct("report_date", "reported"))
            ).alias("per_snapshot"),
        )
    )
    expected = facilities.withColumn(
        "report_date", F.explode(build_date_array(report_dates))
    ).filter("report_date >= first_seen")

    reported_mask = F.coalesce(F.col("per_snapshot")[F.col("report_date")], F.lit(0))
    gap_mask = F.col("silent")
    # A gap boundary is a missing day whose adjacent day on that side is not missing.
    gap_ends = bits.set_bit_positions(
        gap_mask.bitwiseAND(F.bitwise_not(F.shiftleft(gap_mask, 1))), LOOKBACK_DAYS
    )
    gap_starts = bits.set_bit_positions(
        gap_mask.bitwiseAND(F.bitwise_not(F.shiftright(gap_mask, 1))), LOOKBACK_DAYS
    )
    gaps = (
        expected.withColumn("silent", reported_mask.bitwiseXOR(2**LOOKBACK_DAYS - 1))
        .filter(bits.run_starts(gap_mask, min_days) != 0)
        .select(
            "report_date",
            "facility_id",
            F.inline(F.arrays_zip(gap_ends, gap_starts)).alias("latest", "earliest"),
        )
    )
    latest = F.col("latest")
    earliest = F.col("earliest")
    return gaps.select(
        "report_date",
        "facility_id",
        F.date_sub("report_date", earliest + 1).alias("first_day"),
        F.date_sub("report_date", latest + 1).alias("last_day"),
        (earliest - latest + 1).alias("n_days"),
        (latest == 0).alias("ongoing"),
    ).filter(F.col("n_days") >= min_days)


def with_baseline(
    counts: DataFrame, radius_days: int = DAYS_PER_WEEK, min_neighbours: int = 7
) -> DataFrame:
    """Add the rolling median (``baseline``) and median absolute deviation (``spread``) of ``visits``.

    The window excludes the current day. Medians prevent one spike from masking another. Rows with fewer than
    ``min_neighbours`` values in the window are dropped.
    """
    window = Window.partitionBy(*SERIES_KEY, "report_date").orderBy(
        F.unix_date("reference_date")
    )
    visits = F.collect_list(F.col("visits").cast("double"))
    preceding = window.rangeBetween(-radius_days, -1)
    following = window.rangeBetween(1, radius_days)
    windowed = counts.withColumn(
        "neighbours", F.concat(visits.over(preceding), visits.over(following))
    )
    baselines = _with_median(
        windowed.filter(F.size("neighbours") >= min_neighbours),
        F.col("neighbours"),
        "baseline",
    )
    abs_deviations = F.transform(
        "neighbours", lambda count: F.abs(count - F.col("baseline"))
    )
    return _with_median(baselines, abs_deviations, "spread").drop("neighbours")


def _with_median(df: DataFrame, values: Column, output_col: str) -> DataFrame:
    # Explode a single-element array so the sort is evaluated once. With a plain projection, Spark would
    # inline the sort into every reference to the median in a downstream filter.
    df_sorted = df.withColumn("_sorted", F.explode(F.array(F.sort_array(values))))
    return df_sorted.withColumn(
        output_col, F.explode(F.array(sorted_quantile(F.col("_sorted"), 0.5)))
    ).drop("_sorted")


def detect_spikes(counts: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return counts that deviate from their baseline by more than ``threshold * max(spread, 1)``."""
    deviation = F.col("visits") - F.col("baseline")
    outliers = with_baseline(counts).filter(
        F.abs(deviation) > threshold * F.greatest("spread", F.lit(1.0))
    )
    direction = F.when(deviation > 0, "spike").otherwise("dip")
    return outliers.select(
        *SNAPSHOT_DAY_KEY, "visits", "baseline", "spread", direction.alias("direction")
    )


def facility_sketches(snapshots: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of the facilities with at least one visit, per snapshot, disease and week.

    At 14 bits a sketch takes 8 kB at most and has a standard error of 0.8%.
    """
    visits = (
        clean_snapshot(snapshots)
        .filter(F.col("value") > 0)
        .dropna(subset=["facility_id", "reference_date"])
    )
    week_ending = release_friday(F.col("reference_date")).alias("week_ending")
    return visits.groupBy("report_date", "disease", week_ending).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("facility_id", precision_bits).alias("facilities"),
    )


def estimate_facilities(sketches: DataFrame) -> DataFrame:
    """Estimate distinct facilities per week, plus a rollup over all weeks with a null ``week_ending``.

    Filter the sketches first to estimate any other range of weeks.
    """
    weekly_key = ["report_date", "disease", "week_ending"]
    # The estimate of an unmerged sketch also depends on insertion order. Merging it with itself
    # makes the estimate depend only on the set of facilities.
    merged = F.hll_union_agg("facilities")
    return sketches.groupingSets([weekly_key, weekly_key[:-1]], *weekly_key).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union(merged, merged)).alias("n_facilities"),
    )


def coverage_adjusted_counts(visits: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate daily visits as if every facility in a location had reported.

    Each count is modelled as facility size times daily level, estimated by iterative proportional fitting.
    The adjusted count is the level times the sum of all sizes. ``visits`` must be a single cleaned snapshot.

    Only daily levels, not facility rows, are exchanged between partitions, so a location can have any number
    of facilities. The collected arrays have one entry per calendar day.
    """
    facilities = materialize(
        visits.filter(F.col("value") >= 0)
        .dropna(subset=["geo_value", "facility_id", "reference_date"])
        .groupBy(*DAY_KEY, "facility_id")
        .agg(F.sum("value").alias("visits"))
        .groupBy(*SERIES_KEY, "facility_id")
        .agg(
            F.sum("visits").alias("facility_visits"),
            F.collect_list(F.struct("reference_date", "visits")).alias("cells"),
        )
    )
    n_days = (
        facilities.select(*SERIES_KEY, F.explode("cells.reference_date"))
        .distinct()
        .count()
    )
    exposure = F.aggregate(
        "cells",
        F.lit(0.0),
        lambda acc, cell: acc + F.col("levels")[cell["reference_date"]],
    )
    facility_sizes = facilities.withColumn("size", F.lit(1.0))
    for _ in range(iterations):
        daily_stats = materialize(
            facility_sizes.select(*SERIES_KEY, "size", F.inline("cells"))
            .groupBy(*DAY_KEY)
            .agg(
                F.count("*").alias("n_reporting"),
                F.sum("visits").alias("visits"),
                _safe_divide(F.sum("visits"), F.sum("size")).alias("level"),
            )
        )
        levels = daily_stats.groupBy(*SERIES_KEY).agg(
            F.map_from_entries(
                F.collect_list(F.struct("reference_date", "level"))
            ).alias("levels")
        )
        facility_sizes = facilities.join(
            broadcast_if_small(levels, n_days), SERIES_KEY
        ).withColumn("size", _safe_divide(F.col("facility_visits"), exposure))
    capacity = facility_sizes.groupBy(*SERIES_KEY).agg(F.sum("size").alias("capacity"))
    adjusted_visits = (F.col("level") * F.col("capacity")).alias("adjusted_visits")
    return daily_stats.join(capacity, SERIES_KEY).select(
        *DAY_KEY, "n_reporting", "visits", adjusted_visits
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
