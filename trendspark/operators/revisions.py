"""Track changes in reported counts between snapshots.

Functions that compare snapshots take report dates in ascending order, from ``snapshots.get_snapshot_dates``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions.labels import canonical_disease
from trendspark.functions.numbers import total
from trendspark.functions.rules import explode_literals, first_matching_rule
from trendspark.functions.times import lookback_start
from trendspark.operators.snapshots import (
    SNAPSHOT_DAY_KEY,
    clean_snapshot,
    build_date_array,
    aggregate_location_counts,
    filter_snapshot,
)
from trendspark.vocabulary import LOOKBACK_DAYS, SERIES_KEY, DAYS_PER_WEEK

# A cell is the finest grain of a snapshot. Any of its key columns may be null.
CELL_KEY = ["facility_id", "geo_value", "disease", "metric", "reference_date"]
HISTORY_COLUMNS = {
    "facility_id": "bigint",
    "geo_value": "string",
    "disease": "string",
    "metric": "string",
    "reference_date": "date",
    "valid_from": "date",
    "valid_to": "date",
    "value": "bigint",
}


def explode_comparison_sides(df: DataFrame, next_report_date: Column) -> DataFrame:
    """Emit each row twice: under its own report date, and under the next one with ``is_old`` set.

    Comparing two snapshots then takes one scan and one aggregation, with null-safe key matching.
    """
    sides = df.withColumn("is_old", explode_literals([False, True]))
    return sides.withColumn(
        "report_date",
        F.when(F.col("is_old"), next_report_date).otherwise(F.col("report_date")),
    )


def side_total(is_old: bool) -> Column:
    """Sum one side of :func:`explode_comparison_sides`. The result is null only if that side has no rows."""
    return F.sum(F.when(F.col("is_old") == is_old, F.coalesce("value", F.lit(0))))


def build_change_feed(snapshots: DataFrame, report_dates: Sequence[date]) -> DataFrame:
    """Return the cells that each snapshot added, removed or revised within the lookback window."""
    normalized = snapshots.withColumn("disease", canonical_disease(F.col("disease")))
    is_in_scope = F.col("report_date").isin(report_dates[1:]) & (
        F.col("reference_date") >= lookback_start(F.col("report_date"))
    )
    totals = (
        explode_comparison_sides(normalized, _next_report_date(report_dates))
        .filter(is_in_scope)
        .groupBy("report_date", *CELL_KEY)
        .agg(
            side_total(is_old=True).alias("old_value"),
            side_total(is_old=False).alias("new_value"),
        )
    )
    old, new = F.col("old_value"), F.col("new_value")
    change_type = first_matching_rule(
        {"added": old.isNull(), "removed": new.isNull()}, otherwise="revised"
    )
    return totals.filter(~old.eqNullSafe(new)).select(
        "report_date", *CELL_KEY, change_type.alias("change"), old, new
    )


def build_value_history(
    snapshots: DataFrame, report_dates: Sequence[date]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per cell and range of consecutive snapshots with the same total.

    ``valid_to`` is the first report date on which the row is no longer valid, or null for current rows.
    """
    totals = snapshots.groupBy(*CELL_KEY, "report_date").agg(
        total("value").alias("value")
    )
    window = Window.partitionBy(*CELL_KEY).orderBy("report_date")
    is_unchanged = (F.lag("following").over(window) == F.col("report_date")) & (
        F.lag("value").over(window) == F.col("value")
    )
    return (
        totals.withColumn("following", _next_report_date(report_dates))
        .withColumn("starts", ~is_unchanged.eqNullSafe(True))
        .withColumn(
            "valid_from",
            F.max(F.when(F.col("starts"), F.col("report_date"))).over(window),
        )
        .withColumn("ends", F.lead("starts", default=True).over(window))
        .filter("ends")
        .withColumnRenamed("following", "valid_to")
        .select(*HISTORY_COLUMNS)
    )


def extend_history(
    open_rows: DataFrame, snapshot: DataFrame, report_date: date
) -> DataFrame:
    """Merge a new snapshot into the history's open rows, returning unchanged, closed and newly opened rows."""
    existing = open_rows.select(
        *CELL_KEY, "value", "valid_from", F.lit(True).alias("is_old")
    )
    incoming = snapshot.select(*CELL_KEY, "value", F.lit(False).alias("is_old"))
    cells = (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*CELL_KEY)
        .agg(
            side_total(is_old=True).alias("old"),
            side_total(is_old=False).alias("new"),
            F.max("valid_from").alias("since"),
        )
    )

    def build_version(valid_from: Column, valid_to: Column, value: Column) -> Column:
        return F.struct(
            valid_from.alias("valid_from"),
            valid_to.cast("date").alias("valid_to"),
            value.alias("value"),
        )

    is_changed = ~F.col("old").eqNullSafe(F.col("new"))
    old_version = build_version(
        F.col("since"), F.when(is_changed, F.lit(report_date)), F.col("old")
    )
    new_version = build_version(
        F.lit(report_date), F.lit(None), F.when(is_changed, F.col("new"))
    )
    return cells.select(*CELL_KEY, F.inline(F.array(old_version, new_version))).filter(
        F.col("value").isNotNull()
    )


def as_of(history: DataFrame, report_date: date) -> DataFrame:
    """Return the cells and their totals as of ``report_date``."""
    is_active = (F.col("valid_from") <= report_date) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > report_date)
    )
    return history.filter(is_active).select(*CELL_KEY, "value")


def top_revising_facilities(
    snapshots: DataFrame, report_dates: Sequence[date], top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` facilities with the largest week-over-week revisions per report date and series.

    Only dates covered by both snapshots count. Ranking sums absolute changes, so opposite changes do not cancel.
    """
    group_cols = ["report_date", *SERIES_KEY]
    visits = clean_snapshot(snapshots).dropna(subset=["facility_id", "geo_value"])
    age_days = F.datediff("report_date", "reference_date")
    daily_changes = (
        explode_comparison_sides(visits, F.date_add("report_date", DAYS_PER_WEEK))
        .filter(
            F.col("report_date").isin(report_dates)
            & age_days.between(DAYS_PER_WEEK + 1, LOOKBACK_DAYS)
        )
        .groupBy(*group_cols, "facility_id", "reference_date")
        .agg(
            total(
                F.when(F.col("is_old"), -F.col("value")).otherwise(F.col("value"))
            ).alias("change")
        )
    )
    facilities = (
        daily_changes.filter(F.col("change") != 0)
        .groupBy(*group_cols, "facility_id")
        .agg(
            F.sum("change").alias("net_change"),
            F.sum(F.abs("change")).alias("gross_change"),
        )
    )
    window = Window.partitionBy(*group_cols).orderBy(
        F.desc("gross_change"), "facility_id"
    )
    top_facilities = facilities.withColumn(
        "position", F.row_number().over(window)
    ).filter(F.col("position") <= top_n)
    totals = facilities.groupBy(*group_cols).agg(
        F.sum("gross_change").alias("all_changes")
    )
    share = F.col("gross_change") / F.col("all_changes")
    return top_facilities.join(totals, group_cols).select(
        *group_cols,
        "position",
        "facility_id",
        "net_change",
        "gross_change",
        share.alias("share")
    )


def delay_profile(
    snapshots: DataFrame,
    report_dates: Sequence[date],
    final_after_days: int = 14,
    max_delay_days: int = 28,
) -> DataFrame:
    """Compute reporting completeness, the fraction of final visits already reported, per series and delay in days."""
    *prior_dates, latest_date = report_dates or [None]
    final_counts = (
        aggregate_location_counts(filter_snapshot(snapshots, latest_date))
        .filter(F.datediff("report_date", "reference_date") >= final_after_days)
        .withColumnRenamed("visits", "settled")
    )
    early_dates = F.filter(
        build_date_array(prior_dates),
        lambda day: F.datediff(day, "reference_date").between(1, max_delay_days),
    )
    delay = F.datediff("report_date", "reference_date")
    early_counts = aggregate_location_counts(
        snapshots.filter(
            F.col("report_date").isin(prior_dates) & delay.between(1, max_delay_days)
        )
    )
    profile = (
        final_counts.withColumn("report_date", F.explode(early_dates))
        .join(early_counts, SNAPSHOT_DAY_KEY, "left")
        .groupBy(*SERIES_KEY, delay.alias("delay_days"))
        .agg(
            F.count("*").alias("n_days"),
            total("visits").alias("early_total"),
            total("settled").alias("settled_total"),
        )
    )
    return profile.withColumn(
        "completeness", F.try_divide("early_total", "settled_total")
    )


def _next_report_date(report_dates: Sequence[date]) -> Column:
    """Return the report date that follows the row's ``report_date``, or null for the latest snapshot."""
    return F.map_from_arrays(
        build_date_array(report_dates[:-1]), build_date_array(report_dates[1:])
    )[F.col("report_date")]
