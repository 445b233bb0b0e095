"""Queries for reported visits: daily totals, revisions and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.functions.times import lookback_start
from trendspark.jobs.history import SnapshotHistory
from trendspark.operators import reporting, revisions, snapshots
from trendspark.plans.week import DEFAULT_WEEK, ReleaseWeek
from trendspark.sources.locations import resolve_output_folder
from trendspark.sources.sinks import publish, read_output
from trendspark.sources.tables import TableReader


def emergency_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facility-level emergency visits in each snapshot's review period, with normalized disease names."""
    return snapshots.clean_snapshot(
        TableReader(spark, data_dir).snapshots, lookback_start(F.col("report_date"))
    )


def snapshot_flaw_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visit rows that cleaning would silently drop or miscount, by snapshot and data quality issue."""
    return reporting.count_invalid_visit_rows(TableReader(spark, data_dir).snapshots)


def national_visit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each snapshot's daily visits across locations, excluding existing national-level rows."""
    return snapshots.compute_national_totals(
        snapshots.aggregate_review_counts(TableReader(spark, data_dir).snapshots),
        [snapshots.CURRENT_COUNT_COL],
    )


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily counts with the previous week's snapshot to show revisions from late-arriving reports.

    Returns one row per snapshot, series and date in the last eight weeks, with the current and previous week's
    counts. Rows flagged ``is_total`` are national totals across locations.
    """
    return snapshots.compute_weekly_revisions(
        TableReader(spark, data_dir).snapshots
    ).select(
        "report_date",
        "reference_date",
        "geo_value",
        "disease",
        "is_total",
        snapshots.CURRENT_COUNT_COL,
        snapshots.PREVIOUS_COUNT_COL,
    )


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed between consecutive snapshots.

    Returns one row per added, removed or revised facility count (by disease, metric and date), with its old and
    new totals. Replacing a legacy disease name with the current one does not count as a change.
    """
    snapshots_df = TableReader(spark, data_dir).snapshots
    return revisions.build_change_feed(
        snapshots_df, snapshots.get_snapshot_dates(snapshots_df)
    )


def snapshot_value_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Store the snapshots as an SCD Type 2 history table.

    Returns one row per facility count and validity interval. Reruns against the same output root merge only new
    snapshots. Use ``revisions.as_of`` to reconstruct any snapshot.
    """
    history = SnapshotHistory(
        resolve_output_folder(spark, output_root, "history") / "visit_history"
    )
    history.catch_up(TableReader(spark, data_dir).snapshots)
    return history.read()


def revision_top_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the facilities that contribute most to revisions.

    For each snapshot and series, returns up to three facilities with the largest week-over-week revisions to
    historical counts, with their net change, gross change and share of the total gross change.
    """
    snapshots_df = TableReader(spark, data_dir).snapshots
    return revisions.top_revising_facilities(
        snapshots_df, snapshots.get_dates_with_previous_week(snapshots_df)
    )


def reporting_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each location's counts by reporting delay.

    Returns one row per series and delay, up to four weeks. ``completeness`` is the fraction of the final visit
    count that had been reported at that delay.
    """
    snapshots_df = TableReader(spark, data_dir).snapshots
    return revisions.delay_profile(
        snapshots_df, snapshots.get_snapshot_dates(snapshots_df)
    )


def facility_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facility reporting gaps, which a model would misinterpret as a decline in transmission.

    Returns one row per snapshot, facility and gap of three or more consecutive days without a report. A gap is
    ``ongoing`` if it extends through the day before the snapshot date.
    """
    snapshots_df = TableReader(spark, data_dir).snapshots
    return reporting.find_facility_dropouts(
        snapshots_df, snapshots.get_snapshot_dates(snapshots_df)
    )


def count_spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag single-day outliers in each snapshot, which may indicate data errors.

    Returns one row per count more than five median absolute deviations (MAD, with a minimum of 1) from the median
    of the surrounding two weeks, labelled as a spike or a dip.
    """
    return reporting.detect_spikes(
        snapshots.aggregate_location_counts(TableReader(spark, data_dir).snapshots)
    )


def approx_reporting_facilities(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Estimate the number of distinct facilities with visits for each disease.

    Weekly sketches are persisted so other date ranges can be queried without rescanning the snapshots. Returns one
    row per snapshot, disease and week, plus a rollup across all weeks where ``week_ending`` is null.
    """
    sketch_path = (
        resolve_output_folder(spark, output_root, "sketches")
        / "facility_sketches.parquet"
    )
    publish(
        reporting.facility_sketches(TableReader(spark, data_dir).snapshots),
        sketch_path,
        overwrite=True,
    )
    return reporting.estimate_facilities(
        read_output(sketch_path, reporting.SKETCH_COLUMNS)
    )


def coverage_adjusted_counts(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """Adjust the week's daily counts for non-reporting facilities.

    Returns one row per series and date with the number of reporting facilities, their visits, and
    ``adjusted_visits`` scaled up to all of the location's facilities based on their typical visit volumes.
    """
    visits_df = snapshots.filter_snapshot(
        emergency_visits(spark, data_dir), week.report_date
    )
    return reporting.coverage_adjusted_counts(visits_df)
