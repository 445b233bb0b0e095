"""Datasets for the weekly anomaly report, which analysts use to review every location before a release."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.jobs import report
from trendspark.jobs.layout import LATEST, ReleaseFolder
from trendspark.jobs.merge import merge_output, publish_runs
from trendspark.operators import charts, review, summaries
from trendspark.operators.runs import filter_by_runs, get_latest_weekly_runs
from trendspark.operators.snapshots import filter_snapshot, get_previous_week_date
from trendspark.plans.week import DEFAULT_WEEK, ReleaseWeek, WeekTables
from trendspark.sources.locations import resolve_output_folder
from trendspark.sources.model_store import TableStore
from trendspark.sources.tables import TableReader
from trendspark.vocabulary import DISEASES, TASK_KEY

# Publish last week's review, then this week's for influenza only, then rebuild an older week with
# overwrite disabled. Each entry is (weeks ago, diseases, overwrite).
REVIEW_PUBLICATIONS = (
    (1, DISEASES, True),
    (0, ("Influenza",), True),
    (2, DISEASES, False),
)


def pivot_summaries(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Pivot the count summaries of all tasks to wide format.

    Returns one row per task, day and interval width, with the model input and both visit estimates with their
    bounds. ``has_repeats`` flags duplicate entries, which raise an error when ``strict`` is set.
    """
    return summaries.pivot_summaries(
        TableReader(spark, data_dir).summaries,
        [*TASK_KEY, *summaries.WIDE_KEY],
        strict=strict,
    )


def review_point_estimates(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """Return the model input and median visit estimates per location, disease and day for the week's runs."""
    merged_df = _get_merged_summaries(WeekTables(spark, data_dir, week))
    return summaries.get_point_estimates(
        summaries.pivot_summaries(merged_df, summaries.POINT_KEY)
    )


def review_observations(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """Return the data points for the visit charts, which compare observed counts with model estimates.

    There is one row per day for each series or national total, with visits from the current and previous week's
    snapshots, the model input and the median estimates.
    """
    return _load_review_inputs(spark, data_dir, week).observations.select(
        *report.REPORT_TABLES["observations"]
    )


def review_visit_series(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """Return the five line series for each visit chart, sorted in plotting order."""
    return review.sort_series(
        review.observation_series(
            _load_review_inputs(spark, data_dir, week).observations
        )
    )


def review_intervals(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """Return the uncertainty intervals for the estimates in the visit charts.

    There is one row per series, day and interval width, with bounds for visits reported so far and final visits.
    Projected days beyond the snapshot are excluded.
    """
    return _load_review_inputs(spark, data_dir, week).intervals


def interval_ribbons(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """Return the interval ribbons for the visit charts as polygons.

    Each row is a vertex. Connecting the vertices for a series and label in ``position`` order outlines that
    nowcast interval.
    """
    return _load_review_inputs(spark, data_dir, week).ribbons


def review_places(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """Return the sorted, distinct locations that have a panel in the week's report."""
    return review.distinct_places(
        _get_merged_summaries(WeekTables(spark, data_dir, week))
    ).orderBy("geo_value")


def rt_panels_with_national(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """Return the data for the Rt charts, which overlay each location on the national estimate.

    Each row is a point on a labelled median line or 50% or 95% band in the chart for ``panel_geo``, up to the
    report date.
    """
    panels = review.rt_with_national(
        _get_merged_summaries(WeekTables(spark, data_dir, week)), week.report_date
    )
    return review.rt_chart_series(panels).select(*report.REPORT_TABLES["rt_panels"])


def review_report_tables(
    spark: SparkSession,
    data_dir: str,
    week: ReleaseWeek = DEFAULT_WEEK,
    output_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish all tables for the week's report without building the rest of the release.

    Returns the report's panel index: one row per location and disease with its title, Rt row count and number of
    observed days, so that empty panels are easy to spot.
    """
    tables = WeekTables(spark, data_dir, week)
    release = ReleaseFolder(
        resolve_output_folder(spark, output_root, "report"), week.release_name
    )
    runs = publish_runs(tables.runs, release, overwrite=True)
    merge_output(
        TableStore(tables), "summaries", runs, release, overwrite=True, strict=strict
    )
    report.publish_report(
        release, tables.snapshots, week.report_date, overwrite=True, strict=strict
    )
    return report.read_report_table(release.report, "panels")


def export_review_charts(
    spark: SparkSession,
    data_dir: str,
    week: ReleaseWeek = DEFAULT_WEEK,
    output_root: str | None = None,
) -> DataFrame:
    """Publish one JSON document per location and disease, presorted so a page can render both charts directly.

    The wide count summaries are written alongside them. Returns the entries of the documents' ``rt`` and
    ``intervals`` lists with their ``position``. National ``rt`` entries come first so the location is drawn on top.
    """
    release = ReleaseFolder(
        resolve_output_folder(spark, output_root, "charts"), week.release_name
    )
    return charts.explode_chart_entries(
        report.export_charts(_load_review_inputs(spark, data_dir, week), release)
    )


def publish_latest_review(
    spark: SparkSession,
    data_dir: str,
    week: ReleaseWeek = DEFAULT_WEEK,
    output_root: str | None = None,
    publications: Sequence[tuple[int, Sequence[str], bool]] = REVIEW_PUBLICATIONS,
) -> DataFrame:
    """Publish Rt review tables sequentially, each to its release folder and to the ``latest`` folder.

    Each entry in ``publications`` is (weeks ago, diseases, overwrite). Returns the final rows in ``latest``,
    with their production date.
    """
    tables = TableReader(spark, data_dir)
    root = resolve_output_folder(spark, output_root, "reviews")
    production_dates = [
        week.earlier(weeks_ago).production_date for weeks_ago, _, _ in publications
    ]
    latest_runs = get_latest_weekly_runs(tables.metadata).filter(
        F.col("production_date").isin(production_dates)
    )
    review_df = materialize(review.rt_review_rows(latest_runs, tables.summaries))
    for production_date, (_, diseases, overwrite) in zip(
        production_dates, publications
    ):
        report.publish_rt_review(review_df, root, production_date, diseases, overwrite)
    return report.read_report_table(root / LATEST, report.RT_REVIEW).select(
        *review_df.columns
    )


def _get_merged_summaries(tables: WeekTables) -> DataFrame:
    return filter_by_runs(tables.summaries, tables.runs)


def _load_review_inputs(
    spark: SparkSession, data_dir: str, week: ReleaseWeek
) -> review.ReviewInputs:
    tables = WeekTables(spark, data_dir, week)
    snapshots = tables.snapshots
    report_date = week.report_date
    current_df = filter_snapshot(snapshots, report_date)
    previous_df = filter_snapshot(snapshots, get_previous_week_date(report_date))
    return review.ReviewInputs(
        _get_merged_summaries(tables), current_df, previous_df, report_date
    )
