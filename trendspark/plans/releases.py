"""Build, repair and publish releases. Each query returns its published output, read back from storage."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.jobs import public_files
from trendspark.jobs.backfill import backfill, read_backfill
from trendspark.jobs.concurrency import run_concurrently
from trendspark.jobs.layout import ReleaseFolder
from trendspark.jobs.patch import PatchableTrends
from trendspark.jobs.portal import load_releases, portal_table
from trendspark.jobs.production_index import advance_index, replay_requests
from trendspark.jobs.release import read_trends, release_inventory, run_release
from trendspark.operators import publication
from trendspark.operators.requests import resolve_requests
from trendspark.operators.runs import (
    RunWindow,
    filter_by_production_date,
    select_runs,
    get_latest_weekly_runs,
)
from trendspark.plans.week import (
    DEFAULT_WEEK,
    ReleaseWeek,
    WeekTables,
    init_output_root,
    build_production_request,
)
from trendspark.sources.index_files import IndexFiles
from trendspark.sources.locations import resolve_output_folder
from trendspark.sources.model_store import TableStore
from trendspark.sources.tables import TableReader


def build_release(
    spark: SparkSession,
    data_dir: str,
    week: ReleaseWeek = DEFAULT_WEEK,
    output_root: str | None = None,
) -> DataFrame:
    """Run the full weekly job in production mode.

    Publishes the selected runs, their merged output, the report tables and the trends, and then adds a version
    to the production index. Returns the trend table, with one row per location, disease and day.
    """
    tables = TableReader(spark, data_dir)
    root = init_output_root(tables, output_root)
    result = run_release(
        build_production_request(week),
        TableStore(tables),
        root,
        tables.snapshots,
        week.build_date,
    )
    return read_trends(result.release)


def resume_stopped_release(
    spark: SparkSession,
    data_dir: str,
    week: ReleaseWeek = DEFAULT_WEEK,
    output_root: str | None = None,
) -> DataFrame:
    """Run the week's release, stop after the draws are merged, then resume it.

    The resumed run reuses the output of completed stages. Returns one row per selected task with its row count
    in each published table, to verify that no rows were lost or duplicated.
    """
    tables = TableReader(spark, data_dir)
    root = init_output_root(tables, output_root)
    request = build_production_request(week, review_report=False)
    store = TableStore(tables)
    run_release(request, store, root, today=week.build_date, stop_after="samples")
    return release_inventory(
        run_release(request, store, root, today=week.build_date).release
    )


def backfill_releases(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Backfill trend tables for past weeks.

    Writes a folder named yyyyMMdd for each production date without a trend table. Returns the trends of all
    releases under the root, by ``release_name``, with the draw count for each trend.
    """
    tables = TableReader(spark, data_dir)
    root = resolve_output_folder(spark, output_root, "backfill")
    backfill(get_latest_weekly_runs(tables.metadata), tables.samples, root)
    return read_backfill(root)


def patch_release_after_rerun(
    spark: SparkSession,
    data_dir: str,
    week: ReleaseWeek = DEFAULT_WEEK,
    output_root: str | None = None,
    first_cut: time = time(18),
) -> DataFrame:
    """Publish initial trends as of ``first_cut`` on the production date, then apply later reruns incrementally.

    Only series with a new run are recomputed. Returns one row per series and day, with its source task and
    a ``change`` of kept, replaced or added.
    """
    tables = WeekTables(spark, data_dir, week)
    trend_table = PatchableTrends(
        _get_release_folder(spark, output_root, week).internal / "trend_versions"
    )
    initial_window = RunWindow(
        week.window.start, datetime.combine(week.production_date, first_cut)
    )
    for window in (initial_window, week.window):
        trend_table.update(
            select_runs(tables.metadata, window, week.production_date), tables.samples
        )
    return trend_table.trends()


def advance_production_index(
    spark: SparkSession,
    data_dir: str,
    week: ReleaseWeek = DEFAULT_WEEK,
    output_root: str | None = None,
    production: bool = True,
) -> DataFrame:
    """Upsert the week's run date into the production index, keyed by the Friday release date.

    Writes a new index version and returns its rows. If ``production`` is false, no version is added and
    the current rows are returned.
    """
    tables = WeekTables(spark, data_dir, week)
    index = IndexFiles(init_output_root(tables, output_root))
    return index.read(
        advance_index(index, tables.runs, week.build_date) if production else None
    )


def replay_production_index(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Replay logged production requests to rebuild their index entries.

    Use this when the index has fallen behind the request log. Returns the repaired index, with the ``request_id``
    that set each entry, or null if no request did.
    """
    tables = TableReader(spark, data_dir)
    index = IndexFiles(init_output_root(tables, output_root))
    return replay_requests(
        index,
        resolve_requests(tables.requests.filter(F.col("is_prod_run")), tables.metadata),
    )


def merged_job_table(
    spark: SparkSession,
    data_dir: str,
    week: ReleaseWeek = DEFAULT_WEEK,
    output_root: str | None = None,
) -> DataFrame:
    """Publish one ``merged.csv`` per job for internal use.

    Returns one row per selected task and day, with medians and 95% bounds for Rt and visits, and the model input.
    The trend is populated only on the task's last day with input.
    """
    merged_df = _merged(WeekTables(spark, data_dir, week))
    return public_files.publish_job_tables(
        merged_df, _get_release_folder(spark, output_root, week)
    )


def public_release_table(
    spark: SparkSession,
    data_dir: str,
    week: ReleaseWeek = DEFAULT_WEEK,
    output_root: str | None = None,
) -> DataFrame:
    """Publish ``merged_release.csv``, the one table that the public gets.

    It has Rt and the current trend per location, disease and day, without the withheld series. The week's
    exclusions that withhold nothing are listed for internal review.
    """
    tables = WeekTables(spark, data_dir, week)
    release = _get_release_folder(spark, output_root, week)
    exclusions = filter_by_production_date(tables.exclusions, week.production_date)
    release_df = publication.release_table(_merged(tables), exclusions)
    published_df, _ = run_concurrently(
        spark,
        [
            lambda: public_files.publish_release_table(release_df, release),
            lambda: public_files.report_unmatched_exclusions(
                exclusions, tables.runs, release
            ),
        ],
    )
    return published_df


def map_data_extract(
    spark: SparkSession,
    data_dir: str,
    week: ReleaseWeek = DEFAULT_WEEK,
    output_root: str | None = None,
) -> DataFrame:
    """Publish the data extracts for the website's maps.

    Each disease's file has one row per released location, with the trend on its last day with model input.
    Returns the rows of all files with their ``file_name``.
    """
    tables = WeekTables(spark, data_dir, week)
    extract_df = publication.build_map_extract(_merged(tables), tables.exclusions)
    return public_files.publish_extract(
        extract_df, "map", tables.runs, _get_release_folder(spark, output_root, week)
    )


def timeseries_data_extract(
    spark: SparkSession,
    data_dir: str,
    week: ReleaseWeek = DEFAULT_WEEK,
    output_root: str | None = None,
) -> DataFrame:
    """Publish the data extracts for the website's Rt charts.

    Each disease's file has the median and 95% bounds per released location and day, including projected days.
    Returns the rows of all files with their ``file_name``.
    """
    tables = WeekTables(spark, data_dir, week)
    extract_df = publication.build_timeseries_extract(
        publication.build_estimate_table(tables.runs, tables.summaries),
        tables.exclusions,
    )
    return public_files.publish_extract(
        extract_df,
        "timeseries",
        tables.runs,
        _get_release_folder(spark, output_root, week),
    )


def upsert_production_database(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert releases into the data portal table, one release at a time.

    A newer release overwrites estimates with the same location, disease and day; days it does not cover are retained.
    Returns the table, where ``n_versions`` is the number of releases that included the day.
    """
    tables = TableReader(spark, data_dir)
    target_table = portal_table(
        resolve_output_folder(spark, output_root, "portal") / "production_database"
    )
    load_releases(
        target_table,
        publication.build_portal_rows(
            get_latest_weekly_runs(tables.metadata), tables.summaries, tables.exclusions
        ),
    )
    return target_table.read()


def _get_release_folder(
    spark: SparkSession, output_root: str | None, week: ReleaseWeek
) -> ReleaseFolder:
    return ReleaseFolder(
        resolve_output_folder(spark, output_root, "release"), week.release_name
    )


def _merged(tables: WeekTables) -> DataFrame:
    return publication.build_merged_table(
        tables.runs, tables.summaries, tables.samples, tables.week.release_name
    )
