"""Queries for model run discovery, metadata ingestion and release run selection."""

from pyspark.sql import DataFrame, SparkSession

from trendspark.checkpoints import materialize
from trendspark.jobs.concurrency import run_concurrently
from trendspark.jobs.metadata_table import publish_metadata_table
from trendspark.operators import documents, json_schema, runs
from trendspark.operators.requests import resolve_requests
from trendspark.plans.week import DEFAULT_WEEK, ReleaseWeek, WeekTables
from trendspark.sources.locations import resolve_output_folder
from trendspark.sources.sinks import publish
from trendspark.sources.tables import TableReader

_RUN_COLUMNS = [
    "disease",
    "geo_value",
    "production_date",
    "job_id",
    "task_id",
    "report_date",
    "run_at",
    "model",
]


def discover_metadata_files(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """List the week's candidate metadata files, filtering only by file name and creation time.

    Returns one row per file with its job folder and size. Contents are not parsed, so other suffix matches such as
    ``old_metadata.json`` are included.
    """
    return documents.describe_files(
        documents.discover_metadata(
            TableReader(spark, data_dir).experiment_files, week.window
        )
    )


def ingest_metadata_documents(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Turn the store's ``metadata.json`` files into a typed table of runs.

    Sound documents go to ``runs.parquet`` and the others to a quarantine table. Returns a row per file with its
    ``status`` and, if that is ok, its fields.
    """
    output_dir = resolve_output_folder(spark, output_root, "metadata")
    parsed_df = materialize(
        documents.parse_metadata(TableReader(spark, data_dir).experiment_files)
    )
    run_concurrently(
        spark,
        [
            lambda: publish(
                documents.get_valid_runs(parsed_df),
                output_dir / "runs.parquet",
                overwrite=True,
            ),
            lambda: publish(
                documents.get_invalid_documents(parsed_df),
                output_dir / "quarantine/documents.parquet",
                overwrite=True,
            ),
        ],
    )
    return parsed_df.select("path", "status", *documents.DOCUMENT_FIELDS)


def infer_metadata_table(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish all ``metadata.json`` files as one table, with a typed and nested column for every field found in them.

    No field need be known beforehand, so nothing that the model records is lost. Returns the table's values, one row
    for each, with the ``field`` where it stands in its document and the type that it is stored as.
    """
    files_df = TableReader(spark, data_dir).experiment_files
    output_dir = resolve_output_folder(spark, output_root, "metadata")
    return json_schema.flatten_leaf_values(
        publish_metadata_table(files_df, output_dir, overwrite=True), "path"
    )


def metadata_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the model's metadata fields and flag type conflicts between documents.

    Returns one row per field, including nested fields, with its observed types and their common type. Conflicts
    include an example document with the least frequent type, to help identify a changed or faulty model version.
    """
    return json_schema.profile_fields(
        documents.filter_metadata_files(TableReader(spark, data_dir).experiment_files)
    )


def reviewed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each series exclusion to the reviewed run and flag whether a rerun has superseded it.

    An exclusion applies for the whole week, so an outdated one blocks a corrected fit from being published.
    """
    tables = TableReader(spark, data_dir)
    return runs.match_exclusions_to_runs(tables.exclusions, tables.metadata)


def candidate_runs(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """List the distinct tasks eligible for the week's release.

    Includes both reruns and the runs they supersede.
    """
    in_window_df = runs.filter_runs_in_window(
        TableReader(spark, data_dir).metadata, week.window
    )
    return (
        runs.filter_by_production_date(in_window_df, week.production_date)
        .select(*_RUN_COLUMNS)
        .distinct()
    )


def select_latest_runs(
    spark: SparkSession,
    data_dir: str,
    week: ReleaseWeek = DEFAULT_WEEK,
    earlier_weeks: int = 3,
) -> DataFrame:
    """Select the latest task per series and production date for ``week`` and the preceding ``earlier_weeks`` weeks.

    Test runs have a null production date and are deduplicated separately. Each row includes the storage paths of
    the task's samples and summaries.
    """
    window = runs.RunWindow(week.earlier(earlier_weeks).window.start, week.window.end)
    return runs.with_artifact_paths(
        runs.select_runs(TableReader(spark, data_dir).metadata, window).select(
            *_RUN_COLUMNS
        )
    )


def run_selection_audit(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """Report why each run was selected for or excluded from the week's release.

    Returns one row per task with its selection outcome (``fate``), such as an invalid timestamp, a late file or a
    superseding run, and the task selected for its series.
    """
    return runs.audit_selection(
        TableReader(spark, data_dir).metadata, week.window, week.production_date
    )


def release_jobs(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """List the distinct job IDs in the week's release."""
    return runs.get_job_ids(WeekTables(spark, data_dir, week).runs)


def release_run_date(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """Return the week's run date for the production index and the number of distinct task run dates."""
    return runs.run_date(WeekTables(spark, data_dir, week).runs)


def release_report_dates(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """Count the week's runs by input snapshot date; a valid release uses exactly one snapshot."""
    return runs.report_dates(WeekTables(spark, data_dir, week).runs)


def resolve_release_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run every logged request to the release job.

    Returns one row per request with its ``status`` and Friday release date. For valid requests, it also reports the
    counts and run date of the runs selected in the request's window.
    """
    tables = TableReader(spark, data_dir)
    return resolve_requests(tables.requests, tables.metadata).select(
        "request_id",
        "status",
        "n_tasks",
        "n_jobs",
        "n_report_dates",
        "n_run_dates",
        "run_date",
        "release_date",
    )


def task_log_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate task log warnings and errors by message pattern.

    Returns one row per job, log level and message (with numbers masked), with line and task counts and
    first-seen and last-seen timestamps.
    """
    return documents.triage_logs(TableReader(spark, data_dir).experiment_files)
