"""Data quality checks for model output: completeness, validity and fit against reported counts."""

from pyspark.sql import DataFrame, SparkSession

from trendspark.operators import diagnostics, model_fit, reconciliation, validation
from trendspark.operators.publication import audit_exclusions
from trendspark.operators.runs import get_latest_weekly_runs
from trendspark.operators.snapshots import (
    aggregate_location_counts,
    get_mature_counts,
    filter_snapshot,
)
from trendspark.plans.week import DEFAULT_WEEK, ReleaseWeek, WeekTables
from trendspark.sources.locations import resolve_output_folder
from trendspark.sources.schemas import TASK_SAMPLES, TASK_SUMMARIES, require_columns
from trendspark.sources.sinks import publish
from trendspark.sources.tables import TableReader


def task_output_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each task for missing output that could break a merge.

    Returns one row per task found in any table, with its row count in each table and a ``status`` that identifies
    the first missing output.
    """
    tables = TableReader(spark, data_dir)
    return reconciliation.output_completeness(
        tables.metadata, tables.samples, tables.summaries, tables.diagnostics
    )


def validate_samples(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Validate all draws and copy invalid rows, with failure reasons, to a quarantine table.

    Returns one row per task and variable, with counts of null, non-finite, negative, duplicate, conflicting and
    missing draws. ``is_valid`` is true when all of these are zero.
    """
    samples = require_columns(
        TableReader(spark, data_dir).read_as_stored("task_samples"),
        TASK_SAMPLES,
        "samples",
    )
    result = validation.validate_samples(samples)
    root = resolve_output_folder(spark, output_root, "validation")
    publish(result.offending, root / "quarantine/samples.parquet", overwrite=True)
    return result.report


def validate_summaries(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Validate all summaries and copy invalid rows, with failure reasons, to a quarantine table.

    Returns one row per task, with counts of duplicates, missing values, medians outside their bounds, medians that
    differ across interval widths, and narrow intervals that are not nested within wider ones.
    """
    summaries = require_columns(
        TableReader(spark, data_dir).read_as_stored("task_summaries"),
        TASK_SUMMARIES,
        "summaries",
    )
    result = validation.validate_summaries(summaries)
    root = resolve_output_folder(spark, output_root, "validation")
    publish(result.offending, root / "quarantine/summaries.parquet", overwrite=True)
    return result.report


def draws_summaries_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each task's 95% intervals cover its draws, so that its trend and chart are consistent."""
    tables = TableReader(spark, data_dir)
    return reconciliation.check_draw_coverage(tables.samples, tables.summaries)


def exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit manual exclusions across all weeks, flagging unmatched ones and suggesting the likely intended series."""
    tables = TableReader(spark, data_dir)
    return audit_exclusions(tables.exclusions, get_latest_weekly_runs(tables.metadata))


def diagnostics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sampler diagnostics for each run and whether it was excluded in review.

    Returns one row per weekly run of a series, with five diagnostic metrics, a ``fit`` of good, poor or unknown,
    and an ``excluded`` flag.
    """
    tables = TableReader(spark, data_dir)
    return diagnostics.diagnostics_by_run(
        get_latest_weekly_runs(tables.metadata), tables.diagnostics, tables.exclusions
    )


def model_input_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile model input against the source snapshots.

    Returns one row per run and day whose count was edited, was dropped, or has no matching reported count.
    """
    tables = TableReader(spark, data_dir)
    return model_fit.find_input_mismatches(
        get_latest_weekly_runs(tables.metadata),
        tables.summaries,
        aggregate_location_counts(tables.snapshots),
    )


def review_priority_ranking(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """Rank the week's series by review priority.

    Returns one row per series, with the share of days on which its count falls outside the model's 95% interval.
    ``priority`` 1 is the worst fit for each disease.
    """
    tables = WeekTables(spark, data_dir, week)
    counts = aggregate_location_counts(
        filter_snapshot(tables.snapshots, week.report_date)
    )
    return model_fit.review_priorities(tables.runs, tables.summaries, counts)


def nowcast_interval_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model's nowcast intervals against mature counts.

    Uses all tasks, including reruns. Returns one row per model, disease, interval width and horizon, with the
    empirical coverage and mean interval score; lower scores are better.
    """
    tables = TableReader(spark, data_dir)
    return model_fit.interval_scores(
        tables.metadata, tables.summaries, get_mature_counts(tables.snapshots)
    )


def nowcast_crps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each nowcast's continuous ranked probability score (CRPS) from its draws.

    Returns one row per weekly run of a series and day with a mature count, giving that count and the CRPS in
    visits; lower is better.
    """
    tables = TableReader(spark, data_dir)
    return model_fit.nowcast_crps(
        get_latest_weekly_runs(tables.metadata),
        tables.samples,
        get_mature_counts(tables.snapshots),
    )
