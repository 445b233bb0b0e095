"""Queries for epidemic growth trends across dates, locations and releases."""

from pyspark.sql import DataFrame, SparkSession

from trendspark.operators import estimates, trends
from trendspark.operators.production_index import current_index
from trendspark.operators.runs import (
    filter_by_runs,
    build_run_lookup,
    get_latest_weekly_runs,
)
from trendspark.plans.week import DEFAULT_WEEK, ReleaseWeek, WeekTables
from trendspark.sources.tables import TableReader


def growth_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth probability and trend category per location, disease and date.

    ``p_growing`` is the fraction of Rt draws above 1, and ``five_cat_p_growing`` is its published label. Draws are
    pooled across all tasks in the samples table.
    """
    return trends.compute_growth_probability(TableReader(spark, data_dir).samples)


def release_rt_draws(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """Return the Rt draws used to compute the week's trend table."""
    tables = WeekTables(spark, data_dir, week)
    return trends.select_rt_draws(
        filter_by_runs(tables.samples, build_run_lookup(tables.runs))
    )


def growth_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a trend band, with its colour and thresholds, to each location, disease and date."""
    return trends.assign_band(
        growth_categories(spark, data_dir).drop("five_cat_p_growing"),
        trends.build_band_table(spark),
    )


def trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend durations within the latest weekly runs of each series.

    Returns one row per streak of consecutive days in the same category, with the preceding day's category.
    """
    tables = TableReader(spark, data_dir)
    return trends.compute_trend_streaks(
        trends.compute_daily_trends(
            get_latest_weekly_runs(tables.metadata), tables.samples
        )
    )


def trend_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count week-over-week transitions between published trend categories.

    Returns one row per production date, disease and category pair, with the number of locations making that
    transition. A series with no trend in one of the weeks is labelled Not Estimated for that week.
    """
    tables = TableReader(spark, data_dir)
    return trends.count_trend_transitions(
        get_latest_weekly_runs(tables.metadata), tables.summaries, tables.samples
    )


def trend_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the calibration of the published growth probabilities.

    The following week's run includes late-arriving reports and serves as ground truth. Returns one row per
    disease and category with the mean predicted probability, the observed frequency of growth and the Brier score.
    """
    tables = TableReader(spark, data_dir)
    return trends.compute_trend_calibration(
        get_latest_weekly_runs(tables.metadata), tables.summaries, tables.samples
    )


def line_interval_ranking(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """Rank locations by median Rt for the line-interval chart.

    Returns one row per location and disease with Rt and its 95% interval on the last observed date, its
    ``rt_rank`` (highest Rt first) and the national median on that date.
    """
    tables = WeekTables(spark, data_dir, week)
    return estimates.rank_places(tables.runs, tables.summaries)


def published_estimates_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Rt estimates published in each past Friday release.

    Releases are joined to tasks on the run date in the production index. Returns one row per release and task,
    with the median Rt on the task's last observed date.
    """
    tables = TableReader(spark, data_dir)
    return estimates.published_estimates(
        current_index(tables.index_versions), tables.metadata, tables.summaries
    )


def rt_revisions_between_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Rt revisions between releases for the same reference date.

    Returns one row per estimate that has a previous estimate, with the size of the revision, whether Rt crossed 1
    and whether it fell outside the previous 95% interval.
    """
    tables = TableReader(spark, data_dir)
    return estimates.rt_revisions(
        get_latest_weekly_runs(tables.metadata), tables.summaries
    )


def national_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate each location's Rt curve with the national curve.

    Returns one row per series and lag, up to two weeks in either direction, with the correlation at that lag.
    A location whose correlation peaks at a positive ``lead_days`` is a leading indicator.
    """
    tables = TableReader(spark, data_dir)
    return estimates.national_lead_lag(
        get_latest_weekly_runs(tables.metadata), tables.summaries
    )
