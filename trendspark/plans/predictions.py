"""Machine learning queries that use earlier weeks or other locations to support the review."""

from pyspark.sql import DataFrame, SparkSession

from trendspark.learning.anomalies import score_signals, series_signals
from trendspark.learning.count_revisions import predict_revised_counts
from trendspark.learning.exclusions import score_withholding
from trendspark.learning.recalibration import fit_recalibration
from trendspark.learning.trajectories import cluster_trajectories
from trendspark.operators.runs import get_latest_weekly_runs
from trendspark.plans.week import DEFAULT_WEEK, ReleaseWeek, WeekTables
from trendspark.sources.tables import TableReader


def learn_count_revisions(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """Predict how late-arriving reports will revise the most recent days of the week's snapshot.

    Returns one row per series for each of its last seven days, with its ``visits`` and the count expected in the
    next week's snapshot. Only the current and earlier snapshots are used.
    """
    return predict_revised_counts(
        TableReader(spark, data_dir).snapshots, week.report_date
    )


def learn_review_exclusions(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """Predict which runs are likely to be withheld in review, based on past exclusions.

    Returns one row per run in the week, with ``p_withheld`` predicted from sampler diagnostics and timing. The
    week's own review decisions are not used.
    """
    tables = TableReader(spark, data_dir)
    latest_runs = get_latest_weekly_runs(tables.metadata)
    return score_withholding(
        latest_runs, tables.diagnostics, tables.exclusions, week.production_date
    )


def learn_trend_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table that recalibrates growth probabilities against historical outcomes.

    Returns one row per disease and whole percent of predicted probability. ``p_calibrated`` is the rate at which
    the next week's run found growth, smoothed to be monotonically non-decreasing.
    """
    tables = TableReader(spark, data_dir)
    return fit_recalibration(get_latest_weekly_runs(tables.metadata), tables.samples)


def cluster_rt_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the runs of all weeks into four clusters by their last two weeks of Rt.

    Returns one row per run with a complete trajectory, with its ``cluster`` and its ``distance`` from the
    centroid. Large distances indicate outliers to review.
    """
    tables = TableReader(spark, data_dir)
    return cluster_trajectories(
        get_latest_weekly_runs(tables.metadata), tables.summaries
    )


def detect_anomalous_series(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """Screen the week's series for anomalies before analyst review.

    Returns one row per series, with six anomaly signals from its counts and model fit, an ``anomaly_score``
    relative to other locations for the same disease, the ``main_signal`` driving the score, and a ``priority``.
    """
    tables = WeekTables(spark, data_dir, week)
    return score_signals(
        series_signals(
            tables.runs, tables.summaries, tables.snapshots, week.report_date
        )
    )
