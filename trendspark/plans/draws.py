"""Queries on the posterior draws that supplement the model's own summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.operators import posterior
from trendspark.operators.joins import prepare_lookup
from trendspark.operators.runs import get_latest_weekly_runs
from trendspark.sources.locations import resolve_output_folder
from trendspark.sources.sinks import publish, read_output
from trendspark.sources.tables import TableReader
from trendspark.vocabulary import TASK_KEY


def summarize_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantile summaries like the model's own from the stored draws.

    Returns one row per task, variable, day and interval width (50% and 95%). The quantiles are exact and
    use only finite draws.
    """
    return posterior.summarize_draws(TableReader(spark, data_dir).samples)


def approx_rt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the variation in Rt across locations.

    Returns one row per production date, disease and day, with the approximate median and 95% range of the draws
    pooled over all locations.
    """
    tables = TableReader(spark, data_dir)
    return posterior.approx_rt_quantiles(
        get_latest_weekly_runs(tables.metadata), tables.samples
    )


def regional_nowcast_from_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast visits for regions, which are not modelled directly.

    Returns one row per production date, disease, region and day, with the median and 95% bounds of the draws
    summed over the region's locations.
    """
    tables = TableReader(spark, data_dir)
    return posterior.regional_nowcast(
        get_latest_weekly_runs(tables.metadata), tables.samples, tables.shapes
    )


def probability_above_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's Rt with the national Rt.

    Returns one row per location's weekly run and day. ``p_above`` is the probability that a draw of its Rt
    exceeds a draw of the national Rt.
    """
    tables = TableReader(spark, data_dir)
    return posterior.probability_above_national(
        get_latest_weekly_runs(tables.metadata), tables.samples
    )


def sustained_growth_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of growth or decline sustained over a full week.

    Returns one row per weekly run and day, with the fractions of Rt trajectories that stay above 1 and that stay
    below 1 throughout the seven-day window ending on that day.
    """
    tables = TableReader(spark, data_dir)
    return posterior.sustained_growth(
        get_latest_weekly_runs(tables.metadata), tables.samples
    )


def peak_day_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the peak date, to assess whether a wave has peaked.

    Returns one row per weekly run and day on which at least one nowcast trajectory peaks, with the probability
    of a peak on that day and the cumulative probability up to and including it.
    """
    tables = TableReader(spark, data_dir)
    return posterior.peak_days(get_latest_weekly_runs(tables.metadata), tables.samples)


def chain_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the sampler's convergence statistic for Rt from the stored draws.

    Returns one row per task and day with at least two usable chains. ``r_hat`` well above 1 indicates non-convergence.
    """
    return posterior.chain_convergence(TableReader(spark, data_dir).samples)


def rerun_posterior_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much rerunning the model changed the Rt posterior.

    Returns one row per superseded task and day, with the mean Rt of the superseded and replacement runs and the
    Kolmogorov-Smirnov distance between their draws.
    """
    tables = TableReader(spark, data_dir)
    return posterior.rerun_shift(tables.metadata, tables.samples)


def thin_draws(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish a downsampled copy of the draws, with ten randomly sampled draws per task.

    Each draw keeps all its variables and days, and sampling is deterministic for the same input. Returns one row
    per sampled draw with its row count.
    """
    samples = TableReader(spark, data_dir).read_as_stored("task_samples")
    sampled_draws = prepare_lookup(posterior.sample_draws(samples))
    output_path = (
        resolve_output_folder(spark, output_root, "thinned") / "thinned_samples.parquet"
    )
    publish(
        posterior.filter_to_sampled_draws(samples, sampled_draws),
        output_path,
        overwrite=True,
    )
    row_counts = (
        read_output(output_path, dict(samples.dtypes))
        .groupBy(*posterior.CURVE_KEY)
        .agg(F.count("*").alias("n_rows"))
    )
    return row_counts.join(sampled_draws, posterior.CURVE_KEY).select(
        *TASK_KEY, "slot", "n_draws", "_draw", "n_rows"
    )
