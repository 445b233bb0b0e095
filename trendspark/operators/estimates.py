"""Compare median Rt estimates across locations and releases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions.numbers import variance
from trendspark.functions.rules import explode_literals
from trendspark.functions.times import utc_date
from trendspark.operators.joins import prepare_lookup
from trendspark.operators.ordering import rank_descending
from trendspark.operators.runs import join_run_metadata, latest_runs, with_run_timestamp
from trendspark.operators.summaries import get_current_rt, get_daily_estimates
from trendspark.vocabulary import (
    DAY_KEY,
    GROWTH_THRESHOLD,
    INNER_INTERVAL_WIDTH,
    NATIONAL_GEO_VALUE,
    RT,
    RUN_KEY,
    SERIES_KEY,
    TASK_KEY,
)

_RT_NAMES = {"median": "rt_median", "lower": "rt_lower", "upper": "rt_upper"}


def median_curves(runs: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return each run's non-null daily ``rt_median``, with the run key and ``report_date``."""
    medians = get_daily_estimates(summaries, RT, INNER_INTERVAL_WIDTH).filter(
        F.col("median").isNotNull()
    )
    return join_run_metadata(medians, runs, "report_date").select(
        *RUN_KEY, "report_date", "reference_date", F.col("median").alias("rt_median")
    )


def rank_places(runs: DataFrame, summaries: DataFrame) -> DataFrame:
    """Rank one release's locations by current Rt per disease, including their intervals and the national median."""
    is_national = F.col("geo_value") == NATIONAL_GEO_VALUE
    current = join_run_metadata(
        get_current_rt(summaries).filter(F.col("median").isNotNull()),
        runs.filter(~is_national),
    )
    national = join_run_metadata(
        get_daily_estimates(summaries), runs.filter(is_national)
    ).select("disease", "reference_date", F.col("median").alias("national_median"))
    output_cols = ["disease", "geo_value", "reference_date", *_RT_NAMES.values()]
    joined = current.withColumnsRenamed(_RT_NAMES).join(
        prepare_lookup(national), ["disease", "reference_date"], "left"
    )
    ranked = rank_descending(
        joined.select(*output_cols, "national_median"),
        ["disease"],
        "rt_median",
        "rt_rank",
    )
    return ranked.select(*output_cols, "rt_rank", "national_median")


def published_estimates(
    index: DataFrame, metadata: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Join each release in the production index to the latest runs on its run date and their current Rt."""
    releases = (
        index.dropna().groupBy("release_date").agg(F.max("run_date").alias("run_date"))
    )
    production_runs = with_run_timestamp(metadata).dropna(
        subset=["production_date", "run_at"]
    )
    runs = latest_runs(
        production_runs.withColumn("run_date", utc_date(F.col("run_at"))),
        ["run_date", *RUN_KEY],
    )
    published = runs.join(prepare_lookup(releases), "run_date").join(
        get_current_rt(summaries), TASK_KEY, "left"
    )
    return published.select(
        "release_date",
        *TASK_KEY,
        "run_date",
        *RUN_KEY,
        F.col("reference_date").alias("final_date"),
        F.col("median").alias("rt_median"),
    )


def rt_revisions(selected_runs: DataFrame, summaries: DataFrame) -> DataFrame:
    """Compute each day's Rt revision since the last release that estimated it, and flag medians outside that interval."""
    estimates = join_run_metadata(
        get_daily_estimates(summaries).filter(F.col("median").isNotNull()),
        selected_runs,
    )
    release_window = Window.partitionBy(*DAY_KEY).orderBy("production_date")
    previous_estimate = F.lag(
        F.struct("production_date", "median", "lower", "upper")
    ).over(release_window)
    current_median = F.col("median")
    previous_median = F.col("earlier.median")
    lower = F.col("earlier.lower")
    upper = F.col("earlier.upper")
    return (
        estimates.withColumn("earlier", previous_estimate)
        .filter(F.col("earlier").isNotNull())
        .select(
            *RUN_KEY,
            "reference_date",
            current_median.alias("rt_median"),
            F.col("earlier.production_date").alias("previous_production_date"),
            previous_median.alias("previous_median"),
            (current_median - previous_median).alias("revision"),
            (
                (current_median > GROWTH_THRESHOLD)
                != (previous_median > GROWTH_THRESHOLD)
            ).alias("crossed_one"),
            F.when(
                lower.isNotNull() & upper.isNotNull(),
                ~current_median.between(lower, upper),
            ).alias("left_interval"),
        )
    )


def national_lead_lag(
    selected_runs: DataFrame,
    summaries: DataFrame,
    max_lead_days: int = 14,
    min_days: int = 10,
) -> DataFrame:
    """Correlate each location's Rt with the national Rt ``lead_days`` later; a peak at a positive offset means it leads.

    Each day's Rt comes from the latest release that had data for that day.
    """
    curves = (
        median_curves(selected_runs, summaries)
        .filter(F.col("reference_date") < F.col("report_date"))
        .groupBy(*DAY_KEY)
        .agg(F.max_by("rt_median", "production_date").alias("own"))
    )
    shifted_national = (
        curves.filter(F.col("geo_value") == NATIONAL_GEO_VALUE)
        .withColumn(
            "lead_days", explode_literals(range(-max_lead_days, max_lead_days + 1))
        )
        .select(
            "disease",
            F.date_sub("reference_date", "lead_days").alias("reference_date"),
            "lead_days",
            F.col("own").alias("national"),
        )
    )
    pairs = curves.filter(F.col("geo_value") != NATIONAL_GEO_VALUE).join(
        prepare_lookup(shifted_national), ["disease", "reference_date"]
    )
    # Spark's built-in corr fails on a zero-variance series; this returns null instead.
    correlation = F.try_divide(
        F.covar_samp("own", "national"),
        F.sqrt(variance("own")) * F.sqrt(variance("national")),
    )
    correlations = pairs.groupBy(*SERIES_KEY, "lead_days").agg(
        F.count("*").alias("n_days"), correlation.alias("correlation")
    )
    return correlations.filter(F.col("n_days") >= min_days)
