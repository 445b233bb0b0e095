"""Reconcile the model output tables with each other, and merged tables with their sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions.numbers import finite_or_null, has_width
from trendspark.functions.rules import first_matching_rule
from trendspark.operators.joins import prepare_lookup, union_by_name
from trendspark.operators.posterior import finite_draws
from trendspark.operators.summaries import get_daily_estimates
from trendspark.vocabulary import OUTER_INTERVAL_WIDTH, RT, TASK_KEY


def output_completeness(
    metadata: DataFrame,
    samples: DataFrame,
    summaries: DataFrame,
    diagnostics: DataFrame,
) -> DataFrame:
    """Count each task's rows in the four tables and add a ``status`` that identifies missing output."""
    tables = {
        "n_metadata": metadata,
        "n_samples": samples,
        "n_summaries": summaries,
        "n_diagnostics": diagnostics,
    }
    table_counts = union_by_name(
        df.groupBy(*TASK_KEY).agg(F.count("*").alias(name))
        for name, df in tables.items()
    )
    counts = (
        table_counts.groupBy(*TASK_KEY)
        .agg(*[F.sum(name).alias(name) for name in tables])
        .fillna(0)
    )
    is_missing = {name: F.col(name) == 0 for name in tables}
    status = first_matching_rule(
        {
            "orphan": is_missing["n_metadata"],
            "no_output": is_missing["n_samples"] & is_missing["n_summaries"],
            "no_samples": is_missing["n_samples"],
            "no_summaries": is_missing["n_summaries"],
            "no_diagnostics": is_missing["n_diagnostics"],
        },
        otherwise="complete",
    )
    return counts.withColumn("status", status)


def sample_totals(samples: DataFrame) -> DataFrame:
    """Compute control totals per task and variable for reconciling a merged table with its sources."""
    return samples.groupBy(*TASK_KEY, "_variable").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_distinct("_draw").alias("n_draws"),
        F.min("reference_date").alias("first_date"),
        F.max("reference_date").alias("last_date"),
        F.sum(finite_or_null("value")).alias("finite_sum"),
    )


def summary_totals(summaries: DataFrame, *group_cols: str) -> DataFrame:
    """Compute control totals per task, disease and ``group_cols`` for the columns that tend to drift."""
    return summaries.groupBy(*TASK_KEY, "disease", *group_cols).agg(
        F.count("*").alias("n_rows"),
        F.count("_lower").alias("n_lower"),
        F.count_if(has_width(OUTER_INTERVAL_WIDTH)).alias("n_width_95"),
        F.max("time").alias("max_time"),
    )


def check_draw_coverage(
    samples: DataFrame, summaries: DataFrame, min_coverage: float = 0.5
) -> DataFrame:
    """Compute the fraction of each task's Rt draws within its 95% intervals and check it against ``min_coverage``.

    The published trend uses the draws, while the accompanying chart uses the summaries. Low coverage means
    the two files come from different fits. The threshold is well below 95% because a task may store only a few
    trajectories, and one that leaves the interval tends to stay outside it for days. Draws on dates without a
    valid interval are counted in ``n_unmatched`` and treated as not covered.
    """
    bounds = prepare_lookup(
        get_daily_estimates(summaries)
        .filter(F.col("lower") <= F.col("upper"))
        .drop("median")
    )
    value = F.col("value")
    lower = F.col("lower")
    upper = F.col("upper")
    return (
        finite_draws(samples, RT)
        .join(bounds, [*TASK_KEY, "reference_date"], "left")
        .groupBy(*TASK_KEY)
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(value < lower).alias("n_below"),
            F.count_if(value > upper).alias("n_above"),
            F.count_if(lower.isNull()).alias("n_unmatched"),
            (F.count_if(value.between(lower, upper)) / F.count("*")).alias(
                "share_inside"
            ),
        )
        .withColumn("agrees", F.col("share_inside") >= min_coverage)
    )
