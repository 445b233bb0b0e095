"""Sampler diagnostics for each run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions.numbers import finite_or_null
from trendspark.functions.rules import first_matching_rule
from trendspark.operators.publication import flag_excluded
from trendspark.vocabulary import RUN_KEY, TASK_KEY

# Sampler diagnostics, and the thresholds above which a fit is classified as poor.
DIAGNOSTICS = (
    "mean_accept_stat",
    "p_divergent",
    "p_max_treedepth",
    "p_high_rhat",
    "elapsed_seconds",
)
MAX_DIVERGENT = 0.01
MAX_HIGH_RHAT = 0.05


def with_diagnostics(runs: DataFrame, diagnostics: DataFrame) -> DataFrame:
    """Add one column per diagnostic with the task's maximum finite value, or null if there is none."""
    max_aggs = [
        F.max(F.when(F.col("diagnostic") == name, finite_or_null("value"))).alias(name)
        for name in DIAGNOSTICS
    ]
    return runs.join(diagnostics.groupBy(*TASK_KEY).agg(*max_aggs), TASK_KEY, "left")


def diagnostics_by_run(
    runs: DataFrame, diagnostics: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Return each run's diagnostics, fit quality and exclusion flag."""
    is_poor_fit = (F.col("p_divergent") > MAX_DIVERGENT) | (
        F.col("p_high_rhat") > MAX_HIGH_RHAT
    )
    fit_quality = first_matching_rule(
        {"poor": is_poor_fit, "good": ~is_poor_fit}, otherwise="unknown"
    )
    flagged_runs = flag_excluded(with_diagnostics(runs, diagnostics), exclusions)
    return flagged_runs.select(
        *RUN_KEY, *TASK_KEY, *DIAGNOSTICS, fit_quality.alias("fit"), "excluded"
    )
