"""Compare model inputs and estimates with initially reported and later revised visit counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions.numbers import has_width, is_finite
from trendspark.functions.rules import first_matching_rule
from trendspark.operators.joins import prepare_lookup
from trendspark.operators.ordering import (
    apply_by_group_size,
    in_bounded_tasks,
    rank_descending,
    rank_sums,
)
from trendspark.operators.posterior import finite_draws
from trendspark.operators.runs import deduplicate_tasks, join_run_metadata
from trendspark.operators.summaries import get_daily_estimates, is_variable
from trendspark.settings import MAX_BROADCAST_ROWS
from trendspark.vocabulary import (
    DAY_KEY,
    DISEASES,
    INNER_INTERVAL_WIDTH,
    MODEL_INPUT,
    NATIONAL_GEO_VALUE,
    NOWCAST,
    OUTER_INTERVAL_WIDTH,
    REPORTED,
    RUN_KEY,
    SERIES_KEY,
    TASK_KEY,
)


def filter_place_runs(runs: DataFrame) -> DataFrame:
    """Keep the runs covered by the snapshots: non-national locations and the reviewed diseases."""
    return runs.filter(
        (F.col("geo_value") != NATIONAL_GEO_VALUE) & F.col("disease").isin(*DISEASES)
    )


def join_inputs_with_counts(
    runs: DataFrame, summaries: DataFrame, counts: DataFrame
) -> DataFrame:
    """Pair ``model_input`` with ``raw_count`` from each run's snapshot, over the date range of the run's input."""
    runs = filter_place_runs(runs)
    inputs = join_run_metadata(
        summaries.filter(is_variable(MODEL_INPUT) & is_finite("value")), runs
    )
    reported = counts.join(
        runs.select(*RUN_KEY, "report_date"), ["report_date", *SERIES_KEY]
    )
    run_day_key = [*RUN_KEY, "reference_date"]
    daily = (
        inputs.select(*run_day_key, "value")
        .unionByName(reported.select(*run_day_key, "visits"), allowMissingColumns=True)
        .groupBy(*run_day_key)
        .agg(F.max("value").alias("model_input"), F.max("visits").alias("raw_count"))
    )
    run_window = Window.partitionBy(*RUN_KEY)
    input_date = F.when(F.col("model_input").isNotNull(), F.col("reference_date"))
    in_span = F.col("reference_date").between(
        F.min(input_date).over(run_window), F.max(input_date).over(run_window)
    )
    return daily.withColumn("in_span", in_span).filter("in_span").drop("in_span")


def find_input_mismatches(
    runs: DataFrame, summaries: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return the days where the model input differs from the snapshot count, with the ``kind`` of mismatch."""
    model_input = F.col("model_input")
    raw_count = F.col("raw_count")
    kind = first_matching_rule(
        {
            "dropped": model_input.isNull(),
            "unsupported": raw_count.isNull(),
            "edited": model_input != raw_count,
        }
    )
    return (
        join_inputs_with_counts(runs, summaries, counts)
        .withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
    )


def count_interval_misses(
    runs: DataFrame, summaries: DataFrame, counts: DataFrame
) -> DataFrame:
    """For each series in one release, count the days that fall outside the 95% interval for reported visits."""
    bounds = get_daily_estimates(summaries, REPORTED).dropna(subset=["lower", "upper"])
    joined = join_run_metadata(bounds, filter_place_runs(runs)).join(counts, DAY_KEY)
    misses = joined.groupBy("disease", "geo_value").agg(
        F.count("*").alias("n_days"),
        F.count_if(~F.col("visits").between(F.col("lower"), F.col("upper"))).alias(
            "n_outside"
        ),
    )
    return misses.withColumn("share_outside", F.col("n_outside") / F.col("n_days"))


def review_priorities(
    runs: DataFrame, summaries: DataFrame, counts: DataFrame
) -> DataFrame:
    """Rank the output of :func:`count_interval_misses` within each disease; ``priority`` 1 is the worst fit."""
    return rank_descending(
        count_interval_misses(runs, summaries, counts),
        ["disease"],
        "share_outside",
        "priority",
    )


def interval_scores(
    metadata: DataFrame, summaries: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Compute the coverage and mean interval score of all nowcasts per model, disease, width and horizon.

    The score is the interval length plus a penalty when the ground truth is outside it (Gneiting and Raftery, 2007).
    """
    lower = F.col("_lower")
    upper = F.col("_upper")
    truth = F.col("truth")
    width_pct = F.when(has_width(INNER_INTERVAL_WIDTH), 50).when(
        has_width(OUTER_INTERVAL_WIDTH), 95
    )
    is_valid = (
        is_variable(NOWCAST)
        & is_finite(lower)
        & is_finite(upper)
        & (lower <= upper)
        & width_pct.isNotNull()
    )
    intervals = join_run_metadata(
        summaries.filter(is_valid),
        deduplicate_tasks(filter_place_runs(metadata)),
        "model",
        "report_date",
    )
    miss_distance = F.greatest(lower - truth, truth - upper, F.lit(0.0))
    horizon = F.datediff("reference_date", "report_date")
    return (
        intervals.join(ground_truth, DAY_KEY)
        .groupBy(
            "model",
            "disease",
            width_pct.alias("width_pct"),
            horizon.alias("horizon_days"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.avg((miss_distance == 0).cast("int")).alias("coverage"),
            F.avg(upper - lower + 200 / (100 - width_pct) * miss_distance).alias(
                "mean_score"
            ),
        )
    )


def nowcast_crps(
    runs: DataFrame, samples: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Compute the continuous ranked probability score (CRPS) of nowcast draws per run and day; lower is better.

    CRPS is the mean absolute error minus half the mean absolute difference between two draws. A draw's rank gives
    the number of pairs in which it is the larger value, so the pairwise term can be computed from ranks. Only days
    with ground truth are sorted.

    If the ground truth is too large to broadcast, the shuffle join co-locates the draws for each task and day. They
    are then ranked within those partitions, and only very large groups are shuffled again.
    """
    runs = filter_place_runs(runs).select(*TASK_KEY, *RUN_KEY)
    targets = prepare_lookup(runs.join(ground_truth, SERIES_KEY))
    n_targets = targets.count()
    join_keys = ["task_id", "reference_date", "job_id"]
    group_keys = ["geo_value", "reference_date", "disease", "production_date", "truth"]

    def score_draws(subset: DataFrame, spread: bool) -> DataFrame:
        if spread:
            return _crps(subset.join(targets, join_keys), group_keys, spread)
        # Include the targets in the row count to bound the size of each partition's hash table.
        repartitioned = in_bounded_tasks(subset, join_keys, subset.count() + n_targets)
        return _crps(
            repartitioned.join(targets.hint("shuffle_hash"), join_keys),
            [*group_keys, *TASK_KEY],
            spread,
        )

    draws = finite_draws(samples, NOWCAST).drop(*SERIES_KEY)
    # Tasks for the same series and week are scored together, but the join does not co-locate them.
    duplicate_runs = runs.groupBy(*RUN_KEY).count().filter(F.col("count") > 1)
    if (
        n_targets <= MAX_BROADCAST_ROWS.of(samples.sparkSession)
        or not duplicate_runs.isEmpty()
    ):
        return score_draws(draws, spread=True)
    return apply_by_group_size(draws, join_keys, score_draws)


def _crps(draws: DataFrame, keys: Sequence[str], spread: bool) -> DataFrame:
    """Compute the CRPS per group from draws that already have a ``truth`` column."""
    errors = draws.select(
        *keys,
        "_draw",
        (F.col("value") - F.col("truth")).alias("amount"),
        F.lit(1).alias("weight")
    )
    # The order of tied errors does not matter. Sorting by _draw only lets range partitioning split the ties.
    order = ["amount", "_draw"] if spread else ["amount"]
    n = F.col("n")
    half_mean_diff = (2 * F.col("rank_sum") - (n - 1) * F.col("amount")) / n / n
    return rank_sums(errors, keys, order, spread=spread).select(
        *RUN_KEY,
        "reference_date",
        "truth",
        n.alias("n_values"),
        (F.col("absolute") / n - half_mean_diff).alias("crps")
    )
