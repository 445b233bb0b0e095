"""Questions that only the posterior draws can answer, not the quantile summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.functions import bits
from trendspark.functions.numbers import is_finite, variance
from trendspark.operators.joins import prepare_lookup
from trendspark.operators.ordering import (
    apply_by_group_size,
    in_bounded_tasks,
    rank_against_baseline,
    rank_sums,
    running_totals,
)
from trendspark.operators.quantiles import exact_quantiles
from trendspark.operators.runs import (
    deduplicate_tasks,
    join_run_metadata,
    build_run_lookup,
    get_latest_weekly_runs,
)
from trendspark.operators.summaries import is_variable
from trendspark.operators.trends import TASK_DAY_KEY
from trendspark.settings import MAX_BROADCAST_ROWS
from trendspark.vocabulary import (
    GROWTH_THRESHOLD,
    NATIONAL_GEO_VALUE,
    NOWCAST,
    RT,
    RUN_KEY,
    TASK_KEY,
    DAYS_PER_WEEK,
)

CURVE_KEY = [*TASK_KEY, "_draw"]
RELEASE_DAY = ["production_date", "disease", "reference_date"]

_WINNER_KEY = ["winner_job_id", "winner_task_id"]
_WINNER_DAY = ["reference_date", *_WINNER_KEY]


def finite_draws(samples: DataFrame, variable: str) -> DataFrame:
    """The usable draws of one variable."""
    return samples.filter(is_variable(variable) & is_finite("value"))


def summarize_draws(
    samples: DataFrame, widths_pct: Sequence[int] = (50, 95)
) -> DataFrame:
    """Exact medians and central intervals per task, variable and day, one row per width."""
    keys = ["task_id", "reference_date", "_variable", "job_id"]
    probabilities = {"value": 0.5}
    for width in widths_pct:
        probabilities |= {
            f"lower_{width}": (100 - width) / 200,
            f"upper_{width}": (100 + width) / 200,
        }
    draws = samples.filter(is_finite("value")).select(
        *keys, F.col("value").alias("draw")
    )
    intervals = [
        F.struct(
            F.lit(width).alias("width_pct"),
            F.col(f"lower_{width}").alias("_lower"),
            F.col(f"upper_{width}").alias("_upper"),
        )
        for width in widths_pct
    ]
    long = exact_quantiles(draws, keys, "draw", probabilities).select(
        "*", F.inline(F.array(*intervals))
    )
    return long.select(
        *TASK_KEY,
        "_variable",
        "reference_date",
        "width_pct",
        "n_values",
        "value",
        "_lower",
        "_upper",
    )


def approx_rt_quantiles(
    runs: DataFrame, samples: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """The spread of Rt over all places per release, disease and day, to a rank error of 1 / ``accuracy``."""
    draws = join_run_metadata(
        finite_draws(samples, RT),
        build_run_lookup(runs.filter(F.col("geo_value") != NATIONAL_GEO_VALUE)),
    )
    pooled = draws.groupBy(*RELEASE_DAY).agg(
        F.count("*").alias("n_values"),
        F.percentile_approx("value", [0.025, 0.5, 0.975], accuracy).alias("rt"),
    )
    quantiles = [
        F.col("rt")[index].alias(name)
        for index, name in enumerate(["rt_lower", "rt_median", "rt_upper"])
    ]
    return pooled.select(*RELEASE_DAY, "n_values", *quantiles)


def regional_nowcast(
    runs: DataFrame, samples: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Each region's total visits with a 95% interval, from sums of its places' draws.

    Adding the places' bounds would overstate the uncertainty. A draw counts only if every place with an
    estimate for the day has it, so that a cut-off file cannot pull the total down.
    """
    region_day = ["production_date", "disease", "region_code", "reference_date"]
    regions = (
        shapes.filter(F.col("region_code").isNotNull())
        .select("geo_value", "region_code")
        .distinct()
    )
    members = prepare_lookup(
        runs.join(regions, "geo_value").select(*TASK_KEY, *RUN_KEY, "region_code")
    )
    draws = finite_draws(samples, NOWCAST)

    totals = (
        join_run_metadata(draws, members, "region_code")
        .groupBy(*region_day, "_draw", "geo_value")
        .agg(F.max("value").alias("value"))
        .groupBy(*region_day, "_draw")
        .agg(F.sum("value").alias("total"), F.count("*").alias("n_places"))
    )
    estimated = (
        join_run_metadata(
            draws.select(*TASK_DAY_KEY).distinct(), members, "region_code"
        )
        .groupBy(*region_day)
        .agg(F.count("*").alias("n_places"))
    )
    keys = [*region_day, "n_places"]
    complete = materialize(
        totals.join(estimated, keys, "left_semi").select(*keys, "total")
    )
    probabilities = {"total_median": 0.5, "total_lower": 0.025, "total_upper": 0.975}
    return exact_quantiles(complete, keys, "total", probabilities).withColumnRenamed(
        "n_values", "n_draws"
    )


def probability_above_national(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """The chance that a place's Rt exceeds the nation's, ties counting half, per release and day.

    It equals the share among all pairs of draws, but comes from ranks, so no pair is formed.
    """
    # A national draw is counted once just before equal values and once just after them. That makes a tie worth
    # half of a win by order alone, so a range may end in the middle of the ties.
    turns = F.when(
        F.col("geo_value") == NATIONAL_GEO_VALUE, F.array(F.lit(-1), F.lit(1))
    ).otherwise(F.array(F.lit(0)))
    is_place = F.col("turn") == 0
    draws = (
        join_run_metadata(finite_draws(samples, RT), build_run_lookup(runs))
        .select(
            *RELEASE_DAY, "geo_value", "value", "_draw", F.explode(turns).alias("turn")
        )
        .withColumns(
            {"amount": is_place.cast("double"), "weight": (~is_place).cast("int")}
        )
    )
    keys = ["reference_date", "production_date", "disease"]
    sums = rank_sums(
        draws, keys, ["value", "turn", "_draw", "geo_value"], ["geo_value"]
    )
    return sums.filter(
        (F.col("geo_value") != NATIONAL_GEO_VALUE) & (F.col("weight_total") > 0)
    ).select(
        *RUN_KEY,
        "reference_date",
        F.col("n").alias("n_place"),
        F.shiftright("weight_total", 1).alias("n_national"),
        (F.col("rank_sum") / F.col("n") / F.col("weight_total")).alias("p_above"),
    )


def rerun_shift(metadata: DataFrame, samples: DataFrame) -> DataFrame:
    """Compare each superseded task's daily Rt with its winner's, by means and Kolmogorov-Smirnov distance."""
    rt = finite_draws(samples, RT).select(*TASK_DAY_KEY, "value")
    draws = materialize(rt.join(prepare_lookup(_get_rerun_tasks(metadata)), TASK_KEY))
    new_means = (
        draws.filter("is_baseline")
        .groupBy(*_WINNER_DAY)
        .agg(F.avg("value").alias("new_mean"))
    )
    shifts = apply_by_group_size(draws, _WINNER_DAY, _distances_from_winner).join(
        new_means, _WINNER_DAY
    )
    return shifts.select(
        *TASK_DAY_KEY, *_WINNER_KEY, "old_mean", "new_mean", "ks_distance"
    )


def _get_rerun_tasks(metadata: DataFrame) -> DataFrame:
    """The tasks of series that ran more than once in a week, each with the winner, which ``is_baseline``."""
    tasks = deduplicate_tasks(metadata.select(*TASK_KEY, *RUN_KEY))
    rerun = tasks.groupBy(*RUN_KEY).count().filter(F.col("count") > 1)
    winners = (
        get_latest_weekly_runs(metadata)
        .join(rerun, RUN_KEY, "left_semi")
        .select(*RUN_KEY, *TASK_KEY)
    )
    contested = tasks.join(materialize(winners.toDF(*RUN_KEY, *_WINNER_KEY)), RUN_KEY)
    return contested.select(
        *TASK_KEY,
        *_WINNER_KEY,
        (F.struct(TASK_KEY) == F.struct(_WINNER_KEY)).alias("is_baseline"),
    )


def _distances_from_winner(draws: DataFrame, spread: bool) -> DataFrame:
    """``old_mean`` and ``ks_distance`` per superseded task and day.

    The old distribution is flat between its own values, so it leads most at one of them and lags most just
    before one. The winner's values therefore need not be copied to each task it replaced.
    """
    keys = ["reference_date", *TASK_KEY, *_WINNER_KEY, "n_baseline"]
    if not spread:
        draws = in_bounded_tasks(draws, _WINNER_DAY)
    placed = rank_against_baseline(draws, _WINNER_DAY, TASK_KEY, spread).filter(
        F.col("n_baseline") > 0
    )
    steps = running_totals(placed, keys, ["value", "n_below", "n_up_to"], ["n"], spread)
    n_old = F.col("n_total")
    n_new = F.col("n_baseline")
    lead_at = F.col("n_through") / n_old - F.col("n_up_to") / n_new
    lag_before = F.col("n_below") / n_new - (F.col("n_through") - F.col("n")) / n_old
    return steps.groupBy(*keys).agg(
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("old_mean"),
        F.max(F.greatest(lead_at, lag_before)).alias("ks_distance"),
    )


def sustained_growth(
    runs: DataFrame, samples: DataFrame, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """The share of whole curves that stayed above 1, and below 1, on each day and the ``days - 1`` before.

    A curve is reduced to sets of days before the shuffle, in blocks of about two months.
    """
    if not 1 <= days <= bits.MAX_BITS // 2:
        raise ValueError(f"days must be from 1 to {bits.MAX_BITS // 2}")
    lead_in = days - 1
    block_days = bits.MAX_BITS - lead_in
    own_day = bits.bit_mask(F.datediff("reference_date", "block"))

    def days_where(condition: Column) -> Column:
        return F.bit_or(F.when(condition, own_day).otherwise(0))

    # A repeated day takes its greatest value: above if any row is above, below only if all are.
    known = F.bit_or(own_day)
    curves = (
        finite_draws(samples, RT)
        .withColumn("block", bits.block_start("reference_date", block_days))
        .groupBy(*CURVE_KEY, "block")
        .agg(
            known.alias("known"),
            days_where(F.col("value") > GROWTH_THRESHOLD).alias("above"),
            known.bitwiseXOR(days_where(F.col("value") >= GROWTH_THRESHOLD)).alias(
                "below"
            ),
        )
    )

    def sustained(column: str) -> Column:
        """The block's days that end an unbroken stretch in the set, which may begin in the block before."""
        blocks = Window.partitionBy(*CURVE_KEY).orderBy("block")
        adjoins = F.lag("block").over(blocks) == F.date_sub("block", block_days)
        tail = F.when(
            adjoins,
            F.shiftrightunsigned(F.lag(column).over(blocks), block_days - lead_in),
        ).otherwise(0)
        return bits.run_starts(F.shiftleft(column, lead_in).bitwiseOR(tail), days)

    shares = (
        curves.withColumns(
            {column: sustained(column) for column in ("known", "above", "below")}
        )
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(block_days - 1))))
        .filter(F.bit_get("known", "day") == 1)
        .groupBy(*TASK_KEY, F.date_add("block", "day").alias("reference_date"))
        .agg(
            F.count("*").alias("n_draws"),
            F.avg(F.bit_get("above", "day")).alias("p_week_growing"),
            F.avg(F.bit_get("below", "day")).alias("p_week_declining"),
        )
    )
    return join_run_metadata(shares, runs).select(
        *RUN_KEY, "reference_date", "n_draws", "p_week_growing", "p_week_declining"
    )


def peak_days(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Per run, the share of nowcast curves that peak on each day, and by it. Ties go to the earlier day."""
    highest = F.min(F.struct(-F.col("value"), "reference_date"))
    peaks = (
        finite_draws(samples, NOWCAST)
        .groupBy(*CURVE_KEY)
        .agg(highest["reference_date"].alias("peak_date"))
    )
    tally = join_run_metadata(
        peaks.groupBy(*TASK_KEY, "peak_date").agg(F.count("*").alias("n_draws")), runs
    )
    run = Window.partitionBy(*TASK_KEY)
    n_curves = F.sum("n_draws").over(run)
    return tally.select(
        *RUN_KEY,
        "peak_date",
        "n_draws",
        (F.col("n_draws") / n_curves).alias("p_peak"),
        (F.sum("n_draws").over(run.orderBy("peak_date")) / n_curves).alias(
            "p_peaked_by"
        ),
    )


def chain_convergence(samples: DataFrame) -> DataFrame:
    """The Gelman-Rubin statistic of Rt per task and day; well above 1 the sampler's chains disagree."""
    chains = (
        finite_draws(samples, RT)
        .groupBy(*TASK_DAY_KEY, "_chain")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            variance("value").alias("variance"),
        )
        .filter(F.col("n") >= 2)
    )
    length = F.avg("n")
    between_over_within = F.try_divide(F.var_samp("mean"), F.avg("variance"))
    statistics = chains.groupBy(*TASK_DAY_KEY).agg(
        F.count("*").alias("n_chains"),
        F.sum("n").alias("n_values"),
        F.sqrt((length - 1) / length + between_over_within).alias("r_hat"),
    )
    return statistics.filter(F.col("n_chains") >= 2)


def sample_draws(samples: DataFrame, per_task: int = 10, seed: int = 42) -> DataFrame:
    """A uniform sample of each task's curves: ``_draw``, its ``slot`` among the chosen, and ``n_draws``.

    The choice goes by a seeded hash, so it survives task retries and does not depend on row order. Each
    partition keeps only its own best picks before the shuffle, so a task may have any number of curves.
    """
    curves = samples.select(*CURVE_KEY).distinct()
    task = Window.partitionBy(*TASK_KEY)
    lottery = task.orderBy(F.xxhash64(F.lit(seed), *CURVE_KEY), "_draw")
    chosen = curves.withColumn("pick", F.row_number().over(lottery)).filter(
        F.col("pick") <= per_task
    )
    sizes = curves.groupBy(*TASK_KEY).agg(F.count("*").alias("n_draws"))
    return chosen.select(
        *CURVE_KEY, F.row_number().over(task.orderBy("_draw")).alias("slot")
    ).join(sizes, TASK_KEY)


def filter_to_sampled_draws(samples: DataFrame, chosen: DataFrame) -> DataFrame:
    """Every row of the chosen curves, of which each task has a few, with all columns.

    The rows are looked up in a table with one row per task. If even that is too large to broadcast, they are shuffled
    once and stream past its partitions, so they are never sorted or spilled.
    """
    picks = materialize(
        chosen.groupBy(*TASK_KEY)
        .agg(F.collect_list("_draw"))
        .toDF("job", "task", "draws")
    )
    strategy = (
        "broadcast"
        if picks.count() <= MAX_BROADCAST_ROWS.of(samples.sparkSession)
        else "shuffle_hash"
    )
    in_task = (samples["job_id"] == picks["job"]) & (
        samples["task_id"] == picks["task"]
    )
    return samples.join(
        picks.hint(strategy),
        in_task & F.array_contains(picks["draws"], samples["_draw"]),
        "left_semi",
    )
