"""Exact running totals and ranks within groups of any size.

A window function or ``collect_list`` processes a whole group in one task. That is fastest for a location's
hundred draws but does not scale to billions nationwide. To handle this skew, group sizes are estimated first
and large groups are range-partitioned by value. Each partition is summed in its own task, so only one
subtotal per partition has to be combined.

List the highest-cardinality group key first: Spark sorts by a prefix of that key before comparing full rows.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.operators import kernels
from trendspark.operators.joins import (
    prepare_lookup,
    broadcast_if_small,
    join_null_safe,
)
from trendspark.settings import MAX_GROUP_ROWS

# Expected sample size for a group at the size limit, which makes the size estimate accurate to about 3%.
_PROBED_ROWS = 1000


def apply_by_group_size(
    df: DataFrame, keys: Sequence[str], compute: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Return the union of ``compute(small groups, False)`` and ``compute(large groups, True)``.

    The flag tells ``compute`` whether to split each group across partitions. Estimated sizes are enough because
    they only select the code path: every row takes exactly one of the two, and both give exact results.
    """
    limit = MAX_GROUP_ROWS.of(df.sparkSession)
    fraction = min(1.0, _PROBED_ROWS / limit)
    sizes = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("_size"))
    )
    large_keys = materialize(sizes.filter(F.col("_size") > limit).select(*keys))
    if large_keys.isEmpty():
        return compute(df, False)
    large_keys = broadcast_if_small(large_keys)
    small_group_results = compute(
        join_null_safe(df, large_keys, keys, "left_anti"), False
    )
    return small_group_results.unionByName(
        compute(join_null_safe(df, large_keys, keys, "left_semi"), True)
    )


def in_bounded_tasks(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Hash-partition small groups by ``keys``, targeting at most about ``MAX_GROUP_ROWS`` rows per partition.

    Spark sizes partitions by compressed bytes and caps their number, so each task's sort grows with the table.
    Counting triggers a job, so pass a DataFrame that is cheap to recompute, or the total row count as ``n_rows``.
    """
    spark = df.sparkSession
    n_rows = df.count() if n_rows is None else n_rows
    n_partitions = max(
        math.ceil(n_rows / MAX_GROUP_ROWS.of(spark)),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(n_partitions, *keys)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weights: Sequence[str],
    spread: bool,
) -> DataFrame:
    """Compute cumulative sums of ``weights`` per group in ascending ``order``, dropping other columns.

    For each weight ``w``, adds ``w_through`` (the sum up to and including the row) and ``w_total`` (the
    group total). With ``spread``, groups are range-partitioned across tasks, and rows that tie on
    ``order`` are merged into one row with their weights summed.
    """
    if not spread:
        return _with_cumulative_sums(
            df.select(*keys, *order, *weights), keys, order, weights
        )

    sums = [F.sum(weight).alias(weight) for weight in weights]
    merged = df.groupBy(*keys, *order).agg(*sums)
    # The partitions are read twice, so checkpoint to keep each row's partition ID stable.
    partitioned = materialize(
        merged.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    offsets = _with_cumulative_sums(
        partitioned.groupBy(*range_keys).agg(*sums), keys, ["_range"], weights
    ).select(
        *range_keys,
        *[
            (F.col(f"{weight}_through") - F.col(weight)).alias(f"{weight}_before")
            for weight in weights
        ],
        *[f"{weight}_total" for weight in weights],
    )
    local_sums = _with_cumulative_sums(partitioned, range_keys, order, weights).drop(
        *[f"{weight}_total" for weight in weights]
    )
    return join_null_safe(local_sums, prepare_lookup(offsets), range_keys).select(
        *merged.columns,
        *[
            (F.col(f"{w}_before") + F.col(f"{w}_through")).alias(f"{w}_through")
            for w in weights
        ],
        *[f"{weight}_total" for weight in weights],
    )


def _with_cumulative_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*keys).orderBy(*order)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *[
            F.sum(weight).over(running_window).alias(f"{weight}_through")
            for weight in weights
        ],
        *[
            F.sum(weight).over(full_window).alias(f"{weight}_total")
            for weight in weights
        ],
    )


def rank_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    owner: Sequence[str] = (),
    spread: bool = True,
) -> DataFrame:
    """Compute rank sums for pairwise statistics on groups of any size, with one shuffle and no self-join.

    Each row needs an ``amount`` and an integer ``weight``. Its rank is the total weight of the rows in its group that
    precede it in ``order``. For each group and ``owner``, returns the row count ``n``, the summed ``amount``, the sum
    of ``absolute`` amounts, the ``rank_sum`` of amount times rank, and the whole group's ``weight_total``.

    With ``spread``, rows are range-partitioned, which may split a group, and ranked within each partition. Rank
    offsets from earlier partitions are then applied to the partial sums only. Otherwise each group is ranked in
    one task, and input already partitioned by a subset of ``keys`` is not shuffled again.
    """
    amount = F.col("amount")
    sum_terms = {
        "n": F.lit(1),
        "amount": amount,
        "absolute": F.abs(amount),
        "rank_sum": amount * F.col("_rank"),
    }
    aggregations = [F.sum(term).alias(name) for name, term in sum_terms.items()]
    if not spread:
        cumulative = _with_cumulative_sums(df, keys, order, ["weight"])
        ranked = cumulative.withColumn(
            "_rank", F.col("weight_through") - F.col("weight")
        )
        return ranked.groupBy(*keys, *owner).agg(
            F.max("weight_total").alias("weight_total"), *aggregations
        )

    weight_before_udf = F.arrow_udf(kernels.weight_before, "long").asNondeterministic()
    ranked = (
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn(
            "_rank", weight_before_udf(F.xxhash64(*keys), F.col("weight").cast("long"))
        )
        .withColumn("_range", F.spark_partition_id())
    )
    range_keys = [*keys, "_range"]
    partial_sums = ranked.groupBy(*range_keys, *owner).agg(
        F.sum("weight").alias("weight"), *aggregations
    )
    # The partial sums are read twice, so checkpoint to keep the partition boundaries stable.
    partial_sums = materialize(partial_sums)
    range_weights = partial_sums.groupBy(*range_keys).agg(
        F.sum("weight").alias("weight")
    )
    range_totals = _with_cumulative_sums(range_weights, keys, ["_range"], ["weight"])
    offsets = range_totals.select(
        *range_keys,
        (F.col("weight_through") - F.col("weight")).alias("_before"),
        "weight_total",
    )
    return (
        join_null_safe(partial_sums, offsets, range_keys)
        .withColumn("rank_sum", F.col("rank_sum") + amount * F.col("_before"))
        .groupBy(*keys, *owner, "weight_total")
        .agg(*[F.sum(name).alias(name) for name in sum_terms])
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add column ``name`` with each row's 1-based rank in its group by descending ``column``; ties share a rank."""

    def add_rank(subset: DataFrame, spread: bool) -> DataFrame:
        if not spread:
            descending_window = Window.partitionBy(*keys).orderBy(F.desc(column))
            return subset.withColumn(
                name, F.rank().over(descending_window).cast("bigint")
            )
        cumulative = running_totals(
            subset.withColumn("n", F.lit(1)), keys, [column], ["n"], spread=True
        )
        ranks = cumulative.select(
            *keys, column, (F.col("n_total") - F.col("n_through") + 1).alias(name)
        )
        return join_null_safe(subset, ranks, [*keys, column])

    return apply_by_group_size(materialize(df), keys, add_rank)


def global_ntile(df: DataFrame, column: str, n_buckets: int, name: str) -> DataFrame:
    """Add column ``name``, assigning distinct rows to equal-sized, 0-based buckets by ascending ``column``.

    This is ``ntile`` over the whole table, so any remainder goes to the first buckets.
    """
    order = [column, *[other for other in df.columns if other != column]]
    cumulative = apply_by_group_size(
        df.withColumns({"_table": F.lit(0), "n": F.lit(1)}),
        ["_table"],
        lambda subset, spread: running_totals(subset, ["_table"], order, ["n"], spread),
    )
    position = F.col("n_through") - 1
    bucket_size = F.floor(F.col("n_total") / n_buckets)
    remainder = F.col("n_total") % n_buckets
    bucket = F.floor(
        F.greatest(
            position / (bucket_size + 1),
            F.try_divide(position - remainder, bucket_size),
        )
    )
    return cumulative.select(*df.columns, bucket.cast("int").alias(name))


def rank_against_baseline(
    df: DataFrame, keys: Sequence[str], owner: Sequence[str], spread: bool
) -> DataFrame:
    """Rank each ``value`` against the values flagged ``is_baseline`` in its group.

    Returns the non-baseline values with their ``owner``, ``n`` (the number of tied values the row represents),
    ``n_below`` and ``n_up_to`` (counts of baseline values ``<`` and ``<=`` the value) and ``n_baseline``.
    A single sorted pass covers all owners, which avoids a pairwise join or replicating the baseline per owner.
    """
    # Emit each baseline value twice, sorting just before and just after equal values. Sort order alone then
    # resolves ties, so a partition boundary can safely fall between tied values.
    tiebreakers = F.when(F.col("is_baseline"), F.array(F.lit(-1), F.lit(1))).otherwise(
        F.array(F.lit(0))
    )
    tiebreaker = F.col("_turn")
    exploded = df.withColumn("_turn", F.explode(tiebreakers)).withColumns(
        {
            "ahead": (tiebreaker < 0).cast("int"),
            "n": (tiebreaker == 0).cast("int"),
            "behind": (tiebreaker > 0).cast("int"),
        }
    )
    cumulative = running_totals(
        exploded, keys, ["value", "_turn", *owner], ["ahead", "n", "behind"], spread
    )
    return cumulative.filter(tiebreaker == 0).select(
        *keys,
        *owner,
        "value",
        "n",
        F.col("behind_through").alias("n_below"),
        F.col("ahead_through").alias("n_up_to"),
        F.col("ahead_total").alias("n_baseline"),
    )
