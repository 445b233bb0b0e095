"""Join helpers for patterns that have no shorthand in Spark's DataFrame API."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.settings import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join. The join key columns come from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Grouping the result by a shared key replaces a chain of full outer joins with a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count is within the limit; otherwise return it unchanged.

    Counting triggers a job, so pass a DataFrame that is cheap to re-read, or supply ``n_rows``.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS.of(df.sparkSession) else df


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare a derived lookup table for a join with a much larger table that may have hot keys.

    The lookup is materialized, counted and broadcast if small. A large lookup enters the join through a plain
    shuffle, the only case in which adaptive query execution (AQE) splits skewed partitions.
    """
    return broadcast_if_small(materialize(df))


def salted_semi_join(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], size: str, spread_by: str
) -> DataFrame:
    """Semi-join with salting to split large groups across tasks. ``groups`` has one row per key, with its row count in ``size``.

    The number of salt buckets scales with group size, and rows are assigned by hashing the ``spread_by`` column. Only groups
    with multiple buckets need to be looked up before the shuffle, and there are few of them because each is very large.
    """
    n_buckets = F.ceil(F.col(size) / MAX_GROUP_ROWS.of(df.sparkSession)).alias(
        "_n_slices"
    )
    bucket_counts = groups.select(*keys, n_buckets)
    salted_keys = bucket_counts.select(
        *keys, F.explode(F.sequence(F.lit(1), "_n_slices")).alias("_slice")
    )
    salt = F.pmod(F.xxhash64(spread_by), F.coalesce("_n_slices", F.lit(1))) + 1
    return (
        df.join(
            broadcast_if_small(bucket_counts.filter(F.col("_n_slices") > 1)),
            list(keys),
            "left",
        )
        .withColumn("_slice", salt)
        .join(salted_keys, [*keys, "_slice"], "left_semi")
        .select(df.columns)
    )
