"""Skew-aware splits and joins that avoid shuffling all rows of a hot key to a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.operators.joins import join_null_safe
from trendspark.settings import MAX_BROADCAST_ROWS


def split_by_keys(
    df: DataFrame, key: str, groups: DataFrame, n_groups: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is in ``groups`` and all other rows. ``groups`` needs a ``size`` column.

    If ``groups`` exceeds the broadcast limit, only hot keys (``size`` above total size / limit) are broadcast, since
    their count cannot exceed the limit. The rest use a shuffle join, in which no group exceeds that size threshold.
    """

    def split(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        return join_null_safe(df, keys, [key], "left_semi"), join_null_safe(
            df, keys, [key], "left_anti"
        )

    broadcast_limit = MAX_BROADCAST_ROWS.of(df.sparkSession)
    if n_groups <= broadcast_limit:
        return split(df, F.broadcast(groups.select(key)))
    is_hot = (
        F.col("size") * float(broadcast_limit) > groups.agg(F.sum("size")).first()[0]
    )
    hot_df, remaining_df = split(df, F.broadcast(groups.filter(is_hot).select(key)))
    matched_df, unmatched_df = split(remaining_df, groups.filter(~is_hot).select(key))
    return hot_df.union(matched_df), unmatched_df


def skew_aware_left_join(
    df: DataFrame, key: str, groups: DataFrame, n_groups: int, may_match: Column
) -> DataFrame:
    """Left join ``df`` to ``groups``, a narrow table with a unique ``key`` and a ``size`` column.

    If ``groups`` exceeds the broadcast limit, only hot keys are broadcast, as in :func:`split_by_keys`, and rows where
    ``may_match`` is false also bypass the shuffle. In that case ``df`` is scanned twice.
    """
    broadcast_limit = MAX_BROADCAST_ROWS.of(df.sparkSession)
    if n_groups <= broadcast_limit:
        return df.join(F.broadcast(groups), key, "left")
    is_hot = (
        F.col("size") * float(broadcast_limit) > groups.agg(F.sum("size")).first()[0]
    )
    broadcast_joined_df = df.join(F.broadcast(groups.filter(is_hot)), key, "left")
    needs_shuffle = F.col("size").isNull() & may_match
    shuffle_joined_df = (
        broadcast_joined_df.filter(needs_shuffle)
        .select(df.columns)
        .join(groups.filter(~is_hot), key, "left")
    )
    return broadcast_joined_df.filter(~needs_shuffle).unionByName(shuffle_joined_df)
