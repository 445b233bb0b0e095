"""As-of join: match each left row to the nearest right row at or before it (backward), or at or after it (forward).

Candidate pairs are never generated. Both tables share a sort key: the group columns, then the as-of column. A small
right table is broadcast as a sorted array and binary searched, avoiding a shuffle. Otherwise both tables are unioned
and split into equal-sized range partitions, even within one group or value, and each range is scanned by one task.
Rows with no match in their own range fall back to a broadcast lookup of the other ranges' boundary rows.
"""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.operators.joins import union_by_name
from trendspark.settings import MAX_GROUP_ROWS, MAX_SEARCHED_ROWS
from trendspark.sources.schemas import quoted

_MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 20


@dataclass(frozen=True)
class _BroadcastSortedList:
    """Up to ``max_rows`` rows with ``key`` as their first column, broadcast to every task as a sorted array."""

    rows: DataFrame
    max_rows: int

    @property
    def entries(self) -> Column:
        return self.rows.agg(F.sort_array(F.collect_list(F.struct("*")))).scalar()

    def count_below(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a column counting the entries whose ``key`` is less than the row's.

        The binary search is a loop because unrolling it would generate a method too large for Java to compile.
        """

        def advance(count: Column, step: Column) -> Column:
            return F.when(
                F.get("entries", count + step - 1)["key"] < F.col("key"), count + step
            ).otherwise(count)

        steps = F.lit(
            [
                1 << power
                for power in reversed(range(max(self.max_rows, 1).bit_length()))
            ]
        )
        # Lambdas cannot contain subqueries. Spark later inlines this single-use column, so it is not copied per row.
        with_entries = df.withColumn("entries", self.entries)
        return with_entries.select(
            *df.columns, F.aggregate(steps, F.lit(0), advance).alias(output_col)
        )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    by: Sequence[str] = (),
    direction: str = "backward",
    allow_exact: bool = True,
    tolerance=None,
) -> DataFrame:
    """Return each left row once, with the non-``by`` columns of its as-of match in ``right``, or nulls if unmatched.

    Nulls in ``by`` or an as-of column never match, and NaN sorts above all numbers. Ties between right rows are broken
    by their other columns, which must be sortable: a backward join takes the greatest and a forward join the least.
    Both inputs are read more than once, so materialize any that is expensive to compute.

    Args:
        left: The table whose rows are all preserved.
        right: The lookup table. Apart from ``by``, its column names must not overlap with those of ``left``.
        left_on: The as-of column in ``left``, such as a timestamp or a number.
        right_on: The as-of column in ``right``.
        by: Equality join keys present in both tables.
        direction: ``backward`` matches the last row at or before the left value, ``forward`` the first at or after it.
        allow_exact: Whether rows with equal as-of values can match.
        tolerance: Optional maximum distance between the as-of values, as a number or ``timedelta``.
    """
    right_cols = [name for name in right.columns if name not in by]
    if direction not in ("backward", "forward"):
        raise ValueError("The direction is backward or forward")
    if overlapping_cols := {name.lower() for name in right_cols} & {
        name.lower() for name in left.columns
    }:
        raise ValueError(f"Both tables have {', '.join(sorted(overlapping_cols))}")
    is_forward = direction == "forward"

    left_key, right_key = (
        [F.col(quoted(name)) for name in (*by, on)] for on in (left_on, right_on)
    )
    key_types = [
        field.dataType
        for field in left.select(left_key).union(right.select(right_key)).schema
    ]

    def build_sort_key(columns: list[Column], side: Column) -> Column:
        parts = [
            column.cast(dtype).alias(f"part_{i}")
            for i, (column, dtype) in enumerate(zip(columns, key_types))
        ]
        return F.struct(*parts, side.alias("side")).alias("key")

    # On ties, sort left rows before or after right rows to include or exclude exact matches. The partition ID salts
    # the key so that a heavily skewed value can be split across ranges.
    side = (F.spark_partition_id() + 1) * (-1 if is_forward == allow_exact else 1)
    keyed_left = left.select(
        build_sort_key(left_key, side),
        F.struct(*map(quoted, left.columns)).alias("own"),
    )
    non_null_right = reduce(
        DataFrame.where, [column.isNotNull() for column in right_key], right
    )
    keyed_right = non_null_right.select(
        build_sort_key(right_key, F.lit(0)),
        F.struct(*map(quoted, right_cols)).alias("offer"),
    )

    broadcast_limit = MAX_SEARCHED_ROWS.of(left.sparkSession)
    if (
        n_right_rows := keyed_right.limit(broadcast_limit + 1).count()
    ) <= broadcast_limit:
        joined = _match_by_broadcast(
            keyed_left, _BroadcastSortedList(keyed_right, n_right_rows), is_forward
        )
    else:
        joined = _match_by_range_partition(keyed_left, keyed_right, is_forward)

    *by_pairs, (left_value, right_value) = [
        (F.col(f"key.part_{i}"), F.col(f"nearest.key.part_{i}"))
        for i in range(len(key_types))
    ]
    within_tolerance = (
        left_value.isNotNull()
        if tolerance is None
        else (left_value == right_value)
        | (F.abs(left_value - right_value) <= F.lit(tolerance))
    )
    matched_row = F.when(
        reduce(operator.and_, [lhs == rhs for lhs, rhs in by_pairs], within_tolerance),
        F.col("nearest.offer"),
    )
    return joined.select("own", matched_row.alias("partner")).select(
        "own.*", "partner.*"
    )


def _match_by_broadcast(
    keyed_left: DataFrame, sorted_right: _BroadcastSortedList, is_forward: bool
) -> DataFrame:
    nearest = F.get(sorted_right.entries, F.col("below") - int(not is_forward))
    return sorted_right.count_below(keyed_left, "below").withColumn("nearest", nearest)


def _match_by_range_partition(
    keyed_left: DataFrame, keyed_right: DataFrame, is_forward: bool
) -> DataFrame:
    combined = union_by_name([keyed_left, keyed_right])
    entry = F.struct("key", "offer")
    bounds = _sample_range_bounds(combined.select("key"))
    boundary_entry = (F.min if is_forward else F.max)(entry).alias("edge")
    boundary_rows = materialize(
        bounds.count_below(keyed_right, "range")
        .groupBy("range")
        .agg(boundary_entry)
        .select("edge.*")
    )

    # Spark sorts by individual columns much faster than by a struct.
    sort_order = map(
        F.desc if is_forward else F.asc,
        [*(f"key.{name}" for name in combined.select("key.*").columns), "offer"],
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_right_entry = F.last(
        F.when(F.col("own").isNull(), entry), ignorenulls=True
    ).over(window)
    local_matches = (
        bounds.count_below(combined, "range")
        .withColumn("in_range", last_right_entry)
        .filter(F.col("own").isNotNull())
    )
    joined = _match_by_broadcast(
        local_matches,
        _BroadcastSortedList(boundary_rows, bounds.max_rows + 1),
        is_forward,
    )
    return joined.withColumn("nearest", F.coalesce("in_range", "nearest"))


def _sample_range_bounds(keys: DataFrame) -> _BroadcastSortedList:
    """Pick evenly spaced range bounds from a sample of the keys.

    The bounds only affect load balancing. They are materialized so that both uses see the same values.
    """
    n_rows = keys.count()
    n_ranges = min(
        math.ceil(n_rows / MAX_GROUP_ROWS.of(keys.sparkSession)), _MAX_RANGES
    )
    sample = keys.sample(min(n_ranges * _SAMPLES_PER_RANGE / n_rows, 1.0), seed=0)
    sorted_sample = sample.select(
        F.posexplode(F.sort_array(F.collect_list("key"))).alias("at", "key")
    )
    bounds = materialize(
        sorted_sample.filter((F.col("at") + 1) % _SAMPLES_PER_RANGE == 0).select("key")
    )
    return _BroadcastSortedList(bounds, bounds.count())
