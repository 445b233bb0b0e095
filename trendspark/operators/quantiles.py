"""Exact quantiles within groups of any size."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from trendspark.functions.numbers import interpolate, quantile_position, sorted_quantile
from trendspark.operators import kernels
from trendspark.operators.joins import prepare_lookup, join_null_safe
from trendspark.operators.ordering import (
    apply_by_group_size,
    in_bounded_tasks,
    running_totals,
)
from trendspark.settings import MAX_GROUP_ROWS

# Spark's quantile sketch has a relative rank error of at most 1 / accuracy.
_SKETCH_ACCURACY = 2000


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``n_values`` and one interpolated quantile per named probability. Values must be finite."""

    def compute_quantiles(subset: DataFrame, spread: bool) -> DataFrame:
        values = subset.select(*keys, F.col(column).alias("_value"))
        return (
            _quantiles_from_running_counts if spread else _quantiles_from_sorted_lists
        )(values, keys, probabilities)

    return apply_by_group_size(df, keys, compute_quantiles)


def _quantiles_from_sorted_lists(
    values: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    # Repartition first: collect_list makes Spark sort all rows in a task, which would otherwise be a whole input split.
    batches = in_bounded_tasks(
        _collect_values_per_batch(values, keys), keys, values.count()
    )
    all_values = F.array_compact(F.flatten(F.collect_list("_values")))
    sorted_lists = batches.groupBy(*keys).agg(F.sort_array(all_values).alias("_sorted"))
    return sorted_lists.select(
        *keys,
        F.size("_sorted").cast("bigint").alias("n_values"),
        *[
            sorted_quantile(F.col("_sorted"), probability).alias(name)
            for name, probability in probabilities.items()
        ],
    )


def _collect_values_per_batch(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate each Arrow batch into one row per key, with a ``_values`` array.

    A task that writes to hundreds of shuffle partitions buffers all its rows and spills what does not fit. Keys
    account for most of those bytes, so they are shuffled once per batch instead of once per value.
    """
    collect_udf = F.arrow_udf(
        kernels.values_of_key, ArrayType(values.schema["_value"].dataType)
    ).asNondeterministic()
    return values.select(*keys, collect_udf("_value", *keys).alias("_values")).filter(
        F.col("_values").isNotNull()
    )


def _quantiles_from_running_counts(
    values: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    clamped = _clamp_to_quantile_brackets(
        values, keys, probabilities.values()
    ).withColumn("n", F.lit(1))
    cumulative = running_totals(clamped, keys, ["_value", "_side"], ["n"], spread=True)

    def get_value_at(index: Column) -> Column:
        contains_index = (index >= F.col("n_through") - F.col("n")) & (
            index < F.col("n_through")
        )
        value = F.max(F.when(contains_index & (F.col("_side") == 0), F.col("_value")))
        return F.coalesce(
            value,
            F.raise_error(
                "A quantile lies outside the bounds that its sketch guarantees"
            ),
        )

    def compute_quantile(probability: float) -> Column:
        position = quantile_position(probability, F.col("n_total"))
        return interpolate(
            get_value_at(F.floor(position)),
            get_value_at(F.ceil(position)),
            F.max(position),
        )

    return cumulative.groupBy(*keys).agg(
        F.sum("n").alias("n_values"),
        *[
            compute_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ],
    )


def _clamp_to_quantile_brackets(
    values: DataFrame, keys: Sequence[str], probabilities: Iterable[float]
) -> DataFrame:
    """Keep the values within a bracket around each quantile, and clamp all others to a bracket edge.

    A quantile sketch provides brackets guaranteed to contain the exact quantiles. Outside them only the count
    matters, so clamped values collapse to a few aggregated rows before the shuffle. ``_side`` records whether
    the original value is below, equal to or above the clamped one, which preserves all ranks.
    """
    # Allow twice the sketch error, plus a few ranks for the neighbouring values used in interpolation.
    margin = 2 / _SKETCH_ACCURACY + 4 / MAX_GROUP_ROWS.of(values.sparkSession)
    edge_probs = [
        min(max(probability + offset, 0.0), 1.0)
        for probability in probabilities
        for offset in (-margin, margin)
    ]
    brackets = values.groupBy(*keys).agg(
        F.percentile_approx("_value", edge_probs, _SKETCH_ACCURACY).alias("_edges")
    )

    value, edges = F.col("_value"), F.col("_edges")
    capped = [
        F.when(value >= edges[i], F.least(value, edges[i + 1]))
        for i in range(0, len(edge_probs), 2)
    ]
    clamped = F.greatest(F.array_min(edges), *capped)
    return join_null_safe(values, prepare_lookup(brackets), keys).select(
        *keys,
        clamped.alias("_value"),
        F.signum(value - clamped).cast("int").alias("_side"),
    )
