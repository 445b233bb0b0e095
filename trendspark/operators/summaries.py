"""Reshape the model's quantile summaries, which hold one row per variable, day and interval width."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.numbers import finite_or_null, has_width
from trendspark.vocabulary import (
    MODEL_INPUT,
    NOWCAST,
    OUTER_INTERVAL_WIDTH,
    REPORTED,
    RT,
    TASK_KEY,
)

ESTIMATED_COUNTS = (REPORTED, NOWCAST)
COUNT_VARIABLES = (MODEL_INPUT, *ESTIMATED_COUNTS)
POINT_KEY = ["time", "reference_date", "geo_value", "disease"]
WIDE_KEY = [*POINT_KEY, "_width"]


def is_variable(name: str) -> Column:
    """Return a predicate for sample or summary rows whose variable is exactly ``name``."""
    return F.col("_variable") == name


def select_variables(
    summaries: DataFrame, names: Sequence[str] = COUNT_VARIABLES
) -> DataFrame:
    """Filter to rows whose variable exactly matches one of ``names``."""
    return summaries.filter(F.col("_variable").isin(*names))


def pivot_summaries(
    summaries: DataFrame,
    keys: Sequence[str] = WIDE_KEY,
    estimated_variables: Sequence[str] = ESTIMATED_COUNTS,
    strict: bool = False,
) -> DataFrame:
    """Pivot to one row per key, with columns for the model input and for each estimate and its two bounds.

    The model input has a null width, so it gets a separate row. Duplicates of a key and variable resolve to
    the maximum value and set ``has_repeats``; in ``strict`` mode they fail the query instead.
    Conditional aggregates need one shuffle where ``pivot`` needs two, and return nulls for missing variables.
    """

    def max_for_variable(variable: str, column: str) -> Column:
        return F.max(F.when(is_variable(variable), F.col(column)))

    variables = [MODEL_INPUT, *estimated_variables]
    max_row_count = F.array_max(
        F.array(*[F.count_if(is_variable(variable)) for variable in variables])
    )
    wide = (
        select_variables(summaries, variables)
        .groupBy(*keys)
        .agg(
            *[
                max_for_variable(variable, "value").alias(variable)
                for variable in variables
            ],
            *[
                max_for_variable(name, bound).alias(f"{bound}_{name}")
                for name in estimated_variables
                for bound in ("_lower", "_upper")
            ],
            (max_row_count > 1).alias("has_repeats"),
        )
    )
    if not strict:
        return wide
    # Assert inside a filter, because column pruning would remove the check from an unselected column.
    error_message = F.concat(
        F.lit("Repeated summary cell at "), F.to_json(F.struct(*keys))
    )
    return wide.filter(F.assert_true(~F.col("has_repeats"), error_message).isNull())


def sort_wide_summaries(wide: DataFrame) -> DataFrame:
    """Sort wide summaries by disease, location and date for display."""
    return wide.orderBy("disease", "geo_value", "reference_date")


def get_point_estimates(wide: DataFrame) -> DataFrame:
    """Aggregate wide summaries across interval widths into one row of medians and model input per series and day."""
    return wide.groupBy(*POINT_KEY).agg(
        *[F.max(variable).alias(variable) for variable in COUNT_VARIABLES]
    )


def get_daily_estimates(
    summaries: DataFrame, variable: str = RT, width: float = OUTER_INTERVAL_WIDTH
) -> DataFrame:
    """Return one interval's maximum finite ``median``, ``lower`` and ``upper`` per task and day, or null if none."""
    return (
        summaries.filter(is_variable(variable) & has_width(width))
        .groupBy(*TASK_KEY, "reference_date")
        .agg(
            F.max(finite_or_null("value")).alias("median"),
            F.max(finite_or_null("_lower")).alias("lower"),
            F.max(finite_or_null("_upper")).alias("upper"),
        )
    )


def final_dates(summaries: DataFrame) -> DataFrame:
    """Return each task's latest ``reference_date`` with model input, which is the date of its current estimate."""
    observed = summaries.filter(is_variable(MODEL_INPUT) & F.col("value").isNotNull())
    return observed.groupBy(*TASK_KEY).agg(
        F.max("reference_date").alias("reference_date")
    )


def get_current_rt(summaries: DataFrame) -> DataFrame:
    """Return the median and 95% bounds of Rt on each task's final date, null where missing."""
    return final_dates(summaries).join(
        get_daily_estimates(summaries), [*TASK_KEY, "reference_date"], "left"
    )
