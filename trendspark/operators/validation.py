"""Validate model output before merging. An invalid draw does not exceed 1, so it would be counted as a decline."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.functions import bits
from trendspark.functions.numbers import finite_or_null, is_finite, total
from trendspark.functions.rules import all_matching_rules, any_of
from trendspark.operators.joins import broadcast_if_small, join_null_safe, union_by_name
from trendspark.operators.summaries import is_variable
from trendspark.vocabulary import MODEL_INPUT, TASK_KEY

_TASK_VARIABLE_KEY = [*TASK_KEY, "_variable"]
_CURVE_BLOCK_KEY = [*_TASK_VARIABLE_KEY, "_draw", "_block"]
_SAMPLE_KEY = [*_TASK_VARIABLE_KEY, "_draw", "reference_date"]
_SUMMARY_DAY_KEY = [*_TASK_VARIABLE_KEY, "reference_date"]
_SUMMARY_KEY = [*_SUMMARY_DAY_KEY, "_width"]


class ValidationResult(NamedTuple):
    """Violation counts with an ``is_valid`` flag, and the invalid rows with all their columns and a ``reason``."""

    report: DataFrame
    offending: DataFrame


def validate_samples(samples: DataFrame) -> ValidationResult:
    """Count invalid values, duplicate or conflicting rows, and missing dates in the draws per task and variable.

    A first pass aggregates each draw's dates into bitmaps. Only draws with more rows than distinct dates are
    then checked key by key, so the rows of valid draws are never shuffled.
    """
    value = F.col("value")
    value_rules = {
        "null": value.isNull(),
        "not_finite": ~is_finite(value),
        "negative": is_finite(value) & (value < 0),
    }
    samples_with_block = samples.withColumn(
        "_block", bits.block_start("reference_date")
    )
    block_stats = materialize(_aggregate_block_stats(samples_with_block, value_rules))

    blocks_with_duplicates = block_stats.filter(
        F.col("n_rows") > F.col("n_cells")
    ).select(*_CURVE_BLOCK_KEY, F.lit(True).alias("_repeating"))
    candidates = materialize(
        samples_with_block.join(
            broadcast_if_small(blocks_with_duplicates), _CURVE_BLOCK_KEY, "left"
        )
        .filter(any_of([F.col("_repeating"), *value_rules.values()]))
        .drop("_block", "_repeating")
    )
    duplicate_keys = materialize(_find_duplicate_sample_keys(candidates))
    flagged = candidates.join(broadcast_if_small(duplicate_keys), _SAMPLE_KEY, "left")
    rules = {
        **value_rules,
        "repeat": F.col("_copies") > 1,
        "conflict": F.col("_conflict"),
    }
    invalid_rows = _get_invalid_rows(flagged, rules).drop("_copies", "_conflict")

    value_violation_cols = [f"n_{rule_name}" for rule_name in value_rules]
    n_days = F.datediff(F.max("last_date"), F.min("first_date")) + 1
    counts = block_stats.groupBy(*_TASK_VARIABLE_KEY).agg(
        *[F.sum(name).alias(name) for name in ["n_rows", *value_violation_cols]],
        (F.sum("n_rows") - F.sum("n_cells")).alias("n_repeats"),
        (F.count_distinct("_draw") * n_days - F.sum("n_cells")).alias("n_missing"),
    )
    conflicts = duplicate_keys.select(
        *_TASK_VARIABLE_KEY, F.col("_conflict").cast("int").alias("n_conflicts")
    )
    violation_cols = [*value_violation_cols, "n_repeats", "n_conflicts", "n_missing"]
    return ValidationResult(
        _build_validation_report(
            [counts, conflicts], _TASK_VARIABLE_KEY, violation_cols
        ),
        invalid_rows,
    )


def validate_summaries(summaries: DataFrame) -> ValidationResult:
    """Count duplicate rows, incomplete estimates and inconsistent intervals per task.

    Consistency checks apply only to complete estimates, whose value, bounds and width are all finite.
    """
    is_estimate = ~is_variable(MODEL_INPUT)
    all_finite = (
        is_finite("value")
        & is_finite("_lower")
        & is_finite("_upper")
        & is_finite("_width")
    )
    is_complete = is_estimate & all_finite
    row_rules = {
        "incomplete": is_estimate & ~all_finite.eqNullSafe(True),
        "disordered": is_complete
        & ~F.col("value").between(F.col("_lower"), F.col("_upper")),
    }
    key_rules = {
        "repeat": F.col("_repeats") > 0,
        "median_conflict": is_complete & F.col("_median_conflict"),
        "not_nested": is_complete & F.col("_not_nested"),
    }
    invalid_keys = materialize(_find_invalid_summary_keys(summaries, is_complete))
    flagged = join_null_safe(
        summaries, broadcast_if_small(invalid_keys), _SUMMARY_KEY, "left"
    )
    invalid_rows = _get_invalid_rows(flagged, row_rules | key_rules).drop(
        "_repeats", "_median_conflict", "_not_nested"
    )

    row_counts = summaries.groupBy(*TASK_KEY).agg(*_build_violation_counts(row_rules))
    day_counts = invalid_keys.groupBy(*_SUMMARY_DAY_KEY).agg(
        F.sum("_repeats").alias("n_repeats"),
        F.max(F.col("_median_conflict").cast("int")).alias("n_median_conflicts"),
        F.max(F.col("_not_nested").cast("int")).alias("n_not_nested"),
    )
    violation_cols = [
        "n_repeats",
        "n_incomplete",
        "n_disordered",
        "n_median_conflicts",
        "n_not_nested",
    ]
    return ValidationResult(
        _build_validation_report([row_counts, day_counts], TASK_KEY, violation_cols),
        invalid_rows,
    )


def _aggregate_block_stats(
    samples_with_block: DataFrame, value_rules: dict[str, Column]
) -> DataFrame:
    date_bitmap = F.bit_or(bits.bit_mask(F.datediff("reference_date", "_block")))
    return samples_with_block.groupBy(*_CURVE_BLOCK_KEY).agg(
        *_build_violation_counts(value_rules),
        F.bit_count(date_bitmap).alias("n_cells"),
        F.min("reference_date").alias("first_date"),
        F.max("reference_date").alias("last_date"),
    )


def _find_duplicate_sample_keys(samples: DataFrame) -> DataFrame:
    has_conflict = F.min(finite_or_null("value")) < F.max(finite_or_null("value"))
    key_stats = samples.groupBy(*_SAMPLE_KEY).agg(
        F.count("*").alias("_copies"), has_conflict.alias("_conflict")
    )
    return key_stats.filter(F.col("_copies") > 1)


def _find_invalid_summary_keys(summaries: DataFrame, is_complete: Column) -> DataFrame:
    """Find keys that are duplicated or whose day has inconsistent intervals, using only each key's min and max."""
    value_cols = {"value": "value", "lower": "_lower", "upper": "_upper"}
    key_stats = summaries.groupBy(*_SUMMARY_KEY).agg(
        (F.count("*") - 1).alias("_repeats"),
        *[
            F.min(F.when(is_complete, F.col(column))).alias(f"min_{name}")
            for name, column in value_cols.items()
        ],
        *[
            F.max(F.when(is_complete, F.col(column))).alias(f"max_{name}")
            for name, column in value_cols.items()
        ],
    )
    width_window = Window.partitionBy(*_SUMMARY_DAY_KEY).orderBy("_width")
    narrower_widths = width_window.rowsBetween(Window.unboundedPreceding, -1)
    all_widths = width_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    violates_lower = F.min("min_lower").over(narrower_widths) < F.col("max_lower")
    violates_upper = F.max("max_upper").over(narrower_widths) > F.col("min_upper")
    flagged = key_stats.withColumn("exceeded", violates_lower | violates_upper).select(
        *_SUMMARY_KEY,
        "_repeats",
        (
            F.min("min_value").over(all_widths) < F.max("max_value").over(all_widths)
        ).alias("_median_conflict"),
        F.max("exceeded").over(all_widths).alias("_not_nested"),
    )
    return flagged.filter(
        (F.col("_repeats") > 0) | F.col("_median_conflict") | F.col("_not_nested")
    )


def _build_violation_counts(rules: dict[str, Column]) -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        *[F.count_if(rule).alias(f"n_{name}") for name, rule in rules.items()],
    ]


def _get_invalid_rows(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    return df.withColumn("reason", all_matching_rules(rules)).filter(
        F.col("reason") != ""
    )


def _build_validation_report(
    count_dfs: list[DataFrame], keys: list[str], violation_cols: list[str]
) -> DataFrame:
    report = (
        union_by_name(count_dfs)
        .groupBy(*keys)
        .agg(*[total(name).alias(name) for name in ["n_rows", *violation_cols]])
    )
    return report.withColumn("is_valid", F.greatest(*violation_cols) == 0)
