"""Build the wide release table and the public tables derived from it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions.numbers import has_width
from trendspark.functions.rules import any_of, first_matching_rule
from trendspark.functions.times import release_friday, utc_date
from trendspark.operators.runs import join_run_metadata
from trendspark.operators.summaries import is_variable
from trendspark.operators.trends import TASK_DAY_KEY, classify_growth, growth_counts
from trendspark.vocabulary import (
    MODEL_INPUT,
    NOWCAST,
    OUTER_INTERVAL_WIDTH,
    REPORTED,
    RT,
    RUN_KEY,
    SERIES_KEY,
    TASK_KEY,
)

_STATISTICS = {"median": "value", "lower": "_lower", "upper": "_upper"}


def _estimate_columns(prefix: str) -> dict[str, str]:
    return {f"{prefix}_{statistic}": "double" for statistic in _STATISTICS}


_TREND_COLUMNS = {"p_growing": "double", "category": "string"}
_LOCATION_DAY_COLUMNS = {
    "location": "string",
    "disease": "string",
    "reference_date": "date",
}

MERGED_COLUMNS = {
    "release_name": "string",
    "job_id": "string",
    "task_id": "string",
    "geo_value": "string",
    "disease": "string",
    "model": "string",
    "reference_date": "date",
    "run_date": "date",
    "final_datapoint": "date",
    **_estimate_columns("rt"),
    **_estimate_columns("expected_obs_cases"),
    **_estimate_columns("pp_nowcast"),
    "data_value": "double",
    **_TREND_COLUMNS,
}
PORTAL_COLUMNS = {
    **_LOCATION_DAY_COLUMNS,
    "release_date": "date",
    **_estimate_columns("rt"),
}
RELEASE_COLUMNS = {**PORTAL_COLUMNS, **_TREND_COLUMNS}
MAP_COLUMNS = {**_LOCATION_DAY_COLUMNS, **_TREND_COLUMNS}
TIMESERIES_COLUMNS = {**_LOCATION_DAY_COLUMNS, **_estimate_columns("rt")}


def build_estimate_table(
    runs: DataFrame, summaries: DataFrame, nowcast_variable: str = NOWCAST
) -> DataFrame:
    """Pivot summaries to one row per run and day, with medians, 95% bounds, model input and the last input date."""
    daily = summaries.groupBy(*TASK_DAY_KEY).agg(
        *_estimate_aggregations("rt", RT),
        *_estimate_aggregations("expected_obs_cases", REPORTED),
        *_estimate_aggregations("pp_nowcast", nowcast_variable),
        F.max(F.when(is_variable(MODEL_INPUT), F.col("value"))).alias("data_value"),
    )
    observed_day = F.when(F.col("data_value").isNotNull(), F.col("reference_date"))
    return join_run_metadata(daily, runs, "model", "run_at").withColumns(
        {
            "run_date": utc_date(F.col("run_at")),
            "final_datapoint": F.max(observed_day).over(Window.partitionBy(*TASK_KEY)),
        }
    )


def build_merged_table(
    runs: DataFrame,
    summaries: DataFrame,
    samples: DataFrame,
    release_name: str,
    nowcast_variable: str = NOWCAST,
) -> DataFrame:
    """Extend :func:`build_estimate_table` with trend columns, populated only on each run's last day with data."""
    trends = classify_growth(growth_counts(samples, TASK_DAY_KEY))
    is_final = F.col("reference_date") == F.col("final_datapoint")
    merged = build_estimate_table(runs, summaries, nowcast_variable).join(
        trends, TASK_DAY_KEY, "left"
    )
    return merged.withColumns(
        {
            "release_name": F.lit(release_name),
            "p_growing": F.when(is_final, F.col("p_growing")),
            "category": F.when(is_final, F.col("five_cat_p_growing")),
        }
    ).select(*MERGED_COLUMNS, "production_date")


def drop_excluded(df: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop rows whose series is excluded for their production date."""
    return df.join(exclusions.select(*RUN_KEY).distinct(), RUN_KEY, "left_anti")


def flag_excluded(runs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Add an ``excluded`` flag that is true if the run's series is excluded for its production date."""
    excluded_keys = exclusions.select(
        *RUN_KEY, F.lit(True).alias("excluded")
    ).distinct()
    return runs.join(excluded_keys, RUN_KEY, "left").fillna(False, ["excluded"])


def unmatched_exclusions(exclusions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return exclusions that match no run. They are entered manually, so a typo could let a series be published."""
    return exclusions.join(runs.select(*RUN_KEY), RUN_KEY, "left_anti").select(
        *exclusions.columns
    )


def audit_exclusions(exclusions: DataFrame, runs: DataFrame) -> DataFrame:
    """Report whether each distinct exclusion matches a run, and suggest the intended run for likely typos.

    A likely typo matches a run only when case and surrounding spaces are ignored.
    """

    def with_normalized_key(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {f"loose_{name}": F.lower(F.trim(name)) for name in SERIES_KEY}
        )

    candidate = F.struct(
        *[F.col(name).alias(f"meant_{name}") for name in SERIES_KEY]
    ).alias("meant")
    normalized_key = ["production_date", *[f"loose_{name}" for name in SERIES_KEY]]
    decision_counts = exclusions.groupBy(*RUN_KEY).agg(
        F.count("*").alias("n_decisions")
    )
    matches = (
        with_normalized_key(decision_counts)
        .join(
            with_normalized_key(runs).select(*normalized_key, candidate),
            normalized_key,
            "left",
        )
        .groupBy(*RUN_KEY, "n_decisions")
        .agg(
            F.max(F.col("meant") == F.struct(*SERIES_KEY)).alias("is_exact"),
            F.min("meant").alias("meant"),
        )
    )
    has_null_key = any_of(F.col(name).isNull() for name in RUN_KEY)
    is_typo = ~F.col("is_exact")
    effect = first_matching_rule(
        {
            "withheld": F.col("is_exact"),
            "likely_typo": is_typo,
            "incomplete": has_null_key,
        },
        otherwise="no_such_run",
    )
    suggestions = matches.withColumn("meant", F.when(is_typo, F.col("meant")))
    return suggestions.select(
        *RUN_KEY, "n_decisions", effect.alias("effect"), "meant.*"
    )


def release_table(merged: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the published columns for the released series of all diseases."""
    return _prepare_release_rows(merged, exclusions).select(*RELEASE_COLUMNS)


def build_map_extract(merged: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the current trend for each released series."""
    current = merged.filter(F.col("reference_date") == F.col("final_datapoint"))
    return _prepare_release_rows(current, exclusions).select(*MAP_COLUMNS)


def build_timeseries_extract(estimates: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return Rt and its 95% interval for each released series and day."""
    return _prepare_release_rows(estimates, exclusions).select(*TIMESERIES_COLUMNS)


def build_portal_rows(
    runs: DataFrame, summaries: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Return the Rt estimates to publish to the data portals for each ``production_date``."""
    daily = (
        summaries.filter(is_variable(RT) & has_width(OUTER_INTERVAL_WIDTH))
        .groupBy(*TASK_DAY_KEY)
        .agg(*_estimate_aggregations("rt", RT))
    )
    return _prepare_release_rows(join_run_metadata(daily, runs), exclusions).select(
        "production_date", *PORTAL_COLUMNS
    )


def _prepare_release_rows(df: DataFrame, exclusions: DataFrame) -> DataFrame:
    return drop_excluded(df, exclusions).withColumns(
        {
            "location": F.col("geo_value"),
            "release_date": release_friday(F.col("production_date")),
        }
    )


def _estimate_aggregations(prefix: str, variable: str) -> list[Column]:
    condition = is_variable(variable) & has_width(OUTER_INTERVAL_WIDTH)
    return [
        F.max(F.when(condition, F.col(column))).alias(f"{prefix}_{statistic}")
        for statistic, column in _STATISTICS.items()
    ]
