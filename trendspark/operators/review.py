"""Build the tables for the anomaly report, in which analysts compare reported visits with model estimates.

Every function processes all locations and diseases at once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions.labels import panel_title, ribbon_label, series_label
from trendspark.functions.numbers import has_width, is_finite
from trendspark.functions.rules import explode_literals
from trendspark.functions.times import lookback_start
from trendspark.operators.joins import broadcast_if_small
from trendspark.operators.runs import join_run_metadata
from trendspark.operators.snapshots import (
    CURRENT_COUNT_COL,
    PREVIOUS_COUNT_COL,
    clean_snapshot,
    compute_snapshot_revisions,
)
from trendspark.operators.summaries import (
    COUNT_VARIABLES,
    POINT_KEY,
    is_variable,
    pivot_summaries,
    get_point_estimates,
)
from trendspark.vocabulary import (
    DAY_KEY,
    DISEASES,
    INNER_INTERVAL_WIDTH,
    MODEL_INPUT,
    NATIONAL_GEO_VALUE,
    NOWCAST,
    OUTER_INTERVAL_WIDTH,
    RT,
    SERIES_KEY,
)

# Maps each Rt chart series to the interval width it is read from. The median is stored once per width.
MEDIAN = "Median"
RT_SERIES_WIDTHS = {
    MEDIAN: INNER_INTERVAL_WIDTH,
    "50% Width": INNER_INTERVAL_WIDTH,
    "95% Width": OUTER_INTERVAL_WIDTH,
}

# Sort order for plotting the rows of Rt panels.
NATIONAL_FIRST_ORDER = ["panel_geo", "disease", "draw_order", "reference_date"]


@dataclass(frozen=True)
class ReviewInputs:
    """Visit chart data, derived from merged summaries and the current and previous weekly snapshots."""

    summaries: DataFrame
    current: DataFrame
    previous: DataFrame
    report_date: date

    @property
    def observations(self) -> DataFrame:
        counts = compute_snapshot_revisions(
            self.current, self.previous, self.report_date
        )
        return attach_estimates(counts, pivot_summaries(self.summaries, POINT_KEY))

    @property
    def intervals(self) -> DataFrame:
        return interval_rows(pivot_summaries(self.summaries), self.visits)

    @property
    def nowcast_intervals(self) -> DataFrame:
        """Only the nowcast intervals, which are the ones shaded in the chart."""
        nowcasts = self.summaries.filter(
            is_variable(NOWCAST) & F.col("_width").isNotNull()
        )
        return interval_rows(pivot_summaries(nowcasts), self.visits)

    @property
    def ribbons(self) -> DataFrame:
        return interval_ribbons(self.summaries, self.visits)

    @property
    def visits(self) -> DataFrame:
        """Cleaned visits, which have the same last date as ``observations`` but are much cheaper to query for it."""
        return clean_snapshot(self.current, lookback_start(F.lit(self.report_date)))


def attach_estimates(counts: DataFrame, wide_summaries: DataFrame) -> DataFrame:
    """Left-join the model input and medians to counts. A date with two ``time`` values produces two rows."""
    return counts.join(get_point_estimates(wide_summaries), DAY_KEY, "left")


def last_observed_date(observations: DataFrame) -> DataFrame:
    """Return a single row with the latest observed date across all locations and diseases."""
    return observations.agg(F.max("reference_date").alias("last_observed_date"))


def interval_rows(wide_summaries: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the interval bounds from pivoted summaries, up to the last observed date."""
    bounds = _filter_to_observed_period(wide_summaries, observations).filter(
        F.col(MODEL_INPUT).isNull()
    )
    return bounds.drop(*COUNT_VARIABLES, "has_repeats")


def interval_ribbons(summaries: DataFrame, observations: DataFrame) -> DataFrame:
    """Build each nowcast band's polygon vertices: upper bounds in date order, then lower bounds in reverse."""
    ribbon_key = [*SERIES_KEY, "label"]
    points = (
        _filter_to_observed_period(summaries, observations)
        .filter(is_variable(NOWCAST) & is_finite("_width"))
        .withColumn("label", ribbon_label(F.col("_width")))
        .groupBy(*ribbon_key, "reference_date", "time")
        .agg(F.max("_upper").alias("_upper"), F.max("_lower").alias("_lower"))
    )
    window = Window.partitionBy(*ribbon_key).orderBy("reference_date", "time")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = points.withColumns(
        {
            "step": F.row_number().over(window),
            "n_points": F.count("*").over(unbounded_window).cast("int"),
        }
    )
    upper = F.struct(F.col("step").alias("position"), F.col("_upper").alias("y"))
    lower = F.struct(
        (2 * F.col("n_points") + 1 - F.col("step")).alias("position"),
        F.col("_lower").alias("y"),
    )
    vertices = numbered.select(
        *ribbon_key, F.col("reference_date").alias("x"), F.inline(F.array(upper, lower))
    )
    return vertices.select(*ribbon_key, "position", "x", "y")


def observation_series(
    observations: DataFrame, geo_value: str | None = None, disease: str | None = None
) -> DataFrame:
    """Return the five line series of the visit chart, optionally filtered by location and disease."""
    return _filter_series(observations, geo_value, disease).select(
        *DAY_KEY, CURRENT_COUNT_COL, PREVIOUS_COUNT_COL, *COUNT_VARIABLES
    )


def interval_series(
    intervals: DataFrame, geo_value: str | None = None, disease: str | None = None
) -> DataFrame:
    """Return the interval rows of the visit chart, optionally filtered by location and disease."""
    return _filter_series(intervals, geo_value, disease)


def sort_series(series: DataFrame) -> DataFrame:
    """Sort the points of each series into plotting order."""
    return series.orderBy(*DAY_KEY)


def distinct_places(summaries: DataFrame) -> DataFrame:
    """Return the locations that have summaries for any disease. Each gets a panel in every disease's report."""
    return summaries.select("geo_value").distinct()


def rt_with_national(
    summaries: DataFrame, report_date: date, diseases: Sequence[str] = DISEASES
) -> DataFrame:
    """Return the local Rt rows and one copy of the national rows per ``panel_geo``, up to the report date."""
    rt = filter_chart_rt(summaries, report_date, diseases).drop("time")
    local_rt = rt.filter(F.col("geo_value") != NATIONAL_GEO_VALUE).withColumn(
        "panel_geo", F.col("geo_value")
    )
    # The panel keys are small, but each fans out to a full time series in the join. An explicit partition
    # count prevents Spark from coalescing them into one task.
    parallelism = summaries.sparkSession.sparkContext.defaultParallelism
    panels = build_panel_keys(summaries, diseases).withColumnRenamed(
        "geo_value", "panel_geo"
    )
    national_rt = broadcast_if_small(
        rt.filter(F.col("geo_value") == NATIONAL_GEO_VALUE)
    )
    return local_rt.unionByName(
        panels.repartition(parallelism, "panel_geo", "disease").join(
            national_rt, "disease"
        )
    )


def rt_chart_series(
    rt: DataFrame, kinds: Sequence[str] = tuple(RT_SERIES_WIDTHS)
) -> DataFrame:
    """Convert Rt summary rows into labelled lines, which keep ``value``, and bands, which keep the bounds.

    ``draw_order`` puts the national series first, so the local series is drawn on top.
    """
    is_median = F.col("kind") == MEDIAN
    matching_kinds = F.array(
        *[F.when(has_width(RT_SERIES_WIDTHS[kind]), kind) for kind in kinds]
    )
    series = rt.withColumn("kind", F.explode(matching_kinds)).filter(
        F.col("kind").isNotNull()
    )
    return series.withColumns(
        {
            "label": series_label(F.col("geo_value"), F.col("kind")),
            "draw_order": F.when(F.col("geo_value") == NATIONAL_GEO_VALUE, 1).otherwise(
                2
            ),
            "value": F.when(is_median, F.col("value")),
            "_lower": F.when(~is_median, F.col("_lower")),
            "_upper": F.when(~is_median, F.col("_upper")),
        }
    ).drop("kind", "_width")


def rt_median_series(rt: DataFrame) -> DataFrame:
    """Return only the median lines of :func:`rt_chart_series`."""
    return rt_chart_series(rt, [MEDIAN]).drop("_lower", "_upper")


def rt_band_series(rt: DataFrame, width: float) -> DataFrame:
    """Return only the 50% or the 95% bands of :func:`rt_chart_series`."""
    return rt_chart_series(rt, [f"{width:.0%} Width"]).drop("value")


def sort_national_first(series: DataFrame) -> DataFrame:
    """Sort Rt panel series for the published table, with the national series first in each panel."""
    return series.orderBy(*NATIONAL_FIRST_ORDER)


def build_panel_list(
    summaries: DataFrame,
    observations: DataFrame,
    report_date: date,
    diseases: Sequence[str] = DISEASES,
) -> DataFrame:
    """Build the report's table of contents: each panel's title, Rt row count and number of observed days."""
    rt = filter_chart_rt(summaries, report_date, diseases)
    is_national = F.col("geo_value") == NATIONAL_GEO_VALUE
    local_counts = (
        rt.filter(~is_national).groupBy(*SERIES_KEY).agg(F.count("*").alias("n_own"))
    )
    national_counts = (
        rt.filter(is_national).groupBy("disease").agg(F.count("*").alias("n_national"))
    )
    day_counts = observations.groupBy(*SERIES_KEY).agg(
        F.count_distinct("reference_date").alias("n_observed_days")
    )
    panels = (
        build_panel_keys(summaries, diseases)
        .join(local_counts, SERIES_KEY, "left")
        .join(day_counts, SERIES_KEY, "left")
        # Safe to broadcast: the national counts have at most one row per listed disease.
        .join(F.broadcast(national_counts), "disease", "left")
        .fillna(0)
    )
    return panels.select(
        "disease",
        "geo_value",
        panel_title(F.col("geo_value"), F.col("disease")).alias("title"),
        (F.col("n_own") + F.col("n_national")).alias("n_rt_rows"),
        "n_observed_days",
    )


def rt_review_rows(runs: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the runs' Rt summaries as stored, excluding forecasts beyond each run's report date."""
    rt = join_run_metadata(summaries.filter(is_variable(RT)), runs, "report_date")
    return rt.filter(F.col("reference_date") <= F.col("report_date")).select(
        "disease",
        "production_date",
        "geo_value",
        "reference_date",
        "value",
        "_lower",
        "_upper",
        "_width",
    )


def build_panel_keys(summaries: DataFrame, diseases: Sequence[str]) -> DataFrame:
    """Return the cross product of locations and diseases."""
    return distinct_places(summaries).withColumn("disease", explode_literals(diseases))


def filter_chart_rt(
    summaries: DataFrame, report_date: date, diseases: Sequence[str]
) -> DataFrame:
    """Filter summaries to the charted Rt rows: those for the given diseases up to the report date."""
    is_charted = (
        is_variable(RT)
        & F.col("disease").isin(*diseases)
        & (F.col("reference_date") <= report_date)
    )
    return summaries.filter(is_charted).select(
        *DAY_KEY, "time", "value", "_lower", "_upper", "_width"
    )


def _filter_to_observed_period(df: DataFrame, observations: DataFrame) -> DataFrame:
    return df.filter(
        F.col("reference_date") <= last_observed_date(observations).scalar()
    )


def _filter_series(
    df: DataFrame, geo_value: str | None, disease: str | None
) -> DataFrame:
    for column, value in (("geo_value", geo_value), ("disease", disease)):
        if value is not None:
            df = df.filter(F.col(column) == value)
    return df
