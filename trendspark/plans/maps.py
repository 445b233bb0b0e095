"""Map tables and spatial queries on trends."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from trendspark.operators import geography
from trendspark.operators.runs import get_latest_weekly_runs
from trendspark.operators.trends import compute_current_trends
from trendspark.plans.week import DEFAULT_WEEK, ReleaseWeek, WeekTables
from trendspark.sources.tables import TableReader


def trend_map_table(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """Build the table for the week's choropleth maps.

    Returns one row per shape and disease, with its location's current growth probability, band and colour. Shapes
    without an estimate are white and labelled Not Estimated.
    """
    tables = WeekTables(spark, data_dir, week)
    trends = compute_current_trends(tables.runs, tables.summaries, tables.samples)
    return geography.build_map_table(tables.shapes, trends)


def population_by_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate population by trend category.

    Returns one row per production date, disease, region and category, with the shape count, population and share
    of the region's population. Rows flagged ``is_total`` roll up all regions.
    """
    tables = TableReader(spark, data_dir)
    latest_runs = get_latest_weekly_runs(tables.metadata)
    trends = compute_current_trends(latest_runs, tables.summaries, tables.samples)
    return geography.population_by_trend(latest_runs, trends, tables.shapes)


def growing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent shapes that are growing or likely growing into outbreak clusters (connected components).

    Returns one row per clustered shape, production date and disease, with the cluster's id (its lowest shape id),
    shape count and population.
    """
    tables = TableReader(spark, data_dir)
    trends = compute_current_trends(
        get_latest_weekly_runs(tables.metadata), tables.summaries, tables.samples
    )
    return geography.growing_clusters(trends, tables.shapes, tables.borders)


def distance_to_growth(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """Compute each shape's distance to the week's nearest Growing shape, as an early warning signal.

    Returns one row per shape and disease, with the shortest path length in border crossings and the nearest
    Growing shape's id. Both are null if none is reachable.
    """
    tables = WeekTables(spark, data_dir, week)
    trends = compute_current_trends(tables.runs, tables.summaries, tables.samples)
    return geography.distance_to_growth(trends, tables.shapes, tables.borders)


def smooth_rt_over_borders(
    spark: SparkSession, data_dir: str, week: ReleaseWeek = DEFAULT_WEEK
) -> DataFrame:
    """Spatially smooth Rt for the day before the report date.

    Returns one row per disease and shape with an estimate. ``rt_smoothed`` is the average of the shape's own median
    and the mean smoothed value of its neighbours, which reduces noise in small locations.
    """
    tables = WeekTables(spark, data_dir, week)
    reference_date = week.report_date - timedelta(days=1)
    return geography.smooth_rt(
        tables.runs, tables.summaries, tables.shapes, tables.borders, reference_date
    )
