"""Spatial analysis of trends. A location may have several shapes, and a shape may have no location."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.functions.numbers import total
from trendspark.functions.rules import explode_literals
from trendspark.operators import graph
from trendspark.operators.estimates import median_curves
from trendspark.operators.joins import prepare_lookup
from trendspark.operators.trends import assign_band
from trendspark.vocabulary import (
    DISEASES,
    GROWING,
    LIKELY_GROWING,
    NOT_ESTIMATED,
    SERIES_KEY,
)

RELEASE_KEY = ["production_date", "disease"]


def build_map_table(
    shapes: DataFrame, trends: DataFrame, diseases: Sequence[str] = DISEASES
) -> DataFrame:
    """Return the trend band and colour for every shape and disease, given one release's current trends."""
    shape_diseases = shapes.select(
        "id", "geo_value", explode_literals(diseases).alias("disease")
    )
    banded = assign_band(
        shape_diseases.join(trends.select(*SERIES_KEY, "p_growing"), SERIES_KEY, "left")
    )
    filled = banded.fillna({"cat": NOT_ESTIMATED.cat, "hex": NOT_ESTIMATED.hex})
    return filled.select(
        "id", "disease", "geo_value", "p_growing", "cat", "hex", "upper_threshold"
    )


def population_by_trend(
    runs: DataFrame, trends: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Aggregate shape counts and population per release, disease and trend category, by region and in total.

    The baseline counts each whole region as not estimated. Each shape with a trend is subtracted from the baseline
    and added to its own category, which avoids replicating shapes without an estimate for every release.
    """
    population = F.col("population")
    increment = F.struct(
        F.col("five_cat_p_growing").alias("category"),
        F.lit(1).alias("n_shapes"),
        population,
    )
    decrement = F.struct(
        F.lit(NOT_ESTIMATED.cat).alias("category"),
        F.lit(-1).alias("n_shapes"),
        (-population).alias("population"),
    )
    deltas = trends.join(shapes, "geo_value").select(
        *RELEASE_KEY, "region_code", F.inline(F.array(increment, decrement))
    )

    # The set has one entry per production date and disease, regardless of the number of locations.
    releases = runs.agg(F.collect_set(F.struct(*RELEASE_KEY))).scalar()
    regions = shapes.groupBy("region_code").agg(
        F.count("*").alias("n_shapes"), total(population).alias("population")
    )
    baseline = regions.withColumn("releases", releases).select(
        F.inline("releases"),
        "region_code",
        F.lit(NOT_ESTIMATED.cat).alias("category"),
        "n_shapes",
        "population",
    )

    area_key = [*RELEASE_KEY, "is_total", "region_code"]
    category_totals = (
        baseline.unionByName(deltas)
        .withColumn("is_total", explode_literals([False, True]))
        .withColumn("region_code", F.when(~F.col("is_total"), F.col("region_code")))
        .groupBy(*area_key, "category")
        .agg(
            total("n_shapes").alias("n_shapes"), total("population").alias("population")
        )
        .filter(F.col("n_shapes") > 0)
    )
    return category_totals.withColumn(
        "share",
        F.try_divide(population, F.sum(population).over(Window.partitionBy(*area_key))),
    )


def growing_clusters(
    trends: DataFrame,
    shapes: DataFrame,
    borders: DataFrame,
    threshold: float = LIKELY_GROWING.lower_threshold,
) -> DataFrame:
    """Find clusters of contiguous shapes whose growth probability exceeds ``threshold``, per release and disease."""
    growing = trends.filter(F.col("p_growing") > threshold).join(shapes, "geo_value")
    nodes = materialize(growing.select(*RELEASE_KEY, "id", "population"))
    edges = graph.get_induced_edges(
        nodes, graph.to_symmetric_edges(borders), RELEASE_KEY
    )
    members = graph.connected_components(nodes, edges, RELEASE_KEY)
    members = materialize(members.withColumnRenamed("component", "cluster_id"))
    cluster_key = [*RELEASE_KEY, "cluster_id"]
    cluster_sizes = members.groupBy(*cluster_key).agg(
        F.count("*").alias("n_shapes"), total("population").alias("cluster_population")
    )
    members_with_sizes = members.join(prepare_lookup(cluster_sizes), cluster_key)
    return members_with_sizes.select(
        *RELEASE_KEY, "id", "cluster_id", "n_shapes", "cluster_population"
    )


def distance_to_growth(
    trends: DataFrame,
    shapes: DataFrame,
    borders: DataFrame,
    threshold: float = GROWING.lower_threshold,
    diseases: Sequence[str] = DISEASES,
) -> DataFrame:
    """Return the hop count from each shape to the nearest growing shape in one release, or null if none is reachable."""
    nodes = shapes.select(
        "id", "geo_value", explode_literals(diseases).alias("disease")
    )
    sources = nodes.join(
        trends.filter(F.col("p_growing") > threshold), SERIES_KEY, "left_semi"
    )
    edges = graph.get_induced_edges(
        nodes, graph.to_symmetric_edges(borders), ["disease"]
    )
    distances = graph.find_nearest_source(sources, edges, ["disease"])
    return nodes.join(distances, ["disease", "id"], "left").select(
        "disease", "id", "hops", "source_id"
    )


def smooth_rt(
    runs: DataFrame,
    summaries: DataFrame,
    shapes: DataFrame,
    borders: DataFrame,
    day: date,
) -> DataFrame:
    """Smooth one release's Rt on ``day`` by averaging each shape's value with the mean of its smoothed neighbours."""
    medians = median_curves(runs, summaries.filter(F.col("reference_date") == day))
    nodes = medians.join(shapes, "geo_value").select("disease", "id", "rt_median")
    smoothed = graph.blend_with_neighbours(
        nodes, graph.to_symmetric_edges(borders), ["disease"], "rt_median"
    )
    return smoothed.withColumnRenamed("blended", "rt_smoothed")
