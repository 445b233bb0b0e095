"""Connected components, shortest paths and smoothing on many undirected graphs at once.

``keys`` identify the graph that a row belongs to, and edges are distinct ``id``, ``neighbor_id`` pairs stored in
both directions. Geographic graphs have a large diameter, so advancing one hop per Spark job would take thousands
of jobs. Instead, edges are partitioned into blocks of bounded size. Each task runs its block to local convergence,
and blocks exchange results through a shuffle until nothing changes (Tian et al., "From think like a vertex to
think like a graph", 2013). A very high-degree node simply spans several blocks.
"""

import math
from collections.abc import Callable, Sequence
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.functions.numbers import finite_or_null, total
from trendspark.operators import kernels
from trendspark.operators.joins import prepare_lookup, broadcast_if_small
from trendspark.settings import BLOCK_EDGES
from trendspark.sources.locations import Location, materialize_in, scratch_folder

Kernel = Callable[..., pd.DataFrame]

# Above this fraction of cross-block edges, ids are a poor proxy for spatial locality.
_MAX_SHARE_LEAVING = 0.25


class _Blocks:
    """Edges range-partitioned by ``id``, which co-locates shapes with nearby ids."""

    def __init__(
        self,
        edges: DataFrame,
        keys: Sequence[str],
        cut_by: Sequence[Column | str] = ("id", "neighbor_id"),
    ):
        self.keys = list(keys)
        self.block_key = [*keys, "block"]
        edges = materialize(edges)
        self.count = math.ceil(edges.count() / BLOCK_EDGES.of(edges.sparkSession))
        if self.count > 1:
            partitioned = edges.repartitionByRange(self.count, *keys, *cut_by)
            self.edges = materialize(
                partitioned.withColumn("block", F.spark_partition_id())
            )
        else:
            self.edges = edges.withColumn("block", F.lit(0))

    def compacted(self) -> "_Blocks":
        """Return these blocks if few edges cross between them; otherwise repartition by graph connectivity."""
        if self.count <= 1:
            return self
        id_ranges = self.edges.groupBy(*self.block_key).agg(
            F.min("id").alias("first_id"), F.max("id").alias("last_id")
        )
        is_cut_edge = ~F.col("neighbor_id").between(F.col("first_id"), F.col("last_id"))
        edge_cut_ratio = (
            self.edges.join(prepare_lookup(id_ranges), self.block_key)
            .agg(F.avg(is_cut_edge.cast("int")))
            .first()[0]
        )
        if edge_cut_ratio <= _MAX_SHARE_LEAVING:
            return self
        edges = self.edges.drop("block")
        degrees = edges.groupBy(*self.keys, "id").agg(F.count("*").alias("n_edges"))
        with scratch_folder(edges.sparkSession) as scratch:
            assigned_edges = edges.join(
                _partition_graph(edges, degrees, self.keys, scratch), [*self.keys, "id"]
            )
        fallback_key = F.when(F.col("piece").isNull(), F.struct("id", "neighbor_id"))
        return _Blocks(assigned_edges, self.keys, cut_by=["piece", fallback_key])

    @cached_property
    def _members(self) -> DataFrame:
        return materialize(self.edges.select(*self.keys, "id", "block").distinct())

    def apply(self, kernel: Kernel, output_schema: str) -> DataFrame:
        """Run ``kernel(edges)`` on every block. The kernel's result must match ``output_schema``."""
        grouped = self.edges.select(*self.block_key, "id", "neighbor_id").groupBy(
            *self.block_key
        )
        return grouped.applyInPandas(
            kernels.wrap_block_kernel(kernel, self.keys), self._schema(output_schema)
        )

    def apply_to_nodes(
        self, kernel: Kernel, nodes: DataFrame, output_schema: str
    ) -> DataFrame:
        """Run ``kernel(edges, nodes)`` on the blocks that contain an outgoing edge of any of ``nodes``."""
        edges = self.edges.select(*self.block_key, "id", "neighbor_id")
        if self.count > 1:
            block_nodes = nodes.join(self._members, [*self.keys, "id"])
            edges = edges.join(
                prepare_lookup(block_nodes.select("block").distinct()),
                "block",
                "left_semi",
            )
        else:
            block_nodes = nodes.withColumn("block", F.lit(0))
        # Both sides derive from the edges, so re-alias the columns to avoid ambiguous references in cogroup.
        block_nodes = block_nodes.toDF(*block_nodes.columns)
        cogrouped = edges.groupBy(*self.block_key).cogroup(
            block_nodes.groupBy(*self.block_key)
        )
        return cogrouped.applyInPandas(
            kernels.on_edges_and_nodes(kernel, self.keys), self._schema(output_schema)
        )

    def _schema(self, output_schema: str) -> str:
        return ", ".join(
            [
                *[
                    f"{name} {dtype}"
                    for name, dtype in self.edges.select(*self.keys).dtypes
                ],
                output_schema,
            ]
        )


def _partition_graph(
    edges: DataFrame,
    node_sizes: DataFrame,
    keys: list[str],
    scratch: Location,
    level: int = 0,
) -> DataFrame:
    """Assign each node a ``piece``: its coarsest enclosing area that fits in a block, or null if none fits.

    Each node is merged into the area of the lowest-hash node among itself and its neighbours. This roughly halves
    even a path graph, so recursive coarsening takes a logarithmic number of levels. ``node_sizes`` holds the
    ``n_edges`` that each node represents.
    """
    node_key = [*keys, "id"]
    area_key = [*keys, "area"]
    candidates = edges.select(
        *node_key, F.explode(F.array("id", "neighbor_id")).alias("area")
    )
    min_hash_area = F.min_by("area", F.xxhash64(F.lit(level), "area")).alias("area")
    areas = materialize_in(
        scratch,
        candidates.groupBy(*node_key).agg(min_hash_area).join(node_sizes, node_key),
    )
    area_sizes = areas.groupBy(*area_key).agg(F.sum("n_edges").alias("n_edges"))
    fits_in_block = F.col("n_edges") <= BLOCK_EDGES.of(edges.sparkSession)
    partitions = area_sizes.select(
        *area_key,
        F.when(fits_in_block, F.struct(F.lit(level).alias("level"), "area")).alias(
            "piece"
        ),
    )

    neighbor_areas = areas.select(*node_key, "area").toDF(
        *keys, "neighbor_id", "far_area"
    )
    cut_edges = (
        edges.join(areas, node_key)
        .join(neighbor_areas, [*keys, "neighbor_id"])
        .where("area != far_area")
    )
    coarse_edges = materialize_in(
        scratch,
        cut_edges.select(*area_key, "far_area")
        .distinct()
        .toDF(*node_key, "neighbor_id"),
    )
    if not coarse_edges.isEmpty():
        coarse_partitions = _partition_graph(
            coarse_edges,
            area_sizes.toDF(*node_key, "n_edges"),
            keys,
            scratch,
            level + 1,
        )
        partitions = partitions.join(
            coarse_partitions.toDF(*area_key, "wider"), area_key, "left"
        )
        partitions = partitions.withColumn("piece", F.coalesce("wider", "piece"))
    return materialize(areas.join(partitions, area_key).select(*node_key, "piece"))


def to_symmetric_edges(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each pair as an edge in both directions, dropping duplicates and self-loops."""
    forward = F.struct("id", "neighbor_id")
    backward = F.struct(
        F.col("neighbor_id").alias("id"), F.col("id").alias("neighbor_id")
    )
    valid_pairs = pairs.where(F.col("id") != F.col("neighbor_id"))
    return valid_pairs.select(*keys, F.inline(F.array(forward, backward))).distinct()


def get_induced_edges(
    nodes: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each graph, return the edges from a shared edge list that have both endpoints among its nodes."""
    members = nodes.select(*keys, "id")
    neighbors = members.withColumnRenamed("id", "neighbor_id")
    return members.join(edges, "id").join(
        neighbors, [*keys, "neighbor_id"], "left_semi"
    )


def connected_components(
    nodes: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``component``, the minimum id in each node's connected component.

    Each iteration contracts every block-local component to one node, then repeats on the much smaller graph.
    """
    node_key = [*keys, "id"]
    labelled = nodes.withColumn("component", F.col("id"))
    with scratch_folder(nodes.sparkSession) as scratch:
        while (blocks := _Blocks(edges, keys)).count:
            roots = blocks.apply(kernels.lowest_connected, "id bigint, root bigint")
            roots = roots if blocks.count == 1 else materialize_in(scratch, roots)
            min_roots = roots.groupBy(*node_key).agg(F.min("root").alias("lowest"))
            labelled = (
                labelled.join(
                    min_roots.withColumnRenamed("id", "component"),
                    [*keys, "component"],
                    "left",
                )
                .withColumn("component", F.coalesce("lowest", "component"))
                .drop("lowest")
            )
            if blocks.count == 1:
                break
            labelled = materialize(labelled)
            root_pairs = roots.join(min_roots, node_key).select(*keys, "root", "lowest")
            edges = to_symmetric_edges(
                root_pairs.toDF(*keys, "id", "neighbor_id"), keys
            )
    return labelled


def find_nearest_source(
    sources: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each reachable node's nearest source and distance in ``hops``, breaking ties by lowest ``source_id``.

    Each iteration shuffles and writes only the nodes in the blocks it traverses. Improved paths are appended
    to a log, which is reduced once at the end.
    """
    node_key = [*keys, "id"]
    spark = sources.sparkSession
    blocks = _Blocks(edges, keys).compacted()

    def run_bfs(seeds: DataFrame) -> DataFrame:
        return blocks.apply_to_nodes(
            kernels.walk_from_seeds, seeds, "id bigint, hops int, source_id bigint"
        )

    def select_shortest(paths: DataFrame, *tiebreak_cols: str) -> DataFrame:
        shortest = F.min(F.struct("hops", "source_id", *tiebreak_cols)).alias("best")
        return paths.groupBy(*node_key).agg(shortest).select(*node_key, "best.*")

    frontier = materialize(
        sources.select(
            *node_key, F.lit(0).alias("hops"), F.col("id").alias("source_id")
        )
    )
    if blocks.count <= 1:
        return select_shortest(frontier.unionByName(run_bfs(frontier)))
    with scratch_folder(spark) as log_dir:
        while True:
            frontier.write.mode("append").parquet(log_dir.uri)
            logged_paths = spark.read.schema(frontier.schema).parquet(log_dir.pattern)
            if frontier.isEmpty():
                return materialize(select_shortest(logged_paths))
            candidates = materialize(
                run_bfs(frontier).withColumn("is_new", F.lit(True))
            )
            known_paths = logged_paths.join(
                broadcast_if_small(candidates.select(*node_key)), node_key, "left_semi"
            )
            shortest_paths = select_shortest(
                candidates.unionByName(known_paths.withColumn("is_new", F.lit(False))),
                "is_new",
            )
            frontier = materialize(shortest_paths.where("is_new").drop("is_new"))


def blend_with_neighbours(
    nodes: DataFrame,
    edges: DataFrame,
    keys: Sequence[str],
    value_col: str,
    pull: float = 0.5,
    tolerance: float = 1e-13,
) -> DataFrame:
    """Add ``n_neighbors`` and ``blended``, defined as ``(1 - pull) * value + pull * mean(neighbours' blended)``.

    An update to a node changes its neighbours by at most ``pull`` times as much, so updates decay
    geometrically. Propagating them until they fall below ``tolerance`` converges to the unique solution.
    Here ``edges`` is shared by all graphs and has no ``keys`` columns.
    """
    if not 0 <= pull < 1:
        raise ValueError("pull must be at least 0 and below 1")
    node_key = [*keys, "id"]
    nodes = materialize(nodes)
    neighbors = nodes.select(
        *keys, F.col("id").alias("neighbor_id"), F.col(value_col).alias("far_value")
    )
    edge_values = nodes.join(edges, "id").join(neighbors, [*keys, "neighbor_id"])
    blocks = _Blocks(
        edge_values.select(
            *node_key,
            "neighbor_id",
            (F.col("far_value") - F.col(value_col)).alias("gap"),
        ),
        keys,
    )

    initial_delta = pull * F.avg("gap")
    state = blocks.edges.groupBy(*node_key).agg(
        F.count("*").alias("n_neighbors"),
        initial_delta.alias("shift"),
        initial_delta.alias("pending"),
    )
    propagate = kernels.make_propagation_kernel(pull, tolerance / 100)
    neighbor_weight = pull / F.max("n_neighbors")
    while True:
        received = blocks.apply_to_nodes(
            propagate, state, "id bigint, settled double, waiting double"
        )
        state = (
            state.unionByName(received, allowMissingColumns=True)
            .groupBy(*node_key)
            .agg(
                F.max("n_neighbors").alias("n_neighbors"),
                (
                    F.max("shift")
                    + neighbor_weight * (total("settled") + total("waiting"))
                ).alias("shift"),
                (neighbor_weight * total("waiting")).alias("pending"),
            )
        )
        if blocks.count <= 1:
            break
        state = materialize(state)
        if state.where(F.abs(finite_or_null("pending")) > tolerance).isEmpty():
            break
    nodes_with_state = nodes.join(state, node_key, "left").fillna(
        0, ["n_neighbors", "shift"]
    )
    return nodes_with_state.select(
        *nodes.columns,
        "n_neighbors",
        (F.col(value_col) + F.col("shift")).alias("blended"),
    )
