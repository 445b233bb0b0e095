"""Distributed connected components using iterative graph contraction."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.runtime import ship_library, store, store_and_count
from trendspark.operators.kernels import lowest_connected
from trendspark.sources.locations import Location


def component_labels(
    edges: DataFrame, scratch: Location, links_at_once: int = 1 << 18
) -> DataFrame:
    """Map each ``node`` in the integer edge list (``a``, ``b``) to a ``label``: its component's representative node.

    In each iteration, tasks find local components in batches of ``links_at_once`` edges. Every node is then merged into
    the lowest-ranked node that any task connects it to, using a new pseudo-random ranking. Regardless of partitioning,
    this removes a constant fraction of the nodes even from a long chain, and high-degree nodes cause no task skew.
    Self-loops and edges with a null endpoint are ignored.
    """
    ship_library(edges.sparkSession)
    mappings = []
    edges, n_edges = store_and_count(
        edges.select("a", "b").where(F.col("a") != F.col("b")), scratch
    )
    while n_edges:
        label_partition = partial(_label_local_components, len(mappings), links_at_once)
        local_labels = edges.toDF("id", "neighbor_id").mapInPandas(
            label_partition, "node long, label long, rank long"
        )
        mappings.append(
            store(
                local_labels.groupBy("node").agg(
                    F.min_by("label", "rank").alias("label")
                ),
                scratch,
            )
        )
        for end in "ab":
            edges = (
                edges.join(mappings[-1].toDF(end, "label"), end)
                .drop(end)
                .withColumnRenamed("label", end)
            )
        cross_edges = edges.where(F.col("a") != F.col("b")).select(
            F.least("a", "b"), F.greatest("a", "b")
        )
        edges, n_edges = store_and_count(cross_edges.toDF("a", "b").distinct(), scratch)
    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("label", "final"), "label", "left")
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return labels


def _label_local_components(
    seed: int, links_at_once: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Within each batch of edges, label every node with the lowest-``rank`` node connected to it."""
    for edges in _rebatch(batches, links_at_once):
        nodes = lowest_connected(edges)
        rank = pd.util.hash_array(
            pd.util.hash_array(nodes["id"].to_numpy()) + np.uint64(seed)
        )
        nodes = nodes.assign(rank=rank.view(np.int64)).sort_values("rank")
        representatives = nodes.groupby("root")[["id", "rank"]].transform("first")
        yield pd.DataFrame(
            {
                "node": nodes["id"],
                "label": representatives["id"],
                "rank": representatives["rank"],
            }
        )


def _rebatch(
    batches: Iterator[pd.DataFrame], batch_size: int
) -> Iterator[pd.DataFrame]:
    """Regroup rows into batches of ``batch_size``. The last batch may be smaller."""
    buffer = None
    for batch in batches:
        buffer = pd.concat([buffer, batch], ignore_index=True)
        while len(buffer) > batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer is not None:
        yield buffer
