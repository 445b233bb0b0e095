"""Python kernels that run inside Spark tasks, each on a batch or block of bounded size."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def weight_before(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Yield the exclusive prefix sum of weights within each group. The partition must be sorted by group."""
    last_group, running_total = None, 0
    for groups, weights in batches:
        groups = groups.to_numpy()
        weights = weights.to_numpy()
        prefix_sums = running_total + np.cumsum(weights) - weights
        is_group_start = np.append(groups[0] != last_group, groups[1:] != groups[:-1])
        prefix_sums -= np.maximum.accumulate(np.where(is_group_start, prefix_sums, 0))
        last_group = groups[-1]
        running_total = prefix_sums[-1] + weights[-1]
        yield pa.array(prefix_sums)


def values_of_key(values: pa.Array, *keys: pa.Array) -> pa.Array:
    """Collect each key's values within a batch into a list on that key's first row. Other rows get null."""
    key_cols = {f"key_{i}": key for i, key in enumerate(keys)}
    table = pa.table({**key_cols, "value": values, "row": np.arange(len(values))})
    groups = table.group_by(list(key_cols), use_threads=False).aggregate(
        [("value", "list"), ("row", "min")]
    )
    return (
        groups["value_list"]
        .take(pc.index_in(table["row"], groups["row_min"]))
        .combine_chunks()
    )


def wrap_block_kernel(kernel, keys):
    """Wrap a block kernel for ``applyInPandas``, adding the graph's key columns to its output."""
    return lambda key, edges: kernel(edges).assign(**dict(zip(keys, key)))


def on_edges_and_nodes(kernel, keys):
    """Wrap a block kernel for ``cogroup``. This needs a separate wrapper because Spark inspects the parameter count."""
    return lambda key, edges, nodes: kernel(edges, nodes).assign(**dict(zip(keys, key)))


def lowest_connected(edges: pd.DataFrame) -> pd.DataFrame:
    """Label each node with the minimum id in its block-local connected component."""
    ids, endpoints = np.unique(
        edges[["id", "neighbor_id"]].to_numpy(), return_inverse=True
    )
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(ids))
    while len(endpoints):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return pd.DataFrame({"id": ids, "root": ids[root]})


def walk_from_seeds(edges: pd.DataFrame, seeds: pd.DataFrame) -> pd.DataFrame:
    """Return the minimum ``hops`` from the seeds to each reachable node in a block, breaking ties by lowest ``source_id``.

    Uses a level-synchronous, multi-source BFS. Each seed enters the frontier when the level reaches its own ``hops``.
    """
    ids, node_indices = np.unique(
        np.concatenate([edges["id"], edges["neighbor_id"], seeds["id"]]),
        return_inverse=True,
    )
    tails, heads, seed_nodes = np.split(node_indices, [len(edges), 2 * len(edges)])
    heads = heads[np.argsort(tails)]
    degree = np.bincount(tails, minlength=len(ids))
    end_offsets = np.cumsum(degree)
    pending_seeds = np.stack([seeds["hops"], seed_nodes, seeds["source_id"]])[
        :, np.argsort(seeds["hops"].to_numpy())
    ]
    hops = np.full(len(ids), -1)
    nearest_source = np.full(len(ids), np.iinfo(np.int64).max)
    nodes = sources = np.empty(0, np.int64)
    level = 0
    while len(nodes) or pending_seeds.size:
        level = level + 1 if len(nodes) else pending_seeds[0, 0]
        if pending_seeds.size and pending_seeds[0, 0] == level:
            level_seeds, pending_seeds = np.hsplit(
                pending_seeds, [np.searchsorted(pending_seeds[0], level, "right")]
            )
            nodes = np.append(nodes, level_seeds[1])
            sources = np.append(sources, level_seeds[2])
        is_unvisited = hops[nodes] < 0
        np.minimum.at(nearest_source, nodes[is_unvisited], sources[is_unvisited])
        frontier = np.unique(nodes[is_unvisited])
        hops[frontier], fanout = level, degree[frontier]
        nodes = heads[
            np.repeat(end_offsets[frontier] - np.cumsum(fanout), fanout)
            + np.arange(fanout.sum())
        ]
        sources = np.repeat(nearest_source[frontier], fanout)
    return pd.DataFrame({"id": ids, "hops": hops, "source_id": nearest_source})[
        hops >= 0
    ]


def make_propagation_kernel(pull: float, tolerance: float):
    """Build a kernel that propagates pending node updates through a block until they are within ``tolerance``.

    Interior nodes, whose edges all lie in the block, forward incoming updates immediately and report them as
    ``settled``. Boundary nodes report them as ``waiting``.
    """

    def propagate(edges: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        ids, endpoints = np.unique(
            edges[["id", "neighbor_id"]].to_numpy(), return_inverse=True
        )
        sender, receiver = endpoints.reshape(-1, 2).T
        node_state = nodes.set_index("id")[["pending", "n_neighbors"]].reindex(
            ids, fill_value=0
        )
        degree = node_state["n_neighbors"].to_numpy()
        is_interior = (degree > 0) & (degree == np.bincount(sender, minlength=len(ids)))
        neighbor_weight = np.where(is_interior, pull / np.maximum(degree, 1), 0.0)
        pending = node_state["pending"].to_numpy()
        received = np.zeros(len(ids))
        while tolerance < np.abs(pending).max() < np.inf:
            incoming = np.bincount(receiver, pending[sender], minlength=len(ids))
            received += incoming
            pending = incoming * neighbor_weight
        return pd.DataFrame(
            {
                "id": ids,
                "settled": received * is_interior,
                "waiting": received * ~is_interior,
            }
        )

    return propagate
