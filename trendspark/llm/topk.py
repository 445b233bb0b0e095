"""Exact top-k inner-product search by distributed histogram selection.

The full score matrix is never materialized, shuffled or sorted. For a bounded block of queries, each task scores its
candidates and builds a histogram per query. The merged histograms identify the bin containing the kth score, and each
pass subdivides only that bin until it holds a single value. A final pass keeps the rows at or above that threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.llm.runtime import ship_library, store, store_and_count, write_table
from trendspark.sources.locations import new_temp_folder, scratch_folder

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"

_SCORE_BATCH_SIZE = 1 << 19
_MAX_EXACT_DOUBLE_INT = 2**53
_MAX_SCORE = 2**62


@dataclass(frozen=True)
class _QueryBlock:
    """A block of query vectors, stored as doubles if their inner products stay exact and as integers otherwise."""

    ids: np.ndarray
    vectors: np.ndarray


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with ``floor(scale * x)`` for each component of ``embedding``.

    Embeddings that are null or have a null, NaN or infinite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    block_size: int = 2048,
    bins: int = 512,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product (all, if fewer), breaking ties by smallest id.

    Both inputs need a ``vec_id`` and an integer ``vector``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and
    ``score``. About ``block_size`` queries are broadcast at a time.

    Candidates with the query's own id are excluded, and rows with a null id or vector are dropped. Duplicate rows are
    treated as separate queries or candidates. Shorter vectors are zero-padded. Empty input gives empty output, and
    other columns are ignored. Raises ``ValueError`` if the vector norms are large enough for a score to overflow.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1 and bins at least 2")
    spark = candidates.sparkSession
    ship_library(spark)
    output_dir = new_temp_folder(spark, "neighbours")
    with scratch_folder(spark) as scratch:
        candidates = store(_clean_vectors(candidates), scratch)
        max_norm = candidates.agg(F.max(_norm())).first()[0]
        # Materialize the queries so that monotonically_increasing_id is stable across task retries.
        queries, n_queries = store_and_count(_clean_vectors(queries), scratch)
        n_blocks = math.ceil(n_queries / block_size)
        if max_norm is None or not n_blocks:
            return spark.createDataFrame([], RESULT_SCHEMA)
        # Cluster by block so that reading one block scans only a small range.
        with_block = queries.withColumn(
            "block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), n_blocks)
        )
        queries = store(
            with_block.hint("rebalance", "block").sortWithinPartitions("block"), scratch
        )
        for block_idx in range(n_blocks):
            block = queries.filter(F.col("block") == block_idx).toArrow()
            if block.num_rows:
                queries_bc, bounds = _share(candidates, block, max_norm)
                kth = _find_kth_scores(candidates, queries_bc, bounds, k, bins)
                write_table(
                    _rank_candidates(candidates, queries_bc, kth, k),
                    output_dir / f"block-{block_idx}",
                )
                queries_bc.destroy()
    return (
        spark.read.schema(RESULT_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(output_dir.pattern)
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()


def _norm() -> Column:
    return F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _share(
    candidates: DataFrame, block: pa.Table, max_norm: float
) -> tuple[Broadcast, np.ndarray]:
    """Broadcast a block of queries and bound each query's absolute score by the product of norms (Cauchy-Schwarz)."""
    vector_col = block["vector"].combine_chunks()
    vectors = _to_padded_matrix(
        vector_col, pc.max(pc.list_value_length(vector_col)).as_py(), np.int64
    )
    bounds = np.linalg.norm(vectors, axis=1) * max_norm * (1 + 1e-9) + 1
    if bounds.max() >= _MAX_SCORE:
        raise ValueError(
            "The vectors are too long for 64-bit scores; quantize them with a smaller scale"
        )
    query_matrix = (
        vectors.astype(np.float64) if bounds.max() < _MAX_EXACT_DOUBLE_INT else vectors
    )
    queries_bc = candidates.sparkSession.sparkContext.broadcast(
        _QueryBlock(block["vec_id"].to_numpy(), query_matrix)
    )
    return queries_bc, bounds.astype(np.int64)


def _find_kth_scores(
    candidates: DataFrame, queries: Broadcast, bounds: np.ndarray, k: int, bins: int
) -> np.ndarray:
    """Find each query's kth highest score by histogram refinement, or its lowest if it has fewer than k candidates."""
    low, high = -bounds, bounds.copy()
    by_bin_desc = Window.partitionBy("query").orderBy(F.desc("bin"))
    while (low < high).any():
        width = (high - low) // bins + 1
        histogram_fn = partial(_build_histograms, queries, low, high, width, bins, k)
        totals = (
            candidates.mapInArrow(histogram_fn, "query long, bin long, n long")
            .groupBy("query", "bin")
            .sum("n")
        )
        kth_bins = (
            totals.withColumn(
                "above", F.sum("sum(n)").over(by_bin_desc) - F.col("sum(n)")
            )
            .filter(F.col("above") < k)
            .groupBy("query")
            .agg(F.min("bin").alias("bin"))
            .toArrow()
        )
        bin_idx = np.zeros_like(low)
        bin_idx[kth_bins["query"].to_numpy()] = kth_bins["bin"].to_numpy()
        low = low + bin_idx * width
        high = np.minimum(high, low + width - 1)
    return low


def _build_histograms(
    queries: Broadcast,
    low: np.ndarray,
    high: np.ndarray,
    width: np.ndarray,
    bins: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count one partition's scores per query and bin. An overflow bin holds the scores above ``high``."""
    counts = np.zeros((len(low), bins + 1), np.int64)
    for query_idx, _, score in _score_candidates(low, queries.value, batches):
        bin_idx = np.where(
            score > high[query_idx], bins, (score - low[query_idx]) // width[query_idx]
        )
        np.add.at(counts.reshape(-1), query_idx * (bins + 1) + bin_idx, 1)
    # A bin with k higher scores in this partition alone cannot hold the global kth score, so prune it before shuffling.
    n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero((counts > 0) & (n_above < k))
    yield pa.record_batch(
        {"query": query_idx, "bin": bin_idx, "n": counts[query_idx, bin_idx]}
    )


def _rank_candidates(
    candidates: DataFrame, queries: Broadcast, kth: np.ndarray, k: int
) -> DataFrame:
    top_candidates = candidates.mapInArrow(
        partial(_filter_by_kth_score, queries, kth, k),
        "query long, query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return top_candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _filter_by_kth_score(
    queries: Broadcast, kth: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's top k rows per query at or above the kth score, breaking ties by smallest id."""
    top_rows = np.empty((3, 0), np.int64)
    for matches in _score_candidates(kth, queries.value, batches):
        top_rows = np.concatenate([top_rows, np.stack(matches)], axis=1)
        top_rows = top_rows[:, np.lexsort((top_rows[1], -top_rows[2], top_rows[0]))]
        top_rows = top_rows[
            :,
            np.arange(top_rows.shape[1]) - np.searchsorted(top_rows[0], top_rows[0])
            < k,
        ]
    query_idx, vec_id, score = top_rows
    yield pa.record_batch(
        {
            "query": query_idx,
            "query_id": queries.value.ids[query_idx],
            "vec_id": vec_id,
            "score": score,
        }
    )


def _score_candidates(
    min_scores: np.ndarray, queries: _QueryBlock, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Score candidates in tiles, yielding query indices, candidate ids and scores at or above ``min_scores``."""
    tile_size = max(1, _SCORE_BATCH_SIZE // len(min_scores))
    for batch in batches:
        for start in range(0, batch.num_rows, tile_size):
            rows = batch.slice(start, tile_size)
            ids = rows["vec_id"].to_numpy()
            scores = (
                queries.vectors
                @ _to_padded_matrix(
                    rows["vector"], queries.vectors.shape[1], queries.vectors.dtype
                ).T
            )
            mask = (scores >= min_scores[:, None]) & (queries.ids[:, None] != ids)
            query_idx, row_idx = np.nonzero(mask)
            yield query_idx, ids[row_idx], scores[mask].astype(np.int64)


def _to_padded_matrix(
    vectors: pa.ListArray, n_dims: int, dtype: np.dtype
) -> np.ndarray:
    """Stack vectors as zero-padded rows. Components past ``n_dims`` are truncated, as they would only multiply zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(n_dims, lengths.max())), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :n_dims]
