"""Top-k document retrieval within a shard using Block-Max MaxScore.

Once the heap is full, its lowest score is the threshold that later documents must exceed. Posting lists whose combined
maximum impacts cannot exceed it are non-essential, and only the essential lists generate candidates. Candidates are
then pruned using the maxima of the non-essential blocks that they fall in, and a block is decompressed only for a
candidate that can still reach the top k. Documents are processed in windows so that every step is vectorized.

Shards that are searched sequentially share one heap, so each starts from the threshold reached by the previous ones.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa

from trendspark.llm.arrays import (
    as_bytes,
    flatten_texts,
    lengths_to_offsets,
    parents,
    ranges,
)
from trendspark.llm.postings import (
    BLOCK_POSTINGS,
    DOCUMENTS_ROW,
    rescale_max_impacts,
    decode_varints,
    impact,
)

# Windows start small to establish a threshold early, then grow by this factor.
_WINDOW_GROWTH = 4
# The window size is capped so that (documents x non-essential lists) stays below this limit.
_BOUNDS_PER_BATCH = 1 << 20
# Non-essential lists are scored in this many steps, with candidates pruned before each.
_STEPS = 3


class ShardSearch:
    """Top-k search over a shard's rows, which need only include the query terms and the document metadata row.

    ``compute_norms`` maps document lengths to their corpus-wide length norms.
    """

    def __init__(
        self, rows: pa.Table, compute_norms: Callable[[np.ndarray], np.ndarray]
    ):
        self._list_of = {
            term: row_idx
            for row_idx, term in enumerate(as_bytes(rows["term"].combine_chunks()))
        }
        documents_row_idx = self._list_of[DOCUMENTS_ROW]
        self.doc_ids = rows["doc_ids"][documents_row_idx].values
        lengths = rows["lengths"][documents_row_idx].values.to_numpy()
        self._norms = compute_norms(lengths)

        blocks = rows["blocks"].combine_chunks()
        self._list = parents(blocks)
        last_docs, max_impacts, self._n_bytes = (
            field.to_numpy().astype(np.int64) for field in blocks.flatten().flatten()
        )
        self._maximum = rescale_max_impacts(max_impacts, lengths, self._norms)
        self._data, self._offsets = flatten_texts(rows["postings"].combine_chunks())[
            0
        ], lengths_to_offsets(self._n_bytes)
        self._first_block = np.searchsorted(self._list, np.arange(len(rows) + 1))
        block_positions = np.arange(len(last_docs)) - self._first_block[self._list]
        self._n_postings = np.minimum(
            rows["df"].to_numpy()[self._list] - block_positions * BLOCK_POSTINGS,
            BLOCK_POSTINGS,
        )
        self._base = np.where(block_positions > 0, np.roll(last_docs, 1), 0)
        self._block_keys = self._list << 32 | last_docs
        self._list_maximum = np.zeros(len(rows), np.int64)
        np.maximum.at(self._list_maximum, self._list, self._maximum)
        self.n_decompressed = 0

    def best(
        self, query: Mapping[bytes, int], k: int, floor: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` documents scoring above ``floor``.

        ``query`` maps terms to weights. Ties are broken by the lowest document index.
        """
        matched_terms = [
            (self._list_of[term], weight)
            for term, weight in query.items()
            if term in self._list_of
        ]
        list_ids, weights = np.array(matched_terms, np.int64).reshape(-1, 2).T
        max_score_order = np.argsort(weights * self._list_maximum[list_ids])
        list_ids = list_ids[max_score_order]
        weights = weights[max_score_order]
        cumulative_bounds = np.cumsum(weights * self._list_maximum[list_ids])

        heap = np.empty((2, 0), np.int64)
        threshold = floor
        start = 0
        window_size = len(self._norms) if floor else max(BLOCK_POSTINGS, 2 * k)
        while start < len(self._norms) and (
            first_essential := np.searchsorted(cumulative_bounds, threshold, "right")
        ) < len(list_ids):
            window_size = min(
                window_size,
                len(self._norms),
                max(_BOUNDS_PER_BATCH // (first_essential + 1), 1),
            )
            partial_results = self._propose(
                list_ids[first_essential:],
                weights[first_essential:],
                start,
                start + window_size,
            )
            heap = np.hstack(
                [
                    heap,
                    self._complete(
                        *partial_results,
                        list_ids[:first_essential],
                        weights[:first_essential],
                        threshold,
                    ),
                ]
            )
            heap = heap[:, np.lexsort((heap[0], -heap[1]))[:k]]
            threshold = heap[1, -1] if heap.shape[1] == k else floor
            start = start + window_size
            window_size = window_size * _WINDOW_GROWTH
        return heap[0], heap[1]

    def _propose(
        self, list_ids: np.ndarray, weights: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a window's candidate documents and their partial scores from the essential lists."""
        first_blocks = self._block_at(list_ids, start)
        n_blocks = (
            np.minimum(
                self._block_at(list_ids, end - 1) + 1, self._first_block[list_ids + 1]
            )
            - first_blocks
        )
        doc_indices, contributions = self._decompress(
            ranges(first_blocks, n_blocks), np.repeat(weights, n_blocks)
        )
        in_window = (start <= doc_indices) & (doc_indices < end)
        scores = np.zeros(end - start, np.int64)
        np.add.at(scores, doc_indices[in_window] - start, contributions[in_window])
        candidate_offsets = np.flatnonzero(scores)
        return candidate_offsets + start, scores[candidate_offsets]

    def _complete(
        self,
        candidates: np.ndarray,
        scores: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """Score non-essential lists, highest bound first, and stack candidates above the threshold with full scores."""
        blocks = self._block_at(list_ids[:, None], candidates)
        in_list = blocks < self._first_block[list_ids + 1, None]
        bounds = weights[:, None] * self._maximum.take(blocks, mode="clip") * in_list
        step = max(-(-len(list_ids) // _STEPS), 1)
        for end in range(len(list_ids), 0, -step):
            is_competitive = scores + bounds[:end].sum(axis=0) > threshold
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
            blocks = blocks[:, is_competitive]
            bounds = bounds[:, is_competitive]
            if not len(candidates):
                break
            batch = slice(max(end - step, 0), end)
            required_blocks = np.unique(blocks[batch][bounds[batch] > 0])
            list_order = np.argsort(list_ids[batch])
            block_weights = weights[batch][
                list_order[
                    np.searchsorted(
                        list_ids[batch], self._list[required_blocks], sorter=list_order
                    )
                ]
            ]
            doc_indices, contributions = self._decompress(
                required_blocks, block_weights
            )
            positions = np.searchsorted(candidates, doc_indices)
            is_candidate = candidates.take(positions, mode="clip") == doc_indices
            np.add.at(scores, positions[is_candidate], contributions[is_candidate])
        return np.stack([candidates, scores])[:, scores > threshold]

    def _block_at(self, list_ids: np.ndarray, doc_idx: np.ndarray | int) -> np.ndarray:
        """Return the block of each posting list that would contain the document, or one past the list's last block."""
        return np.searchsorted(self._block_keys, list_ids << 32 | doc_idx)

    def _decompress(
        self, blocks: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode blocks into document indices and per-posting score contributions, scaled by each block's weight."""
        self.n_decompressed += len(blocks)
        gaps, tf = (
            decode_varints(
                self._data[ranges(self._offsets[blocks], self._n_bytes[blocks])]
            )
            .reshape(-1, 2)
            .T
        )
        n_postings = self._n_postings[blocks]
        cumulative_gaps = lengths_to_offsets(gaps)
        doc_indices = cumulative_gaps[1:] + np.repeat(
            self._base[blocks] - cumulative_gaps[lengths_to_offsets(n_postings)[:-1]],
            n_postings,
        )
        return doc_indices, np.repeat(weights, n_postings) * impact(
            tf, self._norms[doc_indices]
        )


def top_k_across_shards(
    shards: Iterable[ShardSearch], queries: Sequence[Mapping[bytes, int]], k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` documents across the shards as ``item`` (query index), ``doc_id`` and ``score``.

    Ties are broken by ascending id with nulls last, regardless of shard order.
    """
    # Heap rows are the sort keys, from least to most significant: document id, null flag and negated score.
    empty_heap = np.empty((3, 0), np.int64)
    heaps = [empty_heap] * len(queries)
    for shard in shards:
        id_keys = np.stack([shard.doc_ids.fill_null(0), shard.doc_ids.is_null()])
        for query_idx, (query, heap) in enumerate(zip(queries, heaps)):
            # Lower the floor by one, since an equal score can still win the tie-break on id.
            doc_indices, scores = shard.best(
                query, k, floor=-heap[2, -1] - 1 if heap.shape[1] == k else 0
            )
            heap = np.hstack([heap, np.vstack([id_keys[:, doc_indices], -scores])])
            heaps[query_idx] = heap[:, np.lexsort(heap)[:k]]
    doc_ids, is_null_id, negated_scores = np.hstack([empty_heap, *heaps])
    query_indices = np.repeat(np.arange(len(heaps)), [heap.shape[1] for heap in heaps])
    return pa.record_batch(
        {
            "item": query_indices,
            "doc_id": pa.array(doc_ids, mask=is_null_id > 0),
            "score": -negated_scores,
        }
    )
