"""Remove long duplicate substrings from a corpus using a distributed suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix. Equal windows are adjacent in the suffix array, and only
those matter, so the array is built in independent buckets:

1. A window's *anchor* is its minimizer (the substring with the smallest hash) and determines its bucket. Consecutive
   suffixes usually share an anchor, so they are shuffled together as one *segment* of text.
2. An anchor that occurs once cannot belong to a duplicate. Counting anchors first keeps most text out of the sort.
3. Tasks mergesort the suffixes of each bucket by hash comparisons and verify the order on the bytes (``suffix_sort``).
4. A skewed bucket is salted into slices that are sorted separately. Each slice emits one suffix per distinct window,
   and a second pass compares these using the whole window as the anchor.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.arrays import (
    cut,
    flags_to_runs,
    flags_to_spans,
    spans_to_flags,
    flatten_texts,
    lengths_to_offsets,
    parents,
    portions,
    iter_chunk_slices,
    ranges,
    substrings,
)
from trendspark.llm.documents import text_bytes
from trendspark.llm.runtime import ship_library, store
from trendspark.llm.suffix_sort import MAX_WINDOWS, find_anchors, sort_suffixes
from trendspark.sources.locations import Location, scratch_folder

_CHUNK_SCHEMA = "key binary, start long"
_SORT_BATCH_BYTES = 1 << 20


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, bucket_suffixes: int = 125_000
) -> DataFrame:
    """Remove all bytes covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    Every occurrence is removed, including the first. Occurrences may overlap or be in the same document, but never
    cross a document boundary. Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans
    (``start`` and exclusive ``end``, in UTF-8 bytes) and the ``kept`` bytes, which may end mid-character.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Each row is a separate document
    regardless of its id, so identical rows count as duplicate occurrences. ``bucket_suffixes`` is the approximate limit
    on suffixes per bucket that one task sorts; it does not affect the result. Other columns are ignored, and empty
    input produces empty output. Text length is unlimited as long as a few copies fit in task memory.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    ship_library(docs.sparkSession)
    # Key each text by its truncated SHA-256, so identical texts are shuffled and sorted only once.
    content_hash = F.substring(F.unhex(F.sha2(text_bytes(), 256)), 1, 16)
    texts = docs.select(
        "doc_id", content_hash.alias("key"), text_bytes().alias("bytes")
    )
    with scratch_folder(docs.sparkSession) as scratch:
        chunks = texts.select("key", F.lit(0).cast("long").alias("start"), "bytes")
        sort_results = _sort_pass(
            chunks, min_bytes, max(min_bytes // 4, 1), bucket_suffixes, scratch
        )
        pending_chunks = sort_results.filter(F.col("bytes").isNotNull()).drop("end")
        if not pending_chunks.isEmpty():
            sort_results = sort_results.union(
                _sort_pass(pending_chunks, min_bytes, min_bytes, None, scratch)
            )
        duplicates = sort_results.filter(F.col("bytes").isNull())
        spans = store(
            duplicates.groupBy("key").agg(
                F.collect_list(F.struct("start", "end")).alias("spans")
            )
        )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    output_schema = f"doc_id {id_type}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return (
        texts.join(spans, "key", "left")
        .drop("key")
        .mapInArrow(_remove_spans, output_schema)
    )


def _sort_pass(
    chunks: DataFrame,
    window: int,
    anchor: int,
    slice_size: int | None,
    scratch: Location,
) -> DataFrame:
    """Sort the suffixes of text chunks, each given by its text's ``key``, its ``start`` offset and its ``bytes``.

    Output rows with null ``bytes`` are duplicate spans. The remaining rows are chunks that need another pass.
    """
    segment_fn = partial(_find_segments, window, anchor)
    segments = store(
        chunks.mapInArrow(
            segment_fn,
            f"{_CHUNK_SCHEMA}, anchor long, offset long, n long, n_anchors long",
        ),
        scratch,
    )
    n_slices = F.ceil(F.sum("n") / slice_size) if slice_size else F.lit(1).cast("long")
    buckets = segments.groupBy("anchor").agg(
        F.sum("n_anchors").alias("n_anchors"), n_slices.alias("n_slices")
    )
    # Materialize so that Spark can apply its skew join optimization to frequent anchors.
    buckets = store(buckets.filter(F.col("n_anchors") > 1).drop("n_anchors"), scratch)
    # The texts' shuffle is reused only if the join key has no constant column and exactly matches the stored key's type.
    join_key = F.struct("key", "start").cast(f"struct<{_CHUNK_SCHEMA}>").alias("piece")
    candidate_segments = (
        segments.join(buckets, "anchor")
        .groupBy("key", "start")
        .agg(
            F.collect_set(F.struct("anchor", "n_slices", "offset", "n")).alias(
                "segments"
            )
        )
        .select(join_key, "segments")
    )
    # Copies of a text may be chunked differently. Among chunks with the same start, max() picks the longest.
    sort_results = (
        chunks.groupBy(join_key)
        .agg(F.max("bytes").alias("bytes"), F.count("*").alias("copies"))
        .join(store(candidate_segments, scratch), "piece")
        .select("piece.*", "bytes", "copies", "segments")
        .mapInArrow(
            partial(_extract_segment_bytes, window),
            f"{_CHUNK_SCHEMA}, copies long, anchor long, n_slices long, bytes binary",
        )
        .withColumn("slice", F.pmod(F.xxhash64("key", "start"), "n_slices"))
        .repartition("anchor", "slice")
        .sortWithinPartitions("anchor", "slice")
        .mapInArrow(
            partial(_sort_buckets, window, anchor),
            f"{_CHUNK_SCHEMA}, end long, bytes binary",
        )
    )
    return store(sort_results, scratch)


def _find_segments(
    window: int, anchor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of ``n`` suffixes that share an anchor. ``n_anchors`` is 2 if the anchor recurs within the run."""
    for batch in batches:
        data, offsets = flatten_texts(batch["bytes"])
        boundaries = np.sort(np.concatenate([offsets, offsets - window + 1]))
        blocks = []
        for block_start, hashes, anchor_pos in _anchors_by_block(data, window, anchor):
            pos_changes = np.flatnonzero(anchor_pos[1:] != anchor_pos[:-1]) + 1
            hash_changes = pos_changes[
                hashes[anchor_pos[pos_changes]] != hashes[anchor_pos[pos_changes - 1]]
            ]
            local_boundaries = (
                boundaries[
                    slice(
                        *np.searchsorted(
                            boundaries, [block_start, block_start + len(anchor_pos)]
                        )
                    )
                ]
                - block_start
            )
            starts = np.unique(np.concatenate([[0], hash_changes, local_boundaries]))
            ends = np.append(starts[1:], len(anchor_pos))
            recurs = anchor_pos[starts] != anchor_pos[ends - 1]
            blocks.append(
                np.stack(
                    [
                        block_start + starts,
                        ends - starts,
                        hashes[anchor_pos[starts]].view(np.int64),
                        1 + recurs,
                    ]
                )
            )
        if blocks:
            starts, n_suffixes, anchors, n_anchors = np.concatenate(blocks, axis=1)
            row_idx = np.searchsorted(offsets, starts, "right") - 1
            columns = {
                "anchor": anchors,
                "offset": starts - offsets[row_idx],
                "n": n_suffixes,
                "n_anchors": n_anchors,
            }
            segments = pa.record_batch(
                {
                    "key": batch["key"].take(row_idx),
                    "start": batch["start"].take(row_idx),
                    **columns,
                }
            )
            yield segments.filter(pa.array(starts + window <= offsets[row_idx + 1]))


def _anchors_by_block(
    data: np.ndarray, window: int, anchor: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for block_start in range(0, len(data) - window + 1, MAX_WINDOWS):
        yield block_start, *find_anchors(
            data[block_start : block_start + MAX_WINDOWS + window - 1], window, anchor
        )


def _extract_segment_bytes(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes covered by each candidate segment's windows, in small batches regardless of text length."""
    for batch in batches:
        data, offsets = flatten_texts(batch["bytes"])
        row_idx = parents(batch["segments"])
        anchors, n_slices, segment_offsets, n_suffixes = (
            field.to_numpy() for field in batch["segments"].flatten().flatten()
        )
        starts = offsets[row_idx] + segment_offsets
        lengths = n_suffixes + window - 1
        for part in iter_chunk_slices(lengths):
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_idx[part]),
                    "start": batch["start"].to_numpy()[row_idx[part]]
                    + segment_offsets[part],
                    "copies": batch["copies"].take(row_idx[part]),
                    "anchor": anchors[part],
                    "n_slices": n_slices[part],
                    "bytes": substrings(
                        data, starts[part], starts[part] + lengths[part]
                    ),
                }
            )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted segments into small batches without splitting a bucket slice across batches."""
    remainder = None
    for batch in batches:
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        key_changed = (np.diff(combined["anchor"].to_numpy()) != 0) | (
            np.diff(combined["slice"].to_numpy()) != 0
        )
        slice_starts = np.append(0, np.flatnonzero(key_changed) + 1)
        batch_idx = (
            flatten_texts(combined["bytes"])[1][slice_starts] // _SORT_BATCH_BYTES
        )
        bounds = slice_starts[np.diff(batch_idx, prepend=-1) != 0].tolist()
        yield from (combined[start:end] for start, end in zip(bounds, bounds[1:]))
        remainder = combined[bounds[-1] :]
    if remainder is not None:
        yield remainder


def _sort_buckets(
    window: int, anchor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans and, for each slice of a skewed bucket, the chunks covering its distinct windows."""
    for batch in _rebatch_by_bucket(batches):
        # Deduplicate identical segments before sorting, keeping their copy counts, then map the results back to each row.
        encoded = batch["bytes"].dictionary_encode()
        row_to_text = encoded.indices.to_numpy()
        data, offsets = flatten_texts(encoded.dictionary)
        lengths = np.diff(offsets)
        copies = np.repeat(
            np.bincount(row_to_text, batch["copies"].to_numpy()), lengths
        )

        suffixes = ranges(offsets[:-1], lengths - window + 1)
        suffix_array, lcp = sort_suffixes(
            data, suffixes, _compute_bucket_keys(data, window, anchor)[suffixes], window
        )
        group_starts = np.flatnonzero(lcp < window)

        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[suffix_array] = np.repeat(
            np.add.reduceat(copies[suffix_array], group_starts) > 1,
            np.diff(group_starts, append=len(suffix_array)),
        )
        text_idx, start, end = _find_covered_ranges(is_duplicate, offsets, window)
        bounds = np.searchsorted(text_idx, np.arange(len(offsets)))
        n_spans = np.diff(bounds)[row_to_text]
        row_idx = np.repeat(np.arange(len(batch)), n_spans)
        span_idx = ranges(bounds[row_to_text], n_spans)
        yield _build_span_batch(
            batch,
            row_idx,
            start[span_idx],
            end[span_idx],
            pa.nulls(len(span_idx), pa.binary()),
        )

        text_to_row = np.unique(row_to_text, return_index=True)[1]
        is_skewed = batch["n_slices"].to_numpy()[text_to_row] > 1
        if is_skewed.any():
            is_representative = np.zeros(len(data), bool)
            is_representative[np.minimum.reduceat(suffix_array, group_starts)] = True
            text_idx, start, end = _find_covered_ranges(
                is_representative & np.repeat(is_skewed, lengths), offsets, window
            )
            chunks = substrings(
                data, offsets[text_idx] + start, offsets[text_idx] + end
            )
            yield _build_span_batch(batch, text_to_row[text_idx], start, end, chunks)


def _compute_bucket_keys(data: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Compute a key for each window from its anchor's hash and relative offset. Equal windows get equal keys."""
    blocks = _anchors_by_block(data, window, anchor)
    return np.concatenate(
        [
            hashes[anchor_pos].view(np.int64) + anchor_pos - np.arange(len(anchor_pos))
            for _, hashes, anchor_pos in blocks
        ]
    )


def _find_covered_ranges(
    is_selected: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of selected suffixes, return its text index and the start and end of its windows in that text."""
    starts, ends = flags_to_runs(is_selected, offsets)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    return text_idx, starts - offsets[text_idx], ends - offsets[text_idx] + window - 1


def _build_span_batch(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    span_bytes: pa.Array,
) -> pa.RecordBatch:
    base_offset = batch["start"].to_numpy()[row_idx]
    return pa.record_batch(
        {
            "key": batch["key"].take(row_idx),
            "start": base_offset + start,
            "end": base_offset + end,
            "bytes": span_bytes,
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent spans and remove the bytes they cover."""
    for batch in batches:
        for rows in (batch[part] for part in portions(batch["bytes"])):
            data, offsets = flatten_texts(rows["bytes"])
            is_removed = spans_to_flags(rows["spans"], offsets)
            removed_spans, n_removed = flags_to_spans(is_removed, offsets)
            kept_bytes = cut(
                data[~is_removed], offsets - lengths_to_offsets(n_removed)
            ).cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "removed": removed_spans,
                    "kept": kept_bytes,
                }
            )
