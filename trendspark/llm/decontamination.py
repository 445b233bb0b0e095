"""Detect document passages that also appear in benchmark items, to keep evaluation data out of the training set.

The benchmark index is broadcast, so the corpus is scanned without a shuffle. A benchmark too large for one broadcast
is searched one chunk at a time, and only the matches are persisted between passes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.llm.arrays import (
    flags_to_spans,
    spans_to_flags,
    lengths_to_offsets,
    parents,
    ranges,
)
from trendspark.llm.documents import (
    document_key,
    iter_item_chunks,
    map_text_batches,
    temp_column_name,
)
from trendspark.llm.runtime import store
from trendspark.llm.words import split_words
from trendspark.llm.wu_manber import WuManber
from trendspark.operators.joins import union_by_name
from trendspark.sources.locations import scratch_folder

_FINDING_SCHEMA = "struct<n_words: long, n_hit: long, spans: array<struct<start: long, end: long>>, item_ids: array<string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    output_col: str = "contamination",
    pass_bytes: int = 16 << 20,
) -> DataFrame:
    """Add a struct of benchmark matches to ``docs`` as ``output_col``, overwriting any existing column of that name.

    A window is ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or the whole item if it
    is shorter. Matching ignores ASCII case and ASCII punctuation. The struct contains the document's ``n_words``, the
    ``n_hit`` count of words covered by any matching window, their maximal ``spans`` (zero-based word indices, end
    exclusive), and the distinct ``item_ids`` of those windows as sorted strings.

    Null texts have no words, and items without words have no windows. Items with a null id match but are not listed.
    All rows and columns are preserved, and empty input gives empty output. A few copies of each text must fit in task
    memory. Each pass broadcasts about ``pass_bytes`` of the benchmark; larger benchmarks scan ``docs`` multiple times.
    """
    if window_words < 1:
        raise ValueError("A window needs a word")
    spark = docs.sparkSession
    chunks = iter_item_chunks(
        benchmark.select(F.col("item_id").cast("string"), "text"), pass_bytes
    )
    indexes = (
        spark.sparkContext.broadcast(BenchmarkIndex(chunk, window_words))
        for chunk in chunks
    )
    final_index = next(indexes)
    key = temp_column_name(docs, f"{output_col}_key")
    prior_col = temp_column_name(docs, f"{output_col}_earlier")

    def find_matches(index: Broadcast, *extra_cols: Column) -> Column:
        return map_text_batches(
            spark, partial(_search_benchmark_chunk, index), _FINDING_SCHEMA, *extra_cols
        )

    with scratch_folder(spark) as scratch:
        pass_results = []
        for index in indexes:
            found = docs.select(
                document_key().alias(key), find_matches(index).alias("found")
            ).filter("found.n_hit > 0")
            pass_results.append(
                store(
                    found.select(key, "found.spans", "found.item_ids").distinct(),
                    scratch,
                )
            )
            index.destroy()
        if not pass_results:
            return docs.withColumn(output_col, find_matches(final_index))
        merged = F.struct(
            *[
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("spans", "item_ids")
            ]
        )
        prior_matches = store(
            union_by_name(pass_results).groupBy(key).agg(merged.alias(prior_col))
        )
    return (
        docs.withColumn(key, document_key())
        .join(prior_matches, key, "left")
        .withColumn(
            output_col,
            find_matches(
                final_index, F.col(prior_col)["spans"], F.col(prior_col)["item_ids"]
            ),
        )
        .drop(key, prior_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, leaving the rest unchanged."""
    temp_col = temp_column_name(docs, "contamination")
    return (
        find_contamination(docs, benchmark, window_words, temp_col)
        .filter(F.col(temp_col).n_hit == 0)
        .drop(temp_col)
    )


class BenchmarkIndex:
    """Index of distinct item windows, with one Wu-Manber matcher per length so short items do not limit all shifts."""

    def __init__(self, items: pa.Table, window_words: int):
        self.item_ids = items["item_id"].combine_chunks().cast(pa.string())
        words, offsets = split_words(items["text"].combine_chunks())
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        n_words = np.diff(offsets)
        lengths = np.minimum(n_words, window_words)
        self._searches = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            n_windows = np.where(lengths == length, n_words - length + 1, 0)
            starts = ranges(offsets[:-1], n_windows)
            item = np.repeat(np.arange(len(n_words)), n_windows)
            windows = (
                sliding_window_view(word_ids, length)[starts]
                .view(f"V{length * word_ids.itemsize}")
                .ravel()
            )
            _, first, pattern, n_items = np.unique(
                windows, return_index=True, return_inverse=True, return_counts=True
            )
            postings = pa.ListArray.from_arrays(
                lengths_to_offsets(n_items), item[np.argsort(pattern)].astype(np.int32)
            )
            self._searches.append(
                (WuManber(word_ids, starts[first].astype(np.int32), length), postings)
            )

    def occurrences(
        self, words: pa.Array, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matched word positions, with the indices of the texts and items that share a window."""
        word_ids = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        for matcher, postings in self._searches:
            for start, pattern in matcher.search(word_ids):
                row = np.searchsorted(offsets, start, "right") - 1
                within_text = start + matcher.length <= offsets[row + 1]
                row, pattern = _distinct_pairs(row[within_text], pattern[within_text])
                items = postings.take(pattern)
                row, item = _distinct_pairs(
                    row[parents(items)], items.flatten().to_numpy()
                )
                yield start[within_text, None] + np.arange(matcher.length), row, item


def _search_benchmark_chunk(
    index: Broadcast, texts: pa.Array, *earlier: pa.ListArray
) -> pa.StructArray:
    """Match texts against one benchmark chunk, merging in the spans and item ids from earlier passes."""
    words, offsets = split_words(texts)
    if earlier:
        is_hit, item_ids = spans_to_flags(earlier[0], offsets), [
            set(ids or ()) for ids in earlier[1].to_pylist()
        ]
    else:
        is_hit, item_ids = np.zeros(len(words), bool), [
            set() for _ in range(len(texts))
        ]
    for positions, rows, items in index.value.occurrences(words, offsets):
        is_hit[positions] = True
        for row, item_id in zip(
            rows.tolist(), index.value.item_ids.take(items).to_pylist()
        ):
            item_ids[row].add(item_id)
    spans, n_hit = flags_to_spans(is_hit, offsets)
    sorted_ids = pa.array(
        [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
    )
    fields = {
        "n_words": np.diff(offsets),
        "n_hit": n_hit,
        "spans": spans,
        "item_ids": sorted_ids,
    }
    return pa.record_batch(fields).to_struct_array()


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first << 32 | second), 1 << 32)
