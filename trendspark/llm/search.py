"""Exact BM25 document ranking with integer scores.

Each partition is indexed locally in shards of consecutive rows, which avoids shuffling text and skew from hot terms:
even the most frequent term has one bounded posting list per shard. A search reads only its terms' posting lists, finds
each shard's top documents with Block-Max MaxScore, and merges the heaps, first incrementally within a task (raising the
threshold for the next shard) and then across tasks. Shards are self-contained, so segments can be appended to an index.

Terms are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Let ``N`` be the document count, ``L``
the total term count, ``df`` the document frequency, ``n`` the document length and ``tf`` the term frequency. Each
occurrence of a term in the query adds ``w * (10**9 * tf // (1000 * tf + k1 * m))`` to the document's score, where::

    w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    m = 100 - b + b * n * N // L
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from trendspark.llm.arrays import as_bytes, lengths_to_offsets
from trendspark.llm.documents import iter_item_chunks, text_bytes
from trendspark.llm.max_score import ShardSearch, top_k_across_shards
from trendspark.llm.postings import DOCUMENTS_ROW, SHARD_ROWS, Bm25, build_shard
from trendspark.llm.runtime import (
    ship_library,
    store_parts,
    require_empty_folder,
    write_table,
)
from trendspark.llm.words import split_words
from trendspark.sources.locations import Location, scratch_folder
from trendspark.sources.versions import VersionStore

# Per-row overhead counted towards the shard size, so that shards of empty texts are also bounded.
_ROW_BYTES = 64

_SHARDS_FILE = "shards.parquet"
# A shard key packs the segment number, the task's partition ID and the shard's index within that task.
_SEGMENT_BITS = 19
_TASK_BITS = 24
_SHARD_BITS = 20


def build_index(docs: DataFrame, folder: str, shard_bytes: int = 16 << 20) -> None:
    """Build a reusable inverted index in a new folder from rows with an integer ``doc_id`` and a ``text``.

    Each row is a document, including duplicates. Null texts and texts without terms never match or affect scores.
    Empty input produces an empty index, and other columns are ignored. Texts are scanned once. Each task buffers about
    ``shard_bytes`` of text at a time, or a single longer text; the shard size does not affect results.
    """
    require_empty_folder(docs.sparkSession, folder)
    extend_index(docs, folder, 0, shard_bytes)


def extend_index(
    docs: DataFrame, folder: str, segment: int, shard_bytes: int = 16 << 20
) -> bool:
    """Append documents to an index as the given ``segment``. Return True if written, or False if it already exists.

    Existing segments are not read or modified, and search results match those of a full rebuild. Segments are
    committed atomically, so a failed job or a streaming micro-batch can safely be retried. The first segment creates
    the index. :func:`build_index` writes segment 0, and its rules for input rows also apply here.
    """
    if not 0 <= segment < 1 << _SEGMENT_BITS:
        raise ValueError(
            f"A segment's number must be from 0 to {(1 << _SEGMENT_BITS) - 1}"
        )
    segments = VersionStore(Location(docs.sparkSession, folder))
    if segments.has(segment):
        return False
    ship_library(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    shards = texts.mapInArrow(
        partial(_build_shards, segment, shard_bytes), from_arrow_schema(SHARD_ROWS)
    )
    with segments.commit(segment) as staging_dir:
        write_table(shards, staging_dir / _SHARDS_FILE)
    return True


def search(
    folder: str,
    items: DataFrame,
    k: int = 20,
    pass_bytes: int = 1 << 20,
    ranking: Bm25 = Bm25(),
) -> DataFrame:
    """Return the top ``k`` documents per item (``item_id``, ``text``) as ``item_id``, ``rank``, ``doc_id``, ``score``.

    Only positive scores are returned, so an item may get fewer rows, or none if its text is null or has no indexed
    terms. Ties are broken by ascending ``doc_id``, nulls last. Items are deduplicated, but different texts with the
    same ID (including null) are ranked separately. Other columns are ignored, and empty input returns no rows. Each
    pass over the index handles about ``pass_bytes`` of items, or a single longer item. All passes use the snapshot of
    segments taken when the search starts.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = items.sparkSession
    ship_library(spark)
    index = _read_index(Location(spark, folder))
    schema = StructType().add("item_id", items.schema["item_id"].dataType)
    schema = schema.add("item", "long").add("doc_id", "long").add("score", "long")
    rank_window = Window.partitionBy("item").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )

    def iter_pass_results() -> Iterator[DataFrame]:
        for chunk in iter_item_chunks(items, pass_bytes):
            queries, n_documents, n_terms = _compute_query_weights(
                index, chunk["text"].combine_chunks()
            )
            compute_norms = partial(ranking.norms, n_documents, n_terms)
            broadcast_queries = spark.sparkContext.broadcast(
                (chunk["item_id"].combine_chunks(), queries)
            )
            shards = (
                _select_posting_lists(index, set().union(*queries))
                .repartition("shard")
                .sortWithinPartitions("shard")
            )
            candidates = shards.mapInArrow(
                partial(_search_shards, broadcast_queries, compute_norms, k), schema
            )
            ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
            yield ranked.where(F.col("rank") <= k).select(
                "item_id", "rank", "doc_id", "score"
            )
            broadcast_queries.destroy()

    return store_parts(spark, iter_pass_results())


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 20, ranking: Bm25 = Bm25()
) -> DataFrame:
    """Build a temporary index of ``docs`` and run :func:`search` against it."""
    with scratch_folder(docs.sparkSession) as scratch:
        build_index(docs, (scratch / "index").uri)
        return search((scratch / "index").uri, items, k, ranking=ranking)


def _read_index(folder: Location) -> DataFrame:
    segments = VersionStore(folder)
    if not (
        paths := [
            (segments.folder(segment) / _SHARDS_FILE).pattern
            for segment in segments.numbers()
        ]
    ):
        raise FileNotFoundError(f"There is no index at {folder}")
    return folder.spark.read.schema(from_arrow_schema(SHARD_ROWS)).parquet(*paths)


def _build_shards(
    segment: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for shard_index, docs in enumerate(_rebatch_by_size(batches, shard_bytes)):
        if partition_id >> _TASK_BITS or shard_index >> _SHARD_BITS:
            raise ValueError(
                "A segment has too many shards; use larger shards or several segments"
            )
        yield from build_shard(
            (segment << _TASK_BITS | partition_id) << _SHARD_BITS | shard_index, docs
        )


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables, ending each table with the row that reaches ``target_bytes``."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + np.int64(_ROW_BYTES)
        )
        start = 0
        while (
            end := np.searchsorted(offsets, offsets[start] + remaining_bytes)
        ) <= len(batch):
            yield pa.Table.from_batches([*buffered, batch[start:end]])
            buffered = []
            remaining_bytes = target_bytes
            start = end
        if start < len(batch):
            buffered.append(batch[start:])
            remaining_bytes -= offsets[-1] - offsets[start]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _compute_query_weights(
    index: DataFrame, texts: pa.Array
) -> tuple[list[dict[bytes, int]], int, int]:
    """Return each query's nonzero term weights (IDF times query term frequency), followed by ``N`` and ``L``."""
    words, offsets = split_words(texts)
    words = as_bytes(words)
    queries = [Counter(words[start:end]) for start, end in zip(offsets, offsets[1:])]
    shard_term_count = F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    totals = (
        _select_posting_lists(index, set(words))
        .groupBy("term")
        .agg(F.sum("df"), F.sum(shard_term_count))
        .collect()
    )
    doc_freqs = {bytes(term): n for term, n, _ in totals}
    n_documents = doc_freqs.pop(DOCUMENTS_ROW, 0)
    n_terms = sum(n or 0 for _, _, n in totals)
    idf = {
        term: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    query_weights = [
        {term: n * idf[term] for term, n in query.items() if idf.get(term)}
        for query in queries
    ]
    return query_weights, n_documents, n_terms


def _select_posting_lists(index: DataFrame, terms: set[bytes]) -> DataFrame:
    """Filter the index to the posting lists for ``terms``, plus each shard's document metadata row."""
    terms_df = index.sparkSession.createDataFrame(
        pa.table({"term": pa.array([DOCUMENTS_ROW, *terms], pa.binary())})
    )
    return index.join(F.broadcast(terms_df), "term", "left_semi")


def _search_shards(
    shipped: Broadcast, norms_of: Callable, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each item's top ``k`` across a task's shards, loading one at a time. Input must be grouped by shard."""
    item_ids, queries = shipped.value
    chunks = (
        batch.filter(pc.equal(batch["shard"], shard))
        for batch in batches
        for shard in batch["shard"].unique()
    )
    shards = (
        pa.Table.from_batches(group)
        for _, group in groupby(chunks, lambda chunk: chunk["shard"][0])
    )
    top_k = top_k_across_shards(
        (ShardSearch(table, norms_of) for table in shards), queries, k
    )
    yield top_k.add_column(0, "item_id", item_ids.take(top_k["item"]))
