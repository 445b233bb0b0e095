"""Cluster near-duplicate documents with SimHash, based on Manku, Jain and Das Sarma (2007).

Fingerprints are split into blocks. Two fingerprints within Hamming distance d differ in at most d blocks and match on
the rest. Joining on each combination of the remaining blocks finds every such pair without a cross join.
"""

from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.llm.arrays import as_bytes
from trendspark.llm.components import component_labels
from trendspark.llm.documents import document_key, map_text_batches, temp_column_name
from trendspark.llm.runtime import store, store_and_count
from trendspark.settings import MAX_BROADCAST_ROWS
from trendspark.sources.locations import Location, scratch_folder

_SEED = 42
_ALL_BITS = -1
_SHINGLE_BATCH_SIZE = 1 << 14


def fingerprint(spark: SparkSession, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the ``text`` column as a signed long.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is 1 if it is set in the XXH64 hash of more than
    half of the shingles, counting duplicates. A text with fewer than ``shingle_words`` words forms a single shingle,
    and a text with no words hashes to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in as_bytes(texts)],
            pa.int64(),
        )

    return map_text_batches(spark, fingerprint_batch, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Null texts and texts without words have
    fingerprint 0 and are matched like any other. Rows with null IDs still connect other rows, but ``component_id`` is
    null only if every ID in the component is null. Duplicate rows are preserved, other columns are ignored, and empty
    input returns no rows. A text's words must fit in task memory. ``bucket_size`` bounds the work per join key and
    does not affect results.
    """
    clusters = _cluster_documents(docs, shingle_words, max_distance, bucket_size)
    return clusters.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 256,
) -> DataFrame:
    """Keep exactly one row with the smallest ID per :func:`find_near_duplicate_groups` group, with all its columns.

    If the duplicate keys are few enough to broadcast, the remaining rows are not shuffled. Otherwise all texts are
    shuffled once.
    """
    key_col = temp_column_name(docs, "key")
    is_canonical = F.col("key") == F.col("leader")
    clusters = _cluster_documents(docs, shingle_words, max_distance, bucket_size)
    keyed_docs = docs.withColumn(
        key_col, document_key().cast(clusters.schema["leader"].dataType)
    )
    duplicates = (
        clusters.groupBy("key", "leader")
        .count()
        .filter(~is_canonical | (F.col("count") > 1))
    )
    duplicates, n_duplicates = store_and_count(
        duplicates.select(F.col("key").alias(key_col), is_canonical.alias("leads"))
    )
    if n_duplicates <= MAX_BROADCAST_ROWS.of(docs.sparkSession):
        deduped_canonical = keyed_docs.join(
            F.broadcast(duplicates.filter("leads")), key_col, "left_semi"
        ).dropDuplicates([key_col])
        return (
            keyed_docs.join(F.broadcast(duplicates), key_col, "left_anti")
            .union(deduped_canonical)
            .drop(key_col)
        )
    # The deduplication and join share one shuffle only if it is an inner join on keys of exactly the same type.
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(clusters.select(F.col("leader").alias(key_col)).distinct(), key_col)
        .drop(key_col)
    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_size: int, scratch: Location
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return all pairs ``a < b`` within Hamming distance ``max_distance``.

    A bucket contains the fingerprints that match outside a ``free`` bit mask. Buckets larger than ``bucket_size`` are
    not self-joined. Instead, their free bits are recursively split into blocks until every bucket is small enough.
    """
    # A bucket with at most max_distance free bits cannot be split, and has at most 2**max_distance members.
    is_small = F.col("count") <= max(bucket_size, 2**max_distance)
    oversized = fingerprints.select(
        "fingerprint", F.lit(_ALL_BITS).cast("long").alias("free")
    )
    masks, pairs = [_ALL_BITS], []
    while masks:
        submasks = F.map_from_arrays(
            _long_array_literal(masks),
            F.array(
                *[_long_array_literal(_get_block_masks(m, max_distance)) for m in masks]
            ),
        )
        members = oversized.select(
            "fingerprint", F.explode(submasks[F.col("free")]).alias("free")
        )
        members = members.withColumn(
            "fixed", F.col("fingerprint").bitwiseAND(F.bitwise_not("free"))
        )
        if pairs:
            # Deduplicate, since different oversized buckets can produce the same sub-bucket.
            members = store(members.distinct(), scratch)
        # Materialize so Spark can split skewed join partitions caused by oversized buckets.
        bucket_counts = store(
            members.groupBy("fixed", "free").count().filter(F.col("count") > 1), scratch
        )
        members = store(members.join(bucket_counts, ["fixed", "free"]), scratch)
        pairs.append(_join_within_buckets(members.filter(is_small), max_distance))
        oversized = members.filter(~is_small)
        masks = [row.free for row in oversized.select("free").distinct().collect()]
    return reduce(DataFrame.union, pairs).distinct()


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[start:] for start in range(min(shingle_words, len(words)))]),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and canonical key (``leader``). Equal fingerprints form one node."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("A shingle needs a word, and the distance cannot be negative")
    spark = docs.sparkSession
    fingerprints = store(
        docs.select(
            document_key().alias("key"),
            fingerprint(spark, shingle_words).alias("fingerprint"),
        )
    )
    with scratch_folder(spark) as scratch:
        min_key = F.min(
            F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
        ).alias("first")
        nodes = store(fingerprints.groupBy("fingerprint").agg(min_key), scratch)
        labels = component_labels(
            find_hamming_pairs(nodes, max_distance, bucket_size, scratch), scratch
        )
        labelled = nodes.join(
            labels.toDF("fingerprint", "label"), "fingerprint", "left"
        )
        labelled = store(
            labelled.withColumn("label", F.coalesce("label", "fingerprint")), scratch
        )
        canonical_keys = store(
            labelled.groupBy("label").agg(F.min("first")["key"].alias("leader")),
            scratch,
        )
        canonical_lookup = store(
            labelled.join(canonical_keys, "label").select("fingerprint", "leader")
        )
    return fingerprints.join(canonical_lookup, "fingerprint")


def _get_block_masks(free_mask: int, max_distance: int) -> list[int]:
    """Split the free bits into blocks and return a mask for each combination of ``max_distance`` blocks.

    The initial 64-bit split uses three extra blocks. At distance 2 this gives ten join keys of at least 38 bits, enough
    to separate billions of unrelated fingerprints. Within a bucket, two extra blocks halve the free bits.
    """
    bits = [1 << bit for bit in range(64) if free_mask >> bit & 1]
    n_blocks = min(max_distance + (3 if free_mask == _ALL_BITS else 2), len(bits))
    blocks = [sum(bits[start::n_blocks]) for start in range(n_blocks)]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(blocks, max_distance)
    ]


def _long_array_literal(values: list[int]) -> Column:
    return F.lit(np.array(values, np.int64))


def _join_within_buckets(members: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        members.select("free", "fixed", F.col("fingerprint").alias(name))
        for name in "ab"
    )
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return left.join(right, ["fixed", "free"]).filter(
        (F.col("a") < F.col("b")) & (distance <= max_distance)
    )["a", "b"]
