"""Queries that run each operator on a directory of corpus tables and summarize the result as counts and digests.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.llm import (
    bpe,
    decontamination,
    quality,
    repeats,
    secret_scan,
    simhash,
    token_files,
    topk,
    warc,
)
from trendspark.llm.rule_ensemble import RuleEnsemble
from trendspark.llm.search import rank_documents
from trendspark.llm.token_ids import count_packed_ids
from trendspark.sources.locations import new_temp_folder, scratch_folder
from trendspark.sources.tables import TableReader

QUERY_SPACING = 50
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return TableReader(spark, data_dir).read_as_stored(name)


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def get_ownership_columns() -> dict[str, Column]:
    """Map ``source`` to owner and ``lang`` to repository, since documents have no repository metadata."""
    return {"owner": F.col("source"), "repository": F.col("lang")}


def is_held_out() -> Column:
    """Flag the third of the ids held out to evaluate the quality model. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality model on the labels that are not held out. Print the model to inspect its rules."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.fit_quality(read_table(spark, data_dir, "documents"), labels)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 50, return the top 5 other vectors by quantized inner product."""
    vectors = topk.quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return topk.top_k(
        vectors.filter(F.col("vec_id") % QUERY_SPACING == 0), vectors, k=5
    )


def secrets_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts by kind and by verdict (likely live or copied example).

    A span covers the full pattern match, so an assignment's span starts at the variable name.
    """
    scanned = secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), **get_ownership_columns()
    )
    base_kinds = [pattern.name for pattern in secret_scan.BASE_PATTERNS]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda span: span[field].isin(*values))

    def to_full_match(span: Column) -> Column:
        pattern_order = F.array_position(
            F.lit([pattern.name for pattern in secret_scan.SECRET_PATTERNS]), span.kind
        )
        return F.struct(
            span.match_start.alias("start"),
            pattern_order,
            span.kind.alias("kind"),
            span.end.alias("end"),
        )

    def format_spans(spans: Column) -> Column:
        matches = F.sort_array(F.transform(spans, to_full_match))
        return F.array_join(
            F.transform(
                matches, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *[
            F.size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        *[
            F.size(filter_secrets("verdict", verdict))
            .cast("long")
            .alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ],
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out from training."""
    scored = quality.score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and hash the remaining bytes."""
    return repeats.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token shards, then read back each document's offset, token count and checksum."""
    output_dir = new_temp_folder(spark, "tokens").uri
    docs = read_table(spark, data_dir, "documents")
    token_files.write_tokens(
        docs, output_dir, get_vocabulary_path(TOKENIZER, tokenizer_dir), END_ID
    )
    return token_files.read_tokens(spark, output_dir, packed=True).select(
        "doc_id",
        "start",
        count_packed_ids("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and the decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return tokenize_documents(docs, tokenizer_dir).drop("ids")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into ``doc_id``, ``n_tokens``, digests of the ids and decoded bytes, and the packed ``ids``."""
    ranks_path = get_vocabulary_path(RANKS, tokenizer_dir)
    return bpe.encode(
        docs.select("doc_id", "text"), ranks_path, packed=True, with_decoded=True
    ).select(
        "doc_id",
        count_packed_ids("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, make them seekable, and read each record's metadata through the index."""
    output_dir = new_temp_folder(spark, "archives").uri
    with scratch_folder(spark) as scratch:
        warc.normalize_archives(
            warc.write_archives(read_table(spark, data_dir, "pages"), scratch.uri),
            output_dir,
        )
    records = warc.read_records(warc.read_index(spark, output_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component at Hamming distance <= 2."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    overlap = decontamination.find_contamination(
        docs, benchmark, window_words=10
    ).select("doc_id", "contamination.*")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def best_matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item, as candidates for paraphrased leakage."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, benchmark, k=20)
