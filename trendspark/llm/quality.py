"""Score text quality with a sparse rule ensemble over document-level features."""

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.llm.arrays import as_bytes
from trendspark.llm.documents import map_text_batches, temp_column_name
from trendspark.llm.rule_ensemble import RuleEnsemble, fit_rules
from trendspark.llm.runtime import store_and_count
from trendspark.sources.locations import scratch_folder

# Each byte class defines one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "letter_share": string.ascii_letters.encode() + bytes(range(128, 256)),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "stop_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+=@\\^_`~",
    "markup_share": b"|<>[]{}",
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    np.float64,
)

STATISTICS = (
    *_BYTE_CLASSES,
    "n_words",
    "word_length",
    "words_per_line",
    "distinct_word_share",
    "top_word_share",
    "repeated_triple_share",
    "repeated_line_share",
    "ended_line_share",
)


def text_statistics(spark: SparkSession) -> Column:
    """Compute a struct of :data:`STATISTICS` from the ``text`` column. All fields are 0 for null or empty text."""
    return map_text_batches(
        spark,
        _statistics,
        f"struct<{', '.join(f'{name}: double' for name in STATISTICS)}>",
    )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, **options
) -> RuleEnsemble:
    """Fit a model that predicts ``labels.quality`` (0 or 1) from text features only, joining on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled by id hash, so the model does not depend on partitioning.
    Null labels and ids, labels without a matching document and ids with conflicting labels are ignored, and duplicate
    rows count once. ``options`` are passed to :func:`~trendspark.llm.rule_ensemble.fit_rules`.
    """
    valid_labels = (
        labels.select("doc_id", F.col("quality").cast("int"))
        .filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    with scratch_folder(docs.sparkSession) as scratch:
        sampled_labels = _sample_by_hash(
            *store_and_count(valid_labels, scratch), max_examples
        )
        examples = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .select(
                "doc_id",
                "label",
                text_statistics(docs.sparkSession).alias("statistics"),
            )
            .select("doc_id", "label", "statistics.*")
            .distinct()
            .orderBy(F.xxhash64("doc_id", *STATISTICS), "doc_id")
            .limit(max_examples)
            .toArrow()
        )
    return fit_rules(
        {name: examples[name].to_numpy() for name in STATISTICS},
        examples["label"].to_numpy(),
        **options,
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, output: str = "score"
) -> DataFrame:
    """Add the predicted probability of good quality as column ``output``, replacing any column of that name.

    Rows are scored independently, in one pass without a shuffle. Null text is treated as empty, and empty input
    produces empty output. Text length is unlimited as long as a document's words fit in task memory.
    """
    features_col = temp_column_name(docs, f"{output}_statistics")
    return (
        docs.withColumn(features_col, text_statistics(docs.sparkSession))
        .withColumn(output, model.probability(F.col(features_col)))
        .drop(features_col)
    )


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged. Duplicate rows are all kept or all dropped."""
    score_col = temp_column_name(docs, "score")
    return (
        score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= min_score)
        .drop(score_col)
    )


def _sample_by_hash(df: DataFrame, n_rows: int, sample_size: int) -> DataFrame:
    """Sample the rows with the lowest ``doc_id`` hashes. Ids must be distinct.

    A plain limit would send ``sample_size`` rows from every partition to a single one. Hashes are uniform, so a
    threshold prefilters to about twice that many in total, with a margin that makes undersampling practically impossible.
    """
    normalized_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = df.filter(normalized_hash * n_rows <= 2 * sample_size + 100)
    return candidates.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)


def _statistics(texts: pa.Array) -> pa.Array:
    features = np.array([_extract_text_features(text) for text in as_bytes(texts)])
    return pa.StructArray.from_arrays(list(features.T), STATISTICS)


def _extract_text_features(text: bytes) -> list[float]:
    shares = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _BYTE_CLASS_MATRIX
        / max(len(text), 1)
    )
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    if not words:
        return [*shares, *[0.0] * (len(STATISTICS) - len(shares))]
    word_counts = Counter(words)
    n_trigrams = max(len(words) - 2, 0)
    return [
        *shares,
        len(words),
        len(b"".join(words)) / len(words),
        len(words) / len(lines),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        (n_trigrams - len(set(zip(words, words[1:], words[2:])))) / max(n_trigrams, 1),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / len(lines),
    ]
