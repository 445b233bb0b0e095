"""Group rare spelling variants in a corpus under more frequent words at edit distance 1.

Each word is encoded as a binary vector with one set bit per (letter, occurrence number): "seen" sets s1, e1, e2 and n1.
An insertion flips one bit and a substitution flips two. PartEnum partitions the bits and generates a signature for each
combination of parts that two flipped bits could leave intact, so words one edit apart always share a signature.
Candidate pairs come from a self-join on the signature and are then verified by edit distance.

Anagrams share all signatures, which can skew bucket sizes. Oversized buckets are split before the self-join. This loses
no pairs, because a single edit leaves either the first or the second half of a word unchanged.
"""

import operator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.llm.arrays import lengths_to_offsets, portions
from trendspark.llm.documents import text_or_empty
from trendspark.llm.runtime import (
    get_shuffle_partitions,
    ship_library,
    store,
    store_and_count,
)
from trendspark.llm.skew import split_by_keys
from trendspark.sources.locations import Location, scratch_folder

# ASCII letters and the letter block of Latin-1.
LETTERS = r"A-Za-z\u00C0-\u00FF"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CHANGED_BITS = 2
# Spark's levenshtein takes quadratic time, so buckets of longer words are split first to shorten the compared text.
_COMPARED_LETTERS = 256


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme with ``n_groups * n_parts`` parts. More parts yield more signatures, each more selective."""

    n_groups: int = 1
    n_parts: int = 6

    def __post_init__(self):
        if self.n_groups < 1 or self.n_parts <= _CHANGED_BITS // self.n_groups:
            raise ValueError("A signature must keep at least one part")

    def choices(self) -> list[tuple[int, ...]]:
        """Return each signature's part indices. By pigeonhole, some group has at most its share of changed parts."""
        subset_size = self.n_parts - _CHANGED_BITS // self.n_groups
        groups = [
            range(group * self.n_parts, (group + 1) * self.n_parts)
            for group in range(self.n_groups)
        ]
        return [
            subset for parts in groups for subset in combinations(parts, subset_size)
        ]

    def choices_for_one_bit(self) -> list[tuple[int, ...]]:
        """Return a few choices with no part common to all, which is enough to match a word with one letter deleted."""
        selected = []
        common_parts = set(range(self.n_groups * self.n_parts))
        while common_parts:
            selected.append(
                min(
                    self.choices(),
                    key=lambda subset: len(common_parts.intersection(subset)),
                )
            )
            common_parts.intersection_update(selected[-1])
        return selected


def extract_words(
    docs: DataFrame, min_length: int = 6, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lowercasing only A-Z.

    Null and empty texts produce no rows. Input rows are not deduplicated, and other columns are ignored.
    """
    raw = F.col("run")
    is_ascii = F.octet_length(raw) == F.length(raw)
    lowercased = F.when(is_ascii, F.lower(raw)).otherwise(
        F.translate(raw, _UPPER_CASE, _UPPER_CASE.lower())
    )
    matches = F.regexp_extract_all(
        text_or_empty(), F.lit(f"[{letters}]{{{min_length},}}+"), 0
    )
    return docs.select("doc_id", F.explode(matches).alias("run")).select(
        "doc_id", lowercased.alias("word")
    )


def count_words(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` rows."""
    counts = occurrences.groupBy("word").agg(
        F.count_if(F.length("word") >= min_length).alias("n")
    )
    return counts.filter(F.col("n") >= max(min_count, 1))


def group_variants(
    counts: DataFrame,
    min_ratio: float = 5,
    scheme: PartEnum = PartEnum(),
    bucket_size: int = 128,
) -> DataFrame:
    """Map each ``word``, given its count ``n``, to a canonical spelling.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Words are neighbours if they differ by one
    inserted, deleted or substituted code point, and ``n_near`` is a word's neighbour count. ``form`` is its most
    frequent neighbour, with ties broken in code-point order, provided that neighbour's count ``form_n`` is at least
    ``min_ratio * n``; otherwise both are null. ``root`` is the last word in the chain of ``form`` links.

    Counts of duplicate words are summed. Null words and words without a positive count are dropped, empty input gives
    empty output, and other columns are ignored. Words may have any length. ``scheme`` and ``bucket_size`` (the maximum
    number of words per join key) only affect performance.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form must be commoner than its variants, or following forms might never end"
        )
    with scratch_folder(counts.sparkSession) as scratch:
        totals = counts.groupBy("word").agg(F.sum("n").alias("n"))
        words = store(
            totals.filter(F.col("word").isNotNull() & (F.col("n") > 0)), scratch
        )
        symmetric_edges = F.array(
            *[
                F.struct(F.col(a).alias("word"), F.col(b).alias("form"))
                for a, b in ("ab", "ba")
            ]
        )
        most_frequent = F.min(
            F.struct((-F.col("form_n")).alias("rarity"), "form", "form_n")
        )
        neighbours = (
            find_single_edit_pairs(words, scheme, bucket_size, scratch)
            .select(F.inline(symmetric_edges))
            .join(words.toDF("form", "form_n"), "form")
            .groupBy("word")
            .agg(F.count("*").alias("n_near"), most_frequent.alias("commonest"))
        )
        form = F.when(
            F.col("commonest.form_n") >= min_ratio * F.col("n"), F.col("commonest")
        )
        word_forms = words.join(neighbours, "word", "left").fillna({"n_near": 0})
        word_forms = store(
            word_forms.withColumns({"form": form["form"], "form_n": form["form_n"]}),
            scratch,
        )
        result = word_forms.join(_find_roots(word_forms, scratch), "word", "left")
        return store(
            result.select(
                "word",
                "form",
                F.coalesce("root", "word").alias("root"),
                "n",
                "n_near",
                "form_n",
            )
        )


def find_single_edit_pairs(
    words: DataFrame, scheme: PartEnum, bucket_size: int, scratch: Location
) -> DataFrame:
    """Return the unique pairs ``a``, ``b`` at edit distance 1, given distinct values of ``word``.

    Words in a bucket share a signature, a prefix (``head``) and a suffix (``tail``), so the edit is in ``middle``.
    """
    signatures = _generate_signatures(words, scheme, scratch)
    pair_dfs = []
    min_middle_length = F.min(F.length("middle") - F.col("is_longer").cast("int"))
    while True:
        sizes = signatures.groupBy("bucket").agg(
            F.count("*").alias("size"), min_middle_length.alias("undecided")
        )
        max_size = F.when(F.col("undecided") > _COMPARED_LETTERS, 1).otherwise(
            bucket_size
        )
        # A bucket whose words can differ in only one position cannot be split, but the alphabet bounds its size.
        oversized = sizes.filter((F.col("size") > max_size) & (F.col("undecided") > 1))
        oversized, n_oversized = store_and_count(oversized, scratch)
        to_split, to_join = split_by_keys(signatures, "bucket", oversized, n_oversized)
        pair_dfs.append(store(_verify_candidate_pairs(to_join), scratch))
        if not n_oversized:
            return reduce(DataFrame.union, pair_dfs).distinct()
        signatures = store(_split_buckets(to_split), scratch)


def compute_part_hashes(n_parts: int, words: pa.Array) -> pa.Array:
    """Return ``n_parts`` hashes per word, each the sum of a part's bit hashes. Bits are assigned to parts by hash."""
    hashes = np.zeros((len(words), n_parts), np.uint64)
    for chunk in portions(words):
        texts = words[chunk].to_pylist()
        word_idx = np.repeat(
            np.arange(chunk.start, chunk.stop), [len(text) for text in texts]
        )
        letter_keys = np.sort(
            word_idx << 21 | np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        )
        occurrence = np.arange(len(letter_keys)) - np.searchsorted(
            letter_keys, letter_keys
        )
        bit_hashes = _splitmix64(
            (occurrence << 21 | letter_keys & (1 << 21) - 1).astype(np.uint64)
        )
        np.add.at(
            hashes,
            (word_idx, (bit_hashes % np.uint64(n_parts)).astype(np.int64)),
            bit_hashes,
        )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.full(len(words), n_parts)), hashes.view(np.int64).ravel()
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 generator's outputs at the given step numbers."""
    for factor, shift in (
        (0x9E3779B97F4A7C15, 30),
        (0xBF58476D1CE4E5B9, 27),
        (0x94D049BB133111EB, 31),
    ):
        values = values * np.uint64(factor)
        values ^= values >> np.uint64(shift)
    return values


def _generate_signatures(
    words: DataFrame, scheme: PartEnum, scratch: Location
) -> DataFrame:
    """Explode words into one row per signature. Signatures include the length, so each word also probes length - 1."""
    ship_library(words.sparkSession)
    n_parts = scheme.n_groups * scheme.n_parts

    def hash_parts(texts: pa.Array) -> pa.Array:
        return compute_part_hashes(n_parts, texts)

    def build_signature(is_longer: bool, subset: tuple[int, ...]) -> Column:
        parts = [F.col("parts")[part] for part in subset]
        signature = F.xxhash64(
            F.lit(str(subset)), F.length("word") - int(is_longer), *parts
        )
        return F.struct(signature.alias("bucket"), F.lit(is_longer).alias("is_longer"))

    part_hashes = words.select(
        "word", F.arrow_udf(hash_parts, "array<long>")("word").alias("parts")
    )
    own_signatures = [build_signature(False, subset) for subset in scheme.choices()]
    probe_signatures = [
        build_signature(True, subset) for subset in scheme.choices_for_one_bit()
    ]
    segment_cols = [
        F.lit("").alias("head"),
        F.col("word").alias("middle"),
        F.lit("").alias("tail"),
    ]
    # Each word explodes into many rows, so repartition: the input size alone would give too little parallelism.
    repartitioned = store(part_hashes, scratch).repartition(
        get_shuffle_partitions(words.sparkSession), "word"
    )
    return repartitioned.select(
        F.inline(F.array(*own_signatures, *probe_signatures)), *segment_cols
    )


def _split_buckets(signatures: DataFrame) -> DataFrame:
    """Rebucket each row twice: with the first half of ``middle`` moved to ``head``, and with the second to ``tail``."""
    head = F.col("head")
    middle = F.col("middle")
    tail = F.col("tail")
    extra = F.col("is_longer").cast("int")
    half = F.floor((F.length(middle) - extra) / 2).cast("int")
    splits = [
        (F.concat(head, F.left(middle, half)), F.substr(middle, half + 1), tail),
        (
            head,
            F.left(middle, half + extra),
            F.concat(F.substr(middle, half + extra + 1), tail),
        ),
    ]
    structs = [
        F.struct(left.alias("head"), mid.alias("middle"), right.alias("tail"))
        for left, mid, right in splits
    ]
    exploded = signatures.select("bucket", "is_longer", F.inline(F.array(*structs)))
    return exploded.withColumn(
        "bucket", F.xxhash64("bucket", F.length(head), head, tail)
    )


def _verify_candidate_pairs(signatures: DataFrame) -> DataFrame:
    # The self-join has a high fan-out, so repartition: the input size alone would give too little parallelism.
    repartitioned = signatures.repartition(
        get_shuffle_partitions(signatures.sparkSession), "bucket"
    )
    left = repartitioned.alias("one")
    right = repartitioned.hint("merge").alias("other")

    def col_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"one.{name}"), F.col(f"other.{name}")

    def is_equal(name: str) -> Column:
        return operator.eq(*col_pair(name))

    is_ordered = F.when(
        is_equal("is_longer"),
        ~F.col("one.is_longer") & operator.lt(*col_pair("middle")),
    )
    is_one_edit_apart = (
        is_equal("head")
        & is_equal("tail")
        & (F.levenshtein(*col_pair("middle"), threshold=1) == 1)
    )
    joined = left.join(
        right,
        is_equal("bucket")
        & F.coalesce(is_ordered, "other.is_longer")
        & is_one_edit_apart,
    )
    a, b = (
        F.concat(*segments)
        for segments in zip(col_pair("head"), col_pair("middle"), col_pair("tail"))
    )
    return joined.select(a.alias("a"), b.alias("b"))


def _find_roots(word_forms: DataFrame, scratch: Location) -> DataFrame:
    """Resolve the ``root`` of each word with a form by pointer jumping, doubling the distance on each iteration."""
    roots = word_forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_hops = store(
            roots.join(roots.toDF("root", "beyond"), "root", "left"), scratch
        )
        roots = next_hops.select("word", F.coalesce("beyond", "root").alias("root"))
        if next_hops.filter(F.col("beyond").isNotNull()).isEmpty():
            return roots
