"""Detect credentials in text and distinguish widely copied examples from secrets likely in use by a single owner.

Regexes find candidates, which are hashed and counted by distinct repository and owner across the corpus. A value seen
under many owners is treated as a documentation example; a random-looking value with a single owner is probably live.
Only built-in Spark functions are used, and intermediate tables store hashes rather than plaintext secrets.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.llm.documents import document_key, temp_column_name, text_or_empty
from trendspark.llm.runtime import store
from trendspark.sources.locations import scratch_folder


@dataclass(frozen=True)
class SecretPattern:
    """A secret regex. The secret is capture ``group``, which must end the match and be at least ``min_length`` long.

    ``clue`` is a cheaper prefilter regex. It must match every text that ``pattern`` does, once a space is prepended.
    If ``jumbled`` is set, a match must also switch between letter cases and digits about as often as random text does.
    """

    name: str
    pattern: str
    clue: str
    group: int = 0
    min_length: int = 1
    jumbled: bool = False


_ASSIGNMENT_REGEX = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Matches the start of a run of 20 characters from hyphen to z, a range that includes digits, letters and underscore.
_LONG_TOKEN_REGEX = r"[^\--z][\--z]{20}"

# Matches of these patterns are always reported, regardless of their verdict.
BASE_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_REGEX, "[:=]", group=2, min_length=6),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}", _LONG_TOKEN_REGEX),
    SecretPattern("hex", r"[0-9a-f]{24,}", _LONG_TOKEN_REGEX),
)

# Long mixed-case alphanumeric tokens have no distinctive format, so they are reported only if live or shared.
_MIXED_TOKEN_REGEX = (
    r"(?<![\w-])(?=[\w-]{20})(?=[\w-]*?[0-9])(?=[\w-]*?[a-z])(?=[\w-]*?[A-Z])[\w-]+"
)
GENERIC_TOKEN_PATTERN = SecretPattern(
    "owned", _MIXED_TOKEN_REGEX, _LONG_TOKEN_REGEX, jumbled=True
)

# Matches the character before each subword boundary in an identifier such as parseHTTP2Frame. About half the characters
# in random text match, but rarely as many as a third in identifiers and slugs, which are made of words.
_SUBWORD_BOUNDARY_REGEX = (
    r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9]|[A-Z][a-z])|[0-9](?=[A-Za-z])"
)
_MAX_MEAN_SUBWORD_LENGTH = 3
# 64-bit hex literals in source code also look random and would be false positives.
_HEX_LITERAL_REGEX = r"(?i)\A0x[0-9a-f]{1,16}[ul]+\z"

SECRET_PATTERNS = (*BASE_PATTERNS, GENERIC_TOKEN_PATTERN)

# Words and character sequences commonly used as credential placeholders.
_PLACEHOLDER_REGEX = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|password|xxxxx|123456|abcdef"
_MIN_DISTINCT_CHARACTERS = 6

_BLOCK_CHARACTERS = 256


def find_secrets(
    docs: DataFrame, owner: Column, repository: Column, min_example_owners: int = 3
) -> DataFrame:
    """Return ``docs`` with a ``secrets`` array column, replacing any existing column of that name.

    Entries are sorted by start, then kind. Each has ``kind``, ``start`` and ``end`` (zero-based code point offsets, end
    exclusive), the ``n_repositories`` and ``n_owners`` that contain the same value, and a ``verdict``:

    * ``example`` if it has at least ``min_example_owners`` owners;
    * ``placeholder`` if it does not look random;
    * ``live`` if it has a single owner, across any number of repositories;
    * ``shared`` otherwise.

    ``match_start`` is the offset of the full match. It equals ``start`` except for assignments, where the match also
    includes the name before the value.

    Matches of the same kind are leftmost and non-overlapping. Null and empty texts have no secrets. Null counts as one
    distinct owner, and as one distinct repository per owner. Duplicate rows are preserved and get the same array, and
    empty input returns no rows. Text length is limited only by Spark's maximum string size.
    """
    key_col = temp_column_name(docs, "key")
    with scratch_folder(docs.sparkSession) as scratch:
        matches = store(_find_matches(docs, owner, repository), scratch)
        # Materialize so Spark can split skewed join partitions when one value appears in many documents.
        verdicts = store(_classify_secrets(matches, min_example_owners), scratch)
        doc_spans = store(
            _collect_document_spans(
                _with_positions(matches).join(verdicts, "value_hash")
            )
        )
    empty_array = F.array().cast(doc_spans.schema["secrets"].dataType)
    return (
        docs.withColumn(key_col, document_key())
        .drop("secrets")
        .join(doc_spans.withColumnRenamed("key", key_col), key_col, "left")
        .withColumn("secrets", F.coalesce("secrets", empty_array))
        .drop(key_col)
    )


def redact_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    marker: str = "<SECRET>",
    keep_examples: bool = False,
) -> DataFrame:
    """Replace each span detected by :func:`find_secrets` with ``marker``, merging overlapping spans.

    All rows and columns are preserved. Texts without secrets, including nulls, are unchanged.
    """
    backup_col = temp_column_name(docs, "own_secrets")
    scanned = find_secrets(
        docs.withColumnRenamed("secrets", backup_col), owner, repository
    )
    spans = (
        F.filter("secrets", lambda span: span.verdict != "example")
        if keep_examples
        else F.col("secrets")
    )
    return (
        scanned.withColumn("secrets", spans)
        .withColumn(
            "text",
            F.when(
                F.size("secrets") > 0, _mask_spans(F.col("secrets"), marker)
            ).otherwise(F.col("text")),
        )
        .drop("secrets")
        .toDF(*docs.columns)
    )


def _find_matches(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """Return all matches in order, including invalid ones, each with its end offset relative to the previous end."""
    df = docs.select(
        document_key().alias("key"),
        owner.alias("owner"),
        repository.alias("repository"),
        text_or_empty().alias("text"),
    )
    prefilters = sorted({pattern.clue for pattern in SECRET_PATTERNS})
    df = df.withColumn(
        "has_clue",
        F.array(*[F.concat(F.lit(" "), "text").rlike(regex) for regex in prefilters]),
    )
    pattern_matches = [
        F.when(
            F.col("has_clue")[prefilters.index(pattern.clue)],
            _extract_pattern_matches(pattern, i),
        )
        for i, pattern in enumerate(SECRET_PATTERNS)
    ]
    return df.select(
        "key",
        "owner",
        "repository",
        F.inline(F.flatten(F.array_compact(F.array(*pattern_matches)))),
    )


def _extract_pattern_matches(pattern: SecretPattern, pattern_index: int) -> Column:
    def build_struct(match: Column, index: Column, gaps: Column) -> Column:
        value = (
            F.regexp_extract(match, pattern.pattern, pattern.group)
            if pattern.group
            else match
        )
        has_enough_distinct_chars = (
            _count_distinct_characters(value) >= _MIN_DISTINCT_CHARACTERS
        )
        is_valid = (
            _looks_random(value)
            if pattern.jumbled
            else F.length(value) >= pattern.min_length
        )
        return F.struct(
            F.lit(pattern_index).alias("order"),
            index.alias("number"),
            (F.length(gaps[index]) + F.length(match)).alias("advance"),
            F.length(match).alias("match_length"),
            F.length(value).alias("length"),
            F.when(is_valid, F.unhex(F.sha2(value, 256))).alias("value_hash"),
            (has_enough_distinct_chars & ~value.rlike(_PLACEHOLDER_REGEX)).alias(
                "looks_random"
            ),
        )

    def build_struct_array(matches: Column) -> Column:
        # Finding the gaps between matches takes a second scan, so skip it for texts without matches.
        gaps = F.when(F.size(matches) > 0, F.split("text", pattern.pattern))
        return _let(
            gaps,
            lambda gaps: F.transform(
                matches, lambda match, index: build_struct(match, index, gaps)
            ),
        )

    return _let(
        F.regexp_extract_all("text", F.lit(pattern.pattern), 0), build_struct_array
    )


def _looks_random(value: Column) -> Column:
    n_boundaries = F.length(value) - F.length(
        F.regexp_replace(value, _SUBWORD_BOUNDARY_REGEX, "")
    )
    return (n_boundaries >= F.length(value) / _MAX_MEAN_SUBWORD_LENGTH) & ~value.rlike(
        _HEX_LITERAL_REGEX
    )


def _count_distinct_characters(value: Column) -> Column:
    """Count distinct characters with ``translate``, since splitting a long value into an array would exhaust the heap."""
    unused_chars = F.call_function(
        "translate", F.lit(string.printable), value, F.lit("")
    )
    return len(string.printable) - F.length(unused_chars)


def _with_positions(matches: DataFrame) -> DataFrame:
    match_window = Window.partitionBy("key", "order").orderBy("number")
    return (
        matches.select(
            "key", "order", "number", "advance", "match_length", "length", "value_hash"
        )
        .distinct()
        .withColumn("end", F.sum("advance").over(match_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("match_length"))
    )


def _classify_secrets(matches: DataFrame, min_example_owners: int) -> DataFrame:
    """Count each value's distinct repositories and owners and assign a verdict. Each step pre-aggregates map-side."""
    occurrences = matches.filter(F.col("value_hash").isNotNull()).select(
        "value_hash", "looks_random", "owner", "repository"
    )
    counts = (
        occurrences.distinct()
        .groupBy("value_hash", "looks_random", "owner")
        .count()
        .groupBy("value_hash", "looks_random")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )
    verdict = (
        F.when(F.col("n_owners") >= min_example_owners, "example")
        .when(~F.col("looks_random"), "placeholder")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    return counts.select(
        "value_hash", "n_repositories", "n_owners", verdict.alias("verdict")
    )


def _collect_document_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's base pattern spans, plus live or shared generic tokens not contained in one."""
    is_base = F.col("order") < len(BASE_PATTERNS)
    max_base_end = F.max(F.when(is_base, F.col("end"))).over(
        Window.partitionBy("key").orderBy("start", "order")
    )
    kind = F.lit([pattern.name for pattern in SECRET_PATTERNS])[F.col("order")].alias(
        "kind"
    )
    span = F.struct(
        "start",
        "order",
        "end",
        kind,
        "n_repositories",
        "n_owners",
        "verdict",
        "match_start",
    )
    return (
        spans.filter(is_base | F.col("verdict").isin("live", "shared"))
        .withColumn("base_reach", F.coalesce(max_base_end, F.lit(0)))
        .filter(is_base | (F.col("end") > F.col("base_reach")))
        .groupBy("key")
        .agg(
            F.transform(
                F.sort_array(F.collect_list(span)),
                lambda span: span.dropFields("order"),
            ).alias("secrets")
        )
    )


def _mask_spans(spans: Column, marker: str) -> Column:
    """Mask the spans by joining the text outside them with ``marker``.

    With starts and ends sorted separately, the text between the nth end and the next start is outside every span.
    Substring cost grows with the offset, so the text is split into short blocks and each gap is read from its blocks.
    """
    gaps = F.struct(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}"), 0).alias(
            "blocks"
        ),
        F.concat(F.array(F.lit(0)), F.sort_array(spans["end"])).alias("from"),
        F.concat(F.sort_array(spans["start"]), F.array(F.length("text"))).alias("to"),
    )

    def join_gaps(gaps: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_block, last_block = (
                F.floor(position / _BLOCK_CHARACTERS) for position in (start, end)
            )
            block_text = F.array_join(
                F.slice(gaps["blocks"], first_block + 1, last_block - first_block + 1),
                "",
            )
            return F.when(
                start <= end,
                F.substring(block_text, start % _BLOCK_CHARACTERS + 1, end - start),
            )

        return F.array_join(F.zip_with(gaps["from"], gaps["to"], slice_text), marker)

    return _let(gaps, join_gaps)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
