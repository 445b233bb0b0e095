"""Extract candidate licence notice regions from a text and detect the licences that each declares.

A template is aligned with a region wherever the two share enough word n-grams, and the aligned span is scored against
it by the cosine similarity of sparse TF-IDF vectors of unigrams and bigrams. High similarity does not imply identical
licence terms, since a single word can turn a free licence into a restricted one, so the span must also match the
template's distinguishing terms. Only built-in Spark functions are used.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.llm.license_templates import (
    DISTINGUISHING_TERM_PATTERN,
    FAMILY_NAME_PATTERN,
    MENTION_ONLY,
    RIGHTS_RESERVED,
    UNRECOGNISED,
)
from trendspark.llm.runtime import store, store_and_count
from trendspark.operators.joins import broadcast_if_small, union_by_name
from trendspark.sources.locations import Location

# Keywords only locate a notice. The whole paragraph is scored, including lines without a keyword.
_KEYWORD_PATTERN = "licen|rights reserved|released under|permi|distribut|warrant|software|conditions|public domain|cc0 "

# A line containing only whitespace and comment markers ends a paragraph.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}]*\n"
# Maximum number of characters kept on either side of a keyword within a paragraph.
_CONTEXT_CHARS = 400
_SPLIT_MARKER = "\x00"

_SPDX_TAG_PATTERN = r"spdx-license-identifier:[ \t(]*([\w.+:-]++(?:[ \t)]++(?:and|or|with)[ \t(]++[\w.+:-]++)*+)"

# Patterns for a declaration that a named licence applies, and for a reference to a separate licence file.
_DECLARATION_PATTERN = (
    r"\b(?:(?:licensed|released|distributed|available|provided|it) under|governed by|subject to)"
    r"(?: the terms(?: and conditions)? of)? (?:the|an?) (?:(?!th(?:e|is|at) |such )\w+ ){1,6}license\b"
    r"|\A(?:\w+ ){1,6}license (?:version )?\d{1,2}\b"
)
_FILE_REFERENCE_PATTERN = r"\bfound in the (?:license|copying)\b"

# A span is scored if at least this fraction, or this number, of its template's word trigrams are aligned.
_ANCHORED_SHARE, _ENOUGH_ANCHORS = 1 / 3, 8
_CHARACTERS_PER_TASK = 1 << 20


def has_cue(lowered: Column) -> Column:
    return lowered.rlike(_KEYWORD_PATTERN)


def extract_notice_regions(lowered: Column) -> Column:
    """Return the runs of paragraphs with a keyword in lowercased text, in order. Each SPDX tag is a separate region."""

    def trim_to_context(segment: Column) -> Column:
        trimmed = F.concat_ws(
            _SPLIT_MARKER,
            F.left(segment, F.lit(_CONTEXT_CHARS)),
            F.right(segment, F.lit(_CONTEXT_CHARS)),
        )
        return F.when(F.length(segment) > 2 * _CONTEXT_CHARS, trimmed).otherwise(
            segment
        )

    paragraphs = F.transform(
        F.split(lowered, _PARAGRAPH_END),
        lambda text: F.when(has_cue(text), text).otherwise(_SPLIT_MARKER),
    )
    segments = F.split(F.array_join(paragraphs, "\n"), f"(?={_KEYWORD_PATTERN})")
    delimited = F.regexp_replace(
        F.array_join(F.transform(segments, trim_to_context), ""),
        _SPDX_TAG_PATTERN,
        f"{_SPLIT_MARKER}$0{_SPLIT_MARKER}",
    )
    return F.array_distinct(F.filter(F.split(delimited, _SPLIT_MARKER), has_cue))


def detect_declared_licenses(
    regions: DataFrame, templates: DataFrame, min_similarity: float, scratch: Location
) -> DataFrame:
    """Given distinct ``region`` and ``text`` rows, return each ``license`` with its ``similarity`` and ``place``."""
    normalized_templates = (
        templates.select("license", normalize_words(F.lower("text")).alias("words"))
        .dropna()
        .distinct()
    )
    templates = store(
        normalized_templates.filter(F.col("words") != "").withColumn(
            "template", F.xxhash64("*")
        ),
        scratch,
    )
    is_tag = F.col("text").rlike(rf"\A{_SPDX_TAG_PATTERN}")
    text_regions = store(
        regions.filter(~is_tag).select(
            "region", normalize_words(F.col("text")).alias("words")
        ),
        scratch,
    )
    scored_spans = store(
        _score_anchored_runs(text_regions, templates, scratch).filter(
            F.col("similarity") >= min_similarity
        ),
        scratch,
    )

    matches = scored_spans.filter("agrees")
    is_declaration = F.col("words").rlike(_DECLARATION_PATTERN) & ~F.col("words").rlike(
        _FILE_REFERENCE_PATTERN
    )
    unknown_licenses = (
        text_regions.filter(is_declaration)
        .select("region")
        .union(scored_spans.filter("has_other_terms").select("region"))
        .join(
            matches.filter(F.col("license") != RIGHTS_RESERVED), "region", "left_anti"
        )
        .withColumns({"license": F.lit(UNRECOGNISED), "place": F.lit(0)})
    )
    known_licenses = _resolve_overlapping_matches(matches).filter(
        F.col("license") != MENTION_ONLY
    )
    return union_by_name(
        [
            known_licenses,
            unknown_licenses,
            _match_spdx_tags(regions.filter(is_tag), templates),
        ]
    )


def normalize_words(lowered: Column) -> Column:
    """Normalize text to space-separated word and number tokens. For example, "v2.0" becomes "version 2"."""
    words = F.array_join(
        F.regexp_extract_all(lowered, F.lit(r"\d+\.\d+|\d+|\p{L}+"), 0), " "
    )
    for pattern, replacement in {
        "licenc": "licens",
        r"\.0\b": "",
        r"gplv\b": "gpl v",
        r"\bv(?= \d)": "version",
    }.items():
        words = F.regexp_replace(words, pattern, replacement)
    return words


def _match_spdx_tags(tags: DataFrame, templates: DataFrame) -> DataFrame:
    """Extract the licences from SPDX expressions. Identifiers are exact, so an unknown one is never fuzzy-matched."""
    expression = F.regexp_replace(
        F.regexp_extract("text", _SPDX_TAG_PATTERN, 1),
        r"\s+with\s+\S+|-only\b|-or-later\b|\+",
        "",
    )
    spdx_ids = F.regexp_extract_all(
        expression, F.lit(r"(?<![\w.:-])(?!(?:and|or)[ \t(])[\w.:-]*\w"), 0
    )
    known_ids = templates.groupBy(F.lower("license").alias("name")).agg(
        F.min("license").alias("known")
    )
    tag_licenses = tags.select(
        "region", F.posexplode(spdx_ids).alias("place", "name")
    ).join(known_ids, "name", "left")
    similarity = F.when(F.col("known").isNotNull(), 1.0).alias("similarity")
    return tag_licenses.select(
        "region",
        "place",
        F.coalesce("known", F.lit(UNRECOGNISED)).alias("license"),
        similarity,
    )


def _score_anchored_runs(
    text_regions: DataFrame, templates: DataFrame, scratch: Location
) -> DataFrame:
    """Compute each anchored span's ``similarity`` to its template and compare their distinguishing terms."""
    idf, weights, unseen_idf = _term_weights(templates, scratch)
    norms = weights.groupBy("template").agg(
        F.sqrt(F.sum(F.col("template_weight") ** 2)).alias("template_norm")
    )
    template_features = templates.select(
        "template", "license", _extract_distinguishing_terms().alias("expected")
    ).join(norms, "template")

    # A region explodes to many times its size in terms, so size the partitions for that and keep each region in one.
    n_characters = text_regions.agg(F.sum(F.length("words"))).first()[0] or 0
    n_partitions = max(
        math.ceil(n_characters / _CHARACTERS_PER_TASK),
        text_regions.sparkSession.sparkContext.defaultParallelism,
    )
    spans = store(
        _find_anchored_runs(
            text_regions.repartition(n_partitions, "region"), templates, scratch
        ),
        scratch,
    )
    # The same notice appears in many regions, so deduplicate the spans and score each one once.
    spans = spans.withColumn("wording", F.xxhash64("template", "words"))
    distinct_spans = (
        spans.select("wording", "template", "words")
        .distinct()
        .repartition(n_partitions, "wording")
    )

    weight = F.col("tf") * F.coalesce("idf", unseen_idf)
    cosine_components = (
        _term_frequencies(distinct_spans, "wording", "template")
        .join(idf, "term", "left")
        .join(weights, ["template", "term"], "left")
        .groupBy("wording")
        .agg(
            F.sum(weight * F.col("template_weight")).alias("product"),
            F.sqrt(F.sum(weight**2)).alias("norm"),
        )
    )

    def is_missing_any(field: str, checked_col: str, reference_col: str) -> Column:
        return (
            F.size(
                F.array_except(F.col(reference_col)[field], F.col(checked_col)[field])
            )
            > 0
        )

    in_family = ~is_missing_any("names", "found", "expected")
    has_extra_terms = is_missing_any("terms", "expected", "found")
    scored = distinct_spans.select(
        "wording", "template", _extract_distinguishing_terms().alias("found")
    ).join(cosine_components.hint("merge"), "wording")
    scored = scored.join(
        broadcast_if_small(*store_and_count(template_features, scratch)), "template"
    ).select(
        "wording",
        "license",
        "template_norm",
        # Round so that floating-point summation order cannot break ties.
        F.round(F.col("product") / F.col("norm") / F.col("template_norm"), 6).alias(
            "similarity"
        ),
        (
            in_family & ~has_extra_terms & ~is_missing_any("terms", "found", "expected")
        ).alias("agrees"),
        (in_family & has_extra_terms).alias("has_other_terms"),
    )
    return spans.select("region", "first", "last", "wording").join(
        store(scored, scratch), "wording"
    )


def _find_anchored_runs(
    text_regions: DataFrame, templates: DataFrame, scratch: Location
) -> DataFrame:
    """Align templates with regions and return each span's ``words`` and its ``first`` and ``last`` anchored positions.

    An anchor is a word trigram of a template, or the whole template if it has fewer than three words.
    """
    templates_with_length = templates.withColumn(
        "length", F.size(F.split("words", " "))
    )
    ngram_sizes = sorted(
        row[0]
        for row in templates_with_length.select(F.least("length", F.lit(3)))
        .distinct()
        .collect()
    ) or [3]

    def explode_ngrams(df: DataFrame, n: int, *keep_cols: str) -> DataFrame:
        ngrams = F.regexp_extract_all(
            "words", F.lit(rf"(?<![^ ])(?=({' '.join(['[^ ]++'] * n)}))"), 1
        )
        return df.select(*keep_cols, F.posexplode(ngrams).alias("at", "anchor"))

    ngram_size = F.least("length", F.lit(3))
    template_anchors = union_by_name(
        explode_ngrams(
            templates_with_length.filter(ngram_size == n), n, "template", "length"
        )
        for n in ngram_sizes
    )
    template_anchors = broadcast_if_small(
        *store_and_count(template_anchors.withColumnRenamed("at", "offset"), scratch)
    )
    spans = (
        union_by_name(explode_ngrams(text_regions, n, "region") for n in ngram_sizes)
        .join(template_anchors, "anchor")
        .groupBy(
            "region",
            "template",
            (F.col("at") - F.col("offset")).alias("start"),
            "length",
        )
        .agg(
            F.count("*").alias("n_anchors"),
            F.min("at").alias("first"),
            F.max(F.col("at") + ngram_size - 1).alias("last"),
        )
        .filter(
            F.col("n_anchors")
            >= F.least((F.col("length") - 2) * _ANCHORED_SHARE, F.lit(_ENOUGH_ANCHORS))
        )
    )
    # Shift an out-of-bounds span back into the region so that it keeps the template's length.
    start = F.greatest(
        F.least("start", F.size("all_words") - F.col("length")), F.lit(0)
    )
    span_text = F.array_join(F.slice("all_words", start + 1, "length"), " ")
    region_tokens = text_regions.select(
        "region", F.split("words", " ").alias("all_words")
    )
    # A sort-merge join buffers each text once for all of its spans and avoids collecting the texts for a broadcast.
    return spans.join(region_tokens.hint("merge"), "region").select(
        "region", "template", "first", "last", span_text.alias("words")
    )


def _extract_distinguishing_terms() -> Column:
    patterns = {"names": FAMILY_NAME_PATTERN, "terms": DISTINGUISHING_TERM_PATTERN}
    return F.struct(
        *[
            F.regexp_extract_all("words", F.lit(patterns[field]), 0).alias(field)
            for field in patterns
        ]
    )


def _term_frequencies(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency of each unigram and bigram in ``words``, per key."""
    terms = F.concat(
        F.split("words", " "),
        F.regexp_extract_all("words", F.lit(r"(?<![^ ])(?=([^ ]+ [^ ]+))"), 1),
    )
    grouped = df.select(*keys, F.explode(terms).alias("term")).groupBy(*keys, "term")
    return grouped.agg((1 + F.log(F.count("*"))).alias("tf"))


def _term_weights(
    templates: DataFrame, scratch: Location
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the ``idf`` of each ``term``, its ``template_weight`` per template, and the IDF for unseen terms."""
    n_licenses = templates.select("license").distinct().count()

    def smoothed_idf(n_licenses_with_term: Column) -> Column:
        return 1 + F.log((1 + n_licenses) / (1 + n_licenses_with_term))

    terms = _term_frequencies(templates, "license", "template")
    idf = smoothed_idf(
        F.size(F.collect_set("license").over(Window.partitionBy("term")))
    )
    terms_with_idf, n_terms = store_and_count(terms.withColumn("idf", idf), scratch)
    weights = terms_with_idf.select(
        "template", "term", (F.col("tf") * F.col("idf")).alias("template_weight")
    )
    idf_by_term = terms_with_idf.select("term", "idf").distinct()
    return (
        broadcast_if_small(idf_by_term, n_terms),
        broadcast_if_small(weights, n_terms),
        smoothed_idf(F.lit(1)),
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Group matches with overlapping anchors into one notice and keep the best by text coverage and similarity.

    This prevents a licence that is only mentioned in a longer notice from being reported as a second licence.
    """
    window = Window.partitionBy("region").orderBy("first", "last")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    match_score = F.round(F.col("similarity") ** 4 * F.col("template_norm"), 4)
    best_match = F.min(
        F.struct((-match_score).alias("weakness"), "license", "similarity")
    )
    return (
        matches.withColumn("begins", ~(F.col("first") <= prev_max_end).eqNullSafe(True))
        .withColumn("notice", F.count_if("begins").over(window))
        .groupBy("region", "notice")
        .agg(F.min("first").alias("place"), best_match.alias("best"))
        .select("region", "place", "best.license", "best.similarity")
    )
