import math
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, random_text, sample_rows
from tests.support import assert_same_rows, data_folder, collect_rows
from trendspark.llm.quality import (
    fit_quality,
    filter_by_quality,
    score_quality,
    text_statistics,
)
from trendspark.llm.queries import train_quality_model, quality_scores, read_table
from trendspark.llm.rule_ensemble import _fit_lasso_logistic, fit_rules


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def reference_statistics(text: str | None) -> dict[str, float]:
    data = (text or "").encode()
    words = re.findall(rb"\S+", data.lower())
    lines = [line.strip() for line in re.split(rb"[\r\n]", data) if line.strip()]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    char_classes = {
        "upper": rb"[A-Z]",
        "letter": rb"[A-Za-z\x80-\xff]",
        "digit": rb"\d",
        "space": rb"\s",
    }
    char_classes |= {
        "stop": rb"[.,;:]",
        "exclamation": rb"[!?]",
        "symbol": rb"[#$%&*+=@\\^_`~]",
        "markup": rb"[][|<>{}]",
    }
    ratios = {
        f"{name}_share": (len(re.findall(pattern, data)), data)
        for name, pattern in char_classes.items()
    } | {
        "n_words": (len(words), [text]),
        "word_length": (sum(map(len, words)), words),
        "words_per_line": (len(words), lines),
        "distinct_word_share": (len(set(words)), words),
        "top_word_share": (max(map(words.count, set(words)), default=0), words),
        "repeated_triple_share": (len(trigrams) - len(set(trigrams)), trigrams),
        "repeated_line_share": (len(lines) - len(set(lines)), lines),
        "ended_line_share": (sum(line[-1] in b'.!?"' for line in lines), lines),
    }
    return {
        name: count / len(items) if items else 0.0
        for name, (count, items) in ratios.items()
    }


def rule_matches(rule, features: dict[str, float]) -> bool:
    return all(
        (features[condition.feature] > condition.threshold) == condition.above
        for condition in rule.conditions
    )


def test_statistics_and_scores_match_reference_implementation(spark, table):
    rows = [
        *EDGE_CASE_ROWS[:-1],
        *sample_rows("documents", "doc_id", "text", size="sf0.001"),
    ]
    model = train_quality_model(spark, data_folder("sf0.001"))
    expected = []
    for doc_id, features in (
        (doc_id, reference_statistics(text)) for doc_id, text in rows
    ):
        log_odds = model.intercept + sum(
            weight
            for rule, weight in model.weights.items()
            if rule_matches(rule, features)
        )
        expected.append((doc_id, *features.values(), 1 / (1 + math.exp(-log_odds))))
    scored_df = score_quality(table(DOCS_SCHEMA, *rows), model).withColumn(
        "statistics", text_statistics(spark)
    )
    assert_same_rows(scored_df.select("doc_id", "statistics.*", "score"), expected)


def test_weights_satisfy_lasso_optimality_conditions():
    rng, penalty = np.random.default_rng(5), 0.01
    design = rng.random((30, 1500)) < 0.3
    labels = (
        rng.random(1500) < 1 / (1 + np.exp(1 - 3 * design[0] + 2 * design[1]))
    ).astype(float)
    intercept, weights = _fit_lasso_logistic(design, labels, 0.0, penalty)
    residuals = 1 / (1 + np.exp(-intercept - weights @ design)) - labels
    gradient = design @ residuals / len(labels)
    active = weights != 0
    assert 2 <= active.sum() < 10 and abs(residuals.mean()) < penalty / 20
    assert np.allclose(
        gradient[active], -penalty * np.sign(weights[active]), atol=penalty / 20
    )
    assert np.abs(gradient[~active]).max() <= penalty * 1.05


def test_held_out_recall_is_high_for_both_classes(spark):
    scores = {
        row[0]: row[1:]
        for row in collect_rows(quality_scores(spark, data_folder("sf0.01")))
    }
    assert len(scores) == len(sample_rows("documents", "doc_id"))
    assert all(
        held_out == is_held_out(doc_id) and predicted == (score >= 0.5)
        for doc_id, (held_out, score, predicted) in scores.items()
    )
    for label in (0, 1):
        held_out_ids = [
            doc_id
            for doc_id, quality in sample_rows("labels", "doc_id", "quality")
            if is_held_out(doc_id) and quality == label
        ]
        assert np.mean([scores[doc_id][2] == label for doc_id in held_out_ids]) >= 0.9


def test_model_ignores_held_out_labels_row_order_and_duplicates(spark, corpus_folder):
    docs = sample_rows("documents", "doc_id", "text")
    labels = sample_rows("labels", "doc_id", "quality")
    flipped_labels = [
        (doc_id, 1 - quality if is_held_out(doc_id) else quality)
        for doc_id, quality in labels
    ]
    modified_folder = corpus_folder(
        documents=docs[::-1] + docs[:99],
        labels=flipped_labels * 2 + [(None, 0), (5, None), (-1, 0)],
    )
    assert train_quality_model(spark, modified_folder) == train_quality_model(
        spark, data_folder("sf0.01")
    )


def test_max_examples_samples_labelled_documents_with_lowest_hashes(spark):
    docs_df, labels_df = (
        read_table(spark, data_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    lowest_hash_df = (
        labels_df.filter("quality is not null").orderBy(F.xxhash64("doc_id")).limit(100)
    )
    model = fit_quality(docs_df, labels_df, max_examples=100)
    assert model.weights and model == fit_quality(docs_df, lowest_hash_df)


def test_rules_learn_conjunction_and_compiled_scores_match_numpy(spark):
    features = dict(zip("abcd", np.random.default_rng(3).random((4, 2000))))
    labels = ((features["a"] > 0.5) & (features["b"] <= 0.3)).astype(float)
    model = fit_rules(features, labels)
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {condition.feature for condition in top_rule.conditions} == {
        "a",
        "b",
    } and len(model.weights) < 20
    log_odds = model.intercept + sum(
        weight * rule.holds(features) for rule, weight in model.weights.items()
    )
    scores_df = spark.createDataFrame(pa.table(features)).select(
        model.probability(F.struct(*features))
    )
    assert np.allclose(np.ravel(collect_rows(scores_df)), 1 / (1 + np.exp(-log_odds)))
    assert np.mean((log_odds > 0) == labels) > 0.99


def test_filter_keeps_high_quality_rows_and_preserves_input_columns(table):
    # The low-quality text is synthetic.
    rows = [
        (n, random_text(n, 40) if n % 2 else random_text(n, 40).replace(" ", "$$$ "))
        for n in range(60)
    ]
    labels_df = table(
        "doc_id bigint, quality int, text string",
        *[(n, n % 2, "clash") for n in range(40)],
    )
    docs_df = table(
        f"{DOCS_SCHEMA}, score string, label string",
        *[(*row, "mine", "mine") for row in rows],
    )
    filtered_df = filter_by_quality(
        docs_df, fit_quality(docs_df, labels_df, max_examples=30)
    )
    assert_same_rows(filtered_df, [(*row, "mine", "mine") for row in rows[1::2]])


def test_edge_case_rows_score_one_half_without_labels(table):
    docs_df = table(DOCS_SCHEMA, *EDGE_CASE_ROWS)
    scored_df = score_quality(
        docs_df, fit_quality(docs_df, table("doc_id bigint, quality int"))
    )
    assert_same_rows(scored_df, [(*row, 0.5) for row in EDGE_CASE_ROWS])


def test_scores_edge_case_rows_and_treats_null_text_as_empty(spark, table):
    scored_rows = collect_rows(
        score_quality(
            table(DOCS_SCHEMA, *EDGE_CASE_ROWS),
            train_quality_model(spark, data_folder("sf0.001")),
        )
    )
    scores = {doc_id: score for doc_id, _, score in scored_rows}
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 < score < 1 for score in scores.values()
    )
    assert scores[901] == scores[902]
