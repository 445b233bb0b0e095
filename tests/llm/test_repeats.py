import hashlib
import random
from collections import Counter
from itertools import compress, groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, random_text, sample_rows
from tests.support import assert_same_rows
from trendspark.llm.queries import repeated_passages
from trendspark.llm.repeats import remove_duplicate_substrings
from trendspark.llm.runtime import store
from trendspark.llm.suffix_sort import HASH_BASE, sort_suffixes


def brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = bytearray(b"\1" * len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                keep_mask[i : i + window] = bytes(window)
        removed_runs = [
            list(run)
            for is_kept, run in groupby(range(len(text)), keep_mask.__getitem__)
            if not is_kept
        ]
        yield doc_id, len(text), [
            {"start": run[0], "end": run[-1] + 1} for run in removed_runs
        ], bytes(compress(text, keep_mask))


def test_sample_and_edge_case_documents_match_brute_force(spark, corpus_folder):
    boundary_text = "".join(random.Random(4).choices("abcdefgh", k=700))
    rows = sample_rows("documents", "doc_id", "text", size="sf0.001") + EDGE_CASE_ROWS
    rows += [
        (1001, f"<{boundary_text[:200]}>{boundary_text[200:399]}"),
        (1002, f"({boundary_text[:200]}){boundary_text[200:399]}"),
    ]
    rows += [
        (1003, boundary_text[400:550]),
        (1004, boundary_text[550:]),
        (1005, boundary_text[400:]),
    ]
    rows += [(1006, "x" * 200), (1007, "y" * 201), (1008, "abcdefg" * 20_000)]
    rows += [(1009, random_text(910, 30_000)[50_000:90_000])]
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force(rows, 200)
    ]
    assert_same_rows(repeated_passages(spark, corpus_folder(documents=rows)), expected)


@pytest.mark.parametrize("window", [1, 16])
def test_skewed_buckets_are_split_without_missing_duplicates(table, configure, window):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 70})
    rng = random.Random(5)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randint(0, 80))) + chr(200 + n))
        for n in range(150)
    ]
    rows += rows[:5] * 3
    docs_df = table(
        f"{DOCS_SCHEMA}, key string, start string",
        *[(*row, "clash", "clash") for row in rows],
    )
    assert_same_rows(
        remove_duplicate_substrings(docs_df, min_bytes=window, bucket_suffixes=40),
        brute_force(rows, window),
    )


def test_full_texts_are_shuffled_once_before_suffix_sort(
    table, configure, monkeypatch, capsys
):
    def explain_and_store(df, *args):
        if "end" in df.columns:
            df.explain()
        return store(df, *args)

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr("trendspark.llm.repeats.store", explain_and_store)
    remove_duplicate_substrings(table(DOCS_SCHEMA, (1, "x" * 300)))
    # The other two exchanges shuffle the list of requested segments and the segments themselves.
    assert capsys.readouterr().out.count("Exchange") == 3


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=9, max_size=200).map(bytes),
    st.integers(1, 9),
)
def test_sort_suffixes_sorts_within_buckets_and_returns_lcp_array(text, depth):
    starts = np.arange(len(text) - depth + 1)
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, starts % 3, depth
    )
    keys = [(start % 3, text[start : start + depth]) for start in suffix_array]
    assert sorted(suffix_array) == list(starts) and keys == sorted(keys)
    assert list(lcp[1:]) == [
        len(commonprefix([a[1], b[1]])) * (a[0] == b[0]) for a, b in zip(keys, keys[1:])
    ]


def test_sort_suffixes_detects_hash_collision_and_retries():
    text = bytes(random.Random(6).choices(b"ab", k=300))
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(280)
    # With base 1, the hash is the sum of the bytes, so all anagrams collide.
    with pytest.raises(ValueError, match="collided"):
        sort_suffixes(data, starts, starts * 0, 20, bases=[1])
    suffix_array, _ = sort_suffixes(data, starts, starts * 0, 20, bases=[1, HASH_BASE])
    assert [text[start : start + 20] for start in suffix_array] == sorted(
        text[start : start + 20] for start in starts
    )
