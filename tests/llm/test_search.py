import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, random_text
from tests.support import assert_same_rows, collect_rows
from trendspark.llm import postings
from trendspark.llm.max_score import ShardSearch, top_k_across_shards
from trendspark.llm.postings import (
    BLOCK_POSTINGS,
    build_shard,
    decode_varints,
    encode_varints,
)
from trendspark.llm.search import (
    Bm25,
    build_index,
    extend_index,
    rank_documents,
    search,
)
from trendspark.sources.locations import Location

ITEMS_SCHEMA = "item_id bigint, text string"


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(rows, items, k, k1=12, b=25):
    docs = [
        (doc_id, counts) for doc_id, text in rows if (counts := Counter(terms(text)))
    ]
    n_terms = sum(counts.total() for _, counts in docs)
    doc_freq = Counter(term for _, counts in docs for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1)))
        for term, n in doc_freq.items()
    }
    for item_id, text in set(items):
        query_tf, scored = Counter(terms(text)), []
        for doc_id, tf in docs:
            length_norm = 100 - b + b * tf.total() * len(docs) // n_terms
            score = sum(
                query_tf[t]
                * idf[t]
                * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
                for t in query_tf.keys() & tf
            )
            scored += [(-score, doc_id is None, doc_id or 0, doc_id)] * (score > 0)
        yield from (
            (item_id, rank, hit[-1], -hit[0])
            for rank, hit in enumerate(sorted(scored)[:k], 1)
        )


def zipf_text(rng, n_words, n_terms=300):
    return " ".join(f"w{int(n_terms ** rng.random())}" for _ in range(n_words))


def make_shard_search(texts, ids=None):
    doc_ids = pa.array(ids or range(len(texts)), pa.int64())
    docs = pa.table({"doc_id": doc_ids, "text": pa.array(texts).cast(pa.binary())})
    return ShardSearch(
        pa.Table.from_batches(build_shard(0, docs)), lambda lengths: 900 + 10 * lengths
    )


def test_edge_case_documents_and_items_match_brute_force(table):
    items = [
        (1, random_text(907, 12)),
        (2, "ONE one İSTANBUL"),
        (None, random_text(906, 9)),
        (3, None),
        (4, "?!"),
        (5, "unknown"),
    ]
    items += [(1, random_text(907, 12)), (2, "42\u3000"), (6, random_text(910, 30_000))]
    docs_df = table(f"{DOCS_SCHEMA}, score string, term string", *EDGE_CASE_ROWS)
    assert_same_rows(
        rank_documents(docs_df, table(f"{ITEMS_SCHEMA}, item string", *items)),
        brute_force(EDGE_CASE_ROWS, items, 20),
    )


def test_small_shards_multiple_passes_and_custom_bm25_match_brute_force(
    table, tmp_path
):
    rng = random.Random(3)
    rows = [
        (rng.randrange(10**6), zipf_text(rng, rng.randint(0, 40))) for _ in range(1500)
    ]
    rows += [(n, rows[0][1] + " w7 w250") for n in range(700, 0, -1)]
    items = [(f"item {n}", zipf_text(rng, rng.randint(1, 12))) for n in range(30)] + [
        ("copies", "w7 w250")
    ]
    build_index(table(DOCS_SCHEMA, *rows), f"{tmp_path}/index", shard_bytes=20_000)
    for k, pass_bytes in ((5, 300), (1000, 10**6)):
        results_df = search(
            f"{tmp_path}/index",
            table("item_id string, text string", *items),
            k,
            pass_bytes,
            Bm25(9, 75),
        )
        assert_same_rows(results_df, brute_force(rows, items, k, 9, 75))


def test_empty_inputs_return_no_rows(table):
    assert (
        collect_rows(
            rank_documents(table(DOCS_SCHEMA), table(ITEMS_SCHEMA, (1, "word")))
        )
        == []
    )
    assert (
        collect_rows(
            rank_documents(
                table(DOCS_SCHEMA, (1, None), (2, "...")),
                table(ITEMS_SCHEMA, (1, "word")),
            )
        )
        == []
    )
    assert (
        collect_rows(
            rank_documents(table(DOCS_SCHEMA, (1, "word")), table(ITEMS_SCHEMA))
        )
        == []
    )


def test_rejects_invalid_parameters(table):
    with pytest.raises(ValueError):
        Bm25(b_percent=101)
    with pytest.raises(ValueError):
        search("unused", table(ITEMS_SCHEMA), k=0)


@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)))
def test_varints_round_trip(values):
    data, _ = encode_varints(np.array(values, np.int64))
    assert decode_varints(data).tolist() == values


@settings(deadline=None, max_examples=60)
@given(
    st.integers(),
    st.integers(1, 900),
    st.integers(1, 30),
    st.sampled_from([3, 30, 300]),
)
def test_pruning_preserves_top_k_and_breaks_ties_by_document_order(
    seed, n_documents, k, n_terms
):
    rng = random.Random(seed)
    texts = [zipf_text(rng, rng.randint(1, 8), n_terms) for _ in range(n_documents)]
    query = {
        term: rng.choice([1, 40, 3000]) for term in terms(zipf_text(rng, 12, n_terms))
    }
    scores = [
        sum(
            query.get(term, 0) * (10**9 * tf // (1000 * tf + 900 + 10 * counts.total()))
            for term, tf in counts.items()
        )
        for counts in map(Counter, map(terms, texts))
    ]
    expected = sorted(
        (-score, doc_index) for doc_index, score in enumerate(scores) if score
    )[:k]
    assert [
        (-score, doc_index)
        for doc_index, score in zip(*make_shard_search(texts).best(query, k))
    ] == expected


def test_block_max_bounds_prune_candidates_that_posting_list_bounds_would_keep():
    # The common term has a high frequency only in the first documents, so block-max bounds prune all later ones.
    texts = (
        ["rare " + "common " * 9] * 3
        + ["rare common " + "filler " * 8] * 6000
        + ["rare rare"]
    )
    shard = make_shard_search(texts)
    n_blocks = math.ceil(len(texts) / BLOCK_POSTINGS)
    assert shard.best({b"rare": 1000, b"common": 900}, 3)[0].tolist() == [0, 1, 2]
    assert n_blocks <= shard.n_decompressed <= n_blocks + 5


@settings(deadline=None, max_examples=60)
@given(st.integers(), st.integers(1, 8), st.integers(1, 30), st.sampled_from([3, 300]))
def test_top_k_across_shards_matches_single_shard_including_ties(
    seed, n_shards, k, n_terms
):
    rng = random.Random(seed)
    texts = [zipf_text(rng, rng.randint(1, 4), n_terms) for _ in range(300)]
    ids = [
        rng.choice([None, rng.randint(-500, 500), 2**62 + rng.randint(0, 9)])
        for _ in texts
    ]
    query = {
        term: rng.choice([1, 40, 3000]) for term in terms(zipf_text(rng, 12, n_terms))
    }
    single_shard = make_shard_search(texts, ids)
    shards = [
        make_shard_search(texts[n::n_shards], ids[n::n_shards]) for n in range(n_shards)
    ]
    doc_indices, scores = single_shard.best(query, k)
    actual = top_k_across_shards(shards, [{}, query], k).to_pydict()
    assert actual == {
        "item": [1] * len(scores),
        "doc_id": single_shard.doc_ids.take(doc_indices).to_pylist(),
        "score": [*scores],
    }


def test_shard_below_top_k_threshold_is_not_decompressed():
    high_score_shard = make_shard_search(["rare common"] * 3)
    low_score_shard = make_shard_search(["common filler"] * 500, range(3, 503))
    assert top_k_across_shards(
        [high_score_shard, low_score_shard], [{b"rare": 1000, b"common": 900}], 3
    )["doc_id"].to_pylist() == [0, 1, 2]
    assert low_score_shard.n_decompressed == 0


def test_shard_can_span_multiple_arrow_batches(table, tmp_path, configure):
    rng = random.Random(5)
    rows = [(n, zipf_text(rng, 9, 30)) for n in range(400, 0, -1)]
    items = [(1, zipf_text(rng, 20, 30))]
    build_index(table(DOCS_SCHEMA, *rows), f"{tmp_path}/index", shard_bytes=3000)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})
    assert_same_rows(
        search(f"{tmp_path}/index", table(ITEMS_SCHEMA, *items), 7),
        brute_force(rows, items, 7),
    )


def test_incremental_index_with_heterogeneous_segments_matches_brute_force(
    table, tmp_path
):
    rng = random.Random(8)
    folder = f"{tmp_path}/index"
    items = [(n, zipf_text(rng, 8)) for n in range(20)]
    rows = []
    for segment, (n_documents, n_words) in enumerate(
        [(600, 5), (0, 0), (150, 400), (900, 2)]
    ):
        new_rows = [
            (rng.randrange(2000), zipf_text(rng, rng.randint(0, n_words)))
            for _ in range(n_documents)
        ]
        mtimes_before = {
            file: file.stat().st_mtime_ns for file in tmp_path.rglob("part-*")
        }
        assert extend_index(table(DOCS_SCHEMA, *new_rows), folder, segment)
        assert all(
            file.stat().st_mtime_ns == mtime for file, mtime in mtimes_before.items()
        )
        rows += new_rows
        assert_same_rows(
            search(folder, table(ITEMS_SCHEMA, *items), 4), brute_force(rows, items, 4)
        )


def test_uncommitted_segment_is_ignored_and_retry_is_idempotent(
    table, tmp_path, monkeypatch
):
    def search_doc_ids() -> list[tuple]:
        return sorted(
            collect_rows(search(folder, table(ITEMS_SCHEMA, (1, "word"))), "doc_id")
        )

    folder = f"{tmp_path}/index"
    new_docs_df = table(DOCS_SCHEMA, (2, "another word"))
    with pytest.raises(FileNotFoundError):
        search_doc_ids()
    build_index(table(DOCS_SCHEMA, (1, "word")), folder)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "claim", lambda *_: 1 / 0)
        extend_index(new_docs_df, folder, 1)
    assert search_doc_ids() == [(1,)]
    assert [extend_index(new_docs_df, folder, 1) for _ in range(2)] == [True, False]
    assert search_doc_ids() == [(1,), (2,)]
    with pytest.raises(FileExistsError):
        build_index(new_docs_df, folder)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(1, 10**9) | st.integers(1, 9), st.integers(0, 10**6)),
        min_size=1,
        max_size=5,
    ),
    st.builds(Bm25, st.integers(0, 40), st.integers(0, 100)),
    st.integers(1, 10**12),
    st.integers(1, 10**5),
)
def test_rescaled_max_impacts_are_upper_bounds_for_any_corpus(
    documents, bm25, n_documents, mean_length
):
    tf, n_other_words = np.array(documents).T
    lengths = tf + n_other_words
    norms = bm25.norms(n_documents, n_documents * mean_length, lengths)
    bounds = postings.rescale_max_impacts(
        postings.impact(tf, postings.shard_local_norms(lengths)), lengths, norms
    )
    assert (bounds >= postings.impact(tf, norms)).all()


def test_build_shard_is_independent_of_chunk_size(monkeypatch):
    rng = random.Random(9)
    texts = [zipf_text(rng, rng.choice([0, 3, 200])) for _ in range(300)]
    docs = pa.table(
        {"doc_id": range(len(texts)), "text": pa.array(texts).cast(pa.binary())}
    )
    expected = build_shard(0, docs)
    monkeypatch.setattr(
        postings, "portions", lambda texts: [slice(n, n + 1) for n in range(len(texts))]
    )
    monkeypatch.setattr(postings, "_BLOCKS_AT_ONCE", 3)
    assert build_shard(0, docs) == expected
