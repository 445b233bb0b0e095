import hashlib
import sys

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, random_text, sample_rows
from tests.support import assert_same_rows, collect_rows
from trendspark.llm import bpe
from trendspark.llm.queries import RANKS, bpe_round_trip, get_vocabulary_path
from trendspark.llm.word_cache import SPLIT_PATTERN


def reference_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoders():
    ranks = bpe.parse_ranks(get_vocabulary_path(RANKS).read_bytes())
    return bpe.BacktrackingEncoder(ranks).encode, reference_encoder(ranks)


def test_sample_and_edge_case_documents_match_tiktoken_and_round_trip(
    spark, corpus_folder, encoders
):
    rows = sample_rows("documents", "doc_id", "text", size="sf0.001") + EDGE_CASE_ROWS

    def expected_row(doc_id, text):
        ids = np.array(encoders[1](text), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids.tobytes()).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert_same_rows(
        bpe_round_trip(spark, corpus_folder(documents=rows)),
        [expected_row(n, t or "") for n, t in rows],
    )


@settings(deadline=None, max_examples=500)
@given(EDGE_CASE_TEXTS | st.text())
def test_arbitrary_text_matches_tiktoken(encoders, text):
    assert encoders[0](text.encode()) == encoders[1](text)


def test_pretokenization_matches_tiktoken_across_code_points(encoders):
    codes = [
        code
        for code in [*range(0x40000), *range(0xE0000, sys.maxunicode, 97)]
        if not 0xD800 <= code < 0xE000
    ]
    # The contraction stays intact after a letter or digit; other characters are grouped with the apostrophe.
    assert [
        code
        for code in codes
        if encoders[0](f"{chr(code)}'s".encode()) != encoders[1](f"{chr(code)}'s")
    ] == []


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.lists(st.text("abc"), max_size=9),
)
def test_arbitrary_vocabulary_matches_tiktoken_even_with_unreachable_tokens(
    tokens, texts
):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([n]) for n in range(256)), *map(str.encode, tokens)]
        )
    }
    text = "\n".join([*texts, *tokens, "".join(tokens)])
    assert bpe.BacktrackingEncoder(ranks).encode(text.encode()) == reference_encoder(
        ranks
    )(text)


@pytest.mark.parametrize(
    "unit",
    ["a", " ", "-=", random_text(8, 20).replace(" ", "").replace("😀", "")],
    ids=len,
)
def test_very_long_pretoken_matches_tiktoken(encoders, unit):
    text = unit * (30_000 // len(unit))
    assert encoders[0](text.encode()) == encoders[1](text)


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_preserves_extra_columns_and_invalid_utf8(table, packed):
    # The bytes are deliberately invalid UTF-8.
    ranks = get_vocabulary_path(RANKS)
    text = b"ok \xff\xc3 end"
    docs = table("ids string, note string", ("clash", "mine")).withColumn(
        "text", F.lit(text).cast("string")
    )
    assert collect_rows(
        bpe.decode(bpe.encode(docs, ranks, packed), ranks), "note", "decoded"
    ) == [("mine", text)]


def test_round_trip_handles_special_column_names_and_empty_input(table):
    docs = table("text string, a.b bigint, `c` bigint", ("é word", 1, 2))
    for df, expected in ((docs, [(1, 2, "é word".encode())]), (docs.limit(0), [])):
        decoded = bpe.decode(
            bpe.encode(df, get_vocabulary_path(RANKS)), get_vocabulary_path(RANKS)
        )
        assert collect_rows(decoded.drop("ids")) == expected and decoded.columns[
            :2
        ] == ["a.b", "`c`"]
