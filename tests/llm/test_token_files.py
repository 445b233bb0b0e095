import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    random_text,
    sample_rows,
)
from tests.support import collect_rows
from trendspark.llm.queries import TOKENIZER, token_file_contents, get_vocabulary_path
from trendspark.llm.token_files import read_tokens, text_encoder, write_tokens
from trendspark.llm.token_shard import ShardLayout, ShardReader, ShardWriter


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(get_vocabulary_path(TOKENIZER)))


@pytest.fixture(scope="module")
def encode():
    return text_encoder(get_vocabulary_path(TOKENIZER).read_text("utf-8"))


def packed(ids: list[int], layout: ShardLayout) -> bytes:
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, layout)
    for doc_id, doc_tokens in enumerate(np.array_split(np.array(ids, np.uint32), 3)):
        writer.append(pa.array([doc_id]), np.array([len(doc_tokens)]), doc_tokens)
    writer.finish()
    return sink.getvalue().to_pybytes()


def test_token_files_match_reference_tokenizer_in_doc_id_order(
    spark, corpus_folder, configure, tokenizer
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = (
        sample_rows("documents", "doc_id", "text", size="sf0.001") + EDGE_CASE_ROWS
    )[::-1]
    actual = sorted(
        collect_rows(token_file_contents(spark, corpus_folder(documents=rows))),
        key=lambda row: row[1],
    )
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, ids in encoded
    ]
    assert sorted(
        ((doc_id, size, crc) for doc_id, _, size, crc in actual), key=repr
    ) == sorted(expected, key=repr)
    doc_ids, starts, sizes, _ = zip(*actual)
    assert doc_ids[0] is None and list(doc_ids[1:]) == sorted(doc_ids[1:])
    assert list(starts) == [0, *np.cumsum(sizes)[:-1]]


def test_custom_tokenizer_round_trips_across_multiple_bit_plane_shards(
    spark, table, configure, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    tokenizer_path = get_vocabulary_path("word_bpe_49k.json")
    folder = str(tmp_path / "with space")
    docs_df = table(
        f"{DOCS_SCHEMA}, start string",
        *[(n, random_text(n, 20), "clash") for n in range(30)],
    )
    manifest_df = write_tokens(
        docs_df,
        folder,
        tokenizer_path,
        end_id=0,
        shard_ids=300,
        layout=ShardLayout(chunk_ids=100, plane_bits=1),
    )
    assert (
        manifest_df.count() == len(list((tmp_path / "with space").glob("*.tokens"))) > 3
    )
    custom_tokenizer = Tokenizer.from_file(str(tokenizer_path))
    expected = [
        (
            n,
            [
                *custom_tokenizer.encode(
                    random_text(n, 20), add_special_tokens=False
                ).ids,
                0,
            ],
        )
        for n in range(30)
    ]
    assert (
        collect_rows(read_tokens(spark, folder).orderBy("start"), "doc_id", "ids")
        == expected
    )
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, folder, tokenizer_path, end_id=0)


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encode, texts):
    ids, offsets = encode(pa.array(texts).cast(pa.binary()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.just(0)),
    st.integers(1, 20),
    st.sampled_from([1, 8]),
    st.data(),
)
def test_any_shard_range_round_trips(ids, ids_per_chunk, plane_bits, data):
    reader = ShardReader(
        pa.BufferReader(packed(ids, ShardLayout(ids_per_chunk, plane_bits)))
    )
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert reader.ids(start, end).tolist() == ids[start:end]
    assert sum(reader.documents()["n_tokens"].to_pylist()) == len(ids)


def test_planes_compress_better_than_raw_ids_and_truncated_shard_is_rejected():
    ids = np.random.default_rng(7).zipf(1.2, 200_000) % 50_000
    shard = packed(ids, ShardLayout())
    assert len(shard) < 0.9 * len(zstandard.compress(ids.astype("<u4").tobytes(), 1))
    with pytest.raises(ValueError, match="whole"):
        ShardReader(pa.BufferReader(shard[:-1]))
