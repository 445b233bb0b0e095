"""Check that worker state cached between tasks stays small and never changes token IDs. All words are synthetic."""

import random
import string
import tracemalloc
from collections.abc import Callable
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from trendspark.llm import bpe
from trendspark.llm.token_ids import ID_TYPE
from trendspark.llm.word_cache import SPLIT_PATTERN, WordCache


def measure_retained_bytes(func: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        arrow_bytes_before = pa.total_allocated_bytes()
        func()
        return (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - arrow_bytes_before
        )
    finally:
        tracemalloc.stop()


def one_id_per_byte(words: list[bytes]) -> list[bytes]:
    return [np.frombuffer(word, np.uint8).astype(ID_TYPE).tobytes() for word in words]


def make_pair_ranks(alphabet: str) -> dict[bytes, int]:
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *map(bytes, product(alphabet.encode(), repeat=2)),
    ]
    return {token: rank for rank, token in enumerate(tokens)}


def test_cached_words_have_low_memory_overhead_and_are_encoded_once():
    n_words, batch_sizes = 100_000, []

    def encode_as_integers(words):
        batch_sizes.append(len(words))
        return [int(word).to_bytes(4, "little") for word in words]

    cache = WordCache(encode_as_integers)
    texts = pa.array([b" %07d" % n for n in range(n_words)])
    cache.encode(texts[:1])
    assert measure_retained_bytes(lambda: cache.encode(texts)) < 40 * n_words
    assert cache.encode(texts[::-1])[0].tolist() == list(reversed(range(n_words)))
    assert sum(batch_sizes) == n_words


@pytest.mark.parametrize("max_bytes", [0, 300, 5_000, 1 << 20])
def test_full_cache_does_not_change_token_ids(max_bytes):
    rng = random.Random(1)
    cache = WordCache(one_id_per_byte, max_bytes)
    batches = [
        [b"".join(b" w%d" % rng.randrange(300) for _ in range(n)) for n in (40, 0, 3)]
        for _ in range(30)
    ]
    for texts in [[], [b""], *batches, [b"x" * 10_000], [b""], *batches]:
        ids, offsets = cache.encode(pa.array(texts, pa.binary()))
        assert [
            bytes(ids[start:end].tolist()) for start, end in zip(offsets, offsets[1:])
        ] == texts


def test_word_larger_than_cache_is_not_retained():
    cache = WordCache(one_id_per_byte, max_bytes=100_000)
    texts = pa.array([b"one two", b"x" * 1_000_000])
    cache.encode(texts[:1])
    assert measure_retained_bytes(lambda: cache.encode(texts)) < 100_000


def test_encoder_pair_cache_memory_is_bounded():
    encoder = bpe.BacktrackingEncoder(make_pair_ranks(string.ascii_lowercase))
    text = bytes(random.Random(2).choices(string.ascii_lowercase.encode(), k=20_000))
    assert measure_retained_bytes(lambda: encoder.encode(text)) < 100_000


def test_pair_cache_slot_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "_PAIR_SLOTS", 3)
    # Two zero bytes produce pair key 0.
    ranks = make_pair_ranks("\x00-+")
    text = "".join(random.Random(3).choices("\x00-+", k=3_000))
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert bpe.BacktrackingEncoder(ranks).encode(
        text.encode()
    ) == reference_encoder.encode_ordinary(text)
