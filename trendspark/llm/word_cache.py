"""Tokenize texts in batches, encoding each distinct word only once.

Byte-level BPE pre-tokenizes text with :data:`SPLIT_PATTERN`. The pattern has no lookbehind and never matches across
a transition from non-whitespace to whitespace, so splitting there and encoding each word gives the same tokens.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendspark.llm.arrays import as_bytes, cut, flatten_texts
from trendspark.llm.token_ids import ID_TYPE

# Pre-tokenization pattern of the public GPT-2 vocabulary and its derivatives.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of byte pairs that may end a UTF-8 whitespace character.
_ENDS_WHITE_SPACE = np.zeros((256, 256), bool)
_ENDS_WHITE_SPACE[:, : ord(" ") + 1] = True
for _character in filter(str.isspace, map(chr, range(0x80, 0x3001))):
    _ENDS_WHITE_SPACE[tuple(_character.encode()[-2:])] = True


class WordCache:
    """Caching tokenizer backed by ``encode_words``, which returns each word's token IDs packed as :data:`ID_TYPE`.

    Caches about ``max_bytes`` of words and token IDs. When full, it evicts the newer half, since frequent words
    tend to be seen first. Entries are stored in two Arrow arrays: Python objects would use several times the
    memory, and the worker process would not reclaim it after eviction.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], Sequence[bytes]],
        max_bytes: int = 14 << 20,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of UTF-8 texts, and each text's start offset plus the final end offset."""
        data, offsets = flatten_texts(texts)
        boundaries = _word_offsets(data, offsets)
        words = cut(data, boundaries).dictionary_encode()
        packed_ids, word_offsets = flatten_texts(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            packed_ids.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token IDs of distinct words, encoding any cache misses."""
        # This argument order builds the hash table from the requested words rather than the whole cache.
        request_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(request_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._learn(words.take(misses))
        packed_ids = self._ids.take(cache_indices)
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            # Copy with take(), since a slice would keep the whole array in memory.
            older_half = np.arange(len(self._words) // 2)
            self._words, self._ids = self._words.take(older_half), self._ids.take(
                older_half
            )
        return packed_ids

    def _learn(self, words: pa.Array) -> None:
        ids = pa.array(self._encode_words(as_bytes(words)), pa.large_binary())
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._ids, ids])


def _word_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of each space or line feed that follows a visible character."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (data[2:] == ord(" ")) | (data[2:] == ord("\n"))
    candidates = np.flatnonzero(is_boundary)
    is_boundary[
        candidates[_ENDS_WHITE_SPACE[data[candidates - 2], data[candidates - 1]]]
    ] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
