"""Match many word sequences at once, based on Wu and Manber, "A fast algorithm for multi-pattern searching".

Words are encoded as integers. A cursor hashes only the last block of words in its window, and the shift table gives
how far it can safely advance. On a zero shift, the suffix and prefix block hashes select a bucket of candidate
patterns to compare directly. The scan is vectorized across many cursors, each covering its own stripe of the text.
"""

from collections.abc import Iterator

import numpy as np

from trendspark.llm.arrays import ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_WORDS = 3
_STRIPE_WORDS = 128
_COMPARISON_BATCH_SIZE = 1 << 20


class WuManber:
    """Matcher for patterns of a fixed ``length``. Pattern ``n`` is ``source[starts[n] : starts[n] + length]``."""

    def __init__(self, source: np.ndarray, starts: np.ndarray, length: int):
        self.source = source
        self.starts = starts
        self.length = length
        self._block = min(_BLOCK_WORDS, (length + 1) // 2)
        suffix_offset = length - self._block
        # Overlapping patterns share most of their blocks, so a table of this size stays sparse.
        table_bits = max(len(starts).bit_length() + 4, 16)
        self._unused_bits = np.uint64(64 - table_bits)
        self._shifts = np.full(1 << table_bits, min(suffix_offset + 1, 255), np.uint8)
        for offset in range(suffix_offset + 1):
            self._shifts[self._hash(source, starts + offset) >> self._unused_bits] = (
                min(suffix_offset - offset, 255)
            )
        keys = self._bucket_key(source, starts)
        self._by_bucket = np.argsort(keys).astype(np.int32)
        self._bucket_keys = keys[self._by_bucket]

    def search(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches in ``text``, including overlapping ones, as batches of (start offsets, pattern indices)."""
        candidates = self.stops(text)
        keys = self._bucket_key(text, candidates)
        bucket_starts = np.searchsorted(self._bucket_keys, keys)
        bucket_sizes = np.searchsorted(self._bucket_keys, keys, "right") - bucket_starts
        batch_size = max(_COMPARISON_BATCH_SIZE // bucket_sizes.max(initial=1), 1)
        for batch in (
            slice(i, i + batch_size) for i in range(0, len(candidates), batch_size)
        ):
            match_starts = np.repeat(candidates[batch], bucket_sizes[batch])
            pattern_ids = self._by_bucket[
                ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            for offset in range(self.length):
                is_match = (
                    text[match_starts + offset]
                    == self.source[self.starts[pattern_ids] + offset]
                )
                match_starts = match_starts[is_match]
                pattern_ids = pattern_ids[is_match]
            yield match_starts, pattern_ids

    def stops(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate start offsets that the shift table cannot rule out."""
        n_starts = len(text) - self.length + 1
        cursors = np.arange(0, n_starts, _STRIPE_WORDS)
        limits = np.minimum(cursors + _STRIPE_WORDS, n_starts)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._hash(text, cursors + self.length - self._block)
                >> self._unused_bits
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def _bucket_key(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Combine the suffix hash (high 32 bits) with the prefix hash (low 32) to separate patterns sharing a suffix."""
        half_bits = np.uint64(32)
        suffix_hash = self._hash(words, starts + self.length - self._block)
        prefix_hash = self._hash(words, starts)
        return suffix_hash >> half_bits << half_bits | prefix_hash >> half_bits

    def _hash(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self._block):
            hashes = (
                hashes + words[starts + offset].astype(np.uint64)
            ) * _HASH_MULTIPLIER
        return hashes
