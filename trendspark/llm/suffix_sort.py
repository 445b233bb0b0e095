"""Sort suffixes by comparing polynomial hashes of their prefixes. This is the work of one task of ``repeats``."""

from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from trendspark.llm.arrays import ranges

# Hashes are taken modulo 2**64, so a base must be odd. This one is 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15

# Arrays of this many numbers stay in the processor's cache.
_BATCH_SIZE = 1 << 14
MAX_WINDOWS = 1 << 16


class PrefixHashes:
    """Polynomial hashes of all prefixes of ``data``, which compare any two substrings in constant time."""

    def __init__(self, data: np.ndarray, base: int):
        self.powers = _powers(base, len(data))
        self.sums = _prefix_sums(data, self.powers)

    def common_extension(
        self, one: np.ndarray, other: np.ndarray, limit: int
    ) -> np.ndarray:
        """For how many bytes, up to ``limit``, the suffixes at ``one`` and ``other`` agree, by binary search."""
        # A substring's sum carries the power of its start. Scaling each side by the other's makes them comparable.
        scale_one = self.powers[other]
        scale_other = self.powers[one]

        def difference(length: np.ndarray | int) -> np.ndarray:
            return (
                self.sums[one + length] * scale_one
                - self.sums[other + length] * scale_other
            )

        at_start = difference(0)
        return _batch_binary_search(
            lambda length: difference(length) == at_start, len(one), limit
        )


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by bucket and then by their first ``depth`` bytes, which must all exist.

    Returns the suffix array, and how many bytes each suffix shares with the one before it in its bucket. The order
    is then verified on the bytes themselves. If a hash collision has spoilt it, the sort is repeated with the next
    of ``bases``, so the result never depends on luck.
    """
    by_bucket = np.argsort(buckets)
    starts = starts[by_bucket]
    buckets = buckets[by_bucket]
    opens_bucket = np.append(True, buckets[1:] != buckets[:-1])[: len(starts)]
    followers = np.flatnonzero(~opens_bucket)
    for base in bases or (pow(HASH_BASE, attempt, 2**64) for attempt in count(1)):
        order = _merge_sort(
            starts, np.flatnonzero(opens_bucket), _make_comparator(data, base, depth)
        )
        earlier = order[followers - 1]
        later = order[followers]
        shared = _common_prefix_lengths(data, earlier, later, depth)
        deciding = np.minimum(shared, depth - 1)
        if (data[earlier + deciding] <= data[later + deciding]).all():
            common = np.zeros(len(order), np.int64)
            common[followers] = shared
            return order, common
    raise ValueError("Hashes collided under every base")


def find_anchors(
    data: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all substrings of ``anchor`` bytes, and for each window the position of its smallest.

    The choice depends on nothing outside the window, so equal windows choose the same substring at the same offset.
    ``data`` may hold up to :data:`MAX_WINDOWS` windows.
    """
    size = MAX_WINDOWS + window
    powers, inverses, positions = _anchor_tables(size)
    sums = _prefix_sums(data, powers[: len(data)])
    hashes = (sums[anchor:] - sums[:-anchor]) * inverses[: len(data) - anchor + 1]
    # With the position in the low bits, a minimum tells where it lies, and ties go to the left.
    low_bits = np.uint64(2 ** size.bit_length() - 1)
    smallest = hashes & ~low_bits | positions[: len(hashes)]
    covered, choices = 1, window - anchor + 1
    while covered < choices:
        step = min(covered, choices - covered)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        covered += step
    return hashes, (smallest & low_bits).view(np.int64)


def _make_comparator(
    data: np.ndarray, base: int, depth: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Whether suffixes are in order: skip what they have in common and compare the next byte."""
    hashes = PrefixHashes(data, base)

    def in_order(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        common = hashes.common_extension(one, other, depth - 1)
        return data[one + common] <= data[other + common]

    return lambda one, other: _apply_in_batches(in_order, one, other)


def _merge_sort(
    order: np.ndarray, bucket_starts: np.ndarray, in_order: Callable[..., np.ndarray]
) -> np.ndarray:
    """Bottom-up mergesort of all buckets at once. Each item of a right run looks up its place in the left run."""
    bucket_ends = np.append(bucket_starts[1:], len(order))
    width = 1
    while (is_open := bucket_ends - bucket_starts > width).any():
        bucket_starts = bucket_starts[is_open]
        bucket_ends = bucket_ends[is_open]
        n_merges = (bucket_ends - bucket_starts + width - 1) // (2 * width)
        middles = np.repeat(bucket_starts + width, n_merges) + 2 * width * ranges(
            np.zeros_like(n_merges), n_merges
        )
        sizes = np.minimum(np.repeat(bucket_ends, n_merges) - middles, width)
        if width > 1:
            sizes[in_order(order[middles - 1], order[middles])] = 0
        sources = ranges(middles, sizes)
        moving, before_left = order[sources], np.repeat(middles - width - 1, sizes)
        n_smaller = _batch_binary_search(
            lambda n: in_order(order[before_left + n], moving), len(moving), width
        )
        # After a collision the searches may contradict each other. Each item must still get a place of its own.
        rank = np.arange(len(moving))
        targets = np.maximum.accumulate(sources - width + n_smaller - rank) + rank
        is_free = np.ones(len(order), bool)
        is_free[targets] = False
        staying, order = np.delete(order, sources), np.empty_like(order)
        order[targets], order[is_free] = moving, staying
        width *= 2
    return order


def _batch_binary_search(
    holds: Callable[[np.ndarray], np.ndarray], searches: int, limit: int
) -> np.ndarray:
    """Many binary searches in step, each for the largest number up to ``limit`` that still passes its test."""
    found = np.zeros(searches, np.int64)
    while limit:
        step = (limit + 1) // 2
        found += step * holds(found + step)
        limit -= step
    return found


def _common_prefix_lengths(
    data: np.ndarray, one: np.ndarray, other: np.ndarray, depth: int
) -> np.ndarray:
    """The common extensions by direct comparison."""
    windows = sliding_window_view(data, depth)

    def compare(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        first = (windows[one] != windows[other]).argmax(axis=1)
        return np.where(data[one + first] == data[other + first], depth, first)

    return _apply_in_batches(compare, one, other)


def _apply_in_batches(
    function: Callable[..., np.ndarray], one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    starts = range(0, max(len(one), 1), _BATCH_SIZE)
    return np.concatenate(
        [
            function(one[at : at + _BATCH_SIZE], other[at : at + _BATCH_SIZE])
            for at in starts
        ]
    )


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


def _prefix_sums(data: np.ndarray, powers: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers, out=sums[1:])
    return sums


@lru_cache(maxsize=2)
def _anchor_tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the base, the factors that bring a sum from each position back to the first, and the positions."""
    inverses = _powers(pow(HASH_BASE, -1, 2**64), size) * np.uint64(HASH_BASE)
    return _powers(HASH_BASE, size), inverses, np.arange(size, dtype=np.uint64)
