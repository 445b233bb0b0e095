"""Conversions between Arrow columns and flat NumPy arrays for vectorized text processing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of text bytes a task processes at a time, regardless of Spark's batch size.
CHUNK_BYTES = 2 << 20


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying the bytes. Inverse of :func:`flatten_texts`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy the given ranges of ``data`` into a binary array. The ranges may overlap."""
    view = memoryview(data)
    return pa.array(
        [
            view[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
        pa.binary(),
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of ``bytes``. Several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parents(lists: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def flags_to_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true flags, splitting runs at ``offsets``."""
    continues = np.zeros(len(flags) + 1, bool)
    continues[1:-1] = flags[1:] & flags[:-1]
    continues[offsets] = False
    return (
        np.flatnonzero(flags & ~continues[:-1]),
        np.flatnonzero(flags & ~continues[1:]) + 1,
    )


def flags_to_spans(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Return the ``start``/``end`` spans of true flags and their total length for each item in ``offsets``."""
    starts, ends = flags_to_runs(flags, offsets)
    bounds = np.searchsorted(starts, offsets)
    item_starts = np.repeat(offsets[:-1], np.diff(bounds))
    spans = pa.StructArray.from_arrays(
        [starts - item_starts, ends - item_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(bounds, spans), np.diff(
        lengths_to_offsets(ends - starts)[bounds]
    )


def spans_to_flags(spans: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Invert :func:`flags_to_spans`. Spans may overlap, and a null list is treated as empty."""
    flags = np.zeros(offsets[-1], bool)
    starts, ends = (
        offsets[parents(spans)] + field.to_numpy()
        for field in spans.flatten().flatten()
    )
    for start, end in zip(starts.tolist(), ends.tolist()):
        flags[start:end] = True
    return flags


def portions(values: pa.Array) -> Iterator[slice]:
    """Return consecutive slices that split a binary or list column into chunks of bounded size."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return iter_chunk_slices(lengths.fill_null(0).to_numpy())


def iter_chunk_slices(lengths: np.ndarray) -> Iterator[slice]:
    """Return consecutive slices whose total item length exceeds :data:`CHUNK_BYTES` by at most one item."""
    chunk_ids = lengths_to_offsets(lengths)[:-1] // CHUNK_BYTES
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(lengths)]
    return map(slice, bounds, bounds[1:])
