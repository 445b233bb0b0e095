"""A compressed file format for token ids that supports random access.

Token ids are split into fixed-size chunks. Each chunk is transposed into byte planes or bit planes, and each plane
is stored as a zstandard frame. High-order planes are nearly constant, so they compress very well. Planes above the
highest set bit of a chunk's largest id are omitted. All numbers are little-endian::

    frames of chunk 0, frames of chunk 1, ...
    chunk index      for each chunk, the size of each plane's frame (uint32; 0 if omitted)
    document index   an Arrow stream of doc_id and n_tokens
    footer           offsets of the two indexes, number of ids, ids per chunk (uint64), bits per plane (uint8), magic
"""

import struct
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard

from trendspark.llm.arrays import lengths_to_offsets

_MAGIC = b"TOKPLN1"
_FOOTER = struct.Struct("<QQQQB7s")
_ID_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class ShardLayout:
    """Chunking and compression settings for a shard. ``plane_bits`` is 8 for byte planes or 1 for bit planes."""

    chunk_ids: int = 1 << 17
    plane_bits: int = 8
    zstd_level: int = 1

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.chunk_ids < 1:
            raise ValueError("A plane has 1 or 8 bits, and a chunk at least one id")


class ShardWriter:
    """Appends documents to an open file, buffering less than one chunk of token ids between calls."""

    def __init__(self, file: pa.NativeFile, layout: ShardLayout):
        self.n_ids = 0
        self._file, self._layout = file, layout
        self._compressor = zstandard.ZstdCompressor(
            level=layout.zstd_level, write_checksum=True
        )
        self._pending = np.empty(0, _ID_DTYPE)
        self._frame_sizes: list[int] = []
        self._documents: list[pa.RecordBatch] = []

    def append(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        self._documents.append(
            pa.record_batch(
                {"doc_id": pa.concat_arrays([doc_ids]), "n_tokens": lengths}
            )
        )
        self.n_ids += len(ids)
        self._pending = np.concatenate([self._pending, ids.astype(_ID_DTYPE)])
        while len(self._pending) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._pending):
            self._write_chunk()
        chunk_index = np.array(self._frame_sizes, "<u4").tobytes()
        documents = pa.concat_batches(self._documents)
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            stream, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_batch(documents)
        start = sum(self._frame_sizes)
        layout = self._layout
        footer = _FOOTER.pack(
            start,
            start + len(chunk_index),
            self.n_ids,
            layout.chunk_ids,
            layout.plane_bits,
            _MAGIC,
        )
        self._file.write(chunk_index + stream.getvalue().to_pybytes() + footer)

    def _write_chunk(self) -> None:
        ids, self._pending = np.split(self._pending, [self._layout.chunk_ids])
        plane_bits = self._layout.plane_bits
        used_bits = int(ids.max()).bit_length()
        for shift in range(0, 32, plane_bits):
            frame = b""
            if shift < used_bits:
                plane = (ids >> shift).astype(np.uint8)
                frame = self._compressor.compress(
                    (plane if plane_bits == 8 else np.packbits(plane & 1)).tobytes()
                )
            self._file.write(frame)
            self._frame_sizes.append(len(frame))


class ShardReader:
    """Reads ranges of token ids from an open file, decompressing only the chunks that overlap each range."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_start = file.size() - _FOOTER.size
        if footer_start < 0 or not (
            footer := file.read_at(_FOOTER.size, footer_start)
        ).endswith(_MAGIC):
            raise ValueError("This is not a whole token shard")
        (
            chunk_index,
            document_index,
            self.n_ids,
            self._chunk_ids,
            self._plane_bits,
            _,
        ) = _FOOTER.unpack(footer)
        self._frame_offsets = lengths_to_offsets(
            np.frombuffer(self._bytes(chunk_index, document_index), "<u4")
        ).tolist()
        self._document_index = (document_index, footer_start)
        # Cache the last chunk, since sequential reads usually start in the chunk where the previous read ended.
        self._chunk = lru_cache(maxsize=1)(self._read_chunk)

    def documents(self) -> pa.RecordBatch:
        """Return ``doc_id`` and ``n_tokens`` for each document in the shard, in storage order."""
        return pa.ipc.open_stream(self._bytes(*self._document_index)).read_next_batch()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, end)``, relative to the start of the shard."""
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(f"The shard has {self.n_ids} ids")
        first_chunk = start // self._chunk_ids
        chunks = [
            self._chunk(chunk_idx)
            for chunk_idx in range(first_chunk, -(-end // self._chunk_ids))
        ]
        return np.concatenate([np.empty(0, _ID_DTYPE), *chunks])[
            start - first_chunk * self._chunk_ids :
        ][: end - start]

    def _read_chunk(self, chunk_idx: int) -> np.ndarray:
        ids = np.zeros(
            min(self._chunk_ids, self.n_ids - chunk_idx * self._chunk_ids), _ID_DTYPE
        )
        shifts = range(0, 32, self._plane_bits)
        offsets = self._frame_offsets[
            chunk_idx * len(shifts) : (chunk_idx + 1) * len(shifts) + 1
        ]
        frames = self._bytes(offsets[0], offsets[-1])
        for shift, start, end in zip(shifts, offsets, offsets[1:]):
            if start < end:
                plane = np.frombuffer(
                    zstandard.decompress(frames[start - offsets[0] : end - offsets[0]]),
                    np.uint8,
                )
                ids |= (
                    plane
                    if self._plane_bits == 8
                    else np.unpackbits(plane, count=len(ids))
                ).astype(_ID_DTYPE) << shift
        return ids

    def _bytes(self, start: int, end: int) -> bytes:
        return self._file.read_at(end - start, start)
