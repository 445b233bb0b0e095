"""Build one shard of an inverted index: a block-compressed posting list for each term.

Documents get shard-local indices from 0, in id order. A block holds up to :data:`BLOCK_POSTINGS` varint-encoded pairs
of document index delta and term frequency. An uncompressed header stores the block's last document and max impact,
which is all a search needs to skip it.

Impacts depend on the average document length, which is unknown at build time and changes as the corpus grows. Max
impacts therefore use shard-local statistics and are rescaled at query time by :func:`rescale_max_impacts`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendspark.llm.arrays import cut, lengths_to_offsets, portions, ranges
from trendspark.llm.words import split_words

BLOCK_POSTINGS = 64
# Blocks per compression batch. Compression needs many times the memory of its input.
_BLOCKS_AT_ONCE = 1024

# Sentinel term for the document metadata row; real terms are never empty. Its ``df`` counts documents with any term.
DOCUMENTS_ROW = b""

_BLOCK = pa.struct(
    [("last_document", pa.int32()), ("max_impact", pa.int32()), ("n_bytes", pa.int32())]
)
SHARD_ROWS = pa.schema(
    [
        ("shard", pa.int64()),
        ("term", pa.binary()),
        ("df", pa.int64()),
        ("blocks", pa.list_(_BLOCK)),
        ("postings", pa.binary()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (k1) and document length normalization (b)."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 cannot be negative, and b is a percentage")

    def norms(self, n_documents: int, n_terms: int, lengths: np.ndarray) -> np.ndarray:
        """Compute document length norms for a corpus of the given size. Python ints avoid 64-bit overflow."""
        relative_lengths = (
            self.b_percent * n_documents * lengths.astype(object) // n_terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )


def shard_local_norms(lengths: np.ndarray) -> np.ndarray:
    """Return the length norms used for a shard's stored max impacts. All are positive."""
    return Bm25().norms(int(np.count_nonzero(lengths)), int(lengths.sum()), lengths)


def impact(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """Return BM25's saturated term frequency in millionths. ``norm`` is in thousandths and grows with document length."""
    return 1_000_000_000 * tf // (1000 * tf + norm)


def rescale_max_impacts(
    max_impacts: np.ndarray, lengths: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    """Rescale a shard's stored max impacts to upper bounds under different ``norms``.

    An impact is 10**6 / (1 + z), where z = norm / (1000 * tf). Every document's z is scaled by at least the minimum
    ratio of new to shard-local norms. Adding one before and after rescaling compensates for rounding down.
    """
    z = 1e6 / (max_impacts + 1) - 1
    return (1e6 / (1 + z * np.min(norms / shard_local_norms(lengths)))).astype(
        np.int64
    ) + 1


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as unsigned LEB128 varints, returning the bytes and each value's offset."""
    sizes = 1 + np.searchsorted(1 << np.arange(7, 63, 7), values, "right")
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    for byte_idx in range(sizes.max(initial=0)):
        active = np.flatnonzero(sizes > byte_idx)
        data[offsets[active] + byte_idx] = (
            values[active] >> 7 * byte_idx & 127 | (sizes[active] > byte_idx + 1) << 7
        )
    return data, offsets


def decode_varints(data: np.ndarray) -> np.ndarray:
    """Decode the bytes produced by :func:`encode_varints`."""
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    sizes = np.diff(ends, prepend=-1)
    for offset_from_end in range(1, sizes.max(initial=0)):
        active = np.flatnonzero(sizes > offset_from_end)
        values[active] = (
            values[active] << 7 | data[ends[active] - offset_from_end] & 127
        )
    return values


def build_shard(shard: int, docs: pa.Table) -> list[pa.RecordBatch]:
    """Build a shard's index rows from ``doc_id`` and UTF-8 ``text``. Returns an empty list if no text has a term."""
    docs = docs.take(pc.sort_indices(docs["doc_id"]))
    texts = docs["text"].combine_chunks()
    runs, lengths = zip(
        *[_build_posting_lists(texts, chunk) for chunk in portions(texts)]
    )
    postings = _merged(runs)
    lengths = np.concatenate(lengths)
    if not len(postings.terms):
        return []

    doc_freq = postings.df
    norms = shard_local_norms(lengths)
    n_blocks = -(-doc_freq // BLOCK_POSTINGS)
    block_idx = ranges(np.zeros_like(doc_freq), n_blocks)
    bounds = np.append(
        np.repeat(lengths_to_offsets(doc_freq)[:-1], n_blocks)
        + BLOCK_POSTINGS * block_idx,
        doc_freq.sum(),
    )
    last_docs = postings.document[bounds[1:] - 1]
    bases = np.where(block_idx > 0, np.roll(last_docs, 1), 0)
    compressed = [
        _compress_blocks(
            postings,
            norms,
            bounds[start : start + _BLOCKS_AT_ONCE + 1],
            bases[start : start + _BLOCKS_AT_ONCE],
        )
        for start in range(0, len(last_docs), _BLOCKS_AT_ONCE)
    ]
    data, max_impacts, n_bytes = map(np.concatenate, zip(*compressed))
    headers = [header.astype(np.int32) for header in (last_docs, max_impacts, n_bytes)]
    block_offsets = lengths_to_offsets(n_blocks)
    doc_metadata = {
        "df": [np.count_nonzero(lengths)],
        "doc_ids": [docs["doc_id"].to_pylist()],
        "lengths": [lengths],
    }
    columns = {
        "df": doc_freq,
        "blocks": pa.ListArray.from_arrays(
            block_offsets, pa.StructArray.from_arrays(headers, fields=list(_BLOCK))
        ),
        "postings": cut(data, lengths_to_offsets(n_bytes)[block_offsets]).cast(
            pa.binary()
        ),
    }
    return [
        _build_record_batch(shard, [DOCUMENTS_ROW], **doc_metadata),
        _build_record_batch(shard, postings.terms.cast(pa.binary()), **columns),
    ]


class _PostingLists(NamedTuple):
    """Distinct ``terms`` with ``df`` postings each, flattened into the int32 arrays ``document`` and ``tf``."""

    terms: pa.Array
    df: np.ndarray
    document: np.ndarray
    tf: np.ndarray


def _build_posting_lists(
    texts: pa.Array, chunk: slice
) -> tuple[_PostingLists, np.ndarray]:
    """Return the posting lists and per-text word counts for a slice of ``texts``."""
    words, offsets = split_words(texts[chunk])
    encoded = words.dictionary_encode()
    lengths = np.diff(offsets)
    doc_idx = np.repeat(np.arange(chunk.start, chunk.stop), lengths)
    key, tf = np.unique(
        encoded.indices.to_numpy().astype(np.int64) << 32 | doc_idx, return_counts=True
    )
    return (
        _PostingLists(
            encoded.dictionary,
            np.bincount(key >> 32),
            key.astype(np.int32),
            tf.astype(np.int32),
        ),
        lengths,
    )


def _merged(runs: Sequence[_PostingLists]) -> _PostingLists:
    """Merge posting lists by term. Runs are already in document order, so postings are appended without sorting."""
    encoded = pa.concat_arrays([run.terms for run in runs]).dictionary_encode()
    term_ids_by_run = np.split(
        encoded.indices.to_numpy(), np.cumsum([len(run.terms) for run in runs])
    )
    doc_freq = np.zeros(len(encoded.dictionary), np.int64)
    for run, term_ids in zip(runs, term_ids_by_run):
        doc_freq[term_ids] += run.df
    write_offsets, (doc_idx, tf) = lengths_to_offsets(doc_freq), np.empty(
        (2, doc_freq.sum()), np.int32
    )
    for run, term_ids in zip(runs, term_ids_by_run):
        positions = ranges(write_offsets[term_ids], run.df)
        doc_idx[positions], tf[positions] = run.document, run.tf
        write_offsets[term_ids] += run.df
    return _PostingLists(encoded.dictionary, doc_freq, doc_idx, tf)


def _compress_blocks(
    postings: _PostingLists, norms: np.ndarray, bounds: np.ndarray, bases: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Delta-encode each block in ``bounds`` from its base. Returns the varint bytes, max impacts and block sizes."""
    doc_idx, tf = (
        values[bounds[0] : bounds[-1]].astype(np.int64)
        for values in (postings.document, postings.tf)
    )
    bounds = bounds - bounds[0]
    deltas = np.diff(doc_idx, prepend=0)
    deltas[bounds[:-1]] = doc_idx[bounds[:-1]] - bases
    data, offsets = encode_varints(np.column_stack([deltas, tf]).ravel())
    return (
        data,
        np.maximum.reduceat(impact(tf, norms[doc_idx]), bounds[:-1]),
        np.diff(offsets[2 * bounds]),
    )


def _build_record_batch(shard: int, terms, **columns) -> pa.RecordBatch:
    provided = {"shard": np.full(len(terms), shard), "term": terms, **columns}
    arrays = [
        (
            provided[field.name]
            if field.name in provided
            else pa.nulls(len(terms), field.type)
        )
        for field in SHARD_ROWS
    ]
    return pa.record_batch(arrays, schema=SHARD_ROWS)
