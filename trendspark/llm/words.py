"""Vectorized word splitting shared by search and decontamination."""

import numpy as np
import pyarrow as pa

from trendspark.llm.arrays import cut, flags_to_runs, flatten_texts, lengths_to_offsets

# Translation table: lowercase ASCII letters, keep digits and non-ASCII bytes, and map the rest to 0 (word separator).
_WORD_BYTES = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 0 for byte in range(256)
).lower()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words of UTF-8 texts, and each text's start offset plus the final end offset."""
    data, offsets = _word_bytes(texts)
    in_word = data != 0
    starts, ends = flags_to_runs(in_word, offsets)
    return cut(data[in_word], lengths_to_offsets(ends - starts)), np.searchsorted(
        starts, offsets
    )


def _word_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_texts(texts)
    return np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8), offsets
