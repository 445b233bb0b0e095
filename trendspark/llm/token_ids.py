"""Helpers for the two token id column formats: integer arrays, and binary packed as little-endian 32-bit integers.

Training code memory-maps the packed format, and Spark can compute its length and hash without a Python UDF.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from trendspark.llm.arrays import cut, flatten_texts, lengths_to_offsets

ID_TYPE = np.dtype("<i4")


def ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def count_packed_ids(ids: Column | str) -> Column:
    return (F.length(ids) / ID_TYPE.itemsize).cast("long")


def build_ids_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Build an Arrow column from flattened token ids and offsets (each row's start, then the last row's end)."""
    if packed:
        return cut(ids, offsets * ID_TYPE.itemsize).cast(pa.binary())
    return pa.ListArray.from_arrays(offsets, ids.view(ID_TYPE))


def flatten_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten either format into ids and offsets, inverting :func:`build_ids_column`. Null rows count as empty."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(), lengths_to_offsets(
            pc.list_value_length(column).fill_null(0).to_numpy()
        )
    data, offsets = flatten_texts(column.fill_null(b""))
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize
