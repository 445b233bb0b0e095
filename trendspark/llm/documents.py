"""Shared helpers for operators on document DataFrames."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.llm.arrays import portions
from trendspark.llm.runtime import release_memory, ship_library


def text_or_empty() -> Column:
    """Return the ``text`` column as a string, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same id. Duplicate rows share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def map_text_batches(
    spark: SparkSession,
    fn: Callable[..., pa.Array],
    result_type: str,
    *extra_cols: Column
) -> Column:
    """Apply ``fn`` to UTF-8 texts in chunks of bounded size, producing one value per document."""
    ship_library(spark)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [
                fn(*(column[chunk] for column in columns))
                for chunk in portions(columns[0])
            ]
        )
        release_memory()
        return values

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()(
        text_bytes(), *extra_cols
    )


def iter_item_chunks(items: DataFrame, chunk_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct rows of ``item_id`` and UTF-8 ``text`` as one or more tables of about ``chunk_bytes``."""
    distinct_items = items.select("item_id", text_bytes().alias("text")).distinct()
    n_chunks = math.ceil(
        (distinct_items.agg(F.sum(F.length("text") + 1)).first()[0] or 1) / chunk_bytes
    )
    for chunk_id in range(n_chunks):
        yield distinct_items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_chunks) == chunk_id
        ).toArrow()
