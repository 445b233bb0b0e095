"""List and read a store's files on the executors, so that no single process holds the full listing.

Spark's readers collect every path on the driver before reading any data. This module keeps the paths in a DataFrame
instead, and tasks access the files through pyarrow. For storage that only Hadoop can access, it falls back to Spark's
reader and scans the paths in batches. That reader skips empty files and names starting with a dot or an underscore.

All results are backed by tables in ``scratch_dir`` and are valid only while that directory exists.
"""

import math
from collections.abc import Callable, Iterable
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from trendspark.operators.joins import union_by_name
from trendspark.sources import file_tasks
from trendspark.sources.locations import Location, materialize_in
from trendspark.sources.schemas import create_empty_table

# ``path`` is relative to the store's root, and ``created_at`` is the file's last modification time.
FILE_COLUMNS = {"path": "string", "n_bytes": "bigint", "created_at": "timestamp"}

_PATHS_PER_TASK = 2000
_PATHS_PER_SCAN = 1000
_SCANNED_COLUMNS = {
    "path": "string",
    "length": "bigint",
    "modificationTime": "timestamp",
    "content": "binary",
}


def list_files(
    root: Location, scratch_dir: Location, under: DataFrame | None = None
) -> DataFrame:
    """List files recursively as :data:`FILE_COLUMNS`, from the distinct ``path`` values in ``under`` if given."""
    if under is not None:
        start_uris_df = under.select(build_uri_column(root))
    elif file_tasks.StorageClient().reaches(root.absolute):
        start_uris_df = build_uri_table(root.spark, [root])
    else:
        start_uris_df = build_uri_table(root.spark, root.children())
    return (
        walk(start_uris_df, scratch_dir)
        .withColumn("path", _build_relative_path(root))
        .select(*FILE_COLUMNS)
    )


def list_top_level(root: Location, scratch_dir: Location) -> DataFrame:
    """List the ``path`` of each file and directory directly under the root, without recursing."""
    if file_tasks.StorageClient().reaches(root.absolute):
        entries_df = build_uri_table(root.spark, [root]).mapInArrow(
            file_tasks.entries_in, "uri string"
        )
    else:
        entries_df = build_uri_table(root.spark, root.children())
    return materialize_in(
        scratch_dir, entries_df.select(_build_relative_path(root).alias("path"))
    )


def walk(
    starts: DataFrame, scratch_dir: Location, entries_per_visit: int = 2000
) -> DataFrame:
    """Return ``uri``, ``n_bytes`` and ``created_at`` for the files at or under each ``uri``, skipping missing paths.

    A task traverses a directory until it has listed ``entries_per_visit`` entries. Unvisited directories are then
    repartitioned for another pass, so a model job holding a third of all model tasks is listed by many executors.
    On a mounted file system, a single large directory is split up too: its task only streams the remaining names,
    and other tasks look up their sizes and modification times.
    """
    pending_df = materialize_in(scratch_dir, starts)
    file_dfs = []
    while True:
        partitioned_df, n_pending, has_direct_access = _dealt_out(pending_df)
        if file_dfs and not n_pending:
            return union_by_name(file_dfs)
        if not has_direct_access:
            metadata_columns = [
                F.col("length").alias("n_bytes"),
                F.col("modificationTime").alias("created_at"),
            ]
            return _scanned(pending_df, scratch_dir, *metadata_columns)
        listing_df = partitioned_df.mapInArrow(
            partial(file_tasks.walk, entries_per_visit),
            from_arrow_schema(file_tasks.FILE_ENTRY_SCHEMA),
        )
        entries_df = materialize_in(scratch_dir, listing_df)
        file_dfs.append(entries_df.where(F.col("n_bytes").isNotNull()))
        pending_df = entries_df.where(F.col("n_bytes").isNull()).select("uri")


def with_text_content(files_df: DataFrame, scratch_dir: Location) -> DataFrame:
    """Add a ``content`` column with the full text of the file at each ``uri``, or null if it no longer exists."""
    binary_df = _with_bytes(
        files_df, scratch_dir, file_tasks.read_whole, F.col("content")
    )
    return binary_df.withColumn(
        "content", F.make_valid_utf8(F.col("content").cast("string"))
    )


def with_footers(files_df: DataFrame, scratch_dir: Location) -> DataFrame:
    """Add a ``content`` column with the footer and trailer bytes of the Parquet file at each ``uri``."""
    trailer_size = file_tasks.TRAILER_BYTES
    size_hex = [
        F.hex(F.substring("content", offset - trailer_size, 1))
        for offset in reversed(range(4))
    ]
    n_bytes = F.least(
        F.conv(F.concat(*size_hex), 16, 10).try_cast("long") + trailer_size,
        F.col("length"),
    ).cast("int")
    return _with_bytes(
        files_df, scratch_dir, file_tasks.read_footer, F.substr("content", -n_bytes)
    )


def build_uri_column(root: Location) -> Column:
    """Build an absolute ``uri`` column from a ``path`` column relative to ``root``."""
    return F.concat(F.lit(f"{root.absolute}/"), "path").alias("uri")


def build_uri_table(spark: SparkSession, locations: Iterable[Location]) -> DataFrame:
    """Build a DataFrame of distinct ``uri`` values from a small collection of locations."""
    uris = F.lit(sorted({location.absolute for location in locations})).cast(
        "array<string>"
    )
    return spark.range(1, numPartitions=1).select(F.explode(uris).alias("uri"))


def is_hidden(path: Column) -> Column:
    """Check whether any path component is named like a marker, checksum or partially written file."""
    return path.rlike(r"(\A|/)(\.|_[^/=]*(/|\z))|\._COPYING_\z")


def _build_relative_path(root: Location) -> Column:
    return F.substr("uri", F.lit(len(root.absolute) + 2))


def _with_bytes(
    files_df: DataFrame,
    scratch_dir: Location,
    read_fn: Callable,
    fallback_content: Column,
) -> DataFrame:
    partitioned_df, _, has_direct_access = _dealt_out(files_df)
    if not has_direct_access:
        return files_df.join(
            _scanned(files_df, scratch_dir, fallback_content.alias("content")),
            "uri",
            "left",
        )
    return partitioned_df.mapInArrow(
        partial(file_tasks.with_bytes, read_fn),
        StructType([*files_df.schema]).add("content", "binary"),
    )


def _dealt_out(df: DataFrame) -> tuple[DataFrame, int, bool]:
    """Repartition by ``uri``, sizing the partitions for one storage request per row.

    Return the repartitioned DataFrame, its row count, and whether tasks can access the URIs directly.
    """
    n_rows, *uri_bounds = df.agg(F.count("*"), F.min("uri"), F.max("uri")).first()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(n_rows / _PATHS_PER_TASK), min(n_rows, n_cores), 1)
    return (
        df.repartition(n_partitions, "uri"),
        n_rows,
        all(map(file_tasks.StorageClient().reaches, filter(None, uri_bounds))),
    )


def _scanned(uris_df: DataFrame, scratch_dir: Location, *columns: Column) -> DataFrame:
    """Scan the files at or under each ``uri`` with Spark's ``binaryFile`` reader and select ``uri`` and ``columns``."""
    spark = uris_df.sparkSession
    output_dir = scratch_dir.unused_child()
    output_columns = [F.col("path").alias("uri"), *columns]
    empty_df = create_empty_table(spark, _SCANNED_COLUMNS).select(*output_columns)
    empty_df.write.parquet(output_dir.uri)
    locations = (
        Location(spark, row.uri)
        for row in uris_df.select("uri").distinct().toLocalIterator()
    )
    for batch in batched(filter(Location.exists, locations), _PATHS_PER_SCAN):
        files_df = spark.read.load(
            [location.pattern for location in batch],
            "binaryFile",
            recursiveFileLookup=True,
        )
        files_df.select(*output_columns).write.parquet(output_dir.uri, mode="append")
    return spark.read.schema(empty_df.schema).parquet(output_dir.pattern)
