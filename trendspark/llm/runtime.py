"""Cluster utilities for distributing code to executors and accessing tables and files on shared storage."""

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendspark.sources.locations import Location, new_temp_folder

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_library = weakref.WeakSet()
_saved_session_settings = weakref.WeakKeyDictionary()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so Python tasks can import it on executors where it is not installed."""
    package_dir = Path(__file__).resolve().parents[1]
    # If the package is not a directory, it was loaded from an archive that Spark already distributes.
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = (
        new_temp_folder(spark, "library") / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.absolute)
    _contexts_with_library.add(spark.sparkContext)


def release_memory() -> None:
    """Release freed memory to the operating system from within a task.

    Spark reuses Python workers, so their allocators would otherwise retain it through all later stages.
    """
    pa.default_memory_pool().release_unused()
    # The system pool is the C library's allocator, which also backs NumPy and large Python objects.
    pa.system_memory_pool().release_unused()


def store(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Materialize ``rows`` to a table that survives executor loss, by default in the shared temp folder."""
    spark = rows.sparkSession
    table = (
        new_temp_folder(spark, "table") if folder is None else folder / uuid.uuid4().hex
    )
    return write_table(rows, table)


def store_and_count(
    rows: DataFrame, folder: Location | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` with :func:`store` and also return the row count observed during the write."""
    observation = Observation()
    stored_df = store(rows.observe(observation, F.count("*").alias("n")), folder)
    return stored_df, observation.get["n"]


def store_parts(spark: SparkSession, parts: Iterable[DataFrame]) -> DataFrame:
    """Like :func:`store`, for one or more same-schema DataFrames, each planned after the previous one is written."""
    table = new_temp_folder(spark, "table")
    for part in parts:
        with _shuffle_cleanup_enabled(spark):
            part.write.mode("append").parquet(table.uri)
    return spark.read.schema(part.schema).parquet(table.pattern)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count. Spark does not coalesce partitions requested by explicit count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_table(rows: DataFrame, table: Location) -> DataFrame:
    """Write a new Parquet table and read it back.

    The write's shuffle files are deleted immediately. Otherwise they would accumulate on executor disks across
    steps until garbage collection happens to clean them up.
    """
    spark = rows.sparkSession
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(table.uri)
    return spark.read.schema(rows.schema).parquet(table.pattern)


def require_empty_folder(spark: SparkSession, uri: str) -> Location:
    """Return the output folder, which must be empty or not yet exist so that nothing is overwritten."""
    folder = Location(spark, uri)
    if folder.children():
        raise FileExistsError(f"{uri} is not empty")
    return Location(spark, folder.absolute)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for random access. Works on both the driver and executors."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success.

    This is safe under task failure, retries and speculative execution, provided every attempt writes the same bytes.
    """
    filesystem, path = _resolve_uri(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. With concurrent writes, the last thread to exit restores the original setting."""
    with _lock:
        saved_values = _saved_session_settings.setdefault(spark, [])
        saved_values.append(spark.conf.get(_DROP_SHUFFLE_FILES))
        spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(_DROP_SHUFFLE_FILES, saved_values.pop())


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
