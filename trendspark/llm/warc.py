"""Write web pages as WARC archives, make archives seekable, and read them in parallel.

An archive stored as a single gzip stream is not splittable: one task must read it from the start.
:func:`normalize_archives` decompresses it once, rewrites each record as a separate gzip member, and writes a sidecar
index of member offsets. The result is still a valid ``.warc.gz`` and supports parallel random access to its records.

Writes are idempotent: a retried task writes the same bytes to the same paths. A ``manifest.parquet`` listing the
archives is written to each folder last.
"""

import gzip
import io
import json
import math
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trendspark.llm.arrays import portions
from trendspark.llm.runtime import (
    create_file,
    open_file,
    ship_library,
    store_and_count,
    require_empty_folder,
    write_table,
)
from trendspark.llm.skew import skew_aware_left_join
from trendspark.llm.warc_records import (
    CorruptArchiveError,
    make_gzip_compressor,
    build_page_record,
    read_member,
    rewrite_as_members,
)
from trendspark.sources.locations import Location, scratch_folder

MANIFEST_FILE = "manifest.parquet"
INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "offset long, length long, record_type string, record_id string, url string, file string"

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 4 << 20
_READ_BYTES_PER_TASK = 128 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    gzip_level: int = 1,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to single-stream gzip archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID becomes a
    response record and the rest become revisit records referencing it. Output rolls over to a new archive after
    ``archive_bytes`` of uncompressed records. ``folder`` must be empty or not exist. Returns the ``archive`` paths.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and whitespace in URLs is percent-encoded.
    Rows tied for the largest ID are all responses. A page with a null ID can be a revisit but is never referenced.
    Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    ship_library(spark)
    target = require_empty_folder(spark, folder)
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("hash"),
    )
    is_dedup_candidate = F.length("payload") >= min_revisit_bytes
    duplicate_groups = (
        hashed_pages.where(is_dedup_candidate)
        .groupBy("hash")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    refers_to = F.when(
        ~F.col("page_id").eqNullSafe(F.col("response_id")), F.col("response_id")
    )
    with scratch_folder(spark) as scratch:
        records = (
            skew_aware_left_join(
                hashed_pages,
                "hash",
                *store_and_count(duplicate_groups, scratch),
                is_dedup_candidate,
            )
            .sortWithinPartitions("page_id", "hash", "url")
            .select("page_id", "url", "payload", refers_to.alias("refers_to"))
        )
        write_partition = partial(
            _write_streams, target.uri, date, archive_bytes, gzip_level
        )
        return write_table(
            records.mapInArrow(write_partition, "archive string"),
            target / MANIFEST_FILE,
        )


def normalize_archives(
    archives: DataFrame, folder: str, gzip_level: int = 1
) -> DataFrame:
    """Rewrite each gzipped ``archive`` into ``folder`` with one gzip member per record and a sidecar index.

    Archives may come from any crawler and have any number of members. Each is streamed by one task in bounded
    memory. Null and duplicate paths are dropped; a corrupt archive raises an error that includes its path. Returns
    ``source``, the new ``archive`` and ``n_records``.
    """
    ship_library(archives.sparkSession)
    target = require_empty_folder(archives.sparkSession, folder)
    sources = archives.select("archive").dropna().distinct()
    partitioned = sources.repartitionByRange(max(sources.count(), 1), "archive")
    # Prefix a hash of the path, since sources in different folders may share a file name.
    with_names = partitioned.withColumn(
        "name",
        F.concat(F.md5("archive"), F.lit("-"), F.substring_index("archive", "/", -1)),
    )
    normalize = partial(_normalize_partition, target.uri, gzip_level)
    return write_table(
        with_names.mapInArrow(
            normalize, "source string, archive string, n_records long"
        ),
        target / MANIFEST_FILE,
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``archive``, ``offset``, ``length``, type, ID and URL of each record in a normalized folder."""
    source = Location(spark, folder)
    if not (source / MANIFEST_FILE / "_SUCCESS").exists():
        raise FileNotFoundError(f"{folder} holds no finished set of archives")
    entries = spark.read.schema(INDEX_SCHEMA).json(
        source.pattern, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return entries.withColumn(
        "archive", F.concat(F.lit(f"{source.absolute}/"), "file")
    ).drop("file")


def read_records(index: DataFrame) -> DataFrame:
    """Read only the records referenced by the given :func:`read_index` rows.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` (hex SHA-1)
    and ``payload``. Revisit records have a null payload and report the size and digest of the original payload.
    """
    spark = index.sparkSession
    ship_library(spark)
    n_tasks = math.ceil(
        (index.agg(F.sum("length")).first()[0] or 0) / _READ_BYTES_PER_TASK
    )
    return (
        index.select("archive", "offset", "length")
        .repartitionByRange(
            max(n_tasks, spark.sparkContext.defaultParallelism), "archive", "offset"
        )
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(_fetch_records, from_arrow_schema(_RECORD_SCHEMA))
    )


def _write_streams(
    folder: str,
    date: str,
    archive_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for chunk in portions(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    records = (build_page_record(**page, date=date) for page in pages)
    for archive_number, record in enumerate(records):
        archive_path = f"{folder}/part-{TaskContext.get().partitionId():06d}-{archive_number:04d}.warc.gz"
        with create_file(archive_path) as file:
            compressor, uncompressed_bytes = make_gzip_compressor(level), 0
            while record is not None:
                file.write(compressor.compress(record))
                uncompressed_bytes += len(record)
                record = (
                    next(records, None) if uncompressed_bytes < archive_bytes else None
                )
            file.write(compressor.flush())
        yield pa.record_batch({"archive": [archive_path]})


def _normalize_partition(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for source, name in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        archive_path, n_records = f"{folder}/{name}", 0
        with open_file(source) as source_file, create_file(
            archive_path + INDEX_SUFFIX
        ) as index_file, create_file(archive_path) as archive_file:
            decompressed = io.BufferedReader(
                gzip.GzipFile(fileobj=source_file, mode="rb"), 1 << 20
            )
            try:
                for n_records, entry in enumerate(
                    rewrite_as_members(decompressed, archive_file, level), 1
                ):
                    index_file.write(
                        json.dumps({**entry, "file": name}).encode() + b"\n"
                    )
            except (
                CorruptArchiveError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                raise CorruptArchiveError(
                    f"{source}, after {n_records} records: {error}"
                ) from error
        yield pa.record_batch(
            {"source": [source], "archive": [archive_path], "n_records": [n_records]}
        )


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    records, batch_bytes = [], 0
    for archive_path, archive_entries in groupby(
        entries, key=lambda entry: entry["archive"]
    ):
        with open_file(archive_path) as file:
            # Buffer reads so that adjacent members are fetched in a single storage request.
            reader = io.BufferedReader(file, 1 << 20)
            for entry in archive_entries:
                reader.seek(entry["offset"])
                records.append(read_member(reader.read(entry["length"])))
                batch_bytes += entry["length"] + len(records[-1]["payload"] or b"")
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
