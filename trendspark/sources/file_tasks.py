"""Executor-side file I/O: list directories, read and compact small files, and read Parquet footers."""

import hashlib
import heapq
import os
import re
import sys
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import batched, chain, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext, cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_ENTRY_SCHEMA = pa.schema(
    {"uri": pa.string(), "n_bytes": pa.int64(), "created_at": pa.timestamp("us", "UTC")}
)
FOOTER_SCHEMA = pa.schema(
    {"n_rows": pa.int64(), "schema_id": pa.string(), "error": pa.string()}
)

# A Parquet footer is followed by its 4-byte length and a 4-byte magic number.
TRAILER_BYTES = 8

# Schema ID prefix for files that use Spark's legacy calendar. Only Spark's reader rebases their dates.
LEGACY_CALENDAR_PREFIX = "julian-"

# Suffix for part files that tasks write directly with pyarrow.
PACKED_SUFFIX = "-packed.zstd.parquet"

# Spark stores its own schema in the footer metadata and prefers it to the Parquet schema on read.
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_ENTRIES_PER_BATCH = 10_000
_FILES_PER_BATCH = 64
_ROWS_PER_BATCH = 20_000
_KEYS_PER_BATCH = 250_000
_ROW_GROUP_BYTES = 32 << 20
_DICTIONARY_STRING_TYPE = pa.dictionary(pa.int32(), pa.string())


class StorageClient:
    """File access through pyarrow, with one cached connection per bucket or NameNode."""

    def __init__(self):
        self._connections = dict.fromkeys(
            ["", "file:", "file://"], (fs.LocalFileSystem(), "")
        )

    def reaches(self, uri: str) -> bool:
        """Return whether pyarrow supports the URI's file system and can access it."""
        try:
            self.status(uri)
        except (pa.ArrowException, OSError):
            return False
        return True

    def status(self, uri: str) -> fs.FileInfo:
        filesystem, path = self.locate(uri)
        return filesystem.get_file_info(path)

    def entries(self, uri: str) -> Iterator[tuple[str, fs.FileInfo | None]]:
        """List a directory. Local listings are streamed without file info; remote ones are fetched in full with it."""
        filesystem, path = self.locate(uri)
        if isinstance(filesystem, fs.LocalFileSystem):
            with suppress(FileNotFoundError), os.scandir(path.encode()) as dir_entries:
                yield from (
                    (f"{uri}/{entry.name.decode()}", None) for entry in dir_entries
                )
        else:
            statuses = filesystem.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
            yield from (
                (f"{uri}/{status.path.rstrip('/').rpartition('/')[2]}", status)
                for status in statuses
            )

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a Hadoop-style URI to a pyarrow file system and a path within it."""
        authority, path = re.fullmatch(
            r"(?s)((?:[\w+.-]+:(?://[^/]*)?)?)(.*)", uri
        ).groups()
        if authority not in self._connections:
            self._connections[authority] = fs.FileSystem.from_uri(
                f"{authority.replace('s3a:', 's3:', 1)}/"
            )
        filesystem, base_path = self._connections[authority]
        return filesystem, base_path.rstrip("/") + path


def walk(
    entries_per_visit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recursively list the files at each ``uri``. Entries deferred to another task have a null size."""
    storage = StorageClient()

    def to_file_entry(uri: str, status: fs.FileInfo | None) -> tuple:
        return (
            (uri, status.size, status.mtime_ns // 1000)
            if status and status.is_file
            else (uri, None, None)
        )

    def visit(start_uri: str) -> Iterator[tuple]:
        stack, n_seen = [(start_uri, None)], 0
        while stack:
            uri, status = stack.pop()
            status = status or storage.status(uri)
            is_dir = status.type == fs.FileType.Directory
            if is_dir and n_seen < entries_per_visit:
                for n_seen, entry in enumerate(storage.entries(uri), n_seen + 1):
                    if n_seen <= entries_per_visit:
                        stack.append(entry)
                    else:
                        yield to_file_entry(*entry)
            elif is_dir or status.is_file:
                yield to_file_entry(uri, status)

    all_entries = (
        entry
        for batch in batches
        for start_uri in batch["uri"].to_pylist()
        for entry in visit(start_uri)
    )
    for entries in batched(all_entries, _ENTRIES_PER_BATCH):
        yield pa.record_batch(
            [list(column) for column in zip(*entries)], schema=FILE_ENTRY_SCHEMA
        )


def entries_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the URIs of the immediate children of the directory at each ``uri``."""
    storage = StorageClient()
    child_uris = (
        uri
        for batch in batches
        for parent in batch["uri"].to_pylist()
        for uri, _ in storage.entries(parent)
    )
    for uris in batched(child_uris, _ENTRIES_PER_BATCH):
        yield pa.record_batch({"uri": list(uris)})


def with_bytes(
    read: Callable[[pa.NativeFile], bytes], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``content`` column by applying ``read`` to the file at each ``uri``. Missing files get null.

    Any other storage error fails the task, so that Spark retries it and the file is not reported as invalid.
    """
    storage = StorageClient()

    def read_content(uri: str) -> bytes | None:
        filesystem, path = storage.locate(uri)
        try:
            with filesystem.open_input_file(path) as file:
                return read(file)
        except FileNotFoundError:
            return None

    for batch in batches:
        for start in range(0, len(batch), _FILES_PER_BATCH):
            files = batch[start : start + _FILES_PER_BATCH]
            yield files.append_column(
                "content",
                pa.array(map(read_content, files["uri"].to_pylist()), pa.binary()),
            )


def read_whole(file: pa.NativeFile) -> bytes:
    return file.read()


def read_footer(file: pa.NativeFile) -> bytes:
    """Read the footer and trailer of a Parquet file, or the last few bytes of any other file."""

    def read_tail(n_bytes: int) -> bytes:
        return file.read_at(min(n_bytes, file.size()), max(file.size() - n_bytes, 0))

    trailer = read_tail(TRAILER_BYTES)
    return (
        read_tail(int.from_bytes(trailer[:4], "little") + TRAILER_BYTES)
        if trailer.endswith(b"PAR1")
        else trailer
    )


def to_dictionary_schema(columns: pa.Schema) -> pa.Schema:
    """Convert string fields to dictionary types, so that copying rows avoids decoding and hashing every string."""
    return pa.schema(
        field.with_type(_DICTIONARY_STRING_TYPE) if field.type == pa.string() else field
        for field in columns
    )


def read_rows(
    labels: pa.Schema, columns: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read ``columns`` from the Parquet URIs in the first column, prepending each file's ``labels`` to its rows."""
    read_file = partial(_read_batches, StorageClient(), columns)
    for batch in batches:
        indexed_batches = (
            (rows, index)
            for index, uri in enumerate(batch[0].to_pylist())
            for rows in read_file(uri)
        )
        for chunk in batch_by_size(
            indexed_batches, lambda pair: len(pair[0]), _ROWS_PER_BATCH
        ):
            parts, file_indices = zip(*chunk)
            files = batch.take(pa.array(file_indices))
            part_indices = pa.array(
                np.repeat(np.arange(len(parts)), [len(part) for part in parts])
            )
            label_arrays = [
                col.cast(dtype).take(part_indices)
                for col, dtype in zip(files.columns[1:], labels.types)
            ]
            yield pa.record_batch(
                [*label_arrays, *pa.concat_batches(parts).columns],
                [*labels.names, *columns.names],
            )


def find_ranges(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the key values, file ``uri``, ``start`` and ``end`` of each run of rows with equal string ``keys``."""
    storage = StorageClient()
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        (filesystem, path), offset = storage.locate(uri), 0
        with filesystem.open_input_file(path) as file:
            parquet_file = pq.ParquetFile(file, read_dictionary=keys, pre_buffer=False)
            for rows in parquet_file.iter_batches(
                _KEYS_PER_BATCH, columns=keys, use_threads=False
            ):
                key_changes = [
                    np.diff(rows[key].indices.fill_null(-1).to_numpy(), prepend=-2) != 0
                    for key in keys
                ]
                starts = np.flatnonzero(np.any(key_changes, axis=0))
                bounds = np.append(starts, len(rows)) + offset
                run_keys = {
                    key: rows[key].take(starts).cast(pa.string()) for key in keys
                }
                yield pa.record_batch(
                    {
                        **run_keys,
                        "uri": [uri] * len(starts),
                        "start": bounds[:-1],
                        "end": bounds[1:],
                    }
                )
                offset += len(rows)


def count_alike(
    columns: pa.Schema, thresholds: dict[str, float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each batch of the file at each ``uri`` by ``columns``, yielding each group's first row and ``n_rows``.

    Columns in ``thresholds`` are grouped by whether they exceed their threshold. NaN counts as exceeding it.
    """
    storage = StorageClient()
    encoded_schema = to_dictionary_schema(columns)
    selected = {name.lower() for name in columns.names}
    keys = [name for name in columns.names if name not in thresholds]
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        filesystem, path = storage.locate(uri)
        with filesystem.open_input_file(path) as file:
            names = [
                name for name in pq.read_schema(file).names if name.lower() in selected
            ]
            parquet_file = pq.ParquetFile(file, read_dictionary=names, pre_buffer=False)
            for batch in parquet_file.iter_batches(
                _KEYS_PER_BATCH, columns=names, use_threads=False
            ):
                rows = _conform_batch(batch, encoded_schema)
                grouping = {
                    name: (
                        rows[name].indices
                        if rows[name].type == _DICTIONARY_STRING_TYPE
                        else rows[name]
                    )
                    for name in keys
                }
                for name, threshold in thresholds.items():
                    grouping[name] = pc.less_equal(
                        rows[name].cast(pa.float64(), safe=False), threshold
                    )
                groups = pa.table({**grouping, "_row": np.arange(len(rows))}).group_by(
                    list(grouping), use_threads=False
                )
                aggregated = groups.aggregate([("_row", "min"), ([], "count_all")])
                first_rows = pa.table(rows).take(aggregated["_row_min"]).cast(columns)
                yield from first_rows.append_column(
                    "n_rows", aggregated["count_all"]
                ).to_batches()


def read_ranges(
    columns: pa.Schema, uri: str, ranges: Iterable[list[int]]
) -> Iterator[pa.RecordBatch]:
    """Read the ``[start, end)`` row ranges of a Parquet file, skipping row groups that overlap none of them."""
    (filesystem, path), pending_ranges, group_end = (
        StorageClient().locate(uri),
        deque(sorted(ranges)),
        0,
    )
    with filesystem.open_input_file(path) as file:
        parquet_file = _open_parquet(file, columns)
        for group_index in range(parquet_file.num_row_groups):
            offset, group_end = (
                group_end,
                group_end + parquet_file.metadata.row_group(group_index).num_rows,
            )
            if not pending_ranges or pending_ranges[0][0] >= group_end:
                continue
            for rows in parquet_file.iter_batches(
                _ROWS_PER_BATCH, [group_index], use_threads=False
            ):
                mask, batch_end = np.zeros(len(rows), bool), offset + len(rows)
                while pending_ranges and pending_ranges[0][0] < batch_end:
                    start, end = pending_ranges.popleft()
                    mask[start - offset : end - offset] = True
                    if end > batch_end:
                        pending_ranges.appendleft([batch_end, end])
                if mask.any():
                    yield _conform_batch(rows, columns).filter(mask)
                offset = batch_end


def read_in_order(
    columns: pa.Schema, key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the Parquet files at each ``uri`` in ``key`` order. Each file must already be sorted by ``key``."""
    read_file = partial(_read_batches, StorageClient(), columns)

    def iter_key_runs(uri: str) -> Iterator[tuple[str, pa.RecordBatch]]:
        for rows in read_file(uri):
            runs = pc.run_end_encode(rows[key])
            bounds = pairwise([0, *runs.run_ends.to_pylist()])
            yield from zip(
                runs.values.to_pylist(), (rows[start:end] for start, end in bounds)
            )

    runs_per_file = [
        iter_key_runs(uri) for batch in batches for uri in batch["uri"].to_pylist()
    ]
    return (rows for _, rows in heapq.merge(*runs_per_file, key=itemgetter(0)))


def write_part(
    rows: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    zstd_level: int,
    staging_dir: str,
    output_dir: str,
    name: str = "",
) -> None:
    """Write a task's rows, if any, to one Parquet file.

    The file is staged and then moved into place, so it is only visible once complete. Every task attempt uses the
    same file name. A task that writes several files must give each a distinct ``name``.
    """
    storage = StorageClient()
    row_groups = batch_by_size(
        map(_prune_dictionaries, rows), lambda batch: batch.nbytes, _ROW_GROUP_BYTES
    )
    if (first_group := next(row_groups, None)) is None:
        return
    filesystem, staging_path = storage.locate(f"{staging_dir}/{uuid.uuid4().hex}")
    options = {
        "compression": "zstd",
        "compression_level": zstd_level,
        "write_batch_size": _ROWS_PER_BATCH,
    }
    # Omit the Arrow schema from the footer so that all readers see dictionary-encoded columns as plain strings.
    with pq.ParquetWriter(
        staging_path, schema, filesystem, store_schema=False, **options
    ) as writer:
        for group in chain([first_group], row_groups):
            writer.write(
                pa.Table.from_batches(group)
                .rename_columns(schema.names)
                .cast(schema)
                .combine_chunks()
            )
    name = name or f"{TaskContext.get().partitionId():05d}"
    filesystem.move(
        staging_path, storage.locate(f"{output_dir}/part-{name}{PACKED_SUFFIX}")[1]
    )


def batch_by_size(
    items: Iterable, get_size: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Group consecutive items into lists, yielding each as soon as it reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += get_size(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def describe_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse the footer in ``content`` and replace it with the columns of :data:`FOOTER_SCHEMA`."""
    for batch in batches:
        metadata = pa.RecordBatch.from_pylist(
            [_parse_footer(footer) for footer in batch["content"].to_pylist()],
            FOOTER_SCHEMA,
        )
        files = batch.drop_columns("content")
        yield pa.record_batch(
            [*files.columns, *metadata.columns],
            [*files.schema.names, *FOOTER_SCHEMA.names],
        )


def _read_batches(
    storage: StorageClient, columns: pa.Schema, uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = storage.locate(uri)
    with filesystem.open_input_file(path) as file:
        parquet_file = _open_parquet(pa.BufferReader(file.read_buffer()), columns)
    for rows in parquet_file.iter_batches(_ROWS_PER_BATCH, use_threads=False):
        yield _conform_batch(rows, columns)


def _open_parquet(file: pa.NativeFile, columns: pa.Schema) -> pq.ParquetFile:
    # Unlike names, column indices need not exist in the file. Indices of non-string columns are ignored.
    column_indices = (
        range(len(columns) + 1) if _DICTIONARY_STRING_TYPE in columns.types else None
    )
    return pq.ParquetFile(file, read_dictionary=column_indices, pre_buffer=False)


def _conform_batch(rows: pa.RecordBatch, columns: pa.Schema) -> pa.RecordBatch:
    """Cast a batch to the ``columns`` schema, matching names case-insensitively and null-filling missing columns."""
    if rows.schema == columns:
        return rows
    source_arrays = {
        name.lower(): values for name, values in zip(rows.schema.names, rows.columns)
    }
    nulls = pa.nulls(len(rows))
    cast_arrays = [
        source_arrays.get(field.name.lower(), nulls).cast(field.type, safe=False)
        for field in columns
    ]
    return pa.record_batch(cast_arrays, schema=columns)


def _prune_dictionaries(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Drop dictionary entries that the batch does not reference, which would otherwise be written too."""
    for index, field in enumerate(rows.schema):
        if field.type == _DICTIONARY_STRING_TYPE:
            remapped = rows[index].indices.dictionary_encode()
            pruned = pa.DictionaryArray.from_arrays(
                remapped.indices, rows[index].dictionary.take(remapped.dictionary)
            )
            rows = rows.set_column(index, field, pruned)
    return rows


def _parse_footer(footer: bytes | None) -> dict:
    if footer is None:
        return {"error": "The file has vanished"}
    try:
        metadata = pq.read_metadata(pa.BufferReader(footer))
    except (pa.ArrowException, OSError) as error:
        return {"error": str(error).strip()}
    kv_metadata = metadata.metadata or {}
    # Skip the first two lines, which describe the Python object and the schema root rather than the columns.
    columns = str(metadata.schema).split("\n", 2)[2].encode() + kv_metadata.get(
        _SPARK_SCHEMA_KEY, b""
    )
    is_legacy = (
        b"org.apache.spark.legacyDateTime" in kv_metadata
        or kv_metadata.get(b"org.apache.spark.version", b"")[:2] == b"2."
    )
    schema_id = (LEGACY_CALENDAR_PREFIX if is_legacy else "") + hashlib.sha256(
        columns
    ).hexdigest()[:16]
    return {"n_rows": metadata.num_rows, "schema_id": schema_id}
