"""Read large numbers of small Parquet files from a DataFrame of paths, or compact them into a few large files.

Spark's reader looks up each input path in a separate task, then adds an open cost of several megabytes per file when
planning partitions. For files of a few kilobytes, this overhead dominates. This module keeps the paths in a DataFrame,
partitions them by actual file size and row count, and opens the files with pyarrow on the executors.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendspark.settings import MAX_SCANNED_FILES
from trendspark.sources import file_tasks
from trendspark.sources.census import FileInventory
from trendspark.sources.drift import conform_columns
from trendspark.sources.listing import build_uri_table
from trendspark.sources.locations import Location
from trendspark.sources.schemas import Columns, to_ddl
from trendspark.sources.sinks import read_outputs

# Types that pyarrow and Spark read identically, regardless of session configuration.
_PRIMITIVE_TYPES = {
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
    "string",
    "date",
}

# One load unit is this many files, rows or bytes on disk. A task that returns rows to Spark gets one unit, since
# those rows may need to be sorted.
_LOAD_FILES = 2_000
_LOAD_ROWS = 1_000_000
_LOAD_BYTES = 32 << 20
# A task that streams its rows to a file gets several load units.
_LOADS_PER_PART_FILE = 4
_PART_FILES_PER_SCAN_TASK = 8


@dataclass(frozen=True)
class SmallFileBatch:
    """Up to one batch of ``files`` from a file inventory, totalling ``n_loads`` load units."""

    files: DataFrame
    n_loads: float

    def rows(self, columns: StructType, labels: Mapping[str, str]) -> DataFrame:
        """Read ``columns`` from the files, preceded by ``labels`` populated from columns of :attr:`files`."""
        partitioned_files = self._dealt_out(labels, 1)
        primitive_schema = _select_primitive_fields(columns)
        read = partial(
            file_tasks.read_rows,
            to_arrow_schema(partitioned_files.schema[1:]),
            to_arrow_schema(primitive_schema),
        )
        df = partitioned_files.mapInArrow(
            read,
            StructType([*partitioned_files.schema[1:], *primitive_schema]).toNullable(),
        )
        return df.select(*labels, *conform_columns(primitive_schema, columns))

    def pack(
        self,
        columns: StructType,
        labels: Mapping[str, str],
        output_names: Sequence[str],
        zstd_level: int,
        folder: Location,
        order_by: Iterable[str] = (),
    ) -> None:
        """Append the output of :meth:`rows` to ``folder``, with columns renamed to ``output_names``.

        Each part file is sorted by the ``order_by`` columns of :attr:`files`, then by ``source_path``.
        """
        partitioned_files = self._dealt_out(labels, _LOADS_PER_PART_FILE, order_by)
        label_schema, data_schema = (
            file_tasks.to_dictionary_schema(to_arrow_schema(fields))
            for fields in (partitioned_files.schema[1:], columns)
        )
        read = partial(file_tasks.read_rows, label_schema, data_schema)
        _write_part_files(
            partitioned_files,
            read,
            pa.schema(zip(output_names, [*label_schema.types, *data_schema.types])),
            zstd_level,
            folder,
        )

    def repack(
        self, columns: StructType, order_by: str, zstd_level: int, folder: Location
    ) -> None:
        """Compact part files into larger ones and append them to ``folder``, preserving the ``order_by`` sort order."""
        schema = to_arrow_schema(columns)
        read = partial(file_tasks.read_in_order, schema, order_by)
        _write_part_files(
            self._dealt_out({}, _LOADS_PER_PART_FILE), read, schema, zstd_level, folder
        )

    def _dealt_out(
        self,
        labels: Mapping[str, str],
        loads_per_task: int,
        order_by: Iterable[str] = (),
    ) -> DataFrame:
        """Partition the paths into contiguous ranges of equal load, clustering each job's rows for data skipping."""
        n_cores = self.files.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            math.ceil(self.n_loads / loads_per_task),
            min(math.ceil(self.n_loads * 4), n_cores),
        )
        preceding_window = (
            Window.partitionBy("batch")
            .orderBy("source_path", "uri")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        partition_id = F.coalesce(
            F.sum(_estimate_file_load()).over(preceding_window)
            * (n_tasks / self.n_loads),
            F.lit(0),
        ).cast("int")
        return (
            self.files.withColumn("_task", partition_id)
            .repartitionById(n_tasks, "_task")
            .sortWithinPartitions(*order_by, "source_path", "uri")
            .select(
                "uri",
                *[F.col(source_col).alias(name) for name, source_col in labels.items()],
            )
        )


def split_small_files(
    inventory: FileInventory,
) -> tuple[SmallFileBatch | None, DataFrame]:
    """Split one ``batch`` into small files to read with pyarrow, if there are enough, and files for Spark's reader."""
    is_small = (_estimate_file_load() <= 1) & F.col("schema_id").isin(
        _get_supported_schema_ids(inventory)
    )
    small_batch = _build_batch_if_eligible(
        inventory.files.where(is_small),
        MAX_SCANNED_FILES.of(inventory.files.sparkSession),
    )
    return small_batch, (
        inventory.files.where(~is_small) if small_batch else inventory.files
    )


def get_compactable_files(inventory: FileInventory) -> SmallFileBatch | None:
    """Return all part files as one batch for compaction, or None if any of them requires Spark's reader."""
    parts = inventory.files.withColumns(
        {"source_path": F.col("uri"), "batch": F.lit(0)}
    )
    is_compactable = (F.col("n_bytes") <= _LOADS_PER_PART_FILE * _LOAD_BYTES) & F.col(
        "schema_id"
    ).isin(_get_supported_schema_ids(inventory))
    return (
        _build_batch_if_eligible(parts, 0)
        if parts.where(~is_compactable.eqNullSafe(True)).isEmpty()
        else None
    )


def find_key_ranges(inventory: FileInventory, keys: list[str]) -> DataFrame:
    """Return ``uri``, ``start`` and ``end`` for each row range with equal ``keys``, reading only the key columns."""
    n_parts = inventory.files.count()
    n_cores = inventory.files.sparkSession.sparkContext.defaultParallelism
    partitioned_files = inventory.files.select("uri").repartition(
        max(n_parts // _PART_FILES_PER_SCAN_TASK, min(n_parts, n_cores), 1)
    )
    columns = {
        **dict.fromkeys([*keys, "uri"], "string"),
        "start": "bigint",
        "end": "bigint",
    }
    return partitioned_files.mapInArrow(
        partial(file_tasks.find_ranges, keys), to_ddl(columns)
    )


def copy_row_ranges(
    ranges: DataFrame, columns: StructType, zstd_level: int, folder: Location
) -> None:
    """Append distinct ranges from :func:`find_key_ranges` to ``folder``, one file per source part, in stored order."""
    parts = ranges.groupBy("uri").agg(
        F.collect_list(F.array("start", "end")).alias("ranges")
    )
    schema = file_tasks.to_dictionary_schema(to_arrow_schema(columns.toNullable()))

    def copy_partition(
        output_paths: tuple[str, str], batches: Iterator[pa.RecordBatch]
    ) -> None:
        for uri, ranges, name in (
            part.values() for batch in batches for part in batch.to_pylist()
        ):
            file_tasks.write_part(
                file_tasks.read_ranges(schema, uri, ranges),
                schema,
                zstd_level,
                *output_paths,
                name,
            )

    _write_in_tasks(
        parts.select("uri", "ranges", F.md5("uri")).repartition(max(parts.count(), 1)),
        copy_partition,
        folder,
    )


def read_preaggregated_rows(
    table: Location, columns: Columns, **thresholds: float
) -> DataFrame:
    """Read ``columns`` from a table, with each output row representing ``n_rows`` equivalent input rows.

    The aggregation is partial, so a group may appear more than once. In columns with ``thresholds``, values on the same
    side of the threshold are equivalent. Compacted parts are grouped by dictionary code, which avoids Spark hashing
    every string in every row. Rows from other parts are returned unaggregated.
    """
    spark, parts = table.spark, table.children()
    compacted_parts = [
        part for part in parts if part.name.endswith(file_tasks.PACKED_SUFFIX)
    ]
    unit_count = F.lit(1).cast("long")
    if not (
        compacted_parts
        and can_write_in_tasks(schema := StructType.fromDDL(to_ddl(columns)), table)
    ):
        return read_outputs(spark, [table] if parts else [], columns).withColumn(
            "n_rows", unit_count
        )
    uncompacted_df = read_outputs(
        spark,
        [part for part in parts if not part.name.endswith(file_tasks.PACKED_SUFFIX)],
        columns,
    )
    count_groups = partial(file_tasks.count_alike, to_arrow_schema(schema), thresholds)
    partitioned_files = build_uri_table(spark, compacted_parts).repartition(
        len(compacted_parts)
    )
    return partitioned_files.mapInArrow(
        count_groups, to_ddl({**columns, "n_rows": "bigint"})
    ).union(uncompacted_df.withColumn("n_rows", unit_count))


def can_read_in_tasks(inventory: FileInventory) -> bool:
    """Return whether pyarrow and Spark's reader produce the same data for every file in the inventory."""
    return inventory.files.where(
        ~F.col("schema_id").isin(_get_supported_schema_ids(inventory)).eqNullSafe(True)
    ).isEmpty()


def can_write_in_tasks(columns: StructType, folder: Location) -> bool:
    """Return whether tasks can write ``columns`` directly to ``folder`` with pyarrow."""
    return _select_primitive_fields(
        columns
    ) == columns and file_tasks.StorageClient().reaches(folder.absolute)


def _build_batch_if_eligible(
    files: DataFrame, file_count_threshold: int
) -> SmallFileBatch | None:
    n_files, n_loads, *uri_bounds = files.agg(
        F.count("*"), F.sum(_estimate_file_load()), F.min("uri"), F.max("uri")
    ).first()
    is_eligible = n_files > file_count_threshold and all(
        map(file_tasks.StorageClient().reaches, uri_bounds)
    )
    return SmallFileBatch(files, n_loads) if is_eligible else None


def _write_part_files(
    partitioned_files: DataFrame,
    read: Callable,
    schema: pa.Schema,
    zstd_level: int,
    folder: Location,
) -> None:
    def write_partition(
        output_paths: tuple[str, str], batches: Iterator[pa.RecordBatch]
    ) -> None:
        file_tasks.write_part(read(batches), schema, zstd_level, *output_paths)

    _write_in_tasks(partitioned_files, write_partition, folder)


def _write_in_tasks(
    partitioned_files: DataFrame, write_partition: Callable, folder: Location
) -> None:
    with folder.staging() as staging:
        (staging / "_BEGUN").touch()
        output_paths = staging.absolute, folder.absolute

        def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            write_partition(output_paths, batches)
            yield from ()

        partitioned_files.mapInArrow(run_task, partitioned_files.schema).write.format(
            "noop"
        ).mode("append").save()


def _select_primitive_fields(columns: StructType) -> StructType:
    return StructType(
        [
            field
            for field in columns
            if field.dataType.simpleString() in _PRIMITIVE_TYPES
        ]
    )


def _get_supported_schema_ids(inventory: FileInventory) -> list[str]:
    primitive_schema_ids = [
        schema_id
        for schema_id, schema in inventory.schemas.items()
        if _select_primitive_fields(schema.columns) == schema.columns
    ]
    return [
        schema_id
        for schema_id in primitive_schema_ids
        if not schema_id.startswith(file_tasks.LEGACY_CALENDAR_PREFIX)
    ]


def _estimate_file_load() -> Column:
    return F.greatest(
        F.lit(1 / _LOAD_FILES),
        F.col("n_rows") / _LOAD_ROWS,
        F.col("n_bytes") / _LOAD_BYTES,
    )
