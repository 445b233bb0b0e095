"""A persisted manifest for reading any number of Parquet files as one table in bounded batches.

The manifest has one row per file with its size, schema, row count and batch. Only the current batch's paths are
collected to the driver, and because the manifest is persisted, a restarted job sees the same batches. If files were
added, removed or modified in the meantime, a new manifest reuses the unaffected batches.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, reduce
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendspark.operators.ordering import running_totals
from trendspark.problems import DataValidationError
from trendspark.sources.census import FileInventory, StoredSchema, build_file_inventory
from trendspark.sources.drift import conform_columns, merge_schemas
from trendspark.sources.locations import (
    Location,
    escape_glob,
    materialize_in,
    scratch_folder,
)
from trendspark.sources.schemas import (
    Columns,
    create_empty_table,
    quoted,
    make_unique_column_name,
)
from trendspark.sources.sinks import publishing, save
from trendspark.sources.small_files import (
    SmallFileBatch,
    can_write_in_tasks,
    split_small_files,
)

Writer = Callable[[DataFrame, Location], None]

# A merged table is published together with its manifest, in a folder that data readers ignore.
MANIFEST = "_manifest"

_FILES, _PLAN = "files.parquet", "plan.json"


@dataclass(frozen=True)
class BatchSize:
    """Approximate file and byte limits per batch. These also bound the work lost when a job is interrupted."""

    n_files: int = 50_000
    n_bytes: int = 256 << 30

    def __post_init__(self):
        if min(self.n_files, self.n_bytes) < 1:
            raise ValueError("A batch must have room for a file")


class FileManifest:
    """The manifest stored in ``folder``. Create one with :meth:`plan`."""

    def __init__(self, folder: Location):
        self.folder = folder
        plan = json.loads((folder / _PLAN).read_bytes())
        self.batches: list[int] = plan["batches"]
        self.columns = StructType.fromJson(plan["columns"])
        self.schemas = {
            schema_id: StoredSchema(StructType.fromJson(columns), *details)
            for schema_id, (columns, *details) in plan["schemas"].items()
        }
        self._splits: dict[int, tuple[SmallFileBatch | None, DataFrame]] = {}

    @classmethod
    def plan(
        cls,
        files_df: DataFrame,
        folder: Location,
        expected_columns: Columns,
        batch_size: BatchSize = BatchSize(),
        target_schema: StructType | None = None,
        stopped: Location | None = None,
    ) -> FileManifest:
        """Create a manifest for files with ``uri``, ``n_bytes`` and ``source_path``, or load the one in ``folder``.

        Files that share a ``source_path`` are parts of one dataset. They go in the same batch, and all are excluded
        if any is unreadable. Batches are ordered by that path. If no file is readable, the result is one empty batch
        with ``expected_columns``; otherwise those only determine the column order of the merged schema.

        Incompatible types raise an error. When appending to a table, pass its schema as ``target_schema``;
        files that conflict with it or with the majority of files are then excluded instead.

        ``stopped`` is an interrupted copy of a different file set. Its completed batches whose files are all still
        requested and unchanged come first, and their data moves to the new table, unless the merged schema changed.
        In that case both manifests must be in the :data:`MANIFEST` folder of their tables.
        """
        if folder.exists():
            return cls(folder)
        previous_manifest = stopped and cls(stopped / MANIFEST)
        with publishing(folder) as draft, scratch_folder(folder.spark) as scratch:
            inventory = build_file_inventory(files_df, scratch)
            inventory_df, schemas = (
                inventory if target_schema is None else inventory.fitting(target_schema)
            )
            file_schemas = [schema.columns for schema in schemas.values()] or [
                create_empty_table(folder.spark, expected_columns).schema
            ]
            if previous_manifest:
                batched_df, batch_ids = _assign_batches_incrementally(
                    previous_manifest, inventory_df, batch_size, scratch
                )
            else:
                batched_df, batch_ids = _assign_batches(inventory_df, batch_size)
            save(batched_df, draft / _FILES)
            plan = {
                "batches": batch_ids or [0],
                "columns": merge_schemas(file_schemas, expected_columns).jsonValue(),
                "schemas": {
                    key: [columns.jsonValue(), *details]
                    for key, (columns, *details) in schemas.items()
                },
            }
            (draft / _PLAN).write_bytes(json.dumps(plan).encode())
        manifest = cls(folder)
        if previous_manifest and previous_manifest.columns == manifest.columns:
            for batch_id in {*previous_manifest.batches} & {*batch_ids}:
                _transfer_batch(batch_id, stopped, folder.parent)
        return manifest

    @cached_property
    def files(self) -> DataFrame:
        """The manifest's files with their ``n_rows``, ``schema_id``, ``error`` and ``batch`` (null if excluded)."""
        return self.folder.spark.read.parquet((self.folder / _FILES).pattern)

    def files_of(self, batch_id: int) -> DataFrame:
        return self.files.filter(F.col("batch") == batch_id)

    def rows(self, batch_id: int, labels: Mapping[str, str]) -> DataFrame:
        """Read a batch with the merged schema, without shuffling its rows.

        When there are many small files, Spark tasks read them directly. The rest use one scan per file schema.
        ``labels`` maps extra columns to their source columns in :attr:`files`. They replace same-named data columns.
        """
        small_files, remaining_files_df = self.split(batch_id)
        scanned_df = self.scan(remaining_files_df, labels)
        return (
            scanned_df.union(small_files.rows(self.columns_beside(labels), labels))
            if small_files
            else scanned_df
        )

    def split(self, batch_id: int) -> tuple[SmallFileBatch | None, DataFrame]:
        """Split a batch into small files best read directly by Spark tasks, if any, and files to :meth:`scan`."""
        if batch_id not in self._splits:
            self._splits[batch_id] = split_small_files(
                FileInventory(self.files_of(batch_id), self.schemas)
            )
        return self._splits[batch_id]

    def columns_beside(self, labels: Mapping[str, str]) -> StructType:
        """Return the merged schema without the columns that ``labels`` replaces."""
        return StructType(
            [field for field in self.columns if field.name.lower() not in labels]
        )

    def scan(self, files_df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
        """Read a subset of a batch's files like :meth:`rows`, using only Spark's Parquet reader."""
        spark = self.folder.spark
        data_schema = self.columns_beside(labels)
        files = files_df.select("uri", "schema_id", *labels.values()).toArrow()
        join_key = make_unique_column_name("file", [*data_schema.names, *labels])

        def scan_schema(schema_id: str) -> DataFrame:
            file_schema = self.schemas[schema_id].columns
            uris = files.filter(pc.field("schema_id") == schema_id)["uri"]
            source = spark.read.schema(file_schema).options(recursiveFileLookup=True)
            source = source.parquet(*map(escape_glob, uris.to_pylist()))
            return source.select(
                *conform_columns(file_schema, data_schema),
                source.metadataColumn("_metadata")["file_path"].alias(join_key),
            )

        empty_df = spark.range(0).select(
            *conform_columns(StructType(), data_schema), F.lit("").alias(join_key)
        )
        df = reduce(
            DataFrame.union,
            [
                scan_schema(schema_id)
                for schema_id in files["schema_id"].unique().to_pylist()
            ]
            or [empty_df],
        )
        if not labels:
            return df.drop(join_key)
        scan_uris = pa.array(map(_to_scan_uri, files["uri"].to_pylist()), pa.string())
        labels_df = spark.createDataFrame(
            pa.table(
                {
                    join_key: scan_uris,
                    **{label: files[column] for label, column in labels.items()},
                }
            )
        )
        return df.join(F.broadcast(labels_df), join_key).select(
            *labels, *map(quoted, data_schema.names)
        )

    def check(self, batch_id: int, written_df: DataFrame) -> None:
        """Raise if the row count of a copied batch differs from the count recorded in the manifest."""
        expected = self.files_of(batch_id).agg(F.sum("n_rows")).first()[0] or 0
        actual = written_df.count()
        if actual != expected:
            raise DataValidationError(
                f"Batch {batch_id} of {self.folder} has {actual} rows, not {expected}; did a file change?"
            )

    def copy_to(
        self,
        table: Location,
        labels: Mapping[str, str],
        write: Writer = save,
        zstd_level: int | None = None,
    ) -> None:
        """Copy all batches to ``table``. After an interruption, calling it again resumes at the incomplete batch.

        With a ``zstd_level``, the Spark tasks that read small files also compact them where possible, ordered by the
        labels. Only rows from the remaining files are then passed to ``write``.
        """
        data_schema = self.columns_beside(labels)
        can_compact = zstd_level is not None and can_write_in_tasks(data_schema, table)
        for batch_id in self.batches:
            batch_folder = _get_batch_folder(table, batch_id)
            if not batch_folder.exists():
                with publishing(batch_folder) as draft:
                    batch_df, (small_files, remaining_files_df) = self.rows(
                        batch_id, labels
                    ), self.split(batch_id)
                    if small_files and can_compact:
                        write(self.scan(remaining_files_df, labels), draft)
                        small_files.pack(
                            data_schema,
                            labels,
                            batch_df.columns,
                            zstd_level,
                            draft,
                            order_by=labels.values(),
                        )
                    else:
                        write(batch_df, draft)
                    self.check(
                        batch_id,
                        table.spark.read.schema(batch_df.schema).parquet(draft.pattern),
                    )
            _move_parts(batch_folder, "part-", table, f"part-{batch_id:06d}-")


def get_manifest_files_path(table: Location) -> Location:
    """Return the location of :attr:`FileManifest.files` for a table that was merged from files."""
    return table / MANIFEST / _FILES


def _get_batch_folder(table: Location, batch_id: int) -> Location:
    """Return a batch's output folder. It remains as a completion marker after its part files are moved out."""
    return table / "_batches" / f"{batch_id:06d}.parquet"


def _move_parts(
    source: Location, prefix: str, target: Location, new_prefix: str
) -> None:
    parts = [part for part in source.children() if part.name.startswith(prefix)]
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                Location.move_to,
                parts,
                [target / part.name.replace(prefix, new_prefix, 1) for part in parts],
            )
        )


def _transfer_batch(batch_id: int, stopped: Location, table: Location) -> None:
    """Move a completed batch's part files back into its folder, then transfer it to ``table`` with a single rename."""
    if (batch_folder := _get_batch_folder(stopped, batch_id)).exists():
        _move_parts(stopped, f"part-{batch_id:06d}-", batch_folder, "part-")
        batch_folder.move_to(_get_batch_folder(table, batch_id))


def _assign_batches_incrementally(
    previous_manifest: FileManifest,
    inventory_df: DataFrame,
    batch_size: BatchSize,
    scratch: Location,
) -> tuple[DataFrame, list[int]]:
    """Like :func:`_assign_batches`, but a completed batch whose files are all unchanged keeps its files and ID."""
    fingerprint = F.bit_xor(F.xxhash64(*inventory_df.columns))
    completed_ids = [
        batch_id
        for batch_id in previous_manifest.batches
        if _get_batch_folder(previous_manifest.folder.parent, batch_id).exists()
    ]
    previous_df = (
        previous_manifest.files.filter(F.col("batch").isin(completed_ids))
        .groupBy("source_path", "batch")
        .agg(fingerprint.alias("planned"))
    )
    comparison_df = previous_df.join(
        inventory_df.groupBy("source_path").agg(fingerprint.alias("found")),
        "source_path",
        "left",
    )
    changed_batches = (
        comparison_df.filter(~F.col("planned").eqNullSafe(F.col("found")))
        .select("batch")
        .distinct()
        .collect()
    )
    reused_df = previous_df.filter(
        ~F.col("batch").isin([row.batch for row in changed_batches])
    ).select("source_path", "batch")
    pending_df, _ = _assign_batches(
        materialize_in(
            scratch, inventory_df.join(reused_df, "source_path", "left_anti")
        ),
        batch_size,
    )
    pending_df = pending_df.withColumn(
        "batch", F.col("batch") + max(previous_manifest.batches) + 1
    )
    batched_df = materialize_in(
        scratch, inventory_df.join(reused_df, "source_path").unionByName(pending_df)
    )
    batch_ids = sorted(
        row.batch for row in batched_df.select("batch").dropna().distinct().collect()
    )
    return batched_df.orderBy("batch", "uri"), batch_ids


def _assign_batches(
    inventory_df: DataFrame, batch_size: BatchSize
) -> tuple[DataFrame, list[int]]:
    """Return the files with a ``batch`` column, and the batch IDs.

    Files are weighted by size in bytes, with a minimum weight that accounts for the file count limit.
    """
    min_weight = max(batch_size.n_bytes // batch_size.n_files, 1)
    capacity = min(min_weight * batch_size.n_files, batch_size.n_bytes)
    agg_exprs = [
        F.sum(F.greatest("n_bytes", F.lit(min_weight))).alias("weight"),
        F.count("error").alias("n_errors"),
    ]
    total_weight, n_errors = inventory_df.agg(*agg_exprs).first()
    if (total_weight or 0) <= capacity and not n_errors:
        return inventory_df.withColumn("batch", F.lit(0).cast("long")), [0]
    valid_sources_df = (
        inventory_df.groupBy("source_path")
        .agg(*agg_exprs)
        .filter(F.col("n_errors") == 0)
    )
    cumulative_df = running_totals(
        valid_sources_df.withColumn("all", F.lit(0)),
        ["all"],
        ["source_path"],
        ["weight"],
        spread=True,
    )
    assignments_df = cumulative_df.select(
        "source_path",
        F.expr(f"(weight_through - weight) div {capacity}").alias("batch"),
    )
    batch_ids = sorted(
        row.batch for row in assignments_df.select("batch").distinct().collect()
    )
    return (
        inventory_df.join(assignments_df, "source_path", "left").orderBy(
            "batch", "uri"
        ),
        batch_ids,
    )


def _to_scan_uri(uri: str) -> str:
    """Percent-encode a URI as a Spark scan reports it. Like Java, this leaves visible non-ASCII characters as is."""

    def percent_encode(text: str) -> str:
        is_visible_non_ascii = not text.isascii() and unicodedata.category(
            text
        ) not in ("Cc", "Zs", "Zl", "Zp")
        return text if is_visible_non_ascii else quote(text, safe="/:@&=+$,;!*'()")

    return percent_encode(uri) if uri.isascii() else "".join(map(percent_encode, uri))
