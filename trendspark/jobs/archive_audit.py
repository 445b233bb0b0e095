"""Reconcile an archive's rows with its source store to determine which source files are safe to delete.

Compaction relies on file sizes and timestamps. The audit reads both sides and computes a row count and an
order-independent checksum per file. Both are sums, so even very large files are aggregated map-side and no raw rows
are shuffled.
"""

from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from trendspark.checkpoints import materialize
from trendspark.functions.rules import first_matching_rule
from trendspark.jobs.archive import build_read_manifest, rows_to_archive
from trendspark.jobs.concurrency import run_concurrently
from trendspark.operators.joins import union_by_name
from trendspark.sources.archive_table import (
    FILE_STATE_COLUMNS,
    ARCHIVED_FROM_COL,
    ArchiveTable,
    archive_table,
    get_file_states,
)
from trendspark.sources.drift import conform_columns, merge_schemas
from trendspark.sources.listing import with_text_content
from trendspark.sources.locations import Location, materialize_in, scratch_folder
from trendspark.sources.manifest import BatchSize
from trendspark.sources.model_store import FileStore
from trendspark.sources.schemas import create_empty_table, quoted
from trendspark.sources.sinks import read_outputs, save
from trendspark.sources.store_layouts import OUTPUT_KINDS

VERIFIED = "verified"
DIFFERS = "differs"
UNREADABLE = "unreadable"
CHANGED = "changed"
NOT_ARCHIVED = "not_archived"
CLEARED = "cleared"

_TOTALS = {"source_path": "string", "n_rows": "bigint", "checksum": "decimal(38,0)"}


def audit_archive(store: FileStore, archive: Location) -> DataFrame:
    """Return ``finding``, ``n_stored_rows`` and ``n_archived_rows`` per ``kind`` and ``source_path`` on either side.

    Only ``verified`` files are safe to delete. The possible findings are:

    - ``verified``: every row appears in the archive the same number of times as in the source file.
    - ``not_archived``, ``changed``: the file is new, or its size or timestamp differs. The next compaction fixes this.
    - ``cleared``: the file exists only in the archive.
    - ``differs``, ``unreadable``: one side was corrupted or rewritten with no change in size or timestamp.

    Rows are counted only for files whose state matches on both sides, and a metadata document counts as one row.
    Neither the store nor the archive is modified.
    """
    with scratch_folder(archive.spark) as scratch:
        files = store.task_files(scratch)

        def audit(kind: str) -> DataFrame:
            source_files = files.filter(F.col("kind") == kind)
            findings = _audit_files(
                kind,
                source_files,
                archive_table(archive, kind),
                store.batch_size,
                scratch / kind,
            )
            return findings.select(F.lit(kind).alias("kind"), "*")

        return materialize(
            union_by_name(
                run_concurrently(
                    archive.spark, [partial(audit, kind) for kind in OUTPUT_KINDS]
                )
            )
        )


def file_totals(df: DataFrame, schema: StructType) -> DataFrame:
    """Compute ``n_rows`` and a ``checksum`` over the columns in ``schema`` for each ``source_path``."""
    conformed = df.select(*conform_columns(df.schema, schema))
    hash_inputs = [
        _hash_inputs(F.col(quoted(field.name)), field.dataType)
        for field in schema
        if field.name != ARCHIVED_FROM_COL
    ]
    hashed = conformed.select(
        ARCHIVED_FROM_COL, F.xxhash64(*chain.from_iterable(hash_inputs)).alias("hash")
    )
    # Summing wide decimals is slow. Sum 16-bit chunks of each hash as integers, which fits 2^47 rows without overflow.
    chunks = {
        shift: F.shiftright("hash", shift).bitwiseAND(0xFFFF if shift < 48 else -1)
        for shift in (0, 16, 32, 48)
    }
    checksum = sum(
        F.sum(chunk).cast("decimal(19,0)") * (1 << shift)
        for shift, chunk in chunks.items()
    )
    return (
        hashed.groupBy(ARCHIVED_FROM_COL)
        .agg(F.count("*"), checksum.cast(_TOTALS["checksum"]))
        .toDF(*_TOTALS)
    )


def _audit_files(
    kind: str,
    files: DataFrame,
    table: ArchiveTable,
    batch_size: BatchSize,
    scratch: Location,
) -> DataFrame:
    stored = F.col("stored")
    archived = F.col("archived")
    state_rules = {
        CLEARED: stored.isNull(),
        NOT_ARCHIVED: archived.isNull(),
        CHANGED: stored != archived,
    }
    states = _join_totals(
        get_file_states(files), table.contents().select(*FILE_STATE_COLUMNS)
    )
    finding = first_matching_rule(state_rules, otherwise=VERIFIED).alias("finding")
    states = materialize_in(scratch, states.select("source_path", finding))
    unchanged_paths = states.filter(F.col("finding") == VERIFIED).select("source_path")
    totals = _compute_totals(
        kind,
        files.join(unchanged_paths, "source_path", "left_semi"),
        table,
        batch_size,
        scratch,
    )
    compared = unchanged_paths.join(
        _join_totals(*totals), "source_path", "left"
    ).select(
        "source_path",
        first_matching_rule(
            {UNREADABLE: stored.isNull(), DIFFERS: stored != archived}, VERIFIED
        ).alias("finding"),
        stored["n_rows"].alias("n_stored_rows"),
        archived["n_rows"].alias("n_archived_rows"),
    )
    return union_by_name([compared, states.filter(F.col("finding") != VERIFIED)])


def _compute_totals(
    kind: str,
    files: DataFrame,
    table: ArchiveTable,
    batch_size: BatchSize,
    scratch: Location,
) -> tuple[DataFrame, DataFrame]:
    """Return control totals for ``files`` from the store (readable files only) and from the archive."""
    archived = table.read_around(files)
    if archived is None:
        return create_empty_table(scratch.spark, _TOTALS), create_empty_table(
            scratch.spark, _TOTALS
        )
    if kind == "metadata":
        documents = (
            with_text_content(files, scratch)
            .select(F.col("source_path").alias(ARCHIVED_FROM_COL), "content")
            .dropna()
        )
        return file_totals(documents, documents.schema), _fill_missing_totals(
            files, file_totals(archived, documents.schema)
        )
    manifest = build_read_manifest(kind, files, table, batch_size, scratch / "manifest")
    totals_paths = [scratch / f"totals-{batch}.parquet" for batch in manifest.batches]
    for batch, totals_path in zip(manifest.batches, totals_paths):
        batch_df = rows_to_archive(manifest, batch)
        merged_schema = merge_schemas([archived.schema, batch_df.schema])
        save(file_totals(batch_df, merged_schema), totals_path)
    stored = _fill_missing_totals(
        manifest.files.dropna(subset="batch"),
        read_outputs(scratch.spark, totals_paths, _TOTALS),
    )
    return stored, _fill_missing_totals(files, file_totals(archived, merged_schema))


def _fill_missing_totals(files: DataFrame, totals: DataFrame) -> DataFrame:
    """Return totals for every file in ``files``, filling in zeros for files with no rows."""
    return (
        files.select("source_path")
        .distinct()
        .join(totals, "source_path", "left")
        .fillna(0)
    )


def _join_totals(stored: DataFrame, archived: DataFrame) -> DataFrame:
    left, right = (
        df.select("source_path", F.struct("*").alias(side))
        for side, df in {"stored": stored, "archived": archived}.items()
    )
    return left.join(right, "source_path", "full")


def _to_hashable(value: Column, data_type: DataType) -> Column:
    return F.struct(*_hash_inputs(value, data_type))


def _hash_inputs(value: Column, data_type: DataType) -> list[Column]:
    """Build hash inputs that explicitly encode nulls, array lengths and map entries.

    Spark's hash functions skip nulls, ignore array boundaries and reject maps.
    """
    match data_type:
        case StructType():
            parts = [
                _to_hashable(value.getField(field.name), field.dataType)
                for field in data_type
            ]
        case ArrayType():
            parts = [
                F.array_size(value),
                F.transform(
                    value, lambda element: _to_hashable(element, data_type.elementType)
                ),
            ]
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            parts = [_to_hashable(F.map_entries(value), ArrayType(entry_type))]
        case VariantType():
            parts = [F.to_json(value)]
        case _:
            parts = [value]
    return [value.isNull(), *parts]
