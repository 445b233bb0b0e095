"""Compact a model store, which has four small files per task, into one table per output kind."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendspark.functions.numbers import finite_or_null
from trendspark.functions.times import parse_date
from trendspark.jobs.concurrency import run_concurrently
from trendspark.operators import documents
from trendspark.operators.joins import union_by_name
from trendspark.sources.archive_table import (
    FILE_STATE_COLUMNS,
    ARCHIVED_FROM_COL,
    ArchiveTable,
    archive_table,
    get_file_states,
)
from trendspark.sources.census import report_unreadable
from trendspark.sources.listing import with_text_content
from trendspark.sources.locations import Location, materialize_in, scratch_folder
from trendspark.sources.manifest import BatchSize, FileManifest
from trendspark.sources.model_store import FileStore, get_expected_columns
from trendspark.sources.schemas import make_unique_column_name
from trendspark.sources.sinks import DEFAULT_ZSTD_LEVEL
from trendspark.sources.small_files import can_write_in_tasks
from trendspark.sources.store_layouts import OUTPUT_KINDS
from trendspark.vocabulary import TASK_KEY


class CompactionResult(NamedTuple):
    """The number of files archived per output kind in one run, and messages describing any skipped files."""

    n_archived: dict[str, int]
    problems: list[str]


def compact_store(
    store: FileStore, archive: Location, zstd_level: int = DEFAULT_ZSTD_LEVEL
) -> CompactionResult:
    """Incrementally compact the store into ``archive/<kind>.parquet``, including tasks that no release has used.

    Only files with a new path, size or timestamp are read, so a run with no changes writes nothing and an interrupted
    run resumes at the unfinished batch. A changed file's rows replace its archived rows; rows from files deleted from
    the store are retained. Files that are unreadable, or have strings where other files have numbers, are reported and
    retried on the next run.

    Rows are copied unchanged, with the IDs and path of their source file added. Each Spark task combines many small
    files into one output file ordered by source path, which avoids a shuffle. Metadata documents are stored in full,
    even if malformed. The store is never modified.
    """
    with scratch_folder(archive.spark) as scratch:
        files = store.task_files(scratch)

        def compact(kind: str) -> tuple[int, list[str]]:
            table = archive_table(archive, kind, zstd_level)
            source_files = files.filter(F.col("kind") == kind)
            table.repair()
            if table.segments():
                unarchived = get_file_states(source_files).join(
                    table.contents(), list(FILE_STATE_COLUMNS), "left_anti"
                )
                source_files = materialize_in(
                    scratch, source_files.join(unarchived, "source_path", "left_semi")
                )
                if source_files.isEmpty():
                    return 0, []
            if kind == "metadata":
                return _add_documents(
                    table,
                    materialize_in(scratch, with_text_content(source_files, scratch)),
                )
            return _add_rows(
                table,
                build_read_manifest(
                    kind, source_files, table, store.batch_size, scratch / kind
                ),
            )

        counts, problems = zip(
            *run_concurrently(
                archive.spark, [partial(compact, kind) for kind in OUTPUT_KINDS]
            )
        )
    return CompactionResult(dict(zip(OUTPUT_KINDS, counts)), sum(problems, []))


def consolidate_archive(
    archive: Location,
    batch_size: BatchSize = BatchSize(),
    min_growth: float = 2,
    zstd_level: int = DEFAULT_ZSTD_LEVEL,
) -> dict[str, int]:
    """Merge the small segments left by frequent compactions and return the reduction in segment count per kind.

    Readers see the same rows before and after, even if the job is interrupted. Do not run this concurrently with a
    compaction.
    """

    def consolidate(kind: str) -> int:
        table = archive_table(archive, kind, zstd_level)
        if not table.segments():
            return 0
        table.repair()
        return table.consolidate(batch_size.n_bytes, min_growth)

    return dict(
        zip(
            OUTPUT_KINDS,
            run_concurrently(
                archive.spark, [partial(consolidate, kind) for kind in OUTPUT_KINDS]
            ),
        )
    )


def archive_inventory(archive: Location) -> DataFrame:
    """Return control totals for each archived source file, along with its task's production date."""
    tables = {kind: archive_table(archive, kind).read() for kind in OUTPUT_KINDS}

    def select_values(kind: str, df: DataFrame) -> DataFrame:
        value = (
            (F.col("value") if "value" in df.columns else F.lit(None))
            .try_cast("double")
            .alias("value")
        )
        return df.select(
            F.lit(kind).alias("kind"),
            *TASK_KEY,
            F.col(ARCHIVED_FROM_COL).alias("source_path"),
            value
        )

    totals = {
        "n_rows": F.count("*"),
        "n_finite": F.count(finite_or_null("value")),
        "finite_sum": F.sum(finite_or_null("value")),
    }
    return (
        union_by_name(select_values(kind, df) for kind, df in tables.items())
        .groupBy("kind", *TASK_KEY, "source_path")
        .agg(*[total.alias(name) for name, total in totals.items()])
        .join(tables["metadata"].select(*TASK_KEY, "production_date"), TASK_KEY, "left")
        .select("kind", *TASK_KEY, "source_path", "production_date", *totals)
    )


def build_read_manifest(
    kind: str,
    files: DataFrame,
    table: ArchiveTable,
    batch_size: BatchSize,
    folder: Location,
) -> FileManifest:
    """Build a manifest of source files to read, skipping those whose types are incompatible with the table schema."""
    table_schema = StructType(
        [field for field in table.schema() if field.name not in TASK_KEY]
    )
    return FileManifest.plan(
        files, folder, get_expected_columns(kind), batch_size, table_schema
    )


def rows_to_archive(manifest: FileManifest, batch: int) -> DataFrame:
    """Read a batch's rows with lineage columns for the IDs and path of their source file."""
    return _swap_origin_column(manifest.rows(batch, _lineage_column_mapping(manifest)))


def _lineage_column_mapping(manifest: FileManifest) -> dict[str, str]:
    return {
        **{name: name for name in TASK_KEY},
        make_unique_column_name(
            ARCHIVED_FROM_COL, manifest.columns.names
        ): "source_path",
    }


def _swap_origin_column(df: DataFrame) -> DataFrame:
    # Previously archived rows already have a lineage column, which is preserved under a non-conflicting name.
    unique_name = df.columns[len(TASK_KEY)]
    renames = {unique_name: ARCHIVED_FROM_COL, ARCHIVED_FROM_COL: unique_name}
    return df.toDF(*[renames.get(name.lower(), name) for name in df.columns])


def _add_batch(table: ArchiveTable, manifest: FileManifest, batch: int) -> None:
    """Archive a batch. Where possible, the tasks that read small files also compact them; Spark writes the rest."""
    lineage_columns = _lineage_column_mapping(manifest)
    pack_fn = None
    columns = manifest.columns_beside(lineage_columns)
    if can_write_in_tasks(columns, table.folder):
        small_files, other_files = manifest.split(batch)
        df = _swap_origin_column(manifest.scan(other_files, lineage_columns))
        pack_fn = small_files and partial(
            small_files.pack, columns, lineage_columns, df.columns, table.zstd_level
        )
    else:
        df = rows_to_archive(manifest, batch)
    table.add(
        df,
        get_file_states(manifest.files_of(batch)),
        partial(manifest.check, batch),
        pack_fn,
    )


def _add_rows(table: ArchiveTable, manifest: FileManifest) -> tuple[int, list[str]]:
    for batch in manifest.batches:
        if not (manifest.files_of(batch).isEmpty() and table.segments()):
            _add_batch(table, manifest, batch)
    archived_paths = (
        manifest.files.filter(F.col("batch").isNotNull())
        .select("source_path")
        .distinct()
    )
    return archived_paths.count(), report_unreadable(manifest.files)


def _add_documents(
    table: ArchiveTable, documents_df: DataFrame
) -> tuple[int, list[str]]:
    """Archive metadata documents as raw text, along with the top-level fields of those that parse."""
    documents_df = documents_df.filter(F.col("content").isNotNull())
    archived_from = F.col("source_path").alias(ARCHIVED_FROM_COL)
    production_date = parse_date(F.col("fields")["production_date"]).alias(
        "production_date"
    )
    columns = [
        *TASK_KEY,
        archived_from,
        production_date,
        "created_at",
        "fields",
        "content",
    ]
    table.add(
        documents.with_json_fields(documents_df).select(columns),
        get_file_states(documents_df),
    )
    return documents_df.count(), []
