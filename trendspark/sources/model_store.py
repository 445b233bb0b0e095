"""Model output stores, backed by per-task files or by tables."""

import hashlib
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.operators import documents
from trendspark.operators.runs import RunWindow, build_job_filter, filter_by_runs
from trendspark.problems import DataValidationError, logger, report
from trendspark.sources.census import report_unreadable, build_file_inventory
from trendspark.sources.drift import detect_schema_drift
from trendspark.sources.listing import (
    FILE_COLUMNS,
    is_hidden,
    list_files,
    build_uri_column,
    with_text_content,
)
from trendspark.sources.locations import Location, materialize_in, scratch_folder
from trendspark.sources.manifest import MANIFEST, BatchSize, FileManifest, Writer
from trendspark.sources.schemas import (
    REQUIRED_OUTPUT_COLUMNS,
    TABLES,
    Columns,
    find_schema_errors,
    require_columns,
)
from trendspark.sources.sinks import read_output
from trendspark.sources.store_catalog import StoreCatalog
from trendspark.sources.store_layouts import OUTPUT_KINDS, PLAIN_LAYOUT, StoreLayout
from trendspark.sources.tables import TableReader
from trendspark.vocabulary import TASK_KEY


class TaskOutput(Protocol):
    """The ``samples`` or ``summaries`` of a set of runs.

    Attributes:
        fingerprint: Stable while the stored output is unchanged, so that an interrupted copy can be resumed.
            None if the output is copied in a single step.
    """

    fingerprint: str | None

    def plan(self, draft: Location, strict: bool) -> DataFrame | None:
        """Prepare a copy. Return the tasks that have rows with the required columns, if known in advance."""

    def copy_to(self, draft: Location, write: Writer, zstd_level: int) -> DataFrame:
        """Write each row exactly once, with all stored columns, and return the written data.

        Rows read by Spark are passed to ``write``. Spark tasks that read files directly keep each model task's
        rows together.
        """


class ModelStore(Protocol):
    """The store interface required by the release job."""

    layout: StoreLayout

    def metadata(
        self, arrival_window: RunWindow | None = None, strict: bool = False
    ) -> DataFrame:
        """Return task metadata. Documents that arrived outside the window may be omitted.

        An invalid document is reported and skipped, or raises an error in ``strict`` mode.
        """

    def output(self, kind: str, runs_df: DataFrame, scratch: Location) -> TaskOutput:
        """Return the ``samples`` or ``summaries`` of the given runs, valid only while ``scratch`` exists."""


class TableStore:
    """A model store backed by one table per output kind."""

    layout = PLAIN_LAYOUT

    def __init__(self, tables: TableReader):
        self.tables = tables

    def metadata(
        self, arrival_window: RunWindow | None = None, strict: bool = False
    ) -> DataFrame:
        return self.tables.metadata

    def output(self, kind: str, runs_df: DataFrame, scratch: Location) -> TaskOutput:
        df = require_columns(
            self.tables.read_as_stored(f"task_{kind}"),
            REQUIRED_OUTPUT_COLUMNS[kind],
            kind,
        )
        return TableOutput(
            filter_by_runs(df.filter(build_job_filter(runs_df)), runs_df)
        )


class FileStore:
    """Output as the model writes it: a Parquet file per task and kind, and a ``metadata.json`` per task.

    A task's output may also be a folder of part files under the file's name. Executors list the store and read the
    documents and the footers. Rows are read a batch of files at a time, and are never shuffled.

    With a ``catalog``, every look at the whole store is recorded in it. Turn ``refresh`` off where another job keeps
    the catalogue current; the store is then not listed at all.
    """

    def __init__(
        self,
        root: Location,
        layout: StoreLayout = PLAIN_LAYOUT,
        batch_size: BatchSize = BatchSize(),
        catalog: StoreCatalog | None = None,
        refresh: bool = True,
    ):
        self.root = root
        self.layout = layout
        self.batch_size = batch_size
        self.catalog = catalog
        self.refresh = refresh

    def metadata(
        self, arrival_window: RunWindow | None = None, strict: bool = False
    ) -> DataFrame:
        with scratch_folder(self.root.spark) as scratch:
            return parse_metadata_documents(
                self.read_documents(scratch, arrival_window), strict
            )

    def output(self, kind: str, runs_df: DataFrame, scratch: Location) -> TaskOutput:
        """Return the output of the given runs, listing only the paths where their files are expected."""
        source_path = self.layout.path(F.col("job_id"), kind, F.col("task_id"))
        requested_df = (
            runs_df.select(*TASK_KEY, source_path.alias("source_path"))
            .dropna()
            .distinct()
        )
        return _FileOutput(
            kind,
            materialize_in(scratch, self.files_at(requested_df, scratch)),
            self.batch_size,
        )

    def files_at(self, requested_df: DataFrame, scratch: Location) -> DataFrame:
        """Join each row to the file or part files at its ``source_path``. No other paths are listed."""
        paths_df = (
            requested_df.select(F.col("source_path").alias("path"))
            .filter(~is_hidden(F.col("path")))
            .distinct()
        )
        return _explode_source_paths(
            self._visible(list_files(self.root, scratch, under=paths_df))
        ).join(requested_df, "source_path")

    def read_documents(
        self, scratch: Location, arrival_window: RunWindow | None = None
    ) -> DataFrame:
        """``path``, ``created_at`` and ``content`` of each ``metadata.json``. None outside the window is opened."""
        files_df = documents.filter_metadata_files(
            self._visible(self._listing(scratch))
        )
        if arrival_window is not None:
            files_df = documents.discover_metadata(files_df, arrival_window)
        return with_text_content(files_df, scratch).select(
            "path", "created_at", "content"
        )

    def task_files(self, scratch: Location) -> DataFrame:
        """List all files that match the layout, with their ``kind``, ``source_path`` and the IDs parsed from it."""
        source_path = F.col("source_path")
        candidate_keys = [
            F.struct(
                F.lit(kind).alias("kind"),
                *[
                    self.layout.ids(source_path, kind)[name].alias(name)
                    for name in TASK_KEY
                ],
            )
            for kind in OUTPUT_KINDS
        ]
        files_df = _explode_source_paths(self._visible(self._listing(scratch))).select(
            "*", F.inline(F.array(*candidate_keys))
        )
        is_valid_source = (F.col("kind") != "metadata") | (F.col("path") == source_path)
        return materialize_in(
            scratch, files_df.dropna(subset=TASK_KEY).filter(is_valid_source)
        )

    def stored_columns(self) -> DataFrame:
        """Return ``n_files`` and ``n_rows`` for each ``column`` and ``stored_type``, by output kind and job.

        Only footers are read. Files that are not readable as Parquet are reported by name.
        """
        with scratch_folder(self.root.spark) as scratch:
            inventory = build_file_inventory(
                self.task_files(scratch).filter(F.col("kind") != "metadata"), scratch
            )
            report_unreadable(inventory.files)
            return materialize(inventory.columns("kind", "job_id"))

    def _listing(self, scratch: Location) -> DataFrame:
        if not self.root.exists():
            raise DataValidationError(f"There is no store at {self.root}")
        if self.catalog is None:
            return list_files(self.root, scratch)
        if self.refresh:
            self.catalog.refresh(self.root)
        elif self.catalog.versions.newest() is None:
            raise DataValidationError(
                f"There is no catalogue at {self.catalog.versions.root}"
            )
        return self.catalog.files()

    def _visible(self, files_df: DataFrame) -> DataFrame:
        return files_df.filter(~is_hidden(F.col("path"))).select(
            "*", build_uri_column(self.root)
        )


def parse_metadata_documents(files_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``path``, ``created_at`` and ``content`` into typed runs. Report invalid documents, or raise if strict."""
    parsed_df = materialize(documents.parse_metadata(files_df))
    n_invalid, example_path = (
        documents.get_invalid_documents(parsed_df)
        .agg(F.count("*"), F.min("path"))
        .first()
    )
    if n_invalid:
        report(
            f"{n_invalid} metadata documents are broken, such as {example_path}", strict
        )
    return documents.get_typed_runs(parsed_df)


def get_expected_columns(kind: str) -> Columns:
    """Return the expected columns for a task file of this kind, excluding the IDs, which come from its path."""
    return {
        name: type_name
        for name, type_name in TABLES[f"task_{kind}"].items()
        if name not in TASK_KEY
    }


class TableOutput:
    """A :class:`TaskOutput` that is read from a table and copied in a single step."""

    fingerprint = None

    def __init__(self, df: DataFrame):
        self.rows = df

    def plan(self, draft: Location, strict: bool) -> None:
        return None

    def copy_to(self, draft: Location, write: Writer, zstd_level: int) -> DataFrame:
        write(self.rows, draft)
        return draft.spark.read.schema(self.rows.schema).parquet(draft.pattern)


class _FileOutput:
    def __init__(self, kind: str, files_df: DataFrame, batch_size: BatchSize):
        self.kind = kind
        self.files = files_df
        self.batch_size = batch_size
        file_stats = files_df.agg(
            F.count("*"), F.bit_xor(F.xxhash64("uri", *FILE_COLUMNS, *TASK_KEY))
        ).first()
        self.fingerprint = hashlib.sha256(repr(tuple(file_stats)).encode()).hexdigest()[
            :16
        ]

    def plan(self, draft: Location, strict: bool) -> DataFrame:
        expected_columns = get_expected_columns(self.kind)
        required_columns = REQUIRED_OUTPUT_COLUMNS[self.kind]
        interrupted_copy = self._stopped_copy(draft)
        manifest = FileManifest.plan(
            self.files,
            draft / MANIFEST,
            expected_columns,
            self.batch_size,
            stopped=interrupted_copy,
        )
        if errors := find_schema_errors(manifest.columns, required_columns):
            raise DataValidationError(
                f"Unusable {self.kind} files: {'; '.join(errors)}"
            )
        report_unreadable(manifest.files, strict)
        for schema in manifest.schemas.values():
            for finding in detect_schema_drift(
                str(schema), schema.columns, expected_columns, manifest.columns
            ):
                logger.info(finding)
        valid_schema_ids = [
            schema_id
            for schema_id, schema in manifest.schemas.items()
            if not find_schema_errors(schema.columns, required_columns)
        ]
        nonempty_files_df = manifest.files.filter(
            F.col("batch").isNotNull() & (F.col("n_rows") > 0)
        )
        tasks_df = nonempty_files_df.groupBy(*TASK_KEY).agg(
            F.every(F.col("schema_id").isin(valid_schema_ids)).alias("is_sound")
        )
        return tasks_df.filter("is_sound").select(*TASK_KEY)

    def copy_to(self, draft: Location, write: Writer, zstd_level: int) -> DataFrame:
        FileManifest(draft / MANIFEST).copy_to(
            draft, {name: name for name in TASK_KEY}, write, zstd_level
        )
        return read_output(draft)

    def _stopped_copy(self, draft: Location) -> Location | None:
        """Find the draft with the latest manifest among those whose names match this one apart from the fingerprint."""
        suffix = draft.name.removeprefix(self.fingerprint)
        candidates = [
            path
            for path in draft.parent.children()
            if path.name[len(self.fingerprint) :] == suffix
        ]
        resumable_drafts = [path for path in candidates if (path / MANIFEST).exists()]
        return max(
            resumable_drafts,
            key=lambda path: (path / MANIFEST).modified_at(),
            default=None,
        )


def _explode_source_paths(files_df: DataFrame) -> DataFrame:
    """Emit two rows per file, one for each candidate ``source_path``: the file's own path and its parent folder."""
    parent_path = F.regexp_replace("path", r"/?[^/]*\z", "")
    return files_df.withColumn("source_path", F.explode(F.array("path", parent_path)))
