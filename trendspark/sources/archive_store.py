"""Read archived model output, so a release can be built after the model store has been purged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.operators.documents import discover_metadata
from trendspark.operators.joins import prepare_lookup
from trendspark.operators.runs import RunWindow, build_job_filter, filter_by_runs
from trendspark.problems import DataValidationError
from trendspark.settings import MAX_SCANNED_FILES
from trendspark.sources.archive_table import (
    ARCHIVED_FROM_COL,
    ArchiveTable,
    archive_table,
)
from trendspark.sources.locations import Location, materialize_in
from trendspark.sources.manifest import Writer
from trendspark.sources.model_store import (
    TableOutput,
    TaskOutput,
    get_expected_columns,
    parse_metadata_documents,
)
from trendspark.sources.schemas import (
    REQUIRED_OUTPUT_COLUMNS,
    create_empty_table,
    require_columns,
)
from trendspark.sources.small_files import can_write_in_tasks, copy_row_ranges
from trendspark.sources.store_layouts import PLAIN_LAYOUT, StoreLayout
from trendspark.vocabulary import TASK_KEY


class ArchiveStore:
    """Reader for the model store archive under ``root``. Only files matching the store's ``layout`` are visible.

    Documents keep their original arrival time, so a run window selects the same runs from the archive and the store.
    """

    def __init__(self, root: Location, layout: StoreLayout = PLAIN_LAYOUT):
        self.root = root
        self.layout = layout

    def metadata(
        self, window: RunWindow | None = None, strict: bool = False
    ) -> DataFrame:
        files_df = (
            self._table("metadata")
            .read()
            .select(F.col(ARCHIVED_FROM_COL).alias("path"), "created_at", "content")
        )
        return parse_metadata_documents(
            files_df if window is None else discover_metadata(files_df, window), strict
        )

    def output(self, kind: str, runs_df: DataFrame, scratch: Location) -> TaskOutput:
        """Read the runs' output, scanning only segments with their files and returning only those segments' columns."""
        tasks_df = prepare_lookup(runs_df.select(*TASK_KEY))
        paths_df = tasks_df.select(
            self.layout.path(F.col("job_id"), kind, F.col("task_id")).alias(
                "source_path"
            )
        )
        table = self._table(kind)
        df = table.read_around(paths_df)
        if df is None:
            df = create_empty_table(
                self.root.spark,
                {**dict.fromkeys(TASK_KEY, "string"), **get_expected_columns(kind)},
            )
        df = require_columns(
            df.drop(ARCHIVED_FROM_COL), REQUIRED_OUTPUT_COLUMNS[kind], kind
        )
        df = filter_by_runs(df.filter(build_job_filter(tasks_df)), tasks_df)
        use_range_copy = tasks_df.count() > MAX_SCANNED_FILES.of(
            self.root.spark
        ) and can_write_in_tasks(df.schema, table.folder)
        ranges_df = (
            table.ranges_around(paths_df, TASK_KEY, scratch) if use_range_copy else None
        )
        if ranges_df is None:
            return TableOutput(df)
        return _ArchivedOutput(
            df, materialize_in(scratch, filter_by_runs(ranges_df, tasks_df))
        )

    def _table(self, kind: str) -> ArchiveTable:
        table = archive_table(self.root, kind)
        if not table.segments():
            raise DataValidationError(f"There is no archive at {table.folder}")
        return table


class _ArchivedOutput(TableOutput):
    """Archived output copied by row range. Each task's rows are contiguous in the part files, so no sort is needed."""

    def __init__(self, rows: DataFrame, ranges: DataFrame):
        super().__init__(rows)
        self.ranges = ranges

    def copy_to(
        self, staging_dir: Location, write: Writer, zstd_level: int
    ) -> DataFrame:
        if not can_write_in_tasks(self.rows.schema, staging_dir):
            return super().copy_to(staging_dir, write, zstd_level)
        write(self.rows.limit(0), staging_dir)
        copy_row_ranges(self.ranges, self.rows.schema, zstd_level, staging_dir)
        written_df = staging_dir.spark.read.schema(self.rows.schema).parquet(
            staging_dir.pattern
        )
        expected_count = (
            self.ranges.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
        )
        if (actual_count := written_df.count()) != expected_count:
            raise DataValidationError(
                f"The copy in {staging_dir} has {actual_count} rows, not {expected_count}; did the archive change?"
            )
        return written_df
