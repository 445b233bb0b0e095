"""A table that archives rows from many small files in appended segments, each with a manifest of its source files.

A segment's manifest is stored inside it and committed by the same rename as its data, so the manifests match the table
even if a job is interrupted. When a source file changes, its new rows are committed before its stale rows are deleted,
and reads filter out the stale rows in the meantime. Each table supports a single writer.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendspark.operators.joins import broadcast_if_small
from trendspark.problems import DataValidationError
from trendspark.sources.census import FileInventory, build_file_inventory
from trendspark.sources.drift import conform_columns, merge_schemas
from trendspark.sources.listing import FILE_COLUMNS, build_uri_table, walk
from trendspark.sources.locations import Location, scratch_folder
from trendspark.sources.sinks import (
    DEFAULT_ZSTD_LEVEL,
    find_last_complete_output,
    publishing,
    read_outputs,
    recover_output,
    retire_output,
    save,
)
from trendspark.sources.small_files import (
    get_compactable_files,
    can_read_in_tasks,
    can_write_in_tasks,
    find_key_ranges,
)

# Lineage column: the path of each row's source file.
ARCHIVED_FROM_COL = "archived_from"

# Columns used to detect whether a task's file, or its folder of part files, has changed since it was archived.
FILE_STATE_COLUMNS = {
    "source_path": "string",
    "n_bytes": "bigint",
    "created_at": "timestamp",
    "parts_hash": "bigint",
}

_SEGMENT_COL = "archive_segment"
# Marker file written next to a segment once no earlier segment has rows from its source files.
_SETTLED = "_SETTLED"
_ROWS = "rows.parquet"
_CONTENTS = "_contents/files.parquet"
_SCHEMA = "_contents/schema.json"


def get_file_states(files_df: DataFrame) -> DataFrame:
    """Aggregate a file listing into one row of :data:`FILE_STATE_COLUMNS` per ``source_path``."""
    return files_df.groupBy("source_path").agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.max("created_at").alias("created_at"),
        F.bit_xor(F.xxhash64(*FILE_COLUMNS)).alias("parts_hash"),
    )


class ArchiveTable:
    """Archive table in ``folder``. After a job completes, any Parquet reader can read it if segment types match."""

    def __init__(self, folder: Location, zstd_level: int = DEFAULT_ZSTD_LEVEL):
        self.folder = folder
        self.zstd_level = zstd_level

    def segments(self) -> dict[int, Location]:
        candidates = {
            segment_id: find_last_complete_output(location)
            for segment_id, location in self._places().items()
        }
        return {
            segment_id: segment
            for segment_id, segment in candidates.items()
            if segment.exists()
        }

    def contents(self) -> DataFrame:
        """Return the :data:`FILE_STATE_COLUMNS` and ``segment`` ID of every archived file."""
        manifests = [segment / _CONTENTS for segment in self.segments().values()]
        return read_outputs(
            self.folder.spark, manifests, {**FILE_STATE_COLUMNS, "segment": "int"}
        )

    def read(self) -> DataFrame:
        """Read all rows, widening numeric types and filling columns missing from a segment with nulls."""
        if not (segments := list(self.segments().values())):
            raise FileNotFoundError(f"There is no archive at {self.folder}")
        return self._read(segments)

    def read_around(self, paths_df: DataFrame) -> DataFrame | None:
        """Like :meth:`read`, but only for segments containing a given ``source_path``. Return None if none match."""
        segments = self._holding(paths_df)
        return self._read(segments) if segments else None

    def ranges_around(
        self, paths_df: DataFrame, keys: Sequence[str], scratch: Location
    ) -> DataFrame | None:
        """Return the row ranges for :meth:`read_around`, or None if no segments match or they require Spark's reader.

        Each range has its source path and ``keys``, the part file's ``uri``, and ``start`` and ``end`` row offsets.
        """
        if not (segments := self._holding(paths_df)) or not can_read_in_tasks(
            part_files := _scan_segment_parts(segments, scratch)
        ):
            return None
        ranges_df = find_key_ranges(part_files, [ARCHIVED_FROM_COL, *keys])
        latest = segments[-1]
        if (latest.parent / _SETTLED).exists():
            return ranges_df
        is_latest = F.col("uri").startswith(f"{latest.absolute}/")
        return ranges_df.filter(is_latest).union(
            _exclude_source_paths(
                ranges_df.filter(~is_latest), _read_source_paths(latest)
            )
        )

    def schema(self) -> StructType:
        """Return the current table schema, which new rows must be compatible with."""
        return (
            StructType()
            if self.contents().isEmpty()
            else self.read().drop(ARCHIVED_FROM_COL).schema
        )

    def repair(self) -> None:
        """Recover from an interrupted job and move an unsegmented table to a backup. Call before writing."""
        if self.folder.children() and not self._places():
            retire_output(self.folder)
        for segment in self._places().values():
            recover_output(segment)
        self._settle()

    def add(
        self,
        rows: DataFrame,
        file_states_df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        write_parts: Callable[[Location], None] | None = None,
    ) -> None:
        """Upsert these source files' ``rows`` as a new segment, committing only if the staged data passes ``validate``.

        Before validation, ``write_parts`` may add more of their rows to the segment as part files sorted by source path.

        Rows from earlier versions of the files are then deleted. Only the affected segments are rewritten, and their
        previous versions are kept under ``_replaced``.
        """
        segment_id = max(self._places(), default=0) + 1
        with publishing(self._place(segment_id)) as staging_dir:
            self._write(staging_dir, segment_id, rows, file_states_df)
            if write_parts is not None:
                write_parts(staging_dir)
            if validate is not None:
                validate(self._scan(rows.schema, [staging_dir.pattern]))
        self._settle()

    def consolidate(self, max_bytes: int, min_growth: float = 2) -> int:
        """Compact small same-schema segments, up to ``max_bytes`` of source files, and return the net number removed.

        A segment is only merged into one at least ``min_growth`` times its size, so each row is rewritten a logarithmic
        number of times and a second call is a no-op. The old segments are kept under ``_replaced``.
        """
        initial_count = len(self.segments())
        while True:
            segments, sizes_by_schema = self.segments(), defaultdict(dict)
            for segment_id, n_bytes in (
                self.contents().groupBy("segment").sum("n_bytes").collect()
            ):
                sizes_by_schema[(segments[segment_id] / _SCHEMA).read_bytes()][
                    segment_id
                ] = n_bytes
            compaction_groups = [
                select_segments_to_compact(sizes, max_bytes, min_growth)
                for sizes in sizes_by_schema.values()
            ]
            if not any(compaction_groups):
                return initial_count - len(segments)
            for segment_ids in filter(None, compaction_groups):
                file_states_df = self.contents().filter(
                    F.col("segment").isin(segment_ids)
                )
                self._combine(
                    [segments[segment_id] for segment_id in segment_ids], file_states_df
                )

    def _combine(self, segments: list[Location], file_states_df: DataFrame) -> None:
        """Merge segments into one. Part files are already sorted, so tasks that read them directly skip the sort."""
        df = self._read(segments)
        spark = self.folder.spark
        with scratch_folder(spark) as scratch:
            write_parts = None
            if can_write_in_tasks(df.schema, self.folder):
                part_files = get_compactable_files(
                    _scan_segment_parts(segments, scratch)
                )
                write_parts = part_files and partial(
                    part_files.repack, df.schema, ARCHIVED_FROM_COL, self.zstd_level
                )
            self.add(
                df.limit(0) if write_parts else df,
                file_states_df,
                partial(_validate_row_count, df),
                write_parts,
            )

    def _holding(self, paths_df: DataFrame) -> list[Location]:
        matched_df = (
            self.contents()
            .join(paths_df, "source_path", "left_semi")
            .select("segment")
            .distinct()
        )
        segment_ids = {row.segment for row in matched_df.collect()}
        return [
            segment
            for segment_id, segment in self.segments().items()
            if segment_id in segment_ids
        ]

    def _read(self, segments: list[Location]) -> DataFrame:
        *earlier, latest = segments
        if (latest.parent / _SETTLED).exists():
            scans = self._scans(segments)
        else:
            scans = [
                *(
                    _exclude_source_paths(scan, _read_source_paths(latest))
                    for scan in self._scans(earlier)
                ),
                *self._scans([latest]),
            ]
        merged_schema = merge_schemas([scan.schema for scan in scans], scans[0].columns)
        return reduce(
            DataFrame.union,
            [
                scan.select(*conform_columns(scan.schema, merged_schema))
                for scan in scans
            ],
        )

    def _settle(self) -> None:
        segments = self.segments()
        latest = segments.pop(max(segments, default=None), None)
        if latest is not None and not (latest.parent / _SETTLED).exists():
            if segments:
                self._take_out(_read_source_paths(latest), segments)
            (latest.parent / _SETTLED).touch()

    def _take_out(self, paths_df: DataFrame, segments: dict[int, Location]) -> None:
        flagged_df = self.contents().join(
            paths_df.withColumn("is_outdated", F.lit(True)), "source_path", "left"
        )
        counts_df = flagged_df.groupBy("segment").agg(
            F.count("*"), F.count("is_outdated")
        )
        counts_by_segment = {
            segment_id: (n_files, n_outdated)
            for segment_id, n_files, n_outdated in counts_df.collect()
        }
        for segment_id, segment in segments.items():
            n_files, n_outdated = counts_by_segment.get(segment_id, (0, 0))
            if n_outdated == n_files:
                retire_output(segment)
            elif n_outdated:
                manifest_df = read_outputs(
                    segment.spark, [segment / _CONTENTS], FILE_STATE_COLUMNS
                )
                retained_df = _exclude_source_paths(*self._scans([segment]), paths_df)
                with publishing(segment, overwrite=True) as staging_dir:
                    self._write(
                        staging_dir,
                        segment_id,
                        retained_df,
                        manifest_df.join(paths_df, "source_path", "left_anti"),
                    )

    def _write(
        self,
        staging_dir: Location,
        segment_id: int,
        rows: DataFrame,
        file_states_df: DataFrame,
    ) -> None:
        save(rows.sortWithinPartitions(ARCHIVED_FROM_COL), staging_dir, self.zstd_level)
        save(
            file_states_df.select(
                *FILE_STATE_COLUMNS, F.lit(segment_id).alias("segment")
            ),
            staging_dir / _CONTENTS,
        )
        (staging_dir / _SCHEMA).write_bytes(rows.schema.toNullable().json().encode())

    def _scans(self, segments: list[Location]) -> list[DataFrame]:
        """Return one scan per distinct segment schema."""
        patterns_by_schema = defaultdict(list)
        for segment in segments:
            patterns_by_schema[(segment / _SCHEMA).read_bytes()].append(segment.pattern)
        return [
            self._scan(StructType.fromJson(json.loads(schema)), paths)
            for schema, paths in patterns_by_schema.items()
        ]

    def _scan(self, schema: StructType, patterns: list[str]) -> DataFrame:
        return (
            self.folder.spark.read.schema(schema)
            .options(recursiveFileLookup=True)
            .parquet(*patterns)
        )

    def _places(self) -> dict[int, Location]:
        partition_names = [
            child.name
            for child in self.folder.children()
            if child.name.startswith(f"{_SEGMENT_COL}=")
        ]
        return {
            segment_id: self._place(segment_id)
            for segment_id in sorted(
                int(name.partition("=")[2]) for name in partition_names
            )
        }

    def _place(self, segment_id: int) -> Location:
        return self.folder / f"{_SEGMENT_COL}={segment_id:06d}" / _ROWS


def archive_table(
    archive_root: Location, kind: str, zstd_level: int = DEFAULT_ZSTD_LEVEL
) -> ArchiveTable:
    return ArchiveTable(archive_root / f"{kind}.parquet", zstd_level)


def select_segments_to_compact(
    sizes: Mapping[int, int], max_bytes: int, min_growth: float
) -> list[int]:
    """Select as many of the smallest segments as satisfy ``max_bytes`` and ``min_growth``. The result may be empty."""
    ids_by_size = sorted(sizes, key=lambda segment_id: (sizes[segment_id], segment_id))
    running_totals = enumerate(
        zip(ids_by_size, accumulate(map(sizes.get, ids_by_size))), 1
    )
    valid_lengths = [
        n
        for n, (largest_id, total) in running_totals
        if n > 1 and min_growth * sizes[largest_id] <= total <= max_bytes
    ]
    return sorted(ids_by_size[: max(valid_lengths, default=0)])


def _validate_row_count(rows: DataFrame, written: DataFrame) -> None:
    if (actual_count := written.count()) != (expected_count := rows.count()):
        raise DataValidationError(
            f"The combined segment has {actual_count} rows, not {expected_count}"
        )


def _scan_segment_parts(segments: list[Location], scratch: Location) -> FileInventory:
    files_df = walk(build_uri_table(scratch.spark, segments), scratch)
    return build_file_inventory(
        files_df.filter(F.col("uri").rlike(rf"/{_ROWS}/part-[^/]*\z")), scratch
    )


def _read_source_paths(segment: Location) -> DataFrame:
    return read_outputs(segment.spark, [segment / _CONTENTS], {"source_path": "string"})


def _exclude_source_paths(rows: DataFrame, paths_df: DataFrame) -> DataFrame:
    return rows.join(
        broadcast_if_small(paths_df),
        rows[ARCHIVED_FROM_COL] == paths_df["source_path"],
        "left_anti",
    )
