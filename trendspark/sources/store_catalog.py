"""A persistent catalog of a store's files, with a history of the changes detected by each refresh.

Each refresh is committed as a numbered folder with a single rename. It contains only the changed entries, if any.
Periodically it also includes a full catalog snapshot, which bounds the number of folders read for the current state.

In a long-lived store, most folders belong to jobs that finished long ago. A :class:`ListingSchedule` lists these in
rotation, so each refresh covers the active jobs and a fixed fraction of the rest instead of the entire store.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.labels import job_folder
from trendspark.functions.rules import first_matching_rule
from trendspark.functions.times import as_utc
from trendspark.operators.joins import salted_semi_join
from trendspark.problems import DataValidationError
from trendspark.sources.listing import FILE_COLUMNS, list_files, list_top_level
from trendspark.sources.locations import Location, materialize_in, scratch_folder
from trendspark.sources.sinks import read_outputs, save
from trendspark.sources.versions import VersionStore

ADDED = "added"
CHANGED = "changed"
REMOVED = "removed"

_CHANGES = "changes.parquet"
_ALL_FILES = "files.parquet"
_ENTRY_COLUMNS = {"refresh": "int", "change": "string", **FILE_COLUMNS}


@dataclass(frozen=True)
class ListingSchedule:
    """Selects the top-level folders to list in each refresh. A top-level file is treated as its own folder.

    A folder is always listed if it is new, has a file written since ``active_since``, or had changes in the previous
    refresh (excluding the initial one). All other folders are inactive and are listed once every ``n_turns``
    refreshes. A change in an inactive folder may be recorded up to that many refreshes late, but is never lost.
    Deleted folders are detected immediately.
    """

    active_since: datetime
    n_turns: int = 8

    def __post_init__(self):
        if self.n_turns < 1:
            raise ValueError("A rota needs at least one turn")

    def passes_over(self, version: int, folder: Column, last_written: Column) -> Column:
        """Return whether refresh ``version`` skips the folder because it is inactive and not due for listing."""
        bucket = (
            F.conv(F.substring(F.md5(folder), 1, 8), 16, 10).cast("long") % self.n_turns
        )
        return (last_written < F.lit(as_utc(self.active_since))) & (
            bucket != version % self.n_turns
        )


class Refresh(NamedTuple):
    """Change counts for one refresh. Refresh numbers start at 1."""

    number: int
    n_added: int
    n_changed: int
    n_removed: int


def detect_file_changes(known: DataFrame, seen: DataFrame) -> DataFrame:
    """Diff two file listings and label each ``change``. Removed files keep their last known metadata."""
    previous, current = F.col("before"), F.col("now")
    state = F.struct("n_bytes", "created_at")
    change_type = first_matching_rule(
        {ADDED: previous.isNull(), REMOVED: current.isNull()}, otherwise=CHANGED
    )
    return (
        known.select("path", state.alias("before"))
        .join(seen.select("path", state.alias("now")), "path", "full")
        .filter(~previous.eqNullSafe(current))
        .select(
            change_type.alias("change"),
            "path",
            F.coalesce(current, previous).alias("state"),
        )
        .select("change", "path", "state.*")
    )


class StoreCatalog:
    """A file catalog stored under ``root``. Paths are relative, so it stays valid if the store is mounted elsewhere."""

    def __init__(self, root: Location, snapshot_every: int = 16):
        self.versions = VersionStore(root)
        self.snapshot_every = snapshot_every

    def refresh(
        self, store: Location, schedule: ListingSchedule | None = None
    ) -> Refresh:
        """List the store on the executors and record changes in path, size or timestamp.

        Without a ``schedule``, the entire store is listed. With one, skipped folders keep their existing entries.

        An interrupted refresh commits nothing, so the next one detects the same changes. If a concurrent refresh
        commits first, this one retries. A missing store raises an error, since a missing mount would otherwise look
        like the deletion of every file.
        """
        if not store.exists():
            raise DataValidationError(f"There is no store at {store}")
        if f"{self.versions.root.absolute}/".startswith(f"{store.absolute}/"):
            raise ValueError("A catalogue cannot lie inside its own store")
        while True:
            version = (self.versions.newest() or 0) + 1
            try:
                with scratch_folder(store.spark) as scratch:
                    if schedule is None:
                        changes = detect_file_changes(
                            self.files(as_of=version - 1), list_files(store, scratch)
                        )
                    else:
                        changes = self._changes_in_due_folders(
                            store, schedule, version, scratch
                        )
                    return self._record(version, materialize_in(scratch, changes))
            except FileExistsError:
                if not self.versions.has(version):
                    raise

    def files(self, as_of: int | None = None) -> DataFrame:
        """Return each file's ``path``, ``n_bytes`` and ``created_at`` as of a refresh (default: the latest)."""
        return _get_active_files(self._read(self._live_tables(as_of))).select(
            *FILE_COLUMNS
        )

    def history(self, after: int = 0) -> DataFrame:
        """Return one row per ``refresh`` and changed ``path``. ``after`` is the last refresh the caller processed."""
        tables = [
            self.versions.folder(version) / _CHANGES
            for version in self.versions.numbers()
            if version > after
        ]
        changes = self._read([table for table in tables if table.exists()])
        folder = job_folder(F.col("path")).alias("job_folder")
        return changes.select(
            "refresh", "path", "change", folder, "n_bytes", "created_at"
        )

    def _changes_in_due_folders(
        self,
        store: Location,
        schedule: ListingSchedule,
        version: int,
        scratch: Location,
    ) -> DataFrame:
        top_folder = F.substring_index("path", "/", 1).alias("top")
        known = materialize_in(
            scratch, self.files(as_of=version - 1).select("*", top_folder)
        )
        current_folders = list_top_level(store, scratch).select(top_folder)
        recently_changed = (
            self.history(after=max(version - 2, 1)).select(top_folder).distinct()
        )
        folder_stats = known.groupBy("top").agg(
            F.max("created_at").alias("last_written"), F.count("*").alias("n_files")
        )
        folder_stats = materialize_in(scratch, folder_stats)
        skip_candidates = folder_stats.filter(
            schedule.passes_over(version, F.col("top"), F.col("last_written"))
        )
        skipped_folders = skip_candidates.join(
            current_folders, "top", "left_semi"
        ).join(recently_changed, "top", "left_anti")
        skipped_folders = materialize_in(scratch, skipped_folders.select("top"))
        seen = list_files(
            store,
            scratch,
            under=current_folders.join(skipped_folders, "top", "left_anti").toDF(
                "path"
            ),
        )
        due_folders = folder_stats.join(skipped_folders, "top", "left_anti")
        return detect_file_changes(
            salted_semi_join(
                known, due_folders, ["top"], size="n_files", spread_by="path"
            ),
            seen,
        )

    def _record(self, version: int, changes: DataFrame) -> Refresh:
        counts = dict(changes.groupBy("change").count().collect())
        entries = changes.select(F.lit(version).alias("refresh"), "*")
        previous_tables = self._live_tables(version - 1)
        with self.versions.commit(version) as folder:
            (folder / "_SUCCESS").touch()
            if counts:
                save(entries.sortWithinPartitions("path"), folder / _CHANGES)
            if counts and len(previous_tables) >= self.snapshot_every:
                save(
                    _get_active_files(self._read(previous_tables).unionByName(entries)),
                    folder / _ALL_FILES,
                )
        return Refresh(
            version,
            *(counts.get(change_type, 0) for change_type in (ADDED, CHANGED, REMOVED)),
        )

    def _live_tables(self, as_of: int | None) -> list[Location]:
        """Return the change tables from refresh ``as_of`` back to and including the last full snapshot."""
        tables = []
        for version in reversed(
            [
                version
                for version in self.versions.numbers()
                if as_of is None or version <= as_of
            ]
        ):
            tables_by_name = {
                table.name: table for table in self.versions.folder(version).children()
            }
            if _ALL_FILES in tables_by_name:
                return [*tables, tables_by_name[_ALL_FILES]]
            tables += tables_by_name.values()
        return tables

    def _read(self, tables: list[Location]) -> DataFrame:
        return read_outputs(self.versions.root.spark, tables, _ENTRY_COLUMNS)


def _get_active_files(entries: DataFrame) -> DataFrame:
    latest_entries = entries.groupBy("path").agg(
        F.max_by(F.struct(*_ENTRY_COLUMNS), "refresh").alias("newest")
    )
    return latest_entries.select("newest.*").filter(F.col("change") != REMOVED)
