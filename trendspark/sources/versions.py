"""Versioned tables on plain Parquet.

Each change is committed as a new numbered folder with a single rename, so an interrupted job leaves the
previous state readable and a restarted job can find its last commit. Each table has a single writer.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.sources.locations import Location
from trendspark.sources.schemas import Columns
from trendspark.sources.sinks import read_outputs, save

REMOVED_COL = "_removed"
_VERSION_COL = "_version"
_WHOLE_TABLE = "_WHOLE_TABLE"
_SUPERSEDED_COL = "_superseded"


class VersionStore:
    """Immutable, numbered version folders under one root."""

    def __init__(self, root: Location):
        self.root = root

    def numbers(self) -> list[int]:
        """Return the committed versions in ascending order, excluding archived ones."""
        return [
            int(folder.name) for folder in self.root.children() if folder.name.isdigit()
        ]

    def has(self, version: int) -> bool:
        """Return whether this exact version was ever committed."""
        return (
            self.folder(version).exists()
            or (self.root / _SUPERSEDED_COL / self.folder(version).name).exists()
        )

    def newest(self) -> int | None:
        return max(self.numbers(), default=None)

    def covers(self, version: int) -> bool:
        """Return whether this version or a later one is committed."""
        return any(committed >= version for committed in self.numbers())

    def folder(self, version: int) -> Location:
        return self.root / f"{version:012d}"

    def live_folders(self) -> list[Location]:
        """Return the version folders from the latest back to and including the last full snapshot."""
        folders = []
        for version in reversed(self.numbers()):
            folders.append(self.folder(version))
            if (folders[-1] / _WHOLE_TABLE).exists():
                break
        return folders

    @contextmanager
    def commit(self, version: int, is_whole: bool = False) -> Iterator[Location]:
        """Yield a staging folder and commit it as ``version`` only if the block exits without error.

        ``is_whole`` marks the version as a full snapshot, so earlier versions are no longer read. If concurrent
        writers commit the same version, all but one get a ``FileExistsError``.
        """
        with self.root.staging() as staging:
            yield staging
            if is_whole:
                (staging / _WHOLE_TABLE).touch()
            staging.claim(self.folder(version))

    def shelve_before(self, folder: Location) -> None:
        """Archive versions older than ``folder`` under ``_superseded`` to keep listing the root cheap."""
        for old_folder in [
            self.folder(version)
            for version in self.numbers()
            if version < int(folder.name)
        ]:
            old_folder.move_to(self.root / _SUPERSEDED_COL / old_folder.name)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    Each version stores only the changed rows, so upsert cost scales with the change rather than the table
    size. Reads take the latest row per key. Every ``compact_every`` versions the table is compacted into a
    full snapshot, which bounds the number of folders to list and read.
    """

    def __init__(
        self,
        root: Location,
        columns: Columns,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        self.versions = VersionStore(root)
        self.columns = columns
        self.keys = list(keys)
        self.compact_every = compact_every

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the file scan."""
        folders = self.versions.live_folders()
        changes = self._changes(folders)
        return (self._newest_per_key(changes) if len(folders) > 1 else changes).select(
            *self.columns
        )

    def upsert(self, version: int, updates: DataFrame) -> bool:
        """Commit ``updates`` as ``version``. Do nothing and return False if that version or a later one exists.

        Each row fully replaces the row with the same key, including null values. A row with ``_removed``
        set to true is a tombstone and deletes its key instead.
        """
        if self.versions.covers(version):
            return False
        is_removed = (
            F.col(REMOVED_COL) if REMOVED_COL in updates.columns else F.lit(False)
        )
        changes = updates.select(
            *[F.col(name).cast(data_type) for name, data_type in self.columns.items()],
            is_removed.alias(REMOVED_COL),
            F.lit(version).cast("bigint").alias(_VERSION_COL),
        )
        folders = self.versions.live_folders()
        should_compact = len(folders) >= self.compact_every
        if should_compact:
            changes = self._newest_per_key(changes.unionByName(self._changes(folders)))
        elif not folders:
            changes = changes.filter(~F.col(REMOVED_COL))
        with self.versions.commit(version, is_whole=should_compact) as folder:
            save(changes, folder)
        if should_compact:
            # Leave the newly superseded versions in place, since concurrent readers may still be using them.
            self.versions.shelve_before(folders[-1])
        return True

    def _changes(self, folders: Sequence[Location]) -> DataFrame:
        columns = {**self.columns, REMOVED_COL: "boolean", _VERSION_COL: "bigint"}
        return read_outputs(self.versions.root.spark, folders, columns)

    def _newest_per_key(self, changes: DataFrame) -> DataFrame:
        latest_first_window = Window.partitionBy(*self.keys).orderBy(
            F.desc(_VERSION_COL)
        )
        ranked = changes.withColumn("_age", F.row_number().over(latest_first_window))
        return ranked.filter((F.col("_age") == 1) & ~F.col(REMOVED_COL)).drop("_age")
