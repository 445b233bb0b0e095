"""Versioned storage for the production index. Every change commits a new, immutable version.

Releases may run concurrently, so commits use compare-and-swap. Every version has one successor slot, which a writer
claims with a single rename of the directory holding its staged version. If the slot is already taken, the writer
reapplies its change to the version that won. No locks are held: if a writer stops after claiming a slot, the next
writer publishes its staged version.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from trendspark.functions.times import format_file_timestamp
from trendspark.operators.production_index import INDEX_PREFIX, INDEX_SUFFIX, sort_index
from trendspark.sources.locations import Location, sanitize_path_segment
from trendspark.sources.schemas import PRODUCTION_INDEX, create_empty_table
from trendspark.sources.sinks import OutputExistsError, build_reader, save

# Versions written by other tools may use CRLF line endings. They may also have colons in their names,
# which Hadoop's checksummed local file system cannot open.
_EXTERNAL_CSV_OPTIONS = {
    "ignoreTrailingWhiteSpace": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_SLOTS, _SUCCESSOR = "_successors", "successor"


class IndexHead(NamedTuple):
    """The latest version a writer observed, if any, and the successor slot that was unclaimed at the time."""

    version: Location | None
    slot: Location


class IndexFiles:
    """Index versions stored as CSV files under ``root``, at paths starting with ``production_index``."""

    def __init__(self, root: Location):
        self.root = root

    def versions(self) -> list[Location]:
        """List versions by modification time, oldest first, excluding partially written directories."""
        candidates = [
            entry
            for entry in self.root.children()
            if entry.name.startswith(INDEX_PREFIX)
        ]
        committed = sorted(
            _iter_committed_versions(candidates),
            key=lambda pair: (pair[0], pair[1].uri),
        )
        return [version for _, version in committed]

    def read(self, version: Location | None = None) -> DataFrame:
        """Read a version, defaulting to the latest. Returns an empty index if no version exists."""
        version = version or self._follow(self._successor).version
        if version is None:
            return create_empty_table(self.root.spark, PRODUCTION_INDEX)
        reader = build_reader(self.root.spark, version.name, PRODUCTION_INDEX)
        return reader.options(**_EXTERNAL_CSV_OPTIONS).load(version.pattern)

    def version_named(self, name: str) -> Location:
        return self.root / INDEX_PREFIX / f"{name}{INDEX_SUFFIX}"

    def head(self) -> IndexHead:
        """Publish any pending versions and return the head that the next commit must be based on."""
        return self._follow(self._bring_into_view)

    def swap(
        self, base: IndexHead, index_df: DataFrame, name: str | None = None
    ) -> Location | None:
        """Commit the full, sorted index as the successor of ``base``. Returns None if another writer committed first.

        ``name`` defaults to the current timestamp. Reusing a name raises ``OutputExistsError``.
        """
        version = self.version_named(name or format_file_timestamp())
        if (
            version.exists()
            or self._slot_after(version).exists()
            or self._slot_after(version).uri == base.slot.uri
        ):
            raise OutputExistsError(version)
        with base.slot.parent.staging() as staging_dir:
            save(
                sort_index(index_df.select(*PRODUCTION_INDEX)),
                staging_dir / version.name,
            )
            (staging_dir / version.name / "_SUCCESS").touch()
            (staging_dir / _SUCCESSOR).write_bytes(version.name.encode())
            try:
                staging_dir.claim(base.slot)
            except FileExistsError:
                return None
        return self._bring_into_view(base.slot)

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        name: str | None = None,
        base: IndexHead | None = None,
    ) -> Location:
        """Commit ``transform(latest index)`` as a version, starting from ``base`` if given and retrying on conflict."""
        while True:
            base = base or self.head()
            base_df = (
                self.read(base.version)
                if base.version
                else create_empty_table(self.root.spark, PRODUCTION_INDEX)
            )
            if version := self.swap(base, transform(base_df), name):
                return version
            base = None

    def add(self, index_df: DataFrame, name: str | None = None) -> Location:
        """Commit a version containing exactly these rows, regardless of the previous version's contents."""
        return self.update(lambda _: index_df, name)

    def adopt(self, index_df: DataFrame) -> None:
        """Initialize the root from an external index if it has no version yet."""
        if (head := self.head()).version is None:
            self.swap(head, index_df)

    def _follow(self, resolve_successor: Callable[[Location], Location]) -> IndexHead:
        """Find the head by following claimed slots from the most recently modified version.

        Modification times alone are unreliable, because the clock may be coarse or may have been reset.
        """
        version = next(reversed(self.versions()), None)
        slot = self._slot_after(version)
        while slot.exists():
            successor = resolve_successor(slot)
            version = successor if successor.exists() else version
            slot = self._slot_after(successor)
        return IndexHead(version, slot)

    def _slot_after(self, version: Location | None) -> Location:
        name = (
            "start"
            if version is None
            else sanitize_path_segment(version.uri.removeprefix(f"{self.root}/"))
        )
        return self.root / INDEX_PREFIX / _SLOTS / name

    def _successor(self, slot: Location) -> Location:
        return self.root / INDEX_PREFIX / (slot / _SUCCESSOR).read_bytes().decode()

    def _bring_into_view(self, slot: Location) -> Location:
        version = self._successor(slot)
        staged_version = slot / version.name
        try:
            if staged_version.exists():
                staged_version.move_to(version)
        except (OSError, Py4JJavaError):
            # If the staged version is gone, a concurrent writer has already published it.
            if staged_version.exists():
                raise
        return version


def _iter_committed_versions(entries: list[Location]) -> Iterator[tuple[int, Location]]:
    for entry in entries:
        if not entry.name.endswith(INDEX_SUFFIX):
            yield from _iter_committed_versions(
                entry.children() if entry.is_folder() else []
            )
        elif not entry.is_folder():
            yield entry.modified_at(), entry
        elif (entry / "_SUCCESS").exists():
            yield (entry / "_SUCCESS").modified_at(), entry
