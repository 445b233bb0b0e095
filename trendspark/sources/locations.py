"""File and directory operations on any storage that Spark is configured to access."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cached_property
from os import PathLike
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from trendspark.checkpoints import shared_folder

# File systems limit names to 255 bytes. Leave room for the prefixes and suffixes that the layout adds.
_MAX_NAME_LENGTH = 180


def sanitize_path_segment(text: str) -> str:
    """Encode a data value as a single path segment that Spark will not treat as a hidden file."""
    name = re.sub(
        r"^[._]", lambda match: f"%{ord(match.group()):02X}", quote(text, safe="")
    )
    if len(name) <= _MAX_NAME_LENGTH:
        return name
    return f"{name[:_MAX_NAME_LENGTH]}-{hashlib.sha256(text.encode()).hexdigest()[:16]}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A path with the basic file operations that the jobs need, backed by the Hadoop FileSystem API."""

    def __init__(
        self, spark: SparkSession, uri: str | PathLike, near: Location | None = None
    ):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._near = near

    def __truediv__(self, name: str) -> Location:
        return type(self)(self.spark, f"{self.uri}/{name}", near=self)

    def __str__(self) -> str:
        return self.uri

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        parent_uri, separator, _ = self.uri.rpartition("/")
        return type(self)(self.spark, parent_uri if separator else ".", near=self)

    @property
    def pattern(self) -> str:
        """The glob-escaped path to pass to Spark's readers."""
        return escape_glob(self.uri)

    @property
    def absolute(self) -> str:
        """The fully qualified path, including its scheme, as it appears in Spark's file listings."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        return self._file_system.getFileStatus(self._path).isDirectory()

    def modified_at(self) -> int:
        """Return the modification time in milliseconds since the Unix epoch."""
        return self._file_system.getFileStatus(self._path).getModificationTime()

    def children(self) -> list[Location]:
        """List this directory's non-hidden entries, sorted by name. Returns an empty list if it does not exist."""
        if not self.exists():
            return []
        names = sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return [self / name for name in names if not name.startswith(("_", "."))]

    def unused_child(self) -> Location:
        return self / uuid.uuid4().hex

    def touch(self) -> None:
        """Create an empty file and its parent directories, unless the file already exists."""
        self._file_system.createNewFile(self._path)

    def write_bytes(self, content: bytes) -> None:
        """Write a new small file, creating parent directories as needed."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename to a path that does not exist yet."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._file_system.mkdirs(target.parent._path)
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def claim(self, target: Location) -> None:
        """Rename a populated :meth:`staging` directory to ``target``. If writers race, all but one get an error.

        Renaming onto an existing directory nests the source inside it, which is how a conflict is detected.
        """
        self.move_to(target)
        if (target / self.name).exists():
            (target / self.name).move_to(self)
            raise FileExistsError(target.uri)

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a new hidden subdirectory for staging outputs before they are moved into place.

        The subdirectory is deleted on exit, and is the only thing that the library ever deletes.
        """
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._file_system.delete(staging_dir._path, True)

    @cached_property
    def _path_class(self):
        if self._near is not None:
            return self._near._path_class
        return self.spark._jvm.org.apache.hadoop.fs.Path

    @cached_property
    def _path(self):
        return self._path_class(self.uri or "/")

    @cached_property
    def _file_system(self):
        if self._near is not None:
            return self._near._file_system
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def new_temp_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique directory path on the cluster's shared storage."""
    return Location(spark, shared_folder(spark)) / f"{purpose}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[Location]:
    """Provide a new shared directory for intermediate tables, deleted when the context exits."""
    return Location(spark, shared_folder(spark)).staging()


def materialize_in(scratch_dir: Location, df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a new Parquet table and read it back, for use in iterative self-joins.

    A checkpoint retains Spark's size estimate, which every self-join squares until query planning stalls.
    Reading back a written table resets the estimate to the actual size.
    """
    table_dir = scratch_dir.unused_child()
    df.write.parquet(table_dir.uri)
    return scratch_dir.spark.read.schema(df.schema).parquet(table_dir.pattern)


def resolve_output_folder(
    spark: SparkSession, root: str | None, purpose: str
) -> Location:
    """Return the given output root, or a new directory on shared storage if ``root`` is None."""
    return new_temp_folder(spark, purpose) if root is None else Location(spark, root)
