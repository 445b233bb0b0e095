"""Publish tables so that readers never see partial output.

An output is a folder of part files named like a file, such as ``samples.parquet`` or ``merged.csv``; the
extension determines the format. Executors write it to a hidden staging path, which is then renamed into place.
A replaced output is archived in a sibling ``_replaced`` folder, so that a bad release can be rolled back.
"""

from base64 import urlsafe_b64decode
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F

from trendspark.functions.times import format_file_timestamp
from trendspark.problems import report
from trendspark.sources.locations import Location
from trendspark.sources.schemas import Columns, to_ddl, create_empty_table

# Draws are close to random: level 15 takes about ten times as long to write and saves about 6%.
DEFAULT_ZSTD_LEVEL = 3

_CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}
_CSV_WRITING = {
    **_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_READING = {
    **_CSV_DIALECT,
    "multiLine": "true",
    # Fail on a header or record that does not match the schema, instead of reading nulls.
    "enforceSchema": "false",
    "mode": "FAILFAST",
    # An empty field always reads as null. A custom null marker preserves a quoted "" as an empty string.
    "nullValue": "\u0000null",
}

_PART = "part_of_output"


class OutputExistsError(FileExistsError):
    """Raised when an output is already published and the caller did not allow overwriting."""

    def __init__(self, target: Location):
        super().__init__(
            f"{target} is already published, and overwriting is not allowed"
        )


@dataclass(frozen=True)
class PublishResult:
    """The result of :func:`publish_partitions`: the location written for each value, and the values skipped."""

    written: Mapping[str, Location]
    refused: Sequence[str]


def writer(
    rows: DataFrame, name: str, zstd_level: int = DEFAULT_ZSTD_LEVEL
) -> DataFrameWriter:
    """Build a writer for CSV with a header, JSON Lines or zstd Parquet, based on the extension of ``name``."""
    if name.endswith(".json"):
        return rows.write.format("json").option("ignoreNullFields", False)
    if name.endswith(".csv"):
        return rows.write.format("csv").options(**_CSV_WRITING)
    compression_options = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": str(zstd_level),
    }
    return rows.write.format("parquet").options(**compression_options)


def save(
    rows: DataFrame, draft: Location, zstd_level: int = DEFAULT_ZSTD_LEVEL
) -> None:
    """Write to a new folder that is not yet visible to readers."""
    writer(rows, draft.name, zstd_level).save(draft.uri)


def publish(
    rows: DataFrame,
    target: Location,
    overwrite: bool = False,
    zstd_level: int = DEFAULT_ZSTD_LEVEL,
) -> None:
    """Publish a single output. A failed write raises and leaves ``target`` unchanged."""
    with publishing(target, overwrite) as draft:
        save(rows, draft, zstd_level)


@contextmanager
def publishing(
    target: Location, overwrite: bool = False, resume_as: str | None = None
) -> Iterator[Location]:
    """Yield a staging location for writing and validating a draft, and commit it to ``target`` on success.

    On error the draft is discarded, unless ``resume_as`` is set. It is then kept under ``_unfinished``
    and yielded again by a later call with the same ``resume_as``.
    """
    if recover_output(target) and not overwrite:
        raise OutputExistsError(target)
    staging_context = (
        nullcontext(target.parent / "_unfinished")
        if resume_as
        else target.parent.staging()
    )
    with staging_context as folder:
        draft = folder / (f"{resume_as}-{target.name}" if resume_as else target.name)
        yield draft
        install(draft, target)


def publish_partitions(
    rows: DataFrame,
    partition_column: str,
    root: Location,
    get_target: Callable[[str], Location],
    *,
    order_by: Sequence[str] = (),
    overwrite: bool = False,
    skip_existing: bool = False,
    even_if_empty: Iterable[str] = (),
    only: Sequence[str] | None = None,
) -> PublishResult:
    """Write one sorted output per value of a string partition column, in a single pass over ``rows``.

    Each value's rows go to ``get_target(value)``, which must be under ``root``. Rows are range-partitioned, so a
    large output is written by many tasks and its part files are ordered. Without ``overwrite``, an existing
    output raises an error, or is reported and skipped with ``skip_existing``. A value with no rows is published
    only if it is listed in ``even_if_empty``.

    To publish just a few values, list them in ``only``. The partition key is then the value's position in that list,
    which is much cheaper to compute and sort by than the encoded string.
    """
    if only is None:
        partition_key, decode_key = (
            _encode_partition_value(partition_column),
            _decode_partition_value,
        )
    else:
        rows = rows.filter(F.col(partition_column).isin(*only))
        partition_key = F.array_position(
            F.lit([*only]).cast("array<string>"), F.col(partition_column)
        )
        decode_key = {
            str(position): value for position, value in enumerate(only, 1)
        }.get
    order_by = [key for key in order_by if key != partition_column]
    # Spark evaluates the input twice to sample range boundaries, so add the partition key only after the shuffle.
    repartitioned_df = rows.repartitionByRange(partition_column, *order_by)
    sorted_df = repartitioned_df.withColumn(_PART, partition_key).sortWithinPartitions(
        _PART, *order_by
    )
    with root.staging() as staging:
        writer(sorted_df, get_target("any").name).partitionBy(_PART).save(staging.uri)
        partitions = {
            decode_key(folder.name.removeprefix(f"{_PART}=")): folder
            for folder in staging.children()
        }
        for index, value in enumerate(even_if_empty):
            partitions.setdefault(value, staging / f"empty-{index}")
        targets = {value: get_target(value) for value in partitions}
        conflicts = (
            []
            if overwrite
            else [value for value, target in targets.items() if recover_output(target)]
        )
        if conflicts and not skip_existing:
            raise OutputExistsError(targets[conflicts[0]])
        for value in conflicts:
            report(str(OutputExistsError(targets.pop(value))))
        # Move in parallel: each move takes several slow file system calls, and there may be thousands of outputs.
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    install, [partitions[value] for value in targets], targets.values()
                )
            )
    return PublishResult(targets, conflicts)


def install(draft: Location, target: Location) -> None:
    """Move a completed draft to ``target``. Any existing output is backed up first and restored if the move fails."""
    (draft / "_SUCCESS").touch()
    if recover_output(target):
        target.move_to(_get_backup_path(target))
    try:
        draft.move_to(target)
    finally:
        recover_output(target)


def recover_output(target: Location) -> bool:
    """Complete or roll back an interrupted overwrite, and return whether the output exists afterwards."""
    backup = _get_backup_path(target)
    if backup.exists():
        backup.move_to(_replaced(target) if target.exists() else target)
    return target.exists()


def find_last_complete_output(target: Location) -> Location:
    """Locate an output after a possibly interrupted overwrite, for readers, which must not call :func:`recover_output`."""
    return (
        _get_backup_path(target)
        if not target.exists() and _get_backup_path(target).exists()
        else target
    )


def retire_output(target: Location) -> None:
    """Unpublish an output, if it exists, by archiving it under ``_replaced``."""
    if target.exists():
        target.move_to(_replaced(target))


def read_output(target: Location, columns: Columns | None = None) -> DataFrame:
    """Read an output. ``columns`` is required for CSV; for Parquet it only avoids opening a file to infer the schema."""
    return build_reader(target.spark, target.name, columns).load(target.pattern)


def read_outputs(
    spark: SparkSession, targets: Iterable[Location], columns: Columns
) -> DataFrame:
    """Read outputs of the same format into one DataFrame, which is empty if there are no targets."""
    patterns = [target.pattern for target in targets]
    if not patterns:
        return create_empty_table(spark, columns)
    return build_reader(spark, patterns[0], columns).load(patterns)


def build_reader(
    spark: SparkSession, name: str, columns: Columns | None
) -> DataFrameReader:
    """Build a reader for the format that :func:`writer` uses for ``name``."""
    reader = spark.read if columns is None else spark.read.schema(to_ddl(columns))
    if name.endswith(".json"):
        return reader.format("json").option("mode", "FAILFAST")
    return (
        reader.format("csv").options(**_CSV_READING)
        if name.endswith(".csv")
        else reader.format("parquet")
    )


def _get_backup_path(target: Location) -> Location:
    return target.parent / f"_outgoing-{target.name}"


def _replaced(target: Location) -> Location:
    return target.parent / "_replaced" / format_file_timestamp() / target.name


def _encode_partition_value(column: str) -> Column:
    """Encode a string as a URL-safe Base64 partition value. The prefix keeps "" out of Spark's null partition."""
    encoded = F.base64(column)
    for old, new in {"+": "-", "/": "_", "=": "", "\r\n": ""}.items():
        encoded = F.replace(encoded, F.lit(old), F.lit(new))
    return F.concat(F.lit("v"), encoded)


def _decode_partition_value(partition_value: str) -> str:
    return urlsafe_b64decode(partition_value.removeprefix("v") + "==").decode()
