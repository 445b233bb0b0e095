"""Build an inventory of Parquet files from their footers, without reading any rows.

Executors read the footers and hash each schema. Spark then infers the schema from one sample file per hash, so reading
the files takes one scan per distinct schema, regardless of how model versions are mixed among them.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from trendspark.problems import DataValidationError, report
from trendspark.sources import file_tasks
from trendspark.sources.drift import merge_schemas
from trendspark.sources.listing import with_footers
from trendspark.sources.locations import Location, escape_glob, materialize_in

# Sanity limit: more distinct schemas than this are unlikely to be versions of one model's output.
MAX_SCHEMAS = 1000

_MAX_REPORTED_FILES = 10


class StoredSchema(NamedTuple):
    """The Spark schema shared by a group of files."""

    columns: StructType
    n_files: int
    example: str

    def __str__(self) -> str:
        return f"{self.n_files} files such as {self.example}"


class FileInventory(NamedTuple):
    """Parquet footer metadata for a set of files.

    Attributes:
        files: One row per file, with its ``n_rows``, its ``schema_id``, and an ``error`` if it is unusable.
        schemas: The schemas of the usable files, keyed by ``schema_id``, most frequent first.
    """

    files: DataFrame
    schemas: dict[str, StoredSchema]

    def fitting(self, table: StructType) -> FileInventory:
        """Set ``error`` on files whose types conflict with the table schema or with a more frequent file schema."""
        errors = {}
        for schema_id, schema in self.schemas.items():
            try:
                table = merge_schemas([table, schema.columns])
            except DataValidationError as conflict:
                errors[schema_id] = str(conflict)
        return self.refusing(errors)

    def refusing(self, errors: Mapping[str, str]) -> FileInventory:
        """Reject the schema IDs in ``errors`` and set ``error`` on their files."""
        error_exprs = [
            F.when(F.col("schema_id") == schema_id, error)
            for schema_id, error in errors.items()
        ]
        valid_schemas = {
            schema_id: schema
            for schema_id, schema in self.schemas.items()
            if schema_id not in errors
        }
        return FileInventory(
            self.files.withColumn("error", F.coalesce("error", *error_exprs)),
            valid_schemas,
        )

    def columns(self, *keys: str) -> DataFrame:
        """Count files and rows by ``keys``, ``column`` and ``stored_type`` to locate schema drift."""
        column_rows = [
            (schema_id, field.name, field.dataType.simpleString())
            for schema_id, schema in self.schemas.items()
            for field in schema.columns
        ]
        columns_df = self.files.sparkSession.createDataFrame(
            column_rows, "schema_id string, column string, stored_type string"
        )
        return (
            self.files.groupBy(*keys, "schema_id")
            .agg(F.count("*").alias("n_files"), F.sum("n_rows").alias("n_rows"))
            .join(columns_df, "schema_id")
            .groupBy(*keys, "column", "stored_type")
            .agg(F.sum("n_files").alias("n_files"), F.sum("n_rows").alias("n_rows"))
        )


def build_file_inventory(files_df: DataFrame, scratch: Location) -> FileInventory:
    """Read the footer at each ``uri``. Set ``error`` on non-Parquet files and those with types unsupported by Spark."""
    output_schema = StructType(
        [*files_df.schema, *from_arrow_schema(file_tasks.FOOTER_SCHEMA)]
    )
    footers_df = with_footers(files_df, scratch).select(*files_df.columns, "content")
    files_df = materialize_in(
        scratch, footers_df.mapInArrow(file_tasks.describe_footers, output_schema)
    )
    schema_counts_df = (
        files_df.where(F.col("error").isNull())
        .groupBy("schema_id")
        .agg(F.count("*").alias("n"), F.min("uri"))
    )
    schema_rows = schema_counts_df.orderBy(F.desc("n"), "schema_id").take(
        MAX_SCHEMAS + 1
    )
    if len(schema_rows) > MAX_SCHEMAS:
        raise DataValidationError(
            f"The files have more than {MAX_SCHEMAS} different schemas"
        )
    schemas, errors = {}, {}
    for schema_id, n_files, sample_uri in schema_rows:
        try:
            schemas[schema_id] = StoredSchema(
                scratch.spark.read.parquet(escape_glob(sample_uri)).schema,
                n_files,
                sample_uri,
            )
        except AnalysisException as error:
            errors[schema_id] = str(error).splitlines()[0]
    return FileInventory(files_df, schemas).refusing(errors)


def report_unreadable(files_df: DataFrame, strict: bool = False) -> list[str]:
    """Report the number of files with an ``error`` and list the first few. Raise instead in ``strict`` mode."""
    unreadable_df = files_df.where(F.col("error").isNotNull()).select("uri", "error")
    details = "; ".join(
        f"{uri} ({error})"
        for uri, error in unreadable_df.orderBy("uri").take(_MAX_REPORTED_FILES)
    )
    return (
        [report(f"{unreadable_df.count()} files cannot be read: {details}", strict)]
        if details
        else []
    )
