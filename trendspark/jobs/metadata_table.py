"""Publish all fields from the model's metadata documents as one typed table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.jobs.concurrency import run_concurrently
from trendspark.operators.documents import filter_metadata_files
from trendspark.operators.json_schema import (
    profile_fields,
    infer_schema,
    extract_member_columns,
)
from trendspark.problems import report
from trendspark.sources.locations import Location
from trendspark.sources.sinks import publish, read_output

DOCUMENTS = "documents.parquet"
FIELDS = "fields.parquet"
REJECTED = "rejected.parquet"


def publish_metadata_table(
    files: DataFrame, root: Location, overwrite: bool = False
) -> DataFrame:
    """Write a row per ``metadata.json`` among files of ``path`` and ``content``, and give the table back as read.

    It has the ``path`` and a column per field, with objects as structs and lists as arrays. Beside it go the census of
    the fields, and the paths of the files that are no JSON object. Those and every conflict of types are also reported.
    """
    documents = filter_metadata_files(files)
    field_profile = materialize(profile_fields(documents))
    schema = infer_schema(field_profile, taken=["path"])
    for conflict in schema.conflicts:
        report(conflict)

    parsed_df = materialize(
        documents.select("path", schema.parse("content").alias("document"))
    )
    is_object = F.col("document").isNotNull()
    tables = {
        DOCUMENTS: parsed_df.filter(is_object).select(
            "path", *extract_member_columns(F.col("document"), schema)
        ),
        FIELDS: field_profile.orderBy("field"),
        REJECTED: parsed_df.filter(~is_object).select("path"),
    }
    run_concurrently(
        root.spark,
        [partial(publish, df, root / name, overwrite) for name, df in tables.items()],
    )
    n_rejected, example_path = (
        read_output(root / REJECTED, {"path": "string"})
        .agg(F.count("*"), F.min("path"))
        .first()
    )
    if n_rejected:
        report(
            f"{n_rejected} metadata files are no JSON object, such as {example_path}; {root / REJECTED} lists them"
        )
    return read_output(root / DOCUMENTS)
