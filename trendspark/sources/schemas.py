"""Input table schemas and DataFrame schema validation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendspark.problems import DataValidationError

Columns = Mapping[str, str]

_TASK_COLUMNS = {"job_id": "string", "task_id": "string"}
_SERIES_COLUMNS = {"geo_value": "string", "disease": "string"}

TASK_METADATA = {
    **_TASK_COLUMNS,
    **_SERIES_COLUMNS,
    "production_date": "date",
    "report_date": "date",
    "run_at": "string",
    "model": "string",
    "notes": "string",
    "created_at": "timestamp",
}
TASK_SAMPLES = {
    **_TASK_COLUMNS,
    **_SERIES_COLUMNS,
    "_variable": "string",
    "_chain": "int",
    "_draw": "bigint",
    "time": "int",
    "reference_date": "date",
    "value": "double",
}
TASK_SUMMARIES = {
    **_TASK_COLUMNS,
    **_SERIES_COLUMNS,
    "_variable": "string",
    "time": "int",
    "reference_date": "date",
    "value": "double",
    "_lower": "double",
    "_upper": "double",
    "_width": "double",
}
TASK_DIAGNOSTICS = {**_TASK_COLUMNS, "diagnostic": "string", "value": "double"}
EXPERIMENT_FILES = {"path": "string", "created_at": "timestamp", "content": "string"}
SNAPSHOT_FILE = {
    "reference_date": "date",
    "geo_value": "string",
    "facility_id": "bigint",
    "disease": "string",
    "metric": "string",
    "value": "bigint",
}
VISIT_SNAPSHOTS = {"report_date": "date", **SNAPSHOT_FILE}
REVIEW_EXCLUSIONS = {
    **_SERIES_COLUMNS,
    "production_date": "date",
    "reason": "string",
    "decided_at": "timestamp",
}
MAP_SHAPES = {
    "id": "bigint",
    "geo_value": "string",
    "place_name": "string",
    "region_code": "string",
    "population": "bigint",
}
MAP_BORDERS = {"id": "bigint", "neighbor_id": "bigint"}
PRODUCTION_INDEX = {"release_date": "date", "run_date": "date"}
INDEX_VERSIONS = {"file_name": "string", "created_at": "timestamp", **PRODUCTION_INDEX}
RELEASE_REQUESTS = {
    "request_id": "bigint",
    "received_at": "timestamp",
    "release_name": "string",
    "min_runat": "string",
    "max_runat": "string",
    "prod_date": "date",
    "overwrite_blobs": "boolean",
    "is_prod_run": "boolean",
}

TABLES = {
    "task_metadata": TASK_METADATA,
    "task_samples": TASK_SAMPLES,
    "task_summaries": TASK_SUMMARIES,
    "task_diagnostics": TASK_DIAGNOSTICS,
    "experiment_files": EXPERIMENT_FILES,
    "visit_snapshots": VISIT_SNAPSHOTS,
    "review_exclusions": REVIEW_EXCLUSIONS,
    "map_shapes": MAP_SHAPES,
    "map_borders": MAP_BORDERS,
    "index_versions": INDEX_VERSIONS,
    "release_requests": RELEASE_REQUESTS,
}

# Columns that a task file must contain to build a release. Other columns are passed through.
_OUTPUT_FILE_COLUMNS = {
    **_SERIES_COLUMNS,
    "reference_date": "date",
    "_variable": "string",
    "value": "double",
}
REQUIRED_OUTPUT_COLUMNS = {
    "samples": _OUTPUT_FILE_COLUMNS,
    "summaries": {
        **_OUTPUT_FILE_COLUMNS,
        "time": "int",
        "_lower": "double",
        "_upper": "double",
        "_width": "double",
    },
}

# Numeric types from narrowest to widest.
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
NUMERIC_TYPES = (*INTEGER_TYPES, "float", "double")


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``name`` until it is unique. The comparison is case-insensitive, as in Spark."""
    lowercase_names = {column.lower() for column in existing_names}
    while name.lower() in lowercase_names:
        name += "_"
    return name


def to_ddl(columns: Columns) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {type_name}" for name, type_name in columns.items()
    )


def create_empty_table(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the given columns."""
    null_columns = [
        F.lit(None).cast(type_name).alias(name) for name, type_name in columns.items()
    ]
    return spark.range(1).select(*null_columns).limit(0)


def find_schema_errors(schema: StructType, required_columns: Columns) -> list[str]:
    """Return a message for each missing column or type mismatch. All numeric types are treated as compatible."""
    actual_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = []
    for name, expected_type in required_columns.items():
        if name not in actual_types:
            errors.append(f"{name} is absent")
        elif actual_types[name] != expected_type and not (
            actual_types[name] in NUMERIC_TYPES and expected_type in NUMERIC_TYPES
        ):
            errors.append(f"{name} is {actual_types[name]}, not {expected_type}")
    return errors


def require_columns(
    df: DataFrame, required_columns: Columns, dataset_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise if :func:`find_schema_errors` finds any errors."""
    if errors := find_schema_errors(df.schema, required_columns):
        raise DataValidationError(f"Unusable {dataset_name}: {'; '.join(errors)}")
    return df
