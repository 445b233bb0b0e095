"""Parse metadata documents and logs from a table of text files with ``path``, ``created_at`` and ``content``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.labels import job_folder
from trendspark.functions.rules import any_of, first_matching_rule
from trendspark.functions.times import (
    CLOCK_PATTERN,
    DATE_PATTERN,
    parse_date,
    parse_run_at,
    utc_instant,
)
from trendspark.operators.json_schema import (
    profile_fields,
    infer_schema,
    extract_member_columns,
)
from trendspark.operators.runs import RunWindow
from trendspark.problems import report

METADATA_FILE = "metadata.json"
DOCUMENT_FIELDS = (
    "job_id",
    "task_id",
    "disease",
    "geo_value",
    "production_date",
    "report_date",
    "run_at",
)

# Test runs have no production date.
_REQUIRED_FIELDS = tuple(
    field for field in DOCUMENT_FIELDS if field != "production_date"
)
_PARSERS = {
    "production_date": parse_date,
    "report_date": parse_date,
    "run_at": parse_run_at,
}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*)'

# Log line format: `LEVEL [yyyy-MM-dd HH:mm:ss] message`.
_WARN_OR_ERROR_PATTERN = rf"\A(WARN|ERROR) \[({DATE_PATTERN} {CLOCK_PATTERN})\] "


def discover_metadata(files: DataFrame, window: RunWindow) -> DataFrame:
    """Return files created in the window whose path ends in ``metadata.json``, including prefixed file names."""
    return files.filter(
        F.col("path").endswith(METADATA_FILE) & window.holds("created_at")
    )


def filter_metadata_files(files: DataFrame) -> DataFrame:
    """The files that are called exactly ``metadata.json``, at any depth."""
    return files.filter(F.substring_index("path", "/", -1) == METADATA_FILE)


def describe_files(files: DataFrame) -> DataFrame:
    """Return each file's path, job folder, creation time and size in bytes."""
    size = F.octet_length("content").cast("bigint")
    return files.select(
        "path",
        job_folder(F.col("path")).alias("job_folder"),
        "created_at",
        size.alias("n_bytes"),
    )


def parse_metadata(files: DataFrame) -> DataFrame:
    """Parse every file called ``metadata.json`` as one JSON object and add its ``status``.

    A document that is ``ok`` gains its typed fields, and the others as JSON text in the map
    ``extra_fields``. One that is ``malformed`` or has a ``missing_field`` or ``bad_value`` gains nulls.
    """
    parsed = with_json_fields(filter_metadata_files(files))
    fields = F.col("fields")
    typed = parsed.withColumns(
        {
            name: _PARSERS[name](fields[name]) if name in _PARSERS else fields[name]
            for name in DOCUMENT_FIELDS
        }
    )
    status = first_matching_rule(
        {
            "malformed": fields.isNull(),
            "missing_field": any_of(fields[name].isNull() for name in _REQUIRED_FIELDS),
            "bad_value": any_of(
                fields[name].isNotNull() & F.col(name).isNull() for name in _PARSERS
            ),
        },
        otherwise="ok",
    )
    is_ok = F.col("status") == "ok"
    extra_fields = F.map_filter(fields, lambda name, _: ~name.isin(*DOCUMENT_FIELDS))
    return typed.withColumn("status", status).select(
        *files.columns,
        "status",
        *[F.when(is_ok, F.col(name)).alias(name) for name in DOCUMENT_FIELDS],
        F.when(is_ok, extra_fields).alias("extra_fields"),
    )


def get_valid_runs(parsed: DataFrame) -> DataFrame:
    """Build the run table from valid documents, extracting ``model`` from the extra fields."""
    runs = parsed.filter(F.col("status") == "ok").drop("status", "content")
    return runs.withColumn("model", F.col("extra_fields")["model"])


def get_typed_runs(parsed: DataFrame) -> DataFrame:
    """Extend :func:`get_valid_runs` with one column per extra field, inferring its type from all valid runs.

    Reads ``parsed`` twice and reports each field with conflicting types.
    """
    valid_documents = parsed.filter(F.col("status") == "ok")
    run_cols = get_valid_runs(parsed).columns
    schema = infer_schema(
        profile_fields(valid_documents),
        taken=run_cols,
        skip=[*DOCUMENT_FIELDS, "model"],
    )
    for conflict in schema.conflicts:
        report(conflict)
    typed = get_valid_runs(
        valid_documents.withColumn("document", schema.parse("content"))
    )
    return typed.select(*run_cols, *extract_member_columns(F.col("document"), schema))


def get_invalid_documents(parsed: DataFrame) -> DataFrame:
    """Return the documents that failed validation, with their content and the failure reason."""
    return parsed.filter(F.col("status") != "ok").select(
        "path", "content", F.col("status").alias("reason")
    )


def triage_logs(files: DataFrame) -> DataFrame:
    """Count each job's warnings and errors, grouped by message with numbers masked."""
    path, line = F.col("path"), F.col("line")
    logs = files.filter(path.endswith("/stdout.log") | path.endswith("/stderr.log"))
    lines = logs.select(
        "path", F.explode(F.split("content", "\n")).alias("line")
    ).filter(line.rlike(_WARN_OR_ERROR_PATTERN))
    message = F.regexp_replace(line, rf"{_WARN_OR_ERROR_PATTERN}|\r\z", "")
    log_events = lines.select(
        job_folder(path).alias("job_folder"),
        F.regexp_extract(line, _WARN_OR_ERROR_PATTERN, 1).alias("level"),
        F.regexp_replace(message, "[0-9]+", "#").alias("pattern"),
        F.regexp_replace(path, r"/[^/]*\z", "").alias("task_folder"),
        utc_instant(F.regexp_extract(line, _WARN_OR_ERROR_PATTERN, 2)).alias(
            "logged_at"
        ),
    )
    return (
        log_events.filter(F.col("logged_at").isNotNull())
        .groupBy("job_folder", "level", "pattern")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("task_folder").alias("n_tasks"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )


def with_json_fields(documents: DataFrame) -> DataFrame:
    """Add ``fields``, a string map of the top-level fields, or null unless ``content`` is exactly one JSON object.

    Spark ignores trailing content after the first complete JSON value. To detect it, the content is wrapped in an
    array with its own hash as a sentinel, and is valid only if the sentinel parses as the second of two elements.

    Duplicate keys keep their last value. Numbers keep their original formatting, recovered by parsing a second time
    with all numbers quoted. Arrays and objects are returned as compact JSON.
    """
    sentinel = F.md5("content")
    wrapped_json = F.concat(
        F.lit("["), "content", F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    objects = F.col("_objects")
    entries = F.col("_entries")
    is_single_object = (F.size(objects) == 2) & (F.get(objects, 1)["seal"] == sentinel)
    raw_fields = F.from_json(
        F.regexp_replace("content", _STRING_OR_NUMBER, '"$1$2"'), "map<string, string>"
    )

    def restore_raw_scalar(entry: Column, raw_value: Column) -> Column:
        return entry.withField(
            "value",
            F.when(entry["value"].rlike(r"\A[\[{]"), entry["value"]).otherwise(
                raw_value
            ),
        )

    def add_sort_key(entry: Column, index: Column) -> Column:
        return F.struct(
            entry["key"].alias("key"), index.alias("index"), entry.alias("entry")
        )

    restored_entries = F.zip_with(
        F.map_entries(F.get(objects, 0)), F.map_values(raw_fields), restore_raw_scalar
    )
    sorted_entries = F.sort_array(F.transform(restored_entries, add_sort_key))
    last_per_key = F.filter(
        entries,
        lambda entry, index: ~entry["key"].eqNullSafe(F.get(entries, index + 1)["key"]),
    )
    return (
        documents.withColumn(
            "_objects",
            F.from_json(wrapped_json, "array<map<string, string>>", _STRICT_JSON),
        )
        # Exploding a one-element array stops Spark from inlining the sort into every lookup of the next entry.
        .withColumn(
            "_entries", F.explode(F.array(F.when(is_single_object, sorted_entries)))
        )
        .withColumn("fields", F.map_from_entries(last_per_key["entry"]))
        .drop("_objects", "_entries")
    )
