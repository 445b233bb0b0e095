"""Infer a typed, nested schema for JSON documents whose fields are not known in advance.

Tasks list the value types in each document, and an aggregation resolves each field's type across all documents. Only the
field list is collected to the driver. Unlike Spark's built-in inference, this detects dates, reports type conflicts,
distinguishes names that differ only in case, and bounds the schema size when documents use data as keys.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    Row,
    StringType,
    StructType,
)

from trendspark.functions.rules import first_matching_rule
from trendspark.operators import json_tasks
from trendspark.operators.json_tasks import LIST, NULL, OBJECT, TEXT
from trendspark.problems import report
from trendspark.settings import MAX_INFERRED_FIELDS
from trendspark.sources.schemas import quoted

# Column metadata key that stores the original JSON member name.
JSON_NAME = "json_name"

# Overflow column in each object: holds, as JSON text, the members too rare to get their own column.
OTHER_FIELDS = "_other_fields"

# Spark's JSON reader would treat a column named _corrupt_record as its own corrupt record column.
_RESERVED_NAMES = ("", OTHER_FIELDS, "_corrupt_record")

# A field gets the first type that is compatible with all its observed kinds, falling back to string.
_COMPATIBLE_KINDS = {
    "boolean": ["boolean"],
    "bigint": ["bigint"],
    "double": ["bigint", "double"],
    "date": ["date"],
    OBJECT: [OBJECT],
    LIST: [LIST],
}
_PRIMITIVE_TYPES = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    TEXT: StringType(),
}
_LEAF_ARRAY_TYPE = "array<struct<field: string, data_type: string, text: string>>"


class DocumentSchema(NamedTuple):
    """An inferred Spark schema, the shape used to coerce documents to it, and the type conflicts resolved by widening."""

    columns: StructType
    shape: dict
    conflicts: list[str]

    def parse(self, content: Column | str) -> Column:
        """Parse a profiled document into a struct with nulls for missing fields. Return null if it is not a single JSON object."""
        coerced = F.arrow_udf(json_tasks.make_schema_coercer(self.shape), "string")(
            content
        )
        return F.from_json(coerced, self.columns, {"mode": "FAILFAST"})


def profile_fields(documents: DataFrame) -> DataFrame:
    """Profile the JSON objects in ``content``, returning one row per ``field`` at any depth, such as ``/sampler/widths/*``.

    ``kinds`` lists the observed non-null value types, and ``data_type`` is the first type compatible with all of them:
    boolean, bigint, double, date, object, list or string. ``n_documents`` counts documents with the field, once per kind.
    ``conflict`` flags fields with multiple kinds; for these, ``example`` is the first ``path`` with the rarest kind.
    """
    fields = F.arrow_udf(
        json_tasks.fields_of, "array<struct<field: string, kind: string>>"
    )("content")
    kind = F.nullif("kind", F.lit(NULL))
    kinds = F.col("kinds")
    type_rules = {
        name: F.size(F.array_except(kinds, F.lit(allowed))) == 0
        for name, allowed in _COMPATIBLE_KINDS.items()
    }
    return (
        documents.select("path", F.inline_outer(fields))
        .filter(F.length("field") > 0)
        .groupBy("field", "kind")
        .agg(F.count("*").alias("n_documents"), F.min("path").alias("path"))
        .groupBy("field")
        .agg(
            F.sort_array(F.collect_list(kind)).alias("kinds"),
            F.sum("n_documents").alias("n_documents"),
            F.min(F.when(kind.isNotNull(), F.struct("n_documents", "path")))[
                "path"
            ].alias("rarest"),
        )
        .select(
            "field",
            first_matching_rule(type_rules, otherwise=TEXT).alias("data_type"),
            F.array_join(kinds, ",").alias("kinds"),
            "n_documents",
            (F.size(kinds) > 1).alias("conflict"),
            F.when(F.size(kinds) > 1, F.col("rarest")).alias("example"),
        )
    )


def infer_schema(
    profile: DataFrame, taken: Iterable[str] = (), skip: Collection[str] = ()
) -> DocumentSchema:
    """Build a schema from the output of :func:`profile_fields`, excluding the top-level members in ``skip``.

    Columns are named after their members, with underscores appended if a name is empty, is in ``taken`` or differs from
    another only in case. Non-string values in a string field are stored as JSON text. If the field count exceeds the
    session limit, the most frequent fields get columns and the rest go to ``_other_fields``, so no value is lost.
    """
    limit = MAX_INFERRED_FIELDS.of(profile.sparkSession)
    field_rows = profile.orderBy(F.desc("n_documents"), "field").take(limit + 1)
    exceeds_limit = len(field_rows) > limit
    fields_by_parent = defaultdict(list)
    if exceeds_limit:
        report(
            f"The documents have more than {limit} fields; the rarest are kept as text in {OTHER_FIELDS}"
        )
    for row in field_rows[:limit]:
        fields_by_parent[row.field.rpartition("/")[0]].append(row)
    conflicts = []

    def build_type(row: Row) -> tuple[DataType, object]:
        if row.conflict:
            conflicts.append(
                f"Field {row.field} has {row.kinds} and is stored as {row.data_type}; see {row.example}"
            )
        if row.data_type == OBJECT:
            return build_struct_type(row.field, (), ())
        if row.data_type == LIST and fields_by_parent[row.field]:
            element_type, shape = build_type(*fields_by_parent[row.field])
            return ArrayType(element_type), [shape]
        if row.data_type == LIST:
            return ArrayType(StringType()), [TEXT]
        return _PRIMITIVE_TYPES[row.data_type], row.data_type

    def build_struct_type(
        field: str, taken: Iterable[str], skip: Collection[str]
    ) -> tuple[StructType, dict]:
        struct_type = StructType()
        shape = dict.fromkeys(skip, (None, None))
        used_names = {_normalize_case(name) for name in (*taken, *_RESERVED_NAMES)}
        for row in fields_by_parent[field]:
            if (name := json_tasks.member_name(row.field)) not in skip:
                column = name
                while _normalize_case(column) in used_names:
                    column += "_"
                used_names.add(_normalize_case(column))
                data_type, member_shape = build_type(row)
                struct_type.add(column, data_type, metadata={JSON_NAME: name})
                shape[name] = column, member_shape
        # Parquet cannot store a struct without fields.
        if exceeds_limit or not struct_type.fields:
            struct_type.add(OTHER_FIELDS, StringType())
            shape[None] = OTHER_FIELDS, TEXT
        return struct_type, shape

    return DocumentSchema(*build_struct_type("", taken, skip), conflicts)


def extract_member_columns(parsed: Column, schema: DocumentSchema) -> list[Column]:
    """Return the top-level members of a parsed document as separate columns."""
    return [
        parsed[field.name].alias(field.name, metadata=field.metadata)
        for field in schema.columns
    ]


def flatten_leaf_values(table: DataFrame, *keys: str) -> DataFrame:
    """Flatten inferred columns into one row per non-null leaf value, for searching or comparison.

    Each row has the ``keys``, the value's JSON Pointer in ``field`` and its stored type in ``data_type``. The
    value is in the column named after that type, such as ``date_value``.
    """
    leaves = _collect_member_leaves(
        table.schema, lambda name: F.col(quoted(name)), F.lit("")
    )
    data_type = F.col("data_type")
    text = F.col("text")
    value_cols = [
        F.when(data_type == name, text.cast(name)).alias(f"{name}_value")
        for name in _PRIMITIVE_TYPES
    ]
    return (
        table.select(*keys, F.inline(leaves))
        .dropna(subset="text")
        .select(*keys, "field", "data_type", *value_cols)
    )


def _collect_member_leaves(
    schema: StructType, get_member: Callable[[str], Column], pointer: Column
) -> Column:
    inferred = [field for field in schema if JSON_NAME in field.metadata]
    pointers = [
        F.concat(
            pointer, F.lit(json_tasks.to_pointer_segment(field.metadata[JSON_NAME]))
        )
        for field in inferred
    ]
    leaves = [
        _collect_leaves(field.dataType, get_member(field.name), child_pointer)
        for field, child_pointer in zip(inferred, pointers)
    ]
    return F.concat(*leaves) if leaves else F.array().cast(_LEAF_ARRAY_TYPE)


def _collect_leaves(data_type: DataType, value: Column, pointer: Column) -> Column:
    if isinstance(data_type, StructType):
        return _collect_member_leaves(data_type, value.getField, pointer)
    if isinstance(data_type, ArrayType):

        def collect_element_leaves(element: Column, index: Column) -> Column:
            return _collect_leaves(
                data_type.elementType,
                element,
                F.concat(pointer, F.lit("/"), index.cast("string")),
            )

        return F.coalesce(
            F.flatten(F.transform(value, collect_element_leaves)),
            F.array().cast(_LEAF_ARRAY_TYPE),
        )
    leaf_fields = {
        "field": pointer,
        "data_type": F.lit(data_type.simpleString()),
        "text": value.cast("string"),
    }
    return F.array(
        F.struct(*[column.alias(name) for name, column in leaf_fields.items()])
    )


def _normalize_case(name: str) -> str:
    """Case-fold a name so that names Spark might treat as the same compare equal. Java also matches a dotted capital I to i."""
    return name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")
