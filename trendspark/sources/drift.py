"""Bring to one schema the tables of model versions that differ in column order, types and sets."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    MapType,
    NullType,
    StructField,
    StructType,
)

from trendspark.problems import DataValidationError
from trendspark.sources.schemas import INTEGER_TYPES, NUMERIC_TYPES, Columns, quoted


class SchemaDrift(NamedTuple):
    """One way in which a set of files departs from the expected columns: absent, extra or retyped."""

    files: str
    column: str
    kind: str
    stored_type: str | None
    merged_type: str | None

    def __str__(self) -> str:
        types = (
            f" (stored as {self.stored_type}, merged as {self.merged_type})"
            if self.stored_type
            else ""
        )
        return f"Column {self.column} is {self.kind} in {self.files}{types}"


def merge_schemas(
    schemas: Iterable[StructType], first: Iterable[str] = ()
) -> StructType:
    """Every column of the schemas, in a type that holds all its values: those named ``first``, then the rest by name.

    Numbers widen and structs gain each other's fields, at any depth. Names that differ only in case are one column.
    """
    fields = _merge_fields(schemas, "")
    leading = [
        StructField(name, fields.pop(name.lower()).dataType)
        for name in first
        if name.lower() in fields
    ]
    return StructType(
        [*leading, *sorted(fields.values(), key=lambda field: field.name)]
    )


def conform_columns(stored: StructType, merged: StructType) -> list[Column]:
    """The columns of ``merged`` from a table that is ``stored`` otherwise, with nulls for those that it lacks."""
    return _cast_fields(lambda name: F.col(quoted(name)), stored, merged)


def detect_schema_drift(
    files: str, schema: StructType, expected: Columns, merged: StructType
) -> list[SchemaDrift]:
    """How the schema of some ``files`` differs from the ``expected`` columns."""
    stored, widened = (
        {field.name: field.dataType.simpleString() for field in fields}
        for fields in (schema, merged)
    )

    def kind(column: str) -> str:
        return (
            "absent"
            if column not in stored
            else "extra" if column not in expected else "retyped"
        )

    differing = [
        column
        for column in {**expected, **stored}
        if stored.get(column) != expected.get(column)
    ]
    return [
        SchemaDrift(
            files, column, kind(column), stored.get(column), widened.get(column)
        )
        for column in differing
    ]


def _merge_fields(schemas: Iterable[StructType], parent: str) -> dict[str, StructField]:
    fields = {}
    for field in (field for schema in schemas for field in schema):
        known = fields.get(field.name.lower(), field)
        widened = _widen_type(parent + known.name, known.dataType, field.dataType)
        fields[field.name.lower()] = StructField(known.name, widened)
    return fields


def _widen_type(column: str, one: DataType, other: DataType) -> DataType:
    match one, other:
        case StructType(), StructType():
            return StructType([*_merge_fields([one, other], f"{column}.").values()])
        case ArrayType(), ArrayType():
            return ArrayType(_widen_type(column, one.elementType, other.elementType))
        case MapType(), MapType() if one.keyType == other.keyType:
            return MapType(
                one.keyType, _widen_type(column, one.valueType, other.valueType)
            )
        case DecimalType(), DecimalType() if one.scale == other.scale:
            return DecimalType(max(one.precision, other.precision), one.scale)
    types = {kind.simpleString(): kind for kind in (one, other) if kind != NullType()}
    if len(types) < 2:
        return next(iter(types.values()), NullType())
    if all(name in INTEGER_TYPES for name in types):
        return types[max(types, key=INTEGER_TYPES.index)]
    if all(name in NUMERIC_TYPES for name in types):
        return DoubleType()
    raise DataValidationError(
        f"Column {column} is {' in some files and '.join(types)} in others"
    )


def _cast_fields(
    read: Callable[[str], Column], stored: StructType, merged: StructType
) -> list[Column]:
    present = {
        field.name.lower(): (read(field.name), field.dataType) for field in stored
    }
    sources = [
        present.get(field.name.lower(), (F.lit(None), NullType())) for field in merged
    ]
    return [
        _cast_by_name(*source, field.dataType).alias(field.name)
        for source, field in zip(sources, merged)
    ]


def _cast_by_name(value: Column, stored: DataType, merged: DataType) -> Column:
    """Like a cast, which however would match the fields of structs by position."""
    match stored:
        case _ if stored.simpleString() == merged.simpleString():
            return value
        case StructType():
            return F.when(
                value.isNotNull(),
                F.struct(*_cast_fields(value.getField, stored, merged)),
            )
        case ArrayType():
            return F.transform(
                value,
                lambda element: _cast_by_name(
                    element, stored.elementType, merged.elementType
                ),
            )
        case MapType():
            return F.transform_values(
                value,
                lambda _, entry: _cast_by_name(
                    entry, stored.valueType, merged.valueType
                ),
            )
    return value.cast(merged)
