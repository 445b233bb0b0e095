"""Executor-side steps of JSON schema inference: listing a document's fields and coercing it to a target shape.

A field is written as a JSON Pointer in which ``*`` stands for list elements and ``~2`` escapes a literal ``*`` in a name.
"""

import json
import re
import sys
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NULL = "null"
OBJECT = "object"
LIST = "list"
TEXT = "string"

# Spark plans nested types recursively, so objects and lists nested beyond this depth are kept as JSON text.
MAX_DEPTH = 32

FIELD_LIST_TYPE = pa.list_(pa.struct({"field": pa.string(), "kind": pa.string()}))

_DATE = re.compile("[0-9]{4}-[0-9]{2}-[0-9]{2}")
# Stay below Python's digit limit for string-to-int conversion.
_MAX_DIGITS = 4000


def to_pointer_segment(name: str) -> str:
    """Return the escaped JSON Pointer segment for a member name, including the leading slash."""
    return "/" + name.replace("~", "~0").replace("/", "~1")


def member_name(field: str) -> str:
    """Return the unescaped member name from the last segment of a field pointer."""
    return (
        field.rpartition("/")[2]
        .replace("~2", "*")
        .replace("~1", "/")
        .replace("~0", "~")
    )


def fields_of(contents: pa.Array) -> pa.Array:
    """Return each document's distinct (``field``, ``kind``) pairs, or an empty list if it is not a single JSON object."""
    documents = map(_parse_json_object, contents.to_pylist())
    return pa.array(
        [
            [] if document is None else [*{*_iter_field_kinds(document, "", 0)}]
            for document in documents
        ],
        FIELD_LIST_TYPE,
    )


def make_schema_coercer(shape: dict):
    """Build a function that coerces each document to ``shape`` as JSON text, or to null if it is not a single JSON object.

    A shape is a type name, a list containing one shape, or a dict mapping member names to (column, shape) pairs. The
    optional None key defines the overflow column for unlisted members. Members whose column is None are dropped.
    """

    def coerce_documents(contents: pa.Array) -> pa.Array:
        documents = map(_parse_json_object, contents.to_pylist())
        return pa.array(
            [
                None if doc is None else _to_json(_coerce_value(doc, shape))
                for doc in documents
            ],
            pa.string(),
        )

    return coerce_documents


def _parse_json_object(content: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    def parse_integer(digits: str) -> int | float:
        return int(digits) if len(digits) <= _MAX_DIGITS else float(digits)

    try:
        value = json.loads(
            content or "", parse_constant=reject_constant, parse_int=parse_integer
        )
        if "\\u" in content:
            # A Unicode escape can produce a lone surrogate, which cannot be encoded as UTF-8.
            value = json.loads(_to_json(value).encode(errors="replace").decode())
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _iter_field_kinds(value, field: str, depth: int) -> Iterator[tuple[str, str]]:
    kind = (
        TEXT
        if depth >= MAX_DEPTH and isinstance(value, dict | list)
        else _infer_kind(value)
    )
    yield field, kind
    if kind == OBJECT:
        for name, member in value.items():
            yield from _iter_field_kinds(
                member, field + to_pointer_segment(name).replace("*", "~2"), depth + 1
            )
    elif kind == LIST:
        for element in value:
            yield from _iter_field_kinds(element, f"{field}/*", depth + 1)


def _infer_kind(value) -> str:
    if isinstance(value, str):
        return "date" if _is_date(value) else TEXT
    if type(value) is int:
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    return {bool: "boolean", float: "double", dict: OBJECT, list: LIST}.get(
        type(value), NULL
    )


def _is_date(text: str) -> bool:
    try:
        return bool(_DATE.fullmatch(text) and date.fromisoformat(text))
    except ValueError:
        return False


def _coerce_value(value, shape):
    if value is None:
        return None
    if isinstance(shape, list):
        return [_coerce_value(element, shape[0]) for element in value]
    if isinstance(shape, dict):
        members = {
            **value,
            None: {name: member for name, member in value.items() if name not in shape}
            or None,
        }
        mapped = [
            (*shape[name], member) for name, member in members.items() if name in shape
        ]
        return {
            column: _coerce_value(member, member_shape)
            for column, member_shape, member in mapped
            if column is not None
        }
    if shape == "double":
        return float(str(value))
    return _to_json(value) if shape == TEXT and not isinstance(value, str) else value


def _to_json(value) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))
