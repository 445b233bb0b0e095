"""Tests for JSON schema inference. The documents are synthetic, and some are deliberately malformed."""

import json
import random
import re
from collections import defaultdict
from datetime import date

import pytest

from tests.model_output import WINDOW, write_task
from tests.support import assert_same_rows, day, collect_rows
from trendspark.cli import main
from trendspark.jobs.layout import ReleaseFolder
from trendspark.jobs.merge import publish_runs
from trendspark.jobs.metadata_table import (
    DOCUMENTS,
    FIELDS,
    REJECTED,
    publish_metadata_table,
)
from trendspark.operators.json_schema import flatten_leaf_values
from trendspark.operators.json_tasks import MAX_DEPTH
from trendspark.operators.runs import select_runs
from trendspark.settings import MAX_INFERRED_FIELDS
from trendspark.sources.model_store import FileStore
from trendspark.sources.sinks import read_output


@pytest.fixture
def infer(table, root):
    def publish(*contents):
        files = [
            (f"{doc_id}/metadata.json", content)
            for doc_id, content in enumerate(contents)
        ]
        return publish_metadata_table(
            table("path string, content string", *files), root, overwrite=True
        )

    return publish


def collect_leaves(documents_df) -> list[tuple]:
    """Return (document ID, field, stored type, value) for each leaf."""
    rows = collect_rows(flatten_leaf_values(documents_df, "path"))
    return [
        (
            int(row[0].split("/")[0]),
            *row[1:3],
            *[value for value in row[3:] if value is not None],
        )
        for row in rows
    ]


def brute_force(entries: list[tuple]):
    """Recursively compute the expected leaves from one field's (document ID, JSON pointer, value) entries."""
    entries = [entry for entry in entries if entry[-1] is not None]
    values = [entry[-1] for entry in entries]
    children = defaultdict(list)
    scalar_types = {
        "boolean": (lambda value: isinstance(value, bool), bool),
        "bigint": (lambda value: type(value) is int and -(2**63) <= value < 2**63, int),
        "double": (lambda value: type(value) in (int, float), float),
        "date": (
            lambda value: re.fullmatch(r"2025-01-\d\d", str(value)),
            date.fromisoformat,
        ),
    }
    for name, (matches_type, convert) in scalar_types.items():
        if all(map(matches_type, values)):
            return [
                (doc_id, pointer, name, convert(value))
                for doc_id, pointer, value in entries
            ]
    if {type(value) for value in values} not in ({dict}, {list}):
        texts = [
            (
                v
                if isinstance(v, str)
                else json.dumps(v, ensure_ascii=False, separators=(",", ":"))
            )
            for v in values
        ]
        return [
            (doc_id, pointer, "string", text)
            for (doc_id, pointer, _), text in zip(entries, texts)
        ]
    for doc_id, pointer, value in entries:
        for name, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            segment = str(name).replace("~", "~0").replace("/", "~1")
            children[name if isinstance(value, dict) else None].append(
                (doc_id, f"{pointer}/{segment}", child)
            )
    return [
        leaf
        for child_entries in children.values()
        for leaf in brute_force(child_entries)
    ]


def test_infers_first_matching_type_and_reports_conflicts(infer, root, caplog):
    documents_df = infer(
        '{"ok": true, "n": 1, "rate": 1, "on": "2025-01-29", "when": "2025-01-29", "seed": 7, "fit": {"w": [1, 2]}}',
        '{"ok": null, "n": 2, "n": 3, "rate": 1e2, "when": "2025-02-30", "seed": " 7", "fit": {"w": [0.5], "x": {}}}',
        '{"big": 9223372036854775808, "seed": {"a": [1, "é"]}, "fit": {"w": []}}',
    )
    assert dict(documents_df.dtypes) == {
        **{
            "path": "string",
            "ok": "boolean",
            "n": "bigint",
            "rate": "double",
            "big": "double",
            "on": "date",
        },
        **{
            "when": "string",
            "seed": "string",
            "fit": "struct<w:array<double>,x:struct<_other_fields:string>>",
        },
    }
    expected = [
        (1, 1.0, day(29), "7"),
        (3, 100.0, None, " 7"),
        (None, None, None, '{"a":[1,"é"]}'),
    ]
    assert (
        collect_rows(documents_df.orderBy("path"), "n", "rate", "on", "seed")
        == expected
    )
    expected_conflicts = {
        "/rate": "bigint,double",
        "/fit/w/*": "bigint,double",
        "/when": "date,string",
    }
    reported_conflicts = collect_rows(
        read_output(root / FIELDS).filter("conflict"), "field", "kinds"
    )
    assert dict(reported_conflicts).items() >= expected_conflicts.items()
    assert "Field /seed has bigint,object,string and is stored as string" in caplog.text


def test_random_documents_with_edge_case_field_names_match_brute_force(infer):
    rng = random.Random(8)
    names = [
        "seed",
        "Seed",
        "SEED_",
        "path",
        "",
        "a.b",
        "a/b",
        "~0",
        "*",
        "`x y`",
        "İ",
        "i",
        "_other_fields",
        "0",
    ]
    pools = [
        [True, False],
        [0, -(2**63)],
        [1, 2.5, 2**63],
        ["2025-01-02"],
        ["", "2025-01-03", "é\n"],
        [1, "1", [], {}],
    ]

    def build_factory(depth: int):
        type_selector = rng.random() if depth < 3 else 1
        if type_selector < 0.35:
            child_factories = {
                name: build_factory(depth + 1) for name in rng.sample(names, 4)
            }
            return lambda: {
                name: factory()
                for name, factory in child_factories.items()
                if rng.random() < 0.7
            }
        if type_selector < 0.6:
            element_factory = build_factory(depth + 1)
            return lambda: [element_factory() for _ in range(rng.randrange(3))]
        values = [*rng.choice(pools), None]
        return lambda: rng.choice(values)

    factories = {name: build_factory(0) for name in names}
    documents = [
        {name: factory() for name, factory in factories.items() if rng.random() < 0.8}
        for _ in range(25)
    ]
    expected = brute_force(
        [(doc_id, "", document) for doc_id, document in enumerate(documents)]
    )
    assert_same_rows(
        collect_leaves(
            infer(*[json.dumps(document, indent=1) for document in documents])
        ),
        expected,
    )


def test_malformed_or_non_object_files_are_rejected_and_listed_by_path(
    infer, root, caplog
):
    invalid = [
        None,
        "",
        "[1]",
        "7",
        '{"a": 1',
        '{"a": 1} {}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    assert collect_leaves(infer(*invalid, "{}", r'{"_corrupt_record": "\ud800"}')) == [
        (10, "/_corrupt_record", "string", "?")
    ]
    assert_same_rows(
        read_output(root / REJECTED),
        [(f"{doc_id}/metadata.json",) for doc_id in range(len(invalid))],
    )
    assert "9 metadata files are no JSON object, such as 0/metadata.json" in caplog.text
    assert collect_leaves(infer()) == []


def test_fields_beyond_depth_or_count_limit_are_stored_as_json_strings(
    infer, configure
):
    nested_json = '{"a":' * (MAX_DEPTH + 1) + "1" + "}" * (MAX_DEPTH + 1)
    assert collect_leaves(infer(nested_json)) == [
        (0, "/a" * MAX_DEPTH, "string", '{"a":1}')
    ]

    configure({MAX_INFERRED_FIELDS.key: 2})
    documents_df = infer(
        *[
            json.dumps({"n": doc_id, "by_place": {f"place {doc_id}": doc_id}})
            for doc_id in range(3)
        ]
    )
    expected = [(doc_id, f'{{"place {doc_id}":{doc_id}}}') for doc_id in range(3)]
    assert_same_rows(documents_df.select("n", "by_place._other_fields"), expected)


def test_release_publishes_typed_and_nested_extra_fields(root, tmp_path):
    extras = {
        "AA": {"sampler": {"n.chains": 4, "widths": [0.5]}, "status": True},
        "BB": {"seed": 0.5, "Path": "mine"},
    }
    for geo, extra_fields in extras.items():
        write_task(tmp_path / "store", "job", geo)
        metadata_path = tmp_path / "store/job/tasks" / geo / "metadata.json"
        metadata_path.write_text(
            json.dumps(json.loads(metadata_path.read_text()) | extra_fields)
        )
    selected_runs = select_runs(
        FileStore(root / "store").metadata(), WINDOW, check_landing=False
    )
    published_runs = publish_runs(
        selected_runs, ReleaseFolder(root, "release")
    ).orderBy("task_id")
    expected = [
        (7.0, {"n.chains": 4, "widths": [0.5]}, True, None),
        (0.5, None, None, "mine"),
    ]
    assert (
        collect_rows(published_runs, "seed", "sampler", "status", "Path_") == expected
    )


def test_metadata_command_builds_table_from_file_store(spark, root, tmp_path):
    write_task(tmp_path / "store", "job", "AA")
    command = [
        "metadata",
        "--model-output",
        f"{root}/store",
        "--catalog",
        f"{root}/catalog",
        "--output",
        f"{root}/out",
    ]
    assert main([*command, "--no-refresh"], spark) == 1
    assert main(command, spark) == 0
    assert collect_rows(
        read_output(root / "out" / DOCUMENTS), "task_id", "report_date", "seed"
    ) == [("AA", day(29), 7)]
