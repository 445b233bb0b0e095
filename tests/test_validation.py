import json
import math

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import write_tables
from tests.support import assert_same_rows, day, collect_rows
from trendspark.operators import documents
from trendspark.plans import quality, runs
from trendspark.problems import DataValidationError
from trendspark.sources.schemas import EXPERIMENT_FILES
from trendspark.sources.sinks import read_output

TASK = {"job_id": "job", "task_id": "task", "geo_value": "AA", "disease": "RSV"}
DOCUMENT = json.dumps(
    {
        **TASK,
        "report_date": "2025-01-29",
        "run_at": "2025-01-29T10:00:00Z",
        "priors": {"mean": 1},
    }
)


def test_invalid_and_duplicate_draws_are_quarantined_with_all_reasons(
    spark, root, tmp_path
):
    values_by_day = {
        1: [1.0],
        2: [None],
        3: [math.nan],
        4: [-1.0, 2.0],
        5: [3.0, 3.0],
        200: [1.0],
    }
    key_fields = {**TASK, "_variable": "Rt", "_draw": 1}
    rows = [
        {**key_fields, "reference_date": day(n), "value": value}
        for n in values_by_day
        for value in values_by_day[n]
    ]
    report_df = quality.validate_samples(
        spark, write_tables(tmp_path, {"task_samples": rows}), root.uri
    )

    assert collect_rows(report_df) == [
        ("job", "task", "Rt", 8, 1, 1, 1, 2, 1, 194, False)
    ]
    assert_same_rows(
        read_output(root / "quarantine/samples.parquet").select("value", "reason"),
        [
            (None, "null"),
            (math.nan, "not_finite"),
            (-1.0, "negative,repeat,conflict"),
            (2.0, "repeat,conflict"),
        ]
        + [(3.0, "repeat")] * 2,
    )


def test_inconsistent_summaries_are_quarantined_with_all_reasons(spark, root, tmp_path):
    intervals_by_reason = {
        "": [(0.5, 4, 5, 6), (0.95, 3, 5, 7)],
        "incomplete": [(0.5, None, 5, 6)],
        "disordered": [(0.5, 6, 5, 4)],
        "median_conflict": [(0.5, 4, 5, 6), (0.95, 3, 6, 7)],
        "not_nested": [(0.5, 2, 5, 6), (0.95, 3, 5, 7)],
        "repeat": [(0.5, 4, 5, 6), (0.5, 3, 5, 7)],
    }
    interval_columns = ["_width", "_lower", "value", "_upper"]
    rows = [
        {
            **TASK,
            "_variable": "Rt",
            "reference_date": day(n),
            **dict(zip(interval_columns, interval)),
        }
        for n, intervals in enumerate(intervals_by_reason.values())
        for interval in intervals
    ]
    report_df = quality.validate_summaries(
        spark, write_tables(tmp_path, {"task_summaries": rows}), root.uri
    )

    assert collect_rows(report_df) == [("job", "task", 10, 1, 1, 1, 1, 1, False)]
    expected = [
        (day(n), reason)
        for n, (reason, intervals) in enumerate(intervals_by_reason.items())
        for _ in intervals
        if reason
    ]
    assert_same_rows(
        read_output(root / "quarantine/summaries.parquet").select(
            "reference_date", "reason"
        ),
        expected,
    )


def test_schema_error_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    path = f"{write_tables(tmp_path, {})}/task_samples.parquet"
    samples = pq.read_table(path)
    pq.write_table(
        samples.drop_columns(["_draw", "value"]).append_column(
            "value", samples["disease"]
        ),
        path,
    )
    with pytest.raises(
        DataValidationError, match="_draw is absent; value is string, not double"
    ):
        quality.validate_samples(spark, str(tmp_path))


def test_document_must_be_single_strict_json_object(table):
    # Synthetic documents, deliberately malformed.
    malformed = [
        None,
        "",
        " ",
        "null",
        "7",
        f"[{DOCUMENT}]",
        DOCUMENT[:-1],
        DOCUMENT.replace('"', "'"),
    ]
    malformed += [
        DOCUMENT + suffix for suffix in ["x", "]", "}", ",", DOCUMENT, ',{"seal":"x"}]']
    ]
    malformed += [
        DOCUMENT.replace(": 1}", replacement)
        for replacement in [": NaN}", ": 01}", ": 1,}"]
    ]
    valid = [f"\r\n {DOCUMENT}\n", DOCUMENT.replace("job_id", "job\\u005fid")]
    files_df = table(
        EXPERIMENT_FILES,
        *[{"path": "metadata.json", "content": text} for text in malformed + valid],
    )
    expected = [(text, "malformed") for text in malformed] + [
        (text, "ok") for text in valid
    ]
    assert_same_rows(
        documents.parse_metadata(files_df).select("content", "status"), expected
    )


def test_duplicate_json_key_uses_last_value_and_non_strings_are_read_as_text(table):
    expected_by_value = {
        '"again"': ("ok", "again"),
        "12": ("ok", "12"),
        "[1, true]": ("ok", "[1,true]"),
    }
    expected_by_value |= {
        number: ("ok", number) for number in ("1.50", "1e2", "-0")
    } | {r'"a\": 1.50"': ("ok", 'a": 1.50')}
    expected_by_value["null"] = ("missing_field", None)
    texts = [f'{DOCUMENT[:-1]}, "job_id": {value}}}' for value in expected_by_value]
    files_df = table(
        EXPERIMENT_FILES,
        *[{"path": "a/metadata.json", "content": text} for text in texts],
    )
    assert_same_rows(
        documents.parse_metadata(files_df).select("status", "job_id"),
        expected_by_value.values(),
    )


def test_parses_document_with_many_fields(table):
    fields = ", ".join(f'"field {i % 50_000}": {i}' for i in range(100_000))
    files_df = table(
        EXPERIMENT_FILES,
        {"path": "metadata.json", "content": f"{DOCUMENT[:-1]}, {fields}}}"},
    )
    parsed_df = documents.parse_metadata(files_df).selectExpr(
        "status", "size(extra_fields)", "extra_fields['field 7']"
    )
    assert collect_rows(parsed_df) == [("ok", 50_001, "50007")]


def test_ingestion_preserves_extra_fields_and_quarantines_invalid_documents(
    spark, root, tmp_path
):
    files = [
        {"path": "a/metadata.json", "content": DOCUMENT},
        {"path": "b/metadata.json", "content": "{}"},
    ]
    runs.ingest_metadata_documents(
        spark, write_tables(tmp_path, {"experiment_files": files}), root.uri
    )
    (run,) = read_output(root / "runs.parquet").collect()
    assert (run.job_id, run.extra_fields) == ("job", {"priors": '{"mean":1}'})
    assert collect_rows(read_output(root / "quarantine/documents.parquet")) == [
        ("b/metadata.json", "{}", "missing_field")
    ]
