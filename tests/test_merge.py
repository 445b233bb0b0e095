from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.model_output import WINDOW, write_file, write_task
from tests.support import assert_same_rows, collect_rows
from trendspark.jobs.layout import ReleaseFolder
from trendspark.jobs.merge import merge_file_sets, merge_output, publish_runs
from trendspark.operators.reconciliation import sample_totals
from trendspark.operators.runs import select_runs
from trendspark.problems import DataValidationError
from trendspark.sources.manifest import BatchSize
from trendspark.sources.model_store import FileStore, TableStore
from trendspark.sources.sinks import read_output
from trendspark.sources.tables import TableReader


@pytest.fixture
def store(tmp_path):
    return tmp_path / "model output"


@pytest.fixture
def release(root) -> ReleaseFolder:
    return ReleaseFolder(root, "release")


@pytest.fixture
def merge(root, release):
    def run(kind: str = "samples", strict: bool = False, **store_options) -> list[str]:
        file_store = FileStore(root / "model output", **store_options)
        runs = publish_runs(
            select_runs(file_store.metadata(WINDOW), WINDOW), release, overwrite=True
        )
        return merge_output(
            file_store, kind, runs, release, overwrite=True, strict=strict
        )

    return run


def test_reads_only_files_of_selected_tasks(store, merge, release):
    write_task(store, "first", "AA", kinds=[])
    write_task(store, "first", "BB", draws=[0.5])
    write_task(
        store, "rerun [50%]", "AA", draws=[2.0], run_at="2025-01-30T10:00:00+0000"
    )
    # Write invalid Parquet so the merge fails if it reads the superseded task's file.
    (store / "first/samples/AA.parquet").write_text("made up for the test")
    assert merge(strict=True) == []
    totals = sample_totals(read_output(release.samples)).select(
        "job_id", "task_id", "n_rows", "finite_sum"
    )
    assert_same_rows(totals, [("first", "BB", 2, 1.0), ("rerun [50%]", "AA", 2, 4.0)])


def test_duplicate_run_is_read_once(store, root, release, table):
    write_task(store, "job", "AA", draws=[0.5])
    runs = table("job_id string, task_id string", ("job", "AA"), ("job", "AA"))
    merge_output(FileStore(root / store.name), "samples", runs, release)
    assert read_output(release.samples).count() == 2


def test_published_runs_include_paths_and_extra_fields(store, merge, release):
    write_task(store, "job", "AA")
    merge("summaries")
    published_run = read_output(release.metadata).first()
    assert (published_run.blob_summaries_path, published_run.model) == (
        "job/summaries/AA.parquet",
        "gp",
    )
    assert published_run.extra_fields["seed"] == "7"


@pytest.mark.parametrize("files_per_part", [1, 3, 100])
def test_schema_comes_from_selected_files_for_any_batch_size(
    store, merge, release, files_per_part
):
    def widen_time_column(rows: pa.Table) -> pa.Table:
        return rows.drop_columns("time").append_column(
            "time", rows["time"].cast(pa.int64())
        )

    write_task(
        store,
        "first",
        "AA",
        change=lambda rows: rows.append_column("superseded", rows["value"]),
    )
    write_task(store, "first", "BB")
    # Write invalid Parquet so the merge fails if it reads this superseded file.
    (store / "first/samples/BB.parquet").write_text("made up for the test")
    write_task(store, "first", "CC")
    write_task(store, "first", "DD", change=widen_time_column)
    for geo_value in ("AA", "BB"):
        write_task(store, "rerun", geo_value, run_at="2025-01-30T10:00:00+0000")

    assert merge(strict=True, batch_size=BatchSize(files_per_part)) == []
    merged_df = read_output(release.samples)
    assert "superseded" not in merged_df.columns
    part_files = Path(release.samples.uri).glob("part-*")
    assert {pq.read_schema(file).field("time").type for file in part_files} == {
        pa.int64()
    }
    expected_counts = [
        ("first", "CC", 4),
        ("first", "DD", 4),
        ("rerun", "AA", 4),
        ("rerun", "BB", 4),
    ]
    assert_same_rows(merged_df.groupBy("job_id", "task_id").count(), expected_counts)


def test_all_null_draws_are_merged_with_warning(store, merge, caplog):
    write_task(store, "job", "AA", draws=[None])
    assert merge(strict=True) == []
    assert "1 selected tasks have no usable row" in caplog.text


def test_merge_clusters_table_store_output_by_task(spark, odd_data, release):
    tables = TableReader(spark, odd_data)
    merge_output(
        TableStore(tables),
        "summaries",
        select_runs(tables.metadata, WINDOW),
        release,
        cluster=True,
    )
    for file in Path(release.summaries.uri).glob("part-*"):
        task_keys = [
            tuple(row.values())
            for row in pq.read_table(file, columns=["job_id", "task_id"]).to_pylist()
        ]
        assert task_keys == sorted(task_keys)


def test_invalid_metadata_is_logged_without_failing_merge(store, merge, caplog):
    write_task(store, "job", "AA")
    write_task(store, "job", "BB", run_at="2025-01-29 10:00:00+00:00")
    assert merge() == []
    assert "job/tasks/BB/metadata.json" in caplog.text


@pytest.mark.parametrize(
    "flaw",
    [
        {"kinds": []},
        {"change": lambda rows: rows.drop_columns("value")},
        {"change": lambda rows: rows[:0]},
    ],
    ids=["no file", "no value column", "no rows"],
)
def test_missing_task_output_raises_in_strict_mode_and_warns_otherwise(
    store, merge, release, flaw
):
    write_task(store, "job", "AA")
    write_task(store, "other job", "BB", **flaw)
    with pytest.raises(
        DataValidationError,
        match="1 of 2 selected tasks have no samples, such as other job/BB",
    ):
        merge(strict=True)
    assert not release.samples.exists()
    assert len(merge()) == 1
    assert release.samples.exists()


def test_reports_empty_run_selection(store, merge):
    write_task(store, "job", "AA", run_at="2025-01-01T10:00:00+0000")
    assert "No runs are selected" in merge()[0]
    with pytest.raises(DataValidationError):
        merge(strict=True)


def test_rejects_files_missing_required_column(store, merge):
    write_task(store, "job", "AA", change=lambda rows: rows.drop_columns("_variable"))
    with pytest.raises(DataValidationError, match="_variable is absent"):
        merge()


def test_preserves_unknown_columns_and_widens_types(store, merge, release):
    def evolve_schema(rows: pa.Table) -> pa.Table:
        widened = rows.drop_columns("time").append_column(
            "time", rows["time"].cast(pa.int64())
        )
        return widened.append_column("engine.name", pa.array(["v2"] * len(rows)))

    for geo_value in ("AA", "BB", "CC"):
        write_task(
            store,
            "job",
            geo_value,
            change=evolve_schema if geo_value == "BB" else lambda rows: rows,
        )
    merge(strict=True)
    merged_df = read_output(release.samples)
    assert dict(merged_df.dtypes)["time"] == "bigint"
    assert set(collect_rows(merged_df, "task_id", "`engine.name`")) == {
        ("AA", None),
        ("BB", "v2"),
        ("CC", None),
    }


def test_merges_file_sets_by_column_name_and_reports_schema_drift(root, tmp_path):
    write_file(
        tmp_path / "old/a.parquet",
        pa.table({"n": pa.array([1], pa.int32()), "low": [0.5]}),
    )
    write_file(tmp_path / "new/a.parquet", pa.table({"note": ["x"], "n": [2.5]}))
    file_sets = {name: [str(tmp_path / name)] * 2 for name in ("old", "new")}
    drift = merge_file_sets(
        file_sets, {"n": "int", "low": "double"}, root / "merged.parquet"
    )
    expected = [
        ("new", "n", "retyped"),
        ("new", "low", "absent"),
        ("new", "note", "extra"),
    ]
    assert [finding[:3] for finding in drift] == expected
    assert_same_rows(
        read_output(root / "merged.parquet"), [(1.0, 0.5, None), (2.5, None, "x")]
    )


def test_rejects_column_with_conflicting_string_and_numeric_types(root, tmp_path):
    write_file(tmp_path / "a.parquet", pa.table({"n": [1]}))
    write_file(tmp_path / "b.parquet", pa.table({"n": ["one"]}))
    with pytest.raises(DataValidationError, match="Column n is"):
        merge_file_sets(
            {name: [f"{tmp_path}/{name}.parquet"] for name in "ab"},
            {},
            root / "merged.parquet",
        )
