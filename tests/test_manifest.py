"""Tests for merges planned from a manifest of Parquet footers and written in batches."""

import os
from pathlib import Path

import pyarrow as pa
import pytest

from tests.model_output import write_file
from tests.support import assert_same_rows, day, collect_rows
from trendspark.cli import main
from trendspark.jobs.layout import ReleaseFolder
from trendspark.jobs.merge import merge_file_sets, merge_output
from trendspark.problems import DataValidationError
from trendspark.sources.locations import Location
from trendspark.sources.manifest import MANIFEST, BatchSize, FileManifest
from trendspark.sources.model_store import FileStore
from trendspark.sources.sinks import read_output

DRAW = {
    "geo_value": "AA",
    "disease": "RSV",
    "reference_date": day(28),
    "_variable": "Rt",
    "value": 1.0,
}


@pytest.fixture
def write_draw(tmp_path):
    def write(task_id: str, part: str = "", **columns) -> Path:
        file = tmp_path / "store/job/samples" / f"{task_id}.parquet" / part
        write_file(file, pa.Table.from_pylist([DRAW | columns]))
        return file

    return write


@pytest.fixture
def release(root) -> ReleaseFolder:
    return ReleaseFolder(root, "release")


@pytest.fixture
def merge(root, release, table):
    def run(
        task_ids,
        size: BatchSize = BatchSize(),
        store: Location = root / "store",
        **options,
    ) -> list[str]:
        runs = table(
            "job_id string, task_id string", *[("job", task_id) for task_id in task_ids]
        )
        return merge_output(
            FileStore(store, batch_size=size),
            "samples",
            runs,
            release,
            overwrite=True,
            **options,
        )

    return run


@pytest.fixture
def planned_batches(monkeypatch) -> list[list[str]]:
    """Record the task IDs of each planned batch. A batch containing the "stop" task fails on its first attempt."""
    original_rows, batches = FileManifest.rows, []

    def rows_spy(manifest, batch, labels):
        batch_df = original_rows(manifest, batch, labels)
        batches.append(sorted(Path(file).stem for file in batch_df.inputFiles()))
        if "stop" in batches[-1] and batches.count(batches[-1]) == 1:
            raise OSError("made up for the test")
        return batch_df

    monkeypatch.setattr(FileManifest, "rows", rows_spy)
    return batches


def test_interleaved_schemas_use_one_scan_per_schema(write_draw, merge, release):
    values = {f"task{i:02d}": i if i % 2 else i / 4 for i in range(64)}
    for task_id, value in values.items():
        write_draw(task_id, value=value)
    assert merge(values, strict=True) == []
    assert (
        dict(collect_rows(read_output(release.samples), "task_id", "value")) == values
    )

    manifest = FileManifest(release.samples / MANIFEST)
    assert [schema.n_files for schema in manifest.schemas.values()] == [32, 32]
    plan = (
        manifest.rows(0, {"task_id": "task_id"})
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("FileScan") == 2 and "Exchange hashpartitioning" not in plan


def test_merge_resumes_at_failed_batch_and_loads_paths_per_batch(
    write_draw, merge, release, planned_batches
):
    tasks = ["a", "b", "c", "stop", "z"]
    files = [write_draw(task_id) for task_id in tasks]
    with pytest.raises(OSError, match="made up"):
        merge(tasks, BatchSize(n_files=2))
    assert not release.samples.exists()

    # Zero out an already merged file, preserving its size and mtime, so the restart fails if it rereads it.
    file_stat = files[0].stat()
    files[0].write_bytes(bytes(file_stat.st_size))
    os.utime(files[0], ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert merge(tasks, BatchSize(n_files=2)) == []
    assert planned_batches == [["a", "b"], ["c", "stop"], ["c", "stop"], ["z"]]
    assert sorted(collect_rows(read_output(release.samples), "task_id")) == [
        (task_id,) for task_id in tasks
    ]


def test_restart_reprocesses_file_modified_after_failure(
    write_draw, merge, release, planned_batches
):
    size = BatchSize(n_bytes=write_draw("a").stat().st_size)
    write_draw("stop")
    with pytest.raises(OSError, match="made up"):
        merge(["a", "stop"], size)
    write_draw("a", value=2.0)
    merge(["a", "stop"], size)
    assert planned_batches == [["a"], ["stop"]] * 2
    assert_same_rows(
        read_output(release.samples).select("task_id", "value"),
        [("a", 2.0), ("stop", 1.0)],
    )


def test_restart_reuses_unchanged_completed_batches(
    write_draw, merge, release, planned_batches
):
    files = {task_id: write_draw(task_id) for task_id in [*"bcdefg", "stop"]}
    with pytest.raises(OSError, match="made up"):
        merge(["a", *files], BatchSize(n_files=2))
    write_draw("a")
    write_draw("b", value=2.0)
    files["g"].unlink()
    assert merge(["a", *files], BatchSize(n_files=2)) == [
        "1 of 8 selected tasks have no samples, such as job/g"
    ]
    assert planned_batches[4:] == [["a", "b"], ["c", "f"], ["stop"]]
    expected = [("b", 2.0), *[(task_id, 1.0) for task_id in [*"acdef", "stop"]]]
    assert_same_rows(read_output(release.samples).select("task_id", "value"), expected)


def test_restart_rewrites_all_batches_when_column_is_added(
    write_draw, merge, release, planned_batches
):
    write_draw("a")
    write_draw("stop")
    with pytest.raises(OSError, match="made up"):
        merge(["a", "late", "stop"], BatchSize(n_files=1))
    write_draw("late", seed=7)
    merge(["a", "late", "stop"], BatchSize(n_files=1))
    assert planned_batches[2:] == [["a"], ["late"], ["stop"]]
    assert dict(collect_rows(read_output(release.samples), "task_id", "seed")) == {
        "a": None,
        "stop": None,
        "late": 7,
    }


def test_failure_while_moving_reused_batch_loses_no_rows(
    write_draw, merge, release, planned_batches, monkeypatch
):
    original_move = Location.move_to
    tasks = ["a", "late", "stop"]
    size = BatchSize(n_files=1)

    def fail_on_batch_move(source: Location, target: Location) -> None:
        if source.parent.name == target.parent.name == "_batches":
            raise OSError("a second stop")
        original_move(source, target)

    write_draw("a")
    write_draw("stop")
    with pytest.raises(OSError, match="made up"):
        merge(tasks, size)
    write_draw("late")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="a second stop"):
        patch.setattr(Location, "move_to", fail_on_batch_move)
        merge(tasks, size)
    for selected in (tasks, ["a", "stop"]):
        assert merge(selected, size) == []
        assert sorted(collect_rows(read_output(release.samples), "task_id")) == [
            (task_id,) for task_id in selected
        ]


def test_rejects_output_when_row_count_differs_from_footers(
    write_draw, merge, release, monkeypatch
):
    write_draw("a")
    original_rows = FileManifest.rows
    monkeypatch.setattr(
        FileManifest, "rows", lambda *args: original_rows(*args).limit(0)
    )
    with pytest.raises(DataValidationError, match="has 0 rows, not 1"):
        merge(["a"])
    assert not release.samples.exists()


def test_reports_unreadable_files_and_skips_their_tasks(
    write_draw, merge, release, root, caplog
):
    write_draw("sound")
    write_draw("parts", "0.parquet")
    # Deliberately corrupt two files: one empty, one truncated.
    write_draw("empty").write_bytes(b"")
    truncated_file = write_draw("parts", "1.parquet")
    truncated_file.write_bytes(truncated_file.read_bytes()[:-20])

    with pytest.raises(
        DataValidationError,
        match="2 files cannot be read: .*empty.parquet .*parts.parquet/1.parquet",
    ):
        merge(["sound", "parts", "empty"], strict=True)
    assert merge(["sound", "parts", "empty"]) == [
        "2 of 3 selected tasks have no samples, such as job/empty"
    ]
    assert "samples/empty.parquet" in caplog.text
    assert collect_rows(read_output(release.samples), "task_id") == [("sound",)]
    with pytest.raises(DataValidationError, match="empty.parquet"):
        merge_file_sets({"all": [f"{root}/store"]}, {}, root / "merged.parquet")


def test_handles_special_file_names_and_arbitrary_columns(write_draw, merge, release):
    columns = {
        "source_path": "mine",
        "file": 1,
        "uri": "u",
        "_metadata": 2,
        "batch": 3,
        "fit": {"n.iter": 4},
    }
    tasks = ["a b+c%20", "é　語", "x=1 #?[]{}*", "semi;colon'&"]
    for task_id in tasks:
        write_draw(task_id, **columns)
    assert merge(tasks, strict=True) == []
    assert_same_rows(
        read_output(release.samples).select("task_id", *columns),
        [(t, *columns.values()) for t in tasks],
    )


def test_merges_nested_columns_by_name_and_ignores_case(write_draw, merge, release):
    write_draw("a", chains=[{"id": 1, "seed": 5}], Engine="v1")
    write_draw("b", chains=[{"rhat": 1.5, "id": 0.5}, None], engine="v2")
    assert merge("ab", strict=True) == []
    chains = [
        [{"id": 1.0, "seed": 5, "rhat": None}],
        [{"id": 0.5, "seed": None, "rhat": 1.5}, None],
    ]
    assert collect_rows(
        read_output(release.samples).orderBy("task_id"), "chains", "engine"
    ) == [*zip(chains, ("v1", "v2"))]


def test_census_reports_schema_drift_by_job(spark, write_draw, root):
    write_draw("a")
    write_draw("b", value=1)
    write_draw("c", value=2)
    assert (
        main(
            [
                "census",
                "--model-output",
                f"{root}/store",
                "--save",
                f"{root}/columns.parquet",
            ],
            spark,
        )
        == 0
    )
    result_df = (
        read_output(root / "columns.parquet").filter("column = 'value'").drop("column")
    )
    assert_same_rows(
        result_df,
        [("samples", "job", "double", 1, 1), ("samples", "job", "bigint", 2, 2)],
    )


def test_merges_from_hadoop_only_filesystem(
    write_draw, merge, release, hadoop_only, caplog
):
    write_draw("a b")
    write_draw("parts", "0.parquet", value=2)
    write_draw("broken").write_text("made up for the test")
    assert (
        len(merge(["a b", "parts", "broken", "absent"], store=hadoop_only / "store"))
        == 1
    )
    assert "samples/broken.parquet" in caplog.text
    assert_same_rows(
        read_output(release.samples).select("task_id", "value"),
        [("a b", 1.0), ("parts", 2.0)],
    )
