import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.model_output import write_file
from tests.support import assert_same_rows, day, collect_rows
from trendspark.cli import main
from trendspark.jobs.archive import (
    archive_inventory,
    compact_store,
    consolidate_archive,
)
from trendspark.sources.archive_table import archive_table, select_segments_to_compact
from trendspark.sources.locations import Location
from trendspark.sources.manifest import BatchSize
from trendspark.sources.model_store import FileStore
from trendspark.sources.sinks import read_output
from trendspark.sources.store_layouts import LAYOUTS

DRAW = {
    "geo_value": "AA",
    "disease": "RSV",
    "reference_date": day(28),
    "_variable": "Rt",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_compaction_archives_entire_store_without_modifying_it(
    spark, root, tmp_path, configure, layout
):
    def prepare_path(kind: str, job_id: str, task_id: str) -> Path:
        path = (
            tmp_path
            / "store"
            / LAYOUTS[layout].templates[kind].format(job_id=job_id, task_id=task_id)
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        return path

    def read_store_files() -> dict[Path, bytes]:
        return {
            path: path.read_bytes()
            for path in (tmp_path / "store").rglob("*")
            if path.is_file()
        }

    for task_id, values in {
        "b": [1.0, 1.0, None],
        "a 50%": [float("nan")],
        "c": [2.0] * 9,
    }.items():
        write_file(
            prepare_path("samples", "job_1", task_id),
            pa.Table.from_pylist([{**DRAW, "value": v} for v in values]),
        )
    write_file(
        prepare_path("diagnostics", "orphan", "b"),
        pa.table({"diagnostic": ["x"], "value": [0.5], "unit": ["s"]}),
    )
    prepare_path("metadata", "job_1", "b").write_text(
        json.dumps({"production_date": "2025-01-29", "run_at": "soon"})
    )
    # Deliberately truncated JSON.
    prepare_path("metadata", "job_1", "c").write_text('{"production_da')
    prepare_path("metadata", "job_1", "c").with_name("stdout.log").write_text(
        "not archived"
    )
    files_before = read_store_files()

    configure({"spark.sql.files.minPartitionNum": 1})
    command = [
        "compact",
        "--model-output",
        f"{root}/store",
        "--archive",
        f"{root}/archive",
        "--layout",
        layout,
    ]
    assert main(command, spark) == main(command, spark) == 0
    assert read_store_files() == files_before
    expected = [
        ("samples", "job_1", "a 50%", None, 1, 0, None),
        ("samples", "job_1", "b", day(29), 3, 2, 2.0),
        ("samples", "job_1", "c", None, 9, 9, 18.0),
        ("diagnostics", "orphan", "b", None, 1, 1, 0.5),
        ("metadata", "job_1", "b", day(29), 1, 0, None),
        ("metadata", "job_1", "c", None, 1, 0, None),
    ]
    assert_same_rows(archive_inventory(root / "archive").drop("source_path"), expected)
    assert collect_rows(read_output(root / "archive/diagnostics.parquet"), "unit") == [
        ("s",)
    ]
    (part_file,) = (tmp_path / "archive/samples.parquet").glob("*/*/part-*")
    assert pq.read_table(part_file)["task_id"].to_pylist() == [
        "a 50%",
        *"bbb",
        *"c" * 9,
    ]


@pytest.fixture
def put(tmp_path):
    def write_sample(job_id: str, task_id: str, value: float, **columns) -> Path:
        file = tmp_path / "store" / job_id / "samples" / f"{task_id}.parquet"
        write_file(file, pa.Table.from_pylist([{**DRAW, "value": value, **columns}]))
        return file

    return write_sample


@pytest.fixture
def compact(root):
    return lambda **limits: compact_store(
        FileStore(root / "store", batch_size=BatchSize(**limits)), root / "archive"
    )


def archived(root, *columns: str) -> list[tuple]:
    return sorted(
        collect_rows(
            archive_table(root / "archive", "samples").read(),
            "task_id",
            "value",
            *columns,
        )
    )


def test_incremental_compaction_writes_only_new_and_changed_files(
    root, tmp_path, put, compact
):
    def list_archive_files() -> set[Path]:
        return {file for file in (tmp_path / "archive").rglob("*") if file.is_file()}

    put("first", "a", 1.0)
    file_to_delete = put("first", "b", 2.0)
    assert compact().n_archived["samples"] == 2
    files_before = list_archive_files()
    assert (
        not any(compact().n_archived.values()) and list_archive_files() == files_before
    )

    put("second", "c", 3, source_path="mine", archived_from="also mine")
    compact()
    (part_file,) = [
        file
        for file in list_archive_files() - files_before
        if file.match("rows.parquet/part-*")
    ]
    assert files_before < list_archive_files() and pq.read_table(part_file)[
        "task_id"
    ].to_pylist() == ["c"]

    put("first", "a", 9.0)
    file_to_delete.unlink()
    assert compact().n_archived["samples"] == 1 and part_file.exists()
    assert archived(root, "archived_from", "source_path", "archived_from_") == [
        ("a", 9.0, "first/samples/a.parquet", None, None),
        ("b", 2.0, "first/samples/b.parquet", None, None),
        ("c", 3.0, "second/samples/c.parquet", "mine", "also mine"),
    ]


def test_archived_rows_are_retained_until_corrupt_file_is_repaired(root, put, compact):
    file = put("job", "a", 1.0)
    compact()
    file.write_text("deliberately damaged for the test")
    assert "job/samples/a.parquet" in compact().problems[0] and archived(root) == [
        ("a", 1.0)
    ]
    put("job", "a", 2.0)
    assert compact().problems == [] and archived(root) == [("a", 2.0)]


def test_incompatible_schemas_are_reported_without_blocking_other_files(
    root, put, compact
):
    put("job", "a", 1.0)
    compact()
    put("job", "text", "one")
    put("job", "b", 2)
    write_file(
        put("job", "nanoseconds", 3.0),
        pa.table({"at": pa.array([1], pa.timestamp("ns"))}),
    )
    (problem,) = compact().problems
    assert (
        "text.parquet (Column value is" in problem and "nanoseconds.parquet" in problem
    )
    assert archived(root) == [("a", 1.0), ("b", 2.0)]


def test_interrupted_compaction_resumes_without_data_loss_or_duplicates(
    root, put, compact, monkeypatch
):
    original_move = Location.move_to

    def interrupt_compaction_at(segment: int) -> None:
        def move_or_fail(source: Location, target: Location) -> None:
            if target.uri.endswith(
                f"samples.parquet/archive_segment={segment:06d}/rows.parquet"
            ):
                raise OSError("made up for the test")
            original_move(source, target)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
            patch.setattr(Location, "move_to", move_or_fail)
            compact(n_files=1)

    put("job", "a", 1.0)
    put("job", "b", 2.0)
    compact()
    put("job", "a", 3.0)
    put("job", "c", 4.0)
    interrupt_compaction_at(2)
    assert archived(root) == [("a", 1.0), ("b", 2.0)]
    for segment in (1, 4):
        interrupt_compaction_at(segment)
        assert archived(root) == [("a", 3.0), ("b", 2.0)]
    assert compact().n_archived["samples"] == 1
    assert archived(root) == [("a", 3.0), ("b", 2.0), ("c", 4.0)]
    assert read_output(root / "archive/samples.parquet").count() == 3


def test_small_segments_with_same_schema_are_merged_after_interruption(
    spark, root, put, compact, monkeypatch
):
    original_move = Location.move_to
    table = archive_table(root / "archive", "samples")

    def move_or_fail(source: Location, target: Location) -> None:
        if source.uri.endswith("samples.parquet/archive_segment=000002/rows.parquet"):
            raise OSError("made up for the test")
        original_move(source, target)

    expected = [("a", 1.0), ("b", 2.0), ("c", 3.0), ("whole", 4)]
    for task_id, value in expected:
        put("job", task_id, value)
        compact()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(Location, "move_to", move_or_fail)
        consolidate_archive(root / "archive")
    assert archived(root) == expected

    command = [
        "compact",
        "--model-output",
        f"{root}/store",
        "--archive",
        f"{root}/archive",
        "--consolidate",
    ]
    assert main(command, spark) == 0
    assert [*table.segments()] == [4, 5] and archived(root) == expected


def test_segment_count_and_write_amplification_stay_bounded_over_many_runs():
    sizes, n_rewritten = {}, 0
    for segment_id in range(1000):
        sizes[segment_id] = 1
        while selected_ids := select_segments_to_compact(
            sizes, max_bytes=256, min_growth=2
        ):
            sizes[segment_id] = sum([sizes.pop(old_id) for old_id in selected_ids])
            n_rewritten += sizes[segment_id]
    assert (
        sorted(sizes.values()) == [8, 32, 64, 128, 256, 256, 256]
        and n_rewritten <= 8 * 1000
    )
