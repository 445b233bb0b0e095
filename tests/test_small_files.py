"""Stores with so many small files that tasks open them. All values are made up for the tests."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from tests.model_output import write_file
from tests.support import assert_same_rows, day, collect_rows
from trendspark.jobs.archive import compact_store, consolidate_archive
from trendspark.jobs.archive_audit import audit_archive
from trendspark.jobs.layout import ReleaseFolder
from trendspark.jobs.merge import merge_output
from trendspark.settings import MAX_SCANNED_FILES
from trendspark.sources import file_tasks
from trendspark.sources.archive_store import ArchiveStore
from trendspark.sources.archive_table import ARCHIVED_FROM_COL, archive_table
from trendspark.sources.manifest import BatchSize, FileManifest
from trendspark.sources.model_store import FileStore
from trendspark.sources.sinks import read_output

DRAW = {
    "geo_value": "AA",
    "disease": "RSV",
    "reference_date": day(28),
    "_variable": "Rt",
}
TASKS = [f"task {i:03d}%é" for i in range(240)]
ROWS = [(task_id, value) for i, task_id in enumerate(TASKS) for value in (i, i, None)]


@pytest.fixture
def land(tmp_path, root, configure):
    """Provide a function that writes task files (every third with integer values) and returns the store."""
    configure({"spark.sql.files.maxPartitionBytes": "16m"})

    def write_samples(task_ids=TASKS) -> FileStore:
        for task_id in task_ids:
            task_index = TASKS.index(task_id)
            value = float(task_index) if task_index % 3 else task_index
            samples = pa.Table.from_pylist(
                [{**DRAW, "value": draw} for draw in (value, value, None)]
            )
            write_file(tmp_path / f"store/job/samples/{task_id}.parquet", samples)
        return FileStore(root / "store")

    return write_samples


@pytest.fixture
def scanned_paths(monkeypatch) -> list[int]:
    """Record the number of paths passed to each DataFrameReader.parquet call."""
    original_parquet = DataFrameReader.parquet
    path_counts = []

    def spy_parquet(reader, *paths):
        path_counts.append(len(paths))
        return original_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", spy_parquet)
    return path_counts


def origins_by_part(tmp_path: Path) -> list[list[str]]:
    part_files = (tmp_path / "archive/samples.parquet").glob("*/rows.parquet/part-*")
    return [
        source_paths
        for part in part_files
        if (source_paths := pq.read_table(part)[ARCHIVED_FROM_COL].to_pylist())
    ]


def test_compacts_small_files_into_one_sorted_part_file(
    land, root, tmp_path, scanned_paths
):
    assert compact_store(land(), root / "archive").n_archived["samples"] == len(TASKS)
    (source_paths,) = origins_by_part(tmp_path)
    assert source_paths == sorted(source_paths) and max(scanned_paths) == 1
    assert_same_rows(
        read_output(root / "archive/samples.parquet")["task_id", "value"], ROWS
    )


@pytest.mark.parametrize(
    "extra",
    [{}, {"fit": [{"n": 4}], "at": [datetime(2025, 1, 2)]}],
    ids=["plain", "nested"],
)
def test_direct_reads_match_spark_reader(spark, root, tmp_path, configure, extra):
    columns_by_task = {
        "a": {
            "value": pa.array([0.1, None], pa.float32()),
            "Engine": pa.array(["v1", None]).dictionary_encode(),
        },
        "b": {
            "engine": pa.array(["語"], pa.large_string()),
            "value": [2**60 + 1],
            "n.iter": pa.array([200], "uint8"),
        },
        "c": {
            "value": [1.5],
            "task_id": ["stored"],
            ARCHIVED_FROM_COL: ["elsewhere"],
            "uri": [True],
        },
        "d": {"value": pa.array([], pa.float64())},
        "e": {"value": [2.5], **extra},
    }
    for task_id, columns in columns_by_task.items():
        write_file(tmp_path / f"store/job/samples/{task_id}.parquet", pa.table(columns))
    configure({"spark.sql.parquet.datetimeRebaseModeInWrite": "LEGACY"})
    spark.sql("SELECT DATE '1000-01-01' AS reference_date").write.parquet(
        f"{root}/store/job/samples/f.parquet"
    )
    for name, limit in {"scanned": 100, "opened": 0}.items():
        configure(
            {
                "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
                MAX_SCANNED_FILES.key: limit,
            }
        )
        assert compact_store(FileStore(root / "store"), root / name).problems == []
    scanned_df, direct_df = (
        archive_table(root / name, "samples").read() for name in ("scanned", "opened")
    )
    assert direct_df.schema == scanned_df.schema and len(collect_rows(direct_df)) == 6
    assert_same_rows(direct_df, scanned_df)


def test_audit_bypasses_spark_reader_for_small_files(land, root, scanned_paths):
    store = land()
    compact_store(store, root / "archive")
    scanned_paths.clear()
    findings_df = audit_archive(store, root / "archive")
    assert collect_rows(findings_df, "finding", "n_stored_rows", "n_archived_rows") == [
        ("verified", 3, 3)
    ] * len(TASKS)
    assert max(scanned_paths) == 1


def test_consolidates_interleaved_segments_into_one_sorted_part_file(
    land, root, tmp_path
):
    for task_ids in (TASKS[::2], TASKS[1::2]):
        compact_store(land(task_ids), root / "archive")
    assert consolidate_archive(root / "archive", min_growth=1.5)["samples"] == 1
    (source_paths,) = origins_by_part(tmp_path)
    assert source_paths == sorted(source_paths)
    assert_same_rows(
        archive_table(root / "archive", "samples").read()["task_id", "value"], ROWS
    )


@pytest.fixture
def runs(table):
    return table(
        "job_id string, task_id string", *[("job", task_id) for task_id in TASKS]
    )


def test_release_reads_few_part_files_from_compacted_archive(land, root, runs):
    compact_store(land(), root / "archive")
    samples_df = ArchiveStore(root / "archive").output("samples", runs, root).rows
    assert len(samples_df.inputFiles()) <= 2
    assert_same_rows(samples_df["task_id", "value"], ROWS)


def test_interrupted_merge_resumes_from_failed_batch(
    land, root, runs, scanned_paths, monkeypatch
):
    store = FileStore(land().root, batch_size=BatchSize(n_files=120))
    release = ReleaseFolder(root, "release")
    read_batch = FileManifest.rows
    attempted_batches = []

    def fail_second_batch_once(manifest, batch, labels):
        attempted_batches.append(batch)
        if attempted_batches == [0, 1]:
            raise OSError("made up for the test")
        return read_batch(manifest, batch, labels)

    monkeypatch.setattr(FileManifest, "rows", fail_second_batch_once)
    with pytest.raises(OSError, match="made up"):
        merge_output(store, "samples", runs, release)
    assert merge_output(store, "samples", runs, release) == []
    assert attempted_batches == [0, 1, 1] and max(scanned_paths) == 1
    assert_same_rows(read_output(release.samples)["task_id", "value"], ROWS)


def test_small_file_merge_clusters_rows_by_task(land, root, runs, scanned_paths):
    release = ReleaseFolder(root, "release")
    assert (
        merge_output(land(), "samples", runs, release, strict=True, cluster=True) == []
    )
    task_ids_by_part = [
        pq.read_table(part)["task_id"].to_pylist()
        for part in Path(release.samples.uri).glob("part-*")
    ]
    assert [*filter(None, task_ids_by_part)] == [
        [task_id for task_id, _ in ROWS]
    ] and max(scanned_paths) == 1


def read_task_packed_parts(release: ReleaseFolder) -> list[pa.Table]:
    """Read the non-empty part files of the merged samples, asserting that they bypassed Spark's writer."""
    parts = [
        part
        for path in Path(release.samples.uri).glob("part-*")
        if (part := pq.ParquetFile(path)).num_row_groups
    ]
    assert all(part.metadata.created_by.startswith("parquet-cpp") for part in parts)
    assert {part.metadata.row_group(0).column(0).compression for part in parts} == {
        "ZSTD"
    }
    assert {part.schema_arrow.field("task_id").type for part in parts} == {pa.string()}
    return [part.read() for part in parts]


@pytest.mark.parametrize("is_settled", [True, False])
def test_merge_copies_archived_tasks_as_row_ranges(
    land, root, tmp_path, table, monkeypatch, is_settled
):
    archive = root / "archive +%é"
    release = ReleaseFolder(root, "release")
    compact_store(land(), archive)
    rerun_samples = pa.Table.from_pylist([{**DRAW, "value": 7, "engine": "v2"}])
    write_file(tmp_path / f"store/job/samples/{TASKS[0]}.parquet", rerun_samples)
    if not is_settled:
        monkeypatch.setattr(
            "trendspark.sources.archive_table.ArchiveTable._settle", lambda _: None
        )
    compact_store(land([]), archive)
    runs_df = table(
        "job_id string, task_id string",
        *[("job", task_id) for task_id in [*TASKS[::2], TASKS[2]]],
    )
    assert (
        merge_output(
            ArchiveStore(archive),
            "samples",
            runs_df,
            release,
            strict=True,
            cluster=True,
        )
        == []
    )
    unchanged_rows = [
        (task_id, value, None) for task_id, value in ROWS if task_id in TASKS[2::2]
    ]
    assert_same_rows(
        read_output(release.samples)["task_id", "value", "engine"],
        [(TASKS[0], 7, "v2"), *unchanged_rows],
    )
    task_ids_by_part = sorted(
        part["task_id"].to_pylist() for part in read_task_packed_parts(release)
    )
    assert task_ids_by_part == [TASKS[:1], [task_id for task_id, *_ in unchanged_rows]]


def test_range_copy_spans_batches_and_row_groups_without_unused_dictionary_values(
    tmp_path,
):
    row_ids = range(130_000)
    source_table = pa.table(
        {"n": row_ids, "text": [f"text {n}" if n % 7 else None for n in row_ids]}
    )
    pq.write_table(source_table, tmp_path / "whole.parquet", row_group_size=30_000)
    ranges = [[129_999, 130_000], [0, 1], [1, 5], [19_990, 30_010], [59_000, 60_000]]
    schema = file_tasks.to_dictionary_schema(source_table.schema)
    rows = file_tasks.read_ranges(schema, f"{tmp_path}/whole.parquet", ranges)
    file_tasks.write_part(rows, schema, 3, str(tmp_path), str(tmp_path), "copy")
    (copy_path,) = tmp_path.glob("part-*")
    expected = source_table.take(
        [n for start, end in sorted(ranges) for n in range(start, end)]
    )
    assert pq.read_table(copy_path) == expected
    dictionary_values = (
        pq.read_table(copy_path, read_dictionary=["text"])["text"]
        .combine_chunks()
        .dictionary
    )
    assert len(dictionary_values) == len(expected["text"].drop_null())


def test_merge_resumed_after_write_compacts_every_batch_in_tasks(
    land, root, runs, monkeypatch
):
    store = FileStore(land().root, batch_size=BatchSize(n_files=120))
    release = ReleaseFolder(root, "release")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileManifest, "check", lambda _, batch, written: 1 / (1 - batch))
        merge_output(store, "samples", runs, release)
    assert merge_output(store, "samples", runs, release) == []
    assert [len(part) for part in read_task_packed_parts(release)] == [360, 360]
    assert_same_rows(read_output(release.samples)["task_id", "value"], ROWS)
