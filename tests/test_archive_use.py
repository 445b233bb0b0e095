"""Checking an archive against its store, and building releases from it. All values are made up for the tests."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.model_output import write_file, write_task
from tests.support import assert_same_rows, collect_rows
from trendspark.cli import main
from trendspark.jobs.archive import compact_store
from trendspark.jobs.archive_audit import audit_archive, file_totals
from trendspark.jobs.layout import ReleaseFolder
from trendspark.problems import DataValidationError
from trendspark.sources.archive_store import ArchiveStore
from trendspark.sources.model_store import FileStore
from trendspark.sources.sinks import read_output


@pytest.fixture
def put(tmp_path):
    def write_samples(
        task_id: str, *values, kind: pa.DataType = pa.float64(), **columns
    ) -> Path:
        file = tmp_path / "store/job/samples" / f"{task_id}.parquet"
        write_file(file, pa.table({"value": pa.array(values, kind), **columns}))
        return file

    return write_samples


def rewrite_preserving_stat(file: Path, transform) -> None:
    """Modify a file's contents while deliberately preserving its size and modification time."""
    original_stat = file.stat()
    file.write_bytes(transform(file.read_bytes()))
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert file.stat().st_size == original_stat.st_size


def test_audit_reports_expected_finding_for_each_file(root, tmp_path, put):
    store = FileStore(root / "store")
    archive = root / "archive"
    put("narrow", 1, None, 1, kind=pa.int32())
    put("empty")
    files = {
        task_id: put(task_id, 1, kind=pa.int32())
        for task_id in ("cleared", "changed", "wiped")
    }
    compact_store(store, archive)
    put(
        "wide",
        float("nan"),
        notes=pa.array([[("a", 1)]], pa.map_(pa.string(), pa.int8())),
        archived_from=["own"],
    )
    files["forged"] = put("forged", 1.0, label=["before"])
    write_task(tmp_path / "store", "job", "AA", kinds=())
    write_task(tmp_path / "store", "job", "BB", kinds=())
    compact_store(store, archive)

    files["cleared"].unlink()
    put("changed", 1.0, 2.0)
    put("new", 1.0)
    rewrite_preserving_stat(files["wiped"], lambda content: bytes(len(content)))
    rewrite_preserving_stat(
        files["forged"], lambda content: content.replace(b"before", b"behind")
    )
    rewrite_preserving_stat(
        tmp_path / "store/job/tasks/BB/metadata.json",
        lambda text: text.replace(b"gp", b"rw"),
    )
    sample_findings = [
        ("narrow", "verified", 3, 3),
        ("wide", "verified", 1, 1),
        ("empty", "verified", 0, 0),
        ("cleared", "cleared", None, None),
        ("changed", "changed", None, None),
        ("new", "not_archived", None, None),
        ("wiped", "unreadable", None, 1),
        ("forged", "differs", 1, 1),
    ]
    expected = [
        ("samples", f"job/samples/{task_id}.parquet", *rest)
        for task_id, *rest in sample_findings
    ]
    expected += [("metadata", "job/tasks/AA/metadata.json", "verified", 1, 1)]
    expected += [("metadata", "job/tasks/BB/metadata.json", "differs", 1, 1)]
    assert_same_rows(audit_archive(store, archive), expected)


def test_audit_command_fails_when_archive_is_missing_rows(spark, root, tmp_path, put):
    def run_audit(name: str) -> tuple[int, list[tuple]]:
        exit_code = main(
            [
                "audit",
                *options,
                "--batch-files",
                "1",
                "--save",
                f"{root}/{name}.parquet",
            ],
            spark,
        )
        return exit_code, collect_rows(
            read_output(root / f"{name}.parquet").orderBy("source_path"), "finding"
        )

    options = ["--model-output", f"{root}/store", "--archive", f"{root}/archive"]
    put("a", 1.0, 1.0, 1.0)
    put("b", 2.0)
    assert run_audit("before") == (0, [("not_archived",)] * 2)
    main(["compact", *options], spark)
    for part_file in (tmp_path / "archive/samples.parquet").glob("*/*/part-*"):
        table = pq.ParquetFile(part_file).read()
        pq.write_table(table.group_by(table.column_names).aggregate([]), part_file)
        part_file.with_name(f".{part_file.name}.crc").unlink()
    assert run_audit("after") == (1, [("differs",), ("verified",)])


def test_checksum_ignores_row_order_but_not_duplicates_or_null_position(spark):
    row_a, row_b = (1, None, [[1], []]), (2, 2, None)
    files = {
        "first": [row_a, row_b],
        "reversed": [row_b, row_a],
        "doubled": [row_a, row_a],
        "other doubled": [row_b, row_b],
        "null moved": [(None, 1, [[1], []]), row_b],
        "element moved": [(1, None, [[], [1]]), row_b],
    }
    schema = "archived_from string, `a.b` int, source_path int, lists array<array<int>>"
    df = spark.createDataFrame(
        [(path, *row) for path, file_rows in files.items() for row in file_rows], schema
    )
    checksums = dict(
        collect_rows(file_totals(df, df.schema), "source_path", "checksum")
    )
    assert (
        checksums["first"] == checksums["reversed"]
        and len({*checksums.values()}) == len(files) - 1
    )


def test_release_from_archive_matches_release_from_source_files(spark, root, tmp_path):
    def run_release(name: str, *source_args: str) -> ReleaseFolder:
        options = ["--output-root", f"{root}/releases", "--no-report", "--strict"]
        assert (
            main(
                ["release", name, "2025-01-29", "2025-01-31", *source_args, *options],
                spark,
            )
            == 0
        )
        return ReleaseFolder(root / "releases", name)

    write_task(tmp_path / "store", "old", "AA", run_at="2025-01-22T10:00:00+0000")
    compact_store(FileStore(root / "store"), root / "archive")
    write_task(tmp_path / "store", "first", "AA")
    write_task(tmp_path / "store", "first", "BB", draws=(0.5, 0.5, None))
    write_task(
        tmp_path / "store",
        "rerun",
        "AA",
        draws=(0.9, 1.3),
        run_at="2025-01-30T10:00:00+0000",
    )
    compact_store(FileStore(root / "store"), root / "archive")

    from_store = run_release("a", "--model-output", f"{root}/store")
    from_archive = run_release("b", "--archive", f"{root}/archive")
    for name in ("metadata", "samples", "summaries", "trends"):
        expected_df, actual_df = (
            read_output(getattr(folder, name)) for folder in (from_store, from_archive)
        )
        assert actual_df.dtypes == expected_df.dtypes and not actual_df.isEmpty()
        assert_same_rows(actual_df, expected_df)

    archive = ArchiveStore(root / "archive")
    runs_df = read_output(from_archive.metadata)
    input_files = archive.output("samples", runs_df, root).rows.inputFiles()
    assert input_files and all("archive_segment=000002" in file for file in input_files)
    assert archive.output("samples", runs_df.limit(0), root).rows.isEmpty()


def test_missing_archive_raises_error(root):
    with pytest.raises(DataValidationError, match="no archive"):
        ArchiveStore(root / "archive").metadata()
