"""Tests for reconciling releases against the source store they were merged from."""

import os

import pyarrow.parquet as pq
import pytest

from tests.model_output import write_file, write_task
from tests.support import assert_same_rows, collect_rows
from trendspark.cli import main
from trendspark.jobs.layout import ReleaseFolder
from trendspark.jobs.merge import merge_output, publish_runs
from trendspark.jobs.provenance import list_releases, trace_sources
from trendspark.problems import DataValidationError
from trendspark.sources.model_store import FileStore


@pytest.fixture
def store(root) -> FileStore:
    return FileStore(root / "store")


@pytest.fixture
def build(root, store, table):
    def build_release(
        name: str, *task_ids: str, kinds=("samples", "summaries")
    ) -> ReleaseFolder:
        release = ReleaseFolder(root / "releases", name)
        runs = table(
            "job_id string, task_id string", *[("job", task_id) for task_id in task_ids]
        )
        runs = publish_runs(runs, release, overwrite=True)
        for kind in kinds:
            merge_output(store, kind, runs, release, overwrite=True)
        return release

    return build_release


def test_trace_distinguishes_all_source_file_statuses(tmp_path, store, build):
    samples_dir = tmp_path / "store/job/samples"
    files = {
        name: samples_dir / f"{name}.parquet"
        for name in ("kept", "touched", "gone", "cut", "mended")
    }
    for task_id in files:
        write_task(tmp_path / "store", "job", task_id)
    draws = pq.read_table(files["kept"])
    write_file(samples_dir / "parts.parquet/one.parquet", draws)
    for task_id in ("cut", "mended"):
        # Deliberately corrupted for the test.
        files[task_id].write_bytes(files[task_id].read_bytes()[:50])
    release = build("week", *files, "parts", "late", "never", "kept")

    os.utime(files["touched"], (0, 0))
    files["gone"].unlink()
    for path in (
        "mended.parquet",
        "late.parquet",
        "parts.parquet/two.parquet",
        "unselected.parquet",
    ):
        write_file(samples_dir / path, draws)

    trace_df = trace_sources([release], store).select(
        "kind", "task_id", "finding", "n_merged_rows"
    )
    merged_findings = {
        "kept": "current",
        "touched": "changed",
        "parts": "changed",
        "gone": "cleared",
    }
    unmerged_findings = {
        "cut": "unreadable",
        "mended": "landed_late",
        "late": "landed_late",
        "never": "missing",
    }
    expected = [
        *[
            ("samples", task_id, finding, len(draws))
            for task_id, finding in merged_findings.items()
        ],
        *[
            ("samples", task_id, finding, 0)
            for task_id, finding in unmerged_findings.items()
        ],
        *[("summaries", task_id, "current", 14) for task_id in files],
        *[
            ("summaries", task_id, "missing", 0)
            for task_id in ("parts", "late", "never")
        ],
    ]
    assert_same_rows(trace_df, expected)


def test_shared_source_file_is_traced_independently_per_release(
    spark, root, tmp_path, store, build
):
    def run_trace(*names: str) -> int:
        path_args = [
            "--output-root",
            f"{root}/releases",
            "--model-output",
            store.root.uri,
        ]
        return main(
            ["trace", *names, *path_args, "--save", f"{root}/traced-{len(names)}.csv"],
            spark,
        )

    write_task(tmp_path / "store", "job", "AA")
    build("a+b 50% é [x]", "AA")
    write_task(
        tmp_path / "store", "job", "AA", draws=(0.5, 0.6, 0.7), kinds=["samples"]
    )
    build("rebuilt", "AA")
    trace_df = trace_sources(list_releases(root / "releases"), store).filter(
        "kind = 'samples'"
    )
    expected = [("a+b 50% é [x]", "changed", 4), ("rebuilt", "current", 6)]
    assert_same_rows(trace_df.select("release", "finding", "n_merged_rows"), expected)
    assert (run_trace(), run_trace("rebuilt"), run_trace("rebuilt", "misspelled")) == (
        1,
        0,
        1,
    )


def test_trace_logs_incomplete_releases_and_rejects_invalid_inputs(
    root, tmp_path, store, build, caplog
):
    incomplete_release = build("unfinished", "AA", kinds=[])
    with pytest.raises(DataValidationError, match="no store"):
        trace_sources([incomplete_release], store)
    write_task(tmp_path / "store", "job", "AA")
    assert (
        collect_rows(trace_sources([incomplete_release], store)) == []
        and "such as unfinished" in caplog.text
    )
    with pytest.raises(ValueError, match="different names"):
        trace_sources([incomplete_release, incomplete_release], store)
