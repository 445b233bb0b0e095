"""End-to-end tests for the release job against a file-based model store."""

import csv
from dataclasses import replace
from itertools import groupby
from pathlib import Path

import pytest

from tests.model_output import DAYS, WINDOW, write_snapshots, write_task
from tests.support import assert_same_rows, day, collect_rows
from trendspark.jobs import release as job
from trendspark.jobs.journal import STEPS
from trendspark.jobs.layout import LATEST
from trendspark.jobs.public_files import publish_public_files
from trendspark.jobs.release import (
    ReleaseRequest,
    read_trends,
    release_inventory,
    run_release,
)
from trendspark.jobs.report import REPORT_TABLES, publish_report, read_report_table
from trendspark.problems import DataValidationError
from trendspark.sources.index_files import IndexFiles
from trendspark.sources.model_store import FileStore
from trendspark.sources.schemas import REVIEW_EXCLUSIONS, VISIT_SNAPSHOTS
from trendspark.sources.sinks import OutputExistsError
from trendspark.sources.snapshot_files import read_snapshots, get_snapshot_path

TRIAL_REQUEST = ReleaseRequest("2025-01-31", WINDOW, day(29), review_report=False)
PRODUCTION_REQUEST = replace(
    TRIAL_REQUEST, overwrite=True, production=True, first_release=True
)
REVIEWED_REQUEST = replace(PRODUCTION_REQUEST, review_report=True)
TRENDS = [
    (geo_value, "Influenza", reference_date, *trend)
    for geo_value, trend in {
        "AA": (1.0, "Growing"),
        "BB": (0.0, "Declining"),
        "US": (0.5, "Not Changing"),
    }.items()
    for reference_date in DAYS
]


@pytest.fixture
def store(tmp_path) -> Path:
    for geo_value, draws in {
        "US": [0.9, 1.1],
        "BB": [0.8, 0.9],
        "AA": [1.1, 1.2],
    }.items():
        write_task(tmp_path / "store", "wednesday", geo_value, draws=draws)
    write_snapshots(tmp_path)
    return tmp_path / "store"


@pytest.fixture
def build(root, store):
    def run(request: ReleaseRequest, **options):
        return run_release(
            request, FileStore(root / "store"), root / "out", today=day(30), **options
        )

    return run


@pytest.fixture
def index(root) -> IndexFiles:
    return IndexFiles(root / "out")


def read_csv_rows(output) -> list[dict]:
    part_files = sorted(Path(output.uri).glob("part-*"))
    return [
        row
        for part in part_files
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def test_production_requires_overwrite():
    with pytest.raises(ValueError, match="needs overwrite"):
        replace(TRIAL_REQUEST, production=True)


@pytest.mark.parametrize("name", ["", "..", "a/b", "latest", "production_index"])
def test_rejects_invalid_or_reserved_release_names(name):
    with pytest.raises(ValueError, match="folder"):
        replace(TRIAL_REQUEST, name=name)


def test_production_release_publishes_all_outputs_before_index(
    build, root, tmp_path, index
):
    # Deliberately invalid Parquet: the job must open only the two snapshots it compares.
    (tmp_path / get_snapshot_path(day(15))).write_text("made up for the test")
    result = build(REVIEWED_REQUEST, snapshots=read_snapshots(root))
    release = result.release

    assert result.finished and not result.problems
    assert sorted(result.steps_run) == sorted(STEPS) and result.steps_run[-1] == "index"
    assert_same_rows(read_trends(release), TRENDS)
    assert [tuple(row.values()) for row in read_csv_rows(release.trends_csv)] == [
        tuple(map(str, row)) for row in TRENDS
    ]
    assert set(
        collect_rows(
            release_inventory(release), "n_metadata", "n_samples", "n_summaries"
        )
    ) == {(1, 4, 14)}
    assert collect_rows(index.read()) == [(day(31), day(29))]

    panels_df = read_report_table(release.report, "panels", ["Influenza"])
    assert collect_rows(panels_df, "geo_value", "n_rt_rows", "n_observed_days") == [
        ("AA", 8, 3),
        ("BB", 8, 3),
        ("US", 4, 3),
    ]
    rt_panel_rows = collect_rows(
        read_report_table(release.report, "rt_panels", ["Influenza"]),
        "panel_geo",
        "geo_value",
    )
    assert [":".join(pair) for pair, _ in groupby(rt_panel_rows)] == [
        "AA:US",
        "AA:AA",
        "BB:US",
        "BB:BB",
        "US:US",
    ]
    for name in REPORT_TABLES:
        published_rows = collect_rows(read_report_table(release.report, name))
        assert published_rows
        assert_same_rows(read_report_table(release.root / LATEST, name), published_rows)


def test_trial_release_does_not_update_latest_report_or_index(build, root):
    assert build(
        replace(TRIAL_REQUEST, review_report=True), snapshots=read_snapshots(root)
    ).finished
    assert [folder.name for folder in (root / "out").children()] == [TRIAL_REQUEST.name]


def test_rebuild_requires_overwrite_and_is_idempotent(build):
    build(TRIAL_REQUEST)
    with pytest.raises(OutputExistsError):
        build(TRIAL_REQUEST)
    rebuilt = build(replace(TRIAL_REQUEST, overwrite=True))
    assert len(rebuilt.steps_run) == len(STEPS)
    assert_same_rows(read_trends(rebuilt.release), TRENDS)


def test_production_requires_existing_index_unless_first_release(build, root):
    with pytest.raises(DataValidationError, match="no production index"):
        build(replace(PRODUCTION_REQUEST, first_release=False))
    assert not (root / "out").exists()


def test_empty_run_selection_publishes_nothing(build, root):
    result = build(replace(PRODUCTION_REQUEST, production_date=day(22)))
    assert "No runs are selected" in result.problems[0] and not result.finished
    assert not (root / "out").exists()


def test_missing_output_blocks_index_update_across_restart(build, store, index):
    write_task(store, "wednesday", "CC", kinds=["summaries"])
    build(PRODUCTION_REQUEST, stop_after="samples")
    result = build(PRODUCTION_REQUEST)
    assert result.problems and index.versions() == []
    assert_same_rows(read_trends(result.release), TRENDS)

    write_task(store, "wednesday", "CC")
    assert build(PRODUCTION_REQUEST).index_version is not None


def test_review_report_requires_snapshots(build, root):
    with pytest.raises(ValueError, match="needs the visit snapshots"):
        build(REVIEWED_REQUEST)
    assert not (root / "out").exists()


def test_validation_problems_block_latest_report_and_public_files(
    build, root, store, index, table
):
    def list_latest_files() -> set[str]:
        return {
            file
            for name in REPORT_TABLES
            for file in read_report_table(root / "out" / LATEST, name).inputFiles()
        }

    build(REVIEWED_REQUEST, snapshots=read_snapshots(root))
    valid_files = list_latest_files()
    previous_week_df = read_snapshots(root, [day(22)])
    assert valid_files

    paused = build(REVIEWED_REQUEST, snapshots=previous_week_df, stop_after="report")
    assert paused.problems == ["There is no snapshot of 2025-01-29"]
    resumed = build(REVIEWED_REQUEST, snapshots=previous_week_df)
    assert (
        resumed.problems
        and list_latest_files() == valid_files
        and len(index.versions()) == 2
    )

    write_task(store, "wednesday", "CC", kinds=["summaries"])
    incomplete = build(REVIEWED_REQUEST, snapshots=read_snapshots(root))
    assert (
        incomplete.problems
        and list_latest_files() == valid_files
        and len(index.versions()) == 2
    )
    with pytest.raises(DataValidationError, match="have no output"):
        publish_public_files(incomplete.release, table(REVIEW_EXCLUSIONS))


def test_strict_build_fails_on_malformed_metadata(build, store, root):
    write_task(store, "thursday", "AA", run_at="2025-01-30T10:00:00+0000")
    # Deliberately truncated JSON. Skipping it would publish the run that it supersedes.
    (store / "thursday/tasks/AA/metadata.json").write_text('{"job_id": "thurs')
    with pytest.raises(DataValidationError, match="thursday/tasks/AA/metadata.json"):
        build(replace(PRODUCTION_REQUEST, strict=True, check_landing=False))
    assert not (root / "out").exists()


def test_resumed_build_runs_each_step_exactly_once(build, store, index):
    steps_run = []
    for step in STEPS:
        assert index.versions() == []
        result = build(PRODUCTION_REQUEST, stop_after=step)
        steps_run += result.steps_run
        # A rerun that arrives mid-build must not leak into the remaining tables.
        write_task(
            store, "thursday", "AA", draws=[0.1], run_at="2025-01-30T10:00:00+0000"
        )
    assert steps_run == list(STEPS) and len(index.versions()) == 1
    assert_same_rows(read_trends(result.release), TRENDS)


def test_failed_write_raises_and_adds_no_index_version(build, store, index):
    # Corrupt the data but leave the footer intact, so the merge fails only during the write.
    samples_path = store / "wednesday/samples/AA.parquet"
    original_bytes = samples_path.read_bytes()
    samples_path.write_bytes(original_bytes[:4] + bytes(60) + original_bytes[64:])
    with pytest.raises(Exception, match="AA.parquet"):
        build(PRODUCTION_REQUEST)
    assert index.versions() == []

    samples_path.write_bytes(original_bytes)
    result = build(PRODUCTION_REQUEST)
    assert result.steps_run == ["samples", "trends", "latest", "index"]
    assert_same_rows(read_trends(result.release), TRENDS)


def test_interrupt_after_index_write_does_not_duplicate_version(
    build, index, monkeypatch
):
    original_advance_index = job.advance_index

    def advance_then_interrupt(*args):
        original_advance_index(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(job, "advance_index", advance_then_interrupt)
        build(PRODUCTION_REQUEST)
    assert build(PRODUCTION_REQUEST).steps_run == ["index"]
    assert len(index.versions()) == 1


def test_strict_report_requires_both_snapshots(build, table):
    release = build(TRIAL_REQUEST, stop_after="summaries").release
    with pytest.raises(DataValidationError, match="no snapshot of 2025-01-22"):
        publish_report(
            release, table(VISIT_SNAPSHOTS, {"report_date": day(29)}), strict=True
        )


def test_public_files_omit_excluded_series_and_replace_previous_files(
    build, store, table
):
    exclusion_rows = [
        ("BB", "Influenza", day(29)),
        ("aa", "Influenza", day(29)),
        ("AA", "Influenza", day(22)),
    ]
    exclusions_df = table(REVIEW_EXCLUSIONS, *exclusion_rows)
    with pytest.raises(DataValidationError, match="not finished"):
        publish_public_files(
            build(TRIAL_REQUEST, stop_after="trends").release, exclusions_df
        )

    release = build(TRIAL_REQUEST).release
    publish_public_files(release, exclusions_df)
    assert len(read_csv_rows(release.job_table("wednesday"))) == len(TRENDS)
    assert [
        row["geo_value"] for row in read_csv_rows(release.unmatched_exclusions)
    ] == ["aa"]
    assert [row["category"] for row in read_csv_rows(release.release_table)] == [
        "",
        "Growing",
        "",
        "Not Changing",
    ]
    assert [
        row["location"]
        for row in read_csv_rows(release.extract("map", day(29), "Influenza"))
    ] == ["AA", "US"]

    for geo_value in ("AA", "BB", "US"):
        write_task(store, "thursday", geo_value, run_at="2025-01-30T10:00:00+0000")
    publish_public_files(
        build(replace(TRIAL_REQUEST, overwrite=True)).release, exclusions_df
    )
    assert [folder.name for folder in release.job_folders()] == ["job_thursday"]
    assert [output.name for output in release.public.children()] == [
        "2025-01-30_Influenza_map_data.csv",
        "2025-01-30_Influenza_timeseries_data.csv",
        "merged_release.csv",
    ]
