"""Failed or concurrent releases must leave the report and the index complete and consistent."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest

from tests.model_output import WINDOW, write_snapshots, write_task
from tests.support import day, collect_rows
from trendspark.cli import main
from trendspark.jobs import report
from trendspark.jobs.layout import LATEST, ReleaseFolder, report_table
from trendspark.jobs.production_index import advance_index
from trendspark.jobs.release import ReleaseRequest, run_release
from trendspark.jobs.report import (
    REPORT_TABLES,
    PublishedReport,
    promote_report,
    publish_report,
)
from trendspark.sources.index_files import IndexFiles
from trendspark.sources.locations import Location
from trendspark.sources.model_store import FileStore
from trendspark.sources.pointer import VersionedPointer
from trendspark.sources.schemas import PRODUCTION_INDEX, VISIT_SNAPSHOTS
from trendspark.sources.sinks import OutputExistsError, publish, publishing
from trendspark.sources.snapshot_files import read_snapshots
from trendspark.vocabulary import DISEASES


@pytest.fixture
def advance(table, root):
    """Return a function that adds the weekly index row for a model run on a given day in January."""

    def add_index_row(day_of_month: int, **options) -> Location:
        runs_df = table("run_at timestamp", (WINDOW.start.replace(day=day_of_month),))
        return advance_index(IndexFiles(root), runs_df, day(day_of_month), **options)

    return add_index_row


def lines(*days_of_month: int) -> list[tuple]:
    return [
        (day(day_of_month) + timedelta(days=2), day(day_of_month))
        for day_of_month in days_of_month
    ]


@pytest.fixture
def review(root, table, monkeypatch):
    """Return a function that publishes and promotes a January report whose stub tables hold only the report day."""

    def write_stub_tables(inputs, runs, folder, diseases):
        for name, disease in (
            (name, disease) for name in REPORT_TABLES for disease in diseases
        ):
            with publishing(report_table(folder, name, disease)) as staging_dir:
                (staging_dir / "day").write_bytes(bytes([inputs.report_date.day]))

    def publish_and_promote(day_of_month: int) -> list[str]:
        release = ReleaseFolder(root, f"week {day_of_month}")
        for output in (release.metadata, release.summaries):
            if not output.exists():
                publish(table("report_date date", (day(day_of_month),)), output)
        publish_report(
            release, table(VISIT_SNAPSHOTS), day(day_of_month), overwrite=True
        )
        return promote_report(release)

    monkeypatch.setattr(report, "_write_tables", write_stub_tables)
    return publish_and_promote


def read_published_days(root: Location) -> set[int]:
    latest = PublishedReport(root / LATEST)
    folders = [
        latest.folder / latest.entries[disease]["folder"] for disease in DISEASES
    ]
    return {
        (folder / f"{name}.parquet/day").read_bytes()[0]
        for folder in folders
        for name in REPORT_TABLES
    }


def test_latest_report_stays_consistent_after_any_write_failure(
    root, review, monkeypatch
):
    review(22)
    real_move = Location.move_to
    for max_moves in count():
        moves = count()
        with monkeypatch.context() as patch:
            patch.setattr(
                Location,
                "move_to",
                lambda *paths: real_move(*paths) if next(moves) < max_moves else 1 / 0,
            )
            try:
                review(29)
                break
            except ZeroDivisionError:
                assert read_published_days(root) == {22}
    assert read_published_days(root) == {29} and max_moves > len(REPORT_TABLES) * len(
        DISEASES
    )


def test_older_release_replaces_newer_only_when_promoted_manually(
    spark, root, review, caplog
):
    assert review(29) == list(DISEASES)
    assert (
        review(22) == []
        and read_published_days(root) == {29}
        and "stays that of week 29" in caplog.text
    )
    assert main(["promote", "week 22", "--output-root", root.uri], spark) == 0
    assert read_published_days(root) == {22}


def test_non_production_rebuild_does_not_affect_latest_report_readers(root, tmp_path):
    def build(production: bool) -> ReleaseFolder:
        request = ReleaseRequest(
            "friday", WINDOW, overwrite=True, production=production, first_release=True
        )
        return run_release(
            request, FileStore(root / "store"), root / "out", read_snapshots(root)
        ).release

    write_snapshots(tmp_path)
    write_task(tmp_path / "store", "wednesday", "AA")
    build(production=True)
    pre_rebuild_df = PublishedReport(root / "out" / LATEST).table("runs")
    write_task(tmp_path / "store", "thursday", "AA", run_at="2025-01-30T10:00:00+0000")
    release = build(production=False)

    dfs = [
        pre_rebuild_df,
        *(
            PublishedReport(path).table("runs")
            for path in (release.root / LATEST, release.report)
        ),
    ]
    expected = [
        [(job_id, day(28))] for job_id in ("wednesday", "wednesday", "thursday")
    ]
    assert [
        collect_rows(runs_df, "job_id", "last_rt_date") for runs_df in dfs
    ] == expected


def test_concurrent_pointer_updates_are_not_lost(root):
    pointer = VersionedPointer(root / "pointer")
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda key: pointer.update(lambda state: state | {key: len(state)}),
                "abcdefghijkl",
            )
        )
    assert (
        sorted(pointer.read().values()) == list(range(12))
        and pointer.versions.newest() == 12
    )


def test_first_rename_wins_when_both_pass_the_existence_check(
    root, tmp_path, monkeypatch
):
    def move_unchecked(source: Location, target: Location) -> None:
        assert source._file_system.rename(source._path, target._path)

    def stage_and_claim(file_name: str) -> None:
        with root.staging() as staging_dir:
            (staging_dir / file_name).touch()
            staging_dir.claim(root / "place")

    monkeypatch.setattr(Location, "move_to", move_unchecked)
    stage_and_claim("first")
    with pytest.raises(FileExistsError):
        stage_and_claim("second")
    assert [file.name for file in tmp_path.glob("*/[!.]*")] == ["first"]


def test_concurrent_updates_from_same_index_version_keep_all_rows(root, advance):
    index = IndexFiles(root)
    advance(1)
    initial_head = index.head()
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda day_of_month: advance(day_of_month, seen=initial_head),
                (29, 8, 22, 15),
            )
        )
    assert collect_rows(index.read()) == lines(1, 8, 15, 22, 29)
    assert [index.read(version).count() for version in index.versions()] == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_compare_and_swap_with_stale_head_adds_no_version(root, table, advance):
    index = IndexFiles(root)
    stale_head = index.head()
    advance(22, version_name="first")
    assert (
        index.swap(stale_head, table(PRODUCTION_INDEX)) is None
        and len(index.versions()) == 1
    )
    with pytest.raises(OutputExistsError):
        index.add(table(PRODUCTION_INDEX), "first")


@pytest.mark.parametrize("restart_first", [False, True])
def test_writer_crash_after_claiming_slot_does_not_block_later_writes(
    root, advance, monkeypatch, restart_first
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(IndexFiles, "_bring_into_view", lambda *_: 1 / 0)
        advance(22, version_name="stopped")
    index = IndexFiles(root)
    assert collect_rows(index.read()) == []
    for day_of_month, name in sorted(
        [(22, "stopped"), (29, "other")], reverse=not restart_first
    ):
        advance(day_of_month, version_name=name)
    assert collect_rows(index.read()) == lines(22, 29) and len(index.versions()) == 2


def test_version_order_is_preserved_when_modification_times_are_reset(root, advance):
    for version in (advance(22, version_name="z"), advance(29, version_name="a")):
        os.utime(Path(version.uri, "_SUCCESS"), (1, 1))
    assert collect_rows(IndexFiles(root).read()) == lines(22, 29)
