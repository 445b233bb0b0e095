"""Tests that incremental jobs produce the same results as a single full run."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows, day, collect_rows
from trendspark.jobs import backfill
from trendspark.jobs.history import SnapshotHistory
from trendspark.jobs.layout import LATEST, ReleaseFolder
from trendspark.jobs.patch import PatchableTrends
from trendspark.jobs.portal import load_releases, portal_table
from trendspark.jobs.report import RT_REVIEW, publish_rt_review, read_report_table
from trendspark.operators import revisions
from trendspark.operators.publication import build_portal_rows
from trendspark.operators.review import rt_review_rows
from trendspark.operators.runs import get_latest_weekly_runs
from trendspark.operators.snapshots import get_snapshot_dates, filter_snapshot
from trendspark.operators.trends import growth_counts
from trendspark.plans import releases_sql, visits_sql
from trendspark.problems import DataValidationError
from trendspark.sources.schemas import TASK_SAMPLES
from trendspark.sources.tables import TableReader
from trendspark.vocabulary import DISEASES


@pytest.fixture
def tables(spark, odd_data) -> TableReader:
    return TableReader(spark, odd_data)


def test_backfill_resumes_and_rebuild_rewrites_only_requested_releases(
    tables, root, odd_data, monkeypatch
):
    latest_runs = get_latest_weekly_runs(tables.metadata)
    original_growth_by_release = backfill.growth_by_release

    def fail_after_first_call(*args):
        monkeypatch.setattr(backfill, "growth_by_release", lambda *_: 1 / 0)
        return original_growth_by_release(*args)

    monkeypatch.setattr(backfill, "growth_by_release", fail_after_first_call)
    with pytest.raises(ZeroDivisionError):
        backfill.backfill(latest_runs, tables.samples, root, releases_per_pass=2)
    monkeypatch.undo()
    assert backfill.backfill(latest_runs, tables.samples, root) == [
        "20250122",
        "20250129",
    ]

    files_before = set(backfill.read_backfill(root).inputFiles())
    assert backfill.backfill(
        latest_runs, tables.samples, root, [day(22)], rebuild=True
    ) == ["20250122"]
    assert all(
        "20250122" in file
        for file in files_before ^ set(backfill.read_backfill(root).inputFiles())
    )
    assert_matches_sql(
        backfill.read_backfill(root), releases_sql.BACKFILL_RELEASES, odd_data
    )


@pytest.mark.parametrize("rebuild_again", [False, True])
def test_rebuild_interrupted_between_tables_resumes_incomplete_releases(
    tables, root, monkeypatch, rebuild_again
):
    latest_runs = get_latest_weekly_runs(tables.metadata)
    original_install = backfill.install
    backfill.backfill(latest_runs.filter("geo_value = 'AA'"), tables.samples, root)

    def install_with_interrupt(staging, target):
        if target.uri == ReleaseFolder(root, "20250122").trends.uri:
            raise KeyboardInterrupt
        original_install(staging, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(backfill, "install", install_with_interrupt)
        backfill.backfill(latest_runs, tables.samples, root, rebuild=True)
    assert not any(
        "20250122" in file for file in backfill.read_backfill(root).inputFiles()
    )
    assert backfill.backfill(
        latest_runs, tables.samples, root, rebuild=rebuild_again
    ) == ["20250122", "20250129"]
    assert_matches_sql(
        backfill.read_backfill(root), releases_sql.BACKFILL_RELEASES, tables.folder.uri
    )


def test_rebuild_of_different_releases_is_not_treated_as_resume(
    tables, root, monkeypatch
):
    latest_runs = get_latest_weekly_runs(tables.metadata)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(backfill, "growth_by_release", lambda *_: 1 / 0)
        backfill.backfill(latest_runs, tables.samples, root, [day(22)], rebuild=True)
    assert backfill.backfill(latest_runs, tables.samples, root, [day(29)]) == [
        "20250129"
    ]
    rebuilt_releases = backfill.backfill(
        latest_runs, tables.samples, root, [day(22), day(29)], rebuild=True
    )
    assert rebuilt_releases == ["20250122", "20250129"]


def test_backfill_and_patch_push_down_job_id_filter(tables, root, monkeypatch, capsys):
    def growth_counts_with_explain(samples, keys):
        samples.explain("formatted")
        return growth_counts(samples, keys)

    def get_scanned_job_ids() -> list[str]:
        return re.findall(r"In\(job_id, \[(.*?)\]\)", capsys.readouterr().out)[
            -1
        ].split(",")

    monkeypatch.setattr(
        "trendspark.operators.trends.growth_counts", growth_counts_with_explain
    )
    monkeypatch.setattr(
        "trendspark.jobs.patch.growth_counts", growth_counts_with_explain
    )
    tasks = tables.metadata.filter(F.col("disease").isin(*DISEASES))
    initial_runs, reruns = (
        tasks.filter(F.col("job_id").endswith(suffix)) for suffix in ("-a", "-c")
    )
    backfill.backfill(initial_runs, tables.samples, root, [day(22)])
    assert sorted(get_scanned_job_ids()) == ["COV-2025-01-22-a", "Inf-2025-01-22-a"]

    trends = PatchableTrends(root / "patched")
    for runs in (
        initial_runs,
        initial_runs.union(reruns.withColumn("run_at", F.lit("2025-02-05T10:00:00Z"))),
    ):
        trends.update(
            get_latest_weekly_runs(runs).filter(F.col("production_date") == day(29)),
            tables.samples,
        )
    assert sorted(get_scanned_job_ids()) == ["COV-2025-01-29-c", "Inf-2025-01-29-c"]


def test_patch_recomputes_only_changed_series_and_recovers_from_failure(table, root):
    def make_runs(**job_id_by_geo):
        rows = [
            (job_id, geo, geo, "Influenza") for geo, job_id in job_id_by_geo.items()
        ]
        return table(
            "job_id string, task_id string, geo_value string, disease string", *rows
        )

    def make_samples(job_id: str, value: float):
        base_row = {
            "job_id": job_id,
            "_variable": "Rt",
            "reference_date": day(28),
            "value": value,
        }
        return table(
            TASK_SAMPLES,
            *[{**base_row, "task_id": geo} for geo in ("AA", "BB", "CC", "DD")]
        )

    def read_published_rows():
        return sorted(collect_rows(trends.trends(), "geo_value", "p_growing", "change"))

    trends = PatchableTrends(root)
    trends.update(
        make_runs(AA="first", BB="first", DD="first"), make_samples("first", 0.5)
    )
    initial_rows = read_published_rows()
    updated_runs = make_runs(AA="first", BB="rerun", CC="rerun")

    failing_samples = make_samples("rerun", 2.0).withColumn(
        "value", F.raise_error("the update fails").cast("double")
    )
    with pytest.raises(Exception, match="the update fails"):
        trends.update(updated_runs, failing_samples)
    assert read_published_rows() == initial_rows

    # The input has no draws for the unchanged series, so it cannot be recomputed.
    trends.update(updated_runs, make_samples("rerun", 2.0))
    assert read_published_rows() == [
        ("AA", 0.0, "kept"),
        ("BB", 1.0, "replaced"),
        ("CC", 1.0, "added"),
    ]
    trends.update(updated_runs, table(TASK_SAMPLES))
    assert read_published_rows() == [
        ("AA", 0.0, "kept"),
        ("BB", 1.0, "kept"),
        ("CC", 1.0, "kept"),
    ]


def test_portal_load_resumes_from_first_unloaded_release(tables, root, odd_data):
    rows_df = build_portal_rows(
        get_latest_weekly_runs(tables.metadata), tables.summaries, tables.exclusions
    )
    assert load_releases(
        portal_table(root), rows_df.filter(F.col("production_date") <= day(15))
    ) == [day(3), day(15)]
    assert load_releases(portal_table(root), rows_df) == [day(22), day(29)]
    assert load_releases(portal_table(root), rows_df) == []
    assert_matches_sql(
        portal_table(root).read(), releases_sql.UPSERT_PRODUCTION_DATABASE, odd_data
    )


def test_portal_load_does_not_overwrite_newer_release(tables, root, caplog):
    rows_df = build_portal_rows(
        get_latest_weekly_runs(tables.metadata), tables.summaries, tables.exclusions
    )
    load_releases(
        portal_table(root), rows_df.filter(F.col("production_date") == day(29))
    )
    assert load_releases(portal_table(root), rows_df) == []
    assert "a later one is already loaded" in caplog.text


def test_incrementally_merged_history_reconstructs_every_snapshot(
    tables, root, odd_data
):
    history = SnapshotHistory(root)
    dates = get_snapshot_dates(tables.snapshots)
    for report_date in dates:
        assert history.merge(
            filter_snapshot(tables.snapshots, report_date), report_date
        )
    assert not history.merge(filter_snapshot(tables.snapshots, dates[-1]), dates[-1])
    history.catch_up(tables.snapshots)

    assert_matches_sql(history.read(), visits_sql.SNAPSHOT_VALUE_HISTORY, odd_data)
    for report_date in dates:
        snapshot_df = filter_snapshot(tables.snapshots, report_date).fillna(
            0, ["value"]
        )
        expected_df = snapshot_df.groupBy(*revisions.CELL_KEY).sum("value")
        assert_same_rows(revisions.as_of(history.read(), report_date), expected_df)


def test_late_snapshot_requires_full_rebuild(tables, root, odd_data):
    history = SnapshotHistory(root)
    history.catch_up(tables.snapshots.filter(F.col("report_date") != day(22)))
    with pytest.raises(DataValidationError, match="2025-01-22"):
        history.merge(filter_snapshot(tables.snapshots, day(22)), day(22))
    with pytest.raises(DataValidationError, match="a rebuild needs"):
        history.catch_up(filter_snapshot(tables.snapshots, day(22)))
    history.catch_up(tables.snapshots)
    assert_matches_sql(history.read(), visits_sql.SNAPSHOT_VALUE_HISTORY, odd_data)


def test_latest_review_is_replaced_per_disease_only_with_overwrite(
    tables, root, caplog
):
    def read_review_weeks(folder):
        return set(
            collect_rows(
                read_report_table(folder, RT_REVIEW), "disease", "production_date"
            )
        )

    review_df = rt_review_rows(
        get_latest_weekly_runs(tables.metadata), tables.summaries
    )
    publish_rt_review(review_df, root, day(22), ["Influenza"], overwrite=True)
    assert publish_rt_review(
        review_df, root, day(15), DISEASES, overwrite=False
    ).refused == ["Influenza"]
    assert "overwriting is not allowed" in caplog.text
    assert (
        publish_rt_review(review_df, root, day(100), DISEASES, overwrite=True).written
        == {}
    )
    assert read_review_weeks(root / LATEST) == {
        ("Influenza", day(22)),
        ("COVID-19", day(15)),
    }
    assert read_review_weeks(ReleaseFolder(root, "20250122").report) == {
        ("Influenza", day(22))
    }
    assert read_review_weeks(ReleaseFolder(root, "20250115").report) == {
        (disease, day(15)) for disease in DISEASES
    }
