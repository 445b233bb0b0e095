"""Tests for streaming jobs. Each delivery restarts the job, so every test also covers checkpoint recovery."""

import uuid
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.model_output import write_file
from tests.support import arrow_table, day, collect_rows
from trendspark.sources.schemas import TABLES
from trendspark.streaming.counts import CurrentCounts, RevisionAlerts
from trendspark.streaming.maintained import read_parquet_stream
from trendspark.streaming.runs import JobReadiness, LatestRuns, LiveTrends, RunSessions


@pytest.fixture
def deliver(root, tmp_path):
    """Provide a helper that writes rows to each job input, runs the job and returns its output table."""

    def run_job(job_class, *rows_per_input: list[dict]):
        for name, rows in zip(job_class.inputs, rows_per_input):
            write_file(
                tmp_path / name / f"{uuid.uuid4()}.parquet",
                arrow_table(rows, TABLES[name]),
            )
        job = job_class(root / "job")
        job.run(
            *[
                read_parquet_stream(root / name, TABLES[name], files_per_batch=1)
                for name in job.inputs
            ]
        )
        return job.read()

    return run_job


def sorted_rows(df, *columns: str) -> list[tuple]:
    return sorted(collect_rows(df, *columns))


def task(job_id: str, run_time: str = "10:00:00", task_id: str = "t") -> dict:
    return {
        "job_id": job_id,
        "task_id": task_id,
        "geo_value": "AA",
        "disease": "RSV",
        "run_at": f"2025-01-29T{run_time}",
    }


def draw(value: float | None) -> dict:
    return {**task("job"), "_variable": "Rt", "reference_date": day(28), "value": value}


def visit_row(report_day: int, value: int | None, geo_value: str = "AA") -> dict:
    key_fields = {
        "geo_value": geo_value,
        "disease": "Influenza",
        "metric": "count_ed_visits",
        "reference_date": day(1),
    }
    return {**key_fields, "report_date": day(report_day), "value": value}


def test_latest_run_survives_late_older_run_and_invalid_timestamps_are_quarantined(
    deliver, spark, root
):
    deliver(LatestRuns, [task("new", "12:00:00"), task("garbled", "noon")])
    runs_df = deliver(LatestRuns, [task("old", "09:00:00"), task("new", "12:00:00")])
    assert collect_rows(runs_df) == [
        ("RSV", "AA", None, "new", "t", datetime(2025, 1, 29, 12), 2)
    ]
    assert collect_rows(
        spark.read.parquet(LatestRuns(root / "job").quarantine.uri), "job_id"
    ) == [("garbled",)]


@pytest.mark.parametrize(
    ("job_class", "rows", "columns", "expected"),
    [
        (LiveTrends, [draw(1.5), draw(None)], ["n_draws", "p_growing"], (6, 0.5)),
        (CurrentCounts, [visit_row(8, 2)], ["visits"], (6,)),
        (RunSessions, [task("a"), task("b")], ["n_tasks"], (2,)),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    deliver, job_class, rows, columns, expected
):
    class CrashAfterWriteJob(job_class):
        def apply_batch(self, batch_df, batch_id):
            super().apply_batch(batch_df, batch_id)
            raise RuntimeError("stopped before the progress was saved")

    deliver(job_class, rows)
    with pytest.raises(StreamingQueryException):
        deliver(CrashAfterWriteJob, rows)
    assert collect_rows(deliver(job_class, rows), *columns) == [expected]


def test_counts_are_summed_within_but_not_across_snapshots(deliver):
    deliver(
        CurrentCounts,
        [visit_row(15, 3), visit_row(15, 1, "BB"), visit_row(15, 7, "CC")],
    )
    counts_df = deliver(
        CurrentCounts, [visit_row(15, 4), visit_row(8, 100), visit_row(22, None, "BB")]
    )
    assert sorted_rows(
        counts_df, "geo_value", "first_report_date", "report_date", "visits"
    ) == [
        ("AA", day(8), day(15), 7),
        ("BB", day(15), day(22), 0),
        ("CC", day(15), day(15), 7),
    ]


def test_alert_from_partial_snapshot_is_retracted(deliver):
    before = [
        visit_row(8, 25),
        visit_row(8, 25, "BB"),
        visit_row(8, 26, "CC"),
        visit_row(8, 4, "DD"),
        visit_row(8, 90, "EE"),
    ]
    after = [
        visit_row(15, 10),
        visit_row(15, 20, "BB"),
        visit_row(15, 21, "CC"),
        visit_row(15, 0, "DD"),
    ]
    assert sorted_rows(
        deliver(RevisionAlerts, before + after), "geo_value", "decrease"
    ) == [("AA", 15), ("BB", 5)]
    assert sorted_rows(
        deliver(RevisionAlerts, [visit_row(15, 16)]), "geo_value", "decrease"
    ) == [("BB", 5)]


def test_late_arriving_task_merges_two_sessions(deliver):
    def summarize_sessions(sessions_df):
        rows = sorted_rows(sessions_df, "min_runat", "max_runat", "n_tasks")
        return [
            (f"{start:%H:%M:%S}", f"{end:%H:%M:%S}", n_tasks)
            for start, end, n_tasks in rows
        ]

    initial_df = deliver(
        RunSessions,
        [task("a", "10:00:00"), task("b", "11:00:00"), task("c", "11:30:01")],
    )
    assert len(summarize_sessions(initial_df)) == 3
    merged_df = deliver(
        RunSessions,
        [task("d", "10:30:00"), task("e", "09:59:00"), task("a", "10:00:00")],
    )
    assert summarize_sessions(merged_df) == [
        ("09:59:00", "11:00:00", 4),
        ("11:30:01", "11:30:01", 1),
    ]


def test_job_is_ready_only_while_every_task_with_metadata_has_both_outputs(deliver):
    task_1 = task("job", task_id="1")
    task_2 = task("job", task_id="2")
    assert collect_rows(deliver(JobReadiness, [], [task_1, task_1, task_2], [])) == [
        ("job", 0, 0, 2, False)
    ]
    assert collect_rows(deliver(JobReadiness, [task_1], [task_1], [task_1])) == [
        ("job", 1, 1, 1, True)
    ]
    assert collect_rows(deliver(JobReadiness, [task_1, task_2], [], [])) == [
        ("job", 2, 1, 0, False)
    ]
