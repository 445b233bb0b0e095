from datetime import datetime, timedelta, timezone

import pytest

from tests.support import day, collect_rows
from trendspark.operators import runs
from trendspark.problems import DataValidationError
from trendspark.settings import MAX_LISTED_JOBS
from trendspark.sources.schemas import TASK_METADATA

MORNING_WINDOW = runs.RunWindow(datetime(2025, 1, 29, 8), datetime(2025, 1, 29, 12))


def task(job_id: str, run_time: str, **overrides) -> dict:
    defaults = {
        "task_id": "t",
        "geo_value": "AA",
        "disease": "Influenza",
        "created_at": datetime(2025, 1, 29, 12),
    }
    dates = {"production_date": day(29), "report_date": day(29)}
    return {
        **defaults,
        **dates,
        "job_id": job_id,
        "run_at": f"2025-01-29T{run_time}",
        **overrides,
    }


def jobs(df) -> list[str]:
    return sorted(job_id for (job_id,) in collect_rows(df, "job_id"))


def test_window_bounds_are_inclusive(table):
    in_window_rows = [
        task("a", "08:00:00+0000"),
        task("b", "07:00:00-05:00"),
        task("c", "12:00:00Z"),
    ]
    metadata_df = table(
        TASK_METADATA,
        *in_window_rows,
        task("early", "07:59:59Z"),
        task("late", "12:00:01Z"),
    )
    assert jobs(runs.filter_runs_in_window(metadata_df, MORNING_WINDOW)) == [
        "a",
        "b",
        "c",
    ]


def test_timezone_aware_bound_is_converted_to_utc():
    eastern = timezone(timedelta(hours=-5))
    assert (
        runs.RunWindow(datetime(2025, 1, 29, 3, tzinfo=eastern), MORNING_WINDOW.end)
        == MORNING_WINDOW
    )


def test_late_arriving_file_is_excluded_unless_landing_check_is_disabled(table):
    metadata_df = table(
        TASK_METADATA,
        task("a", "10:00:00", created_at=datetime(2025, 1, 29, 12, 0, 0, 1)),
    )
    assert jobs(runs.select_runs(metadata_df, MORNING_WINDOW)) == []
    assert jobs(runs.select_runs(metadata_df, MORNING_WINDOW, check_landing=False)) == [
        "a"
    ]


def test_selects_latest_run_in_window(table):
    metadata_df = table(
        TASK_METADATA,
        task("c", "10:00:00"),
        task("b", "11:00:00"),
        task("a", "13:00:00"),
    )
    assert jobs(runs.select_runs(metadata_df, MORNING_WINDOW)) == ["b"]


def test_breaks_ties_by_highest_ids_and_removes_duplicates(table):
    tied_rows = [
        task("a", "10:00:00", task_id="z"),
        task("b", "05:00:00-0500"),
        task("b", "10:00:00Z", task_id="u"),
    ]
    assert collect_rows(
        runs.select_runs(table(TASK_METADATA, *tied_rows, *tied_rows), MORNING_WINDOW),
        "job_id",
        "task_id",
    ) == [("b", "u")]


def test_selects_latest_run_per_production_date(table):
    other_rows = [
        task("last week", "11:00:00", production_date=day(22)),
        task("trial", "11:00:00", production_date=None),
    ]
    metadata_df = table(TASK_METADATA, task("this week", "10:00:00"), *other_rows)
    assert jobs(runs.select_runs(metadata_df, MORNING_WINDOW)) == [
        "last week",
        "this week",
        "trial",
    ]
    assert jobs(runs.select_runs(metadata_df, MORNING_WINDOW, day(29))) == ["this week"]
    assert jobs(runs.get_latest_weekly_runs(metadata_df)) == ["last week", "this week"]


def test_run_date_is_earliest_utc_date(table):
    timestamped_df = runs.with_run_timestamp(
        table(TASK_METADATA, task("a", "22:00:00-0500"), task("b", "10:00:00"))
    )
    assert collect_rows(runs.run_date(timestamped_df)) == [(day(29), 2)]


def test_multiple_report_dates_raise_in_strict_mode_and_warn_otherwise(table, caplog):
    metadata_df = table(
        TASK_METADATA, task("a", ""), task("b", ""), task("c", "", report_date=day(30))
    )
    with pytest.raises(DataValidationError, match="one report date"):
        runs.resolve_report_date(metadata_df)
    assert runs.resolve_report_date(metadata_df, strict=False) == day(29)
    assert "2025-01-30" in caplog.text


def test_job_filter_falls_back_to_id_range_above_max_listed_jobs(table, lower_limit):
    df = table("job_id string", *zip("abcde"))
    selected_df = table("job_id string", *zip("bd"))
    assert jobs(df.filter(runs.build_job_filter(selected_df))) == ["b", "d"]
    lower_limit(MAX_LISTED_JOBS, 1)
    assert jobs(df.filter(runs.build_job_filter(selected_df))) == ["b", "c", "d"]
