"""Named queries on tiny tables whose results were worked out by hand. All values are made up for the tests.

Each function is named after its query, and gives the input tables and the expected rows.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

import pytest

from tests.odd_tables import write_tables
from tests.support import assert_same_rows, day, collect_rows
from trendspark.plans.catalog import QUERIES
from trendspark.vocabulary import MODEL_INPUT, NOWCAST, RT

FLU = "Influenza"
EXAMPLES = {}


def example(function):
    EXAMPLES[function.__name__] = function
    return function


def at(day_number: int, hour: int = 10) -> datetime:
    return datetime(2025, 1, 1, hour, tzinfo=timezone.utc) + timedelta(
        days=day_number - 1
    )


def task(geo_value: str, run_day: int = 29, job: str | None = None, **fields) -> dict:
    """Build metadata for a run on the morning of its production date. The job ID defaults to the day number."""
    ids = {
        "job_id": job or str(run_day),
        "task_id": geo_value,
        "geo_value": geo_value,
        "disease": FLU,
    }
    times = {
        "production_date": day(run_day),
        "report_date": day(run_day),
        "run_at": at(run_day).isoformat(),
    }
    return {**ids, **times, "created_at": at(run_day), **fields}


def draws(
    run: dict, ref_day: int, *values, variable: str = RT, chain: int = 0
) -> list[dict]:
    base_row = {
        **run,
        "_variable": variable,
        "reference_date": day(ref_day),
        "time": ref_day,
        "_chain": chain,
    }
    return [
        {**base_row, "_draw": draw_id, "value": value}
        for draw_id, value in enumerate(values)
    ]


def summary_row(
    run: dict,
    ref_day: int,
    value,
    lower=None,
    upper=None,
    width=0.95,
    variable: str = RT,
) -> dict:
    base_row = {
        **run,
        "_variable": variable,
        "reference_date": day(ref_day),
        "time": ref_day,
    }
    return {
        **base_row,
        "value": value,
        "_lower": lower,
        "_upper": upper,
        "_width": width,
    }


def model_input_row(run: dict, ref_day: int, value=5) -> dict:
    return summary_row(run, ref_day, value, width=None, variable=MODEL_INPUT)


def visit_row(
    report_day: int, ref_day: int, value, facility: int = 1, **fields
) -> dict:
    base_row = {
        "geo_value": "AA",
        "disease": FLU,
        "metric": "count_ed_visits",
        "facility_id": facility,
    }
    return {
        **base_row,
        "report_date": day(report_day),
        "reference_date": day(ref_day),
        "value": value,
        **fields,
    }


def shape(
    shape_id: int,
    geo_value: str | None,
    region: str | None = None,
    population: int | None = None,
) -> dict:
    return {
        "id": shape_id,
        "geo_value": geo_value,
        "region_code": region,
        "population": population,
    }


def request_row(request_id: int, received: int = 30, **fields) -> dict:
    window = {"min_runat": "2025-01-29T00:00:00", "max_runat": "2025-01-31T00:00:00"}
    flags = {"overwrite_blobs": True, "is_prod_run": True}
    return {
        "request_id": request_id,
        "received_at": at(received),
        "release_name": "r",
        **window,
        **flags,
        **fields,
    }


def index_row(
    release_day: int,
    run_day: int | None,
    created_day: int = 25,
    file_name: str = "production_index/a.csv",
) -> dict:
    return {
        "file_name": file_name,
        "created_at": at(created_day),
        "release_date": day(release_day),
        "run_date": run_day and day(run_day),
    }


AA = task("AA")
BB = task("BB")
US = task("US")
LAST_AA = task("AA", 22)
LAST_BB = task("BB", 22)
CURRENT_AA_RUN = (day(29), "AA", FLU)


@example
def run_selection_audit():
    run_statuses = [
        (task("AA", job="a", run_at="2025-01-31T00:00:00Z"), "superseded"),
        (task("AA", job="b", run_at="2025-01-30T19:00:00-05:00"), "selected"),
        (task("AA", job="c", run_at="2025-01-31T00:00:01Z"), "outside_window"),
        (
            task("AA", job="d", run_at="2025-01-30 10:00:00", production_date=None),
            "bad_run_at",
        ),
        (
            task("AA", job="e", created_at=at(31, 1), production_date=None),
            "file_outside_window",
        ),
        (task("AA", job="f", production_date=None), "other_production_date"),
    ]
    expected = [
        (run["job_id"], "AA", FLU, "AA", status, "b", "AA")
        for run, status in run_statuses
    ]
    tables = {"task_metadata": [run for run, _ in run_statuses] * 2 + [LAST_BB]}
    return tables, [*expected, ("22", "BB", FLU, "BB", "outside_window", None, None)]


@example
def resolve_release_requests():
    rerun = task(
        "AA", job="rerun", run_at="2025-01-29T23:30:00-01:00", report_date=day(22)
    )
    requests = [
        request_row(1, received=31),
        # The UTC offset is ignored, so the window ends exactly at the first tasks' run time.
        request_row(2, received=32, max_runat="2025-01-29T10:00:00+05:00"),
        request_row(3, release_name=None, min_runat="never"),
        request_row(4, min_runat="never", overwrite_blobs=False),
        request_row(5, overwrite_blobs=None),
        request_row(6, prod_date=day(22)),
    ]
    errors = enumerate(
        ["missing_argument", "bad_time", "needs_overwrite", "no_runs"], 3
    )
    return {"task_metadata": [AA, BB, rerun], "release_requests": requests}, [
        (1, "ok", 2, 2, 2, 2, day(29), day(31)),
        (2, "ok", 2, 1, 1, 1, day(29), day(38)),
        *[
            (request_id, error, 0, 0, 0, 0, None, day(31))
            for request_id, error in errors
        ],
    ]


@example
def replay_production_index():
    last_week = {"min_runat": "2025-01-22T00:00:00", "max_runat": "2025-01-23T00:00:00"}
    requests = [
        request_row(1, 24),
        request_row(2, 23, **last_week),
        request_row(3),
        request_row(4, **last_week),
    ]
    requests += [request_row(5, is_prod_run=None), request_row(6, prod_date=day(1))]
    index_rows = [
        index_row(17, None),
        index_row(24, 1),
        index_row(24, 2),
        index_row(3, 1, 26, "production_index.bak"),
    ]
    tables = {
        "task_metadata": [AA, LAST_AA],
        "release_requests": requests,
        "index_versions": index_rows,
    }
    return tables, [
        (day(17), None, None),
        (day(24), day(29), 1),
        (day(24), day(29), 1),
        (day(31), day(22), 4),
    ]


@example
def task_log_triage():
    logs = {
        "j/tasks/a/stdout.log": "WARN [2025-01-29 10:00:00] took 3.5s\r\nINFO [2025-01-29 10:00:00] fine\n  more",
        "j/tasks/a/stderr.log": "WARN [2025-01-29 12:00:00] took 40.25s\nERROR [2025-02-30 10:00:00] no such day",
        "j/tasks/b/stderr.log": "WARN [2025-01-29 11:00:00] took 1.0s\nWARNING [2025-01-29 11:00:00] other level",
        "j/tasks/b/old_stderr.log": "ERROR [2025-01-29 10:00:00] other file",
    }
    files = [
        {"path": path, "created_at": at(29), "content": content}
        for path, content in logs.items()
    ]
    first_and_last_seen = [datetime(2025, 1, 29, hour) for hour in (10, 12)]
    return {"experiment_files": files}, [
        ("j", "WARN", "took #.#s", 3, 2, *first_and_last_seen)
    ]


@example
def task_output_completeness():
    counts = {
        "orphan": (0, 1, 0, 0),
        "no_output": (1, 0, 0, 1),
        "no_samples": (1, 0, 1, 0),
        "no_summaries": (1, 1, 0, 0),
        "no_diagnostics": (1, 1, 1, 0),
        "complete": (2, 3, 4, 5),
    }
    table_names = [
        "task_metadata",
        "task_samples",
        "task_summaries",
        "task_diagnostics",
    ]
    tables = {
        name: [task(status) for status in counts for _ in range(counts[status][n])]
        for n, name in enumerate(table_names)
    }
    return tables, [
        ("29", status, *row_counts, status) for status, row_counts in counts.items()
    ]


@example
def diagnostics_by_run():
    diagnostics = [
        (AA, "p_divergent", 0.01),
        (AA, "p_divergent", math.nan),
        (AA, "p_high_rhat", 0.05),
    ]
    diagnostics += [
        (BB, "p_high_rhat", 0.0),
        (BB, "p_high_rhat", 0.06),
        (US, "p_divergent", 0.0),
    ]
    tables = {
        "task_metadata": [AA, BB, US],
        "task_diagnostics": [
            {**run, "diagnostic": name, "value": value}
            for run, name, value in diagnostics
        ],
        "review_exclusions": [BB, BB, task("aa"), task("US", 22)],
    }
    return tables, [
        (*CURRENT_AA_RUN, "29", "AA", None, 0.01, None, 0.05, None, "good", False),
        (day(29), "BB", FLU, "29", "BB", None, None, None, 0.06, None, "poor", True),
        (day(29), "US", FLU, "29", "US", None, 0.0, None, None, None, "unknown", False),
    ]


@example
def exclusion_audit():
    exclusions = [AA, AA, task("aa "), task("ZZ"), task("AA", disease=None)]
    return {"task_metadata": [AA], "review_exclusions": exclusions}, [
        (*CURRENT_AA_RUN, 2, "withheld", None, None),
        (day(29), "aa ", FLU, 1, "likely_typo", "AA", FLU),
        (day(29), "ZZ", FLU, 1, "no_such_run", None, None),
        (day(29), "AA", None, 1, "incomplete", None, None),
    ]


@example
def trend_map_table():
    tables = {
        "task_metadata": [AA, BB],
        "task_summaries": [model_input_row(AA, 27), model_input_row(AA, 28, None)],
        "task_samples": draws(AA, 27, 1.0, None, 0.5, math.nan)
        + draws(AA, 28, 2.0)
        + draws(BB, 27, 2.0),
        "map_shapes": [shape(1, "AA"), shape(2, "BB")],
    }
    unestimated_areas = [(1, "COVID-19", "AA"), (2, "COVID-19", "BB"), (2, FLU, "BB")]
    estimated_row = (1, FLU, "AA", 0.25, "Likely Declining", "#3bbbb0", 0.25)
    return tables, [
        estimated_row,
        *[
            (*area, None, "Not Estimated", "#ffffff", None)
            for area in unestimated_areas
        ],
    ]


@example
def population_by_trend():
    shapes = [shape(1, "AA", "R", 30), shape(2, "BB", "R", 10), shape(3, "AA")]
    tables = {
        "task_metadata": [AA],
        "task_summaries": [model_input_row(AA, 27)],
        "task_samples": draws(AA, 27, 2.0),
    }
    rows = [
        (False, "R", "Growing", 1, 30, 0.75),
        (False, "R", "Not Estimated", 1, 10, 0.25),
    ]
    rows += [
        (True, None, "Growing", 2, 30, 0.75),
        (True, None, "Not Estimated", 1, 10, 0.25),
    ]
    rows += [(False, None, "Growing", 1, 0, None)]
    return {**tables, "map_shapes": shapes}, [(day(29), FLU, *row) for row in rows]


@example
def trend_streaks():
    samples = [
        row
        for ref_day, rt in {1: 2.0, 2: 2.0, 3: 1.0, 5: 0.5, 6: 0.5}.items()
        for row in draws(AA, ref_day, rt)
    ]
    return {"task_metadata": [AA], "task_samples": samples}, [
        (*CURRENT_AA_RUN, day(1), day(2), 2, "Growing", None),
        (*CURRENT_AA_RUN, day(3), day(3), 1, "Declining", "Growing"),
        (*CURRENT_AA_RUN, day(5), day(6), 2, "Declining", None),
    ]


@example
def trend_transitions():
    run_rts = [
        (task("AA", 8), 2.0),
        (LAST_AA, 2.0),
        (AA, 0.5),
        (LAST_BB, 2.0),
        (BB, 0.5),
        (US, 2.0),
        (task("CC", 22), 0.5),
    ]
    tables = {
        "task_metadata": [run for run, _ in run_rts],
        "task_summaries": [model_input_row(run, 5) for run, _ in run_rts],
        "task_samples": [row for run, rt in run_rts for row in draws(run, 5, rt)],
    }
    transitions = [
        ("Growing", "Declining", 2),
        ("Not Estimated", "Growing", 1),
        ("Declining", "Not Estimated", 1),
    ]
    return tables, [(day(29), FLU, *transition) for transition in transitions]


@example
def trend_calibration():
    initial_draws = draws(LAST_AA, 20, 2.0, 0.5) + draws(
        LAST_BB, 20, 2.0, 2.0, 2.0, 0.5
    )
    # A probability of exactly 0.5 does not count as growth.
    revised_draws = draws(AA, 20, 2.0, 0.5) + draws(BB, 20, 2.0)
    tables = {
        "task_metadata": [AA, BB, LAST_AA, LAST_BB],
        "task_summaries": [model_input_row(LAST_AA, 20), model_input_row(LAST_BB, 20)],
    }
    return {**tables, "task_samples": initial_draws + revised_draws}, [
        (FLU, "Not Changing", 2, 0.625, 0.5, (0.25 + 0.0625) / 2)
    ]


@example
def published_estimates_by_release():
    tables = {
        "index_versions": [
            index_row(31, 22),
            index_row(31, 29),
            index_row(31, None),
            index_row(17, 15),
        ],
        "task_metadata": [
            AA,
            BB,
            LAST_AA,
            task("AA", job="next day", run_at=at(30).isoformat()),
        ],
        "task_summaries": [
            model_input_row(AA, 27),
            summary_row(AA, 27, 1.1, width=0.949999988),
            summary_row(AA, 27, 9.0, width=0.5),
        ],
    }
    return tables, [
        (day(31), "29", "AA", day(29), *CURRENT_AA_RUN, day(27), 1.1),
        (day(31), "29", "BB", day(29), day(29), "BB", FLU, None, None),
    ]


@example
def rt_revisions_between_releases():
    oldest_run = task("AA", 15)
    summaries = [
        summary_row(oldest_run, 1, 1.0, 0.5, 1.25),
        summary_row(LAST_AA, 1, math.nan),
        summary_row(AA, 1, 1.25),
    ]
    summaries += [
        summary_row(oldest_run, 2, 1.5, None, 1.0),
        summary_row(LAST_AA, 2, 2.0, 1.75, 3.0),
        summary_row(AA, 2, 1.5),
    ]
    return {"task_metadata": [oldest_run, LAST_AA, AA], "task_summaries": summaries}, [
        (*CURRENT_AA_RUN, day(1), 1.25, day(15), 1.0, 0.25, True, False),
        (day(22), "AA", FLU, day(2), 2.0, day(15), 1.5, 0.5, False, None),
        (*CURRENT_AA_RUN, day(2), 1.5, day(22), 2.0, -0.5, False, True),
    ]


@example
def national_lead_lag():
    # The 10-day local series fully overlaps the alternating 11-day national series at two lags: in and out of phase.
    summaries = [
        summary_row(US, ref_day, 1 + ref_day % 2, width=0.5) for ref_day in range(3, 14)
    ]
    summaries += [
        summary_row(AA, ref_day, 1 + 3 * (ref_day % 2), width=0.5)
        for ref_day in range(1, 11)
    ]
    summaries += [summary_row(BB, ref_day, 1, width=0.5) for ref_day in range(1, 11)]
    expected = [
        ("AA", FLU, 2, 10, 1.0),
        ("AA", FLU, 3, 10, -1.0),
        ("BB", FLU, 2, 10, None),
        ("BB", FLU, 3, 10, None),
    ]
    return {"task_metadata": [AA, BB, US], "task_summaries": summaries}, expected


@example
def snapshot_change_feed():
    visits = [
        visit_row(22, 1, 4, disease="COVID-19/Omicron"),
        visit_row(29, 1, 4, disease="COVID-19"),
    ]
    visits += [
        visit_row(22, 2, 3),
        *[visit_row(29, 2, 3)] * 2,
        visit_row(29, 3, None),
        visit_row(22, -27, 7),
        visit_row(22, -28, 7),
    ]
    changes = [(2, "revised", 3, 6), (3, "added", None, 0), (-27, "removed", 7, None)]
    expected = [
        (day(29), 1, "AA", FLU, "count_ed_visits", day(ref_day), *rest)
        for ref_day, *rest in changes
    ]
    return {"visit_snapshots": visits}, expected


@example
def snapshot_flaw_counts():
    visits = (
        [visit_row(29, 1, 5)] * 3
        + [visit_row(29, 2, -1)] * 2
        + [visit_row(29, 1, 5, facility=2), visit_row(29, 30, None)]
    )
    visits += [
        visit_row(29, 3, 2, disease="influenza "),
        visit_row(29, 3, -9, disease="RSV"),
    ]
    issues = [
        ("repeated_row", 3, 9),
        ("negative_count", 2, -2),
        ("misspelled_disease", 1, 2),
    ]
    issues += [("no_count", 1, 0), ("implausible_day", 1, 0)]
    return {"visit_snapshots": visits}, [(day(29), *issue) for issue in issues]


@example
def revision_top_facilities():
    visits = [
        visit_row(22, 20, 2, facility=9),
        visit_row(29, 21, 2, facility=9),
        visit_row(29, 22, 99, facility=9),
    ]
    visits += [visit_row(29, 10, 2, facility=facility) for facility in (3, 1, 2)]
    visits += [visit_row(report_day, 10, 50, facility=4) for report_day in (22, 29)]
    ranking = [(1, 9, 0, 4, 0.4), (2, 1, 2, 2, 0.2), (3, 2, 2, 2, 0.2)]
    return {"visit_snapshots": visits}, [(*CURRENT_AA_RUN, *row) for row in ranking]


@example
def reporting_delay_profile():
    final_reports = [
        visit_row(36, 14, 10),
        visit_row(36, 21, 30),
        visit_row(36, 20, 0),
        visit_row(36, 23, 99),
    ]
    early_reports = [visit_row(15, 14, 4), visit_row(22, 14, 9)]
    delays = [(1, 2, 4, 40, 0.1), (2, 1, 0, 0, None), (8, 1, 9, 10, 0.9)]
    return {"visit_snapshots": final_reports + early_reports}, [
        ("AA", FLU, *delay) for delay in delays
    ]


@example
def facility_dropouts():
    missing_days = {1, 2, 10, 11, 12, 19, 20, 21}
    visits = [
        visit_row(22, ref_day, 0)
        for ref_day in range(-34, 22)
        if ref_day not in missing_days
    ] + [visit_row(22, 11, None)]
    visits += [visit_row(29, ref_day, 1, facility=2) for ref_day in range(-27, 29)]
    return {"visit_snapshots": visits}, [
        (day(22), 1, day(10), day(12), 3, False),
        (day(22), 1, day(19), day(21), 3, True),
        (day(29), 1, day(-27), day(28), 56, True),
    ]


@example
def count_spike_flags():
    # A count 5 above a constant baseline is within tolerance, and 6 neighbouring days are too few for a baseline.
    series = {
        "AA": [10] * 7 + [16],
        "BB": [10] * 7 + [15],
        "CC": [10] * 6 + [99],
        "DD": [0, *range(20, 34, 2)],
    }
    visits = [
        visit_row(29, ref_day, n, geo_value=geo_value)
        for geo_value, counts in series.items()
        for ref_day, n in enumerate(counts, 1)
    ]
    return {"visit_snapshots": visits}, [
        (*CURRENT_AA_RUN, day(8), 16, 10.0, 0.0, "spike"),
        (day(29), "DD", FLU, day(1), 0, 26.0, 4.0, "dip"),
    ]


@example
def coverage_adjusted_counts():
    # Three facilities report equal counts on day 1. On day 2, only one has a valid count.
    visits = (
        [visit_row(29, 1, 4, facility) for facility in (1, 2, 3)]
        + [visit_row(29, 2, 3)] * 2
        + [visit_row(29, 2, -1, 2)]
    )
    visits += [visit_row(29, 1, 0, geo_value="BB")]
    expected = [
        ("AA", FLU, day(1), 3, 12, 12.0),
        ("AA", FLU, day(2), 1, 6, 18.0),
        ("BB", FLU, day(1), 1, 0, 0.0),
    ]
    return {"visit_snapshots": visits}, expected


@example
def model_input_mismatch():
    tables = {
        "task_metadata": [AA, US],
        "task_summaries": [
            model_input_row(AA, 1, 5),
            model_input_row(AA, 2, 7),
            model_input_row(AA, 3, math.nan),
            model_input_row(AA, 5, 1),
            model_input_row(US, 1),
        ],
        "visit_snapshots": [visit_row(29, ref_day, 5) for ref_day in (1, 2, 3, 6)]
        + [visit_row(22, 5, 1)],
    }
    mismatches = [
        (2, 7.0, 5, "edited"),
        (3, None, 5, "dropped"),
        (5, 1.0, None, "unsupported"),
    ]
    return tables, [
        (*CURRENT_AA_RUN, day(ref_day), *rest) for ref_day, *rest in mismatches
    ]


@example
def nowcast_crps():
    values = {20: [13.0], 22: [8.0, 10.0, 10.0, 16.0, math.inf], 23: [1.0]}
    samples = [
        row
        for ref_day in values
        for row in draws(AA, ref_day, *values[ref_day], variable=NOWCAST)
    ]
    tables = {
        "task_metadata": [AA],
        "task_samples": samples,
        "visit_snapshots": [visit_row(29, ref_day, 10) for ref_day in values],
    }
    # The absolute errors sum to 8, and the absolute differences of the 16 ordered pairs sum to 48.
    return tables, [
        (*CURRENT_AA_RUN, day(20), 10, 1, 3.0),
        (*CURRENT_AA_RUN, day(22), 10, 4, 8 / 4 - 48 / 16 / 2),
    ]


@example
def nowcast_interval_scores():
    intervals = [
        (6.0, 10.0, 0.95),
        (11.0, 13.0, 0.949999988),
        (2.0, 7.0, 0.5),
        (9.0, 3.0, 0.5),
    ]
    summaries = [
        summary_row(AA, 22, 0, *interval, variable=NOWCAST) for interval in intervals
    ]
    tables = {
        "task_metadata": [AA, AA],
        "task_summaries": summaries,
        "visit_snapshots": [visit_row(29, 22, 10)],
    }
    return tables, [
        (None, FLU, 95, -7, 2, 0.5, (4 + 2 + 40 * 1) / 2),
        (None, FLU, 50, -7, 1, 0.0, 5.0 + 4 * 3),
    ]


@example
def regional_nowcast_from_draws():
    tables = {
        "task_metadata": [AA, BB],
        "task_samples": draws(AA, 1, 1, 2, 99, variable=NOWCAST)
        + draws(BB, 1, 9, 48, None, variable=NOWCAST),
        "map_shapes": [
            shape(1, "AA", "R"),
            shape(2, "AA", "R"),
            shape(3, "BB", "R"),
            shape(4, "BB"),
        ],
    }
    return tables, [(day(29), FLU, "R", day(1), 2, 2, 30.0, 11.0, 49.0)]


@example
def probability_above_national():
    samples = (
        draws(US, 1, 1.0, 2.0, 2.0, 4.0, None)
        + draws(AA, 1, 2.0, 5.0)
        + draws(AA, 2, 1.0)
    )
    # The local draw exceeds the national draw in 5 of 8 pairs, and the 2 ties each count as half.
    return {"task_metadata": [AA, US], "task_samples": samples}, [
        (*CURRENT_AA_RUN, day(1), 2, 4, 6 / 8)
    ]


@example
def sustained_growth_probability():
    # 80 days exceed one block, so some 7-day windows cross a block boundary.
    # The second trajectory equals 1 on day 20, and the third is null on day 50.
    values = {
        ref_day: [2.0, 1.0 if ref_day == 20 else 0.5, None if ref_day == 50 else 2.0]
        for ref_day in range(1, 81)
    }
    samples = [
        row for ref_day in values for row in draws(AA, ref_day, *values[ref_day])
    ]
    overrides = {
        **dict.fromkeys(range(20, 27), (3, 2 / 3, 0.0)),
        **dict.fromkeys(range(50, 57), (2, 0.5, 0.5)),
    }
    expected = [
        (*CURRENT_AA_RUN, day(ref_day), *overrides.get(ref_day, (3, 2 / 3, 1 / 3)))
        for ref_day in range(7, 81)
    ]
    return {"task_metadata": [AA], "task_samples": samples}, expected


@example
def peak_day_distribution():
    values = {
        1: [5.0, 1.0, 1.0, 1.0, None],
        2: [5.0, 2.0, math.inf, 0.0, math.nan],
        40: [0.0, 3.0, 2.0, 2.0, None],
    }
    samples = [
        row
        for ref_day in values
        for row in draws(AA, ref_day, *values[ref_day], variable=NOWCAST)
    ]
    expected = [
        (*CURRENT_AA_RUN, day(1), 1, 0.25, 0.25),
        (*CURRENT_AA_RUN, day(40), 3, 0.75, 1.0),
    ]
    return {"task_metadata": [AA], "task_samples": samples * 2}, expected


@example
def chain_convergence():
    chains = {
        1: [[1.0, 3.0], [5.0, 7.0], [99.0, math.nan]],
        2: [[0.1] * 3, [0.7] * 3],
        3: [[1.0, 2.0], [3.0]],
    }
    samples = [
        row
        for ref_day in chains
        for n, values in enumerate(chains[ref_day])
        for row in draws(AA, ref_day, *values, chain=n)
    ]
    r_hat = math.sqrt(1 / 2 + 8 / 2)
    return {"task_samples": samples}, [
        ("29", "AA", day(1), 2, 4, r_hat),
        ("29", "AA", day(2), 2, 6, None),
    ]


@example
def rerun_posterior_shift():
    old_run = task("AA", job="old", run_at="garbled")
    samples = (
        draws(old_run, 1, 1.0, 2.0, 2.0, 3.0)
        + draws(AA, 1, 2.0, 5.0)
        + draws(old_run, 2, 1.0)
        + draws(AA, 2, 1.0, 1.0)
    )
    expected = [
        ("old", "AA", day(1), "29", "AA", 2.0, 3.5, 0.5),
        ("old", "AA", day(2), "29", "AA", 1.0, 1.0, 0.0),
    ]
    return {
        "task_metadata": [AA, old_run, old_run],
        "task_samples": samples + draws(old_run, 3, 1.0),
    }, expected


@example
def draws_summaries_agreement():
    tables = {
        "task_samples": draws(AA, 1, 0.5, 1.0, 2.0, 3.0)
        + draws(BB, 2, 1.5)
        + draws(US, 1, 9.0),
        "task_summaries": [summary_row(run, 1, 1.5, 1.0, 2.0) for run in (AA, BB, US)],
    }
    return tables, [
        ("29", "AA", 4, 1, 1, 0, 0.5, True),
        ("29", "BB", 1, 0, 0, 1, 0.0, False),
        ("29", "US", 1, 0, 1, 0, 0.0, False),
    ]


@example
def export_review_charts():
    summaries = [
        summary_row(US, 29, 1.0),
        summary_row(US, 30, 1.0),
        summary_row(AA, 2, 2.0, 1.0),
        summary_row(AA, 2, 1.0, None, 3.0),
    ]
    summaries += [
        summary_row(AA, 2, math.nan, width=None),
        *[summary_row(AA, ref_day, 7, 6, 8, variable=NOWCAST) for ref_day in (3, 4)],
    ]
    return {
        "task_metadata": [AA, US],
        "task_summaries": summaries,
        "visit_snapshots": [visit_row(29, 3, 1)],
    }, [
        ("US", FLU, "rt", 1, "US", day(29), 29, 0.95, 1.0, None, None),
        ("AA", FLU, "rt", 1, "US", day(29), 29, 0.95, 1.0, None, None),
        ("AA", FLU, "rt", 2, "AA", day(2), 2, None, math.nan, None, None),
        ("AA", FLU, "rt", 3, "AA", day(2), 2, 0.95, 2.0, 1.0, 3.0),
        ("AA", FLU, "intervals", 1, "AA", day(3), 3, 0.95, None, 6.0, 8.0),
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected example. They run concurrently because a small query leaves most cores idle."""

    def run_query(name: str, input_dir) -> list[tuple]:
        return collect_rows(
            QUERIES[name](spark, write_tables(input_dir, EXAMPLES[name]()[0]))
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name]()[1])
