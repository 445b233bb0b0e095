"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB queries."""

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:?[0-5]\d)?"
)


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a ``run_at``-style string, ignoring its UTC offset. Invalid input yields null."""
    return f"CASE WHEN regexp_full_match({expr}, '{_TIMESTAMP_PATTERN}') THEN try_cast({expr}[1:19] AS TIMESTAMP) END"


def instant(expr: str) -> str:
    """Return SQL that parses a ``run_at``-style string and converts it to UTC. Invalid input yields null."""
    minutes = (
        f"(try_cast({expr}[21:22] AS INT) * 60 + try_cast(right({expr}, 2) AS INT))"
    )
    offset = (
        f"CASE {expr}[20] WHEN '+' THEN {minutes} WHEN '-' THEN -{minutes} ELSE 0 END"
    )
    return f"({parse_timestamp_sql(expr)} - to_minutes({offset}))"


def friday(date_expr: str) -> str:
    """Return SQL for the first Friday on or after a date."""
    return f"({date_expr} + ((12 - isodow({date_expr})) % 7)::INT)"


def category(probability: str) -> str:
    """Return SQL that maps a growth probability to its trend category."""
    return f"""CASE WHEN {probability} <= 0.10::DOUBLE THEN 'Declining'
        WHEN {probability} <= 0.25::DOUBLE THEN 'Likely Declining'
        WHEN {probability} <= 0.75::DOUBLE THEN 'Not Changing'
        WHEN {probability} <= 0.90::DOUBLE THEN 'Likely Growing'
        WHEN {probability} <= 1 THEN 'Growing' END"""


P_GROWING = "count(*) FILTER (value > 1) / count(*)"
WIDTH_50 = "abs(_width - 0.5::DOUBLE) <= 1e-6"
WIDTH_95 = "abs(_width - 0.95::DOUBLE) <= 1e-6"
ORDER_BY_LATEST = "ORDER BY run_at DESC, job_id DESC, task_id DESC"
IN_WINDOW = "BETWEEN TIMESTAMP '2025-01-29' AND TIMESTAMP '2025-01-31'"

TASKS = f"""tasks AS (
    SELECT DISTINCT job_id, task_id, disease, geo_value, production_date, report_date, model,
        {instant("run_at")} AS run_at, make_timestamp(epoch_us(created_at)) AS created_at
    FROM task_metadata)"""

SELECTED_RUNS = f"""{TASKS},
runs AS (
    SELECT * FROM tasks
    WHERE production_date = DATE '2025-01-29' AND run_at {IN_WINDOW} AND created_at {IN_WINDOW}
    QUALIFY row_number() OVER (PARTITION BY disease, geo_value {ORDER_BY_LATEST}) = 1)"""

LATEST_WEEKLY_RUNS = f"""{TASKS},
runs AS (
    SELECT * FROM tasks WHERE production_date IS NOT NULL AND run_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY disease, geo_value, production_date {ORDER_BY_LATEST}) = 1)"""

# Samples joined to their run metadata. Requires a `runs` CTE.
RUN_DRAWS = """draws AS (
    SELECT runs.*, _variable, _draw, reference_date, value FROM runs JOIN task_samples USING (job_id, task_id))"""

RUN_SUMMARIES = """summaries AS (
    SELECT runs.*, _variable, reference_date, value, _lower, _upper, _width
    FROM runs JOIN task_summaries USING (job_id, task_id))"""

FINAL_DATES = """final_dates AS (
    SELECT job_id, task_id, max(reference_date) AS reference_date FROM task_summaries
    WHERE _variable = 'processed_obs_data' AND value IS NOT NULL GROUP BY ALL)"""

DAILY_TRENDS = f"""{RUN_DRAWS},
daily AS (
    SELECT job_id, task_id, production_date, report_date, geo_value, disease, reference_date,
        count(*) AS n_draws, count(*) FILTER (value > 1) AS n_growing, {P_GROWING} AS p_growing
    FROM draws WHERE _variable = 'Rt' GROUP BY ALL)"""

CURRENT_TRENDS = f"""{DAILY_TRENDS}, {FINAL_DATES},
trends AS (
    SELECT *, {category("p_growing")} AS category
    FROM daily JOIN final_dates USING (job_id, task_id, reference_date))"""

FINITE_RT = f"""rt AS (
    SELECT job_id, task_id, reference_date, max(value) FILTER (isfinite(value)) AS rt_median,
        max(_lower) FILTER (isfinite(_lower)) AS rt_lower, max(_upper) FILTER (isfinite(_upper)) AS rt_upper
    FROM task_summaries WHERE _variable = 'Rt' AND {WIDTH_95} GROUP BY ALL)"""

VISITS = """visit_rows AS (
    SELECT * REPLACE (replace(disease, '/Omicron', '') AS disease) FROM visit_snapshots
    WHERE metric = 'count_ed_visits' AND disease IN ('COVID-19', 'COVID-19/Omicron', 'Influenza')),
counts AS (
    SELECT report_date, geo_value, disease, reference_date, coalesce(sum(value), 0)::BIGINT AS visits
    FROM visit_rows GROUP BY ALL)"""

CURRENT_INDEX = """current_index AS (
    SELECT release_date, run_date FROM index_versions
    WHERE starts_with(file_name, 'production_index') AND ends_with(file_name, '.csv')
    QUALIFY rank() OVER (ORDER BY created_at DESC, file_name DESC) = 1)"""

RESOLVED_REQUESTS = f"""{TASKS},
calls AS (
    SELECT *, {parse_timestamp_sql("min_runat")} AS window_start, {parse_timestamp_sql("max_runat")} AS window_end,
        make_timestamp(epoch_us(received_at))::DATE AS received_on,
        CASE WHEN release_name IS NULL OR min_runat IS NULL OR max_runat IS NULL THEN 'missing_argument'
            WHEN window_start IS NULL OR window_end IS NULL THEN 'bad_time'
            WHEN is_prod_run AND overwrite_blobs IS NOT TRUE THEN 'needs_overwrite' END AS fault
    FROM release_requests),
chosen AS (
    SELECT request_id, job_id, report_date, run_at::DATE AS ran_on FROM calls, tasks
    WHERE fault IS NULL AND run_at BETWEEN window_start AND window_end
        AND created_at BETWEEN window_start AND window_end AND (prod_date IS NULL OR prod_date = production_date)
    QUALIFY row_number() OVER (PARTITION BY request_id, disease, geo_value, production_date {ORDER_BY_LATEST}) = 1),
resolved AS (
    SELECT request_id, coalesce(fault, if(count(job_id) = 0, 'no_runs', 'ok')) AS status,
        count(job_id) AS n_tasks, count(DISTINCT job_id) AS n_jobs, count(DISTINCT report_date) AS n_report_dates,
        count(DISTINCT ran_on) AS n_run_dates, min(ran_on) AS run_date, {friday("received_on")} AS release_date
    FROM calls LEFT JOIN chosen USING (request_id) GROUP BY request_id, fault, received_on)"""
