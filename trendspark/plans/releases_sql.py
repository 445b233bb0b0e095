"""DuckDB reference SQL for :mod:`trendspark.plans.releases`."""

from trendspark.plans.shared_sql import (
    CURRENT_INDEX,
    CURRENT_TRENDS,
    DAILY_TRENDS,
    ORDER_BY_LATEST,
    P_GROWING,
    RESOLVED_REQUESTS,
    RUN_SUMMARIES,
    SELECTED_RUNS,
    WIDTH_95,
    LATEST_WEEKLY_RUNS,
    category,
    friday,
)


def _build_estimate_sql(prefix: str, variable: str) -> str:
    filter_clause = f"FILTER (_variable = '{variable}' AND {WIDTH_95})"
    return f"""max(value) {filter_clause} AS {prefix}_median, max(_lower) {filter_clause} AS {prefix}_lower,
        max(_upper) {filter_clause} AS {prefix}_upper"""


_WITHOUT_EXCLUDED = (
    "ANTI JOIN review_exclusions USING (geo_value, disease, production_date)"
)

_MERGED = f"""{SELECTED_RUNS}, {RUN_SUMMARIES}, {CURRENT_TRENDS},
days AS (
    SELECT job_id, task_id, reference_date, {_build_estimate_sql("rt", "Rt")},
        {_build_estimate_sql("expected_obs_cases", "expected_obs_cases")}, {_build_estimate_sql("pp_nowcast", "expected_nowcast_cases")},
        max(value) FILTER (_variable = 'processed_obs_data') AS data_value
    FROM summaries GROUP BY ALL),
merged AS (
    SELECT '2025-01-31' AS release_name, job_id, task_id, runs.geo_value, runs.disease, model, days.reference_date,
        run_at::DATE AS run_date, final_dates.reference_date AS final_datapoint,
        days.* EXCLUDE (job_id, task_id, reference_date), p_growing, category, runs.production_date
    FROM runs JOIN days USING (job_id, task_id) LEFT JOIN trends USING (job_id, task_id, reference_date)
    LEFT JOIN final_dates USING (job_id, task_id)),
released AS (
    SELECT *, geo_value AS location, (SELECT min(run_at::DATE) FROM runs) || '_' || disease AS file_stem
    FROM merged {_WITHOUT_EXCLUDED})"""

BUILD_RELEASE = f"""
WITH {SELECTED_RUNS}
SELECT geo_value, disease, reference_date, {P_GROWING} AS p_growing, {category("p_growing")} AS five_cat_p_growing
FROM task_samples SEMI JOIN runs USING (job_id, task_id)
WHERE _variable = 'Rt' GROUP BY geo_value, disease, reference_date
"""

RESUME_STOPPED_RELEASE = f"""
WITH {SELECTED_RUNS}, published AS ({BUILD_RELEASE})
SELECT job_id, task_id, geo_value, disease, 1::BIGINT AS n_metadata,
    (SELECT count(*) FROM task_samples s WHERE s.job_id = runs.job_id AND s.task_id = runs.task_id) AS n_samples,
    (SELECT count(*) FROM task_summaries s WHERE s.job_id = runs.job_id AND s.task_id = runs.task_id) AS n_summaries,
    (SELECT count(*) FROM published p WHERE p.geo_value = runs.geo_value AND p.disease = runs.disease) AS n_trend_rows
FROM runs
"""

BACKFILL_RELEASES = f"""
WITH {LATEST_WEEKLY_RUNS}
SELECT strftime(production_date, '%Y%m%d') AS release_name, s.geo_value, s.disease, reference_date,
    count(*) AS n_draws, {P_GROWING} AS p_growing, {category("p_growing")} AS five_cat_p_growing
FROM task_samples s JOIN runs USING (job_id, task_id) WHERE _variable = 'Rt' GROUP BY 1, 2, 3, 4
"""

PATCH_RELEASE_AFTER_RERUN = f"""
WITH {SELECTED_RUNS}, {DAILY_TRENDS},
first_runs AS (
    SELECT * FROM tasks
    WHERE production_date = DATE '2025-01-29'
        AND run_at BETWEEN TIMESTAMP '2025-01-29' AND TIMESTAMP '2025-01-29 18:00:00'
        AND created_at BETWEEN TIMESTAMP '2025-01-29' AND TIMESTAMP '2025-01-29 18:00:00'
    QUALIFY row_number() OVER (PARTITION BY disease, geo_value {ORDER_BY_LATEST}) = 1)
SELECT geo_value, disease, reference_date, daily.job_id, daily.task_id, p_growing,
    CASE WHEN first_runs.job_id IS NULL THEN 'added'
        WHEN first_runs.job_id = daily.job_id AND first_runs.task_id = daily.task_id THEN 'kept'
        ELSE 'replaced' END AS change
FROM daily LEFT JOIN first_runs USING (geo_value, disease)
"""

ADVANCE_PRODUCTION_INDEX = f"""
WITH {SELECTED_RUNS}, {CURRENT_INDEX},
entry AS (SELECT DATE '2025-01-31' AS release_date, min(run_at::DATE) AS run_date FROM runs HAVING count(*) > 0)
SELECT release_date, coalesce(entry.run_date, current_index.run_date) AS run_date
FROM current_index FULL JOIN entry USING (release_date)
"""

REPLAY_PRODUCTION_INDEX = f"""
WITH {RESOLVED_REQUESTS}, {CURRENT_INDEX},
applied AS (
    SELECT * FROM resolved JOIN release_requests USING (request_id) WHERE status = 'ok' AND is_prod_run
    QUALIFY row_number() OVER (PARTITION BY release_date ORDER BY received_at DESC, request_id DESC) = 1)
SELECT release_date, coalesce(applied.run_date, current_index.run_date) AS run_date, request_id
FROM current_index FULL JOIN applied USING (release_date)
"""

MERGED_JOB_TABLE = f"WITH {_MERGED} SELECT * EXCLUDE (production_date) FROM merged"

PUBLIC_RELEASE_TABLE = f"""
WITH {_MERGED}
SELECT location, disease, reference_date, DATE '2025-01-31' AS release_date, rt_median, rt_lower, rt_upper,
    p_growing, category
FROM released
"""

MAP_DATA_EXTRACT = f"""
WITH {_MERGED}
SELECT file_stem || '_map_data.csv' AS file_name, location, disease, reference_date, p_growing, category
FROM released WHERE reference_date = final_datapoint
"""

TIMESERIES_DATA_EXTRACT = f"""
WITH {_MERGED}
SELECT file_stem || '_timeseries_data.csv' AS file_name, location, disease, reference_date, rt_median, rt_lower,
    rt_upper
FROM released
"""

UPSERT_PRODUCTION_DATABASE = f"""
WITH {LATEST_WEEKLY_RUNS}, {RUN_SUMMARIES},
offered AS (
    SELECT production_date, geo_value AS location, disease, reference_date,
        {friday("production_date")} AS release_date, {_build_estimate_sql("rt", "Rt")}
    FROM summaries {_WITHOUT_EXCLUDED} WHERE _variable = 'Rt' AND {WIDTH_95} GROUP BY ALL)
SELECT * EXCLUDE (production_date), count(*) OVER same_day AS n_versions FROM offered
WINDOW same_day AS (PARTITION BY location, disease, reference_date)
QUALIFY production_date = max(production_date) OVER same_day
"""
