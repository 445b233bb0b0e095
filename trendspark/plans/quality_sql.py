"""DuckDB reference SQL for :mod:`trendspark.plans.quality`."""

from trendspark.plans.shared_sql import (
    FINITE_RT,
    RUN_DRAWS,
    RUN_SUMMARIES,
    SELECTED_RUNS,
    TASKS,
    VISITS,
    WIDTH_50,
    WIDTH_95,
    LATEST_WEEKLY_RUNS,
)

_GROUND_TRUTH = f"""{VISITS},
truths AS (
    SELECT geo_value, disease, reference_date, visits AS truth FROM counts
    WHERE report_date = (SELECT max(report_date) FROM visit_snapshots)
        AND reference_date <= report_date - 7 AND geo_value <> 'US')"""

TASK_OUTPUT_COMPLETENESS = """
WITH sightings AS (
    SELECT job_id, task_id, 'metadata' AS kind FROM task_metadata
    UNION ALL SELECT job_id, task_id, 'samples' FROM task_samples
    UNION ALL SELECT job_id, task_id, 'summaries' FROM task_summaries
    UNION ALL SELECT job_id, task_id, 'diagnostics' FROM task_diagnostics)
SELECT job_id, task_id, count(*) FILTER (kind = 'metadata') AS n_metadata,
    count(*) FILTER (kind = 'samples') AS n_samples, count(*) FILTER (kind = 'summaries') AS n_summaries,
    count(*) FILTER (kind = 'diagnostics') AS n_diagnostics,
    CASE WHEN n_metadata = 0 THEN 'orphan' WHEN n_samples + n_summaries = 0 THEN 'no_output'
        WHEN n_samples = 0 THEN 'no_samples' WHEN n_summaries = 0 THEN 'no_summaries'
        WHEN n_diagnostics = 0 THEN 'no_diagnostics' ELSE 'complete' END AS status
FROM sightings GROUP BY job_id, task_id
"""

VALIDATE_SAMPLES = """
WITH marked AS (
    SELECT *, count(DISTINCT value) FILTER (isfinite(value))
        OVER (PARTITION BY job_id, task_id, _variable, _draw, reference_date) > 1 AS conflicts
    FROM task_samples)
SELECT job_id, task_id, _variable, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (NOT isfinite(value)) AS n_not_finite,
    count(*) FILTER (isfinite(value) AND value < 0) AS n_negative,
    count(*) - count(DISTINCT (_draw, reference_date)) AS n_repeats,
    count(DISTINCT (_draw, reference_date)) FILTER (conflicts) AS n_conflicts,
    count(DISTINCT _draw) * (max(reference_date) - min(reference_date) + 1) - (n_rows - n_repeats) AS n_missing,
    n_null + n_not_finite + n_negative + n_repeats + n_conflicts + n_missing = 0 AS is_valid
FROM marked GROUP BY job_id, task_id, _variable
"""

VALIDATE_SUMMARIES = """
WITH marked AS (
    SELECT *, _variable <> 'processed_obs_data' AS is_estimate,
        is_estimate AND (isfinite(value) AND isfinite(_lower) AND isfinite(_upper) AND isfinite(_width)) IS TRUE
            AS complete
    FROM task_summaries),
pairs AS (
    SELECT job_id, task_id,
        count(DISTINCT (_variable, reference_date)) FILTER (a.value <> b.value) AS median_conflicts,
        count(DISTINCT (_variable, reference_date))
            FILTER (a._width < b._width AND (a._lower < b._lower OR a._upper > b._upper)) AS not_nested
    FROM marked a JOIN marked b USING (job_id, task_id, _variable, reference_date)
    WHERE a.complete AND b.complete GROUP BY ALL)
SELECT job_id, task_id, count(*) AS n_rows,
    count(*) - count(DISTINCT (_variable, reference_date, _width)) AS n_repeats,
    count(*) FILTER (is_estimate AND NOT complete) AS n_incomplete,
    count(*) FILTER (complete AND value NOT BETWEEN _lower AND _upper) AS n_disordered,
    coalesce(max(median_conflicts), 0) AS n_median_conflicts, coalesce(max(not_nested), 0) AS n_not_nested,
    n_repeats + n_incomplete + n_disordered + n_median_conflicts + n_not_nested = 0 AS is_valid
FROM marked LEFT JOIN pairs USING (job_id, task_id) GROUP BY job_id, task_id
"""

DRAWS_SUMMARIES_AGREEMENT = f"""
WITH {FINITE_RT}
SELECT job_id, task_id, count(*) AS n_values, count(*) FILTER (value < rt_lower) AS n_below,
    count(*) FILTER (value > rt_upper) AS n_above, count(*) FILTER (rt_lower IS NULL) AS n_unmatched,
    count(*) FILTER (value BETWEEN rt_lower AND rt_upper) / count(*) AS share_inside, share_inside >= 0.5 AS agrees
FROM task_samples LEFT JOIN (FROM rt WHERE rt_lower <= rt_upper) USING (job_id, task_id, reference_date)
WHERE _variable = 'Rt' AND isfinite(value) GROUP BY job_id, task_id
"""

EXCLUSION_AUDIT = f"""
WITH {LATEST_WEEKLY_RUNS},
decisions AS (SELECT production_date, geo_value, disease, count(*) AS n_decisions FROM review_exclusions GROUP BY ALL)
SELECT d.*,
    CASE WHEN exact.job_id IS NOT NULL THEN 'withheld' WHEN near.job_id IS NOT NULL THEN 'likely_typo'
        WHEN d.production_date || d.geo_value || d.disease IS NULL THEN 'incomplete' ELSE 'no_such_run' END AS effect,
    near.geo_value AS meant_geo_value, near.disease AS meant_disease
FROM decisions d LEFT JOIN runs exact USING (production_date, geo_value, disease)
LEFT JOIN runs near ON exact.job_id IS NULL AND near.production_date = d.production_date
    AND lower(trim(near.geo_value, ' ')) = lower(trim(d.geo_value, ' '))
    AND lower(trim(near.disease, ' ')) = lower(trim(d.disease, ' '))
QUALIFY row_number()
    OVER (PARTITION BY d.production_date, d.geo_value, d.disease ORDER BY near.geo_value, near.disease) = 1
"""

DIAGNOSTICS_BY_RUN = f"""
WITH {LATEST_WEEKLY_RUNS},
readings AS (
    SELECT job_id, task_id, max(value) FILTER (diagnostic = 'mean_accept_stat') AS mean_accept_stat,
        max(value) FILTER (diagnostic = 'p_divergent') AS p_divergent,
        max(value) FILTER (diagnostic = 'p_max_treedepth') AS p_max_treedepth,
        max(value) FILTER (diagnostic = 'p_high_rhat') AS p_high_rhat,
        max(value) FILTER (diagnostic = 'elapsed_seconds') AS elapsed_seconds
    FROM task_diagnostics WHERE isfinite(value) GROUP BY ALL)
SELECT production_date, geo_value, disease, job_id, task_id, readings.* EXCLUDE (job_id, task_id),
    CASE WHEN p_divergent > 0.01::DOUBLE OR p_high_rhat > 0.05::DOUBLE THEN 'poor'
        WHEN p_divergent IS NULL OR p_high_rhat IS NULL THEN 'unknown' ELSE 'good' END AS fit,
    EXISTS (
        SELECT 1 FROM review_exclusions e
        WHERE e.geo_value = runs.geo_value AND e.disease = runs.disease AND e.production_date = runs.production_date
    ) AS excluded
FROM runs LEFT JOIN readings USING (job_id, task_id)
"""

MODEL_INPUT_MISMATCH = f"""
WITH {LATEST_WEEKLY_RUNS}, {RUN_SUMMARIES}, {VISITS},
fed AS (
    SELECT production_date, report_date, geo_value, disease, reference_date, max(value) AS model_input
    FROM summaries
    WHERE _variable = 'processed_obs_data' AND isfinite(value) AND geo_value <> 'US'
        AND disease IN ('COVID-19', 'Influenza')
    GROUP BY ALL),
spans AS (
    SELECT production_date, report_date, geo_value, disease, min(reference_date) AS first_day,
        max(reference_date) AS last_day
    FROM fed GROUP BY ALL),
days AS (SELECT *, first_day + unnest(range(last_day - first_day + 1))::INT AS reference_date FROM spans)
SELECT production_date, geo_value, disease, reference_date, model_input, visits AS raw_count,
    CASE WHEN model_input IS NULL THEN 'dropped' WHEN visits IS NULL THEN 'unsupported' ELSE 'edited' END AS kind
FROM days
LEFT JOIN fed USING (production_date, report_date, geo_value, disease, reference_date)
LEFT JOIN counts USING (report_date, geo_value, disease, reference_date)
WHERE model_input IS DISTINCT FROM visits
"""

REVIEW_PRIORITY_RANKING = f"""
WITH {SELECTED_RUNS}, {RUN_SUMMARIES}, {VISITS},
bounds AS (
    SELECT geo_value, disease, reference_date, max(_lower) FILTER (isfinite(_lower)) AS low,
        max(_upper) FILTER (isfinite(_upper)) AS high
    FROM summaries WHERE _variable = 'expected_obs_cases' AND {WIDTH_95} AND geo_value <> 'US' GROUP BY ALL),
misses AS (
    SELECT disease, geo_value, count(*) AS n_days, count(*) FILTER (visits < low OR visits > high) AS n_outside,
        n_outside / n_days AS share_outside
    FROM bounds JOIN counts USING (geo_value, disease, reference_date)
    WHERE report_date = DATE '2025-01-29' AND low IS NOT NULL AND high IS NOT NULL GROUP BY disease, geo_value)
SELECT *, rank() OVER (PARTITION BY disease ORDER BY share_outside DESC) AS priority FROM misses
"""

NOWCAST_INTERVAL_SCORES = f"""
WITH {TASKS}, runs AS (SELECT * FROM tasks), {RUN_SUMMARIES}, {_GROUND_TRUTH},
scored AS (
    SELECT *, CASE WHEN {WIDTH_50} THEN 50 WHEN {WIDTH_95} THEN 95 END AS width_pct,
        CASE WHEN truth < _lower THEN _lower - truth WHEN truth > _upper THEN truth - _upper ELSE 0 END AS miss
    FROM summaries JOIN truths USING (geo_value, disease, reference_date)
    WHERE _variable = 'expected_nowcast_cases' AND isfinite(_lower) AND isfinite(_upper) AND _lower <= _upper)
SELECT model, disease, width_pct, (reference_date - report_date)::INT AS horizon_days, count(*) AS n_rows,
    count(*) FILTER (truth BETWEEN _lower AND _upper) / count(*) AS coverage,
    avg(_upper - _lower + 200 / (100 - width_pct) * miss) AS mean_score
FROM scored WHERE width_pct IS NOT NULL GROUP BY ALL
"""

NOWCAST_CRPS = f"""
WITH {LATEST_WEEKLY_RUNS}, {RUN_DRAWS}, {_GROUND_TRUTH},
forecasts AS (
    SELECT production_date, geo_value, disease, reference_date, truth, count(*) AS n_values,
        avg(abs(value - truth)) AS error, list(value) AS drawn
    FROM draws JOIN truths USING (geo_value, disease, reference_date)
    WHERE _variable = 'expected_nowcast_cases' AND isfinite(value) GROUP BY ALL)
SELECT * EXCLUDE (error, drawn),
    error - list_avg([list_avg([abs(a - b) FOR b IN drawn]) FOR a IN drawn]) / 2 AS crps
FROM forecasts
"""
