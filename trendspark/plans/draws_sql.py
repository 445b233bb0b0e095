"""DuckDB SQL reference implementations of :mod:`trendspark.plans.draws`."""

from trendspark.plans.shared_sql import RUN_DRAWS, LATEST_WEEKLY_RUNS

_FINITE_DRAWS = f"""{LATEST_WEEKLY_RUNS}, {RUN_DRAWS},
rt AS (SELECT * FROM draws WHERE _variable = 'Rt' AND isfinite(value)),
nowcast AS (SELECT * FROM draws WHERE _variable = 'expected_nowcast_cases' AND isfinite(value))"""

SUMMARIZE_DRAWS = """
WITH quantiles AS (
    SELECT job_id, task_id, _variable, reference_date, count(*) AS n_values,
        quantile_cont(value, [0.025, 0.25, 0.5, 0.75, 0.975]) AS q
    FROM task_samples WHERE isfinite(value) GROUP BY ALL)
SELECT job_id, task_id, _variable, reference_date, unnest([50, 95]) AS width_pct, n_values, q[3] AS value,
    unnest([q[2], q[1]]) AS _lower, unnest([q[4], q[5]]) AS _upper
FROM quantiles
"""

# The pooled draws whose quantiles approx_rt_quantiles estimates.
POOLED_RT_DRAWS = f"""
WITH {_FINITE_DRAWS}
SELECT production_date, disease, reference_date, list(value ORDER BY value) AS drawn
FROM rt WHERE geo_value <> 'US' GROUP BY ALL
"""

REGIONAL_NOWCAST_FROM_DRAWS = f"""
WITH {_FINITE_DRAWS},
cells AS (
    SELECT production_date, disease, region_code, reference_date, geo_value, _draw, max(value) AS value
    FROM nowcast JOIN map_shapes USING (geo_value) WHERE region_code IS NOT NULL GROUP BY ALL),
counted AS (
    SELECT *, count(DISTINCT geo_value) OVER (PARTITION BY production_date, disease, region_code, reference_date)
        AS n_places
    FROM cells),
totals AS (
    SELECT production_date, disease, region_code, reference_date, n_places, _draw, sum(value) AS total
    FROM counted GROUP BY ALL HAVING count(*) = max(n_places))
SELECT production_date, disease, region_code, reference_date, n_places, count(*) AS n_draws,
    quantile_cont(total, 0.5) AS total_median, quantile_cont(total, 0.025) AS total_lower,
    quantile_cont(total, 0.975) AS total_upper
FROM totals GROUP BY ALL
"""

PROBABILITY_ABOVE_NATIONAL = f"""
WITH {_FINITE_DRAWS},
sets AS (SELECT production_date, geo_value, disease, reference_date, list(value) AS drawn FROM rt GROUP BY ALL)
SELECT production_date, place.geo_value, disease, reference_date, len(place.drawn) AS n_place,
    len(nation.drawn) AS n_national,
    list_avg([list_avg([(a > b)::INT + (a = b)::INT / 2 FOR b IN nation.drawn]) FOR a IN place.drawn]) AS p_above
FROM sets place JOIN sets nation USING (production_date, disease, reference_date)
WHERE place.geo_value <> 'US' AND nation.geo_value = 'US'
"""

SUSTAINED_GROWTH_PROBABILITY = f"""
WITH {_FINITE_DRAWS},
cells AS (SELECT production_date, geo_value, disease, _draw, reference_date, max(value) AS value FROM rt GROUP BY ALL),
weeks AS (
    SELECT *, min(value) OVER week AS lowest, max(value) OVER week AS highest FROM cells
    WINDOW week AS (PARTITION BY production_date, geo_value, disease, _draw ORDER BY reference_date
        RANGE INTERVAL 6 DAYS PRECEDING)
    QUALIFY count(*) OVER week = 7)
SELECT production_date, geo_value, disease, reference_date, count(*) AS n_draws,
    avg((lowest > 1)::INT) AS p_week_growing, avg((highest < 1)::INT) AS p_week_declining
FROM weeks GROUP BY ALL
"""

PEAK_DAY_DISTRIBUTION = f"""
WITH {_FINITE_DRAWS},
peaks AS (
    SELECT production_date, geo_value, disease, _draw,
        first(reference_date ORDER BY value DESC, reference_date) AS peak_date
    FROM nowcast GROUP BY ALL),
tally AS (SELECT production_date, geo_value, disease, peak_date, count(*) AS n_draws FROM peaks GROUP BY ALL)
SELECT *, n_draws / sum(n_draws) OVER run AS p_peak,
    sum(n_draws) OVER (run ORDER BY peak_date) / sum(n_draws) OVER run AS p_peaked_by
FROM tally WINDOW run AS (PARTITION BY production_date, geo_value, disease)
"""

CHAIN_CONVERGENCE = """
WITH chains AS (
    SELECT job_id, task_id, reference_date, _chain, count(*) AS n, avg(value) AS mean, var_samp(value) AS variance,
        count(DISTINCT value) > 1 AS varies
    FROM task_samples WHERE _variable = 'Rt' AND isfinite(value) GROUP BY ALL HAVING count(*) >= 2)
SELECT job_id, task_id, reference_date, count(*) AS n_chains, sum(n)::BIGINT AS n_values,
    CASE WHEN bool_or(varies) THEN sqrt((avg(n) - 1) / avg(n) + var_samp(mean) / avg(variance)) END AS r_hat
FROM chains GROUP BY ALL HAVING count(*) >= 2
"""

RERUN_POSTERIOR_SHIFT = f"""
WITH {LATEST_WEEKLY_RUNS},
sets AS (
    SELECT job_id, task_id, reference_date, avg(value) AS mean, list(value) AS drawn
    FROM task_samples WHERE _variable = 'Rt' AND isfinite(value) GROUP BY ALL),
replaced AS (SELECT * FROM tasks ANTI JOIN runs USING (job_id, task_id) JOIN sets USING (job_id, task_id)),
winning AS (SELECT * FROM runs JOIN sets USING (job_id, task_id))
SELECT a.job_id, a.task_id, reference_date, b.job_id AS winner_job_id, b.task_id AS winner_task_id,
    a.mean AS old_mean, b.mean AS new_mean,
    list_max([abs(list_avg([(v <= t)::INT FOR v IN a.drawn]) - list_avg([(v <= t)::INT FOR v IN b.drawn]))
        FOR t IN a.drawn || b.drawn]) AS ks_distance
FROM replaced a JOIN winning b USING (production_date, geo_value, disease, reference_date)
"""
