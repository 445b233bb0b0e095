"""DuckDB reference SQL for :mod:`trendspark.plans.review`."""

from trendspark.plans.shared_sql import (
    RUN_SUMMARIES,
    SELECTED_RUNS,
    VISITS,
    WIDTH_50,
    WIDTH_95,
    LATEST_WEEKLY_RUNS,
)
from trendspark.plans.visits_sql import COMPARED_COUNTS

_IS_COUNT = "_variable IN ('processed_obs_data', 'expected_obs_cases', 'expected_nowcast_cases')"

_MEDIANS = """max(value) FILTER (_variable = 'processed_obs_data') AS processed_obs_data,
    max(value) FILTER (_variable = 'expected_obs_cases') AS expected_obs_cases,
    max(value) FILTER (_variable = 'expected_nowcast_cases') AS expected_nowcast_cases"""

_BOUNDS = """max(_lower) FILTER (_variable = 'expected_obs_cases') AS _lower_expected_obs_cases,
    max(_upper) FILTER (_variable = 'expected_obs_cases') AS _upper_expected_obs_cases,
    max(_lower) FILTER (_variable = 'expected_nowcast_cases') AS _lower_expected_nowcast_cases,
    max(_upper) FILTER (_variable = 'expected_nowcast_cases') AS _upper_expected_nowcast_cases"""

_MERGED = f"""{SELECTED_RUNS},
merged AS (SELECT * FROM task_summaries SEMI JOIN runs USING (job_id, task_id)),
points AS (SELECT time, reference_date, geo_value, disease, {_MEDIANS} FROM merged WHERE {_IS_COUNT} GROUP BY ALL),
panels AS (SELECT DISTINCT geo_value AS panel_geo, unnest(['COVID-19', 'Influenza']) AS disease FROM merged),
panel_rows AS (
    SELECT panel_geo, merged.* FROM panels JOIN merged USING (disease)
    WHERE geo_value IN (panel_geo, 'US') AND _variable = 'Rt' AND reference_date <= DATE '2025-01-29')"""

_OBSERVED = f"""{VISITS},
observed AS (SELECT * FROM counts WHERE report_date = DATE '2025-01-29' AND reference_date >= DATE '2024-12-04')"""

PIVOT_SUMMARIES = f"""
SELECT job_id, task_id, time, reference_date, geo_value, disease, _width, {_MEDIANS}, {_BOUNDS},
    count(*) > count(DISTINCT _variable) AS has_repeats
FROM task_summaries WHERE {_IS_COUNT} GROUP BY ALL
"""

REVIEW_POINT_ESTIMATES = f"WITH {_MERGED} SELECT * FROM points"

REVIEW_OBSERVATIONS = f"""
WITH {_MERGED}, {COMPARED_COUNTS}
SELECT reference_date, geo_value, disease, is_total, time, raw_obs_data, raw_obs_data_prev_wk,
    processed_obs_data, expected_obs_cases, expected_nowcast_cases
FROM with_totals LEFT JOIN points USING (reference_date, geo_value, disease) WHERE report_date = DATE '2025-01-29'
"""

REVIEW_VISIT_SERIES = f"""
SELECT geo_value, disease, * EXCLUDE (geo_value, disease, is_total, time) FROM ({REVIEW_OBSERVATIONS}) ORDER BY 1, 2, 3
"""

REVIEW_INTERVALS = f"""
WITH {_MERGED}, {_OBSERVED}
SELECT time, reference_date, geo_value, disease, _width, {_BOUNDS}
FROM merged WHERE {_IS_COUNT} AND reference_date <= (SELECT max(reference_date) FROM observed)
GROUP BY ALL HAVING count(value) FILTER (_variable = 'processed_obs_data') = 0
"""

INTERVAL_RIBBONS = f"""
WITH {_MERGED}, {_OBSERVED},
corners AS (
    SELECT geo_value, disease, 'Est. Total Interval: ' || round(_width, 2) AS label, reference_date, time,
        max(_upper) AS high, max(_lower) AS low
    FROM merged
    WHERE _variable = 'expected_nowcast_cases' AND isfinite(_width)
        AND reference_date <= (SELECT max(reference_date) FROM observed)
    GROUP BY ALL),
outlines AS (
    SELECT geo_value, disease, label,
        list({{x: reference_date, y: high}} ORDER BY reference_date, time)
            || list({{x: reference_date, y: low}} ORDER BY reference_date DESC, time DESC) AS outline
    FROM corners GROUP BY ALL)
SELECT geo_value, disease, label, generate_subscripts(outline, 1)::INT AS position, unnest(outline, recursive := true)
FROM outlines
"""

REVIEW_PLACES = f"WITH {_MERGED} SELECT DISTINCT geo_value FROM merged ORDER BY 1"

RT_PANELS_WITH_NATIONAL = f"""
WITH {_MERGED},
series AS (
    SELECT * EXCLUDE (_lower, _upper), 'Median' AS kind FROM panel_rows WHERE {WIDTH_50}
    UNION ALL BY NAME SELECT * EXCLUDE (value), '50% Width' AS kind FROM panel_rows WHERE {WIDTH_50}
    UNION ALL BY NAME SELECT * EXCLUDE (value), '95% Width' AS kind FROM panel_rows WHERE {WIDTH_95})
SELECT panel_geo, disease, geo_value, reference_date, geo_value || ' ' || kind AS label,
    if(geo_value = 'US', 1, 2) AS draw_order, value, _lower, _upper
FROM series
"""

REVIEW_REPORT_TABLES = f"""
WITH {_MERGED}, {_OBSERVED}
SELECT disease, panel_geo AS geo_value, panel_geo || ': ' || disease || ' ED Visits' AS title,
    (SELECT count(*) FROM panel_rows r WHERE r.panel_geo = p.panel_geo AND r.disease = p.disease) AS n_rt_rows,
    (SELECT count(DISTINCT reference_date) FROM observed o
     WHERE o.disease = p.disease AND o.geo_value IS NOT NULL AND p.panel_geo IN (o.geo_value, 'US')
    ) AS n_observed_days
FROM panels p
"""

PUBLISH_LATEST_REVIEW = f"""
WITH {LATEST_WEEKLY_RUNS}, {RUN_SUMMARIES},
publications (disease, production_date, precedence) AS (
    VALUES ('Influenza', DATE '2025-01-29', 1), ('Influenza', DATE '2025-01-22', 2),
        ('Influenza', DATE '2025-01-15', 3), ('COVID-19', DATE '2025-01-22', 1), ('COVID-19', DATE '2025-01-15', 2))
SELECT disease, production_date, geo_value, reference_date, value, _lower, _upper, _width
FROM summaries JOIN publications USING (disease, production_date)
WHERE _variable = 'Rt' AND reference_date <= report_date
QUALIFY rank() OVER (PARTITION BY disease ORDER BY precedence) = 1
"""

EXPORT_REVIEW_CHARTS = f"""
WITH {SELECTED_RUNS}, {VISITS},
merged AS (SELECT * FROM task_summaries SEMI JOIN runs USING (job_id, task_id)),
entries AS (
    SELECT disease, if(_variable = 'Rt', 'rt', 'intervals') AS chart, geo_value, reference_date, time, _width,
        max(value) FILTER (_variable = 'Rt') AS value, max(_lower) AS _lower, max(_upper) AS _upper
    FROM merged
    WHERE disease IN ('COVID-19', 'Influenza') AND CASE _variable
        WHEN 'Rt' THEN reference_date <= DATE '2025-01-29'
        WHEN 'expected_nowcast_cases' THEN _width IS NOT NULL AND reference_date <= (
            SELECT max(reference_date) FROM visit_rows
            WHERE report_date = DATE '2025-01-29' AND reference_date >= report_date - 56) END
    GROUP BY ALL)
SELECT panel_geo, disease, chart,
    row_number() OVER (
        PARTITION BY panel_geo, disease, chart ORDER BY geo_value != 'US', reference_date, time, _width NULLS FIRST
    )::INT AS position,
    entries.* EXCLUDE (disease, chart)
FROM (SELECT DISTINCT geo_value AS panel_geo FROM merged)
JOIN entries ON geo_value = panel_geo OR (geo_value = 'US' AND chart = 'rt')
"""
