"""DuckDB SQL equivalents of the queries in :mod:`trendspark.plans.trends`."""

from trendspark.plans.shared_sql import (
    CURRENT_INDEX,
    CURRENT_TRENDS,
    DAILY_TRENDS,
    FINAL_DATES,
    FINITE_RT,
    ORDER_BY_LATEST,
    P_GROWING,
    RUN_SUMMARIES,
    SELECTED_RUNS,
    TASKS,
    WIDTH_50,
    LATEST_WEEKLY_RUNS,
    category,
)

GROWTH_CATEGORIES = f"""
SELECT geo_value, disease, reference_date, {P_GROWING} AS p_growing, {category("p_growing")} AS five_cat_p_growing
FROM task_samples WHERE _variable = 'Rt' GROUP BY geo_value, disease, reference_date
"""

RELEASE_RT_DRAWS = f"""
WITH {SELECTED_RUNS}
SELECT geo_value, disease, reference_date, value AS "Rt"
FROM task_samples SEMI JOIN runs USING (job_id, task_id) WHERE _variable = 'Rt'
"""

# Trend category, hex colour, and lower and upper growth probability thresholds.
BANDS = """bands (cat, hex, lower_threshold, upper_threshold) AS (
    VALUES ('Declining', '#006166', 0e0, 0.10e0), ('Likely Declining', '#3bbbb0', 0.10e0, 0.25e0),
        ('Not Changing', '#bdbdbd', 0.25e0, 0.75e0), ('Likely Growing', '#b83d93', 0.75e0, 0.90e0),
        ('Growing', '#6d085a', 0.90e0, 1e0))"""

GROWTH_BANDS = f"""
WITH {BANDS}
SELECT * EXCLUDE (five_cat_p_growing) FROM ({GROWTH_CATEGORIES}) ASOF LEFT JOIN bands ON p_growing <= upper_threshold
"""

TREND_STREAKS = f"""
WITH {LATEST_WEEKLY_RUNS}, {DAILY_TRENDS},
days AS (SELECT production_date, geo_value, disease, reference_date, {category("p_growing")} AS category FROM daily),
islands AS (
    SELECT *, reference_date - row_number()
        OVER (PARTITION BY production_date, geo_value, disease, category ORDER BY reference_date)::INT AS island
    FROM days),
streaks AS (
    SELECT production_date, geo_value, disease, min(reference_date) AS start_date, max(reference_date) AS end_date,
        count(*)::INT AS n_days, category
    FROM islands GROUP BY production_date, geo_value, disease, category, island)
SELECT s.*, d.category AS previous_category
FROM streaks s LEFT JOIN days d ON s.production_date = d.production_date AND s.geo_value = d.geo_value
    AND s.disease = d.disease AND d.reference_date = s.start_date - 1
"""

TREND_TRANSITIONS = f"""
WITH {LATEST_WEEKLY_RUNS}, {CURRENT_TRENDS},
published AS (
    SELECT production_date, geo_value, disease, category
    FROM runs LEFT JOIN trends USING (production_date, geo_value, disease)),
moves AS (
    SELECT production_date, disease, coalesce(earlier.category, 'Not Estimated') AS from_category,
        coalesce(published.category, 'Not Estimated') AS to_category
    FROM published FULL JOIN (SELECT * REPLACE (production_date + 7 AS production_date) FROM published) earlier
        USING (production_date, geo_value, disease))
SELECT *, count(*) AS n_places FROM moves
WHERE production_date IN (SELECT production_date FROM runs INTERSECT SELECT production_date + 7 FROM runs)
GROUP BY ALL
"""

TREND_CALIBRATION = f"""
WITH {LATEST_WEEKLY_RUNS}, {CURRENT_TRENDS},
calls AS (
    SELECT disease, category, trends.p_growing, (later.p_growing > 0.5)::INT AS outcome
    FROM trends JOIN daily later USING (geo_value, disease, reference_date)
    WHERE later.production_date = trends.production_date + 7)
SELECT disease, category, count(*) AS n_calls, avg(p_growing) AS mean_p, avg(outcome) AS outcome_rate,
    avg((p_growing - outcome) ** 2) AS brier
FROM calls GROUP BY ALL
"""

LINE_INTERVAL_RANKING = f"""
WITH {SELECTED_RUNS}, {FINAL_DATES}, {FINITE_RT},
estimates AS (SELECT * FROM runs JOIN rt USING (job_id, task_id))
SELECT disease, place.geo_value, reference_date, place.rt_median, place.rt_lower, place.rt_upper,
    rank() OVER (PARTITION BY disease ORDER BY place.rt_median DESC) AS rt_rank, nation.rt_median AS national_median
FROM estimates place
SEMI JOIN final_dates USING (job_id, task_id, reference_date)
LEFT JOIN (SELECT * FROM estimates WHERE geo_value = 'US') nation USING (disease, reference_date)
WHERE place.geo_value <> 'US' AND place.rt_median IS NOT NULL
"""

PUBLISHED_ESTIMATES_BY_RELEASE = f"""
WITH {TASKS}, {CURRENT_INDEX}, {FINAL_DATES}, {FINITE_RT},
releases AS (
    SELECT release_date, max(run_date) AS run_date FROM current_index WHERE release_date IS NOT NULL GROUP BY ALL),
published AS (
    SELECT release_date, job_id, task_id, run_date, production_date, geo_value, disease
    FROM releases JOIN tasks ON run_at::DATE = run_date WHERE production_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY release_date, disease, geo_value, production_date {ORDER_BY_LATEST}) = 1)
SELECT published.*, reference_date AS final_date, rt_median
FROM published LEFT JOIN final_dates USING (job_id, task_id) LEFT JOIN rt USING (job_id, task_id, reference_date)
"""

RT_REVISIONS_BETWEEN_RELEASES = f"""
WITH {LATEST_WEEKLY_RUNS}, {FINITE_RT},
estimates AS (SELECT * FROM runs JOIN rt USING (job_id, task_id) WHERE rt_median IS NOT NULL)
SELECT a.production_date, a.geo_value, a.disease, a.reference_date, a.rt_median,
    b.production_date AS previous_production_date, b.rt_median AS previous_median,
    a.rt_median - b.rt_median AS revision, (a.rt_median > 1) <> (b.rt_median > 1) AS crossed_one,
    if(b.rt_lower IS NULL OR b.rt_upper IS NULL, NULL, a.rt_median < b.rt_lower OR a.rt_median > b.rt_upper)
        AS left_interval
FROM estimates a ASOF JOIN estimates b ON a.geo_value = b.geo_value AND a.disease = b.disease
    AND a.reference_date = b.reference_date AND a.production_date > b.production_date
"""

NATIONAL_LEAD_LAG = f"""
WITH {LATEST_WEEKLY_RUNS}, {RUN_SUMMARIES},
curves AS (
    SELECT geo_value, disease, reference_date, first(value ORDER BY production_date DESC, value DESC) AS rt
    FROM summaries WHERE _variable = 'Rt' AND {WIDTH_50} AND isfinite(value) AND reference_date < report_date
    GROUP BY ALL)
SELECT place.geo_value, disease, (nation.reference_date - place.reference_date)::INT AS lead_days, count(*) AS n_days,
    if(count(DISTINCT place.rt) > 1 AND count(DISTINCT nation.rt) > 1, corr(place.rt, nation.rt), NULL) AS correlation
FROM curves place JOIN curves nation USING (disease)
WHERE place.geo_value <> 'US' AND nation.geo_value = 'US' AND abs(nation.reference_date - place.reference_date) <= 14
GROUP BY 1, 2, 3 HAVING count(*) >= 10
"""
