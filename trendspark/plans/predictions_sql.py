"""DuckDB reference SQL for :mod:`trendspark.plans.predictions`: one query result, plus evaluation data."""

from trendspark.plans.shared_sql import (
    DAILY_TRENDS,
    RUN_SUMMARIES,
    VISITS,
    WIDTH_50,
    LATEST_WEEKLY_RUNS,
)

LEARN_TREND_RECALIBRATION = f"""
WITH {LATEST_WEEKLY_RUNS}, {DAILY_TRENDS},
bins AS (
    SELECT disease, (100 * a.n_growing // a.n_draws)::INT AS p_percent, count(*) AS n_examples,
        count(*) FILTER (b.p_growing > 0.5) AS n_hits
    FROM daily a JOIN daily b USING (geo_value, disease, reference_date)
    WHERE b.production_date = a.production_date + 7 AND a.report_date - reference_date BETWEEN 1 AND 7 GROUP BY ALL),
stretches AS (
    SELECT disease, a.p_percent AS low, b.p_percent AS high, sum(b.n_hits) OVER onward / sum(b.n_examples) OVER onward
        AS rate
    FROM bins a JOIN bins b USING (disease) WHERE a.p_percent <= b.p_percent
    WINDOW onward AS (PARTITION BY disease, a.p_percent ORDER BY b.p_percent)),
best_start AS (
    SELECT disease, p_percent, n_examples, high, max(rate) AS rate
    FROM bins JOIN stretches USING (disease) WHERE p_percent BETWEEN low AND high GROUP BY ALL)
SELECT disease, p_percent, n_examples, min(rate) AS p_calibrated FROM best_start GROUP BY ALL
"""

# Input counts for learn_count_revisions, with their revised values one week later.
FRESH_AND_REVISED_COUNTS = f"""
WITH {VISITS}
SELECT geo_value, disease, reference_date, fresh.visits, revised.visits AS revised_visits
FROM counts fresh LEFT JOIN (SELECT * FROM counts WHERE report_date = DATE '2025-02-05') revised
    USING (geo_value, disease, reference_date)
WHERE fresh.report_date = DATE '2025-01-29' AND geo_value IS NOT NULL
    AND reference_date BETWEEN DATE '2025-01-22' AND DATE '2025-01-28'
"""

# Input curves for cluster_rt_trajectories.
RECENT_RT_CURVES = f"""
WITH {LATEST_WEEKLY_RUNS}, {RUN_SUMMARIES},
days AS (
    SELECT production_date, geo_value, disease, reference_date, max(value) AS rt FROM summaries
    WHERE _variable = 'Rt' AND {WIDTH_50} AND isfinite(value) AND report_date - reference_date BETWEEN 1 AND 14
    GROUP BY ALL)
SELECT production_date, geo_value, disease, list(rt ORDER BY reference_date) AS curve
FROM days GROUP BY ALL HAVING count(*) = 14
"""
