"""DuckDB SQL equivalents of the queries in :mod:`trendspark.plans.visits`."""

from trendspark.plans.shared_sql import VISITS, friday

_FACILITY_COUNT_KEY = "facility_id, geo_value, disease, metric, reference_date"

_CALENDAR = """calendar AS (
    SELECT report_date, lag(report_date) OVER dates AS preceding_date, lead(report_date) OVER dates AS following_date,
        row_number() OVER dates AS number
    FROM (SELECT DISTINCT report_date FROM visit_snapshots) WINDOW dates AS (ORDER BY report_date))"""

COMPARED_COUNTS = f"""{VISITS},
compared AS (
    SELECT this.report_date, this.reference_date, this.geo_value, this.disease, false AS is_total,
        this.visits AS raw_obs_data, earlier.visits AS raw_obs_data_prev_wk
    FROM counts this LEFT JOIN counts earlier ON earlier.report_date = this.report_date - 7
        AND earlier.reference_date = this.reference_date AND earlier.geo_value = this.geo_value
        AND earlier.disease = this.disease
    WHERE this.reference_date >= this.report_date - 56),
with_totals AS (
    SELECT * FROM compared
    UNION ALL
    SELECT report_date, reference_date, 'US', disease, true, sum(raw_obs_data)::BIGINT,
        coalesce(sum(raw_obs_data_prev_wk), 0)::BIGINT
    FROM compared WHERE geo_value <> 'US' GROUP BY ALL)"""

EMERGENCY_VISITS = (
    f"WITH {VISITS} SELECT * FROM visit_rows WHERE reference_date >= report_date - 56"
)

SNAPSHOT_FLAW_COUNTS = """
WITH checked AS (
    SELECT report_date, value AS visits, disease IS NULL AS no_disease,
        disease NOT IN ('COVID-19', 'COVID-19/Omicron', 'Influenza') AS misspelled_disease,
        reference_date IS NULL AS no_day, report_date - reference_date NOT BETWEEN 0 AND 180 AS implausible_day,
        geo_value IS NULL AS no_place, geo_value = 'US' AS filed_under_nation, value IS NULL AS no_count,
        value < 0 AS negative_count,
        row_number() OVER (PARTITION BY report_date, reference_date, geo_value, facility_id, disease, value) > 1
            AS repeated_row
    FROM visit_snapshots
    WHERE metric = 'count_ed_visits'
        AND coalesce(lower(trim(disease, ' ')) IN ('covid-19', 'covid-19/omicron', 'influenza'), true))
SELECT report_date, flaw, count(*) AS n_rows, coalesce(sum(visits), 0)::BIGINT AS visits
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (report_date, visits)) INTO NAME flaw VALUE applies)
WHERE applies GROUP BY report_date, flaw
"""

NATIONAL_VISIT_TOTALS = f"""
WITH {COMPARED_COUNTS} SELECT * EXCLUDE (is_total, raw_obs_data_prev_wk) FROM with_totals WHERE is_total
"""

SNAPSHOT_REVISIONS = f"""
WITH {COMPARED_COUNTS} SELECT * FROM with_totals WHERE report_date - 7 IN (SELECT report_date FROM visit_snapshots)
"""

SNAPSHOT_CHANGE_FEED = f"""
WITH {_CALENDAR},
renamed AS (SELECT * REPLACE (if(disease = 'COVID-19/Omicron', 'COVID-19', disease) AS disease) FROM visit_snapshots),
totals AS (SELECT report_date, struct_pack({_FACILITY_COUNT_KEY}) AS cell, coalesce(sum(value), 0)::BIGINT AS total
    FROM renamed GROUP BY ALL),
earlier AS (
    SELECT following_date AS report_date, cell, total AS old_value FROM totals JOIN calendar USING (report_date))
SELECT report_date, unnest(cell),
    CASE WHEN old_value IS NULL THEN 'added' WHEN total IS NULL THEN 'removed' ELSE 'revised' END AS change,
    old_value, total AS new_value
FROM totals FULL JOIN earlier USING (report_date, cell) JOIN calendar USING (report_date)
WHERE preceding_date IS NOT NULL AND cell['reference_date'] >= report_date - 56 AND old_value IS DISTINCT FROM total
"""

SNAPSHOT_VALUE_HISTORY = f"""
WITH {_CALENDAR},
totals AS (SELECT report_date, {_FACILITY_COUNT_KEY}, coalesce(sum(value), 0)::BIGINT AS total FROM visit_snapshots GROUP BY ALL),
islands AS (
    SELECT *, number - row_number() OVER (PARTITION BY {_FACILITY_COUNT_KEY}, total ORDER BY number) AS island
    FROM totals JOIN calendar USING (report_date))
SELECT {_FACILITY_COUNT_KEY}, min(report_date) AS valid_from, arg_max_null(following_date, number) AS valid_to, total AS value
FROM islands GROUP BY {_FACILITY_COUNT_KEY}, total, island
"""

REVISION_TOP_FACILITIES = f"""
WITH {VISITS},
weeks AS (SELECT report_date AS week FROM visit_snapshots INTERSECT SELECT report_date + 7 FROM visit_snapshots),
days AS (
    SELECT week, geo_value, disease, facility_id, reference_date,
        coalesce(sum(value) FILTER (report_date = week), 0) - coalesce(sum(value) FILTER (report_date < week), 0)
            AS change
    FROM weeks JOIN visit_rows ON report_date IN (week, week - 7)
    WHERE week - reference_date BETWEEN 8 AND 56 AND facility_id IS NOT NULL AND geo_value IS NOT NULL
    GROUP BY week, geo_value, disease, facility_id, reference_date),
facilities AS (
    SELECT week, geo_value, disease, facility_id, sum(change)::BIGINT AS net_change,
        sum(abs(change))::BIGINT AS gross_change
    FROM days GROUP BY ALL HAVING gross_change > 0)
SELECT week AS report_date, geo_value, disease,
    row_number() OVER (series ORDER BY gross_change DESC, facility_id)::INT AS position,
    facility_id, net_change, gross_change, gross_change / sum(gross_change) OVER series AS share
FROM facilities WINDOW series AS (PARTITION BY week, geo_value, disease) QUALIFY position <= 3
"""

REPORTING_DELAY_PROFILE = f"""
WITH {VISITS}, {_CALENDAR},
settled AS (
    SELECT * FROM counts
    WHERE report_date = (SELECT max(report_date) FROM calendar) AND reference_date <= report_date - 14
        AND geo_value IS NOT NULL),
pairs AS (
    SELECT calendar.report_date, geo_value, disease, reference_date, visits AS settled_visits
    FROM settled JOIN calendar ON calendar.report_date < settled.report_date
        AND calendar.report_date - reference_date BETWEEN 1 AND 28)
SELECT geo_value, disease, (report_date - reference_date)::INT AS delay_days, count(*) AS n_days,
    coalesce(sum(visits), 0)::BIGINT AS early_total, sum(settled_visits)::BIGINT AS settled_total,
    early_total / nullif(settled_total, 0) AS completeness
FROM pairs LEFT JOIN counts USING (report_date, geo_value, disease, reference_date) GROUP BY 1, 2, 3
"""

FACILITY_DROPOUTS = f"""
WITH {_CALENDAR},
facilities AS (
    SELECT facility_id, min(report_date) AS first_seen FROM visit_snapshots WHERE facility_id IS NOT NULL GROUP BY ALL),
silent AS (
    SELECT report_date, facility_id, report_date - unnest(range(1, 57))::INT AS day
    FROM facilities JOIN calendar ON report_date >= first_seen
    EXCEPT
    SELECT report_date, facility_id, reference_date FROM visit_snapshots WHERE value IS NOT NULL),
islands AS (
    SELECT *, day - row_number() OVER (PARTITION BY report_date, facility_id ORDER BY day)::INT AS island FROM silent)
SELECT report_date, facility_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days,
    max(day) = report_date - 1 AS ongoing
FROM islands GROUP BY report_date, facility_id, island HAVING count(*) >= 3
"""

COUNT_SPIKE_FLAGS = f"""
WITH {VISITS},
surrounded AS (
    SELECT report_date, geo_value, disease, a.reference_date, a.visits, median(b.visits::DOUBLE) AS baseline,
        mad(b.visits::DOUBLE) AS spread
    FROM counts a JOIN counts b USING (report_date, geo_value, disease)
    WHERE abs(a.reference_date - b.reference_date) BETWEEN 1 AND 7 GROUP BY ALL HAVING count(*) >= 7)
SELECT *, if(visits > baseline, 'spike', 'dip') AS direction
FROM surrounded WHERE abs(visits - baseline) > 5 * greatest(spread, 1)
"""

# Exact distinct counts that approx_reporting_facilities estimates.
EXACT_REPORTING_FACILITIES = f"""
WITH {VISITS},
seen AS (
    SELECT *, {friday("reference_date")} AS week_ending FROM visit_rows
    WHERE value > 0 AND facility_id IS NOT NULL AND reference_date IS NOT NULL)
SELECT report_date, disease, week_ending, count(*) AS n_rows, count(DISTINCT facility_id) AS n_facilities
FROM seen GROUP BY report_date, disease, ROLLUP (week_ending)
"""

_ALTERNATING_FITS = ",".join(
    f"""
levels_{step} AS MATERIALIZED (
    SELECT geo_value, disease, reference_date, count(*) AS n_reporting, sum(cell)::BIGINT AS visits,
        coalesce(sum(cell) / nullif(sum(size), 0), 0) AS level
    FROM cells JOIN sizes_{step - 1} USING (geo_value, disease, facility_id) GROUP BY ALL),
sizes_{step} AS MATERIALIZED (
    SELECT geo_value, disease, facility_id, coalesce(sum(cell) / nullif(sum(level), 0), 0) AS size
    FROM cells JOIN levels_{step} USING (geo_value, disease, reference_date) GROUP BY ALL)"""
    for step in range(1, 11)
)

COVERAGE_ADJUSTED_COUNTS = f"""
WITH {VISITS},
cells AS MATERIALIZED (
    SELECT geo_value, disease, facility_id, reference_date, sum(value) AS cell FROM visit_rows
    WHERE report_date = DATE '2025-01-29' AND reference_date >= DATE '2024-12-04' AND value >= 0
        AND geo_value IS NOT NULL AND facility_id IS NOT NULL
    GROUP BY ALL),
sizes_0 AS (SELECT DISTINCT geo_value, disease, facility_id, 1e0 AS size FROM cells), {_ALTERNATING_FITS}
SELECT geo_value, disease, reference_date, n_reporting, visits, level * capacity AS adjusted_visits
FROM levels_10 JOIN (SELECT geo_value, disease, sum(size) AS capacity FROM sizes_10 GROUP BY ALL)
    USING (geo_value, disease)
"""
