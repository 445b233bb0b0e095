"""DuckDB SQL equivalents of the queries in :mod:`trendspark.plans.runs`."""

from trendspark.plans.shared_sql import (
    IN_WINDOW,
    ORDER_BY_LATEST,
    RESOLVED_REQUESTS,
    SELECTED_RUNS,
    TASKS,
    instant,
)

DISCOVER_METADATA_FILES = f"""
SELECT path, if(contains(path, '/'), split_part(path, '/', 1), NULL) AS job_folder,
    make_timestamp(epoch_us(created_at)) AS created_at, strlen(content) AS n_bytes
FROM experiment_files WHERE ends_with(path, 'metadata.json') AND make_timestamp(epoch_us(created_at)) {IN_WINDOW}
"""

INGEST_METADATA_DOCUMENTS = rf"""
WITH documents AS (
    SELECT path, CASE WHEN json_valid(content) THEN if(json_type(content) = 'OBJECT', content, NULL) END AS body
    FROM experiment_files WHERE split_part(path, '/', -1) = 'metadata.json'),
entries AS (
    SELECT documents.path, key, arg_max_null(value ->> '$', id) AS text
    FROM documents, json_each(body) GROUP BY ALL),
fields AS (
    SELECT path, max(text) FILTER (key = 'job_id') AS job, max(text) FILTER (key = 'task_id') AS task,
        max(text) FILTER (key = 'disease') AS illness, max(text) FILTER (key = 'geo_value') AS place,
        max(text) FILTER (key = 'production_date') AS produced, max(text) FILTER (key = 'report_date') AS reported,
        max(text) FILTER (key = 'run_at') AS ran
    FROM entries GROUP BY path),
checked AS (
    SELECT *, {instant("ran")} AS ran_at,
        if(regexp_full_match(produced, '\d{{4}}-\d\d-\d\d'), try_cast(produced AS DATE), NULL) AS produced_on,
        if(regexp_full_match(reported, '\d{{4}}-\d\d-\d\d'), try_cast(reported AS DATE), NULL) AS reported_on,
        CASE WHEN body IS NULL THEN 'malformed'
            WHEN job || task || illness || place || reported || ran IS NULL THEN 'missing_field'
            WHEN reported_on IS NULL OR ran_at IS NULL OR (produced IS NOT NULL AND produced_on IS NULL)
                THEN 'bad_value'
            ELSE 'ok' END AS status
    FROM documents LEFT JOIN fields USING (path))
SELECT path, status, job AS job_id, task AS task_id, illness AS disease, place AS geo_value,
    produced_on AS production_date, reported_on AS report_date, ran_at AS run_at
FROM checked WHERE status = 'ok'
UNION ALL BY NAME
SELECT path, status FROM checked WHERE status <> 'ok'
"""

_JSON_FIELDS = r"""RECURSIVE nodes(path, pointer, field, parent, value) AS (
    SELECT path, '', '', NULL::VARCHAR, if(json_valid(content), content, NULL)::JSON AS body FROM experiment_files
    WHERE split_part(path, '/', -1) = 'metadata.json' AND json_type(body) = 'OBJECT'
    UNION ALL
    SELECT path, pointer || '/' || step, field || '/' || if(in_list, '*', replace(step, '*', '~2')), field, member
    FROM (
        SELECT nodes.path, pointer, field, json_type(nodes.value) = 'ARRAY' AS in_list, entry.value AS member, id,
            replace(replace(key, '~', '~0'), '/', '~1') AS step
        FROM nodes, json_each(nodes.value) entry WHERE json_type(nodes.value) IN ('OBJECT', 'ARRAY'))
    QUALIFY row_number() OVER (PARTITION BY path, pointer, step ORDER BY id DESC) = 1),
kinded AS (
    SELECT *, value ->> '$' AS text, CASE
        WHEN text IS NULL THEN NULL
        WHEN json_type(value) = 'ARRAY' THEN 'list'
        WHEN json_type(value) LIKE '%BIGINT' THEN if(try_cast(text AS BIGINT) IS NULL, 'double', 'bigint')
        WHEN json_type(value) <> 'VARCHAR' THEN lower(json_type(value))
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL THEN 'date'
        ELSE 'string' END AS kind
    FROM nodes WHERE field <> ''),
counted AS (
    SELECT field, parent, kind, count(DISTINCT path) AS n_documents, min(path) AS path FROM kinded GROUP BY ALL),
listed AS (
    SELECT field, parent, coalesce(string_agg(kind, ',' ORDER BY kind), '') AS kinds, count(kind) > 1 AS conflict,
        sum(n_documents)::BIGINT AS n_documents,
        first(path ORDER BY n_documents, path) FILTER (kind IS NOT NULL) AS rarest
    FROM counted GROUP BY field, parent),
fields AS (
    SELECT *, CASE WHEN kinds = '' THEN 'boolean' WHEN kinds = 'bigint,double' THEN 'double' WHEN conflict THEN 'string'
        ELSE kinds END AS data_type
    FROM listed)"""

INFER_METADATA_TABLE = f"""
WITH {_JSON_FIELDS},
stored AS (
    SELECT * FROM fields WHERE parent = ''
    UNION ALL SELECT fields.* FROM fields JOIN stored ON fields.parent = stored.field AND stored.data_type <> 'string')
SELECT path, pointer AS field, data_type, if(data_type = 'boolean', text, NULL)::BOOLEAN AS boolean_value,
    if(data_type = 'bigint', text, NULL)::BIGINT AS bigint_value,
    if(data_type = 'double', text, NULL)::DOUBLE AS double_value,
    if(data_type = 'date', text, NULL)::DATE AS date_value, if(data_type = 'string', text, NULL) AS string_value
FROM kinded JOIN stored USING (field) WHERE text IS NOT NULL AND data_type NOT IN ('object', 'list')
"""

METADATA_FIELD_TYPES = f"""
WITH {_JSON_FIELDS}
SELECT field, data_type, kinds, n_documents, conflict, if(conflict, rarest, NULL) AS example FROM fields
"""

REVIEWED_RUNS = f"""
WITH {TASKS},
runs AS (
    SELECT *, run_at < max(run_at) OVER (PARTITION BY production_date, geo_value, disease) AS is_outdated FROM tasks)
SELECT d.*, job_id, task_id, run_at, is_outdated
FROM (
    SELECT production_date, geo_value, disease, make_timestamp(epoch_us(decided_at)) AS decided_at
    FROM review_exclusions) d
LEFT JOIN runs r ON r.production_date = d.production_date AND r.geo_value = d.geo_value AND r.disease = d.disease
    AND run_at <= decided_at
QUALIFY row_number() OVER (PARTITION BY d.production_date, d.geo_value, d.disease, decided_at {ORDER_BY_LATEST}) = 1
"""

CANDIDATE_RUNS = f"""
WITH {TASKS}
SELECT disease, geo_value, production_date, job_id, task_id, report_date, run_at, model
FROM tasks WHERE production_date = DATE '2025-01-29' AND run_at {IN_WINDOW} AND created_at {IN_WINDOW}
"""

SELECT_LATEST_RUNS = f"""
WITH {TASKS}
SELECT disease, geo_value, production_date, job_id, task_id, report_date, run_at, model,
    job_id || '/samples/' || task_id || '.parquet' AS blob_samples_path,
    job_id || '/summaries/' || task_id || '.parquet' AS blob_summaries_path
FROM tasks
WHERE run_at BETWEEN TIMESTAMP '2025-01-08' AND TIMESTAMP '2025-01-31'
    AND created_at BETWEEN TIMESTAMP '2025-01-08' AND TIMESTAMP '2025-01-31'
QUALIFY row_number() OVER (PARTITION BY disease, geo_value, production_date {ORDER_BY_LATEST}) = 1
"""

RUN_SELECTION_AUDIT = f"""
WITH {SELECTED_RUNS}
SELECT t.job_id, t.task_id, disease, geo_value,
    CASE WHEN t.run_at IS NULL THEN 'bad_run_at'
        WHEN t.run_at NOT {IN_WINDOW} THEN 'outside_window'
        WHEN t.created_at NOT {IN_WINDOW} THEN 'file_outside_window'
        WHEN t.production_date IS DISTINCT FROM DATE '2025-01-29' THEN 'other_production_date'
        WHEN t.job_id = runs.job_id AND t.task_id = runs.task_id THEN 'selected'
        ELSE 'superseded' END AS fate,
    runs.job_id AS winner_job_id, runs.task_id AS winner_task_id
FROM tasks t LEFT JOIN runs USING (disease, geo_value)
"""

RELEASE_JOBS = f"WITH {SELECTED_RUNS} SELECT DISTINCT job_id FROM runs"

RELEASE_RUN_DATE = f"""
WITH {SELECTED_RUNS} SELECT min(run_at::DATE) AS run_date, count(DISTINCT run_at::DATE) AS n_run_dates FROM runs
"""

RELEASE_REPORT_DATES = f"WITH {SELECTED_RUNS} SELECT report_date, count(*) AS n_tasks FROM runs GROUP BY ALL"

RESOLVE_RELEASE_REQUESTS = f"WITH {RESOLVED_REQUESTS} SELECT * FROM resolved"

TASK_LOG_TRIAGE = r"""
WITH lines AS (
    SELECT path, regexp_replace(unnest(string_split(content, chr(10))), '\r$', '') AS line
    FROM experiment_files WHERE ends_with(path, '/stdout.log') OR ends_with(path, '/stderr.log')),
parsed AS (
    SELECT path, unnest(regexp_extract(
        line, '(?s)^(WARN|ERROR) \[(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)\] (.*)$',
        ['level', 'written', 'message']))
    FROM lines)
SELECT split_part(path, '/', 1) AS job_folder, level, regexp_replace(message, '[0-9]+', '#', 'g') AS pattern,
    count(*) AS n_lines, count(DISTINCT regexp_replace(path, '/[^/]*$', '')) AS n_tasks,
    min(try_cast(written AS TIMESTAMP)) AS first_seen, max(try_cast(written AS TIMESTAMP)) AS last_seen
FROM parsed WHERE try_cast(written AS TIMESTAMP) IS NOT NULL GROUP BY ALL
"""
