"""DuckDB SQL equivalents of the run monitoring queries."""

from wattmill.plans.files_sql import parse_date_sql

_RUN_DAY = "split_part(execution_date, 'T', 1)"
_REDACT_API_KEY_ARGS = r"'api_key=[^& \t\n\v\f\r]*', 'api_key=***', 'g'"
_LATEST_ATTEMPTS_CTE = """last_tries AS (
    SELECT * FROM task_attempts
    QUALIFY row_number() OVER (
        PARTITION BY run_id, task ORDER BY try_number DESC, attempt_id DESC) = 1)"""

MISSING_RUN_DATES = f"""
WITH calendar AS (
    SELECT workflow,
           unnest(generate_series(DATE '2025-01-01', DATE '2025-03-31', INTERVAL 1 DAY))::DATE
               AS run_date
    FROM (SELECT DISTINCT workflow FROM workflow_runs))
SELECT workflow, run_date, run_date::VARCHAR || 'T00:00:00' AS execution_date,
       run_date - 1 AS data_date
FROM calendar
WHERE NOT EXISTS (SELECT 1 FROM workflow_runs
                  WHERE workflow = calendar.workflow AND {_RUN_DAY} = run_date::VARCHAR)
"""

RUN_DATES_TO_RETRY = f"""
SELECT workflow, run_date, run_date - 1 AS data_date, count(*) AS failed_runs,
       max(run_id) AS last_run_id
FROM (SELECT *, {parse_date_sql(_RUN_DAY)} AS run_date FROM workflow_runs)
WHERE run_date IS NOT NULL
GROUP BY workflow, run_date HAVING count(*) = count(*) FILTER (status = 'failed')
"""

RUN_SUCCESS_REPORT = f"""
WITH {_LATEST_ATTEMPTS_CTE}, done AS (SELECT * FROM last_tries WHERE status = 'success')
SELECT runs.run_id, workflow, {_RUN_DAY} AS run_day,
       coalesce(generation.rows_loaded, 0) AS generation_rows,
       coalesce(sales.rows_loaded, 0) AS sales_rows
FROM workflow_runs runs
JOIN done audit ON audit.run_id = runs.run_id AND audit.task = 'audit'
LEFT JOIN done generation ON generation.run_id = runs.run_id AND generation.task = 'load_generation'
LEFT JOIN done sales ON sales.run_id = runs.run_id AND sales.task = 'load_sales'
"""

FAILURE_ALERTS = f"""
WITH {_LATEST_ATTEMPTS_CTE}
SELECT run_id, task, workflow, {_RUN_DAY} AS run_day, try_number AS tries,
       left(regexp_replace(error_text, {_REDACT_API_KEY_ARGS}), 1000) AS error_text
FROM last_tries LEFT JOIN workflow_runs USING (run_id) WHERE last_tries.status = 'failed'
"""

TASK_RELIABILITY = f"""
WITH {_LATEST_ATTEMPTS_CTE}, tries AS (
    SELECT workflow, task, run_id, final.status = 'failed' AS failed,
           final.status = 'success' AND this.status = 'failed'
               AND this.try_number < final.try_number AS recovered,
           (epoch_us(this.ended_at) - epoch_us(this.started_at)) / 1e6 AS duration
    FROM task_attempts this JOIN last_tries final USING (run_id, task)
    LEFT JOIN workflow_runs USING (run_id))
SELECT workflow, task, count(DISTINCT run_id) AS runs, count(*) AS attempts,
       count(DISTINCT run_id) FILTER (failed) AS failed_runs,
       count(DISTINCT run_id) FILTER (recovered) AS recovered_runs,
       median(duration) FILTER (duration >= 0) AS median_seconds,
       max(duration) FILTER (duration >= 0) AS max_seconds
FROM tries GROUP BY workflow, task
"""

REDACT_REQUEST_LOG = f"""
SELECT page_id, workflow, feed, regexp_replace(request_url, {_REDACT_API_KEY_ARGS}) AS safe_url,
       http_status, coalesce(http_status = 200, false) AS succeeded
FROM feed_pages
"""
