"""DuckDB SQL equivalents of the ingestion queries."""

from wattmill.plans.files_sql import CHECK_CTES, WITH_LANDED_FILES, parse_documents_sql

# CTEs for the rows inserted from accepted files and the resulting tables.
NEW_ROWS_CTES = """
accepted AS (SELECT * FROM verdicts WHERE verdict = 'accepted'),
new_generation AS (
    SELECT * FROM generation_rows SEMI JOIN accepted USING (file_id)
    ANTI JOIN fuel_generation USING (period, respondent, fuel_type, timezone)
    QUALIFY row_number() OVER (
        PARTITION BY period, respondent, fuel_type, timezone ORDER BY file_id) = 1),
new_sales AS (SELECT * FROM sales_rows SEMI JOIN accepted USING (file_id)),
loaded_generation AS (
    SELECT * FROM fuel_generation UNION ALL SELECT * EXCLUDE (file_id, pos) FROM new_generation),
loaded_sales AS (
    SELECT * FROM retail_sales UNION ALL SELECT * EXCLUDE (file_id, pos) FROM new_sales)"""

WITH_LOADED_TABLES = f"{WITH_LANDED_FILES}, {NEW_ROWS_CTES}"


def _audit_sql(generation_table: str, sales_table: str) -> str:
    return f"""
SELECT table_name, check_name, if(actual = 0, 'passed', 'failed') AS status, actual,
       0::BIGINT AS expected
FROM (SELECT 'fuel_generation', 'Value should be non-negative', count(*)
      FROM {generation_table} WHERE value < 0
      UNION ALL SELECT 'fuel_generation', 'No NULLs in period', count(*)
      FROM {generation_table} WHERE period IS NULL
      UNION ALL SELECT 'retail_sales', 'No NULLs in state_id', count(*)
      FROM {sales_table} WHERE state_id IS NULL) AS counts(table_name, check_name, actual)
"""


# The final CTE and the SELECT that build the run report.
RUN_REPORT = f"""
counts(table_name, item, actual) AS (
    SELECT 'fuel_generation', 'previous', count(*) FROM fuel_generation
    UNION ALL SELECT 'fuel_generation', 'attempted', count(*)
              FROM generation_rows SEMI JOIN accepted USING (file_id)
    UNION ALL SELECT 'fuel_generation', 'inserted', count(*) FROM new_generation
    UNION ALL SELECT 'fuel_generation', 'current', count(*) FROM loaded_generation
    UNION ALL SELECT 'retail_sales', 'previous', count(*) FROM retail_sales
    UNION ALL SELECT 'retail_sales', 'attempted', count(*) FROM new_sales
    UNION ALL SELECT 'retail_sales', 'inserted', count(*) FROM new_sales
    UNION ALL SELECT 'retail_sales', 'current', count(*) FROM loaded_sales)
SELECT 'gate' AS section, if(feed = 'sales', 'retail_sales', 'fuel_generation') AS table_name,
       verdict AS item, if(verdict = 'accepted', 'passed', 'failed') AS status, count(*) AS actual
FROM verdicts WHERE feed IN ('generation', 'sales') GROUP BY feed, verdict
UNION ALL SELECT 'load', table_name, item, NULL, actual FROM counts
UNION ALL SELECT 'audit', table_name, check_name, status, actual
FROM ({_audit_sql("loaded_generation", "loaded_sales")})
"""

DAILY_INGESTION = f"{WITH_LOADED_TABLES}, {RUN_REPORT}"

CATCH_UP_RUNS = f"""
WITH counted AS (
    SELECT run_id, runs.workflow, split_part(execution_date, 'T', 1) AS run_day, feed, body
    FROM landed_files JOIN workflow_runs AS runs USING (run_id)
    WHERE feed IN ('generation', 'sales')
    QUALIFY file_id = max(file_id) OVER (PARTITION BY run_id, feed)),
files AS (
    SELECT row_number() OVER (ORDER BY run_day, run_id, feed) AS file_id, *
    FROM {parse_documents_sql("counted")}),
{CHECK_CTES}, {NEW_ROWS_CTES},
per_run AS (
    SELECT run_id, workflow, run_day,
           coalesce(min(verdict) FILTER (feed = 'generation'), 'no_data') AS generation_verdict,
           coalesce(min(verdict) FILTER (feed = 'sales'), 'no_data') AS sales_verdict,
           count(new_generation.pos) AS generation_inserted, count(new_sales.pos) AS sales_inserted,
           count(*) FILTER (value < 0) AS negative
    FROM (SELECT * EXCLUDE (body, data) FROM files) JOIN verdicts USING (file_id, feed)
    LEFT JOIN new_generation USING (file_id) LEFT JOIN new_sales USING (file_id)
    GROUP BY run_id, workflow, run_day),
running AS (
    SELECT *, generation_verdict = 'accepted' AND sales_verdict = 'accepted' AS ok,
           (SELECT count(*) FROM fuel_generation) + (sum(generation_inserted) OVER so_far)::BIGINT
               AS generation_current,
           (SELECT count(*) FROM retail_sales) + (sum(sales_inserted) OVER so_far)::BIGINT
               AS sales_current,
           (SELECT count(*) FROM fuel_generation WHERE value < 0)
               + (sum(negative) OVER so_far)::BIGINT AS negatives
    FROM per_run WINDOW so_far AS (ORDER BY run_day, run_id))
SELECT run_id, workflow, run_day, if(ok, 'success', 'failed') AS status,
       generation_verdict, sales_verdict,
       generation_current - generation_inserted AS generation_previous,
       generation_inserted, generation_current,
       sales_current - sales_inserted AS sales_previous, sales_inserted, sales_current,
       if(ok, negatives, NULL) AS negative_values,
       if(ok, (SELECT count(*) FROM fuel_generation WHERE period IS NULL), NULL) AS null_periods,
       if(ok, (SELECT count(*) FROM retail_sales WHERE state_id IS NULL), NULL) AS null_state_ids
FROM running
"""

INGEST_GENERATION_FILES = f"{WITH_LOADED_TABLES} SELECT * FROM loaded_generation"

INGEST_SALES_FILES = f"{WITH_LOADED_TABLES} SELECT * FROM loaded_sales"

RESUME_INGESTION_AFTER_STOP = f"""{WITH_LOADED_TABLES}
SELECT file_id, feed, if(verdict = 'accepted', 'loaded', 'rejected') AS status,
       if(verdict = 'accepted', records, 0) AS attempted,
       (SELECT count(*) FROM new_generation WHERE file_id = verdicts.file_id)
       + (SELECT count(*) FROM new_sales WHERE file_id = verdicts.file_id) AS inserted
FROM verdicts WHERE feed IN ('generation', 'sales')
"""

POST_LOAD_AUDIT = _audit_sql("fuel_generation", "retail_sales")
