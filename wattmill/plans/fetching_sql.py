"""DuckDB reference SQL for the feed fetching queries."""

from wattmill.plans.files_sql import (
    CHECK_CTES,
    GENERATION_COLUMNS,
    SALES_COLUMNS,
    parse_documents_sql,
)
from wattmill.plans.ingestion_sql import NEW_ROWS_CTES, RUN_REPORT
from wattmill.plans.runs_sql import MISSING_RUN_DATES

# CTEs for the complete requests in feed_pages and their records.
FETCHED_CTES = f"""
answers AS (
    SELECT *, coalesce(http_status = 200 AND data IS NOT NULL, false) AS sound
    FROM {parse_documents_sql("feed_pages")} WHERE page_no >= 0
    QUALIFY row_number() OVER (
        PARTITION BY feed, workflow, data_date, page_no ORDER BY page_id DESC) = 1),
needed AS (
    SELECT *, min(page_no) FILTER (len(data) < page_length)
                  OVER (PARTITION BY feed, workflow, data_date) AS last_page
    FROM answers QUALIFY page_no <= last_page),
complete AS (
    SELECT feed, workflow, data_date, flatten(list(data ORDER BY page_no)) AS data
    FROM needed GROUP BY feed, workflow, data_date
    HAVING bool_and(sound) AND count(*) = max(last_page) + 1),
fetched AS (
    SELECT feed, workflow, data_date, (generate_subscripts(data, 1) - 1)::INT AS pos,
           unnest(data) AS record
    FROM complete)"""

FETCH_GENERATION_FEED = f"""
WITH {FETCHED_CTES}
SELECT workflow, data_date, pos, {GENERATION_COLUMNS} FROM fetched WHERE feed = 'generation'
"""

FETCH_SALES_FEED = f"""
WITH {FETCHED_CTES}
SELECT workflow, data_date, pos, {SALES_COLUMNS}
FROM fetched WHERE feed = 'sales' AND data_date >= DATE '2025-01-01'
"""

# Additional CTE that concatenates each workflow's sales months; data is null if any month failed.
_SALES_FETCHES_CTE = """
sales_fetches AS (
    SELECT feed, workflow, count(*) AS months,
           if(bool_and(data IS NOT NULL), flatten(list(data ORDER BY data_date)), NULL) AS data
    FROM (SELECT DISTINCT feed, workflow, data_date FROM answers)
    LEFT JOIN complete USING (feed, workflow, data_date)
    WHERE feed = 'sales' AND data_date >= DATE '2025-01-01' GROUP BY feed, workflow)"""

FETCH_AND_INGEST_FEEDS = f"""
WITH {FETCHED_CTES}, {_SALES_FETCHES_CTE},
files AS (
    SELECT row_number() OVER (ORDER BY data_date, sha256(workflow)) AS file_id, *
    FROM (FROM complete WHERE feed = 'generation'
          UNION ALL BY NAME FROM sales_fetches WHERE data IS NOT NULL)),
{CHECK_CTES}, {NEW_ROWS_CTES}, {RUN_REPORT}
"""

INGEST_WHOLE_SALES_FETCH = f"""
WITH {FETCHED_CTES}, {_SALES_FETCHES_CTE},
files AS (SELECT row_number() OVER (ORDER BY workflow) AS file_id, * FROM sales_fetches),
{CHECK_CTES}, {NEW_ROWS_CTES}
SELECT workflow, months, if(data IS NULL, 'fetch_failed', verdict) AS outcome,
       failed_field, records,
       (SELECT count(*) FROM new_sales WHERE file_id = files.file_id) AS inserted,
       (SELECT sum(sales) FROM new_sales WHERE file_id = files.file_id)::DECIMAL(28, 6)
           AS inserted_sales
FROM files JOIN verdicts USING (file_id)
"""

LAND_RAW_FILES = """
SELECT file_id, workflow, feed, data_date, count(*) OVER place - 1 AS replaced,
       strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM (SELECT * REPLACE (if(feed = 'sales', NULL, data_date) AS data_date)
      FROM landed_files WHERE feed IN ('generation', 'sales') AND body IS NOT NULL)
WINDOW place AS (PARTITION BY workflow, feed, data_date)
QUALIFY file_id = max(file_id) OVER place
"""

_WITH_BACKFILLED_DAYS = f"""
WITH {FETCHED_CTES},
files AS (
    SELECT row_number() OVER (ORDER BY run_date, workflow) AS file_id, *
    FROM (SELECT *, 'generation' AS feed FROM ({MISSING_RUN_DATES}))
    LEFT JOIN complete USING (feed, workflow, data_date)),
{CHECK_CTES},
{NEW_ROWS_CTES}"""

BACKFILL_MISSING_DAYS = f"""{_WITH_BACKFILLED_DAYS}
SELECT workflow, run_date, data_date, if(data IS NULL, 'fetch_failed', verdict) AS outcome,
       if(verdict = 'accepted', records, 0) AS attempted,
       (SELECT count(*) FROM new_generation WHERE file_id = files.file_id) AS inserted
FROM files JOIN verdicts USING (file_id)
"""

BACKFILL_LAND_AND_AUDIT = f"""{_WITH_BACKFILLED_DAYS},
added AS (
    SELECT file_id, count(*) AS size, count_if(value < 0) AS negative
    FROM new_generation GROUP BY file_id)
SELECT workflow, run_date, data_date, if(data IS NULL, 'fetch_failed', verdict) AS outcome,
       failed_field, len(data) AS landed_records, coalesce(size, 0) AS inserted,
       (SELECT count(*) FROM fuel_generation) + coalesce(sum(size) OVER so_far, 0)::BIGINT
           AS current_rows,
       if(verdict = 'accepted', (SELECT count(*) FROM fuel_generation WHERE value < 0)
          + coalesce(sum(negative) OVER so_far, 0)::BIGINT, NULL) AS negative_values,
       if(verdict = 'accepted', (SELECT count(*) FROM fuel_generation WHERE period IS NULL), NULL)
           AS null_periods,
       if(verdict = 'accepted', (SELECT count(*) FROM retail_sales WHERE state_id IS NULL), NULL)
           AS null_state_ids
FROM files JOIN verdicts USING (file_id) LEFT JOIN added USING (file_id)
WINDOW so_far AS (ORDER BY file_id)
"""
