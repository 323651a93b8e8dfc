"""DuckDB SQL that computes the final results of the streaming queries."""

from wattmill.plans.ingestion_sql import WITH_LOADED_TABLES
from wattmill.plans.loads_sql import (
    GENERATION_KEY,
    LATEST_GENERATION,
    LATEST_SALES,
    NEW_GENERATION,
)
from wattmill.plans.marts_sql import AVERAGE_PRICE, MONTH, total

STREAM_INGEST_FILES = f"""{WITH_LOADED_TABLES}
SELECT 'fuel_generation' AS table_name, period, count(*) AS row_count, {total("value")} AS total
FROM loaded_generation GROUP BY period
UNION ALL
SELECT 'retail_sales', period, count(*), {total("sales")} FROM loaded_sales GROUP BY period
"""

STREAM_GENERATION_FIRST_WRITE = (
    f"SELECT {GENERATION_KEY}, batch_id, value FROM {NEW_GENERATION}"
)

STREAM_MONTHLY_GENERATION = f"""
SELECT fuel_type, {MONTH} AS month, count(*) AS key_count, {total("value")} AS total_generation_mwh
FROM {LATEST_GENERATION} GROUP BY ALL
"""

STREAM_SALES_SUMMARY = f"""
SELECT period, sector_id, count(*) AS states, {total("revenue")} AS total_revenue,
       {total("sales")} AS total_sales_mwh, {AVERAGE_PRICE} AS avg_price_per_mwh
FROM {LATEST_SALES} GROUP BY period, sector_id
"""

STREAM_ARRIVAL_VOLUME = """
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (period IS NULL OR respondent IS NULL OR fuel_type IS NULL
                        OR timezone IS NULL) AS null_key_rows,
       count(*) FILTER (value IS NULL) AS null_value_rows,
       count(*) FILTER (value < 0) AS negative_rows,
       count(*) FILTER (period < received_at::DATE - 1) AS late_rows
FROM generation_arrivals GROUP BY hour_start
"""

STREAM_RESPONDENT_FRESHNESS = """
SELECT respondent,
       last(respondent_name ORDER BY period, batch_id, pos) FILTER (respondent_name IS NOT NULL)
           AS respondent_name,
       max(period) AS latest_period, max(received_at) AS last_received_at, count(*) AS row_count
FROM generation_arrivals WHERE respondent IS NOT NULL AND period IS NOT NULL GROUP BY respondent
"""

STREAM_RUN_COMPLETION = """
WITH done AS (
    SELECT run_id, task, min(ended_at) AS moment FROM task_attempts
    WHERE status = 'success' AND ended_at IS NOT NULL GROUP BY ALL)
SELECT run_id, generation.moment AS generation_done, sales.moment AS sales_done,
       greatest(generation.moment, sales.moment) AS ready_at
FROM done generation JOIN done sales USING (run_id)
WHERE generation.task = 'load_generation' AND sales.task = 'load_sales'
"""
