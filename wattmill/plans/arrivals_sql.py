"""DuckDB reference SQL for the arrival queries with exact results."""

from wattmill.plans.loads_sql import (
    GENERATION_KEY,
    LATEST_GENERATION,
    LATEST_SALES,
    NEW_GENERATION,
    USABLE_SALES,
)
from wattmill.plans.marts_sql import total, total_or_zero

LOAD_SUMMARY_BY_BATCH = f"""
WITH batches AS (
    SELECT 'fuel_generation' AS table_name, batch_id, attempted, coalesce(inserted, 0) AS inserted,
           (SELECT count(*) FROM fuel_generation) AS stored_rows
    FROM (SELECT batch_id, count(*) AS attempted FROM generation_arrivals GROUP BY ALL)
    LEFT JOIN (SELECT batch_id, count(*) AS inserted FROM {NEW_GENERATION} GROUP BY ALL)
        USING (batch_id)
    UNION ALL
    SELECT 'retail_sales', batch_id, count(*), count(*), (SELECT count(*) FROM retail_sales)
    FROM retail_arrivals GROUP BY batch_id)
SELECT table_name, batch_id, current_rows - inserted AS previous_rows, attempted, inserted,
       current_rows
FROM (SELECT *, (stored_rows + sum(inserted) OVER loaded)::BIGINT AS current_rows
      FROM batches WINDOW loaded AS (PARTITION BY table_name ORDER BY batch_id))
"""

RECONCILE_ARRIVALS_WITH_STORE = f"""
SELECT period,
       count(*) FILTER (in_arrived AND in_stored AND same) AS same_value,
       count(*) FILTER (in_arrived AND in_stored AND NOT same) AS other_value,
       count(*) FILTER (NOT in_stored) AS only_arrived,
       count(*) FILTER (NOT in_arrived) AS only_stored, {total_or_zero("revision")} AS net_revision
FROM (SELECT period, arrived.period IS NOT NULL AS in_arrived,
             stored.period IS NOT NULL AS in_stored,
             arrived.value IS NOT DISTINCT FROM stored.value AS same,
             arrived.value::DECIMAL(28, 6) - stored.value AS revision
      FROM {LATEST_GENERATION} arrived FULL JOIN fuel_generation stored USING ({GENERATION_KEY}))
GROUP BY period
"""

LATE_ARRIVAL_PROFILE = """
WITH lags AS (
    SELECT DISTINCT batch_id, pos, respondent, (received_at::DATE - period)::INT AS lag
    FROM generation_arrivals WHERE respondent IS NOT NULL AND period IS NOT NULL)
SELECT respondent, count(*) AS arrivals, count(*) FILTER (lag > 1) AS late_arrivals,
       list(lag ORDER BY lag)[(count(*) * 95 + 99) // 100] AS p95_lag_days, max(lag) AS max_lag_days
FROM lags GROUP BY respondent
"""

SALES_SUBTOTAL_CHECK = f"""
SELECT *, (reported_sales - sector_sales)::DECIMAL(28, 6) AS difference,
       CASE WHEN difference IS NULL THEN 'unknown' WHEN difference = 0 THEN 'matches'
            ELSE 'differs' END AS status
FROM (SELECT batch_id, period, state_id,
             {total("if(sector_id = 'ALL', sales, NULL)")} AS reported_sales,
             {total("if(sector_id = 'ALL', NULL, sales)")} AS sector_sales
      FROM (SELECT DISTINCT * FROM {USABLE_SALES})
      GROUP BY batch_id, period, state_id HAVING bool_or(sector_id = 'ALL'))
"""

_TOTALS = f"{total_or_zero('sales')} AS total_sales, {total_or_zero('revenue')} AS total_revenue"

SALES_TOTALS_BY_LEVEL = f"""
WITH detail AS (FROM {LATEST_SALES} WHERE state_id <> 'ZZ' AND sector_id <> 'ALL')
SELECT period, 'state' AS level, state_id, NULL::VARCHAR AS sector_id, {_TOTALS}
FROM detail GROUP BY period, state_id
UNION ALL SELECT period, 'sector', NULL, sector_id, {_TOTALS} FROM detail GROUP BY period, sector_id
UNION ALL SELECT period, 'total', NULL, NULL, {_TOTALS} FROM detail GROUP BY period
"""
