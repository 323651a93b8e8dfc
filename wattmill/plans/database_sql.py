"""DuckDB reference SQL for the result of syncing to an initially empty database."""

from wattmill.plans.loads_sql import FIRST_GENERATION
from wattmill.plans.marts_sql import total

SYNC_EXTERNAL_DATABASE = f"""
SELECT 'fuel_generation' AS table_name, period, count(*) AS row_count, {total("value")} AS total
FROM {FIRST_GENERATION} GROUP BY period
UNION ALL
SELECT 'retail_sales', period, count(*), {total("sales")} FROM retail_arrivals GROUP BY period
"""
