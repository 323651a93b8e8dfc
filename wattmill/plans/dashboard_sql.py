"""DuckDB reference SQL for the dashboard queries with their default filters."""

from wattmill.plans.dashboard import USUAL_FUELS
from wattmill.plans.marts_sql import MONTH, total_or_zero

_WITH_RANGE = """WITH
generation AS (FROM fuel_generation WHERE period BETWEEN '2025-01-01' AND '2025-02-01'),
sold AS (FROM retail_sales WHERE period BETWEEN '2025-01-01' AND '2025-02-01'),
default_states AS (
    SELECT DISTINCT state_desc FROM sold WHERE state_desc IS NOT NULL ORDER BY 1 LIMIT 5)"""

_WITH_VIEWS = """WITH saved AS (
    SELECT *, coalesce(start_date, DATE '2025-01-01') AS first_day,
           coalesce(end_date, DATE '2025-02-01') AS last_day
    FROM dashboard_views)"""

GENERATION_RANGE_EXTRACT = f"{_WITH_RANGE} SELECT * FROM generation"

LATEST_GENERATION_PAGE = """
SELECT row_number() OVER (ORDER BY period DESC, respondent, fuel_type, timezone) - 1 AS row_no, *
FROM fuel_generation ORDER BY row_no LIMIT 5000
"""

FILTER_OPTIONS = f"""{_WITH_RANGE}
SELECT 'fuel' AS filter_name, fuel_type AS choice, true AS is_default FROM generation
UNION SELECT 'state', state_desc, coalesce(state_desc IN (FROM default_states), false) FROM sold
UNION SELECT 'sector', sector_name, true FROM sold WHERE sector_name IS NOT NULL
"""

DAILY_GENERATION_BY_FUEL = f"""{_WITH_RANGE}
SELECT period, fuel_type, {total_or_zero("value")} AS value
FROM generation GROUP BY ALL ORDER BY period, fuel_type
"""

_FUEL_COLUMNS = ", ".join(
    f"max(value) FILTER (fuel_type = '{fuel}') AS {fuel.lower()}"
    for fuel in USUAL_FUELS
)

PIVOT_GENERATION_BY_FUEL = f"""
SELECT period, {_FUEL_COLUMNS} FROM ({DAILY_GENERATION_BY_FUEL})
WHERE fuel_type IN {USUAL_FUELS} GROUP BY period ORDER BY period
"""

CHART_ALL_FUELS = f"""
WITH cells AS ({DAILY_GENERATION_BY_FUEL})
SELECT period, fuel_type, (dense_rank() OVER (ORDER BY fuel_type))::INT AS column_no, value
FROM (SELECT DISTINCT period, unnest((SELECT list(DISTINCT fuel_type) FROM cells)) AS fuel_type
      FROM cells)
LEFT JOIN cells USING (period, fuel_type)
"""

MEAN_SALES_BY_STATE = f"""{_WITH_RANGE}
SELECT period, state_desc, avg(sales) AS sales
FROM sold WHERE state_desc IS NOT NULL GROUP BY ALL ORDER BY period, state_desc
"""

_STATE_COLUMNS = ", ".join(
    f"avg(sales) FILTER (state_desc = shown[{idx}]) AS state_{idx}"
    for idx in range(1, 6)
)

PIVOT_STATE_SALES = f"""{_WITH_RANGE}
SELECT period, {_STATE_COLUMNS}, array_to_string(shown, '|') AS state_names
FROM (SELECT *, (SELECT list(state_desc ORDER BY state_desc) FROM default_states) AS shown
      FROM sold SEMI JOIN default_states USING (state_desc))
GROUP BY period, shown ORDER BY period
"""

SALES_BY_SECTOR = f"""{_WITH_RANGE}
SELECT period, sector_name, {total_or_zero("sales")} AS sales
FROM sold WHERE sector_name IS NOT NULL GROUP BY ALL ORDER BY period, sector_name
"""

NATIONAL_GENERATION = f"""{_WITH_RANGE}
SELECT period, {total_or_zero("value")} AS total_generation
FROM generation GROUP BY period ORDER BY period
"""

NATIONAL_SALES = f"""{_WITH_RANGE}
SELECT period, {total_or_zero("sales")} AS total_sales FROM sold GROUP BY period ORDER BY period
"""

GENERATION_VS_SALES = f"""
SELECT * FROM ({NATIONAL_GENERATION}) JOIN ({NATIONAL_SALES}) USING (period) ORDER BY period
"""

DASHBOARD_REFRESH = f"""{_WITH_RANGE}
SELECT 'fuel' AS panel, period, fuel_type AS series, value::DOUBLE AS amount
FROM ({DAILY_GENERATION_BY_FUEL})
UNION ALL SELECT 'state', * FROM ({MEAN_SALES_BY_STATE}) WHERE state_desc IN (FROM default_states)
UNION ALL SELECT 'sector', * FROM ({SALES_BY_SECTOR})
UNION ALL SELECT 'national', period, unnest(['total_generation', 'total_sales']),
                 unnest([total_generation, total_sales])
FROM ({GENERATION_VS_SALES})
"""

GENERATION_VS_SALES_MONTHLY = f"""
SELECT *
FROM (SELECT {MONTH} AS month, {total_or_zero("value")} AS total_generation,
             count(DISTINCT period) AS days_reported
      FROM fuel_generation GROUP BY ALL)
JOIN (SELECT {MONTH} AS month, {total_or_zero("sales")} AS total_sales
      FROM retail_sales GROUP BY ALL) USING (month)
"""

SAVED_VIEWS_FUEL_PANEL = f"""{_WITH_VIEWS}
SELECT view_id, period, fuel_type, {total_or_zero("value")} AS value
FROM saved JOIN fuel_generation ON period BETWEEN first_day AND last_day
WHERE fuels IS NULL OR list_contains(fuels, fuel_type) GROUP BY ALL
"""

SAVED_VIEWS_STATE_PANEL = f"""{_WITH_VIEWS}
SELECT view_id, period, state_desc, avg(sales) AS sales
FROM (SELECT *, dense_rank() OVER (PARTITION BY view_id ORDER BY state_desc) AS place
      FROM saved JOIN retail_sales ON period BETWEEN first_day AND last_day
      WHERE state_desc IS NOT NULL)
WHERE if(states IS NULL, place <= 5, list_contains(states, state_desc)) GROUP BY ALL
"""

SAVED_VIEWS_SECTOR_PANEL = f"""{_WITH_VIEWS}
SELECT view_id, period, sector_name, {total_or_zero("sales")} AS sales
FROM saved JOIN retail_sales ON period BETWEEN first_day AND last_day
WHERE sector_name IS NOT NULL AND (sectors IS NULL OR list_contains(sectors, sector_name))
  AND (coalesce(len(sector_states), 0) = 0 OR list_position(sector_states, state_desc) IS NOT NULL)
GROUP BY ALL
"""

SAVED_VIEWS_STATUS = f"""{_WITH_VIEWS}
SELECT view_id, generation_rows, sales_rows,
       CASE WHEN first_day > last_day THEN 'invalid_range'
            WHEN generation_rows + sales_rows = 0 THEN 'no_data'
            WHEN sales_rows = 0 THEN 'generation_only'
            WHEN generation_rows = 0 THEN 'sales_only' ELSE 'full' END AS status
FROM (SELECT *,
             (SELECT count(*) FROM fuel_generation WHERE period BETWEEN first_day AND last_day)
                 AS generation_rows,
             (SELECT count(*) FROM retail_sales WHERE period BETWEEN first_day AND last_day)
                 AS sales_rows
      FROM saved)
"""
