"""DuckDB reference SQL for the analytical queries with exact results."""

from wattmill.plans.marts_sql import MONTH, MONTHLY_SALES_SUMMARY, total, total_or_zero

_SERIES_KEY = "respondent, fuel_type, timezone"
_NON_NULL_GENERATION = "(SELECT * FROM fuel_generation WHERE value IS NOT NULL)"
_VALUE_MICROS = "(value::DECIMAL(28, 6) * 1000000)::HUGEINT"
_IS_RENEWABLE = """
    translate(trim(fuel_type, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    IN ('SUN', 'WND', 'HYD', 'GEO', 'BIO')"""

FUEL_MIX_BY_MONTH = f"""
WITH totals AS (
    SELECT {MONTH} AS month, fuel_type, {total_or_zero("value")} AS total_generation
    FROM fuel_generation GROUP BY ALL)
SELECT this.*,
       this.total_generation::DOUBLE
           / nullif(sum(this.total_generation) OVER (PARTITION BY this.month), 0) AS share,
       (this.total_generation - earlier.total_generation)::DECIMAL(28, 6) AS monthly_change
FROM totals this LEFT JOIN totals earlier
    ON earlier.fuel_type = this.fuel_type AND earlier.month = this.month - INTERVAL 1 MONTH
"""

RENEWABLE_SHARE_BY_RESPONDENT = f"""
SELECT *, renewable_generation::DOUBLE / total_generation AS renewable_share
FROM (SELECT respondent, {MONTH} AS month, {total("value")} AS total_generation,
             {total(f"if({_IS_RENEWABLE}, value, 0)")} AS renewable_generation
      FROM fuel_generation WHERE value > 0 GROUP BY ALL)
"""

TOP_RESPONDENTS_BY_FUEL = f"""
SELECT month, fuel_type, (row_number() OVER ranking)::INT AS place, respondent, total_generation
FROM (SELECT {MONTH} AS month, fuel_type, respondent, {total("value")} AS total_generation
      FROM {_NON_NULL_GENERATION} GROUP BY ALL)
WINDOW ranking AS (PARTITION BY month, fuel_type ORDER BY total_generation DESC, respondent)
QUALIFY place <= 10
"""

TIMEZONE_OVERCOUNT = f"""
SELECT fuel_type, {MONTH} AS month, {total("value")} AS all_zones,
       {total("if(extra, 0, value)")} AS one_zone, {total("if(extra, value, 0)")} AS overcount,
       count(*) FILTER (extra) AS extra_rows
FROM (SELECT *, timezone > min(timezone) OVER (PARTITION BY period, respondent, fuel_type) AS extra
      FROM {_NON_NULL_GENERATION})
GROUP BY ALL
"""

GENERATION_SERIES_GAPS = f"""
SELECT {_SERIES_KEY}, earlier + 1 AS gap_start, period - 1 AS gap_end,
       (period - earlier - 1)::INT AS missing_days
FROM (SELECT *, lag(period) OVER (PARTITION BY {_SERIES_KEY} ORDER BY period) AS earlier
      FROM fuel_generation)
WHERE period - earlier > 1
"""

IMPUTE_MISSING_GENERATION = f"""
WITH spans AS (
    SELECT {_SERIES_KEY}, period AS known_day, {_VALUE_MICROS} AS opening,
           lead(period) OVER days - period AS width, lead({_VALUE_MICROS}) OVER days AS closing
    FROM {_NON_NULL_GENERATION} WINDOW days AS (PARTITION BY {_SERIES_KEY} ORDER BY period)),
holes AS (
    SELECT known_day + step::INT AS period, {_SERIES_KEY}, width,
           opening * width + (closing - opening) * step AS scaled
    FROM (SELECT *, unnest(range(1, width)) AS step FROM spans))
SELECT period, {_SERIES_KEY},
       ((sign(scaled) * ((2 * abs(scaled) + width) // (2 * width)))::DECIMAL(28, 0) * 0.000001)
           ::DECIMAL(18, 6) AS estimate,
       if(stored.period IS NULL, 'no_row', 'null_value') AS cause
FROM holes LEFT JOIN fuel_generation stored USING (period, {_SERIES_KEY})
"""

GENERATION_ROLLING_MEAN = f"""
SELECT *, count(*) OVER recent AS days_counted, avg(day_total) OVER recent AS rolling_mean
FROM (SELECT respondent, fuel_type, period, {total("value")} AS day_total
      FROM {_NON_NULL_GENERATION} GROUP BY ALL)
WINDOW recent AS (PARTITION BY respondent, fuel_type ORDER BY period
                  RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

GENERATION_OUTLIERS = f"""
WITH centred AS (
    SELECT *, median(value::DECIMAL(28, 8)) OVER (PARTITION BY {_SERIES_KEY}) AS centre FROM {_NON_NULL_GENERATION}),
measured AS (
    SELECT *, median(abs(value - centre)) OVER (PARTITION BY {_SERIES_KEY}) AS width FROM centred)
SELECT period, {_SERIES_KEY}, value, centre::DOUBLE AS median_value, width::DOUBLE AS spread
FROM measured WHERE width > 0 AND abs(value - centre) > 5 * width
"""

SALES_YEAR_OVER_YEAR = f"""
WITH figures AS (
    SELECT {MONTH} AS month, state_id, sector_id, avg(sales) AS sales FROM retail_sales
    WHERE period IS NOT NULL AND state_id IS NOT NULL AND sector_id IS NOT NULL
      AND sales IS NOT NULL
    GROUP BY ALL)
SELECT this.*, earlier.sales AS sales_year_before, this.sales / nullif(earlier.sales, 0) AS ratio
FROM figures this LEFT JOIN figures earlier
    ON earlier.state_id = this.state_id AND earlier.sector_id = this.sector_id
   AND earlier.month = this.month - INTERVAL 12 MONTHS
"""

STATE_PRICE_RANKING = f"""
SELECT period, sector_name, state_desc, avg_price_per_mwh,
       rank() OVER (PARTITION BY period, sector_name ORDER BY avg_price_per_mwh DESC) AS price_rank,
       count(*) OVER (PARTITION BY period, sector_name) AS states_ranked
FROM ({MONTHLY_SALES_SUMMARY})
WHERE period IS NOT NULL AND sector_name IS NOT NULL AND state_desc IS NOT NULL
  AND avg_price_per_mwh IS NOT NULL
"""

UNIT_LABEL_AUDIT = """
WITH used(column_name, label, period) AS (
    SELECT 'value_units', value_units, period FROM fuel_generation
    UNION ALL SELECT 'customers_units', customers_units, period FROM retail_sales
    UNION ALL SELECT 'price_units', price_units, period FROM retail_sales
    UNION ALL SELECT 'revenue_units', revenue_units, period FROM retail_sales
    UNION ALL SELECT 'sales_units', sales_units, period FROM retail_sales)
SELECT *, row_number() OVER standing = 1 AS is_usual
FROM (SELECT column_name, label, count(*) AS row_count, min(period) AS first_period,
             max(period) AS last_period
      FROM used GROUP BY ALL)
WINDOW standing AS (PARTITION BY column_name ORDER BY row_count DESC, label NULLS LAST)
"""
