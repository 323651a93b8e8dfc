"""DuckDB SQL equivalents of the mart queries."""

from wattmill.plans.ingestion_sql import WITH_LOADED_TABLES
from wattmill.plans.loads_sql import GENERATION_KEY, NEW_GENERATION, SALES_KEY

MONTH = "date_trunc('month', period)::DATE"

# DuckDB divides decimals as doubles, so compute the price from integers scaled by 1,000,000.
_REVENUE = "(sum(revenue) * 1000000)::HUGEINT"
_SALES = "nullif(sum(sales) * 1000000, 0)::HUGEINT"
AVERAGE_PRICE = f"""(
    (sign({_REVENUE}) * sign({_SALES})
     * ((20000 * abs({_REVENUE}) + abs({_SALES})) // (2 * abs({_SALES}))))::DECIMAL(33, 0) * 0.0001
    )::DECIMAL(38, 4)"""


def total(expr: str) -> str:
    """Return SQL for an exact decimal sum that is null if there are no non-null values."""
    return f"sum({expr})::DECIMAL(28, 6)"


def total_or_zero(expr: str) -> str:
    """Return SQL for an exact decimal sum that is 0 if there are no non-null values."""
    return f"coalesce(sum({expr}), 0)::DECIMAL(28, 6)"


def _model_tests_sql(
    model: str, key_cols: str, parent_keys_sql: str | None = None
) -> str:
    null_key_condition = " OR ".join(f"{name} IS NULL" for name in key_cols.split(", "))
    failure_queries = {
        "not_null": f"SELECT 1 FROM {model} WHERE {null_key_condition}",
        "unique": f"SELECT 1 FROM {model} GROUP BY {key_cols} HAVING count(*) > 1",
    }
    if parent_keys_sql:
        failure_queries["relationships"] = (
            f"SELECT {key_cols} FROM {model} EXCEPT {parent_keys_sql}"
        )
    return " UNION ALL ".join(
        f"SELECT '{model}', '{test_name}', (SELECT count(*) FROM {model}), count(*) FROM ({query})"
        for test_name, query in failure_queries.items()
    )


MONTHLY_GENERATION_BY_FUEL = f"""
SELECT fuel_type, {MONTH} AS month, {total("value")} AS total_generation_mwh
FROM fuel_generation GROUP BY ALL ORDER BY month DESC, fuel_type
"""

MONTHLY_SALES_SUMMARY = f"""
SELECT period, state_desc, sector_name, sum(customers)::BIGINT AS total_customers,
       {total("revenue")} AS total_revenue, {total("sales")} AS total_sales_mwh,
       {AVERAGE_PRICE} AS avg_price_per_mwh
FROM retail_sales GROUP BY ALL
ORDER BY period DESC NULLS FIRST, state_desc NULLS LAST, sector_name NULLS LAST
"""

_FUEL_MONTHS = f"SELECT fuel_type, {MONTH} FROM stg_generation"
_SALES_MART_KEY = "period, state_desc, sector_name"

BUILD_AND_TEST_MARTS = f"""
WITH stg_generation AS (FROM fuel_generation), stg_sales AS (FROM retail_sales),
generation_mart AS ({MONTHLY_GENERATION_BY_FUEL}), sales_mart AS ({MONTHLY_SALES_SUMMARY}),
results(model, test_name, model_rows, failures) AS (
    {_model_tests_sql("stg_generation", GENERATION_KEY)}
    UNION ALL
    {_model_tests_sql("stg_sales", SALES_KEY)}
    UNION ALL
    {_model_tests_sql("generation_mart", "fuel_type, month", _FUEL_MONTHS)}
    UNION ALL
    {_model_tests_sql("sales_mart", _SALES_MART_KEY, f"SELECT {_SALES_MART_KEY} FROM stg_sales")})
SELECT *, if(failures = 0, 'passed', 'failed') AS status FROM results
"""

FILES_TO_GENERATION_MART = f"""{WITH_LOADED_TABLES}
SELECT fuel_type, {MONTH} AS month, {total("value")} AS total_generation_mwh,
       count(file_id) AS new_rows
FROM (FROM fuel_generation UNION ALL BY NAME FROM new_generation) GROUP BY ALL
"""

REFRESH_GENERATION_MART = f"""
SELECT * EXCLUDE (new_rows), sum(new_rows) OVER (PARTITION BY month) > 0 AS month_refreshed
FROM (SELECT fuel_type, {MONTH} AS month, {total("value")} AS total_generation_mwh,
             count(batch_id) AS new_rows
      FROM (FROM fuel_generation UNION ALL BY NAME FROM {NEW_GENERATION}) GROUP BY ALL)
"""
