"""DuckDB SQL equivalents of the load queries."""

GENERATION_KEY = "period, respondent, fuel_type, timezone"
SALES_KEY = "period, state_id, sector_id"

_TABLE_COLUMNS = "* EXCLUDE (batch_id, pos, received_at)"


def _filter_non_null_keys(table: str, key_cols: str) -> str:
    not_null_condition = " AND ".join(
        f"{name} IS NOT NULL" for name in key_cols.split(", ")
    )
    return f"(SELECT * FROM {table} WHERE {not_null_condition})"


def _deduplicate_by_key(relation: str, key_cols: str, order: str) -> str:
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key_cols} ORDER BY {order}) = 1)"


USABLE_GENERATION = _filter_non_null_keys("generation_arrivals", GENERATION_KEY)
USABLE_SALES = _filter_non_null_keys("retail_arrivals", SALES_KEY)
LATEST_GENERATION = _deduplicate_by_key(
    USABLE_GENERATION, GENERATION_KEY, "batch_id DESC, pos DESC"
)
LATEST_SALES = _deduplicate_by_key(USABLE_SALES, SALES_KEY, "batch_id DESC, pos DESC")
FIRST_GENERATION = _deduplicate_by_key(
    USABLE_GENERATION, GENERATION_KEY, "batch_id, pos"
)
NEW_GENERATION = (
    f"(FROM {FIRST_GENERATION} ANTI JOIN fuel_generation USING ({GENERATION_KEY}))"
)

INSERT_GENERATION_IF_ABSENT = f"""
SELECT * FROM fuel_generation UNION ALL SELECT {_TABLE_COLUMNS} FROM {NEW_GENERATION}
"""

APPEND_SALES_ROWS = f"""
SELECT * FROM retail_sales UNION ALL SELECT {_TABLE_COLUMNS} FROM retail_arrivals
"""

INSERT_SALES_IF_ABSENT = f"""
SELECT * FROM retail_sales
UNION ALL
SELECT {_TABLE_COLUMNS} FROM {_deduplicate_by_key(USABLE_SALES, SALES_KEY, "batch_id, pos")}
ANTI JOIN retail_sales USING ({SALES_KEY})
"""

UPSERT_GENERATION_REVISIONS = f"""
WITH latest AS (SELECT {_TABLE_COLUMNS} FROM {LATEST_GENERATION})
SELECT latest.*,
       CASE WHEN stored.period IS NULL THEN 'inserted'
            WHEN latest IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM latest LEFT JOIN fuel_generation stored USING ({GENERATION_KEY})
UNION ALL
SELECT *, 'unchanged' FROM fuel_generation ANTI JOIN latest USING ({GENERATION_KEY})
"""

UPSERT_SALES_REVISIONS = f"""
WITH latest AS (SELECT {_TABLE_COLUMNS} FROM {LATEST_SALES})
SELECT * FROM latest UNION ALL SELECT * FROM retail_sales ANTI JOIN latest USING ({SALES_KEY})
"""

COMPACT_REPEATED_SALES = f"""
SELECT *, count(*) OVER (PARTITION BY {SALES_KEY}) AS versions
FROM (SELECT *, count(*) AS copies FROM retail_sales GROUP BY ALL)
"""

GENERATION_REVISION_HISTORY = f"""
WITH starts AS (
    SELECT * FROM (SELECT DISTINCT * FROM {USABLE_GENERATION})
    WINDOW delivered AS (PARTITION BY {GENERATION_KEY} ORDER BY batch_id, pos)
    QUALIFY row_number() OVER delivered = 1 OR value IS DISTINCT FROM lag(value) OVER delivered)
SELECT {GENERATION_KEY}, (row_number() OVER begun)::INT AS version, value,
       received_at AS valid_from, lead(received_at) OVER begun AS valid_to
FROM starts WINDOW begun AS (PARTITION BY {GENERATION_KEY} ORDER BY batch_id, pos)
"""
