"""DuckDB SQL equivalents of the file parsing and validation queries."""

_AMOUNT_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def _parse_amount(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '{_AMOUNT_PATTERN}'), try_cast({expr} AS DECIMAL(18, 6)), NULL)"


def _parse_count(expr: str) -> str:
    return f"if(regexp_full_match({expr}, ' *[+-]?[0-9]+ *'), try_cast({expr} AS BIGINT), NULL)"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a strict ``yyyy-MM-dd`` string as a date, or null if invalid."""
    is_valid_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"if({is_valid_format}, try_cast({expr} AS DATE), NULL)"


def _parse_month(expr: str) -> str:
    return parse_date_sql(f"({expr} || '-01')")


def _extract_field(name: str) -> str:
    return f"json_extract_string(record, '/{name}')"


def parse_documents_sql(table: str) -> str:
    """Return SQL that parses each JSON body into ``data``, a record list or null if unparsable."""
    return f"""(
    SELECT * EXCLUDE (items),
           if(list_bool_or([json_type(item) IS DISTINCT FROM 'OBJECT' FOR item IN items]),
              NULL, items) AS data
    FROM (SELECT * EXCLUDE (document),
                 if(json_type(document, '$.response.data') = 'ARRAY',
                    json_extract(document, '$.response.data[*]'), NULL) AS items
          FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM {table})))"""


GENERATION_COLUMNS = f"""
    {parse_date_sql(_extract_field("period"))} AS period,
    {_extract_field("respondent")} AS respondent, {_extract_field("respondent-name")} AS respondent_name,
    {_extract_field("fueltype")} AS fuel_type, {_extract_field("type-name")} AS type_name,
    {_extract_field("timezone")} AS timezone,
    {_parse_amount(_extract_field("value"))} AS value, {_extract_field("value-units")} AS value_units"""

SALES_COLUMNS = f"""
    {_parse_month(_extract_field("period"))} AS period,
    {_extract_field("stateid")} AS state_id, {_extract_field("stateDescription")} AS state_desc,
    {_extract_field("sectorid")} AS sector_id, {_extract_field("sectorName")} AS sector_name,
    {_parse_count(_extract_field("customers"))} AS customers, {_parse_amount(_extract_field("price"))} AS price,
    {_parse_amount(_extract_field("revenue"))} AS revenue, {_parse_amount(_extract_field("sales"))} AS sales,
    {_extract_field("customers-units")} AS customers_units, {_extract_field("price-units")} AS price_units,
    {_extract_field("revenue-units")} AS revenue_units, {_extract_field("sales-units")} AS sales_units"""

# CTEs that validate a "files" table with the columns file_id, feed and data.
CHECK_CTES = f"""
fields(feed, place, field_name, kind, essential, in_key) AS (VALUES
    ('generation', 1, 'period', 'day', 1, true),
    ('generation', 2, 'respondent', 'text', 2, true),
    ('generation', 3, 'respondent-name', 'text', NULL, false),
    ('generation', 4, 'fueltype', 'text', 3, true),
    ('generation', 5, 'type-name', 'text', NULL, false),
    ('generation', 6, 'timezone', 'text', 5, true),
    ('generation', 7, 'value', 'amount', 4, false),
    ('generation', 8, 'value-units', 'text', NULL, false),
    ('sales', 1, 'period', 'month', 1, true),
    ('sales', 2, 'stateid', 'text', 2, true),
    ('sales', 3, 'stateDescription', 'text', NULL, false),
    ('sales', 4, 'sectorid', 'text', 3, true),
    ('sales', 5, 'sectorName', 'text', NULL, false),
    ('sales', 6, 'customers', 'count', NULL, false),
    ('sales', 7, 'price', 'amount', NULL, false),
    ('sales', 8, 'revenue', 'amount', NULL, false),
    ('sales', 9, 'sales', 'amount', NULL, false),
    ('sales', 10, 'customers-units', 'text', NULL, false),
    ('sales', 11, 'price-units', 'text', NULL, false),
    ('sales', 12, 'revenue-units', 'text', NULL, false),
    ('sales', 13, 'sales-units', 'text', NULL, false)),
sizes AS (SELECT file_id, feed, coalesce(len(data), 0) AS records FROM files),
records AS (
    SELECT file_id, feed, (generate_subscripts(data, 1) - 1)::INT AS pos, unnest(data) AS record
    FROM files),
cells AS (
    SELECT *, content IS NOT NULL AND CASE kind
                WHEN 'day' THEN {parse_date_sql("content")} IS NULL
                WHEN 'month' THEN {_parse_month("content")} IS NULL
                WHEN 'count' THEN {_parse_count("content")} IS NULL
                WHEN 'amount' THEN {_parse_amount("content")} IS NULL
                ELSE false END AS bad
    FROM (SELECT file_id, pos, fields.*, list_contains(json_keys(record), field_name) AS present,
                 json_extract_string(record, '/' || field_name) AS content
          FROM records JOIN fields USING (feed))),
record_keys AS (
    SELECT file_id, feed, pos, list(content ORDER BY place) AS key
    FROM cells WHERE in_key GROUP BY file_id, feed, pos),
key_counts AS (SELECT file_id, count(*) AS holders FROM record_keys GROUP BY file_id, key),
failures(file_id, turn, verdict, failed_field) AS (
    SELECT file_id, 0, 'no_data', NULL::VARCHAR FROM sizes WHERE records = 0
    UNION SELECT file_id, 2 * place, 'missing_field', field_name FROM cells
          GROUP BY file_id, place, field_name HAVING NOT bool_or(present)
    UNION SELECT file_id, 2 * place + 1, 'bad_type', field_name FROM cells WHERE bad
    UNION SELECT file_id, 100 + essential, 'null_field', field_name FROM cells
          WHERE essential IS NOT NULL AND content IS NULL
    UNION SELECT file_id, 200, 'repeated_key', NULL FROM key_counts WHERE holders > 1
    UNION SELECT file_id, 300, if(records BETWEEN 100 AND 10000, 'accepted', 'bad_volume'), NULL
          FROM sizes),
verdicts AS (
    SELECT file_id, feed, records, verdict, failed_field FROM sizes JOIN failures USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY turn) = 1),
generation_rows AS (
    SELECT file_id, pos, {GENERATION_COLUMNS} FROM records WHERE feed = 'generation'),
sales_rows AS (SELECT file_id, pos, {SALES_COLUMNS} FROM records WHERE feed = 'sales')"""

WITH_LANDED_FILES = f"WITH files AS {parse_documents_sql('landed_files')}, {CHECK_CTES}"

READ_ENVELOPES = f"""{WITH_LANDED_FILES}
SELECT file_id, pos, 'record' AS status, len(list_distinct(json_keys(record)))::INT AS field_count,
       {_extract_field("period")} AS period_text
FROM records
UNION ALL
SELECT file_id, NULL,
       CASE WHEN body IS NULL THEN 'missing' WHEN data IS NULL THEN 'unreadable' ELSE 'empty' END,
       NULL, NULL
FROM files WHERE coalesce(len(data), 0) = 0
"""

NORMALIZE_GENERATION_RECORDS = f"{WITH_LANDED_FILES} SELECT * FROM generation_rows"

NORMALIZE_SALES_RECORDS = f"{WITH_LANDED_FILES} SELECT * FROM sales_rows"

GENERATION_QUALITY_GATE = f"""{WITH_LANDED_FILES}
SELECT file_id, records, verdict, failed_field FROM verdicts WHERE feed = 'generation'
"""

SALES_QUALITY_GATE = f"""{WITH_LANDED_FILES}
SELECT file_id, records, verdict, failed_field FROM verdicts WHERE feed = 'sales'
"""

CHECK_FILES_PRESENT = f"""{WITH_LANDED_FILES},
latest AS (
    SELECT * FROM files
    QUALIFY row_number() OVER (PARTITION BY run_id, feed ORDER BY file_id DESC) = 1)
SELECT run_id, feed, file_id, coalesce(len(data), 0) AS records,
       CASE WHEN body IS NULL THEN 'missing' WHEN len(data) > 0 THEN 'present'
            ELSE 'empty' END AS status
FROM (SELECT run_id, unnest(['generation', 'sales']) AS feed FROM workflow_runs)
LEFT JOIN latest USING (run_id, feed)
"""

CHECK_REQUIRED_FIELDS = f"""{WITH_LANDED_FILES},
held AS (
    SELECT file_id, feed, unnest(list_distinct(json_keys(record))) AS field_name
    FROM records WHERE feed IN ('generation', 'sales'))
SELECT file_id, field_name, if(bool_or(present), 'sparse', 'missing') AS finding,
       count(*) FILTER (present) AS records_with_field
FROM cells GROUP BY file_id, field_name HAVING NOT bool_and(present)
UNION ALL
SELECT file_id, field_name, 'extra', count(*)
FROM held ANTI JOIN fields USING (feed, field_name) GROUP BY file_id, field_name
"""

CHECK_FIELD_TYPES = f"""{WITH_LANDED_FILES}
SELECT file_id, field_name, count(*) AS bad_records, min(pos) AS first_pos
FROM cells WHERE bad GROUP BY ALL
"""

CHECK_ESSENTIAL_NULLS = f"""{WITH_LANDED_FILES}
SELECT file_id, field_name, count(*) - count(content) AS null_records, count(*) AS records
FROM cells WHERE essential IS NOT NULL GROUP BY ALL HAVING null_records > 0
"""

CHECK_REPEATED_KEYS = f"""{WITH_LANDED_FILES}
SELECT file_id, sum(holders)::BIGINT AS records, count(*) AS distinct_keys,
       count(*) FILTER (holders > 1) AS repeated_keys, max(holders) = 1 AS passed
FROM key_counts GROUP BY file_id
"""

CHECK_BATCH_VOLUME = f"""{WITH_LANDED_FILES}
SELECT *, CASE WHEN records < 100 THEN 'too_few' WHEN records > 10000 THEN 'too_many'
               ELSE 'passed' END AS status
FROM sizes
"""

QUARANTINE_BAD_RECORDS = f"""{WITH_LANDED_FILES},
faulty AS (
    SELECT file_id, pos, if(bad, 'bad_type', 'null_field') AS reason, field_name AS failed_field
    FROM cells WHERE feed = 'generation' AND (bad OR (essential IS NOT NULL AND content IS NULL))
    QUALIFY row_number() OVER (PARTITION BY file_id, pos ORDER BY bad DESC, essential) = 1)
SELECT * FROM faulty
UNION ALL
SELECT file_id, pos, 'repeated_key', NULL
FROM record_keys ANTI JOIN faulty USING (file_id, pos) WHERE feed = 'generation'
QUALIFY row_number() OVER (PARTITION BY file_id, key ORDER BY pos) > 1
"""
