"""Builders for small test inputs. All names, figures and access keys are synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wattmill.schemas import INPUT_SCHEMAS

DEFAULT_TIMESTAMP = datetime(2025, 3, 1, 12)


def day(text):
    return None if text is None else date.fromisoformat(str(text))


def amount(number):
    return None if number is None else Decimal(str(number))


def generation(
    period="2025-01-01", value=1, respondent="R1", fuel="GAS", zone="East", **changes
):
    return {
        "period": day(period),
        "respondent": respondent,
        "respondent_name": "Operator",
        "fuel_type": fuel,
        "type_name": "Fuel",
        "timezone": zone,
        "value": amount(value),
        "value_units": "megawatthours",
    } | changes


def sale(
    period="2025-01-01", sales=1, state="Alpha", sector="RES", revenue=1, **changes
):
    return {
        "period": day(period),
        "state_id": state,
        "state_desc": state,
        "sector_id": sector,
        "sector_name": sector,
        "customers": 1,
        "price": amount(1),
        "revenue": amount(revenue),
        "sales": amount(sales),
        "customers_units": "customers",
        "price_units": "dollars per MWh",
        "revenue_units": "dollars",
        "sales_units": "megawatthours",
    } | changes


def arrival(row, batch_id, pos=0, received_at=None):
    timestamp = received_at or DEFAULT_TIMESTAMP + timedelta(hours=batch_id)
    return {"batch_id": batch_id, "pos": pos, "received_at": timestamp} | row


def generation_records(count=100, period="2025-03-01", first=0, value="10"):
    return [
        {
            "period": period,
            "respondent": f"R{i}",
            "respondent-name": "Operator",
            "fueltype": "GAS",
            "type-name": "Fuel",
            "timezone": "East",
            "value": value,
            "value-units": "megawatthours",
        }
        for i in range(first, first + count)
    ]


def sales_records(count=100, period="2025-01", first=0, value="10"):
    return [
        {
            "period": period,
            "stateid": f"S{i}",
            "stateDescription": f"State {i}",
            "sectorid": "RES",
            "sectorName": "residential",
            "customers": 10,
            "price": "0.15",
            "revenue": 30.5,
            "sales": value,
            "customers-units": "customers",
            "price-units": "dollars per MWh",
            "revenue-units": "dollars",
            "sales-units": "megawatthours",
        }
        for i in range(first, first + count)
    ]


def response_json(records):
    return json.dumps({"response": {"total": "0", "data": records}}, indent=1)


def _body(content):
    return response_json(content) if isinstance(content, list) else content


def landed_file(file_id, content, feed="generation", **changes):
    """Build a landed file row. ``content`` is a list of records or the raw body."""
    row = {
        "file_id": file_id,
        "workflow": "north",
        "feed": feed,
        "landed_at": DEFAULT_TIMESTAMP,
    }
    return row | {"body": _body(content)} | changes


def page(page_id, page_no, content, length=100, data_date="2025-03-01", **changes):
    """Build a row for a page request attempt. ``content`` is a list of records or the raw body."""
    return {
        "page_id": page_id,
        "workflow": "north",
        "feed": "generation",
        "data_date": day(data_date),
        "page_no": page_no,
        "page_length": length,
        "requested_at": DEFAULT_TIMESTAMP,
        "request_url": "https://feed.invalid/?api_key=made-up-key&offset=0",
        "http_status": 200,
        "body": _body(content),
    } | changes


def run(run_id, execution_date, status="success", workflow="north"):
    row = {"run_id": run_id, "workflow": workflow, "execution_date": execution_date}
    return row | {"run_type": "scheduled", "status": status}


def attempt(attempt_id, run_id, task, try_number=1, status="success", **changes):
    row = {
        "attempt_id": attempt_id,
        "run_id": run_id,
        "task": task,
        "try_number": try_number,
    }
    return (
        row
        | {
            "status": status,
            "started_at": DEFAULT_TIMESTAMP,
            "ended_at": DEFAULT_TIMESTAMP,
        }
        | changes
    )


def arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table]))


def frame(spark, table, rows):
    """Create a DataFrame from rows using an input table's schema."""
    return spark.createDataFrame(arrow_table(table, rows), INPUT_SCHEMAS[table])


def add_file(data_dir, table, rows):
    """Append one Parquet file to a table in a data directory, simulating a new delivery."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )


def create_data_dir(path, **tables):
    """Create a data directory with the given rows; unspecified tables are empty."""
    for table in INPUT_SCHEMAS:
        add_file(path, table, tables.get(table, []))
    return str(path)


def sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def file_mtimes(directory):
    """Map every file under a directory to its modification time, to check that nothing changed."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
