"""Declared schemas and keys of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
AMOUNT = DecimalType(18, 6)
TOTAL = DecimalType(28, 6)
PRICE = DecimalType(38, 4)
STRING_ARRAY = ArrayType(STRING)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


GENERATION = schema(
    period=DATE,
    respondent=STRING,
    respondent_name=STRING,
    fuel_type=STRING,
    type_name=STRING,
    timezone=STRING,
    value=AMOUNT,
    value_units=STRING,
)
SALES = schema(
    period=DATE,
    state_id=STRING,
    state_desc=STRING,
    sector_id=STRING,
    sector_name=STRING,
    customers=LONG,
    price=AMOUNT,
    revenue=AMOUNT,
    sales=AMOUNT,
    customers_units=STRING,
    price_units=STRING,
    revenue_units=STRING,
    sales_units=STRING,
)
BATCH_METADATA = schema(batch_id=LONG, pos=INT, received_at=TIMESTAMP_NTZ)

# A generation series has at most one stored row per day, so its length is bounded by its date range.
SERIES_KEY = ("respondent", "fuel_type", "timezone")
GENERATION_KEY = ("period", *SERIES_KEY)
SALES_KEY = ("period", "state_id", "sector_id")
# Incoming rows are ordered by these columns. Rows that match on both are duplicates.
ARRIVAL_ORDER = ("batch_id", "pos")

INPUT_SCHEMAS = {
    "fuel_generation": GENERATION,
    "retail_sales": SALES,
    "generation_arrivals": schema(BATCH_METADATA, GENERATION),
    "retail_arrivals": schema(BATCH_METADATA, SALES),
    "landed_files": schema(
        file_id=LONG,
        run_id=LONG,
        workflow=STRING,
        feed=STRING,
        data_date=DATE,
        landed_at=TIMESTAMP_NTZ,
        body=STRING,
    ),
    "feed_pages": schema(
        page_id=LONG,
        workflow=STRING,
        feed=STRING,
        data_date=DATE,
        page_no=INT,
        page_length=INT,
        requested_at=TIMESTAMP_NTZ,
        request_url=STRING,
        http_status=INT,
        body=STRING,
    ),
    "workflow_runs": schema(
        run_id=LONG,
        workflow=STRING,
        execution_date=STRING,
        run_type=STRING,
        status=STRING,
        started_at=TIMESTAMP_NTZ,
    ),
    "task_attempts": schema(
        attempt_id=LONG,
        run_id=LONG,
        task=STRING,
        try_number=INT,
        status=STRING,
        started_at=TIMESTAMP_NTZ,
        ended_at=TIMESTAMP_NTZ,
        rows_loaded=LONG,
        error_text=STRING,
    ),
    "dashboard_views": schema(
        view_id=LONG,
        start_date=DATE,
        end_date=DATE,
        fuels=STRING_ARRAY,
        states=STRING_ARRAY,
        sectors=STRING_ARRAY,
        sector_states=STRING_ARRAY,
    ),
}
