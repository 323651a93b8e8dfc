"""Queries that build, refresh and test the generation and sales marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.feeds import GENERATION, SALES
from wattmill.functions.dates import is_one_of, month_of
from wattmill.jobs import marts
from wattmill.jobs.ingestion import Ingestion
from wattmill.jobs.loads import insert_if_absent
from wattmill.jobs.marts import GENERATION_MART, SALES_MART
from wattmill.sources.inputs import read_input, read_landed_files
from wattmill.sources.warehouse import Warehouse


def monthly_generation_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the generation mart by fuel type and month, and return it newest first."""
    warehouse = Warehouse.trial(spark).start_from(data_dir, GENERATION)
    marts.rebuild(warehouse, GENERATION_MART)
    return marts.read_sorted_mart(warehouse, GENERATION_MART)


def monthly_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales and price mart by month, state and sector, and return it newest first."""
    warehouse = Warehouse.trial(spark).start_from(data_dir, SALES)
    marts.rebuild(warehouse, SALES_MART)
    return marts.read_sorted_mart(warehouse, SALES_MART)


def build_and_test_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both marts and test them and the staging views for null, duplicate and orphan keys."""
    return marts.build_and_test(Warehouse.trial(spark).start_from(data_dir))


def files_to_generation_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load generation files, then build and test the mart; ``new_rows`` counts inserted rows."""
    warehouse = Warehouse.trial(spark).start_from(data_dir, GENERATION)
    Ingestion(warehouse, [GENERATION]).load(read_landed_files(spark, data_dir))
    marts.rebuild(warehouse, GENERATION_MART)
    marts.validate_mart_key(warehouse, GENERATION_MART)
    inserted_df = warehouse.stored(GENERATION).written("*")
    new_row_counts_df = inserted_df.groupBy("fuel_type", month_of()).agg(
        F.count("*").alias("new_rows")
    )
    mart_df = warehouse.table(GENERATION_MART.layout).read()
    return mart_df.join(new_row_counts_df, ["fuel_type", "month"], "left").fillna(
        {"new_rows": 0}
    )


def refresh_generation_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the generation mart, load incoming rows, and refresh only the months with new rows."""
    warehouse = Warehouse.trial(spark).start_from(data_dir, GENERATION)
    marts.rebuild(warehouse, GENERATION_MART)
    insert_if_absent(
        warehouse, GENERATION, read_input(spark, data_dir, "generation_arrivals")
    )
    refreshed_months = marts.refresh(warehouse, GENERATION_MART)
    mart_df = warehouse.table(GENERATION_MART.layout).read()
    return mart_df.withColumn("month_refreshed", is_one_of("month", refreshed_months))
