"""Queries that load incoming rows into the warehouse using each duplicate-key strategy."""

from pyspark.sql import DataFrame, SparkSession

from wattmill.feeds import GENERATION, SALES
from wattmill.jobs import loads
from wattmill.sources.inputs import read_input
from wattmill.sources.warehouse import Warehouse


def insert_generation_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first incoming row for each new key and return the generation table."""
    warehouse = Warehouse.trial(spark).start_from(data_dir, GENERATION)
    arrivals_df = read_input(spark, data_dir, "generation_arrivals")
    loads.insert_if_absent(warehouse, GENERATION, arrivals_df)
    return warehouse.stored(GENERATION).read()


def append_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all incoming rows, including duplicates, and return the sales table."""
    warehouse = Warehouse.trial(spark).start_from(data_dir, SALES)
    loads.append_rows(warehouse, SALES, read_input(spark, data_dir, "retail_arrivals"))
    return warehouse.stored(SALES).read()


def insert_sales_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only new keys, so redelivered months add no rows, and return the sales table."""
    warehouse = Warehouse.trial(spark).start_from(data_dir, SALES)
    loads.insert_if_absent(
        warehouse, SALES, read_input(spark, data_dir, "retail_arrivals")
    )
    return warehouse.stored(SALES).read()


def upsert_generation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest row per key and return the generation table with ``change_kind``."""
    warehouse = Warehouse.trial(spark).start_from(data_dir, GENERATION)
    return loads.merge_generation(
        warehouse, read_input(spark, data_dir, "generation_arrivals")
    )


def upsert_sales_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each key's latest row, replacing all its stored rows, and return the sales table."""
    warehouse = Warehouse.trial(spark).start_from(data_dir, SALES)
    loads.merge_sales(warehouse, read_input(spark, data_dir, "retail_arrivals"))
    return warehouse.stored(SALES).read()


def compact_repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the sales table and report keys with conflicting values."""
    return loads.compact_sales(Warehouse.trial(spark).start_from(data_dir, SALES))


def generation_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each generation value with its validity interval."""
    arrivals_df = read_input(spark, data_dir, "generation_arrivals")
    return loads.write_revision_history(Warehouse.trial(spark), arrivals_df)
