"""Build and test the staging views and the generation and sales marts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.feeds import FEEDS, GENERATION, SALES, Feed
from wattmill.functions.dates import month_of
from wattmill.quality.model_tests import (
    FAILING_ROWS_SCHEMA,
    Model,
    failing_rows,
    summarize,
)
from wattmill.reports.generation import monthly_totals
from wattmill.reports.sales import monthly_summary
from wattmill.schemas import DATE, LONG, PRICE, STRING, TOTAL, schema
from wattmill.session import run_concurrently
from wattmill.sources.warehouse import TableSpec, Warehouse

TEST_FAILURES = TableSpec("test_failures", FAILING_ROWS_SCHEMA)


@dataclass(frozen=True)
class Mart:
    """An aggregate table built from one feed.

    The first ``key`` column is a date that falls in the same month as the source rows.
    """

    layout: TableSpec
    feed: Feed
    key: tuple[str, ...]
    summarize: Callable[[DataFrame], DataFrame]


GENERATION_MART = Mart(
    TableSpec(
        "generation_mart",
        schema(fuel_type=STRING, month=DATE, total_generation_mwh=TOTAL),
        monthly="month",
    ),
    GENERATION,
    ("month", "fuel_type"),
    monthly_totals,
)
SALES_MART = Mart(
    TableSpec(
        "sales_mart",
        schema(
            period=DATE,
            state_desc=STRING,
            sector_name=STRING,
            total_customers=LONG,
            total_revenue=TOTAL,
            total_sales_mwh=TOTAL,
            avg_price_per_mwh=PRICE,
        ),
    ),
    SALES,
    ("period", "state_desc", "sector_name"),
    monthly_summary,
)
MARTS = (GENERATION_MART, SALES_MART)


def staging_view(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Register a feed's table, unchanged, as the temp view ``stg_<feed>`` and return it."""
    warehouse.stored(feed).read().createOrReplaceTempView(_view_name(feed))
    return warehouse.spark.table(_view_name(feed))


def rebuild(warehouse: Warehouse, mart: Mart) -> None:
    """Fully rebuild a mart from its staging view."""
    label = _next_label(warehouse, mart)
    summary_df = mart.summarize(staging_view(warehouse, mart.feed))
    warehouse.table(mart.layout).replace(summary_df, label, by_month=False)


def refresh(warehouse: Warehouse, mart: Mart) -> set[date] | None:
    """Incrementally refresh the months that changed since the mart's last write and return them.

    Falls back to a full rebuild and returns ``None`` if the mart is new, is not partitioned by
    month, or its source table was replaced.
    """
    source = warehouse.stored(mart.feed)
    target = warehouse.table(mart.layout)
    # Capture the source version first so the next refresh picks up any concurrent load.
    label = _next_label(warehouse, mart)
    labels = target.labels() if mart.layout.monthly else []
    changed_months = (
        source.months_changed_since(_source_version(labels[-1])) if labels else None
    )
    if changed_months is None:
        rebuild(warehouse, mart)
    elif changed_months:
        target.replace_months(mart.summarize(source.read(changed_months)), label)
    return changed_months


def read_sorted_mart(warehouse: Warehouse, mart: Mart) -> DataFrame:
    """Read a mart sorted by date descending (nulls first), then by its other key columns."""
    date_col, *dim_cols = mart.key
    df = warehouse.table(mart.layout).read()
    return df.orderBy(
        F.desc_nulls_first(date_col), *[F.asc_nulls_last(name) for name in dim_cols]
    )


def mart_model(
    warehouse: Warehouse, mart: Mart, parent_df: DataFrame | None = None
) -> Model:
    """Wrap a stored mart as a testable model, optionally checked against its source rows."""
    parent_keys = None if parent_df is None else parent_df.select("*", month_of())
    return Model(
        mart.layout.name, warehouse.table(mart.layout).read(), mart.key, parent_keys
    )


def run_tests(warehouse: Warehouse, models: Sequence[Model]) -> DataFrame:
    """Test the models, write failing rows to ``test_failures`` and return counts per test."""
    dfs = run_concurrently(
        warehouse.spark, *[partial(failing_rows, model) for model in models]
    )
    failures_table = warehouse.table(TEST_FAILURES)
    failures_table.replace(reduce(DataFrame.unionByName, dfs))
    return summarize(models, failures_table.read())


def validate_mart_key(warehouse: Warehouse, mart: Mart) -> None:
    """Raise ``ValueError`` if the stored mart has a null or duplicate key."""
    failure = failing_rows(mart_model(warehouse, mart)).first()
    if failure:
        raise ValueError(
            f"{failure.model} fails the test {failure.test_name} at {failure.key}"
        )


def build_and_test(warehouse: Warehouse) -> DataFrame:
    """Rebuild both marts, then test them and the staging views. Failures do not modify models."""
    run_concurrently(
        warehouse.spark, *[partial(rebuild, warehouse, mart) for mart in MARTS]
    )
    views = {feed.name: staging_view(warehouse, feed) for feed in FEEDS}
    models = [Model(_view_name(feed), views[feed.name], feed.key) for feed in FEEDS]
    models += [mart_model(warehouse, mart, views[mart.feed.name]) for mart in MARTS]
    return run_tests(warehouse, models)


def _view_name(feed: Feed) -> str:
    return f"stg_{feed.name}"


def _next_label(warehouse: Warehouse, mart: Mart) -> str:
    """Return the label for the mart's next write, which records the source table version."""
    build_number = warehouse.table(mart.layout).version() + 1
    return f"build-{build_number}-from-{warehouse.stored(mart.feed).version()}"


def _source_version(label: str) -> int:
    return int(label.rpartition("-")[2])
