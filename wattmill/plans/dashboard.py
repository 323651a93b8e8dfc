"""Queries for dashboard tables and charts, for a single selection or for all saved views."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wattmill.reports import dashboard, saved_views
from wattmill.reports.dashboard import (
    DEFAULT_STATE_COUNT,
    DEFAULTS,
    PAGE_LENGTH,
    Selection,
)
from wattmill.schemas import TOTAL
from wattmill.scratch import materialize_as_parquet
from wattmill.sources.inputs import read_input
from wattmill.sources.stored import read_generation, read_sales

# The fuel codes that the generation feed is known to use.
USUAL_FUELS = (
    "GAS",
    "COA",
    "NUC",
    "SUN",
    "WND",
    "HYD",
    "OIL",
    "BIO",
    "GEO",
    "BAT",
    "PMP",
    "OTH",
)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULTS
) -> DataFrame:
    """Return the fuel, state, sector and national panels in one DataFrame."""
    generation_df = read_generation(spark, data_dir, selection.months)
    sales_df = read_sales(spark, data_dir, selection.months)
    return dashboard.all_panels(generation_df, sales_df, selection)


def generation_range_extract(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULTS.start,
    end: date = DEFAULTS.end,
) -> DataFrame:
    """Return the stored generation rows from ``start`` to ``end``, inclusive."""
    selection = Selection(start, end)
    return selection.in_range(read_generation(spark, data_dir, selection.months))


def latest_generation_page(
    spark: SparkSession, data_dir: str, offset: int = 0, length: int = PAGE_LENGTH
) -> DataFrame:
    """Return one page of the generation table, newest first. Pages never overlap or skip rows."""
    return dashboard.get_latest_page(read_generation(spark, data_dir), offset, length)


def filter_options(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULTS
) -> DataFrame:
    """List the fuel, state and sector filter options, flagging those selected by default."""
    generation_df = read_generation(spark, data_dir, selection.months)
    sales_df = read_sales(spark, data_dir, selection.months)
    return dashboard.choices(generation_df, sales_df, selection)


def daily_generation_by_fuel(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULTS
) -> DataFrame:
    """Sum generation per day and fuel."""
    generation_df = read_generation(spark, data_dir, selection.months)
    return dashboard.generation_by_fuel(generation_df, selection).orderBy(
        "period", "fuel_type"
    )


def pivot_generation_by_fuel(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(fuels=USUAL_FUELS),
) -> DataFrame:
    """Pivot daily generation for a line chart, with one column per lowercase fuel code."""
    generation_df = read_generation(spark, data_dir, selection.months)
    fuels = selection.shown_fuels(generation_df)
    chart_df = dashboard.fuel_chart(generation_df, replace(selection, fuels=fuels))
    return chart_df.toDF(*dashboard.column_names([fuel.lower() for fuel in fuels]))


def chart_all_fuels(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULTS
) -> DataFrame:
    """Materialize the chart for all fuels in the date range, then unpivot it, keeping nulls."""
    generation_df = read_generation(spark, data_dir, selection.months)
    fuels = selection.shown_fuels(generation_df)
    chart_df = materialize_as_parquet(
        dashboard.fuel_chart(generation_df, replace(selection, fuels=fuels))
    )
    fuel_cols = [f"fuel_{idx}" for idx in range(len(fuels))]
    cells = F.posexplode(F.array(*fuel_cols).cast(ArrayType(TOTAL))).alias(
        "place", "value"
    )
    fuel_type = F.lit(fuels).cast("array<string>")[F.col("place")]
    return (
        chart_df.toDF("period", *fuel_cols)
        .select("period", cells)
        .select(
            "period",
            fuel_type.alias("fuel_type"),
            (F.col("place") + 1).alias("column_no"),
            "value",
        )
    )


def mean_sales_by_state(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULTS
) -> DataFrame:
    """Compute mean sales per month and state."""
    means_df = dashboard.mean_sales(
        read_sales(spark, data_dir, selection.months), selection
    )
    return means_df.orderBy("period", "state_desc")


def pivot_state_sales(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULTS
) -> DataFrame:
    """Pivot mean monthly sales into ``state_<n>`` columns, with their labels in ``state_names``."""
    sales_df = read_sales(spark, data_dir, selection.months)
    states = selection.shown_states(sales_df)
    state_cols = [
        f"state_{idx + 1}" for idx in range(max(len(states), DEFAULT_STATE_COUNT))
    ]
    null_padding = {
        column: F.lit(None).cast("double") for column in state_cols[len(states) :]
    }
    return (
        dashboard.state_chart(sales_df, replace(selection, states=states))
        .toDF("period", *state_cols[: len(states)])
        .withColumns(null_padding | {"state_names": F.lit("|".join(states))})
    )


def sales_by_sector(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULTS
) -> DataFrame:
    """Sum sales per month and customer sector."""
    totals_df = dashboard.sector_sales(
        read_sales(spark, data_dir, selection.months), selection
    )
    return totals_df.orderBy("period", "sector_name")


def national_generation(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULTS
) -> DataFrame:
    """Sum generation per day, ignoring the fuel filter."""
    generation_df = selection.in_range(
        read_generation(spark, data_dir, selection.months)
    )
    return dashboard.total_generation(generation_df).orderBy("period")


def national_sales(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULTS
) -> DataFrame:
    """Sum sales per month, ignoring the state and sector filters."""
    sales_df = selection.in_range(read_sales(spark, data_dir, selection.months))
    return dashboard.total_sales(sales_df).orderBy("period")


def generation_vs_sales(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULTS
) -> DataFrame:
    """Join generation and sales totals on date, which matches only the first day of each month."""
    generation_df = read_generation(spark, data_dir, selection.months)
    sales_df = read_sales(spark, data_dir, selection.months)
    return dashboard.national_trend(generation_df, sales_df, selection).orderBy(
        "period"
    )


def generation_vs_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly generation totals with monthly sales over the full history."""
    return dashboard.monthly_trend(
        read_generation(spark, data_dir), read_sales(spark, data_dir)
    )


def saved_views_fuel_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fuel panel for each saved view."""
    views_df, months = _load_saved_views(spark, data_dir)
    return saved_views.build_fuel_panels(
        views_df, read_generation(spark, data_dir, months)
    )


def saved_views_state_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state panel for each saved view."""
    views_df, months = _load_saved_views(spark, data_dir)
    return saved_views.build_state_panels(views_df, read_sales(spark, data_dir, months))


def saved_views_sector_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sector panel for each saved view, applying its state filter if it has one."""
    views_df, months = _load_saved_views(spark, data_dir)
    return saved_views.build_sector_panels(
        views_df, read_sales(spark, data_dir, months)
    )


def saved_views_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each saved view's date range is valid and which tables have rows in it."""
    views_df, months = _load_saved_views(spark, data_dir)
    generation_df = read_generation(spark, data_dir, months)
    return saved_views.compute_view_coverage(
        views_df, generation_df, read_sales(spark, data_dir, months)
    )


def _load_saved_views(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, set[date]]:
    views_df = read_input(spark, data_dir, "dashboard_views")
    return views_df, saved_views.get_view_months(views_df)
