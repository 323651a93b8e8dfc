"""Tests of the marts and dashboard against hand-computed results for a small dataset."""

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import create_data_dir, frame, generation, sorted_rows, sale
from wattmill.feeds import GENERATION
from wattmill.jobs import explore
from wattmill.plans import dashboard, marts
from wattmill.reports.dashboard import Selection, state_chart
from wattmill.sources.stored import read_sales

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))

GENERATION_ROWS = [
    generation("2025-01-01", 100),
    generation("2025-01-01", 110, zone="West"),
    generation("2025-01-01", -5, "R2", "SUN"),
    generation("2025-01-02", 120),
    generation("2025-01-31", 40.5, "R2", "WND"),
    generation("2025-02-01", 90),
    generation("2025-02-02", 7, "R2", "SUN"),
]
SALES_ROWS = [
    sale(JAN, 200, "Alpha", "RES", 30),
    sale(JAN, 300, "Alpha", "COM", 100),
    sale(JAN, 0, "St. Beta", "RES", 5),
    sale(JAN, None, "St. Beta", "OTH", None),
    sale(FEB, 10_000_000, "Alpha", "RES", 1_234_496),
    sale(FEB, 100_000, "Gamma", None, 12_345),
    sale(FEB, 8, None, "COM", 1),
    sale(MAR, 50, "Alpha", "RES", 10),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return create_data_dir(
        tmp_path_factory.mktemp("few"),
        fuel_generation=GENERATION_ROWS,
        retail_sales=SALES_ROWS,
    )


def collect_tuples(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def panel(spark, data_dir, name, **filters):
    panels_df = dashboard.dashboard_refresh(spark, data_dir, Selection(**filters))
    return sorted_rows(panels_df.filter(panels_df.panel == name).drop("panel"))


def test_generation_mart_sums_across_timezones_and_preserves_negatives(spark, data_dir):
    assert collect_tuples(marts.monthly_generation_by_fuel(spark, data_dir)) == [
        ("GAS", FEB, 90),
        ("SUN", FEB, 7),
        ("GAS", JAN, 330),
        ("SUN", JAN, -5),
        ("WND", JAN, 40.5),
    ]


def test_sales_mart_preserves_null_names_and_null_sums(spark, data_dir):
    columns = (
        "period",
        "state_desc",
        "sector_name",
        "total_sales_mwh",
        "avg_price_per_mwh",
    )
    assert collect_tuples(marts.monthly_sales_summary(spark, data_dir), *columns) == [
        (MAR, "Alpha", "RES", 50, Decimal("0.2")),
        (FEB, "Alpha", "RES", 10_000_000, Decimal("0.1234")),
        (FEB, "Gamma", None, 100_000, Decimal("0.1235")),
        (FEB, None, "COM", 8, Decimal("0.125")),
        (JAN, "Alpha", "COM", 300, Decimal("0.3333")),
        (JAN, "Alpha", "RES", 200, Decimal("0.15")),
        (JAN, "St. Beta", "OTH", None, None),
        (JAN, "St. Beta", "RES", 0, None),
    ]


def test_national_trend_joined_by_date_and_by_month(spark, data_dir):
    by_day = collect_tuples(dashboard.generation_vs_sales(spark, data_dir))
    assert by_day == [(JAN, 205, 500), (FEB, 90, 10_100_008)]
    by_month = sorted_rows(dashboard.generation_vs_sales_monthly(spark, data_dir))
    assert by_month == [(JAN, 365.5, 3, 500), (FEB, 97, 2, 10_100_008)]


def test_empty_selection_returns_only_national_panel(spark, data_dir):
    empty_selection = Selection(fuels=[], states=[], sectors=[])
    panels = sorted_rows(
        dashboard.dashboard_refresh(spark, data_dir, empty_selection), "panel", "amount"
    )
    assert panels == [("national", amount) for amount in (90, 205, 500, 10_100_008)]


def test_filters_by_selected_fuels_and_states(spark, data_dir):
    assert panel(spark, data_dir, "fuel", fuels=["SUN", "SUN", "gas", None]) == [
        (JAN, "SUN", -5)
    ]
    assert panel(spark, data_dir, "state", states=["St. Beta", None]) == [
        (JAN, "St. Beta", 0)
    ]


def test_sector_panel_state_filter_is_optional(spark, data_dir):
    unfiltered = panel(spark, data_dir, "sector")
    assert (JAN, "OTH", 0) in unfiltered
    assert panel(spark, data_dir, "sector", sector_states=[]) == unfiltered
    assert panel(spark, data_dir, "sector", sector_states=[None]) == [(FEB, "COM", 8)]


def test_date_range_is_inclusive_and_rejects_start_after_end(spark, data_dir):
    assert dashboard.generation_range_extract(spark, data_dir, JAN, JAN).count() == 3
    from_mid_month_df = dashboard.national_sales(
        spark, data_dir, Selection(date(2025, 1, 15), MAR)
    )
    assert collect_tuples(from_mid_month_df, "period") == [(FEB,), (MAR,)]
    with pytest.raises(ValueError, match="after the end"):
        dashboard.generation_range_extract(spark, data_dir, FEB, JAN)


def test_chart_pivot_handles_special_characters_and_conflicting_labels(spark, data_dir):
    selection = Selection(states=["St. Beta", "Alpha", "period"])
    chart_df = state_chart(read_sales(spark, data_dir), selection)
    assert chart_df.columns == ["period", "St. Beta", "Alpha", "period_2"]
    assert collect_tuples(chart_df) == [
        (JAN, 0, 250, None),
        (FEB, None, 10_000_000, None),
    ]
    pivot_rows = collect_tuples(dashboard.pivot_state_sales(spark, data_dir))
    assert pivot_rows[0] == (JAN, 250, None, 0, None, None, "Alpha|Gamma|St. Beta")


def test_pagination_has_no_overlaps_or_gaps(spark, data_dir):
    pages = [
        dashboard.latest_generation_page(spark, data_dir, 3 * n, 3) for n in range(4)
    ]
    rows = [row for page in pages for row in collect_tuples(page, "row_no", "value")]
    assert rows == list(enumerate([7, 90, 40.5, 120, 100, 110, -5]))


def test_warehouse_dashboard_matches_data_dir_dashboard(spark, warehouse, data_dir):
    panels_df = explore.dashboard(warehouse.start_from(data_dir))
    assert sorted_rows(panels_df) == sorted_rows(
        dashboard.dashboard_refresh(spark, data_dir)
    )


def test_cached_sql_is_reused_until_table_changes(spark, warehouse, data_dir):
    query_args = "SELECT sum(value) FROM stg_generation WHERE fuel_type = :fuel", {
        "fuel": "SUN"
    }
    cached_df = explore.run_sql(warehouse.start_from(data_dir), *query_args, cache=True)
    assert sorted_rows(cached_df) == [(2,)]
    assert explore.run_sql(warehouse, *query_args).storageLevel.useMemory

    new_rows_df = frame(spark, "fuel_generation", [generation(MAR, 3, fuel="SUN")])
    warehouse.stored(GENERATION).append(new_rows_df)
    assert sorted_rows(explore.run_sql(warehouse, *query_args)) == [(5,)]
    cached_df.unpersist()
