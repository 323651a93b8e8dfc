"""Test each query's rules against hand-computed results. The invalid rows are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.builders import (
    DEFAULT_TIMESTAMP,
    arrival,
    attempt,
    create_data_dir,
    generation,
    generation_records,
    landed_file,
    page,
    sorted_rows,
    run,
    sale,
    sales_records,
)
from tests.compare import QUERIES

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))
SERIES = ("R1", "GAS", "East")


def jan(day):
    return date(2025, 1, day)


def view(view_id, start=None, end=None, **filters):
    return {"view_id": view_id, "start_date": start, "end_date": end} | filters


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, **tables):
        return sorted_rows(
            QUERIES[query](spark, create_data_dir(tmp_path / query, **tables))
        )

    return run_query


def test_catch_up_processes_runs_by_date_not_id(answer):
    runs = [
        run(1, "2025-03-03T19:00"),
        run(2, "2025-03-02T19:00"),
        run(3, "2025-03-04"),
        run(4, "x"),
    ]
    files = [
        landed_file(1, generation_records(100, first=50, value="-1"), run_id=1),
        landed_file(2, sales_records(), "sales", run_id=1),
        landed_file(3, generation_records(500), run_id=2),
        landed_file(4, generation_records(100), run_id=2),
        landed_file(5, generation_records(5), run_id=3),
        landed_file(6, sales_records(), "sales", run_id=3),
    ]
    stored = {
        "fuel_generation": [generation(MAR, -7, "R0")],
        "retail_sales": [sale(state=None)],
    }
    reports = answer("catch_up_runs", workflow_runs=runs, landed_files=files, **stored)
    assert [row[2:] for row in reports] == [
        (
            "2025-03-03",
            "success",
            "accepted",
            "accepted",
            100,
            50,
            150,
            1,
            100,
            101,
            51,
            0,
            1,
        ),
        (
            "2025-03-02",
            "failed",
            "accepted",
            "no_data",
            1,
            99,
            100,
            1,
            0,
            1,
            None,
            None,
            None,
        ),
        (
            "2025-03-04",
            "failed",
            "bad_volume",
            "accepted",
            150,
            0,
            150,
            101,
            100,
            201,
            *[None] * 3,
        ),
    ]


def test_mart_adds_only_new_keys_from_accepted_files(answer):
    stored = [generation(MAR, 7, "R0"), generation(JAN, None)]
    files = [
        landed_file(1, generation_records()),
        landed_file(2, generation_records(5, first=900)),
    ]
    mart = answer(
        "files_to_generation_mart", fuel_generation=stored, landed_files=files
    )
    assert mart == [("GAS", JAN, None, 0), ("GAS", MAR, 997, 99)]


def test_chart_has_one_column_per_fuel_spelling(answer):
    fuels = [
        (JAN, 1, "gas"),
        (JAN, None, "GAS"),
        (FEB, -2, "period"),
        (FEB, 3, "a.`b"),
        (MAR, 9, "X"),
    ]
    rows = [generation(day, value, fuel=fuel) for day, value, fuel in fuels]
    columns = [("GAS", 1), ("a.`b", 2), ("gas", 3), ("period", 4)]
    assert answer("chart_all_fuels", fuel_generation=rows) == [
        (day, *column, value)
        for day, values in {JAN: (0, None, 1, None), FEB: (None, 3, None, -2)}.items()
        for column, value in zip(columns, values)
    ]


def test_filter_options_include_null_state_but_not_null_sector(answer):
    sales = [sale(state=state) for state in "aFEDCB"] + [
        sale(state=None, sector=None),
        sale(MAR),
    ]
    stored = [generation(FEB), generation("2025-02-02", fuel="SUN")]
    assert answer("filter_options", retail_sales=sales, fuel_generation=stored) == [
        ("fuel", "GAS", True),
        ("sector", "RES", True),
        ("state", None, False),
        *[("state", state, True) for state in "BCDEF"],
        ("state", "a", False),
    ]


def test_saved_fuel_panels(answer):
    views = [
        view(1),
        view(2, fuels=[]),
        view(3, FEB, JAN),
        view(4, end=MAR, fuels=["SUN", "SUN", None]),
    ]
    stored = [
        generation(value=2),
        generation(value=3, zone="West"),
        generation(MAR, None, fuel="SUN"),
    ]
    panels = answer(
        "saved_views_fuel_panel", dashboard_views=views, fuel_generation=stored
    )
    assert panels == [(1, JAN, "GAS", 5), (4, MAR, "SUN", 0)]


def test_saved_state_panels(answer):
    sales = [sale(state=state) for state in "ABCDEFA"] + [
        sale(JAN, 4, "A"),
        sale(FEB, None, "Z"),
    ]
    views = [
        view(1),
        view(2, jan(15)),
        view(3, states=["F", "F", "f", None]),
        view(4, states=[]),
    ]
    assert answer(
        "saved_views_state_panel", dashboard_views=views, retail_sales=sales
    ) == [
        (1, JAN, "A", 2),
        *[(1, JAN, state, 1) for state in "BCDE"],
        (2, FEB, "Z", None),
        (3, JAN, "F", 1),
    ]


def test_saved_sector_panels(answer):
    sales = [
        sale(JAN, 1, "A"),
        sale(JAN, 2, None),
        sale(JAN, 4, "B"),
        sale(JAN, None, "A", "COM"),
    ]
    views = [
        view(1, sector_states=[], states=["B"]),
        view(2, sectors=["RES"], sector_states=["A", "A", None]),
        view(3, sectors=[]),
    ]
    tables = {"dashboard_views": views, "retail_sales": [*sales, sale(sector=None)]}
    expected = [(1, JAN, "COM", 0), (1, JAN, "RES", 7), (2, JAN, "RES", 3)]
    assert answer("saved_views_sector_panel", **tables) == expected


def test_saved_view_statuses(answer):
    views = [
        view(1),
        view(2, MAR),
        view(3, MAR, MAR),
        view(4, JAN, JAN),
        view(5, jan(2), fuels=[]),
    ]
    tables = {"fuel_generation": [generation()], "retail_sales": [sale(FEB)] * 2}
    assert answer("saved_views_status", dashboard_views=views, **tables) == [
        (1, 1, 2, "full"),
        (2, 0, 0, "invalid_range"),
        (3, 0, 0, "no_data"),
        (4, 1, 0, "generation_only"),
        (5, 0, 2, "sales_only"),
    ]


def test_date_is_retried_only_if_all_runs_failed(answer):
    failed_dates = [
        "2025-01-02T23:00-08:00",
        "2025-01-02",
        "2025-01-03T1",
        "2025-01-04 19:00",
        "2025-02-30",
    ]
    runs = [run(run_id, day, "failed") for run_id, day in enumerate(failed_dates)]
    runs += [run(8, "2025-01-03T2", None), run(9, "2025-01-02T1", workflow="south")]
    assert answer("run_dates_to_retry", workflow_runs=runs) == [
        ("north", jan(2), jan(1), 2, 1)
    ]


def test_task_reliability_reports_failures_recoveries_and_durations(answer):
    attempt_specs = [
        (1, 1, "failed", 1),
        (1, 2, "success", 2.5),
        (2, 1, "success", -1),
        (2, 2, "failed", None),
    ]
    attempts = [
        attempt(
            i,
            run_id,
            "audit",
            *fields,
            ended_at=seconds and DEFAULT_TIMESTAMP + timedelta(seconds=seconds)
        )
        for i, (run_id, *fields, seconds) in enumerate(
            [*attempt_specs, (9, 1, "running", None)]
        )
    ]
    runs = [run(1, "2025-01-01"), run(2, "2025-01-02")]
    assert answer("task_reliability", task_attempts=attempts, workflow_runs=runs) == [
        (None, "audit", 1, 1, 0, 0, None, None),
        ("north", "audit", 2, 4, 1, 1, 1.75, 2.5),
    ]


def test_load_summary_counts_rows_per_batch(answer):
    batches = [(2, "new"), (1, "new"), (1, "new"), (1, "R1"), (1, None)]
    rows = [
        arrival(generation(respondent=name), batch, pos)
        for pos, (batch, name) in enumerate(batches)
    ]
    tables = {"generation_arrivals": rows, "retail_arrivals": [arrival(sale(), 5)] * 2}
    assert answer(
        "load_summary_by_batch", fuel_generation=[generation()], **tables
    ) == [
        ("fuel_generation", 1, 1, 4, 1, 2),
        ("fuel_generation", 2, 2, 1, 0, 2),
        ("retail_sales", 5, 0, 2, 2, 2),
    ]


def test_reconciliation_compares_latest_arrival_with_stored_row(answer):
    stored = [
        generation(JAN, value, name) for name, value in zip("ABCD", (None, 5, None, 1))
    ]
    incoming = [
        ("A", None, 1),
        ("B", 5, 1),
        ("B", 3, 2),
        ("C", 1, 1),
        ("E", 1, 1),
        (None, 1, 1),
    ]
    rows = [
        arrival(generation(JAN, value, name), batch, pos)
        for pos, (name, value, batch) in enumerate(incoming)
    ]
    days = answer(
        "reconcile_arrivals_with_store",
        fuel_generation=stored,
        generation_arrivals=rows,
    )
    assert days == [(JAN, 1, 2, 1, 1, -2)]


def test_p95_lag_uses_nearest_rank(answer):
    rows = [
        arrival(generation(jan(20 - lag)), 1, pos, datetime(2025, 1, 20, 23))
        for pos, lag in enumerate([-1] + [1] * 17 + [4, 9])
    ]
    profile = answer("late_arrival_profile", generation_arrivals=[*rows, rows[-1]])
    assert profile == [("R1", 20, 2, 4, 9)]


def test_subtotals_match_differ_or_are_unknown(answer):
    records = [
        (3, "A", "ALL"),
        (1, "A", "RES"),
        (2, "A", "all"),
        (5, "B", "ALL"),
        (4, "B", "RES"),
    ]
    records += [(1, "C", "ALL"), (None, "C", "RES"), (1, "D", "RES")]
    rows = [arrival(sale(JAN, *record), 1, pos) for pos, record in enumerate(records)]
    assert answer("sales_subtotal_check", retail_arrivals=[*rows, rows[1]]) == [
        (1, JAN, "A", 3, 3, 0, "matches"),
        (1, JAN, "B", 5, 4, 1, "differs"),
        (1, JAN, "C", 1, None, None, "unknown"),
    ]


def test_sales_rollup_excludes_source_total_rows(answer):
    records = [
        (9, "A", "RES"),
        (2, "A", "RES"),
        (None, "B", "RES"),
        (7, "A", "ALL"),
        (7, "ZZ", "RES"),
    ]
    rows = [arrival(sale(JAN, *record), batch) for batch, record in enumerate(records)]
    assert answer("sales_totals_by_level", retail_arrivals=rows) == [
        (JAN, "sector", None, "RES", 2, 2),
        (JAN, "state", "A", None, 2, 1),
        (JAN, "state", "B", None, 0, 1),
        (JAN, "total", None, None, 2, 2),
    ]


def test_fuel_month_over_month_change_requires_consecutive_months(answer):
    records = [(JAN, 5, "GAS"), (JAN, -1, "BAT"), (FEB, None, "GAS"), (MAR, 2, "BAT")]
    rows = [generation(day, value, fuel=fuel) for day, value, fuel in records]
    assert answer("fuel_mix_by_month", fuel_generation=rows) == [
        (JAN, "BAT", -1, -0.25, None),
        (JAN, "GAS", 5, 1.25, None),
        (FEB, "GAS", 0, None, -5),
        (MAR, "BAT", 2, 1, None),
    ]


def test_renewable_codes_ignore_case_and_surrounding_spaces(answer):
    rows = [
        generation(value=value, fuel=fuel)
        for value, fuel in [(1, " sun "), (3, "GAS"), (-9, "WND")]
    ]
    shares = answer(
        "renewable_share_by_respondent", fuel_generation=[*rows, generation(FEB, 2)]
    )
    assert shares == [("R1", JAN, 4, 1, 0.25), ("R1", FEB, 2, 0, 0)]


def test_top_ten_breaks_ties_by_respondent_code(answer):
    rows = [generation(JAN, 1, name) for name in "abcdefghijZ"] + [
        generation(jan(2), 1, "j")
    ]
    top = answer(
        "top_respondents_by_fuel", fuel_generation=[*rows, generation(JAN, None, "A")]
    )
    assert [row[2:4] for row in top] == list(enumerate("jZabcdefgh", 1))


def test_timezone_overcount_uses_first_zone_with_non_null_value(answer):
    rows = [
        generation(value=value, zone=zone)
        for value, zone in [(None, "A"), (5, "B"), (-2, "a")]
    ]
    assert answer("timezone_overcount", fuel_generation=rows) == [
        ("GAS", JAN, 3, 5, -2, 1)
    ]


def test_null_values_are_imputed_but_not_reported_as_gaps(answer):
    rows = [
        generation(jan(1), 0),
        generation(jan(2), None),
        generation(jan(5), "-0.000002"),
    ]
    rows.append(generation(jan(6), None))
    assert answer("generation_series_gaps", fuel_generation=rows) == [
        (*SERIES, jan(3), jan(4), 2)
    ]
    assert answer("impute_missing_generation", fuel_generation=rows) == [
        (jan(2), *SERIES, Decimal("-0.000001"), "null_value"),
        (jan(3), *SERIES, Decimal("-0.000001"), "no_row"),
        (jan(4), *SERIES, Decimal("-0.000002"), "no_row"),
    ]


def test_rolling_window_spans_seven_calendar_days(answer):
    rows = [
        generation(jan(day), value)
        for day, value in [(1, 1), (2, None), (7, 5), (8, 2)]
    ]
    means = answer(
        "generation_rolling_mean",
        fuel_generation=[*rows, generation(JAN, 2, zone="West")],
    )
    assert [row[2:] for row in means] == [
        (jan(1), 3, 1, 3),
        (jan(7), 5, 2, 4),
        (jan(8), 2, 2, 3.5),
    ]


def test_sales_year_over_year(answer):
    rows = [
        sale("2024-01-01", 1),
        sale("2024-01-15", 3),
        sale("2024-02-01", 0),
        sale(JAN, 5),
        sale(FEB),
    ]
    assert [row[3:] for row in answer("sales_year_over_year", retail_sales=rows)] == [
        (2, None, None),
        (0, None, None),
        (5, 2, 2.5),
        (1, 0, None),
    ]


def test_states_with_the_same_rounded_price_share_a_rank(answer):
    records = [
        ("A", 3, 1),
        ("B", 1, "0.33325"),
        ("C", 4, 1),
        ("D", 0, 1),
        ("E", 1, None),
    ]
    rows = [
        sale(JAN, sales, state, revenue=revenue) for state, sales, revenue in records
    ]
    assert [row[2:] for row in answer("state_price_ranking", retail_sales=rows)] == [
        ("A", Decimal("0.3333"), 1, 3),
        ("B", Decimal("0.3333"), 1, 3),
        ("C", Decimal("0.25"), 3, 3),
    ]


def test_most_frequent_unit_label_prefers_non_null_on_tie(answer):
    labels = [None, None, "mwh", "mwh", "MWh"]
    rows = [
        generation(jan(day), value_units=label) for day, label in enumerate(labels, 1)
    ]
    assert [row[1:] for row in answer("unit_label_audit", fuel_generation=rows)] == [
        (None, 2, jan(1), jan(2), False),
        ("MWh", 1, jan(5), jan(5), False),
        ("mwh", 2, jan(3), jan(4), True),
    ]
