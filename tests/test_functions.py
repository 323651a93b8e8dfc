"""Tests for column expressions, checked against exact arithmetic in Python."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattmill.functions.dates import date_sequence, parse_day, parse_month, run_day
from wattmill.functions.numbers import (
    average_price,
    from_millionths,
    parse_amount,
    parse_count,
    to_millionths,
)
from wattmill.functions.text import comparable_name, redact_keys

_TOTAL_TYPE = pa.decimal128(28, 6)


def evaluate(spark, function, *columns, kind=pa.string()):
    table = pa.table(
        {f"c{i}": pa.array(values, kind) for i, values in enumerate(columns)}
    )
    result = function(*[F.col(name) for name in table.column_names])
    return spark.createDataFrame(table).select(result).toArrow().column(0).to_pylist()


def assert_maps(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


def round_half_up(number, places):
    """Round a fraction with ties away from zero."""
    magnitude = Fraction(
        math.floor(abs(number) * 10**places + Fraction(1, 2)), 10**places
    )
    return magnitude if number >= 0 else -magnitude


def test_parse_amount_enforces_format_and_range(spark):
    valid = {
        " +12 ": "12",
        "-1.5E2": "-150",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "0.00000049999999999999999": "0",
        "999999999999.9999994": "999999999999.999999",
        "0e99": "0",
        "1e-999999999": "0",
    }
    malformed = ["", " ", "NaN", "Infinity", "1,250", "12d", "true", "1e", None]
    malformed += ["\t1", "1\n", "١٢"]
    out_of_range = ["1e12", "999999999999.9999995", "1e999999999"]
    cases = {text: Decimal(number) for text, number in valid.items()}
    assert_maps(spark, parse_amount, cases | dict.fromkeys(malformed + out_of_range))


def test_parse_count_accepts_only_64_bit_integers(spark):
    cases = {" +7 ": 7, "-0": 0, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    assert_maps(
        spark, parse_count, cases | dict.fromkeys(["12.0", "1e3", "", str(2**63)])
    )


def test_date_parsing_requires_valid_dates_in_exact_format(spark):
    invalid_days = ["2025-02-29", "0000-01-01", "2025-1-5"]
    invalid_days += ["2025-01-05T00", " 2025-01-05", "2025-01-05\n"]
    assert_maps(
        spark,
        parse_day,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_days),
    )
    invalid_months = ["2025-13", "2025-1", "2025-01-01", "2025"]
    assert_maps(
        spark,
        parse_month,
        {"2025-02": date(2025, 2, 1)} | dict.fromkeys(invalid_months),
    )


def test_run_day_ignores_timezone_offset(spark):
    cases = {
        "2025-01-02T23:30:00-08:00": "2025-01-02",
        "2025-01-02 19:00": "2025-01-02 19:00",
    }
    assert_maps(spark, run_day, cases)


def test_date_sequence_is_empty_for_reversed_range(spark):
    start, end = date(2025, 1, 1), date(2025, 1, 2)
    ranges = [
        date_sequence(start, end),
        date_sequence(start, start),
        date_sequence(end, start),
    ]
    assert list(spark.range(1).select(ranges).first()) == [[start, end], [start], []]


def test_average_price_avoids_double_rounding(spark):
    cases = {
        ("1234496", "10000000"): Decimal("0.1234"),
        ("12345", "100000"): Decimal("0.1235"),
        ("-12345", "100000"): Decimal("-0.1235"),
        ("1", "-20000"): Decimal("-0.0001"),
        ("123449999999.999999", "1000000000000"): Decimal("0.1234"),
        ("5", "0"): None,
    }
    revenue, sales = ([Decimal(pair[i]) for pair in cases] for i in (0, 1))
    assert evaluate(spark, average_price, revenue, sales, kind=_TOTAL_TYPE) == list(
        cases.values()
    )


_TOTALS = st.integers(1 - 10**28, 10**28 - 1).map(
    lambda millionths: Decimal(f"{millionths}e-6")
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(_TOTALS, _TOTALS.filter(bool)), min_size=40, max_size=40))
def test_average_price_matches_exact_arithmetic(spark, pairs):
    prices = evaluate(spark, average_price, *zip(*pairs), kind=_TOTAL_TYPE)
    assert list(map(Fraction, prices)) == [
        round_half_up(Fraction(a) / Fraction(b), 4) for a, b in pairs
    ]


def test_millionths_round_trip_is_lossless(spark):
    amounts = list(
        map(Decimal, ["999999999999.999999", "-123456789012.123457", "0.000001"])
    )

    def round_trip(amount):
        return from_millionths(to_millionths(amount))

    assert evaluate(spark, round_trip, amounts, kind=pa.decimal128(18, 6)) == amounts


def test_api_keys_are_redacted_idempotently(spark):
    # These API keys are fake.
    cases = {
        "?api_key=abc&x=1": "?api_key=***&x=1",
        "api_key=": "api_key=***",
        "api_key=a\napi_key=b\u00a0c d": "api_key=***\napi_key=*** d",
        "API_KEY=abc": "API_KEY=abc",
        None: None,
    }
    assert_maps(spark, redact_keys, cases)
    assert_maps(spark, lambda text: redact_keys(redact_keys(text)), cases)


def test_name_normalization_only_lowercases_and_trims_spaces(spark):
    assert_maps(
        spark, comparable_name, {"  ÉVA  Grid ": "éva  grid", "\tA": "\ta", "  ": None}
    )
