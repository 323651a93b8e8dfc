"""Tests for parsing and validating raw documents. The malformed documents are synthetic."""

from decimal import Decimal

import pytest

from tests.builders import (
    response_json,
    frame,
    generation_records,
    landed_file,
    sorted_rows,
    sales_records,
)
from wattmill.feeds import GENERATION, SALES
from wattmill.jobs.quarantine import quarantine, quarantine_table, valid_records_table
from wattmill.quality.audit import Rule, audit
from wattmill.quality.gate import checked_columns, validate_deliveries, judge_files
from wattmill.sources.envelopes import (
    describe_records,
    explode_records,
    normalize,
    parse_records,
)

VALID_BODY = '{"response": {"data": [{"period": "p"}]}}'


def files(spark, contents, feed="generation"):
    rows = [
        landed_file(file_id, content, feed) for file_id, content in enumerate(contents)
    ]
    return frame(spark, "landed_files", rows)


def changed(records, **overrides):
    return [records[0] | overrides, *records[1:]]


def drop_field(records, name):
    return [
        {key: value for key, value in record.items() if key != name}
        for record in records
    ]


def test_every_document_gets_a_parse_status(spark):
    malformed_bodies = [
        "",
        "<html>",
        VALID_BODY[:-1],
        VALID_BODY + " and more",
        VALID_BODY + "," + VALID_BODY,
        VALID_BODY + "]}",
        VALID_BODY + '],"x":[1',
        VALID_BODY + '],"closed":true} junk',
        VALID_BODY + ',{}],"x":[1',
        VALID_BODY + '],"documents":[' + VALID_BODY,
        f"[{VALID_BODY}]",
        VALID_BODY.replace('"', "'"),
        VALID_BODY.replace("response", "Response"),
        VALID_BODY.replace('"p"', "NaN"),
        VALID_BODY[:-1] + ', "request": {"cut',
        '{"response": {"data": {"period": "p"}}}',
        '{"response": {"data": [{"period": "p"}, 2]}}',
        '{"response": {"data": [null]}}',
        '{"request": {"data": [{"period": "p"}]}}',
    ]
    statuses = {VALID_BODY: "record", None: "missing", response_json([]): "empty"}
    statuses |= dict.fromkeys(malformed_bodies, "unreadable")
    actual = sorted_rows(describe_records(files(spark, statuses)), "file_id", "status")
    assert actual == list(enumerate(statuses.values()))


def test_normalize_preserves_numeric_precision_and_string_values(spark):
    body = r"""{"response": {"data": [
        {"respondent": ": 1.5, \"x\": 2}\\", "value": 123456789012.1234565, "timezone": "É "},
        {"value": -999999999999.000001}]}}"""
    normalized_df = normalize(files(spark, [body]), GENERATION)
    assert sorted_rows(normalized_df, "pos", "respondent", "timezone", "value") == [
        (0, ': 1.5, "x": 2}\\', "É ", Decimal("123456789012.123457")),
        (1, None, None, Decimal("-999999999999.000001")),
    ]


def test_raw_number_text_is_preserved_regardless_of_other_fields(spark):
    body = '{"id": "1", "response": {"data": [{"period": 2025.10}, {"period": 1E2}]}}'
    records_df = describe_records(
        files(spark, [body, body.replace('"1"', '"1234567890123456"')])
    )
    assert (
        sorted_rows(records_df, "pos", "period_text")
        == [(0, "2025.10")] * 2 + [(1, "1E2")] * 2
    )


def test_parses_high_precision_number_at_end_of_large_document(spark):
    records = generation_records(20_000, value=1.5) + generation_records(
        1, value="last"
    )
    records[0]["respondent-name"] = '"\\' * 100_000
    body = response_json(records).replace('"last"', "123456789012345678e-6")
    counts_df = normalize(files(spark, [body]), GENERATION).groupBy("value").count()
    assert sorted_rows(counts_df) == [
        (1.5, 20_000),
        (Decimal("123456789012.345678"), 1),
    ]


_GENERATION = generation_records()
_SALES = sales_records()
_ACCEPTED = ("accepted", None)
VALIDATION_CASES = {
    GENERATION.name: [
        (_GENERATION, _ACCEPTED),
        (generation_records(10_000), _ACCEPTED),
        (changed(_GENERATION, surprise=1, value=-5), _ACCEPTED),
        (changed(_GENERATION, respondent="R1", timezone="West"), _ACCEPTED),
        (drop_field(_GENERATION[:1], "type-name") + _GENERATION[1:], _ACCEPTED),
        ([], ("no_data", None)),
        (None, ("no_data", None)),
        (drop_field(_GENERATION, "timezone"), ("missing_field", "timezone")),
        (changed(_GENERATION, value="abc"), ("bad_type", "value")),
        (
            changed(drop_field(_GENERATION, "value-units"), value="abc"),
            ("bad_type", "value"),
        ),
        (
            changed(drop_field(_GENERATION, "fueltype"), value="abc"),
            ("missing_field", "fueltype"),
        ),
        (changed(_GENERATION, value=None, timezone=None), ("null_field", "value")),
        (changed(_GENERATION, timezone=None), ("null_field", "timezone")),
        (changed(_GENERATION[:5], respondent="R1"), ("repeated_key", None)),
        (generation_records(99), ("bad_volume", None)),
        (generation_records(10_001), ("bad_volume", None)),
    ],
    SALES.name: [
        (changed(_SALES, customers=None, sales=None), _ACCEPTED),
        (changed(_SALES, period="2025-13"), ("bad_type", "period")),
        (changed(_SALES, customers=12.0), ("bad_type", "customers")),
        (changed(_SALES, price=""), ("bad_type", "price")),
        (changed(_SALES, stateid=None), ("null_field", "stateid")),
        (changed(_SALES, stateid="S1"), ("repeated_key", None)),
    ],
}


@pytest.mark.parametrize("feed", [GENERATION, SALES], ids=lambda feed: feed.name)
def test_validation_reports_first_failing_check(spark, feed):
    contents, verdicts = zip(*VALIDATION_CASES[feed.name])
    files_df = files(spark, contents, feed.name)
    records_df = explode_records(parse_records(files_df), "file_id", outer=True)
    checked_df = records_df.select(
        "file_id", *checked_columns(feed, records_df["record"])
    )
    for result_df in judge_files(files_df, feed), validate_deliveries(
        checked_df, ["file_id"], feed
    ):
        actual = sorted_rows(result_df, "file_id", "verdict", "failed_field")
        assert actual == [
            (file_id, *verdict) for file_id, verdict in enumerate(verdicts)
        ]


def test_quarantine_splits_valid_and_invalid_records_idempotently(spark, warehouse):
    record, other = generation_records(2)
    records = [
        record | {"value": "abc"},
        record,
        other | {"fueltype": None},
        record,
        other,
    ]
    for _ in range(2):
        quarantine(warehouse, GENERATION, files(spark, [records]))
    assert sorted_rows(
        valid_records_table(warehouse, GENERATION).read(), "pos", "value"
    ) == [(1, 10), (4, 10)]
    assert sorted_rows(
        quarantine_table(warehouse, GENERATION).read().drop("file_id")
    ) == [
        (0, "bad_type", "value", records[0]),
        (2, "null_field", "fueltype", records[2]),
        (3, "repeated_key", None, records[3]),
    ]


def test_audit_accepts_custom_rules(spark):
    rules = [
        Rule("numbers", "Two are small", "id < 2", expected=2),
        Rule("numbers", "None is odd", "id % 2 = 1"),
    ]
    result_df = audit({"numbers": spark.range(5), "unruled": spark.range(1)}, rules)
    assert sorted_rows(result_df, "check_name", "status", "actual") == [
        ("None is odd", "failed", 2),
        ("Two are small", "passed", 2),
    ]
    with pytest.raises(ValueError, match="numbers"):
        audit({}, rules)
