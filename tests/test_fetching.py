"""Tests for pagination, file landing, the live source and backfills. The API keys are fake."""

import io
import json
import urllib.error
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.builders import (
    frame,
    generation_records,
    landed_file,
    page,
    sorted_rows,
    run,
    sales_records,
)
from wattmill.feeds import GENERATION, SALES
from wattmill.sources.live import LiveFeed, http_get

API_KEY = "made-up-key"
URLS = {
    "generation": "https://feed.invalid/g",
    "sales": "https://feed.invalid/s?a={workflow}",
}
RECORDS = generation_records(12)


def march(day):
    return date(2025, 3, day)


def read_documents(directory):
    return {path.stem: path.read_bytes() for path in Path(directory).rglob("*.json")}


def test_retry_delay_does_not_block_other_requests(spark):
    requested_urls = []

    def fake_get(url, _timeout):
        requested_urls.append(url)
        return 503, str(len(requested_urls))

    requests_df = frame(
        spark, "feed_pages", [page(day, 0, None, 5, march(day)) for day in (1, 2)]
    )
    source = LiveFeed(
        URLS, API_KEY, retries=1, retry_seconds=0.01, connections=1, get=fake_get
    )
    attempts = sorted_rows(source.tries(GENERATION, requests_df), "body", "page_id")
    assert attempts == [("1", 0), ("2", 0), ("3", 1), ("4", 1)]


class _FakeResponse(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    ("effect", "seconds", "expected"),
    [
        ([_FakeResponse("é".encode())], 5, (200, "é")),
        ([_FakeResponse(b"too slow")], -1, (None, None)),
        (
            urllib.error.HTTPError(f"?api_key={API_KEY}", 429, "", None, None),
            5,
            (429, None),
        ),
        (TimeoutError(), 5, (None, None)),
        (ValueError(f"unknown url type: ?api_key={API_KEY}"), 5, (None, None)),
    ],
)
def test_http_get_never_raises(effect, seconds, expected):
    with patch("urllib.request.urlopen", side_effect=effect):
        assert http_get("https://feed.invalid/", seconds) == expected


PAGES = [
    page(1, 0, generation_records(100, value="1"), 100, march(1)),
    page(2, 1, generation_records(20, first=100, value="1"), 100, march(1)),
    page(3, 0, generation_records(100, first=50, value="2"), 500, march(2)),
    page(4, 0, generation_records(100), 100, march(3)),
    page(5, 1, generation_records(1), 100, march(3)),
    page(6, 0, generation_records(100, "2025-03-05"), 500, march(5)),
]
EXPECTED_OUTCOMES = [
    (march(2), "accepted", 120, 120),
    (march(3), "accepted", 100, 30),
    (march(4), "repeated_key", 0, 0),
    (march(5), "fetch_failed", 0, 0),
]
