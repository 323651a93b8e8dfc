"""Fetch data from the remote feed API. Each executor makes the HTTP calls for its own partitions."""

import http.client
import json
import time
import urllib.error
import urllib.request
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from itertools import count, islice
from urllib.parse import quote, urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from wattmill.feeds import Feed
from wattmill.scratch import materialize_as_parquet

# API query parameters for each feed: frequency, period format and measures.
_FEED_QUERY_PARAMS = {
    "generation": ("daily", "%Y-%m-%d", ("value",)),
    "sales": ("monthly", "%Y-%m", ("customers", "price", "revenue", "sales")),
}

# Permanent HTTP errors that a retry cannot fix.
_NON_RETRYABLE_STATUS_CODES = (400, 401, 403, 404)

_ATTEMPTS_PER_BATCH = 16
_ATTEMPT_SCHEMA = pa.schema(
    {
        "workflow": pa.string(),
        "data_date": pa.date32(),
        "page_no": pa.int32(),
        "page_id": pa.int64(),
        "page_length": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)

FeedResponse = tuple[int | None, str | None]


def http_get(url: str, seconds: float) -> FeedResponse:
    """Return a GET's status and body, or ``(None, None)`` if no complete response arrives in time.

    Exceptions are suppressed because their messages may include the URL and leak the API key.
    """
    deadline = time.monotonic() + seconds
    try:
        with urllib.request.urlopen(url, timeout=seconds) as response:
            body = bytearray()
            while chunk := response.read1(1 << 20):
                if time.monotonic() > deadline:
                    return None, None
                body += chunk
            return response.status, body.decode()
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, ValueError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class LiveFeed:
    """A feed source backed by the remote API.

    ``urls`` maps each feed to a URL template, where ``{workflow}`` is replaced by the workflow name.
    Concurrent calls are capped at ``connections``, regardless of cluster size. A failed page is
    retried up to ``retries`` times, ``retry_seconds`` apart, while other requests continue to be
    processed.
    """

    urls: Mapping[str, str]
    api_key: str = field(repr=False)
    page_length: int = 5_000
    timeout_seconds: float = 120
    retries: int = 3
    retry_seconds: float = 300
    connections: int = 8
    get: Callable[[str, float], FeedResponse] = http_get

    def tries(self, feed: Feed, requests: DataFrame) -> DataFrame:
        """Eagerly fetch all pages and materialize the responses so later steps do not refetch."""
        key_fields = [
            feed_field.name
            for feed_field in feed.fields
            if feed_field.column in feed.key
        ]
        fetch = partial(self._fetch_partition, feed.name, key_fields)
        repartitioned = requests.select("workflow", "data_date").repartition(
            self.connections, "workflow", "data_date"
        )
        return materialize_as_parquet(
            repartitioned.mapInArrow(fetch, from_arrow_schema(_ATTEMPT_SCHEMA))
        )

    def _fetch_partition(
        self, feed_name: str, key_fields: list[str], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        requests = (request for batch in batches for request in batch.to_pylist())
        attempts = self._in_turn(
            self._page_through(feed_name, key_fields, request) for request in requests
        )
        while batch_rows := list(islice(attempts, _ATTEMPTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, _ATTEMPT_SCHEMA)

    def _in_turn(self, requests: Iterable[Iterator[dict | None]]) -> Iterator[dict]:
        """Yield the attempts of all requests, queuing retries behind the remaining requests."""
        retry_queue = deque()

        def run_until_retry(request: Iterator[dict | None]) -> Iterator[dict]:
            for attempt in request:
                if attempt is None:
                    retry_queue.append((time.monotonic() + self.retry_seconds, request))
                    return
                yield attempt

        for request in requests:
            yield from run_until_retry(request)
        while retry_queue:
            retry_at, request = retry_queue.popleft()
            time.sleep(max(0.0, retry_at - time.monotonic()))
            yield from run_until_retry(request)

    def _page_through(
        self, feed_name: str, key_fields: list[str], request: dict
    ) -> Iterator[dict | None]:
        """Paginate a request, yielding each attempt, and ``None`` to signal a delay before a retry."""
        previous_records = None
        build_url = partial(self._url, feed_name, key_fields, **request)
        for page_no in count():
            page = request | {"page_no": page_no, "page_length": self.page_length}
            for attempt in count():
                status, body = self.get(
                    build_url(page_no=page_no), self.timeout_seconds
                )
                # Redact the API key, since the response may echo the request.
                if body and self.api_key:
                    body = body.replace(self.api_key, "***")
                yield page | {"page_id": attempt, "http_status": status, "body": body}
                records = _parse_response_records(body) if status == 200 else None
                if (
                    records is not None
                    or status in _NON_RETRYABLE_STATUS_CODES
                    or attempt >= self.retries
                ):
                    break
                yield None
            # Also stop on a repeated page: an API that ignores the offset would cause an infinite loop.
            if (
                records is None
                or len(records) < self.page_length
                or records == previous_records
            ):
                return
            previous_records = records

    def _url(
        self,
        feed_name: str,
        key_fields: list[str],
        workflow: str,
        data_date: date,
        page_no: int,
    ) -> str:
        frequency, period_format, measures = _FEED_QUERY_PARAMS[feed_name]
        period = data_date.strftime(period_format)
        query = {
            "api_key": self.api_key,
            "frequency": frequency,
            "start": period,
            "end": period,
        }
        query |= {f"data[{index}]": measure for index, measure in enumerate(measures)}
        # Sort by the full key so that pages do not overlap.
        for index, name in enumerate(key_fields):
            query |= {
                f"sort[{index}][column]": name,
                f"sort[{index}][direction]": "desc",
            }
        query |= {"offset": page_no * self.page_length, "length": self.page_length}
        base_url = self.urls[feed_name].replace("{workflow}", quote(workflow, safe=""))
        return f"{base_url}{'&' if '?' in base_url else '?'}{urlencode(query)}"


def _parse_response_records(body: str | None) -> list | None:
    try:
        records = json.loads(body)["response"]["data"]
    except (ValueError, TypeError, KeyError):
        return None
    return records if isinstance(records, list) else None
