"""HTTP access to the live feed service and file server from the executors.

Each task sends one request at a time, so the task count limits concurrency. Each task also enforces
its share of the per-host rate limit, so no coordination between tasks is needed.
Responses use the same schemas as the recorded tables, so downstream jobs work on them unchanged.
"""

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from email.utils import mktime_tz, parsedate_tz
from functools import cached_property
from time import sleep, time
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, make_valid_utf8, when

from docketry.operators.chains import LEG_SCHEMA, Pager
from docketry.runtime import materialize
from docketry.settings import DEFAULT_RULES, Rules
from docketry.sources.batches import map_partitions
from docketry.sources.tables import get_schema_ddl

RETRIED_STATUSES = (408, 429, 500, 502, 503, 504)
DOWNLOADS_PER_TASK = 500


class HttpResponse(NamedTuple):
    """An HTTP status and body, with the ``Retry-After`` header if present."""

    status: int
    body: bytes
    retry_after: str | None = None


# A transport takes a URL and a timeout in seconds, and returns the HttpResponse fields or raises if none arrives.
Transport = Callable[[str, float], tuple]


class HttpTransport:
    """Sends HTTP GET requests, reusing connections within a task."""

    @cached_property
    def session(self):
        """The ``requests`` session, created lazily so that only live crawls require the package."""
        import requests

        return requests.Session()

    def __call__(self, url: str, timeout: float) -> HttpResponse:
        response = self.session.get(url, timeout=timeout)
        return HttpResponse(
            response.status_code, response.content, response.headers.get("Retry-After")
        )


class RequestResult(NamedTuple):
    """The result of one request. If no response was received, the status is None and ``error`` holds the cause."""

    http_status: int | None
    content: bytes | None
    error: str | None
    fetched_at: datetime


@dataclass(frozen=True)
class Client:
    """HTTP client with retries, a concurrency limit and per-host rate limiting.

    Attributes:
        transport: Sends one request.
        timeout: Connect and read timeout, in seconds.
        max_attempts: Maximum number of attempts per URL.
        backoff: Delay before the first retry, in seconds. Doubles with each subsequent retry.
        max_concurrent: Maximum number of concurrent requests across the cluster.
        max_rate: Maximum requests per second per host across the cluster, including retries. Unlimited by default.
        max_pause: Maximum delay, in seconds, that a ``Retry-After`` header can impose on a task for that host.
    """

    transport: Transport = field(default_factory=HttpTransport)
    timeout: float = 60.0
    max_attempts: int = 4
    backoff: float = 2.0
    max_concurrent: int = 16
    max_rate: float | None = None
    max_pause: float = 3600.0

    def __post_init__(self) -> None:
        if (
            self.max_attempts < 1
            or self.max_concurrent < 1
            or (self.max_rate is not None and self.max_rate <= 0)
        ):
            raise ValueError(
                "max_attempts and max_concurrent must be at least 1, and max_rate positive."
            )

    @cached_property
    def _turns(self) -> dict[str, float]:
        """The earliest time this task may send its next request, keyed by host."""
        return {}

    def attempts(self, url: str) -> Iterator[RequestResult]:
        """Lazily request ``url`` up to ``max_attempts`` times, yielding the result of each attempt."""
        host = url.partition("://")[2].partition("/")[0].lower()
        for attempt in range(self.max_attempts):
            self._await_turn(host, self.backoff * 2 ** (attempt - 1) if attempt else 0)
            try:
                response = HttpResponse(*self.transport(url, self.timeout))
            except Exception as error:
                yield RequestResult(
                    None, None, f"{type(error).__name__}: {error}", datetime.now(UTC)
                )
            else:
                delay = min(_parse_retry_after(response.retry_after), self.max_pause)
                self._turns[host] = max(self._turns[host], time() + delay)
                yield RequestResult(
                    response.status, response.body, None, datetime.now(UTC)
                )

    def _await_turn(self, host: str, backoff: float) -> None:
        """Wait for the rate limit and backoff. Tasks are staggered by partition ID to space requests evenly."""
        interval = 1 / self.max_rate if self.max_rate else 0
        task_context = TaskContext.get()
        slot = task_context.partitionId() % self.max_concurrent if task_context else 0
        next_request_at = self._turns.get(host) or time() + interval * (slot + 1)
        if (delay := max(next_request_at - time(), backoff)) > 0:
            sleep(delay)
        self._turns[host] = time() + interval * self.max_concurrent

    def get(self, url: str) -> RequestResult:
        """Request ``url``, retrying transient failures, and return the result of the last attempt."""
        for result in self.attempts(url):
            if result.http_status not in (None, *RETRIED_STATUSES):
                break
        return result

    def download(self, queue_df: DataFrame) -> DataFrame:
        """Download each row's ``file_path`` and add the response columns. Materialize the result before reusing it."""

        def fetch_partition(requests: Iterator[dict]) -> Iterator[dict]:
            return (
                request | self.get(request["file_path"])._asdict()
                for request in requests
            )

        schema = f"{get_schema_ddl(queue_df)}, http_status int, content binary, error string, fetched_at timestamp"
        return map_partitions(
            queue_df.repartition(self.max_concurrent), fetch_partition, schema
        )

    @property
    def downloads_per_leg(self) -> int:
        """The number of downloads between checkpoints, sized so that a lost executor costs only minutes of work."""
        return self.max_concurrent * DOWNLOADS_PER_TASK

    def pager(self, rules: Rules = DEFAULT_RULES) -> Pager:
        """Return a pager for the live feeds. Each range is sequential, as the next token comes from the service."""

        def paginate(cursors_df: DataFrame, n_pages: int) -> DataFrame:
            def fetch_partition(cursors: Iterator[dict]) -> Iterator[dict]:
                return (
                    row
                    for cursor in cursors
                    for row in fetch_pages(self, rules, cursor, n_pages)
                )

            return map_partitions(
                cursors_df.repartition(self.max_concurrent), fetch_partition, LEG_SCHEMA
            )

        return paginate


def _parse_retry_after(retry_after: str | None) -> float:
    """Parse a ``Retry-After`` header (seconds or a date) into a delay in seconds, or 0 if missing or invalid."""
    text = (retry_after or "").strip()
    try:
        return (
            float(text) if text.isdecimal() else mktime_tz(parsedate_tz(text)) - time()
        )
    except (TypeError, ValueError, OverflowError):
        return 0


def _parse_page(result: RequestResult) -> dict | None:
    """Parse an HTTP 200 response whose body is a UTF-8 JSON object with a ``value`` array. Otherwise return None."""
    if result.http_status != 200:
        return None
    try:
        # NaN and Infinity are invalid JSON; parse_constant=int rejects them with a ValueError.
        page = json.loads(
            (result.content or b"").decode("utf-8-sig"), parse_constant=int
        )
    except (ValueError, RecursionError):
        return None
    return (
        page if isinstance(page, dict) and isinstance(page.get("value"), list) else None
    )


def _format_response_body(result: RequestResult) -> str | None:
    """Decode the body for storage. Prefix non-200 or non-UTF-8 bodies with an error so they never parse as pages."""
    if result.content is None:
        return None
    error = None if result.http_status == 200 else f"HTTP {result.http_status}"
    try:
        text = result.content.decode("utf-8-sig")
    except UnicodeDecodeError:
        text, error = (
            result.content.decode(errors="backslashreplace"),
            error or "Not UTF-8",
        )
    return f"{error}\n{text}" if error else text


def fetch_pages(
    client: Client, rules: Rules, cursor: dict, n_pages: int
) -> Iterator[dict]:
    """Every answer along one chain, up to its last page, a loop, its end token or a page that keeps failing."""
    feed_url = f"{rules.service_url}{cursor['source']}?$format=json"
    token = cursor["token"]
    stop_tokens = {None, cursor["end_token"]}
    for page_offset in range(n_pages):
        stop_tokens.add(token)
        request = {
            "range_id": cursor["range_id"],
            "source": cursor["source"],
            "skip_token": token,
        }
        request["page_no"] = cursor["n_pages"] + page_offset
        url = feed_url if token is None else f"{feed_url}&$skiptoken={token}"
        for attempt, result in enumerate(client.attempts(url)):
            digest = hashlib.blake2b(
                repr((request, attempt, result.fetched_at)).encode(), digest_size=8
            ).digest()
            row = request | {
                "response_id": int.from_bytes(digest, signed=True),
                "body": _format_response_body(result),
            }
            if page := _parse_page(result):
                _, separator, next_token = str(page.get("odata.nextLink")).partition(
                    "skiptoken="
                )
                token = next_token if separator else None
                row |= {
                    "n_records": len(page["value"]),
                    "next_token": token,
                    "paused": page_offset == n_pages - 1,
                }
            yield row | {"received_at": result.fetched_at}
            if page:
                break
        if token in stop_tokens:
            return


def fetch_record_counts(
    feeds: DataFrame, client: Client, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fetch the record count of each ``source``. ``count_text`` is the raw response body, or null on failure."""
    requests = feeds.select(
        "source",
        concat(lit(rules.service_url), "source", lit("/$count")).alias("file_path"),
    )
    count_text = when(
        col("http_status") == 200, make_valid_utf8(col("content").cast("string"))
    )
    return materialize(
        client.download(requests).select("source", count_text.alias("count_text")),
        "counts",
    )
