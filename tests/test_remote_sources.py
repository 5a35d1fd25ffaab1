"""Tests for rate limiting, the OData source and paginated listings. Hosts are stubbed; no network access is used."""

import json
import time
from bisect import bisect_right
from collections import Counter
from email.utils import formatdate
from types import SimpleNamespace

import pytest

from docketry import cli
from docketry.operators.pages import parse_responses
from docketry.sources import folder_pages, live
from docketry.sources.folder_pages import (
    ListingEntry,
    S3Lister,
    KeyRange,
    list_key_range,
)
from docketry.sources.live import Client
from docketry.sources.loose_files import list_files
from docketry.sources.odata import register_odata
from tests.support import SERVICE_URL, at, bag, page
from tests.test_live import make_feed_url, make_stub_client


@pytest.fixture
def clock(monkeypatch):
    """Provide a fake clock that advances only when ``sleep`` is called."""
    state = SimpleNamespace(now=1000.0)
    monkeypatch.setattr(live, "time", lambda: state.now)
    monkeypatch.setattr(
        live, "sleep", lambda seconds: setattr(state, "now", state.now + seconds)
    )
    return state


def test_rate_limit_applies_per_host(clock):
    request_times = []
    client = Client(
        lambda url, timeout: request_times.append(clock.now - 1000) or (200, b""),
        max_concurrent=4,
        max_rate=2,
    )
    for url in ("http://a/1", "http://A/2", "http://b/1", "http://a/3", "http://b/2"):
        client.get(url)
    assert request_times == [0.5, 2.5, 3.0, 4.5, 5.0]


@pytest.mark.parametrize(
    ("retry_after", "pause"),
    [
        ("30", 30),
        (formatdate(1045, usegmt=True), 45),
        ("9" * 400, 100),
        ("soon", 0),
        ("-5", 0),
    ],
)
def test_retry_after_delays_all_requests_to_same_host(clock, retry_after, pause):
    request_times = []
    responses = iter([(429, b"", retry_after), (200, b""), (200, b"")])
    client = Client(
        lambda url, timeout: request_times.append(clock.now - 1000) or next(responses),
        max_attempts=1,
        max_pause=100,
    )
    for url in ("http://a/1", "http://b/1", "http://a/2"):
        client.get(url)
    assert request_times == [0, 0, pause]


def test_rate_limit_applies_across_tasks(spark):
    client = Client(
        lambda url, timeout: (200, str(time.time()).encode()),
        max_concurrent=4,
        max_rate=20,
    )
    responses_df = client.download(
        spark.range(0, 40, 1, 1).selectExpr("concat('http://a/', id) AS file_path")
    )
    times = sorted(float(row.content) for row in responses_df.collect())
    assert len(times) == 40 and all(
        later - earlier >= 0.99 for earlier, later in zip(times, times[24:])
    )


def test_data_source_reads_each_range_in_separate_partition(spark, tmp_path):
    next_tokens = {None: "a", "a": "b", "b": None}
    pages_by_url = {
        make_feed_url(token): page([{"Id": 1}], next_token)
        for token, next_token in next_tokens.items()
    }
    register_odata(spark, make_stub_client(pages_by_url, tmp_path / "journal"))
    ranges = [
        {"source": "bills", "end_token": "b"},
        {"source": "bills", "start_token": "b"},
    ]
    responses_df = (
        spark.read.format("odata")
        .option("ranges", json.dumps(ranges))
        .load(SERVICE_URL)
    )
    partitions_df = responses_df.selectExpr(
        "spark_partition_id()", "range_id", "page_no", "skip_token", "n_records"
    )
    assert set(bag(partitions_df)) == {
        (0, 0, 0, None, 1),
        (0, 0, 1, "a", 1),
        (1, 1, 0, "b", 1),
    }
    assert Counter((tmp_path / "journal").read_text().split()) == dict.fromkeys(
        pages_by_url, 1
    )

    reader = spark.read.format("odata").options(
        feeds="bills, plenum, petitions", maxPages=2
    )
    with pytest.raises(Exception, match="keeps failing"):
        reader.load().collect()
    permissive_df = (
        reader.option("mode", "permissive")
        .load()
        .selectExpr("spark_partition_id()", "source", "n_records")
    )
    assert bag(permissive_df) == {
        (0, "bills", 1): 2,
        (1, "plenum", None): 2,
        (0, "petitions", None): 2,
    }


def test_http_errors_and_invalid_utf8_are_retried_and_marked_invalid(spark):
    # Deliberately invalid responses: an error status with a valid page body, and a body with a non-UTF-8 byte.
    responses = [
        (503, b'{"value":[]}'),
        (200, b'{"value":[{"FilePath":"\xff.doc"}]}'),
        (200, page([{}]).encode()),
    ]
    register_odata(spark, Client(lambda url, timeout: responses.pop(0), backoff=0))
    parsed_rows = parse_responses(
        spark.read.format("odata").option("feeds", "bills").load()
    ).collect()
    assert [(row.valid, row.body.splitlines()[0]) for row in parsed_rows] == [
        (False, "HTTP 503"),
        (False, "Not UTF-8"),
        (True, page([{}])),
    ]


def test_cli_tabulates_live_feed(spark, tmp_path, monkeypatch):
    pages_by_url = {
        make_feed_url(): page([{"Id": 1}], "a"),
        make_feed_url("a"): page([{"Id": "2", "New": True}]),
    }
    monkeypatch.setattr(
        cli,
        "HttpTransport",
        lambda: make_stub_client(pages_by_url, tmp_path / "journal").transport,
    )
    cli.main(["tabulate", str(tmp_path), "--feeds", "bills", "--max-rate", "500"])
    columns = bag(
        spark.read.parquet(f"{tmp_path}/columns"),
        "column_name",
        "column_type",
        "n_values",
    )
    assert set(columns) == {("Id", "bigint", 2), ("New", "boolean", 1)}


def make_fake_lister(paths, page_size):
    """Return a fake object store lister that reports each file's size as the number of 7s in its name."""

    def list_pages(folder, after):
        prefix = folder.partition("/bucket/")[2]
        path_parts = (
            path.removeprefix(prefix).partition("/")
            for path in paths
            if path.startswith(prefix)
        )
        names = sorted({name + slash for name, slash, _ in path_parts})
        for start in range(bisect_right(names, after), len(names), page_size):
            yield [
                ListingEntry(name, name.count("7"))
                for name in names[start : start + page_size]
            ]

    return list_pages


def test_key_range_listing_limits_pages_and_covers_large_folder_in_few_iterations():
    names = [f"16_ptv_{number}.doc.txt" for number in range(3000)]
    lister, key_ranges, listed_names, n_iterations = (
        make_fake_lister(names, 5),
        [KeyRange()],
        [],
        0,
    )
    while key_ranges:
        results = [
            list(list_key_range(lister, "/bucket/", key_range, 2))
            for key_range in key_ranges
        ]
        assert all(
            sum(isinstance(item, ListingEntry) for item in items) <= 10
            for items in results
        )
        listed_names += [
            item.name
            for items in results
            for item in items
            if isinstance(item, ListingEntry)
        ]
        key_ranges, n_iterations = [
            item for items in results for item in items if isinstance(item, KeyRange)
        ], n_iterations + 1
    assert sorted(listed_names) == sorted(names) and n_iterations <= 6


def test_paginated_listing_returns_each_file_once_including_empty_and_hidden(
    spark, monkeypatch
):
    names = [
        *map(str, range(400)),
        "_hidden",
        ".hidden",
        "שלום",
        "😀",
        "7",
        "7x/inner",
        "zz/deep/er",
    ]
    paths = {f"bills_docs/{name}" for name in names}
    monkeypatch.setitem(
        folder_pages.LISTERS, "file", make_fake_lister([*paths, "other/1"], 20)
    )
    files_df = list_files(spark, "/bucket", "_docs", pages_per_span=2)
    assert bag(files_df, "path", "n_bytes") == {
        (path, path.rpartition("/")[2].count("7")): 1 for path in paths
    }
    assert max(bag(files_df.selectExpr("input_file_name()")).values()) < len(paths) / 2


def test_s3_lister_paginates_from_start_after_key():
    requests, lister = [], S3Lister()
    response = {
        "Contents": [{"Key": "a/c", "Size": 0, "LastModified": at()}],
        "CommonPrefixes": [{"Prefix": "a/b/"}],
    }
    paginator = SimpleNamespace(
        paginate=lambda **request: requests.append(request) or [response, {}]
    )
    lister.client = SimpleNamespace(get_paginator={"list_objects_v2": paginator}.get)
    assert list(lister("s3a://bucket/a/", "0")) == [
        [ListingEntry("b/"), ListingEntry("c", 0, at())],
        [],
    ]
    assert requests == [
        {"Bucket": "bucket", "Prefix": "a/", "Delimiter": "/", "StartAfter": "a/0"}
    ]
