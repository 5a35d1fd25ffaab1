"""Tests for the live crawl and CLI against a stub service. No network connections are opened."""

import sys
from collections import Counter
from types import SimpleNamespace

import pytest

from docketry import cli
from docketry.jobs.build import download_feeds
from docketry.jobs.crawl import CrawlRun
from docketry.operators.chains import ranges_to_resume, recorded_pager
from docketry.plans import audits, estimates, ledgers
from docketry.sources.corpus import Corpus
from docketry.sources.live import Client, HttpTransport
from tests.support import (
    FEEDS,
    FILES_URL,
    LEGACY_BYTES,
    SERVICE_URL,
    bag,
    docx,
    inject_write_failure,
    create_df,
    listing,
    page,
    paragraph,
    make_feed_response,
)


def make_feed_url(token=None, source="bills"):
    return f"{SERVICE_URL}{source}?$format=json" + (
        f"&$skiptoken={token}" if token else ""
    )


def make_stub_client(responses, log_path):
    """Build a client that serves bodies from the ``responses`` dict and appends each requested URL to ``log_path``."""

    def transport(url, timeout):
        with open(log_path, "a") as log_file:
            log_file.write(f"{url}\n")
        body = responses.get(url)
        return (
            (404, b"")
            if body is None
            else (200, body.encode() if isinstance(body, str) else body)
        )

    return Client(transport, max_attempts=2, backoff=0, max_concurrent=2)


def test_retries_use_exponential_backoff_up_to_max_attempts(monkeypatch):
    delays = []
    responses = iter(
        [TimeoutError("no answer"), (503, b""), (404, b""), *[(500, b"")] * 4]
    )
    monkeypatch.setattr("docketry.sources.live.sleep", delays.append)

    def transport(url, timeout):
        if isinstance(response := next(responses), Exception):
            raise response
        return response

    client = Client(transport, max_attempts=4, backoff=1)
    assert (client.get("a").http_status, client.get("b").http_status) == (404, 500)
    assert delays == [1, 2, 1, 2, 4]


def test_http_transport_passes_timeout_and_returns_retry_after():
    def get(url, timeout):
        return SimpleNamespace(
            status_code=200, content=timeout, headers={"Retry-After": "0"}
        )

    transport = HttpTransport()
    transport.session = SimpleNamespace(get=get)
    assert Client(transport, timeout=7).get("a")[:2] == (200, 7)
    assert transport("a", 7).retry_after == "0"


def test_download_partitions_are_capped_at_max_concurrent(spark):
    queue = spark.range(0, 40, 1, 8).selectExpr("string(id) AS file_path")
    responses = Client(
        lambda url, timeout: (200, url.encode()), max_concurrent=3
    ).download(queue)
    assert responses.rdd.getNumPartitions() == 3
    assert responses.filter("string(content) = file_path").count() == 40


@pytest.mark.parametrize(
    ("pages_per_leg", "live"),
    [(1, True), (2, True), (500, True), (1, False), (500, False)],
)
def test_crawl_terminates_on_last_page_loop_stop_link_or_failure(
    spark, tmp_path, pages_per_leg, live
):
    links = {None: "a", "a": "b", "b": None, "x": "y", "y": "z", "z": "x", "p": "gone"}
    bodies = {token: page([], next_token) for token, next_token in links.items()} | {
        "gone": "<html>"
    }
    range_bounds = [
        (None, None),
        (None, "?$skiptoken=b"),
        ("?$skiptoken=x", None),
        ("?$skiptoken=p", None),
    ]
    ranges = create_df(
        spark,
        "range_id bigint, source string, resume_link string, stop_link string",
        [(range_id, "bills", *bounds) for range_id, bounds in enumerate(range_bounds)],
    )
    if live:
        pager = make_stub_client(
            {make_feed_url(token): body for token, body in bodies.items()},
            tmp_path / "journal",
        ).pager()
    else:
        request_keys = [
            (range_id, token)
            for range_id in range(len(range_bounds))
            for token in [*bodies, "gone"]
        ]
        recorded = [
            make_feed_response(n, bodies[token], token, range_id=range_id)
            for n, (range_id, token) in enumerate(request_keys)
        ]
        pager = recorded_pager(create_df(spark, "feed_responses", recorded), ranges)
    requests = {}

    def record_requests(responses, batch):
        for row in responses.orderBy("page_no").collect():
            requests.setdefault(row.range_id, []).append(row.skip_token)

    run = CrawlRun.open(ranges, str(tmp_path))
    run.advance(pager, record_requests, pages_per_leg)
    assert requests == {
        0: [None, "a", "b"],
        1: [None, "a"],
        2: ["x", "y", "z"],
        3: ["p", "gone", "gone"],
    }
    end_states = sorted(bag(run.cursors(), "range_id", "n_pages", "end_state"))
    assert end_states == [
        (0, 3, "complete"),
        (1, 2, "complete"),
        (2, 3, "loop"),
        (3, 1, "stalled"),
    ]


def test_stalled_crawl_resumes_from_stored_cursor(spark, tmp_path):
    feeds = create_df(spark, "feeds", FEEDS)
    ranges = create_df(spark, "feed_ranges", [(1, "bills", None, None)])
    responses = {f"{FILES_URL}16/{name}.docx": docx(paragraph(name)) for name in "ab"}
    responses[make_feed_url()] = listing("a.docx", next_token="1L")
    progress = download_feeds(
        feeds, ranges, make_stub_client(responses, tmp_path / "first"), str(tmp_path)
    )
    assert bag(progress, "n_pages", "end_state", "stop_token", "n_texts") == {
        (1, "stalled", "1L", 1): 1
    }

    responses[make_feed_url("1L")] = listing("a.docx", "b.docx")
    progress = download_feeds(
        feeds, ranges, make_stub_client(responses, tmp_path / "second"), str(tmp_path)
    )
    assert bag(progress, "n_pages", "end_state", "n_records", "n_texts") == {
        (1, "complete", 2, 1): 1
    }
    assert (tmp_path / "second").read_text().split() == [
        make_feed_url("1L"),
        f"{FILES_URL}16/b.docx",
    ]


@pytest.mark.parametrize("failing_table", ["download_log", "cursors"])
def test_failed_crawl_resumes_without_duplicate_requests(
    spark, tmp_path, monkeypatch, failing_table
):
    feeds = create_df(spark, "feeds", FEEDS)
    ranges = create_df(spark, "feed_ranges", [(1, "bills", None, None)])
    responses = {f"{FILES_URL}16/{name}.docx": docx(paragraph(name)) for name in "ab"}
    responses |= {
        make_feed_url(): listing("a.docx", next_token="1L"),
        make_feed_url("1L"): listing("a.docx", "b.docx"),
    }

    def crawl():
        return download_feeds(
            feeds,
            ranges,
            make_stub_client(responses, tmp_path / "journal"),
            str(tmp_path),
            pages_per_leg=1,
        )

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is away"
    ):
        inject_write_failure(patch, failing_table, from_load=1)
        crawl()
    corpus = Corpus(spark, f"{tmp_path}/corpus")
    assert bag(corpus.read("text_files"), "file_name") == {("a.docx.txt",): 1}
    assert bag(
        crawl(), "n_pages", "n_records", "n_attempts", "n_texts", "end_state"
    ) == {(2, 3, 2, 2, "complete"): 1}
    assert Counter((tmp_path / "journal").read_text().split()) == dict.fromkeys(
        responses, 1
    )
    assert {
        corpus.read(name).count()
        for name in ("pages", "originals", "text_files", "download_log")
    } == {2}


def test_only_ranges_with_missing_pages_are_resumed(spark):
    chains = {
        1: [(None, "a"), ("b", None)],
        2: [(None, "a"), ("b", None), ("a", "b")],
        3: [(None, "a"), ("a", "a")],
        4: [],
    }
    links = [(range_id, *link) for range_id, chain in chains.items() for link in chain]
    responses = [
        make_feed_response(n, page([], link[2]), link[1], range_id=link[0])
        for n, link in enumerate(links)
    ]
    ranges = create_df(
        spark, "feed_ranges", [(range_id, "bills", None, None) for range_id in chains]
    )
    resumed = ranges_to_resume(ranges, create_df(spark, "feed_responses", responses))
    assert sorted(
        bag(resumed, "range_id", "end_state", "resumable", "resume_link")
    ) == [
        (1, "missing", True, "?$skiptoken=a"),
        (3, "loop", False, None),
        (4, "missing", True, None),
    ]


def test_cli_end_to_end_from_crawl_to_file_export(spark, tmp_path, monkeypatch):
    (tmp_path / "earlier" / "bills_extracted_texts").mkdir(parents=True)
    (tmp_path / "earlier" / "bills_extracted_texts" / "done.docx.txt").write_text("one")
    (tmp_path / "quarantine.csv").write_text("doc_name\nbad.docx\n")
    original = docx(paragraph("two words"))
    responses = {
        f"{SERVICE_URL}committee_list/$count": "1",
        make_feed_url(source="committee_list"): page(
            [{"Id": 1}], source="committee_list"
        ),
        make_feed_url("7L"): listing(
            "new.docx", "done.docx", "bad.docx", "old.doc", "gone.DOC"
        ),
        make_feed_url(source="plenum"): page([], "5L", "plenum"),
        make_feed_url("5L", "plenum"): page([], source="plenum"),
        f"{FILES_URL}16/old.doc": LEGACY_BYTES,
        f"{FILES_URL}16/new.docx": original,
    }
    monkeypatch.setattr(
        cli,
        "HttpTransport",
        lambda: make_stub_client(responses, tmp_path / "journal").transport,
    )
    planned_ranges = [("plenum", 0, None), ("plenum", 1, "?$skiptoken=5L")]
    create_df(
        spark, "source string, slice_no int, resume_link string", planned_ranges
    ).write.parquet(f"{tmp_path}/ranges")
    cli.main(
        f"crawl {tmp_path}/out --feeds bills plenum --metadata-feeds committee_list --resume bills ?$skiptoken=7L "
        f"--ranges {tmp_path}/ranges --earlier-texts {tmp_path}/earlier "
        f"--earlier-quarantine {tmp_path}/quarantine.csv".split()
    )

    def read_rows(name, *columns):
        return bag(spark.read.parquet(f"{tmp_path}/{name}"), *columns)

    outcomes = ["ok", "already_downloaded", "corrupted", "no_decoder", "http_error"]
    assert read_rows("out/corpus/outcomes", "pos", "outcome") == Counter(
        enumerate(outcomes)
    )
    assert (
        read_rows("out/declared_counts", "source", "n_declared")["committee_list", 1]
        == 1
    )
    assert read_rows("out/progress", "source", "n_pages") == {
        ("bills", 1): 1,
        ("plenum", 1): 2,
    }
    assert read_rows("out/metadata/pages", "page_name") == {("last_json",): 1}
    assert read_rows("out/format_report/summary", "term", "n_files") == {
        (16, 3): 1,
        (16, 2): 1,
    }
    assert read_rows("out/volume_report/summary", "n_files", "n_words") == {
        (2, 3): 1,
        (0, 0): 1,
    }

    corpus_dir = f"{tmp_path}/out/corpus"
    assert bag(audits.corpus_coverage(spark, corpus_dir)) == {
        ("bills", 16, 5, 2, 1, 2, 0.4): 1
    }
    assert bag(ledgers.retry_queue(spark, corpus_dir), "doc_name") == {("gone.DOC",): 1}
    assert ledgers.download_runs(spark, corpus_dir).count() == 1
    assert bag(estimates.sampled_word_estimate(spark, corpus_dir)) == {
        ("bills", 2, 13, 2, 3): 1
    }
    cli.main(["refresh", corpus_dir])
    cli.main(["backlog", corpus_dir, f"{tmp_path}/backlog"])
    assert read_rows("backlog/backlog", "n_awaiting_decoder", "n_retry", "n_other") == {
        (1, 1, 0): 1
    }

    cli.main(
        ["decode", f"{tmp_path}/out/corpus", f"{sys.executable} -c 'print(1, 2, 3)'"]
    )
    cli.main(["export", f"{tmp_path}/out/corpus", f"{tmp_path}/loose"])
    assert (tmp_path / "loose" / "bills_docs" / "new.docx").read_bytes() == original
    cli.main(["volume", f"{tmp_path}/loose", f"{tmp_path}/again", "--feeds", "bills"])
    assert read_rows("again/summary", "n_files", "n_words") == {(3, 6): 1}
    cli.main(
        [
            "formats",
            f"{tmp_path}/loose/pages",
            f"{tmp_path}/formats",
            "--feeds",
            "bills",
        ]
    )
    assert read_rows("formats/summary", "file_format", "n_files") == {
        ("docx", 3): 1,
        ("doc", 2): 1,
    }


def test_cli_lists_and_runs_queries(spark, data_dir, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.QUERIES)
    cli.main(
        [
            "query",
            "files_per_term_format",
            data_dir,
            str(tmp_path),
            "--term-bound",
            "10",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").agg({"term": "max"}).first()[0] < 10
