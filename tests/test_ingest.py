"""Tests for ingest output and failure recovery. All documents are synthetic."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import assert_true, col, rand, substring_index

from docketry import Rules
from docketry.jobs.build import build_corpus
from docketry.jobs.ingest import Ingest, decode_stored
from docketry.jobs.refresh import refresh_texts
from docketry.operators.downloads import recorded_fetcher
from docketry.sources.corpus import CORPUS_SCHEMAS, Corpus
from docketry.sources.data_folder import DataFolder
from docketry.streaming.ingest import ingest_stream
from docketry.streaming.replay import LandingFolder
from tests.support import (
    FEEDS,
    FILES_URL,
    LEGACY_BYTES,
    make_file_response,
    at,
    bag,
    docx,
    inject_write_failure,
    create_df,
    listing,
    page,
    paragraph,
    make_feed_response,
    write_data_folder,
)

FEED_RESPONSES = [
    make_feed_response(
        1,
        listing(
            "ok.docx",
            "ok.docx",
            "bad.docx",
            "blank.docx",
            "scan.pdf",
            None,
            next_token="6L",
        ),
    ),
    make_feed_response(2, "<html>busy</html>", "6L"),
    make_feed_response(
        3,
        listing(
            "old.doc",
            "gone.docx",
            "slow.docx",
            "ok.docx",
            "odd.txt.docx",
            "unknown.docx",
        ),
        "6L",
    ),
    make_feed_response(4, listing(source="plenum"), range_id=2, source="plenum"),
    make_feed_response(
        5, listing("bad.docx", source="plenum"), range_id=3, source="plenum"
    ),
    make_feed_response(
        6, listing("ok.docx", source="agendas"), range_id=4, source="agendas"
    ),
]
FILE_RESPONSES = [
    make_file_response(1, "ok.docx", docx(paragraph("two words"))),
    make_file_response(2, "bad.docx", b"<html>"),
    make_file_response(3, "blank.docx", docx(paragraph(" "))),
    make_file_response(4, "old.doc", LEGACY_BYTES),
    make_file_response(5, "gone.docx", b"not found", 404),
    make_file_response(6, "slow.docx", None, None),
    make_file_response(7, "odd.txt.docx", docx(paragraph("odd"))),
]
EXPECTED_TEXTS = {("ok.docx.txt", b"two words\r"): 1, ("odd.txt.docx.txt", b"odd\r"): 1}
EXPECTED_LOG = {
    ("bills", "ok.docx", "ok"): 1,
    ("bills", "bad.docx", "corrupt"): 1,
    ("bills", "blank.docx", "blank"): 1,
    ("bills", "old.doc", "no_decoder"): 1,
    ("bills", "gone.docx", "http_error"): 1,
    ("bills", "slow.docx", "error"): 1,
    ("bills", "odd.txt.docx", "ok"): 1,
    ("bills", "unknown.docx", "error"): 1,
    ("plenum", "bad.docx", "corrupt"): 1,
}


@pytest.fixture
def responses(spark):
    return create_df(spark, "feed_responses", FEED_RESPONSES)


@pytest.fixture
def ingest(spark, tmp_path):
    fetch = recorded_fetcher(create_df(spark, "file_responses", FILE_RESPONSES))
    return Ingest(
        Corpus(spark, f"{tmp_path}/corpus"), create_df(spark, "feeds", FEEDS), fetch
    )


def make_failing_fetcher(fetch, condition):
    """Wrap ``fetch`` so that its Spark task fails on any queued row matching ``condition``."""
    # The nondeterministic term prevents the optimizer from pushing the assertion below the skip filters.
    is_allowed = assert_true(
        ~condition | (rand() + rand() > 2), "the request was refused"
    ).isNull()
    return lambda queue: fetch(queue.filter(is_allowed))


def assert_ingested_once(corpus):
    assert (
        bag(corpus.read("download_log"), "source", "doc_name", "status") == EXPECTED_LOG
    )
    assert bag(corpus.read("text_files"), "file_name", "content") == EXPECTED_TEXTS
    assert bag(corpus.read("quarantine"), "doc_name") == {("bad.docx",): 1}
    assert bag(corpus.read("pages"), "body") == Counter(
        (FEED_RESPONSES[index][-1],) for index in (0, 2, 3, 4)
    )
    error_counts = bag(corpus.read("error_log"), substring_index("error", ":", 1))
    assert error_counts == {
        ("InvalidResponse",): 1,
        ("MissingPath",): 1,
        ("Timeout",): 2,
    }
    assert all(
        corpus.read(name).filter("logged_at IS NULL").isEmpty()
        for name in ("download_log", "error_log")
    )


def test_first_ingest_populates_all_tables(ingest, responses):
    ingest.run(responses)
    assert_ingested_once(ingest.corpus)
    originals = ingest.corpus.read("originals").filter(
        "source = 'bills' AND content IS NOT NULL"
    )
    assert bag(originals, "content") == Counter(
        (row[-1],) for row in FILE_RESPONSES if row[4] == 200
    )
    report = {
        row.response_id: (row.n_records, row.outcomes)
        for row in ingest.corpus.read("page_report").collect()
    }
    assert report[1] == (
        6,
        dict.fromkeys(
            ["ok", "repeat", "corrupt", "blank", "unsupported_format", "no_path"], 1
        ),
    )
    assert report[4] == (0, {})


def test_second_ingest_retries_only_failed_downloads(ingest, responses):
    ingest.run(responses)
    rerun = replace(
        ingest,
        fetch=make_failing_fetcher(
            ingest.fetch, col("doc_name").isin("ok.docx", "bad.docx", "old.doc")
        ),
    )
    outcomes = bag(rerun.run(responses), "doc_name", "outcome")
    assert (
        outcomes["ok.docx", "already_downloaded"],
        outcomes["bad.docx", "corrupted"],
    ) == (3, 2)
    assert outcomes["old.doc", "no_decoder"] == outcomes["gone.docx", "http_error"] == 1
    assert ingest.corpus.read("pages").count() == 4
    assert (
        bag(ingest.corpus.read("text_files"), "file_name", "content") == EXPECTED_TEXTS
    )


def test_failed_load_is_not_committed_and_resumes_without_refetching(
    ingest, responses, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_write_failure(patch, "page_report")
        ingest.run(responses)
    assert all(ingest.corpus.read(name).isEmpty() for name in CORPUS_SCHEMAS)
    replace(
        ingest, fetch=make_failing_fetcher(ingest.fetch, col("doc_name") != "")
    ).run(responses)
    assert_ingested_once(ingest.corpus)
    assert ingest.corpus.read("originals").count() == len(EXPECTED_LOG)


def test_downloads_are_checkpointed_per_batch(ingest, responses):
    requested_batches = []

    def fetch(queue):
        if len(requested_batches) == 2:
            requested_batches.append(Counter())
            raise OSError("the network is away")
        requested_batches.append(bag(queue, "source", "doc_name"))
        return ingest.fetch(queue)

    batched_ingest = replace(ingest, fetch=fetch, downloads_per_leg=3)
    with pytest.raises(OSError):
        batched_ingest.run(responses)
    batched_ingest.run(responses)
    assert requested_batches[0] + requested_batches[1]
    assert sum(requested_batches, Counter()) == {entry[:2]: 1 for entry in EXPECTED_LOG}
    assert_ingested_once(ingest.corpus)


def test_recrawled_page_replaces_previous_version(spark, ingest, tmp_path):
    ranges = create_df(spark, "feed_ranges", [])
    metadata = create_df(spark, "metadata_responses", [])
    for crawl, titles in enumerate([["Draft", "Draft"], ["Final"]]):
        bodies = [
            page([{"Id": 1, "Title": title, "FilePath": f"{FILES_URL}16/a.pdf"}])
            for title in titles
        ]
        responses = create_df(
            spark,
            "feed_responses",
            [make_feed_response(9 * crawl + n, body) for n, body in enumerate(bodies)],
        )
        build_corpus(
            ingest.feeds, ranges, responses, metadata, ingest.fetch, str(tmp_path)
        )
        assert bag(ingest.corpus.current("pages"), "body") == {(bodies[-1],): 1}
        assert bag(ingest.corpus.current("manifest"), "title") == {(titles[-1],): 1}
        assert bag(
            spark.read.parquet(f"{tmp_path}/format_report/summary/load={crawl}"),
            "n_files",
        ) == {(1,): 1}


def test_unqueued_file_content_is_not_shuffled(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    file_responses = DataFolder(
        spark, write_data_folder(tmp_path, file_responses=FILE_RESPONSES)
    )["file_responses"]
    fetched = recorded_fetcher(file_responses)(
        create_df(spark, "file_path string", [(f"{FILES_URL}16/ok.docx",)])
    )

    def get_content_scan_ancestors(node):
        if (
            node.nodeName().startswith("Scan")
            and "content" in node.schema().fieldNames()
        ):
            yield []
        for i in range(node.children().size()):
            yield from (
                [*path, node.simpleString(99)]
                for path in get_content_scan_ancestors(node.children().apply(i))
            )

    [ancestors] = get_content_scan_ancestors(
        fetched._jdf.queryExecution().executedPlan()
    )
    assert "LeftSemi" in next(
        node for node in ancestors if "Exchange" in node or "Join" in node
    )


def test_refresh_overwrites_text_only_on_successful_extraction(spark, ingest, tmp_path):
    names = [
        "ok.docx",
        "bad.docx",
        "blank.docx",
        "slow.docx",
        "unknown.docx",
        "scan.pdf",
        "blocked.docx",
        "fresh.docx",
    ]
    state = {
        "text_files": create_df(
            spark,
            "text_files",
            [(f"{name}.txt", "bills", at(-5), b"old") for name in names],
        ),
        "quarantine": create_df(spark, "quarantine", [("blocked.docx",)]),
    }
    listings = [
        {
            "source": "bills",
            "record_id": 7,
            "file_path": f"{FILES_URL}16/{name}",
            "updated_at": at(-5 * ("fresh" in name)),
        }
        for name in names * 2
    ]
    corpus = Corpus(spark, str(tmp_path), state)
    refresh_texts(corpus, create_df(spark, "manifest", listings), ingest.fetch)
    texts = dict.fromkeys(names, b"old") | {"ok.docx": b"two words\r"}
    assert bag(corpus.current("text_files"), "file_name", "content") == {
        (f"{n}.txt", texts[n]): 1 for n in names
    }
    assert bag(corpus.read("originals"), "doc_name") == {
        (name,): 1 for name in names[:5]
    }
    statuses = bag(
        corpus.read("download_log").dropna(subset=["record_id", "logged_at"]), "status"
    )
    assert statuses == {("ok",): 1, ("corrupt",): 1, ("blank",): 1, ("error",): 2}
    assert (corpus.read("error_log").count(), corpus.read("quarantine").count()) == (
        2,
        2,
    )


def test_stream_restart_after_mid_batch_failure_writes_no_duplicates(
    ingest, responses, tmp_path, monkeypatch
):
    landing = LandingFolder(responses, f"{tmp_path}/inbox")

    def run_stream():
        ingest_stream(landing.stream(), ingest, str(tmp_path)).catch_up()

    landing.deliver(responses.filter("response_id < 3"), 0)
    run_stream()
    landing.deliver(responses.filter("response_id >= 3"), 1)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="storage is away"
    ):
        inject_write_failure(patch, "page_report")
        run_stream()
    run_stream()
    assert_ingested_once(ingest.corpus)


def test_stored_originals_are_decoded_once_a_decoder_exists(ingest, responses):
    ingest.run(responses)
    decoders = {"doc": lambda content: ("", ["from a box"])}
    assert bag(
        decode_stored(ingest.corpus, decoders), "doc_name", "status", "n_words"
    ) == {("old.doc", "ok", 3): 1}
    assert bag(
        ingest.corpus.read("text_files"), "file_name", "content"
    ) == EXPECTED_TEXTS | {("old.doc.txt", b" from a box"): 1}
    assert decode_stored(ingest.corpus, decoders).isEmpty()


def test_failing_source_does_not_block_other_sources(
    spark, ingest, responses, tmp_path
):
    fetch = make_failing_fetcher(ingest.fetch, col("source") == "plenum")
    ranges = create_df(spark, "feed_ranges", [])
    metadata = create_df(spark, "metadata_responses", [])
    rules = Rules(word_extensions=("docx",))
    responses = responses.union(
        create_df(
            spark,
            "feed_responses",
            [make_feed_response(7, listing("ok.docx"), source="plenum")],
        )
    )
    volume_summary = build_corpus(
        ingest.feeds, ranges, responses, metadata, fetch, str(tmp_path), rules=rules
    )
    assert set(bag(volume_summary, "source", "n_written", "n_words")) == {
        ("bills", 2, 3),
        ("plenum", 0, 0),
        ("petitions", 0, 0),
    }
    assert bag(spark.read.parquet(f"{tmp_path}/corpus/failed_sources"), "source") == {
        ("plenum",): 1
    }
    assert bag(
        ingest.corpus.read("outcomes").filter("doc_name = 'old.doc'"), "outcome"
    ) == {("unsupported_format",): 1}
