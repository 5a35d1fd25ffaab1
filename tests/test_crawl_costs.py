"""Tests that a crawl parses each record once and batches short ranges. All pages are synthetic."""

from collections import Counter

from docketry.jobs.ingest import Ingest
from docketry.operators import chains
from docketry.operators.downloads import recorded_fetcher
from docketry.sources.corpus import Corpus
from tests.support import (
    FEEDS,
    FILES_URL,
    make_file_response,
    bag,
    docx,
    create_df,
    listing,
    page,
    paragraph,
    make_feed_response,
)


def test_load_parses_records_once(spark, tmp_path, written_plans):
    fetch = recorded_fetcher(
        create_df(
            spark,
            "file_responses",
            [make_file_response(1, "b.docx", docx(paragraph("two words")))],
        )
    )
    ingest = Ingest(
        Corpus(spark, str(tmp_path)), create_df(spark, "feeds", FEEDS), fetch
    )
    ingest.run(
        create_df(
            spark,
            "feed_responses",
            [make_feed_response(1, listing("b.docx", next_token="1"))],
        )
    )
    written_plans.clear()
    outcomes = ingest.run(
        create_df(
            spark,
            "feed_responses",
            [make_feed_response(2, listing("b.docx", None), "1")],
        )
    )
    assert bag(outcomes, "pos", "outcome") == {
        (0, "already_downloaded"): 1,
        (1, "no_path"): 1,
    }
    assert bag(ingest.corpus.read("manifest"), "record_id", "file_path") == {
        (0, f"{FILES_URL}16/b.docx"): 2,
        (1, None): 1,
    }
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString() for df in written_plans
    ]
    assert sum("from_json" in plan for plan in plans) == 1


def test_short_ranges_are_traversed_in_batches(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original_walk = chains._walk_in_memory
    monkeypatch.setattr(
        chains,
        "_walk_in_memory",
        lambda pages: call_count.add(1) or original_walk(pages),
    )
    # All ranges have the same cursors, and every other one ends in a loop.
    responses = [
        make_feed_response(
            3 * n + page_no, page([{}] * (n % 4), next_token), token, range_id=n
        )
        for n in range(2000)
        for page_no, (token, next_token) in enumerate(
            [(None, "a"), ("a", "b"), ("b", "a" if n % 2 else None)]
        )
    ]
    result = chains.walk_ranges(create_df(spark, "feed_responses", responses))
    expected = Counter(
        (n, 3 * n + page_no, page_no, page_no * (n % 4))
        for n in range(2000)
        for page_no in range(3)
    )
    assert (
        bag(result.pages, "range_id", "response_id", "page_no", "records_before")
        == expected
    )
    assert bag(result.endings, "end_state") == {("complete",): 1000, ("loop",): 1000}
    assert call_count.value == 2
