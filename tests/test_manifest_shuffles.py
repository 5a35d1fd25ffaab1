"""Tests that manifest writes and reports shuffle little data. All rows are synthetic."""

from collections import Counter

from docketry.jobs.ingest import Ingest
from docketry.jobs.merges import manifest_store
from docketry.jobs.reports import report_backlog
from docketry.operators.downloads import recorded_fetcher
from docketry.sources.corpus import Corpus
from docketry.sources.store import read_published
from tests.support import (
    FEEDS,
    FILES_URL,
    at,
    bag,
    create_df,
    get_max_plan_metric,
    listing,
    get_plan_nodes,
    make_feed_response,
)


def row(page_id, pos, path="3/a.doc", title="title"):
    return (
        page_id,
        pos,
        "bills",
        1,
        None,
        None,
        title,
        path and f"{FILES_URL}{path}",
        None,
        at(),
    )


def test_deduplication_shuffles_only_pages_with_duplicates(
    spark, tmp_path, configure, written_plans
):
    configure({"spark.sql.adaptive.enabled": "false"})
    unique_rows = [
        row(f"p{page_no}", pos) for page_no in range(5) for pos in range(-70, 130)
    ]
    rows_with_duplicates = [row("q", 63), row("r", None), row(None, 0)] * 2 + [
        row("q", 64),
        row("s", 0),
        row("s", 0, title="new"),
    ]
    manifest = create_df(spark, "manifest", unique_rows + rows_with_duplicates)
    assert bag(
        manifest_store(manifest, str(tmp_path)).read(), *manifest.columns
    ) == Counter({*unique_rows, *rows_with_duplicates})
    assert get_max_plan_metric(written_plans[-1], "shuffleRecordsWritten") <= len(
        rows_with_duplicates
    )


def test_reports_drop_superseded_pages_without_shuffling_full_rows(
    spark, tmp_path, configure, written_plans
):
    current_rows = [
        row("kept", 0),
        row("kept", 1),
        row("kept", 2, None),
        row("termless", 0, "media/b.doc"),
    ]
    superseded_rows = [
        row("bills_1", 0, "4/old.doc"),
        row("bills_1", 1, "4/older.doc"),
        row("bills_2", 0, "5/gone.doc"),
    ]
    corpus = Corpus(
        spark,
        f"{tmp_path}/corpus",
        {"manifest": create_df(spark, "manifest", current_rows + superseded_rows)},
    )
    corpus.adopt()
    responses = [
        make_feed_response(1, listing("new.doc", next_token="1")),
        make_feed_response(2, listing(next_token="2"), "1"),
    ]
    fetch = recorded_fetcher(create_df(spark, "file_responses", []))
    Ingest(corpus, create_df(spark, "feeds", FEEDS), fetch).run(
        create_df(spark, "feed_responses", responses)
    )

    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    written_plans.clear()
    backlog = report_backlog(spark, f"{tmp_path}/corpus", f"{tmp_path}/reports")
    assert bag(backlog, "term", "n_documents", "n_retry") == {
        (3, 1, 0): 1,
        (-1, 1, 0): 1,
        (16, 1, 1): 1,
    }
    counts = read_published(spark, f"{tmp_path}/reports/record_counts")
    assert bag(counts, "n_pages", "n_rows", "n_rejected", "n_distinct") == {
        (3, 5, 1, 3): 1
    }
    shuffles = [
        node
        for df in written_plans
        for node in get_plan_nodes(df)
        if node.nodeName() == "Exchange"
    ]
    assert shuffles
    assert not any("title" in node.schema().names() for node in shuffles)
