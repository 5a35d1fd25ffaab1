"""Tests that load cost scales with new data: keys are looked up in bucketed indexes without scanning earlier loads."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, floor

from docketry.jobs.attempts import split_into_batches
from docketry.jobs.crawl import CrawlRun, crawl_documents
from docketry.jobs.ingest import Ingest
from docketry.operators.chains import recorded_pager
from docketry.operators.downloads import recorded_fetcher
from docketry.sources import key_index
from docketry.sources.corpus import Corpus
from docketry.sources.key_index import KeyIndex
from docketry.sources.store import Table
from tests.support import (
    FEEDS,
    make_file_response,
    at,
    bag,
    docx,
    create_df,
    listing,
    page,
    paragraph,
    make_feed_response,
)


def physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan()


def get_scan_ancestors(node, folder):
    """Yield the plan node descriptions from scan to root for each Parquet scan under ``folder``."""
    if (
        node.nodeName().startswith("Scan parquet")
        and folder in node.relation().location().rootPaths().toString()
    ):
        yield [node.simpleString(99)]
    for i in range(node.children().size()):
        for path in get_scan_ancestors(node.children().apply(i), folder):
            yield [*path, node.simpleString(99)]


def make_numeric_index(spark, path, entries_per_load):
    def get_entries(loads):
        df = spark.range(20 * entries_per_load).withColumn(
            "load", floor(col("id") / entries_per_load)
        )
        return df.filter(col("load").isin(*loads))

    return KeyIndex(spark, f"{path}/it's an index", ["id"], get_entries)


@pytest.fixture
def small_buckets(monkeypatch):
    """Set the bucket size to 1,000 entries."""
    monkeypatch.setattr(key_index, "BUCKET_BYTES", 1000 * key_index.ENTRY_BYTES)


@pytest.mark.parametrize(("n_entries", "n_files"), [(900, 1), (20_000, 20)])
def test_bucket_count_scales_with_entries_and_large_lookup_stays_parallel_on_small_index(
    spark, tmp_path, configure, small_buckets, n_entries, n_files
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    matches = make_numeric_index(spark, tmp_path, n_entries).find(
        spark.range(12_000), [0]
    )
    assert bag(matches) == {(key, 0): 1 for key in range(min(n_entries, 12_000))}
    assert len(list(tmp_path.glob("*/part=0/*/*.parquet"))) == n_files
    assert matches.rdd.getNumPartitions() == max(n_files, 12)


def test_large_lookup_uses_bucketed_join_and_small_lookup_prunes_buckets(
    spark, tmp_path, configure, small_buckets
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    index = make_numeric_index(spark, tmp_path, 5000)
    large_lookup = index.find(
        spark.range(0, 20_000, 3).union(spark.range(9000).selectExpr("0")), [0, 1]
    )
    assert bag(large_lookup) == {(key, key // 5000): 1 for key in range(0, 10_000, 3)}
    [nodes] = get_scan_ancestors(physical_plan(large_lookup), "index")
    assert (
        "Bucketed: true" in nodes[0]
        and "SortMergeJoin" in str(nodes)
        and "Exchange" not in str(nodes)
    )

    small_lookup = index.find(spark.range(7, 8), [0, 1])
    assert bag(small_lookup) == {(7, 0): 1}
    assert "EqualTo(key_hash" in physical_plan(small_lookup).toString()
    assert (
        sum(
            len(partition.files())
            for partition in physical_plan(small_lookup).execute().partitions()
        )
        == 1
    )
    assert index.find(spark.range(0), [0, 1]).isEmpty()
    assert not spark.catalog.listTables(pattern="docketry*")


def test_index_parts_are_compacted_and_interrupted_write_loses_no_entries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_index, "SMALL_PART_BYTES", 0)
    index = make_numeric_index(spark, tmp_path, 3000)
    lookup_keys = spark.range(0, 60_000, 3000)
    part_counts = []
    for load in range(9):
        if load == 4:
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setattr(key_index.PartitionedFolder, "create", lambda *_: 1 / 0)
                index.find(lookup_keys, range(load + 1))
        assert set(bag(index.find(lookup_keys, range(load + 1)), "load")) == {
            (n,) for n in range(load + 1)
        }
        part_counts.append(len(list(tmp_path.glob("*/part=*"))))
    assert 1 < max(part_counts) <= 5 and part_counts != sorted(part_counts)


def test_incremental_load_does_not_shuffle_index_or_scan_earlier_loads(
    spark, tmp_path, configure, monkeypatch, written_plans
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(key_index, "MAX_FILTER_KEYS", 0)
    fetch = recorded_fetcher(
        create_df(
            spark,
            "file_responses",
            [make_file_response(1, "a.docx", docx(paragraph("a")))],
        )
    )
    existing_texts = create_df(
        spark, "text_files", [("b.docx.txt", "bills", at(), b"")]
    )
    Corpus(spark, str(tmp_path), {"text_files": existing_texts}).adopt()
    ingest = Ingest(
        Corpus(spark, str(tmp_path)), create_df(spark, "feeds", FEEDS), fetch
    )
    responses = create_df(
        spark,
        "feed_responses",
        [make_feed_response(1, listing("a.docx", "b.docx", "c.docx"))],
    )
    ingest.run(responses)
    written_plans.clear()

    reopened_corpus = Corpus(
        spark,
        str(tmp_path),
        {"quarantine": create_df(spark, "quarantine", [("c.docx",)])},
    )
    outcomes = replace(ingest, corpus=reopened_corpus).run(responses)
    assert bag(outcomes, "outcome") == {("already_downloaded",): 2, ("corrupted",): 1}
    plans = list(map(physical_plan, written_plans))
    assert not any(
        list(get_scan_ancestors(plan, load))
        for plan in plans
        for load in ("load=-1", "load=0")
    )
    for name in ("documents", "pages", "manifest"):
        [nodes] = [
            nodes
            for plan in plans
            for nodes in get_scan_ancestors(plan, f"index/{name}")
        ]
        assert "Join" in next(
            node for node in nodes if "Exchange" in node or "Join" in node
        )


def test_input_file_count_stays_bounded_across_batches_and_loop_is_detected(
    spark, tmp_path
):
    tokens = [None, "1", "2", "3", "4", "5", "1"]
    pages = [
        make_feed_response(
            n, listing(f"{n}.docx", "0.docx", next_token=tokens[n + 1]), tokens[n]
        )
        for n in range(6)
    ]
    files = [
        make_file_response(n, f"{n}.docx", docx(paragraph("word"))) for n in range(6)
    ]
    fetch = recorded_fetcher(create_df(spark, "file_responses", files))
    ranges = [(1, "bills", None, None)]
    ingest = Ingest(
        Corpus(spark, f"{tmp_path}/corpus"), create_df(spark, "feeds", FEEDS), fetch
    )
    pager = recorded_pager(create_df(spark, "feed_responses", pages))
    file_counts = []
    original_read = Table.read

    def counting_pager(cursors, n_pages):
        file_counts.append([])
        return pager(cursors, n_pages)

    def counting_read(table, loads=None):
        df = original_read(table, loads)
        if file_counts:
            file_counts[-1].append(len(df.inputFiles()))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "read", counting_read)
        progress = crawl_documents(
            create_df(spark, "feed_ranges", ranges),
            counting_pager,
            ingest,
            str(tmp_path),
            1,
        )
    assert bag(progress, "n_pages", "n_texts", "end_state") == {(6, 6, "loop"): 1}
    assert 0 < sum(file_counts[4]) <= sum(file_counts[1]) + 2
    assert [
        len(list(index.glob("part=*"))) for index in tmp_path.glob("corpus/index/*")
    ] == [1, 1, 1]


def test_old_batches_are_compacted_during_crawl_and_loop_is_still_detected(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("docketry.jobs.crawl.FIRST_COMPACTION", 2)
    tokens = [None, "1", "2", "3", "4", "5", "1"]
    pages = [
        make_feed_response(n, page([], tokens[n + 1]), tokens[n]) for n in range(6)
    ]
    run = CrawlRun.open(
        create_df(spark, "feed_ranges", [(1, "bills", None, None)]), str(tmp_path)
    )
    run.advance(
        recorded_pager(create_df(spark, "feed_responses", pages)),
        lambda responses, batch: None,
        1,
    )
    assert bag(run.cursors(), "n_pages", "end_state") == {(6, "loop"): 1}
    assert bag(run.legs.read(), "page_no", "load", col("body").isNull()) == {
        (n, n, n < 5): 1 for n in range(6)
    }
    assert sorted(folder.name for folder in tmp_path.glob("runs/*/legs/load=*")) == [
        "load=4",
        "load=5",
    ]


def test_download_batch_reads_only_its_own_partition(spark):
    requests = spark.range(40).selectExpr(
        "'bills' AS source", "string(id) AS doc_name", "string(id) AS file_path"
    )
    batches = list(split_into_batches(requests, 10))
    partition_dirs = [
        {file.split("/")[-2] for file in batch.inputFiles()} for batch in batches
    ]
    assert partition_dirs == [{f"leg={batch_id}"} for batch_id in range(4)]
    assert sum(map(bag, batches), Counter()) == bag(requests)
    assert not list(split_into_batches(requests.limit(0), 10))
