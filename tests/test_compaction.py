"""Tests that compaction keeps current rows, recovers from failure at any step, and retains earlier runs' files."""

from dataclasses import replace
from itertools import count

import pyarrow.parquet as pq
import pytest

from docketry import cli
from docketry.jobs.compaction import compact_corpus
from docketry.jobs.ingest import Ingest
from docketry.operators.downloads import recorded_fetcher
from docketry.operators.keyed import latest_per_key
from docketry.sources import folders, store
from docketry.sources.corpus import CORPUS_SCHEMAS, Corpus
from docketry.sources.folders import PartitionedFolder
from docketry.sources.store import Table, publish_table
from tests.support import (
    FEEDS,
    bag,
    inject_write_failure,
    create_df,
    make_feed_response,
)
from tests.test_ingest import FILE_RESPONSES, FEED_RESPONSES, assert_ingested_once


@pytest.fixture
def ingest(spark, tmp_path):
    fetch = recorded_fetcher(create_df(spark, "file_responses", FILE_RESPONSES))
    return Ingest(Corpus(spark, str(tmp_path)), create_df(spark, "feeds", FEEDS), fetch)


def newest(rows):
    return latest_per_key(rows, ["id"], ["load"])


def test_ingest_resumes_after_compaction_and_replay_is_idempotent(
    spark, ingest, tmp_path
):
    responses = create_df(spark, "feed_responses", FEED_RESPONSES)
    for load, predicate in enumerate(["response_id < 3", "response_id >= 3"]):
        ingest.apply(responses.filter(predicate), load, 0)
        sizes = bag(compact_corpus(spark, str(tmp_path)))
    files = set(tmp_path.glob("*/load=*/**/*.parquet"))
    ingest.apply(responses, 0, 0)
    cli.main(["compact", str(tmp_path)])
    assert set(tmp_path.glob("*/load=*/**/*.parquet")) == files
    assert all(
        len(list(tmp_path.glob(f"{name}/load=*"))) == 1 for name in CORPUS_SCHEMAS
    )
    assert not list(tmp_path.rglob(folders.REPLACED))
    assert {
        ("texts", "bills", 2, 14),
        ("quarantine", "", 1, None),
        ("download_log", "plenum", 1, None),
    } <= set(sizes)
    assert_ingested_once(ingest.corpus)

    # An unchanged page is stored without its body, which must resolve from the snapshot even after another compaction.
    bodies = bag(ingest.corpus.current("pages"), "body")
    outcomes = bag(
        ingest.run(
            create_df(
                spark, "feed_responses", [make_feed_response(9, FEED_RESPONSES[0][-1])]
            )
        ),
        "doc_name",
        "outcome",
    )
    assert (
        outcomes["ok.docx", "already_downloaded"],
        outcomes["bad.docx", "corrupted"],
    ) == (2, 1)
    manifest = bag(ingest.corpus.current("manifest"))
    compact_corpus(spark, str(tmp_path))
    assert (
        bag(spark.read.parquet(f"{tmp_path}/pages"), "body")
        == bag(ingest.corpus.current("pages"), "body")
        == bodies
    )
    assert bag(ingest.corpus.current("manifest")) == manifest


def test_compaction_preserves_failed_load_downloads_without_duplicates(
    spark, ingest, tmp_path, monkeypatch
):
    responses = create_df(spark, "feed_responses", FEED_RESPONSES)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_write_failure(patch, "page_report")
        ingest.run(responses)
    compact_corpus(spark, str(tmp_path))
    replace(ingest, fetch=recorded_fetcher(create_df(spark, "file_responses", []))).run(
        responses
    )
    compact_corpus(spark, str(tmp_path))
    assert_ingested_once(ingest.corpus)
    assert spark.read.parquet(f"{tmp_path}/text_files").count() == 2
    assert ingest.corpus.finished_loads() == [1]


def test_interrupted_compaction_never_loses_or_duplicates_rows(
    spark, tmp_path, monkeypatch
):
    def inject_failure(method):
        return lambda *args: (
            1 / 0 if next(step_counter) == failure_step else method(*args)
        )

    for failure_step in count():
        table, step_counter = (
            Table(spark, f"{tmp_path}/{failure_step}", "id bigint", ["id"]),
            count(),
        )
        for load in range(2):
            table.append(spark.range(load, load + 2, numPartitions=1))
        before = bag(table.read())
        after = {(0, 0): 1, (1, 1): 1, (2, 1): 1}
        try:
            with monkeypatch.context() as patch:
                for name in ("create", "rename", "retire"):
                    patch.setattr(
                        PartitionedFolder,
                        name,
                        inject_failure(getattr(PartitionedFolder, name)),
                    )
                table.compact(1, newest, ["id"])
            break
        except ZeroDivisionError:
            assert bag(table.read()) == (after if failure_step else before)
        assert table.loads() == [0, 1]
        table.append(spark.range(99), load=0)
        table.compact(1, newest, ["id"])
        assert (
            bag(table.read())
            == bag(spark.read.parquet(table.path), "id", "own_load")
            == after
        )
    assert failure_step > 5


def test_snapshot_is_split_by_size_into_files_with_disjoint_key_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "SNAPSHOT_FILE_BYTES", 150_000)
    table = Table(spark, str(tmp_path), "id bigint")
    for load in range(8):
        table.append(spark.range(load, 100_000, 8, 2))
    table.compact(7, lambda rows: rows, ["id"])
    file_stats = [
        pq.read_metadata(file).row_group(0).column(0).statistics
        for file in tmp_path.rglob("*.parquet")
    ]
    bounds = [
        bound
        for stats in sorted(file_stats, key=lambda stats: stats.min)
        for bound in (stats.min, stats.max)
    ]
    assert len(file_stats) == 3 and bounds == sorted(bounds)
    assert table.read([3]).count() == 12_500


def test_republish_deletes_only_files_written_by_current_run(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "_notes.txt").write_text("the owner's")
    publish_table(spark.range(1), str(tmp_path))
    monkeypatch.setattr(folders, "_written_here", set())
    for value in (1, 2):
        publish_table(spark.range(value, value + 1), str(tmp_path))
    assert bag(spark.read.parquet(str(tmp_path))) == {(2, 2): 1}
    assert [
        bag(spark.read.parquet(str(retired_dir)))
        for retired_dir in (tmp_path / folders.REPLACED).iterdir()
    ] == [{(0,): 1}]
    assert (tmp_path / "_notes.txt").exists()
