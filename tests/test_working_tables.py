"""Test that crawls and streams need intermediate storage for only one load at a time, regardless of load count."""

import pytest

from docketry.jobs.crawl import crawl_documents, crawl_pages
from docketry.jobs.ingest import Ingest
from docketry.operators.chains import recorded_pager
from docketry.operators.downloads import recorded_fetcher
from docketry.sources.corpus import Corpus
from docketry.sources.data_folder import DataFolder
from docketry.streaming.ingest import archive_stream, ingest_stream
from tests.support import (
    FEEDS,
    make_file_response,
    bag,
    docx,
    inject_write_failure,
    create_df,
    listing,
    paragraph,
    make_feed_response,
    write_data_folder,
)

TOKENS = [None, "1", "2", None]
PAGES = [
    make_feed_response(
        n, listing(f"{n}.docx", "bad.docx", next_token=TOKENS[n + 1]), TOKENS[n]
    )
    for n in range(3)
]
FILE_RESPONSES = [
    make_file_response(n, f"{n}.docx", docx(paragraph("two words"))) for n in range(3)
]


@pytest.fixture
def watch(tmp_path, monkeypatch):
    """Provide a function that starts tracking intermediate tables and returns a callable listing remaining table labels."""

    def start_tracking():
        monkeypatch.setattr(
            "docketry.runtime.shared_root", lambda spark: f"{tmp_path}/shared"
        )
        return lambda: sorted(
            table_dir.name.rpartition("-")[0]
            for table_dir in tmp_path.glob("shared/docketry/*")
        )

    return start_tracking


def make_ingest(spark, path, **inherited_tables):
    fetcher = recorded_fetcher(create_df(spark, "file_responses", FILE_RESPONSES))
    return Ingest(
        Corpus(spark, f"{path}/corpus", inherited_tables),
        create_df(spark, "feeds", FEEDS),
        fetcher,
    )


def test_crawl_retains_only_inherited_name_index_and_builds_it_once(
    spark, tmp_path, watch
):
    ranges = create_df(spark, "feed_ranges", [(1, "bills", None, None)])
    pager = recorded_pager(create_df(spark, "feed_responses", PAGES))
    list_remaining_tables = watch()
    assert bag(crawl_pages(ranges, pager, f"{tmp_path}/archive", 2), "n_pages") == {
        (3,): 1
    }
    assert list_remaining_tables() == []

    ingest = make_ingest(
        spark, tmp_path, quarantine=create_df(spark, "quarantine", [("bad.docx",)])
    )
    progress = crawl_documents(ranges, pager, ingest, str(tmp_path), 1)
    assert bag(progress, "n_pages", "n_attempts", "n_words", "end_state") == {
        (3, 3, 6, "complete"): 1
    }
    assert list_remaining_tables() == ["inherited"]
    assert [
        partition_dir.name
        for partition_dir in tmp_path.glob("shared/docketry/*/part=*")
    ] == ["part=0"]


def test_streams_clean_up_intermediate_tables(spark, tmp_path, watch):
    responses = DataFolder(
        spark, write_data_folder(tmp_path / "data", feed_responses=PAGES)
    ).stream("feed_responses")
    list_remaining_tables = watch()
    log = ingest_stream(
        responses, make_ingest(spark, tmp_path), f"{tmp_path}/ingest"
    ).caught_up()
    archive = archive_stream(responses, f"{tmp_path}/archive").caught_up()
    assert (bag(log, "status"), archive.count()) == ({("ok",): 3, ("error",): 1}, 3)
    assert list_remaining_tables() == []


def test_failed_load_cleans_up_intermediate_tables_and_retains_downloads(
    spark, tmp_path, watch
):
    ingest = make_ingest(spark, tmp_path)
    responses = create_df(spark, "feed_responses", PAGES)
    list_remaining_tables = watch()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        inject_write_failure(patch, "download_log")
        ingest.run(responses)
    assert list_remaining_tables() == []
    assert bag(ingest.run(responses), "outcome") == {
        ("ok",): 3,
        ("error",): 1,
        ("repeat",): 2,
    }
    assert bag(ingest.corpus.read("originals"), "load") == {(0,): 4}
