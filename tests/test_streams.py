"""Test that streaming results are independent of arrival order, batch boundaries and query failure points."""

import pytest

from docketry.operators.ordered import split_into_chunks
from docketry.plans import streams, streams_sql
from docketry.sources.data_folder import DataFolder
from docketry.sources.store import Table
from docketry.streaming import monitors
from docketry.streaming.ingest import archive_stream
from docketry.streaming.replay import LandingFolder
from tests.brute_force import parse_page_records
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    bag,
    inject_write_failure,
    create_df,
    write_data_folder,
)

FEED_RESPONSE_INPUT = ("feed_responses", "received_at")
FILE_RESPONSE_INPUT = ("file_responses", "fetched_at")

# (job factory, streaming tables with their timestamp columns, static tables, SQL for the expected result)
JOBS = [
    (
        monitors.track_formats,
        [FEED_RESPONSE_INPUT],
        ["feeds"],
        streams_sql.STREAM_FORMAT_COUNTS,
    ),
    (
        monitors.track_crawl,
        [FEED_RESPONSE_INPUT],
        [],
        streams_sql.STREAM_CRAWL_PROGRESS,
    ),
    (
        monitors.track_downloads,
        [("download_log", "logged_at")],
        [],
        streams_sql.STREAM_DOWNLOAD_STATE,
    ),
    (
        monitors.match_deliveries,
        [FEED_RESPONSE_INPUT, FILE_RESPONSE_INPUT],
        [],
        streams_sql.STREAM_FETCH_DELAY,
    ),
    (
        archive_stream,
        [("metadata_responses", "received_at")],
        [],
        streams_sql.METADATA_ARCHIVE_RESTART,
    ),
    (
        monitors.request_downloads,
        [("manifest", "archived_at")],
        ["feeds", "text_files", "quarantine"],
        streams_sql.STREAM_FETCH_QUEUE,
    ),
]


@pytest.mark.parametrize(
    ("make_job", "streamed", "standing", "sql"),
    JOBS,
    ids=[job[0].__name__ for job in JOBS],
)
def test_stream_handles_late_data_and_batch_replay(
    spark, tmp_path, monkeypatch, make_job, streamed, standing, sql
):
    data = DataFolder(
        spark, write_data_folder(tmp_path / "data", **generate_edge_case_tables())
    )
    landing_folders = [
        LandingFolder(data[name], f"{tmp_path}/{name}") for name, _ in streamed
    ]
    job = make_job(
        *[folder.stream() for folder in landing_folders],
        *[data[name] for name in standing],
        f"{tmp_path}/out",
    )

    def deliver_chunk(chunk_index):
        for folder, (name, timestamp_col) in zip(landing_folders, streamed):
            folder.deliver(
                split_into_chunks(data[name], timestamp_col, 2)[chunk_index],
                chunk_index,
            )

    def append_then_fail(*args, original_append=Table.append):
        original_append(*args)
        raise OSError("stored but not committed")

    deliver_chunk(1)
    job.catch_up()
    deliver_chunk(0)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stored but not committed"
    ):
        patch.setattr(Table, "append", append_then_fail)
        job.catch_up()
    job.catch_up()
    result = job.result()
    if make_job is archive_stream:
        result = result.select(
            "range_id", "page_name", "source", "response_id", "received_at", "n_records"
        )
        n_invalid = sum(
            parse_page_records(row[-1]) is None
            for row in generate_edge_case_tables()["metadata_responses"]
        )
        assert spark.read.parquet(f"{tmp_path}/out/rejected").count() == n_invalid
    assert_matches_sql(result, sql, data.path)


def test_table_is_streamed_in_place_in_bounded_batches(spark, tmp_path):
    data = DataFolder(spark, str(tmp_path))
    for offset in (0, 2):
        files = create_df(
            spark,
            "text_files",
            [(f"{index}.txt", "bills", at(), b"a b") for index in (offset, offset + 1)],
        )
        files.write.option("maxRecordsPerFile", 1).mode("append").parquet(
            f"{tmp_path}/text_files.parquet"
        )
        volume = monitors.track_volume(
            data.stream("text_files", batch_bytes=1), f"{tmp_path}/out"
        ).caught_up()
        assert bag(volume, "n_files", "n_words") == {(offset + 2, 2 * offset + 4): 1}
    assert len(list(tmp_path.glob("out/table/load=*"))) >= 4
    assert {path.name for path in tmp_path.glob("out/*")} == {"position", "table"}


def test_failed_backfill_resumes_with_existing_chunks(spark, tmp_path, monkeypatch):
    data_dir = write_data_folder(tmp_path / "data", **generate_edge_case_tables())
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="storage is away"
    ):
        inject_write_failure(patch, "table", from_load=1)
        streams.stream_download_state(spark, data_dir, f"{tmp_path}/out")
    result = streams.stream_download_state(spark, data_dir, f"{tmp_path}/out")
    assert_matches_sql(result, streams_sql.STREAM_DOWNLOAD_STATE, data_dir)
