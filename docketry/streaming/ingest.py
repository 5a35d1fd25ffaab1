"""Streaming jobs that ingest documents and archive metadata as responses arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from docketry.jobs.archive import merge_pages
from docketry.jobs.ingest import Ingest
from docketry.operators.pages import get_rejected_responses
from docketry.runtime import run_concurrently
from docketry.sources.folders import PartitionedFolder
from docketry.sources.page_archive import PageArchive
from docketry.sources.store import LOAD, Table
from docketry.sources.tables import RESPONSE_SCHEMA
from docketry.streaming.sinks import StreamJob, for_each_batch


def ingest_stream(responses: DataFrame, ingest: Ingest, out_dir: str) -> StreamJob:
    """Ingest each micro-batch of responses as one load. The result is the download log rows written by the stream.

    The stream counts as a single run, even across restarts, and must be the corpus's only writer during that run.
    """
    start_folder = PartitionedFolder(responses.sparkSession, f"{out_dir}/start")
    if not start_folder.numbers(LOAD):
        start_folder.create(f"{LOAD}={ingest.corpus.begin_load()}")
    first_load = start_folder.numbers(LOAD)[0]
    writer = for_each_batch(
        responses,
        out_dir,
        lambda batch_df, batch_id: ingest.apply(
            batch_df, first_load + batch_id, first_load
        ),
    )
    return StreamJob(
        writer,
        lambda: ingest.corpus.read("download_log")
        .filter(col(LOAD) >= first_load)
        .drop(LOAD),
    )


def archive_stream(responses: DataFrame, out_dir: str) -> StreamJob:
    """Archive the latest version of each page, and write each invalid response to ``rejected`` once."""
    spark = responses.sparkSession
    archive = PageArchive(spark, out_dir)
    rejected_table = Table(
        spark, f"{out_dir}/rejected", f"{RESPONSE_SCHEMA}, verdict string"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: merge_pages(archive, batch_df, batch_id),
            lambda: rejected_table.append(get_rejected_responses(batch_df), batch_id),
        )

    return StreamJob(for_each_batch(responses, out_dir, write_batch), archive.current)
