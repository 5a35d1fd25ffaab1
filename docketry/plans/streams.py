"""Streaming jobs that read a data folder in place or backfill it, restarting between micro-batches."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from docketry.jobs.ingest import Ingest
from docketry.operators.downloads import recorded_fetcher
from docketry.runtime import new_work_dir
from docketry.settings import DEFAULT_RULES, Rules
from docketry.sources.corpus import Corpus
from docketry.sources.data_folder import STREAM_BATCH_BYTES, DataFolder
from docketry.streaming import monitors
from docketry.streaming.ingest import archive_stream, ingest_stream
from docketry.streaming.replay import backfill


def _count_micro_batches(data: DataFolder, name: str, min_batches: int = 2) -> int:
    return max(min_batches, math.ceil(data.stored_bytes(name) / STREAM_BATCH_BYTES))


def corpus_ingest_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest the responses as a stream and return the resulting download log entries."""
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or new_work_dir(spark, "corpus-stream")
    corpus = Corpus(spark, f"{out_dir}/corpus", data.state())
    job = partial(
        ingest_stream,
        ingest=Ingest(
            corpus, data["feeds"], recorded_fetcher(data["file_responses"]), rules
        ),
    )
    log_df = backfill(
        job,
        data["feed_responses"],
        "response_id",
        out_dir,
        _count_micro_batches(data, "feed_responses", 3),
    )
    return log_df.select(
        "source", "doc_name", "response_id", "file_path", "status", "n_words"
    )


def metadata_archive_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the metadata archive from a stream of responses."""
    data = DataFolder(spark, data_dir)
    name = "metadata_responses"
    out_dir = out_dir or new_work_dir(spark, "metadata-stream")
    archive_df = backfill(
        archive_stream,
        data[name],
        "response_id",
        out_dir,
        _count_micro_batches(data, name, 3),
    )
    return archive_df.select(
        "range_id", "page_name", "source", "response_id", "received_at", "n_records"
    )


def stream_format_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update the counts per term and format as pages arrive."""
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or new_work_dir(spark, "formats")
    return monitors.track_formats(
        data.stream("feed_responses"), data["feeds"], out_dir, rules
    ).caught_up()


def stream_corpus_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track daily corpus growth as text files arrive."""
    text_files_df = DataFolder(spark, data_dir).stream("text_files")
    return monitors.track_volume(
        text_files_df, out_dir or new_work_dir(spark, "growth")
    ).caught_up()


def stream_fetch_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Emit one download request per new Word document in the stream of manifest records."""
    data = DataFolder(spark, data_dir)
    static_tables = {name: data[name] for name in ("feeds", "text_files", "quarantine")}
    listings_df = data["manifest"].select("source", "file_path", "archived_at")
    job = partial(monitors.request_downloads, rules=rules, **static_tables)
    out_dir = out_dir or new_work_dir(spark, "requests")
    return backfill(
        job, listings_df, "archived_at", out_dir, _count_micro_batches(data, "manifest")
    )


def stream_download_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each document's latest download status from the stream of log entries."""
    data = DataFolder(spark, data_dir)
    name = "download_log"
    out_dir = out_dir or new_work_dir(spark, "statuses")
    return backfill(
        monitors.track_downloads,
        data[name],
        "batch_id",
        out_dir,
        _count_micro_batches(data, name),
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the file server's hourly failure rate and download volume."""
    file_responses_df = DataFolder(spark, data_dir).stream("file_responses")
    return monitors.track_health(
        file_responses_df, out_dir or new_work_dir(spark, "health")
    ).caught_up()


def stream_crawl_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the crawl progress and resume link of each cursor range."""
    responses_df = DataFolder(spark, data_dir).stream("feed_responses")
    return monitors.track_crawl(
        responses_df, out_dir or new_work_dir(spark, "cursors")
    ).caught_up()


def stream_fetch_delay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the listing and download streams to measure the latency from listing to successful download."""
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or new_work_dir(spark, "delays")
    return monitors.match_deliveries(
        data.stream("feed_responses"), data.stream("file_responses"), out_dir
    ).caught_up()
