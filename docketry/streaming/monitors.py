"""Streaming aggregates and queues that are updated while a crawl runs.

Rows can arrive days late and must not be dropped, so no watermarks are used. State holds keys,
digests and counters, never response bodies or document text.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from docketry.operators.downloads import delivery_delays, hourly_health
from docketry.operators.keyed import deduplicate_stream
from docketry.operators.ledgers import download_state
from docketry.operators.manifest import (
    DOCUMENT_KEY,
    FORMAT_GROUP_KEY,
    filter_word_documents,
)
from docketry.operators.pages import (
    crawl_progress,
    filter_by_feed_type,
    records_with_page_term,
    valid_pages,
)
from docketry.operators.records import FILE_PATH, parse_typed_records
from docketry.operators.triage import exclude_extracted, exclude_quarantined
from docketry.operators.volume import measure_files, volume_per_day
from docketry.settings import DEFAULT_RULES, Rules
from docketry.streaming.sinks import StreamJob, append_stream, upsert_stream


def track_formats(
    responses: DataFrame, feeds: DataFrame, out_dir: str, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Count records per source, term and format, deduplicating replayed records."""
    records = records_with_page_term(
        valid_pages(filter_by_feed_type(responses, feeds)), rules
    ).dropna(subset="file_path")
    grouped = deduplicate_stream(records.select(*FORMAT_GROUP_KEY, "digest")).groupBy(
        *FORMAT_GROUP_KEY
    )
    return upsert_stream(
        grouped.agg(count("*").alias("n_files")), FORMAT_GROUP_KEY, out_dir
    )


def track_volume(text_files: DataFrame, out_dir: str) -> StreamJob:
    """Aggregate the volume of incoming text files per source and day."""
    return upsert_stream(
        volume_per_day(measure_files(text_files)), ["source", "day_start"], out_dir
    )


def track_downloads(download_log: DataFrame, out_dir: str) -> StreamJob:
    """Track each document's latest status. A late-arriving entry does not overwrite a newer one."""
    return upsert_stream(download_state(download_log), DOCUMENT_KEY, out_dir)


def track_health(file_responses: DataFrame, out_dir: str) -> StreamJob:
    """Track the file server's failure rate and downloaded bytes per source and hour."""
    return upsert_stream(
        hourly_health(file_responses), ["source", "hour_start"], out_dir
    )


def track_crawl(responses: DataFrame, out_dir: str) -> StreamJob:
    """Track each range's progress and resume link."""
    return upsert_stream(crawl_progress(responses), ["range_id"], out_dir)


def request_downloads(
    listings: DataFrame,
    feeds: DataFrame,
    text_files: DataFrame,
    quarantine: DataFrame,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Queue each listed Word document once, unless it is already extracted or quarantined."""
    documents = deduplicate_stream(
        filter_word_documents(filter_by_feed_type(listings, feeds), rules).select(
            *DOCUMENT_KEY
        )
    )
    return append_stream(
        exclude_quarantined(exclude_extracted(documents, text_files), quarantine),
        out_dir,
    )


def match_deliveries(
    responses: DataFrame, file_responses: DataFrame, out_dir: str
) -> StreamJob:
    """Join listed records to the downloads that follow within an hour, regardless of arrival order."""
    return append_stream(
        delivery_delays(parse_typed_records(responses, [FILE_PATH]), file_responses),
        out_dir,
    )
