"""Orchestrate the end-to-end corpus build, from feed responses to reports."""

import logging
from collections.abc import Callable, Mapping
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if

from docketry.jobs.archive import archive_feeds, declared_counts
from docketry.jobs.crawl import PAGES_PER_BATCH, crawl_documents, crawl_pages
from docketry.jobs.ingest import Ingest
from docketry.jobs.reports import report_formats, report_volume
from docketry.operators.downloads import Fetcher
from docketry.operators.extraction import DEFAULT_DECODERS
from docketry.operators.pages import get_configured_sources, filter_by_feed_type
from docketry.runtime import run_concurrently
from docketry.settings import DEFAULT_RULES, Rules
from docketry.sources.corpus import CORPUS_SCHEMAS, Corpus
from docketry.sources.decoders import Decoder
from docketry.sources.live import Client, fetch_record_counts
from docketry.sources.store import publish_table
from docketry.sources.tables import create_empty_df

log = logging.getLogger(__name__)

_JOB_FAILURES = (PySparkException, Py4JJavaError, OSError)


def build_corpus(
    feeds: DataFrame,
    ranges: DataFrame,
    responses: DataFrame,
    metadata_responses: DataFrame,
    fetch: Fetcher,
    out_dir: str,
    state: Mapping[str, DataFrame] | None = None,
    rules: Rules = DEFAULT_RULES,
    decoders: Mapping[str, Decoder] = DEFAULT_DECODERS,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Archive the metadata, ingest the documents, and write reports.

    Returns the corpus size and the number of texts written by this run for each document feed.
    """
    spark = feeds.sparkSession
    corpus = Corpus(spark, f"{out_dir}/corpus", state)
    ingest = Ingest(corpus, feeds, fetch, rules, decoders)

    def archive_metadata(feed_responses: DataFrame) -> DataFrame:
        return archive_feeds(feed_responses, ranges, f"{out_dir}/metadata", starts)

    _, outcome_dfs = run_concurrently(
        spark,
        lambda: run_with_source_isolation(
            archive_metadata,
            metadata_responses,
            feeds,
            "metadata",
            f"{out_dir}/metadata",
        ),
        lambda: run_with_source_isolation(
            ingest.run, responses, feeds, "document", f"{out_dir}/corpus"
        ),
    )
    outcomes = reduce(
        DataFrame.unionByName,
        outcome_dfs,
        create_empty_df(spark, CORPUS_SCHEMAS["outcomes"]),
    )
    written_counts = outcomes.groupBy("source").agg(
        count_if(col("outcome") == "ok").alias("n_written")
    )
    return _write_reports(corpus, feeds, written_counts, out_dir, rules)


def _write_reports(
    corpus: Corpus,
    feeds: DataFrame,
    written_counts: DataFrame,
    out_dir: str,
    rules: Rules,
) -> DataFrame:
    """Write the format and volume reports for the current corpus, and return each feed's size with ``n_written``."""
    pages = corpus.current("pages").select(
        concat_ws("/", "range_id", "page_name").alias("page_id"), "body"
    )
    _, volume = run_concurrently(
        corpus.spark,
        lambda: report_formats(pages, feeds, f"{out_dir}/format_report", rules),
        lambda: report_volume(
            corpus.read("text_files"), feeds, f"{out_dir}/volume_report"
        ),
    )
    sizes = volume.join(written_counts, "source", "left").fillna(0)
    return sizes.select(
        "source", "n_written", "n_files", "n_bytes", "volume_mb", "n_words"
    )


def run_with_source_isolation(
    job: Callable[[DataFrame], DataFrame],
    responses: DataFrame,
    feeds: DataFrame,
    feed_type: str,
    out_dir: str,
) -> list[DataFrame]:
    """Run ``job`` on all feeds of a type together, retrying each feed separately on failure, and return the results.

    Feeds that still fail are written to ``failed_sources``. If every feed fails, the original error is re-raised.
    """
    try:
        return [job(filter_by_feed_type(responses, feeds, feed_type))]
    except _JOB_FAILURES:
        log.exception(
            "The %s feeds failed together, so each is tried alone.", feed_type
        )
        results, failures = [], []
        for (source,) in get_configured_sources(feeds, feed_type).collect():
            try:
                results.append(job(responses.filter(col("source") == source)))
            except _JOB_FAILURES as error:
                log.exception("The feed %s failed.", source)
                failures.append((source, str(error)))
        if not results:
            raise
    publish_table(
        feeds.sparkSession.createDataFrame(failures, "source string, error string"),
        f"{out_dir}/failed_sources",
    )
    return results


def download_feeds(
    feeds: DataFrame,
    ranges: DataFrame,
    client: Client,
    out_dir: str,
    state: Mapping[str, DataFrame] | None = None,
    rules: Rules = DEFAULT_RULES,
    decoders: Mapping[str, Decoder] = DEFAULT_DECODERS,
    pages_per_leg: int = PAGES_PER_BATCH,
) -> DataFrame:
    """Crawl the document ``ranges`` on the live service and ingest the listed documents in batches.

    An interrupted run is resumed. After a completed run, stalled ranges resume from their
    cursors and the others are crawled again from the start. Returns each range's progress.
    """
    corpus = Corpus(feeds.sparkSession, f"{out_dir}/corpus", state)
    ingest = Ingest(
        corpus, feeds, client.download, rules, decoders, client.downloads_per_leg
    )
    return crawl_documents(
        ranges, client.pager(rules), ingest, out_dir, pages_per_leg, again=True
    )


def build_from_service(
    feeds: DataFrame,
    ranges: DataFrame,
    client: Client,
    out_dir: str,
    state: Mapping[str, DataFrame] | None = None,
    rules: Rules = DEFAULT_RULES,
    decoders: Mapping[str, Decoder] = DEFAULT_DECODERS,
    pages_per_leg: int = PAGES_PER_BATCH,
) -> DataFrame:
    """Run :func:`download_feeds`, archive the live metadata feeds, and write the same reports as :func:`build_corpus`."""
    publish_table(
        declared_counts(fetch_record_counts(feeds, client, rules)),
        f"{out_dir}/declared_counts",
    )
    progress = download_feeds(
        feeds, ranges, client, out_dir, state, rules, decoders, pages_per_leg
    )
    progress = publish_table(progress, f"{out_dir}/progress")
    metadata_ranges = filter_by_feed_type(ranges, feeds, "metadata")
    crawl_pages(
        metadata_ranges,
        client.pager(rules),
        f"{out_dir}/metadata",
        pages_per_leg,
        again=True,
    )
    written_counts = progress.groupBy("source").agg(F.sum("n_texts").alias("n_written"))
    return _write_reports(
        Corpus(feeds.sparkSession, f"{out_dir}/corpus", state),
        feeds,
        written_counts,
        out_dir,
        rules,
    )
