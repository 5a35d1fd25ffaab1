"""End-to-end jobs for ingestion, metadata archiving and reporting."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from docketry.jobs.archive import archive_feeds
from docketry.jobs.backfill import backfill_from_originals
from docketry.jobs.build import build_corpus
from docketry.jobs.compaction import compact_corpus
from docketry.jobs.crawl import PAGES_PER_BATCH, crawl_documents
from docketry.jobs.documents import publish_annotated
from docketry.jobs.field_log import export_field_log, read_field_log
from docketry.jobs.ingest import (
    Ingest,
    archive_responses,
    decode_stored,
    ingest,
    store_downloads,
)
from docketry.jobs.refresh import refresh_texts
from docketry.jobs.reports import (
    archive_as_json_lines,
    report_archive_folder,
    report_backlog,
    report_volume,
)
from docketry.operators.chains import recorded_pager
from docketry.operators.downloads import as_deliveries, recorded_fetcher
from docketry.operators.manifest import deduplicate_manifest
from docketry.operators.ordered import split_into_chunks
from docketry.operators.owners import build_owner_table
from docketry.operators.pages import filter_by_feed_type
from docketry.operators.records import union_listings, explode_logged_fields
from docketry.runtime import repartition_if_needed, new_work_dir
from docketry.settings import DEFAULT_RULES, Rules
from docketry.sources.corpus import Corpus
from docketry.sources.data_folder import DataFolder
from docketry.sources.decoders import Decoder, LegacyDecoder


def corpus_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally ingest the recorded crawl on top of existing state and return each record's outcome."""
    data = DataFolder(spark, data_dir)
    fetch = recorded_fetcher(data["file_responses"])
    out_dir = out_dir or new_work_dir(spark, "corpus")
    return ingest(
        data["feed_responses"], data["feeds"], out_dir, fetch, data.state(), rules
    )


def corpus_ingest_rerun(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest the same crawl twice and count outcomes per run. The rerun skips completed work and retries failures."""
    out_dir = out_dir or new_work_dir(spark, "corpus")
    first, second = (
        corpus_ingest(spark, data_dir, out_dir, rules).withColumn("run", lit(run))
        for run in (1, 2)
    )
    return (
        first.unionByName(second)
        .groupBy("run", "source", "outcome")
        .agg(F.count("*").alias("n_records"))
    )


def stored_original_decoding(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Ingest the crawl, then decode the ``.doc`` originals it stored undecoded, without downloading them again."""
    out_dir = out_dir or new_work_dir(spark, "corpus")
    corpus_ingest(spark, data_dir, out_dir)
    corpus = Corpus(spark, out_dir, DataFolder(spark, data_dir).state())
    entries = decode_stored(corpus, {"doc": LegacyDecoder(decoder)})
    return entries.select("source", "doc_name", "status", "n_words")


def stored_originals_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing texts from originals stored by previous runs, including binary ``.doc`` files."""
    data = DataFolder(spark, data_dir)
    initial_state = data.state() | {
        "originals": as_deliveries(data["stored_originals"])
    }
    return backfill_from_originals(
        Corpus(spark, out_dir or new_work_dir(spark, "corpus"), initial_state)
    )


def resumable_crawl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Crawl every recorded document range, stopping after two pages each and resuming from the saved cursors."""
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or new_work_dir(spark, "crawl")
    corpus = Corpus(spark, f"{out_dir}/corpus", data.state())
    job = Ingest(corpus, data["feeds"], recorded_fetcher(data["file_responses"]), rules)
    ranges = data["feed_ranges"].drop("resume_link")
    pager = recorded_pager(data["feed_responses"])
    crawl_documents(ranges, pager, job, out_dir, pages_per_leg=[2])
    # Recorded pages are served in parallel, so the batch size can grow and the longest chain needs only a few batches.
    return crawl_documents(
        ranges,
        pager,
        job,
        out_dir,
        (PAGES_PER_BATCH * 8**batch_index for batch_index in count()),
    )


def crawled_corpus_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest the crawl into a corpus seeded from the existing tables, and report completed and pending work."""
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or new_work_dir(spark, "backlog")
    corpus = Corpus(
        spark,
        f"{out_dir}/corpus",
        data.state() | {"manifest": deduplicate_manifest(data["manifest"])},
    )
    corpus.adopt()
    Ingest(corpus, data["feeds"], recorded_fetcher(data["file_responses"]), rules).run(
        data["feed_responses"]
    )
    return report_backlog(spark, f"{out_dir}/corpus", f"{out_dir}/reports", rules)


def download_log_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest the crawl and return every field of each attempted record from the download log."""
    out_dir = out_dir or new_work_dir(spark, "corpus")
    corpus_ingest(spark, data_dir, out_dir, rules)
    return explode_logged_fields(Corpus(spark, out_dir).read("download_log"))


def download_log_field_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest the crawl and merge its downloads with previous logs into CSV, with one column per record field."""
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or new_work_dir(spark, "field-log")
    corpus = Corpus(spark, f"{out_dir}/corpus", data.state())
    # Always run as the first load, so a rerun exports the same entries instead of retrying failed documents.
    Ingest(
        corpus, data["feeds"], recorded_fetcher(data["file_responses"]), rules
    ).apply(data["feed_responses"], 0, 0)
    export_field_log(corpus, out_dir, data["ledger_files"])
    return read_field_log(spark, out_dir)


def corpus_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load pages, downloads and refreshed texts into a corpus, compact it, and return table statistics."""
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or new_work_dir(spark, "corpus")
    corpus = Corpus(
        spark,
        out_dir,
        data.state() | {"originals": as_deliveries(data["stored_originals"])},
    )
    corpus.adopt()
    for responses in split_into_chunks(data["feed_responses"], "response_id", 2):
        archive_responses(corpus, responses)
    store_downloads(corpus, data["file_responses"])
    listings = union_listings(data["manifest"], data["feed_responses"])
    refresh_texts(corpus, listings, recorded_fetcher(data["file_responses"]), rules)
    return compact_corpus(spark, out_dir)


def stale_text_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Re-download documents whose record changed after extraction. A failed attempt keeps the existing text."""
    data = DataFolder(spark, data_dir)
    corpus = Corpus(spark, out_dir or new_work_dir(spark, "corpus"), data.state())
    listings = union_listings(data["manifest"], data["feed_responses"])
    return refresh_texts(
        corpus, listings, recorded_fetcher(data["file_responses"]), rules
    )


def annotated_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish a table of readable texts enriched with their record, parliamentary term and session or committee."""
    data = DataFolder(spark, data_dir)
    text_files = filter_by_feed_type(data["text_files"], data["feeds"])
    owners = build_owner_table(data["metadata_responses"])
    return publish_annotated(
        text_files,
        data["manifest"],
        owners,
        out_dir or new_work_dir(spark, "annotated"),
        rules,
    )


def metadata_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive every metadata feed page reachable through pagination links."""
    data = DataFolder(spark, data_dir)
    archive = archive_feeds(
        data["metadata_responses"],
        data["feed_ranges"],
        out_dir or new_work_dir(spark, "metadata"),
    )
    return archive.select("range_id", "page_name", "source", "response_id", "n_records")


def format_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Archive the responses as JSON Lines, then use the archive to write one CSV of term and format counts per source."""
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or new_work_dir(spark, "format-report")
    archive_dir = archive_as_json_lines(
        repartition_if_needed(data["feed_responses"]), f"{out_dir}/json"
    )
    return report_archive_folder(
        archive_dir, data["feeds"], out_dir, rules, json_lines=True
    )


def volume_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the file count, total size and word count of each document feed's texts."""
    data = DataFolder(spark, data_dir)
    return report_volume(
        data.text_store(),
        data["feeds"],
        out_dir or new_work_dir(spark, "volume-report"),
    )


def corpus_build_and_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run metadata archiving, ingestion and both reports, and return the size of the resulting corpus."""
    data = DataFolder(spark, data_dir)
    return build_corpus(
        data["feeds"],
        data["feed_ranges"],
        data["feed_responses"],
        data["metadata_responses"],
        recorded_fetcher(data["file_responses"]),
        out_dir or new_work_dir(spark, "build"),
        data.state(),
        rules,
    )
