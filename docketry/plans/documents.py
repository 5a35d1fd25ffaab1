"""Queries for document triage, download and text extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from docketry.functions.text import byte_count, word_count
from docketry.jobs import documents
from docketry.operators import downloads, extraction, triage
from docketry.operators.pages import filter_by_feed_type
from docketry.runtime import new_work_dir
from docketry.settings import DEFAULT_RULES, Rules
from docketry.sources.data_folder import DataFolder
from docketry.sources.decoders import Decoder, LegacyDecoder
from docketry.sources.store import publish_table


def triage_documents(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Mark each manifest record for download or label it with a skip reason."""
    data = DataFolder(spark, data_dir)
    records = (
        data["manifest"].select("source", "page_id", "pos", "file_path").distinct()
    )
    return triage.triage_records(
        records, data["text_files"], data["quarantine"], rules
    ).drop("file_path")


def fetch_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the deduplicated queue of Word documents pending download."""
    data = DataFolder(spark, data_dir)
    listings = filter_by_feed_type(data["manifest"], data["feeds"])
    queue = triage.get_pending_downloads(
        listings, data["text_files"], data["quarantine"], data["download_log"], rules
    )
    return publish_table(
        queue.drop("kind"),
        out_dir or new_work_dir(spark, "fetch-queue"),
        per_source=True,
    )


def page_outcomes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each page's records by outcome: downloaded, already downloaded, unsupported, corrupted or failed."""
    data = DataFolder(spark, data_dir)
    responses = filter_by_feed_type(data["feed_responses"], data["feeds"])
    return triage.count_page_outcomes(
        responses, data["text_files"], data["quarantine"], data["file_responses"], rules
    )


def fetch_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store one copy of each downloaded document and summarize the attempts, including failed downloads."""
    return documents.store_originals(
        DataFolder(spark, data_dir)["file_responses"],
        out_dir or new_work_dir(spark, "fetch"),
    )


def docx_text_extraction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract text from every downloaded DOCX file, including tables and text boxes."""
    responses = downloads.as_downloads(DataFolder(spark, data_dir)["file_responses"])
    results = documents.extract_downloaded_texts(
        responses, extraction.DEFAULT_DECODERS, out_dir or new_work_dir(spark, "docx")
    )
    return results.select("fetch_id", "status", "text", "n_boxes")


def legacy_doc_extraction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Extract text from every downloaded ``.doc`` file. Binary files use ``decoder``; renamed DOCX files do not."""
    responses = downloads.as_downloads(DataFolder(spark, data_dir)["file_responses"])
    results = documents.extract_downloaded_texts(
        responses,
        {"doc": LegacyDecoder(decoder)},
        out_dir or new_work_dir(spark, "doc"),
    )
    return results.select(
        "fetch_id",
        "source",
        "doc_name",
        "signature",
        "status",
        "text",
        "n_boxes",
        "n_words",
        "error",
    )


def route_failures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each download a status and route it to the text store, quarantine or error log."""
    responses = DataFolder(spark, data_dir)["file_responses"]
    return documents.route_downloads(
        responses, out_dir or new_work_dir(spark, "routes")
    )


def file_signature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the signatures (magic bytes) of downloaded files against their extensions."""
    return downloads.audit_signatures(DataFolder(spark, data_dir)["file_responses"])


def merge_text_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the body and text boxes of each editor-decoded document, dropping blank boxes and documents."""
    texts = extraction.extract_editor_texts(
        DataFolder(spark, data_dir)["word_contents"]
    )
    return texts.select(
        "open_id",
        "source",
        "doc_name",
        "text",
        "n_boxes",
        word_count(col("text")).alias("n_words"),
    )


def text_folder_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each editor-decoded document's latest text as a separate UTF-8 file in its source's folder."""
    files = extraction.get_latest_editor_files(
        DataFolder(spark, data_dir)["word_contents"]
    )
    return documents.export_and_verify_texts(
        files, out_dir or new_work_dir(spark, "text-folders")
    )


def original_folder_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each document's latest successful download as a separate file in its source's folder."""
    responses = DataFolder(spark, data_dir)["file_responses"]
    originals = downloads.get_files_to_store(
        responses, downloads.summarize_attempts(responses)
    )
    return documents.export_and_verify_originals(
        originals, out_dir or new_work_dir(spark, "original-folders")
    )


def legacy_text_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the text store with editor-decoded texts without overwriting existing files."""
    data = DataFolder(spark, data_dir)
    store = documents.text_store(spark, out_dir or new_work_dir(spark, "backfill"))
    store.seed(data["text_files"].withColumn("open_id", lit(None).cast("bigint")))
    documents.backfill_texts(store, data["word_contents"])
    return store.read().select(
        "source", "file_name", byte_count("content").alias("n_bytes"), "open_id"
    )
