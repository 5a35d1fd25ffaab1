"""Decide which documents to download, skip or retry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from docketry.functions import paths
from docketry.functions.odata import extract_file_path
from docketry.operators.downloads import get_latest_responses
from docketry.operators.keyed import earliest, flag_members, lookup_join
from docketry.operators.manifest import (
    DOCUMENT_KEY,
    filter_with_path,
    filter_word_documents,
)
from docketry.operators.pages import explode_records, valid_pages
from docketry.runtime import with_column_evaluated_once
from docketry.settings import DEFAULT_RULES, Rules

RETRIED_STATUSES = ("blank", "http_error", "error")


def get_extracted_names(text_files: DataFrame) -> DataFrame:
    """Return the documents to skip because they already have a text file, regardless of its content."""
    return text_files.select(
        "source", paths.doc_name_from_text_file("file_name").alias("doc_name")
    )


def get_undecoded_names(download_log: DataFrame) -> DataFrame:
    """Return the documents that are already downloaded but have no decoder yet."""
    return filter_with_path(download_log.filter(col("status") == "no_decoder")).select(
        *DOCUMENT_KEY
    )


def exclude_extracted(documents: DataFrame, text_files: DataFrame) -> DataFrame:
    """Exclude documents that already have a text file in the same source."""
    return documents.join(get_extracted_names(text_files), DOCUMENT_KEY, "left_anti")


def exclude_quarantined(documents: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Exclude documents whose name is quarantined, regardless of source."""
    quarantined_names = quarantine.select("doc_name").distinct()
    return documents.join(quarantined_names, "doc_name", "left_anti").select(
        *documents.columns
    )


def triage_records(
    records: DataFrame,
    text_files: DataFrame,
    quarantine: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``doc_name`` and ``decision``: the first matching skip reason, or ``fetch`` if none applies."""
    with_doc_name = records.withColumn("doc_name", paths.doc_name("file_path"))
    flagged = flag_members(with_doc_name, get_extracted_names(text_files), "_extracted")
    flagged = flag_members(flagged, quarantine.select("doc_name"), "_quarantined")
    decision = (
        when(col("file_path").isNull(), "no_path")
        .when(col("_extracted"), "already_downloaded")
        .when(~paths.is_word_path("file_path", rules), "unsupported_format")
        .when(col("_quarantined"), "corrupted")
        .otherwise("fetch")
    )
    return flagged.select(*with_doc_name.columns, decision.alias("decision"))


def get_pending_downloads(
    manifest: DataFrame,
    text_files: DataFrame,
    quarantine: DataFrame,
    download_log: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the first listing of each Word document that is not extracted, quarantined or awaiting a decoder."""
    listings = filter_word_documents(manifest, rules).select(
        *DOCUMENT_KEY, "page_id", "pos", "file_path", "kind"
    )
    documents = earliest(listings, DOCUMENT_KEY, ["page_id", "pos"])
    candidates = documents.join(
        get_undecoded_names(download_log).distinct(), DOCUMENT_KEY, "left_anti"
    )
    return exclude_quarantined(exclude_extracted(candidates, text_files), quarantine)


def get_pending_retries(
    download_log: DataFrame,
    error_log: DataFrame,
    text_files: DataFrame,
    quarantine: DataFrame,
) -> DataFrame:
    """Return the documents that have a failure in either log and are neither extracted nor quarantined."""
    failed_downloads = download_log.filter(
        col("status").isin(*RETRIED_STATUSES)
    ).select("source", "file_path", "logged_at")
    errors = with_column_evaluated_once(
        error_log, "file_path", extract_file_path(col("doc"))
    ).select(*failed_downloads.columns)
    failures = filter_with_path(failed_downloads.unionByName(errors).distinct())
    documents = failures.groupBy(*DOCUMENT_KEY).agg(
        count("*").alias("n_failures"),
        F.min("logged_at").alias("first_failed_at"),
        F.max("logged_at").alias("last_failed_at"),
        F.max(struct("logged_at", "file_path"))["file_path"].alias("file_path"),
    )
    return exclude_quarantined(exclude_extracted(documents, text_files), quarantine)


def count_page_outcomes(
    responses: DataFrame,
    text_files: DataFrame,
    quarantine: DataFrame,
    file_responses: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count each page's records that got a file server response, were skipped (by reason), or failed."""
    records = explode_records(valid_pages(responses), keep_empty=True).select(
        "response_id", "source", "pos", col("fields")["FilePath"].alias("file_path")
    )
    latest_statuses = get_latest_responses(file_responses).select(
        "file_path", "http_status"
    )
    triaged = lookup_join(
        triage_records(records, text_files, quarantine, rules),
        latest_statuses,
        ["file_path"],
    )
    decision = when(col("pos").isNotNull(), col("decision"))
    has_response = col("http_status").isNotNull()
    return triaged.groupBy("response_id", "source").agg(
        count("pos").alias("n_records"),
        count_if((decision == "fetch") & has_response).alias("n_downloaded"),
        count_if(decision == "already_downloaded").alias("n_already_downloaded"),
        count_if(decision == "unsupported_format").alias("n_unsupported"),
        count_if(decision == "corrupted").alias("n_corrupted"),
        count_if(decision.isin("fetch", "no_path") & ~has_response).alias("n_errors"),
    )
