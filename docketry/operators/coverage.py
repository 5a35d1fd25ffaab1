"""Compare the manifest, logs and text store to find extracted, missing and stale texts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    left,
    length,
    lit,
    struct,
    when,
)

from docketry.functions import paths
from docketry.operators.keyed import flag_members, latest_per_key
from docketry.operators.manifest import (
    ARCHIVE_ORDER,
    DOCUMENT_KEY,
    RECORD_KEY,
    with_page_term,
    filter_with_path,
    filter_word_documents,
)
from docketry.operators.triage import get_undecoded_names
from docketry.operators.volume import FILE_KEY, totals
from docketry.settings import DEFAULT_RULES, TEXT_SUFFIX, UNKNOWN_TERM, Rules

_STATES = ("extracted", "quarantined", "pending")


def get_stored_texts(text_files: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the documents that have a text file named exactly ``<doc_name>.txt``."""
    file_name = col("file_name")
    doc_name = left(file_name, length(file_name) - len(TEXT_SUFFIX)).alias("doc_name")
    return text_files.filter(file_name.endswith(TEXT_SUFFIX)).select(
        "source", doc_name, *extra_cols
    )


def find_name_collisions(
    manifest: DataFrame, text_files: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find document names that map to more than one Word file path within a source."""
    collisions = (
        filter_word_documents(manifest, rules)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            count_distinct("file_path").alias("n_paths"),
            count_distinct("record_id").alias("n_records"),
            F.min("file_path").alias("first_path"),
        )
        .filter(col("n_paths") > 1)
    )
    return flag_members(collisions, get_stored_texts(text_files), "has_text")


def catalog(
    manifest: DataFrame,
    download_log: DataFrame,
    file_metrics: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per Word document with its latest record, last download status and text size."""
    listings = filter_word_documents(manifest, rules).select(
        *DOCUMENT_KEY, "record_id", "owner_id", "title", *ARCHIVE_ORDER
    )
    last_status = F.max(struct("logged_at", "status"))["status"].alias("last_status")
    return (
        latest_per_key(listings, DOCUMENT_KEY, ARCHIVE_ORDER)
        .drop(*ARCHIVE_ORDER)
        .join(
            filter_with_path(download_log).groupBy(*DOCUMENT_KEY).agg(last_status),
            DOCUMENT_KEY,
            "left",
        )
        .join(
            get_stored_texts(file_metrics, "n_bytes", "n_words"), DOCUMENT_KEY, "left"
        )
    )


def _get_document_states(
    manifest: DataFrame,
    text_files: DataFrame,
    quarantine: DataFrame,
    rules: Rules,
    copies: DataFrame | None = None,
) -> DataFrame:
    """Return the ``state`` of each listed Word document per term: ``extracted``, ``quarantined`` or ``pending``."""
    listings = with_page_term(
        filter_word_documents(manifest, rules), manifest, rules, copies
    )
    documents = listings.select(*DOCUMENT_KEY, "term").distinct()
    documents = flag_members(documents, get_stored_texts(text_files), "extracted")
    documents = flag_members(documents, quarantine.select("doc_name"), "quarantined")
    state = (
        when(col("extracted"), "extracted")
        .when(col("quarantined"), "quarantined")
        .otherwise("pending")
    )
    return documents.select(*DOCUMENT_KEY, "term", state.alias("state"))


def _count_by_value(column: str, *values: str) -> list[Column]:
    return [count_if(col(column) == value).alias(f"n_{value}") for value in values]


def coverage_per_term(
    manifest: DataFrame,
    text_files: DataFrame,
    quarantine: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the manifest's extracted, quarantined and pending Word documents per source and term."""
    per_term = _get_document_states(manifest, text_files, quarantine, rules).groupBy(
        "source", "term"
    )
    counts = per_term.agg(
        count("*").alias("n_documents"), *_count_by_value("state", *_STATES)
    )
    return counts.withColumn("coverage", col("n_extracted") / col("n_documents"))


def backlog_per_term(
    manifest: DataFrame,
    state_tables: Mapping[str, DataFrame],
    retries: DataFrame,
    rules: Rules = DEFAULT_RULES,
    copies: DataFrame | None = None,
) -> DataFrame:
    """Return the :func:`coverage_per_term` counts with pending documents broken down by reason.

    See :func:`with_page_term` for ``copies``.
    """
    documents = _get_document_states(
        manifest, state_tables["text_files"], state_tables["quarantine"], rules, copies
    )
    documents = flag_members(
        documents, get_undecoded_names(state_tables["download_log"]), "undecoded"
    )
    documents = flag_members(documents, retries.select(*DOCUMENT_KEY), "failed")
    reason = (
        when(col("undecoded"), "awaiting_decoder")
        .when(col("failed"), "retry")
        .otherwise("other")
    )
    per_term = documents.withColumn(
        "reason", when(col("state") == "pending", reason)
    ).groupBy("source", "term")
    reason_counts = _count_by_value("reason", "awaiting_decoder", "retry", "other")
    return per_term.agg(
        count("*").alias("n_documents"),
        *_count_by_value("state", *_STATES),
        *reason_counts,
    )


def get_latest_listings(
    manifest: DataFrame, *extra_cols: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``term`` and ``extra_cols`` of the latest listing for each expected text file."""
    file_name = paths.text_file_name("doc_name").alias("file_name")
    listings = filter_with_path(manifest).select(
        "source", file_name, *ARCHIVE_ORDER, *extra_cols
    )
    return with_page_term(
        latest_per_key(listings, FILE_KEY, ARCHIVE_ORDER), manifest, rules
    ).select(*FILE_KEY, *extra_cols, "term")


def volume_by_term(
    file_metrics: DataFrame, manifest: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count files, bytes and words per source and term. A file uses its latest listing's term, or -1 if unknown."""
    files = file_metrics.join(
        get_latest_listings(manifest, rules=rules), FILE_KEY, "left"
    ).fillna(UNKNOWN_TERM, ["term"])
    return files.groupBy("source", "term").agg(*totals()).drop("n_unreadable")


def reconcile(
    text_files: DataFrame,
    download_log: DataFrame,
    manifest: DataFrame,
    quarantine: DataFrame,
) -> DataFrame:
    """Return one ``finding`` row per mismatch between the text store and the download log, manifest or quarantine."""
    log_label = when(col("status") == "ok", "ok").otherwise("log")
    labeled_dfs = [
        get_stored_texts(text_files).withColumn("seen", lit("text")),
        filter_with_path(download_log).select(*DOCUMENT_KEY, log_label.alias("seen")),
        filter_with_path(manifest).select(*DOCUMENT_KEY, lit("manifest").alias("seen")),
    ]
    seen_in = col("seen")
    has_text = col("has_text")
    documents = (
        reduce(DataFrame.unionByName, labeled_dfs)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            bool_or(seen_in == "text").alias("has_text"),
            bool_or(seen_in == "ok").alias("succeeded"),
            bool_or(seen_in.isin("ok", "log")).alias("logged"),
            bool_or(seen_in == "manifest").alias("listed"),
        )
        .filter(has_text | col("succeeded"))
    )
    findings = array(
        when(~has_text, "text_missing"),
        when(has_text & ~col("logged"), "not_logged"),
        when(has_text & ~col("listed"), "not_listed"),
        when(has_text & col("quarantined"), "quarantined_with_text"),
    )
    unexpected_files = text_files.filter(~col("file_name").endswith(TEXT_SUFFIX))
    return (
        flag_members(documents, quarantine.select("doc_name"), "quarantined")
        .select(*DOCUMENT_KEY, explode(array_compact(findings)).alias("finding"))
        .union(unexpected_files.select(*FILE_KEY, lit("stray_file")))
    )


def find_stale_texts(
    text_files: DataFrame, listings: DataFrame, *extra_cols: str
) -> DataFrame:
    """Find texts older than their latest listing, and include that listing's timestamp, path and ``extra_cols``."""
    latest_changes = (
        filter_with_path(listings.filter(col("updated_at").isNotNull()))
        .groupBy("source", paths.text_file_name("doc_name").alias("file_name"))
        .agg(F.max(struct("updated_at", "file_path", *extra_cols)).alias("change"))
    )
    stale_texts = text_files.join(latest_changes, FILE_KEY).filter(
        col("change.updated_at") > col("modified_at")
    )
    return stale_texts.select(*FILE_KEY, "modified_at", "change.*")


def review_quarantine(
    quarantine: DataFrame,
    manifest: DataFrame,
    text_files: DataFrame,
    word_contents: DataFrame,
) -> DataFrame:
    """Assign each quarantined name a ``verdict``: ``has_text``, ``opens`` or ``unlisted`` to release it, else ``keep``."""
    listing_counts = (
        filter_with_path(manifest)
        .select("doc_name", *RECORD_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(count_distinct("record_id").alias("n_records"))
        .groupBy("doc_name")
        .agg(F.sum("n_records").alias("n_records"), count("*").alias("n_sources"))
    )
    names = (
        quarantine.dropna(subset="doc_name")
        .groupBy("doc_name")
        .agg(count("*").alias("n_entries"))
    )
    names = names.join(listing_counts, "doc_name", "left").fillna(0)
    names = flag_members(
        names, get_stored_texts(text_files).select("doc_name"), "has_text"
    )
    names = flag_members(
        names, word_contents.filter(col("body").isNotNull()).select("doc_name"), "opens"
    )
    verdict = (
        when(col("has_text"), "has_text")
        .when(col("opens"), "opens")
        .when(col("n_records") == 0, "unlisted")
        .otherwise("keep")
    )
    return names.select(
        "doc_name", "n_entries", "n_records", "n_sources", verdict.alias("verdict")
    )
