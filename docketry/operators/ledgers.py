"""Summarize past runs from the download and error logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_substr,
    struct,
)

from docketry.functions.odata import extract_file_path
from docketry.operators.manifest import DOCUMENT_KEY, filter_with_path
from docketry.operators.ordered import with_sessions


def split_into_runs(download_log: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Sessionize each source's downloads with an inactivity gap of ``gap_seconds`` and return one row per run."""
    return (
        with_sessions(download_log.distinct(), ["source"], "logged_at", gap_seconds)
        .groupBy("source", "session_no")
        .agg(
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            count("*").alias("n_entries"),
            count_if(col("status") == "ok").alias("n_ok"),
            count_if(col("status") != "ok").alias("n_failed"),
            count_distinct("file_path").alias("n_paths"),
        )
        .drop("session_no")
    )


def group_errors(error_log: DataFrame) -> DataFrame:
    """Count distinct errors per source and cause, where the cause is the word before the message's first colon."""
    cause = regexp_substr("error", lit(r"\A[A-Za-z]+(?=:)"))
    return (
        error_log.distinct()
        .groupBy("source", coalesce(cause, lit("(other)")).alias("cause"))
        .agg(
            count("*").alias("n_errors"),
            count_distinct(extract_file_path(col("doc"))).alias("n_paths"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )


def download_state(download_log: DataFrame) -> DataFrame:
    """Return each document's latest log entry, first attempt time, and whether any attempt succeeded."""
    latest_entry = F.max(struct("logged_at", "batch_id", "status"))
    per_document = filter_with_path(download_log).groupBy(*DOCUMENT_KEY)
    return per_document.agg(
        latest_entry["status"].alias("last_status"),
        latest_entry["batch_id"].alias("last_batch_id"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
        bool_or(col("status").eqNullSafe("ok")).alias("ever_ok"),
    )
