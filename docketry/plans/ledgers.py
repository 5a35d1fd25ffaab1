"""Queries that maintain and analyze the download log, error log and quarantine tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from docketry.jobs import ledgers
from docketry.operators.coverage import review_quarantine
from docketry.operators.ledgers import group_errors, split_into_runs
from docketry.operators.triage import get_pending_retries
from docketry.runtime import new_work_dir
from docketry.sources.data_folder import DataFolder
from docketry.sources.store import publish_table


def download_log_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the rows of the download CSV files to the stored log."""
    data = DataFolder(spark, data_dir)
    log = ledgers.Ledger(
        spark,
        out_dir or new_work_dir(spark, "ledgers"),
        "download_log",
        data["download_log"],
    )
    ledgers.append_downloads(log, data["ledger_files"])
    return log.read()


def download_log_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the download log as CSV per source, newest entry first, for consumers without Spark."""
    return ledgers.export_log(
        DataFolder(spark, data_dir)["download_log"],
        out_dir or new_work_dir(spark, "log-csv"),
    )


def error_log_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the rows of the error CSV files to the stored log."""
    data = DataFolder(spark, data_dir)
    log = ledgers.Ledger(
        spark, out_dir or new_work_dir(spark, "ledgers"), "error_log", data["error_log"]
    )
    ledgers.append_errors(log, data["ledger_files"])
    return log.read()


def quarantine_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine documents that failed to open, and count existing and new entries per document name."""
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or new_work_dir(spark, "ledgers")
    quarantine = ledgers.Ledger(spark, out_dir, "quarantine", data["quarantine"])
    ledgers.append_quarantined(quarantine, data["ledger_files"], data["word_contents"])
    entries_df = quarantine.read().dropna(subset="doc_name")
    ledgers.export_quarantine(entries_df, f"{out_dir}/quarantine_csv")
    is_new = col("is_new")
    return entries_df.groupBy("doc_name").agg(
        count_if(~is_new).alias("n_old"), count_if(is_new).alias("n_new")
    )


def quarantine_review(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Identify quarantined documents that can be released, and write a compacted quarantine table without them."""
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or new_work_dir(spark, "quarantine")
    verdicts_df = review_quarantine(
        data["quarantine"], data["manifest"], data["text_files"], data["word_contents"]
    )
    verdicts_df = publish_table(verdicts_df, f"{out_dir}/verdicts")
    publish_table(
        verdicts_df.filter(col("verdict") == "keep").select("doc_name"),
        f"{out_dir}/compacted",
    )
    return verdicts_df


def retry_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the queue of failed documents that are eligible for retry."""
    data = DataFolder(spark, data_dir)
    retries_df = get_pending_retries(
        data["download_log"], data["error_log"], data["text_files"], data["quarantine"]
    )
    return publish_table(retries_df, out_dir or new_work_dir(spark, "retry-queue"))


def download_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the download log into runs using a 30-minute inactivity gap, and summarize each run."""
    return split_into_runs(DataFolder(spark, data_dir)["download_log"])


def error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged errors and affected documents per source and cause."""
    return group_errors(DataFolder(spark, data_dir)["error_log"])
