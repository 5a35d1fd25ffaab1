"""Queries for approximate statistics and model predictions."""

from pyspark.sql import DataFrame, SparkSession

from docketry.jobs import models
from docketry.operators import estimates
from docketry.operators.pages import filter_by_feed_type
from docketry.operators.triage import get_pending_downloads
from docketry.operators.volume import measure_files
from docketry.runtime import new_work_dir
from docketry.settings import DEFAULT_RULES, Rules
from docketry.sources.data_folder import DataFolder
from docketry.sources.store import publish_table


def approx_distinct_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a sketch of manifest paths per source and day, and estimate distinct file counts from the sketches."""
    sketches = estimates.daily_path_sketches(DataFolder(spark, data_dir)["manifest"])
    return estimates.distinct_paths_to_date(
        publish_table(sketches, out_dir or new_work_dir(spark, "sketches"))
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each source's text lengths, in words and in bytes."""
    return estimates.length_quantiles(
        measure_files(DataFolder(spark, data_dir).text_store())
    )


def approx_heavy_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 bills, sessions or committees by record count for each source."""
    return estimates.top_owners(DataFolder(spark, data_dir)["manifest"])


def sampled_word_estimate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each source's word count from a 10% sample of its files, and write the list of sampled files."""
    data = DataFolder(spark, data_dir)
    sample = publish_table(
        estimates.sample_files(data.text_sizes()),
        out_dir or new_work_dir(spark, "sample"),
    )
    return estimates.estimate_words(data["text_files"], sample)


def term_imputation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Impute the parliamentary term for records whose file path does not contain one."""
    return models.impute_terms(
        DataFolder(spark, data_dir)["manifest"],
        out_dir or new_work_dir(spark, "terms"),
        rules,
    )


def download_failure_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict which downloads will yield no text, so the others can be prioritized."""
    download_log = DataFolder(spark, data_dir)["download_log"]
    return models.predict_failures(
        download_log, out_dir or new_work_dir(spark, "failures"), rules
    )


def rated_fetch_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score each pending download's failure probability with a model trained on the download log."""
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or new_work_dir(spark, "failures")
    models.predict_failures(data["download_log"], out_dir, rules)
    listings = filter_by_feed_type(data["manifest"], data["feeds"])
    queue = get_pending_downloads(
        listings, data["text_files"], data["quarantine"], data["download_log"], rules
    )
    return models.score_downloads(queue, out_dir, rules).select(
        "source", "doc_name", "kind", "file_path", "p_fail"
    )


def backlog_size_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the text size of documents pending extraction, for storage capacity planning."""
    data = DataFolder(spark, data_dir)
    return models.predict_sizes(
        data["manifest"],
        data["text_files"],
        out_dir or new_work_dir(spark, "sizes"),
        rules,
    )
