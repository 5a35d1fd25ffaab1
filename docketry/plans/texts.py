"""Queries that compute size and word count metrics for the extracted text files."""

from pyspark.sql import DataFrame, SparkSession

from docketry.jobs.documents import load_text_corpus
from docketry.operators import coverage, volume
from docketry.operators.pages import filter_by_feed_type
from docketry.runtime import repartition_if_needed, new_work_dir
from docketry.settings import DEFAULT_RULES, Rules
from docketry.sources.data_folder import DataFolder


def text_corpus_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the text directories into one table and return each file's size, word count and state."""
    return load_text_corpus(
        repartition_if_needed(DataFolder(spark, data_dir)["text_files"]),
        out_dir or new_work_dir(spark, "texts"),
    )


def running_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative byte and word counts per document feed, with a progress marker every 5,000 files."""
    data = DataFolder(spark, data_dir)
    return volume.cumulative_volume(
        volume.measure_files(filter_by_feed_type(data.text_store(), data["feeds"]))
    )


def volume_without_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per document feed with and without control-character-only tokens, such as table cell markers."""
    data = DataFolder(spark, data_dir)
    text_files_df = filter_by_feed_type(
        repartition_if_needed(data["text_files"]), data["feeds"]
    )
    return volume.fill_missing_feeds(
        volume.control_mark_summary(text_files_df), data["feeds"]
    )


def largest_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's top 20 text files by word count, with their share of the source's total."""
    return volume.longest_texts(
        volume.measure_files(DataFolder(spark, data_dir).text_store())
    )


def volume_per_term(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return file, byte and word counts per source and parliamentary term."""
    data = DataFolder(spark, data_dir)
    return coverage.volume_by_term(
        volume.measure_files(data.text_store()), data["manifest"], rules
    )
