"""File, byte and word counts for the text store. Metrics are computed at scan time, so content is never shuffled."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    lit,
    sha2,
    when,
    zeroifnull,
)

from docketry.functions import paths, text
from docketry.functions.values import DAY_SECONDS, period_start
from docketry.operators.keyed import top_per_key
from docketry.operators.ordered import with_running_totals
from docketry.operators.pages import get_configured_sources
from docketry.runtime import materialize

FILE_KEY = ["source", "file_name"]


def measure_files(text_files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``n_bytes``, ``n_words`` and ``readable``. Invalid UTF-8 counts as zero words.

    Files with precomputed metrics, such as corpus files, keep them and their content is not read.
    """
    return _fill_missing_stats(text_files, _with_text_metrics).drop("content")


def with_file_stats(text_files: DataFrame) -> DataFrame:
    """Add the :func:`measure_files` columns and ``sha256`` to files that lack them, keeping ``content``."""
    digest = sha2("content", 256)
    return _fill_missing_stats(
        text_files, lambda files: _with_text_metrics(files).withColumn("sha256", digest)
    )


def _fill_missing_stats(
    files: DataFrame, add_stats: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``add_stats`` to the files that have no stats yet.

    Only the scan for those files reads ``content``, and Parquet null-count statistics let it skip the others.
    """
    if "readable" not in files.columns:
        return add_stats(files)
    needs_stats = col("readable").isNull()
    return files.filter(~needs_stats).unionByName(
        add_stats(files.filter(needs_stats)), allowMissingColumns=True
    )


def _with_text_metrics(text_files: DataFrame) -> DataFrame:
    with_counts = text_files.withColumns(
        {
            "n_bytes": text.byte_count("content"),
            "_words": text.word_count(text.utf8_text(col("content"))),
        }
    )
    metrics = {"n_words": zeroifnull("_words"), "readable": col("_words").isNotNull()}
    return with_counts.withColumns(metrics).drop("_words")


def describe_files(text_files: DataFrame) -> DataFrame:
    """Return each file's document name, size, word count and state: ``empty``, ``invalid_utf8``, ``blank`` or ``ok``."""
    state = (
        when(col("n_bytes") == 0, "empty")
        .when(~col("readable"), "invalid_utf8")
        .when(col("n_words") == 0, "blank")
        .otherwise("ok")
    )
    return measure_files(text_files).select(
        *FILE_KEY,
        paths.doc_name_from_text_file("file_name").alias("doc_name"),
        state.alias("state"),
        "n_bytes",
        when(col("readable"), col("n_words")).alias("n_words"),
    )


def decode_texts(text_files: DataFrame) -> DataFrame:
    """Return the decoded ``text`` of each file that is valid UTF-8 and contains at least one word."""
    texts = text_files.select(
        *FILE_KEY,
        paths.doc_name_from_text_file("file_name").alias("doc_name"),
        text.utf8_text(col("content")).alias("text"),
    )
    return texts.filter(text.has_word(col("text")))


def totals() -> list[Column]:
    """Return the aggregate expressions that summarize file metrics."""
    return [
        count("*").alias("n_files"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("n_words").alias("n_words"),
        count_if(~col("readable")).alias("n_unreadable"),
    ]


def fill_missing_feeds(per_source: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return one row per document feed, zero-filling feeds missing from ``per_source``."""
    return get_configured_sources(feeds).join(per_source, "source", "left").fillna(0)


def volume_per_source(file_metrics: DataFrame, feeds: DataFrame) -> DataFrame:
    """Aggregate files, bytes, whole MiB, words and unreadable files per document feed."""
    volume_mb = text.whole_mebibytes(col("n_bytes")).alias("volume_mb")
    per_feed = fill_missing_feeds(file_metrics.groupBy("source").agg(*totals()), feeds)
    return per_feed.select(
        "source", "n_files", "n_bytes", volume_mb, "n_words", "n_unreadable"
    )


def volume_per_day(file_metrics: DataFrame) -> DataFrame:
    """Aggregate files, bytes and words per source and UTC day."""
    return file_metrics.groupBy(
        "source", period_start(col("modified_at"), DAY_SECONDS).alias("day_start")
    ).agg(*totals())


def cumulative_volume(
    file_metrics: DataFrame, progress_interval: int = 5000
) -> DataFrame:
    """Compute running byte and word totals per source, ordered by file name.

    Flags a progress point every ``progress_interval`` files.
    """
    sizes = materialize(file_metrics.select(*FILE_KEY, "n_bytes", "n_words"), "sizes")
    running_totals = with_running_totals(
        sizes,
        ["source"],
        ["file_name"],
        n_files=lit(1),
        cum_bytes=col("n_bytes"),
        cum_words=col("n_words"),
    )
    index = col("n_files") - 1
    return running_totals.select(
        *FILE_KEY,
        index.alias("file_index"),
        "cum_bytes",
        text.whole_mebibytes(col("cum_bytes")).alias("cum_mb"),
        "cum_words",
        (index % progress_interval == 0).alias("is_progress_point"),
    )


def control_mark_summary(text_files: DataFrame) -> DataFrame:
    """Count words per source, both including and excluding tokens made up only of control characters."""
    decoded = text_files.select("source", text.utf8_text(col("content")).alias("text"))
    counts = decoded.select(
        "source",
        zeroifnull(text.word_count(col("text"))).alias("words"),
        zeroifnull(text.clean_word_count(col("text"))).alias("clean_words"),
    )
    return counts.groupBy("source").agg(
        count("*").alias("n_files"),
        F.sum("words").alias("n_words"),
        F.sum("clean_words").alias("n_clean_words"),
        count_if(col("words") > col("clean_words")).alias("n_files_with_marks"),
    )


def longest_texts(file_metrics: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` files per source by word count, with each file's share of the source's words."""
    sizes = materialize(
        file_metrics.select(*FILE_KEY, "n_words", "n_bytes"), "sizes"
    ).filter(col("n_words") > 0)
    top_files = top_per_key(sizes, ["source"], [desc("n_words"), asc("file_name")], k)
    share = (col("n_words") / col("all_words")).alias("share_of_words")
    word_totals = sizes.groupBy("source").agg(F.sum("n_words").alias("all_words"))
    return top_files.join(word_totals, "source").select(
        "source", "place", "file_name", "n_words", "n_bytes", share
    )
