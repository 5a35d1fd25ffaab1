"""Corpus reports: record counts per term and format, volume per source, and the backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, row_number, when

from docketry.functions.odata import feed_name
from docketry.operators.coverage import backlog_per_term
from docketry.operators.manifest import FORMAT_GROUP_KEY, count_records
from docketry.operators.pages import (
    filter_by_feed_type,
    parse_responses,
    records_with_page_term,
    verdict,
)
from docketry.operators.triage import get_pending_retries
from docketry.operators.volume import FILE_KEY, measure_files, volume_per_source
from docketry.runtime import run_concurrently, materialize
from docketry.settings import DEFAULT_RULES, Rules
from docketry.sources.corpus import get_latest_files
from docketry.sources.data_folder import DataFolder
from docketry.sources.folders import PartitionedFolder
from docketry.sources.loose_files import read_page_files
from docketry.sources.store import LOAD, publish_table, publish_csv


def archive_as_json_lines(responses: DataFrame, path: str) -> str:
    """Write responses to a new load as JSON Lines, ``{"page_id": ..., "body": ...}``, and return its path."""
    pages = responses.select(
        concat_ws("/", "source", "response_id").alias("page_id"), "body"
    )
    folder = PartitionedFolder(responses.sparkSession, path)
    return folder.create_once(f"{LOAD}={folder.next_number(LOAD)}", pages.write.json)


def report_archive_folder(
    archive_dir: str,
    feeds: DataFrame,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
    *,
    json_lines: bool = False,
) -> DataFrame:
    """Run :func:`report_formats` on a folder with one file per page, or on :func:`archive_as_json_lines` output."""
    spark = feeds.sparkSession
    if json_lines:
        pages = spark.read.json(
            archive_dir, "page_id string, body string", mode="FAILFAST"
        )
    else:
        pages = read_page_files(spark, archive_dir)
    return report_formats(pages, feeds, out_dir, rules)


def report_backlog(
    spark: SparkSession, corpus_dir: str, out_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report completed and pending work using only the corpus folder, without modifying it.

    Writes ``backlog`` (per source and term), ``retry_queue`` and ``record_counts``. Returns the backlog.
    """
    data = DataFolder(spark, corpus_dir)
    (manifest, copies), state = data.stored_manifest(rules), data.state()

    def publish_backlog() -> DataFrame:
        retries = publish_table(get_pending_retries(**state), f"{out_dir}/retry_queue")
        per_term = backlog_per_term(
            filter_by_feed_type(manifest, data["feeds"]), state, retries, rules, copies
        )
        return publish_table(per_term, f"{out_dir}/backlog")

    counts = count_records(manifest, rules, copies)
    return run_concurrently(
        spark,
        publish_backlog,
        lambda: publish_table(counts, f"{out_dir}/record_counts"),
    )[0]


def report_formats(
    pages: DataFrame, feeds: DataFrame, out_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the distinct records in pages ``(page_id, body)`` per source, term and file format.

    Writes ``summary``, its CSV export ``summary_csv``, ``record_counts`` and ``rejected``.
    """
    records = materialize(_summarize_records(pages, rules), "digests")
    is_valid = col("reason").isNull()
    digest_counts = (
        filter_by_feed_type(records.filter(is_valid), feeds)
        .groupBy(*FORMAT_GROUP_KEY, "digest")
        .count()
    )
    counts = digest_counts.groupBy(*FORMAT_GROUP_KEY).agg(
        count("*").alias("n_files"), F.sum("count").alias("n_listed")
    )
    # A per-source window is acceptable because each source's counts end up in a single sorted file anyway.
    source_window = Window.partitionBy("source").orderBy("term", "file_format")
    row_index = row_number().over(source_window).cast("bigint") - 1
    summary = publish_table(
        counts.withColumn("row_index", row_index), f"{out_dir}/summary"
    )
    record_counts = summary.rollup("source").agg(
        F.sum("n_listed").alias("n_records"), F.sum("n_files").alias("n_distinct")
    )
    run_concurrently(
        pages.sparkSession,
        lambda: write_summary_csv(summary, f"{out_dir}/summary_csv"),
        lambda: publish_table(record_counts, f"{out_dir}/record_counts"),
        lambda: publish_table(
            records.filter(~is_valid).select("page_id", "pos", "reason"),
            f"{out_dir}/rejected",
        ),
    )
    return summary.drop("n_listed")


def _summarize_records(pages: DataFrame, rules: Rules) -> DataFrame:
    """Return one narrow row per record or rejected page, parsing the JSON only once."""
    parsed = parse_responses(pages).withColumn("source", feed_name(col("metadata_url")))
    page_error = when(~col("valid"), verdict()).when(
        col("source").isNull(), "no_source"
    )
    validated = parsed.withColumn("reason", page_error).select(
        "page_id",
        "source",
        "reason",
        when(col("reason").isNull(), col("records")).alias("records"),
    )
    records = records_with_page_term(validated, rules, keep_empty=True)
    reason = coalesce("reason", when(col("file_path").isNull(), "no_path")).alias(
        "reason"
    )
    reportable = records.filter(col("pos").isNotNull() | col("reason").isNotNull())
    return reportable.select("page_id", "pos", *FORMAT_GROUP_KEY, "digest", reason)


def write_summary_csv(summary: DataFrame, path: str) -> str:
    """Write one sorted CSV per source under ``feed=<source>``, with an unnamed index as the first column."""
    sorted_df = (
        summary.withColumn("feed", col("source"))
        .repartition("feed")
        .sortWithinPartitions("feed", "row_index")
    )
    columns = [
        col("row_index").alias(""),
        "term",
        "file_format",
        "n_files",
        "source",
        "feed",
    ]
    return publish_csv(sorted_df.select(*columns), path, ["feed"], empty_value="")


def report_volume(text_files: DataFrame, feeds: DataFrame, out_dir: str) -> DataFrame:
    """Report the stored text volume of each document feed. Writes ``summary`` and ``unreadable_files``.

    If the files come from a corpus and have a ``load`` column, only the latest version of each is counted.
    """
    file_stats = measure_files(
        filter_by_feed_type(text_files, feeds).drop("modified_at")
    )
    files = materialize(
        get_latest_files(file_stats) if LOAD in file_stats.columns else file_stats,
        "sizes",
    )
    summary, _ = run_concurrently(
        feeds.sparkSession,
        lambda: publish_table(volume_per_source(files, feeds), f"{out_dir}/summary"),
        lambda: publish_table(
            files.filter(~col("readable")).select(*FILE_KEY),
            f"{out_dir}/unreadable_files",
        ),
    )
    return summary
