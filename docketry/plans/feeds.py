"""Queries on feed responses: pages, pagination chains and records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docketry.functions.odata import link_token
from docketry.jobs.archive import merge_pages
from docketry.jobs.tabulation import tabulate_feeds
from docketry.operators import pages, records
from docketry.operators.chains import ranges_to_resume, walk_ranges
from docketry.operators.ordered import split_into_chunks
from docketry.runtime import materialize, repartition_if_needed, new_work_dir
from docketry.settings import DEFAULT_RULES, Rules
from docketry.sources.data_folder import DataFolder
from docketry.sources.page_archive import PageArchive
from docketry.sources.store import publish_table


def feed_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Order each range's pages by following pagination links, and write a table of incomplete ranges."""
    traversal = walk_ranges(DataFolder(spark, data_dir)["feed_responses"])
    publish_table(
        traversal.unfinished(),
        f"{out_dir or new_work_dir(spark, 'feed-scan')}/unfinished_ranges",
    )
    return traversal.pages.select(
        "range_id", "page_no", "source", "response_id", "n_records", "records_before"
    )


def resume_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each interrupted document feed crawl from its saved cursor and report its progress."""
    data = DataFolder(spark, data_dir)
    interrupted_ranges = pages.filter_by_feed_type(
        data["feed_ranges"], data["feeds"]
    ).filter(link_token(col("resume_link")).isNotNull())
    responses = data["feed_responses"].join(interrupted_ranges, "range_id", "left_semi")
    end_states = walk_ranges(responses, interrupted_ranges).endings.join(
        interrupted_ranges.select("range_id", "source"), "range_id"
    )
    return end_states.select(
        "range_id",
        "source",
        col("n_reached").alias("n_pages"),
        "n_records",
        "last_response_id",
        (col("end_state") == "complete").alias("finished"),
    )


def feed_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each range's pagination chain ends, and how many of its pages are unreachable."""
    end_states = walk_ranges(DataFolder(spark, data_dir)["feed_responses"]).endings
    return end_states.select(
        "range_id", "end_state", "stop_token", "n_reached", "n_unreached"
    )


def page_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Validate each response as a feed page and write invalid responses to an error table."""
    validated = materialize(
        pages.validate_responses(DataFolder(spark, data_dir)["feed_responses"], rules),
        "verdicts",
    )
    rejected = validated.filter(col("verdict") != "valid").select(
        "response_id", "verdict", "body"
    )
    publish_table(rejected, f"{out_dir or new_work_dir(spark, 'validation')}/rejected")
    return validated.drop("body")


def page_archive_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Upsert the responses into the page archive in batches, keeping the latest version of each page."""
    archive = PageArchive(spark, out_dir or new_work_dir(spark, "archive"))
    for responses in split_into_chunks(
        DataFolder(spark, data_dir)["feed_responses"], "response_id", n_loads
    ):
        merge_pages(archive, responses)
    return archive.current().select(
        "range_id", "page_name", "source", "response_id", "received_at", "body"
    )


def union_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the records of all document feeds and write them as one typed table."""
    data = DataFolder(spark, data_dir)
    feed_records = records.union_feed_records(
        pages.filter_by_feed_type(data["feed_responses"], data["feeds"])
    ).select(
        *[
            "response_id",
            "pos",
            "source",
            "record_id",
            "bill_id",
            "session_id",
            "committee_id",
        ],
        *["kind", "title", "file_path", "updated_at", "stage", "is_public"],
    )
    return publish_table(
        feed_records, out_dir or new_work_dir(spark, "records"), per_source=True
    )


def discovered_feed_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each feed as a table with a schema inferred from its fields, and return column statistics."""
    data = DataFolder(spark, data_dir)
    documents = pages.filter_by_feed_type(data["feed_responses"], data["feeds"])
    metadata = pages.filter_by_feed_type(
        data["metadata_responses"], data["feeds"], "metadata"
    )
    return tabulate_feeds(
        repartition_if_needed(documents.unionByName(metadata)),
        out_dir or new_work_dir(spark, "feed-tables"),
    )


def plenum_session_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the current version of each plenum session as a typed table."""
    responses = DataFolder(spark, data_dir)["metadata_responses"]
    sessions = records.current_records(
        responses, records.SESSION_FEED, records.SESSION_SCHEMA
    )
    return publish_table(sessions, out_dir or new_work_dir(spark, "sessions"))


def committee_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the current version of each committee as a typed table, and check that its parent exists."""
    responses = DataFolder(spark, data_dir)["metadata_responses"]
    committees = records.current_records(
        responses, records.COMMITTEE_FEED, records.COMMITTEE_SCHEMA
    )
    checked_committees = records.check_parents(materialize(committees, "committees"))
    return publish_table(
        checked_committees, out_dir or new_work_dir(spark, "committees")
    )


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each range's declared record count with the number of records received."""
    data = DataFolder(spark, data_dir)
    return pages.check_completeness(
        data["feed_ranges"],
        data["feed_responses"].unionByName(data["metadata_responses"]),
    )


def page_sizes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count pages, records, empty pages and partial pages per feed."""
    data = DataFolder(spark, data_dir)
    return pages.page_size_summary(
        data["feed_responses"].unionByName(data["metadata_responses"]), rules
    )


def feed_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consecutive page request failures and their recovery times, to help tune retry limits."""
    return pages.find_failure_streaks(DataFolder(spark, data_dir)["feed_responses"])


def next_crawl_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incomplete document ranges with their resume links, flagging those with a pagination loop."""
    data = DataFolder(spark, data_dir)
    return ranges_to_resume(
        pages.filter_by_feed_type(data["feed_ranges"], data["feeds"]),
        data["feed_responses"],
    )
