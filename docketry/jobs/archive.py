"""Populate the feed page archive from responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, try_sum

from docketry.functions.odata import parse_count_response
from docketry.operators.chains import walk_ranges
from docketry.operators.pages import summarize_responses
from docketry.runtime import run_concurrently
from docketry.sources.page_archive import PageArchive
from docketry.sources.store import publish_table


def merge_pages(
    archive: PageArchive, responses: DataFrame, load: int | None = None
) -> None:
    """Upsert valid responses that are newer than the archived version of their page."""
    archive.merge(summarize_responses(responses).filter("valid"), responses, load)


def declared_counts(ranges: DataFrame) -> DataFrame:
    """Return each feed's declared record count and its number of ranges without a valid count."""
    count = parse_count_response(col("count_text"))
    ranges_by_feed = ranges.groupBy("source")
    return ranges_by_feed.agg(
        try_sum(count).alias("n_declared"),
        count_if(count.isNull()).alias("n_undeclared"),
    )


def archive_feeds(
    responses: DataFrame,
    ranges: DataFrame,
    out_dir: str,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Follow pagination in ``responses`` from each feed's first page, or from ``starts``, and archive reachable pages.

    Reruns write only changed pages. Also writes ``declared_counts`` (before archiving) and
    ``unfinished_ranges``. Returns the stored archive.
    """
    spark = responses.sparkSession
    feed_counts = declared_counts(ranges).join(
        responses.select("source").distinct(), "source", "left_semi"
    )
    _, traversal = run_concurrently(
        spark,
        lambda: publish_table(feed_counts, f"{out_dir}/declared_counts"),
        lambda: walk_ranges(responses, starts),
    )
    reachable_pages = summarize_responses(responses).join(
        traversal.pages.select("response_id", "page_no"), "response_id"
    )
    archive = PageArchive(spark, out_dir)
    run_concurrently(
        spark,
        lambda: archive.merge(reachable_pages, responses, order=["page_no"]),
        lambda: publish_table(traversal.unfinished(), f"{out_dir}/unfinished_ranges"),
    )
    return archive.current()
