"""Reconstruct page order by following pagination links through stored responses.

Cursors are opaque, so the order can only be derived from the links. Ranges with a small page count are
bucketed together, and each bucket is traversed in a single task using only its links. Larger ranges use pointer
doubling, which distributes the work across the cluster and takes O(log n) joins for a chain of n pages.
"""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    max_by,
    pmod,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from docketry.functions.odata import link_token
from docketry.operators.keyed import earliest, lookup_join
from docketry.operators.pages import RECENCY_ORDER, parse_responses, token_key
from docketry.runtime import IterationCheckpointer, materialize
from docketry.sources.tables import RESPONSE_SCHEMA

MAX_LINKS_PER_TASK = 100_000
# Batch ranges together: most have only a few pages, so one Python call each would cost far more than the traversal.
LINKS_PER_LOT = 5_000

# A pager takes cursors (range_id, source, token, end_token, n_pages) and a page limit, and returns the responses
# for up to that many more pages per range. A failed response has a null n_records and the page_no of the missing page.
# A page is marked as paused if the limit was reached on it.
Pager = Callable[[DataFrame, int], DataFrame]
LEG_SCHEMA = f"{RESPONSE_SCHEMA}, page_no bigint, n_records int, next_token string, paused boolean"

_NODE = ["range_id", "token"]
_PAGE_COLUMNS = [*_NODE, "next_token", "source", "response_id", "n_records"]
_WALK_SCHEMA = (
    "range_id bigint, token string, next_token string, source string, response_id bigint, n_records int, "
    "page_no int, records_before bigint"
)


class WalkResult(NamedTuple):
    """The result of traversing the pagination links.

    Attributes:
        pages: One row per visited page, with a zero-based ``page_no`` and ``records_before``.
        endings: One row per range. Its ``end_state`` is ``complete`` after the last page, ``loop`` at an already
            visited cursor, ``stalled`` at a cursor with only failed responses, or ``missing`` at one with no responses.
    """

    pages: DataFrame
    endings: DataFrame

    def unfinished(self) -> DataFrame:
        """Return the ranges that did not reach their last page, with the cursor to resume from."""
        return self.endings.filter(col("end_state") != "complete").select(
            "range_id", "end_state", "stop_token"
        )


def walk_ranges(
    responses: DataFrame,
    starts: DataFrame | None = None,
    max_links_per_task: int = MAX_LINKS_PER_TASK,
) -> WalkResult:
    """Traverse every range in ``responses`` or ``starts``, using the latest valid response for each cursor.

    ``starts`` maps a ``range_id`` to its ``resume_link``. All other ranges start at their first page.
    """
    links = materialize(_build_links(responses), "links")
    ranges = links.groupBy("range_id").agg(count("response_id").alias("n_stored"))
    if starts is None:
        ranges = ranges.withColumn("start", lit(""))
    else:
        ranges = ranges.join(
            starts.select("range_id", "resume_link"), "range_id", "full"
        ).select(
            "range_id",
            zeroifnull("n_stored").alias("n_stored"),
            token_key(link_token(col("resume_link"))).alias("start"),
        )

    pages = lookup_join(
        links.filter(col("response_id").isNotNull()), ranges, ["range_id"], "inner"
    )
    is_small = col("n_stored") <= max_links_per_task
    bucket = pmod(xxhash64("range_id"), lit(links.count() // LINKS_PER_LOT + 1))
    visited = (
        pages.filter(is_small)
        .withColumn("lot", bucket)
        .groupBy("lot")
        .applyInArrow(_walk_in_memory, _WALK_SCHEMA)
    )
    if not ranges.filter(~is_small).isEmpty():
        visited = visited.unionByName(
            _walk_by_pointer_doubling(
                materialize(pages.filter(~is_small), "long-chains")
            )
        )
    visited = materialize(visited, "visited")
    return WalkResult(visited, _get_end_states(ranges, links, visited))


def ranges_to_resume(ranges: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ranges with an incomplete pagination chain, along with their stop token and end state.

    A ``resumable`` range continues from its ``resume_link``, or from its first page if the link is null.
    A range that ends in a loop is not resumable, because its link would only lead to pages already stored.
    """
    requested = ranges.select("range_id", "source")
    starts = requested.withColumn("resume_link", lit(None).cast("string"))
    incomplete = requested.join(
        walk_ranges(
            responses.join(requested, "range_id", "left_semi"), starts
        ).unfinished(),
        "range_id",
    )
    is_resumable = col("end_state") != "loop"
    resume_link = when(is_resumable, concat(lit("?$skiptoken="), "stop_token"))
    return incomplete.withColumns(
        {"resumable": is_resumable, "resume_link": resume_link}
    )


def recorded_pager(responses: DataFrame, starts: DataFrame | None = None) -> Pager:
    """Create a pager that replays each cursor's latest valid response, or its failed responses if none is valid.

    The chains are traversed once, from their first pages or from ``starts``. Each call returns a slice of that result.
    """
    walk = walk_ranges(responses, starts)
    pages = walk.pages.select(
        "range_id", "response_id", "page_no", "n_records", "next_token"
    )
    stalled_cursors = walk.endings.filter(col("end_state") == "stalled").select(
        "range_id",
        token_key(col("stop_token")).alias("token"),
        col("n_reached").alias("page_no"),
    )
    response_keys = responses.select(
        "range_id", token_key(col("skip_token")).alias("token"), "response_id"
    )
    recorded = pages.unionByName(
        response_keys.join(stalled_cursors, _NODE).drop("token"),
        allowMissingColumns=True,
    )
    recorded = materialize(
        recorded.withColumn("next_token", substr("next_token", lit(2))), "served"
    )

    def fetch_pages(cursors: DataFrame, max_pages: int) -> DataFrame:
        page_offset = col("page_no") - col("n_pages")
        batch = lookup_join(
            recorded,
            cursors.select("range_id", "n_pages", "end_token"),
            ["range_id"],
            "inner",
        )
        batch = batch.filter(page_offset.between(0, max_pages - 1)).withColumn(
            "paused", page_offset == max_pages - 1
        )
        end_pages = batch.filter(col("next_token") == col("end_token"))
        batch = lookup_join(
            batch,
            end_pages.groupBy("range_id").agg(F.min("page_no").alias("last_page")),
            ["range_id"],
        )
        batch = batch.filter(col("page_no") <= coalesce("last_page", "page_no")).select(
            *recorded.columns, "paused"
        )
        return responses.join(materialize(batch.drop("range_id"), "leg"), "response_id")

    return fetch_pages


def _build_links(responses: DataFrame) -> DataFrame:
    """Return one row per requested cursor. The page columns are null if the cursor has no valid response."""
    next_token = link_token(col("next_link"))
    page = struct(
        *RECENCY_ORDER,
        "source",
        "n_records",
        when(next_token.isNotNull(), token_key(next_token)).alias("next_token"),
    )
    return (
        parse_responses(responses)
        .groupBy("range_id", token_key(col("skip_token")).alias("token"))
        .agg(F.max(when(col("valid"), page)).alias("page"))
        .select(*_NODE, "page.*")
        .select(*_PAGE_COLUMNS)
    )


def _walk_in_memory(pages: pa.Table) -> pa.Table:
    """Traverse each range in a bucket from its ``start`` token."""
    columns = (*_NODE, "next_token", "n_records", "start")
    range_ids, tokens, next_tokens, page_sizes, starts = (
        pages[name].to_pylist() for name in columns
    )
    unvisited = {node: row for row, node in enumerate(zip(range_ids, tokens))}
    visit_order, page_nos, records_before = [], [], []
    for range_id, token in dict(zip(range_ids, starts)).items():
        n_pages = n_records = 0
        while (row := unvisited.pop((range_id, token), None)) is not None:
            visit_order.append(row)
            page_nos.append(n_pages)
            records_before.append(n_records)
            token = next_tokens[row]
            n_pages = n_pages + 1
            n_records = n_records + page_sizes[row]
    visited = pages.select(_PAGE_COLUMNS).take(pa.array(visit_order, pa.int64()))
    numbered = visited.append_column("page_no", pa.array(page_nos, pa.int32()))
    return numbered.append_column(
        "records_before", pa.array(records_before, pa.int64())
    )


def _walk_by_pointer_doubling(pages: DataFrame) -> DataFrame:
    """Traverse long chains by pointer doubling.

    Loop invariant: ``visited`` holds each chain's first ``stride`` pages, and ``jumps`` points ``stride`` pages ahead.
    """
    visited = pages.filter(col("token") == col("start")).select(
        *_NODE, lit(0).alias("page_no"), lit(0).cast("bigint").alias("records_before")
    )
    jumps = lookup_join(
        pages.select(
            *_NODE,
            col("next_token").alias("target"),
            col("n_records").cast("bigint").alias("passed"),
        ),
        pages.select("range_id", col("token").alias("target")),
        ["range_id", "target"],
        "left_semi",
    )
    jumps_checkpointer = IterationCheckpointer("jumps")
    visited_checkpointer = IterationCheckpointer("reached")
    stride, n_visited = 1, visited.count()
    while True:
        jumps = jumps_checkpointer.replace(jumps)
        frontier = visited.join(jumps, _NODE).select(
            "range_id",
            col("target").alias("token"),
            (col("page_no") + stride).alias("page_no"),
            (col("records_before") + col("passed")).alias("records_before"),
        )
        visited = visited_checkpointer.replace(
            earliest(visited.unionByName(frontier), _NODE, ["page_no"])
        )
        prev_n_visited = n_visited
        n_visited = visited.count()
        if n_visited == prev_n_visited:
            return pages.select(*_PAGE_COLUMNS).join(visited, _NODE)
        next_jumps = jumps.select(*_NODE, "target", "passed").toDF(
            "range_id", "target", "beyond", "passed_later"
        )
        jumps = lookup_join(jumps, next_jumps, ["range_id", "target"], "inner").select(
            *_NODE,
            col("beyond").alias("target"),
            (col("passed") + col("passed_later")).alias("passed"),
        )
        stride *= 2


def _get_end_states(
    ranges: DataFrame, links: DataFrame, visited: DataFrame
) -> DataFrame:
    progress = visited.groupBy("range_id").agg(
        count("*").alias("n_reached"),
        F.sum("n_records").alias("n_records"),
        max_by("response_id", "page_no").alias("last_response_id"),
        max_by("next_token", "page_no").alias("next_token"),
    )
    stop_cursors = (
        ranges.join(progress, "range_id", "left")
        .fillna(0, ["n_reached", "n_records"])
        .withColumn(
            "token",
            when(col("n_reached") > 0, col("next_token")).otherwise(col("start")),
        )
        .join(
            links.select(*_NODE, col("response_id").isNotNull().alias("has_page")),
            _NODE,
            "left",
        )
    )
    end_state = (
        when(col("token").isNull(), "complete")
        .when(col("has_page"), "loop")
        .when(~col("has_page"), "stalled")
        .otherwise("missing")
    )
    return stop_cursors.select(
        "range_id",
        end_state.alias("end_state"),
        when(col("token") != "", substr("token", lit(2))).alias("stop_token"),
        "n_reached",
        (col("n_stored") - col("n_reached")).alias("n_unreached"),
        "n_records",
        "last_response_id",
    )
