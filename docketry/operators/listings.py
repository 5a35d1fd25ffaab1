"""Load the manifest incrementally. A refetched page replaces all rows of its previous version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    posexplode_outer,
    struct,
    when,
)

from docketry.functions.odata import LAST_PAGE_NAME, Field, page_name
from docketry.operators.keyed import latest_per_key, lookup_join
from docketry.operators.manifest import PAGE_KEY
from docketry.operators.pages import RECENCY_ORDER
from docketry.operators.records import DOCUMENT_FIELDS, with_typed_records
from docketry.sources.store import LOAD
from docketry.sources.tables import SCHEMAS

MANIFEST_STORE_SCHEMA = f"{SCHEMAS['manifest']}, response_id bigint"
OWNER_FIELDS = tuple(
    Field(name, name, "bigint") for name in ("BillId", "SessionId", "CommitteeId")
)


def page_id() -> Column:
    """Return a parsed page's manifest ID. The last page of each range includes ``range_id`` to keep it unique."""
    return page_name(
        col("next_link"), concat_ws("_", lit(LAST_PAGE_NAME), "range_id")
    ).alias("page_id")


def with_listings(pages: DataFrame) -> DataFrame:
    """Add a ``typed`` column with each record's manifest fields to parsed pages, unless it already exists."""
    return (
        pages
        if "typed" in pages.columns
        else with_typed_records(pages, (*DOCUMENT_FIELDS, *OWNER_FIELDS))
    )


def get_crawled_copies(stored_manifest: DataFrame) -> DataFrame:
    """Return the response ID of each crawled page version, which is all that :func:`get_manifest_changes` needs."""
    return (
        stored_manifest.select(*PAGE_KEY, "archived_at", "response_id")
        .dropna(subset="response_id")
        .distinct()
    )


def get_manifest_changes(stored_manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the rows of each valid page's latest version, unless an equally recent or newer crawl is already stored.

    An empty page produces a tombstone row with a null ``pos``, so it still supersedes the previous version.
    """
    latest_pages = latest_per_key(
        with_listings(pages).select("source", page_id(), *RECENCY_ORDER, "typed"),
        PAGE_KEY,
        RECENCY_ORDER,
    )
    crawled = stored_manifest.filter(col("response_id").isNotNull()).withColumnRenamed(
        "archived_at", "received_at"
    )
    stored_versions = crawled.groupBy(*PAGE_KEY).agg(
        F.max(struct(*RECENCY_ORDER)).alias("held")
    )
    newer_pages = latest_pages.join(stored_versions, PAGE_KEY, "left").filter(
        col("held").isNull() | (struct(*RECENCY_ORDER) > col("held"))
    )
    return newer_pages.select(
        "*", posexplode_outer("typed").alias("pos", "listing")
    ).select(
        *PAGE_KEY,
        "pos",
        "response_id",
        col("received_at").alias("archived_at"),
        coalesce(*[f"listing.{field.column}" for field in OWNER_FIELDS]).alias(
            "owner_id"
        ),
        *[f"listing.{field.column}" for field in DOCUMENT_FIELDS],
    )


def get_current_manifest(stored_manifest: DataFrame) -> DataFrame:
    """Return the rows of each page's latest version, with ``action`` set to ``kept``, ``replaced`` or ``inserted``."""
    load_bounds = stored_manifest.groupBy(*PAGE_KEY).agg(
        F.min(LOAD).alias("oldest"), F.max(LOAD).alias("newest")
    )
    action = (
        when(col("response_id").isNull(), "kept")
        .when(col("oldest") < col(LOAD), "replaced")
        .otherwise("inserted")
    )
    current_rows = lookup_join(stored_manifest, load_bounds, PAGE_KEY).filter(
        (col(LOAD) >= col("newest")) & col("pos").isNotNull()
    )
    return current_rows.withColumn("action", action).drop(
        LOAD, "oldest", "newest", "response_id"
    )
