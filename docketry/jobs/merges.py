"""Merge a new crawl into the stored manifest and the current records table.

Both merges write only changed rows, so write cost scales with the crawl size rather than the table size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from docketry.operators.keyed import latest_per_key
from docketry.operators.listings import (
    MANIFEST_STORE_SCHEMA,
    get_current_manifest,
    get_manifest_changes,
)
from docketry.operators.manifest import ARCHIVE_ORDER, RECORD_KEY, deduplicate_manifest
from docketry.operators.pages import RECENCY_ORDER, valid_pages
from docketry.operators.records import DOCUMENT_FIELDS, parse_typed_records
from docketry.sources.store import LOAD, Table

CURRENT_VALUES = ["title", "file_path", "updated_at"]


def manifest_store(manifest: DataFrame, out_dir: str) -> Table:
    """Return the manifest table under ``out_dir``, seeding it from ``manifest`` on first use."""
    store = Table(
        manifest.sparkSession,
        f"{out_dir}/manifest",
        MANIFEST_STORE_SCHEMA,
        per_source=True,
    )
    if not store.has_load(0):
        store.seed(
            deduplicate_manifest(manifest).withColumn(
                "response_id", lit(None).cast("bigint")
            )
        )
    return store


def replace_pages(store: Table, responses: DataFrame) -> DataFrame:
    """Append each page's latest crawled version unless the stored one is at least as recent. Returns the new rows."""
    return store.append(get_manifest_changes(store.read(), valid_pages(responses)))


def read_merged_manifest(store: Table) -> DataFrame:
    """Return the rows of each page's latest version, with the merge ``action`` that produced them."""
    return get_current_manifest(store.read())


def record_store(manifest: DataFrame, out_dir: str) -> Table:
    """Return the records table under ``out_dir``, seeding it from the latest versions in ``manifest`` on first use."""
    versions = manifest.select(*RECORD_KEY, *CURRENT_VALUES, *ARCHIVE_ORDER)
    current = latest_per_key(versions, RECORD_KEY, ["updated_at", *ARCHIVE_ORDER]).drop(
        *ARCHIVE_ORDER
    )
    store = Table.like(current, f"{out_dir}/records", RECORD_KEY, per_source=True)
    store.seed(current)
    return store


def upsert_records(store: Table, responses: DataFrame) -> DataFrame:
    """Upsert and return the crawled records that are new or strictly newer than their stored version."""
    versions = parse_typed_records(responses, DOCUMENT_FIELDS).select(
        *RECORD_KEY, *CURRENT_VALUES, *RECENCY_ORDER, "pos"
    )
    return store.upsert(
        versions.dropna(subset="record_id"),
        ["updated_at"],
        tie_break=[*RECENCY_ORDER, "pos"],
    )


def read_merged_records(store: Table) -> DataFrame:
    """Return each record's current version, with an ``action`` of ``kept``, ``updated`` or ``inserted``."""
    per_record = store.read().groupBy(*RECORD_KEY)
    versions = per_record.agg(
        max_by(struct(*CURRENT_VALUES), LOAD).alias("current"),
        F.min(LOAD).alias("oldest"),
        F.max(LOAD).alias("newest"),
    )
    first_load = col("oldest")
    latest_load = col("newest")
    action = (
        when(latest_load == 0, "kept")
        .when(first_load < latest_load, "updated")
        .otherwise("inserted")
    )
    return versions.select(*RECORD_KEY, action.alias("action"), "current.*")
