"""Typed tables of feed records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)

from docketry.functions.odata import Field, record_fields, typed_columns
from docketry.operators.keyed import flag_members, latest_per_key
from docketry.operators.pages import RECENCY_ORDER, explode_records, valid_pages

RECORD_ID = Field("Id", "record_id", "bigint")
KIND = Field("Kind", "kind")
TITLE = Field("Title", "title")
FILE_PATH = Field("FilePath", "file_path")
UPDATED = Field("Updated", "updated_at", "timestamp")
TERM = Field("Term", "term", "int")
NAME = Field("Name", "name")

DOCUMENT_FIELDS = (RECORD_ID, KIND, TITLE, FILE_PATH, UPDATED)
DOCUMENT_SCHEMAS = {
    "bills": (
        *DOCUMENT_FIELDS,
        Field("BillId", "bill_id", "bigint"),
        Field("Stage", "stage", "int"),
    ),
    "plenum": (*DOCUMENT_FIELDS, Field("SessionId", "session_id", "bigint")),
    "committees": (
        *DOCUMENT_FIELDS,
        Field("CommitteeId", "committee_id", "bigint"),
        Field("Public", "is_public", "boolean"),
    ),
}

SESSION_FEED = "plenum_sessions"
SESSION_SCHEMA = (
    Field("Id", "session_id", "bigint"),
    TERM,
    NAME,
    Field("Start", "started_at", "timestamp"),
    Field("Finish", "finished_at", "timestamp"),
    Field("Special", "is_special", "boolean"),
    UPDATED,
)

COMMITTEE_FEED = "committee_list"
COMMITTEE_SCHEMA = (
    Field("Id", "committee_id", "bigint"),
    TERM,
    NAME,
    Field("ParentId", "parent_id", "bigint"),
    UPDATED,
)

# Maps each metadata feed to the document feed whose owners it describes.
OWNED_FEEDS = {SESSION_FEED: "plenum", COMMITTEE_FEED: "committees"}


def with_typed_records(pages: DataFrame, schema: Sequence[Field]) -> DataFrame:
    """Add ``typed``, an array of records cast to ``schema``, to parsed pages. Persisting it avoids re-parsing."""
    records = transform("records", record_fields)
    return pages.withColumn(
        "typed",
        transform(records, lambda fields: struct(*typed_columns(fields, schema))),
    )


def explode_typed_records(
    pages: DataFrame,
    schema: Sequence[Field],
    *extra_cols: str,
    keep_empty: bool = False
) -> DataFrame:
    """Explode parsed pages to one row per record, with its position, JSON, ``schema`` columns and ``extra_cols``.

    Reuses the ``typed`` column if the pages come from :func:`with_typed_records`.
    """
    columns = dict.fromkeys(
        ["response_id", "pos", "source", "received_at", "record", *extra_cols]
    )
    if "typed" not in pages.columns:
        return explode_records(pages, keep_empty=keep_empty).select(
            *columns, *typed_columns(col("fields"), schema)
        )
    explode = posexplode_outer if keep_empty else posexplode
    names = [field.column for field in schema]
    zipped = arrays_zip(
        col("records").alias("record"),
        *[col("typed")[name].alias(name) for name in names]
    )
    records = pages.select("*", explode(zipped).alias("pos", "_record"))
    values = {name: col("_record")[name] for name in ("record", *names)}
    return records.withColumns(values).select(*columns, *names)


def parse_typed_records(responses: DataFrame, schema: Sequence[Field]) -> DataFrame:
    """Parse responses and apply :func:`explode_typed_records` to the valid ones."""
    return explode_typed_records(valid_pages(responses), schema)


def union_listings(manifest: DataFrame, responses: DataFrame) -> DataFrame:
    """Union archived and newly crawled records, keeping their source, path, update time, ID and kind."""
    columns = ["source", "file_path", "updated_at", "record_id", "kind"]
    return manifest.select(columns).union(
        parse_typed_records(responses, DOCUMENT_FIELDS).select(columns)
    )


def explode_logged_fields(download_log: DataFrame) -> DataFrame:
    """Explode each log entry's full ``record`` to one row per non-null field. Entries without a record are dropped."""
    fields = F.explode(record_fields(col("record"))).alias("field_name", "field_value")
    return download_log.select(
        "source", "doc_name", "status", "logged_at", fields
    ).dropna(subset="field_value")


def union_feed_records(
    responses: DataFrame, schemas: Mapping[str, Sequence[Field]] = DOCUMENT_SCHEMAS
) -> DataFrame:
    """Parse the records of all feeds in a single scan using their merged schema. Missing fields are null."""
    fields = list(
        dict.fromkeys(field for schema in schemas.values() for field in schema)
    )
    if len({field.column for field in fields}) < len(fields):
        raise ValueError(
            "The feeds' schemas give one column different fields or types."
        )
    return parse_typed_records(responses, fields).drop("received_at", "record")


def current_records(
    responses: DataFrame, source: str, schema: Sequence[Field]
) -> DataFrame:
    """Return the latest version of each record in a feed. Records without an integer ``Id`` are dropped."""
    dedup_fields = (
        RECORD_ID._replace(column="_id"),
        UPDATED._replace(column="_updated"),
    )
    versions = parse_typed_records(
        responses.filter(col("source") == source), (*dedup_fields, *schema)
    )
    valid_versions = versions.filter(col("_id").isNotNull()).drop("source", "record")
    return latest_per_key(
        valid_versions, ["_id"], ["_updated", *RECENCY_ORDER, "pos"]
    ).select([field.column for field in schema])


def check_parents(committees: DataFrame) -> DataFrame:
    """Add ``parent_listed``: whether ``parent_id`` references an existing committee, or null if there is no parent."""
    committee_ids = committees.select(col("committee_id").alias("parent_id"))
    parent_listed = when(col("parent_id").isNotNull(), col("parent_listed")).alias(
        "parent_listed"
    )
    return flag_members(committees, committee_ids, "parent_listed").select(
        *committees.columns, parent_listed
    )
