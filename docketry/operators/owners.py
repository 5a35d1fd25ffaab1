"""Join documents to the sessions and committees that own them."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from docketry.functions import paths
from docketry.functions.odata import Field
from docketry.operators.coverage import get_latest_listings, get_stored_texts
from docketry.operators.graphs import roll_up_tree
from docketry.operators.keyed import flag_members, lookup_join
from docketry.operators.manifest import PAGE_KEY, with_page_term
from docketry.operators.records import (
    COMMITTEE_FEED,
    NAME,
    OWNED_FEEDS,
    RECORD_ID,
    SESSION_FEED,
    TERM,
    current_records,
)
from docketry.operators.volume import FILE_KEY
from docketry.runtime import materialize
from docketry.settings import DEFAULT_RULES, UNKNOWN_TERM, Rules


def coverage_per_session(
    sessions: DataFrame,
    manifest: DataFrame,
    text_files: DataFrame,
    source: str = OWNED_FEEDS[SESSION_FEED],
) -> DataFrame:
    """Count listed and extracted records for each session that appears in the metadata or owns a record."""
    in_source = col("source") == source
    owned_records = (
        manifest.filter(in_source)
        .dropna(subset="owner_id")
        .withColumn("doc_name", paths.doc_name("file_path"))
    )
    counts = (
        flag_members(
            owned_records, get_stored_texts(text_files.filter(in_source)), "extracted"
        )
        .groupBy(col("owner_id").alias("session_id"), "record_id")
        .agg(bool_or("extracted").alias("extracted"))
        .groupBy("session_id")
        .agg(count("*").alias("n_records"), count_if("extracted").alias("n_extracted"))
    )
    known_sessions = sessions.select("session_id", lit(True).alias("in_metadata"))
    return known_sessions.join(counts, "session_id", "full").fillna(
        {"in_metadata": False, "n_records": 0, "n_extracted": 0}
    )


def build_owner_table(
    metadata_responses: DataFrame, owned_feeds: dict[str, str] = OWNED_FEEDS
) -> DataFrame:
    """Build a lookup table of sessions and committees from the metadata, with the ``source`` of their documents."""
    schema = [
        field._replace(column=f"owner_{field.name.lower()}")
        for field in (RECORD_ID, NAME, TERM)
    ]
    start_field = Field("Start", "session_started_at", "timestamp")
    per_feed = [
        current_records(metadata_responses, feed, (*schema, start_field)).withColumns(
            {
                "source": lit(source),
                start_field.column: when(
                    lit(feed == SESSION_FEED), col(start_field.column)
                ),
            }
        )
        for feed, source in owned_feeds.items()
    ]
    return reduce(DataFrame.unionByName, per_feed)


def get_owner_terms(
    metadata_responses: DataFrame, owned_feeds: dict[str, str] = OWNED_FEEDS
) -> DataFrame:
    """Return the ``owner_term`` of each owner from :func:`build_owner_table`."""
    return build_owner_table(metadata_responses, owned_feeds).select(
        "owner_id", "owner_term", "source"
    )


def annotate_texts(
    texts: DataFrame,
    manifest: DataFrame,
    owners: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Enrich each text with its latest record, term and owner. These are pre-joined so texts are joined only once."""
    listings = get_latest_listings(
        manifest, "record_id", "owner_id", "kind", "title", rules=rules
    )
    columns = [*listings.columns, *owners.drop("source", "owner_id").columns]
    metadata = lookup_join(listings, owners, ["source", "owner_id"]).select(*columns)
    return texts.join(metadata, FILE_KEY, "left").fillna(UNKNOWN_TERM, ["term"])


def check_terms(
    manifest: DataFrame, owners: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count rows per source and page term by whether the owner's term matches, differs or is unknown."""
    records = with_page_term(
        manifest.select(*PAGE_KEY, "pos", "owner_id").distinct(), manifest, rules
    )
    terms_match = col("owner_term") == col("term")
    per_term = lookup_join(records, owners, ["source", "owner_id"]).groupBy(
        "source", "term"
    )
    return per_term.agg(
        count("*").alias("n_rows"),
        count_if(terms_match).alias("n_agree"),
        count_if(~terms_match).alias("n_differ"),
        count_if(terms_match.isNull()).alias("n_unknown"),
    )


def committee_totals(
    committees: DataFrame,
    manifest: DataFrame,
    source: str = OWNED_FEEDS[COMMITTEE_FEED],
) -> DataFrame:
    """Return each committee's root, depth, direct record count and subtree record count."""
    record_counts = (
        manifest.filter(col("source") == source)
        .groupBy(col("owner_id").alias("id"))
        .agg(count_distinct("record_id").alias("own"))
    )
    nodes = (
        committees.select("committee_id", "parent_id")
        .toDF("id", "parent")
        .join(record_counts, "id", "left")
    )
    tree = roll_up_tree(materialize(nodes.fillna(0, ["own"]), "committees"))
    renames = {
        "id": "committee_id",
        "root": "root_id",
        "depth": "depth",
        "own": "n_own",
        "total": "n_total",
    }
    return tree.select(*renames).withColumnsRenamed(renames)
