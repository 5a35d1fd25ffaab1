"""Audit queries that validate the corpus against its manifest, logs and metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docketry.operators import coverage, owners, records
from docketry.operators.pages import filter_by_feed_type
from docketry.operators.volume import measure_files
from docketry.runtime import new_work_dir
from docketry.settings import DEFAULT_RULES, Rules
from docketry.sources.data_folder import DataFolder
from docketry.sources.store import publish_table


def document_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write a catalog of Word documents with their manifest record, latest download status and text size."""
    data = DataFolder(spark, data_dir)
    catalog = coverage.catalog(
        data["manifest"], data["download_log"], measure_files(data.text_store()), rules
    )
    return publish_table(
        catalog, out_dir or new_work_dir(spark, "catalog"), per_source=True
    )


def corpus_coverage(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count extracted, quarantined and pending Word documents per document feed and term."""
    data = DataFolder(spark, data_dir)
    listings = filter_by_feed_type(data["manifest"], data["feeds"])
    return coverage.coverage_per_term(
        listings, data["text_files"], data["quarantine"], rules
    )


def name_collisions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find Word file names that collide within a source. Only one file can be stored per name."""
    data = DataFolder(spark, data_dir)
    return coverage.find_name_collisions(data["manifest"], data["text_files"], rules)


def store_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the text store with the download log, manifest and quarantine, and write the discrepancies."""
    data = DataFolder(spark, data_dir)
    findings = coverage.reconcile(
        data["text_files"], data["download_log"], data["manifest"], data["quarantine"]
    )
    return publish_table(findings, out_dir or new_work_dir(spark, "findings"))


def stale_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts whose source record was updated after extraction."""
    data = DataFolder(spark, data_dir)
    return coverage.find_stale_texts(
        data["text_files"],
        records.union_listings(data["manifest"], data["feed_responses"]),
    )


def session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed and extracted documents per plenum session."""
    data = DataFolder(spark, data_dir)
    sessions = records.current_records(
        data["metadata_responses"], records.SESSION_FEED, records.SESSION_SCHEMA[:1]
    )
    return owners.coverage_per_session(sessions, data["manifest"], data["text_files"])


def term_check_by_owner(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the term parsed from each file path with the term of the owning session or committee."""
    data = DataFolder(spark, data_dir)
    listings = data["manifest"].filter(
        col("source").isin(*records.OWNED_FEEDS.values())
    )
    return owners.check_terms(
        listings, owners.get_owner_terms(data["metadata_responses"]), rules
    )


def committee_tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per committee, both directly and rolled up over all its subcommittees."""
    data = DataFolder(spark, data_dir)
    committees = records.current_records(
        data["metadata_responses"], records.COMMITTEE_FEED, records.COMMITTEE_SCHEMA
    )
    return owners.committee_totals(committees, data["manifest"])
