"""Queries on the manifest of listed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docketry.jobs import merges
from docketry.operators import manifest
from docketry.operators.pages import filter_by_feed_type
from docketry.runtime import run_concurrently, new_work_dir
from docketry.settings import DEFAULT_RULES, Rules
from docketry.sources.data_folder import DataFolder
from docketry.sources.store import publish_table


def _load_document_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return filter_by_feed_type(data["manifest"], data["feeds"])


def files_per_term_format(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each document feed's distinct records per parliamentary term and file format."""
    return manifest.count_formats(_load_document_listings(spark, data_dir), rules)


def enrich_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write records enriched with document name, format and term, routing null paths to a rejected table."""
    manifest_df = DataFolder(spark, data_dir)["manifest"]
    out_dir = out_dir or new_work_dir(spark, "manifest")
    listings_df = manifest_df.select(
        *manifest.PAGE_KEY, "pos", "record_id", "file_path"
    )
    enriched_df = manifest.enrich(listings_df, rules).select(
        *manifest.PAGE_KEY,
        "pos",
        "record_id",
        "doc_name",
        "file_format",
        "record_term",
        "term",
    )
    published_df, _ = run_concurrently(
        spark,
        lambda: publish_table(
            enriched_df.distinct(), f"{out_dir}/enriched", per_source=True
        ),
        lambda: publish_table(
            manifest_df.filter(col("file_path").isNull()).distinct(),
            f"{out_dir}/rejected",
        ),
    )
    return published_df


def distinct_records(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate archived records, keeping the first occurrence of each and counting its copies."""
    return manifest.deduplicate_records(
        manifest.enrich(DataFolder(spark, data_dir)["manifest"], rules)
    )


def record_counts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count pages, total records and distinct records per source."""
    return manifest.count_records(DataFolder(spark, data_dir)["manifest"], rules)


def term_scope_comparison(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare format counts under page-level and record-level term assignment."""
    return manifest.compare_term_scopes(_load_document_listings(spark, data_dir), rules)


def term_format_matrix(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pivot the format counts to one row per source and term, with one column per main format."""
    return manifest.format_matrix(files_per_term_format(spark, data_dir, rules))


def plan_cursor_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document feed into cursor ranges of similar size for a parallel crawl."""
    return manifest.split_cursor_ranges(_load_document_listings(spark, data_dir))


def manifest_page_replace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the new crawl into the stored manifest, fully overwriting each refetched page."""
    data = DataFolder(spark, data_dir)
    store = merges.manifest_store(
        data["manifest"], out_dir or new_work_dir(spark, "manifest")
    )
    merges.replace_pages(store, data["feed_responses"])
    merged_df = merges.read_merged_manifest(store)
    return merged_df.select(
        *manifest.PAGE_KEY, "pos", "record_id", "file_path", "archived_at", "action"
    )


def record_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the new crawl into the current records table, updating only when the incoming version is newer."""
    data = DataFolder(spark, data_dir)
    store = merges.record_store(
        data["manifest"], out_dir or new_work_dir(spark, "records")
    )
    merges.upsert_records(store, data["feed_responses"])
    return merges.read_merged_records(store)


def record_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each record's version history (SCD Type 2), with validity intervals based on archive time."""
    history_df = manifest.build_version_history(DataFolder(spark, data_dir)["manifest"])
    return publish_table(history_df, out_dir or new_work_dir(spark, "history"))


def linked_record_groups(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find connected components of records that ever shared a file name, since their text files may collide."""
    return manifest.group_linked_records(DataFolder(spark, data_dir)["manifest"], rules)
