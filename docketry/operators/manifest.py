"""Term enrichment, deduplication, counts and history for the manifest (one row per record of an archived page)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    expr,
    lag,
    lead,
    lit,
    min_by,
    sha2,
    shiftright,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from docketry.functions import paths
from docketry.operators.graphs import connected_components
from docketry.operators.keyed import lookup_join
from docketry.operators.ordered import number_runs, with_running_totals, with_next_run
from docketry.runtime import materialize
from docketry.settings import DEFAULT_RULES, UNKNOWN_TERM, Rules
from docketry.sources.store import LOAD

PAGE_KEY = ["source", "page_id"]
PAGE_COPY_KEY = [*PAGE_KEY, LOAD]
RECORD_KEY = ["source", "record_id"]
DOCUMENT_KEY = ["source", "doc_name"]
FORMAT_GROUP_KEY = ["source", "term", "file_format"]

# A record's non-key columns. Rows of the same record that match on all of them are duplicates.
RECORD_VALUE_COLUMNS = ["owner_id", "kind", "title", "file_path", "updated_at"]

# The order in which rows were archived.
ARCHIVE_ORDER = ["archived_at", "page_id", "pos"]

MAIN_FORMATS = ("doc", "docx", "pdf", "tif")


def filter_with_path(records: DataFrame) -> DataFrame:
    """Keep records with a non-null file path and add ``doc_name``."""
    return records.filter(col("file_path").isNotNull()).withColumn(
        "doc_name", paths.doc_name("file_path")
    )


def filter_word_documents(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep records that reference a Word file and add ``doc_name``."""
    return filter_with_path(records).filter(paths.is_word_path("file_path", rules))


def deduplicate_manifest(manifest: DataFrame) -> DataFrame:
    """Drop exact duplicate rows, which can only occur on pages with a duplicate position.

    Those pages are identified from key columns and materialized, so Spark knows the set is small
    and can avoid shuffling the other pages.
    """
    keyed = manifest.withColumn("_page", xxhash64(*PAGE_KEY))
    # A bitmap with one bit per position lets each task aggregate 64 rows of a page into one.
    n_positions = zeroifnull(bit_count(bit_or(expr("shiftleft(1L, pmod(pos, 64))"))))
    buckets = keyed.groupBy("_page", shiftright("pos", 6)).agg(
        (count("*") > n_positions).alias("repeats")
    )
    affected_pages = materialize(buckets.filter("repeats").select("_page"), "repeating")
    deduplicated = keyed.join(affected_pages, "_page", "left_semi").distinct()
    return (
        keyed.join(affected_pages, "_page", "left_anti")
        .unionByName(deduplicated)
        .select(*manifest.columns)
    )


def summarize_pages(
    manifest: DataFrame, rules: Rules = DEFAULT_RULES, keys: Sequence[str] = PAGE_KEY
) -> DataFrame:
    """Return each page's first path-derived ``term``, ``n_rows`` and ``n_rejected`` (rows without a path)."""
    term = col("term")
    per_page = manifest.withColumn(
        "term", paths.own_term(col("file_path"), rules)
    ).groupBy(*keys)
    return per_page.agg(
        min_by(term, when(term.isNotNull(), col("pos"))).alias("term"),
        count("*").alias("n_rows"),
        count_if(col("file_path").isNull()).alias("n_rejected"),
    )


def with_page_term(
    df: DataFrame,
    manifest: DataFrame,
    rules: Rules = DEFAULT_RULES,
    page_copies: DataFrame | None = None,
) -> DataFrame:
    """Add ``term``: the first term found in a file path on the row's ``manifest`` page, or -1 if there is none.

    Terms are aggregated to one row per page and joined back, so ``df`` may be filtered or
    aggregated first, and no page has to fit in a single task.

    If the manifest contains pages from multiple loads, pass as ``page_copies`` the :func:`summarize_pages`
    row of each ``PAGE_COPY_KEY`` to keep. The same join then drops the rows of all other copies.
    """
    if page_copies is None:
        joined = lookup_join(
            df, summarize_pages(manifest, rules).select(*PAGE_KEY, "term"), PAGE_KEY
        )
    else:
        joined = lookup_join(
            df, page_copies.select(*PAGE_COPY_KEY, "term"), PAGE_COPY_KEY, "inner"
        )
    return joined.fillna(UNKNOWN_TERM, ["term"])


def enrich(manifest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep rows with a path and add ``doc_name``, ``file_format``, ``record_term`` and the page-level ``term``."""
    derived = {
        "file_format": paths.file_format("file_path"),
        "record_term": paths.own_term(col("file_path"), rules),
    }
    return with_page_term(filter_with_path(manifest), manifest, rules).withColumns(
        derived
    )


def deduplicate_records(enriched: DataFrame) -> DataFrame:
    """Deduplicate by record key, term and values, keeping the first page and position and adding ``n_copies``."""
    return (
        enriched.groupBy(*RECORD_KEY, "term", *RECORD_VALUE_COLUMNS)
        .agg(
            F.min(struct("page_id", "pos")).alias("place"), count("*").alias("n_copies")
        )
        .select("source", "place.*", "term", "record_id", "file_path", "n_copies")
    )


def _hash_records(
    manifest: DataFrame, rules: Rules, page_copies: DataFrame | None = None
) -> DataFrame:
    """Project rows with a path to their terms, format and a SHA-256 ``digest`` that replaces the record in shuffles."""
    # JSON serialization would truncate timestamps to milliseconds.
    value_cols = [
        unix_micros(name) if name == "updated_at" else name
        for name in RECORD_VALUE_COLUMNS
    ]
    hashed = filter_with_path(manifest).select(
        *(PAGE_KEY if page_copies is None else PAGE_COPY_KEY),
        paths.file_format("file_path").alias("file_format"),
        coalesce(paths.own_term(col("file_path"), rules), lit(UNKNOWN_TERM)).alias(
            "record_term"
        ),
        unhex(sha2(to_json(struct("record_id", *value_cols)), 256)).alias("digest"),
    )
    return with_page_term(hashed, manifest, rules, page_copies)


def count_formats(manifest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count distinct records with a path per source, page term and file format."""
    records = _hash_records(manifest, rules)
    return records.groupBy(*FORMAT_GROUP_KEY).agg(
        count_distinct("digest").alias("n_files")
    )


def count_records(
    manifest: DataFrame,
    rules: Rules = DEFAULT_RULES,
    page_copies: DataFrame | None = None,
) -> DataFrame:
    """Count pages, rows, rows without a path and distinct records per source, with totals across sources.

    See :func:`with_page_term` for ``page_copies``.
    """
    per_source = _hash_records(manifest, rules, page_copies).groupBy("source")
    pages = summarize_pages(manifest, rules) if page_copies is None else page_copies
    counts = pages.groupBy("source").agg(
        count("page_id").alias("n_pages"),
        *[F.sum(name).alias(name) for name in ("n_rows", "n_rejected")],
    )
    counts = counts.join(
        per_source.agg(count_distinct("term", "digest").alias("n_distinct")),
        "source",
        "left",
    )
    global_window = (
        Window.partitionBy()
    )  # A single partition is safe: there is only one row per source.
    totals = {
        f"total_{name}": F.sum(f"n_{name}").over(global_window)
        for name in ("rows", "distinct")
    }
    return counts.fillna(0).withColumns(totals)


def compare_term_scopes(manifest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count distinct records per source, term and format, by both page-level and record-level term."""
    scopes = explode(
        create_map(lit("page"), "term", lit("record"), "record_term")
    ).alias("scope", "term")
    return (
        _hash_records(manifest, rules)
        .select("source", "file_format", "digest", scopes)
        .groupBy(*FORMAT_GROUP_KEY, "digest")
        .agg(
            bool_or(col("scope") == "page").alias("page"),
            bool_or(col("scope") == "record").alias("record"),
        )
        .groupBy(*FORMAT_GROUP_KEY)
        .agg(
            count_if("page").alias("n_by_page"), count_if("record").alias("n_by_record")
        )
    )


def format_matrix(
    counts: DataFrame, formats: Sequence[str] = MAIN_FORMATS
) -> DataFrame:
    """Pivot format counts to one column per main format and add each term's share of its source."""
    file_format = col("file_format")
    n_files = col("n_files")
    conditions = {name: file_format == name for name in formats} | {
        "other": ~file_format.isin(*formats)
    }
    pivoted = counts.groupBy("source", "term").agg(
        *[
            F.sum(when(condition, n_files).otherwise(0)).alias(f"n_{name}")
            for name, condition in conditions.items()
        ],
        F.sum(n_files).alias("n_files"),
    )
    return pivoted.withColumn(
        "share_of_source", n_files / F.sum(n_files).over(Window.partitionBy("source"))
    )


def split_cursor_ranges(manifest: DataFrame, n_slices: int = 16) -> DataFrame:
    """Split each feed into up to ``n_slices`` page-aligned ranges of similar size, each with a ``resume_link``."""
    pages = manifest.groupBy(*PAGE_KEY).agg(
        count_distinct("pos").alias("size"), F.max("record_id").alias("last_id")
    )
    pages = materialize(pages, "page-sizes")
    totals = pages.groupBy("source").agg(F.sum("size").alias("total"))
    slices = (
        lookup_join(
            with_running_totals(
                pages, ["source"], ["last_id", "page_id"], so_far=col("size")
            ),
            totals,
            ["source"],
        )
        .groupBy(
            "source",
            expr(f"int({n_slices:d} * (so_far - size) div total)").alias("slice_no"),
        )
        .agg(
            count("*").alias("n_pages"),
            F.sum("size").alias("n_records"),
            F.max("last_id").alias("last_record_id"),
        )
    )
    prev_last_id = lag("last_record_id").over(
        Window.partitionBy("source").orderBy("slice_no")
    )
    return slices.withColumn(
        "resume_link",
        concat(lit("?$skiptoken="), prev_last_id.cast("string"), lit("L")),
    )


def with_stop_links(slices: DataFrame) -> DataFrame:
    """Add ``stop_link``, the start of the feed's next range, to the output of :func:`split_cursor_ranges`."""
    return slices.withColumn(
        "stop_link",
        lead("resume_link").over(Window.partitionBy("source").orderBy("slice_no")),
    )


def build_version_history(manifest: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a record's archived values were unchanged."""
    snapshots = manifest.select(
        *RECORD_KEY, *ARCHIVE_ORDER, *RECORD_VALUE_COLUMNS
    ).distinct()
    versions = (
        number_runs(snapshots, RECORD_KEY, ARCHIVE_ORDER, RECORD_VALUE_COLUMNS)
        .groupBy(*RECORD_KEY, "run_no", "title", "file_path", "updated_at")
        .agg(count("*").alias("n_sightings"), F.min("archived_at").alias("valid_from"))
    )
    return with_next_run(
        materialize(versions, "versions"), RECORD_KEY, "valid_from", "valid_to"
    ).select(
        *RECORD_KEY,
        col("run_no").cast("int").alias("version_no"),
        *["title", "file_path", "updated_at", "n_sightings", "valid_from", "valid_to"],
    )


def group_linked_records(
    manifest: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group each source's records into connected components linked by shared Word file names.

    Each record is linked only to the lowest record ID for a name, which avoids a pairwise explosion on common names.
    """
    names = materialize(
        filter_word_documents(manifest, rules)
        .select(*RECORD_KEY, "doc_name")
        .distinct(),
        "names",
    )
    min_ids = names.groupBy(*DOCUMENT_KEY).agg(F.min("record_id").alias("peer"))
    edges = lookup_join(names, min_ids, DOCUMENT_KEY).select(
        "source", col("record_id").alias("node"), "peer"
    )
    edges = materialize(edges, "ties")
    components = connected_components(
        edges.filter(col("node") != col("peer")).distinct()
    )
    members = (
        edges.groupBy("source", "node")
        .agg(count_if(col("node") == col("peer")).alias("n_anchored"))
        .join(components, ["source", "node"], "left")
        .select(
            "source",
            col("node").alias("record_id"),
            coalesce("peer", "node").alias("group_id"),
            "n_anchored",
        )
    )
    sizes = members.groupBy("source", "group_id").agg(
        count("*").alias("n_records"), F.sum("n_anchored").alias("n_names")
    )
    return lookup_join(members, sizes, ["source", "group_id"]).select(
        *RECORD_KEY, "group_id", "n_records", "n_names"
    )
