"""Compact a corpus that has accumulated many incremental loads."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from docketry.functions.text import byte_count
from docketry.operators.volume import with_file_stats
from docketry.runtime import run_concurrently, scratch
from docketry.sources.corpus import INHERITED_LOAD, Corpus, standing

# Sort each snapshot by its table's lookup columns so that Parquet statistics let readers skip most files.
SNAPSHOT_ORDER = {
    "feeds": ["source"],
    "pages": ["source", "range_id", "page_name"],
    "manifest": ["source", "page_id", "pos"],
    "originals": ["source", "doc_name"],
    "text_files": ["source", "file_name"],
    "download_log": ["source", "doc_name", "file_path", "logged_at"],
    "error_log": ["source", "logged_at"],
    "quarantine": ["doc_name"],
    "outcomes": ["response_id", "pos"],
    "page_report": ["response_id"],
}

# Maps each table to its name in the size report and its payload column, if any.
_SIZE_REPORT_TABLES = {
    "pages": ("pages", "body"),
    "originals": ("originals", "content"),
    "text_files": ("texts", "content"),
    "download_log": ("download_log", None),
    "error_log": ("error_log", None),
    "quarantine": ("quarantine", None),
}


def compact_corpus(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Merge each table's finished loads into one sorted snapshot and return :func:`compute_table_sizes`.

    Retains the latest version of each page, listing, original and text, and all ledger rows. Rows keep
    their load number, so in-progress runs are unaffected and replaying a load adds nothing. Unfinished
    loads are left untouched unless a later load has finished, in which case they are discarded.
    Missing file statistics are backfilled for texts. Compaction can be interrupted at any point and
    rerun, but must be the only writer to the corpus while it runs.
    """
    corpus = Corpus(spark, corpus_dir)
    last_finished_load = max(corpus.finished_loads(), default=INHERITED_LOAD)

    def compact_table(name: str) -> None:
        table = corpus.tables[name]
        for load in corpus.hidden_loads(name):
            if load < last_finished_load:
                table.discard(load)
        table.compact(
            last_finished_load, partial(_snapshot_rows, name), SNAPSHOT_ORDER[name]
        )

    with scratch(spark):
        run_concurrently(
            spark,
            *[
                partial(compact_table, name)
                for name in SNAPSHOT_ORDER
                if name != "page_report"
            ]
        )
        # Compact this table last: the other compactions read its directories to determine which loads are finished.
        compact_table("page_report")
    return compute_table_sizes(corpus)


def _snapshot_rows(name: str, rows: DataFrame) -> DataFrame:
    current = standing(name, rows)
    return with_file_stats(current) if name == "text_files" else current


def compute_table_sizes(corpus: Corpus) -> DataFrame:
    """Return ``n_rows`` and ``n_bytes`` per ``table_name`` and ``source`` across all files, including duplicates."""

    def get_row_sizes(
        name: str, report_name: str, payload_column: str | None
    ) -> DataFrame:
        table = corpus.tables[name]
        df = (
            corpus.spark.read.schema(table.schema).parquet(table.path)
            if table.loads()
            else table.read()
        )
        source = coalesce("source", lit("")) if "source" in df.columns else lit("")
        n_bytes = (
            byte_count(payload_column) if payload_column else lit(None).cast("bigint")
        )
        return df.select(
            lit(report_name).alias("table_name"),
            source.alias("source"),
            n_bytes.alias("n_bytes"),
        )

    row_sizes = reduce(
        DataFrame.union,
        [get_row_sizes(name, *spec) for name, spec in _SIZE_REPORT_TABLES.items()],
    )
    return row_sizes.groupBy("table_name", "source").agg(
        count("*").alias("n_rows"), F.sum("n_bytes").alias("n_bytes")
    )
