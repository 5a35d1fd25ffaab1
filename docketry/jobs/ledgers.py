"""Append CSV ledger files to the stored ledgers.

Duplicate rows are part of the history and are preserved. Each entry records the file it came from,
which makes appending a file idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc, lit, when

from docketry.functions.odata import Field
from docketry.operators.records import FILE_PATH, KIND, RECORD_ID
from docketry.runtime import run_concurrently, materialize
from docketry.sources.ledger_csv import parse_csv
from docketry.sources.store import CSV_FORMAT, LOAD, Table, publish_csv
from docketry.sources.tables import SCHEMAS, create_empty_df

DOWNLOAD_CSV = (RECORD_ID, KIND, FILE_PATH)
ERROR_CSV = (Field("doc", "doc"), Field("error", "error"))
QUARANTINE_CSV = (Field("doc_name", "doc_name"),)

REJECTED_SCHEMA = "file_id bigint, line_no int, line string, reason string"


class Ledger:
    """A ledger stored under ``out_dir``. Load 0 holds the seed entries, if any."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        name: str,
        earlier: DataFrame | None = None,
    ):
        schema = f"{SCHEMAS[name]}, origin string"
        self.entries = Table(
            spark, f"{out_dir}/{name}", schema, per_source=name == "download_log"
        )
        self.rejected = Table(spark, f"{out_dir}/{name}_rejected", REJECTED_SCHEMA)
        earlier = create_empty_df(spark, SCHEMAS[name]) if earlier is None else earlier
        self.entries.seed(earlier.withColumn("origin", lit(None).cast("string")))

    def add(self, entries: DataFrame, rejected: DataFrame) -> None:
        """Append entries and rejected rows, skipping origins that have already been loaded."""
        run_concurrently(
            entries.sparkSession,
            lambda: self.entries.append_new(entries, ["origin"]),
            lambda: self.rejected.append_new(rejected, ["file_id"]),
        )

    def read(self, *, newest_first: bool = False) -> DataFrame:
        """Return all entries, with ``is_new`` set to false for seed entries."""
        entries = self.entries.read().withColumn("is_new", col("origin").isNotNull())
        return (entries.orderBy(desc(LOAD)) if newest_first else entries).drop(
            "origin", LOAD
        )


def _split_rows(
    ledger_files: DataFrame,
    ledger_name: str,
    schema: Sequence[Field],
    is_complete: Column,
    whole: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Parse one ledger's CSV files and return the valid and rejected rows."""
    reject_reason = when(col("ragged"), "wrong_field_count").when(
        ~is_complete, "missing_value"
    )
    rows = parse_csv(
        ledger_files.filter(col("ledger") == ledger_name), schema
    ).withColumn("reason", reject_reason)
    rows = rows if whole else rows.drop("names", "values")
    is_valid = col("reason").isNull()
    rows = materialize(
        rows.withColumn("line", when(~is_valid, col("line"))), "ledger-rows"
    )
    audit_columns = {
        "origin": concat_ws(":", lit("file"), "file_id"),
        "logged_at": col("written_at"),
    }
    return rows.filter(is_valid).withColumns(audit_columns), rows.filter(~is_valid)


def parse_download_rows(
    ledger_files: DataFrame, *, whole: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse the download files into valid and rejected rows. A valid row needs an integer Id and a FilePath.

    If ``whole`` is set, rows retain the ``names`` and ``values`` of every column in their file.
    """
    is_complete = col("record_id").isNotNull() & col("file_path").isNotNull()
    return _split_rows(ledger_files, "download", DOWNLOAD_CSV, is_complete, whole)


def append_downloads(ledger: Ledger, ledger_files: DataFrame) -> None:
    """Append the valid rows from :func:`parse_download_rows` with a null status."""
    entries, rejected = parse_download_rows(ledger_files)
    ledger.add(entries.withColumn("status", lit(None).cast("string")), rejected)


def append_errors(ledger: Ledger, ledger_files: DataFrame) -> None:
    """Append the error files' rows, preserving their JSON and messages exactly as they were before CSV quoting."""
    ledger.add(*_split_rows(ledger_files, "error", ERROR_CSV, lit(True)))


def append_quarantined(
    quarantine: Ledger, ledger_files: DataFrame, word_contents: DataFrame
) -> None:
    """Append the names of documents that are listed in the quarantine files or failed to open in an editor."""
    entries, rejected = _split_rows(
        ledger_files, "quarantine", QUARANTINE_CSV, lit(True)
    )
    origin = concat_ws(":", lit("open"), "open_id")
    failed_opens = word_contents.filter(col("body").isNull()).select("doc_name", origin)
    quarantine.add(entries.select("doc_name", "origin").union(failed_opens), rejected)


def export_quarantine(quarantine: DataFrame, path: str) -> str:
    """Write the quarantined names as CSV with a single ``doc_name`` column, and return the output directory."""
    return publish_csv(quarantine.select("doc_name").dropna(), path)


def export_log(log_df: DataFrame, path: str) -> DataFrame:
    """Write a log as CSV partitioned by source, latest entry first, and read it back.

    A large log is split across multiple files whose names sort in the same order.
    """
    folder = publish_csv(log_df.orderBy("source", desc("logged_at")), path, ["source"])
    # With the default nullValue, the reader would also parse quoted empty strings as null.
    reader = log_df.sparkSession.read.schema(log_df.schema).options(
        multiLine=True, nullValue="\0null", **CSV_FORMAT
    )
    return reader.csv(folder).select(*log_df.columns)
