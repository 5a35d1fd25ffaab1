"""Standalone jobs that store originals and texts without running a full ingest."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, struct, to_json, when

from docketry.functions.text import (
    byte_count,
    has_word,
    signature,
    utf8_text,
    word_count,
)
from docketry.operators.downloads import (
    FETCH_ORDER,
    as_downloads,
    get_files_to_store,
    is_delivered,
    summarize_attempts,
)
from docketry.operators.extraction import (
    DEFAULT_DECODERS,
    as_text_files,
    destination,
    extract_text,
    has_decoder,
    get_latest_editor_files,
)
from docketry.operators.keyed import latest_per_key
from docketry.operators.manifest import DOCUMENT_KEY
from docketry.operators.owners import annotate_texts
from docketry.operators.volume import FILE_KEY, decode_texts, describe_files
from docketry.runtime import run_concurrently, materialize, small_arrow_batches
from docketry.settings import DEFAULT_RULES, Rules
from docketry.sources.decoders import Decoder
from docketry.sources.loose_files import export_originals, export_texts, read_files
from docketry.sources.store import Table, publish_table
from docketry.sources.tables import SCHEMAS

log = logging.getLogger(__name__)


def store_originals(file_responses: DataFrame, out_dir: str) -> DataFrame:
    """Write each document's latest successful download to ``originals`` and summarize every requested document."""
    attempts = materialize(summarize_attempts(file_responses), "attempts")
    stored = publish_table(
        get_files_to_store(file_responses, attempts),
        f"{out_dir}/originals",
        per_source=True,
    )
    checksums = stored.select(
        *DOCUMENT_KEY,
        byte_count("content").alias("n_bytes"),
        sha2("content", 256).alias("sha256"),
    )
    return attempts.join(checksums, DOCUMENT_KEY, "left")


def extract_downloaded_texts(
    downloads: DataFrame, decoders: Mapping[str, Decoder], out_dir: str
) -> DataFrame:
    """Extract text from each successful download whose extension has a decoder, and write it to ``texts``."""
    decodable = downloads.filter(
        is_delivered() & col("file_path").contains(".") & has_decoder(decoders)
    )
    extracted = extract_text(
        decodable.withColumn("signature", signature(col("content"))), decoders
    )
    with small_arrow_batches(downloads.sparkSession):
        results = materialize(
            extracted.drop("content").withColumn("n_words", word_count(col("text"))),
            "extracted",
        )
    publish_table(
        results.filter(col("status") == "ok").drop("status", "error"),
        f"{out_dir}/texts",
        per_source=True,
    )
    return results


def route_downloads(
    file_responses: DataFrame,
    out_dir: str,
    decoders: Mapping[str, Decoder] = DEFAULT_DECODERS,
) -> DataFrame:
    """Route each response independently to ``texts``, ``quarantine``, ``error_log`` or ``undecoded``."""
    downloads = as_downloads(file_responses)
    # Files with no matching decoder go directly from the input to their table, so their bytes are written only once.
    rejected_by_decoder = has_decoder(decoders) & (col("status") == "no_decoder")
    routing_columns = {
        "destination": destination(),
        "content": when(rejected_by_decoder, col("content")),
    }
    with small_arrow_batches(downloads.sparkSession):
        classified = materialize(
            extract_text(downloads, decoders).withColumns(routing_columns), "judged"
        )
    unsupported = downloads.filter(is_delivered() & ~has_decoder(decoders))
    undecoded = unsupported.union(
        classified.filter(rejected_by_decoder).select(*downloads.columns)
    )

    def filter_by_status(status: str) -> DataFrame:
        return classified.filter(col("status") == status)

    latest = latest_per_key(
        filter_by_status("ok").select(*DOCUMENT_KEY, *FETCH_ORDER, "text"),
        DOCUMENT_KEY,
        FETCH_ORDER,
    )
    texts = as_text_files(latest, "fetched_at")
    request_json = to_json(
        struct("fetch_id", col("file_path").alias("FilePath"))
    ).alias("doc")
    errors = filter_by_status("error").select(
        "source", request_json, "error", col("fetched_at").alias("logged_at")
    )
    run_concurrently(
        classified.sparkSession,
        lambda: publish_table(texts, f"{out_dir}/texts", per_source=True),
        lambda: publish_table(
            filter_by_status("corrupt").select("doc_name").distinct(),
            f"{out_dir}/quarantine",
        ),
        lambda: publish_table(errors, f"{out_dir}/error_log"),
        lambda: publish_table(undecoded, f"{out_dir}/undecoded", per_source=True),
    )
    return classified.select("fetch_id", *DOCUMENT_KEY, "status", "destination")


def load_text_corpus(text_files: DataFrame, out_dir: str) -> DataFrame:
    """Write a text store's decoded ``texts`` and ``invalid_files``, and return a summary of every file."""
    file_stats, _ = run_concurrently(
        text_files.sparkSession,
        lambda: materialize(describe_files(text_files), "files"),
        lambda: publish_table(
            decode_texts(text_files), f"{out_dir}/texts", per_source=True
        ),
    )
    publish_table(
        file_stats.filter(col("state") == "invalid_utf8").select(*FILE_KEY),
        f"{out_dir}/invalid_files",
    )
    return file_stats


def export_and_verify_texts(text_files: DataFrame, out_dir: str) -> DataFrame:
    """Export texts as individual files, read them back and return each file's size and checksum."""
    return _verify_export(export_texts(text_files, out_dir), out_dir)


def export_and_verify_originals(originals: DataFrame, out_dir: str) -> DataFrame:
    """Export downloaded documents as individual files, read them back and return each file's size and checksum."""
    return _verify_export(export_originals(originals, out_dir), out_dir)


def _verify_export(exported: DataFrame, out_dir: str) -> DataFrame:
    """Read back and checksum the exported files. Failed writes are logged and recorded in ``refused_names``."""
    rejected = exported.dropna(subset="refusal").select("path", "refusal")
    if n_rejected := rejected.count():
        Table.like(rejected, f"{out_dir}/refused_names").append(rejected)
        log.warning(
            "%d files could not be written under their names. See %s/refused_names.",
            n_rejected,
            out_dir,
        )
    files = read_files(exported.filter(col("refusal").isNull()), out_dir)
    return files.select(
        "path",
        byte_count("content").alias("n_bytes"),
        sha2("content", 256).alias("sha256"),
    )


def publish_annotated(
    text_files: DataFrame,
    manifest: DataFrame,
    owners: DataFrame,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write readable texts with their record, term and owner to ``texts``, and the rest to ``unusable_files``.

    A rerun fully overwrites both tables, including sources that are no longer in the input.
    """
    texts = annotate_texts(
        decode_texts(text_files).drop("doc_name"), manifest, owners, rules
    )
    unusable = text_files.filter(~has_word(utf8_text(col("content"))).eqNullSafe(True))
    published, _ = run_concurrently(
        text_files.sparkSession,
        lambda: publish_table(texts, f"{out_dir}/texts", per_source=True),
        lambda: publish_table(
            describe_files(unusable).select(*FILE_KEY, "state"),
            f"{out_dir}/unusable_files",
        ),
    )
    return published


def text_store(spark: SparkSession, out_dir: str) -> Table:
    """Return the text store under ``out_dir``. ``open_id`` identifies the editor session of a backfilled text."""
    return Table(
        spark,
        f"{out_dir}/text_files",
        f"{SCHEMAS['text_files']}, open_id bigint",
        FILE_KEY,
        per_source=True,
    )


def backfill_texts(store: Table, word_contents: DataFrame) -> DataFrame:
    """Insert the editor texts whose files are missing from the store, and return the inserted rows."""
    return store.append_new(get_latest_editor_files(word_contents), FILE_KEY)
