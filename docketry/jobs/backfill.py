"""Backfill a corpus's missing texts from its stored originals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from docketry.functions import paths
from docketry.jobs.attempts import extract_texts, get_successful_texts, record
from docketry.operators.extraction import WORD_DECODERS, has_decoder
from docketry.operators.keyed import latest_per_key
from docketry.operators.manifest import DOCUMENT_KEY
from docketry.operators.triage import exclude_quarantined
from docketry.operators.volume import FILE_KEY
from docketry.runtime import materialize, repartition_if_needed
from docketry.sources.corpus import Corpus
from docketry.sources.decoders import Decoder
from docketry.sources.store import LOAD

# Columns copied from a document's latest log entry into its new one.
_LISTING_COLUMNS = ["record_id", "kind", "response_id", "pos", "record"]


def backfill_from_originals(
    corpus: Corpus, decoders: Mapping[str, Decoder] = WORD_DECODERS
) -> DataFrame:
    """Extract every stored original that has no text and is not quarantined, in a single new load.

    Nothing is downloaded and no text is overwritten. Every attempt is logged, even if the document has no
    previous log entry, and corrupt files are quarantined by name. Files that need another decoder stay
    pending. Returns ``source, doc_name, status, text, n_boxes, n_words`` for each processed file.
    """
    load = corpus.begin_load()
    originals = corpus.current("originals")
    responses = repartition_if_needed(originals).join(
        _find_pending_documents(corpus, originals.filter(has_decoder(decoders))),
        DOCUMENT_KEY,
    )
    attempts = extract_texts(
        responses.withColumn("logged_at", current_timestamp()), decoders
    )
    entries = attempts.filter(col("status") != "no_decoder")
    record(
        corpus,
        get_successful_texts(attempts),
        entries,
        load,
        quarantine=corpus.read("quarantine"),
    )
    corpus.finish_load(load)
    return attempts.select(*DOCUMENT_KEY, "status", "text", "n_boxes", "n_words")


def _find_pending_documents(corpus: Corpus, originals: DataFrame) -> DataFrame:
    """Select pending documents by name and materialize them, so Spark can discard other files' content on read."""
    doc_keys = originals.select(
        *DOCUMENT_KEY, paths.text_file_name("doc_name").alias("file_name")
    )
    missing_text = doc_keys.join(
        corpus.read("text_files").select(*FILE_KEY), FILE_KEY, "left_anti"
    ).select(*DOCUMENT_KEY)
    log = corpus.read("download_log").withColumn(
        "doc_name", paths.doc_name("file_path")
    )
    order_by = [LOAD, "logged_at", *_LISTING_COLUMNS]
    listings = latest_per_key(
        log.select(*DOCUMENT_KEY, *order_by), DOCUMENT_KEY, order_by
    ).select(*DOCUMENT_KEY, *_LISTING_COLUMNS)
    pending_docs = exclude_quarantined(missing_text, corpus.read("quarantine"))
    return materialize(pending_docs.join(listings, DOCUMENT_KEY, "left"), "waiting")
