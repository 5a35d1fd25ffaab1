"""Incremental corpus refresh: re-download and re-extract texts whose records have changed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, when

from docketry.functions import paths
from docketry.jobs.attempts import (
    download,
    extract_texts,
    get_successful_texts,
    record,
    minimal_record_json,
)
from docketry.operators.coverage import find_stale_texts
from docketry.operators.downloads import Fetcher
from docketry.operators.extraction import DEFAULT_DECODERS
from docketry.operators.keyed import flag_members
from docketry.operators.manifest import DOCUMENT_KEY, filter_with_path
from docketry.operators.volume import FILE_KEY, with_file_stats
from docketry.runtime import materialize
from docketry.settings import DEFAULT_RULES, Rules
from docketry.sources.corpus import Corpus, get_latest_files
from docketry.sources.decoders import Decoder
from docketry.sources.store import LOAD


def refresh_texts(
    corpus: Corpus,
    listings: DataFrame,
    fetch: Fetcher,
    rules: Rules = DEFAULT_RULES,
    decoders: Mapping[str, Decoder] = DEFAULT_DECODERS,
    downloads_per_batch: int | None = None,
) -> DataFrame:
    """Re-download, in one new load, each text that is older than the ``updated_at`` of any of its ``listings``.

    A stored text is replaced only if the attempt yields a new one. Returns each stale text's ``outcome``,
    with its stored modification time, size and checksum after the refresh.
    """
    load = corpus.begin_load()
    modified_times = get_latest_files(
        corpus.read("text_files").select(*FILE_KEY, "modified_at", LOAD)
    )
    stale = filter_with_path(
        find_stale_texts(modified_times, listings, "record_id", "kind")
    )
    skip_reason = when(
        ~paths.is_word_path("file_path", rules), "unsupported_format"
    ).when(col("blocked"), "corrupted")
    stale = flag_members(
        stale, corpus.read("quarantine").select("doc_name"), "blocked"
    ).withColumn("skipped", skip_reason)
    stale = materialize(stale.withColumn("asked_at", current_timestamp()), "stale")

    attempts = extract_texts(
        download(
            corpus, stale.filter("skipped IS NULL"), fetch, load, downloads_per_batch
        ),
        decoders,
    )
    results = stale.join(
        attempts.select(*DOCUMENT_KEY, "status", "n_words", "error", "fetched_at"),
        DOCUMENT_KEY,
        "left",
    )
    log_columns = {
        "logged_at": coalesce("fetched_at", "asked_at"),
        "record": minimal_record_json(),
        "response_id": lit(None).cast("bigint"),
        "pos": lit(None).cast("int"),
    }
    record(
        corpus,
        get_successful_texts(attempts),
        results.dropna(subset="status").withColumns(log_columns),
        load,
    )
    corpus.finish_load(load)

    versions = with_file_stats(
        corpus.read("text_files").join(stale, FILE_KEY, "left_semi")
    )
    latest = get_latest_files(
        versions.select(*FILE_KEY, "modified_at", "n_bytes", "sha256", LOAD)
    )
    return results.select(
        *FILE_KEY, "file_path", coalesce("skipped", "status").alias("outcome")
    ).join(latest, FILE_KEY)
