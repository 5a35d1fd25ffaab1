"""Download corpus documents, extract their text and log each attempt."""

import math
from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from docketry.functions.text import byte_count, word_count
from docketry.operators.downloads import Fetcher, is_delivered
from docketry.operators.extraction import as_text_files, extract_text
from docketry.operators.keyed import latest_per_key
from docketry.operators.manifest import DOCUMENT_KEY
from docketry.operators.records import FILE_PATH, KIND, RECORD_ID
from docketry.operators.triage import exclude_quarantined
from docketry.runtime import (
    run_concurrently,
    materialize,
    small_arrow_batches,
    new_work_dir,
)
from docketry.sources.corpus import INHERITED_LOAD, Corpus
from docketry.sources.decoders import Decoder
from docketry.sources.folders import PartitionedFolder
from docketry.sources.store import LOAD

REQUEST_COLUMNS = [*DOCUMENT_KEY, "file_path"]


def get_latest_attempts(corpus: Corpus, *columns: str) -> DataFrame:
    """Return the latest download log entry for each document, excluding inherited entries."""
    entries = corpus.read("download_log").filter(col(LOAD) > INHERITED_LOAD)
    return latest_per_key(
        entries.select(*DOCUMENT_KEY, LOAD, *columns), DOCUMENT_KEY, [LOAD]
    )


def download(
    corpus: Corpus,
    queue: DataFrame,
    fetch: Fetcher,
    load: int,
    batch_size: int | None = None,
) -> DataFrame:
    """Download the documents in ``queue`` and return the stored responses. ``queue`` is evaluated more than once.

    Responses are persisted in batches of about ``batch_size`` documents before any further processing. Those
    stored by an interrupted load and not logged since are reused instead of being requested again.
    """
    originals = corpus.originals
    requests = queue.select(*REQUEST_COLUMNS)
    uncommitted = originals.read(
        set(originals.loads()) - {INHERITED_LOAD, *corpus.finished_loads()}
    )
    recoverable_keys = None
    if not uncommitted.isEmpty():
        last_logged = (
            corpus.history(requests)
            .attempts.groupBy(*DOCUMENT_KEY)
            .agg(F.max(LOAD).alias("logged_in"))
        )
        unlogged = uncommitted.join(last_logged, DOCUMENT_KEY, "left").filter(
            col(LOAD) > coalesce("logged_in", lit(-1))
        )
        recoverable_keys = (
            unlogged.join(requests, REQUEST_COLUMNS, "left_semi")
            .groupBy(*REQUEST_COLUMNS)
            .agg(F.max(LOAD).alias(LOAD))
        )
        recoverable_keys = materialize(recoverable_keys, "left-over")
        requests = requests.join(recoverable_keys, REQUEST_COLUMNS, "left_anti")

    for batch in split_into_batches(requests, batch_size) if batch_size else [requests]:
        content = when(is_delivered(), coalesce("content", lit(b"")))
        originals.append_leg(fetch(batch).withColumn("content", content), load)

    current_responses = originals.read([load])
    if recoverable_keys is None:
        return current_responses.drop(LOAD)
    recovered_responses = uncommitted.filter(col(LOAD) != load).join(
        recoverable_keys, [*REQUEST_COLUMNS, LOAD], "left_semi"
    )
    return current_responses.unionByName(recovered_responses).drop(LOAD)


def split_into_batches(requests: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Yield batches of about ``batch_size`` requests, partitioned on disk once so each reads only its own partition."""
    spark = requests.sparkSession
    n_batches = math.ceil(requests.count() / batch_size)
    if n_batches == 1:
        yield requests
    elif n_batches:
        staging_dir = PartitionedFolder(spark, new_work_dir(spark, "legs"))
        batched_requests = requests.withColumn(
            "leg", pmod(xxhash64(*DOCUMENT_KEY), lit(n_batches))
        )
        batched_requests.repartition("leg").write.partitionBy("leg").parquet(
            staging_dir.path
        )
        for batch_no in staging_dir.numbers("leg"):
            yield spark.read.schema(requests.schema).parquet(
                f"{staging_dir.path}/leg={batch_no}"
            )


def extract_texts(responses: DataFrame, decoders: Mapping[str, Decoder]) -> DataFrame:
    """Extract and materialize each response's ``status``, ``text`` and ``n_words``, dropping the binary content."""
    extracted = extract_text(responses, decoders).withColumn(
        "n_words", word_count(col("text"))
    )
    with small_arrow_batches(responses.sparkSession):
        return materialize(extracted.drop("content"), "attempts")


def get_successful_texts(attempts: DataFrame) -> DataFrame:
    """Return the texts of successful attempts as ``text_files`` rows."""
    files = as_text_files(
        attempts.filter(col("status") == "ok"), "fetched_at", "n_words"
    )
    metadata_columns = {
        "n_bytes": byte_count("content"),
        "sha256": sha2("content", 256),
        "readable": lit(True),
    }
    return files.withColumns(metadata_columns)


def minimal_record_json() -> Column:
    """Build a JSON feed record for a listing that only has typed columns available."""
    return to_json(
        struct(
            *[
                col(field.column).alias(field.name)
                for field in (RECORD_ID, KIND, FILE_PATH)
            ]
        )
    )


def record(
    corpus: Corpus,
    texts: DataFrame,
    entries: DataFrame,
    load: int,
    errors: DataFrame | None = None,
    quarantine: DataFrame | None = None,
) -> None:
    """Store ``texts``, log ``entries``, append failures and ``errors`` to the error log, and quarantine corrupt files.

    If the existing ``quarantine`` is provided, each document name is quarantined only once.
    """
    batch_id = lit(load).cast("bigint")
    corrupt_names = entries.filter(col("status") == "corrupt").select("doc_name")
    failures = entries.filter(col("status") == "error").selectExpr(
        "source", "record AS doc", "error", "logged_at"
    )
    rows_by_table = {
        "text_files": texts,
        "download_log": entries.withColumn("batch_id", batch_id),
        "error_log": (
            failures if errors is None else failures.union(errors)
        ).withColumn("batch_id", batch_id),
        "quarantine": (
            corrupt_names
            if quarantine is None
            else exclude_quarantined(corrupt_names.distinct(), quarantine)
        ),
    }
    run_concurrently(
        corpus.spark,
        *[
            partial(corpus.tables[name].append, df, load)
            for name, df in rows_by_table.items()
        ],
    )
