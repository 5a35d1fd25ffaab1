"""DataFrame utilities shared across operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, first, struct, xxhash64

from docketry.llm.columns import doc_id, variant
from docketry.runtime import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action. Use when results are persisted elsewhere.

    Executors then only need enough disk for the job's largest step, rather than all steps combined.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage, clean up its shuffle files, and read it back."""
    with freeing_shuffle_files(df.sparkSession):
        return materialize(df, label)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at 8 MiB unless a limit is already set. Call at job startup.

    The JVM and the Python worker each hold several off-heap copies of a batch. With full documents
    and Spark's 64 MiB default, this exceeds a small executor's memory overhead.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


def unique_column_name(docs: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    return (
        unique_column_name(docs, f"{base_name}_")
        if base_name.lower() in map(str.lower, docs.columns)
        else base_name
    )


def pack_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Pack each row into a ``row`` struct alongside its ``key`` to avoid name collisions with temporary columns."""
    return docs.select(key.alias("key"), struct("*").alias("row"))


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, per ``(doc_id, variant)`` marked ``kept`` in ``keep_flags``.

    ``keep_flags`` must have a row for every row of ``docs``. Only dropped or duplicated keys are joined to
    the documents. They are materialized first, so Spark knows their size and can avoid shuffling the
    text when they are small enough to broadcast.
    """
    key_stats = keep_flags.groupBy("doc_id", "variant").agg(
        bool_or("kept").alias("kept"), count("*").alias("n_rows")
    )
    affected_keys = key_stats.filter("NOT kept OR n_rows > 1").select(
        struct("doc_id", "variant").alias("key"), "kept"
    )
    affected_keys = store(affected_keys, "exceptions")
    packed_rows = pack_rows(docs, struct(doc_id(), variant()))
    kept_rows = packed_rows.join(affected_keys, "key", "left_anti")
    duplicate_keys = affected_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        kept_rows = kept_rows.union(
            packed_rows.join(duplicate_keys, "key", "left_semi")
            .groupBy("key")
            .agg(first("row"))
        )
    return kept_rows.select("row.*")


def sample_labels(labels: DataFrame, name: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``(doc_id, label)`` by ID hash, using the 0/1 label column ``name``.

    Rows with a null ID or label are dropped. A document with multiple labels gets the highest one.
    """
    valid_labels = labels.select(
        doc_id(), (col(name).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter so that partitions don't each send ``max_rows`` rows to the single task that applies the limit.
    candidates = deduplicated_labels.filter(
        sample_key * deduplicated_labels.count() <= 2 * max_rows + 100
    )
    return store(candidates.orderBy(sample_key, "doc_id").limit(max_rows), "labels")
