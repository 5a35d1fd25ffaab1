"""Spark session setup, shared working directories and checkpointing that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing call sites costs several JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams accept arbitrarily late data, so their state must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

ARROW_BATCH_BYTES = 4 * 1024 * 1024

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SCRATCH_PROPERTY = "docketry.scratch"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("docketry").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Clone ``spark`` with ``settings`` applied, leaving the caller's session unchanged."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | settings).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to ``ARROW_BATCH_BYTES``, unless the session already sets a limit.

    Rows containing whole files fill Spark's default 64 MiB batch, and each Python worker holds several copies of it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_ARROW_BATCH_BYTES_KEY)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="docketry-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str, *, lasting: bool = False) -> str:
    """Return a unique path on shared storage. Set ``lasting`` to exclude it from :func:`scratch` cleanup."""
    scratch_dir = (
        None if lasting else spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
    )
    parent_dir = scratch_dir or f"{shared_root(spark)}/docketry"
    return f"{parent_dir}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Store a block's intermediate tables in a temporary directory that is deleted on exit.

    The block must write its result to a path allocated outside it. Other threads are not affected,
    unless the block starts them with :func:`run_concurrently`.
    """
    sc = spark.sparkContext
    scratch_dir = new_work_dir(spark, "scratch")
    previous_scratch_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    sc.setLocalProperty(_SCRATCH_PROPERTY, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PROPERTY, previous_scratch_dir)
        _remove_work_dir(spark, scratch_dir)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to shared storage and read it back, truncating its lineage.

    Unlike a cache, the copy survives executor loss, supports column pruning, and gives the
    optimizer accurate size statistics.
    """
    return _write_and_read(df, new_work_dir(df.sparkSession, label))


class IterationCheckpointer:
    """Checkpoints loop state on each iteration, keeping at most two checkpoints in storage at a time."""

    def __init__(self, label: str):
        self._label = label
        self._newest = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and only then delete the previous checkpoint, since ``df`` may depend on it."""
        path = new_work_dir(df.sparkSession, self._label)
        checkpointed_df = _write_and_read(df, path)
        if self._newest:
            _remove_work_dir(df.sparkSession, self._newest)
        self._newest = path
        return checkpointed_df


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove_work_dir(spark: SparkSession, work_dir: str) -> None:
    """Recursively delete ``work_dir``. Only pass paths this module got from :func:`new_work_dir` in this run."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(work_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has too few partitions. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of recomputing it."""
    return df.select("*", explode(array(expr)).alias(name))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
