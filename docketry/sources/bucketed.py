"""Read and write bucketed Parquet by path, so joins on the bucket key do not shuffle the stored rows."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from docketry.sources.folders import PartitionedFolder


def write_bucketed(rows: DataFrame, key: str, n_buckets: int, path: str) -> None:
    """Write ``rows`` to the new folder ``path``, with one file per bucket, sorted by ``key``."""
    spark = rows.sparkSession
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name,
            "parquet",
            path=f"{PartitionedFolder(spark, path).address()}/buckets={n_buckets}",
        )


def read_bucketed(spark: SparkSession, path: str, schema: str, key: str) -> DataFrame:
    """Read the data that :func:`write_bucketed` wrote to ``path`` in this or an earlier session."""
    folder = PartitionedFolder(spark, path)
    [n_buckets] = folder.numbers("buckets")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({key}) INTO {n_buckets} BUCKETS LOCATION :at",
            {"at": f"{folder.address()}/buckets={n_buckets}"},
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only reads bucketing metadata from the catalog. Dropping an external table is safe because
    its files and existing query plans remain valid.
    """
    table_name = f"docketry_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
