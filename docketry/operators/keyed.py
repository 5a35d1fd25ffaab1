"""Per-key operations that tolerate data skew."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, row_number, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``order_by`` per key, nulls lowest. Rows are pre-aggregated before the shuffle."""
    return _pick_per_key(df, keys, order_by, max_by)


def earliest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the row with the smallest ``order_by`` per key."""
    return _pick_per_key(df, keys, order_by, min_by)


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        [name if name in keys else f"_row.{name}" for name in df.columns]
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup_df``, which has one row per key.

    Spark broadcasts the lookup table if its measured size is small. Otherwise adaptive query execution splits
    skewed partitions, but only if both sides were shuffled for this join, and a freshly aggregated table
    would reuse its existing partitioning. Adding a derived join key forces a new shuffle.
    """
    typed_keys = [col(key).try_cast(lookup_df.schema[key].dataType) for key in keys]
    derived_key = F.hash(*typed_keys, lit(",".join(lookup_df.columns)))
    joined = df.withColumn("_route", derived_key).join(
        lookup_df.withColumn("_route", derived_key), [*keys, "_route"], how
    )
    return joined.drop("_route")


def flag_members(df: DataFrame, members: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows that match ``members`` on all of its columns. Nulls never match."""
    lookup_df = members.distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, lookup_df, members.columns).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key with their rank as ``place``. Spark shuffles only ``k`` rows per key and task."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, however far apart they arrive.

    Streaming deduplication has no map-side step, so rows are first deduplicated within each
    Arrow batch. This keeps a heavily duplicated row from overloading its state partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return (
        stream.mapInArrow(deduplicate_batches, stream.schema)
        if stream.isStreaming
        else stream
    ).dropDuplicates()
