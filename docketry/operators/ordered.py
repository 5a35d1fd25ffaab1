"""Order-dependent calculations over groups that are too large for one task.

A window function processes an entire group in one task. These operators instead range-partition the rows into
blocks of similar size, process each block independently, and combine the results using one summary row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lit,
    max_by,
    min_by,
    percentile_approx,
    size,
    spark_partition_id,
    struct,
    unix_micros,
    zeroifnull,
)

from docketry.functions.values import period_start
from docketry.operators.keyed import lookup_join
from docketry.runtime import materialize

_BLOCK_COLUMN = "_block"


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the blocks: every consumer must see the same partitioning.
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _BLOCK_COLUMN, spark_partition_id()
        ),
        "blocks",
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add a per-key running total, including the current row, for each named expression in ``amounts``.

    Keys and amounts must not be null. ``df`` is evaluated twice, so materialize it first if it is expensive.
    """
    blocks = _partition_by_range(df, keys, order_by)
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy(_BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        blocks.groupBy(*keys, _BLOCK_COLUMN)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *keys,
            _BLOCK_COLUMN,
            *[
                coalesce(F.sum(name).over(offset_window), lit(0)).alias(f"_{name}")
                for name in amounts
            ],
        )
    )
    block_window = (
        Window.partitionBy(*keys, _BLOCK_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = blocks.withColumns(
        {name: F.sum(amount).over(block_window) for name, amount in amounts.items()}
    )
    return (
        local_totals.join(offsets, [*keys, _BLOCK_COLUMN])
        .withColumns({name: col(name) + col(f"_{name}") for name in amounts})
        .select(*df.columns, *amounts)
    )


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``run_no``, a 1-based index of each key's runs of consecutive equal ``value_cols`` (gaps and islands).

    Keys must not be null. Values are compared with null-safe equality.
    """
    blocks = _partition_by_range(df, keys, order_by)
    value = struct(*value_cols)
    sort_key = struct(*order_by)
    block_window = Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(*order_by)
    local_runs = blocks.withColumn(
        "_starts", (~value.eqNullSafe(lag(value).over(block_window))).cast("int")
    ).withColumn(
        "run_no",
        F.sum("_starts").over(block_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    boundaries = local_runs.groupBy(*keys, _BLOCK_COLUMN).agg(
        min_by(value, sort_key).alias("opening"),
        max_by(value, sort_key).alias("closing"),
        F.max("run_no").alias("runs"),
    )
    offset_window = Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN)
    offsets = (
        boundaries.withColumn(
            "continued",
            col("opening").eqNullSafe(lag("closing").over(offset_window)).cast("int"),
        )
        .withColumn(
            "_before",
            F.sum(col("runs") - col("continued")).over(offset_window) - col("runs"),
        )
        .filter(col("_before") != 0)
        .select(*keys, _BLOCK_COLUMN, "_before")
    )
    run_no = col("run_no") + coalesce("_before", lit(0))
    return local_runs.join(offsets, [*keys, _BLOCK_COLUMN], "left").select(
        *df.columns, run_no.alias("run_no")
    )


def with_next_run(
    runs: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add ``column`` from the key's next run as ``name``. Expects one row per key and ``run_no``."""
    next_runs = runs.filter(col("run_no") > 1).select(
        *keys, (col("run_no") - 1).alias("run_no"), col(column).alias(name)
    )
    return runs.join(next_runs, [*keys, "run_no"], "left")


def with_sessions(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Sessionize rows per key, incrementing ``session_no`` after each gap of at least ``gap_seconds``.

    Such a gap cannot occur within a time bucket of that length, so only one row per bucket needs sorting.
    """
    bucketed = df.withColumn("_period", period_start(col(time_col), gap_seconds))
    micros = unix_micros(time_col)
    periods = bucketed.groupBy(*keys, "_period").agg(
        F.min(micros).alias("first"), F.max(micros).alias("last")
    )
    window = Window.partitionBy(*keys).orderBy("_period")
    gap_micros = col("first") - lag("last").over(window)
    sessions = periods.withColumn(
        "starts", gap_micros >= gap_seconds * 1_000_000
    ).select(*keys, "_period", count_if("starts").over(window).alias("session_no"))
    return lookup_join(bucketed, sessions, [*keys, "_period"]).drop("_period")


def chunk_number(df: DataFrame, order_by: str, n_chunks: int) -> Column:
    """Return each row's chunk index among ``n_chunks`` approximate quantiles of the ID or time column ``order_by``."""
    sort_key = zeroifnull(col(order_by).cast("bigint"))
    quantiles = df.agg(
        percentile_approx(sort_key, [i / n_chunks for i in range(n_chunks)])
    ).first()[0]
    boundaries = lit((quantiles or [0] * n_chunks)[1:]).cast("array<bigint>")
    return size(F.filter(boundaries, lambda boundary: boundary <= sort_key))


def split_into_chunks(df: DataFrame, order_by: str, n_chunks: int) -> list[DataFrame]:
    """Split ``df`` into one DataFrame per chunk, as assigned by :func:`chunk_number`."""
    chunk_no = chunk_number(df, order_by, n_chunks)
    return [df.filter(chunk_no == i) for i in range(n_chunks)]
