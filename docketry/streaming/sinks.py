"""Streaming sinks that persist results and checkpoints."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from docketry.sources.store import LOAD, Table


class StreamJob(NamedTuple):
    """A configured stream writer and a function that reads its stored output.

    Set any trigger on ``writer`` and start it, or call :meth:`catch_up`. Each run resumes from the
    stored checkpoint.
    """

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Start the query, process all available data, and stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()

    def caught_up(self) -> DataFrame:
        """Process all available data and return the stored output."""
        self.catch_up()
        return self.result()


def for_each_batch(
    stream_df: DataFrame,
    out_dir: str,
    handler: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch and its ID to ``handler`` and checkpoints under ``out_dir``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, batch_id)

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{out_dir}/position")
        .foreachBatch(process_batch)
    )


def _create_batch_writer(
    stream_df: DataFrame, table: Table, out_dir: str, output_mode: str
) -> DataStreamWriter:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_load(batch_id):
            # A replayed batch is already stored, but Spark only updates its state if the batch is executed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, batch_id)

    return for_each_batch(stream_df, out_dir, write_batch, output_mode)


def upsert_stream(
    aggregate_df: DataFrame, keys: Sequence[str], out_dir: str
) -> StreamJob:
    """Upsert a streaming aggregate into a table. Each micro-batch writes only the keys it updated."""
    table = Table.like(aggregate_df, f"{out_dir}/table", keys)
    return StreamJob(
        _create_batch_writer(aggregate_df, table, out_dir, "update"), table.current
    )


def append_stream(stream_df: DataFrame, out_dir: str) -> StreamJob:
    """Append a stream's rows to a table exactly once."""
    table = Table.like(stream_df, f"{out_dir}/table")
    return StreamJob(
        _create_batch_writer(stream_df, table, out_dir, "append"),
        lambda: table.read().drop(LOAD),
    )
