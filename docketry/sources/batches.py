"""Size-based Arrow batching for tasks whose output rows vary widely in size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 16 * 1024 * 1024
BATCH_ROWS = 10_000


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows, for I/O that has no built-in Spark operator.

    Output is flushed by size, so a task buffers only a few documents at a time.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row.values() if isinstance(value, (bytes, str))
            )
            if buffer_size >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)
