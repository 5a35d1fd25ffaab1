"""Backfill a streaming job from a stored table in ordered chunks, restarting between chunks.

Rows are copied unchanged to the job's landing folder in chunks, so that no micro-batch has to process the
full history. The job is stopped after each chunk and restarted from its checkpoint. Jobs that need
neither chunking nor restarts can read the table in place through ``DataFolder.stream``.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from docketry.operators.ordered import chunk_number
from docketry.sources.folders import PartitionedFolder
from docketry.streaming.sinks import StreamJob


class LandingFolder:
    """A streaming source folder to which chunks of a table are added atomically."""

    def __init__(self, template_df: DataFrame, path: str):
        self._reader = template_df.sparkSession.readStream.schema(template_df.schema)
        self._folder = PartitionedFolder(template_df.sparkSession, path)

    def stream(self) -> DataFrame:
        """Read the folder as a stream, using the table's declared schema."""
        return self._reader.parquet(f"{self._folder.path}/instalment-*")

    def deliver(self, df: DataFrame, chunk_id: int) -> None:
        """Write ``df`` as a chunk, unless ``chunk_id`` already exists."""
        self._folder.create_once(f"instalment-{chunk_id}", df.write.parquet)

    def deliver_in_turn(
        self, df: DataFrame, order_by: str, n_chunks: int
    ) -> Iterator[int]:
        """Split ``df`` into chunks in one pass, then publish one chunk per iteration and yield its ID.

        The chunks are staged on storage, so a later call resumes with those not yet published.
        """

        def write_chunks(path: str) -> None:
            chunked_df = df.withColumn(
                "instalment", chunk_number(df, order_by, n_chunks)
            )
            chunked_df.write.partitionBy("instalment").parquet(path)

        staging_folder = PartitionedFolder(
            df.sparkSession, self._folder.create_once("waiting", write_chunks)
        )
        for chunk_id in staging_folder.numbers("instalment"):
            self._folder.rename(
                f"waiting/instalment={chunk_id}", f"instalment-{chunk_id}"
            )
            yield chunk_id


def backfill(
    make_job: Callable[..., StreamJob],
    df: DataFrame,
    order_by: str,
    out_dir: str,
    n_chunks: int,
) -> DataFrame:
    """Replay ``df``, ascending by ``order_by``, through ``make_job(stream, out_dir=...)`` and return its output."""
    landing_folder = LandingFolder(df, f"{out_dir}/inbox")
    job = make_job(landing_folder.stream(), out_dir=out_dir)
    if PartitionedFolder(df.sparkSession, out_dir).exists("inbox"):
        job.catch_up()
    for _ in landing_folder.deliver_in_turn(df, order_by, n_chunks):
        job.catch_up()
    return job.result()
