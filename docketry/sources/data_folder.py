"""Read a query's input tables from a data folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docketry.functions.text import byte_count
from docketry.operators.manifest import PAGE_COPY_KEY, summarize_pages
from docketry.runtime import materialize, repartition_if_needed
from docketry.settings import DEFAULT_RULES, Rules
from docketry.sources.corpus import Corpus, standing
from docketry.sources.folders import PartitionedFolder
from docketry.sources.tables import SCHEMAS, STATE_TABLES, create_empty_df

STREAM_BATCH_BYTES = 64 * 1024**3

# Tables that are stored under a different name in a corpus.
_CORPUS_TABLE_ALIASES = {"feed_responses": "pages"}


class DataFolder:
    """Reads tables from ``<name>.parquet`` files or directories, or from the current snapshot of a corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @cached_property
    def _corpus(self) -> Corpus | None:
        return (
            Corpus(self.spark, self.path)
            if PartitionedFolder(self.spark, self.path).exists("page_report")
            else None
        )

    def __getitem__(self, name: str) -> DataFrame:
        if (
            self._corpus
            and (corpus_table := _CORPUS_TABLE_ALIASES.get(name, name))
            in self._corpus.tables
        ):
            return self._corpus.current(corpus_table).select(
                *StructType.fromDDL(SCHEMAS[name]).names
            )
        location = f"{self.path}/{name}.parquet"
        if (
            name in STATE_TABLES
            and not PartitionedFolder(self.spark, location).exists()
        ):
            return create_empty_df(self.spark, SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(location)

    def state(self) -> dict[str, DataFrame]:
        """Return the text files and ledgers from earlier runs, keyed by table name."""
        return {name: self[name] for name in STATE_TABLES}

    def stored_manifest(
        self, rules: Rules = DEFAULT_RULES
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the stored manifest rows and, for a corpus, summaries of the current page versions.

        Superseded rows are included so that callers can reduce the data before the join that drops them.
        """
        if not self._corpus:
            return self["manifest"], None
        manifest = self._corpus.read("manifest")
        records = manifest.dropna(subset="pos")
        latest_versions = standing(
            "manifest", manifest.select(*PAGE_COPY_KEY).distinct()
        )
        return records, materialize(
            summarize_pages(records, rules, PAGE_COPY_KEY).join(
                latest_versions, PAGE_COPY_KEY, "left_semi"
            ),
            "copies",
        )

    def text_store(self) -> DataFrame:
        """Return the text files, ready for computing statistics. A corpus includes its precomputed statistics."""
        return (
            self._corpus.current("text_files").drop("sha256")
            if self._corpus
            else repartition_if_needed(self["text_files"])
        )

    def text_sizes(self) -> DataFrame:
        """Return ``n_bytes`` for each text file. A corpus stores the sizes, which avoids reading the contents."""
        if self._corpus:
            return self._corpus.current("text_files").select(
                "source", "file_name", "n_bytes"
            )
        return self["text_files"].select(
            "source", "file_name", byte_count("content").alias("n_bytes")
        )

    def stream(self, name: str, batch_bytes: int = STREAM_BATCH_BYTES) -> DataFrame:
        """Stream a Parquet table in place, in micro-batches of whole files. New files are picked up as they arrive."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The file source rejects a single-file path but accepts a glob. It also skips old files by default.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{self.path}/{name}[.]parquet"
        )

    def stored_bytes(self, name: str) -> int:
        """Return the storage size of a Parquet table in bytes."""
        return PartitionedFolder(self.spark, f"{self.path}/{name}.parquet").size()
