"""Convert raw documents to token ids: toxicity filtering, exact and near deduplication, source mixing, tokenization.

Each stage reads the full output of the previous stage and checkpoints its own to Parquet,
so executor loss or an interrupted job only requires recomputing the current stage:

    spark-submit corpus_pipeline.py TABLES OUT

Texts are never truncated. Null text is treated as empty: it is non-toxic, deduplicates to one document,
and has no tokens. Exact deduplication also removes duplicate rows. A null source counts as a separate
source, and a row with a null id is never a near duplicate. All stages except the last pass extra columns
through unchanged, regardless of their names. Empty input produces empty output.
"""

import argparse
import zlib
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, sha2, xxhash64

from docketry.llm.byte_bpe import Vocabulary, default_rank_file, encode
from docketry.llm.exact_dedup import drop_exact_duplicates
from docketry.llm.frames import freeing_shuffle_files, limit_arrow_batches
from docketry.llm.mixing import assign_cyclic_weights, mix
from docketry.llm.near_dedup import drop_near_duplicates
from docketry.llm.queries import (
    SOURCE_WEIGHT_CYCLE,
    TOXICITY_THRESHOLD,
    read_table,
    training_labels,
)
from docketry.llm.toxicity import drop_toxic, train_toxicity
from docketry.runtime import build_session, scratch, repartition_if_needed, new_work_dir
from docketry.sources.folders import PartitionedFolder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the clause grammar on the ``labels`` table in ``sf_dir`` and drop documents it classifies as toxic."""
    limit_arrow_batches(spark)
    docs = repartition_if_needed(docs)
    return drop_toxic(
        docs, train_toxicity(docs, training_labels(spark, sf_dir)), TOXICITY_THRESHOLD
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (five-word shingle similarity >= 0.8), keeping the smallest id in each cluster."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words, preserving document ids.

    Ties between documents of equal size are broken by a hash of the id, so reruns are deterministic.
    """
    return mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, n_tokens, token_ids`` and the SHA-256 of the decoded text for each input row."""
    limit_arrow_batches(spark)
    encoded = encode(docs, Vocabulary.from_rank_file(), round_trip=True)
    return encoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mix", mixed),
    ("tokenize", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final checkpointed output."""
    return run_with_checkpoints(spark, sf_dir, new_work_dir(spark, "pipeline"))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage under its name in ``out_dir`` and skip completed stages.

    Checkpoints are atomic, so repeating the call resumes after a failure. An output directory
    initialized with different documents, labels or ranks is rejected.
    """
    checkpoints = PartitionedFolder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    _write_input_marker(checkpoints, _input_checksum(spark, sf_dir))
    for name, stage in STAGES:
        docs = spark.read.parquet(
            checkpoints.create_once(name, partial(_write_stage, stage, docs, sf_dir))
        )
    return docs


def _input_checksum(spark: SparkSession, sf_dir: str) -> int:
    """Return a checksum of the rank file and the path, size and modification time of both tables' files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(
        [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels")]
    )
    tables_checksum = (
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
        or 0
    )
    return tables_checksum ^ zlib.crc32(default_rank_file().read_bytes())


def _write_input_marker(checkpoints: PartitionedFolder, checksum: int) -> None:
    if set(checkpoints.numbers("input")) - {checksum}:
        raise ValueError(
            f"{checkpoints.path} holds the stages of other documents, labels or ranks. Choose a new folder."
        )
    checkpoints.create(f"input={checksum}")


def _write_stage(stage: Stage, docs: DataFrame, sf_dir: str, path: str) -> None:
    spark = docs.sparkSession
    with scratch(spark):
        result = stage(spark, docs, sf_dir)
        with freeing_shuffle_files(spark):
            result.write.parquet(path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the remaining stages and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into token ids for training."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="the folder for the result of each stage")
    args = parser.parse_args(argv)
    spark = build_session()
    run_with_checkpoints(spark, args.tables, args.out)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.out}/{name}").count(), sep="\t")


if __name__ == "__main__":
    main()
