"""Tests that jobs produce the same rows when part of each shuffle's output is lost and recomputed."""

from docketry.jobs.compaction import compact_corpus
from docketry.plans.corpus import corpus_ingest
from docketry.sources.corpus import Corpus
from tests.support import bag, losing_shuffle_output

TABLES = (
    "pages",
    "manifest",
    "text_files",
    "download_log",
    "error_log",
    "quarantine",
    "outcomes",
)


def test_ingest_and_compaction_write_same_rows_after_shuffle_output_loss(
    spark, data_dir, tmp_path, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    baseline_dir = f"{tmp_path}/calm"
    recomputed_dir = f"{tmp_path}/disturbed"
    corpus_ingest(spark, data_dir, baseline_dir)
    with losing_shuffle_output(spark):
        corpus_ingest(spark, data_dir, recomputed_dir)
        compact_corpus(spark, recomputed_dir)
    for name in TABLES:
        assert bag(Corpus(spark, recomputed_dir).current(name)) == bag(
            Corpus(spark, baseline_dir).current(name)
        ), name
