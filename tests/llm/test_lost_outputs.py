"""Test that operators return the same rows when part of each shuffle's output is lost and recomputed."""

import pytest

from docketry.llm import queries
from docketry.llm.spelling import group_spellings, extract_letter_runs
from tests.support import bag, losing_shuffle_output


def spellings(spark, data_dir):
    return group_spellings(extract_letter_runs(queries.read_documents(spark, data_dir)))


def runs(spark, data_dir):
    return queries.run_report(queries.read_documents(spark, data_dir).repartition(3))


@pytest.mark.parametrize(
    "query", [queries.nearest_embeddings, spellings, runs, queries.near_copies]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, data_dir, configure, query
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    expected = bag(query(spark, data_dir))
    with losing_shuffle_output(spark):
        actual = bag(query(spark, data_dir))
    assert actual == expected != {}
