"""Check that cleanup deletes intermediate tables once they are no longer needed and leaves other data intact."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from docketry.operators.graphs import connected_components, roll_up_tree
from docketry.runtime import (
    IterationCheckpointer,
    run_concurrently,
    materialize,
    scratch,
    new_work_dir,
)


def get_input_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_removes_only_tables_created_in_its_scope(spark):
    existing_df = materialize(spark.range(3))
    with scratch(spark):
        outer_df = materialize(existing_df)
        with scratch(spark):
            inner_dfs = [
                materialize(outer_df),
                *run_concurrently(spark, lambda: materialize(outer_df)),
            ]
        assert not any(get_input_folder(df).exists() for df in inner_dfs)
        assert outer_df.count() == 3
    assert not get_input_folder(outer_df).parent.exists()
    assert (
        get_input_folder(materialize(existing_df)).parent
        == get_input_folder(existing_df).parent
    )


def test_scratch_is_removed_after_a_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch(spark):
        folder = get_input_folder(materialize(spark.range(3)))
        raise ZeroDivisionError
    assert not folder.exists()
    assert folder.parent.name not in new_work_dir(spark, "next")


def test_failed_iteration_preserves_last_checkpoint(spark):
    checkpointer = IterationCheckpointer("state")
    first_df = checkpointer.replace(spark.range(3))
    second_df = checkpointer.replace(first_df.selectExpr("id + 1 AS id"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        checkpointer.replace(second_df.selectExpr("id div 0 AS id"))
    assert not get_input_folder(first_df).exists()
    assert sorted(row.id for row in second_df.collect()) == [1, 2, 3]


def test_iterative_algorithms_keep_only_their_result_table(spark, scattered):
    nodes_df = spark.range(1, 9)
    with scratch(spark):
        components_df = connected_components(
            nodes_df.selectExpr("0 AS source", "id AS node", "id - 1 AS peer")
        )
        tree_df = roll_up_tree(
            nodes_df.selectExpr("id", "id - 1 AS parent", "1 AS own")
        )
        assert {row.peer for row in components_df.collect()} == {0}
        assert {row.id: row.total for row in tree_df.collect()} == {
            node: 9 - node for node in range(1, 9)
        }
        assert set(get_input_folder(tree_df).parent.iterdir()) == {
            get_input_folder(components_df),
            get_input_folder(tree_df),
        }
