"""Tests that operators return the same results whether or not large groups are split across partitions."""

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from docketry.operators.chains import walk_ranges
from docketry.operators.graphs import connected_components, roll_up_tree
from docketry.operators.keyed import flag_members, lookup_join, top_per_key
from docketry.operators.ordered import number_runs, with_running_totals, with_sessions
from docketry.plans import documents, listings
from tests.odd_tables import generate_edge_case_tables
from tests.support import at, bag, create_df, page, make_feed_response


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def skewed_rows():
    rng = random.Random(1)
    keys = ["hot"] * 300 + ["warm"] * 40 + [f"cold{i}" for i in range(20)]
    values = [
        rng.choice([None, 1, 2]) if not 60 < i < 220 else 7 for i in range(len(keys))
    ]
    return [(key, i, value) for i, (key, value) in enumerate(zip(keys, values))]


def test_running_totals_span_block_boundaries(spark, scattered):
    df = create_df(spark, "key string, n int, value int", skewed_rows()[::-1])
    expected = Counter()
    for _, group in groupby(skewed_rows(), lambda row: row[0]):
        numbers = [row[1] for row in group]
        expected.update(zip(numbers, accumulate(numbers)))
    assert (
        bag(with_running_totals(df, ["key"], ["n"], total=col("n")), "n", "total")
        == expected
    )


def test_run_numbering_spans_block_boundaries(spark, scattered):
    df = create_df(spark, "key string, n int, value int", skewed_rows()[::-1])
    expected = Counter(
        (row[1], run_no)
        for _, group in groupby(skewed_rows(), lambda row: row[0])
        for run_no, (_, run) in enumerate(groupby(group, lambda row: row[2]), 1)
        for row in run
    )
    assert bag(number_runs(df, ["key"], ["n"], ["value"]), "n", "run_no") == expected


def test_session_ends_at_exact_gap_threshold(spark):
    times = [at(29), at(29), at(59, microseconds=-1), at(89, microseconds=-1), at(89)]
    df = create_df(spark, "key int, time timestamp", [(1, time) for time in times])
    assert bag(
        with_sessions(df, ["key"], "time", 1800), "time", "session_no"
    ) == Counter(zip(times, [0, 0, 0, 1, 1]))


def test_pointer_doubling_matches_single_task_traversal(spark):
    tokens = [None, *random.Random(2).sample([f"{i}L" for i in range(99)], 20)]
    links = [*pairwise(tokens), (tokens[-1], tokens[6]), ("side", tokens[3])]
    cyclic_responses = [
        make_feed_response(2000 + n, page([{}] * (n % 4), dst), src, range_id=99)
        for n, (src, dst) in enumerate(links)
    ]
    responses = create_df(
        spark,
        "feed_responses",
        cyclic_responses + generate_edge_case_tables()["feed_responses"],
    )
    ranges = create_df(spark, "feed_ranges", generate_edge_case_tables()["feed_ranges"])
    single_task = walk_ranges(responses, ranges)
    distributed = walk_ranges(responses, ranges, max_links_per_task=2)
    assert bag(distributed.pages) == bag(single_task.pages)
    assert bag(distributed.endings) == bag(single_task.endings)
    range_status = distributed.endings.filter("range_id = 99")
    assert bag(range_status, "end_state", "stop_token", "n_reached", "n_unreached") == {
        ("loop", tokens[6], 21, 1): 1
    }


def test_tree_rollup_handles_deep_paths_high_fan_out_and_cycles(spark, scattered):
    parents = {0: None, 50: 999, 60: 60, 61: 62, 62: 63, 63: 61, 64: 63}
    parents |= {node: node - 1 for node in range(1, 20)} | dict.fromkeys(
        range(100, 140), 9
    )

    def get_root_path(node):
        path = [node]
        while parents[path[-1]] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        return path if len(path) <= len(parents) else []

    expected = Counter(
        (
            (
                node,
                get_root_path(node)[-1],
                len(get_root_path(node)) - 1,
                sum(other for other in parents if node in get_root_path(other)),
            )
            if get_root_path(node)
            else (node, None, None, None)
        )
        for node in parents
    )
    nodes = create_df(
        spark,
        "id bigint, parent bigint, own bigint",
        [(node, parent, node) for node, parent in parents.items()],
    )
    assert bag(roll_up_tree(nodes), "id", "root", "depth", "total") == expected


def test_connected_components_merge_across_partitions(spark, scattered):
    rng = random.Random(3)
    chain = rng.sample(range(100), 30)
    edges = (
        [("a", *pair) for pair in pairwise(chain)]
        + [("b", 500, leaf) for leaf in range(40)]
        + [("c", 1, 1)]
    )
    rng.shuffle(edges)
    expected = [("a", node, min(chain)) for node in sorted(chain)[1:]] + [
        ("b", n, 0) for n in [*range(1, 40), 500]
    ]
    assert bag(
        connected_components(
            create_df(spark, "source string, node bigint, peer bigint", edges)
        )
    ) == Counter(expected)


def test_lookup_join_allows_aqe_skew_optimization(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    joined = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(
        joined.agg(F.sum(col("count") + col("id"))), capsys
    )


def test_flag_members_ignores_duplicates_nulls_and_integer_width(spark):
    df = create_df(spark, "n int", [(1,), (2,), (None,)])
    members = create_df(spark, "n bigint", [(1,), (1,), (None,)])
    assert bag(flag_members(df, members, "listed")) == {
        (1, True): 1,
        (2, False): 1,
        (None, False): 1,
    }


def test_top_per_key_applies_partial_limit_before_shuffle(spark, capsys):
    df = spark.range(1000).withColumn("key", col("id") % 2)
    assert "Partial" in get_final_plan(
        top_per_key(df, ["key"], [desc("id")], 3), capsys
    )


@pytest.mark.parametrize(
    "query", [listings.files_per_term_format, documents.triage_documents]
)
def test_listing_queries_prune_content_column_and_avoid_python_udfs(
    spark, data_dir, capsys, query
):
    plan = get_final_plan(query(spark, data_dir), capsys)
    assert not any(
        keyword in plan
        for keyword in (
            "content",
            "Python",
            "Arrow",
            "Window",
            "Cartesian",
            "NestedLoop",
        )
    )
