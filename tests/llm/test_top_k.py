"""Tests for exact top-k search, checked against brute-force scoring of all pairs."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit

from docketry.llm import queries_sql
from docketry.llm.queries import nearest_embeddings
from docketry.llm.top_k import quantize, top_k_search
from tests.llm.support import assert_agrees_with_sql, with_conflicting_columns
from tests.support import bag, create_df

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(queries, candidates, k, skip_own=True):
    results = {}
    for query_id, query in queries:
        eligible = [row for row in candidates if not (skip_own and row[0] == query_id)]
        scores = [
            (vec_id, sum(x * y for x, y in zip(query, vector)))
            for vec_id, vector in eligible
        ]
        scores = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id) for vec_id, score in scores
        )
        results |= {
            (query_id, rank, vec_id, -score): 1
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        }
    return results


def random_vectors(n_rows, dim, bound):
    rng = random.Random(bound)
    return [
        (vec_id, [rng.randint(-bound, bound) for _ in range(dim)])
        for vec_id in range(-5, n_rows - 5)
    ]


@pytest.mark.parametrize(
    ("bound", "n_slices", "block_values"),
    [(1, 2, 300), (128, 3, 1 << 21), (10**6, 1, 2000), (4 * 10**9, 2, 2000)],
)
def test_matches_reference_across_score_magnitudes_and_block_sizes(
    spark, bound, n_slices, block_values
):
    rows = random_vectors(500, 7, bound)
    queries = create_df(spark, VECTOR_SCHEMA, rows[::6])
    candidates = create_df(spark, VECTOR_SCHEMA, rows)
    result = top_k_search(
        queries, candidates, 5, n_slices=n_slices, block_values=block_values
    )
    assert bag(result) == reference_top_k(rows[::6], rows, 5)


def test_best_match_not_maximal_in_any_dimension_and_all_negative_scores(spark):
    rows = [
        (vec_id, [100, -100][:: 1 if vec_id % 2 else -1]) for vec_id in range(400)
    ] + [(900, [40, 41])]
    rows = [(vec_id, [*vector, 1]) for vec_id, vector in rows]
    queries = [(900, [1, 1, 0]), (1, [1, 1, -500]), (2, [0, 0, 0])]
    result = top_k_search(
        create_df(spark, VECTOR_SCHEMA, queries),
        create_df(spark, VECTOR_SCHEMA, rows),
        3,
        skip_own=False,
    )
    assert bag(result) == reference_top_k(queries, rows, 3, skip_own=False)


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [5]), (3, []), (4, [1, 2, 3]), (5, [-1] * 20_000)]
    all_rows = [
        *valid_rows,
        valid_rows[0],
        (2, [4, 9]),
        (None, [1]),
        (6, None),
        (7, [1, None]),
    ]
    vectors = with_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, all_rows)
    ).withColumns(dict.fromkeys(["cutoff", "block"], lit(99)))
    assert bag(top_k_search(vectors, vectors, 20)) == reference_top_k(
        valid_rows, valid_rows, 20
    )


def test_no_queries_or_no_candidates(spark):
    single_row_df = create_df(spark, VECTOR_SCHEMA, [(1, [1])])
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    assert all(
        top_k_search(*inputs, 3).isEmpty()
        for inputs in [
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        ]
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = [
        [0.5, -0.001, 0.0],
        [],
        [1e30],
        None,
        [1.0, None],
        [math.nan],
        [1.0, -math.inf],
    ]
    vectors = create_df(spark, "embedding array<float>", [(row,) for row in rows])
    actual = [
        row[0] for row in vectors.select(quantize(col("embedding"), 64)).collect()
    ]
    assert actual == [[32, -1, 0], [], [2**63 - 1], None, None, None, None]


def test_sample_embeddings(spark, data_dir):
    result = nearest_embeddings(spark, data_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_agrees_with_sql(
        result, queries_sql.NEAREST_EMBEDDINGS, data_dir, ["embeddings"]
    )
