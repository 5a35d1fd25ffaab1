"""Test per-source targets, exponentially tilted sampling rates and their rounding to copy counts."""

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from docketry.llm.mixing import assign_cyclic_weights, mix, plan_mix
from docketry.llm.queries import source_mix
from docketry.llm.queries_sql import DOCUMENT_AND_SOURCE_SIZES
from docketry.runtime import materialize
from tests.llm.support import (
    assert_agrees_with_sql,
    documents,
    with_conflicting_columns,
)
from tests.support import bag, create_df


def compute_redistributed_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    targets, remaining_budget = {}, sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > 3 * source_sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_balanced(plan_df):
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    targets = compute_redistributed_targets(
        {
            source: sum(row.size for row in rows)
            for source, rows in rows_by_source.items()
        }
    )
    for source, rows in rows_by_source.items():
        assert [row.target for row in rows] == pytest.approx(
            [targets[source]] * len(rows)
        )
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            targets[source], rel=1e-4, abs=0.02
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in rows
            if row.size and 1e-100 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


@pytest.fixture(scope="module")
def uneven(spark):
    rng = random.Random(0)
    doc_counts = {"": 2, "Z": 300, "a": 40, "é": 55, "\uffff": 1, "😀": 30, None: 25}
    texts = [
        ("w " * int(rng.lognormvariate(3, 1.2)), source)
        for source, n_docs in doc_counts.items()
        for _ in range(n_docs)
    ]
    texts += [
        (None, "a"),
        ("", "only empty"),
        ("w " * 5000, "Z"),
        *[("same size", "ties")] * 500,
    ]
    return documents(spark, [(doc_id, *row) for doc_id, row in enumerate(texts)])


def test_redistributes_excess_from_capped_sources_and_is_deterministic(uneven):
    plan_df = materialize(
        plan_mix(
            with_conflicting_columns(uneven), assign_cyclic_weights(uneven, (5, 2, 1))
        )
    )
    assert_balanced(plan_df)
    assert not plan_df.filter("target = 3 * source_size AND target > 0").isEmpty()
    docs_df = with_conflicting_columns(uneven.repartition(7))
    mixed_df = mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))
    assert mixed_df.dtypes == docs_df.dtypes
    assert bag(mixed_df, "doc_id") == +Counter(
        {(row.doc_id,): row.copies for row in plan_df.collect()}
    )


def test_unweighted_sources_null_ids_and_duplicate_rows(spark):
    docs_df = documents(
        spark,
        [
            (1, "a b", "in"),
            (1, "a b", "in"),
            (None, "c d", "in"),
            (2, "e f g h i j", "out"),
        ],
    )
    mixed_df = mix(
        docs_df,
        create_df(
            spark, "source string, weight double", [("in", 1.0), ("absent", 9.0)]
        ),
    )
    assert bag(mixed_df, "doc_id") == {(1,): 4, (None,): 2}


def test_long_text_is_counted_and_sampled_without_truncation(spark):
    long_text = "word " * 400_000
    docs_df = documents(spark, [(1, long_text, "long"), (2, long_text, "left out")])
    weights_df = create_df(spark, "source string, weight double", [("long", 1.0)])
    assert bag(mix(docs_df, weights_df), "doc_id", "text") == {(1, long_text): 2}


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,))).isEmpty()


def test_sample_corpus(spark, data_dir):
    plan_df = materialize(source_mix(spark, data_dir))
    assert_agrees_with_sql(plan_df, DOCUMENT_AND_SOURCE_SIZES, data_dir)
    assert_balanced(plan_df)
