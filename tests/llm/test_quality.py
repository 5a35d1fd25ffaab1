"""Tests for co-training the content and page classifiers. The low-quality texts are synthetic."""

import math
from itertools import product

import numpy as np
import pytest

from docketry.llm.frames import sample_labels
from docketry.llm.logistic import fit_logistic, sigmoid
from docketry.llm.quality import cotrain, extract_quality_features, score_quality
from docketry.llm.queries import quality_scores
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, create_df, read_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_fit_logistic_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(len(features)) < sigmoid(features @ [2.0, -1.0] + 0.5)
    assert fit_logistic(features, labels, ridge=0.1) == pytest.approx(
        [2.0, -1.0, 0.5], abs=0.1
    )


def test_label_sample_is_bounded_and_independent_of_row_order(spark):
    labels = spark.range(3000).selectExpr("id % 2000 AS doc_id", "id % 2 AS quality")
    first, second = (
        bag(sample_labels(df, "quality", 50)) for df in (labels, labels.repartition(5))
    )
    assert first == second and len(first) == first.total() == 50


def test_page_view_pseudo_labels_help_content_view_detect_unseen_low_quality_text(
    spark,
):
    doc_types = [
        (str, "press"),
        (str.upper, "farm"),
        (lambda text: text.replace("w", "#"), "farm"),
    ]
    rows = [
        (n, doc_types[n % 3][0](generate_text(n, 100)), doc_types[n % 3][1])
        for n in range(1500)
        if n < 1200 or n % 3 != 1
    ]
    labels = create_df(
        spark,
        LABEL_SCHEMA,
        [(n, 1 - n % 3) for n in range(1200) if n % 3 < 2] + [(2, None), (None, 0)],
    )
    features = extract_quality_features(documents(spark, rows))
    baseline, cotrained = (cotrain(features, labels, n_exchanges=n) for n in (0, 2))
    before, after = (
        collect_by_id(score_quality(features, model)) for model in (baseline, cotrained)
    )
    assert baseline.n_pseudo_labels == 0 < cotrained.n_pseudo_labels
    assert before[2].content_score > 0.2 > 0.05 > after[2].content_score
    assert all(row.keep == (doc_id % 3 == 0) for doc_id, row in after.items())


def reference_logistic_regression(features, labels, prior=0.0):
    design = np.column_stack([features, np.ones(len(labels))])
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        probs = sigmoid(design @ weights)
        hessian = design.T * (probs * (1 - probs)) @ design + 5 * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + 5 * (weights - prior)
        )
    return lambda rows: rows @ weights[:-1] + weights[-1]


def reference_cotraining(rows, labels, n_exchanges):
    """Run co-training in memory and return the per-row scores and the number of pseudo-labels."""
    views = [np.array([row[view] for row in rows]) for view in ("content", "page")]
    index_by_id = {row.doc_id: i for i, row in enumerate(rows) if row.doc_id in labels}
    labeled = [(i, labels[doc_id]) for doc_id, i in index_by_id.items()]
    train_set = [example for example in labeled if rows[example[0]].variant % 4]
    examples, unlabeled = [list(train_set), list(train_set)], [
        i for i, row in enumerate(rows) if row.doc_id not in labels
    ]

    def fit_predict_logits(view):
        indices, targets = map(list, zip(*examples[view]))
        scaled = (views[view] - views[view][indices].mean(axis=0)) / np.maximum(
            views[view][indices].std(axis=0), 0.02
        )
        return reference_logistic_regression(scaled[indices], targets)(scaled)

    for _ in range(n_exchanges):
        logits, pseudo_labeled = [fit_predict_logits(0), fit_predict_logits(1)], set()
        for view, (label, sign) in product((0, 1), ((0, -1), (1, 1))):
            probs = sigmoid(sign * np.array(logits))
            confident = [
                i
                for i in unlabeled
                if probs[view, i] >= 0.95 and probs[1 - view, i] >= 0.3
            ]
            quota = math.ceil(sum(target == label for _, target in train_set) * 0.1)
            selected = [
                i
                for *_, i in sorted(
                    (round(-sign * logits[view][i], 9), rows[i].doc_id, i)
                    for i in confident
                )[:quota]
            ]
            examples[1 - view] += [(i, label) for i in selected]
            pseudo_labeled.update(selected)
        unlabeled = [i for i in unlabeled if i not in pseudo_labeled]
    held_out, targets = map(
        list, zip(*(example for example in labeled if example not in train_set))
    )
    raw_logits = [fit_predict_logits(view)[:, None] for view in (0, 1)]
    calibrated = np.column_stack(
        [
            reference_logistic_regression(logits[held_out], targets, [1, 0])(logits)
            for logits in raw_logits
        ]
    )
    ensemble = reference_logistic_regression(
        calibrated[held_out], targets, [0.5, 0.5, 0]
    )
    return sigmoid(ensemble(calibrated)), len(examples[0] + examples[1]) - 2 * len(
        train_set
    )


def test_cotraining_matches_reference_on_edge_case_rows_and_ties(spark):
    rows = [
        (
            n,
            generate_text(n % 250, 40).replace("w", "wW"[n % 2], n % 50),
            "ab"[n % 2 ^ (n % 25 == 0)],
        )
        for n in range(600)
    ]
    rows += [
        rows[0],
        rows[0],
        rows[599],
        (600, None, None),
        (601, "", "a"),
        (602, generate_text(0, 100_000), "a"),
    ]
    labels = {n: 1 - n % 2 for n in [*range(200), 600, 602]}
    docs = with_conflicting_columns(documents(spark, rows))
    features = extract_quality_features(docs, word_buckets=8, metadata_buckets=50)
    model = cotrain(
        features,
        create_df(spark, LABEL_SCHEMA, [*labels.items(), (0, 1)]),
        n_exchanges=2,
    )
    feature_rows = features.orderBy("doc_id").collect()
    expected_scores, n_pseudo_labels = reference_cotraining(feature_rows, labels, 2)
    assert model.n_pseudo_labels == n_pseudo_labels > 0
    actual = score_quality(features, model).orderBy("doc_id").collect()
    assert [row.score for row in actual] == pytest.approx(expected_scores, abs=1e-3)


def test_edge_case_rows_without_labels(spark):
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, "x", "a"),
        (2, "x", "a"),
        (3, generate_text(0, 300_000), "a"),
    ]
    features = extract_quality_features(
        with_conflicting_columns(documents(spark, rows, partitions=5))
    )
    scores = score_quality(
        features, cotrain(features, create_df(spark, LABEL_SCHEMA, []))
    )
    assert bag(scores, "score", "keep") == {(0.5, True): len(rows)}


def test_single_class_labels(spark):
    features = extract_quality_features(
        documents(spark, [None, *(generate_text(seed, 20) for seed in range(20))]),
        metadata=(),
    )
    model = cotrain(
        features,
        create_df(spark, LABEL_SCHEMA, [(doc_id, 1) for doc_id in range(10)]),
        n_exchanges=1,
    )
    assert bag(score_quality(features, model), "keep") == {(True,): 21}


def test_empty_input(spark):
    features = extract_quality_features(documents(spark, []))
    assert score_quality(
        features, cotrain(features, create_df(spark, LABEL_SCHEMA, [(1, 1)]))
    ).isEmpty()


def test_held_out_accuracy(spark, large_data_dir):
    rows_by_id = collect_by_id(quality_scores(spark, large_data_dir))
    held_out = [
        row
        for row in read_rows(large_data_dir, "labels")
        if rows_by_id[row["doc_id"]].held_out
    ]
    for label, min_recall in ((1, 0.99), (0, 0.95)):
        assert (
            np.mean(
                [
                    rows_by_id[row["doc_id"]].keep == label
                    for row in held_out
                    if row["quality"] == label
                ]
            )
            >= min_recall
        )
