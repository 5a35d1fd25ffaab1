"""Test that term imputation sums scores exactly without a row per (record, term) pair. All records are synthetic."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime

from docketry.jobs.models import NAIVE_BAYES_SMOOTHING, impute_terms
from tests.support import FILES_URL, at, bag, create_df, get_max_plan_metric


def create_manifest_df(spark, records):
    rows = [
        (
            page_id,
            record_id,
            "bills",
            record_id,
            owner,
            None,
            None,
            f"{FILES_URL}{term}/a.doc",
            timestamp,
            at(),
        )
        for record_id, (term, page_id, owner, timestamp) in enumerate(records)
    ]
    return create_df(spark, "manifest", rows)


def test_impute_terms_avoids_record_term_cross_product(
    spark, tmp_path, configure, written_plans
):
    configure({"spark.sql.adaptive.enabled": "false"})
    records = [(n // 20, f"p{n // 20}", 7, at()) for n in range(500)]
    result = impute_terms(create_manifest_df(spark, records), str(tmp_path))
    assert bag(result, "own_term", "predicted_term") == {
        (term, term): 20 for term in range(25)
    }
    assert max(
        get_max_plan_metric(df, "numOutputRows") for df in written_plans
    ) <= 5 * len(records)


def test_impute_terms_selects_highest_score_and_breaks_ties_by_latest_term(
    spark, tmp_path, scattered
):
    rng = random.Random(4)
    terms = [None, -2, *range(8)]
    owners = [None] * 30 + [7] * 10 + list(range(100, 200))
    timestamps = [None] * 100 + [at(days=-90 * n) for n in range(300)]
    records = [
        (
            rng.choice(terms),
            f"p{rng.randrange(300)}",
            rng.choice(owners),
            rng.choice(timestamps),
        )
        for _ in range(400)
    ]

    def extract_features(page_id, owner, timestamp):
        time_buckets = [
            (days, timestamp and (timestamp - datetime(1970, 1, 1)).days // days)
            for days in (7, 60, 365)
        ]
        return [
            feature
            for feature in [("page", page_id), ("owner", owner), *time_buckets]
            if feature[1] is not None
        ]

    train_records = [
        row
        for record_id, row in enumerate(records)
        if record_id % 5 and row[0] is not None
    ]
    feature_term_counts = defaultdict(Counter)
    for term, *attributes in train_records:
        for feature in extract_features(*attributes):
            feature_term_counts[feature][term] += 1
    term_counts = Counter(row[0] for row in train_records)
    expected = Counter()
    for record_id, (_, *attributes) in enumerate(records):
        scores = Counter()
        for feature in extract_features(*attributes):
            scores.update(
                {
                    term: int(math.log1p(count / NAIVE_BAYES_SMOOTHING) * 1000)
                    for term, count in feature_term_counts[feature].items()
                }
            )
        expected[
            record_id,
            max(
                sorted(scores, reverse=True),
                key=scores.get,
                default=max(sorted(term_counts), key=term_counts.get),
            ),
        ] = 1
    assert (
        bag(
            impute_terms(create_manifest_df(spark, records), str(tmp_path)),
            "record_id",
            "predicted_term",
        )
        == expected
    )
