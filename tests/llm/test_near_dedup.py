"""Tests for near-duplicate clustering, checked against brute-force pairwise Jaccard similarity."""

from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from docketry.llm.near_dedup import (
    SimilarityConfig,
    _iter_prefiltered_pairs,
    drop_near_duplicates,
    find_near_duplicates,
    odd_sketches,
)
from docketry.llm.queries import near_copies
from tests.llm.support import documents, edited, generate_text, with_conflicting_columns
from tests.support import bag, read_rows

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force(texts, shingle_size, threshold_pct):
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        n_common = len(shingle_sets[left] & shingle_sets[right])
        if n_common and 100 * n_common >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_common
        ):
            low, high = sorted((components[left], components[right]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return {
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label): 1
        for doc_id, label in components.items()
    }


@pytest.mark.parametrize("n_edits", [0, 3, 10, 25])
def test_odd_sketches_estimate_high_similarities(n_edits):
    config = SimilarityConfig()
    texts = [generate_text(0, 1000), edited(generate_text(0, 1000), 0, n_edits)]
    left, right = (shingles(text, 5) for text in texts)
    sketches = odd_sketches(config.samples(config.shingle_sets(pa.array(texts))))
    assert config.estimate(*sketches) == pytest.approx(
        len(left & right) / len(left | right), abs=0.06
    )


def test_threshold_transitive_matches_and_edge_case_texts(spark):
    words = [f"n{i}" for i in range(22)]
    chain = [generate_text(0, 300)]
    for step in range(8):
        chain.append(edited(chain[-1], step, 6))
    texts = [None, "", " \t\n", "A b", "a\x0bB ", "É", "é", "a\u00a0b", *chain[::-1]]
    texts += [
        " ".join(words),
        " ".join(words[:19]),
        " ".join(words[4:]),
        generate_text(1, 50_000),
        generate_text(1, 49_000),
    ]
    result = find_near_duplicates(
        with_conflicting_columns(documents(spark, texts)), SimilarityConfig(3, 0.85)
    )
    assert bag(result, *COLUMNS) == brute_force(dict(enumerate(texts)), 3, 85)


@pytest.fixture
def grouped(monkeypatch):
    """Capture the input DataFrames of applyInArrow: the prefilter stage first, then the verification stage."""
    inputs = []
    original_apply = GroupedData.applyInArrow

    def spy_apply(grouped_data, *args):
        inputs.append(grouped_data._df)
        return original_apply(grouped_data, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply)
    return inputs


def collect_groups(df, *keys):
    groups = defaultdict(list)
    for row in df.toArrow().to_pylist():
        groups[tuple(row[key] for key in keys)].append(row)
    return list(groups.values())


def test_multi_block_cluster_keeps_all_links_and_compares_each_pair_once(
    spark, grouped
):
    base = generate_text(0, 200)
    texts = [edited(base, seed, 1 + seed % 9) for seed in range(150)]
    texts += [edited(text, 1000 + seed, 1) for seed, text in enumerate(texts[::3])]
    result = find_near_duplicates(documents(spark, texts), block_load=8_000)
    assert bag(result, *COLUMNS) == brute_force(dict(enumerate(texts)), 5, 80)

    prefilter_df, verification_df = grouped
    assert (
        not {"text", "shingles"} & set(prefilter_df.columns)
        and "text" not in verification_df.columns
    )
    prefiltered_pairs = Counter(
        frozenset((rows[i]["doc_id"], rows[j]["doc_id"]))
        for rows in collect_groups(prefilter_df, "family", "low", "high")
        for i, candidates in _iter_prefiltered_pairs(
            pa.Table.from_pylist(rows), SimilarityConfig()
        )
        for j in candidates
    )
    verified_pairs = Counter(
        frozenset((left["doc_id"], right["doc_id"]))
        for rows in collect_groups(verification_df, "low", "high")
        for left, right in combinations(rows, 2)
        if {left["shelf"], right["shelf"]} == {left["low"], left["high"]}
    )
    assert (
        len(prefiltered_pairs) > 1000
        and prefiltered_pairs.keys() <= verified_pairs.keys()
    )
    assert {*prefiltered_pairs.values(), *verified_pairs.values()} == {1}


def test_variants_link_through_base_text_without_pairwise_comparison(spark, grouped):
    base = generate_text(0, 300)
    texts = [*(edited(base, seed, 5) for seed in range(600)), base]
    result = find_near_duplicates(documents(spark, texts), block_load=8_000)
    assert bag(result, "component_id") == {(0,): len(texts)}
    assert [df.count() for df in grouped] == [0, 0]


def test_drop_near_duplicates_preserves_schema_and_keeps_one_row_per_cluster(spark):
    text = generate_text(0, 300)
    docs = with_conflicting_columns(
        documents(
            spark,
            [(4, text), (4, text), (9, edited(text, 0, 1)), (None, text), (2, None)],
        )
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert bag(deduped_df, "doc_id", "text", "key") == {
        (4, text, "key"): 1,
        (None, text, "key"): 1,
        (2, None, "key"): 1,
    }


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    assert bag(near_copies(spark, data_dir)) == brute_force(texts, 3, 85)
