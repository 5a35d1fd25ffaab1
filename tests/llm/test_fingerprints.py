"""Test Order MinHash against the exact probability that two texts match on a tuple."""

import random
from collections import Counter
from hashlib import sha256
from itertools import combinations
from math import comb

import pytest
from pyspark.sql.functions import col, lit

from docketry.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint_similarity,
    with_fingerprint,
)
from docketry.llm.queries import edit_report
from tests.llm.support import (
    collect_by_id,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df


def index_kmer_positions(text, k):
    words = text.split()
    occurrences = Counter()
    positions = {}
    for position in range(len(words) - k + 1):
        occurrences[kmer := tuple(words[position : position + k])] += 1
        positions[kmer, occurrences[kmer]] = position
    return positions


def compute_match_probability(left, right, k):
    """Return the fraction of occurrence-indexed k-mer pairs that appear in both texts in the same order."""
    left, right = index_kmer_positions(left, k), index_kmer_positions(right, k)
    pairs = combinations(left.keys() & right.keys(), 2)
    return sum((left[a] < left[b]) == (right[a] < right[b]) for a, b in pairs) / comb(
        len(left | right), 2
    )


@pytest.mark.parametrize("k", [1, 3])
def test_similarity_reflects_edits_reordering_and_repetition(spark, k):
    text = generate_text(0, 1500)
    words = text.split()
    pairs = [
        (text, other)
        for other in (
            text,
            edited(text, 0, 15),
            edited(text, 0, 150),
            generate_text(1, 1500),
        )
    ]
    pairs += [
        (text, " ".join(words[750:] + words[:750])),
        (text, " ".join(random.Random(0).sample(words, 1500))),
    ]
    pairs += [
        ("a " * 1000 + "b " * 200, "a " * 200 + "b " * 1000),
        (text, f"{text} {text}"),
    ]
    pairs_df = create_df(spark, "left string, right string", pairs)
    for side in ("left", "right"):
        pairs_df = with_fingerprint(pairs_df, side, f"{side}_print", k=k, n_tuples=1024)
    similarity_df = pairs_df.select(
        "left", "right", fingerprint_similarity(col("left_print"), col("right_print"))
    )
    for left, right, similarity in similarity_df.collect():
        assert similarity == pytest.approx(
            compute_match_probability(left, right, k), abs=0.06
        )


@pytest.mark.parametrize(
    "letters", ["กขคงจฉชซญดตถทนบปผฝพฟมยรลวสหอ", "abcdefghijklmnopqrstuvwxyz"]
)
def test_similarity_stays_high_after_one_edit_to_text_without_spaces(spark, letters):
    text, other = (
        "".join(random.Random(seed).choices(letters, k=900)) for seed in range(2)
    )
    pairs_df = with_fingerprint(
        create_df(
            spark,
            "text string, other string",
            [(text, text + letters[0]), (text, other)],
        )
    )
    similarity_df = with_fingerprint(pairs_df, "other", "theirs").select(
        fingerprint_similarity(col("fingerprint"), col("theirs"))
    )
    edited_similarity, unrelated_similarity = (
        row[0] for row in similarity_df.collect()
    )
    assert edited_similarity > 0.9 > 0.1 > unrelated_similarity


def test_edited_text_is_more_similar_than_unrelated_document(spark):
    text = generate_text(0, 400)
    rows = [
        (1, 2, len(text), text, edited(text, 0, 4)),
        (2, 3, 0, None, None),
        (3, 1, 0, "", "new words"),
    ]
    versions_df = create_df(
        spark,
        "doc_id bigint, next_id bigint, n_chars bigint, text string, edited string",
        rows,
    )
    report = collect_by_id(edit_report(with_conflicting_columns(versions_df)))
    assert report[1].near_edited > 0.7 > 0.1 > report[1].near_next
    assert [
        (report[doc_id].near_edited, report[doc_id].near_next) for doc_id in (2, 3)
    ] == [(1, 1), (0, 0)]
    assert (
        report[2].fingerprint == report[3].fingerprint != report[3].edited_fingerprint
    )
    assert report[2].edited_sha256 == sha256(b"").hexdigest()
    assert edit_report(versions_df.limit(0)).isEmpty()


def test_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    texts = [
        "one",
        "one two",
        "two one",
        "汉字文本很长",
        "汉字文本很短",
        long_text,
        long_text[:300_000] + generate_text(1, 50_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in [None, "", " \n", *texts, *texts]])
    )
    docs_df = docs_df.withColumns({"fingerprint": lit(0), "fingerprint_kmers": lit(1)})
    result_df = with_fingerprint(docs_df)
    assert result_df.columns == docs_df.columns
    fingerprint_counts = Counter(
        row[0]
        for row in result_df.select(fingerprint_to_hex(col("fingerprint"))).collect()
    )
    assert sorted(fingerprint_counts.values()) == [2] * len(texts) + [3]
    assert {len(hex_fingerprint) for hex_fingerprint in fingerprint_counts} == {64 * 8}


def test_empty_input_and_no_shuffle(spark):
    result_df = with_fingerprint(create_df(spark, "text string", []))
    assert result_df.isEmpty()
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
