"""Tests for exact substring deduplication, checked against a brute-force sliding-window scan."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm.queries import repeated_passages
from docketry.llm.suffix_dedup import remove_duplicate_substrings, build_suffix_array
from tests.llm.support import (
    collect_by_id,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, read_rows


def brute_force(texts, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - min_length + 1):
            window = data[start : start + min_length]
            if window not in seen:
                seen.add(window)
            elif spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], start + min_length)
            else:
                spans.append((start, start + min_length))
        bounds = [0, *(offset for span in spans for offset in span), len(data)]
        results[doc_id] = (
            len(data),
            spans,
            b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])),
        )
    return results


def assert_matches_brute_force(spark, texts, min_length, **options):
    rows_by_id = collect_by_id(
        remove_duplicate_substrings(
            with_conflicting_columns(documents(spark, texts)), min_length, **options
        )
    )
    actual = {
        doc_id: (row.n_bytes, [tuple(span) for span in row.spans], row.kept)
        for doc_id, row in rows_by_id.items()
    }
    assert actual == brute_force(dict(enumerate(texts)), min_length)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=40),
    st.integers(1, 8),
    st.integers(1, 70),
)
def test_suffix_array_is_sorted_up_to_depth(pattern, n_repeats, depth):
    data = bytes(pattern * n_repeats)
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8), depth)
    windows = [
        data[start : start + depth]
        for start in suffix_array
        if start + depth <= len(data)
    ]
    assert sorted(suffix_array) == list(range(len(data)))
    assert windows == sorted(windows)


def test_shared_passages_duplicates_overlaps_and_long_texts(spark):
    passage = generate_text(0, 60)
    long_text = generate_text(1, 70_000)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 99,
        "a" * 100,
        "a" * 5000,
        "é€" * 200,
        long_text,
    ]
    texts += [
        f"{generate_text(seed, 30)} {passage} {generate_text(-seed - 50, 9)}"
        for seed in range(2, 8)
    ]
    texts += [
        passage[:99],
        passage[:100],
        passage[50:100],
        passage[100:150],
        edited(long_text, 0, 2000),
        texts[9],
    ]
    assert_matches_brute_force(spark, texts, 100)


@pytest.mark.parametrize("min_length", [1, 12])
def test_oversized_buckets_are_split_without_losing_matches(spark, min_length):
    rng = random.Random(min_length)
    texts = [
        "".join(rng.choices("ab\0", [8, 4, 1], k=rng.randrange(200))) for _ in range(60)
    ]
    assert_matches_brute_force(spark, texts, min_length, max_bucket_bytes=60)


def test_removes_duplicates_across_partitions(spark):
    text = generate_text(0, 60)
    docs = documents(spark, [(1, text)], 1).union(
        documents(spark, [(2, text), (3, f"{text}3"), (4, f"{text}4")], 1)
    )
    assert bag(remove_duplicate_substrings(docs), "kept") == {
        (text.encode(),): 1,
        (b"",): 1,
        (b"3",): 1,
        (b"4",): 1,
    }


def test_null_and_duplicate_ids(spark):
    text = generate_text(0, 40)
    other = generate_text(1, 40)
    result = remove_duplicate_substrings(
        documents(spark, [(None, text), (7, text), (7, text), (7, other)])
    )
    assert bag(result, "doc_id", "kept") == {
        (None, b""): 1,
        (7, text.encode()): 2,
        (7, other.encode()): 1,
    }


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()


def test_sample_corpus(spark, data_dir):
    expected = brute_force(
        {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}, 100
    )
    assert set(bag(repeated_passages(spark, data_dir))) == {
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, (n_bytes, spans, deduped) in expected.items()
    }
