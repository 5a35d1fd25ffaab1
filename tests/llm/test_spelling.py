"""Tests for spelling variant grouping, checked against a brute-force enumeration of single-character edits."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from docketry.llm.fm_index import WordIndex
from docketry.llm.spelling import group_spellings, extract_letter_runs
from tests.llm.support import documents, with_conflicting_columns
from tests.support import bag, create_df


def find_similar_words(words):
    neighbors = {word: set() for word in words}
    words_by_pattern = defaultdict(set)
    for word in words:
        for pos in range(len(word)):
            words_by_pattern[word[:pos], word[pos + 1 :]].add(word)
    for (prefix, suffix), matches in words_by_pattern.items():
        for word in matches:
            neighbors[word] |= matches - {word}
            if prefix + suffix in neighbors:
                neighbors[word].add(prefix + suffix)
                neighbors[prefix + suffix].add(word)
    return neighbors


def expected_groups(counts, min_length=5, min_count=3):
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = find_similar_words(counts)
    best_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: neighbor
        for word, neighbor in best_neighbor.items()
        if counts[neighbor] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return {
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        ): 1
        for w, n in counts.items()
    }


def create_occurrences_df(spark, counts):
    counts_df = create_df(spark, "word string, n int", list(counts.items()))
    return counts_df.selectExpr("explode(array_repeat(word, n)) AS word")


@pytest.mark.parametrize("window", [1, 2, 3, 99])
def test_index_finds_each_single_edit_neighbor_once(window):
    all_words = [
        "".join(letters)
        for length in range(1, 7)
        for letters in product("ab😀", repeat=length)
    ]
    words = random.Random(window).sample(all_words, 600)
    starts = [
        (word_id, low)
        for word_id, word in enumerate(words)
        for low in range(0, len(word) + 1, window)
    ]
    searches = [
        (word_id, low, min(low + window, len(words[word_id]) + 1))
        for word_id, low in starts
    ]
    batches = WordIndex(words).one_error_away(*np.array(searches).T)
    actual = Counter(
        (words[query_id], words[match_id])
        for batch in batches
        for query_id, match_id in zip(*batch)
    )
    neighbors = find_similar_words(words)
    assert actual == {
        (word, other): 1
        for word in words
        for other in neighbors[word]
        if len(other) >= len(word)
    }


@pytest.mark.parametrize("shard_letters", [300, 1 << 17])
def test_many_words_with_common_prefix_or_suffix(spark, shard_letters):
    rng = random.Random(0)
    stems = ["".join(rng.choices("abé", k=rng.randint(3, 6))) for _ in range(900)]
    words = (
        stems[:300]
        + [f"international{stem}" for stem in stems[300:600]]
        + [f"{s}isation" for s in stems[600:]]
    )
    counts = {word: rng.choice([2, 3, 3, 5, 6, 12, 24]) for word in words}
    assert bag(
        group_spellings(
            create_occurrences_df(spark, counts), shard_letters=shard_letters
        )
    ) == expected_groups(counts)


def test_corrections_resolve_to_root_and_ties_break_lexicographically(spark):
    counts = {"a" * (5 + step): 3 * 2**step for step in range(7)} | {
        "hello": 3,
        "héllo": 6,
        "hzllo": 6,
        "hallo": 5,
    }
    actual = bag(
        group_spellings(
            with_conflicting_columns(
                create_occurrences_df(spark, counts | {None: 9, "": 9})
            )
        )
    )
    assert actual == expected_groups(counts)
    assert {
        ("aaaaa", "a" * 6, "a" * 11, 3, 1, 6),
        ("hello", "hzllo", "hzllo", 3, 3, 6),
    } <= set(actual)


def test_edge_case_texts_and_very_long_words(spark):
    long_word = "".join(random.Random(0).choices("abc", k=3000))
    rows = [
        (1, None),
        (2, ""),
        (None, "ÉCOLE, École×2"),
        (3, "Colour_color9"),
        (3, "Colour_color9"),
    ]
    runs = extract_letter_runs(with_conflicting_columns(documents(spark, rows)))
    assert bag(runs) == {
        (None, "École"): 1,
        (None, "École×"): 1,
        (3, "colour"): 2,
        (3, "color"): 2,
    }

    counts = {
        "color": 200_000,
        "colour": 3,
        long_word: 6,
        long_word[:700] + long_word[701:]: 3,
    }
    text = " ".join(Counter(counts).elements())
    assert bag(
        group_spellings(extract_letter_runs(documents(spark, [text])))
    ) == expected_groups(counts)


def test_empty_input(spark):
    assert group_spellings(extract_letter_runs(documents(spark, []))).isEmpty()
