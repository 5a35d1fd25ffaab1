"""Tests for periodic run detection, checked against a brute-force scan of every period."""

import random
from hashlib import sha256
from itertools import groupby, product

import numpy as np
import pytest

from docketry.llm.periodic_runs import RepetitionConfig, find_runs
from docketry.llm.queries import run_report
from docketry.llm.suffixes import build_lcp_array, build_suffix_array
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag


def find_runs_brute_force(words, min_length=6, min_exponent=4):
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_exponent + 1):
        matches = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        for start, stop in np.flatnonzero(np.diff(matches)).reshape(-1, 2).tolist():
            if stop - start + period >= max(min_length, min_exponent * period):
                periods.setdefault((start, stop - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeats(words, runs):
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def expected_report(doc_id, words):
    runs = find_runs_brute_force(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    texts = [
        "".join("{},{},{}\n".format(*run) for run in runs),
        remove_repeats(words, runs),
    ]
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def generate_nested_repeats(rng, depth):
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 3))
    return [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1) * rng.randint(1, 5)
    ]


@pytest.mark.parametrize("n_kinds", [1, 2, 1000])
def test_suffix_and_lcp_arrays_match_brute_force(n_kinds):
    symbols = [*random.Random(0).choices(range(1, n_kinds + 1), k=100) * 3, 0]
    suffix_array = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    expected_lcp = [
        [x == y for x, y in zip(symbols[a:], symbols[b:])].index(False)
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(np.array(symbols), suffix_array).tolist() == [
        0,
        *expected_lcp,
    ]


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (10, 3)])
def test_short_texts_and_nested_repeats_match_brute_force(spark, limits):
    rng = random.Random(0)
    texts = [list(words) for words in product("ab", repeat=10)] + [
        generate_nested_repeats(rng, 3) for _ in range(300)
    ]
    rows_by_id = collect_by_id(
        find_runs(
            documents(spark, [" ".join(words) for words in texts]),
            RepetitionConfig(*limits),
        )
    )
    for doc_id, words in enumerate(texts):
        row, runs = rows_by_id[doc_id], find_runs_brute_force(words, *limits)
        assert ([tuple(run) for run in row.runs], row.collapsed) == (
            runs,
            remove_repeats(words, runs),
        )
        assert (row.n_words, row.n_dropped) == (
            len(words),
            len(words) - len(row.collapsed.split()),
        )


def test_edge_case_rows_and_ties(spark):
    texts = [
        None,
        "",
        " \n",
        "a a a",
        "a a a",
        "x\tx\x0bx\r\nx  x x ",
        "a A a A a A a",
        "é é " * 6,
    ]
    texts += ["a " * 8 + "b c " * 4, "a a a a a a b " * 4]
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[5])]
    report = run_report(with_conflicting_columns(documents(spark, rows, partitions=1)))
    expected = [expected_report(doc_id, split_words(text)) for doc_id, text in rows]
    assert sorted(bag(report).elements(), key=str) == sorted(expected, key=str)
    assert run_report(documents(spark, [])).isEmpty()


def test_very_long_texts_with_pathological_repetition(spark):
    phrase = generate_text(0, 1000)
    texts = [
        "a " * 300_000,
        f"{phrase} " * 200,
        " ".join(f"t{line} the same six words each time" for line in range(40_000)),
        " ".join(f"row{line}" + " 0" * 500 for line in range(500)),
    ]
    rows_by_id = collect_by_id(find_runs(documents(spark, texts, partitions=4)))
    assert [[tuple(run) for run in rows_by_id[doc_id].runs] for doc_id in range(4)] == [
        [(0, 300_000, 1)],
        [(0, 200_000, 1000)],
        [],
        [(501 * line + 1, 500, 1) for line in range(500)],
    ]
    collapsed = " ".join(word for word, _ in groupby(texts[3].split()))
    assert [rows_by_id[doc_id].collapsed for doc_id in range(4)] == [
        "a",
        phrase,
        texts[2],
        collapsed,
    ]
