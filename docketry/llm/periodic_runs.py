"""Detect and collapse periodic runs (tandem repeats) of words in a text.

Two occurrences of a word sequence form a *maximal pair* if both their preceding and their following
words differ. When they overlap, they cover a periodic span that cannot be extended in either direction
and whose period is their distance. Runs are therefore maximal pairs with a small enough distance.

Pairs are found by a bottom-up traversal of the LCP intervals of the text's suffix array. Each interval
indexes its suffixes by preceding word, and suffixes from different children with different preceding
words form maximal pairs. The index is also bucketed by text position, so distant pairs are never
compared and a text of n words takes O(n log n) steps regardless of how repetitive it is.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, get

from docketry.llm.arrays import (
    lists,
    counts_to_offsets,
    owners,
    run_starts,
    slices,
    split_words_preserving_case,
)
from docketry.llm.columns import doc_id, text_or_empty
from docketry.llm.suffixes import build_lcp_array, build_suffix_array

_SCHEMA = (
    "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
    "n_dropped bigint, collapsed string"
)
# Small enough for a slice's working arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class RepetitionConfig:
    """Run detection thresholds: a run must span at least ``min_length`` words and ``min_exponent`` periods."""

    min_length: int = 6
    min_exponent: int = 4

    def __post_init__(self) -> None:
        if min(self.min_length, self.min_exponent) < 2:
            raise ValueError("min_length and min_exponent must be at least 2.")

    @property
    def min_overlap(self) -> int:
        """The minimum number of words in a run after its first period."""
        periods = range(1, self.min_length)
        return min(
            max(self.min_length - period, (self.min_exponent - 1) * period)
            for period in periods
        )


def find_runs(
    docs: DataFrame, config: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Find periodic runs, returning ``doc_id, n_words, runs, n_dropped, collapsed`` per input row without a shuffle.

    Words are split on space and U+0009 to U+000D, compared verbatim and indexed from 0. ``runs`` holds
    each run's ``start``, ``length`` and smallest ``period``, sorted by start and then period. A word is
    dropped if it falls within any run after that run's first period. ``collapsed`` contains the
    remaining words, joined by spaces.

    Null and empty texts have no words or runs. Long texts are not truncated and use memory proportional
    to their length. Runs never cross document boundaries. Ids are passed through, so they may be null
    or duplicated. Other columns are ignored, and empty input produces empty output.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_runs_in_batch(batch, config)
            for batch in slices(batches, max_bytes=_SLICE_BYTES)
        )

    return docs.select(doc_id(), text_or_empty()).mapInArrow(process_batches, _SCHEMA)


def longest_run(runs: Column) -> Column:
    """Return the longest of a text's ``runs``, or null if it has none. Break ties by smallest start, then period."""
    lengths = runs["length"]
    return get(runs, (array_position(lengths, array_max(lengths)) - 1).cast("int"))


def _find_runs_in_batch(
    batch: pa.RecordBatch, config: RepetitionConfig
) -> pa.RecordBatch:
    words, offsets = split_words_preserving_case(batch["text"])
    starts, lengths, periods = _compute_runs(words, offsets, config)
    coverage_deltas = np.zeros(len(words) + 1, np.int64)
    np.add.at(coverage_deltas, starts + periods, 1)
    np.add.at(coverage_deltas, starts + lengths, -1)
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    collapsed_offsets = counts_to_offsets(keep_mask)[offsets]
    run_offsets = np.searchsorted(starts, offsets)
    runs = [starts - offsets[owners(run_offsets)], lengths, periods]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(offsets),
            "runs": lists(
                pa.StructArray.from_arrays(runs, ["start", "length", "period"]),
                run_offsets,
            ),
            "n_dropped": np.diff(offsets - collapsed_offsets),
            "collapsed": pc.binary_join(
                lists(words.filter(keep_mask), collapsed_offsets), " "
            ),
        }
    )


def _compute_runs(
    words: pa.Array, offsets: np.ndarray, config: RepetitionConfig
) -> np.ndarray:
    """Return the starts (indices into ``words``), lengths and periods of all runs, sorted by start and period."""
    # Give each text its own alphabet and sentinel, so all can share one suffix array without cross-text matches.
    encoded = words.dictionary_encode()
    bounds = offsets + np.arange(len(offsets))
    symbols = np.insert(encoded.indices.to_numpy() + 1, offsets[1:], 0) + owners(
        bounds
    ) * (len(encoded.dictionary) + 1)
    pairs = _iter_periodic_pairs(
        _iter_deep_suffixes(symbols, config.min_overlap), config.min_exponent
    )
    pairs = np.fromiter(pairs, (np.int64, 3))
    pairs = pairs[pairs[:, 1] >= config.min_length]
    # A run also appears at multiples of its period, so deduplicate by start and length, keeping the smallest period.
    pairs = pairs[np.lexsort(pairs.T[::-1])]
    starts, lengths, periods = pairs[run_starts(pairs[:, 0], pairs[:, 1])].T
    n_sentinels = np.searchsorted(bounds, starts, "right") - 1
    return np.stack([starts - n_sentinels, lengths, periods])[
        :, np.lexsort((periods, starts))
    ]


def _iter_deep_suffixes(
    symbols: np.ndarray, min_depth: int
) -> Iterator[tuple[int, int, int]]:
    """Iterate over ``(start, preceding word, LCP with the next suffix)`` in suffix array order.

    Only subtrees with a depth of at least ``min_depth`` are included. They must also be left-diverse
    (have at least two distinct preceding words), since no others contain a maximal pair. An LCP of 0
    marks the end of a subtree.
    """
    suffix_array = build_suffix_array(symbols)
    left_words = np.roll(symbols, 1)[suffix_array]
    lcp = build_lcp_array(symbols, suffix_array)
    lcp[lcp < min_depth] = 0
    subtree_ids = np.cumsum(lcp == 0)
    is_left_diverse = np.zeros(subtree_ids[-1] + 1, bool)
    is_left_diverse[subtree_ids[(lcp > 0) & (left_words != np.roll(left_words, 1))]] = (
        True
    )
    keep_mask = is_left_diverse[subtree_ids]
    return zip(
        suffix_array[keep_mask].data,
        left_words[keep_mask].data,
        np.roll(lcp, -1)[keep_mask].data,
    )


def _iter_periodic_pairs(
    suffixes: Iterable[tuple[int, int, int]], min_exponent: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, span, distance)`` for each maximal pair with ``span >= min_exponent * distance``."""
    stack: list[tuple[int, _Interval]] = []
    for start, left_word, next_depth in suffixes:
        child = _Interval(start, left_word)
        while stack and stack[-1][0] >= next_depth:
            depth, sibling = stack.pop()
            smaller, child = (
                (child, sibling)
                if len(child.suffixes) <= len(sibling.suffixes)
                else (sibling, child)
            )
            for pair_start, distance in child.absorb(
                smaller, depth // (min_exponent - 1)
            ):
                yield pair_start, depth + distance, distance
        if next_depth:
            stack.append((next_depth, child))


class _Interval:
    """The suffixes of an LCP interval, with their starts indexed by position bucket and preceding word."""

    __slots__ = ("lists", "suffixes", "zone_width")

    def __init__(self, start: int, left_word: int):
        self.suffixes = [(start, left_word)]
        self.zone_width = 0
        self.lists: dict[int, dict[int, list[int]]] = {}

    def absorb(self, other: "_Interval", max_distance: int) -> list[tuple[int, int]]:
        """Merge in a sibling, returning ``(first start, distance)`` for cross-interval pairs within ``max_distance``."""
        if not max_distance <= self.zone_width <= 4 * max_distance:
            self.zone_width, self.lists = max_distance, {}
            self._file(self.suffixes)
        pairs = []
        for start, left_word in other.suffixes:
            bucket = start // self.zone_width
            for nearby_bucket in (bucket - 1, bucket, bucket + 1):
                for word, starts in self.lists.get(nearby_bucket, {}).items():
                    if word != left_word:
                        pairs += [
                            (min(start, pos), abs(start - pos))
                            for pos in starts
                            if abs(start - pos) <= max_distance
                        ]
        self._file(other.suffixes)
        self.suffixes += other.suffixes
        return pairs

    def _file(self, suffixes: list[tuple[int, int]]) -> None:
        for start, left_word in suffixes:
            self.lists.setdefault(start // self.zone_width, {}).setdefault(
                left_word, []
            ).append(start)
