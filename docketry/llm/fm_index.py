"""A bidirectional FM-index (Lam et al., 2009) over delimited words, for approximate search with one edit.

A match is a pair of equal-sized suffix array intervals, one for the text and one for the reversed text.
It can be extended by one symbol in either direction: that direction's Burrows-Wheeler transform narrows
its own interval, and the count of smaller symbols in that interval offsets the other one.
"""

from collections.abc import Iterator

import numpy as np

from docketry.llm.arrays import counts_to_offsets
from docketry.llm.suffixes import build_suffix_array

_DELIMITER = 0
_LEFT, _RIGHT = -1, 1
# Row indices of the match matrix: search ID, next text position to match, start of the suffix
# array interval in the text and in the reversed text, and occurrence count.
_SEARCH, _CURSOR, _FORWARD, _REVERSE, _SIZE = range(5)
_MATCH_BATCH_SIZE = 1 << 20


class _WaveletBWT:
    """A Burrows-Wheeler transform stored as a wavelet matrix, so memory grows logarithmically with alphabet size."""

    def __init__(self, symbols: np.ndarray):
        first_ranks = counts_to_offsets(np.bincount(symbols))[:-1]
        self.levels = []
        for shift in reversed(range((len(first_ranks) - 1).bit_length())):
            bits = symbols >> shift & 1
            ones = counts_to_offsets(bits)
            children = np.column_stack(
                [np.arange(len(ones)) - ones, len(bits) - ones[-1] + ones]
            )
            self.levels.append((shift, children.astype(np.int32)))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        self.to_ranks = np.zeros_like(first_ranks)
        self.to_ranks = (
            first_ranks
            - self.narrow(self.to_ranks, self.to_ranks, np.arange(len(first_ranks)))[0]
        )

    def narrow(
        self, low: np.ndarray, size: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one backward search step per interval, prepending the corresponding symbol.

        Return the new starts, the new sizes and the count of smaller symbols in each original interval.
        """
        high, n_smaller = low + size, np.zeros_like(low)
        for shift, children in self.levels:
            bit = symbols >> shift & 1
            low = children.take(2 * low + bit)
            high = children.take(2 * high + bit)
            n_smaller += bit * (size - (size := high - low))
        return low + self.to_ranks[symbols], size, n_smaller

    def symbols_in(
        self, low: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct symbols in each interval as parallel arrays of interval indices and symbols."""
        high = low + size
        interval_indices = np.arange(len(low))
        symbols = np.zeros_like(low)
        for _, children in self.levels:
            low = children.take(low, axis=0).ravel()
            high = children.take(high, axis=0).ravel()
            non_empty = np.flatnonzero(low < high)
            low, high = low[non_empty], high[non_empty]
            interval_indices = interval_indices[non_empty >> 1]
            symbols = symbols[non_empty >> 1] << 1 | non_empty & 1
        return interval_indices, symbols


class WordIndex:
    """An FM-index over distinct, non-empty words. A word's ID is its position in the input list."""

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbol_lookup = np.cumsum(np.bincount(code_points) > 0)
        self.text = np.insert(
            symbol_lookup[code_points], counts_to_offsets(self.lengths), _DELIMITER
        )
        self.starts = counts_to_offsets(self.lengths + 1)[:-1] + 1
        depth = int(self.lengths.max()) + 2
        suffix_array = build_suffix_array(self.text, depth)
        reversed_text = self.text[::-1]
        self.transforms = {
            _LEFT: _WaveletBWT(self.text[suffix_array - 1]),
            _RIGHT: _WaveletBWT(
                reversed_text[build_suffix_array(reversed_text, depth) - 1]
            ),
        }
        self.word_at_rank = np.searchsorted(self.starts, suffix_array[: len(words) + 1])

    def one_error_away(
        self, word_ids: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches pairing each of ``word_ids`` with the IDs of words one substitution or insertion away.

        A search returns a word exactly once if the first mismatch falls in the window ``[low, high)``. The
        longer side of the window is matched exactly, outward to its delimiter. The search then reverses
        direction, applies one edit within the window, and matches exactly up to the other delimiter.
        """
        windows = self.starts[word_ids] + np.stack([low, high])
        directions = np.where(low + high > self.lengths[word_ids], _RIGHT, _LEFT)
        for direction in (_RIGHT, _LEFT):
            search_ids = np.flatnonzero(directions == direction)
            for batch in np.array_split(
                search_ids, 1 + len(search_ids) * self.text.max() // _MATCH_BATCH_SIZE
            ):
                window_edge = windows[0] if direction == _RIGHT else windows[1] - 1
                initial_matches = np.stack(
                    np.broadcast_arrays(
                        batch, window_edge[batch] - direction, 0, 0, len(self.text)
                    )
                )
                seed_matches = self._to_delimiter(initial_matches, -direction)
                seed_matches[_CURSOR] = window_edge[seed_matches[_SEARCH]]
                for edited_matches in self._with_error(
                    seed_matches, windows, direction
                ):
                    complete_matches = self._to_delimiter(edited_matches, direction)
                    yield word_ids[complete_matches[_SEARCH]], self.word_at_rank[
                        complete_matches[_FORWARD]
                    ]

    def _extend(
        self, matches: np.ndarray, symbols: np.ndarray, direction: int
    ) -> np.ndarray:
        """Extend ``matches`` in place by one symbol in ``direction`` and return them."""
        primary_row, opposite_row = (
            (_FORWARD, _REVERSE) if direction == _LEFT else (_REVERSE, _FORWARD)
        )
        matches[primary_row], matches[_SIZE], n_smaller = self.transforms[
            direction
        ].narrow(matches[primary_row], matches[_SIZE], symbols)
        matches[opposite_row] += n_smaller
        matches[_CURSOR] += direction
        return matches

    def _to_delimiter(self, matches: np.ndarray, direction: int) -> np.ndarray:
        """Extend matches exactly in ``direction`` through the query word's delimiter, dropping any that fail."""
        complete_matches = [matches[:, :0]]
        while matches.size:
            symbols = self.text[matches[_CURSOR]]
            has_occurrences = self._extend(matches, symbols, direction)[_SIZE] > 0
            complete_matches.append(
                matches.compress(has_occurrences & (symbols == _DELIMITER), axis=1)
            )
            matches = matches.compress(
                has_occurrences & (symbols != _DELIMITER), axis=1
            )
        return np.hstack(complete_matches)

    def _with_error(
        self, exact_matches: np.ndarray, windows: np.ndarray, direction: int
    ) -> Iterator[np.ndarray]:
        """Extend exact matches into their windows, yielding batches with one substitution or insertion."""
        edited_matches, n_edited = [], 0
        while exact_matches.size:
            interval_starts = exact_matches[
                _FORWARD if direction == _LEFT else _REVERSE
            ]
            parents, symbols = self.transforms[direction].symbols_in(
                interval_starts, exact_matches[_SIZE]
            )
            parents = parents[symbols != _DELIMITER]
            symbols = symbols[symbols != _DELIMITER]
            positions, (low, high) = exact_matches[_CURSOR, parents], windows.take(
                exact_matches[_SEARCH, parents], axis=1
            )
            extended_matches = self._extend(
                exact_matches.take(parents, axis=1), symbols, direction
            )
            in_window = (low <= positions) & (positions < high)
            expected = self.text[positions]
            substitutions = extended_matches.compress(
                in_window & (symbols != expected) & (expected != _DELIMITER), axis=1
            )
            # An insertion is the first mismatch only if it differs from the character to its right.
            right_positions = positions + (direction == _LEFT)
            insertions = extended_matches.compress(
                (low <= right_positions)
                & (right_positions < high)
                & (symbols != self.text[right_positions]),
                axis=1,
            )
            insertions[_CURSOR] -= direction
            exact_matches = extended_matches.compress(
                in_window & (symbols == expected), axis=1
            )
            edited_matches += [substitutions, insertions]
            n_edited += substitutions.shape[1] + insertions.shape[1]
            if n_edited >= _MATCH_BATCH_SIZE or not exact_matches.size:
                yield np.hstack(edited_matches)
                edited_matches, n_edited = [], 0
