"""In-memory construction of suffix arrays and longest common prefix (LCP) arrays within a single task."""

import numpy as np

from docketry.llm.arrays import run_starts


def build_suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Build the suffix array of non-negative ``symbols``, sorted by at least each suffix's first ``depth`` symbols.

    Uses prefix doubling. The first pass sorts on as many symbols as fit into one integer. Each later pass
    doubles the prefix length and sorts only the suffixes that are still tied.
    """
    n = len(symbols)
    bits = (int(symbols.max()) + 1).bit_length()
    prefix_length = min(63 // bits, n)
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_length):
        keys <<= bits
        keys[: n - offset] |= symbols[offset:] + 1
    suffix_array = np.arange(n)
    indices = np.arange(n)
    ranks = np.zeros(n + 1, np.int64)
    while True:
        sort_order = np.argsort(keys)
        suffix_array[indices] = suffix_array[indices][sort_order]
        bucket_starts = run_starts(keys[sort_order])
        sizes = np.diff(bucket_starts, append=len(indices))
        ranks[suffix_array[indices]] = np.repeat(indices[bucket_starts] + 1, sizes)
        indices = indices[np.repeat(sizes > 1, sizes)]
        if not len(indices) or prefix_length >= (depth or n):
            return suffix_array
        tied_suffixes = suffix_array[indices]
        keys = (
            ranks[tied_suffixes] * (n + 1)
            + ranks[np.minimum(tied_suffixes + prefix_length, n)]
        )
        prefix_length *= 2


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``. The last symbol must be unique.

    Adjacent suffixes preceded by the same symbol mismatch at the same position as the suffixes that start one
    symbol earlier. Only the remaining (irreducible) pairs are compared, which takes O(n log n) steps
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    bwt = np.roll(symbols, 1)[suffix_array]
    irreducible = run_starts(bwt)[1:]
    starts = suffix_array[irreducible]
    distances = suffix_array[irreducible - 1] - suffix_array[irreducible]
    match_ends, width = np.arange(len(symbols)), 1
    while len(starts):
        positions = match_ends[starts, None] + np.arange(width)
        is_match = symbols.take(positions, mode="clip") == symbols.take(
            positions + distances[:, None], mode="clip"
        )
        n_matched = (
            np.logical_and.accumulate(is_match, axis=1).sum(axis=1)
            if width > 1
            else is_match[:, 0]
        )
        match_ends[starts] += n_matched
        starts = starts[n_matched == width]
        distances = distances[n_matched == width]
        width = min(2 * width, len(symbols) // max(len(starts), 1))
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array
