"""The forward-backward algorithm for a hidden Markov model, run on the sequences within one task.

Sequences are batched by descending length, so finished ones drop off the end of each time step.
Long sequences are split into segments to bound the number of steps and the memory use. This does not
affect the results: each segment is first reduced to a transfer matrix, and these matrices propagate
the exact forward and backward vectors to every segment.

Scaling only prevents underflow and overflow, and any scale factors give the same result. Each symbol's emissions
are therefore normalized once, and the forward probabilities only as often as the smallest emission requires.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from docketry.llm.arrays import (
    split_by_size,
    counts_to_offsets,
    owners,
    ranges,
    run_starts,
)

_MAX_UNSPLIT_LENGTH = 8192
_SEGMENT_LENGTH = 256
_GRID_BYTES = 28 << 20
_SCATTER_ADD_BATCH_SIZE = 1 << 12
_FREQUENT_SYMBOLS = 1 << 10


class _SequenceBatch(NamedTuple):
    """A batch of sequences or segments, packed in time-major order.

    Attributes:
        owners: The index of the sequence that each segment belongs to.
        opens: Whether each segment is the first of its sequence.
        entering: The state distribution before the first step, indexed by segment and state.
        ahead: The relative likelihood of the rest of the sequence, by segment and next state. Zero for final segments.
        symbols: The first symbol of every segment, then the second of those that have one, and so on.
        steps: The slice of ``symbols`` for each time step.
        lasts: The index in ``symbols`` of each segment's last symbol.
    """

    owners: np.ndarray
    opens: np.ndarray
    entering: np.ndarray
    ahead: np.ndarray
    symbols: np.ndarray
    steps: list[slice]
    lasts: np.ndarray


@dataclass(frozen=True)
class HiddenMarkov:
    """An HMM with probabilities ``start[state]``, ``moves[state, next state]`` and ``emissions[symbol, state]``.

    The forward and backward passes use the dtype of ``emissions``.
    """

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each complete, non-empty sequence, using the scaled forward pass."""
        solver = _ForwardBackward(self, len(symbols))
        log_likelihoods = np.add.reduceat(
            np.log10(solver.symbol_scales, dtype=float)[symbols], offsets[:-1]
        )
        for batch in solver.grids(symbols, offsets):
            np.add.at(log_likelihoods, batch.owners, solver.forward(batch))
        return log_likelihoods

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the expected start, transition and emission counts, stacked in that order.

        Sequences must be complete and non-empty. Number the symbols by descending frequency, so that
        the most frequent ones stay in the CPU cache and their large counts are accumulated as doubles.
        """
        solver, (n_symbols, n_states) = (
            _ForwardBackward(self, len(symbols)),
            self.emissions.shape,
        )
        start_counts = np.zeros(solver.width)
        transition_sums = np.zeros((solver.width, solver.width))
        counts = np.zeros(
            (1 + n_states + n_symbols, solver.width), self.emissions.dtype
        )
        for batch in solver.grids(symbols, offsets):
            solver.forward(batch)
            posteriors, batch_transition_sums = solver.backward(batch)
            start_counts += batch.opens.astype(float) @ posteriors[batch.steps[0]]
            transition_sums += batch_transition_sums
            _scatter_add_rows(counts[1 + n_states :], batch.symbols, posteriors)
        counts = counts[:, :n_states]
        counts[: 1 + n_states] = np.vstack(
            [
                start_counts[:n_states],
                transition_sums[:n_states, :n_states] * self.moves,
            ]
        )
        return counts


class _ForwardBackward:
    """Forward-backward solver with scaled emissions, states padded to an even ``width``, and reusable buffers."""

    def __init__(self, model: HiddenMarkov, n_symbols: int):
        n_states = len(model.start)
        dtype = model.emissions.dtype
        padding = (0, n_states % 2)
        self.width = n_states + n_states % 2
        self.symbol_scales = model.emissions @ np.ones(n_states, dtype)
        self._start, self._moves = (
            np.pad(probs, padding).astype(dtype) for probs in (model.start, model.moves)
        )
        self._emissions = np.zeros((len(model.emissions), self.width), dtype)
        normalized = np.divide(
            model.emissions,
            self.symbol_scales[:, None],
            out=self._emissions[:, :n_states],
        )
        # At worst, a step multiplies alpha by the smallest emission. Allow half the exponent range between rescalings.
        tiny = float(np.finfo(dtype).tiny)
        self._scaled_every = max(
            1, int(math.log(tiny, np.clip(float(normalized.min()), tiny, 0.5)) / 2)
        )
        self._grid_symbols = max(1, _GRID_BYTES // self._emissions[0].nbytes)
        buffer_size = min(n_symbols, self._grid_symbols + _MAX_UNSPLIT_LENGTH)
        self._fits, self._beliefs = np.empty((2, buffer_size, self.width), dtype)
        self._steps: list[tuple[np.ndarray, np.ndarray]] = []

    def forward(self, batch: _SequenceBatch) -> np.ndarray:
        """Compute the forward probabilities and return each segment's log10 likelihood under the scaled emissions."""
        self._emissions.take(
            batch.symbols, axis=0, out=self._fits[: len(batch.symbols)], mode="clip"
        )
        self._steps = [(self._beliefs[step], self._fits[step]) for step in batch.steps]
        # Multiplying by ones repeats each row's sum across the row, much faster than broadcasting over so few states.
        ones = np.ones_like(self._moves)
        predicted = batch.entering.copy()
        log_scales = np.zeros(len(batch.owners))
        for step_number, (alpha, emissions) in enumerate(self._steps, 1):
            if len(emissions) < len(predicted):
                predicted = predicted[: len(emissions)]
            np.multiply(predicted, emissions, alpha)
            if step_number % self._scaled_every == 0:
                scales = alpha.dot(ones)
                alpha /= scales
                emissions /= scales
                log_scales[: len(emissions)] += np.log10(scales[:, 0])
            alpha.dot(self._moves, predicted)
        return log_scales + np.log10(self._beliefs[batch.lasts].sum(axis=1))

    def backward(self, batch: _SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the posteriors at each symbol, and the expected transition counts divided by their probabilities.

        Must be called after :meth:`forward` on the same batch.
        """
        transitions_t = np.ascontiguousarray(self._moves.T)
        last_alpha = self._beliefs[batch.lasts]
        betas = batch.ahead @ transitions_t + ~batch.ahead.any(axis=1, keepdims=True)
        likelihoods = (last_alpha * betas).sum(axis=1, keepdims=True)
        betas = betas / likelihoods
        weighted_betas = batch.ahead / likelihoods
        transition_sums = np.empty(
            (len(batch.steps), *transitions_t.shape), transitions_t.dtype
        )
        beta = betas[:0]
        weighted_beta = weighted_betas[:0]
        for (alpha, emissions), step_sums in zip(
            reversed(self._steps), transition_sums
        ):
            if len(emissions) > len(beta):
                beta = betas[: len(emissions)]
                weighted_beta = weighted_betas[: len(emissions)]
            alpha.T.dot(weighted_beta, step_sums)
            alpha *= beta
            np.multiply(emissions, beta, weighted_beta).dot(transitions_t, beta)
        return self._beliefs[: len(batch.symbols)], transition_sums.sum(
            axis=0, dtype=float
        )

    def grids(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[_SequenceBatch]:
        """Yield batches of segments, sorted by descending length, that cover every symbol exactly once."""
        lengths = np.diff(offsets)
        n_segments = np.where(
            lengths > _MAX_UNSPLIT_LENGTH, -(-lengths // _SEGMENT_LENGTH), 1
        )
        seq_ids = owners(counts_to_offsets(n_segments))
        positions = ranges(np.zeros_like(n_segments), n_segments)
        starts = offsets[seq_ids] + positions * _SEGMENT_LENGTH
        has_next = positions + 1 < n_segments[seq_ids]
        sizes = np.where(has_next, _SEGMENT_LENGTH, offsets[seq_ids + 1] - starts)
        start_probs = np.tile(self._start, (len(starts), 1))
        suffix_probs = np.zeros_like(start_probs)
        transfers = {}

        for batch in _batch_by_length(
            np.flatnonzero(n_segments[seq_ids] > 1), sizes, self._grid_symbols
        ):
            transfers.update(
                zip(
                    batch.tolist(),
                    self._transfers(
                        *_pack_by_time_step(symbols, starts[batch], sizes[batch])[:2]
                    ),
                )
            )
        for segment in np.flatnonzero(has_next).tolist():
            state_probs = start_probs[segment] @ transfers[segment]
            start_probs[segment + 1] = state_probs / state_probs.sum()
        for segment in np.flatnonzero(has_next)[::-1].tolist():
            likelihoods = transfers[segment + 1] @ (
                suffix_probs[segment + 1] + ~has_next[segment + 1]
            )
            suffix_probs[segment] = likelihoods / (
                start_probs[segment + 1] @ likelihoods
            )

        for batch in _batch_by_length(np.arange(len(sizes)), sizes, self._grid_symbols):
            layout = _pack_by_time_step(symbols, starts[batch], sizes[batch])
            yield _SequenceBatch(
                seq_ids[batch],
                positions[batch] == 0,
                start_probs[batch],
                suffix_probs[batch],
                *layout
            )

    def _transfers(self, symbols: np.ndarray, steps: list[slice]) -> np.ndarray:
        """Return each segment's transfer matrix: P(symbols, next state | first state), up to a scale factor."""
        n_states = len(self._start)
        transitions_t = np.ascontiguousarray(self._moves.T)
        products = np.repeat(
            np.eye(n_states, dtype=transitions_t.dtype)[:, :, None],
            steps[0].stop,
            axis=2,
        )
        completed = []
        for step in steps:
            emissions = self._emissions.take(symbols[step], axis=0).T.copy()
            if emissions.shape[1] < products.shape[2]:
                products, newly_completed = np.split(
                    products, [emissions.shape[1]], axis=2
                )
                completed.append(newly_completed.copy())
            emissions /= np.einsum("sp,sp->p", products[:, 0], emissions)
            products *= emissions[:, None]
            products = (transitions_t @ products.reshape(n_states, -1)).reshape(
                products.shape
            )
        return np.concatenate([products, *reversed(completed)], axis=2).T


def _batch_by_length(
    segments: np.ndarray, sizes: np.ndarray, symbols_per_batch: int
) -> Iterator[np.ndarray]:
    """Sort ``segments`` by descending size and split them into batches of about ``symbols_per_batch`` symbols."""
    segments = segments[np.argsort(-sizes[segments])]
    return (
        segments[start:stop]
        for start, stop in split_by_size(sizes[segments], symbols_per_batch)
    )


def _pack_by_time_step(
    symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, list[slice], np.ndarray]:
    """Return the ``symbols``, ``steps`` and ``lasts`` of a batch. ``sizes`` must be in descending order."""
    time_steps = np.arange(sizes[0])
    widths = np.searchsorted(-sizes, -time_steps)
    offsets = counts_to_offsets(widths)
    steps_by_width = np.split(time_steps, run_starts(widths)[1:])
    chunks = [
        symbols.take(steps[:, None] + starts[: widths[steps[0]]]).ravel()
        for steps in steps_by_width
    ]
    last_indices = offsets[sizes - 1] + np.arange(len(sizes))
    return (
        np.concatenate(chunks, dtype=np.intp),
        [slice(*bounds) for bounds in pairwise(offsets.tolist())],
        last_indices,
    )


def _scatter_add_rows(
    totals: np.ndarray, indices: np.ndarray, rows: np.ndarray
) -> None:
    """Add ``rows`` to ``totals`` in place at the given row ``indices``. The row width must be even.

    NumPy's scatter-add is only fast one column at a time, so a complex view is used to add two at once.
    Small batches keep the totals loaded for the first column pair in the CPU cache for the other pairs.
    The leading totals are accumulated as doubles, as they would grow large enough to round off small terms.
    """
    complex_dtype = np.result_type(totals.dtype, np.complex64)
    frequent_totals = totals[:_FREQUENT_SYMBOLS]
    columns = list(totals.view(complex_dtype).T)
    accumulator = np.zeros(frequent_totals.shape)
    for start in range(0, len(indices), _SCATTER_ADD_BATCH_SIZE):
        accumulator += frequent_totals
        frequent_totals.fill(0)
        batch = slice(start, start + _SCATTER_ADD_BATCH_SIZE)
        for column, values in zip(columns, rows[batch].view(complex_dtype).T):
            np.add.at(column, indices[batch], values)
    frequent_totals += accumulator
