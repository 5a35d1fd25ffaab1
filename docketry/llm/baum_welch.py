"""Distributed Baum-Welch for any vocabulary size, with both sequences and emissions stored in tables.

Sequences are partitioned into *blocks*, and emissions into *shards* by symbol. In each iteration, shards
send every block the emission rows it needs, each block runs forward-backward, and the expected counts
are shuffled back and summed per shard. Blocks are bucketed and never shuffled. Shard keys are salted
with ``lot`` to bound group sizes, so a very frequent symbol does not become a hot key. Only the start
and transition probabilities, and one total per state, are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketry.llm.arrays import (
    from_bytes,
    invert_permutation,
    counts_to_offsets,
    compress_floats,
    run_starts,
    splitmix64,
    compress_uint32,
    to_bytes,
    decompress_floats,
    decompress_uint32,
)
from docketry.llm.frames import freeing_shuffle_files, store
from docketry.llm.hidden_markov import HiddenMarkov
from docketry.runtime import IterationCheckpointer
from docketry.sources.batches import map_partitions

SHARD_SYMBOLS = 1 << 16
LOT_ROWS = 1 << 19

# A symbol holds its shard ID in the high bits and its row index within that shard in the low bits.
_ROW_BITS = 32
# Sentinel shard ID, so expected start and transition counts are aggregated like emission rows.
_CHAIN_SHARD = -1
_GROUPS_PER_SUM = 16
_COUNTS_SCHEMA = "shard bigint, lot bigint, rows binary, matrix binary"
_EMISSIONS_SCHEMA = (
    "shard bigint, keys binary, prior binary, matrix binary, totals array<double>"
)
# Initially sticky states are distinguished by whole passages, so they specialise within a few iterations.
_INITIAL_SELF_TRANSITION_PROB = 0.999
# Bias the halves of a split state towards transitioning to each other, or they would not learn word order.
_SPLIT_NOISE_SCALE = 0.7


@dataclass(frozen=True)
class ShardedHMM:
    """A hidden Markov model with one ``matrix`` of ``emissions`` per shard. Divide by ``totals`` to normalize."""

    start: np.ndarray
    moves: np.ndarray
    emissions: DataFrame
    totals: np.ndarray


def assign_symbol(name: str, n_symbols: int) -> Column:
    """Assign a symbol ID to each of about ``n_symbols`` distinct values in column ``name``. Symbol 0 is reserved."""
    shard = pmod(xxhash64(name), lit(math.ceil(max(n_symbols, 1) / SHARD_SYMBOLS)))
    return shiftleft(shard, _ROW_BITS) + row_number().over(
        Window.partitionBy(shard).orderBy(name)
    )


class Sequences:
    """Stored ``blocks`` of sequences, with an index of the shard rows that each block needs.

    Each ``block`` has its distinct ``symbols`` in ascending order, their compressed ``ranks`` by descending frequency,
    the compressed ``sequence`` of those ranks, and the per-sequence ``lengths``. Extra columns are allowed.
    """

    def __init__(self, blocks: DataFrame):
        def build_requests(rows: Iterator[dict]) -> Iterator[dict]:
            for row in rows:
                for shard, indices, _ in _split_by_shard(from_bytes(row["symbols"])):
                    yield {
                        "block": row["block"],
                        "shard": shard,
                        "rows": _delta_encode(indices),
                        "n_rows": len(indices),
                    }

        schema = "block bigint, shard bigint, rows binary, n_rows bigint"
        self._blocks = blocks
        self._requests = store(
            map_partitions(blocks.select("block", "symbols"), build_requests, schema),
            "requests",
        )
        max_shard_rows = (
            self._requests.groupBy("shard")
            .agg(F.sum("n_rows").alias("n_rows"))
            .agg(F.max("n_rows"))
            .first()[0]
        )
        self.n_lots = math.ceil((max_shard_rows or 1) / LOT_ROWS)

    def lot(self) -> Column:
        """Return the salt column ``lot``, derived from a hash of ``block``."""
        return pmod(xxhash64("block"), lit(self.n_lots)).alias("lot")

    def apply(
        self,
        hmm: ShardedHMM,
        func: Callable[[dict, HiddenMarkov], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and a local model of that block's symbols, indexed by rank."""
        start = hmm.start
        transitions = hmm.moves
        totals = hmm.totals
        message_schema = StructType.fromDDL("block bigint, shard bigint, matrix binary")
        arrow_schema = to_arrow_schema(message_schema)

        def lookup_emissions(requests: pa.Table, shard: pa.Table) -> pa.Table:
            matrix = from_bytes(shard["matrix"][0].as_py())
            matrix /= totals
            payloads = [
                compress_floats(matrix.take(rows, axis=0))
                for rows in _decode_row_indices(requests)
            ]
            return pa.table(
                [requests["block"], requests["shard"], pa.array(payloads, pa.binary())],
                schema=arrow_schema,
            )

        def process_block(blocks: pa.Table, messages: pa.Table) -> pa.Table:
            [block], shard_order = blocks.to_pylist(), np.argsort(
                messages["shard"].to_numpy()
            )
            emissions = np.concatenate(
                [
                    decompress_floats(messages["matrix"][row], len(start))
                    for row in shard_order
                ]
            )
            emissions = emissions.take(
                invert_permutation(decompress_uint32(block["ranks"])), axis=0
            )
            return func(block, HiddenMarkov(start, transitions, emissions))

        salts = explode(sequence(lit(0).cast("bigint"), lit(self.n_lots - 1))).alias(
            "lot"
        )
        shards = hmm.emissions.select("shard", salts, "matrix").groupBy("shard", "lot")
        requests = self._requests.select("*", self.lot()).groupBy("shard", "lot")
        messages = requests.cogroup(shards).applyInArrow(
            lookup_emissions, message_schema
        )
        return (
            self._blocks.groupBy("block")
            .cogroup(messages.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def unpack_block(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's concatenated sequences and their offsets."""
    return decompress_uint32(block["sequence"]), counts_to_offsets(
        from_bytes(block["lengths"])
    )


def baum_welch(
    sequences: Sequences,
    priors: DataFrame,
    n_states: int,
    n_iterations: int,
    seed: int = 0,
) -> ShardedHMM:
    """Fit an HMM to all sequences. ``priors`` maps each ``symbol`` to a random ``key`` and its ``prior`` count.

    Training starts with half the states, initialized as sticky random perturbations of the prior counts, which
    quickly specialise by language and register. Halfway through, each is split into two states that transition
    freely between each other and learn word order. Emissions are smoothed with the prior counts, and start and
    transition counts use add-one smoothing.
    """
    checkpointer = IterationCheckpointer("emissions")
    n_initial = -(-n_states // 2)
    transitions = (
        np.eye(n_initial) * _INITIAL_SELF_TRANSITION_PROB
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_initial
    )
    parents = np.arange(n_states) % n_initial

    # Initialize and split in one UDF, since each Python operator in a stage holds its own worker per core.
    def init_emissions(symbols: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [
                _split_shard_states(
                    _init_shard(symbols), np.zeros(n_initial, int), 2 * seed
                )
            ]
        )

    def split_states(shards: Iterator[dict]) -> Iterator[dict]:
        return (_split_shard_states(shard, parents, 2 * seed + 1) for shard in shards)

    emissions = priors.groupBy(shiftright("symbol", _ROW_BITS)).applyInArrow(
        init_emissions, _EMISSIONS_SCHEMA
    )
    hmm = _stored(checkpointer, emissions, np.ones(n_initial), transitions)
    for iteration in range(n_iterations):
        if iteration == n_iterations // 2:
            transitions = hmm.moves[np.ix_(parents, parents)] * (
                1 - _SPLIT_NOISE_SCALE * np.eye(n_states)
            )
            hmm = _stored(
                checkpointer,
                map_partitions(hmm.emissions, split_states, _EMISSIONS_SCHEMA),
                hmm.start[parents],
                transitions,
            )
        hmm = reestimate_model(sequences, hmm, checkpointer)
    return hmm


def reestimate_model(
    sequences: Sequences, hmm: ShardedHMM, checkpointer: IterationCheckpointer
) -> ShardedHMM:
    """Run one EM iteration over all sequences and return the updated model, with its emissions checkpointed."""
    n_states = len(hmm.start)

    def sum_partial_counts(counts: pa.Table) -> pa.Table:
        total = _sum_counts(counts, n_states)
        summed = {
            "rows": [_delta_encode(np.arange(len(total)))],
            "matrix": [compress_floats(total)],
        }
        return pa.table(
            {"shard": counts["shard"][:1], "lot": counts["lot"][:1]} | summed
        )

    def sum_and_smooth(counts: pa.Table, shards: pa.Table) -> pa.Table:
        if not len(shards):
            row = {"shard": _CHAIN_SHARD, "keys": b"", "prior": b"", "matrix": b""}
            return pa.Table.from_pylist(
                [row | {"totals": _sum_counts(counts, n_states).ravel()}]
            )
        [shard] = shards.to_pylist()
        prior = from_bytes(shard["prior"])
        return pa.Table.from_pylist(
            [
                _shard_row(
                    shard, _sum_counts(counts, n_states, len(prior)) + prior[:, None]
                )
            ]
        )

    counts = sequences.apply(
        hmm,
        _compute_block_counts,
        "block bigint, shard bigint, rows binary, matrix binary",
    )
    counts, n_salts = (
        counts.select("shard", sequences.lot(), "rows", "matrix"),
        sequences.n_lots,
    )
    while n_salts > 1:
        counts = counts.groupBy("shard", "lot").applyInArrow(
            sum_partial_counts, _COUNTS_SCHEMA
        )
        counts, n_salts = counts.withColumn(
            "lot", expr(f"lot DIV {_GROUPS_PER_SUM}")
        ), math.ceil(n_salts / _GROUPS_PER_SUM)
    shards = hmm.emissions.select("shard", "keys", "prior").groupBy("shard")
    emissions = (
        counts.groupBy("shard")
        .cogroup(shards)
        .applyInArrow(sum_and_smooth, _EMISSIONS_SCHEMA)
    )
    return _stored(
        checkpointer, emissions, np.ones_like(hmm.start), np.ones_like(hmm.moves)
    )


def _stored(
    checkpointer: IterationCheckpointer,
    emissions: DataFrame,
    start: np.ndarray,
    transitions: np.ndarray,
) -> ShardedHMM:
    """Checkpoint ``emissions`` and build a model, adding any sentinel shard counts to ``start`` and ``transitions``."""
    with freeing_shuffle_files(emissions.sparkSession):
        emissions = checkpointer.replace(emissions)
    is_chain_shard = col("shard") == _CHAIN_SHARD
    n_states = len(start)
    shard_totals = emissions.select(
        is_chain_shard.alias("of_chain"), posexplode("totals")
    )
    sums = np.zeros((2 + n_states, n_states))
    for is_chain, pos, total in (
        shard_totals.groupBy("of_chain", "pos").sum("col").collect()
    ):
        sums.flat[pos + n_states * is_chain] = total
    start = start + sums[1]
    transitions = transitions + sums[2:]
    return ShardedHMM(
        start / start.sum(),
        transitions / transitions.sum(axis=1)[:, None],
        emissions.where(~is_chain_shard),
        sums[0],
    )


def _split_by_shard(symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray, slice]]:
    """Group sorted ``symbols`` by shard, yielding the shard ID, its row indices and the matching slice of ``symbols``."""
    shards = symbols >> _ROW_BITS
    rows = symbols.astype(np.int32)
    starts = run_starts(shards).tolist()
    return (
        (int(shards[span.start]), rows[span], span)
        for span in map(slice, starts, [*starts[1:], None])
    )


def _delta_encode(rows: np.ndarray) -> bytes:
    return compress_uint32(np.diff(rows, prepend=0))


def _decode_row_indices(messages: pa.Table) -> list[np.ndarray]:
    return [
        np.cumsum(decompress_uint32(deltas), dtype=np.intp)
        for deltas in messages["rows"].to_pylist()
    ]


def _shard_row(shard: dict, matrix: np.ndarray) -> dict:
    matrix = matrix.astype(np.float32, order="C")
    return shard | {
        "matrix": to_bytes(matrix),
        "totals": matrix.sum(axis=0, dtype=float),
    }


def _init_shard(priors: pa.Table) -> dict:
    """Build a single-state shard whose emissions are the prior counts."""
    symbols = priors["symbol"].to_numpy()
    rows = symbols.astype(np.int32)
    keys = np.zeros(rows.max() + 1, np.uint64)
    prior = np.zeros(rows.max() + 1, np.float32)
    keys[rows], prior[rows] = (
        priors["key"].to_numpy().view(np.uint64),
        priors["prior"].to_numpy(),
    )
    shard = {
        "shard": symbols[0] >> _ROW_BITS,
        "keys": to_bytes(keys),
        "prior": to_bytes(prior),
    }
    return _shard_row(shard, prior[:, None])


def _split_shard_states(shard: dict, parents: np.ndarray, seed: int) -> dict:
    """Copy each state in ``parents``, scaling its emissions by log-normal noise derived from the symbol keys and seed."""
    salts = np.random.default_rng(seed).integers(
        2**64, size=(2, 1, len(parents)), dtype=np.uint64
    )
    radius, angle = (
        (splitmix64(from_bytes(shard["keys"])[:, None] ^ salts) >> 11) + 0.5
    ) / 2**53
    noise = np.exp(np.sqrt(-2 * np.log(radius)) * np.cos(2 * np.pi * angle))
    return _shard_row(shard, from_bytes(shard["matrix"])[:, parents] * noise)


def _compute_block_counts(block: dict, model: HiddenMarkov) -> pa.Table:
    chain_counts, emission_counts = np.split(
        model.expected_counts(*unpack_block(block)), [1 + len(model.start)]
    )
    emission_counts = emission_counts.take(decompress_uint32(block["ranks"]), axis=0)
    shard_counts = [(_CHAIN_SHARD, np.arange(len(chain_counts)), chain_counts)]
    shard_counts += [
        (shard, rows, emission_counts[span])
        for shard, rows, span in _split_by_shard(from_bytes(block["symbols"]))
    ]
    return pa.Table.from_pylist(
        [
            {
                "block": block["block"],
                "shard": shard,
                "rows": _delta_encode(rows),
                "matrix": compress_floats(matrix),
            }
            for shard, rows, matrix in shard_counts
        ]
    )


def _sum_counts(counts: pa.Table, n_states: int, n_rows: int = 0) -> np.ndarray:
    row_indices = _decode_row_indices(counts)
    total = np.zeros((max([n_rows, *(rows[-1] + 1 for rows in row_indices)]), n_states))
    for rows, matrix in zip(row_indices, counts["matrix"]):
        total[rows] = total.take(rows, axis=0) + decompress_floats(matrix, n_states)
    return total
