"""Exact top-k inner product search using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

A score is the sum of partial scores over m slices of the dimensions, so each query has m score lists.

1. Each candidate shard computes full scores for the top entries of its lists. The k-th highest score
   across shards is a safe cutoff for the query, since k candidates are known to reach it.
2. The cutoffs are sent to all shards. A candidate can reach a cutoff only if one of its partial scores
   is at least cutoff / m, so only entries that meet this uniform threshold are collected. They give
   upper bounds on the candidates' scores, and candidates that cannot reach the cutoff are pruned.
3. The missing partial scores of the remaining candidates are computed, and the top k are ranked.

Partial scores may be negative, so the cutoff is based on full scores rather than partial sums. All
slices of a candidate are in the same shard, so phase 2 entries are never shuffled: a shard emits
at most k rows per query, regardless of ties. Query blocks are paired with shards, and neither
side is broadcast or collected to the driver.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from docketry.llm.arrays import from_bytes, run_starts, to_bytes
from docketry.llm.frames import store
from docketry.operators.keyed import top_per_key

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_RESULT_COLUMNS = ["query_id", "vec_id", "score"]
_MAX_SCORES_PER_BATCH = 1 << 19
# Phase 1 emits about _BUFFER_FACTOR * k scores per query across all shards.
_BUFFER_FACTOR = 4

# Parallel arrays of query indices, candidate indices and scores. Indices are relative to their blocks.
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, or null if ``vector`` is null or contains a null, NaN or infinity."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    n_slices: int = 2,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Ranks start at 1, and ties go to the smaller
    id. ``skip_own`` excludes self-matches by id. Each task holds one query block and one candidate shard
    of about ``block_values`` components each. Neither ``block_values`` nor ``n_slices`` affects the result.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded, so an empty vector scores 0. Scores are exact,
    except that those outside the int64 range are clamped. Other columns are ignored. The result is
    empty if either input is empty.
    """
    if min(k, n_slices, block_values) < 1:
        raise ValueError("k, n_slices and block_values must be at least 1.")
    queries = store(_filter_valid_vectors(queries), "queries")
    candidates = _filter_valid_vectors(candidates)
    n_blocks = _count_blocks(queries, block_values)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        _count_blocks(candidates, block_values), math.ceil(parallelism / n_blocks)
    )
    shards = store(_pack_blocks(candidates, n_shards), "shards")

    def search_shards(
        query_df: DataFrame, phase: Callable[[_Cell, slice], Entries], n_best: int
    ) -> DataFrame:
        def search_cell(blocks: pa.Table) -> pa.Table:
            if len(blocks) < 2:
                return pa.table([np.zeros(0, np.int64)] * 3, _RESULT_COLUMNS)
            return _Cell(
                *blocks.sort_by("side").to_pylist(), k, n_slices, skip_own
            ).best_of(phase, n_best)

        cells = _pair_blocks_with_shards(
            _pack_blocks(query_df, n_blocks), n_blocks, shards, n_shards
        )
        matches = cells.groupBy("cell").applyInArrow(
            search_cell, "query_id bigint, vec_id bigint, score bigint"
        )
        return top_per_key(matches, ["query_id"], [desc("score"), col("vec_id")], k)

    initial = search_shards(
        queries, _Cell.list_heads, min(k, math.ceil(_BUFFER_FACTOR * k / n_shards))
    )
    cutoffs = store(
        initial.filter(col("place") == k).selectExpr(
            "query_id AS vec_id", "score AS cutoff"
        ),
        "cutoffs",
    )
    top_k = search_shards(
        queries.drop("cutoff").join(cutoffs, "vec_id", "left"), _Cell.above_cutoff, k
    )
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return vectors.filter(is_valid).withColumn("cutoff", lit(None).cast("bigint"))


def _count_blocks(vectors: DataFrame, block_values: int) -> int:
    return math.ceil(
        (vectors.agg(F.sum(size("vector") + 1)).first()[0] or 1) / block_values
    )


def _pack_blocks(vectors: DataFrame, n_blocks: int) -> DataFrame:
    """Pack each ``block`` into one row of sorted ids, cutoffs and a vector matrix in the smallest dtype that fits."""

    def pack_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        values = pc.list_flatten(table["vector"]).to_numpy()
        lengths = pc.list_value_length(table["vector"]).to_numpy()
        min_dtype = np.min_scalar_type(
            min(values.min(initial=0), ~values.max(initial=0))
        )
        matrix = np.zeros((len(table), lengths.max()), min_dtype)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
        arrays = {
            "ids": table["vec_id"],
            "cutoffs": table["cutoff"].fill_null(_LOWEST),
            "matrix": matrix,
        }
        return pa.table(
            {"block": table["block"][:1]}
            | {name: [to_bytes(array)] for name, array in arrays.items()}
        )

    bucketed = vectors.withColumn(
        "block", pmod(xxhash64("vec_id"), lit(n_blocks))
    ).repartition("block")
    deduped = bucketed.groupBy("block", "vec_id").agg(
        F.max("vector").alias("vector"), F.max("cutoff").alias("cutoff")
    )
    return deduped.groupBy("block").applyInArrow(
        pack_block, "block bigint, ids binary, cutoffs binary, matrix binary"
    )


def _pair_blocks_with_shards(
    blocks: DataFrame, n_blocks: int, shards: DataFrame, n_shards: int
) -> DataFrame:
    """Return two rows per ``cell``: a query block as ``side`` 0 and a candidate shard as ``side`` 1."""

    def replicate(
        df: DataFrame, side: int, first_cell: Column, n_cells: int, step: int
    ) -> DataFrame:
        cells = sequence(first_cell, first_cell + (n_cells - 1) * step, lit(step))
        return df.select("*", lit(side).alias("side"), explode(cells).alias("cell"))

    block = col("block")
    pairs = replicate(blocks, 0, block * n_shards, n_shards, 1).union(
        replicate(shards, 1, block, n_blocks, n_shards)
    )
    # Cells are small but compute-heavy, so set the partition count rather than let Spark size tasks by bytes.
    return pairs.repartition(
        min(
            n_blocks * n_shards, 16 * pairs.sparkSession.sparkContext.defaultParallelism
        ),
        "cell",
    )


class _Cell:
    """Scores one query block against one candidate shard."""

    def __init__(
        self, query_block: dict, shard: dict, k: int, n_slices: int, skip_own: bool
    ):
        self.k, self.skip_own = k, skip_own
        self.query_ids = from_bytes(query_block["ids"])
        self.ids = from_bytes(shard["ids"])
        matrices = from_bytes(query_block["matrix"]), from_bytes(shard["matrix"])
        n_dims = min(matrix.shape[1] for matrix in matrices)
        bound = n_dims * math.prod(
            max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
            for matrix in matrices
        )
        # Float multiplication is fastest, and is exact while every sum is below 2 ** 24 (float32) or 2 ** 53 (float64).
        self.working_type = (
            np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else object
        )
        self.score_type = np.int64 if bound < 2**53 else object
        self.slices = [
            [
                matrix[:, i:n_dims:n_slices].astype(self.working_type)
                for matrix in matrices
            ]
            for i in range(n_slices)
        ]
        cutoffs = from_bytes(query_block["cutoffs"]).astype(object)
        cutoffs[cutoffs == _LOWEST] = -bound
        self.cutoffs = cutoffs.clip(-bound, bound + 1).astype(self.score_type)

    def best_of(
        self, phase: Callable[["_Cell", slice], Entries], n_best: int
    ) -> pa.Table:
        """Run ``phase`` on batches of queries and return the top ``n_best`` entries per query."""
        batch_size = max(_MAX_SCORES_PER_BATCH // len(self.ids), 1)
        results = []
        for start in range(0, len(self.query_ids), batch_size):
            queries, candidates, scores = phase(self, slice(start, start + batch_size))
            scores = scores.clip(_LOWEST, _HIGHEST).astype(np.int64)
            in_top_n = _rank_within_query(queries, scores) < n_best
            results.append(
                (
                    self.query_ids[queries[in_top_n]],
                    self.ids[candidates[in_top_n]],
                    scores[in_top_n],
                )
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)], _RESULT_COLUMNS
        )

    def list_heads(self, batch: slice) -> Entries:
        """Phase 1: compute full scores for the top candidates of each partial score list."""
        n_top = min(self.k + self.skip_own, len(self.ids))
        top_indices = np.hstack(
            [
                np.argpartition(scores, -n_top)[:, -n_top:]
                for scores in self._lists(batch)
            ]
        )
        _, queries, candidates = self._pairs(
            batch, top_indices + np.arange(len(top_indices))[:, None] * len(self.ids)
        )
        return (
            queries,
            candidates,
            sum(self._look_up(i, queries, candidates) for i in range(len(self.slices))),
        )

    def above_cutoff(self, batch: slice) -> Entries:
        """Phases 2 and 3: compute exact scores for the candidates that meet their query's cutoff."""
        queries, candidates, upper_bounds, is_exact = self._collect(batch)
        self._raise_cutoffs(
            queries[is_exact.all(axis=0)],
            upper_bounds.sum(axis=0)[is_exact.all(axis=0)],
        )
        for slice_idx in range(len(self.slices)):
            needs_score = ~is_exact[slice_idx] & (
                upper_bounds.sum(axis=0) >= self.cutoffs[queries]
            )
            upper_bounds[slice_idx, needs_score] = self._look_up(
                slice_idx, queries[needs_score], candidates[needs_score]
            )
        scores = upper_bounds.sum(axis=0)
        meets_cutoff = scores >= self.cutoffs[queries]
        return queries[meets_cutoff], candidates[meets_cutoff], scores[meets_cutoff]

    def _collect(
        self, batch: slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return pairs that meet the uniform threshold in any slice, with per-slice upper bounds and exactness flags."""
        thresholds = -(-self.cutoffs[batch] // len(self.slices))
        hits = []
        for scores in self._lists(batch):
            indices = np.flatnonzero(
                scores >= thresholds.astype(self.working_type)[:, None]
            )
            hits.append((indices, scores.ravel()[indices]))
        pairs, queries, candidates = self._pairs(
            batch, np.concatenate([indices for indices, _ in hits])
        )
        upper_bounds = np.tile(
            thresholds[queries - batch.start] - 1, (len(self.slices), 1)
        )
        is_exact = np.zeros(upper_bounds.shape, bool)
        for slice_idx, (indices, scores) in enumerate(hits):
            is_exact[slice_idx] = np.isin(pairs, indices, kind="table")
            upper_bounds[slice_idx, is_exact[slice_idx]] = scores[
                np.searchsorted(indices, pairs[is_exact[slice_idx]])
            ]
        return queries, candidates, upper_bounds, is_exact

    def _raise_cutoffs(self, queries: np.ndarray, scores: np.ndarray) -> None:
        """Raise each cutoff to the query's k-th highest known full score, which is also a safe lower bound."""
        is_kth = (
            _rank_within_query(queries, scores.clip(_LOWEST, _HIGHEST).astype(np.int64))
            == self.k - 1
        ) & (scores > _LOWEST)
        np.maximum.at(
            self.cutoffs, queries[is_kth], scores[is_kth].clip(_LOWEST, _HIGHEST)
        )

    def _lists(self, batch: slice) -> Iterator[np.ndarray]:
        return (
            query_matrix[batch] @ candidate_matrix.T
            for query_matrix, candidate_matrix in self.slices
        )

    def _look_up(
        self, slice_idx: int, queries: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Compute one slice's partial scores for the given query-candidate pairs."""
        left, right = self.slices[slice_idx]
        chunks = np.array_split(
            np.arange(len(queries)),
            1 + len(queries) * left.shape[1] // _MAX_SCORES_PER_BATCH,
        )
        partial_scores = [
            (left[queries[chunk]] * right[candidates[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
        return np.concatenate(partial_scores).astype(self.score_type)

    def _pairs(
        self, batch: slice, flat_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted, distinct ``flat_indices`` and their query and candidate indices, honouring ``skip_own``."""
        flat_indices = np.sort(flat_indices, axis=None)
        flat_indices = flat_indices[run_starts(flat_indices)]
        queries, candidates = np.divmod(
            flat_indices + batch.start * len(self.ids), len(self.ids)
        )
        is_allowed = (self.query_ids[queries] != self.ids[candidates]) | (
            not self.skip_own
        )
        return flat_indices[is_allowed], queries[is_allowed], candidates[is_allowed]


def _rank_within_query(queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Rank each query's entries from 0 by descending score. ``queries`` must be sorted. Ties keep input order."""
    ranks = np.empty(len(scores), np.int64)
    ranks[np.lexsort((~scores, queries))] = np.arange(len(scores)) - np.searchsorted(
        queries, queries
    )
    return ranks
