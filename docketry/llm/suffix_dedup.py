"""Exact substring deduplication using suffix arrays built by bucket-pointer refinement.

A *window* is the first ``min_length`` bytes of a suffix. Its *anchor* (minimizer) is its q-gram with the
smallest hash, so equal windows have equal anchors, and anchors partition the suffixes into buckets that
can be sorted independently. Adjacent windows usually share an anchor and are shuffled as one *segment*.

1. Count anchors without shuffling any text, counting identical texts once. A bucket with a single
   segment is already sorted and has no duplicates.
2. Extract the remaining segments and deduplicate them before the shuffle.
3. Split buckets that are still too large for a task by re-anchoring on longer q-grams.
4. Sort the suffixes of each task's buckets (Schürmann and Stoye, 2007), making equal windows
   adjacent. Compare them byte for byte and keep only the first occurrence.

Anchors only determine where a suffix is sorted, so duplicate detection is exact, not probabilistic.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    sha2,
    struct,
    transform,
    unhex,
)

from docketry.llm.arrays import (
    to_binary_array,
    split_by_size,
    flatten_bytes,
    counts_to_offsets,
    owners,
    ranges,
    run_starts,
    splitmix64,
    slices,
)
from docketry.llm.columns import doc_id, variant, text_or_empty
from docketry.llm.frames import freeing_shuffle_files, store
from docketry.operators.keyed import lookup_join
from docketry.runtime import IterationCheckpointer

Batches = Iterable[pa.RecordBatch]

_TEXT_KEY = ["owner", "variant"]
_POSITION_SCHEMA = "owner bigint, variant bigint, start bigint"
_SEGMENTS_SCHEMA = f"{_POSITION_SCHEMA}, anchor bigint, text binary"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_BLOCK_BYTES = 1 << 18
_COUNT_BATCH_SIZE = 1 << 24
_REFINE_BATCH_SIZE = 1 << 14
_WORD_BYTES = 8


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 100, max_bucket_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Substrings
    are matched on the UTF-8 input, may overlap, and never cross document boundaries. Returns one row per
    input row: ``doc_id, n_bytes``, the maximal removed ``spans`` and the remaining bytes in ``kept``.
    Removal may split a multi-byte character.

    Null texts are treated as empty and long texts are not truncated. Null ids sort last. Duplicate rows
    count as one document, but each gets an output row. Different texts with the same id are ordered by
    hash. Other columns are ignored, and empty input produces empty output. ``max_bucket_bytes`` does not
    affect the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1.")
    owner = coalesce(doc_id(), lit(2**63 - 1)).alias("owner")
    texts = docs.select(
        doc_id(), owner, variant(), text_or_empty().cast("binary").alias("text")
    )
    gram_lengths = [
        max(1, round(min_length * fraction)) for fraction in (0.32, 0.72, 1.0)
    ]

    duplicate_texts = _find_duplicate_texts(texts, min_length)
    checkpointer = IterationCheckpointer("windows")
    with freeing_shuffle_files(docs.sparkSession):
        anchored = checkpointer.replace(
            _anchored_windows(texts, gram_lengths[0], min_length)
        )
        candidates = checkpointer.replace(
            _find_candidate_windows(anchored).join(
                duplicate_texts, _TEXT_KEY, "left_anti"
            )
        )
    segments = lookup_join(texts, candidates, _TEXT_KEY, "inner").mapInArrow(
        partial(_extract_segments, min_length=min_length), _SEGMENTS_SCHEMA
    )
    buckets = _split_oversized_buckets(
        segments, gram_lengths[1:], min_length, max_bucket_bytes
    )
    first_occurrences = (
        buckets.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_first_occurrences, min_length=min_length),
            f"{_POSITION_SCHEMA}, count bigint",
        )
        .groupBy(*_TEXT_KEY)
        .agg(collect_list(struct("start", "count")).alias("earliest"))
    )
    runs = candidates.withColumn(
        "shared", transform("shared", lambda run: run.dropFields("anchor"))
    ).union(duplicate_texts)
    runs_by_text = store(runs.join(first_occurrences, _TEXT_KEY, "left"), "marks")
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"
    return lookup_join(texts, runs_by_text, _TEXT_KEY).mapInArrow(
        partial(_remove_duplicate_spans, min_length=min_length), schema
    )


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of ``data``, sorted by at least the first ``depth`` bytes of each suffix.

    Suffixes are first bucketed by their leading q-gram, and each has a pointer to its bucket. A bucket is
    refined by sorting on the pointers of the suffixes ``offset`` bytes ahead. Pointers are updated
    in place, so later buckets benefit from earlier refinements in the same pass.
    """
    offset = min(_WORD_BYTES, depth)
    suffix_array = np.arange(len(data))
    pointers = np.zeros(len(data) + 1, np.int64)

    def refine_buckets(indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        sort_order = np.argsort(keys)
        suffix_array[indices] = suffix_array[indices[sort_order]]
        bucket_starts = run_starts(keys[sort_order])
        sizes = np.diff(bucket_starts, append=len(indices))
        pointers[suffix_array[indices]] = np.repeat(indices[bucket_starts] + 1, sizes)
        return np.stack([indices[bucket_starts], sizes])[:, sizes > 1]

    starts, sizes = refine_buckets(suffix_array.copy(), _encode_ngrams(data, offset))
    while offset < depth and len(starts):
        unsorted = []
        for low, high in split_by_size(sizes, _REFINE_BATCH_SIZE):
            indices = ranges(starts[low:high], sizes[low:high])
            suffixes = suffix_array[indices]
            shifted_suffixes = np.minimum(suffixes + offset, len(data))
            unsorted.append(
                refine_buckets(
                    indices, pointers[suffixes] << 32 | pointers[shifted_suffixes]
                )
            )
        (starts, sizes), offset = np.hstack(unsorted), offset * 2
    return suffix_array


def _find_duplicate_texts(texts: DataFrame, min_length: int) -> DataFrame:
    """Find exact duplicates of earlier documents. All their windows are ``shared``, and none is a first occurrence."""
    n_windows = (F.length("text") - min_length + 1).cast("bigint").alias("count")
    digests = store(
        texts.select(*_TEXT_KEY, unhex(sha2("text", 256)).alias("digest"), n_windows),
        "digests",
    )
    first_owners = digests.groupBy("digest").agg(F.min("owner").alias("first"))
    duplicates = (
        lookup_join(digests, first_owners, ["digest"])
        .filter("owner > first AND count > 0")
        .distinct()
    )
    return duplicates.select(
        *_TEXT_KEY,
        array(struct(lit(0).cast("bigint").alias("start"), "count")).alias("shared"),
    )


def _anchored_windows(texts: DataFrame, gram_length: int, min_length: int) -> DataFrame:
    """Return each run of windows with the same ``anchor``, and whether that anchor ``repeats`` within its batch."""

    def compute_anchors(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=_COUNT_BATCH_SIZE):
            batch = batch.take(run_starts(batch["variant"].to_numpy()))
            rows, starts, counts, anchors, repeats = _find_segments(
                batch["text"], gram_length, min_length
            )
            _, anchor_ids, anchor_counts = np.unique(
                anchors, return_inverse=True, return_counts=True
            )
            repeats = (repeats > 0) | (anchor_counts[anchor_ids] > 1)
            segment_cols = {
                "start": starts,
                "count": counts,
                "anchor": anchors,
                "repeats": repeats,
            }
            table = pa.table(
                {name: batch[name].take(rows) for name in _TEXT_KEY} | segment_cols
            )
            yield from table.to_batches(_BLOCK_BYTES)

    # Sort duplicate texts together, earliest first, so only the first is processed.
    sorted_texts = texts.sortWithinPartitions("variant", "owner")
    return sorted_texts.mapInArrow(
        compute_anchors,
        f"{_POSITION_SCHEMA}, count bigint, anchor bigint, repeats boolean",
    )


def _find_candidate_windows(anchored: DataFrame) -> DataFrame:
    """For each text, collect the runs of windows whose anchor recurs in the same text or a different one.

    To handle skew, a hot anchor is reduced to one row per task by partial aggregation and is split in the join.
    """
    is_repeated = F.max("repeats") | (F.min("variant") != F.max("variant"))
    anchors = store(
        anchored.groupBy("anchor")
        .agg(is_repeated.alias("again"))
        .filter("again")
        .select("anchor"),
        "anchors",
    )
    per_text = lookup_join(anchored, anchors, ["anchor"], "left_semi").groupBy(
        *_TEXT_KEY
    )
    return per_text.agg(collect_set(struct("start", "count", "anchor")).alias("shared"))


def _split_oversized_buckets(
    segments: DataFrame, gram_lengths: list[int], min_length: int, max_bytes: int
) -> DataFrame:
    """Deduplicate segments, keeping the earliest, and re-anchor buckets larger than ``max_bytes``.

    A bucket anchored on a full window cannot be split further and may still exceed the limit.
    """
    finalized = []
    for gram_length in [*gram_lengths, None]:
        deduplicated = segments.groupBy("anchor", "text").agg(
            F.min(struct(*_TEXT_KEY, "start")).alias("place")
        )
        segments = store(
            deduplicated.select(
                "place.*", "anchor", "text", F.length("text").alias("n_bytes")
            ),
            "pieces",
        )
        bucket_sizes = segments.groupBy("anchor").agg(F.sum("n_bytes").alias("total"))
        oversized = store(
            bucket_sizes.filter(col("total") > max_bytes).select("anchor"), "crowded"
        )
        if gram_length is None or oversized.isEmpty():
            break
        finalized.append(lookup_join(segments, oversized, ["anchor"], "left_anti"))
        reanchor = partial(
            _reanchor_segments, gram_length=gram_length, min_length=min_length
        )
        sorted_segments = lookup_join(
            segments, oversized, ["anchor"], "left_semi"
        ).sortWithinPartitions("text")
        segments = sorted_segments.mapInArrow(reanchor, _SEGMENTS_SCHEMA)
    return reduce(DataFrame.unionByName, finalized, segments).drop("n_bytes")


def _encode_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Encode the ``length`` bytes (at most eight) at each position as an order-preserving integer."""
    padded = np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)])
    return (
        np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
        >> (_WORD_BYTES - length) * 8
    )


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Widen sliding-window values from ``width`` to ``target_width`` by combining pairs of windows that may overlap."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _find_segments(texts: pa.Array, gram_length: int, min_length: int) -> np.ndarray:
    """Return each segment's row, start offset, window count and anchor, and whether the anchor recurs within it."""
    data, offsets = flatten_bytes(texts)
    boundaries = np.union1d(offsets, offsets - min_length + 1)
    word_bytes = min(_WORD_BYTES, gram_length)
    results = [np.empty((5, 0), np.int64)]
    for block_start in range(0, len(data) - min_length + 1, _BLOCK_BYTES):
        block = data[block_start : block_start + _BLOCK_BYTES + min_length - 1]
        words = _encode_ngrams(block, word_bytes)[: len(block) - word_bytes + 1]
        hashes = splitmix64(
            _widen_windows(
                words,
                word_bytes,
                gram_length,
                lambda left, right: splitmix64(left) + right * np.uint64(3),
            )
        )
        indexed_hashes = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        anchor_positions = _widen_windows(
            indexed_hashes, 1, min_length - gram_length + 1, np.minimum
        ).astype(np.uint32)
        anchors = hashes.view(np.int64)[anchor_positions]
        inner_boundaries = boundaries[
            slice(
                *np.searchsorted(
                    boundaries, [block_start, block_start + len(anchor_positions)]
                )
            )
        ]
        starts = np.sort(
            np.concatenate([run_starts(anchors), inner_boundaries - block_start])
        )
        counts = np.diff(starts, append=len(anchor_positions))
        rows = np.searchsorted(offsets, block_start + starts, "right") - 1
        anchor_repeats = (
            anchor_positions[starts] != anchor_positions[starts + counts - 1]
        )
        segments = [
            rows,
            block_start + starts - offsets[rows],
            counts,
            anchors[starts],
            anchor_repeats,
        ]
        results.append(
            np.stack(segments)[
                :,
                (counts > 0) & (block_start + starts + min_length <= offsets[rows + 1]),
            ]
        )
    return np.hstack(results)


def _build_segment_batches(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    anchors: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Slice the batch's texts into segment rows. Starts stay document-relative even if the inputs are segments."""
    data, offsets = flatten_bytes(batch["text"])
    starts_in_doc = starts + (
        batch["start"].to_numpy()[rows] if "start" in batch.schema.names else 0
    )
    for low, high in split_by_size(sizes, _BLOCK_BYTES):
        chunk = slice(low, high)
        text = to_binary_array(
            data[ranges(offsets[rows[chunk]] + starts[chunk], sizes[chunk])],
            counts_to_offsets(sizes[chunk]),
        )
        key_cols = {name: batch[name].take(rows[chunk]) for name in _TEXT_KEY}
        yield pa.record_batch(
            key_cols
            | {"start": starts_in_doc[chunk], "anchor": anchors[chunk], "text": text}
        )


def _extract_segments(batches: Batches, min_length: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        starts, counts, anchors = (
            field.to_numpy() for field in batch["shared"].flatten().flatten()
        )
        rows = owners(batch["shared"].offsets.to_numpy())
        yield from _build_segment_batches(
            batch, rows, starts, counts + min_length - 1, anchors
        )


def _reanchor_segments(
    batches: Batches, gram_length: int, min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows, starts, counts, anchors, _ = _find_segments(
            batch["text"], gram_length, min_length
        )
        yield from _build_segment_batches(
            batch, rows, starts, counts + min_length - 1, anchors
        )


def _rebatch_by_bucket(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted segments into small batches without splitting a bucket."""
    buffered = []
    for batch in slices(batches, max_bytes=_BLOCK_BYTES):
        segments = pa.concat_batches([*buffered, batch])
        if last_bucket_start := int(run_starts(segments["anchor"].to_numpy())[-1]):
            yield segments[:last_bucket_start]
        buffered = [segments[last_bucket_start:]]
    yield from buffered


def _find_first_occurrences(
    batches: Batches, min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that do not duplicate an earlier window."""
    word_bytes = min(_WORD_BYTES, min_length)
    for segments in _rebatch_by_bucket(batches):
        segments = segments.sort_by(
            [(name, "ascending") for name in (*_TEXT_KEY, "start")]
        )
        data, offsets = flatten_bytes(segments["text"])
        segment_ids = owners(offsets)
        grams = _encode_ngrams(data, word_bytes)
        suffixes = build_suffix_array(data, min_length)
        windows = suffixes[suffixes + min_length <= offsets[segment_ids[suffixes] + 1]]
        duplicate_indices = np.arange(1, len(windows))
        for shift in [
            *range(0, min_length - word_bytes, word_bytes),
            min_length - word_bytes,
        ]:
            duplicate_indices = duplicate_indices[
                grams[windows[duplicate_indices] + shift]
                == grams[windows[duplicate_indices - 1] + shift]
            ]
        first_positions = np.sort(
            np.minimum.reduceat(
                windows, np.delete(np.arange(len(windows)), duplicate_indices)
            )
        )
        runs = run_starts(
            first_positions - np.arange(len(first_positions)),
            segment_ids[first_positions],
        )
        rows = segment_ids[first_positions[runs]]
        starts = (
            segments["start"].to_numpy()[rows] + first_positions[runs] - offsets[rows]
        )
        key_cols = {name: segments[name].take(rows) for name in _TEXT_KEY}
        yield pa.record_batch(
            key_cols
            | {"start": starts, "count": np.diff(runs, append=len(first_positions))}
        )


def _remove_duplicate_spans(
    batches: Batches, min_length: int
) -> Iterator[pa.RecordBatch]:
    """Remove the bytes covered by candidate windows that are not first occurrences."""
    for batch in slices(batches):
        data, offsets = flatten_bytes(batch["text"])
        candidates, first_occurrences = (
            _get_run_bounds(batch[name], offsets) for name in ("shared", "earliest")
        )
        boundaries = np.union1d(candidates, first_occurrences)
        is_duplicate = _is_in_runs(candidates, boundaries[:-1]) & ~_is_in_runs(
            first_occurrences, boundaries[:-1]
        )
        starts = boundaries[:-1][is_duplicate]
        stops = boundaries[1:][is_duplicate] + min_length - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > stops[:-1]) | (rows[1:] != rows[:-1])
        starts = starts[is_span_start]
        stops = stops[np.roll(is_span_start, -1)]
        rows = rows[is_span_start]

        interval_lengths = np.diff(
            np.stack([starts, stops], axis=1).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(
            np.arange(len(interval_lengths)) % 2 == 0, interval_lengths
        )
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], stops - offsets[rows]], ["start", "stop"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans, _SPANS_TYPE
                ),
                "kept": to_binary_array(
                    data[keep_mask],
                    offsets - counts_to_offsets(stops - starts)[span_offsets],
                ),
            }
        )


def _get_run_bounds(runs_by_text: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return the starts and stops of each text's runs as offsets into the batch's flattened bytes."""
    runs = runs_by_text.flatten()
    starts = runs.field("start").to_numpy() + np.repeat(
        offsets[:-1], runs_by_text.value_lengths().fill_null(0).to_numpy()
    )
    return np.stack([starts, starts + runs.field("count").to_numpy()])


def _is_in_runs(runs: np.ndarray, positions: np.ndarray) -> np.ndarray:
    n_started, n_ended = (
        np.searchsorted(np.sort(bounds), positions, "right") for bounds in runs
    )
    return n_started > n_ended
