"""Near-duplicate detection with MinHash LSH and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

Documents whose MinHash signatures match in any band are candidates. Each MinHash sample also flips one
bit of the document's odd sketch, so the Hamming distance between two sketches estimates how many samples
differ. This gives a cheap prefilter, and only candidates that pass are verified on full shingle sets.

Documents with identical shingle sets are deduplicated first. A *bucket group* (the ``family`` column)
contains all documents in the LSH buckets that share a minimum id. Three steps then find the edges of
the similarity graph without materializing every pair in a group:

1. Compare each document with at most two *hubs*, the most representative members of its bucket groups.
   This connects a near-duplicate cluster of any size in linear time.
2. Split groups that still span several components into *block pairs*, and prefilter those using ids
   and sketches. Each document pair is checked once, in the group of its first matching band.
3. Assign each document to one *hub block* (the ``shelf`` column) of documents with the same hub, so
   each document pair maps to one pair of hub blocks. A shingle set is shuffled for verification only
   to the hub block pairs in which its document passed the prefilter.

Shingle sets are materialized once for steps 1 and 3, so neither step reads the text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from docketry.llm.arrays import (
    lists,
    list_array_to_matrix,
    counts_to_offsets,
    ranges,
    matrix_to_list_array,
    run_starts,
    splitmix64,
    slices,
    split_words,
    hash_words,
)
from docketry.llm.columns import doc_id, variant, text_or_empty
from docketry.llm.frames import filter_kept_documents, store
from docketry.operators.graphs import connected_components
from docketry.operators.keyed import earliest, lookup_join

_SKETCH_BITS = 1024
_PREFILTER_STD_DEVS = 5.5
# Fixed per-document cost on top of its shingles, which caps the number of documents in a block.
_DOCUMENT_OVERHEAD = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text yields one shingle, or none if it has no words.
        threshold: Minimum Jaccard similarity for two shingle sets to match.
        n_samples: MinHash samples per document (the signature length).
        max_miss: Maximum probability that two documents exactly at the threshold share no band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_samples: int = 288
    max_miss: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.n_samples) < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and shingle_words and n_samples at least 1."
            )

    @property
    def band_size(self) -> int:
        """The largest number of samples per band that keeps the false negative rate within ``max_miss``."""
        sizes = range(1, self.n_samples + 1)
        return max(
            (
                n
                for n in sizes
                if (1 - self.threshold**n) ** (self.n_samples // n) <= self.max_miss
            ),
            default=1,
        )

    @property
    def screen(self) -> float:
        """The prefilter cutoff: candidates with a lower estimated similarity are discarded without verification."""
        minhash_variance = self.threshold * (1 - self.threshold) / self.n_samples
        flips_per_bit = 2 * self.n_samples * (1 - self.threshold) / _SKETCH_BITS
        sketch_variance = (
            (math.exp(4 * flips_per_bit) - 1 - 4 * flips_per_bit)
            * _SKETCH_BITS
            / (4 * self.n_samples) ** 2
        )
        return (
            self.threshold
            - _PREFILTER_STD_DEVS * math.sqrt(minhash_variance + sketch_variance)
            - 4 / self.n_samples
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words, offsets = split_words(texts)
        hashes = hash_words(words)
        n_words = np.diff(offsets)
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        starts = ranges(offsets[:-1], counts)
        ends = np.repeat(offsets[1:], counts)
        shingles = np.zeros(len(starts), np.uint64)
        for step in range(self.shingle_words):
            shingles = splitmix64(
                shingles
                + hashes.take(starts + step, mode="clip") * (starts + step < ends)
            )
        sorted_shingles = map(
            np.sort, np.split(shingles, counts_to_offsets(counts)[1:-1])
        )
        return [shingles[run_starts(shingles)] for shingles in sorted_shingles]

    def samples(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature per set. Samples are hashed with their index so only aligned ones match."""
        padded_sets = [
            shingles if len(shingles) else np.zeros(1, np.uint64) for shingles in sets
        ]
        values = np.concatenate(padded_sets).astype(np.uint32) | 1
        starts = counts_to_offsets([*map(len, padded_sets)])[:-1]
        seeds = np.arange(1, self.n_samples + 1, dtype=np.uint64)
        min_hashes = [
            np.minimum.reduceat(values * factor, starts)
            for factor in splitmix64(seeds).astype(np.uint32) | 1
        ]
        return splitmix64(np.stack(min_hashes, axis=1) | seeds << 32)

    def estimate(self, sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from odd sketches. Each differing sample flips two bits; some flips cancel."""
        hamming_distances = np.bitwise_count(others ^ sketch).sum(axis=-1)
        return 1 + _SKETCH_BITS / (4 * self.n_samples) * np.log(
            np.maximum(1 - 2 * hamming_distances / _SKETCH_BITS, 1e-9)
        )

    @property
    def max_odd_bits(self) -> float:
        """The maximum Hamming distance between two sketches that pass the prefilter."""
        return (
            _SKETCH_BITS
            / 2
            * (1 - math.exp(4 * self.n_samples * (self.screen - 1) / _SKETCH_BITS))
        )

    def links(
        self, intersection_size: np.ndarray | Column, total_size: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check the Jaccard threshold in integer arithmetic. ``total_size`` is the sum of the two set sizes."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_size * threshold.denominator
            >= (total_size - intersection_size) * threshold.numerator
        )


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Return one odd sketch per signature as 64-bit words. A bit is set if an odd number of samples map to it."""
    bits = (signatures % _SKETCH_BITS).astype(np.int64) + np.arange(len(signatures))[
        :, None
    ] * _SKETCH_BITS
    parity = np.bincount(bits.ravel(), minlength=len(signatures) * _SKETCH_BITS) & 1
    return np.packbits(parity.astype(bool)).view(np.uint64).reshape(len(signatures), -1)


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_load: int = 1 << 20,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id, n_shingles, component_id, kept, variant`` per input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. The
    similarity threshold is inclusive. A task holds two hub blocks of about ``block_load`` shingles;
    this setting affects only the execution plan and never causes a candidate to be skipped.

    Null, empty and blank texts match nothing, and long texts are not truncated. Rows with a null id
    are kept and never matched. Duplicate rows get identical results. An id with several texts gets the
    edges of each of its shingle sets that no smaller id has. Other columns are ignored, and empty input
    produces empty output.
    """
    texts = docs.select(doc_id(), variant(), text_or_empty())
    sketches = store(_compute_sketches(texts, config), "sketches")
    is_eligible = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    distinct_docs = store(
        earliest(sketches.filter(is_eligible), ["digest"], ["doc_id", "variant"]),
        "sets",
    )
    members = store(_assign_bucket_groups(distinct_docs), "families")
    candidates = store(
        _build_candidates(texts, distinct_docs, members, config), "candidates"
    )

    hubs = store(_assign_hubs(members), "hubs")
    hub_mapping = _min_reachable_labels(_link_to_hubs(hubs, candidates, config))
    hub_blocks = _assign_hub_blocks(hubs, hub_mapping, block_load)
    prefiltered = _prefilter_candidates(
        _assign_block_pairs(members, hub_blocks, block_load), candidates, config
    )
    pairwise_mapping = _min_reachable_labels(
        _verify_candidates(store(prefiltered, "passed"), candidates, config)
    )

    labels = _apply_label_mappings(
        distinct_docs.select("digest", col("doc_id").alias("label")),
        hub_mapping,
        pairwise_mapping,
    )
    component = when(is_eligible, col("label")).otherwise(col("doc_id"))
    is_kept = component.eqNullSafe(col("doc_id"))
    return lookup_join(sketches, labels, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_kept.alias("kept"),
        "variant",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document kept by :func:`find_near_duplicates`, with all columns unchanged."""
    return filter_kept_documents(docs, find_near_duplicates(docs, config))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    band_size = config.band_size
    n_bands = config.n_samples // band_size

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = config.shingle_sets(batch["text"])
            signatures = config.samples(sets)
            bands = (
                signatures[:, : n_bands * band_size]
                .reshape(len(sets), n_bands, band_size)
                .sum(axis=2)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "variant": batch["variant"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "bands": matrix_to_list_array(bands.view(np.int64)),
                    "sketch": matrix_to_list_array(
                        odd_sketches(signatures).view(np.int64)
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, variant long, n_shingles long, digest binary, bands array<long>, sketch array<long>",
    )


def _assign_bucket_groups(distinct_docs: DataFrame) -> DataFrame:
    """Return one row per document and bucket group, with a ``mask`` of the document's bands in that group.

    ``weight`` is the total size of the document's shared buckets, which is highest for the most
    representative document of a cluster.
    """
    band_rows = distinct_docs.select(
        "doc_id", "n_shingles", posexplode("bands").alias("band_no", "band")
    )
    buckets = band_rows.groupBy("band").agg(
        F.min("doc_id").alias("family"), count("*").alias("n")
    )
    collisions = lookup_join(
        band_rows, store(buckets.filter("n > 1"), "buckets"), ["band"], "inner"
    )
    mask = bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), col("band_no") % 64)
    )
    members = collisions.groupBy("family", "doc_id").agg(
        mask.alias("mask"),
        F.sum("n").alias("weight"),
        F.max("n_shingles").alias("n_shingles"),
    )
    return members.withColumn(
        "weight", F.sum("weight").over(Window.partitionBy("doc_id"))
    )


def _build_candidates(
    texts: DataFrame,
    distinct_docs: DataFrame,
    members: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the ``sketch``, ``bands`` (upper 32 bits) and ``shingles`` of each document in a bucket group."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = config.shingle_sets(batch["text"])
            shingles = lists(
                np.concatenate(sets).view(np.int64),
                counts_to_offsets([*map(len, sets)]),
            )
            yield batch.select(["doc_id", "sketch", "bands"]).append_column(
                "shingles", shingles
            )

    join_keys = ["doc_id", "variant"]
    truncated_bands = transform(
        "bands", lambda band: shiftright(band, 32).cast("int")
    ).alias("bands")
    candidate_docs = distinct_docs.join(
        members.select("doc_id"), "doc_id", "left_semi"
    ).select(*join_keys, "sketch", truncated_bands)
    candidate_docs = store(candidate_docs, "involved")
    candidate_texts = texts.join(
        candidate_docs.select(*join_keys), join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    schema = "doc_id long, sketch array<long>, bands array<int>, shingles array<long>"
    return candidate_texts.join(candidate_docs, join_keys).mapInArrow(
        shingle_batches, schema
    )


def _assign_hubs(members: DataFrame) -> DataFrame:
    """Pair each document with the ``hub`` (highest-weight member) of each of its bucket groups."""
    group_hubs = members.groupBy("family").agg(
        F.max(struct("weight", "doc_id")).alias("heaviest")
    )
    members_with_hubs = lookup_join(members, group_hubs, ["family"])
    return members_with_hubs.selectExpr(
        "doc_id", "n_shingles", "heaviest.doc_id AS hub", "heaviest.weight"
    ).distinct()


def _max_weight_hub() -> Column:
    return max_by("hub", struct("weight", "hub"))


def _link_to_hubs(
    hubs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges from each document to its nearest and highest-weight hubs that pass the prefilter."""

    def join_both_sides(pairs: DataFrame, column: str) -> DataFrame:
        with_doc_values = pairs.join(
            candidates.selectExpr("doc_id", f"{column} AS own"), "doc_id"
        )
        return lookup_join(
            with_doc_values,
            candidates.selectExpr("doc_id AS hub", f"{column} AS other"),
            ["hub"],
            "inner",
        )

    xor_bit_counts = zip_with(
        "own", "other", lambda left, right: bit_count(left.bitwiseXOR(right))
    )
    sketch_pairs = join_both_sides(hubs.filter("hub != doc_id"), "sketch")
    distances = sketch_pairs.withColumn(
        "n_odd", aggregate(xor_bit_counts, lit(0), lambda acc, x: acc + x)
    )
    selected_hubs = array_distinct(
        array(min_by("hub", struct("n_odd", "hub")), _max_weight_hub())
    ).alias("chosen")
    hub_candidates = (
        distances.filter(col("n_odd") <= config.max_odd_bits)
        .groupBy("doc_id")
        .agg(selected_hubs)
    )
    set_pairs = join_both_sides(
        store(
            hub_candidates.select("doc_id", explode("chosen").alias("hub")), "trials"
        ),
        "shingles",
    )
    intersection_size = size(array_intersect("own", "other")).cast("bigint")
    matches = set_pairs.filter(
        config.links(intersection_size, size("own") + size("other"))
    )
    return matches.selectExpr("doc_id AS node", "hub AS peer")


def _min_reachable_labels(edges: DataFrame) -> DataFrame:
    """Map each ``label`` connected to a smaller one to the minimum label in its component (``least``)."""
    components = connected_components(
        store(edges, "links").withColumn("source", lit(0))
    )
    return components.selectExpr("node AS label", "peer AS least")


def _apply_label_mappings(df: DataFrame, *mappings: DataFrame) -> DataFrame:
    for mapping in mappings:
        df = (
            lookup_join(df, mapping, ["label"])
            .withColumn("label", coalesce("least", "label"))
            .drop("least")
        )
    return df


def _assign_blocks(
    df: DataFrame, group_col: str, load: Column, block_load: int
) -> DataFrame:
    """Hash-partition each group into ``n_inner`` blocks for its largest component and ``n_outer`` for the rest.

    Inner blocks have negative ids.
    """
    component_loads = df.groupBy(group_col, "label").agg(
        F.sum(least(load, lit(block_load))).alias("load")
    )
    block_counts = component_loads.groupBy(group_col).agg(
        max_by("label", struct("load", "label")).alias("largest"),
        ceil(F.max("load") / block_load).alias("n_inner"),
        ceil((F.sum("load") - F.max("load")) / block_load).alias("n_outer"),
    )
    inner, outer = (
        pmod(xxhash64("doc_id"), col(name)) for name in ("n_inner", "n_outer")
    )
    block = when(col("label") == col("largest"), -1 - inner).otherwise(outer)
    return lookup_join(df, block_counts, [group_col], "inner").withColumn(
        "block", block
    )


def _assign_hub_blocks(
    hubs: DataFrame, hub_mapping: DataFrame, block_load: int
) -> DataFrame:
    """Return each document's current ``label`` and hub block (``shelf``), grouping by highest-weight hub."""
    primary_hubs = hubs.groupBy("doc_id").agg(
        _max_weight_hub().alias("hub"), F.max("n_shingles").alias("n_shingles")
    )
    labelled = store(
        _apply_label_mappings(
            primary_hubs.withColumn("label", col("doc_id")), hub_mapping
        ),
        "labelled",
    )
    blocks = _assign_blocks(
        labelled, "hub", col("n_shingles") + _DOCUMENT_OVERHEAD, block_load
    )
    return blocks.select("doc_id", "label", xxhash64("hub", "block").alias("shelf"))


def _assign_block_pairs(
    members: DataFrame, hub_blocks: DataFrame, block_load: int
) -> DataFrame:
    """Replicate each member to the block pairs ``(family, low, high)`` of its block, skipping inner-inner pairs."""
    labelled = store(
        members.select("family", "doc_id", "mask").join(hub_blocks, "doc_id"),
        "labelled",
    )
    blocks = _assign_blocks(
        labelled, "family", lit(_DOCUMENT_OVERHEAD), block_load
    ).filter("n_outer > 0")
    partner_blocks = sequence(
        when(col("block") < 0, 0).otherwise(-col("n_inner")), col("n_outer") - 1
    )
    replicated = blocks.withColumn("partner", explode(partner_blocks))
    return replicated.select(
        *labelled.columns, "block", *_unordered_pair("block", "partner")
    )


def _unordered_pair(left_col: str, right_col: str) -> list[Column]:
    return [
        least(left_col, right_col).alias("low"),
        greatest(left_col, right_col).alias("high"),
    ]


def _prefilter_candidates(
    block_pairs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id, label, shelf`` with each ``partner`` hub block in which a candidate passed the prefilter."""

    def prefilter_block_pair(block_pair: pa.Table) -> pa.Table:
        hub_blocks, block_indices = np.unique(
            block_pair["shelf"].to_numpy(), return_inverse=True
        )
        has_candidate = np.zeros((len(block_pair), len(hub_blocks)), bool)
        for row, others in _iter_prefiltered_pairs(block_pair, config):
            has_candidate[row, block_indices[others]] = has_candidate[
                others, block_indices[row]
            ] = True
        rows, partner_indices = np.nonzero(has_candidate)
        return (
            block_pair.select(["doc_id", "label", "shelf"])
            .take(rows)
            .append_column("partner", [hub_blocks[partner_indices]])
        )

    grouped = lookup_join(
        block_pairs, candidates.drop("shingles"), ["doc_id"], "inner"
    ).groupBy("family", "low", "high")
    return grouped.applyInArrow(
        prefilter_block_pair,
        "doc_id bigint, label bigint, shelf bigint, partner bigint",
    ).distinct()


def _iter_prefiltered_pairs(
    block_pair: pa.Table, config: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row with the candidates that pass the prefilter and whose first matching band is in this group."""
    masks = block_pair["mask"].to_numpy()
    sketches = _sketch_matrix(block_pair)
    bands = list_array_to_matrix(block_pair["bands"], -1)
    for row, others in _iter_unmerged_pairs(
        block_pair, "block", block_pair["label"].to_numpy()
    ):
        others = others[masks[others] & masks[row] != 0]
        first_bands = (bands[others] == bands[row]).argmax(axis=1)
        others = others[masks[row] >> first_bands % 64 & 1 == 1]
        yield row, others[
            config.estimate(sketches[row], sketches[others]) >= config.screen
        ]


def _verify_candidates(
    prefiltered: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify candidates per hub block pair, returning an edge from each merged label to its minimum connected label."""

    def verify_block_pair(block_pair: pa.Table) -> pa.Table:
        labels = block_pair["label"].to_numpy()
        sketches = _sketch_matrix(block_pair)
        sets = _ShingleSets(block_pair["shingles"])
        min_labels = labels.copy()
        for row, others in _iter_unmerged_pairs(block_pair, "shelf", min_labels):
            others = others[
                config.estimate(sketches[row], sketches[others]) >= config.screen
            ]
            if len(others) and len(
                matches := others[config.links(*sets.overlaps(row, others))]
            ):
                labels_to_merge = min_labels[np.append(matches, row)]
                min_labels[np.isin(min_labels, labels_to_merge)] = labels_to_merge.min()
        nodes, first_indices = np.unique(labels, return_index=True)
        is_relabelled = nodes != min_labels[first_indices]
        return pa.table(
            {
                "node": nodes[is_relabelled],
                "peer": min_labels[first_indices][is_relabelled],
            }
        )

    block_pairs = prefiltered.select(
        "doc_id", "label", "shelf", *_unordered_pair("shelf", "partner")
    )
    with_shingles = lookup_join(
        block_pairs, candidates.drop("bands"), ["doc_id"], "inner"
    )
    return with_shingles.groupBy("low", "high").applyInArrow(
        verify_block_pair, "node bigint, peer bigint"
    )


def _sketch_matrix(table: pa.Table) -> np.ndarray:
    return list_array_to_matrix(table["sketch"], _SKETCH_BITS // 64).view(np.uint64)


def _iter_unmerged_pairs(
    table: pa.Table, block_col: str, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row pair across the ``low`` and ``high`` blocks once, if its ``labels`` still differ when reached."""
    blocks = table[block_col].to_numpy()
    low = table["low"][0].as_py()
    high = table["high"][0].as_py()
    smaller, larger = sorted(
        (np.flatnonzero(blocks == block) for block in (low, high)), key=len
    )
    for row in smaller.tolist():
        others = larger[row + 1 :] if low == high else larger
        if len(others := others[labels[others] != labels[row]]):
            yield row, others


class _ShingleSets:
    """Shingle sets stored as symmetric differences from the majority set, which is compact for similar texts."""

    def __init__(self, sets: pa.ChunkedArray):
        self.sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
        shingle_ids = (
            pc.list_flatten(sets)
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        doc_freqs = np.bincount(shingle_ids)
        majority_set = np.flatnonzero(2 * doc_freqs > len(sets))
        encoded_sets = np.split(shingle_ids, counts_to_offsets(self.sizes)[1:-1])
        self.differences = [
            np.setxor1d(ids, majority_set, assume_unique=True) for ids in encoded_sets
        ]
        self.lengths = np.array([*map(len, self.differences)])
        self.marked = np.zeros(len(doc_freqs), bool)

    def overlaps(self, row: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection size and the sum of set sizes for ``row`` paired with each of ``others``."""
        self.marked[self.differences[row]] = True
        hits = self.marked[
            np.concatenate([self.differences[other] for other in others.tolist()])
        ]
        self.marked[self.differences[row]] = False
        n_shared_diffs = np.diff(
            counts_to_offsets(hits)[counts_to_offsets(self.lengths[others])]
        )
        total_sizes = self.sizes[row] + self.sizes[others]
        sym_diff_sizes = self.lengths[row] + self.lengths[others] - 2 * n_shared_diffs
        return (total_sizes - sym_diff_sizes) // 2, total_sizes
