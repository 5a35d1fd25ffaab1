"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

Neighbours are found with search schemes over bidirectional FM-indexes (``fm_index``). The vocabulary
grows with the corpus, so the index is sharded. A single edit leaves one half of a word unchanged, so
words that share a half go to the same shard, where that half is matched exactly and the other with one
error. If too many words share a half, the other half is split recursively.

Each word pair belongs to exactly one group: the one whose edit range ``[low, high)`` contains their first
mismatch. Each shard can therefore aggregate neighbours locally, without materializing pairs as rows.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    is_valid_utf8,
    least,
    left,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    right,
    struct,
    when,
    xxhash64,
)

from docketry.llm.columns import ascii_lower, doc_id, text_or_empty
from docketry.llm.fm_index import WordIndex
from docketry.llm.frames import store
from docketry.operators.keyed import lookup_join
from docketry.runtime import IterationCheckpointer

LATIN_LETTERS = r"A-Za-zÀ-ÿ"


def extract_letter_runs(docs: DataFrame, letters: str = LATIN_LETTERS) -> DataFrame:
    """Return one ``doc_id, word`` row per maximal run of the character class ``letters``, lowercasing only A-Z.

    Texts are not truncated, null or empty texts produce no rows, and duplicate rows are not deduplicated.
    """
    runs = regexp_extract_all(text_or_empty(), lit(f"[{letters}]+"), 0)
    word = col("word")
    lowercased = when(F.length(word) == octet_length(word), lower(word)).otherwise(
        ascii_lower(word)
    )
    return docs.select(doc_id(), explode(runs).alias("word")).withColumn(
        "word", lowercased
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    ratio: float = 2,
    shard_letters: int = 1 << 17,
) -> DataFrame:
    """Group spelling variants, given one row per ``word`` occurrence.

    Returns ``word, form, root, n, n_near, form_n`` for each word that has at least ``min_length`` code
    points and occurs ``n >= min_count`` times. ``n_near`` counts its neighbours: words that differ by one
    inserted, deleted or substituted code point. The most frequent neighbour (ties broken by ascending
    code-point order) becomes its ``form`` if ``form_n >= ratio * n``. ``root`` is the end of the ``form``
    chain, or the word itself if it has no form.

    Each task indexes about ``shard_letters`` code points at a time; this does not affect the result. Words
    have no maximum length. Null and invalid UTF-8 words are dropped. Other columns are ignored, and
    empty input produces empty output.
    """
    if min_length < 1 or ratio <= 1:
        raise ValueError("min_length must be at least 1, and ratio above 1.")
    word = col("word")
    counts = occurrences.groupBy(word.cast("string").alias("word")).agg(
        count("*").alias("n")
    )
    # Nesting the checks under the count prevents predicate pushdown, so they run per word, not per occurrence.
    is_eligible = (
        when(col("n") >= min_count, when(is_valid_utf8(word), F.length(word)))
        >= min_length
    )
    vocabulary = store(counts.filter(is_eligible), "vocabulary")

    best = F.min(struct((-col("form_n")).alias("rarity"), "form"))
    neighbours = _find_neighbours(vocabulary, min_length, shard_letters).groupBy("word")
    neighbours = neighbours.agg(
        F.sum("n_near").alias("n_near"),
        best["form"].alias("form"),
        (-best["rarity"]).alias("form_n"),
    )
    meets_ratio = col("form_n") >= col("n") * ratio
    form_cols = {
        "form": when(meets_ratio, col("form")),
        "form_n": when(meets_ratio, col("form_n")),
    }
    words = store(
        vocabulary.join(neighbours, "word", "left")
        .withColumns(form_cols)
        .fillna(0, "n_near"),
        "forms",
    )
    with_roots = words.join(_resolve_roots(words), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _find_neighbours(
    vocabulary: DataFrame, min_length: int, shard_letters: int
) -> DataFrame:
    """Return the neighbour count and most frequent neighbour for each shard and word."""
    length = F.length("word")
    # Each word is a query at ``size == length`` and is also indexed at ``length - 1`` so shorter words can match it.
    with_sizes = vocabulary.withColumn(
        "size", explode(array(length, length - 1))
    ).filter(col("size") >= min_length)
    members = _split_into_halves(
        with_sizes.withColumns({"low": lit(0), "high": col("size") + 1})
    )
    finalized = []
    n_letters = 4 * (vocabulary.agg(F.sum(length)).first()[0] or 1)
    while True:
        splittable = members.filter(col("high") - col("low") > 1)
        # Cap each word's load at half a shard, since splitting a group cannot shorten its words.
        group_loads = splittable.groupBy("group").agg(
            F.sum(least(length, lit(shard_letters // 2))).alias("load")
        )
        oversized = store(group_loads.filter(col("load") > shard_letters), "crowded")
        if not (oversized_load := oversized.agg(F.sum("load")).first()[0]):
            break
        with_load = lookup_join(members, oversized, ["group"])
        finalized.append(with_load.filter(col("load").isNull()).drop("load"))
        members = store(
            _split_into_halves(with_load.filter(col("load").isNotNull()).drop("load")),
            "halved",
        )
        n_letters += oversized_load
    shard = pmod("group", lit(math.ceil(n_letters / shard_letters))).alias("shard")
    shards = reduce(DataFrame.unionByName, finalized, members).groupBy(shard)
    return shards.applyInArrow(
        _search_shard, "word string, n_near bigint, form string, form_n bigint"
    )


def _split_into_halves(members: DataFrame) -> DataFrame:
    """Emit one row per half of each member's edit range; words that match outside that half share a ``group``."""
    middle = floor((col("low") + col("high")) / 2).cast("int")
    halves = array(
        struct("low", middle.alias("high")), struct(middle.alias("low"), "high")
    )
    prefix_and_suffix = [
        left("word", col("low")),
        right("word", col("size") - col("high")),
    ]
    exploded = members.select("word", "n", "size", inline(halves))
    return exploded.withColumn(
        "group", xxhash64("size", "low", "high", *prefix_and_suffix)
    )


def _search_shard(members: pa.Table) -> pa.Table:
    _, group_ids, group_sizes = np.unique(
        members["group"].to_numpy(), return_inverse=True, return_counts=True
    )
    members = members.filter(group_sizes[group_ids] > 1).sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    # Dictionary ids follow this sort order, so the best neighbour is the one with the smallest id.
    encoded = members["word"].combine_chunks().dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    n_near = np.zeros(len(words), np.int64)
    best_ids = np.full(len(words), len(words))
    if len(words):
        index = WordIndex(words.to_pylist())
        is_query = index.lengths[word_ids] == members["size"].to_numpy()
        low, high = (members[name].to_numpy()[is_query] for name in ("low", "high"))
        for query_ids, match_ids in index.one_error_away(word_ids[is_query], low, high):
            is_longer = index.lengths[match_ids] > index.lengths[query_ids]
            for source_ids, neighbour_ids in (
                (query_ids, match_ids),
                (match_ids[is_longer], query_ids[is_longer]),
            ):
                np.add.at(n_near, source_ids, 1)
                np.minimum.at(best_ids, source_ids, neighbour_ids.astype(np.int64))
    result_ids = np.flatnonzero(n_near)
    forms = members.take(np.searchsorted(word_ids, best_ids[result_ids]))
    return pa.table(
        {
            "word": words.take(result_ids),
            "n_near": n_near[result_ids],
            "form": forms["word"],
            "form_n": forms["n"],
        }
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form by pointer jumping.

    Counts grow geometrically along a ``form`` chain, so few iterations are needed.
    """
    checkpointer = IterationCheckpointer("roots")
    roots = words.dropna(subset="form").select("word", col("form").alias("root"))
    while True:
        next_roots = lookup_join(
            roots, roots.selectExpr("word AS root", "root AS further"), ["root"]
        )
        next_roots = next_roots.selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        roots = checkpointer.replace(next_roots)
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")
