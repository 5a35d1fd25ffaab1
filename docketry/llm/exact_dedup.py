"""Exact deduplication with content-defined chunking, using only DataFrame functions.

Each text is split into chunks at content-defined boundaries. Chunk IDs are checked against chunk
content to resolve hash collisions, and a text's recipe is the ordered list of its chunk IDs. Two texts
are therefore equal if and only if their recipes are, regardless of the hash function. Text is shuffled
once, as chunks already deduplicated within each task. Later stages shuffle only recipes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from docketry.llm.columns import doc_id, let, variant, text_or_empty
from docketry.llm.frames import filter_kept_documents, store
from docketry.operators.keyed import lookup_join

# A phrase ends at the next period or newline, or after 256 characters.
_PHRASE = r"(?s)[^.\n]{0,255}."
_MEAN_PHRASES = 16
_MAX_PHRASES = 64
_TEXT_COLUMNS = ["doc_id", "variant", "text_sha256"]


def split_into_chunks(text: Column) -> Column:
    """Split ``text`` into an array of chunks, with boundaries chosen by phrase hash. Empty text yields one chunk."""

    def chunk_phrases(phrases: Column) -> Column:
        last_position = greatest(size(phrases), lit(1))
        boundaries = F.filter(
            sequence(lit(1), last_position),
            lambda n: (n == last_position)
            | (xxhash64(get(phrases, n - 1)) % _MEAN_PHRASES == 0),
        )

        def build_chunks(prev_end: Column, end: Column) -> Column:
            starts = sequence(zeroifnull(prev_end) + 1, end, lit(_MAX_PHRASES))
            return transform(
                starts,
                lambda start: concat_ws(
                    "",
                    F.slice(phrases, start, least(end - start + 1, lit(_MAX_PHRASES))),
                ),
            )

        return let(
            boundaries,
            lambda ends: flatten(
                transform(ends, lambda end, i: build_chunks(get(ends, i - 1), end))
            ),
        )

    return let(regexp_extract_all(text, lit(_PHRASE), 0), chunk_phrases)


def build_chunk_recipes(docs: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Return one row per distinct ``doc_id`` and text, with its ``text_sha256``, ``recipe`` and ``n_rows``.

    A chunk ID is the chunk's hash, truncated to ``hash_bits`` bits, paired with its rank among distinct
    chunks with that hash. Using fewer bits is slower but never changes which recipes are equal.
    """
    texts = docs.select(
        doc_id(),
        variant(),
        sha2(text_or_empty(), 256).alias("text_sha256"),
        text_or_empty(),
    )
    chunks = texts.select(
        *_TEXT_COLUMNS,
        posexplode_outer(split_into_chunks(col("text"))).alias("place", "chunk")
    ).withColumn("hash", shiftrightunsigned(xxhash64("chunk"), 64 - hash_bits))
    chunk_contents = chunks.select("hash", "chunk")
    colliding_hashes = store(
        chunk_contents.distinct()
        .groupBy("hash")
        .count()
        .filter("count > 1")
        .select("hash"),
        "contested",
    )
    if colliding_hashes.isEmpty():
        chunks_with_ids = chunks.withColumn("rank", lit(0))
    else:
        colliding_chunks = chunk_contents.join(
            colliding_hashes, "hash", "left_semi"
        ).distinct()
        ranked_chunks = colliding_chunks.withColumn(
            "rank", row_number().over(Window.partitionBy("hash").orderBy("chunk"))
        )
        chunks_with_ids = lookup_join(
            chunks, store(ranked_chunks, "rivals"), ["hash", "chunk"]
        ).fillna({"rank": 0})
    ordered_chunk_ids = sort_array(collect_set(struct("place", "hash", "rank")))
    recipe = flatten(
        transform(
            ordered_chunk_ids,
            lambda chunk_id: array(chunk_id["hash"], chunk_id["rank"]),
        )
    )
    n_rows = count_if(col("place") == 0)
    return store(
        chunks_with_ids.groupBy(*_TEXT_COLUMNS).agg(
            recipe.alias("recipe"), n_rows.alias("n_rows")
        ),
        "recipes",
    )


def find_exact_duplicates(docs: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256, variant`` for each row of ``docs``.

    In each group of identical texts, the row with the largest ``doc_id`` is kept; null IDs rank lowest.
    Null text is treated as empty. Duplicate rows all count toward ``group_size``, but only one is kept.
    Texts are compared in full regardless of length. Other columns are ignored, and empty input
    produces empty output.
    """
    recipes = build_chunk_recipes(docs, hash_bits)
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size")
    )
    rows = lookup_join(recipes, groups, ["recipe"]).withColumn(
        "repeat", explode(sequence(lit(1), "n_rows"))
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (col("repeat") == 1)
    return rows.select(
        "doc_id",
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        "text_sha256",
        "variant",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` using :func:`find_exact_duplicates`, preserving all columns of the kept rows."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))
