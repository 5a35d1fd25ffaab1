"""Order MinHash fingerprints (Marçais et al., 2019), using only DataFrame functions and no shuffle.

A text's k-mers are numbered by occurrence so that duplicates count. For each of several random
permutations, the smallest few k-mers are selected, sorted by text position and hashed as one tuple.
Two texts match on a tuple only if they share its k-mers in the same order, so reordering passages
lowers the similarity even when the set of k-mers is unchanged.

The permutations are rotations of a single hash ring. Each is uniformly random on its own, and all
of them share one sort per text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from docketry.llm.columns import let
from docketry.llm.frames import unique_column_name
from docketry.runtime import with_column_evaluated_once

# Word characters. Excludes Thai, Lao, Tibetan, Burmese, Khmer and scripts from U+2E80 up, which mostly omit spaces.
_SPACE_DELIMITED_CHAR = r"[\x21-\x{0DFF}\x{10A0}-\x{177F}\x{1800}-\x{2E7F}]"
# A token is a word of up to 40 characters or else a single character, so an edit never invalidates a long span.
TOKEN = rf"(?<!{_SPACE_DELIMITED_CHAR}){_SPACE_DELIMITED_CHAR}{{1,40}}+(?!{_SPACE_DELIMITED_CHAR})|[^\x00-\x20]"

# A k-mer is packed into one long (32 hash bits above 31 position bits), so a plain sort keeps both together.
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    name: str = "fingerprint",
    k: int = 3,
    n_tuples: int = 64,
    tuple_size: int = 2,
) -> DataFrame:
    """Add the fingerprint column ``name``: ``n_tuples`` integers, each hashing ``tuple_size`` k-mers of ``k`` tokens.

    Each row is fingerprinted independently from its full text, so identical texts and duplicate rows get
    the same fingerprint. Text with fewer than ``k`` tokens forms one k-mer, and null, empty and blank
    texts are equivalent. Duplicate k-mers are distinguished by occurrence number. An existing ``name``
    column is replaced, all other columns are passed through, and empty input produces empty output.
    """
    if min(k, n_tuples, tuple_size) < 1:
        raise ValueError("k, n_tuples and tuple_size must be at least 1.")
    kmers_col = unique_column_name(docs, f"{name}_kmers")
    ring_col = unique_column_name(docs, f"{name}_circle")
    tokens = regexp_extract_all(
        coalesce(col(text_col).cast("string"), lit("")), lit(TOKEN), 0
    )
    df = with_column_evaluated_once(
        docs,
        kmers_col,
        sort_array(let(tokens, lambda token_array: _kmers(token_array, k))),
    )
    df = with_column_evaluated_once(
        df, ring_col, sort_array(_rehash_by_occurrence(col(kmers_col)))
    )
    return df.withColumn(name, _hash_tuples(col(ring_col), n_tuples, tuple_size)).drop(
        kmers_col, ring_col
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of tuples that match between two fingerprints, from 0 to 1."""
    return size(
        F.filter(zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match)
    ) / size(left)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a hex string with eight digits per tuple."""
    digits = transform(
        fingerprint,
        lambda value: lpad(F.hex(value.bitwiseAND(lit(0xFFFFFFFF))), 8, "0"),
    )
    return lower(array_join(digits, ""))


def _pack_kmer(hash_value: Column, position: Column) -> Column:
    # Spark only uses its primitive array sort when the elements are known to be non-nullable.
    return coalesce(
        shiftleft(shiftrightunsigned(hash_value, 32), _POSITION_BITS).bitwiseOR(
            position
        ),
        lit(0),
    )


def _kmer_hash(kmer: Column) -> Column:
    return shiftright(kmer, _POSITION_BITS)


def _kmer_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(_POSITION_MASK)


def _count_below(sorted_values: Column, bound: Column) -> Column:
    """Count the elements less than ``bound`` in a sorted, non-empty array using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        candidate_count = count + call_function("shiftleft", lit(1), bit)
        return when(
            get(sorted_values, candidate_count - 1) < bound, candidate_count
        ).otherwise(count)

    return aggregate(
        sequence(log2(size(sorted_values) + 0.5).cast("int"), lit(0), lit(-1)),
        lit(0),
        advance,
    )


def _kmers(tokens: Column, k: int) -> Column:
    positions = sequence(lit(0), greatest(size(tokens) - k, lit(0)))
    return transform(
        positions,
        lambda start: _pack_kmer(
            xxhash64(*[get(tokens, start + offset) for offset in range(k)]), start
        ),
    )


def _rehash_by_occurrence(kmers: Column) -> Column:
    """Rehash each of the sorted ``kmers`` with its zero-based occurrence number."""

    def rehash(kmer: Column, index: Column) -> Column:
        is_duplicate = _kmer_hash(get(kmers, index - 1)) == _kmer_hash(kmer)
        occurrence = when(
            is_duplicate, index - _count_below(kmers, kmer - _kmer_position(kmer))
        ).otherwise(0)
        return _pack_kmer(xxhash64(_kmer_hash(kmer), occurrence), _kmer_position(kmer))

    return transform(kmers, rehash)


def _hash_tuples(hash_ring: Column, n_tuples: int, tuple_size: int) -> Column:
    def hash_tuple(start_index: Column) -> Column:
        min_kmers = array(
            *[
                get(hash_ring, (start_index + offset) % size(hash_ring))
                for offset in range(tuple_size)
            ]
        )
        position_hash_pairs = transform(
            min_kmers,
            lambda kmer: struct(
                _kmer_position(kmer).alias("place"), _kmer_hash(kmer).alias("hash")
            ),
        )
        return F.hash(sort_array(position_hash_pairs)["hash"])

    spacing = (2**32 // n_tuples << _POSITION_BITS) % 2**63
    origins = transform(
        sequence(lit(0), lit(n_tuples - 1)),
        lambda rotation: rotation.cast("bigint") * spacing,
    )
    return transform(
        transform(origins, lambda origin: _count_below(hash_ring, origin)), hash_tuple
    )
