"""Column expressions shared across operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    transform,
    translate,
    xxhash64,
)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def variant() -> Column:
    """Return a hash of the text, used to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64(text_or_empty()).alias("variant")


def count_words(text: Column) -> Column:
    """Count words delimited by ASCII whitespace (space and U+0009 to U+000D)."""
    return regexp_count(text, lit(r"\S+")).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string, modulo ``n_folds``, equals ``fold``. False for null IDs."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` references it per array element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]
