"""Column expressions for word counts, sizes, text boxes and file signatures."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bround,
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    substring,
    try_validate_utf8,
    when,
)

TEXT_BOX_SHAPE = 17
MEBIBYTE = 1024 * 1024

# Words are separated by Unicode White_Space and the information separators U+001C to U+001F.
# Java matches this character class about ten times faster than one with explicit whitespace ranges.
WORD_CHARACTER = r"(?U)[^\s\x1c\x1d\x1e\x1f]"

# Magic bytes for each file type, and the expected file type for each extension.
SIGNATURES = {
    "zip": b"PK\x03\x04",
    "legacy": b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1",
    "rtf": b"{\\rtf",
    "pdf": b"%PDF",
    "markup": b"<",
}
EXPECTED_SIGNATURES = {"docx": "zip", "doc": "legacy", "rtf": "rtf", "pdf": "pdf"}


def utf8_text(content: Column) -> Column:
    """Decode bytes as UTF-8, or return null if they are invalid."""
    return try_validate_utf8(content.cast("string"))


def has_word(text: Column) -> Column:
    """Check whether the text contains any non-separator character."""
    return text.rlike(WORD_CHARACTER)


def word_count(text: Column) -> Column:
    """Count words, defined as maximal runs of non-separator characters."""
    return _count_matches(text, f"{WORD_CHARACTER}++")


def clean_word_count(text: Column) -> Column:
    """Count words, excluding those made up only of control characters such as table cell markers."""
    return _count_matches(text, rf"(?!\p{{Cc}}){WORD_CHARACTER}++")


def _count_matches(text: Column, pattern: str) -> Column:
    # Extracting an empty group counts the matches without copying each word out of the text.
    return array_size(regexp_extract_all(text, lit(f"{pattern}()"), 1)).cast("bigint")


def byte_count(content: Column | str) -> Column:
    """Return the length in bytes."""
    return octet_length(content).cast("bigint")


def whole_mebibytes(n_bytes: Column) -> Column:
    """Convert bytes to whole MiB using half-even rounding."""
    return bround(n_bytes / MEBIBYTE, 0)


def extract_text_boxes(shapes: Column) -> Column:
    """Extract the text of each text box shape, in document order."""
    return F.filter(shapes, lambda shape: shape["type"] == TEXT_BOX_SHAPE)["text"]


def non_blank_text_boxes(boxes: Column) -> Column:
    """Filter out blank text boxes. Null input returns an empty array."""
    return coalesce(F.filter(boxes, has_word), array().cast("array<string>"))


def append_text_boxes(body: Column, boxes: Column) -> Column:
    """Append a space and the newline-separated text boxes to the body, if there are any."""
    return when(
        size(boxes) > 0, concat(body, lit(" "), array_join(boxes, "\n"))
    ).otherwise(body)


def signature(content: Column) -> Column:
    """Detect the file type from its magic bytes."""
    file_type = when(coalesce(octet_length(content), lit(0)) == 0, "empty")
    for name, magic in SIGNATURES.items():
        file_type = file_type.when(
            substring(content, 1, len(magic)) == lit(magic), name
        )
    return file_type.otherwise("other")
