"""Extract a document's name, format and parliamentary term from its path.

Paths are split as plain text, including the query string, to match how stored files are named.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    least,
    lit,
    lower,
    nullif,
    replace,
    substring_index,
    when,
)

from docketry.functions.values import strict_cast, text_after
from docketry.settings import DEFAULT_RULES, TEXT_SUFFIX, Rules


def doc_name(path: Column | str) -> Column:
    """Return the last path segment, which is the document's stored name."""
    return substring_index(path, "/", -1)


def extension(path: Column | str) -> Column:
    """Return the last dot-separated segment, preserving case."""
    return substring_index(path, ".", -1)


def file_format(path: Column | str) -> Column:
    """Return the lowercase extension, normalizing all viewer links to ``aspx``."""
    lowercase_ext = lower(extension(path))
    return when(lowercase_ext.contains("aspx"), "aspx").otherwise(lowercase_ext)


def is_word_path(path: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the extension exactly matches a Word extension configured for download."""
    return extension(path).isin(*rules.word_extensions)


def own_term(path: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Parse the term from the path segment after the prefix, or return null if it is missing or invalid."""
    segment = substring_index(text_after(path, rules.path_prefix), "/", 1)
    return nullif(
        least(lit(rules.term_bound), strict_cast(segment, "int")),
        lit(rules.term_bound),
    )


def text_file_name(name: Column | str) -> Column:
    """Return the file name used to store a document's extracted text."""
    return concat(name, lit(TEXT_SUFFIX))


def doc_name_from_text_file(file_name: Column | str) -> Column:
    """Derive the name of the document a text file marks as extracted by removing every ``.txt``."""
    return replace(file_name, lit(TEXT_SUFFIX), lit(""))


def has_txt_in_doc_name(file_name_col: str) -> Column:
    """Check whether the document name itself contains ``.txt``, so :func:`doc_name_from_text_file` cannot recover it."""
    return col(file_name_col).like(f"%{TEXT_SUFFIX}%{TEXT_SUFFIX}")
