"""Column expressions for parsing OData JSON pages, records and pagination links."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_filter,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    unhex,
    when,
)

from docketry.functions.values import strict_cast, text_after
from docketry.settings import DEFAULT_RULES, Rules

LAST_PAGE_NAME = "last_json"
JSON_INTEGER = r"-?(?:0|[1-9][0-9]*+)"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = rf"{JSON_INTEGER}(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_VALUE_END = r"[ \t\r\n]*+[,\]}]"
# Spark's JSON reader parses these numbers as doubles or drops their sign.
_LOSSY_NUMBER = rf"(?=-?[0-9]++[.eE]|-0){_NUMBER}"
# Cheap prefilter for lossy numbers, with no false negatives and few false positives.
_LOSSY_NUMBER_SUFFIX = rf"[.eE-][0-9+-]++{_VALUE_END}"
# Randomly generated per run and never persisted, so it cannot collide with input text.
_SENTINEL = uuid.uuid4().hex

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


class Field(NamedTuple):
    """Mapping from a feed record field to its column name and SQL type."""

    name: str
    column: str
    sql_type: str = "string"


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse ``text`` as a struct, returning null unless it is exactly one valid JSON object matching ``schema``.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array and accepted only if the very next element is the end-of-text sentinel.
    """
    wrapped_json = concat(
        lit('{"items":['), text, lit(f',{{"_end_of_text":"{_SENTINEL}"}}]}}')
    )
    envelope = from_json(
        wrapped_json,
        f"items array<struct<{schema}, _end_of_text: string>>, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def get_first_item_if_valid(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = (
            parsed["damage"].isNull()
            & (size(items) == 2)
            & (get(items, 1)["_end_of_text"] == _SENTINEL)
        )
        return when(is_valid, get(items, 0))

    return transform(array(envelope), get_first_item_if_valid)[0]


def _quote_with_sentinel(text: Column, token_pattern: str) -> Column:
    """Convert unquoted values matching ``token_pattern`` to sentinel-prefixed strings. Malformed JSON stays malformed."""
    value_pattern = rf"(?<=[:,\[ \t\r\n])(?:{token_pattern})(?={_VALUE_END})"
    return regexp_replace(
        text,
        rf'\G((?:{_STRING}|(?!{value_pattern})[^"])*+)({value_pattern})',
        f'$1"{_SENTINEL}$2"',
    )


def preserve_number_literals(text: Column) -> Column:
    """Quote number literals that Spark's JSON reader would alter. Restore them with :func:`as_written` after parsing."""
    return when(
        text.rlike(_LOSSY_NUMBER_SUFFIX), _quote_with_sentinel(text, _LOSSY_NUMBER)
    ).otherwise(text)


def as_written(part: Column) -> Column:
    """Restore the original literals in a sentinel-quoted JSON value or nested fragment."""
    return when(
        part.contains(_SENTINEL),
        regexp_replace(part, rf'"?{_SENTINEL}([-+.\w]++)"?', "$1"),
    ).otherwise(part)


def record_fields(record: Column) -> Column:
    """Parse a JSON record into a map, including unknown fields. Strings are decoded; other values are compact JSON."""
    quoted_fields = from_json(
        _quote_with_sentinel(record, _LOSSY_NUMBER), "map<string,string>"
    )
    restored_fields = transform_values(
        quoted_fields, lambda _, value: as_written(value)
    )
    return when(record.rlike(_LOSSY_NUMBER_SUFFIX), restored_fields).otherwise(
        from_json(record, "map<string,string>")
    )


def parse_record_values(record: Column) -> Column:
    """Like :func:`record_fields`, but each value is a struct of ``text`` and ``bare`` (true for numbers and booleans)."""
    fields = from_json(
        _quote_with_sentinel(record, f"{_NUMBER}|true|false"), "map<string,string>"
    )
    return transform_values(
        fields,
        lambda _, value: struct(
            as_written(value).alias("text"), value.startswith(_SENTINEL).alias("bare")
        ),
    )


def typed_columns(fields: Column, schema: Sequence[Field]) -> list[Column]:
    """Return one typed column per field in ``schema``. Invalid values become null without affecting other fields."""
    return [
        strict_cast(fields[field.name], field.sql_type).alias(field.column)
        for field in schema
    ]


def record_digest(fields: Column) -> Column:
    """Return a record's SHA-256 hash, ignoring field order and treating null fields as missing."""
    entries = sort_array(
        map_entries(map_filter(fields, lambda _, value: value.isNotNull()))
    )
    return unhex(sha2(to_json(entries), 256))


def extract_file_path(record: Column) -> Column:
    """Extract FilePath from a JSON record, or return null if the JSON is malformed."""
    return parse_json_object(record, "FilePath: string")["FilePath"]


def feed_name(metadata_url: Column) -> Column:
    """Extract the feed name from a page's metadata URL."""
    return text_after(metadata_url, "$metadata#")


def link_token(link: Column) -> Column:
    """Extract the opaque pagination cursor from a next link or resume link."""
    return text_after(link, "skiptoken=")


def next_url(source: Column, next_link: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Build the request URL for a next link."""
    return concat(
        lit(rules.service_url),
        source,
        lit("?$format=json&$"),
        text_after(next_link, "?$"),
    )


def page_name(next_link: Column, last_page_name: Column | None = None) -> Column:
    """Derive a page's archive name from its next link, falling back to ``last_page_name`` for the last page."""
    name = replace(next_link, lit("?$skiptoken="), lit("_"))
    return coalesce(
        name, lit(LAST_PAGE_NAME) if last_page_name is None else last_page_name
    )


def parse_count_response(count_text: Column) -> Column:
    """Parse a ``$count`` response as an integer, or return null if it is not a valid count."""
    digits = regexp_extract(count_text, r"\A[ \t\r\n]*([0-9]{1,18})[ \t\r\n]*\z", 1)
    return when(digits != "", digits.cast("bigint"))
