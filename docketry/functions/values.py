"""Strict parsers for loosely typed text. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    lit,
    pmod,
    substr,
    timestamp_micros,
    unix_micros,
    when,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_INTEGER = r"\A[+-]?[0-9]+\z"
_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def text_after(text: Column, delimiter: str) -> Column:
    """Return the substring after the first ``delimiter``, or null if it is not found."""
    start = instr(text, delimiter)
    return when(start > 0, substr(text, start + len(delimiter)))


def strict_cast(text: Column, sql_type: str) -> Column:
    """Cast ``text`` to ``sql_type``, rejecting the padding and shorthand that a regular cast accepts.

    Timestamps have no offset and are parsed as UTC, regardless of the session time zone.
    """
    if sql_type in ("int", "bigint"):
        return when(text.rlike(_INTEGER), text.try_cast(sql_type))
    if sql_type == "timestamp":
        return when(text.rlike(_TIME), concat(text, lit("Z")).try_cast(sql_type))
    if sql_type == "boolean":
        return when(text.isin("true", "false"), text == "true")
    return text.try_cast(sql_type)


def period_start(timestamp: Column, period_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its UTC period of length ``period_seconds``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(period_seconds * 1_000_000)))
