"""Parse and format RFC 4180 CSV ledgers whose columns vary between files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    substr,
    transform,
    when,
)

from docketry.functions.odata import Field
from docketry.functions.values import strict_cast
from docketry.runtime import with_column_evaluated_once

# Possessive quantifiers keep matching linear and avoid stack overflows on long quoted values.
_LINE_PATTERN = r'(?:[^"\r\n]++|"[^"]*+")++'
_CELL_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'


def _unquote(cell: Column) -> Column:
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def _split_cells(line: Column) -> Column:
    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(_CELL_PATTERN), 1), _unquote
    )


def format_csv_line(values: Column) -> Column:
    """Format a string array as a CRLF-terminated CSV line. Nulls become empty cells; the line is never blank."""

    def quote_if_needed(value: Column) -> Column:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike(r'[",\r\n]'), quoted).otherwise(value)

    is_single_empty_cell = (size(values) == 1) & (concat_ws("", values) == "")
    return concat(
        when(is_single_empty_cell, '""').otherwise(
            array_join(transform(values, quote_if_needed), ",", "")
        ),
        lit("\r\n"),
    )


def csv_rows(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one row per CSV record, with header ``names`` and cell ``values``.

    Spark's CSV reader cannot be used here because it matches columns by position and only reads from paths.
    Other input columns are passed through, and ``line_no`` and ``line`` are added. Blank lines are skipped
    and empty cells become null.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    lines = col("_lines")
    header = transform(
        _split_cells(get(lines, 0)), lambda name: coalesce(name, lit(""))
    )
    rows = (
        with_column_evaluated_once(
            files, "_lines", regexp_extract_all("content", lit(_LINE_PATTERN), 0)
        )
        .select(*passthrough_cols, lines, header.alias("names"))
        .select(*passthrough_cols, "names", posexplode(lines).alias("line_no", "line"))
        .filter(col("line_no") > 0)
    )
    return with_column_evaluated_once(rows, "values", _split_cells(col("line")))


def value_of(name: Column | str) -> Column:
    """Return the element of ``values`` for the first match of ``name`` in ``names``, or null if there is none."""
    return get("values", (array_position("names", name) - 1).cast("int"))


def parse_csv(files: DataFrame, schema: Sequence[Field]) -> DataFrame:
    """Return :func:`csv_rows` with typed ``schema`` columns and a ``ragged`` flag.

    A row is ragged if its cell count differs from the header's.
    """
    fields = {
        field.column: strict_cast(value_of(field.name), field.sql_type)
        for field in schema
    }
    return csv_rows(files).withColumns(
        {"ragged": size("values") != size("names")} | fields
    )


def read_csv_ledger(
    spark: SparkSession, path: str, schema: Sequence[Field]
) -> DataFrame:
    """Read the ``schema`` fields from CSV files that share a header, without loading whole files into memory."""
    raw_df = spark.read.csv(
        path, header=True, multiLine=True, escape='"', enforceSchema=False
    )
    columns_by_name = {name: raw_df[f"`{name}`"] for name in raw_df.columns}
    null_col = lit(None).cast("string")
    return raw_df.select(
        [
            strict_cast(columns_by_name.get(name, null_col), sql_type).alias(column)
            for name, column, sql_type in schema
        ]
    )
