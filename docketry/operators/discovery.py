"""Infer a feed's schema from all of its records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    count_if,
    explode_outer,
    expr,
    from_json,
    get,
    inline,
    lit,
    posexplode_outer,
    schema_of_variant,
    struct,
    transform,
    when,
)

from docketry.functions.odata import JSON_INTEGER, parse_record_values
from docketry.operators.pages import parse_responses, verdict
from docketry.runtime import with_column_evaluated_once

# In order of precedence: a column is assigned the first type compatible with all its values.
COLUMN_TYPES = ("boolean", "bigint", "double", "string")


def explode_page_elements(responses: DataFrame) -> DataFrame:
    """Explode each page's ``value`` array. An invalid response produces one row with a null ``pos``.

    JSON objects are parsed into ``fields`` by :func:`parse_record_values`. Other rows get a ``reason`` and the raw ``text``.
    """
    # Parse as variant to distinguish an object from a string containing one; as text they are identical.
    variants = from_json("body", "value array<variant>")["value"]
    string_flags = transform(
        variants, lambda element: schema_of_variant(element) == "STRING"
    )
    pages = with_column_evaluated_once(
        parse_responses(responses), "strings", string_flags
    )
    pages = pages.withColumns(
        {"verdict": verdict(), "body": when(~F.col("valid"), F.col("body"))}
    )
    elements = pages.select("*", posexplode_outer("records").alias("pos", "record"))
    is_object = F.col("record").startswith("{").eqNullSafe(True) & ~get(
        "strings", "pos"
    ).eqNullSafe(True)
    return elements.filter(F.col("pos").isNotNull() | ~F.col("valid")).select(
        "source",
        "response_id",
        "pos",
        when(is_object, parse_record_values(F.col("record"))).alias("fields"),
        when(~F.col("valid"), F.col("verdict"))
        .when(~is_object, "not_an_object")
        .alias("reason"),
        when(~is_object, coalesce("record", "body")).alias("text"),
    )


def infer_columns(records: DataFrame) -> DataFrame:
    """Infer the ``column_type`` per ``source`` and ``column_name``. Records with no fields produce a null name.

    Partial aggregation leaves one row per field and task before the shuffle, so using every record is cheap.
    """
    values = records.select(
        "source", explode_outer("fields").alias("column_name", "value")
    )
    text = F.col("value.text")
    is_unquoted = F.col("value.bare")
    is_boolean = is_unquoted & text.isin("true", "false")
    is_integer = (
        text.rlike(rf"\A{JSON_INTEGER}\z") & text.try_cast("bigint").isNotNull()
    )
    type_checks = {
        "boolean": is_boolean,
        "bigint": is_integer,
        "double": is_integer | (is_unquoted & ~is_boolean),
    }
    candidate_types = [
        when(bool_and(when(text.isNotNull(), check)), name)
        for name, check in type_checks.items()
    ]
    return values.groupBy("source", "column_name").agg(
        coalesce(*candidate_types, lit("string")).alias("column_type")
    )


def build_typed_table(records: DataFrame, column_types: dict[str, str]) -> DataFrame:
    """Return each record's response ID and position, followed by one typed column per field, named exactly as the field.

    The first two columns are ``_response_id`` and ``_pos``, with extra leading underscores if a field name collides.
    """
    prefix = "_"
    while {f"{prefix}response_id", f"{prefix}pos"} & set(map(str.lower, column_types)):
        prefix += "_"
    typed_cols = [
        F.col("fields")[name]["text"].cast(sql_type).alias(name)
        for name, sql_type in column_types.items()
    ]
    return records.select(
        *[F.col(name).alias(prefix + name) for name in ("response_id", "pos")],
        *typed_cols,
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Profile each field from :func:`build_typed_table`: type, row, non-null and distinct counts, min and max."""
    fields = table.dtypes[2:]
    positional_df = table.toDF(*[f"c{index}" for index in range(len(table.columns))])

    def build_cell(index: int, name: str, column_type: str) -> Column:
        cast_exprs = [
            f"CAST({f'c{index}' if dtype == column_type else 'NULL'} AS {dtype}) AS `{dtype}`"
            for dtype in COLUMN_TYPES
        ]
        return struct(
            lit(name).alias("column_name"),
            lit(column_type).alias("column_type"),
            *map(expr, cast_exprs),
        )

    def coalesce_as_string(typed_cols: list[Column]) -> Column:
        return coalesce(*[col.cast("string") for col in typed_cols])

    unpivoted = positional_df.select(
        inline(
            array(*[build_cell(index, *field) for index, field in enumerate(fields, 2)])
        )
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    has_value = coalesce_as_string([F.col(dtype) for dtype in COLUMN_TYPES]).isNotNull()
    return value_counts.groupBy("column_name", "column_type").agg(
        F.sum("count").alias("n_records"),
        F.sum(when(has_value, F.col("count")).otherwise(0)).alias("n_values"),
        count_if(has_value).alias("n_distinct"),
        coalesce_as_string([F.min(dtype) for dtype in COLUMN_TYPES]).alias("min_value"),
        coalesce_as_string([F.max(dtype) for dtype in COLUMN_TYPES]).alias("max_value"),
    )
