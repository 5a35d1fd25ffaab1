"""Build typed tables from feeds that have no declared schema."""

from collections import defaultdict
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from docketry.operators.discovery import (
    infer_columns,
    explode_page_elements,
    profile_columns,
    build_typed_table,
)
from docketry.runtime import run_concurrently, scratch, clone_session, new_work_dir
from docketry.sources.folders import PartitionedFolder
from docketry.sources.store import get_latest_load_path, publish_table, replace_load
from docketry.sources.tables import create_empty_df

MAX_COLUMNS = 10_000

PROFILE_SCHEMA = (
    "source string, column_name string, column_type string, n_records bigint, n_values bigint, n_distinct bigint, "
    "min_value string, max_value string"
)


def tabulate_feeds(
    responses: DataFrame, out_dir: str, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Write one table per source with a typed column for every record field, and profile the columns.

    A column is boolean if all its values are unquoted ``true`` or ``false``, else bigint if all are 64-bit
    integers, quoted or not, else double if the remaining values are unquoted numbers. All other columns, including
    empty ones, are strings that preserve the original number formatting. Column names keep their case.

    Writes ``tables``, ``columns`` and ``rejected``; a rerun overwrites all three. Fails before writing
    any output if the feeds have more than ``max_columns`` fields in total.
    """
    spark = responses.sparkSession
    case_sensitive_spark = clone_session(spark, {"spark.sql.caseSensitive": "true"})
    with scratch(spark):
        # Parse pages once and partition by source hash, so each table reads only its own partition.
        elements, parsed_dir = explode_page_elements(responses).withColumn(
            "part", F.hash("source")
        ), new_work_dir(spark, "parsed")
        elements.write.partitionBy("part").parquet(parsed_dir)
        elements = case_sensitive_spark.read.schema(elements.schema).parquet(parsed_dir)
        records = elements.filter(col("reason").isNull())
        schemas = _infer_schemas(records, max_columns)

        def write_table(source: str, folder: str) -> None:
            source_records = records.filter(
                (col("part") == F.hash(lit(source))) & (col("source") == source)
            )
            build_typed_table(source_records, schemas[source]).write.parquet(
                _table_path(folder, source)
            )

        def write_tables(folder: str) -> None:
            PartitionedFolder(spark, folder).create()
            run_concurrently(
                spark, *[partial(write_table, source, folder) for source in schemas]
            )

        replace_load(spark, f"{out_dir}/tables", write_tables)
        publish_table(
            elements.dropna(subset="reason").drop("fields", "part"),
            f"{out_dir}/rejected",
        )

    profiles = [
        profile_columns(
            read_feed_table(case_sensitive_spark, out_dir, source)
        ).withColumn("source", lit(source))
        for source, columns in schemas.items()
        if columns
    ]
    profiles_df = reduce(
        DataFrame.unionByName, [*profiles, create_empty_df(spark, PROFILE_SCHEMA)]
    )
    return spark.read.schema(PROFILE_SCHEMA).parquet(
        replace_load(spark, f"{out_dir}/columns", profiles_df.write.parquet)
    )


def read_feed_table(spark: SparkSession, out_dir: str, source: str) -> DataFrame:
    """One source's table. Fields that differ only in case need ``spark.sql.caseSensitive``."""
    return spark.read.parquet(
        _table_path(get_latest_load_path(spark, f"{out_dir}/tables"), source)
    )


def _table_path(folder: str, source: str) -> str:
    return f"{folder}/feed={quote(source, safe='')}"


def _infer_schemas(records: DataFrame, max_columns: int) -> dict[str, dict[str, str]]:
    """Infer a mapping of field name to SQL type for each source."""
    columns = (
        infer_columns(records).orderBy("source", "column_name").head(max_columns + 1)
    )
    if len(columns) > max_columns:
        raise ValueError(
            f"The feeds have more than {max_columns} fields. Raise max_columns if they really are tables."
        )
    schemas = defaultdict(dict)
    for source, name, sql_type in columns:
        schemas[source].update({} if name is None else {name: sql_type})
    return schemas
