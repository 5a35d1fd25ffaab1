"""Export the download log as CSV with one column per record field, for use in spreadsheets.

Entries come from three inputs with different fields. All are normalized to a common schema: ``source``,
the field ``names`` and ``values``, and a sort key, ``place``, that orders newer entries first.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    format_string,
    inline,
    lit,
    sort_array,
    struct,
    substring_index,
    transform,
    unix_micros,
    url_decode,
    url_encode,
    when,
)

from docketry.functions.odata import record_fields
from docketry.functions.text import byte_count
from docketry.jobs.attempts import minimal_record_json
from docketry.jobs.ledgers import parse_download_rows
from docketry.operators.keyed import lookup_join
from docketry.operators.ordered import with_running_totals
from docketry.runtime import materialize, scratch
from docketry.sources.corpus import INHERITED_LOAD, Corpus
from docketry.sources.ledger_csv import format_csv_line, csv_rows, value_of
from docketry.sources.loose_files import list_files, read_files, write_all_files
from docketry.sources.store import (
    LOAD,
    get_latest_load_path,
    publish_table,
    replace_load,
)

LOG_SUFFIX = "_docs_download_log.txt"
PART_BYTES = 16 * 1024 * 1024


def export_field_log(
    corpus: Corpus,
    out_dir: str,
    ledger_files: DataFrame | None = None,
    part_bytes: int = PART_BYTES,
) -> None:
    """Write each source's entries to ``csv`` as ``<source>_docs_download_log.txt``, replacing any previous export.

    The corpus's own entries come first (latest load and response first), followed by the valid rows of
    the download files in ``ledger_files`` (latest file first), then the corpus's inherited entries
    (latest first). Invalid rows are written to ``rejected``.

    Each log is a directory of RFC 4180 part files of about ``part_bytes``, ordered by name. All parts share
    one header: the union of the fields in the source's entries. Values are neither trimmed nor reformatted.
    """
    with scratch(corpus.spark):
        entries = _logged_entries(corpus.read("download_log"))
        if ledger_files is not None:
            valid_rows, rejected = parse_download_rows(ledger_files, whole=True)
            publish_table(
                rejected.select("file_id", "line_no", "line", "reason"),
                f"{out_dir}/rejected",
            )
            numeric_keys = [
                _descending_key(unix_micros("written_at")),
                _descending_key(col("file_id")),
                col("line_no"),
            ]
            entries = entries.union(
                valid_rows.select(
                    "source", _sort_key(1, numeric_keys), "names", "values"
                )
            )
        parts = _split_into_parts(materialize(entries, "entries"), part_bytes)
        folder = concat(url_encode("source"), lit(LOG_SUFFIX))
        file_name = format_string("part-%08d.csv", "part_no")
        write_parts = partial(
            write_all_files, parts, folder=folder, name=file_name, content=col("text")
        )
        replace_load(corpus.spark, f"{out_dir}/csv", write_parts)


def read_field_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read an exported log's non-null cells as ``source, row_no, field_name, field_value``.

    ``row_no`` starts at 0 for each source.
    """
    root = get_latest_load_path(spark, f"{out_dir}/csv")
    files = read_files(list_files(spark, root), root).select(
        "path", col("content").cast("string")
    )
    rows = materialize(csv_rows(files).drop("line"), "csv-rows")
    source = url_decode(substring_index("path", f"{LOG_SUFFIX}/", 1)).alias("source")
    running_count = F.sum("count").over(Window.partitionBy("source").orderBy("path"))
    offsets = (
        rows.groupBy(source, "path")
        .count()
        .select("source", "path", (running_count - col("count")).alias("start"))
    )
    cells = inline(arrays_zip("names", "values")).alias("field_name", "field_value")
    row_no = (col("start") + col("line_no") - 1).alias("row_no")
    return (
        lookup_join(rows, offsets, ["path"])
        .select("source", row_no, cells)
        .dropna(subset="field_value")
    )


def _descending_key(number: Column) -> Column:
    return bitwise_not(number)


def _sort_key(
    origin_rank: int, numeric_keys: list[Column], *string_keys: str
) -> Column:
    numeric_keys = array(lit(origin_rank), *numeric_keys).cast("array<bigint>")
    return struct(
        numeric_keys.alias("numbers"),
        array(*string_keys).cast("array<string>").alias("texts"),
    )


def _logged_entries(download_log: DataFrame) -> DataFrame:
    ingested_key = _sort_key(
        0,
        [_descending_key(col(LOAD)), _descending_key(col("response_id")), col("pos")],
        "doc_name",
    )
    inherited_key = _sort_key(
        2,
        [_descending_key(unix_micros("logged_at")), col("record_id")],
        "file_path",
        "kind",
    )
    sort_key = (
        when(col(LOAD) > INHERITED_LOAD, ingested_key)
        .otherwise(inherited_key)
        .alias("place")
    )
    entries = download_log.select(
        "source",
        sort_key,
        record_fields(coalesce("record", minimal_record_json())).alias("fields"),
    )
    return entries.selectExpr(
        "source", "place", "map_keys(fields) AS names", "map_values(fields) AS values"
    )


def _split_into_parts(entries: DataFrame, part_bytes: int) -> DataFrame:
    """Build the CSV ``text`` of each source's parts. Splitting on cumulative size limits each task to a few parts."""
    field_names = entries.select("source", explode("names").alias("name"))
    headers = materialize(
        field_names.groupBy("source").agg(
            sort_array(collect_set("name")).alias("header")
        ),
        "headers",
    )
    line = format_csv_line(transform("header", value_of)).alias("line")
    lines = lookup_join(entries, headers, ["source"]).select("source", "place", line)
    lines = with_running_totals(lines, ["source"], ["place"], end=byte_count("line"))
    sorted_lines = sort_array(collect_list(struct("end", "line")))["line"]
    parts = lines.groupBy(
        "source", floor(col("end") / part_bytes).alias("part_no")
    ).agg(sorted_lines.alias("lines"))
    text = concat_ws("", format_csv_line(col("header")), "lines").alias("text")
    return lookup_join(parts, headers, ["source"]).select("source", "part_no", text)
