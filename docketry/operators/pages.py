"""Parse raw feed responses into pages and records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    sha2,
    struct,
    transform,
    when,
)

from docketry.functions import odata, paths
from docketry.functions.values import strict_cast
from docketry.operators.keyed import deduplicate_stream
from docketry.operators.ordered import number_runs, with_next_run
from docketry.runtime import with_column_evaluated_once, materialize
from docketry.settings import DEFAULT_RULES, UNKNOWN_TERM, Rules

# Records are kept as JSON strings until needed, so one malformed record cannot invalidate its page.
PAGE_SCHEMA = "`odata.metadata`: string, value: array<string>, `odata.nextLink`: string"

# Sort key for responses to the same request. The response with the highest values takes precedence.
RECENCY_ORDER = ("received_at", "response_id")


def get_configured_sources(feeds: DataFrame, feed_type: str = "document") -> DataFrame:
    """Return the ``source`` of each configured feed of the given type."""
    return feeds.filter(col("feed_type") == feed_type).select("source")


def filter_by_feed_type(
    df: DataFrame, feeds: DataFrame, feed_type: str = "document"
) -> DataFrame:
    """Keep rows from configured feeds of the given type. The feed list is small and static, so it is broadcast."""
    return df.join(
        broadcast(get_configured_sources(feeds, feed_type)), "source", "left_semi"
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each ``body`` once, marking it ``valid`` if it is a single JSON object whose ``value`` is an array.

    Valid responses get ``records``, ``n_records``, ``metadata_url``, ``next_link`` and ``page_name``.
    Each record is compact JSON with its original number literals preserved.
    """
    page = col("_page")
    is_valid = page["value"].isNotNull()
    next_link = odata.as_written(page["odata.nextLink"])
    derived = {
        "valid": is_valid,
        "records": transform(page["value"], odata.as_written),
        "n_records": array_size(page["value"]),
        "metadata_url": when(is_valid, odata.as_written(page["odata.metadata"])),
        "next_link": when(is_valid, next_link),
        "page_name": when(is_valid, odata.page_name(next_link)),
    }
    parsed = with_column_evaluated_once(
        responses,
        "_page",
        odata.parse_json_object(
            odata.preserve_number_literals(col("body")), PAGE_SCHEMA
        ),
    )
    return parsed.withColumns(derived).drop("_page")


def valid_pages(responses: DataFrame) -> DataFrame:
    """Parse responses and keep the valid pages, including empty and final pages."""
    return parse_responses(responses).filter("valid")


def verdict() -> Column:
    """Return a parsed response's rejection reason, or ``valid``. Only rejected bodies are parsed again."""
    body = col("body")
    return (
        when(col("valid"), "valid")
        .when(body.isNull() | (body == ""), "no_body")
        .when(odata.parse_json_object(body, "value: string").isNull(), "malformed")
        .otherwise("no_value")
    )


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the invalid responses, with the rejection reason in ``verdict``."""
    return (
        parse_responses(responses)
        .filter(~col("valid"))
        .select(*responses.columns, verdict().alias("verdict"))
    )


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Parse responses and add ``verdict`` and the body's ``sha256``. Only rejected responses retain ``body``."""
    derived = {
        "verdict": verdict(),
        "sha256": sha2("body", 256),
        "body": when(~col("valid"), col("body")),
    }
    return parse_responses(responses).withColumns(derived)


def validate_responses(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each response's verdict, with its record count, feed, next URL and page name, or its body if invalid."""
    return parse_responses(responses).select(
        "response_id",
        verdict().alias("verdict"),
        "n_records",
        odata.feed_name(col("metadata_url")).alias("feed_name"),
        odata.next_url(col("source"), col("next_link"), rules).alias("next_url"),
        "page_name",
        when(~col("valid"), col("body")).alias("body"),
    )


def explode_records(pages: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode pages to one row per record, with its ``pos``, its JSON as ``record`` and its ``fields`` as a map.

    With ``keep_empty``, an empty page produces one row in which these three columns are null.
    """
    explode = posexplode_outer if keep_empty else posexplode
    records = pages.select("*", explode("records").alias("pos", "record")).drop(
        "records", "body"
    )
    return with_column_evaluated_once(
        records, "fields", odata.record_fields(col("record"))
    )


def records_with_page_term(
    pages: DataFrame, rules: Rules = DEFAULT_RULES, *, keep_empty: bool = False
) -> DataFrame:
    """Explode pages to one row per record with ``file_path``, ``file_format``, ``digest`` and the page's ``term``.

    The term is derived before the page is exploded, so this needs no shuffle and supports streaming.
    """
    explode = posexplode_outer if keep_empty else posexplode
    terms = array_compact(
        transform("_fields", lambda fields: paths.own_term(fields["FilePath"], rules))
    )
    path = col("fields")["FilePath"]
    return (
        with_column_evaluated_once(
            pages, "_fields", transform("records", odata.record_fields)
        )
        .withColumn("term", coalesce(get(terms, 0), lit(UNKNOWN_TERM)))
        .select("*", explode("_fields").alias("pos", "fields"))
        .drop("_fields", "records", "body")
        .withColumns(
            {
                "file_path": path,
                "file_format": paths.file_format(path),
                "digest": odata.record_digest(col("fields")),
            }
        )
    )


def token_key(token: Column) -> Column:
    """Convert a cursor to a non-null join key, so that the first page, which has no cursor, can be joined."""
    return coalesce(concat(lit("="), token), lit(""))


def page_size_summary(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize response counts, valid page counts and page sizes per source."""
    n_records = col("n_records")
    per_source = parse_responses(responses).groupBy("source")
    return per_source.agg(
        count("*").alias("n_responses"),
        count(n_records).alias("n_pages"),
        count_if(n_records == 0).alias("n_empty"),
        count_if(n_records.between(1, rules.page_size - 1)).alias("n_short"),
        coalesce(F.sum(n_records), lit(0)).alias("n_records"),
        F.max(n_records).alias("max_records"),
    )


def check_completeness(ranges: DataFrame, responses: DataFrame) -> DataFrame:
    """Reconcile each range's declared record count with the number of records and distinct IDs received."""
    record_id = strict_cast(col("fields")["Id"], "bigint")
    received_counts = (
        explode_records(valid_pages(responses))
        .groupBy("range_id")
        .agg(
            count("*").alias("n_received"), count_distinct(record_id).alias("n_landed")
        )
    )
    return (
        ranges.select(
            "range_id",
            "source",
            odata.parse_count_response(col("count_text")).alias("n_declared"),
        )
        .join(received_counts, "range_id", "left")
        .fillna(0, ["n_received", "n_landed"])
        .withColumn("n_missing", col("n_declared") - col("n_landed"))
    )


def find_failure_streaks(responses: DataFrame) -> DataFrame:
    """Find each run of consecutive failed responses for a page, and when a valid response ended it."""
    keys = ["range_id", "token"]
    attempts = parse_responses(responses).select(
        "range_id",
        token_key(col("skip_token")).alias("token"),
        "skip_token",
        *RECENCY_ORDER,
        "valid"
    )
    runs = (
        number_runs(materialize(attempts, "answers"), keys, RECENCY_ORDER, ["valid"])
        .groupBy(*keys, "run_no", "skip_token", "valid")
        .agg(
            min_by("response_id", struct(*RECENCY_ORDER)).alias("first_response_id"),
            count("*").alias("n_failures"),
            F.min("received_at").alias("started_at"),
        )
    )
    return (
        with_next_run(materialize(runs, "streaks"), keys, "started_at", "recovered_at")
        .filter(~col("valid"))
        .select(
            "first_response_id",
            "range_id",
            "skip_token",
            "n_failures",
            "started_at",
            "recovered_at",
        )
    )


def crawl_progress(responses: DataFrame) -> DataFrame:
    """Return each range's crawl progress and the ``next_link`` to resume from. Supports batch and streaming.

    Streaming does not support distinct counts, so each cursor's first valid response adds an extra row to count.
    """
    parsed = parse_responses(responses)
    cursors = deduplicate_stream(
        parsed.filter("valid").select(
            "range_id", token_key(col("skip_token")).alias("token")
        )
    )
    combined = parsed.select(
        "range_id", *RECENCY_ORDER, "valid", "next_link"
    ).unionByName(cursors, allowMissingColumns=True)
    latest_page = F.max(when(col("valid"), struct(*RECENCY_ORDER, "next_link")))
    return combined.groupBy("range_id").agg(
        count("response_id").alias("n_responses"),
        count("token").alias("n_pages"),
        latest_page["next_link"].alias("next_link"),
        (latest_page.isNotNull() & latest_page["next_link"].isNull()).alias("finished"),
        (~F.max(struct(*RECENCY_ORDER, "valid"))["valid"]).alias("failing"),
        F.max("received_at").alias("last_received_at"),
    )
