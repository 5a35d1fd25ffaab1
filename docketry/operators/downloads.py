"""Replay and analyze recorded file server responses."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    lit,
    lower,
    max_by,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from docketry.functions import paths, text
from docketry.functions.values import HOUR_SECONDS, period_start
from docketry.operators.keyed import latest_per_key
from docketry.runtime import materialize

# Adds http_status, content, error and fetched_at to rows that have a file_path.
Fetcher = Callable[[DataFrame], DataFrame]

FETCH_ORDER = ["fetched_at", "fetch_id"]
TIMEOUT_ERROR = "Timeout: the file server did not answer"


def is_delivered() -> Column:
    """Check whether a response contains the document. For any status other than 200, the body is an error page."""
    return col("http_status") == 200


def as_downloads(file_responses: DataFrame) -> DataFrame:
    """Convert responses to the fetcher output schema and add ``doc_name``."""
    error = when(col("http_status").isNull(), TIMEOUT_ERROR)
    return file_responses.withColumnRenamed("url", "file_path").withColumns(
        {"doc_name": paths.doc_name("file_path"), "error": error}
    )


def as_deliveries(stored_originals: DataFrame) -> DataFrame:
    """Convert files stored by earlier runs to successful download rows."""
    downloads = stored_originals.select(
        "source",
        "doc_name",
        "file_path",
        col("stored_at").alias("fetched_at"),
        "content",
    )
    return downloads.withColumn("http_status", lit(200))


def get_latest_responses(file_responses: DataFrame) -> DataFrame:
    """Return the latest response per ``file_path`` across all sources, without its content."""
    responses = as_downloads(file_responses).select(
        "file_path", "http_status", *FETCH_ORDER
    )
    return latest_per_key(responses, ["file_path"], FETCH_ORDER)


def recorded_fetcher(file_responses: DataFrame) -> Fetcher:
    """Create a fetcher that replays the latest recorded response for each path.

    Responses are selected without their content and materialized, so Spark knows the selection is small
    and can discard all other content in the scan stage.
    """

    def fetch(queue: DataFrame) -> DataFrame:
        # Spark pushes a small queue's semi join below the aggregation, so a small load does not sort every response.
        latest_responses = get_latest_responses(file_responses).join(
            queue.select("file_path"), "file_path", "left_semi"
        )
        selected = materialize(
            queue.join(latest_responses, "file_path", "left"), "chosen"
        )
        bodies = file_responses.join(
            selected.filter(is_delivered()).select("fetch_id"), "fetch_id", "left_semi"
        )
        return (
            selected.join(
                bodies.select(col("url").alias("file_path"), "content"),
                "file_path",
                "left",
            )
            .withColumn("error", when(col("http_status").isNull(), TIMEOUT_ERROR))
            .drop("fetch_id")
        )

    return fetch


def summarize_attempts(file_responses: DataFrame) -> DataFrame:
    """Return each document's attempt count, last status and latest successful fetch as ``stored_fetch_id``."""
    sort_key = struct(*FETCH_ORDER)
    per_document = as_downloads(file_responses).groupBy("source", "doc_name")
    return per_document.agg(
        count("*").alias("n_attempts"),
        max_by("http_status", sort_key).alias("last_status"),
        F.max(when(is_delivered(), sort_key))["fetch_id"].alias("stored_fetch_id"),
    )


def get_files_to_store(file_responses: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the content of the downloads selected by :func:`summarize_attempts`."""
    fetch_ids = attempts.select(col("stored_fetch_id").alias("fetch_id"))
    downloads = (
        as_downloads(file_responses)
        .filter(is_delivered())
        .join(fetch_ids, "fetch_id", "left_semi")
    )
    return downloads.select(
        "source", "doc_name", "fetch_id", coalesce("content", lit(b"")).alias("content")
    )


def audit_signatures(file_responses: DataFrame) -> DataFrame:
    """Count downloaded files per source, extension and signature, and flag whether the signature matches the extension."""
    expected_signatures = create_map(
        *[lit(item) for pair in text.EXPECTED_SIGNATURES.items() for item in pair]
    )
    return (
        file_responses.filter(is_delivered())
        .groupBy(
            "source",
            lower(paths.extension("url")).alias("extension"),
            text.signature(col("content")).alias("signature"),
        )
        .agg(
            count("*").alias("n_files"),
            F.sum(zeroifnull(text.byte_count("content"))).alias("n_bytes"),
        )
        .withColumn(
            "as_expected",
            expected_signatures[col("extension")].eqNullSafe(col("signature")),
        )
    )


def hourly_health(file_responses: DataFrame) -> DataFrame:
    """Count successful downloads, HTTP errors, timeouts and downloaded bytes per source and UTC hour."""
    hour = period_start(col("fetched_at"), HOUR_SECONDS).alias("hour_start")
    hourly_counts = file_responses.groupBy("source", hour).agg(
        count("*").alias("n_attempts"),
        count_if(is_delivered()).alias("n_delivered"),
        count_if(~is_delivered()).alias("n_refused"),
        count_if(col("http_status").isNull()).alias("n_timeouts"),
        F.sum(zeroifnull(when(is_delivered(), text.byte_count("content")))).alias(
            "n_bytes"
        ),
    )
    return hourly_counts.withColumn(
        "failure_rate", (col("n_refused") + col("n_timeouts")) / col("n_attempts")
    )


def delivery_delays(
    listings: DataFrame,
    file_responses: DataFrame,
    within_seconds: int = HOUR_SECONDS,
    n_salts: int = 8,
) -> DataFrame:
    """Join each listing to the successful downloads of its file that follow within the time limit.

    A match falls in the listing's time bucket or the next, so adding the bucket to the join key
    compares only rows that are close in time. Spark cannot split skewed keys in a stream, so each
    path's listings are salted across ``n_salts`` keys and its downloads are replicated to all of them.
    """
    max_delay_micros = within_seconds * 1_000_000
    listed_at = unix_micros("received_at")
    fetched_at = unix_micros("fetched_at")
    listing_bucket = unix_micros(period_start(col("received_at"), within_seconds))
    salted_listings = listings.select(
        *["response_id", "pos", "source", "received_at"],
        col("file_path").alias("url"),
        explode(array(listing_bucket, listing_bucket + max_delay_micros)).alias(
            "period"
        ),
        pmod(F.hash("response_id", "pos"), lit(n_salts)).alias("salt"),
    )
    salted_downloads = file_responses.filter(is_delivered()).select(
        *["fetch_id", "source", "url", "fetched_at"],
        unix_micros(period_start(col("fetched_at"), within_seconds)).alias("period"),
        explode(sequence(lit(0), lit(n_salts - 1))).alias("salt"),
    )
    return (
        salted_listings.join(salted_downloads, ["source", "url", "period", "salt"])
        .filter((fetched_at - listed_at).between(0, max_delay_micros))
        .select(
            "response_id",
            "pos",
            "fetch_id",
            "source",
            floor((fetched_at - listed_at) / 1000).alias("delay_ms"),
        )
    )
