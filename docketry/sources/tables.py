"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

RESPONSE_SCHEMA = "response_id bigint, range_id bigint, source string, skip_token string, received_at timestamp, body string"

SCHEMAS = {
    "feeds": "source string, feed_type string",
    "feed_ranges": "range_id bigint, source string, count_text string, resume_link string",
    "feed_responses": RESPONSE_SCHEMA,
    "metadata_responses": RESPONSE_SCHEMA,
    "manifest": (
        "page_id string, pos int, source string, record_id bigint, owner_id bigint, kind string, "
        "title string, file_path string, updated_at timestamp, archived_at timestamp"
    ),
    "file_responses": (
        "fetch_id bigint, source string, url string, fetched_at timestamp, http_status int, content binary"
    ),
    "word_contents": (
        "open_id bigint, source string, doc_name string, opened_at timestamp, body string, "
        "shapes array<struct<type: int, text: string>>"
    ),
    "text_files": "file_name string, source string, modified_at timestamp, content binary",
    "download_log": (
        "batch_id bigint, source string, record_id bigint, kind string, file_path string, "
        "status string, logged_at timestamp"
    ),
    "error_log": "batch_id bigint, source string, doc string, error string, logged_at timestamp",
    "quarantine": "doc_name string",
    "stored_originals": (
        "doc_name string, source string, record_id bigint, file_path string, stored_at timestamp, content binary"
    ),
    "ledger_files": (
        "file_id bigint, batch_id bigint, ledger string, source string, written_at timestamp, content string"
    ),
}

# State persisted by previous runs. These tables do not exist before the first run and are treated as empty.
STATE_TABLES = ("text_files", "quarantine", "download_log", "error_log")


def get_schema_ddl(df: DataFrame) -> str:
    """Return the schema of ``df`` as a DDL string that can be extended with more columns."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in df.dtypes)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return spark.sql(
        f"SELECT nothing.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS nothing) LIMIT 0"
    )
