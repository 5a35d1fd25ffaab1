"""DuckDB reference SQL for the output of the streaming jobs after all input has been processed."""

from docketry.plans.shared_sql import (
    DECISION,
    DOCUMENT_FEEDS,
    FEED,
    LISTED_CTE,
    LOGGED_CTE,
    MEASURED_CTE,
    METADATA_CTE,
    VOLUME_AGGREGATES,
    format_counts,
    period,
)

METADATA_ARCHIVE_RESTART = f"""
WITH {METADATA_CTE}
SELECT range_id, page_name, source, response_id, received_at, n_records FROM valid_pages
QUALIFY row_number() OVER (PARTITION BY range_id, page_name ORDER BY received_at DESC, response_id DESC) = 1
"""

STREAM_FORMAT_COUNTS = format_counts("source")

STREAM_CORPUS_VOLUME = f"""
WITH {MEASURED_CTE}
SELECT source, {period("modified_at", "day")} AS day_start, {VOLUME_AGGREGATES}, count(*) - count(text) AS n_unreadable
FROM measured GROUP BY ALL
"""

STREAM_FETCH_QUEUE = f"""
WITH {LISTED_CTE}
SELECT DISTINCT source, doc_name FROM listed d WHERE source IN {DOCUMENT_FEEDS} AND {DECISION} = 'fetch'
"""

STREAM_DOWNLOAD_STATE = f"""
WITH {LOGGED_CTE}
SELECT source, doc_name, status AS last_status, batch_id AS last_batch_id, min(logged_at) OVER w AS first_logged_at,
    logged_at AS last_logged_at, coalesce(bool_or(status = 'ok') OVER w, false) AS ever_ok
FROM logged WINDOW w AS (PARTITION BY source, doc_name)
QUALIFY row_number() OVER (w ORDER BY logged_at DESC, batch_id DESC, status DESC NULLS LAST) = 1
"""

STREAM_FETCH_HEALTH = f"""
SELECT source, {period("fetched_at", "hour")} AS hour_start, count(*) AS n_attempts,
    count(*) FILTER (http_status = 200) AS n_delivered, count(*) FILTER (http_status <> 200) AS n_refused,
    count(*) - count(http_status) AS n_timeouts,
    coalesce(sum(octet_length(content)) FILTER (http_status = 200), 0)::BIGINT AS n_bytes,
    (n_refused + n_timeouts) / n_attempts AS failure_rate
FROM file_responses GROUP BY 1, 2
"""

STREAM_CRAWL_PROGRESS = f"""
WITH {FEED},
progress AS (
    SELECT range_id, count(*) AS n_responses, count(DISTINCT [skip_token]) FILTER (valid) AS n_pages,
        last(next_link ORDER BY received_at, response_id) FILTER (valid) AS next_link,
        NOT last(valid ORDER BY received_at, response_id) AS failing, max(received_at) AS last_received_at
    FROM responses GROUP BY range_id)
SELECT range_id, n_responses, n_pages, next_link, n_pages > 0 AND next_link IS NULL AS finished, failing,
    last_received_at
FROM progress
"""

STREAM_FETCH_DELAY = f"""
WITH {FEED}
SELECT response_id, pos, fetch_id, r.source, (epoch_us(fetched_at) - epoch_us(received_at)) // 1000 AS delay_ms
FROM records r JOIN file_responses f ON r.source = f.source AND r.file_path = f.url
WHERE http_status = 200 AND fetched_at BETWEEN received_at AND received_at + INTERVAL 1 HOUR
"""
