"""DuckDB reference SQL for the ledger queries."""

from docketry.plans.shared_sql import (
    IS_DONE,
    LISTED_CTE,
    LOGGED_PATH,
    QUARANTINED_NAMES,
)

DOWNLOAD_LOG_EXPORT = "SELECT * FROM download_log"

QUARANTINE_REVIEW = f"""
WITH {LISTED_CTE},
entries AS (SELECT doc_name, count(*) AS n_entries FROM quarantine WHERE doc_name IS NOT NULL GROUP BY ALL),
counts AS (
    SELECT doc_name, n_entries, count(DISTINCT (source, record_id)) FILTER (source IS NOT NULL) AS n_records,
        count(DISTINCT source) AS n_sources
    FROM entries LEFT JOIN listed USING (doc_name) GROUP BY ALL)
SELECT *, CASE WHEN doc_name || '.txt' IN (SELECT file_name FROM text_files) THEN 'has_text'
    WHEN doc_name IN (SELECT doc_name FROM word_contents WHERE body IS NOT NULL) THEN 'opens'
    WHEN n_records = 0 THEN 'unlisted' ELSE 'keep' END AS verdict
FROM counts
"""

RETRY_QUEUE = f"""
WITH failures AS (
    SELECT source, file_path, logged_at FROM download_log WHERE status IN ('blank', 'http_error', 'error')
    UNION
    SELECT source, {LOGGED_PATH}, logged_at FROM error_log)
SELECT source, doc_name, count(*) AS n_failures, min(logged_at) AS first_failed_at, max(logged_at) AS last_failed_at,
    last(file_path ORDER BY logged_at, file_path) AS file_path
FROM (SELECT *, string_split(file_path, '/')[-1] AS doc_name FROM failures WHERE file_path IS NOT NULL) d
WHERE doc_name NOT IN {QUARANTINED_NAMES} AND NOT {IS_DONE} GROUP BY source, doc_name
"""

DOWNLOAD_RUNS = """
WITH entries AS (SELECT DISTINCT * FROM download_log),
starts AS (
    SELECT source, logged_at AS started_at FROM (SELECT DISTINCT source, logged_at FROM entries)
    QUALIFY coalesce(
        logged_at - lag(logged_at) OVER (PARTITION BY source ORDER BY logged_at) >= INTERVAL 30 MINUTE, true))
SELECT e.source, started_at, max(logged_at) AS ended_at, count(*) AS n_entries, count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status <> 'ok') AS n_failed, count(DISTINCT file_path) AS n_paths
FROM entries e ASOF JOIN starts s ON e.source = s.source AND e.logged_at >= s.started_at GROUP BY ALL
"""

ERROR_CAUSES = f"""
SELECT source, coalesce(nullif(regexp_extract(error, '^([A-Za-z]+):', 1), ''), '(other)') AS cause,
    count(*) AS n_errors, count(DISTINCT {LOGGED_PATH}) AS n_paths,
    min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM (SELECT DISTINCT * FROM error_log) GROUP BY ALL
"""
