"""DuckDB reference SQL for the text metrics queries."""

from docketry.plans.shared_sql import (
    DOCUMENT_FEEDS,
    LISTED_CTE,
    MEASURED_CTE,
    ARCHIVE_ORDER_DESC,
    VOLUME_AGGREGATES,
    WORD,
)

TEXT_CORPUS_SCAN = f"""
WITH {MEASURED_CTE}
SELECT source, file_name, replace(file_name, '.txt', '') AS doc_name,
    CASE WHEN n_bytes = 0 THEN 'empty' WHEN text IS NULL THEN 'invalid_utf8' WHEN n_words = 0 THEN 'blank'
        ELSE 'ok' END AS state,
    n_bytes, CASE WHEN text IS NOT NULL THEN n_words END AS n_words
FROM measured
"""

RUNNING_VOLUME = f"""
WITH {MEASURED_CTE}
SELECT source, file_name, row_number() OVER w - 1 AS file_index, (sum(n_bytes) OVER w)::BIGINT AS cum_bytes,
    round_even(cum_bytes / 1048576, 0)::DOUBLE AS cum_mb, (sum(n_words) OVER w)::BIGINT AS cum_words,
    file_index % 5000 = 0 AS is_progress_point
FROM measured WHERE source IN {DOCUMENT_FEEDS} WINDOW w AS (PARTITION BY source ORDER BY file_name)
"""

VOLUME_WITHOUT_CONTROLS = rf"""
WITH {MEASURED_CTE},
marked AS (
    SELECT source, file_name, n_words,
        coalesce(len([w FOR w IN regexp_extract_all(text, '{WORD}') IF regexp_full_match(w, '\p{{Cc}}+')]), 0) AS marks
    FROM measured)
SELECT source, count(file_name) AS n_files, coalesce(sum(n_words), 0)::BIGINT AS n_words,
    coalesce(sum(n_words - marks), 0)::BIGINT AS n_clean_words, count(*) FILTER (marks > 0) AS n_files_with_marks
FROM feeds LEFT JOIN marked USING (source) WHERE feed_type = 'document' GROUP BY source
"""

LARGEST_TEXTS = f"""
WITH {MEASURED_CTE}
SELECT source, (row_number() OVER (PARTITION BY source ORDER BY n_words DESC, file_name))::INT AS place,
    file_name, n_words, n_bytes, n_words / sum(n_words) OVER (PARTITION BY source) AS share_of_words
FROM measured WHERE n_words > 0 QUALIFY place <= 20
"""

VOLUME_PER_TERM = f"""
WITH {MEASURED_CTE}, {LISTED_CTE},
terms AS (
    SELECT source, doc_name || '.txt' AS file_name, term FROM listed
    QUALIFY row_number() OVER (PARTITION BY source, doc_name ORDER BY {ARCHIVE_ORDER_DESC}) = 1)
SELECT source, coalesce(term, -1) AS term, {VOLUME_AGGREGATES}
FROM measured LEFT JOIN terms USING (source, file_name) GROUP BY 1, 2
"""
