"""DuckDB SQL equivalents of the document triage, download and text extraction queries."""

from docketry.plans.shared_sql import (
    DECISION,
    DOCUMENT_FEEDS,
    FEED,
    HAS_TEXT,
    LISTED_CTE,
    LOGGED_CTE,
    WORD,
)

TRIAGE_DOCUMENTS = f"""
WITH {LISTED_CTE}
SELECT DISTINCT source, page_id, pos, doc_name, {DECISION} AS decision FROM listed d
"""

FETCH_QUEUE = f"""
WITH {LISTED_CTE}, {LOGGED_CTE}
SELECT source, doc_name, page_id, pos, file_path
FROM listed d ANTI JOIN (SELECT * FROM logged WHERE status = 'no_decoder') USING (source, doc_name)
WHERE source IN {DOCUMENT_FEEDS} AND {DECISION} = 'fetch'
QUALIFY row_number() OVER (PARTITION BY source, doc_name ORDER BY page_id, pos) = 1
"""

PAGE_OUTCOMES = f"""
WITH {FEED},
answers AS (
    SELECT url, http_status FROM file_responses
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1),
decided AS (
    SELECT response_id, http_status, {DECISION} AS decision FROM records d LEFT JOIN answers ON url = file_path)
SELECT response_id, source, n_records::BIGINT AS n_records,
    count(http_status) FILTER (decision = 'fetch') AS n_downloaded,
    count(*) FILTER (decision = 'already_downloaded') AS n_already_downloaded,
    count(*) FILTER (decision = 'unsupported_format') AS n_unsupported,
    count(*) FILTER (decision = 'corrupted') AS n_corrupted,
    count(*) FILTER (decision = 'no_path' OR (decision = 'fetch' AND http_status IS NULL)) AS n_errors
FROM valid_pages LEFT JOIN decided USING (response_id) WHERE source IN {DOCUMENT_FEEDS} GROUP BY ALL
"""

FETCH_DOCUMENTS = """
WITH answers AS (SELECT *, string_split(url, '/')[-1] AS doc_name FROM file_responses),
attempts AS (
    SELECT source, doc_name, count(*) AS n_attempts, last(http_status ORDER BY fetched_at, fetch_id) AS last_status
    FROM answers GROUP BY ALL),
copies AS (
    SELECT source, doc_name, fetch_id, coalesce(content, ''::BLOB) AS content FROM answers WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY source, doc_name ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT source, doc_name, n_attempts, last_status, fetch_id AS stored_fetch_id, octet_length(content) AS n_bytes,
    sha256(content) AS sha256
FROM attempts LEFT JOIN copies USING (source, doc_name)
"""

ORIGINAL_FOLDER_EXPORT = f"""
SELECT source || '_docs/' || doc_name AS path, n_bytes, sha256 FROM ({FETCH_DOCUMENTS})
WHERE stored_fetch_id IS NOT NULL AND doc_name NOT IN ('', '.', '..') AND strlen(doc_name) <= 255
"""

FILE_SIGNATURE_AUDIT = """
WITH files AS (
    SELECT source, lower(string_split(url, '.')[-1]) AS extension, coalesce(octet_length(content), 0) AS size,
        CASE WHEN size = 0 THEN 'empty'
            WHEN hex(content) LIKE '504B0304%' THEN 'zip'
            WHEN hex(content) LIKE 'D0CF11E0A1B11AE1%' THEN 'legacy'
            WHEN hex(content) LIKE '7B5C727466%' THEN 'rtf'
            WHEN hex(content) LIKE '25504446%' THEN 'pdf'
            WHEN hex(content) LIKE '3C%' THEN 'markup'
            ELSE 'other' END AS signature
    FROM file_responses WHERE http_status = 200)
SELECT source, extension, signature, count(*) AS n_files, sum(size)::BIGINT AS n_bytes,
    extension || '.' || signature IN ('docx.zip', 'doc.legacy', 'rtf.rtf', 'pdf.pdf') AS as_expected
FROM files GROUP BY source, extension, signature
"""

_EDITOR_TEXTS_CTE = f"""
boxed AS (
    SELECT *, coalesce([s.text FOR s IN shapes IF s.type = 17 AND regexp_matches(s.text, '{WORD}')], []) AS boxes
    FROM word_contents),
merged AS (
    SELECT *, CASE WHEN len(boxes) = 0 THEN body ELSE body || ' ' || array_to_string(boxes, chr(10)) END AS text
    FROM boxed),
opened AS (SELECT * FROM merged WHERE regexp_matches(text, '{WORD}')),
newest AS (
    SELECT * FROM opened
    QUALIFY row_number() OVER (PARTITION BY source, doc_name ORDER BY opened_at DESC, open_id DESC) = 1)"""

MERGE_TEXT_BOXES = f"""
WITH {_EDITOR_TEXTS_CTE}
SELECT open_id, source, doc_name, text, len(boxes)::INT AS n_boxes, len(regexp_extract_all(text, '{WORD}')) AS n_words
FROM opened
"""

TEXT_FOLDER_EXPORT = f"""
WITH {_EDITOR_TEXTS_CTE}
SELECT source || '_extracted_texts/' || doc_name || '.txt' AS path, strlen(text) AS n_bytes, sha256(text) AS sha256
FROM newest
"""

LEGACY_TEXT_BACKFILL = f"""
WITH {_EDITOR_TEXTS_CTE}
SELECT source, file_name, octet_length(content) AS n_bytes, NULL::BIGINT AS open_id FROM text_files
UNION ALL
SELECT source, doc_name || '.txt', strlen(text), open_id FROM newest d WHERE NOT {HAS_TEXT}
"""
