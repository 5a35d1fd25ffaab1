"""DuckDB reference SQL for the manifest queries."""

from docketry.plans.shared_sql import (
    DOCUMENT_FEEDS,
    FEED,
    LISTED_CTE,
    ARCHIVE_ORDER_DESC,
    RECORD_COLUMNS,
)

FILES_PER_TERM_FORMAT = f"""
WITH {LISTED_CTE}
SELECT source, term, file_format, count(DISTINCT ({RECORD_COLUMNS})) AS n_files
FROM listed WHERE file_path IS NOT NULL AND source IN {DOCUMENT_FEEDS} GROUP BY ALL
"""

ENRICH_MANIFEST = f"""
WITH {LISTED_CTE}
SELECT DISTINCT source, page_id, pos, record_id, doc_name, file_format, record_term, term
FROM listed WHERE file_path IS NOT NULL
"""

DISTINCT_RECORDS = f"""
WITH {LISTED_CTE}
SELECT source, page_id, pos, term, record_id, file_path,
    count(*) OVER (PARTITION BY source, term, {RECORD_COLUMNS}) AS n_copies
FROM listed WHERE file_path IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, term, {RECORD_COLUMNS} ORDER BY page_id, pos) = 1
"""

RECORD_COUNTS = f"""
WITH {LISTED_CTE},
counts AS (
    SELECT source, count(DISTINCT page_id) AS n_pages, count(*) AS n_rows, count(*) - count(file_path) AS n_rejected,
        count(DISTINCT (term, {RECORD_COLUMNS})) FILTER (file_path IS NOT NULL) AS n_distinct
    FROM listed GROUP BY source)
SELECT *, (sum(n_rows) OVER ())::BIGINT AS total_rows, (sum(n_distinct) OVER ())::BIGINT AS total_distinct FROM counts
"""

TERM_SCOPE_COMPARISON = f"""
WITH {LISTED_CTE},
by_record AS (
    SELECT source, coalesce(record_term, -1) AS term, file_format, count(DISTINCT ({RECORD_COLUMNS})) AS n
    FROM listed WHERE file_path IS NOT NULL AND source IN {DOCUMENT_FEEDS} GROUP BY 1, 2, 3)
SELECT source, term, file_format, coalesce(n_files, 0) AS n_by_page, coalesce(n, 0) AS n_by_record
FROM ({FILES_PER_TERM_FORMAT}) FULL JOIN by_record USING (source, term, file_format)
"""

TERM_FORMAT_MATRIX = f"""
WITH {LISTED_CTE},
files AS (
    SELECT DISTINCT source, term, file_format, {RECORD_COLUMNS}
    FROM listed WHERE file_path IS NOT NULL AND source IN {DOCUMENT_FEEDS})
SELECT source, term, count(*) FILTER (file_format = 'doc') AS n_doc, count(*) FILTER (file_format = 'docx') AS n_docx,
    count(*) FILTER (file_format = 'pdf') AS n_pdf, count(*) FILTER (file_format = 'tif') AS n_tif,
    count(*) FILTER (file_format NOT IN ('doc', 'docx', 'pdf', 'tif')) AS n_other, count(*) AS n_files,
    count(*) / sum(count(*)) OVER (PARTITION BY source) AS share_of_source
FROM files GROUP BY source, term
"""

PLAN_CURSOR_RANGES = f"""
WITH sized AS (
    SELECT source, page_id, count(DISTINCT pos) AS size, max(record_id) AS last_id
    FROM manifest WHERE source IN {DOCUMENT_FEEDS} GROUP BY ALL),
sliced AS (
    SELECT *, (16 * (sum(size) OVER (PARTITION BY source ORDER BY last_id, page_id) - size)
        // sum(size) OVER (PARTITION BY source))::INT AS slice_no
    FROM sized)
SELECT source, slice_no, count(*) AS n_pages, sum(size)::BIGINT AS n_records, max(last_id) AS last_record_id,
    '?$skiptoken=' || lag(max(last_id)) OVER (PARTITION BY source ORDER BY slice_no) || 'L' AS resume_link
FROM sliced GROUP BY source, slice_no
"""

MANIFEST_PAGE_REPLACE = f"""
WITH {FEED},
new_pages AS (
    SELECT source, response_id,
        CASE WHEN next_link IS NULL THEN 'last_json_' || range_id ELSE page_name END AS page_id
    FROM valid_pages
    QUALIFY row_number() OVER (PARTITION BY source, page_id ORDER BY received_at DESC, response_id DESC) = 1)
SELECT DISTINCT source, page_id, pos, record_id, file_path, archived_at, 'kept' AS action
FROM manifest ANTI JOIN new_pages USING (source, page_id)
UNION ALL
SELECT p.source, page_id, pos, record_id, file_path, received_at,
    CASE WHEN EXISTS (SELECT 1 FROM manifest m WHERE m.source = p.source AND m.page_id = p.page_id)
        THEN 'replaced' ELSE 'inserted' END
FROM new_pages p JOIN records USING (response_id)
"""

RECORD_UPSERT = f"""
WITH {FEED},
old AS (
    SELECT * FROM manifest
    QUALIFY row_number() OVER (
        PARTITION BY source, record_id ORDER BY updated_at DESC NULLS LAST, {ARCHIVE_ORDER_DESC}) = 1),
winners AS (
    SELECT source, record_id, CASE WHEN o.pos IS NULL THEN 'inserted' ELSE 'updated' END AS action,
        n.title, n.file_path, n.updated_at
    FROM current_records n LEFT JOIN old o USING (source, record_id)
    WHERE o.pos IS NULL OR (n.updated_at IS NOT NULL AND (o.updated_at IS NULL OR o.updated_at < n.updated_at)))
SELECT * FROM winners
UNION ALL
SELECT source, record_id, 'kept', title, file_path, updated_at FROM old ANTI JOIN winners USING (source, record_id)
"""

RECORD_HISTORY = f"""
WITH sightings AS (
    SELECT *, row_number() OVER (PARTITION BY source, record_id ORDER BY archived_at, page_id, pos) AS n,
        row_number() OVER (PARTITION BY source, {RECORD_COLUMNS} ORDER BY archived_at, page_id, pos) AS n_alike
    FROM (SELECT DISTINCT * FROM manifest)),
versions AS (
    SELECT source, {RECORD_COLUMNS}, min(n) AS first_n, count(*) AS n_sightings, min(archived_at) AS valid_from
    FROM sightings GROUP BY source, {RECORD_COLUMNS}, n - n_alike)
SELECT source, record_id, (row_number() OVER w)::INT AS version_no, title, file_path, updated_at, n_sightings,
    valid_from, lead(valid_from) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY source, record_id ORDER BY first_n)
"""

LINKED_RECORD_GROUPS = f"""
WITH RECURSIVE {LISTED_CTE},
named AS (SELECT DISTINCT source, record_id, doc_name FROM listed WHERE is_word),
reach AS (
    SELECT source, record_id, record_id AS origin FROM named
    UNION
    SELECT b.source, b.record_id, r.origin
    FROM reach r JOIN named a USING (source, record_id) JOIN named b ON a.source = b.source AND a.doc_name = b.doc_name
    WHERE r.origin < b.record_id),
members AS (SELECT source, record_id, min(origin) AS group_id FROM reach GROUP BY source, record_id),
sizes AS (
    SELECT source, group_id, count(DISTINCT record_id) AS n_records, count(DISTINCT doc_name) AS n_names
    FROM members JOIN named USING (source, record_id) GROUP BY source, group_id)
SELECT source, record_id, group_id, n_records, n_names FROM members JOIN sizes USING (source, group_id)
"""
