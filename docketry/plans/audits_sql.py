"""DuckDB SQL equivalents of the corpus audit queries."""

from docketry.plans.shared_sql import (
    DOCUMENT_FEEDS,
    FEED,
    HAS_TEXT,
    LISTED_CTE,
    LOGGED_CTE,
    MEASURED_CTE,
    METADATA_CTE,
    ARCHIVE_ORDER_DESC,
    QUARANTINED_NAMES,
    field,
    try_cast_integer,
)

DOCUMENT_CATALOG = f"""
WITH {LISTED_CTE}, {LOGGED_CTE}, {MEASURED_CTE},
statuses AS (
    SELECT source, doc_name, last(status ORDER BY logged_at, status NULLS FIRST) AS last_status
    FROM logged GROUP BY ALL)
SELECT d.source, doc_name, record_id, owner_id, title, last_status, n_bytes, n_words
FROM listed d LEFT JOIN statuses USING (source, doc_name)
    LEFT JOIN measured t ON t.source = d.source AND t.file_name = doc_name || '.txt'
WHERE is_word QUALIFY row_number() OVER (PARTITION BY d.source, doc_name ORDER BY {ARCHIVE_ORDER_DESC}) = 1
"""

CORPUS_COVERAGE = f"""
WITH {LISTED_CTE},
states AS (
    SELECT DISTINCT source, term, doc_name,
        CASE WHEN {HAS_TEXT} THEN 'extracted' WHEN doc_name IN {QUARANTINED_NAMES} THEN 'quarantined' END AS state
    FROM listed d WHERE is_word AND source IN {DOCUMENT_FEEDS})
SELECT source, term, count(*) AS n_documents, count(*) FILTER (state = 'extracted') AS n_extracted,
    count(*) FILTER (state = 'quarantined') AS n_quarantined, count(*) FILTER (state IS NULL) AS n_pending,
    n_extracted / n_documents AS coverage
FROM states GROUP BY source, term
"""

NAME_COLLISIONS = f"""
WITH {LISTED_CTE},
names AS (
    SELECT source, doc_name, count(DISTINCT file_path) AS n_paths, count(DISTINCT record_id) AS n_records,
        min(file_path) AS first_path
    FROM listed WHERE is_word GROUP BY ALL)
SELECT *, {HAS_TEXT} AS has_text FROM names d WHERE n_paths > 1
"""

STORE_RECONCILIATION = f"""
WITH {LISTED_CTE}, {LOGGED_CTE},
texts AS (SELECT source, left(file_name, -4) AS doc_name FROM text_files WHERE ends_with(file_name, '.txt'))
SELECT source, doc_name, 'text_missing' AS finding FROM logged d WHERE status = 'ok' AND NOT {HAS_TEXT}
UNION SELECT source, doc_name, 'not_logged' FROM texts ANTI JOIN logged USING (source, doc_name)
UNION SELECT source, doc_name, 'not_listed' FROM texts ANTI JOIN listed USING (source, doc_name)
UNION SELECT source, doc_name, 'quarantined_with_text' FROM texts WHERE doc_name IN {QUARANTINED_NAMES}
UNION SELECT source, file_name, 'stray_file' FROM text_files WHERE NOT ends_with(file_name, '.txt')
"""

STALE_TEXTS = f"""
WITH {FEED},
listings AS (
    SELECT source, file_path, updated_at FROM manifest UNION SELECT source, file_path, updated_at FROM records)
SELECT t.source, file_name, modified_at, updated_at, file_path
FROM text_files t JOIN listings l ON t.source = l.source AND file_name = string_split(file_path, '/')[-1] || '.txt'
WHERE updated_at > modified_at
QUALIFY row_number() OVER (PARTITION BY t.source, file_name ORDER BY updated_at DESC, file_path DESC) = 1
"""

SESSION_COVERAGE = f"""
WITH {METADATA_CTE}, {LISTED_CTE},
sessions AS (SELECT record_id AS session_id, true AS known FROM current_records WHERE source = 'plenum_sessions'),
owned AS (
    SELECT owner_id AS session_id, record_id, {HAS_TEXT} AS extracted
    FROM listed d WHERE source = 'plenum' AND owner_id IS NOT NULL)
SELECT session_id, known IS NOT NULL AS in_metadata, count(DISTINCT record_id) AS n_records,
    count(DISTINCT record_id) FILTER (extracted) AS n_extracted
FROM sessions FULL JOIN owned USING (session_id) GROUP BY ALL
"""

TERM_CHECK_BY_OWNER = f"""
WITH {METADATA_CTE}, {LISTED_CTE},
owners AS (
    SELECT CASE source WHEN 'plenum_sessions' THEN 'plenum' WHEN 'committee_list' THEN 'committees' END AS source,
        record_id AS owner_id, {try_cast_integer(field("Term"))} AS owner_term
    FROM current_records)
SELECT source, term, count(*) AS n_rows, count(*) FILTER (owner_term = term) AS n_agree,
    count(*) FILTER (owner_term <> term) AS n_differ, count(*) - count(owner_term) AS n_unknown
FROM (SELECT DISTINCT * FROM listed) LEFT JOIN owners USING (source, owner_id)
WHERE source IN ('plenum', 'committees') GROUP BY ALL
"""

COMMITTEE_TREE_TOTALS = f"""
WITH RECURSIVE {METADATA_CTE},
committees AS (
    SELECT record_id AS id, {try_cast_integer(field("ParentId"))} AS parent,
        (SELECT count(DISTINCT m.record_id) FROM manifest m
            WHERE m.source = 'committees' AND m.owner_id = c.record_id) AS n_own
    FROM current_records c WHERE source = 'committee_list'),
tree AS (
    SELECT id, n_own, [id] AS line FROM committees WHERE parent IS NULL OR parent NOT IN (SELECT id FROM committees)
    UNION ALL
    SELECT c.id, c.n_own, list_append(t.line, c.id) FROM tree t JOIN committees c ON c.parent = t.id),
totals AS (SELECT id, sum(n_own)::BIGINT AS n_total FROM (SELECT unnest(line) AS id, n_own FROM tree) GROUP BY id)
SELECT id AS committee_id, line[1] AS root_id, (len(line) - 1)::INT AS depth, c.n_own, n_total
FROM committees c LEFT JOIN tree USING (id) LEFT JOIN totals USING (id)
"""
