"""DuckDB SQL equivalents of the feed response queries."""

from docketry.plans.shared_sql import (
    ALL_RESPONSES_CTE,
    DOCUMENT_FEEDS,
    FEED,
    METADATA_CTE,
    WALK_CTE,
    field,
    try_cast_integer,
    response_ctes,
    time,
    walk_cte,
)

FEED_SCAN = f"""
WITH RECURSIVE {FEED}, {WALK_CTE}
SELECT range_id, page_no, source, response_id, n_records, records_before FROM walk
"""

RESUME_FEED = f"""
WITH RECURSIVE {FEED},
stopped AS (
    SELECT range_id, source, substr(resume_link, instr(resume_link, 'skiptoken=') + 10) AS token
    FROM feed_ranges WHERE contains(resume_link, 'skiptoken=') AND source IN {DOCUMENT_FEEDS}),
{walk_cte("SELECT * FROM stopped")}
SELECT range_id, s.source, count(page_no) AS n_pages, coalesce(sum(n_records), 0)::BIGINT AS n_records,
    arg_max(response_id, page_no) AS last_response_id, count(page_no) > count(next_token) AS finished
FROM stopped s LEFT JOIN walk USING (range_id) GROUP BY ALL
"""

FEED_CHAIN_AUDIT = f"""
WITH RECURSIVE {FEED}, {WALK_CTE},
stops AS (
    SELECT range_id, count(page_no) AS n_reached, arg_max_null(next_token, page_no) AS stop_token
    FROM (SELECT DISTINCT range_id FROM responses) LEFT JOIN walk USING (range_id) GROUP BY range_id)
SELECT range_id,
    CASE WHEN n_reached > 0 AND stop_token IS NULL THEN 'complete'
        WHEN EXISTS (SELECT 1 FROM walk w WHERE w.range_id = s.range_id AND w.skip_token = stop_token) THEN 'loop'
        WHEN EXISTS (SELECT 1 FROM responses r
            WHERE r.range_id = s.range_id AND r.skip_token IS NOT DISTINCT FROM stop_token) THEN 'stalled'
        ELSE 'missing' END AS end_state,
    stop_token, n_reached, (SELECT count(*) FROM links l WHERE l.range_id = s.range_id) - n_reached AS n_unreached
FROM stops s
"""

PAGE_VALIDATION = f"""
WITH {FEED}
SELECT response_id,
    CASE WHEN coalesce(r.body, '') = '' THEN 'no_body' WHEN json_type(r.js) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN NOT r.valid THEN 'no_value' ELSE 'valid' END AS verdict,
    n_records, feed_name,
    'https://feed.example.org/svc/' || r.source || '?$format=json&$'
        || substr(p.next_link, nullif(instr(p.next_link, '?$'), 0) + 2) AS next_url,
    page_name
FROM responses r LEFT JOIN valid_pages p USING (response_id)
"""

PAGE_ARCHIVE_UPSERT = f"""
WITH {FEED}
SELECT range_id, page_name, source, response_id, received_at, body FROM valid_pages
QUALIFY row_number() OVER (PARTITION BY range_id, page_name ORDER BY received_at DESC, response_id DESC) = 1
"""

UNION_FEEDS = f"""
WITH {FEED}
SELECT response_id, pos, source, record_id, {try_cast_integer(field("BillId"))} AS bill_id,
    {try_cast_integer(field("SessionId"))} AS session_id, {try_cast_integer(field("CommitteeId"))} AS committee_id,
    {field("Kind")} AS kind, title, file_path, updated_at, {try_cast_integer(field("Stage"), "INT")} AS stage,
    TRY_CAST({field("Public")} AS BOOLEAN) AS is_public
FROM records WHERE source IN {DOCUMENT_FEEDS}
"""

_CONFIGURED_RESPONSES = f"""(
    SELECT * FROM feed_responses WHERE source IN {DOCUMENT_FEEDS} UNION ALL
    SELECT * FROM metadata_responses WHERE source IN (SELECT source FROM feeds WHERE feed_type = 'metadata'))"""

DISCOVERED_FEED_TABLES = f"""
WITH {response_ctes(_CONFIGURED_RESPONSES)},
objects AS (
    SELECT source, record, count(*) OVER (PARTITION BY source) AS n_records
    FROM items WHERE json_type(record) = 'OBJECT'),
cells AS (
    SELECT source, n_records, member.key AS column_name, json_type(member.value) AS kind, member.value ->> '$' AS text,
        TRY_CAST(CASE WHEN regexp_full_match(text, '-?(0|[1-9][0-9]*)') THEN text END AS BIGINT) AS whole
    FROM objects, json_each(record) AS member),
columns AS (
    SELECT source, column_name, CASE
        WHEN count(text) = 0 THEN 'string'
        WHEN count(text) = count_if(kind = 'BOOLEAN') THEN 'boolean'
        WHEN count(text) = count(whole) THEN 'bigint'
        WHEN count(text) = count_if(whole IS NOT NULL OR kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        ELSE 'string' END AS column_type
    FROM cells GROUP BY source, column_name),
typed AS (
    SELECT source, column_name, column_type, n_records,
        CASE WHEN column_type = 'bigint' THEN whole END AS as_integer,
        CASE WHEN column_type = 'double' THEN TRY_CAST(text AS DOUBLE) END AS as_double,
        coalesce(as_integer::VARCHAR, as_double::VARCHAR, text) AS spelled
    FROM cells JOIN columns USING (source, column_name))
SELECT source, column_name, column_type, n_records, count(spelled) AS n_values, count(DISTINCT spelled) AS n_distinct,
    coalesce(min(as_integer)::VARCHAR, min(as_double)::VARCHAR, min(spelled)) AS min_value,
    coalesce(max(as_integer)::VARCHAR, max(as_double)::VARCHAR, max(spelled)) AS max_value
FROM typed GROUP BY source, column_name, column_type, n_records
"""

PLENUM_SESSION_TABLE = f"""
WITH {METADATA_CTE}
SELECT record_id AS session_id, {try_cast_integer(field("Term"), "INT")} AS term, {field("Name")} AS name,
    {time("Start")} AS started_at, {time("Finish")} AS finished_at,
    TRY_CAST({field("Special")} AS BOOLEAN) AS is_special, updated_at
FROM current_records WHERE source = 'plenum_sessions'
"""

COMMITTEE_TABLE = f"""
WITH {METADATA_CTE},
committees AS (
    SELECT record_id AS committee_id, {try_cast_integer(field("Term"), "INT")} AS term, {field("Name")} AS name,
        {try_cast_integer(field("ParentId"))} AS parent_id, updated_at
    FROM current_records WHERE source = 'committee_list')
SELECT *, parent_id IN (SELECT committee_id FROM committees) AS parent_listed FROM committees
"""

FEED_COMPLETENESS = rf"""
WITH {ALL_RESPONSES_CTE},
counts AS (
    SELECT range_id, f.source,
        TRY_CAST(regexp_extract(count_text, '^[ \t\r\n]*([0-9]{{1,18}})[ \t\r\n]*$', 1) AS BIGINT) AS n_declared,
        count(pos) AS n_received, count(DISTINCT record_id) AS n_landed
    FROM feed_ranges f LEFT JOIN records USING (range_id) GROUP BY ALL)
SELECT *, n_declared - n_landed AS n_missing FROM counts
"""

PAGE_SIZES = f"""
WITH {ALL_RESPONSES_CTE},
sizes AS (SELECT source, CASE WHEN valid THEN json_array_length(js, '$.value')::INT END AS n FROM responses)
SELECT source, count(*) AS n_responses, count(n) AS n_pages, count(*) FILTER (n = 0) AS n_empty,
    count(*) FILTER (n BETWEEN 1 AND 99) AS n_short, coalesce(sum(n), 0)::BIGINT AS n_records, max(n) AS max_records
FROM sizes GROUP BY source
"""

FEED_RETRY_REPORT = f"""
WITH {FEED},
numbered AS (
    SELECT *, count(*) FILTER (valid) OVER (PARTITION BY range_id, skip_token ORDER BY received_at, response_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS streak
    FROM responses)
SELECT first(response_id ORDER BY received_at, response_id) AS first_response_id, range_id, skip_token,
    count(*) FILTER (NOT valid) AS n_failures, min(received_at) AS started_at,
    max(received_at) FILTER (valid) AS recovered_at
FROM numbered GROUP BY range_id, skip_token, streak HAVING n_failures > 0
"""

NEXT_CRAWL_RANGES = f"""
SELECT range_id, source, coalesce(a.end_state, 'missing') AS end_state, stop_token,
    a.end_state IS DISTINCT FROM 'loop' AS resumable, if(resumable, '?$skiptoken=' || stop_token, NULL) AS resume_link
FROM feed_ranges LEFT JOIN ({FEED_CHAIN_AUDIT}) a USING (range_id)
WHERE source IN {DOCUMENT_FEEDS} AND a.end_state IS DISTINCT FROM 'complete'
"""
