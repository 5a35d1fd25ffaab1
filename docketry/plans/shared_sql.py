"""Shared DuckDB SQL fragments for the reference queries.

The ``*_sql`` modules define each query's expected result in simple SQL that is not optimized for scale.
The tests compare the Spark results against them.
"""

WORD = r"[^\t\n\v\f\r\x1c-\x1f\x85\p{Z}]+"


def own_term(path_expr: str) -> str:
    """Return SQL that extracts the parliamentary term from a file path."""
    segment = rf"regexp_extract({path_expr}, 'https://files\.example\.org//([^/]*)', 1)"
    return f"CASE WHEN {try_cast_integer(segment, 'INT')} < 50 THEN {try_cast_integer(segment, 'INT')} END"


def try_cast_integer(expr: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that casts a string to an integer, or null if it is invalid."""
    return f"TRY_CAST(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN {expr} END AS {sql_type})"


def field(name: str) -> str:
    """Return SQL that extracts a field of a JSON record as a string."""
    return f"json_extract_string(record, '$.{name}')"


def time(name: str) -> str:
    """Return SQL that parses a field of a JSON record as a UTC timestamp, or null if it is invalid."""
    return f"(TRY_CAST({field(name)} AS TIMESTAMP) AT TIME ZONE 'UTC')"


def period(column: str, unit: str) -> str:
    """Return SQL that truncates a timestamp to the UTC day or hour."""
    return f"(date_trunc('{unit}', {column} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


def path_parts(path_expr: str) -> str:
    """Return the select expressions for the columns derived from a file path."""
    extension = f"string_split({path_expr}, '.')[-1]"
    return f"""string_split({path_expr}, '/')[-1] AS doc_name,
        {extension} IN ('doc', 'DOC', 'docx', 'DOCX') AS is_word,
        CASE WHEN contains(lower({extension}), 'aspx') THEN 'aspx' ELSE lower({extension}) END AS file_format,
        {own_term(path_expr)} AS record_term"""


def response_ctes(table: str) -> str:
    """Build CTEs that validate ``responses``, filter them to ``valid_pages`` and unnest their ``records``."""
    return f"""
parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS js FROM {table}),
responses AS (
    SELECT *, coalesce(json_type(js) = 'OBJECT' AND json_type(js, '$.value') = 'ARRAY', false) AS valid,
        json_extract_string(js, '$."odata.nextLink"') AS next_link,
        json_extract_string(js, '$."odata.metadata"') AS metadata_url
    FROM parsed),
valid_pages AS (
    SELECT *, json_array_length(js, '$.value')::INT AS n_records,
        coalesce(replace(next_link, '?$skiptoken=', '_'), 'last_json') AS page_name,
        substr(next_link, nullif(instr(next_link, 'skiptoken='), 0) + 10) AS next_token,
        substr(metadata_url, nullif(instr(metadata_url, '$metadata#'), 0) + 10) AS feed_name
    FROM responses WHERE valid),
items AS (
    SELECT response_id, range_id, source, received_at, feed_name, unnest(list) AS record,
        (generate_subscripts(list, 1) - 1)::INT AS pos
    FROM (SELECT *, json_extract(js, '$.value[*]') AS list FROM valid_pages)),
records AS (
    SELECT *, {try_cast_integer(field("Id"))} AS record_id, {field("FilePath")} AS file_path, {field("Title")} AS title,
        {time("Updated")} AS updated_at, {path_parts(field("FilePath"))}
    FROM items),
current_records AS (
    SELECT * FROM records WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, record_id
        ORDER BY updated_at DESC NULLS LAST, received_at DESC, response_id DESC, pos DESC) = 1)"""


def walk_cte(start_query: str) -> str:
    """Build the recursive ``walk`` CTE that follows pagination from ``start_query`` (``range_id``, ``token``)."""
    return f"""
links AS (
    SELECT range_id, skip_token, next_token, source, response_id, n_records, page_name FROM valid_pages
    QUALIFY row_number() OVER (PARTITION BY range_id, skip_token ORDER BY received_at DESC, response_id DESC) = 1),
walk AS (
    SELECT l.*, 0 AS page_no, 0::BIGINT AS records_before, [l.response_id] AS seen
    FROM links l JOIN ({start_query}) s ON l.range_id = s.range_id AND l.skip_token IS NOT DISTINCT FROM s.token
    UNION ALL
    SELECT l.*, w.page_no + 1, w.records_before + w.n_records, list_append(w.seen, l.response_id)
    FROM walk w JOIN links l ON l.range_id = w.range_id AND l.skip_token = w.next_token
    WHERE NOT list_contains(w.seen, l.response_id))"""


FEED = response_ctes("feed_responses")
METADATA_CTE = response_ctes("metadata_responses")
ALL_RESPONSES_CTE = response_ctes(
    "(SELECT * FROM feed_responses UNION ALL SELECT * FROM metadata_responses)"
)
WALK_CTE = walk_cte("SELECT DISTINCT range_id, NULL::VARCHAR AS token FROM responses")

DOCUMENT_FEEDS = "(SELECT source FROM feeds WHERE feed_type = 'document')"
QUARANTINED_NAMES = "(SELECT doc_name FROM quarantine WHERE doc_name IS NOT NULL)"
RECORD_COLUMNS = "record_id, owner_id, kind, title, file_path, updated_at"
ARCHIVE_ORDER_DESC = "archived_at DESC, page_id DESC, pos DESC"
LOGGED_PATH = (
    "json_extract_string(CASE WHEN json_valid(doc) THEN doc END, '$.FilePath')"
)

# These predicates expect the outer table to be aliased as d.
IS_DONE = """EXISTS (
    SELECT 1 FROM text_files t WHERE t.source = d.source AND replace(t.file_name, '.txt', '') = d.doc_name)"""
HAS_TEXT = "EXISTS (SELECT 1 FROM text_files t WHERE t.source = d.source AND t.file_name = d.doc_name || '.txt')"

DECISION = f"""CASE WHEN d.file_path IS NULL THEN 'no_path'
    WHEN {IS_DONE} THEN 'already_downloaded'
    WHEN NOT d.is_word THEN 'unsupported_format'
    WHEN d.doc_name IN {QUARANTINED_NAMES} THEN 'corrupted'
    ELSE 'fetch' END"""

LISTED_CTE = f"""
listed AS (
    SELECT *, coalesce(arg_min(record_term, pos) OVER (PARTITION BY source, page_id), -1) AS term
    FROM (SELECT *, {path_parts("file_path")} FROM manifest))"""

LOGGED_CTE = "logged AS (SELECT *, string_split(file_path, '/')[-1] AS doc_name FROM download_log)"

MEASURED_CTE = f"""
measured AS (
    SELECT *, octet_length(content) AS n_bytes, coalesce(len(regexp_extract_all(text, '{WORD}')), 0) AS n_words
    FROM (SELECT *, try(decode(content)) AS text FROM text_files))"""

VOLUME_AGGREGATES = "count(*) AS n_files, sum(n_bytes)::BIGINT AS n_bytes, sum(n_words)::BIGINT AS n_words"


def format_counts(source_col: str) -> str:
    """Return SQL that counts distinct records per feed, term and format. ``source_col`` identifies the feed."""
    return f"""
    WITH {FEED},
    labelled AS (
        SELECT *, coalesce(arg_min(record_term, pos) OVER (PARTITION BY response_id), -1) AS term FROM records),
    unique_records AS (
        SELECT DISTINCT {source_col} AS source, term, file_format,
            list_sort(list_filter(list_zip(json_keys(record), json_extract_string(record, '$.*')),
                lambda entry: entry[2] IS NOT NULL))
        FROM labelled WHERE file_path IS NOT NULL AND {source_col} IN {DOCUMENT_FEEDS})
    SELECT source, term, file_format, count(*) AS n_files FROM unique_records GROUP BY ALL"""
