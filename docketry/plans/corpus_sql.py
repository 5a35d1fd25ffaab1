"""DuckDB SQL equivalents of the end-to-end job results."""

from docketry.plans.shared_sql import (
    MEASURED_CTE,
    METADATA_CTE,
    WALK_CTE,
    format_counts,
)

METADATA_ARCHIVE = f"""
WITH RECURSIVE {METADATA_CTE}, {WALK_CTE}
SELECT range_id, page_name, source, response_id, n_records FROM walk
QUALIFY row_number() OVER (PARTITION BY range_id, page_name ORDER BY page_no DESC) = 1
"""

FORMAT_REPORT = f"""
SELECT *, row_number() OVER (PARTITION BY source ORDER BY term, file_format) - 1 AS row_index
FROM ({format_counts("feed_name")})
"""

VOLUME_REPORT = f"""
WITH {MEASURED_CTE}
SELECT source, count(file_name) AS n_files, coalesce(sum(n_bytes), 0)::BIGINT AS n_bytes,
    round_even(coalesce(sum(n_bytes), 0) / 1048576, 0)::DOUBLE AS volume_mb,
    coalesce(sum(n_words), 0)::BIGINT AS n_words, count(file_name) - count(text) AS n_unreadable
FROM feeds LEFT JOIN measured USING (source) WHERE feed_type = 'document' GROUP BY source
"""
