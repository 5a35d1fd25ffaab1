"""DuckDB SQL equivalents of the approximate queries that produce exact results."""

APPROX_HEAVY_OWNERS = """
SELECT source, (row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, owner_id))::INT AS place, owner_id,
    count(*) AS approx_rows, (sum(count(*)) OVER (PARTITION BY source))::BIGINT AS n_rows
FROM manifest WHERE owner_id IS NOT NULL GROUP BY source, owner_id QUALIFY place <= 20
"""
