"""Helpers for testing with small synthetic corpora."""

import random

import duckdb
from pyspark.sql.functions import create_map, lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row key variant size count copies copy_no score label kept weight anchor start stratum found _route a.b".split()


def generate_text(seed, n_words, vocab_size=5000):
    """Generate random sentences of synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocab_size)}" + "." * (rng.random() < 0.1)
        for _ in range(n_words)
    )


def edited(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from texts (using their index as ID) or ``(doc_id, text[, source])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    full_rows = [
        (row[0], row[1], None, row[2] if len(row) > 2 else "web") for row in rows
    ]
    return create_df(spark, DOCUMENT_SCHEMA, full_rows).repartition(partitions)


def with_conflicting_columns(df):
    """Add columns with collision-prone names to ``df``, plus a map column, which Spark cannot compare."""
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("m"))


def collect_by_id(df):
    """Collect ``df`` into a dict keyed by the ID in its first column, asserting that IDs are unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def assert_agrees_with_sql(result_df, sql, data_dir, tables=("documents", "pages")):
    """Run ``sql`` in DuckDB and assert that ``result_df`` matches on the columns the query returns."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    sort_keys = [(name, "ascending") for name in expected.column_names[:2]]
    assert (
        result_df.select(*expected.column_names)
        .toArrow()
        .sort_by(sort_keys)
        .to_pylist()
        == expected.sort_by(sort_keys).to_pylist()
    )
