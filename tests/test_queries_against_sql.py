"""Check that every query with a SQL equivalent returns exactly the same rows as that SQL."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql

MODULES = (
    "audits",
    "corpus",
    "documents",
    "estimates",
    "feeds",
    "ledgers",
    "listings",
    "streams",
    "texts",
)


def queries_with_sql():
    for name in MODULES:
        plans, statements = import_module(f"docketry.plans.{name}"), vars(
            import_module(f"docketry.plans.{name}_sql")
        )
        for query_name, query in vars(plans).items():
            if (
                getattr(query, "__module__", None) == plans.__name__
                and query_name.upper() in statements
            ):
                yield pytest.param(query, statements[query_name.upper()], id=query_name)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, any_data_dir, query, sql):
    assert_matches_sql(query(spark, any_data_dir), sql, any_data_dir)
