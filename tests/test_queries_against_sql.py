"""Test that every query expressible in SQL returns the same columns, types and rows as its DuckDB reference."""

from importlib import import_module

import pytest

from reelmart.queries.catalog import discover_queries
from tests.support import assert_matches_sql

QUERIES = discover_queries()
REFERENCE_SQL = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}


@pytest.mark.parametrize("name", [name for name in QUERIES if REFERENCE_SQL[name]])
def test_query_matches_reference_sql(spark, tables_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, tables_dir), tables_dir, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_tables, name):
    result_df = QUERIES[name](spark, empty_tables)
    if REFERENCE_SQL[name]:
        assert_matches_sql(result_df, empty_tables, REFERENCE_SQL[name])
    else:
        assert result_df.collect() == []
