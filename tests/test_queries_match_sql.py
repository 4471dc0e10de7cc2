"""Tests comparing each deterministic query with the DuckDB reference SQL of the same name."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from orderstrata.catalog import discover_queries
from tests.support import assert_matches_sql


def get_queries_with_sql():
    for name, query in discover_queries().items():
        sql_module = query.__module__.replace(".queries", ".sql")
        sql = find_spec(sql_module) and getattr(
            import_module(sql_module), name.upper(), None
        )
        if sql:
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(get_queries_with_sql()))
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
