"""Split queries by whether they have equivalent SQL, and test those without it on empty tables."""

import re

import pytest

from beatledger.catalog import get_all_queries, load_equivalent_sql

QUERIES = get_all_queries()
WITH_SQL = [name for name in QUERIES if load_equivalent_sql(name)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_queries_without_sql_return_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
