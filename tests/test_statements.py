"""Test that each query with a reference SQL statement returns the same rows as that statement."""

import pytest

from tests.compare import assert_matches_sql
from waitscope.catalog import table_queries
from waitscope.statements import has_statement, statement

QUERIES_WITH_SQL = {
    name: query for name, query in table_queries().items() if has_statement(name)
}


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES_WITH_SQL[name](spark, folder), statement(name), folder)
