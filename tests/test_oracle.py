"""Every query with a DuckDB statement returns the same multiset of rows as
that statement, on the smallest tables and on the tables with odd rows."""

import pytest

from billscope import queries
from billscope.oracle import oracle_queries

from tests.compare import assert_same, duck
from tests.conftest import data_dir

NAMES = sorted(oracle_queries())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    root = data_dir(request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_statement(spark, tables, name):
    root, con = tables
    assert_same(getattr(queries, name)(spark, root), con, oracle_queries()[name])
