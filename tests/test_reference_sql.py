"""Every query that has reference SQL matches it on the landed tables."""

import os

import pytest

from oracle_compare import compare_query, duck_connection
from palmwise import jobs
from palmwise.oracles import oracle_queries

QUERIES = sorted(oracle_queries())


@pytest.fixture(scope="module")
def connections():
    root = os.environ["TEST_DATA_DIR"].rstrip("/")
    return {name: (f"{root}/{name}", duck_connection(f"{root}/{name}")) for name in ("sf0.01", "odd")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, connections, name, scale):
    base, con = connections[scale]
    problems = compare_query(spark, con, getattr(jobs, name)(spark, base), oracle_queries()[name])
    assert not problems, problems
