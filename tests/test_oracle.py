"""Every query with SQL beside it must return the same rows as that SQL run by DuckDB."""

import os

import pytest

from catalog import QUERIES
from crashscope.plans.oracle import oracle_queries
from oracle_compare import compare

SQL = oracle_queries()
SCALES = ["sf0.01", "odd"]


def test_every_sql_names_a_query():
    assert set(SQL) - set(QUERIES) <= {"stream_year_state_counts"}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(n for n in SQL if n in QUERIES))
def test_query_matches_sql(spark, name, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(source):
        pytest.skip(f"no {scale} tables")
    assert compare(QUERIES[name](spark, source), SQL[name], source) == []
