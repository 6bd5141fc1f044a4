"""Check corpus queries that are expressible in SQL against their reference SQL."""

import pytest

from clickodds.llm import queries, sql
from tests.support import assert_same_table, data_dir, run_sql

SQL_BY_QUERY = {
    queries.deduplicated_passages: sql.DEDUPLICATED_PASSAGES_SQL,
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION_SQL,
    queries.near_duplicates: sql.NEAR_DUPLICATES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query):
    input_dir = data_dir("sf0.01")
    expected = run_sql(SQL_BY_QUERY[query], input_dir, ("documents", "benchmark"))
    assert_same_table(query(spark, input_dir).toArrow(), expected)
