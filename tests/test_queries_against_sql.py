"""Test that every query with an exact result matches its reference SQL statement."""

import pytest

from claimcloak.query_index import discover_queries
from claimcloak.sql import statement_path
from tests.support import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if statement_path(query).exists()
]
ORDERED_QUERIES = {
    "sort_by_volume",
    "sort_by_id",
    "rank_by_volume",
    "token_crosswalk",
    "preview_rows",
    "top_tokenized",
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        spark, QUERIES[name], sample_dir, ordered=name in ORDERED_QUERIES
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_shuffle_joins(spark, awkward_dir, name):
    assert_matches_sql(
        spark, QUERIES[name], awkward_dir, ordered=name in ORDERED_QUERIES
    )
