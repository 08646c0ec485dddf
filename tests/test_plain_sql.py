"""Tests that each query with a SQL equivalent matches it in column names, types and rows."""

import pytest

from stakefile.plain_sql import get_plain_sql
from stakefile.queries import QUERIES
from tests.support.parallel import in_parallel, on_both_warehouses
from tests.support.tables import assert_matches_sql

SKEW_HANDLING_QUERIES = [
    "linked_players",
    "player_balances_legacy",
    "player_phone_history",
    "stream_account_balances",
    "stream_games_played",
    "stream_registrations",
]
# Queries that return one row per report or day, even when the input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "filing_calendar": 364,
}


@on_both_warehouses
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_plain_sql(query)]
)
@in_parallel
def test_query_matches_plain_sql(spark, data_dirs, name, kind):
    query = QUERIES[name]
    assert_matches_sql(
        query(spark, data_dirs[kind]), data_dirs[kind], get_plain_sql(query)
    )


@pytest.mark.usefixtures("tiny_groups")
@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
@in_parallel
def test_skew_handling_does_not_change_results(spark, odd_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_dir), odd_dir, get_plain_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", QUERIES)
@in_parallel
def test_query_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if sql := get_plain_sql(QUERIES[name]):
        assert_matches_sql(result_df, empty_dir, sql)
    else:
        assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
