"""Test that corpus queries expressible in SQL match their plain SQL equivalents."""

import pytest

from stakefile.llm import queries
from stakefile.plain_sql import get_plain_sql
from tests.support.tables import assert_matches_sql


@pytest.mark.parametrize("query", [queries.exact_copies, queries.url_verdicts])
def test_query_matches_plain_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, get_plain_sql(query))
