"""Tests for schema validation, SQL parameter binding, concurrent queries and settings validation."""

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from stakefile.settings import Days, Profile
from stakefile.sources.queries import sql_query_source
from stakefile.sources.sql_text import run_sql
from stakefile.sources.warehouse import (
    SchemaError,
    Warehouse,
    enforce_schema,
    read_table,
)
from tests.support.tables import fetch_sql_rows


def test_schema_error_lists_missing_and_mistyped_columns(spark, odd_dir):
    bets_df = read_table(spark, odd_dir, "bet").selectExpr(
        "string(bet_id) AS bet_id", "loaded_at"
    )
    with pytest.raises(
        SchemaError, match="bet_id is string, not bigint; created is missing"
    ):
        enforce_schema(bets_df, "bet")


def test_parameter_binding_prevents_sql_injection(spark, odd_dir):
    def count_cashier_rows(method):
        sql = "SELECT count(*) FROM cashier WHERE payment_method = :method"
        return sql_query_source(spark, odd_dir, sql, {"method": method}).collect()

    assert count_cashier_rows("x' OR '1' = '1") == [(0,)]
    assert count_cashier_rows("Reel") == fetch_sql_rows(
        odd_dir, "SELECT sum(payment_method = 'Reel') FROM cashier"
    )


def test_concurrent_queries_each_read_their_own_warehouse(spark):
    def count_visible_rows(row_cnt):
        warehouse = Warehouse(spark, lambda table: spark.range(row_cnt))
        return len(run_sql(warehouse, "SELECT * FROM cashier").collect())

    with ThreadPoolExecutor(8) as pool:
        assert list(pool.map(count_visible_rows, range(16))) == list(range(16))


def test_settings_reject_invalid_values():
    with pytest.raises(ValueError, match="currency"):
        Profile(currency="shillings")
    with pytest.raises(ValueError, match="before the first day"):
        Days(date(2024, 1, 2), date(2024, 1, 1))
