"""Run SQL queries against a directory of Parquet tables."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stakefile.defaults import REPORT_DAYS
from stakefile.sources.sql_text import run_sql
from stakefile.sources.warehouse import Warehouse

DAILY_CASH_FLOW_SQL = """
    WITH flow AS (
        SELECT summary_date AS report_date,
               payment_method,
               count(DISTINCT profile_id) AS player_cnt,
               coalesce(sum(deposit_amt), 0) AS deposit_amt,
               coalesce(sum(withdrawal_amt), 0) AS withdrawal_amt
        FROM cashier
        WHERE summary_date BETWEEN :first_day AND :last_day
        GROUP BY summary_date, payment_method
    )
    SELECT *, CAST(deposit_amt - withdrawal_amt AS decimal(28,2)) AS net_amt FROM flow
"""


def sql_query_source(
    spark: SparkSession,
    data_dir: str,
    text: str = DAILY_CASH_FLOW_SQL,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query with named parameters. Defaults to daily cash flow by payment method."""
    date_params = {"first_day": REPORT_DAYS.first, "last_day": REPORT_DAYS.last}
    return run_sql(
        Warehouse.from_parquet(spark, data_dir),
        text,
        {**date_params, **(parameters or {})},
    )
