"""Tables derived from the cashier ledger: a validated copy and an incremental balance snapshot."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stakefile.functions.sql import (
    TOTAL_TYPE,
    local_time_literal,
    to_aliased_columns,
    net_amount,
    sum_amount,
)
from stakefile.loads.progress import Watermark, get_next_run_no
from stakefile.operators.grouping import union_all
from stakefile.operators.running import (
    RunningAggregate,
    assign_large_group_blocks,
    with_running_aggregates,
)
from stakefile.operators.skew import find_large_groups
from stakefile.reports.activity import ACCOUNT_KEYS
from stakefile.runtime import gather_results, checkpoint_to_storage
from stakefile.sinks.tables import Table
from stakefile.sources.warehouse import get_schema_ddl


def with_validation_status(cashier: DataFrame) -> DataFrame:
    """Add a `status` column: missing_key, no_amount, duplicate or accepted.

    Rows that differ only in load time are duplicates; one with the earliest load time is accepted.
    """
    dedup_keys = [column for column in cashier.columns if column != "loaded_at"]
    with_blocks = assign_large_group_blocks(
        cashier, find_large_groups(cashier, dedup_keys), [*dedup_keys, "loaded_at"]
    )
    return with_running_aggregates(
        with_blocks, dedup_keys, ["loaded_at"], copy_no=RunningAggregate("sum", "1")
    ).selectExpr(
        *cashier.columns,
        """CASE WHEN summary_date IS NULL OR profile_id IS NULL THEN 'missing_key'
                WHEN deposit_amt IS NULL AND withdrawal_amt IS NULL THEN 'no_amount'
                WHEN copy_no > 1 THEN 'duplicate'
                ELSE 'accepted' END AS status""",
    )


class ValidatedCashier:
    """Accepted and quarantine tables under `root` that together hold each ledger row exactly once."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = get_schema_ddl("cashier")
        self.accepted = Table(spark, f"{root}/accepted", schema, ["summary_date"])
        self.quarantine = Table(spark, f"{root}/quarantine", f"{schema}, status string")

    def load(self, cashier: DataFrame) -> None:
        validated = checkpoint_to_storage(with_validation_status(cashier))
        gather_results(
            cashier.sparkSession,
            partial(self.accepted.replace, validated.filter("status = 'accepted'")),
            partial(self.quarantine.replace, validated.filter("status != 'accepted'")),
        )

    def read(self) -> DataFrame:
        accepted = self.accepted.read().selectExpr("*", "'accepted' AS status")
        return union_all(accepted, self.quarantine.read())


class BalanceSnapshot:
    """Per-account balances, updated incrementally from newly loaded rows.

    `open_cnt` and `open_amt` total an account's rows at an open watermark, which a run may reread.
    """

    source = "cashier"
    SCHEMA = f"""
        run_no int, profile_id bigint, payment_method string, change_kind string,
        change_amt {TOTAL_TYPE}, balance_amt {TOTAL_TYPE}, last_summary_date date,
        open_cnt bigint, open_amt {TOTAL_TYPE}
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, self.SCHEMA)

    def update(
        self,
        cashier: DataFrame,
        run_no: int | None = None,
        through: datetime | None = None,
    ) -> None:
        """Apply the rows loaded since the last run, up to `through` (default: the latest load time).

        The watermark is committed with the balances, and repeating a committed run is a no-op.
        """
        run_no = run_no or get_next_run_no(self.table)
        if run_no < get_next_run_no(self.table):
            return
        watermark = Watermark.of(self.table)
        start_watermark = watermark.closed_if_complete(cashier)
        new_watermark = watermark.advanced(cashier, through)
        batch = start_watermark.rows_up_to(new_watermark, cashier).filter(
            "summary_date IS NOT NULL"
        )
        net_amt = net_amount("deposit_amt", "withdrawal_amt")

        # Avoid double-counting rows that are reread at an open watermark.
        seen_cnt, seen_amt = (
            ("sum(open_cnt)", sum_amount("open_amt"))
            if start_watermark.open_cnt
            else ("0", "0")
        )
        delta = f"{sum_amount(net_amt)} - {seen_amt}"
        is_open = f"loaded_at = {local_time_literal(new_watermark.time)}"
        open_aggs = {
            "open_cnt": f"count_if({is_open})",
            "open_amt": sum_amount(net_amt, is_open),
        }
        if new_watermark == watermark and not start_watermark.open_cnt:
            open_aggs = {column: f"sum({column})" for column in open_aggs}
        merged = (
            union_all(self.table.read(), batch)
            .groupBy(*ACCOUNT_KEYS)
            .agg(
                *to_aliased_columns(
                    run_no=str(run_no),
                    change_kind=f"""CASE
                        WHEN count(summary_date) = coalesce({seen_cnt}, 0) THEN 'keep'
                        WHEN count(balance_amt) = 0 THEN 'insert'
                        ELSE 'update' END""",
                    change_amt=delta,
                    balance_amt=f"{sum_amount('balance_amt')} + {delta}",
                    last_summary_date="max(coalesce(summary_date, last_summary_date))",
                    **open_aggs,
                )
            )
        )
        self.table.replace(merged, run_no=run_no, **new_watermark.progress)

    def read(self, run_no: int | None = None) -> DataFrame:
        """Return the balances as of `run_no` (default: the latest run)."""
        snapshot = self.table.read(run_no=run_no) if run_no else self.table.read()
        return snapshot.drop("open_cnt", "open_amt")
