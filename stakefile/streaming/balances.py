"""Streaming job that tracks each account's running balance and minimum balance.

Spark's per-key state would process all rows of the shop terminals' account, a hot key, sequentially
in one task. State is therefore stored in a table, which each batch updates with batch aggregations.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakefile.functions.sql import TOTAL_TYPE, to_aliased_columns, net_amount
from stakefile.operators.grouping import union_all
from stakefile.operators.joins import bloom_filter_rows
from stakefile.operators.running import (
    RunningAggregate,
    assign_large_group_blocks,
    with_running_aggregates,
)
from stakefile.operators.skew import find_large_groups
from stakefile.reports.activity import ACCOUNT_KEYS
from stakefile.runtime import cached
from stakefile.streaming.job import StreamJob

# State is hash-partitioned by account into this many buckets. Do not change it for an existing job.
_NUM_BUCKETS = 32
_BUCKET_SQL = f"int(pmod(xxhash64({', '.join(ACCOUNT_KEYS)}), {_NUM_BUCKETS}))"


class AccountBalances(StreamJob):
    """Append the new state of each updated account, and periodically compact older states away.

    The next batch may contain more rows with an account's latest load time, so the balance at that
    time is not final. The stored minimum and first negative timestamp cover earlier load times only.
    """

    sources = ("cashier",)

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 20) -> None:
        super().__init__(spark, root)
        self.compact_every = compact_every
        self.changes = self.table(
            "changes",
            f"profile_id bigint, payment_method string, row_cnt bigint, balance_amt {TOTAL_TYPE},"
            f" loaded_at timestamp_ntz, settled_low {TOTAL_TYPE}, settled_negative_at timestamp_ntz,"
            " bucket int",
            ["bucket"],
        )

    def transform(self, cashier: DataFrame) -> DataFrame:
        change_sql = f"IF(summary_date IS NULL, 0, {net_amount('deposit_amt', 'withdrawal_amt')})"
        return cashier.select(
            *ACCOUNT_KEYS,
            "loaded_at",
            *to_aliased_columns(row_cnt="1L", change_amt=change_sql, is_new="true"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            affected_buckets = [
                bucket
                for (bucket,) in batch_df.selectExpr(_BUCKET_SQL).distinct().collect()
            ]
            pruned_df = self.changes.read().filter(
                F.col("bucket").isin(affected_buckets)
            )
            state_df = _compute_next_state(
                _latest(bloom_filter_rows(pruned_df, batch_df, *ACCOUNT_KEYS)), batch_df
            )
            self.changes.append(
                state_df.selectExpr("*", f"{_BUCKET_SQL} AS bucket"), batch_id=batch_id
            )
        if (batch_id + 1) % self.compact_every == 0:
            self.changes.replace(_latest(self.changes.read()))

    def result(self) -> DataFrame:
        return _latest(self.changes.read()).selectExpr(
            *ACCOUNT_KEYS,
            "row_cnt",
            "balance_amt",
            "least(settled_low, balance_amt) AS lowest_balance_amt",
            "coalesce(settled_negative_at, IF(balance_amt < 0, loaded_at, NULL))"
            " AS first_negative_at",
        )


def _latest(changes_df: DataFrame) -> DataFrame:
    row_number_sql = "row_number() OVER (PARTITION BY profile_id, payment_method ORDER BY row_cnt DESC)"
    return (
        changes_df.selectExpr("*", f"{row_number_sql} AS place")
        .filter("place = 1")
        .drop("place")
    )


def _compute_next_state(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Compute the next state of the batch's accounts, using stored balances as the first change."""
    changes_df = union_all(
        state_df.withColumnRenamed("balance_amt", "change_amt"), batch_df
    )
    running_df = with_running_aggregates(
        assign_large_group_blocks(
            changes_df,
            find_large_groups(batch_df, ACCOUNT_KEYS),
            [*ACCOUNT_KEYS, "loaded_at"],
        ),
        ACCOUNT_KEYS,
        ["loaded_at"],
        previous_amt=RunningAggregate("sum", "change_amt", include_own_row=False),
        previous_at=RunningAggregate("max", "loaded_at", include_own_row=False),
    ).selectExpr("*", "IF(previous_at < loaded_at, previous_amt, NULL) AS settled_amt")
    negative_at_sql = "IF(settled_amt < 0, previous_at, NULL)"
    next_state_df = running_df.groupBy(*ACCOUNT_KEYS).agg(
        *to_aliased_columns(
            is_new="bool_or(is_new)",
            row_cnt="sum(row_cnt)",
            balance_amt="sum(change_amt)",
            loaded_at="max(loaded_at)",
            settled_low="min(least(settled_low, settled_amt))",
            settled_negative_at=f"min(least(settled_negative_at, {negative_at_sql}))",
        )
    )
    return next_state_df.filter("is_new")
