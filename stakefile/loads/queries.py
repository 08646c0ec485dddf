"""Entry points that run the loads on a directory of Parquet tables.

Each writes its table under `root`, which defaults to a new path in the session's shared directory.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from stakefile.defaults import RUN_TIME
from stakefile.functions.sql import local_time_literal
from stakefile.loads import phones
from stakefile.loads.cashier import BalanceSnapshot, ValidatedCashier
from stakefile.loads.casino import LatestCasinoKpi, StoredCasinoSummary
from stakefile.operators.grouping import union_all
from stakefile.runtime import new_output_path
from stakefile.sinks.tables import Table
from stakefile.sources.warehouse import read_table

MONTH_STARTS = (datetime(2024, 1, 1), datetime(2024, 2, 1))
INCREMENTAL_RUN_TIMES = (RUN_TIME - timedelta(days=1), RUN_TIME)


def cashier_validated_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the ledger into accepted and quarantine tables, and return every row with its status."""
    tables = ValidatedCashier(spark, root or new_output_path(spark, "cashier"))
    tables.load(read_table(spark, data_dir, "cashier"))
    return tables.read()


def casino_kpi_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    batch_starts: Sequence[datetime] = MONTH_STARTS,
) -> DataFrame:
    """Upsert casino rows in batches into a current-state table, and return that table."""
    casino_kpi = read_table(spark, data_dir, "casino_kpi")
    target = LatestCasinoKpi(spark, root or new_output_path(spark, "current-casino"))
    for start, end in pairwise([datetime.min, *batch_starts, None]):
        batch = casino_kpi.filter(f"loaded_at >= {local_time_literal(start)}")
        target.merge(
            batch.filter(f"loaded_at < {local_time_literal(end)}") if end else batch
        )
    return target.table.read()


def incremental_balance_snapshot(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_times: Sequence[datetime] = INCREMENTAL_RUN_TIMES,
) -> DataFrame:
    """Update balances through each run time, then the latest row; return every run's snapshot."""
    cashier = read_table(spark, data_dir, "cashier")
    snapshot = BalanceSnapshot(spark, root or new_output_path(spark, "balances"))
    run_snapshots = []
    for run_no, through in enumerate([*run_times, None], start=1):
        snapshot.update(cashier, run_no, through)
        run_snapshots.append(snapshot.read(run_no))
    return union_all(*run_snapshots)


def incremental_casino_summary(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first_run: datetime = RUN_TIME,
) -> DataFrame:
    """Write the game summary as of `first_run`, refresh it with all later rows, and return it."""
    casino_kpi = read_table(spark, data_dir, "casino_kpi")
    summary = StoredCasinoSummary(
        spark, root or new_output_path(spark, "casino-summary")
    )
    summary.update(casino_kpi, run_no=1, through=first_run)
    summary.update(casino_kpi, run_no=2)
    return summary.read()


def player_phone_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return each player's phone number history."""
    history = Table(
        spark, root or new_output_path(spark, "phone-history"), phones.SCHEMA
    )
    history.replace(
        phones.build_phone_history(read_table(spark, data_dir, "player_profile"))
    )
    return history.read()
