"""Tests that table loads handle repeated, out-of-order and interrupted runs."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from stakefile.defaults import RUN_TIME
from stakefile.loads import queries
from stakefile.loads.cashier import BalanceSnapshot
from stakefile.loads.casino import LatestCasinoKpi, StoredCasinoSummary
from stakefile.plain_sql import get_plain_sql
from stakefile.sinks.tables import Table
from stakefile.sources.warehouse import Warehouse, read_table, get_schema_ddl
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    write_tables,
    get_modification_times,
)


def test_failed_write_preserves_previous_version(spark, root):
    table = Table(spark, root, "id bigint")
    table.replace(spark.range(3), step=1)
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('no')) AS id"), step=2
        )
    with pytest.raises(RuntimeError, match="stored 5 rows"):
        table.replace(spark.range(5), expected_rows=6, step=2)
    reopened = Table(spark, root, "id bigint")
    assert (reopened.read().count(), reopened.progress) == (3, {"step": 1})
    assert len(reopened.unused_folders()) == 2


def test_reader_snapshot_is_isolated_from_later_appends(spark, root):
    table = Table(spark, root, "id bigint")
    table.append(spark.range(2))
    snapshot_df = table.read()
    for _ in range(4):
        table.append(spark.range(1))
    assert (snapshot_df.count(), Table(spark, root, "id bigint").read().count()) == (
        2,
        6,
    )


def test_append_compacts_folders_and_preserves_unexpired_rows(spark, root):
    table = Table(spark, root, "id bigint, part int", ["part"])
    for n in range(18):
        batch_df = create_df(spark, "id bigint, part int", [(n, int(n == 0))])
        table.append(
            batch_df, expired=lambda partition: n >= 7 and partition == "part=1"
        )
    assert_same_rows(table.read().collect(), [(n, 0) for n in range(1, 18)])
    assert len(table.read().inputFiles()) == 4


@pytest.mark.parametrize(
    "load", [queries.cashier_validated_load, queries.player_phone_history]
)
def test_load_is_idempotent(spark, odd_dir, root, load):
    load(spark, odd_dir, root)
    assert_matches_sql(load(spark, odd_dir, root), odd_dir, get_plain_sql(load))


def test_upsert_is_idempotent_and_order_independent(spark, odd_dir, root):
    kpi_df = read_table(spark, odd_dir, "casino_kpi")
    latest_kpi = LatestCasinoKpi(spark, root)
    for parity in (1, 0, 1):
        latest_kpi.merge(kpi_df.filter(f"pmod(hash(loaded_at, ggr), 2) = {parity}"))
    assert_matches_sql(
        latest_kpi.table.read(), odd_dir, get_plain_sql(queries.casino_kpi_upsert)
    )


def test_balances_update_incrementally_from_new_rows_only(spark, odd_dir, root):
    cashier_df, (first_cutoff, second_cutoff) = (
        read_table(spark, odd_dir, "cashier"),
        queries.INCREMENTAL_RUN_TIMES,
    )
    BalanceSnapshot(spark, root).update(cashier_df, 1, first_cutoff)
    for _ in range(2):
        BalanceSnapshot(spark, root).update(cashier_df, 2, second_cutoff)
    snapshot = BalanceSnapshot(spark, root)
    snapshot.update(cashier_df.filter(f"loaded_at > '{second_cutoff}'"), 3)
    expected_sql = (
        f"FROM ({get_plain_sql(queries.incremental_balance_snapshot)}) WHERE run_no = 3"
    )
    assert_matches_sql(snapshot.read(), odd_dir, expected_sql)


@pytest.mark.parametrize("runs_done", [1, 2, 3])
def test_restart_after_any_run_returns_all_three_runs(spark, odd_dir, root, runs_done):
    cashier_df = read_table(spark, odd_dir, "cashier")
    load = queries.incremental_balance_snapshot
    for cutoff in [*queries.INCREMENTAL_RUN_TIMES, None][:runs_done]:
        BalanceSnapshot(spark, root).update(cashier_df, through=cutoff)
    assert_matches_sql(load(spark, odd_dir, root), odd_dir, get_plain_sql(load))


def test_late_arriving_row_with_same_load_time_is_counted_once(spark, root):
    day = date(2024, 1, 15)
    later_load_time = datetime(2024, 2, 1)
    cashier_rows = [(day, 1, "a", 10, None, RUN_TIME), (day, 2, "a", 7, None, RUN_TIME)]
    cashier_rows += [(day, 1, "a", 5, None, RUN_TIME), (day, 1, "a", 1, None, RUN_TIME)]
    cashier_rows += [
        (day, 1, "a", None, 4, later_load_time),
        (day, 2, "a", 2, None, datetime(2024, 3, 1)),
    ]

    def update_snapshot(row_count, purged=0):
        snapshot = BalanceSnapshot(spark, root)
        snapshot.update(
            create_df(spark, get_schema_ddl("cashier"), cashier_rows[purged:row_count])
        )
        return [row[3:6] for row in sorted(snapshot.read().collect())]

    assert update_snapshot(2) == [("insert", 10, 10), ("insert", 7, 7)]
    assert update_snapshot(3) == [("update", 5, 15), ("keep", 0, 7)]
    assert update_snapshot(3) == [("keep", 0, 15), ("keep", 0, 7)]
    assert update_snapshot(5) == [("update", -3, 12), ("keep", 0, 7)]
    assert update_snapshot(6, purged=5) == [("keep", 0, 12), ("update", 2, 9)]


def test_late_arriving_casino_row_with_same_load_time_updates_both_tables(spark, root):
    kpi_rows = [
        (date(2024, 1, 15), n, "Reel", 0, 1, *[Decimal(2)] * 5, RUN_TIME)
        for n in (1, 2)
    ]
    latest_kpi = LatestCasinoKpi(spark, f"{root}/a")
    summary = StoredCasinoSummary(spark, f"{root}/b")
    for row_count in (1, 2, 2):
        for table in (latest_kpi, summary):
            table.update(
                create_df(spark, get_schema_ddl("casino_kpi"), kpi_rows[:row_count])
            )
    assert_same_rows(latest_kpi.table.read().collect(), kpi_rows)
    assert summary.read().select("player_cnt", "stake_amt", "run_no").collect() == [
        (2, 4, 2)
    ]


def test_refresh_overwrites_only_partitions_with_new_rows(spark, tmp_path, root):
    def make_row(day, loaded_at):
        return (date(2024, 1, day), 1, "Reel", 0, 1, *[Decimal(2)] * 5, loaded_at)

    rows = [
        make_row(13, RUN_TIME),
        make_row(14, RUN_TIME),
        make_row(14, datetime(2024, 2, 1)),
    ]
    warehouse = Warehouse.from_parquet(
        spark, write_tables(tmp_path / "data", casino_kpi=rows)
    )
    summary = StoredCasinoSummary(spark, root)
    summary.update(warehouse.as_of(RUN_TIME)["casino_kpi"], run_no=1)
    files_before = set(summary.read().inputFiles())
    summary.update(warehouse["casino_kpi"], run_no=2)

    (unchanged_file,) = files_before & set(summary.read().inputFiles())
    assert "/year=2024/month=1/day=13/" in unchanged_file
    summary_df = summary.read().selectExpr(
        "day(report_date)", "player_cnt", "stake_amt", "run_no"
    )
    assert_same_rows(summary_df.collect(), [(13, 1, 2, 1), (14, 1, 4, 2)])
    mtimes_before = get_modification_times(root)
    summary.update(warehouse["casino_kpi"], run_no=2)
    assert get_modification_times(root) == mtimes_before
