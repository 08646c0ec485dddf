"""Tests for the report business rules on small, hand-computed cases."""

from datetime import datetime, timedelta

from stakefile.defaults import REPORT_DAY, RUN_TIME
from stakefile.reports import queries
from stakefile.reports.activity import BALANCE_COLUMNS
from stakefile.settings import Days
from tests.support.tables import assert_same_rows, write_tables

DAY = Days.single(REPORT_DAY)

# Each case is (ledger, correct balances, legacy balances). Ledger entries are (days after the report
# day, deposit, withdrawal). Balances are (opening balance, deposits, withdrawals, closing balance).
ACCOUNT_CASES = {
    "ordinary": ([(-1, 100, 30), (0, 50, 20)], (70, 50, 20, 100), (70, 50, 20, 100)),
    "never withdrew": (
        [(-1, 100, None), (0, 50, None)],
        (100, 50, 0, 150),
        (0, 50, 0, 0),
    ),
    "first withdrawal": (
        [(-1, 100, None), (0, None, 40)],
        (100, 0, 40, 60),
        (0, 0, 40, 60),
    ),
    "dormant": ([(-50, 80, 10)], (70, 0, 0, 70), (70, 0, 0, 70)),
    "first used later": ([(1, 10, 0)], (0, 0, 0, 0), (0, 0, 0, 0)),
    "withdrew winnings": ([(0, 10, 25)], (0, 10, 25, -15), (0, 10, 25, -15)),
}


def test_single_day_multi_day_and_legacy_balances(spark, tmp_path):
    cashier = [
        (REPORT_DAY + timedelta(day_offset), 1, case, deposit, withdrawal, RUN_TIME)
        for case, (ledger, *_) in ACCOUNT_CASES.items()
        for day_offset, deposit, withdrawal in ledger
    ]
    data_dir = write_tables(tmp_path, cashier=cashier)

    def collect_balances(balances_df):
        report_day_df = balances_df.filter(DAY.cover("report_date")).select(
            "payment_method", *BALANCE_COLUMNS
        )
        return {row[0]: row[1:] for row in report_day_df.collect()}

    expected_balances = {
        case: expected for case, (_, expected, _) in ACCOUNT_CASES.items()
    }
    expected_legacy = {
        case: expected for case, (_, _, expected) in ACCOUNT_CASES.items()
    }
    assert (
        collect_balances(queries.player_balances(spark, data_dir, DAY))
        == expected_balances
    )
    assert (
        collect_balances(queries.player_balances(spark, data_dir)) == expected_balances
    )
    assert (
        collect_balances(queries.player_balances_legacy(spark, data_dir))
        == expected_legacy
    )


def test_games_are_counted_per_slip_only_on_days_with_kpis(spark, tmp_path):
    next_day = REPORT_DAY + timedelta(1)
    noon = datetime(2024, 1, 15, 12)
    data_dir = write_tables(
        tmp_path,
        sports_kpi=[
            {"summary_date": day, "loaded_at": RUN_TIME}
            for day in (REPORT_DAY, next_day)
        ],
        bet=[
            (1, noon, RUN_TIME),
            (2, noon, RUN_TIME),
            (3, noon - timedelta(1), RUN_TIME),
        ],
        bet_slip=[(1, 3, RUN_TIME), (1, 3, RUN_TIME), (3, 9, RUN_TIME)],
    )
    games_df = queries.fixed_odds_summary(spark, data_dir).select(
        "report_date", "games_played_cnt"
    )
    assert_same_rows(games_df.collect(), [(REPORT_DAY, 6), (next_day, None)])
