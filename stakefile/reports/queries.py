"""Report queries that return metrics, records and IDs from a directory of Parquet tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stakefile.defaults import (
    PERIOD_RUN_TIME,
    PROFILE,
    REPORT_DAY,
    REPORT_DAYS,
    RUN_TIME,
)
from stakefile.operators.grouping import union_all
from stakefile.reports import activity, casino, fixed_odds, players
from stakefile.reports.movements import unpivot_movements
from stakefile.settings import Days, Profile
from stakefile.sources.warehouse import (
    WAREHOUSE_SCHEMAS,
    Warehouse,
    read_table,
    read_tables,
)


def casino_game_summary(
    spark: SparkSession, data_dir: str, days: Days | None = None
) -> DataFrame:
    """Aggregate players, plays, stakes, wins, tax, refunds and revenue by day and casino game."""
    return casino.summary(read_table(spark, data_dir, "casino_kpi"), days)


def fixed_odds_summary(
    spark: SparkSession, data_dir: str, days: Days | None = None
) -> DataFrame:
    """Return daily sportsbook cash and bonus totals, with the number of games bet on."""
    return fixed_odds.summary(
        *read_tables(spark, data_dir, "sports_kpi", "bet", "bet_slip"), days
    )


def join_bet_slips(
    spark: SparkSession, data_dir: str, days: Days | None = None
) -> DataFrame:
    """Return the daily bet, slip and game counts underlying the games-played metric."""
    return fixed_odds.count_bets_and_slips(
        *read_tables(spark, data_dir, "bet", "bet_slip"), days
    )


def player_balances(
    spark: SparkSession, data_dir: str, days: Days = REPORT_DAYS
) -> DataFrame:
    """Return the opening balance, payments and closing balance per account and day."""
    return activity.compute_balances(
        *read_tables(spark, data_dir, "cashier", "player_dim"), days
    )


def player_balances_legacy(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return one day's balances as calculated in legacy filings."""
    cashier, player_dim = read_tables(spark, data_dir, "cashier", "player_dim")
    return activity.legacy_balances(cashier, player_dim, Days.single(day))


def game_movements(
    spark: SparkSession, data_dir: str, profile: Profile = PROFILE
) -> DataFrame:
    """Unpivot casino and sportsbook totals into a single ledger of money movements by type."""
    casino_kpi, sports_kpi = read_tables(spark, data_dir, "casino_kpi", "sports_kpi")
    casino_cols = ["report_date", f"'{casino.CATEGORY}' AS game_category", "game_name"]
    sports_cols = ["report_date", f"'{fixed_odds.CATEGORY}' AS game_category"]
    return union_all(
        unpivot_movements(
            casino.compute_totals(casino_kpi), casino_cols, casino.MOVEMENTS, profile
        ),
        unpivot_movements(
            fixed_odds.totals(sports_kpi), sports_cols, fixed_odds.MOVEMENTS, profile
        ),
    )


def player_movements(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    profile: Profile = PROFILE,
) -> DataFrame:
    """Return a deposit row and a withdrawal row per account, with opening and closing balances."""
    accounts = activity.compute_day_balances(
        read_table(spark, data_dir, "cashier"), day
    )
    return unpivot_movements(accounts, ["*"], activity.MOVEMENTS, profile).selectExpr(
        "report_date",
        *activity.ACCOUNT_KEYS,
        "trans_type",
        "trans_class",
        "funds_type",
        "trans_amt",
        "opening_balance",
        "closing_balance",
        "currency_code",
    )


def player_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per player, using the first non-null value of each field."""
    return players.build_master_records(
        *read_tables(spark, data_dir, "player_dim", "player_profile")
    )


def account_method_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account with a list of all its player's payment methods."""
    return players.build_payment_method_lists(read_table(spark, data_dir, "cashier"))


def casino_xml(
    spark: SparkSession, data_dir: str, profile: Profile = PROFILE
) -> DataFrame:
    """Render each casino game's daily totals as a standalone XML record."""
    totals = casino.compute_totals(read_table(spark, data_dir, "casino_kpi"))
    return totals.withColumn("xml", casino.record(profile, RUN_TIME).text)


def fixed_odds_xml(
    spark: SparkSession, data_dir: str, profile: Profile = PROFILE
) -> DataFrame:
    """Render each day's sportsbook totals as a standalone XML record."""
    totals = fixed_odds.totals(read_table(spark, data_dir, "sports_kpi"))
    return totals.withColumn("xml", fixed_odds.record(profile, RUN_TIME).text)


def player_activity_xml(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    profile: Profile = PROFILE,
) -> DataFrame:
    """Render each account's activity on `day` as a standalone XML record."""
    accounts = activity.compute_day_balances(
        read_table(spark, data_dir, "cashier"), day
    )
    xml = activity.record(profile, RUN_TIME).text.alias("xml")
    return accounts.select(*activity.ACCOUNT_KEYS, *activity.BALANCE_COLUMNS, xml)
