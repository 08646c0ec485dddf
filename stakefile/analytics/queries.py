"""Entry points that run the analytics queries on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stakefile.analytics import accounts, games, links, revenue, sketches
from stakefile.analytics.play import read_tables_with_play
from stakefile.defaults import PERIOD, REPORT_DAY
from stakefile.sources.warehouse import read_table


def revenue_and_tax_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up players, stakes, revenue and withheld tax by month and product for the period return."""
    return revenue.compute_revenue_rollup(*read_tables_with_play(spark, data_dir))


def player_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly player statements, including the play and tax the activity report omits."""
    return revenue.build_monthly_statements(
        *read_tables_with_play(spark, data_dir, "cashier")
    )


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each registration cohort."""
    return revenue.compute_registration_cohorts(
        *read_tables_with_play(spark, data_dir, "player_dim")
    )


def player_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's registration date and first and last deposit and play dates."""
    return accounts.compute_player_milestones(
        *read_tables_with_play(spark, data_dir, "player_dim", "cashier")
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, day: date = PERIOD.last, idle_days: int = 30
) -> DataFrame:
    """Find accounts of inactive players that are still reported with a positive balance."""
    return accounts.find_dormant_accounts(
        *read_tables_with_play(spark, data_dir, "cashier"), day, idle_days
    )


def rolling_deposit_peaks(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compute each player's peak rolling deposit total over `days`, for deposit limit checks."""
    return accounts.compute_deposit_peaks(read_table(spark, data_dir, "cashier"), days)


def pass_through_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals that follow deposits with little play, for anti-money-laundering review."""
    return accounts.find_pass_through_withdrawals(
        *read_tables_with_play(spark, data_dir, "cashier")
    )


def audit_sample(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY, size: int = 25
) -> DataFrame:
    """Draw a reproducible audit sample of accounts, stratified by payment method."""
    return accounts.audit_sample(read_table(spark, data_dir, "cashier"), day, size)


def linked_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players who share phone numbers to detect people with multiple accounts."""
    return links.linked_players(read_table(spark, data_dir, "player_profile"))


def game_payout_ratio(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Compute each casino game's payout ratio over a trailing window of `days`."""
    return games.compute_payout_ratios(read_table(spark, data_dir, "casino_kpi"), days)


def top_winners(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Rank the top net winners per casino game and month, with their withheld tax."""
    return games.top_winners(read_table(spark, data_dir, "casino_kpi"), places)


def game_shared_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each casino game's players who also play another game, to measure double counting."""
    return games.count_shared_players(read_table(spark, data_dir, "casino_kpi"))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 1-, 7- and 30-day active players, since daily distinct counts are not additive."""
    return sketches.estimate_active_players(*read_tables_with_play(spark, data_dir))


def approx_stake_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the daily stake per player for each casino game."""
    return sketches.estimate_stake_quantiles(read_table(spark, data_dir, "casino_kpi"))


def approx_game_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shared players per pair of games, to measure overlap in reported player counts."""
    return sketches.estimate_game_overlap(read_table(spark, data_dir, "casino_kpi"))
