"""Entry points that run each streaming job over the full history in a directory of Parquet tables.

Each job stores its tables under `root`, which defaults to a new directory inside the session's
shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from stakefile.runtime import new_output_path
from stakefile.sources.warehouse import Warehouse, read_table
from stakefile.streaming.archive import ArchiveMonitor
from stakefile.streaming.balances import AccountBalances
from stakefile.streaming.bets import GamesPlayed, HourlyBets
from stakefile.streaming.casino import CasinoSummary
from stakefile.streaming.daily_close import DailyClose
from stakefile.streaming.registrations import Registrations
from stakefile.streaming.replay import replay


def stream_casino_game_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the daily game summary, computed incrementally from the casino stream."""
    job = CasinoSummary(spark, root or new_output_path(spark, "casino-stream"))
    replay(job, Warehouse.from_parquet(spark, data_dir))
    return job.result()


def stream_games_played(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return games played per day, matching bets to slips as they arrive."""
    job = GamesPlayed(spark, root or new_output_path(spark, "games-stream"))
    replay(job, Warehouse.from_parquet(spark, data_dir))
    return job.result()


def stream_account_balances(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each account's balance, its minimum balance and when it first went negative."""
    job = AccountBalances(spark, root or new_output_path(spark, "balance-stream"))
    replay(job, Warehouse.from_parquet(spark, data_dir))
    return job.result()


def stream_registrations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return deduplicated registrations, each with the phone number as of its arrival time."""
    profiles_df = read_table(spark, data_dir, "player_profile")
    job = Registrations(
        spark,
        root or new_output_path(spark, "registration-stream"),
        lambda: profiles_df,
    )
    replay(job, Warehouse.from_parquet(spark, data_dir))
    return job.result()


def stream_hourly_bets(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return deduplicated hourly bet counts, which reveal outages before the report is due."""
    job = HourlyBets(spark, root or new_output_path(spark, "bet-stream"))
    replay(job, Warehouse.from_parquet(spark, data_dir))
    return job.result()


def stream_daily_close(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each sportsbook day's totals as of its filing time, along with late-arriving totals."""
    job = DailyClose(spark, root or new_output_path(spark, "close-stream"))
    replay(job, Warehouse.from_parquet(spark, data_dir))
    job.close_remaining()
    return job.result()


def stream_archive_monitor(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return counts of files, unreadable files and records per report and day, as files arrive."""
    job = ArchiveMonitor(spark, root or new_output_path(spark, "archive-stream"))
    replay(job, Warehouse.from_parquet(spark, data_dir))
    return job.result()
