"""Streaming job that incrementally updates the casino game summary."""

from pyspark.sql import DataFrame, SparkSession

from stakefile.functions.sql import TOTAL_TYPE
from stakefile.operators.grouping import union_all
from stakefile.reports.casino import KEYS
from stakefile.sources.warehouse import filter_by_report_date
from stakefile.streaming.job import StreamJob, merge_into_totals, deduplicate_stream


class CasinoSummary(StreamJob):
    """Merge each batch's amounts and first-seen player counts into the summary table."""

    sources = ("casino_kpi",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.summary = self.table(
            "summary",
            "report_date date, game_name string, player_cnt bigint, games_played_cnt bigint,"
            f" stake_amt {TOTAL_TYPE}, base_win_amt {TOTAL_TYPE}, revenue_amt {TOTAL_TYPE}",
        )

    def transform(self, casino_kpi: DataFrame) -> DataFrame:
        dated_df = filter_by_report_date(casino_kpi)
        new_players_df = deduplicate_stream(
            dated_df.filter("profile_id IS NOT NULL"), [*KEYS, "profile_id"]
        )
        amounts_df = dated_df.selectExpr(
            *KEYS,
            "0L AS player_cnt",
            "total_bet_qty AS games_played_cnt",
            "total_bet_amt AS stake_amt",
            "total_payout AS base_win_amt",
            "ggr AS revenue_amt",
        )
        return union_all(
            amounts_df, new_players_df.selectExpr(*KEYS, "1L AS player_cnt")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_into_totals(self.summary, batch_df, batch_id, KEYS)

    def result(self) -> DataFrame:
        return self.summary.read()
