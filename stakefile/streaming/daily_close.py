"""Close each sportsbook day once, and store late-arriving rows separately for refiling."""

from __future__ import annotations

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stakefile.functions.sql import (
    FILING_DELAY,
    TOTAL_TYPE,
    filing_time,
    to_aliased_columns,
    sum_amount,
)
from stakefile.operators.grouping import union_all
from stakefile.runtime import cached
from stakefile.sources.warehouse import filter_by_report_date, get_schema_ddl
from stakefile.streaming.job import StreamJob, is_batch_pending

_AMOUNTS_SCHEMA = f"stake_amt {TOTAL_TYPE}, revenue_amt {TOTAL_TYPE}"
_AMOUNT_AGGREGATES = {
    "stake_amt": sum_amount("stake_amt"),
    "revenue_amt": sum_amount("revenue_amt"),
}


class DailyClose(StreamJob):
    """Close a day once a row is loaded after its filing time, since no on-time rows can follow.

    A Spark watermark would do the same, but it drops late rows, which this job must retain.
    """

    sources = ("sports_kpi",)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.closed = self.table(
            "closed", f"report_date date, player_cnt bigint, {_AMOUNTS_SCHEMA}"
        )
        self.late = self.table("late", get_schema_ddl("sports_kpi"))
        self.open = self.table(
            "open",
            f"report_date date, profile_id bigint, {_AMOUNTS_SCHEMA}",
            ["report_date"],
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self._sort_out(batch_df, batch_id)

    def _sort_out(self, batch_df: DataFrame, batch_id: int) -> None:
        """Route late rows to the late table, and close days whose filing time the batch has passed."""
        closed_through = self._closed_through(self.open.progress)
        # A row delivered after its day was closed is also late, regardless of its load time.
        is_late = f"loaded_at > {filing_time('report_date')} OR report_date <= DATE '{closed_through}'"
        dated_df = filter_by_report_date(batch_df)
        if is_batch_pending(self.late, batch_id):
            self.late.append(dated_df.filter(is_late), batch_id=batch_id)

        on_time_df = dated_df.filter(f"NOT ({is_late})").selectExpr(
            "report_date", "profile_id", "total_to AS stake_amt", "ggr AS revenue_amt"
        )
        last_due_date_sql = (
            f"to_date(max(loaded_at) - {FILING_DELAY} - INTERVAL 1 MICROSECOND)"
        )
        last_due_date = (
            batch_df.agg(*to_aliased_columns(day=last_due_date_sql)).first().day
            or date.min
        )
        self._close(on_time_df, max(last_due_date, closed_through), batch_id=batch_id)

    def close_remaining(self) -> None:
        """Close all remaining open days. Call this after the stream has ended."""
        open_df = self.open.read()
        if (
            last_open_date := open_df.agg(*to_aliased_columns(day="max(report_date)"))
            .first()
            .day
        ):
            self._close(arrived=open_df.filter("false"), through=last_open_date)

    def result(self) -> DataFrame:
        return (
            union_all(self.closed.read(), filter_by_report_date(self.late.read()))
            .groupBy("report_date")
            .agg(
                *to_aliased_columns(
                    player_cnt="coalesce(sum(player_cnt), 0)",
                    **_AMOUNT_AGGREGATES,
                    late_row_cnt="count(loaded_at)",
                    late_stake_amt=sum_amount("total_to"),
                )
            )
        )

    def _close(self, arrived: DataFrame, through: date, **progress: Any) -> None:
        """Aggregate days up to and including `through`, and append later rows to the open table."""
        is_due = f"report_date <= DATE '{through}'"
        if through > self._closed_through(self.closed.progress):
            grouped_by_date = (
                union_all(self.open.read(), arrived)
                .filter(is_due)
                .groupBy("report_date")
            )
            totals_df = grouped_by_date.agg(
                *to_aliased_columns(
                    player_cnt="count(DISTINCT profile_id)", **_AMOUNT_AGGREGATES
                )
            )
            self.closed.append(totals_df, closed_through=str(through))
        self.open.append(
            arrived.filter(f"NOT {is_due}"),
            expired=lambda partition: partition <= f"report_date={through}",
            closed_through=str(through),
            **progress,
        )

    @staticmethod
    def _closed_through(progress: dict[str, Any]) -> date:
        return date.fromisoformat(progress.get("closed_through", str(date.min)))
