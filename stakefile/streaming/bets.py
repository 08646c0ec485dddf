"""Streaming aggregations over bets and bet slips."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stakefile.functions.sql import local_time_literal, to_aliased_columns
from stakefile.operators.grouping import union_all
from stakefile.operators.joins import bloom_filter_rows
from stakefile.operators.running import (
    RunningAggregate,
    assign_large_group_blocks,
    with_running_aggregates,
)
from stakefile.operators.skew import find_large_groups
from stakefile.runtime import cached
from stakefile.sources.warehouse import filter_by_report_date
from stakefile.streaming.job import StreamJob, merge_into_totals, deduplicate_stream

# A bet and a slip match if their load times are at most this far apart, in either order.
JOIN_WINDOW_HOURS = 168
_IS_SLIP_SQL = "isnull(report_date)"


class HourlyBets(StreamJob):
    """Count bets per creation hour, deduplicating redelivered rows however late they arrive."""

    sources = ("bet",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.hours = self.table(
            "hours",
            "window_start timestamp_ntz, window_end timestamp_ntz, bet_cnt bigint,"
            " first_created timestamp_ntz, last_created timestamp_ntz",
        )

    def transform(self, bet: DataFrame) -> DataFrame:
        dedup_keys = ["bet_id", "created"]
        hour_sql = (
            "timestampadd(HOUR, hour(created), CAST(to_date(created) AS timestamp_ntz))"
        )
        return deduplicate_stream(bet.dropna(subset=dedup_keys), dedup_keys).selectExpr(
            f"{hour_sql} AS window_start",
            f"{hour_sql} + INTERVAL 1 HOUR AS window_end",
            "1L AS bet_cnt",
            "created AS first_created",
            "created AS last_created",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        window_keys = ["window_start", "window_end"]
        merge_into_totals(
            self.hours,
            batch_df,
            batch_id,
            window_keys,
            first_created="min",
            last_created="max",
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class GamesPlayed(StreamJob):
    """Count matched bet-slip pairs and their games per day.

    A stream-stream join would send a hot placeholder id to one task and emit all its pairs. This
    job buffers the rows that can still match in a table and counts pairs without materializing them.
    """

    sources = ("bet", "bet_slip")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.days = self.table(
            "days", "report_date date, pair_cnt bigint, games_played_cnt bigint"
        )
        self.waiting = self.table(
            "waiting",
            "bet_id bigint, loaded_at timestamp_ntz, report_date date, total_games bigint,"
            " load_day date",
            ["load_day"],
        )

    def transform(self, bet: DataFrame, bet_slip: DataFrame) -> DataFrame:
        """Union both streams. Only bet rows have a `report_date`."""
        dated_bets_df = filter_by_report_date(bet, column="created")
        return union_all(dated_bets_df, bet_slip).filter("bet_id IS NOT NULL")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            with cached(
                bloom_filter_rows(self.waiting.read(), batch_df, "bet_id")
            ) as buffered_df:
                merge_into_totals(
                    self.days,
                    _count_new_pairs(buffered_df, batch_df),
                    batch_id,
                    ["report_date"],
                )
            self._keep_waiting(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.days.read()

    def _keep_waiting(self, batch_df: DataFrame, batch_id: int) -> None:
        """Buffer each row until both streams have advanced a full join window past it."""
        side_filters = {"bets": f"NOT {_IS_SLIP_SQL}", "slips": _IS_SLIP_SQL}
        max_time_exprs = {
            side: f"max(loaded_at) FILTER (WHERE {predicate})"
            for side, predicate in side_filters.items()
        }
        batch_max_times = (
            batch_df.agg(*to_aliased_columns(**max_time_exprs)).first().asDict()
        )
        max_times = self.waiting.progress.get("reached", {})
        max_times = max_times | {
            side: str(time) for side, time in batch_max_times.items() if time
        }
        watermark = datetime.min
        if max_times.keys() == max_time_exprs.keys():
            watermark = datetime.fromisoformat(min(max_times.values())) - timedelta(
                hours=JOIN_WINDOW_HOURS
            )
        unexpired_df = batch_df.filter(f"loaded_at >= {local_time_literal(watermark)}")
        self.waiting.append(
            unexpired_df.selectExpr("*", "to_date(loaded_at) AS load_day"),
            expired=lambda partition: partition < f"load_day={watermark.date()}",
            batch_id=batch_id,
            reached=max_times,
        )


def _count_new_pairs(buffered_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Count, per day, the pairs whose bet or slip is in the current batch.

    Computes running sums of slips per bet id, ordered by load time. Each bet reads those sums just
    before the start (sign -1) and just after the end (sign 1) of its join window, and the difference
    gives its matches. A previously buffered bet matches new slips only.
    """
    large_groups = find_large_groups(union_all(buffered_df, batch_df), ["bet_id"])
    order_by = ["moment", "sign"]
    events_df = (
        union_all(buffered_df, batch_df.selectExpr("*", "true AS is_new"))
        .selectExpr("*", f"explode(IF({_IS_SLIP_SQL}, array(0), array(-1, 1))) AS sign")
        .selectExpr(
            "*", f"loaded_at + INTERVAL {JOIN_WINDOW_HOURS} HOURS * sign AS moment"
        )
        .select("bet_id", *order_by, "report_date", "total_games", "is_new")
    )
    measures = {
        "slips": "int(sign = 0)",
        "valued_slips": "int(total_games IS NOT NULL)",
        "games": "total_games",
    }
    running_df = with_running_aggregates(
        assign_large_group_blocks(events_df, large_groups, ["bet_id", *order_by]),
        ["bet_id"],
        order_by,
        **{
            f"all_{name}": RunningAggregate("sum", expr)
            for name, expr in measures.items()
        },
        **{
            f"new_{name}": RunningAggregate("sum", f"IF(is_new, {expr}, 0)")
            for name, expr in measures.items()
        },
    )
    pair_aggregates = {
        name: f"sum(sign * IF(is_new, all_{name}, new_{name}))" for name in measures
    }
    return (
        running_df.filter("sign != 0")
        .groupBy("report_date")
        .agg(*to_aliased_columns(**pair_aggregates))
        .filter("slips > 0")
        .select(
            "report_date",
            *to_aliased_columns(
                pair_cnt="slips", games_played_cnt="IF(valued_slips > 0, games, NULL)"
            ),
        )
    )
