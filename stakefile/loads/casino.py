"""Incremental casino tables. Each run overwrites only the date partitions that have new rows."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stakefile.functions.sql import TOTAL_TYPE, to_aliased_columns
from stakefile.loads.progress import Watermark, get_next_run_no
from stakefile.reports import casino
from stakefile.sinks.tables import Table
from stakefile.sources.warehouse import SCHEMAS, get_schema_ddl


class LatestCasinoKpi:
    """The most recently loaded record for each day, player and game."""

    source = "casino_kpi"
    KEY = ("summary_date", "profile_id", "game_name")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, get_schema_ddl(self.source), ["summary_date"])

    def update(self, casino_kpi: DataFrame) -> None:
        """Merge the rows that were loaded since the last update."""
        watermark = Watermark.of(self.table)
        if (new_watermark := watermark.advanced(casino_kpi)) != watermark:
            batch = watermark.closed_if_complete(casino_kpi).rows_up_to(
                new_watermark, casino_kpi
            )
            self.merge(batch, **new_watermark.progress)

    def merge(self, batch: DataFrame, **progress: Any) -> None:
        """Upsert by key, breaking load-time ties by the greatest values in schema order.

        Keeping the maximum makes the merge idempotent and independent of batch order. Spark
        selects each key's top row map-side before the shuffle.
        """
        affected_days = _get_distinct_days(batch)
        if not affected_days:
            return
        value_columns = [
            c for c in SCHEMAS[self.source] if c not in (*self.KEY, "loaded_at")
        ]
        order_by = ", ".join(
            f"{column} DESC NULLS LAST" for column in ("loaded_at", *value_columns)
        )
        row_number = f"row_number() OVER (PARTITION BY {', '.join(self.KEY)} ORDER BY {order_by})"
        candidates = (
            self.table.read()
            .filter(_build_date_filter(affected_days))
            .unionByName(batch)
        )
        self.table.replace_partitions(
            candidates.selectExpr("*", f"{row_number} AS place").filter("place = 1"),
            **progress,
        )


class StoredCasinoSummary:
    """The game summary table, partitioned by year, month and day."""

    source = "casino_kpi"
    SCHEMA = f"""
        report_date date, game_name string, player_cnt bigint, stake_amt {TOTAL_TYPE},
        base_win_amt {TOTAL_TYPE}, revenue_amt {TOTAL_TYPE}, run_no int, year int, month int, day int
    """
    FOLDERS = ("year", "month", "day")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(
            spark, path, self.SCHEMA, self.FOLDERS, small_partitions=True
        )

    def update(
        self,
        casino_kpi: DataFrame,
        run_no: int | None = None,
        through: datetime | None = None,
    ) -> None:
        """Recompute each day that has a row loaded since the last run, up to `through` if given.

        Whole days are recomputed because distinct player counts are not additive across runs.
        """
        dated = casino_kpi.filter("summary_date IS NOT NULL")
        watermark = Watermark.of(self.table)
        new_watermark = watermark.advanced(dated, through)
        affected_days = _get_distinct_days(
            watermark.closed_if_complete(dated).rows_up_to(new_watermark, dated)
        )
        if not affected_days:
            return
        run_no = run_no or get_next_run_no(self.table)
        summary = casino.summary(
            Watermark()
            .rows_up_to(new_watermark, dated)
            .filter(_build_date_filter(affected_days))
        )
        partition_exprs = {part: f"{part}(report_date)" for part in self.FOLDERS}
        self.table.replace_partitions(
            summary.select(
                "*", *to_aliased_columns(run_no=str(run_no), **partition_exprs)
            ),
            run_no=run_no,
            **new_watermark.progress,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(*self.FOLDERS)


def _get_distinct_days(df: DataFrame) -> set[date | None]:
    """Collect the distinct `summary_date` values: at most one per day, regardless of row count."""
    return {day for (day,) in df.select("summary_date").distinct().collect()}


def _build_date_filter(days: Collection[date | None]) -> str:
    """Build a literal `summary_date` predicate for partition pruning. None matches null dates."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days if day)
    conditions = [f"summary_date IN ({date_literals})"] if date_literals else []
    return " OR ".join(conditions + (["summary_date IS NULL"] if None in days else []))
