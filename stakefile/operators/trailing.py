"""Exact distinct counts over a trailing window of days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stakefile.functions.sql import to_aliased_columns

_BLOCK_DAYS = 32


def trailing_window_sql(
    keys: Sequence[str], days: int, date_column: str = "report_date"
) -> str:
    """Return a SQL window clause covering a row's date and the preceding `days - 1` calendar days."""
    frame = f"RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW"
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY unix_date({date_column}) {frame})"


def count_trailing_players(df: DataFrame, keys: Sequence[str], days: int) -> DataFrame:
    """Count distinct players (`player_cnt`) per `keys` in the `days` ending on each `report_date`.

    Exploding each row to every day it counts towards would multiply the shuffle size. Instead,
    those days are encoded as a bitmask per calendar block, and each player's bitmasks are combined
    on the map side.
    """
    if not 1 <= days <= _BLOCK_DAYS:
        raise ValueError(f"the run must be 1 to {_BLOCK_DAYS} days long, not {days}")
    offset = f"pmod(unix_date(report_date), {_BLOCK_DAYS})"
    current_block = f"first_day, reach & {2**_BLOCK_DAYS - 1}"
    next_block = f"first_day + {_BLOCK_DAYS}, shiftright(reach, {_BLOCK_DAYS})"
    daily_counts = ", ".join(
        f"sum(getbit(bits, {bit_index}))" for bit_index in range(_BLOCK_DAYS)
    )
    return (
        df.filter("profile_id IS NOT NULL")
        .selectExpr("*", f"report_date - {offset} AS first_day")
        .selectExpr("*", f"shiftleft({2**days - 1}L, {offset}) AS reach")
        .selectExpr(
            *keys,
            "profile_id",
            f"stack(2, {current_block}, {next_block}) AS (block, bits)",
        )
        .filter("bits != 0")
        .groupBy(*keys, "block", "profile_id")
        .agg(*to_aliased_columns(bits="bit_or(bits)"))
        .groupBy(*keys, "block")
        .agg(*to_aliased_columns(counts=f"array({daily_counts})"))
        .selectExpr(*keys, "block", "posexplode(counts) AS (place, player_cnt)")
        .selectExpr(*keys, "block + place AS report_date", "player_cnt")
    )
