"""Forecast daily plays per casino game: a smoothed level times casino-wide weekday seasonality."""

from datetime import date

from pyspark.sql import DataFrame

from stakefile.functions.sql import to_aliased_columns
from stakefile.reports.casino import KEYS
from stakefile.runtime import checkpoint_to_storage
from stakefile.sources.warehouse import filter_by_report_date

HALF_LIFE_DAYS = 28
# Average a new game's level over at least this many days, so that one spike does not dominate it.
MIN_HISTORY_DAYS = 7


def forecast_volume(
    casino_kpi: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return forecasts and actuals for the days after `cutoff`, fitted on data through `cutoff`."""
    daily = checkpoint_to_storage(
        filter_by_report_date(casino_kpi.filter("game_name IS NOT NULL"))
        .filter(f"report_date <= DATE '{cutoff}' + {horizon_days}")
        .groupBy(*KEYS)
        .agg(*to_aliased_columns(actual_cnt="sum(total_bet_qty)"))
    )
    history = daily.filter(f"report_date <= DATE '{cutoff}'").selectExpr(
        *KEYS,
        f"datediff(DATE '{cutoff}', report_date) AS age",
        "greatest(actual_cnt, 0) AS plays",
    )
    weekday_factor = _weekday_factor_sql(history)

    # Days without rows count as zero: they add to the total weight but not to the sum.
    decay = f"pow(0.5, 1 / {HALF_LIFE_DAYS})"
    total_weight = f"(1 - pow({decay}, greatest(max(age) + 1, {MIN_HISTORY_DAYS}))) / (1 - {decay})"
    return (
        history.groupBy("game_name")
        .agg(
            *to_aliased_columns(
                level=f"sum(pow({decay}, age) * plays / {weekday_factor}) / ({total_weight})"
            )
        )
        .selectExpr("*", f"explode(sequence(1, {horizon_days})) AS days_ahead")
        .selectExpr("*", f"DATE '{cutoff}' + days_ahead AS report_date")
        .join(daily, list(KEYS), "left")
        .selectExpr(
            "game_name",
            "report_date",
            f"round(level * {weekday_factor}, 3) AS forecast_cnt",
            "coalesce(actual_cnt, 0) AS actual_cnt",
        )
    )


def _weekday_factor_sql(history: DataFrame) -> str:
    """Build SQL for the weekday seasonality of `report_date` across all games (1 is average)."""
    plays_per_day = "(sum(plays) + 1) / count(DISTINCT report_date)"
    weekday_averages = history.groupBy(
        *to_aliased_columns(weekday="weekday(report_date)")
    ).agg(*to_aliased_columns(plays=plays_per_day))
    plays_by_weekday = dict(weekday_averages.collect())
    average = (
        sum(sorted(plays_by_weekday.values())) / len(plays_by_weekday)
        if plays_by_weekday
        else 1
    )
    factors = ", ".join(
        f"{plays_by_weekday.get(weekday, average) / average!r}D" for weekday in range(7)
    )
    return f"array({factors})[weekday(report_date)]"
