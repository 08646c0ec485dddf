"""Anomaly detection on the daily metrics of each game and the sportsbook.

Each metric is adjusted for its product's weekday seasonality and compared with the previous four
weeks, using the median and interquartile range so that past outliers do not widen the normal range.
Daily totals are skewed, but their cube roots are close to normal (Wilson and Hilferty, 1931). The
baseline uses only earlier days, so a day's verdict is the same at filing time and in later runs.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from stakefile.functions.sql import to_aliased_columns, sum_amount
from stakefile.runtime import checkpoint_to_storage, get_task_count
from stakefile.sources.warehouse import filter_by_report_date

BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 14
METRIC_COLUMNS = {
    "played_cnt": "total_bet_qty",
    "stake_amt": "stake_amt",
    "win_amt": "win_amt",
}

_SERIES_KEYS = ("product", "game_name")
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Minimum spread as a fraction of the median, so small changes in a stable metric are not flagged.
_MIN_SPREAD = 0.02


def score_anomalies(play: DataFrame, threshold: float) -> DataFrame:
    """Return `actual`, `expected`, `score` and `verdict` per product, game, day and metric.

    The score is a robust z-score. The verdict is `suspect` if its magnitude is at least
    `threshold`, and `unjudged` for a metric that is new or often zero. Days without rows count as
    zero, so missing loads are flagged too.
    """
    totals = to_aliased_columns(
        **{
            name: f"double({sum_amount(column)})"
            for name, column in METRIC_COLUMNS.items()
        }
    )
    daily = checkpoint_to_storage(
        filter_by_report_date(play).groupBy(*_SERIES_KEYS, "report_date").agg(*totals)
    )
    last_day = daily.selectExpr("max(report_date)").first()[0] or date.min
    stack_args = ", ".join(f"'{name}', {name}" for name in METRIC_COLUMNS)
    baseline_window = _preceding_window_sql([*_SERIES_KEYS, "figure"], BASELINE_DAYS)
    spread = f"greatest((upper - lower) / {_IQR_PER_STDDEV}, middle * {_MIN_SPREAD})"
    has_baseline = f"size(baseline) >= {MIN_BASELINE_DAYS} AND lower > 0"
    by_series = daily.repartition(get_task_count(play.sparkSession), *_SERIES_KEYS)
    return (
        _fill_missing_days(by_series, _SERIES_KEYS, last_day)
        # Two rows per calendar day, so the broadcast does not grow with players or games.
        .join(
            _compute_weekday_factors(daily, last_day).hint("broadcast"),
            ["product", "report_date"],
        )
        .selectExpr(
            "*", f"stack({len(METRIC_COLUMNS)}, {stack_args}) AS (figure, actual)"
        )
        .selectExpr("*", "cbrt(actual / factor) AS level")
        .selectExpr(
            "*", f"sort_array(collect_list(level) {baseline_window}) AS baseline"
        )
        .select(
            "*",
            *to_aliased_columns(
                lower=_quantile_sql(0.25),
                middle=_quantile_sql(0.5),
                upper=_quantile_sql(0.75),
            ),
        )
        .selectExpr(
            "report_date",
            *_SERIES_KEYS,
            "figure",
            "actual",
            f"IF({has_baseline}, round(pow(middle, 3) * factor, 2), NULL) AS expected",
            f"IF({has_baseline}, round((level - middle) / {spread}, 2), NULL) AS score",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN score IS NULL THEN 'unjudged'
                     WHEN abs(score) >= {threshold} THEN 'suspect'
                     ELSE 'normal' END AS verdict""",
        )
    )


def _fill_missing_days(
    daily: DataFrame, series_keys: Sequence[str], last_day: date
) -> DataFrame:
    """Zero-fill gaps in each series through `last_day`, for at most `BASELINE_DAYS` per gap."""
    next_day = f"lead(report_date) OVER (PARTITION BY {', '.join(series_keys)} ORDER BY report_date)"
    fill_until = (
        f"least({next_day} - 1, report_date + {BASELINE_DAYS}, DATE '{last_day}')"
    )
    return (
        daily.selectExpr("*", f"{fill_until} AS quiet_until")
        .selectExpr("*", "explode(sequence(report_date, quiet_until)) AS day")
        .selectExpr(
            *series_keys,
            *(f"IF(day = report_date, {name}, 0) AS {name}" for name in METRIC_COLUMNS),
            "day AS report_date",
        )
    )


def _compute_weekday_factors(daily: DataFrame, last_day: date) -> DataFrame:
    """Compute a weekday seasonality factor per product and day from prior weeks (1 is typical)."""
    product_totals = daily.groupBy("product", "report_date").agg(
        *to_aliased_columns(**{name: f"sum({name})" for name in METRIC_COLUMNS})
    )
    windows = {
        "alike": _preceding_window_sql(
            ["product", "weekday(report_date)"], BASELINE_DAYS // 7
        ),
        "usual": _preceding_window_sql(["product"], BASELINE_DAYS),
    }
    sorted_plays = {
        name: f"sort_array(collect_list(played_cnt) {window})"
        for name, window in windows.items()
    }
    ratio = f"try_divide({_quantile_sql(0.5, 'alike')}, {_quantile_sql(0.5, 'usual')})"
    return (
        _fill_missing_days(product_totals, ["product"], last_day)
        .select("*", *to_aliased_columns(**sorted_plays))
        .selectExpr("product", "report_date", f"IF({ratio} > 0, {ratio}, 1) AS factor")
    )


def _preceding_window_sql(keys: Sequence[str], num_rows: int) -> str:
    frame = f"ROWS BETWEEN {num_rows} PRECEDING AND 1 PRECEDING"
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY report_date {frame})"


def _quantile_sql(quantile: float, sorted_array: str = "baseline") -> str:
    return f"get({sorted_array}, int(size({sorted_array}) * {quantile}))"
