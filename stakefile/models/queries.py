"""Entry points that train and apply the models on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stakefile.analytics.play import read_tables_with_play
from stakefile.defaults import FORECAST_CUTOFF, CHURN_CUTOFF
from stakefile.models import anomalies, forecast, lapse, segments
from stakefile.sources.warehouse import read_table, read_tables


def player_lapse_model(
    spark: SparkSession, data_dir: str, cutoff: date = CHURN_CUTOFF
) -> DataFrame:
    """Predict each active player's probability of not playing in the four weeks after `cutoff`."""
    return lapse.predict_lapse_probabilities(
        *read_tables_with_play(spark, data_dir, "cashier"), cutoff
    )


def player_segments(
    spark: SparkSession, data_dir: str, segment_cnt: int = 5
) -> DataFrame:
    """Segment players by stakes, deposits and withdrawals for risk-based review."""
    tables = read_tables(spark, data_dir, "casino_kpi", "sports_kpi", "cashier")
    return segments.with_segments(segments.compute_player_totals(*tables), segment_cnt)


def game_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FORECAST_CUTOFF,
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast each casino game's daily plays, as a baseline for checking new reports."""
    return forecast.forecast_volume(
        read_table(spark, data_dir, "casino_kpi"), cutoff, horizon_days
    )


def report_figure_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 6
) -> DataFrame:
    """Compare each daily game report metric with its expected value and flag anomalies."""
    return anomalies.score_anomalies(*read_tables_with_play(spark, data_dir), threshold)
