"""Tests that evaluate the models on held-out days and check for leakage of future data."""

import math
import random
import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal

import duckdb
import numpy as np
import pytest

from stakefile.defaults import FORECAST_CUTOFF, CHURN_CUTOFF
from stakefile.models import queries
from stakefile.models.segments import TOTAL_COLUMNS
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    fetch_sql_rows,
    write_tables,
)

LOAD_TIME = datetime(2024, 3, 1)
PLAY_SQL = "(FROM casino_kpi UNION ALL BY NAME FROM sports_kpi)"


def test_churn_labels_match_sql_and_probabilities_are_in_range(spark, data_dir):
    rows = queries.player_lapse_model(spark, data_dir).collect()
    labels_sql = f"""
        SELECT profile_id, NOT bool_or(summary_date BETWEEN '2024-02-01' AND '2024-02-28')
        FROM {PLAY_SQL} WHERE profile_id IS NOT NULL GROUP BY profile_id
        HAVING bool_or(summary_date BETWEEN '2024-01-04' AND '2024-01-31')"""
    assert_same_rows(
        [(row.profile_id, row.lapsed) for row in rows],
        fetch_sql_rows(data_dir, labels_sql),
    )
    assert all(0 <= row.lapse_probability <= 1 for row in rows)


def test_churn_model_is_predictive_without_data_leakage(spark, sample_dir, tmp_path):
    rows = queries.player_lapse_model(spark, sample_dir).collect()
    scores = np.array([row[1] for row in rows])
    labels = np.array([row.lapsed for row in rows])
    roc_auc = (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2
    assert roc_auc >= 0.75
    assert abs(scores.mean() - labels.mean()) <= 0.05

    as_of_df = queries.player_lapse_model(
        spark, _write_shuffled_copy(sample_dir, tmp_path, CHURN_CUTOFF)
    )
    assert sorted(row[:2] for row in as_of_df.collect()) == sorted(
        row[:2] for row in rows
    )


def test_segments_are_compact_converged_and_numbered_by_size(spark, data_dir, tmp_path):
    rows = sorted(queries.player_segments(spark, data_dir).collect())
    sum_exprs = ", ".join(
        f"coalesce(sum({column}), 0)" for column in TOTAL_COLUMNS.values()
    )
    totals_sql = f"""SELECT profile_id, {sum_exprs} FROM ({PLAY_SQL} UNION ALL BY NAME FROM cashier)
                 WHERE profile_id IS NOT NULL GROUP BY profile_id"""
    assert_same_rows([row[:-1] for row in rows], fetch_sql_rows(data_dir, totals_sql))

    points = np.log1p(np.maximum(np.array([row[1:-1] for row in rows], dtype=float), 0))
    labels = np.array([row.segment for row in rows]) - 1
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    sort_keys = [
        (-(labels == segment).sum(), (labels == segment).argmax())
        for segment in range(5)
    ]
    assert sort_keys == sorted(sort_keys)
    assert (
        sorted(
            queries.player_segments(
                spark, _write_shuffled_copy(data_dir, tmp_path)
            ).collect()
        )
        == rows
    )


@pytest.mark.parametrize("deposits", [[100, 101, 102, 103, 104, 100], [0, -5, 7]])
def test_close_points_get_one_segment_per_distinct_value(spark, tmp_path, deposits):
    cashier = [
        (None, n, "card", Decimal(d), None, LOAD_TIME) for n, d in enumerate(deposits)
    ]
    rows = queries.player_segments(
        spark, write_tables(tmp_path, cashier=cashier)
    ).collect()
    segment_deposits = {(row.segment, max(row.deposit_amt, 0)) for row in rows}
    distinct_cnt = len({max(deposit, 0) for deposit in deposits})
    assert sorted(segment for segment, _ in segment_deposits) == list(
        range(1, distinct_cnt + 1)
    )


def test_forecast_covers_every_known_game_and_day(spark, data_dir):
    rows = queries.game_volume_forecast(spark, data_dir).collect()
    plays = _get_daily_plays(data_dir)
    games = {game for game, day in plays if day <= FORECAST_CUTOFF}
    forecast_keys = [
        (game, FORECAST_CUTOFF + timedelta(n)) for game in games for n in range(1, 15)
    ]
    actual = [(row.game_name, row.report_date, row.actual_cnt) for row in rows]
    assert_same_rows(actual, [(*key, plays.get(key, 0)) for key in forecast_keys])
    assert all(0 <= row.forecast_cnt < math.inf for row in rows)


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, tmp_path):
    rows = queries.game_volume_forecast(spark, sample_dir).collect()
    plays = _get_daily_plays(sample_dir)
    naive_error = 0
    for game, day, _, actual in rows:
        same_weekday = FORECAST_CUTOFF - timedelta((FORECAST_CUTOFF - day).days % 7)
        naive_error += abs(plays.get((game, same_weekday), 0) - actual)
    assert (
        sum(abs(row.forecast_cnt - row.actual_cnt) for row in rows) < 0.9 * naive_error
    )
    actual_total = sum(row.actual_cnt for row in rows)
    assert sum(row.forecast_cnt for row in rows) == pytest.approx(actual_total, rel=0.1)

    as_of_df = queries.game_volume_forecast(
        spark, _write_shuffled_copy(sample_dir, tmp_path, FORECAST_CUTOFF)
    )
    assert sorted(row[:3] for row in as_of_df.collect()) == sorted(
        row[:3] for row in rows
    )


def test_injected_anomalies_are_flagged_with_few_false_positives(
    spark, sample_root, tmp_path
):
    # Inject synthetic faults: a missing load, a load ingested three times and stakes in the wrong unit.
    missing_day = date(2024, 2, 1)
    tripled_day = date(2024, 2, 7)
    wrong_unit_day = date(2024, 2, 20)
    game = "Zorvane Climb"
    data_dir = sample_root / "sf0.1"
    is_game_on = (
        f"game_name IS NOT DISTINCT FROM '{game}' AND summary_date IS NOT DISTINCT FROM"
    )
    inject_faults_sql = f"""
        SELECT * REPLACE (total_bet_amt * if({is_game_on} '{wrong_unit_day}', 100, 1) AS total_bet_amt),
               unnest(range(CASE WHEN {is_game_on} '{missing_day}' THEN 0 WHEN {is_game_on} '{tripled_day}' THEN 3 ELSE 1 END))
                   AS copy_no
        FROM '{data_dir}/casino_kpi.parquet'"""
    duckdb.sql(inject_faults_sql).write_parquet(f"{tmp_path}/casino_kpi.parquet")
    shutil.copyfile(data_dir / "sports_kpi.parquet", tmp_path / "sports_kpi.parquet")

    scored_df = queries.report_figure_anomalies(spark, str(tmp_path)).filter(
        "verdict != 'unjudged'"
    )
    anomalies_df = scored_df.filter("verdict = 'suspect'").select(
        "game_name", "report_date", "figure"
    )
    flagged = {tuple(row) for row in anomalies_df.collect()}
    assert flagged >= {
        (game, missing_day, "played_cnt"),
        (game, tripled_day, "played_cnt"),
        (game, wrong_unit_day, "stake_amt"),
        (None, date(2024, 1, 11), "stake_amt"),
    }
    assert (game, wrong_unit_day, "played_cnt") not in flagged
    assert len(flagged) < 0.01 * scored_df.count()


def test_anomaly_verdicts_do_not_depend_on_future_data(spark, odd_dir, tmp_path):
    cutoff = date(2024, 1, 30)
    full_history_df = queries.report_figure_anomalies(spark, odd_dir).filter(
        f"report_date <= '{cutoff}'"
    )
    as_of_df = queries.report_figure_anomalies(
        spark, _write_shuffled_copy(odd_dir, tmp_path, cutoff)
    )
    assert_same_rows(as_of_df.collect(), full_history_df.collect())


def _write_shuffled_copy(data_dir, output_dir, cutoff=date.max):
    """Write a copy of the daily tables in random row order, dropping rows dated after `cutoff`."""
    tables = {}
    for table in ("casino_kpi", "sports_kpi", "cashier"):
        rows = [
            r
            for r in read_rows(data_dir, table)
            if (r["summary_date"] or cutoff) <= cutoff
        ]
        tables[table] = random.Random(1).sample(rows, len(rows))
    return write_tables(output_dir, **tables)


def _get_daily_plays(data_dir):
    sql = """SELECT game_name, summary_date, coalesce(sum(total_bet_qty), 0) FROM casino_kpi
                   WHERE game_name IS NOT NULL AND summary_date IS NOT NULL GROUP BY ALL"""
    return {(game, day): plays for game, day, plays in fetch_sql_rows(data_dir, sql)}
