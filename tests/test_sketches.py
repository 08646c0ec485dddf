"""Tests that sketch estimates stay within their stated error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

from stakefile.analytics import queries
from stakefile.analytics.sketches import QUANTILES, WINDOW_DAYS
from tests.support.tables import read_rows


def test_approx_active_players_are_within_five_percent(spark, data_dir):
    players = defaultdict(set)
    for product in ("casino", "sports"):
        for row in read_rows(data_dir, f"{product}_kpi"):
            if row["summary_date"] and row["profile_id"] is not None:
                players[product, row["summary_date"]].add(row["profile_id"])
                players["all", row["summary_date"]].add(row["profile_id"])

    rows = queries.approx_active_players(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(players)
    for row in rows:
        for column, days in WINDOW_DAYS.items():
            daily_players = (
                players[row.product, row.report_date - timedelta(n)]
                for n in range(days)
            )
            exact_cnt = len(set().union(*daily_players))
            assert abs(row[column] - exact_cnt) <= max(0.05 * exact_cnt, 2)


def test_approx_quantiles_are_observed_stakes_within_rank_error(spark, data_dir):
    stakes = defaultdict(list)
    for row in read_rows(data_dir, "casino_kpi"):
        if row["total_bet_amt"] is not None:
            stakes[row["game_name"]].append(row["total_bet_amt"])

    for row in queries.approx_stake_quantiles(spark, data_dir).collect():
        values = sorted(stakes.pop(row.game_name))
        assert (row.row_cnt, row.min_amt, row.max_amt) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row.p50_amt <= row.p90_amt <= row.p99_amt
        for column, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[column]) + 1
            max_rank = bisect_right(values, row[column])
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
    assert not stakes


def test_approx_overlap_error_is_bounded_relative_to_union_size(spark, data_dir):
    players = defaultdict(set)
    for row in read_rows(data_dir, "casino_kpi"):
        if None not in (row["game_name"], row["profile_id"]):
            players[row["game_name"]].add(row["profile_id"])

    rows = queries.approx_game_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(players), 2))
    for game_a, game_b, approx_union, approx_intersection in rows:
        exact_union = len(players[game_a] | players[game_b])
        assert abs(approx_union - exact_union) <= 0.05 * exact_union + 2
        assert (
            abs(approx_intersection - len(players[game_a] & players[game_b]))
            <= 0.1 * exact_union + 2
        )
        assert 0 <= approx_intersection <= approx_union
