"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from stakefile.defaults import REPORT_DAY
from stakefile.queries import QUERIES
from stakefile.settings import Days


@pytest.fixture
def plan(spark, odd_dir, capsys):
    def explain(name, **kwargs):
        QUERIES[name](spark, odd_dir, **kwargs).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("casino_game_summary", "summary_date"),
        ("fixed_odds_summary", "summary_date"),
        ("fixed_odds_summary", "created"),
    ],
)
def test_report_day_filter_is_pushed_down(plan, name, column):
    pushed_filters = re.findall(
        "PushedFilters: .*", plan(name, days=Days.single(REPORT_DAY))
    )
    assert any(
        f"GreaterThanOrEqual({column},2024-01-15" in filters
        for filters in pushed_filters
    )
    assert any(f"LessThan({column},2024-01-16" in filters for filters in pushed_filters)


@pytest.mark.parametrize(
    "name",
    [
        "player_activity_xml",
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partitions(plan, name):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan(name)
    )


def test_serial_lookup_reads_only_path_column(plan):
    read_schemas = re.findall("ReadSchema: (.*)", plan("next_report_serials"))
    assert set(read_schemas) == {"struct<path:string>"}


def test_distinct_player_counts_avoid_expand(plan):
    assert "Expand" not in plan("casino_game_summary")


def test_account_day_grid_is_not_shuffled(plan):
    top_down_plan = plan("player_balances")
    assert top_down_plan.index("Generate") < top_down_plan.index("Exchange")


@pytest.mark.parametrize("name", ["top_winners", "audit_sample"])
def test_top_n_uses_partial_window_group_limit(plan, name):
    assert re.search(r"WindowGroupLimit\nInput.*\nArguments.*Partial", plan(name))


def test_bet_id_range_is_pushed_down_to_bet_slip_scan(plan):
    plan_text = plan("fixed_odds_summary", days=Days.single(REPORT_DAY))
    assert re.search(
        r"PushedFilters.*GreaterThanOrEqual\(bet_id.*LessThanOrEqual\(bet_id", plan_text
    )
