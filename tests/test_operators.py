"""Tests that compare the operators with equivalent Python loops and plain joins."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, pairwise

import pytest

from stakefile.operators.components import connected_components
from stakefile.operators.joins import (
    lookup_join,
    bloom_filter_rows,
    compute_pair_salt_counts,
    salted_left_join,
    bloom_anti_join,
)
from stakefile.operators.running import (
    RunningAggregate,
    assign_large_group_blocks,
    with_running_aggregates,
)
from stakefile.operators.skew import find_large_groups
from stakefile.operators.trailing import count_trailing_players
from tests.support.tables import assert_same_rows, create_df


@pytest.mark.usefixtures("tiny_groups")
def test_only_large_groups_are_split_and_running_aggregates_span_blocks(spark):
    groups = {"hot": range(200), None: range(50), "small": range(2)}
    df = create_df(
        spark, "key string, n bigint", [(k, n) for k, ns in groups.items() for n in ns]
    )
    blocks_df = assign_large_group_blocks(
        df, find_large_groups(df, ["key"]), ["key", "n"]
    )
    block_sizes = Counter((row.key, row.block) for row in blocks_df.collect())
    assert block_sizes["small", None] == 2 and max(block_sizes.values()) < 100

    running_df = with_running_aggregates(
        blocks_df,
        ["key"],
        ["n"],
        so_far=RunningAggregate("sum", "n"),
        before=RunningAggregate("max", "n", False),
    )
    expected = [
        (key, n, running_sum, n - 1 if n else None)
        for key, numbers in groups.items()
        for n, running_sum in zip(numbers, accumulate(numbers))
    ]
    assert_same_rows(running_df.collect(), expected)


@pytest.mark.usefixtures("tiny_groups")
def test_uniform_keys_are_not_detected_as_skewed(spark):
    uniform_df = spark.range(2_000_000)
    assert find_large_groups(uniform_df, ["id"]) is None
    skewed_df = uniform_df.selectExpr("IF(id % 3 = 0, -1, id) AS id")
    assert find_large_groups(skewed_df, ["id"]).collect() == [(-1,)]


@pytest.mark.usefixtures("tiny_groups")
def test_detects_key_just_above_skew_threshold_among_millions(spark):
    df = spark.range(2_000_000).selectExpr("greatest(id, 3) AS key")
    assert find_large_groups(df, ["key"]).collect() == [(3,)]
    assert compute_pair_salt_counts(df, df, "key").collect() == [(3, 2, 2)]


@pytest.mark.usefixtures("tiny_groups")
@pytest.mark.parametrize("broadcast_limit", ["10m", "1k"])
def test_salts_every_hot_key_when_there_are_many(spark, setting, broadcast_limit):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    left_df = spark.range(12_000 * 7).selectExpr("id DIV 7 AS key", "id AS a")
    right_df = spark.range(12_000).selectExpr("id AS key", "-id AS b")
    assert_same_rows(
        compute_pair_salt_counts(left_df, right_df, "key").collect(),
        [(n, 3, 1) for n in range(12_000)],
    )
    joined_df = lookup_join(left_df, right_df, "key")
    assert_same_rows(
        joined_df.collect(), [(n // 7, n, -(n // 7)) for n in range(12_000 * 7)]
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert ("Broadcast" in plan) == (broadcast_limit == "10m")


@pytest.mark.usefixtures("tiny_groups")
def test_salted_join_matches_plain_left_join(spark):
    sizes = {
        1: (40, 2),
        2: (2, 40),
        3: (20, 20),
        4: (30, 0),
        5: (0, 9),
        6: (1, 1),
        None: (20, 20),
    }
    left_df = create_df(
        spark, "key int, a int", [(k, n % 7) for k in sizes for n in range(sizes[k][0])]
    )
    right_df = create_df(
        spark, "key int, b int", [(k, n % 7) for k in sizes for n in range(sizes[k][1])]
    )
    salted_df = salted_left_join(left_df, right_df, "key")
    assert_same_rows(
        salted_df.collect(), left_df.join(right_df, "key", "left").collect()
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = bloom_filter_rows(
        spark.range(100_000), spark.range(0, 100_000, 50), "id"
    )
    ids = [row.id for row in filtered_df.collect()]
    assert set(range(0, 100_000, 50)) <= set(ids) and len(ids) < 2_020


def test_bloom_anti_join_is_exact_when_filter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr("stakefile.operators.joins.FILTER_WORDS", 8)
    df = spark.range(1_000).selectExpr("nullif(id, 1) AS id")
    unmatched_df = bloom_anti_join(df, spark.range(0, 1_000, 3), "id")
    assert_same_rows(
        unmatched_df.collect(),
        [(None if n == 1 else n,) for n in range(1_000) if n % 3],
    )


def test_connected_components_of_chain_star_and_ring(spark):
    chain = random.Random(1).sample(range(150), 150)
    star, ring = range(200, 230), [300, 301, 302]
    edges = [
        *pairwise(chain),
        *((200, n) for n in star),
        *pairwise([*ring, 300]),
        (400, 400),
    ]
    edges_df = create_df(spark, "a long, b long", edges)
    components = {}
    for node, component_id in connected_components(edges_df).collect():
        components.setdefault(component_id, []).append(node)
    assert sorted(map(sorted, components.values())) == [sorted(chain), list(star), ring]


@pytest.mark.parametrize("days", [1, 32])
def test_trailing_counts_span_date_block_boundaries(spark, days):
    rng = random.Random(3)
    plays = [
        (date(1969, 11, 1) + timedelta(rng.randrange(120)), n % 25) for n in range(90)
    ]
    plays_df = create_df(spark, "report_date date, profile_id long", plays)
    counts = (
        count_trailing_players(plays_df, [], days).filter("player_cnt > 0").collect()
    )
    active_player_days = {
        (day + timedelta(n), player) for day, player in plays for n in range(days)
    }
    assert_same_rows(counts, Counter(day for day, _ in active_player_days).items())
