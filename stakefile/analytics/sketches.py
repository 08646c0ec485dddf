"""Approximate metrics for monitoring. Sketches merge map-side, so player ids are never shuffled.

Filed reports use exact counts, never these estimates.
"""

from pyspark.sql import DataFrame

from stakefile.functions.sql import to_aliased_columns
from stakefile.operators.trailing import trailing_window_sql
from stakefile.runtime import get_task_count
from stakefile.sources.warehouse import MONEY_TYPE, filter_by_report_date

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_PLAYER_HLL_SKETCH = "hll_sketch_agg(profile_id, 14)"
# A KLL sketch of this size has a rank error of at most about 0.1%.
_STAKE_CENTS_KLL_SKETCH = "kll_sketch_agg_bigint(bigint(total_bet_amt * 100), 2048)"

WINDOW_DAYS = {"day_players": 1, "week_players": 7, "month_players": 30}
QUANTILES = {"p50_amt": 0.5, "p90_amt": 0.9, "p99_amt": 0.99}


def estimate_active_players(play: DataFrame) -> DataFrame:
    """Estimate distinct players over each day's trailing windows, per product and overall (`all`)."""
    estimate_exprs = {
        name: f"hll_sketch_estimate(hll_union_agg(players) {trailing_window_sql(['product'], days)})"
        for name, days in WINDOW_DAYS.items()
    }
    return (
        filter_by_report_date(play.filter("profile_id IS NOT NULL"))
        .groupBy("product", "report_date")
        .agg(*to_aliased_columns(players=_PLAYER_HLL_SKETCH))
        .selectExpr(
            "explode(array(product, 'all')) AS product", "report_date", "players"
        )
        .select("product", "report_date", *to_aliased_columns(**estimate_exprs))
        .dropDuplicates(["product", "report_date"])
    )


def estimate_stake_quantiles(casino_kpi: DataFrame) -> DataFrame:
    """Estimate daily stake quantiles per game, sketching integer cents to avoid precision loss."""
    quantile_exprs = {
        name: f"CAST(kll_sketch_get_quantile_bigint(cents, {probability}D) * 0.01 AS {MONEY_TYPE})"
        for name, probability in QUANTILES.items()
    }
    return (
        casino_kpi.filter("total_bet_amt IS NOT NULL")
        .groupBy("game_name")
        .agg(
            *to_aliased_columns(
                row_cnt="count(*)",
                min_amt="min(total_bet_amt)",
                max_amt="max(total_bet_amt)",
                cents=_STAKE_CENTS_KLL_SKETCH,
            )
        )
        .select(
            "game_name",
            "row_cnt",
            "min_amt",
            *to_aliased_columns(**quantile_exprs),
            "max_amt",
        )
    )


def estimate_game_overlap(casino_kpi: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the player sets for each pair of games.

    The result has one row per pair of games, regardless of the number of players. The input is
    scanned once to build one sketch per game, and only the sketches are compared.
    """
    game_sketches_df = (
        casino_kpi.filter("game_name IS NOT NULL AND profile_id IS NOT NULL")
        .groupBy("game_name")
        .agg(*to_aliased_columns(players=_PLAYER_HLL_SKETCH))
        .selectExpr(
            "game_name AS name", "players", "hll_sketch_estimate(players) AS size"
        )
        .selectExpr("struct(*) AS game")
    )
    num_partitions = get_task_count(casino_kpi.sparkSession)
    num_buckets = int(num_partitions**0.5) + 2
    bucket_expr = f"pmod(hash(game.name), {num_buckets})"
    all_buckets_expr = f"explode(sequence(0, {num_buckets - 1}))"
    # Split the self cross join into a grid of tiles to distribute the pairs across tasks.
    left_df = game_sketches_df.selectExpr(
        "game AS a", f"{bucket_expr} AS tile_row", f"{all_buckets_expr} AS tile_column"
    )
    right_df = game_sketches_df.selectExpr(
        "game AS b", f"{all_buckets_expr} AS tile_row", f"{bucket_expr} AS tile_column"
    )
    join_keys = ["tile_row", "tile_column"]
    return (
        left_df.repartition(num_partitions, *join_keys)
        .join(right_df.repartition(num_partitions, *join_keys).hint("merge"), join_keys)
        .filter("a.name < b.name")
        .selectExpr(
            "*",
            "hll_sketch_estimate(hll_union(a.players, b.players)) AS either_players",
        )
        .selectExpr(
            "a.name AS game_a",
            "b.name AS game_b",
            "either_players",
            "greatest(least(a.size + b.size - either_players, either_players), 0) AS both_players",
        )
    )
