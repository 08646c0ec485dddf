"""Casino game analytics: payout ratios, top winners and player overlap."""

from pyspark.sql import DataFrame

from stakefile.analytics.play import MONTH, drop_null_player_day_keys
from stakefile.functions.sql import to_money, to_aliased_columns, net_amount, sum_amount
from stakefile.operators.grouping import top_n_per_group, union_all
from stakefile.operators.trailing import trailing_window_sql, count_trailing_players
from stakefile.reports.casino import KEYS
from stakefile.sources.warehouse import filter_by_report_date


def compute_payout_ratios(casino_kpi: DataFrame, window_days: int) -> DataFrame:
    """Compute payouts / net stakes over the trailing `window_days`, per game and day with play."""
    play_df = filter_by_report_date(casino_kpi)
    window = trailing_window_sql(["game_name"], window_days)
    return (
        union_all(play_df, count_trailing_players(play_df, ["game_name"], window_days))
        .groupBy(*KEYS)
        .agg(
            *to_aliased_columns(
                row_cnt="count(summary_date)",
                player_cnt="coalesce(max(player_cnt), 0)",
                staked=net_amount("sum(total_bet_amt)", "sum(cancelled_bet_amt)"),
                won="sum(total_payout)",
            )
        )
        .filter("row_cnt > 0")
        .select(
            *KEYS,
            "player_cnt",
            *to_aliased_columns(
                net_stake_amt=to_money(f"sum(staked) {window}"),
                win_amt=to_money(f"sum(won) {window}"),
            ),
        )
        .selectExpr(
            "*",
            "IF(net_stake_amt > 0, double(win_amt) / net_stake_amt, NULL) AS payout_ratio",
        )
    )


def top_winners(casino_kpi: DataFrame, top_n: int) -> DataFrame:
    """Rank the top net winners per month and game, with their share of the group's net wins."""
    group_keys = ["month_start", "game_name"]
    net_loss_expr = net_amount("total_bet_amt", "total_payout", "cancelled_bet_amt")
    winners_df = (
        drop_null_player_day_keys(casino_kpi)
        .groupBy(*to_aliased_columns(month_start=MONTH), "game_name", "profile_id")
        .agg(
            *to_aliased_columns(
                net_win_amt=to_money(f"-sum({net_loss_expr})"),
                tax_amt=sum_amount("withheld_tax_amt"),
            )
        )
        .filter("net_win_amt > 0")
    )
    ranked_df = top_n_per_group(
        winners_df,
        group_keys,
        "net_win_amt DESC, profile_id",
        top_n,
        weight="net_win_amt",
    )
    return ranked_df.selectExpr(
        *group_keys,
        "place",
        "profile_id",
        "net_win_amt",
        "tax_amt",
        "double(net_win_amt) / group_weight AS win_share",
    )


def count_shared_players(casino_kpi: DataFrame) -> DataFrame:
    """Count players per game and `period` (a day or "all"), and those who also play another game.

    The shared count is the total minus single-game players, which avoids a pairwise self-join.
    """
    player_games_df = (
        casino_kpi.filter("profile_id IS NOT NULL")
        .selectExpr(
            "explode(array(string(summary_date), 'all')) period",
            "game_name",
            "profile_id",
        )
        .filter("period IS NOT NULL")
        .distinct()
    )
    single_game_players_df = (
        player_games_df.groupBy("period", "profile_id")
        .agg(*to_aliased_columns(game_name="max(game_name)", is_loyal="count(*) = 1"))
        .filter("is_loyal")
        .drop("profile_id")
    )
    count_aggs = to_aliased_columns(
        player_cnt="count(profile_id)", loyal_cnt="count(is_loyal)"
    )
    return (
        union_all(player_games_df, single_game_players_df)
        .groupBy("period", "game_name")
        .agg(*count_aggs)
        .selectExpr(
            "* EXCEPT (loyal_cnt)",
            "player_cnt - loyal_cnt AS shared_player_cnt",
            "(player_cnt - loyal_cnt) / player_cnt AS shared_ratio",
        )
    )
