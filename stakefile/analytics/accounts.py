"""Player and account review analytics.

Rows are pre-aggregated by player and day before any window function. Partition size is therefore
bounded by the number of days, even for a skewed key such as the id shared by all shop terminals.
"""

from datetime import date

from pyspark.sql import DataFrame

from stakefile.analytics.play import PLAYER_DAY_KEYS, drop_null_player_day_keys
from stakefile.functions.sql import to_money, to_aliased_columns, net_amount, sum_amount
from stakefile.operators.grouping import top_n_per_group, union_all
from stakefile.operators.trailing import trailing_window_sql
from stakefile.reports.activity import ACCOUNT_KEYS, compute_day_balances


def compute_player_milestones(
    player_dim: DataFrame, cashier: DataFrame, play: DataFrame
) -> DataFrame:
    """Return each player's registration date, first/last deposit and play dates, and days played."""
    events_df = union_all(
        player_dim.selectExpr("profile_id", "to_date(registration_date) AS registered"),
        cashier.selectExpr(
            "profile_id", "IF(deposit_amt > 0, summary_date, NULL) AS deposited"
        ),
        play.selectExpr("profile_id", "summary_date AS played"),
    )
    date_aggs = {
        "registration_day": ("min", "registered"),
        "first_deposit_date": ("min", "deposited"),
        "last_deposit_date": ("max", "deposited"),
        "first_play_date": ("min", "played"),
        "last_play_date": ("max", "played"),
    }
    # Encode play days as 64-day bitmaps to shuffle one row per player and block, not per day.
    blocks_df = (
        events_df.filter("profile_id IS NOT NULL")
        .groupBy(
            "profile_id", *to_aliased_columns(block="shiftright(unix_date(played), 6)")
        )
        .agg(
            *to_aliased_columns(
                **{
                    name: f"{agg_func}({column})"
                    for name, (agg_func, column) in date_aggs.items()
                }
            ),
            *to_aliased_columns(
                play_days="bit_or(shiftleft(1L, unix_date(played) & 63))"
            ),
        )
    )
    return (
        blocks_df.groupBy("profile_id")
        .agg(
            *to_aliased_columns(
                **{
                    name: f"{agg_func}({name})"
                    for name, (agg_func, _) in date_aggs.items()
                }
            ),
            *to_aliased_columns(play_day_cnt="coalesce(sum(bit_count(play_days)), 0)"),
        )
        .selectExpr(
            "*",
            "datediff(first_deposit_date, registration_day) AS days_to_first_deposit",
            "coalesce(registration_day > first_play_date, play_day_cnt > 0) AS played_unregistered",
        )
    )


def find_dormant_accounts(
    cashier: DataFrame, play: DataFrame, day: date, idle_days: int
) -> DataFrame:
    """Return accounts with a positive balance on `day` whose player is inactive.

    A player is inactive after at least `idle_days` days with no cashier or play activity.
    """
    as_of_filter = f"profile_id IS NOT NULL AND summary_date <= DATE '{day}'"
    idle_players_df = (
        union_all(cashier, play)
        .filter(as_of_filter)
        .groupBy("profile_id")
        .agg(*to_aliased_columns(last_active_date="max(summary_date)"))
        .selectExpr("*", f"datediff(DATE '{day}', last_active_date) AS idle_days")
        .filter(f"idle_days >= {idle_days}")
    )
    return (
        cashier.filter(as_of_filter)
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            *to_aliased_columns(
                balance_amt=to_money(
                    net_amount("sum(deposit_amt)", "sum(withdrawal_amt)")
                )
            )
        )
        .filter("balance_amt > 0")
        .join(idle_players_df, "profile_id")
    )


def compute_deposit_peaks(cashier: DataFrame, window_days: int) -> DataFrame:
    """Return each player's rolling window with the highest deposit total, the earliest on ties."""
    peak_window = (
        "OVER (PARTITION BY profile_id ORDER BY window_amt DESC, summary_date)"
    )
    return (
        drop_null_player_day_keys(cashier.filter("deposit_amt IS NOT NULL"))
        .groupBy(*PLAYER_DAY_KEYS, "payment_method")
        .agg(*to_aliased_columns(amount="sum(deposit_amt)"))
        .selectExpr(
            "*",
            f"sum(amount) {trailing_window_sql(['profile_id'], window_days, 'summary_date')} AS window_amt",
            "sum(amount) OVER (PARTITION BY profile_id) AS overall_amt",
        )
        .selectExpr("*", f"first(summary_date) {peak_window} AS window_end")
        .selectExpr("*", "datediff(window_end, summary_date) AS days_back")
        .filter(f"days_back BETWEEN 0 AND {window_days - 1}")
        .selectExpr(
            "*",
            "dense_rank() OVER (PARTITION BY profile_id ORDER BY days_back) AS day_no",
        )
        .groupBy("profile_id", "window_end")
        .agg(
            *to_aliased_columns(
                peak_deposit_amt=sum_amount("amount"),
                deposit_day_cnt="bigint(max(day_no))",
                method_cnt="count(DISTINCT payment_method)",
                total_deposit_amt=to_money("max(overall_amt)"),
            )
        )
    )


def find_pass_through_withdrawals(cashier: DataFrame, play: DataFrame) -> DataFrame:
    """Return withdrawal days where stakes are under 10% of deposits since the previous withdrawal."""
    preceding_days_window = (
        "OVER (PARTITION BY profile_id ORDER BY summary_date"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    sum_aggs = to_aliased_columns(
        deposit_amt=sum_amount("deposit_amt"), stake_amt=sum_amount("stake_amt")
    )
    return (
        drop_null_player_day_keys(union_all(cashier, play))
        .groupBy(*PLAYER_DAY_KEYS)
        .agg(*sum_aggs, *to_aliased_columns(withdrawn=sum_amount("withdrawal_amt")))
        .selectExpr("*", "IF(withdrawn > 0, summary_date, NULL) AS withdrawn_on")
        .selectExpr("*", f"max(withdrawn_on) {preceding_days_window} AS previous_date")
        .groupBy("profile_id", "previous_date")
        .agg(
            *sum_aggs,
            *to_aliased_columns(
                withdrawal_date="max(withdrawn_on)", withdrawal_amt="max(withdrawn)"
            ),
        )
        .filter(
            "withdrawal_date IS NOT NULL AND deposit_amt > 0 AND stake_amt * 10 < deposit_amt"
        )
        .selectExpr(
            "profile_id", "withdrawal_date", "* EXCEPT (profile_id, withdrawal_date)"
        )
    )


def audit_sample(cashier: DataFrame, day: date, sample_size: int) -> DataFrame:
    """Return a deterministic sample of accounts, stratified by payment method.

    Each stratum keeps the `sample_size` accounts with the lowest SHA-256 of `<day>|<player id>`.
    """
    accounts_df = compute_day_balances(
        cashier.filter("profile_id IS NOT NULL"), day
    ).selectExpr(
        "payment_method",
        "profile_id",
        f"sha2(concat('{day}|', profile_id), 256) AS ticket",
        "closing_balance",
    )
    return top_n_per_group(
        accounts_df, ["payment_method"], "ticket", sample_size, weight="1"
    ).selectExpr(
        *accounts_df.columns,
        "group_weight AS population_cnt",
        f"group_weight / least(group_weight, {sample_size}) AS weight",
    )
