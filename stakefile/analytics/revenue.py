"""Monthly financial aggregates: the period return, player statements and registration cohorts."""

from pyspark.sql import DataFrame

from stakefile.analytics.play import AMOUNT_COLUMNS, MONTH, drop_null_player_day_keys
from stakefile.functions.sql import to_money, to_aliased_columns, sum_amount
from stakefile.operators.grouping import union_all
from stakefile.reports.activity import get_first_registrations


def compute_revenue_rollup(play: DataFrame) -> DataFrame:
    """Aggregate players and amounts by month and product, with totals over each labelled `all`.

    Rows are aggregated before being exploded to the rollup levels, and amounts are never shuffled
    at player granularity.
    """
    group_keys = ["month", "product"]
    dated_play_df = play.filter("summary_date IS NOT NULL").selectExpr(
        "*", f"{MONTH} AS month"
    )
    sum_aggs = to_aliased_columns(
        **{column: sum_amount(column) for column in AMOUNT_COLUMNS}
    )
    amounts_df = _explode_rollup_levels(
        dated_play_df.groupBy(*group_keys).agg(*sum_aggs)
    )
    players_df = _explode_rollup_levels(
        dated_play_df.select(*group_keys, "profile_id").distinct()
    ).distinct()
    return (
        union_all(amounts_df, players_df)
        .groupBy(*group_keys)
        .agg(*to_aliased_columns(player_cnt="count(profile_id)"), *sum_aggs)
        .selectExpr(
            "coalesce(date_format(month, 'yyyy-MM'), 'all') AS period",
            "* EXCEPT (month)",
        )
    )


def _explode_rollup_levels(df: DataFrame) -> DataFrame:
    month_levels_df = df.selectExpr(
        "* EXCEPT (month)", "explode(array(month, NULL)) AS month"
    )
    return month_levels_df.selectExpr(
        "* EXCEPT (product)", "explode(array(product, 'all')) AS product"
    )


def build_monthly_statements(cashier: DataFrame, play: DataFrame) -> DataFrame:
    """Sum each player's payments, play and tax by month, with opening and closing balances."""
    amount_columns = (
        "deposit_amt",
        "withdrawal_amt",
        "stake_amt",
        "win_amt",
        "refund_amt",
        "tax_amt",
    )
    net_change_expr = (
        "deposit_amt - withdrawal_amt - stake_amt + win_amt + refund_amt - tax_amt"
    )
    running_total_expr = (
        "sum(change_amt) OVER (PARTITION BY profile_id ORDER BY month_start)"
    )
    return (
        drop_null_player_day_keys(union_all(cashier, play))
        .groupBy("profile_id", *to_aliased_columns(month_start=MONTH))
        .agg(
            *to_aliased_columns(
                **{column: sum_amount(column) for column in amount_columns}
            )
        )
        .selectExpr("*", f"{net_change_expr} AS change_amt")
        .selectExpr("*", f"{to_money(running_total_expr)} AS closing_amt")
        .selectExpr(
            "profile_id",
            "month_start",
            f"{to_money('closing_amt - change_amt')} AS opening_amt",
            *amount_columns,
            "closing_amt",
        )
    )


def compute_registration_cohorts(player_dim: DataFrame, play: DataFrame) -> DataFrame:
    """Compute active players and revenue per monthly registration cohort and month of play."""
    player_cohorts_df = get_first_registrations(
        player_dim.filter("registration_date IS NOT NULL")
    ).selectExpr(
        "profile_id", "trunc(to_date(registration_date), 'month') AS cohort_month"
    )
    cohort_sizes_df = player_cohorts_df.groupBy("cohort_month").agg(
        *to_aliased_columns(cohort_size="count(*)")
    )
    return (
        drop_null_player_day_keys(play)
        .groupBy("profile_id", *to_aliased_columns(play_month=MONTH))
        .agg(*to_aliased_columns(revenue_amt="sum(revenue_amt)"))
        .join(player_cohorts_df, "profile_id")
        .filter("play_month >= cohort_month")
        .groupBy("cohort_month", "play_month")
        .agg(
            *to_aliased_columns(
                active_cnt="count(*)", revenue_amt=sum_amount("revenue_amt")
            )
        )
        .join(cohort_sizes_df, "cohort_month")
        .selectExpr(
            "cohort_month",
            "play_month",
            "int(months_between(play_month, cohort_month)) AS month_no",
            "cohort_size",
            "active_cnt",
            "active_cnt / cohort_size AS active_share",
            "revenue_amt",
        )
    )
