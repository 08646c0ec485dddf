"""Player-level views that supplement the two player reports."""

from pyspark.sql import DataFrame

from stakefile.functions.sql import to_aliased_columns
from stakefile.operators.grouping import first_non_null_sql, union_all
from stakefile.reports.activity import ACCOUNT_KEYS


def build_master_records(player_dim: DataFrame, player_profile: DataFrame) -> DataFrame:
    """Return one record per player, with the earliest loaded registration date and phone number."""
    return (
        union_all(
            player_dim.selectExpr("*", "true AS in_dim"),
            player_profile.selectExpr("*", "false AS in_dim"),
        )
        .filter("profile_id IS NOT NULL")
        .groupBy("profile_id")
        .agg(
            *to_aliased_columns(
                registration_date=first_non_null_sql("registration_date", "loaded_at"),
                msisdn=first_non_null_sql("msisdn", "loaded_at"),
                dim_row_cnt="count_if(in_dim)",
                profile_row_cnt="count_if(NOT in_dim)",
            )
        )
    )


def build_payment_method_lists(cashier: DataFrame) -> DataFrame:
    """Return each account with a list of all its player's payment methods, ordered by first use."""
    player_window = (
        "OVER (PARTITION BY profile_id ORDER BY first_date NULLS LAST, payment_method"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return (
        cashier.dropna(subset=ACCOUNT_KEYS)
        .groupBy(*ACCOUNT_KEYS)
        .agg(*to_aliased_columns(first_date="min(summary_date)"))
        .select(
            "*",
            *to_aliased_columns(
                all_methods=f"array_join(collect_list(payment_method) {player_window}, ', ')",
                method_cnt=f"count(*) {player_window}",
            ),
        )
    )
