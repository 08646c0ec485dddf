"""Detect warehouse data quality issues that would propagate to reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stakefile.functions.sql import (
    filing_time,
    to_money,
    to_aliased_columns,
    net_amount,
    sum_amount,
)
from stakefile.operators.grouping import aggregate_with_player_counts, union_all
from stakefile.reports import casino
from stakefile.reports.fixed_odds import count_bets_and_slips
from stakefile.sources.warehouse import (
    MONEY_TYPE,
    WAREHOUSE_SCHEMAS,
    Warehouse,
    filter_by_report_date,
)

# The expected unique key of each table.
TABLE_KEYS = {
    "casino_kpi": ("summary_date", "profile_id", "game_name"),
    "sports_kpi": ("summary_date", "profile_id"),
    "bet": ("bet_id",),
    "bet_slip": ("bet_id",),
    "cashier": ("summary_date", "profile_id", "payment_method"),
    "player_dim": ("profile_id",),
    "player_profile": ("profile_id",),
}

# The joins used by the reports, as {join key: {source table: referenced table}}.
FOREIGN_KEYS = {
    "profile_id": {
        "casino_kpi": "player_dim",
        "sports_kpi": "player_dim",
        "cashier": "player_dim",
        "player_dim": "player_profile",
    },
    "bet_id": {"bet_slip": "bet", "bet": "bet_slip"},
}

# Each rule maps to the column being checked and the expression that it should equal.
CASINO_RULES = {
    "casino_revenue": (
        "ggr",
        net_amount("total_bet_amt", "total_payout", "cancelled_bet_amt"),
    ),
}
SPORTS_RULES = {
    "sports_revenue": ("ggr", net_amount("total_to", "total_payout", "cancelled_to")),
    "sports_stake": ("total_to", "coalesce(cash_to, 0) + coalesce(total_bonus_to, 0)"),
    "sports_payout": (
        "total_payout",
        "coalesce(cash_payout, 0) + coalesce(bonus_payout, 0)",
    ),
}


def compute_quality_metrics(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row counting null keys, duplicate rows and keys, and rows with negative values."""
    key_columns = TABLE_KEYS[table_name]
    schema = WAREHOUSE_SCHEMAS[table_name]
    measures = [
        c
        for c, dtype in schema.items()
        if dtype in ("bigint", MONEY_TYPE) and c not in key_columns
    ]
    has_negative = " OR ".join(f"{column} < 0" for column in measures) or "false"
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    return (
        df.groupBy(*(column for column in schema if column != "loaded_at"))
        .agg(*to_aliased_columns(copies="count(*)"))
        .groupBy(*key_columns)
        .agg(
            *to_aliased_columns(
                key_rows="sum(copies)",
                repeats="sum(copies - 1)",
                negatives=f"sum(copies) FILTER (WHERE {has_negative})",
            )
        )
        .agg(
            *to_aliased_columns(
                table_name=f"'{table_name}'",
                row_cnt="sum(key_rows)",
                null_key_cnt=f"sum(key_rows) FILTER (WHERE NOT ({key_not_null}))",
                repeated_row_cnt="sum(repeats)",
                repeated_key_cnt=f"count_if({key_not_null} AND key_rows > 1)",
                max_key_rows=f"max(key_rows) FILTER (WHERE {key_not_null})",
                negative_row_cnt="sum(negatives)",
            )
        )
        .fillna(0)
    )


def find_orphan_keys(warehouse: Warehouse, key: str) -> DataFrame:
    """Find `key` values missing from a referenced table, using one shuffle for all references."""
    references = FOREIGN_KEYS[key]
    tables = sorted({*references, *references.values()})
    key_occurrences = union_all(
        *(
            warehouse[table].selectExpr(key, f"loaded_at AS in_{table}")
            for table in tables
        )
    )
    key_stats = (
        key_occurrences.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(
            *to_aliased_columns(
                **{f"{table}_rows": f"count(in_{table})" for table in tables}
            ),
            *to_aliased_columns(
                **{f"{table}_first": f"min(in_{table})" for table in references}
            ),
        )
    )
    stack_args = ", ".join(
        f"'{source}', '{target}', {key}, {source}_rows, {source}_first, {target}_rows"
        for source, target in references.items()
    )
    columns = (
        "source_table, target_table, key_value, row_cnt, first_loaded_at, target_rows"
    )
    return (
        key_stats.selectExpr(f"stack({len(references)}, {stack_args}) AS ({columns})")
        .filter("row_cnt > 0 AND target_rows = 0")
        .drop("target_rows")
    )


def find_kpi_rule_violations(casino_kpi: DataFrame, sports_kpi: DataFrame) -> DataFrame:
    """Return one row per source row and violated rule, using a single scan and no shuffle."""
    sports = sports_kpi.selectExpr("*", "CAST(NULL AS string) AS game_name")
    return union_all(
        _find_rule_violations(casino_kpi, CASINO_RULES),
        _find_rule_violations(sports, SPORTS_RULES),
    )


def _find_rule_violations(
    df: DataFrame, rules: Mapping[str, tuple[str, str]]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', {to_money(stated)}, {to_money(computed)}"
        for name, (stated, computed) in rules.items()
    )
    stack_expr = (
        f"stack({len(rules)}, {stack_args}) AS (rule_name, stated_amt, computed_amt)"
    )
    return (
        df.selectExpr("*", stack_expr)
        .filter("stated_amt != computed_amt")
        .selectExpr(
            "rule_name",
            "summary_date",
            "profile_id",
            "game_name",
            "stated_amt",
            "computed_amt",
            f"{to_money('stated_amt - computed_amt')} AS difference_amt",
        )
    )


def reconcile_bet_counts(
    sports_kpi: DataFrame, bet: DataFrame, bet_slip: DataFrame
) -> DataFrame:
    """Reconcile each day's reported bet count with the stored bets and slips."""
    return (
        union_all(
            filter_by_report_date(sports_kpi), count_bets_and_slips(bet, bet_slip)
        )
        .groupBy("report_date")
        .agg(
            *to_aliased_columns(
                kpi_row_cnt="count(summary_date)",
                kpi_bet_cnt="coalesce(sum(total_bet_qty), 0)",
                bet_row_cnt="coalesce(sum(bet_row_cnt), 0)",
                bet_cnt="count(bet_id)",
                slipless_bet_cnt="count(bet_id) FILTER (WHERE slip_cnt IS NULL)",
            )
        )
        .selectExpr(
            "* EXCEPT (kpi_row_cnt)",
            "kpi_bet_cnt - bet_cnt AS difference_cnt",
            """CASE WHEN kpi_row_cnt = 0 THEN 'no_kpis'
                    WHEN bet_row_cnt = 0 THEN 'no_bets'
                    WHEN kpi_bet_cnt = bet_cnt THEN 'equal'
                    ELSE 'differs' END AS status""",
        )
    )


def find_restatements(casino_kpi: DataFrame) -> DataFrame:
    """Return on-time and final metrics for each day and game with rows loaded after filing time."""
    flagged_rows = filter_by_report_date(casino_kpi).selectExpr(
        "*", f"loaded_at <= {filing_time('report_date')} AS on_time"
    )
    player_filters = {"on_time_player_cnt": "on_time", "final_player_cnt": "true"}
    late_row_aggs = {
        "late_row_cnt": "count_if(NOT on_time)",
        "last_loaded_at": "max(loaded_at)",
    }
    amount_aggs = {
        "on_time_stake_amt": sum_amount("total_bet_amt", "on_time"),
        "final_stake_amt": sum_amount("total_bet_amt"),
        "on_time_revenue_amt": sum_amount("ggr", "on_time"),
        "final_revenue_amt": sum_amount("ggr"),
    }
    return (
        aggregate_with_player_counts(
            flagged_rows, casino.KEYS, player_filters, {**late_row_aggs, **amount_aggs}
        )
        .filter("late_row_cnt > 0")
        .selectExpr(*casino.KEYS, *late_row_aggs, *player_filters, *amount_aggs)
    )
