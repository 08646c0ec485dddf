"""The activity report: balances, deposits and withdrawals per account.

An account is identified by a player and a payment method, either of which may be null. Its balance
is deposits minus withdrawals; stakes and wins are excluded. Every account in the ledger is reported
every day, even if it is dormant or its first transaction comes later.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame

from stakefile.functions.markup import (
    MarkupExpression,
    Element,
    Markup,
    escaped_value,
    raw_value,
)
from stakefile.functions.sql import to_money, to_aliased_columns, sum_amount
from stakefile.operators.joins import salted_left_join
from stakefile.reports.calendar import explode_date_spans
from stakefile.reports.movements import DEPOSIT, REAL_MONEY, WITHDRAWAL, Movement
from stakefile.runtime import checkpoint_to_storage, get_task_count
from stakefile.settings import Days, Profile

ACCOUNT_KEYS = ("profile_id", "payment_method")
BALANCE_COLUMNS = (
    "opening_balance",
    "deposit_amt",
    "withdrawal_amt",
    "closing_balance",
)
MOVEMENTS = (
    Movement(DEPOSIT, REAL_MONEY, "deposit_amt"),
    Movement(WITHDRAWAL, REAL_MONEY, "withdrawal_amt"),
)


def compute_balances(
    cashier: DataFrame, player_dim: DataFrame, days: Days
) -> DataFrame:
    """Compute balances per day and account, with the player's earliest registration date."""
    if len(days) > 1:
        return explode_date_spans(compute_balance_spans(cashier, player_dim, days))
    balances = compute_day_balances(cashier, days.first)
    return balances.join(
        get_first_registrations(player_dim), "profile_id", "left"
    ).selectExpr(
        "report_date", *ACCOUNT_KEYS, "registration_date", "active", *BALANCE_COLUMNS
    )


def compute_day_balances(cashier: DataFrame, day: date) -> DataFrame:
    """Compute every account's balances for one day in a single aggregation.

    `active` is true if the account has a ledger row on that day.
    """
    on_day = f"summary_date = DATE '{day}'"
    before_day = f"summary_date < DATE '{day}'"
    return (
        cashier.groupBy(*ACCOUNT_KEYS)
        .agg(
            *to_aliased_columns(
                active=f"count_if({on_day}) > 0",
                opening_balance=to_money(
                    f"{sum_amount('deposit_amt', before_day)} - {sum_amount('withdrawal_amt', before_day)}"
                ),
                deposit_amt=sum_amount("deposit_amt", on_day),
                withdrawal_amt=sum_amount("withdrawal_amt", on_day),
            )
        )
        .selectExpr(
            f"DATE '{day}' AS report_date",
            "*",
            f"{to_money('opening_balance + deposit_amt - withdrawal_amt')} AS closing_balance",
        )
    )


def get_first_registrations(player_dim: DataFrame) -> DataFrame:
    """Return each player's earliest registration date, deduplicated to avoid join fan-out."""
    return (
        player_dim.filter("profile_id IS NOT NULL")
        .groupBy("profile_id")
        .agg(*to_aliased_columns(registration_date="min(registration_date)"))
    )


def compute_balance_spans(
    cashier: DataFrame, player_dim: DataFrame, days: Days
) -> DataFrame:
    """Compute balances with one row per account and date span in which the amounts are unchanged.

    Earlier history is aggregated into the day before the range, and rows that do not affect the
    balances into the day after it. Each account therefore shuffles at most one row per day however
    active it is, and the full cross product of accounts and days is never shuffled.
    """
    start_date = f"DATE '{days.first}'"
    end_date = f"DATE '{days.last}'"
    account_window = "OVER (PARTITION BY profile_id, payment_method ORDER BY day)"
    daily_balances = (
        cashier.groupBy(*ACCOUNT_KEYS, *to_aliased_columns(day=_clamped_day_sql(days)))
        .agg(
            *to_aliased_columns(
                paid_in=sum_amount("deposit_amt"),
                taken_out=sum_amount("withdrawal_amt"),
            )
        )
        .repartition(get_task_count(cashier.sparkSession), "profile_id")
        .join(get_first_registrations(player_dim), "profile_id", "left")
        .select(
            "*",
            *to_aliased_columns(
                balance=to_money(f"sum(paid_in - taken_out) {account_window}"),
                unused_from=f"IF(row_number() {account_window} = 1, {start_date}, NULL)",
                quiet_until=f"coalesce(lead(day) {account_window} - 1, {end_date})",
            ),
        )
    )
    zero = to_money("0")
    opening_balance = to_money("balance - paid_in + taken_out")
    spans_sql = f"""stack(3,
        unused_from, day - 1,     false, {zero},   {zero},  {zero},    {zero},
        day,         day,         true,  {opening_balance}, paid_in, taken_out, balance,
        day + 1,     quiet_until, false, balance,  {zero},  {zero},    balance
    ) AS (first_day, last_day, active, {", ".join(BALANCE_COLUMNS)})"""
    return daily_balances.selectExpr(
        *ACCOUNT_KEYS, "registration_date", spans_sql
    ).filter(f"first_day >= {start_date} AND last_day BETWEEN first_day AND {end_date}")


def legacy_balances(cashier: DataFrame, player_dim: DataFrame, days: Days) -> DataFrame:
    """Compute balances with the two bugs of legacy filings, to explain or continue filed figures.

    Amounts are multiplied by the player's number of `player_dim` rows, and a balance stays zero
    until the account has both a deposit and a withdrawal.
    """
    window_spec = "PARTITION BY profile_id, payment_method ORDER BY day"

    def running_balance_sql(frame_end: str) -> str:
        window = (
            f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
        )
        return f"sum(paid_in) {window} - sum(taken_out) {window}"

    spans = (
        cashier.groupBy(*ACCOUNT_KEYS, *to_aliased_columns(day=_clamped_day_sql(days)))
        .agg(
            *to_aliased_columns(
                paid_in="sum(deposit_amt)", taken_out="sum(withdrawal_amt)"
            )
        )
        .select(
            "*",
            *to_aliased_columns(
                before=running_balance_sql("1 PRECEDING"),
                after=running_balance_sql("CURRENT ROW"),
                first_day=f"IF(row_number() OVER ({window_spec}) = 1, DATE '{days.first}', day)",
                last_day=f"coalesce(lead(day) OVER ({window_spec}) - 1, DATE '{days.last}')",
            ),
        )
        .filter("first_day <= last_day")
    )
    registrations = player_dim.groupBy("profile_id", "registration_date").agg(
        *to_aliased_columns(copies="count(*)")
    )
    amount_exprs = {
        "opening_balance": "IF(report_date <= day, before, after)",
        "deposit_amt": "IF(report_date = day, paid_in, NULL)",
        "withdrawal_amt": "IF(report_date = day, taken_out, NULL)",
        "closing_balance": "IF(report_date < day, before, after)",
    }
    joined = salted_left_join(checkpoint_to_storage(spans), registrations, "profile_id")
    return explode_date_spans(joined).selectExpr(
        "report_date",
        "profile_id",
        "registration_date",
        "payment_method",
        "IF(report_date = day, day, to_date(registration_date)) AS summary_date",
        *(
            f"{to_money(f'{sql} * coalesce(copies, 1)')} AS {name}"
            for name, sql in amount_exprs.items()
        ),
    )


def _clamped_day_sql(days: Days) -> str:
    """Return SQL that clamps `summary_date` to between the day before and the day after `days`.

    Null dates map to the day after.
    """
    start_date = f"DATE '{days.first}'"
    end_date = f"DATE '{days.last}'"
    return f"IF(summary_date <= {end_date}, greatest(summary_date, {start_date} - 1), {end_date} + 1)"


def find_duplicate_player_ids(player_dim: DataFrame) -> DataFrame:
    """Return the ids duplicated in `player_dim`, for which the report must pick a registration date."""
    return (
        player_dim.filter("profile_id IS NOT NULL")
        .groupBy("profile_id")
        .agg(*to_aliased_columns(row_cnt="count(*)"))
        .filter("row_cnt > 1")
    )


def record(profile: Profile, run_time: datetime | MarkupExpression) -> Markup:
    """Build the `playerActivity` element for one account and day: deposit first, then withdrawal."""

    def build_balance_list(tag: str, amount_column: str) -> Element:
        balance = Element(
            "summaryBalance",
            fundsType=REAL_MONEY,
            balanceAmt=raw_value(amount_column),
            currencyCode=profile.currency,
        )
        return Element(tag, balance)

    children = [Element("player", playerId=raw_value("profile_id"))]
    for movement in MOVEMENTS:
        children += [
            Element(
                "playerActivityDetail",
                playerActivity=movement.trans_type,
                playerActivityDesc=escaped_value("payment_method"),
                playerActivityDateTime=raw_value("report_date"),
            ),
            build_balance_list("startingBalanceList", "opening_balance"),
            Element("playerMovementList", movement.element("playerMovement", profile)),
            build_balance_list("endingBalanceList", "closing_balance"),
        ]
    return Element("playerActivity", *children, brandId=profile.brand).compact()
