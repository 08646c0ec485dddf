"""The fixed-odds report: sportsbook totals, split into cash and bonus money."""

from datetime import datetime

from pyspark.sql import DataFrame

from stakefile.functions.markup import Element, Markup, raw_value
from stakefile.functions.sql import to_aliased_columns
from stakefile.operators.grouping import aggregate_with_player_counts, union_all
from stakefile.operators.joins import bloom_filter_rows
from stakefile.reports.envelope import PERIOD_ATTRIBUTES
from stakefile.reports.movements import (
    BONUS_MONEY,
    REAL_MONEY,
    REFUND,
    WAGER,
    WIN,
    Movement,
)
from stakefile.settings import Days, Profile
from stakefile.sources.warehouse import filter_by_report_date

CATEGORY = "RRI_fixedOdds"
AMOUNTS = {
    "stake_amt": "sum(total_to)",
    "free_stake_amt": "sum(free_to)",
    "refund_amt": "sum(cancelled_to)",
    "base_win_amt": "sum(total_payout)",
    "tax_player_income_amt": "sum(withheld_tax)",
    "revenue_amt": "sum(ggr)",
    "cash_wager_amt": "sum(cash_to)",
    "cash_win_amt": "sum(cash_payout)",
    "bonus_wager_amt": "sum(total_bonus_to)",
    "bonus_win_amt": "sum(bonus_payout)",
}
TOTALS = {"bets_placed_cnt": "sum(total_bet_qty)", **AMOUNTS}
MOVEMENTS = (
    Movement(WAGER, REAL_MONEY, "cash_wager_amt"),
    Movement(WIN, REAL_MONEY, "cash_win_amt"),
    Movement(WAGER, BONUS_MONEY, "bonus_wager_amt"),
    Movement(WIN, BONUS_MONEY, "bonus_win_amt"),
    Movement(REFUND, REAL_MONEY, "refund_amt"),
)


def summary(
    sports_kpi: DataFrame, bet: DataFrame, bet_slip: DataFrame, days: Days | None = None
) -> DataFrame:
    """Summarize each day that has KPI rows. `games_played_cnt` is null on days without slips."""
    combined = union_all(
        filter_by_report_date(sports_kpi, days),
        count_bets_and_slips(bet, bet_slip, days),
    )
    # A bet's slips are counted once per bet row, including duplicates.
    games_played_sql = "sum(bet_row_cnt * total_games)"
    counts = {"games_played_cnt": games_played_sql, "kpi_cnt": "count(summary_date)"}
    return (
        aggregate_with_player_counts(
            combined, ["report_date"], {"player_cnt": "true"}, {**TOTALS, **counts}
        )
        .filter("kpi_cnt > 0")
        .selectExpr(
            "report_date", "player_cnt", "bets_placed_cnt", "games_played_cnt", *AMOUNTS
        )
    )


def totals(sports_kpi: DataFrame, days: Days | None = None) -> DataFrame:
    """Compute only the summary metrics that appear in the XML report."""
    return (
        filter_by_report_date(sports_kpi, days)
        .groupBy("report_date")
        .agg(*to_aliased_columns(**TOTALS))
    )


def count_bets_and_slips(
    bet: DataFrame, bet_slip: DataFrame, days: Days | None = None
) -> DataFrame:
    """Compute `bet_row_cnt`, `slip_cnt` and `total_games` per day and bet id.

    The last two are null for bets without slips. Both sides are aggregated before the join, so a
    frequent id on either side causes no fan-out.
    """
    placed_bets = filter_by_report_date(bet, days, "created")
    if days:
        # Slips have no date, so without a pre-filter a one-day report would shuffle their full
        # history. Ids mostly increase over time, so the range filter also prunes most of the scan.
        min_bet_id, max_bet_id = placed_bets.selectExpr(
            "min(bet_id)", "max(bet_id)"
        ).first()
        slips_in_range = bet_slip.filter(
            bet_slip.bet_id.between(min_bet_id, max_bet_id)
        )
        bet_slip = bloom_filter_rows(slips_in_range, placed_bets, "bet_id")
    bet_counts = placed_bets.groupBy("report_date", "bet_id").agg(
        *to_aliased_columns(bet_row_cnt="count(*)")
    )
    slip_counts = bet_slip.groupBy("bet_id").agg(
        *to_aliased_columns(slip_cnt="count(*)", total_games="sum(total_games)")
    )
    return bet_counts.join(slip_counts, "bet_id", "left").select(
        *bet_counts.columns, "slip_cnt", "total_games"
    )


def record(profile: Profile, run_time: datetime) -> Markup:
    """Build the indented `gameSummary` element for a summary row."""
    metrics = Element(
        "fixedOddsSummary",
        stakeAmt=raw_value("stake_amt"),
        freeStakeAmt=raw_value("free_stake_amt"),
        refundAmt=raw_value("refund_amt"),
        baseWinAmt=raw_value("base_win_amt"),
        betsPlacedCnt=raw_value("bets_placed_cnt"),
        revenueAmt=raw_value("revenue_amt"),
        taxPlayerIncomeAmt=raw_value("tax_player_income_amt"),
        currencyCode=profile.currency,
    )
    element = Element("gameSummary", **PERIOD_ATTRIBUTES).holding(
        Element("game", gameCategory=CATEGORY, gameType="RRI_sports"),
        Element("gameSummaryDetail", metrics),
        Element(
            "gameMovementList", *(m.element("gameMovement", profile) for m in MOVEMENTS)
        ),
    )
    return element.indented(level=1)
