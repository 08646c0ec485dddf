"""The casino report: stakes, wins, refunds and tax per game."""

from datetime import datetime

from pyspark.sql import DataFrame

from stakefile.functions.markup import Element, Markup, escaped_value, raw_value
from stakefile.functions.sql import to_aliased_columns
from stakefile.operators.grouping import aggregate_with_player_counts
from stakefile.reports.envelope import PERIOD_ATTRIBUTES
from stakefile.reports.movements import REAL_MONEY, WAGER, WIN, Movement
from stakefile.settings import Days, Profile
from stakefile.sources.warehouse import filter_by_report_date

CATEGORY = "RRI_casinoGame"
KEYS = ("report_date", "game_name")
PLAYER_COUNT_CONDITIONS = {"player_cnt": "true", "free_player_cnt": "free_bet_qty > 0"}
TOTALS = {
    "games_played_cnt": "sum(total_bet_qty)",
    "stake_amt": "sum(total_bet_amt)",
    "base_win_amt": "sum(total_payout)",
    "tax_player_income_amt": "sum(withheld_tax_amt)",
    "refund_amt": "sum(cancelled_bet_amt)",
    "revenue_amt": "sum(ggr)",
}
MOVEMENTS = (
    Movement(WAGER, REAL_MONEY, "stake_amt"),
    Movement(WIN, REAL_MONEY, "base_win_amt"),
)


def summary(casino_kpi: DataFrame, days: Days | None = None) -> DataFrame:
    """Compute player counts and totals per day and game.

    Game names are compared exactly, and null names form their own group.
    """
    return aggregate_with_player_counts(
        filter_by_report_date(casino_kpi, days), KEYS, PLAYER_COUNT_CONDITIONS, TOTALS
    )


def compute_totals(casino_kpi: DataFrame, days: Days | None = None) -> DataFrame:
    """Compute the summary without player counts, which avoids the only large shuffle."""
    return (
        filter_by_report_date(casino_kpi, days)
        .groupBy(*KEYS)
        .agg(*to_aliased_columns(**TOTALS))
    )


def record(profile: Profile, run_time: datetime) -> Markup:
    """Build the indented `gameSummary` element for a summary row."""
    game = Element(
        "game",
        gameName=escaped_value("game_name"),
        gameCategory=CATEGORY,
        gameType="RRI_other",
        gameVariant="RRI_none",
    )
    metrics = Element(
        "casinoGameSummary",
        stakeAmt=raw_value("stake_amt"),
        refundAmt=raw_value("refund_amt"),
        baseWinAmt=raw_value("base_win_amt"),
        gamesPlayedCnt=raw_value("games_played_cnt"),
        currencyCode=profile.currency,
    )
    element = Element(
        "gameSummary", **PERIOD_ATTRIBUTES, brandId=profile.brand
    ).holding(
        game,
        Element("gameSummaryDetail", metrics),
        Element(
            "gameMovementList", *(m.element("gameMovement", profile) for m in MOVEMENTS)
        ),
    )
    return element.indented(level=1)
