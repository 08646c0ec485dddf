"""Builders for the expected regulator XML, in the nested tuple format returned by `shape`."""

from stakefile.functions import layout
from tests.support.archive_jobs import strip_invalid_xml_chars


def element(tag, *children, **attributes):
    attribute_pairs = [
        (name, strip_invalid_xml_chars(str(v)))
        for name, v in attributes.items()
        if v is not None
    ]
    return tag, attribute_pairs, list(children)


def envelope(folder, day, report_id, serial, run_time):
    return [
        ("xmlns:rri", "urn:GSA:RRI:1.0:GSA:rri"),
        ("xmlns:xsi", "http://www.w3.org/2001/XMLSchema-instance"),
        ("version", "1.0"),
        ("operatorId", "ExampleOperator"),
        ("partitionId", "1"),
        ("periodType", "RRI_day"),
        ("periodStart", str(day)),
        (
            "reportType",
            "RRI_gameSummary" if folder in layout.GAME_FOLDERS else f"RRI_{folder}",
        ),
        ("reportId", report_id),
        ("seqNumber", f"{serial:03}"),
        ("dateTime", run_time.isoformat()),
    ]


def casino_record(row, day, run_time=None):
    summary = element(
        "casinoGameSummary",
        stakeAmt=row.stake_amt,
        refundAmt=row.refund_amt,
        baseWinAmt=row.base_win_amt,
        gamesPlayedCnt=row.games_played_cnt,
        currencyCode="UGX",
    )
    game_attrs = {
        "gameCategory": "RRI_casinoGame",
        "gameType": "RRI_other",
        "gameVariant": "RRI_none",
    }
    return element(
        "gameSummary",
        element("game", gameName=row.game_name, **game_attrs),
        element("gameSummaryDetail", summary),
        element(
            "gameMovementList",
            _movement_element("gameMovement", "wager", "realMoney", row.stake_amt),
            _movement_element(
                "gameMovement", "baseGameWin", "realMoney", row.base_win_amt
            ),
        ),
        periodType="RRI_day",
        periodStart=day,
        brandId="ExampleBrand",
    )


def fixed_odds_record(row, day, run_time=None):
    summary = element(
        "fixedOddsSummary",
        stakeAmt=row.stake_amt,
        freeStakeAmt=row.free_stake_amt,
        refundAmt=row.refund_amt,
        baseWinAmt=row.base_win_amt,
        betsPlacedCnt=row.bets_placed_cnt,
        revenueAmt=row.revenue_amt,
        taxPlayerIncomeAmt=row.tax_player_income_amt,
        currencyCode="UGX",
    )
    return element(
        "gameSummary",
        element("game", gameCategory="RRI_fixedOdds", gameType="RRI_sports"),
        element("gameSummaryDetail", summary),
        element(
            "gameMovementList",
            _movement_element("gameMovement", "wager", "realMoney", row.cash_wager_amt),
            _movement_element(
                "gameMovement", "baseGameWin", "realMoney", row.cash_win_amt
            ),
            _movement_element(
                "gameMovement", "wager", "bonusMoney", row.bonus_wager_amt
            ),
            _movement_element(
                "gameMovement", "baseGameWin", "bonusMoney", row.bonus_win_amt
            ),
            _movement_element("gameMovement", "refund", "realMoney", row.refund_amt),
        ),
        periodType="RRI_day",
        periodStart=day,
    )


def activity_record(row, day, run_time=None):
    def balance_element(tag, amount):
        balance_attrs = {
            "fundsType": "RRI_realMoney",
            "balanceAmt": amount,
            "currencyCode": "UGX",
        }
        return element(tag, element("summaryBalance", **balance_attrs))

    children = [element("player", playerId=row.profile_id)]
    for trans_type, amount in (
        ("deposit", row.deposit_amt),
        ("withdrawal", row.withdrawal_amt),
    ):
        detail_attrs = {
            "playerActivityDesc": row.payment_method,
            "playerActivityDateTime": day,
        }
        children += [
            element(
                "playerActivityDetail",
                playerActivity=f"RRI_{trans_type}",
                **detail_attrs,
            ),
            balance_element("startingBalanceList", row.opening_balance),
            element(
                "playerMovementList",
                _movement_element("playerMovement", trans_type, "realMoney", amount),
            ),
            balance_element("endingBalanceList", row.closing_balance),
        ]
    return element("playerActivity", *children, brandId="ExampleBrand")


def registration_record(row, day, run_time):
    phone_attrs = {"phoneCountry": row.phone_country, "phoneNumber": row.phone_number}
    phone = element(
        "playerPhone", phoneType="RRI_mobile", **phone_attrs, verifiedDateTime=day
    )
    status_attrs = {"playerStatus": "RRI_active", "operatorStatus": "ACTV"}
    return element(
        "playerRegistration",
        element("player", playerId=row.player_id),
        element("playerInfo", fromDateTime=run_time.isoformat()),
        element(
            "playerStatusInfo", **status_attrs, fromDateTime=day, verifiedDateTime=day
        ),
        element("playerPhoneList", phone),
        element(
            "playerIdentificationList",
            element("playerIdentification", countryCode="UG"),
        ),
        element(
            "playerExclusionList",
            element("playerExclusion", exclusionSource="RRI_player"),
        ),
        brandId="ExampleBrand",
        transDateTime=day,
    )


RECORD_BUILDERS = {
    layout.CASINO: casino_record,
    layout.FIXED_ODDS: fixed_odds_record,
    layout.ACTIVITY: activity_record,
    layout.REGISTRATION: registration_record,
}


def _movement_element(tag, trans_type, funds_type, amount):
    type_attrs = {
        "transClass": "RRI_online",
        "transType": f"RRI_{trans_type}",
        "fundsType": f"RRI_{funds_type}",
    }
    return element(tag, **type_attrs, transAmt=amount, currencyCode="UGX")
