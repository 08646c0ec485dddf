"""Typed money movements, the common representation of amounts in all reports."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakefile.functions.markup import Element, raw_value
from stakefile.settings import Profile

# The regulator's codes for the channel, transaction types and funds types.
ONLINE = "RRI_online"
WAGER = "RRI_wager"
WIN = "RRI_baseGameWin"
REFUND = "RRI_refund"
DEPOSIT = "RRI_deposit"
WITHDRAWAL = "RRI_withdrawal"
REAL_MONEY = "RRI_realMoney"
BONUS_MONEY = "RRI_bonusMoney"


class Movement(NamedTuple):
    """The transaction type and funds type of the column named by `amount`."""

    trans_type: str
    funds_type: str
    amount: str

    def element(self, tag: str, profile: Profile) -> Element:
        return Element(
            tag,
            transClass=ONLINE,
            transType=self.trans_type,
            fundsType=self.funds_type,
            transAmt=raw_value(self.amount),
            currencyCode=profile.currency,
        )


def unpivot_movements(
    df: DataFrame,
    id_columns: Sequence[str],
    movements: Sequence[Movement],
    profile: Profile,
) -> DataFrame:
    """Unpivot each row into one row per movement, numbered from 1. Null and zero amounts are kept."""
    stack_args = ", ".join(
        f"{movement_no}, '{ONLINE}', '{movement.trans_type}', '{movement.funds_type}', {movement.amount}"
        for movement_no, movement in enumerate(movements, start=1)
    )
    output_columns = "movement_no, trans_class, trans_type, funds_type, trans_amt"
    return df.selectExpr(
        *id_columns, f"stack({len(movements)}, {stack_args}) AS ({output_columns})"
    ).withColumn("currency_code", F.lit(profile.currency))
