"""Tests for filing with custom folder names, attribute spellings, currencies and balance logic."""

from datetime import date

import pytest

from stakefile.archive.inventory import with_file_keys
from stakefile.conventions import LEGACY, Conventions
from stakefile.defaults import REPORT_DAY
from stakefile.functions import layout
from stakefile.plain_sql import get_plain_sql
from stakefile.reports.activity import legacy_balances
from stakefile.reports.queries import player_balances, player_balances_legacy
from stakefile.settings import Days
from stakefile.sources.warehouse import read_tables
from tests.support.by_hand import xml_path
from tests.support.tables import assert_same_rows, fetch_sql_rows

DAY = Days.single(REPORT_DAY)
SETTINGS = {
    "folders": {layout.CASINO: "Casino_Games", layout.ACTIVITY: "Accounts"},
    "currencies": LEGACY.currencies,
    "spellings": {**LEGACY.spellings, "periodStart": "from", "seqNumber": "serial"},
    "legacy_balances": True,
}


def test_multi_day_legacy_balances_match_single_day_results(spark, data_dir):
    days = Days(date(2024, 1, 12), date(2024, 1, 17))
    sql = get_plain_sql(player_balances_legacy)
    expected_per_day = [
        fetch_sql_rows(data_dir, sql.replace(str(REPORT_DAY), str(day))) for day in days
    ]
    actual_df = legacy_balances(
        *read_tables(spark, data_dir, "cashier", "player_dim"), days
    )
    assert_same_rows(actual_df.collect(), sum(expected_per_day, []))


@pytest.mark.parametrize(
    "settings",
    [
        {"folders": {"poker": "Poker"}},
        {"folders": {layout.CASINO: "../up"}},
        {"folders": {layout.CASINO: layout.ACTIVITY}},
        {"spellings": {"reportId": "version"}},
        {"currencies": {layout.CASINO: "shillings"}},
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Conventions(**settings)
