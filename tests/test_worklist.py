"""Tests that the refiling worklist identifies the reports that need to be refiled."""

from datetime import date, timedelta

import pytest

from stakefile.audits.queries import refiling_worklist
from stakefile.defaults import REPORT_DAY, RUN_TIME
from stakefile.functions import layout
from stakefile.settings import Days
from tests.support.by_hand import xml_path
from tests.support.odd_archive import report
from tests.support.tables import write_tables

DAYS = Days(date(2024, 1, 13), REPORT_DAY)
EVE = date(2024, 1, 14)
LATE = RUN_TIME + timedelta(hours=1)
# Each case pairs late-arriving rows with the (report, day, reason) worklist entries they produce.
ARRIVAL_CASES = {
    "late rows": (
        {
            "cashier": [
                (EVE, 1, "card", 5, None, LATE),
                (None, 1, "card", 5, None, LATE),
            ],
            "casino_kpi": [
                {"summary_date": EVE, "loaded_at": LATE},
                {"loaded_at": LATE},
            ],
            "player_profile": [(1, "999123456789", LATE)],
        },
        [
            (layout.ACTIVITY, EVE, "late_rows"),
            (layout.ACTIVITY, REPORT_DAY, "late_rows"),
            (layout.CASINO, EVE, "late_rows"),
            (layout.REGISTRATION, REPORT_DAY, "late_rows"),
        ],
    ),
    "undated account": (
        {"cashier": [(None, 1, None, 5, None, LATE)]},
        [(layout.ACTIVITY, day, "new_account") for day in DAYS],
    ),
    "later account": (
        {"cashier": [(LATE.date(), 2, "card", 5, None, LATE)]},
        [(layout.ACTIVITY, day, "new_account") for day in DAYS],
    ),
}


def test_truncated_and_empty_files_do_not_count_as_filings(spark, tmp_path):
    # The truncated files are synthetic test data.
    valid_xml = report().encode()
    after_late_load = LATE + timedelta(hours=1)
    files = [
        (xml_path(layout.CASINO, REPORT_DAY, 1), RUN_TIME, valid_xml),
        (xml_path(layout.CASINO, REPORT_DAY, 2), after_late_load, valid_xml[:-9]),
        (xml_path(layout.CASINO, EVE, 1), after_late_load, b""),
        (xml_path(layout.CASINO, DAYS.first, 1), LATE, valid_xml),
    ]
    kpi_rows = [
        {"summary_date": day, "loaded_at": LATE} for day in (DAYS.first, REPORT_DAY)
    ]
    worklist_df = refiling_worklist(
        spark, write_tables(tmp_path, casino_kpi=kpi_rows, report_archive=files)
    )
    assert sorted(worklist_df.collect()) == [
        (layout.CASINO, EVE, None, None, "no_whole_file"),
        (layout.CASINO, REPORT_DAY, RUN_TIME, LATE, "late_rows"),
    ]
