"""A small edge-case warehouse with nulls, duplicates, ties, extreme values and special characters.

All names and phone numbers are synthetic.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from stakefile.sources.warehouse import MONEY_TYPE, WAREHOUSE_SCHEMAS

SHARED_PLAYER_ID = 4_999_999_001
TEXTS = [
    None,
    "",
    " ",
    "Reel",
    "reel",
    "Reel ",
    "Re\x01el",
    "nan",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "A&B <\"x\"> 'y', \\z",
    "two\r\nlines\tand a tab",
    "\N{SLOT MACHINE}",
    "\N{HALFWIDTH WHITE CIRCLE}" + chr(0xFFFE),
    "x" * 1000,
]
PHONES = [
    None,
    "",
    "99",
    "n/a",
    "999000000000",
    "+999 111-222-333",
    "00999111222333",
    "\N{TELEPHONE RECEIVER}999444555666 <late & \x02>",
    "\N{FULLWIDTH DIGIT NINE}" * 12,
    *(f"9997000000{n:02}" for n in range(40)),
]

_MAX_AMOUNT = Decimal("9999999999999999.99")
_ROW_COUNTS = {
    "casino_kpi": 900,
    "cashier": 700,
    "player_dim": 120,
    "player_profile": 110,
}
_EDGE_DAYS = [
    date(1969, 12, 31),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 14),
    *[date(2024, 1, 15)] * 5,
    date(2024, 1, 16),
    date(2024, 1, 30),
    date(2024, 1, 31),
    date(2031, 5, 5),
]
_ONE_MICROSECOND = timedelta(microseconds=1)
_LOAD_DELAYS = [
    timedelta(hours=3),
    *[timedelta(hours=25)] * 3,
    timedelta(hours=26),
    timedelta(hours=26) + _ONE_MICROSECOND,
    timedelta(days=7, hours=26),
    timedelta(days=20),
]


def make_edge_case_warehouse(seed=7):
    rng = random.Random(seed)
    return {table: _generate_rows(table, rng) for table in WAREHOUSE_SCHEMAS}


def _generate_rows(table, rng):
    rows = []
    for _ in range(_ROW_COUNTS.get(table, 400)):
        random_day = date(2023, 12, 1) + timedelta(
            rng.randrange(rng.choice([60, 60, 93]))
        )
        day = rng.choice([random_day, rng.choice(_EDGE_DAYS)])
        row = {
            c: _generate_value(c, dtype, day, rng)
            for c, dtype in WAREHOUSE_SCHEMAS[table].items()
        }
        reloaded_row = {**row, "loaded_at": row["loaded_at"] + timedelta(days=2)}
        rows += [
            row,
            *rng.choice([[]] * 8 + [[row], [reloaded_row], [row, reloaded_row]]),
        ]
    rng.shuffle(rows)
    return rows


def _generate_value(column, dtype, day, rng):
    if column == "loaded_at":
        return datetime.combine(day, time.min) + rng.choice(_LOAD_DELAYS)
    if rng.random() < (0.25 if dtype == MONEY_TYPE else 0.06):
        return None
    if column == "profile_id":
        random_id = rng.choice([0, -7, 2**63 - 1, -(2**63), *range(1, 60)])
        return rng.choice([SHARED_PLAYER_ID, random_id, random_id])
    if column == "bet_id":
        return rng.choice([0, rng.randrange(150), rng.randrange(150)])
    if column == "msisdn":
        return rng.choice(PHONES[: rng.choice([9, None])])
    if dtype == "string":
        return rng.choice(["Reel", rng.choice(TEXTS), rng.choice(TEXTS)])
    if dtype == "date":
        return day
    if dtype == "timestamp_ntz":
        return datetime.combine(
            day, rng.choice([time.min, time.max, time(2, 30), time(13)])
        )
    if dtype == "bigint":
        return rng.choice([0, 0, -1, 1, 2, 40])
    if rng.random() < 0.01:
        return rng.choice([_MAX_AMOUNT, -_MAX_AMOUNT])
    return Decimal(
        rng.choice([0, 1, 50, 10_000, -1200, rng.randrange(10**6)])
    ).scaleb(-2)
