"""A small synthetic archive of well-formed, legacy and deliberately corrupted files."""

import io
import warnings
import zipfile
from datetime import date, datetime, timedelta

from stakefile.functions.layout import ACTIVITY, CASINO, FIXED_ODDS, REGISTRATION
from tests.support.by_hand import XML_DECLARATION, LEGACY_END, xml_path, zip_path

DAY = date(2024, 1, 15)
EVE, MORROW, LATER = (DAY + timedelta(days) for days in (-1, 1, 3))


def make_edge_case_archive():
    files = {
        **_make_game_files(),
        **_make_activity_files(),
        **_make_registration_files(),
        **_make_nonconforming_files(),
    }
    files = {path: c.encode() if isinstance(c, str) else c for path, c in files.items()}
    files |= _make_packages(files)
    return [
        (
            path,
            datetime(2024, 1, 16, 23, 59, 59) + timedelta(seconds=index // 3),
            content,
        )
        for index, (path, content) in enumerate(files.items())
    ]


def report(*records, envelope='periodStart="2024-01-15" seqNumber="001" reportId="ab"'):
    root_tag = f'<rri:gamingReport xmlns:rri="urn:GSA:RRI:1.0:GSA:rri" {envelope}>'
    return f"{XML_DECLARATION}\n{root_tag}{''.join(records)}</rri:gamingReport>\n"


def _legacy_report_xml(*parts):
    return f"{XML_DECLARATION}{''.join(parts)}{LEGACY_END} \n"


def _legacy_envelope_xml(*records):
    return (
        '<rri:gamingReport xmlnsrri="urn:GSA:RRI:1.0:GSA:rri" xmlnsxsi="urn:x" operatiorId="O"'
        ' partionId="1" reportid="cd" seqNumber="1" dateTime="2024-01-16T20:05.00:20:05">'
        f"{''.join(records)}</rri:gamingReport>"
    )


def _game_xml(name, stake="1.00", win="2", lists=1):
    name_attr = "" if name is None else f' gameName="{name}"'
    summary_attrs = f'stakeAmt="{stake}" baseWinAmt="{win}" gamesPlayedCnt="{win}" betsPlacedCnt="007"'
    movements = (
        f'<gameMovementList><gameMovement transAmt="{stake}"/></gameMovementList>'
        * lists
    )
    return (
        f'<gameSummary><game gameId="nan"{name_attr}/><gameSummaryDetail> <casinoGameSummary'
        f" {summary_attrs}/></gameSummaryDetail>{movements}</gameSummary>"
    )


def _account_xml(
    player_id, payment_method, opening_balance, deposit, withdrawal, closing_balance
):
    description_attr = (
        "" if payment_method is None else f' playerActivityDesc="{payment_method}"'
    )
    activities = (
        f"<playerActivityDetail{description_attr}/>"
        f'<startingBalanceList><summaryBalance balanceAmt="{start}"/></startingBalanceList>'
        f'<playerMovementList><playerMovement transType="RRI_{trans_type}" transAmt="{amount}"/>'
        f'</playerMovementList><endingBalanceList><summaryBalance balanceAmt="{end}"/>'
        "</endingBalanceList>"
        for trans_type, start, amount, end in (
            ("deposit", opening_balance, deposit, 999),
            ("withdrawal", 999, withdrawal, closing_balance),
        )
    )
    return f'<player playerId="{player_id}"/>{"".join(activities)}'


def _activity_xml(*accounts):
    return f"<playerActivity>{''.join(_account_xml(*account) for account in accounts)}</playerActivity>"


def _player_xml(player_id, phone):
    phone_xml = (
        f'<playerPhone phoneCountry="{(phone or "")[:3]}" phoneNumber="{phone}"/>'
    )
    phone_list_xml = (
        ""
        if phone is None
        else f"<playerPhoneList>{phone_xml}<playerPhone/></playerPhoneList>"
    )
    return f'<player playerId="{player_id}"/><playerStatusInfo playerStatus=" RRI_active"/>{phone_list_xml}'


def _registration_xml(*players, day="2024-01-15"):
    children = "".join(_player_xml(*player) for player in players)
    return f'<playerRegistration transDateTime="{day}">{children}</playerRegistration>'


def _make_game_files():
    numeric_strings = [
        "None",
        "1.234",
        "+1",
        " 1",
        "1e3",
        "1.",
        ".5",
        "-0",
        "9" * 27,
        "9" * 19,
        "1&#10;",
    ]
    numeric_strings += ["\N{ARABIC-INDIC DIGIT ONE}", "0" * 50 + "1", str(-(2**63))]
    well_formed = report(
        _game_xml("Reel"),
        _game_xml(None),
        _game_xml(""),
        _game_xml("Reel", "5"),
        _game_xml("gone"),
    )
    casino_by_serial = {
        1: well_formed,
        2: report(
            _game_xml("Reel", "1.0"),
            _game_xml(None, "None"),
            _game_xml("A&amp;B&#10;"),
            _game_xml(""),
        ),
        3: well_formed[:-30],
        4: report(envelope='seqNumber="0004" periodStart="2024-01-15"'),
        6: "",
        7: _legacy_report_xml(
            _legacy_envelope_xml(
                _game_xml("a&#10;&lt;", "nan", "3.50", lists=2), _game_xml("b")
            )
        ),
        8: _legacy_report_xml(
            _legacy_envelope_xml(), _legacy_envelope_xml(_game_xml("twice"))
        ),
        9: _legacy_report_xml(_legacy_envelope_xml(_game_xml("cut"))[:-40]),
        10: well_formed.encode("utf-16"),
        11: well_formed.replace("gone", "caf\xe9").encode("latin-1"),
        12: well_formed.replace("gamingReport", "other"),
        13: well_formed + "<more/>",
        14: b"\xef\xbb\xbf"
        + report(*(_game_xml(f"g{n}", n, n) for n in numeric_strings)).encode(),
        1000: report(
            "<!-- no record --><other/>text",
            _game_xml("Reel", "7"),
            _game_xml("Reel", "x"),
        ),
        1001: " \n",
    }
    return {
        **{
            xml_path(CASINO, DAY, serial): content
            for serial, content in casino_by_serial.items()
        },
        xml_path(CASINO, EVE, 1): well_formed,
        xml_path(CASINO, EVE, 3): report(envelope=""),
        xml_path(CASINO, date(2022, 2, 28), 999_999_999): well_formed,
        xml_path(FIXED_ODDS, DAY, 1): report(_game_xml(None, lists=5)),
        xml_path(FIXED_ODDS, DAY, 2): _legacy_report_xml(
            _legacy_envelope_xml(_game_xml("nan", win="None"))
        ),
        xml_path(FIXED_ODDS, MORROW, 2): _legacy_report_xml(_legacy_envelope_xml()),
    }


def _make_activity_files():
    day1_accounts = [
        (1, "card", 0, 10, 4, 6),
        (1, None, 0, 1, 0, 2),
        (2, "", 5, "None", 0, 5),
    ]
    day2_accounts = [
        (1, "card", 7, 0, 0, 8),
        (1, None, "2.0", 0, 0, 2),
        (2, "", 4, 0, 0, 4),
    ]
    multi_account_xml = _activity_xml(
        (1, "nan", 1, 2, 2, 9), ("x", " a ", "nan", 0, 0, 1), (1, None, 1, 2, 2, 9)
    )
    commented_out_envelope = '<!-- <rri:gamingReport seqNumber="9"> -->'
    return {
        xml_path(ACTIVITY, DAY, 2): report(
            *map(_activity_xml, day1_accounts), envelope="reportId='a>b'"
        ),
        xml_path(ACTIVITY, DAY, 3): _legacy_report_xml(
            _legacy_envelope_xml(), _legacy_envelope_xml(multi_account_xml)
        ),
        xml_path(ACTIVITY, DAY, 4): _legacy_report_xml(
            _legacy_envelope_xml(multi_account_xml.rpartition("</")[0])
        ),
        xml_path(ACTIVITY, DAY, 999): report(
            _activity_xml((1, "card", 0, 0, 0, 77)),
            envelope="note=' seqNumber=\"5\"' seqNumber = '999'",
        ).replace("\n", commented_out_envelope, 1),
        xml_path(ACTIVITY, DAY, 20_000): report(
            _activity_xml(("None", "card", 0, 0, 0, 1))
        ),
        xml_path(ACTIVITY, MORROW, 1): report(
            *map(_activity_xml, day2_accounts), "<playerActivity/>"
        ),
        xml_path(ACTIVITY, MORROW, 2): report(*map(_activity_xml, day2_accounts))[:-25],
        xml_path(ACTIVITY, LATER, 1): report(_activity_xml((1, "card", 50, 0, 0, 50))),
    }


def _make_registration_files():
    players = [
        (1, "+999 1"),
        (1, "0099"),
        (2, None),
        (3, ""),
        (2**63, "1"),
        ("x", "nan"),
    ]
    date_strings = [
        "2024-02-30",
        "20240115",
        "2024-1-5",
        "2024-01-15T00:00:00",
        "0000-01-01",
    ]
    return {
        xml_path(REGISTRATION, EVE, 1): report(),
        xml_path(REGISTRATION, DAY, 1): report(*map(_registration_xml, players)),
        xml_path(REGISTRATION, DAY, 2): _legacy_report_xml(
            _legacy_envelope_xml(), _registration_xml(*players)
        ),
        xml_path(REGISTRATION, DAY, 3): report(
            *(_registration_xml((n, "9")) for n in range(30))
        ),
        xml_path(REGISTRATION, MORROW, 1): report(
            *(_registration_xml((2, "9"), day=d) for d in date_strings)
        ),
    }


def _make_nonconforming_files():
    valid_path = xml_path(CASINO, DAY, 1)
    directory = valid_path.rpartition("/")[0]
    paths = [
        f"{valid_path}.bak",
        f"{valid_path}\n",
        f"old/{valid_path}",
        f"{directory}/sub/nested.xml",
        f"{directory}/.hidden.xml",
        f"{directory}/_50% [a]*?#:+.XML",
        "notes.txt",
        valid_path.replace(".xml", " copy.xml"),
        valid_path.replace("January", "February"),
        valid_path.replace("20240115", "20240132"),
        valid_path.replace("2024", "0000"),
        valid_path.replace("_20240115", "_20240116"),
        valid_path.replace(CASINO, ACTIVITY),
        *(
            valid_path.replace("_001_", f"_{n}_")
            for n in ("000", "01", "0001", "+01", "1000000000")
        ),
    ]
    return dict.fromkeys(paths, report(_game_xml("stray")))


def _make_packages(files):
    def get_member(folder, day, serial):
        path = xml_path(folder, day, serial)
        return path.rpartition("/")[2], files[path]

    valid_zip = make_zip(get_member(CASINO, DAY, 1))
    name, content = get_member(ACTIVITY, DAY, 2)
    return {
        zip_path(CASINO, DAY, 1): valid_zip,
        zip_path(CASINO, DAY, 2): make_zip(
            get_member(CASINO, DAY, 1), get_member(CASINO, DAY, 2)
        ),
        zip_path(CASINO, DAY, 3): valid_zip[:-10],
        zip_path(CASINO, DAY, 4): make_zip(),
        zip_path(CASINO, DAY, 6): b"",
        zip_path(CASINO, DAY, 7): valid_zip[:90] + b"\xff\x00\xff" + valid_zip[93:],
        zip_path(ACTIVITY, DAY, 1): make_zip(
            (name, content), (name, b"x"), get_member(ACTIVITY, DAY, 3)
        ),
        "elsewhere.zip": make_zip(("notes.txt", b"x"), ("folder/", b"")),
        "upper.ZIP": valid_zip,
    }


def make_zip(*members):
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as package:
        for name, content in members:
            package.writestr(name, content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
