"""Brute-force reference archive jobs. Each yields the expected rows of the query with its name."""

import hashlib
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, pairwise

from stakefile.defaults import PERIOD
from stakefile.functions import layout
from stakefile.functions.layout import ACTIVITY, CASINO, REGISTRATION
from tests.support.by_hand import (
    archive,
    parse_amount,
    parse_date,
    parse_integer,
    children,
    find,
    list_report_files,
    text,
    read_zip_members,
    xml_path,
    zip_path,
)
from tests.support.tables import read_rows


def report_file_scan(data_dir):
    for f in archive(data_dir):
        size = len(f.content)
        is_xml = f.name.endswith(".xml")
        yield f.path, f.name, size, size / 2**20, is_xml, f.folder, f.day, f.serial


def filing_calendar(data_dir):
    for folder in layout.FOLDERS:
        for day in PERIOD:
            files = [
                file for file in list_report_files(data_dir, folder) if file.day == day
            ]
            max_serial = max((file.serial for file in files), default=0)
            gaps = set(range(1, max_serial)) - {file.serial for file in files}
            first_filed_at = min((file.modified_at for file in files), default=None)
            is_late = first_filed_at and (first_filed_at.date() - day).days > 1
            status = "late" if is_late else "on_time" if files else "unfiled"
            size = sum(len(file.content) for file in files)
            first_gap = min(gaps, default=None)
            yield folder, day, status, len(files), size, max_serial, len(
                gaps
            ), first_gap, first_filed_at


def filed_envelopes(data_dir):
    names = (
        "operatorId",
        "periodStart",
        "reportType",
        "reportId",
        "seqNumber",
        "dateTime",
    )
    for f in list_report_files(data_dir):
        attributes = {name: text(f.envelope, name) for name in names}
        matches_path = (
            attributes["periodStart"],
            parse_integer(attributes["seqNumber"]),
        ) == (str(f.day), f.serial)
        derived_fields = (
            (len(children(f.envelope)), matches_path) if f.envelope else (None, None)
        )
        yield f.path, f.folder, f.day, f.serial, f.status, *attributes.values(), *derived_fields


def filed_game_summaries(data_dir):
    files = [
        file
        for file in list_report_files(data_dir, *layout.GAME_FOLDERS)
        if file.envelope
    ]
    latest_files = {(file.folder, file.day): file for file in files}
    for f in files:
        for record_number, record in enumerate(f.records("gameSummary"), start=1):
            metrics = find(find(record, "gameSummaryDetail"), "*")
            play_count = text(
                metrics, "gamesPlayedCnt" if f.folder == CASINO else "betsPlacedCnt"
            )
            yield (
                *(f.folder, f.day, f.serial, record_number, *_parse_game(record)),
                parse_amount(text(metrics, "refundAmt")),
                parse_integer(play_count),
                len(record.getElementsByTagName("gameMovement")),
                latest_files[f.folder, f.day] is f,
            )


def filed_player_activity(data_dir):
    for file in list_report_files(data_dir, ACTIVITY):
        for record_number, record in enumerate(file.records("playerActivity"), start=1):
            yield (
                *(file.day, file.serial, record_number, _parse_player_id(record)),
                text(find(record, "playerActivityDetail"), "playerActivityDesc"),
                parse_amount(
                    text(find(find(record, "startingBalanceList"), "*"), "balanceAmt")
                ),
                _parse_movement_amount(record, "RRI_deposit"),
                _parse_movement_amount(record, "RRI_withdrawal"),
                parse_amount(
                    text(find(find(record, "endingBalanceList", -1), "*"), "balanceAmt")
                ),
            )


def filed_registrations(data_dir):
    for file in list_report_files(data_dir, REGISTRATION):
        for record_number, record in enumerate(
            file.records("playerRegistration"), start=1
        ):
            yield (
                *(file.day, file.serial, record_number, _parse_player_id(record)),
                parse_date(text(record, "transDateTime")),
                text(find(record, "playerStatusInfo"), "playerStatus"),
                *_parse_phone(record),
                text(find(record, "playerIdentification"), "countryCode"),
            )


def legacy_game_report_repair(data_dir):
    """Yield the expected rows, excluding the repaired text column."""
    for file in list_report_files(data_dir, *layout.GAME_FOLDERS):
        body = file.legacy_body
        if body and len(children(body)) == 1:
            envelope, elements = children(body)[0], body.getElementsByTagName("*")
            name, _, win = _parse_game(find(envelope, "gameSummary"))
            timestamp = text(envelope, "dateTime")
            yield (
                *(file.path, text(envelope, "reportid"), f"{file.serial:03}"),
                *(timestamp[:11] + timestamp[-8:], _nan_to_none(name), win),
                sum(element.tagName == "gameMovement" for element in elements),
                sum(
                    value == "nan"
                    for e in elements
                    for _, value in e.attributes.items()
                ),
            )


def legacy_activity_recovery(data_dir):
    for record_key, record in _iter_legacy_records(data_dir, ACTIVITY):
        opening, closing = (
            parse_amount(text(find(record, "summaryBalance", index), "balanceAmt"))
            for index in (0, -1)
        )
        filed_deposit = _parse_movement_amount(record, "RRI_deposit")
        withdrawal = _parse_movement_amount(record, "RRI_withdrawal")
        deposit = (
            None
            if None in (opening, closing, withdrawal)
            else closing - opening + withdrawal
        )
        method = _nan_to_none(
            text(find(record, "playerActivityDetail"), "playerActivityDesc")
        )
        yield *record_key, _parse_player_id(
            record
        ), method, opening, filed_deposit, deposit, withdrawal, closing


def legacy_registration_recovery(data_dir):
    for record_key, record in _iter_legacy_records(data_dir, REGISTRATION):
        yield *record_key, _parse_player_id(record), *map(
            _nan_to_none, _parse_phone(record)
        )


def resequence_reports(data_dir):
    files = [
        file
        for file in list_report_files(data_dir, *layout.PLAYER_FOLDERS)
        if file.envelope
    ]
    for (folder, day), group in groupby(
        files, key=lambda file: (file.folder, file.day)
    ):
        for serial, f in enumerate(group, start=1):
            old_seq_number = text(f.envelope, "seqNumber")
            report_id = text(f.envelope, "reportId")
            new_path = xml_path(folder, day, serial)
            yield f.path, new_path, old_seq_number, f"{serial:03}", report_id, len(
                children(f.envelope)
            )


def zip_packages(data_dir):
    for package, members in _get_expected_members(data_dir).items():
        for name, content in members.items():
            yield package, name, len(content), hashlib.sha256(content).hexdigest(), len(
                members
            )


def delivery_manifest(data_dir):
    for file in archive(data_dir):
        if file.path.endswith(".zip"):
            members, size = read_zip_members(file.content), len(file.content)
            xml_sizes = [
                len(content) for name, content in members or [] if name.endswith(".xml")
            ]
            totals = (
                (None, None) if members is None else (len(xml_sizes), sum(xml_sizes))
            )
            yield file.path, file.name, size, size, 0, *totals, bool(xml_sizes)


def package_content_audit(data_dir):
    expected = _get_expected_members(data_dir)
    actual = {
        f.path: read_zip_members(f.content)
        for f in archive(data_dir)
        if f.path.endswith(".zip")
    }
    for package in {*expected, *actual}:
        members = actual.get(package) or []
        for name in {*expected[package], *dict(members)}:
            status_conditions = {
                "no_package": package not in actual,
                "damaged_package": actual.get(package) is None,
                "missing": name not in dict(members),
                "extra": name not in expected[package],
                "differs": any(
                    n == name and c != expected[package].get(n) for n, c in members
                ),
                "ok": True,
            }
            yield package, name, next(
                status for status, condition in status_conditions.items() if condition
            )


def refiling_differences(data_dir):
    files = [file for file in list_report_files(data_dir, CASINO) if file.envelope]
    for before, after in pairwise(files):
        old, new = (
            {
                name: tuple(amounts)
                for name, *amounts in map(_parse_game, f.records("gameSummary")[::-1])
            }
            for f in (before, after)
        )
        for name in {*old, *new}:
            if before.day == after.day and old.get(name) != new.get(name):
                change_type = (
                    "added"
                    if name not in old
                    else "removed" if name not in new else "changed"
                )
                stakes, wins = zip(
                    old.get(name, (None, None)), new.get(name, (None, None))
                )
                yield after.day, after.serial, before.serial, name, change_type, *stakes, *wins


def filed_vs_warehouse(data_dir):
    warehouse = defaultdict(Counter)
    for row in read_rows(data_dir, "casino_kpi"):
        warehouse[row["summary_date"]][strip_invalid_xml_chars(row["game_name"])] += (
            row["total_bet_amt"] or 0
        )
    for day, file in {
        f.day: f for f in list_report_files(data_dir, CASINO) if f.envelope
    }.items():
        filed_stakes = Counter()
        warehouse_stakes = warehouse[day]
        for name, stake, _ in map(_parse_game, file.records("gameSummary")):
            filed_stakes[name] += stake or 0
        for name in {*filed_stakes, *warehouse_stakes}:
            difference = warehouse_stakes[name] - filed_stakes[name]
            status = "differs" if difference else "equal"
            if name not in filed_stakes or name not in warehouse_stakes:
                status = "not_in_warehouse" if name in filed_stakes else "not_filed"
            yield day, name, file.serial, filed_stakes.get(name), warehouse_stakes.get(
                name
            ), difference, status


def balance_continuity_audit(data_dir):
    first_records = {}
    for day, _, _, player_id, method, *amounts in filed_player_activity(data_dir):
        if player_id is not None:
            first_records.setdefault((day, player_id, method), amounts)
    for (day, *account), (
        opening,
        deposit,
        withdrawal,
        closing,
    ) in first_records.items():
        if None not in (opening, deposit, withdrawal, closing):
            if closing != (expected := opening + deposit - withdrawal):
                yield day, *account, "arithmetic", closing, expected
        previous_closing = first_records.get((day - timedelta(1), *account), [None])[-1]
        if None not in (opening, previous_closing) and opening != previous_closing:
            yield day, *account, "carry_over", opening, previous_closing


def registration_filing_audit(data_dir):
    filed_days = {
        file.day for file in list_report_files(data_dir, REGISTRATION) if file.envelope
    }
    filing_counts = Counter((row[0], row[3]) for row in filed_registrations(data_dir))
    expected_keys = {
        (row["registration_date"].date(), row["profile_id"])
        for row in read_rows(data_dir, "player_dim")
        if row["registration_date"] and row["registration_date"].date() in filed_days
    }
    for key in {*filing_counts, *expected_keys}:
        if key[1] is not None:
            status = ["unfiled", "ok", "repeated"][min(filing_counts[key], 2)]
            first_filed_day = min(
                (day for day, player_id in filing_counts if player_id == key[1]),
                default=None,
            )
            yield *key, status if key in expected_keys else "unexpected", filing_counts[
                key
            ], first_filed_day


def stream_archive_monitor(data_dir):
    for report_key, group in groupby(
        list_report_files(data_dir), key=lambda file: (file.folder, file.day)
    ):
        files = list(group)
        yield (
            *(*report_key, len(files), sum(not file.envelope for file in files)),
            sum(len(file.content) for file in files),
            sum(len(children(file.envelope)) for file in files if file.envelope),
            files[-1].serial,
            max(file.modified_at for file in files),
        )


def strip_invalid_xml_chars(value):
    """Remove characters that are not allowed in XML."""
    return value and re.sub(
        f"[^\t\n\r -{chr(0xFFFD)}{chr(0x10000)}-{chr(0x10FFFF)}]", "", value
    )


def _parse_game(record):
    metrics = find(find(record, "gameSummaryDetail"), "*")
    stake, win = (
        parse_amount(text(metrics, name)) for name in ("stakeAmt", "baseWinAmt")
    )
    return text(find(record, "game"), "gameName"), stake, win


def _parse_player_id(record):
    return parse_integer(text(find(record, "player"), "playerId"))


def _parse_phone(record):
    return [
        text(find(record, "playerPhone"), name)
        for name in ("phoneCountry", "phoneNumber")
    ]


def _parse_movement_amount(record, transaction_type):
    movements = record.getElementsByTagName("playerMovement")
    amounts = [
        text(e, "transAmt")
        for e in movements
        if text(e, "transType") == transaction_type
    ]
    return parse_amount(amounts[0]) if amounts else None


def _nan_to_none(value):
    return None if value == "nan" else value


def _iter_legacy_records(data_dir, folder):
    for file in list_report_files(data_dir, folder):
        body = file.legacy_body
        for record_number, node in enumerate(
            body.getElementsByTagName("player") if body else [], start=1
        ):
            record = node.ownerDocument.createElement("record")
            while node and not (record.childNodes and node.nodeName == "player"):
                record.appendChild(node.cloneNode(deep=True))
                node = node.nextSibling
            yield (file.day, file.serial, record_number), record


def _get_expected_members(data_dir):
    packages = defaultdict(dict)
    for file in list_report_files(data_dir):
        packages[zip_path(file.folder, file.day, file.serial)][file.name] = file.content
    return packages


def refiling_worklist(data_dir):
    profile_loads = defaultdict(list)
    account_loads = defaultdict(list)
    folder_loads = defaultdict(list)
    for row in read_rows(data_dir, "player_profile"):
        profile_loads[row["profile_id"]].append(row["loaded_at"])
    profile_loads[None] = []
    for row in read_rows(data_dir, "player_dim"):
        if row["registration_date"]:
            loaded_at = max([row["loaded_at"], *profile_loads[row["profile_id"]]])
            folder_loads[REGISTRATION].append(
                (row["registration_date"].date(), loaded_at)
            )
    for folder, table in zip(layout.FOLDERS, ("casino_kpi", "sports_kpi", "cashier")):
        dated_rows = (row for row in read_rows(data_dir, table) if row["summary_date"])
        folder_loads[folder] = [
            (row["summary_date"], row["loaded_at"]) for row in dated_rows
        ]
    for row in read_rows(data_dir, "cashier"):
        account_loads[row["profile_id"], row["payment_method"]].append(row["loaded_at"])

    for (folder, day), files in groupby(
        list_report_files(data_dir), lambda f: (f.folder, f.day)
    ):
        filing_times = [
            file.modified_at for file in files if file.status in ("readable", "legacy")
        ]
        row_load_times = [
            time
            for row_day, time in folder_loads[folder]
            if row_day == day or folder == ACTIVITY and row_day < day
        ]
        first_account_loads = (
            list(map(min, account_loads.values())) if folder == ACTIVITY else []
        )
        last_loaded_at = max(row_load_times + first_account_loads, default=None)
        if not filing_times:
            yield folder, day, None, last_loaded_at, "no_whole_file"
        elif last_loaded_at and last_loaded_at > max(filing_times):
            has_late_rows = any(time > max(filing_times) for time in row_load_times)
            yield folder, day, max(filing_times), last_loaded_at, (
                "late_rows" if has_late_rows else "new_account"
            )
