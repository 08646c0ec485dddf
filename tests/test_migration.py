"""Tests for archive migration: the action taken per file and the output under the new root."""

from datetime import datetime
from pathlib import Path

from stakefile.archive.migration import MANIFEST_SCHEMA, QUARANTINE_SCHEMA
from stakefile.archive.queries import archive_migration
from stakefile.functions.layout import GAME_FOLDERS
from stakefile.sinks.tables import Table
from tests.support import archive_jobs
from tests.support.by_hand import (
    archive,
    parse_amount,
    children,
    find,
    parse,
    text,
    read_zip_members,
    zip_path,
)
from tests.support.parallel import in_parallel, on_both_warehouses
from tests.support.tables import assert_same_rows, read_files_under, write_tables


def get_expected_action(file):
    if not file.folder:
        return "skipped"
    if file.envelope:
        return "kept"
    body = file.legacy_body
    if body and file.folder in GAME_FOLDERS:
        is_repairable = [child.tagName for child in children(body)] == [
            "rri:gamingReport"
        ]
    else:
        is_repairable = find(body, "rri:gamingReport")
    return "rewritten" if is_repairable else "quarantined"


def extract_control_totals(content):
    root = parse(content)
    movements = [*root.getElementsByTagName("gameMovement")]
    movements += root.getElementsByTagName("playerMovement")
    inflows = [
        m for m in movements if text(m, "transType") in ("RRI_wager", "RRI_deposit")
    ]
    return len(children(root)), sum(
        parse_amount(text(m, "transAmt")) or 0 for m in inflows
    )


@on_both_warehouses
@in_parallel
def test_migration_accounts_for_every_file(spark, data_dirs, tmp_path_factory, kind):
    data_dir = data_dirs[kind]
    root = tmp_path_factory.getbasetemp() / f"migrated {kind}"
    archive_migration(spark, data_dir, str(root))
    result = archive_migration(spark, data_dir, str(root)).collect()
    xml_files = read_files_under(root, "*.xml")
    packages = read_files_under(root, "*.zip")

    expected, expected_members = [], []
    for file in archive(data_dir):
        if (action := get_expected_action(file)) in ("kept", "rewritten"):
            package = zip_path(file.folder, file.day, file.serial)
            content = xml_files[file.path]
            assert (content == file.content) == (action == "kept")
            expected.append(
                (file.path, action, package, *extract_control_totals(content))
            )
            expected_members.append((package, file.name, content))
        else:
            expected.append((file.path, action, None, None, None))
    assert_same_rows(result, expected)
    assert len({row.action for row in result}) == 4 and len(xml_files) == len(
        expected_members
    )
    assert_same_rows(
        [(path, *m) for path in packages for m in read_zip_members(packages[path])],
        expected_members,
    )

    manifest = Table(spark, f"{root}/packages", MANIFEST_SCHEMA).read().collect()
    expected_manifest = [
        (path, Path(path).name, len(data), len(data), 0)
        for path, data in packages.items()
    ]
    assert_same_rows([row[:5] for row in manifest], expected_manifest)
    expected_quarantine = [
        (file.path, file.status.replace("legacy", "legacy_beyond_repair"), file.content)
        for file in archive(data_dir)
        if get_expected_action(file) == "quarantined"
    ]
    quarantine = Table(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
    assert_same_rows(quarantine.read().collect(), expected_quarantine)

    rewritten_paths = [row.path for row in result if row.action == "rewritten"]
    files = [(path, datetime(2024, 3, 1), xml_files[path]) for path in rewritten_paths]
    rewritten_dir = write_tables(root / "again", report_archive=files)
    assert {
        row.action for row in archive_migration(spark, rewritten_dir).collect()
    } == {"kept"}
    recovered_activity = [
        (*row[:6], *row[7:]) for row in archive_jobs.legacy_activity_recovery(data_dir)
    ]
    assert_same_rows(
        archive_jobs.filed_player_activity(rewritten_dir), recovered_activity
    )
    migrated_registrations = [
        (*row[:4], *row[6:8]) for row in archive_jobs.filed_registrations(rewritten_dir)
    ]
    assert_same_rows(
        migrated_registrations, archive_jobs.legacy_registration_recovery(data_dir)
    )
