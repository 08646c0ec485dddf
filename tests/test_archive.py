"""Check the archive jobs against brute-force implementations and verify the files they write."""

import zipfile
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from stakefile.archive import queries
from stakefile.archive.legacy import ATTRIBUTE_CORRECTIONS
from stakefile.archive.resequence import resequence
from stakefile.functions.layout import GAME_FOLDERS, PLAYER_FOLDERS
from stakefile.queries import QUERIES
from stakefile.sinks.tables import Table
from stakefile.sources.folders import read_archive
from stakefile.sources.xml_files import attribute_extractor, read_envelope, parse_report
from tests.support import archive_jobs
from tests.support.by_hand import (
    XML_DECLARATION,
    archive,
    children,
    parse,
    list_report_files,
    shape,
)
from tests.support.odd_archive import report
from tests.support.tables import assert_same_rows, read_files_under, write_tables


def test_scan_restores_and_lists_every_file(spark, data_dir, root):
    listing = queries.report_file_scan(spark, data_dir, root).collect()
    assert_same_rows(listing, archive_jobs.report_file_scan(data_dir))
    assert read_files_under(root) == {
        file.path: file.content for file in archive(data_dir)
    }


@pytest.mark.parametrize(
    "paths", [["../up.xml"], ["/absolute.xml"], ["a//b"], [""], ["a", "a/b"]]
)
def test_scan_rejects_unsafe_or_invalid_paths(spark, tmp_path, root, paths):
    files = [(path, datetime(2024, 1, 1), b"x") for path in paths]
    data_dir = write_tables(tmp_path / "data", report_archive=files)
    with pytest.raises(PythonException, match="cannot name a file inside the tree"):
        queries.report_file_scan(spark, data_dir, root)
    assert not (tmp_path / "up.xml").exists()


def test_repair_preserves_known_values_and_lists_unrepaired_files(
    spark, data_dir, root
):
    repaired = queries.legacy_game_report_repair(spark, data_dir, root).collect()
    expected = archive_jobs.legacy_game_report_repair(data_dir)
    assert_same_rows([row[:-1] for row in repaired], expected)
    assert read_files_under(root, "*.xml") == {
        row.path: row.xml.encode() for row in repaired
    }

    legacy_files = {
        f.path: f
        for f in list_report_files(data_dir, *GAME_FOLDERS)
        if f.status == "legacy"
    }
    for row in repaired:
        before, after = children(legacy_files.pop(row.path).legacy_body)[0], parse(
            row.xml.encode()
        )
        assert row.xml.startswith(XML_DECLARATION)
        expected_attrs = [
            (ATTRIBUTE_CORRECTIONS.get(n, n), value)
            for n, value in _get_stable_attributes(before)
            if value != "nan"
        ]
        assert _get_stable_attributes(after) == expected_attrs
        assert all(
            len(e.getElementsByTagName("gameMovementList")) == 1
            for e in children(after)
        )
    unrepaired = Table(spark, f"{root}/unrepaired", "path string").read().collect()
    assert_same_rows(unrepaired, [[path] for path in legacy_files])


def test_resequencing_changes_only_the_sequence_number(spark, data_dir, root):
    rows = queries.resequence_reports(spark, data_dir, root).collect()
    assert_same_rows(rows, archive_jobs.resequence_reports(data_dir))

    source_files = {
        file.path: file for file in list_report_files(data_dir, *PLAYER_FOLDERS)
    }
    output_files = read_files_under(root, "*.xml")
    assert output_files.keys() == {row.new_path for row in rows}
    for row in rows:
        expected = parse(source_files.pop(row.path).content)
        expected.setAttribute("seqNumber", row.new_seq_number)
        assert shape(parse(output_files[row.new_path])) == shape(expected)
    unreadable = Table(spark, f"{root}/unreadable", "path string").read().collect()
    assert_same_rows(unreadable, [[path] for path in source_files])


def test_resequencing_is_idempotent(spark, odd_dir, root):
    first_run_count = queries.resequence_reports(
        spark, odd_dir, f"{root}/first"
    ).count()
    rerun_rows = resequence(
        read_archive(spark, f"{root}/first"), f"{root}/second"
    ).collect()
    assert len(rerun_rows) == first_run_count
    assert all(
        r.path == r.new_path and r.old_seq_number == r.new_seq_number
        for r in rerun_rows
    )


def test_packaging_is_idempotent_and_writes_deflated_zips(spark, data_dir, root):
    queries.zip_packages(spark, data_dir, root)
    members = queries.zip_packages(spark, data_dir, root).collect()
    assert_same_rows(members, archive_jobs.zip_packages(data_dir))
    assert read_files_under(root).keys() == {row.package_path for row in members}
    for path in Path(root).rglob("*.zip"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert {entry.compress_type for entry in package.infolist()} == {
                zipfile.ZIP_DEFLATED
            }


def test_parsing_multi_chunk_file_returns_each_record_once():
    content = report(
        *(f'<r><player playerId="{n}"/></r>' for n in range(100_000))
    ).encode()
    parsed = parse_report(
        content, "r", {"player_id": attribute_extractor("player", "playerId")}
    )
    assert parsed["records"] == [(str(n),) for n in range(100_000)]


@given(st.integers(0, 300), st.binary(max_size=8), st.integers(0, 300))
def test_parser_never_raises_on_corrupt_input(start, noise, end):
    well_formed = report("<r/>", '<r a="1"/>').encode()
    content = well_formed[:start] + noise + well_formed[end:]
    assert parse_report(content)["status"] in ("readable", "damaged", "empty")
    assert read_envelope(content)["status"] == parse_report(content)["status"]


def _get_stable_attributes(envelope):
    elements = [envelope, *envelope.getElementsByTagName("*")]
    pairs = [pair for element in elements for pair in element.attributes.items()]
    return [
        (name, value) for name, value in pairs if name not in ("seqNumber", "dateTime")
    ]
