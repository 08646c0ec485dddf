"""Tests for package validation and upload. None of them opens a network connection."""

import io
import re
import urllib.request
from email import message_from_bytes
from urllib.response import addinfourl

import pytest

from stakefile.archive import queries as archive_queries
from stakefile.archive.validation import (
    get_layout_schema_path,
    validate_archive,
    validate_files,
)
from stakefile.defaults import REPORT_DAY
from stakefile.functions.layout import (
    ACTIVITY,
    CASINO,
    FIXED_ODDS,
    FOLDERS,
    REGISTRATION,
)
from stakefile.settings import Days
from stakefile.sinks.upload import HttpEndpoint, Package
from tests.support import archive_jobs
from tests.support.by_hand import archive, parse, list_report_files, read_zip_members
from tests.support.tables import read_files_under, create_df

DAY = Days.single(REPORT_DAY)
PACKAGE = Package("a/b.zip", "id", "b.zip", size=3, chunk_size=3, off_set=0)


def write_schema_file(folder, content_model):
    path = folder / "made-up.xsd"
    path.write_text(
        '<schema xmlns="http://www.w3.org/2001/XMLSchema" targetNamespace="urn:GSA:RRI:1.0:GSA:rri"'
        f'><element name="gamingReport">{content_model}</element></schema>'
    )
    return str(path)


@pytest.fixture
def anything(tmp_path):
    """Return the path of a permissive XSD that accepts any well-formed report."""
    return write_schema_file(tmp_path, "")


def mock_http(monkeypatch, handler):
    """Route HTTPS requests to `handler`, which returns the response's status, headers and body."""

    def https_open(_, request):
        status, headers, body = handler(request)
        response = addinfourl(
            io.BytesIO(body), message_from_bytes(headers), request.full_url
        )
        response.code, response.msg = status, "made up for the test"
        return response

    monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", https_open)


def test_uploads_only_valid_packages(spark, data_dir, root, anything):
    eligible_paths = {
        row[0] for row in archive_jobs.delivery_manifest(data_dir) if row[-1]
    }
    receipts = archive_queries.package_upload(
        spark, data_dir, root, xsd_path=anything
    ).collect()
    assert sorted(row.package_path for row in receipts) == sorted(eligible_paths)
    expected = {
        file.path: file.content
        for file in archive(data_dir)
        if file.path in eligible_paths
        and all(
            parse(xml)
            for name, xml in read_zip_members(file.content)
            if name.endswith(".xml")
        )
    }
    assert read_files_under(f"{root}/outbox") == expected
    held_back = {
        row.package_path: row.reply for row in receipts if row.status == "held_back"
    }
    assert held_back.keys() == eligible_paths - expected.keys() != set()
    assert all(".xml: " in reason for reason in held_back.values())


def test_rerun_retries_only_failed_uploads(spark, odd_dir, root, anything):
    def fail_on_second_serial(package, content):
        if "_002_" in package.package_name:
            raise OSError("refused")
        return "first"

    def run_upload(send):
        receipts_df = archive_queries.package_upload(
            spark, odd_dir, root, send, anything, 1
        )
        attempted = sorted(receipts_df.filter("status != 'held_back'").collect())
        return [(row.status, row.reply) for row in attempted]

    assert [status for status, _ in run_upload(None)] == ["in_drop_folder"] * 2
    assert run_upload(fail_on_second_serial) == [
        ("handed_over", "first"),
        ("failed", "refused"),
    ]
    assert run_upload(lambda *_: "second") == [
        ("handed_over", "first"),
        ("handed_over", "second"),
    ]


def test_request_includes_manifest_fields_and_package(monkeypatch):
    def capture_form(request):
        body = b"".join(request.data)
        assert len(body) == int(request.get_header("Content-length"))
        header = f"Content-Type: {request.get_header('Content-type')}\r\n\r\n".encode()
        for part in message_from_bytes(header + body).get_payload():
            form[part.get_param("name", header="content-disposition")] = (
                part.get_payload()
            )
        return 200, b"", b"thanks"

    form = {}
    mock_http(monkeypatch, capture_form)
    assert (
        HttpEndpoint("https://example.invalid/")(PACKAGE, io.BytesIO(b"PK!"))
        == "thanks"
    )
    expected_fields = {
        "packageName": "b.zip",
        "size": "3",
        "chunkSize": "3",
        "offSet": "0",
    }
    assert form == {**expected_fields, "file": "PK!"}


@pytest.mark.parametrize("status", [301, 302, 303, 307, 308])
def test_redirect_raises_without_leaking_headers(monkeypatch, status):
    def redirect(request):
        requested_hosts.append(request.host)
        return status, b"Location: https://elsewhere.invalid/", b""

    requested_hosts = []
    mock_http(monkeypatch, redirect)
    # Dummy credential for testing only.
    endpoint = HttpEndpoint(
        "https://example.invalid/", {"Authorization": "Bearer sesame"}
    )
    with pytest.raises(OSError, match=str(status)):
        endpoint(PACKAGE, io.BytesIO(b"PK!"))
    assert requested_hosts == ["example.invalid"]


def test_validation_reports_error_location(spark, sample_dir):
    multi_record_files = (
        file
        for file in list_report_files(sample_dir, CASINO)
        if file.records("gameSummary")[1:]
    )
    valid_file = next(
        file for file in multi_record_files if b'"None"' not in file.content
    )
    last_stake_offset = valid_file.content.rindex(b"stakeAmt")
    # One valid file, followed by three with synthetic errors.
    contents = [
        valid_file.content,
        valid_file.content.replace(b"partitionId", b"partionId"),
        valid_file.content[:last_stake_offset]
        + b"x"
        + valid_file.content[last_stake_offset:],
        b"<a>\n<b></a>",
    ]
    files_df = create_df(spark, "n int, content binary", enumerate(contents))
    validated_df = validate_files(files_df, ["n"], get_layout_schema_path(spark))
    assert [row.reason for row in sorted(validated_df.collect())] == [
        None,
        "the envelope does not match the schema",
        f"record {len(valid_file.records('gameSummary'))} does not match the schema",
        "not well-formed XML: mismatched tag: line 2, column 5",
    ]


def test_validation_rejects_malformed_files_and_invalid_numbers(spark, sample_dir):
    rows = archive_queries.regulator_schema_validation(spark, sample_dir).collect()
    assert {row.path: row.verdict == "valid" for row in rows} == {
        file.path: bool(file.envelope) and b'"None"' not in file.content
        for file in list_report_files(sample_dir)
    }


def test_validation_uses_custom_schema(spark, odd_dir, anything):
    rows = archive_queries.regulator_schema_validation(
        spark, odd_dir, anything
    ).collect()
    assert {row.checked_against for row in rows} == {anything}
    valid_paths = {row.path for row in rows if row.verdict == "valid"}
    assert valid_paths == {
        file.path for file in list_report_files(odd_dir) if file.envelope
    }
