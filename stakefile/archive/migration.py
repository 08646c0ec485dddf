"""Migrate an archive to a new root as well-formed, repackaged reports."""

from __future__ import annotations

from typing import Any, BinaryIO
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame

from stakefile.archive import legacy
from stakefile.archive.inventory import FILE_KEY_COLUMNS, select_report_files
from stakefile.functions import layout
from stakefile.functions.sql import to_aliased_columns
from stakefile.functions.text import sum_valid_amounts
from stakefile.operators.grouping import union_all
from stakefile.operators.per_file import map_files
from stakefile.reports.movements import DEPOSIT, WAGER
from stakefile.runtime import checkpoint_to_storage
from stakefile.settings import Profile
from stakefile.sinks.files import FileTree
from stakefile.sinks.packages import deflate_files, write_packages
from stakefile.sinks.tables import Table
from stakefile.sources.xml_files import (
    REPORT_COLUMNS,
    read_envelope,
    parse_report,
    records_column_ddl,
)
from stakefile.sources.zip_files import read_members
from stakefile.storage import SharedPath

QUARANTINE_SCHEMA = "path string, reason string, content binary"
MANIFEST_SCHEMA = """
    package_path string, package_name string, size bigint, chunk_size bigint, off_set bigint,
    file_cnt bigint, xml_bytes bigint, content_sha256 string
"""


def migrate(archive: DataFrame, root: str, profile: Profile) -> DataFrame:
    """Write the archive's reports and their ZIPs under `root` and return each file's outcome.

    `action` is `kept` for a readable report, `rewritten` for a repaired legacy report,
    `quarantined` for any other report, and `skipped` for non-report files and old ZIPs. For the
    first two, the new ZIP is read back to compute `record_cnt` and `control_amt`, the total of
    wagers and deposits.

    `<root>/quarantine` stores the quarantined files with their reason. `<root>/packages` lists the
    new ZIPs with their upload fields and is written last. A rerun writes the same files again.
    """
    spark = archive.sparkSession
    tree = FileTree(SharedPath(archive.sparkSession, root))
    classified_files = map_files(
        select_report_files(archive),
        read_envelope,
        ["content"],
        "status string",
        ["path", "content"],
    )
    file_versions = union_all(
        classified_files.selectExpr(
            "path",
            "status",
            "IF(status = 'readable', content, NULL) AS content",
            "IF(status = 'readable', NULL, content) AS unreadable",
        ),
        legacy.rewrite_legacy_reports(archive, profile).selectExpr(
            "path", "binary(xml) AS content"
        ),
    )
    with_package_path = select_report_files(file_versions).selectExpr(
        "*", f"{layout.package_path()} AS package_path"
    )
    files = checkpoint_to_storage(
        deflate_files(with_package_path.drop(*FILE_KEY_COLUMNS), copy_to=tree)
    )
    written_files = files.filter("deflated IS NOT NULL")
    packages = checkpoint_to_storage(write_packages(written_files, tree))

    quarantined_files = files.filter("status != 'readable'").join(
        written_files, "path", "left_anti"
    )
    reason_expr = "IF(status = 'legacy', 'legacy_beyond_repair', status)"
    Table(spark, f"{root}/quarantine", QUARANTINE_SCHEMA).replace(
        quarantined_files.select(
            "path", *to_aliased_columns(reason=reason_expr, content="unreadable")
        )
    )
    upload_fields = {
        "package_name": layout.file_name("package_path"),
        "chunk_size": "size",
    }
    Table(spark, f"{root}/packages", MANIFEST_SCHEMA).replace(
        packages.select("*", *to_aliased_columns(**upload_fields, off_set="0"))
    )

    members = written_files.selectExpr(
        "path", "package_path", f"{layout.file_name()} AS member_name"
    )
    action_expr = """CASE WHEN max(status) IS NULL THEN 'skipped'
                     WHEN max(status) = 'readable' THEN 'kept'
                     WHEN max(package_path) IS NULL THEN 'quarantined'
                     ELSE 'rewritten' END"""
    member_aggs = {
        name: f"max({name})" for name in ("package_path", "record_cnt", "control_amt")
    }
    return (
        union_all(
            archive.select("path"),
            files.select("path", "status"),
            members.join(
                _read_package_control_totals(packages, tree),
                ["package_path", "member_name"],
                "left",
            ),
        )
        .groupBy("path")
        .agg(*to_aliased_columns(action=action_expr, **member_aggs))
    )


def _read_package_control_totals(packages: DataFrame, tree: FileTree) -> DataFrame:
    fields = {"paid_in": _join_wager_and_deposit_amounts}

    def parse_member(member: BinaryIO) -> dict[str, Any]:
        return parse_report(member.read(), fields=fields)

    members = read_members(
        packages, tree, parse_member, f"{REPORT_COLUMNS}, {records_column_ddl(fields)}"
    )
    amounts_expr = (
        "flatten(transform(member.records, record -> split(record.paid_in, chr(1))))"
    )
    return members.selectExpr(
        "package_path",
        "member.member_name",
        "member.record_cnt",
        f"{sum_valid_amounts(amounts_expr)} AS control_amt",
    )


def _join_wager_and_deposit_amounts(record: Element) -> str:
    """Join the raw wager and deposit amounts with a delimiter that cannot occur in XML."""
    return "\x01".join(
        element.get("transAmt", "")
        for element in record.iter()
        if element.tag in ("gameMovement", "playerMovement")
        and element.get("transType") in (WAGER, DEPOSIT)
    )
