"""Repack the archive's ZIP packages, list them for delivery and audit their contents."""

from typing import BinaryIO

from pyspark.sql import DataFrame

from stakefile.archive.inventory import select_report_files
from stakefile.archive.validation import get_layout_schema_path, validate_files
from stakefile.functions import layout
from stakefile.functions.sql import to_aliased_columns
from stakefile.operators.grouping import union_all
from stakefile.runtime import checkpoint_to_storage
from stakefile.sinks.files import FileTree
from stakefile.sinks.packages import deflate_files, write_packages
from stakefile.sources.zip_files import (
    SIZE_AND_HASH,
    read_members,
    scan_packages,
    size_and_hash,
    unpack_members,
)
from stakefile.storage import SharedPath

MANIFEST_SCHEMA = """
    path string, package_name string, size bigint, chunk_size bigint, off_set bigint,
    xml_file_cnt bigint, xml_bytes bigint, deliverable boolean
"""
# Twice the regulator's file size limit. Larger members are rejected without full decompression.
_MAX_MEMBER_BYTES = 128 * layout.MIB


def repack(archive: DataFrame, root: str) -> DataFrame:
    """Write every report file to its ZIP under `root` and return the members as read back."""
    tree = FileTree(SharedPath(archive.sparkSession, root))
    files = select_report_files(archive)
    members = deflate_files(
        files.selectExpr("*", f"{layout.package_path()} AS package_path")
    )
    packages = checkpoint_to_storage(write_packages(members, tree))
    written_members = read_members(packages, tree, size_and_hash, SIZE_AND_HASH)
    return written_members.selectExpr(
        "package_path", "member.*", "file_cnt AS member_cnt"
    )


def build_manifest(archive: DataFrame) -> DataFrame:
    """List every ZIP with its upload fields.

    A ZIP is deliverable if it can be extracted and contains an XML file.
    """
    zips_with_size = _select_zip_files(archive).selectExpr(
        "*", "CAST(length(content) AS bigint) AS size"
    )
    return (
        scan_packages(zips_with_size, ["path", "size"])
        .selectExpr("*", "filter(members, m -> endswith(m.member_name, '.xml')) AS xml")
        .selectExpr(
            "path",
            f"{layout.file_name()} AS package_name",
            "size",
            "size AS chunk_size",
            "0L AS off_set",
            "CAST(array_size(xml) AS bigint) AS xml_file_cnt",
            "aggregate(xml, 0L, (bytes, m) -> bytes + m.member_bytes) AS xml_bytes",
            "coalesce(array_size(xml) > 0, false) AS deliverable",
        )
    )


def validate_packages(archive: DataFrame, xsd_path: str | None = None) -> DataFrame:
    """Validate the deliverable ZIPs and return them in the format `upload_packages` expects.

    See `build_manifest` for what makes a ZIP deliverable. `reason` is null if all XML members
    match the schema, and otherwise names the first invalid member. Each ZIP is extracted once,
    and only one row per member is shuffled.
    """

    def read_member(member: BinaryIO) -> dict[str, bytes]:
        return {"content": member.read(_MAX_MEMBER_BYTES + 1)}

    package_columns = {
        "package_path": "path",
        "package_id": "sha2(concat(CAST(path AS binary), content), 256)",
        "package_name": layout.file_name(),
        "size": "CAST(length(content) AS bigint)",
    }
    zips = _select_zip_files(archive).select(
        "content", *to_aliased_columns(**package_columns)
    )
    members = unpack_members(
        zips, read_member, "content binary", list(package_columns)
    ).selectExpr(
        *package_columns,
        "member.*",
        f"length(member.content) > {_MAX_MEMBER_BYTES} AS is_too_long",
    )
    schema_path = xsd_path or get_layout_schema_path(archive.sparkSession)
    is_xml = "endswith(member_name, '.xml')"
    error_expr = "IF(is_too_long, 'the file is too long', reason)"
    return checkpoint_to_storage(
        validate_files(
            members, [*package_columns, "member_name", "is_too_long"], schema_path
        )
        .groupBy(*package_columns)
        .agg(
            *to_aliased_columns(
                chunk_size="size",
                off_set="0L",
                reason=f"min(concat(member_name, ': ', {error_expr})) FILTER (WHERE {is_xml})",
                deliverable=f"every(member_name IS NOT NULL) AND any({is_xml})",
            )
        )
        .filter("deliverable")
        .drop("deliverable")
    )


def audit_package_contents(archive: DataFrame) -> DataFrame:
    """Compare each ZIP's members with its expected report files, shuffling only their hashes."""
    packages = checkpoint_to_storage(
        scan_packages(_select_zip_files(archive), ["path"]).withColumnRenamed(
            "path", "package_path"
        )
    )
    expected_members = select_report_files(archive).selectExpr(
        f"{layout.package_path()} AS package_path",
        f"{layout.file_name()} AS member_name",
        "sha2(content, 256) AS file_sha256",
    )
    member_hashes = (
        union_all(
            expected_members, packages.selectExpr("package_path", "inline(members)")
        )
        .groupBy("package_path", "member_name")
        .agg(
            *to_aliased_columns(
                wanted="max(file_sha256)",
                lowest="min(member_sha256)",
                highest="max(member_sha256)",
            )
        )
    )
    package_integrity = packages.selectExpr(
        "package_path", "members IS NOT NULL AS is_whole"
    )
    return member_hashes.join(package_integrity, "package_path", "left").selectExpr(
        "package_path",
        "member_name",
        """CASE WHEN is_whole IS NULL THEN 'no_package'
                WHEN NOT is_whole THEN 'damaged_package'
                WHEN lowest IS NULL THEN 'missing'
                WHEN wanted IS NULL THEN 'extra'
                WHEN lowest != wanted OR highest != wanted THEN 'differs'
                ELSE 'ok' END AS status""",
    )


def _select_zip_files(archive: DataFrame) -> DataFrame:
    return archive.filter("endswith(path, '.zip')")
