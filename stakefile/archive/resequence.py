"""Renumber player report files so that their serials have no gaps."""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import DataFrame

from stakefile.archive.inventory import (
    FILE_KEY_COLUMNS,
    REPORT_KEY_COLUMNS,
    select_report_files,
)
from stakefile.functions import layout
from stakefile.functions.sql import to_aliased_columns
from stakefile.operators.per_file import map_files
from stakefile.operators.running import RunningAggregate, with_running_aggregates
from stakefile.reports.envelope import ROOT_TAG
from stakefile.runtime import checkpoint_to_storage
from stakefile.sinks.files import FileTree
from stakefile.sinks.tables import Table
from stakefile.sources.xml_files import (
    ENVELOPE_COLUMNS,
    REPORT_COLUMNS,
    read_envelope,
    parse_report,
)
from stakefile.storage import SharedPath

# Serials have at most nine digits, so this block size bounds the window partitions at both levels
# of a running count.
SERIAL_BLOCK = "serial DIV 10000 AS block"

_ATTRIBUTE_PATTERN = re.compile(rb"""\s+([^\s=>]+)\s*=\s*("[^"]*"|'[^']*')""")


def resequence(archive: DataFrame, root: str) -> DataFrame:
    """Write the readable player report files under `root`, numbered from 1 within each report.

    Unreadable files are listed in the table `<root>/unreadable`.
    """
    spark = archive.sparkSession
    tree = FileTree(SharedPath(spark, root))
    files = select_report_files(archive, layout.PLAYER_FOLDERS)
    envelopes = checkpoint_to_storage(
        map_files(
            files,
            read_envelope,
            ["content"],
            ENVELOPE_COLUMNS,
            keep=["path", *FILE_KEY_COLUMNS],
        )
    )
    unreadable = envelopes.filter("status != 'readable'")
    Table(spark, f"{root}/unreadable", "path string, status string").replace(unreadable)

    readable = envelopes.filter("status = 'readable'").selectExpr("*", SERIAL_BLOCK)
    mapping_columns = {
        "new_path": layout.xml_path("new_serial"),
        "old_seq_number": "envelope.seqNumber",
        "new_seq_number": layout.pad_serial("new_serial"),
    }
    serial_mapping = with_running_aggregates(
        readable,
        REPORT_KEY_COLUMNS,
        ["serial"],
        new_serial=RunningAggregate("sum", "1"),
    ).select("path", "envelope_offset", *to_aliased_columns(**mapping_columns))

    def rewrite_file(
        content: bytes, offset: int, new_path: str, seq_number: str
    ) -> dict[str, Any]:
        new_content = _set_seq_number(content, offset, seq_number)
        tree.write(new_path, new_content)
        return parse_report(new_content)

    rewritten_files = map_files(
        files.select("path", "content").join(serial_mapping, "path"),
        rewrite_file,
        ["content", "envelope_offset", "new_path", "new_seq_number"],
        REPORT_COLUMNS,
        keep=["path", *mapping_columns],
    )
    return checkpoint_to_storage(
        rewritten_files.selectExpr(
            "path", *mapping_columns, "envelope.reportId AS report_id", "record_cnt"
        )
    )


def _set_seq_number(content: bytes, envelope_offset: int, seq_number: str) -> bytes:
    """Set `seqNumber` on a readable report's envelope, leaving all other bytes unchanged."""
    value = f'"{seq_number}"'.encode()
    position = envelope_offset + len(f"<{ROOT_TAG}")
    while attribute := _ATTRIBUTE_PATTERN.match(content, position):
        if attribute[1] == b"seqNumber":
            return content[: attribute.start(2)] + value + content[attribute.end(2) :]
        position = attribute.end()
    return content[:position] + b" seqNumber=" + value + content[position:]
