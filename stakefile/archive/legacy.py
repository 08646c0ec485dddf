"""Parse and repair legacy filings, which are not well-formed XML.

Legacy files use the XML declaration as an outer element, misspell envelope attributes and write
"nan" for missing values. Player reports flatten the children of all players into a single element.
"""

from __future__ import annotations

import codecs
from collections.abc import Mapping
from typing import Any
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakefile.archive.filed import (
    ACTIVITY_FIELDS,
    GAME_FIELDS,
    REGISTRATION_FIELDS,
    amounts,
)
from stakefile.archive.inventory import select_report_files
from stakefile.conventions import LEGACY
from stakefile.functions import layout
from stakefile.functions.markup import XML_ESCAPES, Markup, escaped_value
from stakefile.functions.sql import TOTAL_TYPE, to_aliased_columns
from stakefile.functions.text import try_parse_amount, try_parse_integer
from stakefile.operators.grouping import union_all
from stakefile.operators.per_file import map_files
from stakefile.reports import activity, registration
from stakefile.reports.envelope import (
    CLOSING_TAG,
    XML_DECLARATION,
    NAMESPACES,
    ROOT_TAG,
)
from stakefile.settings import Profile
from stakefile.sources import xml_files
from stakefile.sources.xml_files import FieldExtractor, any_attribute_extractor

# Maps misspelled legacy envelope attributes to their correct names.
ATTRIBUTE_CORRECTIONS = {
    "xmlnsrri": "xmlns:rri",
    "xmlnsxsi": "xmlns:xsi",
    **{legacy_name: name for name, legacy_name in LEGACY.spellings.items()},
}
MISSING_VALUE = "nan"


def recover_activity_records(archive: DataFrame) -> DataFrame:
    """Extract per-account records from legacy activity reports.

    The filed deposit is a copy of the withdrawal, so `deposit_amt` is derived from the balances
    and the withdrawal instead.
    """
    extractors = {
        "player_id": ACTIVITY_FIELDS["player_id"],
        "payment_method": any_attribute_extractor("playerActivityDesc"),
        "opening_balance": any_attribute_extractor("balanceAmt"),
        "filed_deposit_amt": ACTIVITY_FIELDS["deposit_amt"],
        "withdrawal_amt": ACTIVITY_FIELDS["withdrawal_amt"],
        "closing_balance": any_attribute_extractor("balanceAmt", which=-1),
    }
    typed_df = _extract_player_records(archive, layout.ACTIVITY, extractors).selectExpr(
        "report_date",
        "serial",
        "record_no",
        f"{try_parse_integer('player_id')} AS player_id",
        f"nullif(payment_method, '{MISSING_VALUE}') AS payment_method",
        *amounts(
            "opening_balance", "filed_deposit_amt", "withdrawal_amt", "closing_balance"
        ),
    )
    return typed_df.selectExpr(
        "* EXCEPT (withdrawal_amt, closing_balance)",
        f"try_cast(closing_balance - opening_balance + withdrawal_amt AS {TOTAL_TYPE}) AS deposit_amt",
        "withdrawal_amt",
        "closing_balance",
    )


def recover_registration_records(archive: DataFrame) -> DataFrame:
    """Extract per-player records and phone numbers from legacy registration reports."""
    phone_columns = ("phone_country", "phone_number")
    extractors = {
        name: REGISTRATION_FIELDS[name] for name in ("player_id", *phone_columns)
    }
    return _extract_player_records(archive, layout.REGISTRATION, extractors).selectExpr(
        "report_date",
        "serial",
        "record_no",
        f"{try_parse_integer('player_id')} AS player_id",
        *(
            f"nullif({column}, '{MISSING_VALUE}') AS {column}"
            for column in phone_columns
        ),
    )


def repair_game_reports(archive: DataFrame) -> DataFrame:
    """Convert each legacy game report to well-formed `xml`, or null if it cannot be repaired."""
    candidates_df = _select_legacy_candidates(archive, *layout.GAME_FOLDERS)
    repaired_df = map_files(
        candidates_df.selectExpr(
            "path", "content", f"{layout.pad_serial()} AS seq_number"
        ),
        _repair_game_report,
        ["content", "seq_number"],
        "is_legacy boolean, envelope map<string,string>, game_name string, base_win_amt string,"
        " movement_cnt bigint, dropped_cnt bigint, xml string",
        keep=["path"],
    )
    return repaired_df.filter("is_legacy").selectExpr(
        "path",
        "envelope.reportId AS report_id",
        "envelope.seqNumber AS seq_number",
        "envelope.dateTime AS date_time",
        "game_name",
        f"{try_parse_amount('base_win_amt')} AS base_win_amt",
        "movement_cnt",
        "dropped_cnt",
        "xml",
    )


def rewrite_legacy_reports(archive: DataFrame, profile: Profile) -> DataFrame:
    """Return the `path` and well-formed `xml` of every legacy file that can be repaired."""
    accounts_df = recover_activity_records(archive).withColumnRenamed(
        "player_id", "profile_id"
    )
    players_df = recover_registration_records(archive)
    timestamp = escaped_value("date_time")
    return union_all(
        repair_game_reports(archive).filter("xml IS NOT NULL").select("path", "xml"),
        _rebuild_player_reports(
            archive, layout.ACTIVITY, accounts_df, activity.record(profile, timestamp)
        ),
        _rebuild_player_reports(
            archive,
            layout.REGISTRATION,
            players_df,
            registration.record(profile, timestamp),
        ),
    )


def _rebuild_player_reports(
    archive: DataFrame, folder: str, records: DataFrame, markup: Markup
) -> DataFrame:
    """Wrap each legacy player file's recovered records in its repaired first envelope."""
    join_keys = ["report_date", "serial"]
    envelopes_df = map_files(
        _select_legacy_candidates(archive, folder).selectExpr(
            "*", f"{layout.pad_serial()} AS seq_number"
        ),
        _extract_first_envelope,
        ["content", "seq_number"],
        "opening string, date_time string",
        keep=["path", *join_keys],
    )
    sorted_records_expr = "sort_array(collect_list(IF(record_no > 0, struct(record_no, text), NULL))).text"
    return (
        envelopes_df.filter("opening IS NOT NULL")
        .join(records, join_keys, "left")
        .withColumn("text", markup.text)
        .groupBy(*join_keys, "path", "opening")
        .agg(*to_aliased_columns(body=f"array_join({sorted_records_expr}, '')"))
        .select("path", F.concat("opening", "body", F.lit(CLOSING_TAG)).alias("xml"))
    )


def _select_legacy_candidates(archive: DataFrame, *folders: str) -> DataFrame:
    """Select report files containing the legacy closing tag, so only those reach Python workers."""
    has_legacy_tag = f"contains(content, X'{xml_files.LEGACY_END.hex()}')"
    return select_report_files(archive.filter(has_legacy_tag), folders)


def _extract_player_records(
    archive: DataFrame, folder: str, extractors: Mapping[str, FieldExtractor]
) -> DataFrame:
    def parse_records(content: bytes) -> dict[str, Any]:
        outer = _parse_outer_element(content)
        records = [] if outer is None else _split_by_player(outer)
        return {"records": [xml_files.take(extractors, record) for record in records]}

    key_columns = ["report_date", "serial"]
    schema = xml_files.records_column_ddl(extractors)
    parsed_df = map_files(
        _select_legacy_candidates(archive, folder),
        parse_records,
        ["content"],
        schema,
        key_columns,
    )
    return xml_files.explode_records(parsed_df, key_columns)


def _parse_outer_element(content: bytes) -> Element | None:
    """Parse the body enclosed by a legacy declaration. Return None if not legacy or unparsable."""
    stripped = content.removeprefix(codecs.BOM_UTF8).strip()
    if not (
        stripped.startswith(xml_files.LEGACY_START)
        and stripped.endswith(xml_files.LEGACY_END)
    ):
        return None
    body = stripped[len(xml_files.LEGACY_START) : -len(xml_files.LEGACY_END)]
    parser, document = xml_files.create_tree_parser(keep_text=True)
    try:
        parser.Parse(b"<legacy>" + body + b"</legacy>", True)
    except expat.ExpatError:
        return None
    return document[0]


def _split_by_player(outer: Element) -> list[Element]:
    """Group each `player` element and its following siblings, up to the next player, into a record."""
    records_by_player = {player: Element("record") for player in outer.iter("player")}
    for parent in outer.iter():
        record = None
        for child in parent:
            record = records_by_player.get(child, record)
            if record is not None:
                record.append(child)
    return list(records_by_player.values())


def _repair_game_report(content: bytes, seq_number: str) -> dict[str, Any]:
    unrepaired_result = {"is_legacy": xml_files.is_legacy(content)}
    outer = _parse_outer_element(content)
    if outer is None or [child.tag for child in outer] != [ROOT_TAG]:
        return unrepaired_result
    root = outer[0]

    dropped_cnt = sum(_repair_attributes(element) for element in root.iter())
    _repair_envelope(root, seq_number)
    for record in root:
        for extra_list in record.findall("gameMovementList")[1:]:
            record.find("gameMovementList").extend(extra_list)
            record.remove(extra_list)

    root.tail = "\n"
    try:
        ElementTree.indent(root)
        xml = f"{XML_DECLARATION}\n{ElementTree.tostring(root, encoding='unicode')}"
    except RecursionError:
        return unrepaired_result
    first_record_fields = {
        name: GAME_FIELDS[name](record) for record in root[:1] for name in GAME_FIELDS
    }
    return {
        **first_record_fields,
        "is_legacy": True,
        "envelope": root.attrib,
        "movement_cnt": sum(1 for _ in root.iter("gameMovement")),
        "dropped_cnt": dropped_cnt,
        "xml": xml,
    }


def _extract_first_envelope(content: bytes, seq_number: str) -> dict[str, Any]:
    outer = _parse_outer_element(content)
    root = None if outer is None else next(outer.iter(ROOT_TAG), None)
    if root is None:
        return {}
    _repair_attributes(root)
    _repair_envelope(root, seq_number)
    escape_table = str.maketrans(XML_ESCAPES)
    attributes = "".join(
        f' {name}="{value.translate(escape_table)}"' for name, value in root.items()
    )
    return {
        "opening": f"{XML_DECLARATION}<{ROOT_TAG}{attributes}>",
        "date_time": root.get("dateTime"),
    }


def _repair_attributes(element: Element) -> int:
    """Fix misspelled attribute names and drop missing values in place. Return the number dropped."""
    valid_attributes = [
        (name, value) for name, value in element.items() if value != MISSING_VALUE
    ]
    dropped_cnt = len(element.attrib) - len(valid_attributes)
    element.attrib = {
        ATTRIBUTE_CORRECTIONS.get(name, name): value for name, value in valid_attributes
    }
    return dropped_cnt


def _repair_envelope(root: Element, seq_number: str) -> None:
    root.attrib.setdefault("xmlns:rri", NAMESPACES["xmlns:rri"])
    root.set("seqNumber", seq_number)
    if timestamp := root.get("dateTime"):
        # Legacy timestamps use the format yyyy-MM-ddTmm:ss.HH:mm:ss.
        root.set("dateTime", timestamp[:11] + timestamp[-8:])
