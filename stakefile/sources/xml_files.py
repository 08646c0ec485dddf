"""Parse XML report files into rows.

Spark's XML reader returns partial records from truncated files and loses the order of siblings
with different tags. Neither is acceptable for an audit, so each file goes through a strict parser
in a Spark task. The parser returns only strings; casting, validation and joins are left to Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

from pyspark.sql import DataFrame

from stakefile.operators.per_file import map_files
from stakefile.reports.envelope import XML_DECLARATION, ROOT_TAG

# Extracts a single value from a record element.
FieldExtractor = Callable[[Element], str | None]

# Legacy files treat the XML declaration as an outer element and end with a closing tag for it.
LEGACY_START = XML_DECLARATION.encode()
LEGACY_END = b"</" + LEGACY_START[1:]

REPORT_COLUMNS = "status string, envelope map<string,string>, record_cnt bigint"
ENVELOPE_COLUMNS = "status string, envelope map<string,string>, envelope_offset bigint"
_CHUNK_BYTES = 1 << 16


def scan_reports(
    files: DataFrame,
    passthrough_cols: Sequence[str],
    record_tag: str | None = None,
    fields: Mapping[str, FieldExtractor] | None = None,
) -> DataFrame:
    """Return one row per file with its `status` and, if readable, `envelope` and `record_cnt`.

    `status` is readable, legacy, empty or damaged. If `fields` is given, `records` holds the
    extracted values of every record whose tag is `record_tag`, in document order.
    """
    schema = (
        f"{REPORT_COLUMNS}, {records_column_ddl(fields)}" if fields else REPORT_COLUMNS
    )
    return map_files(
        files,
        lambda content: parse_report(content, record_tag, fields),
        ["content"],
        schema,
        passthrough_cols,
    )


def records_column_ddl(fields: Mapping[str, FieldExtractor]) -> str:
    return f"records array<struct<{', '.join(f'{name}: string' for name in fields)}>>"


def explode_records(files: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Explode and flatten `records`, adding a 1-based `record_no` within each file."""
    return files.selectExpr(
        *passthrough_cols, "posexplode(records) AS (place, record)"
    ).selectExpr(*passthrough_cols, "place + 1L AS record_no", "record.*")


def parse_report(
    content: bytes,
    record_tag: str | None = None,
    fields: Mapping[str, FieldExtractor] | None = None,
) -> dict[str, Any]:
    """Parse one file incrementally, freeing each record once its fields are extracted."""
    parser, document = create_tree_parser()
    record_cnt, records = 0, []
    try:
        for start in range(0, len(content) + 1, _CHUNK_BYTES):
            is_last = start + _CHUNK_BYTES > len(content)
            parser.Parse(content[start : start + _CHUNK_BYTES], is_last)
            for root in document:
                completed = root[:] if is_last else root[:-1]
                record_cnt += len(completed)
                if fields:
                    records += [
                        take(fields, r)
                        for r in completed
                        if record_tag in (None, r.tag)
                    ]
                del root[: len(completed)]
    except expat.ExpatError:
        return _classify_unreadable(content)
    return _judged(content, document[0], record_cnt=record_cnt, records=records)


def read_envelope(content: bytes) -> dict[str, Any]:
    """Read the `status` and `envelope` without records. Still checks the whole file, 3x as fast."""
    parser, roots = expat.ParserCreate("utf-8"), []

    def on_root(tag: str, attributes: dict[str, str]) -> None:
        roots.append((Element(tag, attributes), parser.CurrentByteIndex))
        parser.StartElementHandler = None

    parser.StartElementHandler = on_root
    try:
        parser.Parse(content, True)
    except expat.ExpatError:
        return _classify_unreadable(content)
    ((root, offset),) = roots
    return _judged(content, root, envelope_offset=offset)


def _judged(content: bytes, root: Element, **extra_fields: Any) -> dict[str, Any]:
    is_utf16 = b"\0" in content[:4]
    if is_utf16 or root.tag != ROOT_TAG:
        return _classify_unreadable(content)
    return {"status": "readable", "envelope": root.attrib, **extra_fields}


def _classify_unreadable(content: bytes) -> dict[str, Any]:
    return {
        "status": "legacy" if is_legacy(content) else "damaged" if content else "empty"
    }


def is_legacy(content: bytes) -> bool:
    return content.rstrip().endswith(LEGACY_END)


def create_tree_parser(keep_text: bool = False) -> tuple[expat.XMLParserType, Element]:
    """Return a parser without namespace processing and the parent element of the tree it builds."""
    builder = TreeBuilder()
    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    if keep_text:
        parser.CharacterDataHandler = builder.data
    return parser, builder.start("document", {})


def take(
    fields: Mapping[str, FieldExtractor], record: Element
) -> tuple[str | None, ...]:
    return tuple(extractor(record) for extractor in fields.values())


def attribute_extractor(tag: str, name: str, **required_attrs: str) -> FieldExtractor:
    """Build an extractor for an attribute of the first `tag` element matching `required_attrs`."""
    required_items = required_attrs.items
    return lambda record: next(
        (
            e.get(name)
            for e in record.iter(tag)
            if not required_attrs or required_items() <= e.attrib.items()
        ),
        None,
    )


def child_attribute_extractor(tag: str, name: str, which: int = 0) -> FieldExtractor:
    """Build an extractor for an attribute on the first child of the first (0) or last (-1) `tag`."""

    def extract(record: Element) -> str | None:
        matches = list(record.iter(tag))
        return matches[which][0].get(name) if matches and len(matches[which]) else None

    return extract


def any_attribute_extractor(name: str, which: int = 0) -> FieldExtractor:
    """Build an extractor for the first (0) or last (-1) value of an attribute on any element."""

    def extract(record: Element) -> str | None:
        values = [
            value
            for element in record.iter()
            if (value := element.get(name)) is not None
        ]
        return values[which] if values else None

    return extract


def count_extractor(tag: str) -> FieldExtractor:
    return lambda record: str(sum(1 for _ in record.iter(tag)))
