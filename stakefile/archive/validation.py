"""Validate report files against an XML schema using Spark's built-in validator."""

from __future__ import annotations

import re
from collections.abc import Sequence
from importlib import resources
from itertools import pairwise
from typing import Any
from xml.parsers import expat

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakefile.archive.inventory import FILE_KEY_COLUMNS, select_report_files
from stakefile.conventions import Conventions
from stakefile.operators.per_file import map_files
from stakefile.runtime import new_output_path
from stakefile.storage import SharedPath


def get_layout_schema_path(
    spark: SparkSession, conventions: Conventions = Conventions()
) -> str:
    """Write the bundled XSD to shared storage and return its path.

    It describes the layout that this library writes and is not the regulator's official schema.
    """
    xsd_text = (
        resources.files(__package__).joinpath("report_layout.xsd").read_text("utf-8")
    )
    # Rename attributes only in the envelope, which is declared first. Records reuse some names.
    envelope, end_tag, rest = xsd_text.partition("</xs:element>")
    envelope = re.sub(
        r'(?<=attribute name=")\w+', lambda m: conventions.spelling(m[0]), envelope
    )
    schema_path = (
        SharedPath(spark, new_output_path(spark, "schema")) / "report_layout.xsd"
    )
    schema_path.write_text(envelope + end_tag + rest)
    return schema_path.uri


def validate_archive(archive: DataFrame, xsd_path: str | None = None) -> DataFrame:
    """Return every report file with its `verdict` and `reason` from `validate_files`.

    `xsd_path` is the regulator's schema on shared storage and defaults to the bundled schema from
    `get_layout_schema_path`. The `checked_against` column records which one was used.
    """
    schema_path = xsd_path or get_layout_schema_path(archive.sparkSession)
    return validate_files(
        select_report_files(archive), ["path", *FILE_KEY_COLUMNS], schema_path
    ).withColumn("checked_against", F.lit(xsd_path or "bundled layout schema"))


def validate_files(files: DataFrame, keep: Sequence[str], xsd_path: str) -> DataFrame:
    """Validate `content` and return the `keep` columns, a `verdict` and a failure `reason`.

    The verdict is valid, invalid, not_utf8, empty or has_doctype. A document type declaration
    could make the validator open other files, so a report that has one is rejected unparsed.

    Spark's validator only reports pass or fail, so a rejected file is revalidated one record at a
    time to find the first invalid record.
    """
    options = {
        "rowValidationXSDPath": xsd_path,
        "columnNameOfCorruptRecord": "rejected",
    }

    def is_invalid(xml: Column) -> Column:
        return F.from_xml(xml, "_version string, rejected string", options)[
            "rejected"
        ].isNotNull()

    text = F.expr(
        "CAST(IF(startswith(content, X'EFBBBF'), substr(content, 4), content) AS string)"
    )
    verdict = (
        F.when(F.expr("coalesce(length(content), 0) = 0"), "empty")
        .when(~F.is_valid_utf8(text), "not_utf8")
        .when(text.contains("<!DOCTYPE"), "has_doctype")
        .when(is_invalid(text), "invalid")
        .otherwise("valid")
    )
    classified_files = files.withColumn("verdict", verdict).withColumn(
        "refused", F.when(F.col("verdict") == "invalid", text.cast("binary"))
    )
    return_schema = "fault string, trials array<string>"
    diagnostics = map_files(
        classified_files,
        _split_envelope_and_records,
        ["refused"],
        return_schema,
        [*keep, "verdict"],
    )
    first_invalid_index = F.array_position(F.transform("trials", is_invalid), True) - 1
    return diagnostics.withColumn("failed", first_invalid_index).selectExpr(
        *keep,
        "verdict",
        """CASE WHEN verdict = 'valid' THEN NULL
                WHEN verdict = 'empty' THEN 'the file is empty'
                WHEN verdict = 'not_utf8' THEN 'the file is not UTF-8'
                WHEN verdict = 'has_doctype' THEN 'the file declares a document type'
                WHEN fault IS NOT NULL THEN concat('not well-formed XML: ', fault)
                WHEN failed = 0 THEN 'the envelope does not match the schema'
                WHEN failed > 0 THEN concat('record ', failed, ' does not match the schema')
                ELSE 'the records do not match the schema together' END AS reason""",
    )


def _split_envelope_and_records(content: bytes | None) -> dict[str, Any]:
    """Split a file into `trials`: the empty envelope, then each record wrapped in the envelope.

    If the XML is malformed, return the syntax error as `fault` instead.
    """
    if content is None:
        return {}
    parser = expat.ParserCreate("utf-8")
    open_tags = []
    split_offsets = []

    def on_start(tag: str, _: dict[str, str]) -> None:
        if len(open_tags) == 1:
            split_offsets.append(parser.CurrentByteIndex)
        open_tags.append(tag)

    def on_end(_: str) -> None:
        open_tags.pop()
        if not open_tags:
            split_offsets.append(parser.CurrentByteIndex)

    parser.StartElementHandler, parser.EndElementHandler = on_start, on_end
    try:
        parser.Parse(content, True)
    except expat.ExpatError as error:
        return {"fault": str(error)}
    header = content[: split_offsets[0]]
    footer = content[split_offsets[-1] :]
    records = [b"", *(content[start:end] for start, end in pairwise(split_offsets))]
    return {"trials": [header + record + footer for record in records]}
