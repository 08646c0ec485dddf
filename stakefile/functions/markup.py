"""Render XML as a single `concat` of string literals and attribute values.

`to_xml` cannot express these documents, whose sibling names alternate, and it runs outside
whole-stage code generation. An element defined here compiles to a single generated expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that XML 1.0 forbids, as a regex that is valid in both Python and Java.
INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"

# Attribute value escapes. The ampersand must come first to avoid double escaping. Line breaks are
# escaped because parsers would otherwise normalize them to spaces.
XML_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}


def strip_invalid_xml_chars(text: str) -> str:
    """Return SQL that removes the characters that are invalid in XML."""
    return f"regexp_replace({text}, r'{INVALID_XML_CHARS}', '')"


@dataclass(frozen=True)
class MarkupExpression:
    """A markup fragment computed per row by a SQL expression."""

    sql: str


def raw_value(expression: str) -> MarkupExpression:
    """Build an attribute value that needs no escaping, such as a number, date or code."""
    return MarkupExpression(f"CAST({expression} AS string)")


def escaped_value(expression: str) -> MarkupExpression:
    """Build an attribute value from arbitrary text, escaping it and removing invalid characters."""
    escaped = strip_invalid_xml_chars(expression)
    for character, escape in XML_ESCAPES.items():
        escaped = f"replace({escaped}, chr({ord(character)}), '{escape}')"
    return MarkupExpression(escaped)


class Markup:
    """Formatted XML that can be sized and compared through `values` without being rendered."""

    def __init__(self, pieces: Iterable[str | MarkupExpression]) -> None:
        self._pieces = list(pieces)
        self._computed = [
            piece.sql for piece in self._pieces if isinstance(piece, MarkupExpression)
        ]

    @property
    def text(self) -> Column:
        columns: list[Column] = []
        for is_literal, group in groupby(
            self._pieces, key=lambda piece: isinstance(piece, str)
        ):
            columns += (
                [F.lit("".join(group))]
                if is_literal
                else [F.expr(piece.sql) for piece in group]
            )
        return F.concat(*columns)

    @property
    def values(self) -> str:
        """SQL that joins the per-row fragments with a delimiter that cannot occur in them."""
        return f"concat_ws('<', {', '.join(self._computed)})"

    @property
    def size(self) -> str:
        """SQL for the length of the text in UTF-8 bytes."""
        literal_bytes = sum(
            len(piece.encode()) for piece in self._pieces if isinstance(piece, str)
        )
        num_separators = len(self._computed) - 1
        return f"(octet_length({self.values}) + {literal_bytes - num_separators}L)"


class Element:
    """An XML element with constant or computed attributes. Null attributes are omitted."""

    def __init__(
        self, tag: str, /, *children: Element, **attributes: str | MarkupExpression
    ) -> None:
        self.tag = tag
        self.children = children
        self.attributes = attributes

    def holding(self, *children: Element) -> Element:
        """Return a copy with `children` appended, so callers can specify attributes first."""
        return Element(self.tag, *self.children, *children, **self.attributes)

    def compact(self) -> Markup:
        """Format the element without whitespace between tags."""
        return Markup(self._pieces(margin="", indent="", line_end=""))

    def indented(self, level: int = 0, indent: str = "  ") -> Markup:
        """Pretty-print the element with one tag per line, starting at nesting depth `level`."""
        return Markup(self._pieces(margin=indent * level, indent=indent, line_end="\n"))

    def start_tag(self, before: str = "", after: str = "") -> Markup:
        return Markup([before, *self._open(), ">", after])

    def _open(self) -> Iterator[str | MarkupExpression]:
        yield f"<{self.tag}"
        for name, value in self.attributes.items():
            if isinstance(value, MarkupExpression):
                yield MarkupExpression(
                    f"""coalesce(concat(' {name}="', {value.sql}, '"'), '')"""
                )
            else:
                escaped = re.sub(INVALID_XML_CHARS, "", value).translate(
                    str.maketrans(XML_ESCAPES)
                )
                yield f' {name}="{escaped}"'

    def _pieces(
        self, margin: str, indent: str, line_end: str
    ) -> Iterator[str | MarkupExpression]:
        yield margin
        yield from self._open()
        if not self.children:
            yield f"/>{line_end}"
            return
        yield f">{line_end}"
        for child in self.children:
            yield from child._pieces(margin + indent, indent, line_end)
        yield f"{margin}</{self.tag}>{line_end}"
