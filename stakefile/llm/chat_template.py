"""The chat template, and the visitor that renders typed content parts with it.

    <turn><role>user</role>What is this?
    <image></turn>
    <turn><role>assistant</role>A cat.</turn>

The parts of a turn are joined with newlines. A control tag inside a text or role is escaped by
inserting a backslash after its "<". Tags that already have backslashes there get one more, so the
escaping is reversible.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

Part = Mapping[str, Any]

_CONTROL_TAG = r"\\*(?:/?turn|/?role|image|audio|document)>"
_ESCAPE_PATTERN = re.compile(f"<(?={_CONTROL_TAG})")
_UNESCAPE_PATTERN = re.compile(rf"<\\(?={_CONTROL_TAG})")
_TURN_PATTERN = re.compile(r"<turn><role>(.*?)</role>(.*?)</turn>\n", re.DOTALL)


@dataclass(frozen=True)
class PlaceholderExpansion:
    """Settings for how many tokens a placeholder expands to. An unknown size defaults to 1."""

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub("<", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse formatted text into an unescaped (role, content) pair for each turn."""
    return (
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(formatted)
    )


class TurnFormatter:
    """Visits the parts of each turn in order, accumulating the formatted text and its metadata.

    Offsets in `loss_spans` and `attachments` are in code points. `texts` holds the strings to
    tokenize. `fixed_tokens` counts all other tokens: one per marker, plus the expansion of each
    placeholder.
    """

    def __init__(self, expansion: PlaceholderExpansion, loss_role: str) -> None:
        self.loss_spans: list[dict[str, int]] = []
        self.attachments: list[dict[str, Any]] = []
        self.texts: list[str] = []
        self.fixed_tokens = 0
        self._expansion = expansion
        self._loss_role = loss_role
        self._pieces: list[str] = []
        self._length = 0
        self._is_learnt = False
        self._visitors = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }

    @property
    def formatted(self) -> str:
        return "".join(self._pieces)

    def visit_turn(self, role: str | None, parts: Sequence[Part | None] | None) -> None:
        self._is_learnt = role == self._loss_role
        self._add_markers("<turn>", "<role>")
        self._add_text(role)
        self._add_markers("</role>")
        for index, part in enumerate(filter(None, parts or ())):
            if index:
                self._add_markers("\n")
            self._visitors.get(part["type"], self.visit_unknown)(part)
        self._add_markers("</turn>", "\n")

    def visit_text(self, part: Part) -> None:
        start = self._length
        self._add_text(part["text"])
        if self._is_learnt and self._length > start:
            self.loss_spans.append({"start": start, "end": self._length})

    def visit_image(self, part: Part) -> None:
        patch_cols, patch_rows = (
            math.ceil(_size_or_default(part[dimension]) / self._expansion.patch_pixels)
            for dimension in ("width", "height")
        )
        self._attach("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Part) -> None:
        num_frames = (
            _size_or_default(part["seconds"]) * self._expansion.tokens_per_second
        )
        self._attach("audio", part, math.ceil(num_frames))

    def visit_document(self, part: Part) -> None:
        self._attach(
            "document",
            part,
            _size_or_default(part["pages"]) * self._expansion.tokens_per_page,
        )

    def visit_unknown(self, part: Part) -> None:
        (self.visit_document if part["uri"] else self.visit_text)(part)

    def _attach(self, part_type: str, part: Part, num_tokens: int) -> None:
        self.attachments.append(
            {
                "type": part_type,
                "uri": part["uri"],
                "start": self._length,
                "tokens": num_tokens,
            }
        )
        self._add(f"<{part_type}>")
        self.fixed_tokens += num_tokens

    def _add_markers(self, *markers: str) -> None:
        self._add("".join(markers))
        self.fixed_tokens += len(markers)

    def _add_text(self, text: str | None) -> None:
        self.texts.append(escape(text or ""))
        self._add(self.texts[-1])

    def _add(self, piece: str) -> None:
        self._pieces.append(piece)
        self._length += len(piece)


def _size_or_default(size: float | None) -> float:
    return size if size is not None and 0 < size < 2**31 else 1
