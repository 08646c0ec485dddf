"""Format conversations as training text with a loss mask, attachment references and token counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stakefile.functions.sql import to_aliased_columns
from stakefile.llm.chat_template import PlaceholderExpansion, TurnFormatter
from stakefile.llm.tokens import Encoder, Vocabulary
from stakefile.operators.running import (
    RunningAggregate,
    assign_blocks,
    with_running_aggregates,
)
from stakefile.operators.skew import find_large_groups, split_by_group_size

# Schema of a content part. `type` (text, image, audio or document) determines which fields apply.
PART_SCHEMA = (
    "struct<type: string, text: string, uri: string,"
    " width: int, height: int, seconds: double, pages: int>"
)
_SEGMENT_SCHEMA = """
    conv_id bigint, segment bigint, n_turns bigint, formatted string,
    loss_spans array<struct<start: bigint, end: bigint>>,
    attachments array<struct<type: string, uri: string, start: bigint, tokens: bigint>>,
    text_tokens bigint, expanded_tokens bigint"""
_SEGMENTS_PER_BATCH = 500


def with_text_parts(conversations_df: DataFrame) -> DataFrame:
    """Convert each turn's plain `text` column to a `parts` array with a single text part."""
    part_expr = (
        f"CAST(struct('text', text, NULL, NULL, NULL, NULL, NULL) AS {PART_SCHEMA})"
    )
    return conversations_df.selectExpr(
        "conv_id", "turn", "role", f"array({part_expr}) AS parts"
    )


def format_conversations(
    turns_df: DataFrame,
    vocabulary: Vocabulary,
    expansion: PlaceholderExpansion = PlaceholderExpansion(),
    loss_role: str = "assistant",
    segment_turns: int = 1_000,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts`, an array of `PART_SCHEMA`.

    Returns one row per conversation and `segment` of up to `segment_turns` turns. Nearly all
    conversations fit in one segment. A very long one is distributed across tasks, and concatenating
    its segments gives its full text. Only conversations flagged by `find_large_groups` span more
    than one partition. Each row has `n_turns`, the `formatted` text, the `loss_spans` covering the
    text of `loss_role`, the `attachments` in placeholder order, the `text_tokens` count, and the
    `expanded_tokens` count that the model will see.

    Text is never truncated. A null text or role is treated as empty, and null parts are skipped. A
    part of unknown type is treated as a document if it has a `uri`, and as text otherwise. Rows
    with a null `turn` sort last, and rows with a null `conv_id` form one conversation. Rows with
    the same turn number, including duplicates, are all kept and ordered by role and content. Other
    columns are ignored, and an empty input produces no rows.
    """
    schema = StructType.fromDDL(_SEGMENT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(vocabulary)
            for start in range(0, len(batch), _SEGMENTS_PER_BATCH):
                segments = batch.slice(start, _SEGMENTS_PER_BATCH).to_pylist()
                rows = _format_segments(segments, encoder, expansion, loss_role)
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return _split_into_segments(turns_df, segment_turns).mapInArrow(
        format_batches, schema
    )


def _split_into_segments(turns_df: DataFrame, segment_turns: int) -> DataFrame:
    """Collect each conversation into sorted `turns` arrays of at most `segment_turns` elements."""
    content_df = turns_df.select(
        *to_aliased_columns(
            conv_id="bigint(conv_id)", content="struct(isnull(turn), turn, role, parts)"
        )
    )

    def collect_segments(numbered_df: DataFrame) -> DataFrame:
        by_segment = numbered_df.groupBy(
            "conv_id", *to_aliased_columns(segment=f"(place - 1) DIV {segment_turns}")
        )
        return by_segment.agg(
            *to_aliased_columns(turns="sort_array(collect_list(content))")
        )

    row_number_expr = (
        "row_number() OVER (PARTITION BY conv_id ORDER BY content) AS place"
    )
    large_groups = find_large_groups(content_df, ["conv_id"])
    if large_groups is None:
        return collect_segments(content_df.selectExpr("*", row_number_expr))
    regular_df, skewed_df = split_by_group_size(content_df, large_groups)
    blocked_df = assign_blocks(skewed_df, ["conv_id", "content"])
    return collect_segments(regular_df.selectExpr("*", row_number_expr)).union(
        collect_segments(
            with_running_aggregates(
                blocked_df, ["conv_id"], ["content"], place=RunningAggregate("sum", "1")
            )
        )
    )


def _format_segments(
    segments: list[dict],
    encoder: Encoder,
    expansion: PlaceholderExpansion,
    loss_role: str,
) -> list[dict]:
    formatters = [TurnFormatter(expansion, loss_role) for _ in segments]
    for segment, formatter in zip(segments, formatters):
        for turn in segment["turns"]:
            formatter.visit_turn(turn["role"], turn["parts"])
    _, offsets = encoder.encode(
        pa.array([text for formatter in formatters for text in formatter.texts])
    )
    token_counts = np.diff(
        offsets[np.cumsum([0, *(len(formatter.texts) for formatter in formatters)])]
    )
    return [
        {
            "conv_id": segment["conv_id"],
            "segment": segment["segment"],
            "n_turns": len(segment["turns"]),
            "formatted": formatter.formatted,
            "loss_spans": formatter.loss_spans,
            "attachments": formatter.attachments,
            "text_tokens": text_tokens,
            "expanded_tokens": text_tokens + formatter.fixed_tokens,
        }
        for segment, formatter, text_tokens in zip(
            segments, formatters, token_counts.tolist()
        )
    ]
