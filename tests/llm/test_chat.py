"""Round-trip tests for conversation formatting. All turns and attachments are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stakefile.llm.chat import PART_SCHEMA, format_conversations, with_text_parts
from stakefile.llm.chat_template import (
    PlaceholderExpansion,
    TurnFormatter,
    parse_turns,
    unescape,
)
from stakefile.operators.skew import MAX_GROUP_ROWS_KEY
from tests.support.tables import create_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string"
CONTROL_TOKENS = [
    "<",
    ">",
    "\\",
    "/",
    "turn",
    "role",
    "image",
    "\n",
    "</turn>\n",
    "<\\image>",
    "é😀",
]
TEXT_STRATEGY = st.lists(st.sampled_from(CONTROL_TOKENS), max_size=8).map("".join)


def make_text_turns(spark, rows):
    turns_df = create_df(spark, f"{TURNS_SCHEMA}, text string", rows).repartition(3)
    return with_text_parts(
        turns_df.selectExpr("*", "1 AS parts", "2 AS segment", "3 AS content")
    )


@given(
    st.lists(
        st.tuples(
            TEXT_STRATEGY | st.just("assistant"), st.lists(TEXT_STRATEGY, max_size=3)
        ),
        max_size=4,
    )
)
@settings(max_examples=300, database=None)
def test_arbitrary_turns_round_trip(turns):
    formatter = TurnFormatter(PlaceholderExpansion(), "assistant")
    for role, texts in turns:
        formatter.visit_turn(role, [{"type": "text", "text": text} for text in texts])
    formatted = formatter.formatted
    assert list(parse_turns(formatted)) == [
        (role, "\n".join(texts)) for role, texts in turns
    ]
    assert formatted.count("</turn>") == len(turns) and "<image>" not in formatted
    loss_texts = [
        unescape(formatted[span["start"] : span["end"]])
        for span in formatter.loss_spans
    ]
    assert loss_texts == [
        t for role, texts in turns for t in texts if t and role == "assistant"
    ]


def test_typed_parts_become_ordered_placeholders_with_token_counts(spark, vocabulary):
    question = [
        {"type": "image", "uri": "cat.png", "width": 56, "height": 57},
        {"type": "text", "text": "Is it <image>"},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        {"type": "document", "uri": "vet.pdf", "pages": 2},
        {"type": None, "uri": "other.bin"},
    ]
    answer = [
        {"type": "text", "text": "Yes"},
        {"type": "audio", "seconds": float("nan")},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    turns_df = create_df(spark, f"{TURNS_SCHEMA}, parts array<{PART_SCHEMA}>", rows)
    (row,) = format_conversations(turns_df, vocabulary).collect()
    assert row.formatted == (
        "<turn><role>user</role><image>\nIs it <\\image>\n<audio>\n<document>\n<document></turn>\n"
        "<turn><role>assistant</role>Yes\n<audio></turn>\n"
        "<turn><role>user</role></turn>\n"
    )
    assert [(part.type, part.uri, part.tokens) for part in row.attachments] == [
        ("image", "cat.png", 6),
        ("audio", "purr.wav", 38),
        ("document", "vet.pdf", 512),
        ("document", "other.bin", 256),
        ("audio", None, 25),
    ]
    assert all(
        row.formatted.startswith(f"<{part.type}>", part.start)
        for part in row.attachments
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["Yes"]
    # The roles take 4 tokens and the texts 7. There are 15 markers and 5 line breaks.
    assert (row.text_tokens, row.expanded_tokens) == (11, 11 + 20 + 837)


def test_edge_case_turns_are_preserved_in_deterministic_order(spark, vocabulary):
    rows = [
        (1, 0, "user", None),
        (1, 1, None, "no role"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "b"),
        (1, 2, "user", "long " * 100_000),
        (1, None, "user", "no number"),
        (None, 0, "user", ""),
    ]
    actual = format_conversations(
        make_text_turns(spark, rows[::-1]), vocabulary
    ).collect()
    assert {
        (row.conv_id, row.segment): list(parse_turns(row.formatted)) for row in actual
    } == {
        (1, 0): [(role or "", text or "") for _, _, role, text in rows[:7]],
        (None, 0): [("user", "")],
    }


@pytest.mark.parametrize("max_group_rows", ["100", "25000"])
def test_oversized_conversation_is_split_into_segments(
    spark, vocabulary, setting, max_group_rows
):
    setting(MAX_GROUP_ROWS_KEY, max_group_rows)
    rows = [(1, n if n < 900 else None, "user", f"{n:04}") for n in range(2_500)]
    rows.append((2, 0, "user", "short"))
    segments = sorted(
        format_conversations(make_text_turns(spark, rows), vocabulary).collect()
    )
    assert [row[:3] for row in segments] == [
        (1, 0, 1_000),
        (1, 1, 1_000),
        (1, 2, 500),
        (2, 0, 1),
    ]
    concatenated = "".join(row.formatted for row in segments)
    assert list(parse_turns(concatenated)) == [row[2:] for row in rows]


def test_empty_input_returns_no_conversations(spark, vocabulary):
    assert format_conversations(make_text_turns(spark, []), vocabulary).isEmpty()
