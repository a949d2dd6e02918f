"""Tests for chat formatting. All conversations are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tallyloom.llm.chat import ChatTemplate, audit_conversations, format_conversations
from tests.helpers import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_FRAGMENTS = [
    "<",
    "\\",
    "turn>",
    "<turn>",
    "</turn>",
    "<text>",
    "<\\text>",
    "<|im_end|>",
    "\n",
    "😀",
    "$1",
    "ok ",
]


def compute_checksums(conv_id, turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = (
        sha256(text.encode()).hexdigest()
        for text in ("".join(f"{r}\n{t}\n" for r, t in turns), assistant_text)
    )
    return conv_id, len(turns), next(digests), len(assistant_text), next(digests)


def test_merges_consecutive_turns_with_same_role(spark):
    turns = [
        (1, 3, "assistant", "</turn>"),
        (1, 0, "user", "a < b \\"),
        (1, 2, "assistant", "😀!"),
        (1, 9, "user", ""),
    ]
    (row,) = format_conversations(spark.createDataFrame(turns, SCHEMA)).collect()
    assert row.formatted.splitlines() == [
        "<turn>user<text>a < b \\</turn>",
        "<turn>assistant<text>😀!<text><\\/turn></turn>",
        "<turn>user<text></turn>",
    ]
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["😀!", "<\\/turn>"]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")],
)
def test_random_conversations_round_trip(spark, template):
    rng = random.Random(8)

    def make_edge_case_text():
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 6)))

    def make_turn():
        return (
            rng.choice(["user", "assistant", "assistant", make_edge_case_text()]),
            make_edge_case_text(),
        )

    conversations = {
        conv_id: [make_turn() for _ in range(rng.randint(1, 7))]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    formatted_df = format_conversations(spark.createDataFrame(rows, SCHEMA), template)
    parsed_rows = formatted_df.select(
        "conv_id", template.read_turns(F.col("formatted"))
    ).collect()
    assert {
        conv_id: list(map(tuple, turns)) for conv_id, turns in parsed_rows
    } == conversations
    audit_df = audit_conversations(formatted_df, template).drop("formatted_chars")
    assert_same_rows(
        audit_df,
        [compute_checksums(*conversation) for conversation in conversations.items()],
    )


@pytest.mark.parametrize("turns_per_part", [1, 7, 128, 5000])
def test_long_conversation_output_is_independent_of_turns_per_part(
    spark, turns_per_part
):
    roles = [
        "user",
        *["assistant"] * 1029,
        *random.Random(3).choices(["user", "assistant"], k=1970),
    ]
    turns = [(role, f"😀 {i:04}" * (i % 300 + 1)) for i, role in enumerate(roles)]
    # All turns in a block share a turn number, so the text is the sort tiebreaker.
    blocks = [list(block) for _, block in groupby(turns, key=lambda turn: turn[0])]
    rows = [
        (1, block_index, *turn)
        for block_index, block in enumerate(blocks)
        for turn in block
    ]
    formatted_df = format_conversations(
        spark.createDataFrame(rows[::-1], SCHEMA), turns_per_part=turns_per_part
    )
    ((_, text, spans),) = formatted_df.collect()
    assert text == "".join(
        f"<turn>{b[0][0]}{''.join(f'<text>{content}' for _, content in b)}</turn>\n"
        for b in blocks
    )
    assert [text[start : start + length] for start, length in spans] == [
        content for role, content in turns if role != "user"
    ]
    assert_same_rows(
        audit_conversations(formatted_df), [(*compute_checksums(1, turns), len(text))]
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "é" * 500_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
        (None, 5, "assistant", long_text),
        (None, 4, "assistant", None),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "part", "formatted", "place", "turns"
    )
    expected = [
        compute_checksums(
            1,
            [
                ("", ""),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("assistant", "last"),
            ],
        ),
        compute_checksums(None, [("assistant", ""), ("assistant", long_text)]),
    ]
    assert_same_rows(
        audit_conversations(format_conversations(turns_df)).drop("formatted_chars"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(
            format_conversations(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize("opening", ["###", "<", "<a<b>", "<text"])
def test_rejects_unparseable_markers(opening):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(opening)
