"""Tests for conversation formatting and round-trip parsing. All turns are synthetic."""

import random
from dataclasses import replace
from hashlib import sha256

import pyarrow as pa
import pytest

from tests.llm.corpora import random_text, create_df
from worthcast.llm.chat import (
    INSTRUCT,
    ChatTemplate,
    Role,
    format_conversations,
    format_turns,
    audit_conversations,
)

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def create_turns_df(spark, rows):
    return create_df(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def test_loss_mask_includes_only_assistant_responses(spark):
    rows = [
        (1, 2, "assistant", "R&D</s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", None),
    ]
    (formatted,) = format_conversations(create_turns_df(spark, rows)).collect()
    assert (
        formatted.text == "<s><<SYS>>Be brief.<</SYS>>[INST][/INST][REPLY]R&0;D&7;</s>"
    )
    assert [segment.text for segment in formatted.segments if segment.loss] == [
        "R&0;D&7;"
    ]
    assert formatted.violations == []


def test_state_machine_reports_violations_across_blocks(spark):
    expected = {
        "suaua": {},
        "uattaua": {},
        "aua": {0: "bad_start"},
        "uauua": {3: "bad_order"},
        "uasua": {2: "bad_order"},
        "uau": {2: "bad_end"},
        "uxa": {1: "unknown_role"},
    }
    rows = [
        (conv_id, turn, ROLES[role], "")
        for conv_id, roles in enumerate(expected)
        for turn, role in enumerate(roles)
    ]
    actual = (
        format_turns(create_turns_df(spark, rows), block_turns=2).dropna().collect()
    )
    assert {(row.conv_id, row.position): row.violation for row in actual} == {
        (conv_id, position): kind
        for conv_id, violations in enumerate(expected.values())
        for position, kind in violations.items()
    }


@pytest.mark.parametrize("part_turns", [7, 1024])
def test_arbitrary_turns_round_trip(spark, part_turns):
    rng = random.Random(2)
    fragments = [
        *INSTRUCT.marks,
        "&",
        "&1;",
        "0;",
        "[",
        "<",
        "/s>",
        "\n",
        "\\",
        "😀",
        "a",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (
            *map(
                rng.choice,
                (
                    [1, 1, 1, 2, None],
                    [None, *range(-9, 60)],
                    [*ROLES.values(), None, generate_fuzz_text()],
                ),
            ),
            text,
        )
        for text in [
            None,
            random_text(1, 100_000),
            *(generate_fuzz_text() for _ in range(300)),
        ]
    ]
    rows += rows[2:20]
    expected = []
    for conv_id in (1, 2, None):
        turns = (row[1:] for row in rows if row[0] == conv_id)
        sorted_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in turns
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
        responses = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        transcript_hash, responses_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, responses)
        )
        expected.append(
            (
                conv_id,
                len(sorted_turns),
                transcript_hash,
                len(responses),
                responses_hash,
            )
        )
    actual = audit_conversations(
        format_conversations(create_turns_df(spark, rows), part_turns=part_turns)
    ).collect()
    assert {row[:5] for row in actual} == set(expected)


def test_custom_template_controls_delimiters_role_order_and_loss_mask(spark):
    roles = {
        "q": Role("<|q|>", "<|end|>", ("a",)),
        "a": Role("<|a|>", "<|end|>", (), True, True),
    }
    template = ChatTemplate(roles, first=("q",), last=("a",), opening="")
    rows = [(1, 0, "q", "Why?"), (1, 1, "a", "So."), (1, 2, "a", "")]
    (formatted,) = format_conversations(
        create_turns_df(spark, rows), template
    ).collect()
    assert (
        "".join(segment.text for segment in formatted.segments if segment.loss)
        == "So.<|end|><|end|>"
    )
    assert (formatted.text[:9], formatted.violations) == ("<|q|>Why?", ["bad_order"])


@pytest.mark.parametrize("opening", ["[INST", "a&b", "##", "1;", "]x"])
def test_rejects_ambiguous_delimiters(opening):
    with pytest.raises(ValueError):
        replace(INSTRUCT, opening=opening)


def test_empty_input_returns_no_rows(spark):
    assert audit_conversations(
        format_conversations(create_turns_df(spark, []))
    ).isEmpty()
