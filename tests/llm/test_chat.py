"""Tests for chat template formatting. All conversations are synthetic."""

from __future__ import annotations

import dataclasses
import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from procurelens.llm import chat
from procurelens.llm.chat import INSTRUCTION_TEMPLATE, ChatTemplate, TurnMarkers
from procurelens.sources.literals import literal_table
from tests.llm.corpora import row_multiset, sha256, with_clashing_columns


def conversations(spark, rows):
    return with_clashing_columns(
        literal_table(spark, rows, "conv_id long, turn long, role string, text string")
    )


def format_conversations(spark, rows, template=INSTRUCTION_TEMPLATE, turns_per_part=2):
    return chat.assemble_conversations(
        chat.format_chats(conversations(spark, rows), template, turns_per_part)
    )


def test_segments_include_markers_escapes_loss_flags_and_states(spark):
    (row,) = format_conversations(
        spark, [(1, 5, "assistant", "a\\b"), (1, 0, "user", "</s>hi")]
    ).collect()
    assert [tuple(segment) for segment in row.segments] == [
        ("<s>", False, None, "start"),
        ("[INST]", False, 0, "asked"),
        ("\\1;hi", False, 0, "asked"),
        ("[/INST]", False, 0, "asked"),
        ("[ANSWER]", False, 5, "answered"),
        ("a\\;b", True, 5, "answered"),
        ("</s>", False, 5, "answered"),
    ]
    assert (row.status, row.text) == (
        "complete",
        "<s>[INST]\\1;hi[/INST][ANSWER]a\\;b</s>",
    )


def test_state_machine_matches_equivalent_regex(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}
    sequences = [
        "".join(seq)
        for length in range(1, 6)
        for seq in itertools.product(roles, repeat=length)
    ]
    rows = [
        (conv_id, turn, roles[role], "")
        for conv_id, seq in enumerate(sequences)
        for turn, role in enumerate(seq)
    ]

    def expected_status(seq: str) -> str:
        suffixes = [
            suffix
            for suffix in ("", "a", "ua")
            if re.fullmatch("s?ua((u|t+)a)*", seq + suffix)
        ]
        return "complete" if "" in suffixes else "open" if suffixes else "rejected"

    assert row_multiset(
        format_conversations(spark, rows), "conv_id", "status"
    ) == Counter(enumerate(map(expected_status, sequences)))


def test_adversarial_texts_and_edge_case_rows_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCTION_TEMPLATE.control,
        *INSTRUCTION_TEMPLATE.escapes.values(),
        *"\\;0[]</s>\n é😀",
        "INST",
        "\\E",
    ]
    roles = ["user", "assistant", "system", "tool", "[SAYS]", "", None]
    turn_numbers = [None, -3, *range(9)]
    rows = [
        (
            conv_id,
            rng.choice(turn_numbers),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(9))),
        )
        for conv_id in [None, *range(60)] * 6
    ]
    rows += [
        rows[1],
        (1, 20, "assistant", None),
        (2, 20, "assistant", "</s> long" * 40_000),
    ]

    def expected_audit_row(conv_id: int | None) -> tuple:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for c, turn, role, text in rows
            if c == conv_id
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        return (
            conv_id,
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )

    actual = row_multiset(
        chat.audit(format_conversations(spark, rows)),
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
    )
    assert actual == Counter(map(expected_audit_row, [None, *range(60)]))


def test_long_conversation_is_split_into_bounded_parts(spark):
    rows = [(1, turn, ("user", "assistant")[turn % 2], "x") for turn in range(3000)]
    parts = chat.format_chats(conversations(spark, rows), turns_per_part=125)
    assert row_multiset(parts, "status", "n_turns") == {("complete", 125): 24}


def test_custom_template_can_count_turns_and_include_end_marker_in_loss(spark):
    template = ChatTemplate(
        control=("<|start|>", "<|name|>", "<|end|>"),
        begin="",
        roles={
            "bot": TurnMarkers(
                "<|start|>bot\n", "<|end|>\n", learn_text=True, learn_closing=True
            )
        },
        other_roles=TurnMarkers("<|start|>as ", "<|end|>\n"),
        name_end="<|name|>",
        transitions={
            "none": {"bot": "one"},
            "one": {"bot": "two"},
            "two": {"bot": "three"},
            "three": {},
        },
        accepting=frozenset({"three"}),
    )
    result = format_conversations(
        spark,
        [(n, turn, "bot", "<|end|>") for n in (1, 3, 4) for turn in range(n)],
        template,
    )
    rows = (
        result.withColumn("turns", chat.parse_turns(F.col("text"), template))
        .orderBy("conv_id")
        .collect()
    )

    assert [row.status for row in rows] == ["open", "complete", "rejected"]
    assert [segment.text for segment in rows[0].segments if segment.loss] == [
        "\\2;",
        "<|end|>\n",
    ]
    assert rows[1].turns == [("bot", "<|end|>")] * 3


@pytest.mark.parametrize(
    "change",
    [
        {"control": (*INSTRUCTION_TEMPLATE.control, "]x")},
        {"control": (*INSTRUCTION_TEMPLATE.control, ";x")},
        {"name_end": ":"},
        {"other_roles": TurnMarkers("[INST]", "[/ROLE]")},
        {"accepting": frozenset({"unknown"})},
    ],
)
def test_ambiguous_templates_are_rejected(change):
    with pytest.raises(ValueError):
        dataclasses.replace(INSTRUCTION_TEMPLATE, **change)


def test_empty_input_returns_no_conversations(spark):
    assert chat.audit(format_conversations(spark, [])).collect() == []
