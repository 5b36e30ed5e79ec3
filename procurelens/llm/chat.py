"""Format conversations as training text with loss masks, using only built-in DataFrame functions.

A template defines the markers for each role and a finite-state machine over roles. Conversations are processed in
parts with a bounded number of turns. Each part first computes its exit state for every possible entry state.
Composing these small transition tables gives each part its actual entry state, so the text of a very long
conversation is never collected in a single task.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECTED = "rejected"

_LAST_PART = 2**63 - 1


class TurnMarkers(NamedTuple):
    """The markers that delimit a turn, and whether its text and closing marker count toward the training loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


def _can_overlap(first: str, second: str) -> bool:
    return (first != second and second in first) or any(
        second.startswith(first[i:]) for i in range(1, len(first))
    )


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation format and its valid role sequences.

    `transitions` maps a state and a role to the next state; its first key is the start state. A role with no
    transition leads to `REJECTED`. A role with no markers is rendered with `other_roles` as its name, `name_end` and
    its text.

    In turn text, the n-th `control` string is escaped as `\\n;` and a backslash as `\\;`. Every marker starts with a
    control string, which prevents marker injection.
    """

    control: tuple[str, ...]
    begin: str
    roles: Mapping[str, TurnMarkers]
    other_roles: TurnMarkers
    name_end: str
    transitions: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]

    def __post_init__(self) -> None:
        markers = [*self.roles.values(), self.other_roles]
        openings = [marker.opening for marker in markers]
        if not all(
            text.startswith(self.control)
            for text in (*openings, *(m.closing for m in markers), self.name_end)
        ):
            raise ValueError("every marker must begin with a control string")
        if any(
            first.startswith(second)
            for first, second in itertools.permutations(openings, 2)
        ):
            raise ValueError("no opening marker may begin with another")
        reserved = [*self.control, *self.escapes.values()]
        if "\\" in "".join(self.control) or any(
            _can_overlap(*pair) for pair in itertools.product(reserved, repeat=2)
        ):
            raise ValueError(
                "control strings must not hold a backslash, nor overlap each other or an escape"
            )
        if not {
            *self.accepting,
            *(s for edges in self.transitions.values() for s in edges.values()),
        } <= {*self.states}:
            raise ValueError("every state needs an entry in the transitions")

    @property
    def escapes(self) -> dict[str, str]:
        return {"\\": "\\;", **{text: f"\\{i};" for i, text in enumerate(self.control)}}

    @property
    def states(self) -> list[str]:
        return [*self.transitions, REJECTED]


INSTRUCTION_TEMPLATE = ChatTemplate(
    control=(
        "<s>",
        "</s>",
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "[ANSWER]",
        "[ROLE]",
        "[SAYS]",
        "[/ROLE]",
    ),
    begin="<s>",
    roles={
        "system": TurnMarkers("[SYS]", "[/SYS]"),
        "user": TurnMarkers("[INST]", "[/INST]"),
        "assistant": TurnMarkers("[ANSWER]", "</s>", learn_text=True),
    },
    other_roles=TurnMarkers("[ROLE]", "[/ROLE]"),
    name_end="[SAYS]",
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    accepting=frozenset({"answered"}),
)


def escape(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    for raw, escaped in template.escapes.items():
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def unescape(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    for raw, escaped in reversed(template.escapes.items()):
        text = F.replace(text, F.lit(escaped), F.lit(raw))
    return text


def _build_transition_fn(template: ChatTemplate) -> Callable[[Column, Column], Column]:
    """Build the transition function over state indices, backed by a literal lookup table indexed by role and state."""
    roles = sorted({role for edges in template.transitions.values() for role in edges})
    states = template.states
    transitions = [template.transitions.get(state, {}) for state in states]
    table = F.lit(
        [
            states.index(edges.get(role, REJECTED))
            for role in [None, *roles]
            for edges in transitions
        ]
    )
    return lambda state, turn: table[
        F.array_position(F.lit(roles), turn["role"]).cast("int") * len(states) + state
    ]


def _scan_states(
    inputs: Column | str,
    initial_state: Column,
    transition: Callable[[Column, Column], Column],
) -> Column:
    """Return an array of `initial_state` followed by the state after each input."""
    return F.aggregate(
        inputs,
        F.array(initial_state).cast("array<int>"),
        lambda states, item: F.array_append(
            states, transition(F.element_at(states, -1), item)
        ),
    )


def _compute_entry_states(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part's index (`number`) and entry state, with its conversation's part count and final state."""
    transition = _build_transition_fn(template)
    exit_states = F.transform(
        F.lit(list(range(len(template.states)))),
        lambda s: F.aggregate("turns", s, transition),
    )
    state_history = F.col("trail")

    def build_entry(part: Column, index: Column) -> Column:
        return F.struct(
            part["part"].alias("part"),
            state_history[index].alias("entry"),
            index.alias("number"),
        )

    return (
        turns.groupBy("conversation", "part")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role"))).alias("turns"))
        .groupBy("conversation")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("part", exit_states.alias("exits")))
            ).alias("parts")
        )
        .withColumn(
            "trail",
            _scan_states("parts", F.lit(0), lambda state, part: part["exits"][state]),
        )
        .withColumns(
            {"n_parts": F.size("parts"), "last": F.element_at(state_history, -1)}
        )
        .withColumn("entries", F.transform("parts", build_entry))
        .select("conversation", "n_parts", "last", F.inline_outer("entries"))
    )


def _build_turn_segments(turn: Column, state: Column, template: ChatTemplate) -> Column:
    """Build the opening marker, text and closing marker segments of a turn."""

    def render_turn(markers: TurnMarkers, *role_header: Column) -> Column:
        texts = (
            F.concat(F.lit(markers.opening), *role_header),
            turn["escaped"],
            F.lit(markers.closing),
        )
        loss_flags = False, markers.learn_text, markers.learn_closing
        return F.array(
            *[
                _build_segment(text, loss, turn["turn"], state)
                for text, loss in zip(texts, loss_flags)
            ]
        )

    segments = render_turn(
        template.other_roles, escape(turn["role"], template), F.lit(template.name_end)
    )
    for role, markers in template.roles.items():
        segments = F.when(turn["role"] == role, render_turn(markers)).otherwise(
            segments
        )
    return segments


def _build_segment(text: Column, loss: bool, turn: Column, state: Column) -> Column:
    return F.struct(
        text.alias("text"),
        F.lit(loss).alias("loss"),
        turn.alias("turn"),
        state.alias("state"),
    )


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_part: int = 256,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as one row per `conv_id` and `part` (out of `n_parts`).

    `segments` lists the part's `text` segments in order, each with its `loss` flag, its `turn` and the `state` after
    that turn. `status` applies to the whole conversation: `complete`, `open` (valid but not ending in an accepting
    state) or `rejected`. All conversations are formatted; filter on `status` to exclude some.

    Null texts and roles are treated as empty strings. Rows with a null `conv_id` form one conversation, and null
    turns sort last. Rows with the same turn, including duplicates, are all kept and ordered by role and text. Empty
    input gives an empty result, and extra columns are ignored.
    """
    turn = F.col("turn").cast("long")
    turns = conversations.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(
            F.call_function("div", turn, F.lit(turns_per_part)), F.lit(_LAST_PART)
        ).alias("part"),
        turn,
        *[
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ],
    )
    state_names = F.lit(template.states)
    prefix = F.array(
        _build_segment(
            F.lit(template.begin), False, F.lit(None).cast("long"), state_names[0]
        )
    )
    escaped = F.transform(
        "turns", lambda row: row.withField("escaped", escape(row["text"], template))
    )
    body = F.flatten(
        F.transform(
            escaped,
            lambda row, i: _build_turn_segments(
                row, state_names[F.col("trail")[i + 1]], template
            ),
        )
    )
    final_state = state_names[F.col("last")]
    status = (
        F.when(final_state == REJECTED, REJECTED)
        .when(final_state.isin(*template.accepting), "complete")
        .otherwise("open")
    )
    return (
        turns.groupBy("conversation", "part")
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
                "turns"
            )
        )
        .join(_compute_entry_states(turns, template), ["conversation", "part"])
        .withColumn(
            "trail",
            _scan_states("turns", F.col("entry"), _build_transition_fn(template)),
        )
        .select(
            "conversation.conv_id",
            F.col("number").alias("part"),
            "n_parts",
            status.alias("status"),
            (F.size("trail") - 1).alias("n_turns"),
            F.concat(
                F.slice(prefix, 1, (F.col("number") == 0).cast("int")), body
            ).alias("segments"),
        )
    )


def assemble_conversations(parts: DataFrame) -> DataFrame:
    """Merge parts into one row per conversation, with its `status`, all `segments` and their concatenated `text`.

    Each conversation must fit in a single row. Only multi-part conversations are shuffled.
    """
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "segments")))
    merged = (
        parts.where("n_parts > 1")
        .groupBy("conv_id", "status")
        .agg(F.flatten(sorted_parts["segments"]))
    )
    conversations = (
        parts.where("n_parts = 1").select("conv_id", "status", "segments").union(merged)
    )
    return conversations.withColumn("text", F.concat_ws("", "segments.text"))


def parse_turns(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Parse the `role` and `text` of each turn using only the formatted text."""

    def strip_markers(turn: Column, markers: TurnMarkers) -> Column:
        return F.substring(
            turn,
            len(markers.opening) + 1,
            F.length(turn) - len(markers.opening + markers.closing),
        )

    def parse_turn(turn: Column) -> Column:
        fields = F.split(
            strip_markers(turn, template.other_roles), rf"\Q{template.name_end}\E", 2
        )
        for role, markers in template.roles.items():
            role_fields = F.array(F.lit(role), strip_markers(turn, markers))
            fields = F.when(turn.startswith(markers.opening), role_fields).otherwise(
                fields
            )
        return F.transform(fields, lambda field: unescape(field, template))

    patterns = [
        rf"\Q{m.opening}\E.*?\Q{m.closing}\E"
        for m in (*template.roles.values(), template.other_roles)
    ]
    turns = F.transform(
        F.regexp_extract_all(text, F.lit("(?s)" + "|".join(patterns)), 0), parse_turn
    )
    return F.transform(
        turns, lambda fields: F.struct(fields[0].alias("role"), fields[1].alias("text"))
    )


def audit(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Compute counts and digests of the parsed turns and loss-flagged text in each `assemble_conversations` row."""
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = F.concat_ws(
        "", F.filter("segments", lambda segment: segment["loss"])["text"]
    )
    return formatted.withColumns(
        {
            "turns": parse_turns(F.col("text"), template),
            "learnt": unescape(loss_text, template),
        }
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "status",
    )
