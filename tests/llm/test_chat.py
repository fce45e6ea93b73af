"""Tests for building messages from event logs and template round trips. All chats are synthetic."""

import random

from pyspark.sql import functions as F

from kindred.llm.chat import (
    CONTROL_STRINGS,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from tests.llm.corpus import assert_no_python_udfs, get_physical_plan, generate_text

CHAT_LOG_SCHEMA = "conv_id bigint, turn bigint, message_id int, seq int, kind string, role string, text string"


def test_applies_deltas_edits_regenerations_and_deletions(table):
    events = [
        (0, 1, "message", "user", "Nmae a colour"),
        (1, 2, "message", "assistant", None),
        (1, 3, "delta", None, "Sev"),
        (0, 4, "edit", None, "Name a colour"),
        (1, 5, "delta", None, "en"),
        (1, 6, "regenerate", None, ""),
        (1, 7, "delta", None, "Gr"),
        (1, 7, "delta", None, "Gr"),
        (1, 8, "delta", None, "e"),
        (1, 9, "delta", None, "e"),
        (1, 10, "delta", None, "n 😀"),
        (2, 11, "message", "user", "Oops"),
        (2, 12, "delete", None, None),
        (2, 13, "delta", None, "!"),
        (3, 14, "delete", "assistant", None),
        (3, 15, "message", None, "Bye"),
    ]
    rows = [
        (7, turn, 0, *rest)
        for turn, *rest in random.Random(0).sample(events, len(events))
    ]
    chats = format_chats(table(rows, CHAT_LOG_SCHEMA))
    assert_no_python_udfs(chats)
    assert get_physical_plan(chats).count("Exchange") == 1
    [chat] = chats.collect()
    assert chat.text == (
        "<|user|>\nName a colour</s>\n<|assistant|>\nGreen 😀</s>\n<|assistant|>\nBye</s>\n"
    )
    assert [chat.text[start:][:length] for start, length in chat.loss_spans] == [
        "Green 😀",
        "Bye",
    ]


def test_round_trips_arbitrary_turns_and_splits_long_chats(table):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        "<",
        "|",
        ">",
        "[",
        "\\",
        "/s>",
        "s>",
        "INST]",
        "\n",
        "é😀",
        "$1",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    turns = [
        (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
        for _ in range(2000)
    ]
    turns.append(("assistant", generate_text(0, 50_000)))
    log = table(
        [(1, n, 0, n, "message", *turn) for n, turn in enumerate(turns)],
        CHAT_LOG_SCHEMA,
    )
    parts = format_chats(log, turns_per_part=64).orderBy("part")
    text = F.col("text")
    parts = parts.withColumns(
        {
            "turns": parse_turns(text),
            "losses": extract_loss_texts(text, F.col("loss_spans")),
        }
    ).collect()
    assert max(part.n_turns for part in parts) == 64
    assert [tuple(turn) for part in parts for turn in part.turns] == turns
    responses = [text for role, text in turns if role == "assistant"]
    assert [loss_text for part in parts for loss_text in part.losses] == responses
    span_texts = [
        part.text[start:][:length]
        for part in parts
        for start, length in part.loss_spans
    ]
    assert not any(
        control in text for text in span_texts for control in CONTROL_STRINGS
    )


def test_handles_edge_case_events(table):
    events = [
        (None, None, None, None, "message", None, None),
        (1, 0, 0, None, "delta", "user", "lost"),
        (1, 0, 0, 1, "delta", None, "b"),
        (1, 0, 0, 1, "delta", None, "a"),
        (1, 0, 0, 1, "message", None, "x"),
        (1, 0, 1, 1, "delta", "user", "same turn"),
        (1, None, 0, 2, "message", "assistant", ""),
        (2, 0, 0, 1, None, "user", "no kind"),
        (2, 0, 0, 1, "typing", "user", "unknown kind"),
    ]
    extra_columns = dict.fromkeys(
        ["part", "events", "turns", "counts", "is_delta"], F.lit("mine")
    )
    chats = format_chats(
        table(events, CHAT_LOG_SCHEMA).withColumns(extra_columns)
    ).collect()
    assert {(row.conv_id, row.part): (row.text, row.loss_spans) for row in chats} == {
        (None, None): ("<||>\n</s>\n", []),
        (1, 0): ("<|user|>\nxab</s>\n<|user|>\nsame turn</s>\n", []),
        (1, None): ("<|assistant|>\n</s>\n", [(14, 0)]),
    }
    assert format_chats(table([], CHAT_LOG_SCHEMA)).collect() == []
