"""Convert chat event logs into training text with a loss mask.

An event log has the columns ``conv_id, turn, message_id, seq, kind, role, text``. The first three
form the message key, and each message's events are applied in ``seq`` order:

=============  ==================================================================
``message``    initialises the message with ``text``
``delta``      appends ``text``, e.g. for a streamed response
``edit``       replaces the current text
``regenerate`` discards the current response and restarts it with ``text``
``delete``     removes the message until a later message, edit or regenerate event
=============  ==================================================================

A turn is rendered as ``<|role|>``, a newline, the text, ``</s>`` and a newline.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.llm.columns import text_or_empty

RESET_EVENTS = ("message", "edit", "regenerate", "delete")
# Split conversations into parts spanning this many turn numbers to bound row and task size.
TURNS_PER_PART = 256

ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"
# Must be escaped in text: this template's delimiters and other tokenizer special tokens.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")


def format_chats(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Convert an event log to ``conv_id, part, n_turns, text, loss_spans`` in a single shuffle.

    Concatenating the parts in order (nulls last) gives the full conversation. ``loss_spans`` lists
    the zero-based ``start`` and ``length``, in code points, of each assistant text within its part.
    See ``resolve_messages`` for edge cases.
    """
    return render_messages(resolve_messages(events, turns_per_part))


def resolve_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay the events and return ``conv_id, part, turn, message_id, role, text`` per message.

    Each message takes its latest non-null role, defaulting to the empty string. Null text is
    treated as empty, and text is never truncated. Events with a null or unknown kind are ignored,
    as are extra columns. Duplicate events are applied once. A null ``seq`` sorts first; on ties,
    deltas sort last, then events are ordered by kind, text and role. Null ids and turns are valid
    key values. Empty input produces empty output.
    """
    message_keys = ["conv_id", "part", "turn", "message_id"]
    order_cols = ["seq", "is_delta", "kind", "text", "role"]
    valid_events = (
        events.filter(F.col("kind").isin(*RESET_EVENTS, "delta"))
        .select(
            "conv_id",
            F.floor(F.col("turn") / turns_per_part).alias("part"),
            *["turn", "message_id", "seq", "kind", "role"],
            (F.col("kind") == "delta").alias("is_delta"),
            text_or_empty().alias("text"),
        )
        .repartition("conv_id", "part")
    )
    # Scan newest first: all events older than the latest reset event are superseded.
    newest_first = Window.partitionBy(*message_keys).orderBy(*map(F.desc, order_cols))
    newer_events = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    event = F.struct(*order_cols)
    is_effective = ~event.eqNullSafe(F.lag(event).over(newest_first)) & (
        F.count_if(~F.col("is_delta")).over(newer_events) == 0
    )
    last_role = F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))[
        "role"
    ]
    messages = (
        valid_events.withColumn("counts", is_effective)
        .groupBy(*message_keys)
        .agg(
            F.coalesce(last_role, F.lit("")).alias("role"),
            F.sort_array(F.collect_list(F.when(F.col("counts"), event))).alias(
                "events"
            ),
        )
    )
    active_df = messages.filter(F.col("events")[0]["kind"] != "delete")
    return active_df.select(
        *message_keys, "role", F.array_join("events.text", "").alias("text")
    )


def render_messages(messages: DataFrame) -> DataFrame:
    """Render the output of ``resolve_messages``, ordered by turn (nulls last) and message id."""
    turn = F.struct(
        "turn",
        "message_id",
        F.concat(F.lit(ROLE_OPEN), escape(F.col("role")), F.lit(ROLE_CLOSE)).alias(
            "head"
        ),
        escape(F.col("text")).alias("body"),
        (F.col("role") == "assistant").alias("has_loss"),
    )
    parts = messages.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    rendered = F.transform(
        "turns", lambda turn: F.concat(turn.head, turn.body, F.lit(TURN_END))
    )
    return parts.select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        _loss_spans(F.col("turns")).alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse rendered text back into each turn's original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(
            F.substr(turn, F.lit(len(ROLE_OPEN) + 1)), re.escape(ROLE_CLOSE), 2
        )
        return F.struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each loss span."""
    return F.transform(
        loss_spans, lambda s: unescape(F.substr(text, s["start"] + 1, s["length"]))
    )


def escape(text: Column) -> Column:
    """Escape each control string by inserting a backslash after its first character.

    Already escaped control strings get an extra backslash, so escaping is reversible.
    """
    pattern = "|".join(
        rf"(?<={first})(?=\\*{rest})" for first, rest in _split_controls()
    )
    return F.regexp_replace(text, pattern, r"\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes inserted by ``escape``."""
    pattern = "|".join(
        rf"(?<={first}\\)(?=\\*{rest})" for first, rest in _split_controls()
    )
    return F.regexp_replace(text, rf"\\(?:{pattern})", "")


def _split_controls() -> list[tuple[str, str]]:
    return [
        (re.escape(control[0]), re.escape(control[1:])) for control in CONTROL_STRINGS
    ]


def _loss_spans(turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc.end + F.length(turn.head)
        length = F.length(turn.body)
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(turn.has_loss, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct(
            (start + length + len(TURN_END)).alias("end"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial, add_turn, lambda acc: acc.spans)
