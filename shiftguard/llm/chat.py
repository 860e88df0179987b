"""Rebuild conversations from an event log, and render them as training text with a loss mask.

The log is partitioned once, by conversation and *segment* (a range of turns), so that a very long conversation is
spread over many tasks. Compaction and rendering both reuse that partitioning and use only built-in functions.

A turn is rendered as ``<|role|>``, a newline, the text, ``</s>`` and a newline. Inside roles and texts, backslashes
are doubled and each control string gets a backslash after its first character. This prevents text from injecting a
turn and keeps the escaping reversible.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    floor,
    length,
    lit,
    max_by,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

MESSAGE, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
# This template's markers, and those of other common templates that a tokenizer may treat as special.
CONTROL_STRINGS = (
    "<|",
    "|>",
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)

_ESCAPE_PATTERN = "|".join(
    [
        r"\\",
        *(f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in CONTROL_STRINGS),
    ]
)
_SEGMENT_KEY = ("conv_id", "segment")
_MESSAGE_KEY = (*_SEGMENT_KEY, "turn", "message_id")


def escape(text: Column | str) -> Column:
    """Escape backslashes and control strings in ``text``, treating null as empty. Reversed by :func:`unescape`."""
    return regexp_replace(coalesce(text, lit("")), _ESCAPE_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def compact_events(events: DataFrame, segment_turns: int = 256) -> DataFrame:
    """Compact an unordered event log into final messages (conv_id, segment, turn, message_id, role, text).

    Each event has a message key (``conv_id``, ``turn``, ``message_id``) plus ``seq``, ``kind``, ``role`` and
    ``text``; other columns are ignored. Events are applied in ``seq`` order: ``delta`` appends its text; ``message``,
    ``edit`` and ``regenerate`` overwrite the text; ``delete`` removes the message until it is next overwritten.

    Events are deduplicated, and those with an unknown or null kind are dropped. Ties on ``seq`` sort deltas last,
    then by kind and text; a null ``seq`` sorts first. The latest non-null role is used. Null texts and roles become
    empty strings, and key columns are compared null-safely. Texts are never truncated, and an empty log produces no
    messages.
    """
    deduplicated = (
        events.filter(col("kind").isin(*KINDS))
        .select("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
        .withColumn("segment", floor(col("turn") / segment_turns))
        .repartition(*_SEGMENT_KEY)
        .distinct()
    )
    is_delta = col("kind") == DELTA
    newest_first = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        *map(desc, ("seq", is_delta, "kind", "text", "role"))
    )
    n_later_resets = count_if(~is_delta).over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = deduplicated.withColumns(
        {"order": -row_number().over(newest_first), "live": n_later_resets == 0}
    )
    text_parts = sort_array(collect_list(when(col("live"), struct("order", "text"))))
    latest_role = max_by("role", when(col("role").isNotNull(), col("order")))
    messages = ranked.groupBy(*_MESSAGE_KEY).agg(
        coalesce(latest_role, lit("")).alias("role"),
        array_join(text_parts["text"], "").alias("text"),
        bool_or(col("live") & (col("kind") == DELETE)).alias("withdrawn"),
    )
    return messages.filter(~col("withdrawn")).drop("withdrawn")


def render_conversations(
    messages: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Render each segment from :func:`compact_events` as ``formatted`` text with its ``loss_spans``.

    Messages are ordered by turn and message id, nulls first; concatenating segments in order gives the full
    conversation. Each span is a half-open range (start, end) of zero-based code point offsets that covers the
    escaped text of one ``trained_role`` message.
    """
    rendered = messages.withColumn("body", escape("text")).withColumn(
        "piece",
        concat(lit(ROLE_START), escape("role"), lit(ROLE_END), "body", lit(TURN_END)),
    )
    cumulative_window = (
        Window.partitionBy(*_SEGMENT_KEY)
        .orderBy("turn", "message_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = rendered.withColumn(
        "end", F.sum(length("piece")).over(cumulative_window) - len(TURN_END)
    )
    span = struct((col("end") - length("body")).alias("start"), "end")
    return with_offsets.groupBy(*_SEGMENT_KEY).agg(
        array_join(sort_array(collect_list(struct("end", "piece")))["piece"], "").alias(
            "formatted"
        ),
        sort_array(collect_list(when(col("role") == trained_role, span))).alias(
            "loss_spans"
        ),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse rendered text of any length into turns (role, text). Empty text gives no turns; null gives null."""

    def parse_turn(raw_turn: Column) -> Column:
        parts = split(
            substr(raw_turn, lit(len(ROLE_START) + 1)), re.escape(ROLE_END), 2
        )
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Concatenate the unescaped text of all loss spans. No spans give an empty string; null spans give null."""

    def extract_span(span: Column) -> Column:
        return unescape(
            substring(
                formatted,
                (span.start + 1).cast("int"),
                (span.end - span.start).cast("int"),
            )
        )

    return array_join(transform(loss_spans, extract_span), "")
