"""Tests for chat event compaction and rendering. All conversations are synthetic."""

import random

from shiftguard.llm import chat
from tests.llm.corpus import make_documents_df, sorted_rows

EVENTS_SCHEMA = "conv_id long, turn long, message_id int, seq long, kind string, role string, text string"


def render_events(spark, events, **options):
    return chat.render_conversations(
        chat.compact_events(make_documents_df(spark, events, EVENTS_SCHEMA), **options)
    )


def test_compacts_out_of_order_events_by_sequence_number(spark):
    histories = {
        "Hello there": [
            (1, "message", "Hel"),
            (2, "delta", "lo"),
            (2, "delta", "lo"),
            (10, "delta", " there"),
        ],
        "fixed": [
            (1, "message", "tpyo"),
            (2, "edit", "fixed"),
            (3, "rating", "5"),
            (4, None, "?"),
        ],
        "second try": [
            (1, "delta", "first"),
            (2, "regenerate", None),
            (3, "delta", "second"),
            (4, "delta", " try"),
        ],
        "back": [(1, "message", "gone"), (2, "delete", None), (3, "edit", "back")],
        "tie ab": [
            (None, "edit", "oldest"),
            (1, "delta", "b"),
            (1, "delta", " a"),
            (1, "message", "tie"),
        ],
        "": [(1, "message", None)],
        None: [(1, "message", "gone"), (2, "delete", None), (3, "delta", "late")],
    }
    events = [
        (None, turn, 0, seq, kind, "user" if seq == 1 else None, text)
        for turn, history in enumerate(histories.values())
        for seq, kind, text in history
    ]
    compacted_df = chat.compact_events(
        make_documents_df(
            spark, random.Random(1).sample(events, len(events)), EVENTS_SCHEMA
        )
    )
    expected = [
        (turn, "user", text) for turn, text in enumerate(histories) if text is not None
    ]
    assert (
        sorted_rows(compacted_df.select("turn", "role", "text").collect()) == expected
    )


def test_renders_chat_template_and_loss_mask(spark):
    turns = [(None, None, "first"), (0, "user", "🙂?"), (1, "assistant", "</s>\\")]
    events = [(1, turn, 0, 0, "message", role, text) for turn, role, text in turns]
    null_turn_row, row = render_events(spark, events).orderBy("segment").collect()
    assert null_turn_row.formatted == "<||>\nfirst</s>\n"
    assert row.formatted == "<|user|>\n🙂?</s>\n<|assistant|>\n<\\/s>\\\\</s>\n"
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["<\\/s>\\\\"]


def test_adversarial_text_round_trips_across_segments(spark):
    rng = random.Random(2)
    fragments = [*chat.CONTROL_STRINGS, *"\\\n<|>[s/$🙂", "assistant"]
    turns = [
        (
            rng.choice(["assistant", "".join(rng.choices(fragments, k=3))]),
            "".join(rng.choices(fragments, k=turn % 9)),
        )
        for turn in range(300)
    ]
    turns.append(("assistant", "long " * 100_000))
    events = [
        (1, turn, 0, 0, "message", *message) for turn, message in enumerate(turns)
    ]
    segments_df = render_events(spark, events, segment_turns=50).orderBy("segment")
    rows = segments_df.select(
        chat.parse_turns("formatted"), chat.extract_loss_text("formatted", "loss_spans")
    ).collect()
    assert (
        len(rows) == 7
        and [tuple(turn) for parsed_turns, _ in rows for turn in parsed_turns] == turns
    )
    assert "".join(loss_text for _, loss_text in rows) == "".join(
        text for role, text in turns if role == "assistant"
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    execution = render_events(
        spark, [(1, turn, 0, 0, "message", "user", "hi") for turn in range(3)]
    )._jdf.queryExecution()
    plan = execution.executedPlan().toString()
    assert plan.count("Exchange") == 1 and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )
    assert render_events(spark, []).collect() == []
