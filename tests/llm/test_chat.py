"""Tests for message reconstruction against a Python event replay, and for formatting round trips. All data is synthetic."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from airmart.llm import chat, queries
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import column, get_physical_plan, collect_records, collect_tuples

EVENT_SCHEMA = "conv_id long, sequence long, message_id string, kind string, role string, text string"
MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def replay_events(events: list[tuple]) -> list[tuple]:
    messages = {}
    for conv_id, sequence, message_id, kind, role, text in sorted(
        set(events), key=lambda event: event[1]
    ):
        initial_state = {"turn": sequence, "role": None, "text": "", "gone": False}
        message = messages.setdefault((conv_id, message_id), initial_state)
        message["role"] = message["role"] or role
        if kind == chat.DELTA:
            message["text"] += text or ""
        else:
            message |= {"text": text or "", "gone": kind == chat.DELETE}
    active_messages = [
        (key[0], state["turn"], state["role"], state["text"])
        for key, state in messages.items()
        if not state["gone"]
    ]
    return sorted(active_messages, key=str)


def test_reconstruction_matches_replay_with_out_of_order_and_duplicate_events(spark):
    rng = Random(9)
    kinds = [*chat.EVENT_KINDS, *[chat.DELTA] * 6]
    field_choices = (
        [None, *range(12)],
        [None, *"abcde"],
        kinds,
        [None, "user", "assistant"],
        [None, "", "x", "yz ", "😀"],
    )
    events = [
        (conv_id, sequence, *rest)
        for sequence in range(900)
        for conv_id, *rest in [map(rng.choice, field_choices)]
    ]
    event_log = rng.sample(events + events[::3], 1200) + [
        (1, 5, "a", "typing", None, "?"),
        (1, 6, "a", None, None, "?"),
    ]
    messages_df = chat.reconstruct_messages(
        with_conflicting_columns(spark.createDataFrame(event_log, EVENT_SCHEMA))
    )
    assert collect_tuples(messages_df, "*") == replay_events(events)


def test_tied_and_null_sequence_numbers_are_ordered_deterministically(spark):
    deltas = [(None, "!"), (2, "c"), (2, "b"), (1, "z")]
    events = [(1, sequence, "a", chat.DELTA, "user", text) for sequence, text in deltas]
    assert collect_tuples(
        chat.reconstruct_messages(spark.createDataFrame(events, EVENT_SCHEMA)),
        "turn",
        "text",
    ) == [(1, "zbc!")]


def test_loss_mask_covers_exactly_the_escaped_assistant_text(spark):
    messages = [
        (1, None, None, None),
        (1, 2, "assistant", "é</s>"),
        (1, 1, "user", "[INST]\\"),
    ]
    (row,) = collect_records(
        chat.render_conversations(spark.createDataFrame(messages, MESSAGE_SCHEMA))
    )
    assert (
        row["formatted"]
        == r"<s>user<|says|>[\INST]\\</s><s>assistant<|says|>é<\/s></s><s><|says|></s>"
    )
    assert [
        row["formatted"][span["start"] : span["end"]] for span in row["loss_spans"]
    ] == [r"é<\/s>"]


@pytest.mark.parametrize(
    "template",
    [chat.DEFAULT_TEMPLATE, chat.ChatTemplate("[INST]", "[/INST]", "</s>", ())],
)
def test_escaping_prevents_turn_injection(spark, template):
    rng = Random(10)
    fragments = [
        *template.control_strings,
        "\\",
        "\\\\",
        "<",
        "</s",
        "/s>",
        "[",
        "\n",
        "😀",
        "$0",
        "a",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(700)),
    ]
    roles = ["user", "assistant", "assistant", "tool</s>\n"]
    messages = [
        (turn % 2, turn, rng.choice(roles), text) for turn, text in enumerate(texts)
    ]
    messages.append(messages[-1])

    rendered_df = chat.render_conversations(
        with_conflicting_columns(spark.createDataFrame(messages, MESSAGE_SCHEMA)),
        template,
    )
    rows = collect_records(chat.parse_rendered(rendered_df, template))
    assert len(rows) == 2
    for row in rows:
        expected_turns = [
            {"role": role, "text": text or ""}
            for conv_id, _, role, text in messages
            if conv_id == row["conv_id"]
        ]
        assert row["turns"] == expected_turns
        assert row["loss_text"] == "".join(
            turn["text"] for turn in expected_turns if turn["role"] == "assistant"
        )
        assert sum(map(row["formatted"].count, template.control_strings)) == 3 * len(
            expected_turns
        )


def test_long_conversation_can_be_rendered_in_chunks(spark):
    messages_df = spark.createDataFrame(
        [(1, turn, "assistant", str(turn)) for turn in range(100)], MESSAGE_SCHEMA
    )
    chunks_df = chat.render_conversations(
        messages_df.withColumn(
            "conv_id", F.struct("conv_id", F.floor(F.col("turn") / 30))
        )
    )
    texts = column(chunks_df.orderBy("conv_id"), "formatted")
    assert (len(texts), ["".join(texts)]) == (
        4,
        column(chat.render_conversations(messages_df), "formatted"),
    )


def test_template_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError, match="brackets"):
        chat.ChatTemplate(turn_start="<<SYS>>")


def test_chat_digests_handles_empty_input_and_uses_no_python_udfs(spark):
    digests_df = queries.chat_digests(spark.createDataFrame([], EVENT_SCHEMA))
    assert not re.search("Python|Arrow", get_physical_plan(digests_df))
    assert digests_df.collect() == []
