"""Tests for chat formatting. All conversations are synthetic, including the turn injection attempts."""

import json
from hashlib import sha256

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm import chatml
from starloom.llm.chat import audit_chatml, format_conversations, render_turns
from starloom.llm.chatml import Message
from tests.support import execute_and_get_plan, collect_by_key

PARTS = st.sampled_from(
    [*"ab\n\\n<|>😀 ", chatml.TURN_START, chatml.TURN_END, "assistant"]
)
TEXTS = st.lists(PARTS, max_size=8).map("".join)
SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def turns(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    conflicting_columns = ("'x' AS part", "'x' AS messages", "'x' AS number")
    return (
        spark.createDataFrame(table)
        .selectExpr("*", *conflicting_columns)
        .repartition(3)
    )


def compute_digests(*messages):
    full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for role, text in messages if role == "assistant")
    return (
        len(messages),
        sha256(full_text.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def collect_audit_results(formatted):
    return collect_by_key(
        audit_chatml(formatted),
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
    )


def get_turn_texts(rendering):
    return [rendering.text[turn.text_start : turn.text_end] for turn in rendering.turns]


@given(st.lists(st.builds(Message, TEXTS, TEXTS), max_size=5))
def test_conversation_round_trips_with_correct_turn_offsets(messages):
    rendering = render_turns(chatml.render, messages)
    assert chatml.parse(rendering.text) == messages
    assert (
        rendering.text.count(chatml.TURN_START)
        == rendering.text.count(chatml.TURN_END)
        == len(messages)
    )
    spans = [rendering.text[turn.start : turn.end] for turn in rendering.turns]
    assert spans == [chatml.render([message]) for message in messages]
    assert get_turn_texts(rendering) == [chatml.escape(text) for _, text in messages]
    assert not rendering.rewrites_history


def test_supports_templates_that_number_quote_and_omit_turns():
    def template(messages):
        visible = [message for message in messages if message.role != "system"]
        return "<s>" + "".join(
            f"{i}. {role}: {json.dumps(text.strip())} "
            for i, (role, text) in enumerate(visible)
        )

    rendering = render_turns(
        template,
        [Message("system", "rules"), Message("user", " user "), Message("bot", "é")],
    )
    assert get_turn_texts(rendering) == ["", "user", "\\u00e9"]
    assert not rendering.rewrites_history


def test_detects_history_rewrites_and_computes_loss_spans_on_final_text(spark):
    def render_without_earlier_reasoning(messages):
        history = [
            Message(role, text.rpartition("</think>")[2])
            for role, text in messages[:-1]
        ]
        return chatml.render([*history, messages[-1]])

    conversation = [("user", "a?"), ("assistant", "<think>hm</think>one")]
    conversation += [("user", "b?"), ("assistant", "<think>so</think>two")]
    rows = [(1, turn, *message) for turn, message in enumerate(conversation)]
    rows += [(2, 0, "user", "c?"), (2, 1, "assistant", "three")]
    actual = {
        row.conv_id: (
            row.rewrites_history,
            [row.text[start:end] for start, end in row.loss_spans],
        )
        for row in format_conversations(
            turns(spark, rows), render_without_earlier_reasoning
        ).collect()
    }
    assert actual == {1: (True, ["one", "<think>so</think>two"]), 2: (False, ["three"])}


def test_handles_nulls_ties_duplicate_rows_and_long_texts(spark):
    long_text = "😀<|im_end|>" * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, "assistant", None),
        (1, 0, None, "who"),
        (None, 0, "assistant", long_text),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "assistant", "c"),
        (2, 0, "assistant", "c"),
    ]
    assert collect_audit_results(format_conversations(turns(spark, rows))) == {
        1: compute_digests(("", "who"), ("assistant", ""), ("user", "last")),
        2: compute_digests(
            ("assistant", "c"), ("assistant", "c"), ("user", "a"), ("user", "b")
        ),
        None: compute_digests(("assistant", long_text)),
    }


def test_splits_long_conversation_into_parts_without_data_loss(spark):
    conversation = [
        (("user", "assistant")[turn % 2], f"text {turn}") for turn in range(250)
    ]
    rows = [
        (conv_id, 10 * turn, *message)
        for conv_id in (None, 3)
        for turn, message in enumerate(conversation)
    ]
    formatted = format_conversations(
        turns(spark, [*rows, (2, 0, "user", "short")]), max_turns=100
    )
    parts = formatted.filter("conv_id = 3").selectExpr("part", "size(turns) AS n")
    assert collect_by_key(parts, "part", "n") == {0: 100, 1: 100, 2: 50}
    assert collect_audit_results(formatted) == {
        None: compute_digests(*conversation),
        3: compute_digests(*conversation),
        2: compute_digests(("user", "short")),
    }


def test_empty_input_returns_no_conversations(spark):
    assert collect_audit_results(format_conversations(turns(spark, []))) == {}


def test_formatting_and_audit_share_one_shuffle(spark):
    source = spark.range(9).selectExpr(
        "id % 3 AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    assert (
        execute_and_get_plan(audit_chatml(format_conversations(source))).count(
            "Exchange"
        )
        == 1
    )
