"""Format conversations with any chat template and locate turn spans, treating the template as a black box."""

from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm import chatml
from starloom.llm.chatml import Message
from starloom.llm.tasks import Batches, Columns, map_partitions, make_value_udf
from starloom.operators.frames import (
    aggregate,
    observe_row_count,
    with_columns,
    project,
    union_all,
)
from starloom.operators.joins import skew_aware_join
from starloom.operators.numbering import add_sequential_id
from starloom.sources.scratch import stage

Template = Callable[[Sequence[Message]], str]

_TURN_ORDER = ["is_unnumbered", "turn", "role", "text"]
_UNSPLIT_COLUMNS = {"part": "0L", "is_split": "false"}
_FORMATTED_SCHEMA = (
    "text string, turns array<struct<role string, start int, end int, text_start int, text_end int>>,"
    " rewrites_history boolean, loss_spans array<struct<start int, end int>>"
)
_AUDIT_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_AUDITS_PER_BATCH = 4096


class TurnSpan(NamedTuple):
    """Code point offsets of a turn in the formatted conversation, with and without its markup."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


class RenderedConversation(NamedTuple):
    """A formatted conversation. `rewrites_history` is true if a turn changed how earlier turns were rendered."""

    text: str
    turns: list[TurnSpan]
    rewrites_history: bool


def format_conversations(
    turns_df: DataFrame,
    template: Template = chatml.render,
    *,
    loss_role: str = "assistant",
    max_turns: int = 512,
) -> DataFrame:
    """Return one row per conversation: conv_id, part, text, turns (see `TurnSpan`), rewrites_history and loss_spans.

    The input needs conv_id, turn, role and text; other columns are ignored. Loss spans cover the text
    of `loss_role` turns, excluding markup. A conversation longer than `max_turns` is split into rows
    flagged `is_split` and numbered by `part`, so no turns are lost and it needn't fit in one task.

    A null text or role is treated as empty, and texts are never truncated. Rows with a null `conv_id`
    form one conversation. Null turn numbers sort last, and ties are broken by role, then by text.
    Duplicate rows are kept as separate turns. Empty input produces empty output.
    """

    def format_conversation(messages: pa.ListScalar) -> tuple:
        rendered = render_turns(
            template, [Message(**turn) for turn in messages.as_py()]
        )
        return *rendered, [
            (turn.text_start, turn.text_end)
            for turn in rendered.turns
            if turn.role == loss_role
        ]

    normalized_df = project(
        turns_df,
        "turn",
        conversation="struct(bigint(conv_id) AS id)",
        conv_id="bigint(conv_id)",
        is_unnumbered="turn IS NULL",
        role="coalesce(string(role), '')",
        text="coalesce(string(text), '')",
    )
    sorted_turns = f"sort_array(collect_list(struct({', '.join(_TURN_ORDER)})))"
    messages = f"transform({sorted_turns}, one -> struct(one.role, one.text))"
    grouped_df = aggregate(
        _split_long_conversations(normalized_df, max_turns),
        ["conv_id", *_UNSPLIT_COLUMNS],
        messages=messages,
    )
    formatted_col = make_value_udf(
        turns_df.sparkSession, format_conversation, _FORMATTED_SCHEMA
    )(grouped_df["messages"])
    return grouped_df.withColumn("formatted", formatted_col).select(
        "conv_id", *_UNSPLIT_COLUMNS, "formatted.*"
    )


def render_turns(
    template: Template, messages: Sequence[Message]
) -> RenderedConversation:
    """Render successive prefixes of the conversation, using the output each turn appends as its span.

    If an output doesn't start with the previous one, the template rewrites history, e.g. by dropping
    earlier reasoning. Spans found so far are then discarded and all are recomputed from the final text.
    """
    turns, previous = [], ""
    for index, message in enumerate(messages):
        prefix = messages[: index + 1]
        current = template(prefix)
        if not current.startswith(previous):
            return _render_with_rewritten_history(template, messages)
        turns.append(
            TurnSpan(
                message.role,
                len(previous),
                len(current),
                *_find_text_span(template, prefix, index, current),
            )
        )
        previous = current
    return RenderedConversation(previous, turns, False)


def audit_chatml(formatted_df: DataFrame) -> DataFrame:
    """Parse the ChatML text and loss spans, and return one row of counts and digests per conversation.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text within the loss spans. Parts are streamed in order.
    """

    def audit_partition(batches: Batches) -> Iterator[Columns]:
        parts = (part for batch in batches for part in batch.to_pylist())
        audits = (
            _audit_conversation(conv_id, conv_parts)
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        while audit_batch := list(islice(audits, _AUDITS_PER_BATCH)):
            yield {
                name: [audit[name] for audit in audit_batch] for name in audit_batch[0]
            }

    parts_df = formatted_df.select("conv_id", "part", "is_split", "text", "loss_spans")
    split_df = (
        parts_df.filter("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return union_all(
        map_partitions(df, audit_partition, _AUDIT_SCHEMA)
        for df in (parts_df.filter("NOT is_split"), split_df)
    )


def _split_long_conversations(df: DataFrame, max_turns: int) -> DataFrame:
    turn_counts_df = aggregate(df, ["conversation"], size="count(*)")
    long_convs_df, get_row_count = observe_row_count(
        turn_counts_df.filter(f"size > {max_turns:d}").drop("size")
    )
    long_convs_df = stage(long_convs_df, "long-conversations")
    if not get_row_count():
        return with_columns(df, **_UNSPLIT_COLUMNS)
    long_conv_turns_df = skew_aware_join(df, long_convs_df, "conversation", "left_semi")
    numbered_df = add_sequential_id(
        long_conv_turns_df, ["conversation", *_TURN_ORDER], "number"
    )
    numbered_df = skew_aware_join(
        numbered_df,
        aggregate(numbered_df, ["conversation"], first="min(number)"),
        "conversation",
    )
    split_df = project(
        numbered_df,
        *df.columns,
        part=f"(number - first) DIV {max_turns:d}",
        is_split="true",
    )
    return with_columns(
        skew_aware_join(df, long_convs_df, "conversation", "left_anti"),
        **_UNSPLIT_COLUMNS,
    ).unionByName(split_df)


def _render_with_rewritten_history(
    template: Template, messages: Sequence[Message]
) -> RenderedConversation:
    """Locate turns in the final output. Each spans from the end of the previous turn's text to the end of its own."""
    text, turns = template(messages), []
    for index, message in enumerate(messages):
        text_start, text_end = _find_text_span(template, messages, index, text)
        start = turns[-1].end if turns else 0
        end = len(text) if index == len(messages) - 1 else max(start, text_end)
        turns.append(TurnSpan(message.role, start, end, text_start, text_end))
    return RenderedConversation(text, turns, True)


def _find_text_span(
    template: Template, messages: Sequence[Message], index: int, output: str
) -> tuple[int, int]:
    """Locate a turn's text by substituting two probe texts and diffing the outputs; (0, 0) if it isn't rendered."""
    output_a, output_b = (
        template(
            [
                *messages[:index],
                Message(messages[index].role, probe),
                *messages[index + 1 :],
            ]
        )
        for probe in "ab"
    )
    if output_a == output_b:
        return 0, 0
    start = min(
        _common_prefix_length(output_a, output_b),
        _common_prefix_length(output_a, output),
    )
    reversed_suffixes = [text[start:][::-1] for text in (output_a, output_b, output)]
    return start, len(output) - min(
        _common_prefix_length(reversed_suffixes[0], suffix)
        for suffix in reversed_suffixes[1:]
    )


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (
            (mid, high) if right.startswith(left[low:mid], low) else (low, mid - 1)
        )
    return low


def _audit_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_digest, loss_digest = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in chatml.parse(part["text"]):
            n_turns += 1
            turns_digest.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = chatml.unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_digest.update(loss_text.encode())
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_digest.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_digest.hexdigest(),
        "formatted_chars": formatted_chars,
    }
