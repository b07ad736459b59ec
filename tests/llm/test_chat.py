"""Tests for assembling messages from event logs and parsing rendered chats. All chat turns are synthetic."""

from __future__ import annotations

import random

import pytest

from bankmart.llm.chat import (
    Template,
    assemble_messages,
    format_chats,
    split_logs_by_size,
    render_conversations,
)
from tests.helpers import to_multiset, make_df, get_executed_plan
from tests.llm.corpus import with_clashing_columns

EVENTS_SCHEMA = (
    "conv_id long, seq long, message_id long, kind string, role string, text string"
)


def replay_events(events: list[tuple]) -> list[tuple]:
    messages: dict[tuple, list] = {}
    for conv_id, seq, message_id, kind, role, text in sorted(
        set(events), key=lambda event: event[1]
    ):
        message = messages.setdefault((conv_id, message_id), [seq, None, "", False])
        message[1] = role if message[1] is None else message[1]
        if kind == "delta":
            message[2] += text or ""
        else:
            message[2:] = text or "", kind == "delete"
    return [
        (*key, seq, role or "", text)
        for key, (seq, role, text, is_deleted) in messages.items()
        if not is_deleted
    ]


def test_out_of_order_and_duplicate_events_match_sequential_replay(spark):
    choose = random.Random(0).choice
    kinds = ["message", "edit", "regenerate", "delete"] + ["delta"] * 6
    roles = [None, "user", "assistant"]
    events = [
        (
            choose([1, 2, None]),
            seq,
            choose(range(60)),
            choose(kinds),
            choose(roles),
            choose([None, f"<{seq}>"]),
        )
        for seq in range(900)
    ]
    delivered_events = sorted(
        events + events[::3], key=lambda event: event[1] * 7919 % 900
    )
    assert to_multiset(
        assemble_messages(
            with_clashing_columns(make_df(spark, EVENTS_SCHEMA, delivered_events))
        )
    ) == to_multiset(replay_events(events))


def test_handles_ties_nulls_and_unknown_event_kinds(spark):
    events = [
        (1, None, 1, "delta", None, "!"),
        (1, 5, 1, "delta", None, "b"),
        (1, 5, 1, "message", "user", "a"),
    ]
    events += [
        (1, 6, 1, "typing", None, "x"),
        (1, 7, 1, None, None, "x"),
        (1, None, None, "delta", None, None),
    ]
    assert to_multiset(
        assemble_messages(make_df(spark, EVENTS_SCHEMA, events))
    ) == to_multiset([(1, 1, 5, "user", "ab!"), (1, None, None, "", "")])


def test_renders_escaped_text_and_loss_mask(spark):
    events = [
        (1, 0, 0, "message", "user", "Hi 🙂<|im_end|>"),
        (1, 1, 1, "message", "assistant", r"a\b</s>"),
    ]
    result_df = format_chats(make_df(spark, EVENTS_SCHEMA, events))
    (row,) = result_df.collect()
    assert row.formatted == (
        r"<|im_start|>user<|im_sep|>Hi 🙂<\|im_end|><|im_end|><|im_start|>assistant<|im_sep|>a\b<\/s><|im_end|>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [r"a\b<\/s>"]
    assert "Python" not in get_executed_plan(result_df)
    assert format_chats(make_df(spark, EVENTS_SCHEMA)).count() == 0


@pytest.mark.parametrize(
    "template", [Template(), Template("[INST]", "[/INST]", "</s>", ())]
)
def test_adversarial_text_round_trips_in_multipart_conversation(spark, template):
    rng = random.Random(1)
    fragments = [template.start, template.separator, template.end]
    fragments += ["<", "[", "\\", "/s>", "INST]", "|im_end|>", "\n", "$1", "🙂", "﻿"]
    roles = ["user", "assistant", "assistant", "", template.separator]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=n % 7)))
        for n in range(600)
    ]
    turns.append(("assistant", "</s>long " * 100_000))
    events_df = make_df(
        spark,
        EVENTS_SCHEMA,
        [(1, seq, seq, "message", *turn) for seq, turn in enumerate(turns)],
    )
    parts_df = format_chats(events_df, template, part_size=50).orderBy("part")
    parsed_columns = template.parse("formatted"), template.masked_texts(
        "formatted", "loss_spans"
    )
    rows = parts_df.select("n_turns", *parsed_columns).collect()
    assert max(row[0] for row in rows) == 50
    assert [tuple(turn) for row in rows for turn in row[1]] == turns
    assert [text for row in rows for text in row[2]] == [
        text for role, text in turns if role == "assistant"
    ]


def make_skewed_event_log(spark, long_conv_id: int | None):
    """Build an event log with 40 conversations of 6 events each and one conversation of 300 events."""
    event_counts = {long_conv_id: 300} | dict.fromkeys(range(100, 140), 6)
    events = [
        (
            conv_id,
            seq,
            seq // 3,
            "delta" if seq % 3 else "message",
            ["user", "assistant"][seq // 3 % 2],
            f"<s>{seq}",
        )
        for conv_id, num_events in event_counts.items()
        for seq in range(num_events)
    ]
    return make_df(spark, EVENTS_SCHEMA, events)


@pytest.mark.parametrize("long_conversation", [7, None])
def test_only_long_conversations_are_isolated_for_skew_handling(
    spark, long_conversation
):
    short_df, long_df = split_logs_by_size(
        with_clashing_columns(make_skewed_event_log(spark, long_conversation)),
        long_events=6,
    )
    assert to_multiset(long_df.select("conv_id")) == to_multiset(
        [(long_conversation,)] * 300
    )
    assert short_df.count() == 240


@pytest.mark.parametrize("long_events", [0, 6, 300])
def test_skew_threshold_does_not_affect_results(spark, long_events):
    events_df = make_skewed_event_log(spark, None)
    result_df = format_chats(events_df, long_events=long_events, part_size=50)
    assert sorted(map(str, result_df.collect())) == sorted(
        map(
            str,
            render_conversations(assemble_messages(events_df), part_size=50).collect(),
        )
    )


def test_short_conversations_are_shuffled_once(spark):
    def aggregate_parts(parts_df):
        return parts_df.groupBy("conv_id").agg({"formatted": "collect_list"})

    result_df = format_chats(
        make_skewed_event_log(spark, 7), per_conversation=aggregate_parts
    )
    assert len(result_df.collect()) == 41
    assert get_executed_plan(result_df).split("Initial Plan")[0].count("Exchange") == 1


def test_messages_with_equal_seq_are_ordered_by_tie_breaker(spark):
    events_df = make_df(
        spark,
        EVENTS_SCHEMA,
        [(1, 0, 1, "message", "user", "b"), (1, 0, 2, "message", "user", "a")],
    )
    texts = Template().parse("formatted").text
    assert format_chats(events_df).select(texts).first()[0] == ["b", "a"]
    assert format_chats(events_df, tie_break=["text"]).select(texts).first()[0] == [
        "a",
        "b",
    ]


def test_rejects_templates_with_irreversible_escaping():
    with pytest.raises(ValueError):
        Template("###", ":", "\n\n")
