"""Convert chat event logs to training text with a loss mask, using only Spark SQL.

An event has ``conv_id``, an integer ``seq``, ``message_id``, ``kind``, ``role`` and ``text``. The kinds are:

- ``message``: starts the message with this text;
- ``delta``: appends streamed text;
- ``edit``: replaces the text;
- ``regenerate``: discards the accumulated text and restarts the response with this text;
- ``delete``: removes the message, unless it is later restarted, edited or regenerated.

Logs are partitioned by conversation, so message assembly and rendering share a single shuffle. To avoid skew,
a very long conversation is instead assembled per message and rendered per part across many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    expr,
    get,
    lag,
    length,
    lit,
    min_by,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from bankmart.llm.expressions import let, to_valid_text

MESSAGE, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)
SEQUENCE_NUMBERS_PER_PART = 1024
# Conversations above this event count are distributed across tasks. They are identified by hash slot, which
# limits the broadcast table to one row per slot. Neither setting affects the results.
LONG_CONVERSATION_EVENTS = 8_192
CONVERSATION_SLOTS = 1 << 20


@dataclass(frozen=True)
class Template:
    """Chat template that renders a turn as ``start``, the role, ``separator``, the text and ``end``.

    These three markers and the ``reserved`` strings are control strings. A control string in a role or text
    is escaped by inserting a backslash after its first character, even if it already has backslashes there.
    Escaping is lossless and leaves all other text, including backslashes, unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    # Special tokens from other common chat formats, which a tokenizer might interpret.
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self._controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and none's first inside another"
            )

    def turn_opening(self, role: Column) -> Column:
        return concat(lit(self.start), self.escape(role), lit(self.separator))

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._openers(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._openers() + r"\\", "$1")

    def parse(self, formatted: str | Column) -> Column:
        """Parse rendered text into an array of turns, each a struct of ``role`` and ``text``."""

        def parse_turn(fields: Column) -> Column:
            role = substr(fields[0], lit(len(self.start) + 1))
            return struct(
                self.unescape(role).alias("role"),
                self.unescape(get(fields, 1)).alias("text"),
            )

        turns = array_remove(split(formatted, re.escape(self.end)), "")
        return transform(
            transform(turns, lambda turn: split(turn, re.escape(self.separator))),
            parse_turn,
        )

    def masked_texts(self, formatted: str | Column, spans: str | Column) -> Column:
        """Extract the unescaped text covered by each span of a loss mask."""

        # UTF-32 allows random access by code point. Each slice includes one extra leading character, because
        # the decoder would drop a byte-order mark at the start of the span.
        def extract(utf32: Column, span: Column) -> Column:
            text = decode(
                substr(utf32, 4 * span.start - 3, 4 * (span.end - span.start + 1)),
                "UTF-32",
            )
            return self.unescape(substr(text, lit(2)))

        return let(
            encode(formatted, "UTF-32"),
            lambda utf32: transform(spans, lambda span: extract(utf32, span)),
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def _openers(self) -> str:
        """Build a regex that matches the first character of a control string escaped zero or more times."""
        patterns = (
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self._controls
        )
        return f"({'|'.join(patterns)})"


def split_logs_by_size(
    events: DataFrame, long_events: int = LONG_CONVERSATION_EVENTS
) -> tuple[DataFrame, DataFrame]:
    """Split events into regular and long conversations, repartitioning only the regular ones by ``conv_id``.

    Long conversations are those with more than ``long_events`` events, plus the few that share a hash slot with one.
    """
    events = events.select("conv_id", "message_id", "seq", "kind", "role", "text")
    slot = xxhash64("conv_id").bitwiseAND(CONVERSATION_SLOTS - 1)
    long_convs = events.groupBy("conv_id").count().filter(col("count") > long_events)
    long_slots = broadcast(long_convs.select(slot.alias("slot")).distinct())
    join_cond = slot == col("slot")
    return events.join(long_slots, join_cond, "anti").repartition(
        "conv_id"
    ), events.join(long_slots, join_cond, "semi")


def assemble_messages(events: DataFrame) -> DataFrame:
    """Build the final messages: ``conv_id``, ``message_id``, ``seq`` (of the first event), ``role`` and ``text``.

    Events may arrive in any order and are deduplicated. They are sorted by ``seq`` with nulls last; within one
    ``seq``, deltas follow the other kinds, and remaining ties are broken by kind, text and role. A message
    takes the first non-null role among its events. Null texts and roles become empty strings, and null ids are
    grouped like any other id. Events of unknown kind and extra columns are ignored.
    """
    key_cols = ["conv_id", "message_id"]
    valid_events = events.filter(col("kind").isin(*KINDS))
    valid_events = valid_events.select(
        *key_cols, "seq", "kind", "role", to_valid_text("text").alias("text")
    )
    is_reset = col("kind") != DELTA
    window = Window.partitionBy(*key_cols).orderBy(
        asc_nulls_last("seq"), is_reset.desc(), "kind", "text", "role"
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    event = struct("seq", "kind", "text", "role")
    is_duplicate = event.eqNullSafe(lag(event).over(window))
    numbered_events = valid_events.withColumns(
        {"step": row_number().over(window), "is_repeat": is_duplicate}
    )
    last_reset = coalesce(
        F.max(when(is_reset & ~col("is_repeat"), col("step"))).over(full_window), lit(0)
    )
    flagged_events = numbered_events.withColumn(
        "counts", (col("step") >= last_reset) & ~col("is_repeat")
    )
    chunks = sort_array(collect_list(when(col("counts"), struct("step", "text"))))
    return (
        flagged_events.groupBy(*key_cols)
        .agg(
            F.min("seq").alias("seq"),
            to_valid_text(
                min_by("role", when(col("role").isNotNull(), col("step")))
            ).alias("role"),
            array_join(chunks.text, "").alias("text"),
            bool_or(col("counts") & (col("kind") == DELETE)).alias("is_deleted"),
        )
        .filter("NOT is_deleted")
        .drop("is_deleted")
    )


def render_conversations(
    messages: DataFrame,
    template: Template = Template(),
    trained_role: str = "assistant",
    part_size: int = SEQUENCE_NUMBERS_PER_PART,
    tie_break: Sequence[str] = ("message_id",),
) -> DataFrame:
    """Render one row per ``conv_id`` and ``part``, with ``n_turns``, the ``formatted`` text and its ``loss_spans``.

    A part contains the messages that start within a range of ``part_size`` sequence numbers, ordered by ``seq``
    and ``tie_break``. Concatenating the parts in ascending order, nulls last, gives the full conversation.
    Loss spans are code point offsets within the part (``start``, exclusive ``end``) that cover the text of each
    ``trained_role`` message, excluding template markers.
    """
    turns = messages.select(
        "conv_id",
        expr(f"seq DIV {part_size} AS part"),
        "seq",
        struct(*tie_break).alias("tie_break"),
        (col("role") == trained_role).alias("is_trained"),
        template.turn_opening(to_valid_text("role")).alias("opening"),
        template.escape(to_valid_text("text")).alias("text"),
    ).withColumns(
        {
            "turn": concat("opening", "text", lit(template.end)),
            "text_chars": length("text"),
        }
    )
    window = Window.partitionBy("conv_id", "part").orderBy("seq", "tie_break", "turn")
    text_end = F.sum(length("turn")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - len(template.end)
    span = struct((col("end") - col("text_chars")).alias("start"), "end")
    return (
        turns.withColumn("end", text_end)
        .groupBy("conv_id", "part")
        .agg(
            count("*").alias("n_turns"),
            array_join(sort_array(collect_list(struct("end", "turn"))).turn, "").alias(
                "formatted"
            ),
            sort_array(collect_list(when(col("is_trained"), span))).alias("loss_spans"),
        )
    )


def format_chats(
    events: DataFrame,
    template: Template = Template(),
    long_events: int = LONG_CONVERSATION_EVENTS,
    per_conversation: Callable[[DataFrame], DataFrame] = lambda parts: parts,
    **options: str | int | Sequence[str],
) -> DataFrame:
    """Run ``split_logs_by_size`` and ``assemble_messages``, then ``render_conversations`` with ``options``.

    Conversations with no remaining messages produce no rows. ``per_conversation`` is an extra transformation of
    the rendered parts that must handle each conversation independently. It runs while the regular conversations
    are still partitioned by ``conv_id``, so grouping them by that key needs no second shuffle.
    """
    regular_parts, long_parts = (
        per_conversation(
            render_conversations(assemble_messages(log), template, **options)
        )
        for log in split_logs_by_size(events, long_events)
    )
    return regular_parts.unionByName(long_parts)
