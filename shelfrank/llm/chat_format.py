"""Rebuild conversations from an event log and format them for training.

A log holds one event per row: a message begins, streamed deltas extend it, an edit replaces it,
a regeneration starts it afresh. Folding them in order of their sequence number gives the
final messages, which a template turns into one text per conversation with a loss mask.
Control strings inside messages are escaped so that the text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
EVENT_KINDS = ("message", "delta", "edit", "regenerate")


def escape(text: Column) -> Column:
    """Break up every ``<|``: one backslash more between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def table_events(conversations: DataFrame) -> DataFrame:
    """Events of a table of finished messages (conv_id, turn, role, text): one message per row, ordered by turn,
    then role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        "conv_id", F.row_number().over(order).alias("message"), F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text"
    )


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of a log (conv_id, message, seq, kind, role, text).

    The text is that of the last event that is no delta, followed by the later deltas. A missing
    text counts as empty. Deltas without a beginning form a message of their own. Repeated events of one
    message count once. Messages keep the order of their ``message`` number.
    """
    event = F.struct("seq", F.when(F.col("kind") == "delta", 1).otherwise(0).alias("delta"), "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("log"))
    begun = F.try_element_at(F.filter("log", lambda e: e.delta == 0), F.lit(-1))
    last = F.col("last")
    counts = lambda e: last.isNull() | (e == last) | ((e.delta == 1) & ((e.seq >= last.seq) | last.seq.isNull()))
    return log.withColumn("last", begun).select(
        "conv_id",
        "message",
        F.try_element_at(F.filter(F.transform("log", lambda e: e.role), lambda r: r.isNotNull()), F.lit(-1)).alias("role"),
        F.array_join(F.transform(F.filter("log", counts), lambda e: e.text), "").alias("text"),
    )


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_mask.

    ``messages`` holds conv_id, message, role and text; other columns are ignored. ``loss_mask`` lists the
    (start, stop) of every assistant text in code points. Roles are written URL-encoded, which leaves plain words as they are; a missing
    role or text is empty. A conversation is one text, so its messages meet in one row.
    """
    role, text = F.url_encode(F.coalesce("role", F.lit(""))), escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    turn = F.struct(
        "message",
        F.concat(head, text, F.lit(END + "\n")).alias("formatted"),
        F.length(head).alias("head"),
        F.length(text).alias("length"),
        F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False)).alias("trained"),
    )
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    spans = "array<struct<start:bigint,stop:bigint>>"

    def add(acc, t):
        start = acc.at + t.head
        span = F.struct(start.cast("long").alias("start"), (start + t.length).cast("long").alias("stop"))
        return F.struct(
            (acc.at + F.length(t.formatted)).cast("long").alias("at"),
            F.when(t.trained, F.concat(acc.spans, F.array(span))).otherwise(acc.spans).cast(spans).alias("spans"),
        )

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(spans).alias("spans"))
    return turns.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t.formatted), "").alias("formatted"),
        F.aggregate("turns", begin, add, lambda acc: acc.spans).alias("loss_mask"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    pieces = F.split(formatted, r"<\|im_end\|>\n", -1)
    bodies = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.substring(p, F.lit(len(START) + 1), F.length(p)))
    return F.transform(
        bodies,
        lambda b: F.struct(
            F.url_decode(F.substring_index(b, "\n", 1)).alias("role"),
            unescape(F.substring(b, F.length(F.substring_index(b, "\n", 1)) + 2, F.length(b))).alias("text"),
        ),
    )


def trained_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(loss_mask, lambda s: unescape(F.substring(formatted, (s.start + 1).cast("int"), (s.stop - s.start).cast("int")))), "")


def format_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold when read back: per conversation the number of turns, digests of all turns and of
    the trained text, and their lengths in code points."""
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return formatted.select("conv_id", turns.alias("turns"), trained_text(F.col("formatted"), F.col("loss_mask")).alias("loss"), "formatted").select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
