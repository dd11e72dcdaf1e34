"""Chat transcripts from event logs, in DataFrame operations alone.

A log row says what happened to a message, in the order of ``sequence`` within a conversation:

* ``delta`` adds text to the end of the message, as streamed replies do;
* ``edit`` replaces the text so far;
* ``regenerate`` clears the message for new deltas, and drops the messages that had followed it.

``reconstruct`` folds a log into final messages; ``render`` writes them in a chat template with a
mask of the text to learn from, and ``parse`` reads a formatted conversation back.

The template is ``### role: text</turn>`` and a line feed. Inside roles and texts a backslash
stands before backslashes, and breaks up the template's own strings, so they can't end a turn or
begin one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEADER, END = "### ", "</turn>\n"


def reconstruct(events: DataFrame) -> DataFrame:
    """Final messages of a log with the columns ``conversation``, ``sequence``, ``message`` (its
    id in the conversation), ``kind``, ``role`` and ``text``: ``conversation``, ``position``
    (from 1), ``role`` and ``text``.

    A message stands where its first event does and has that event's role. Null texts and roles
    count as empty, null sequences come first, an unknown or null kind counts as a delta, and
    events at the same sequence are taken in the order of kind and text. Rows are never merged:
    a delta that is logged twice is added twice."""
    order = F.struct("sequence", "kind", "text")
    parts = F.array_sort(F.collect_list(F.struct("sequence", F.coalesce("kind", F.lit("delta")).alias("kind"),
                                                 F.coalesce("text", F.lit("")).alias("text"))))
    messages = events.groupBy("conversation", "message").agg(
        parts.alias("parts"), F.min(order).alias("first"), F.coalesce(F.min_by("role", order), F.lit("")).alias("role"),
        F.max(F.when(F.col("kind") == "regenerate", F.col("sequence"))).alias("regenerated"))
    places = F.sequence(F.lit(1), F.size("parts"))
    reset = F.array_max(F.filter(places, lambda i: F.element_at("parts", i)["kind"].isin("edit", "regenerate")))
    last = F.coalesce(reset, F.lit(1))
    text = F.array_join(F.transform(F.slice("parts", last, F.size("parts")), lambda p: p["text"]), "")
    folded = messages.select("conversation", "message", "role", text.alias("text"), F.col("first.sequence").alias("started"), "regenerated")
    # A message goes if one that began before it was regenerated after it had begun.
    earlier = Window.partitionBy("conversation").orderBy(F.col("started").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    by_start = Window.partitionBy("conversation").orderBy(F.col("started").asc_nulls_first(), "message")
    kept = (folded.withColumn("cut", F.max("regenerated").over(earlier))
            .where(F.col("cut").isNull() | F.col("started").isNull() | (F.col("cut") <= F.col("started")) | (F.col("regenerated") == F.col("cut"))))
    return kept.select("conversation", F.row_number().over(by_start).alias("position"), "role", "text")


def escape(text: Column) -> Column:
    """Text in which the template's strings can't occur; ``unescape`` undoes it."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))
    return F.replace(text, F.lit("### "), F.lit("##\\# "))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\/#:])", "$1")


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation of ``reconstruct``'s messages: ``conversation``, ``formatted``,
    and ``loss_mask``, the ranges (``start`` from 1, ``length``, in characters) of ``formatted``
    that hold the texts of the role ``learn_from``. A formatted conversation is one value, so
    its size is bounded by the longest conversation."""
    header = F.concat(F.lit(HEADER), F.replace(escape(F.col("role")), F.lit(":"), F.lit("\\:")), F.lit(": "))
    turns = messages.select("conversation", "position", "role", header.alias("header"), escape(F.col("text")).alias("body"))
    turn = F.concat("header", "body", F.lit(END))
    before = Window.partitionBy("conversation").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("start", F.coalesce(F.sum(F.length(turn)).over(before), F.lit(0)) + F.length("header") + 1)
    learned = F.when(F.col("role") == learn_from, F.struct(F.col("start").cast("int").alias("start"), F.length("body").alias("length")))
    joined = F.array_sort(F.collect_list(F.struct("position", turn.alias("turn"))))
    return placed.groupBy("conversation").agg(
        F.array_join(F.transform(joined, lambda t: t["turn"]), "").alias("formatted"),
        F.array_sort(F.collect_list(learned)).alias("loss_mask"))


def parse(formatted: Column) -> Column:
    """Array of ``role`` and ``text`` from a formatted conversation."""
    turns = F.filter(F.split(formatted, END), lambda t: t != "")
    # The first colon without a backslash ends the role. Nothing is tried twice, so a role may be of any length.
    header = r"(?s)^### ((?:[^:\\]++|\\.)*+): (.*)$"
    return F.transform(turns, lambda t: F.struct(unescape(F.regexp_extract(t, header, 1)).alias("role"),
                                                 unescape(F.regexp_extract(t, header, 2)).alias("text")))


def learned_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(loss_mask, lambda r: unescape(F.substring(formatted, r["start"], r["length"]))), "")
