"""Replies with quotations: finding what they quote, and conversations without quotes.

A line that begins with ``>`` is quoted, once for every such mark. Lines are normalised
and hashed. Neighbouring lines of one level are a passage, which comes from the latest
earlier message of the conversation that wrote all its lines in a row, or else each line
from the latest that wrote it. A message replies to the earlier message that most of its
lines at level one come from.

The latest writer is looked up in spans of turns that grow by ``SPAN``, each with at most
``SPAN`` entries, so a line that thousands of messages repeat is never in one task.

Everything runs in built-in Spark expressions. Defined results for odd rows: null text
has no lines and stays null; messages without a conversation id or turn quote nothing
and begin their own thread; repeated messages each stay and share their links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclepulse.llm.components import saved

_MARKS = r"^(?:[ \t]*>)+"
_PLACE = ["conversation", "turn"]
_SPAN_BITS = 5
SPAN = 1 << _SPAN_BITS


def without_quotes(text: Column) -> Column:
    """The lines of ``text`` that are not quoted, without blank ends."""
    own = F.filter(F.split(text, "\r?\n"), lambda line: ~F.rlike(line, F.lit(_MARKS)))
    return F.btrim(F.array_join(own, "\n"), F.lit(" \t\r\n"))


def _lines(messages: DataFrame) -> DataFrame:
    """Each message's lines that are not blank: quote level and hash of the normalised words."""

    def read(line: Column) -> Column:
        level = F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))
        words = F.btrim(F.regexp_replace(F.lower(F.regexp_replace(line, _MARKS, "")), r"\s+", " "))
        return F.struct(level.alias("level"), F.when(words != "", F.xxhash64(words)).alias("line"))

    lines = F.filter(F.transform(F.split("text", "\r?\n"), read), lambda x: x["line"].isNotNull())
    return messages.where("conversation is not null and turn is not null").select(*_PLACE, lines.alias("lines"))


def _quoted(lines: DataFrame) -> DataFrame:
    """Every quoted line with the hash, first line and size of its passage."""
    starts = F.expr("filter(sequence(0, size(lines) - 1), i -> i = 0 or lines[i].level <> lines[i - 1].level)")
    runs = F.expr("transform(starts, (s, k) -> slice(lines, s + 1, coalesce(get(starts, k + 1), size(lines)) - s))")
    return (
        lines.where("exists(lines, x -> x.level > 0)")
        .withColumn("starts", starts)
        .select(*_PLACE, F.explode(runs).alias("run"))
        .where("run[0].level > 0")
        .selectExpr(
            *_PLACE, "run[0].level as level", "xxhash64(run.line) as passage", "run[0].line as head", "size(run) as size",
            "explode(run.line) as line",
        )
    )


def _written(lines: DataFrame, quoted: DataFrame) -> DataFrame:
    """Hashes of all own lines, and of every run of own lines that may be a quoted passage."""
    own = lines.selectExpr(*_PLACE, "posexplode(lines) as (at, own)").where("own.level = 0")
    wanted = quoted.where("size > 1").select("conversation", "head", "size").distinct()
    places = (
        own.selectExpr(*_PLACE, "at", "own.line as head")
        .join(wanted, ["conversation", "head"])
        .groupBy(*_PLACE)
        .agg(F.collect_set(F.struct("at", "size")).alias("places"))
    )
    runs = (
        lines.join(places, _PLACE)
        .selectExpr(
            *_PLACE,
            "explode(transform(filter(places, p -> p.at + p.size <= size(lines)), p -> slice(lines, p.at + 1, p.size))) as run",
        )
        .where("forall(run, x -> x.level = 0)")
        .selectExpr(*_PLACE, "xxhash64(run.line) as passage")
    )
    return own.selectExpr(*_PLACE, "xxhash64(array(own.line)) as passage").union(runs)


def quotations(messages: DataFrame) -> DataFrame:
    """Quoted lines by message, level and source.

    ``messages`` has ``conversation``, ``turn`` and ``text``. Returns ``lines``, how many
    lines each message quotes from ``source`` (the latest earlier turn that wrote their
    passage, or else the line; null if none did) at each ``level``.
    """
    lines = saved(_lines(messages))
    low, high = lines.agg(F.min("turn"), F.max("turn")).first()
    steps = max(1, -(-int((high or 0) - (low or 0)).bit_length() // _SPAN_BITS))
    step = F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step")
    part = F.expr(f"shiftright(cast(turn as bigint) - {low or 0}, step * {_SPAN_BITS})").alias("part")
    span = F.shiftright("part", _SPAN_BITS).alias("span")
    quoted = _quoted(lines)
    latest = (
        _written(lines, quoted)
        .select("*", step)
        .groupBy("conversation", "passage", "step", part)
        .agg(F.max("turn").alias("last"))
        .groupBy("conversation", "passage", "step", span)
        .agg(F.collect_list(F.struct("part", "last")).alias("writers"))
    )
    each = quoted.groupBy(*_PLACE, "level", F.col("passage").alias("whole"), "line").agg(F.count("*").alias("lines"))
    asked = (
        each.selectExpr("*", "posexplode(array(whole, xxhash64(array(line)))) as (single, passage)")
        .select("*", step)
        .select("*", part)
        .select("*", span)
    )
    source = F.expr("array_max(transform(filter(writers, w -> w.part < part), w -> w.last))")
    return (
        asked.join(latest, ["conversation", "passage", "step", "span"], "left")
        .groupBy(*_PLACE, "level", "whole", "line", "lines")
        .agg(F.max(F.when(F.col("single") == 0, source)).alias("passage"), F.max(source).alias("any"))
        .select(*_PLACE, "level", F.coalesce("passage", "any").alias("source"), "lines")
        .groupBy(*_PLACE, "level", "source")
        .agg(F.sum("lines").alias("lines"))
    )


def _threads(replies: DataFrame) -> DataFrame:
    """The first message that each reply leads back to; every turn doubles the distance covered.

    Only replies that have not reached it yet take another turn.
    """
    known = moving = saved(replies.select(*_PLACE, F.col("parent").alias("thread")))
    ended = known.limit(0)
    while True:
        ahead = known.select("conversation", F.col("turn").alias("thread"), F.col("thread").alias("further"))
        joined = saved(moving.join(ahead, ["conversation", "thread"], "left"))
        ended = ended.union(joined.where("further is null").select(*_PLACE, "thread"))
        moving = joined.where("further is not null").select(*_PLACE, F.col("further").alias("thread"))
        if moving.isEmpty():
            return ended
        known = ended.union(moving)


def reply_conversations(
    messages: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
    role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """Conversations in reply order, with quotes taken out and replies tied to their originals.

    Returns the conversation id, ``thread`` (turn of the message that began the thread),
    the turn, ``parent`` (the turn replied to, or null), the role, the text without quotes
    and ``quoted_lines``. Rows are sorted by conversation, thread and turn, so each reply
    follows its original; the sort splits even one very long conversation over tasks.
    """
    rows = messages.select(
        F.col(conversation_column).alias("conversation"),
        F.col(turn_column).alias("turn"),
        F.col(role_column).alias("role"),
        F.col(text_column).alias("text"),
    )
    quoted = saved(quotations(rows))
    best = F.max(F.when(F.col("level") == 1, F.struct("lines", "source"))).alias("best")
    known = quoted.where("source is not null").groupBy(_PLACE).agg(best)
    replies = saved(known.where("best is not null").select(*_PLACE, F.col("best.source").alias("parent")))
    counts = quoted.groupBy(_PLACE).agg(F.sum("lines").alias("quoted_lines"))
    return (
        rows.join(replies, _PLACE, "left")
        .join(_threads(replies), _PLACE, "left")
        .join(counts, _PLACE, "left")
        .select(
            F.col("conversation").alias(conversation_column),
            F.coalesce("thread", "turn").alias("thread"),
            F.col("turn").alias(turn_column),
            "parent",
            F.col("role").alias(role_column),
            without_quotes(F.col("text")).alias(text_column),
            F.coalesce("quoted_lines", F.lit(0)).alias("quoted_lines"),
        )
        .orderBy(conversation_column, "thread", turn_column)
    )
