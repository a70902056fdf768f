"""Conversations rebuilt from messages that quote each other.

Messages carry what they answer as quoted lines (``> ...``, nested for older
messages).  Each quoted passage is cut into sentences whose normalised text is
hashed; the latest earlier message that wrote the same sentence itself is its
source.  Of the sentences at the shallowest quote level with a known source,
the message most come from is the one replied to.
Following replies gives each message its thread and depth.  The output holds
only what each author wrote, ordered so that replies follow what they answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.store import stored

#: A line that introduces a quotation, such as "Ann wrote:".
_INTRODUCTION = r"(?i)^.{0,200}\b(wrote|writes|schrieb|a écrit|escribió)\s*:\s*$"
_QUOTE = r"^\s*(>\s?)+"


def quote_level(line: Column) -> Column:
    """How deep a line is quoted: the number of ``>`` it starts with, 0 for own text."""
    return F.length(F.regexp_replace(F.regexp_extract(line, r"^\s*((?:>\s?)*)", 1), r"[^>]", ""))


def message_lines(text: Column) -> Column:
    """``array<struct<level, line>>`` of a message, without the lines that introduce quotations."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), r"\r\n|\r|\n"), lambda x: F.struct(
        quote_level(x).alias("level"), F.regexp_replace(x, _QUOTE, "").alias("line")
    ))
    introduces = lambda x, i: (x.level == 0) & x.line.rlike(_INTRODUCTION) & (F.get(lines.level, i + 1) > 0)
    return F.filter(lines, lambda x, i: ~F.coalesce(introduces(x, i), F.lit(False)))


def _own(lines: Column) -> Column:
    return F.trim(F.array_join(F.transform(F.filter(lines, lambda x: x.level == 0), lambda x: x.line), "\n"))


def _sentences(lines: Column, level: int | Column) -> Column:
    """Hashes of the different sentences at a quote level, whatever their case, spacing or line breaks."""
    text = F.array_join(F.transform(F.filter(lines, lambda x: x.level == level), lambda x: x.line), " ")
    plain = F.trim(F.regexp_replace(F.lower(text), r"[\s\p{Z}]+", " "))
    return F.transform(F.array_distinct(F.filter(F.split(plain, r"(?<=[.!?])\s"), lambda s: s != "")), lambda s: F.xxhash64(s))


def conversations(messages: DataFrame) -> DataFrame:
    """``(conv_id, thread, position, turn, reply_to, depth, role, text)`` for every message.

    ``messages(conv_id, turn, role, text)`` are the messages of mailboxes or
    rooms ``conv_id`` in the order ``turn`` they arrived.  ``reply_to`` is the
    turn whose own sentences a message quotes most (the later one on a tie), at
    the shallowest quote level that has a known source;
    ``thread`` is the turn the replies lead back to, and ``position`` numbers
    a thread's messages from 1 by depth, then turn, so no reply comes before
    what it answers.  ``text`` has no quotations.

    A message without quotations, or whose sources are unknown, starts a thread.  NULL
    texts are empty.  Rows with the same conv_id and turn are copies and count
    once; a NULL conv_id is a room of its own, and rows with a NULL turn are
    left out.  Empty tables give no rows.
    """
    lines = message_lines(F.col("text"))
    levels = F.array_distinct(F.filter(F.col("lines.level"), lambda x: x > 0))
    quoted = F.flatten(F.transform(levels, lambda level: F.transform(
        _sentences(F.col("lines"), level), lambda s: F.struct(level.alias("level"), s.alias("sentence"))
    )))
    # NULL rooms have no key to join on, so keys are written as text.
    read = stored(
        messages.where("turn is not null").select(F.to_json(F.struct("conv_id")).alias("room"), "conv_id", "turn", "role", "text")
        .dropDuplicates(["room", "turn"]).withColumn("lines", lines)
        .select(
            "room", "conv_id", "turn", "role", _own(F.col("lines")).alias("text"),
            _sentences(F.col("lines"), 0).alias("own"), quoted.alias("quoted"),
        ),
        "messages",
    )
    written = read.select("room", "turn", F.explode("own").alias("sentence"), F.lit(0).alias("level"))
    quoted = read.select("room", "turn", F.explode("quoted").alias("q")).select("room", "turn", "q.sentence", "q.level")
    # Only sentences that someone quotes are looked up; each then meets its latest earlier author in one pass.
    asked = quoted.select("room", "sentence").distinct()
    earlier = Window.partitionBy("room", "sentence").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    sources = (
        written.join(asked, ["room", "sentence"], "left_semi").unionByName(quoted)
        .withColumn("source", F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier))
        .where("level > 0 and source is not null")
    )
    parents = (
        sources.groupBy("room", "turn", "level", "source").count()
        .groupBy("room", "turn").agg(F.max(F.struct(-F.col("level"), "count", "source")).alias("best")).select("room", "turn", "best.source")
    )
    # Each round doubles how far back every message sees.
    seen = stored(
        read.select("room", "turn").join(parents, ["room", "turn"], "left")
        .select("room", "turn", F.col("source").alias("reply_to"), F.coalesce("source", "turn").alias("back"),
                F.col("source").isNotNull().cast("int").alias("depth")),
        "replies",
    )
    while True:
        above = seen.select("room", F.col("turn").alias("back"), F.col("back").alias("further"), F.col("depth").alias("more"))
        after = stored(
            seen.join(above, ["room", "back"])
            .select("room", "turn", "reply_to", F.col("further").alias("back"), (F.col("depth") + F.col("more")).alias("depth"), "more"),
            "replies",
        )
        seen = after.drop("more")
        if after.where("more > 0").isEmpty():
            break
    order = Window.partitionBy("room", "thread").orderBy("depth", "turn")
    return (
        read.select("room", "conv_id", "turn", "role", "text").join(seen.withColumnRenamed("back", "thread"), ["room", "turn"])
        .withColumn("position", F.row_number().over(order))
        .select("conv_id", "thread", "position", "turn", "reply_to", "depth", "role", "text")
    )
