"""Conversations rebuilt from messages that quote each other.

A message quotes by starting lines with ``>``, once for every level.  The lines that stand
one level deep are what it replies to: each is normalised, hashed and joined to the first
message that wrote it, and the message with most of them is the parent.  All of them as one
passage are joined to whole messages too, which counts for more: a message can be the only
one with its text though each of its lines stands in earlier ones.  Where several
messages wrote the same, the one that itself quoted the same as the reply repeats two
levels deep goes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import cut_lineage

#: Quote marks at the start of a line, with or without spaces between them.
QUOTE_MARKS = r"^(?:[ \t]*>)+"


def linked_messages(messages: DataFrame, key: str = "message_id", text: str = "text") -> DataFrame:
    """One row per message: its key, ``conversation_id`` (the key of the first message),
    ``parent_id``, ``depth`` (replies between it and the first), ``quote_levels`` (the
    deepest quotation in it) and ``own_text``, the text without quotations.  Ordered by
    conversation, depth and key, every message follows what it replies to.

    Keys ascend in the order in which messages were sent, and a message replies to earlier
    ones only.  Of messages with equal lines the first counts as their author.  A message
    that quotes nothing known starts a conversation, as does one with a null text.
    Repeated rows of a key are one message.
    """
    rows = messages.select(F.col(key).alias("node"), F.col(text).alias("text"))
    lines = F.split("text", "\n")
    quoted = [_passages(lines, level) for level in (1, 2)]
    each = F.transform(lines, lambda line: _part(_level(line), _passage(line), 0))
    whole = F.array(*(_part(F.lit(level), _joined(lines, level), 1) for level in (0, 1)))
    lines = rows.select("node", *(q.alias(f"quoted_{k}") for k, q in enumerate(quoted)), F.inline(F.concat(each, whole)))
    lines = lines.where("passage <> '' and level < 2")
    above = F.when(F.col("level") == 0, F.col("quoted_0")).otherwise(F.col("quoted_1"))
    known = F.array(F.struct(F.lit(1).alias("weight"), above.alias("above")), F.struct(F.lit(0).alias("weight"), F.lit(0).cast("long").alias("above")))
    lines = lines.select("node", "level", "whole", F.struct(F.xxhash64("passage"), F.hash("passage")).alias("passage"), F.inline(known))
    lines = cut_lineage(lines, "quoted-lines")
    wanted = ["passage", "whole", "weight", "above"]
    authors = lines.where("level = 0").groupBy(*wanted).agg(F.min("node").alias("parent"))
    votes = lines.where("level = 1").join(authors, wanted).where("parent < node")
    votes = votes.groupBy("node", "parent").agg(
        F.max(F.col("whole") * F.col("weight")).alias("same"),
        F.sum("weight").alias("alike"),
        F.max("whole").alias("whole"),
        F.count("*").alias("lines"),
    )
    parents = cut_lineage(
        votes.groupBy("node").agg(F.max_by("parent", F.struct("same", "alike", "whole", "lines", "parent")).alias("parent")), "parents"
    )
    placed = _depths(parents)
    levels = F.array_max(F.transform(F.split("text", "\n"), _level))
    own = F.array_join(F.filter(F.split("text", "\n"), lambda line: _level(line) == 0), "\n")
    once = rows.groupBy("node").agg(F.max("text").alias("text"))
    return (
        once.join(placed, "node", "left")
        .join(parents, "node", "left")
        .select(
            F.col("node").alias(key),
            F.coalesce("root", "node").alias("conversation_id"),
            F.col("parent").alias("parent_id"),
            F.coalesce("depth", F.lit(0)).cast("long").alias("depth"),
            F.coalesce(levels, F.lit(0)).alias("quote_levels"),
            F.trim(own).alias("own_text"),
        )
    )


def _level(line: F.Column | str) -> F.Column:
    """How many quote marks the line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 0), "[ \t]", ""))


def _passage(line: F.Column | str) -> F.Column:
    """The line without marks, case, punctuation and spacing."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, QUOTE_MARKS, "")), r"[^\p{L}\p{N}]+", " "))


def _part(level: F.Column, passage: F.Column, whole: int) -> F.Column:
    return F.struct(level.cast("int").alias("level"), passage.alias("passage"), F.lit(whole).alias("whole"))


def _joined(lines: F.Column, level: int) -> F.Column:
    """All lines of one level as one passage."""
    passages = F.transform(F.filter(lines, lambda line: _level(line) == level), _passage)
    return F.array_join(F.filter(passages, lambda passage: passage != ""), " ")


def _passages(lines: F.Column, level: int) -> F.Column:
    """A hash of all lines of one level."""
    return F.xxhash64(_joined(lines, level))


def _depths(parents: DataFrame) -> DataFrame:
    """For every message with a parent, the first message above it and how far up it is.

    Each round doubles the distance that every message sees, so long threads take few.
    """
    seen = parents.select("node", F.col("parent").alias("root"), F.lit(1).alias("depth"))
    while True:
        above = seen.select(F.col("node").alias("at"), F.col("root").alias("next"), F.col("depth").alias("more"))
        joined = seen.join(above, F.col("root") == F.col("at"), "left")
        seen = cut_lineage(
            joined.select(
                "node",
                F.coalesce("next", "root").alias("root"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.col("next").isNotNull().alias("moved"),
            ),
            "depths",
        )
        if seen.where("moved").isEmpty():
            return seen.select("node", "root", "depth")
        seen = seen.drop("moved")
