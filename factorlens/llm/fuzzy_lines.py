"""Removal of lines that a corpus repeats, also where a copy differs slightly.

Lines are normalised to lower-case letters and digits, and equal ones are counted as one.
The hashes of a line's words, or of the character runs of a short line, lie on a circle.
From several fixed places on it the next few are read, and lines meet that read the same
from one of them.  Pairs are verified by edit similarity, and each connected group of lines
keeps the occurrence that comes first by document and line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import cut_lineage
from .links import groups_of_similar, likely_in

SIMILARITY = 0.8

#: Lines of up to so many characters are compared by runs of three or four characters, as
#: are those with many characters to a word (in scripts without spaces); others by words.
TINY_LINE = 40
SHORT_LINE = 100
LONG_WORD = 16


def repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_lines`` and ``removed``, the numbers (from 0) of
    the lines that repeat an earlier one.

    Lines without a letter or digit are never removed.  A null text has no lines, an empty
    one has one.  Rows with equal keys are one document.
    """
    rows = documents.select(F.col(key).alias("key"), F.split(text, "\n").alias("lines"))
    lines = rows.select("key", F.posexplode("lines").alias("line", "words")).withColumn("words", _normalised("words"))
    lines = lines.where("words <> ''")
    place = F.struct("key", "line")
    distinct = lines.groupBy("words").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    distinct = cut_lineage(distinct.withColumn("node", F.xxhash64("words")), "distinct-lines")

    near = F.least("l.size", "r.size") >= SIMILARITY * F.greatest("l.size", "r.size")
    groups = groups_of_similar(_keys(distinct), lambda pairs: _similar(pairs, distinct), near)
    member = distinct.join(cut_lineage(groups, "line-groups"), "node", "left").where("first < last or group is not null")
    member = member.select(_same().alias("same"), "first", "group")
    kept = member.where("group is not null").groupBy("group").agg(F.min("first").alias("kept"))
    member = member.join(kept, "group", "left").select("same", F.coalesce("kept", "first").alias("kept"))

    removed = (
        lines.select("key", "line", _same().alias("same"))
        .join(cut_lineage(member, "kept-lines"), "same")
        .where("struct(key, line) <> kept")
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("line")).alias("removed"))
    )
    return (
        rows.groupBy("key").agg(F.max(F.greatest(F.size("lines"), F.lit(0))).cast("long").alias("n_lines"))
        .join(removed, "key", "left")
        .select(F.col("key").alias(key), "n_lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))
    )


def without_lines(documents: DataFrame, removed: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, without the lines that ``repeated_lines`` names."""
    gone = removed.select(F.col(key).alias("_key"), F.col("removed").alias("_removed"))
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("_removed", i))
    return (
        documents.join(gone, F.col(key) == F.col("_key"), "left")
        .withColumn(text, F.when(F.size("_removed") > 0, F.array_join(kept, "\n")).otherwise(F.col(text)))
        .select(*documents.columns)
    )


def _normalised(line: str) -> F.Column:
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def _same() -> F.Column:
    """96 bits that tell normalised lines apart."""
    return F.struct(F.xxhash64("words"), F.hash("words"))


def _keys(distinct: DataFrame) -> DataFrame:
    """Every line as a ``node`` with its ``size``, and a ``key`` for each place on the circle.

    Lines near the border between short and long ones have keys of both kinds, so two
    similar lines always have a kind in common.
    """
    size, words = F.length("words"), F.split("words", " ")
    lines = distinct.select("node", size.alias("size"), "words")
    tiny = lines.where(size <= TINY_LINE)
    short = (size > SIMILARITY * TINY_LINE) & ((size <= SHORT_LINE) | (size > LONG_WORD * F.size(words)))
    long = (size > SIMILARITY * SHORT_LINE) & (size <= LONG_WORD / SIMILARITY * F.size(words))
    keys = _read(tiny, _runs(3), "tiny", 16, 3).union(_read(lines.where(short), _runs(4), "short", 16, 4))
    return keys.union(_read(lines.where(long), words, "long", 8, 5))


def _runs(size: int) -> F.Column:
    """Every run of so many characters of the line, or the line if it is shorter."""
    runs = F.regexp_extract_all("words", F.lit(f"(?=(.{{{size}}}))"), F.lit(1))
    return F.when(F.length("words") < size, F.array("words")).otherwise(runs)


def _read(lines: DataFrame, parts: F.Column, kind: str, places: int, count: int) -> DataFrame:
    """The keys of lines: for each of the ``places``, the next ``count`` hashes of their ``parts``."""
    marks = [((2 * i + 1 - places) << 63) // places for i in range(places)]
    hashes = F.sort_array(F.array_distinct(F.transform(parts, lambda part: F.xxhash64(part))))
    lines = lines.select("node", "size", hashes.alias("hashes"))
    lines = lines.select(
        "node",
        "size",
        F.concat("hashes", "hashes").alias("circle"),
        F.sort_array(F.concat("hashes", F.array(*map(F.lit, marks)))).alias("marked"),
    )
    keys = [
        F.xxhash64(F.lit(f"{kind}{i}"), F.slice("circle", (F.array_position("marked", F.lit(mark)) - i).cast("int"), count))
        for i, mark in enumerate(marks)
    ]
    return lines.select("node", "size", F.explode(F.array(*keys)).alias("key"))


def _similar(pairs: DataFrame, distinct: DataFrame) -> DataFrame:
    """The pairs whose lines are similar."""
    pairs = cut_lineage(pairs, "line-pairs")
    needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b"))
    words = cut_lineage(likely_in(distinct.select("node", "words"), "node", needed), "pair-words")
    both = pairs.join(words.toDF("a", "words"), "a").join(words.toDF("b", "others"), "b")
    return both.where(_edited_little("words", "others")).select("a", "b")


def _edited_little(a: str, b: str) -> F.Column:
    """Whether at most a fifth of the characters differ.  The work grows with the number of
    edits allowed, so a few are tried first: most copies of long lines have no more."""
    longest = F.greatest(F.length(a), F.length(b))
    most = F.floor((1 - SIMILARITY) * longest + 1e-9).cast("int")
    sizes = F.abs(F.length(a) - F.length(b)) <= most
    few, all_of_them = (
        F.call_function("levenshtein", F.col(a), F.col(b), edits) >= 0 for edits in (F.floor(most / 16).cast("int"), most)
    )
    return sizes & (few | all_of_them)
