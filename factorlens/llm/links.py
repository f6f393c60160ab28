"""Links between rows: groups of linked rows, and candidate links without all pairs.

Everything here keeps hot groups apart: a group is reduced by partial aggregates or joined
to one row, never gathered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import cut_lineage

#: As a power of two, the bits that tell rows with a wanted key from others: 8 MB.
KEY_BITS = 26


def linked_groups(links: DataFrame) -> DataFrame:
    """The connected groups of the links from ``a`` to ``b``: every linked ``node`` with its
    ``group``, the least node it is connected to.

    Each round hooks every node to its lowest neighbour and replaces the nodes of all links
    by what they hook to, until no link is left.  Stars around their least node take one
    round.  Later rounds compare hashes instead of the nodes, so long chains shrink by a
    constant share each time.  Links to null or to the node itself are ignored.
    """
    pairs = links.where("a <> b").select("a", "b")
    pairs = cut_lineage(pairs.union(pairs.select("b", "a")).distinct(), "links")
    roots = None
    while roots is None or not pairs.isEmpty():
        rank = (lambda c: F.struct(c)) if roots is None else (lambda c: F.struct(F.xxhash64(c), c))
        lowest = F.min_by("b", rank(F.col("b")))
        hooks = pairs.groupBy("a").agg(lowest.alias("b")).select(
            F.col("a").alias("from"), F.when(rank(F.col("b")) < rank(F.col("a")), F.col("b")).otherwise(F.col("a")).alias("to")
        )
        hooks = cut_lineage(hooks, "hooks")
        if roots is None:
            roots = hooks.select(F.col("from").alias("node"), F.col("to").alias("root"))
        else:
            roots = roots.join(hooks, F.col("root") == F.col("from"), "left").select(
                "node", F.coalesce("to", "root").alias("root")
            )
            roots = cut_lineage(roots, "roots")
        moved = pairs.join(hooks, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
        moved = moved.join(hooks, F.col("b") == F.col("from")).select("a", F.col("to").alias("b"))
        pairs = cut_lineage(moved.where("a <> b").distinct(), "links")
    least = cut_lineage(roots.groupBy("root").agg(F.min("node").alias("group")), "groups")
    return roots.join(least, "root").select("node", "group")


def groups_of_similar(
    keys: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    near: F.Column | None = None,
    details: DataFrame | None = None,
) -> DataFrame:
    """Groups of nodes that are connected by verified links, without comparing all pairs.

    ``keys`` has a ``key`` and a ``node``; nodes with a common key are candidates.
    ``verify`` takes pairs ``a`` and ``b`` and returns those that are similar.

    First every node is compared with one other: of the least nodes of its keys, the one
    that most of its keys have.  That joins large groups of copies with one comparison for
    each copy.  Next come the other least nodes, where they are in another group.  Then nodes that are still in different
    groups are compared with each other.  So any two similar nodes with a common key end
    in one group, though most are never compared.  ``near`` is a cheap condition on ``l``
    and ``r``, rows of ``keys``, that similar nodes meet; it may also name the columns of
    ``details``, which has one row for every ``node``.
    """
    heads = keys.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("last"))
    shared = cut_lineage(keys.join(heads.where("head < last").drop("last"), "key"), "shared-keys")
    common = shared.where("node <> head").groupBy("node", "head").count()
    nearest = common.groupBy("node").agg(F.min_by("head", F.struct(-F.col("count"), "head")).alias("a"))
    links = cut_lineage(verify(nearest.select("a", F.col("node").alias("b"))), "star-links")
    groups = cut_lineage(linked_groups(links), "star-groups")
    apart = (
        common.select(F.col("head").alias("a"), F.col("node").alias("b"))
        .join(groups.toDF("a", "left_group"), "a", "left")
        .join(groups.toDF("b", "right_group"), "b", "left")
        .where(F.coalesce("left_group", "a") != F.coalesce("right_group", "b"))
        .select("a", "b")
    )
    links = links.union(cut_lineage(verify(apart), "other-links"))
    groups = cut_lineage(linked_groups(links), "groups")

    labelled = shared.drop("head").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    labelled = cut_lineage(labelled, "labelled")
    mixed = labelled.groupBy("key").agg(
        F.min_by("group", "node").alias("main"), F.min("group").alias("low"), F.max("group").alias("high")
    )
    rows = cut_lineage(labelled.join(mixed.where("low < high").select("key", "main"), "key"), "mixed")
    if details is not None:
        _, needed = split_by_keys(details, "node", rows.select("node").distinct())
        rows = cut_lineage(rows.join(needed, "node"), "detailed")
    once = (F.col("r.group") == F.col("r.main")) | (F.col("l.node") < F.col("r.node"))
    pairs = (
        rows.where("group <> main").alias("l")
        .join(rows.alias("r"), (F.col("l.key") == F.col("r.key")) & (F.col("l.group") != F.col("r.group")) & once
              & (F.lit(True) if near is None else near))
        .select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b"))
        .distinct()
    )
    more = cut_lineage(verify(pairs), "cross-links")
    return groups if more.isEmpty() else linked_groups(links.union(more))


def likely_in(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in the one column of ``keys``, and few others, without a
    shuffle of ``rows``."""
    return _marked(rows, key, keys.toDF(key), "inner").where("marked").select(*rows.columns)


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` is surely not in ``keys``, and the others, so that only the
    latter have to be shuffled to meet theirs."""
    found = _marked(rows, key, keys, "left")
    return found.where("not marked").select(*rows.columns), found.where("marked").select(*rows.columns)


def _marked(rows: DataFrame, key: str, keys: DataFrame, how: str) -> DataFrame:
    """``rows`` with ``marked``: whether the hash of their ``key`` is that of one in ``keys``.

    Hashed keys are marked in a bitmap, which is broadcast in words of 64 bits.  However
    many keys there are, it has at most ``2 ** (KEY_BITS - 6)`` words.  No row leaves the JVM, so
    wide ones take no memory twice.
    """
    marks = keys.select(_place(key).alias("place")).groupBy(F.shiftright("place", 6).alias("at"))
    marks = marks.agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
    found = rows.withColumn("place", _place(key)).join(F.broadcast(marks), F.shiftright("place", 6) == F.col("at"), how)
    return found.withColumn("marked", F.expr("coalesce(bit_get(bits, cast(place & 63 as int)), 0) = 1"))


def _place(key: str) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(1 << KEY_BITS))
