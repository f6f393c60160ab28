"""Mixing sources of documents to target weights, with a cap on repetition.

A mix shares a total size among the sources by weight.  No source may be repeated more
than a set number of times: what a small source cannot take is shared among the others by
weight, and so on until no source is above its cap.  Raising one water level until the
total is reached gives that result at once: each source gets weight times level, or its
cap if that is less.  Each source then repeats all its documents a whole number of times
and adds a seeded selection of them for the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import cut_lineage

#: Parts into which the seeded order divides each source.  Their sizes are a small table for
#: any source, and only the part in which the selection ends is sorted: a millionth of it.
PARTS = 1 << 20


def source_targets(sources: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``source_size`` and ``weight``.

    The targets sum to ``share`` times all sizes, or less if every source is at
    ``most_repeats`` times its size.  An empty source gets 0.
    """
    by_cap = Window.orderBy("cap_level", "source")
    return (
        sources.withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("cap_level", F.col("cap") / F.col("weight"))
        .withColumn("capped", F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)))
        .withColumn("level", (F.col("total") - F.col("capped")) / F.col("weight_left"))
        # the level at the first source that stays below its cap holds for all that follow
        .withColumn(
            "level",
            F.min_by(
                F.when(F.col("cap_level") > F.col("level"), F.col("level")),
                F.when(F.col("cap_level") > F.col("level"), F.struct("cap_level", "source")),
            ).over(Window.partitionBy()),
        )
        .withColumn("target", F.least(F.col("cap"), F.col("weight") * F.coalesce("level", F.lit(float("inf")))))
        .select("source", "source_size", "weight", "target")
    )


def mixed_documents(
    documents: DataFrame,
    size: F.Column,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: float = 2.0,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Every document as the struct ``document``, with its ``size``, ``source_size``, its
    source's ``target`` and the number of ``copies`` that the mix takes of it.

    Sources in the order of their names, null last, take the weights in turn.  A source's
    copies come as near to its target as whole documents allow, and no document is taken
    more than ``most_repeats`` times.  The choice depends on ``seed`` and the keys only.  A
    null size counts as 0.  Repeated rows are documents of their own.
    """
    rows = documents.select(
        F.struct("*").alias("document"),
        F.col(source).alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("turn"),
    ).withColumn("part", F.shiftrightunsigned("turn", 64 - (PARTS - 1).bit_length()).cast("int"))

    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turns = F.array(*(F.lit(float(weight)) for weight in weights))
    sources = (
        parts.groupBy("source")
        .agg(F.sum("part_size").alias("source_size"))
        .withColumn("weight", F.get(turns, (F.row_number().over(named) - 1) % len(weights)))
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (
        source_targets(sources, share, most_repeats)
        .withColumn("whole", F.floor(rate).cast("int"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    )

    in_turn = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last_part = (
        parts.withColumn("before", F.coalesce(F.sum("part_size").over(in_turn), F.lit(0)))
        .join(plan.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
        .where("before <= rest")
        .groupBy("of")
        .agg(F.max("part").alias("last_part"), F.max("before").alias("before"))
    )
    # read from a table of known size, a plan for few sources is broadcast and documents stay where they are
    plan = cut_lineage(plan.join(last_part, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "source-plan")
    planned = rows.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")

    in_part = Window.partitionBy("source").orderBy("turn", "size").rowsBetween(Window.unboundedPreceding, -1)
    sooner = F.col("before") + F.coalesce(F.sum("size").over(in_part), F.lit(0))
    decided = planned.where("part = last_part").withColumn(
        "copies", F.col("whole") + (sooner + F.col("size") / 2 < F.col("rest")).cast("int")
    )
    others = planned.where("part <> last_part").withColumn(
        "copies", F.col("whole") + (F.col("part") < F.col("last_part")).cast("int")
    )
    return decided.unionByName(others).select("document", "size", "source_size", "target", "copies")


def word_count(text: F.Column) -> F.Column:
    """The number of runs without ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
