"""The best matches of every query vector, exactly, by a Voronoi join.

A few rows serve as pivots.  Queries and rows belong to the cell of their nearest pivot, and
a summary of each cell, its number of rows and its radius, bounds how far the matches of a
query can be.  A row goes only to groups of queries for which it lies within that bound.
Each group then meets its rows in slices, and the best of all slices are kept.

The score is the inner product.  It becomes a distance if each row gets one more component
that makes all rows equally long, and each query a zero there: the higher the product, the
shorter the distance.  Distances only decide which rows are compared; scores are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .vectors import BLOCK, SLICE, best, by_key, integers, part_of, parts, row_blocks, usable

#: The least score there is; marks rows that are no candidates.
_NONE = np.iinfo(np.int64).min

#: Doubles hold integers below this exactly.
_EXACT = 2**53


def best_matches(
    vectors: DataFrame,
    queries: F.Column,
    k: int = 5,
    scale: int = 256,
    pivots: int = 64,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the highest scores for every row for which ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, the row's ``key`` and ``score``: the inner product
    of the vectors with each component x taken as ``floor(scale * x)``.  Equal scores come in
    the order of the keys.  A query is no match of rows with its own key; with fewer than
    ``k`` other rows it gets them all.  Vectors that are null or hold a null, NaN or infinite
    component take no part, a shorter vector counts as padded with zeros, and an empty table
    gives an empty result.  Exact repeats of a row count once.  Scores must fit in 63 bits.
    """
    rows = vectors.where(usable(vector)).select(
        F.col(key).alias("row"), F.col(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")
    )
    schema = f"query_id long, rank int, {key} long, score long"
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale), 2))
    width, longest = rows.agg(F.max(F.size("vector")), F.max(squares)).first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], schema)

    chosen = rows.select("row", "vector").orderBy(F.xxhash64("row"), "row").limit(pivots).toArrow()
    centres = _lifted(integers(chosen["vector"], width, scale), longest)
    # cells are longs here and in the plan: keys of other types would not meet in one task
    placed = f"row long, vector {vectors.schema[vector].dataType.simpleString()}, cell long, distance double"
    data = rows.mapInArrow(_cells(centres, width, scale, longest), placed)
    asked = rows.where("asks").mapInArrow(_cells(centres, width, scale, None), placed)
    plan, groups = _plan(_summary(data, len(centres)), _summary(asked, len(centres)), centres, k)
    if plan.empty:
        return vectors.sparkSession.createDataFrame([], schema)

    # both tables have at most one row for each pair of pivots
    spark = vectors.sparkSession
    plan = F.broadcast(
        spark.createDataFrame(plan).withColumns({"blocks": parts(F.col("asked"), BLOCK), "slices": parts(F.col("held"), SLICE)})
    )
    groups = F.broadcast(spark.createDataFrame(groups))
    meeting = ["group", "block", "cell", "slice"]
    needed = (
        data.join(plan, "cell")
        .where("distance between nearest and farthest")
        .withColumn("slice", part_of("row", F.col("slices")))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(*meeting, "row", "vector")
    )
    asking = (
        asked.join(groups, "cell")
        .drop("cell")
        .join(plan, "group")
        .withColumn("block", part_of("row", F.col("blocks")))
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select(*meeting, "row", "vector")
    )
    matches = (
        asking.groupBy(*meeting)
        .cogroup(needed.groupBy(*meeting))
        .applyInArrow(_matches(k, width, scale), "query_id long, row long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "row")
    ranked = matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("row").alias(key), "score")


def _lifted(vectors: np.ndarray, longest: float | None) -> np.ndarray:
    """Vectors with one more component: rows become ``longest`` (squared), queries keep theirs."""
    if longest is None:
        more = np.zeros(len(vectors))
    else:
        more = np.sqrt(np.maximum(longest - np.square(vectors).sum(axis=1), 0))
    return np.column_stack([vectors, more])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.square(a).sum(axis=1)[:, None] + np.square(b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _cells(
    centres: np.ndarray, width: int, scale: int, longest: float | None
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            distances = _distances(_lifted(integers(batch["vector"], width, scale), longest), centres)
            cells = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["vector"], pa.array(cells, pa.int64()), pa.array(distances.min(axis=1))],
                ["row", "vector", "cell", "distance"],
            )

    return assign


def _summary(placed: DataFrame, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of rows and the radius of every cell."""
    counts, radii = np.zeros(cells, np.int64), np.zeros(cells)
    for cell, count, radius in placed.groupBy("cell").agg(F.count("*"), F.max("distance")).collect():
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _plan(
    data: tuple[np.ndarray, np.ndarray], asked: tuple[np.ndarray, np.ndarray], centres: np.ndarray, k: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Which rows of which cells each group of queries needs, by their distance from the
    cell's pivot, and the group of each cell of queries."""
    held, reach = data
    asking, radius = asked
    between = _distances(centres, centres)
    # Rounding must not exclude a row.
    slack = 1e-6 * (1 + np.linalg.norm(centres[0]))

    # k + 1 rows surely lie within this bound of every query of a cell, so k others than itself:
    # each pivot is a row, and each cell holds further rows within its radius
    bound = np.zeros(len(centres))
    for cell in np.flatnonzero(asking):
        known = np.concatenate([between[cell], between[cell] + reach])
        rows = np.concatenate([np.ones(len(centres), np.int64), np.maximum(held - len(centres), 0)])
        order = np.argsort(known)
        enough = np.searchsorted(np.cumsum(rows[order]), k + 1)
        bound[cell] = known[order][enough] + radius[cell] if enough < len(order) else np.inf

    # neighbouring cells of queries share a group until it fills a block
    groups, left = [], set(np.flatnonzero(asking).tolist())
    while left:
        first = min(left)
        group, size = [], 0
        for cell in np.argsort(between[first], kind="stable").tolist():
            if cell in left and (not group or size + asking[cell] <= BLOCK):
                group.append(cell)
                size += asking[cell]
        left -= set(group)
        groups.append(group)

    plan = []
    for number, group in enumerate(groups):
        span = radius[group] + bound[group]
        nearest = (between[group] - span[:, None]).min(axis=0) - slack
        farthest = (between[group] + span[:, None]).max(axis=0) + slack
        for cell in np.flatnonzero((held > 0) & (nearest <= reach)):
            plan.append((number, int(cell), nearest[cell], farthest[cell], int(asking[group].sum()), int(held[cell])))
    return (
        pd.DataFrame(plan, columns=["group", "cell", "nearest", "farthest", "asked", "held"]),
        pd.DataFrame([(n, cell) for n, group in enumerate(groups) for cell in group], columns=["group", "cell"]),
    )


def _matches(k: int, width: int, scale: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def match(asking: pa.Table, needed: pa.Table) -> pa.Table:
        asking, needed = by_key(asking), by_key(needed)
        ids, rows = asking["row"].to_numpy(), needed["row"].to_numpy()
        a, b = integers(asking["vector"], width, scale), integers(needed["vector"], width, scale)
        if width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) >= _EXACT:
            a, b = a.astype(np.int64), b.astype(np.int64)
        found = [np.zeros((3, 0), np.int64)]
        for some in row_blocks(len(a), len(b)):
            scores = (a[some] @ b.T).astype(np.int64)
            scores[ids[some, None] == rows] = _NONE
            kept = scores.copy()
            for query, row in best(scores, k, _NONE):
                found.append(np.stack([ids[some][query], rows[row], kept[query, row]]))
        return pa.table(dict(zip(["query_id", "row", "score"], np.concatenate(found, axis=1), strict=True)))

    return match
