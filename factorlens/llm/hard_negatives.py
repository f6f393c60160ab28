"""Hard negatives for contrastive training, from exact scores of integer vectors.

A hard negative is a row of another label that scores nearly as high with an anchor as one
of its positives does.  Scores are needed exactly, for ties and limits, but the fast matrix
product is that of 32-bit floats, which holds integers only up to 2**24.  So vectors are
multiplied modulo several small primes, each product small enough to be exact, and the
Chinese remainder theorem gives the signed score back.

Anchors meet all rows in blocks: once to find their positives, and once more, with the
positives' scores known, to find what lies between the limits.  Only the best rows of a
block leave its task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import cut_lineage
from .vectors import BLOCK, SLICE, best, by_key, integers, padded, part_of, parts, row_blocks, usable

#: The greatest primes whose remainders, centred on zero, have at most seven bits.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)

#: 32-bit floats hold integers up to this exactly.
_EXACT = 2**24

#: The least score there is; marks rows that are no candidates.
_NONE = np.iinfo(np.int64).min


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between ``-prime / 2`` and ``prime / 2``."""
    return (x + prime // 2) % prime - prime // 2


def residue_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact ``a @ b.T`` of integer matrices, by products of 32-bit floats.

    Entries of the result can be almost 2**62; with greater ones an error is raised.
    """
    width = a.shape[1]
    limit = width * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    if limit >= 2**61:
        raise ValueError("the scores of these vectors do not fit in 62 bits")
    scores, known = np.zeros((len(a), len(b)), np.int64), 1
    for prime in PRIMES:
        run = _EXACT // (prime // 2) ** 2
        left, right = (_centred(x, prime).astype(np.float32) for x in (a, b))
        product = np.zeros(scores.shape, np.int64)
        for start in range(0, width, run):
            product += (left[:, start : start + run] @ right[:, start : start + run].T).astype(np.int64)
        # the digit that makes the scores right modulo this prime too
        product -= scores
        scores += known * _centred(product % prime * pow(known, -1, prime), prime)
        known *= prime
        if known > 2 * limit:
            break
    return scores


def hard_negatives(
    vectors: DataFrame,
    anchors: F.Column,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """The hardest negatives of every row for which ``anchors`` holds, for each positive.

    An anchor's positives are its ``positives`` highest-scoring other rows of the same label.
    For each, the ``negatives`` highest-scoring rows of other labels are returned whose score
    is between ``least`` and ``most`` per cent of the positive's: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.

    The score is the inner product with each component x taken as ``floor(scale * x)``; equal
    scores come in the order of the keys.  Positives with a score below zero have no
    negatives.  Rows without a label, and vectors that are null or hold a null, NaN or infinite
    component, take no part; a shorter vector counts as padded with zeros.  Exact repeats of a
    row count once.  An empty table gives an empty result.
    """
    rows = vectors.where(usable(vector) & F.col(label).isNotNull()).select(
        F.col(key).alias("row"),
        F.col(vector).alias("vector"),
        F.col(label).alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("asks"),
    )
    count, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    blocks, slices = parts(asking, BLOCK), parts(count, SLICE)
    anchored = rows.where("asks").drop("asks").withColumn("block", part_of("row", blocks))
    sliced = (
        rows.drop("asks")
        .withColumn("slice", part_of("row", slices))
        .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .groupBy("block", "slice")
    )

    def meet(asking: DataFrame, task: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        spread = asking.withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1)))
        # renaming tells its columns from those of the same table on the other side
        return spread.toDF(*spread.columns).groupBy("block", "slice").cogroup(sliced).applyInArrow(task, schema)

    found = meet(anchored, _positives(positives, width or 0, scale), "anchor_id long, positive_id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    nearest = (
        found.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= positives)
        .groupBy(F.col("anchor_id").alias("row"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "score"))).alias("positives"))
        .select("row", F.col("positives.positive_id").alias("positive_ids"), F.col("positives.score").alias("positive_scores"))
    )
    limited = anchored.join(cut_lineage(nearest, "positives"), "row")
    found = meet(
        limited,
        _negatives(positives, negatives, least, most, width or 0, scale),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(found: list[np.ndarray], *names: str) -> pa.Table:
    columns = np.concatenate([np.zeros((len(names), 0), np.int64), *found], axis=1)
    return pa.table(dict(zip(names, columns, strict=True)))


def _positives(count: int, width: int, scale: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        anchors, rows = by_key(anchors), by_key(rows)
        ids, keys = anchors["row"].to_numpy(), rows["row"].to_numpy()
        labels, others = anchors["label"].to_numpy(), rows["label"].to_numpy()
        a, b = (integers(side["vector"], width, scale).astype(np.int64) for side in (anchors, rows))
        found = []
        for some in row_blocks(len(a), len(b)):
            scores = residue_product(a[some], b)
            alike = (labels[some, None] == others) & (ids[some, None] != keys)
            left = np.where(alike, scores, _NONE)
            for anchor, row in best(left, count, _NONE):
                found.append(np.stack([ids[some][anchor], keys[row], scores[anchor, row]]))
        return _table(found, "anchor_id", "positive_id", "score")

    return search


def _negatives(
    positives: int, count: int, least: int, most: int, width: int, scale: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if len(anchors) == 0:
            return _table([], "anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
        anchors, rows = by_key(anchors), by_key(rows)
        ids, keys = anchors["row"].to_numpy(), rows["row"].to_numpy()
        labels, others = anchors["label"].to_numpy(), rows["label"].to_numpy()
        a, b = (integers(side["vector"], width, scale).astype(np.int64) for side in (anchors, rows))
        positive_ids = padded(anchors["positive_ids"], positives)
        # where an anchor has fewer positives, a score below zero leaves no negatives
        missing = np.array([len(x) for x in anchors["positive_ids"]])[:, None] <= np.arange(positives)
        positive_scores = np.where(missing, -1, padded(anchors["positive_scores"], positives))
        found = []
        for some in row_blocks(len(a), len(b)):
            scores = residue_product(a[some], b)
            unlike = labels[some, None] != others
            for place in range(positives):
                positive = positive_scores[some, place, None]
                between = unlike & (100 * scores >= least * positive) & (100 * scores <= most * positive)
                left = np.where(between, scores, _NONE)
                for anchor, row in best(left, count, _NONE):
                    found.append(
                        np.stack(
                            [
                                ids[some][anchor],
                                positive_ids[some][anchor, place],
                                keys[row],
                                positive[anchor, 0],
                                scores[anchor, row],
                            ]
                        )
                    )
        return _table(found, "anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")

    return search
