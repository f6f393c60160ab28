"""Searches over vectors against plain Python.  All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorlens.llm import hard_negatives as negatives_module
from factorlens.llm import nearest as nearest_module
from factorlens.llm.hard_negatives import hard_negatives, residue_product
from factorlens.llm.nearest import best_matches

#: Extra columns named like columns that the searches use themselves.
SCHEMA = "vec_id long, embedding array<float>, label int, row string, cell int, slice string, score double"


def vectors() -> list[tuple[int, list[float | None] | None, int | None]]:
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + draw.normal(size=8) * 0.2).tolist(), i % 4) for i in range(300)]
    same = centres[0].tolist()
    rows += [(i, same, i % 4) for i in range(300, 420)]
    rows += [
        (420, None, 1),
        (430, [None] * 8, 1),
        (440, [math.nan] * 8, 1),
        (450, [math.inf] * 8, 1),
        (460, [1.0, 2.0], 1),
        (470, [], 2),
        (480, [-x for x in same], 3),
        (490, same, None),
    ]
    return rows


@pytest.fixture(scope="module")
def table(spark):
    rows = [(*row, "r", 1, "s", 0.5) for row in vectors()]
    return spark.createDataFrame([*rows, rows[0], rows[310]], SCHEMA).repartition(5).cache()


@pytest.fixture
def small_blocks(monkeypatch):
    for module in (nearest_module, negatives_module):
        monkeypatch.setattr(module, "BLOCK", 7)
        monkeypatch.setattr(module, "SLICE", 40)


def whole(vector):
    """The vector's integers, or None if it takes no part."""
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    found = [math.floor(256 * float(np.float32(x))) for x in vector]
    return np.array(found + [0] * (8 - len(found)))


def ranked(anchor, rows):
    """Ids and scores of other rows, best first."""
    return sorted(((int(anchor[1] @ v), i) for i, v, *_ in rows if i != anchor[0]), key=lambda x: (-x[0], x[1]))


@pytest.fixture
def many_partitions(spark):
    """Small tables otherwise end in one partition, where all groups meet."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_best_matches(table, small_blocks, many_partitions):
    rows = [(i, whole(v)) for i, v, _ in vectors() if whole(v) is not None]
    expected = {
        (anchor[0], rank, i, score)
        for anchor in rows
        if anchor[0] % 10 == 0
        for rank, (score, i) in enumerate(ranked(anchor, rows)[:5], 1)
    }
    found = best_matches(table, F.col("vec_id") % 10 == 0, pivots=12).collect()
    assert len(found) == len(expected)
    assert {tuple(row) for row in found} == expected


def test_far_cells_are_left_out():
    """Two groups far apart: queries of one don't need the rows of the other."""
    centres = np.array([[0.0, 0.0], [1000.0, 0.0]])
    held, asked = (np.array([50, 50]), np.array([5.0, 5.0])), (np.array([10, 0]), np.array([5.0, 0.0]))
    plan, groups = nearest_module._plan(held, asked, centres, k=5)
    assert plan["cell"].tolist() == [0]
    assert groups.to_dict("list") == {"group": [0], "cell": [0]}


def test_hard_negatives(table, small_blocks, many_partitions):
    rows = [(i, whole(v), label) for i, v, label in vectors() if whole(v) is not None and label is not None]
    labels = {i: label for i, _, label in rows}
    expected = set()
    for anchor in rows:
        if anchor[0] % 10:
            continue
        others = ranked(anchor, rows)
        for high, positive in [x for x in others if labels[x[1]] == anchor[2]][:5]:
            between = [x for x in others if labels[x[1]] != anchor[2] and 50 * high <= 100 * x[0] <= 95 * high]
            expected |= {(anchor[0], positive, rank, i, high, score) for rank, (score, i) in enumerate(between[:3], 1)}
    found = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(expected)
    assert {tuple(row) for row in found} == expected


def test_few_rows(spark, table):
    none = table.where("false")
    assert best_matches(none, F.lit(True)).count() == 0
    assert hard_negatives(none, F.lit(True)).count() == 0
    two = table.where("vec_id in (1, 2)")
    assert {tuple(row)[:3] for row in best_matches(two, F.lit(True)).collect()} == {(1, 1, 2), (2, 1, 1)}
    assert hard_negatives(two, F.lit(True)).count() == 0


@pytest.mark.parametrize(("width", "size"), [(1, 3), (64, 256), (3000, 256), (64, 2**26)])
def test_residue_product_is_exact(width, size):
    draw = np.random.default_rng(width)
    a, b = (draw.integers(-size, size + 1, (rows, width)) for rows in (5, 9))
    a[0], b[0], b[1] = size, size, -size
    assert (residue_product(a, b) == a @ b.T).all()


def test_scores_too_great_are_refused():
    with pytest.raises(ValueError, match="62 bits"):
        residue_product(np.array([[2**31]]), np.array([[2**31]]))
