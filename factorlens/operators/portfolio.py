"""Portfolio weights of least risk, fitted on daily returns without a covariance matrix.

A covariance matrix grows with the square of the number of stocks.  Here only sums of products
over stocks are taken, whose size is set by the number of days: tasks reduce their stocks to
one small matrix each, and the state between steps is one number a day.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import NOISE
from ..sources.store import cut_lineage

#: Parts into which the stocks are divided, each reduced to one matrix.
PARTS = 8
#: Steps after which the search for weights is given up; it needs about ten.
MOST_STEPS = 200


def return_vectors(returns: DataFrame, market: DataFrame, stocks: DataFrame, days: int = 255) -> DataFrame:
    """The ``stocks`` with ``returns``, one for each of the latest ``days`` dates of ``market``
    (0 where there is none), and ``known``, how many there are."""
    latest = market.select("date").distinct().orderBy(F.desc("date")).limit(days)
    dates = latest.agg(F.sort_array(F.collect_list("date")))
    found = (
        returns.where("ret is not null")
        .join(stocks.select("symbol"), "symbol", "left_semi")
        .join(F.broadcast(latest), "date")
        .groupBy("symbol")
        .agg(F.count("ret").alias("known"), F.map_from_entries(F.collect_list(F.struct("date", "ret"))).alias("found"))
    )
    filled = F.transform("dates", lambda date: F.coalesce(F.col("found")[date], F.lit(0.0)))
    found = found.withColumn("dates", dates.scalar()).select("symbol", "known", filled.alias("returns"))
    return stocks.join(found, "symbol")


def minimum_risk_weights(stocks: DataFrame, least_known: int = 230, shrinkage: float = 0.1) -> DataFrame:
    """Add ``daily_sd``, the standard deviation of a stock's ``returns``, and the ``weight`` of
    each stock in the portfolio whose returns vary least.

    Weights are not negative and sum to 1.  Covariances between different stocks are lowered by
    the share ``shrinkage``.  Stocks with fewer than ``least_known`` known returns, or whose
    returns don't vary, are left out.
    """
    size = F.size("returns")
    mean = _total("returns") / size
    rows = stocks.where(F.col("known") >= least_known).withColumn("moves", F.transform("returns", lambda r: r - mean))
    length = F.sqrt(_total(F.transform("moves", lambda r: r * r)))
    rows = rows.withColumn("daily_sd", F.try_divide(length, F.sqrt(size - 1))).where(F.col("daily_sd") >= NOISE)
    rows = rows.withColumn("moves", F.transform("moves", lambda r: r * F.sqrt(F.lit(1 - shrinkage)) / length))
    rows = cut_lineage(rows.drop("returns", "known").repartition(PARTS, "symbol"), "portfolio-returns")
    rows = rows.withColumn("calm", rows.agg(F.min("daily_sd")).scalar() / F.col("daily_sd"))

    moves = _portfolio_moves(rows, shrinkage)
    if moves is None:
        return rows.drop("moves", "calm").withColumn("weight", F.lit(0.0))
    along = F.zip_with("moves", F.array(*map(F.lit, moves.tolist())), lambda a, b: a * b)
    held = rows.withColumn("held", F.greatest(F.col("calm") - _total(along), F.lit(0.0)) * F.col("calm"))
    return held.withColumn("weight", F.col("held") / held.agg(F.sum("held")).scalar()).drop("moves", "calm", "held")


def _total(values: str | Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _portfolio_moves(rows: DataFrame, shrinkage: float) -> np.ndarray | None:
    """The daily moves of the portfolio of least risk, up to scale; none without stocks.

    A stock is held as far as its ``calm`` exceeds what its ``moves`` have in common with the
    portfolio's.  The moves for which this holds minimise a convex function: the squares of
    those excesses plus ``shrinkage`` times the squares of the moves.  Each step is a ridge
    regression over the stocks that are held at present, shortened until the function falls.
    """
    first = rows.select(F.size("moves").alias("days")).first()
    if first is None:
        return None
    days = first.days
    penalty = shrinkage * np.eye(days)

    def value(sums: np.ndarray, at: np.ndarray) -> float:
        both = np.append(-at, 1.0)
        return both @ sums @ both + shrinkage * at @ at

    at = np.zeros(days)
    sums = _held_products(rows, at)
    for _ in range(MOST_STEPS):
        step = np.linalg.solve(sums[:-1, :-1] + penalty, sums[:-1, -1]) - at
        if np.abs(step).max() <= 1e-12 * max(np.abs(at).max(), NOISE):
            return at + step
        now, share = value(sums, at), 1.0
        sums = _held_products(rows, at + step)
        while value(sums, at + share * step) > now * (1 + 1e-12) and share > 1e-6:
            share /= 2
            sums = _held_products(rows, at + share * step)
        at = at + share * step
    raise RuntimeError(f"no weights of least risk found in {MOST_STEPS} steps")


def _held_products(rows: DataFrame, at: np.ndarray) -> np.ndarray:
    """The sums of products of ``moves`` and ``calm`` over the stocks held at these moves."""
    width = len(at) + 1

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, width))
        for batch in batches:
            moves = batch["moves"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width - 1)
            calm = batch["calm"].to_numpy(zero_copy_only=False)
            held = np.column_stack([moves, calm])[calm > moves @ at]
            sums += held.T @ held
        yield pa.RecordBatch.from_arrays([pa.array([sums.ravel()], pa.list_(pa.float64()))], ["sums"])

    parts = rows.select("moves", "calm").coalesce(PARTS).mapInArrow(reduced, "sums array<double>").toArrow()
    return parts["sums"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width, width).sum(axis=0)
