"""Least squares over monthly cross-sections, from sums of products that tasks can add up.

A regression on a month needs only the products of its columns, summed over its rows: one
small matrix, however many stocks there are.  Tasks reduce their rows to such matrices, which
are added per month; what remains, one matrix a month, is bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import NOISE, clip_score

#: Parts into which a month's rows are divided, so that no month is one task's work.
PARTS = 16


def label_values(rows: DataFrame, labels: Sequence[tuple[str, str]], carry: Sequence[str] = ()) -> DataFrame:
    """One row per ``symbol`` and ``date`` with ``x``: the ``z_score`` of every (group, factor)
    label in order, null where there is none.  ``carry`` columns are those of the symbol and date."""
    found = [F.max(F.when((F.col("group") == g) & (F.col("factor") == f), F.col("z_score"))) for g, f in labels]
    return rows.groupBy("symbol", "date").agg(
        F.array(*found).alias("x"), *(F.first(name, ignorenulls=True).alias(name) for name in carry)
    )


def less_mean(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Replace columns by their difference from their mean on the row's date."""
    means = rows.groupBy("date").agg(*(F.avg(value).alias(f"_{name}") for name, value in columns.items()))
    return rows.join(means, "date").withColumns({name: value - F.col(f"_{name}") for name, value in columns.items()})


def products(rows: DataFrame, values: Column, width: int) -> DataFrame:
    """For every ``date`` the number of ``rows`` and ``products``: the sums over its rows of the
    products of each two of the ``width`` ``values``, row by row of the matrix."""

    def reduced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch["v"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            days = batch["date"].cast(pa.int32()).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(days, prepend=days[:1] - 1))
            parts = [matrix[a:b] for a, b in zip(starts, [*starts[1:], len(days)], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(days[starts], pa.int32()).cast(pa.date32()),
                    pa.array([len(part) for part in parts], pa.int64()),
                    pa.array([(part.T @ part).ravel() for part in parts], pa.list_(pa.float64())),
                ],
                ["date", "rows", "products"],
            )

    parts = (
        rows.select("date", values.alias("v"), F.pmod(F.xxhash64("symbol"), F.lit(PARTS)).alias("part"))
        .repartition("date", "part")
        .sortWithinPartitions("date")
        .drop("part")
        .mapInArrow(reduced, "date date, rows long, products array<double>")
    )
    return (
        parts.select("date", "rows", F.posexplode("products").alias("place", "product"))
        .groupBy("date", "place")
        .agg(F.sum("rows").alias("rows"), F.sum("product").alias("product"))
        .groupBy("date")
        .agg(
            F.max("rows").alias("rows"),
            F.transform(F.sort_array(F.collect_list(F.struct("place", "product"))), lambda x: x["product"]).alias("products"),
        )
    )


def monthly_premia(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """What a month's returns gained with each group score, the others held equal: one row per
    ``group`` with the number of ``months``, the mean ``premium``, its t statistic and the share
    of months above 0.

    ``scores`` has ``symbol``, ``date``, ``group``, ``factor``, ``z_score`` and
    ``one_month_fwd``.  Each month's returns are fitted on an intercept and the scores; a missing
    score counts as 0.  Scores that don't vary take no part, and months in which the rest can't
    be told apart are left out.
    """
    wide = label_values(scores, [(group, group) for group in groups], ["one_month_fwd"])
    columns = {f"x{i}": F.coalesce(F.col("x")[i], F.lit(0.0)) for i in range(len(groups))} | {"y": F.col("one_month_fwd")}
    # differences from the means leave no intercept to fit
    centred = less_mean(wide, columns)
    width = len(columns)

    def fitted(months: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in months:
            found = [
                (groups[i], value)
                for count, flat in zip(some["rows"], some["products"], strict=True)
                for i, value in _coefficients(np.reshape(flat, (width, width)), count)
            ]
            yield pd.DataFrame(found, columns=["group", "coefficient"])

    coefficients = products(centred, F.array(*columns), width).mapInPandas(fitted, "group string, coefficient double")
    count, mean, deviation = F.count("coefficient"), F.avg("coefficient"), F.stddev_samp("coefficient")
    found = coefficients.groupBy("group").agg(
        count.alias("months"),
        mean.alias("premium"),
        F.when(deviation >= NOISE, mean / (deviation / F.sqrt(count))).alias("t_stat"),
        F.avg((F.col("coefficient") > 0).cast("double")).alias("positive_share"),
    )
    return (
        scores.select("group")
        .distinct()
        .join(found, "group", "left")
        .select("group", F.coalesce("months", F.lit(0)).alias("months"), "premium", "t_stat", "positive_share")
    )


def _coefficients(sums: np.ndarray, count: int) -> list[tuple[int, float]]:
    """Least-squares coefficients of the last column on those others that vary, by number."""
    deviations = np.sqrt(np.diag(sums)[:-1] / max(count - 1, 1))
    used = np.flatnonzero(deviations >= NOISE)
    if len(used) == 0 or count < 2:
        return []
    inner = sums[np.ix_(used, used)]
    scale = np.sqrt(np.diag(inner))
    if np.linalg.eigvalsh(inner / np.outer(scale, scale))[0] < 1e-6:
        return []
    return list(zip(used.tolist(), np.linalg.solve(inner, sums[used, -1]).tolist(), strict=True))


def ridge_by_month(
    known: DataFrame, latest: DataFrame, width: int, penalty: float = 0.1, least_months: int = 12
) -> DataFrame:
    """The ``coefficients`` for every ``date`` with ``least_months`` months of known returns before it.

    ``known`` has ``symbol``, ``date``, ``x`` (``width`` values) and ``y``; ``latest`` has further
    dates without returns.  The coefficients minimise the mean squared error over all rows of
    earlier dates plus ``penalty`` times their squares.
    """
    months = products(known, F.concat("x", F.array("y")), width + 1)
    dates = latest.select("date").distinct().join(months, "date", "left_anti")
    every = months.unionByName(dates, allowMissingColumns=True)

    def fitted(months: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, count, seen = np.zeros((width + 1, width + 1)), 0, 0
        for some in months:
            found = []
            for date, rows, flat in zip(some["date"], some["rows"], some["products"], strict=True):
                if seen >= least_months:
                    inner = sums[:-1, :-1] / count + penalty * np.eye(width)
                    found.append((date, np.linalg.solve(inner, sums[:-1, -1] / count)))
                if flat is not None:
                    sums, count, seen = sums + np.reshape(flat, sums.shape), count + int(rows), seen + 1
            yield pd.DataFrame(found, columns=["date", "coefficients"])

    # one row a month, added up in order
    return every.repartition(1).sortWithinPartitions("date").mapInPandas(fitted, "date date, coefficients array<double>")


def bounded_values(x: str = "x") -> Column:
    """Values bounded to three deviations, 0 where missing."""
    return F.transform(x, lambda value: F.coalesce(clip_score(value), F.lit(0.0)))


def forecasts(rows: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Add ``forecast``, the sum of ``x`` times the date's coefficients; dates without any go."""
    product = F.zip_with("x", "coefficients", lambda value, weight: value * weight)
    return rows.join(coefficients, "date").withColumn("forecast", F.aggregate(product, F.lit(0.0), lambda a, b: a + b))
