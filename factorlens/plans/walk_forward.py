"""Scores that only use what was known beforehand.

The score table weights a month's scores by that month's own returns.  Here every month
takes the weights of the month before it, so its scores could have been traded on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import FACTOR_COLUMNS, group_labels, split_label
from ..operators import cross_section as xs
from ..operators import regression as rg
from ..sources.store import cut_lineage


@dataclass
class WalkForward:
    """Scores of all months with known returns, and the weights that each month leaves."""

    factor_weights: DataFrame
    group_scores: DataFrame
    group_weights: DataFrame
    dates: DataFrame


def walk_forward(zscores: DataFrame, factor_weights: DataFrame) -> WalkForward:
    """Group scores with the factor weights of the month before, and the group weights that
    follow from them."""
    months = Window.orderBy("date")  # one row per month
    dates = cut_lineage(zscores.select("date").distinct().withColumn("next", F.lead("date").over(months)), "score-dates")
    groups = cut_lineage(xs.group_scores(zscores, _a_month_later(factor_weights, dates)), "walk-forward-groups")
    return WalkForward(factor_weights, groups, cut_lineage(xs.group_weights(groups), "walk-forward-weights"), dates)


def _a_month_later(weights: DataFrame, dates: DataFrame) -> DataFrame:
    """The weights under the scored month after theirs."""
    return weights.join(dates.where("next is not null"), "date").drop("date").withColumnRenamed("next", "date")


def backtest(scored: WalkForward) -> DataFrame:
    """Per month, the mean return of the top alpha quintiles of all sectors, that of all
    scored symbols, their difference, and both compounded so far.

    A sector without group weights the month before is left out of that month.
    """
    weights = _a_month_later(scored.group_weights, scored.dates)
    weighted = weights.select("date", F.col("sector").alias("_sector")).distinct()
    groups = scored.group_scores.alias("g").join(
        weighted.alias("w"),
        (F.col("g.date") == F.col("w.date")) & F.col("g.sector").eqNullSafe(F.col("w._sector")),
        "left_semi",
    )
    ranked = xs.quintiles(xs.alpha_scores(groups, weights), ("date", "sector"))
    top = F.when(F.col("quintile") == 5, F.col("one_month_fwd"))
    months = ranked.groupBy("date").agg(
        F.count_if(F.col("quintile") == 5).alias("held"),
        F.avg(top).alias("top_return"),
        F.avg("one_month_fwd").alias("all_return"),
    )
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)

    def compounded(name: str) -> F.Column:
        growth = F.collect_list(1 + F.col(name)).over(so_far)  # one number per month
        return F.aggregate(growth, F.lit(1.0), lambda product, x: product * x) - 1

    return months.where("held > 0").select(
        "date",
        "held",
        "top_return",
        "all_return",
        (F.col("top_return") - F.col("all_return")).alias("excess"),
        compounded("top_return").alias("top_cum"),
        compounded("all_return").alias("all_cum"),
    )


def latest_zscores(long: DataFrame, universe: DataFrame) -> DataFrame:
    """Sector z-scores of the panel's latest month, whose returns are not known yet."""
    now = long.where(F.col("date") == long.agg(F.max("date")).scalar())
    return xs.zscore(xs.attach_universe(xs.with_labels(now), universe))


def group_premia(scored: WalkForward) -> DataFrame:
    """Monthly premium of each group score with the others held equal, over the sectors that had
    factor weights the month before."""
    weighted = _a_month_later(scored.factor_weights, scored.dates)
    weighted = weighted.select("date", F.col("sector").alias("_sector")).distinct()
    scores = scored.group_scores.alias("g").join(
        weighted.alias("w"),
        (F.col("g.date") == F.col("w.date")) & F.col("g.sector").eqNullSafe(F.col("w._sector")),
        "left_semi",
    )
    every = scored.group_scores.select("group").distinct()
    return every.join(rg.monthly_premia(scores, group_labels()), "group", "left").withColumn(
        "months", F.coalesce("months", F.lit(0))
    )


def return_forecast(zscores: DataFrame, latest: DataFrame) -> DataFrame:
    """Each month's return of every stock against the average stock, forecast from its factors.

    A month's coefficients are learnt from the months before it only.  ``latest`` has the
    z-scores of the month whose returns are not known yet.
    """
    labels = [split_label(name) for name in FACTOR_COLUMNS]
    known = cut_lineage(
        rg.less_mean(
            rg.label_values(zscores, labels, ["sector", "one_month_fwd"]).withColumn("x", rg.bounded_values()),
            {"y": F.col("one_month_fwd")},
        ).select("symbol", "date", "sector", "x", "y", "one_month_fwd"),
        "factor-rows",
    )
    now = rg.label_values(latest, labels, ["sector"]).withColumn("x", rg.bounded_values())
    coefficients = cut_lineage(rg.ridge_by_month(known, now, len(labels)), "forecast-coefficients")
    new = now.join(known.select("date").distinct(), "date", "left_anti")
    found = rg.forecasts(known.drop("y").unionByName(new, allowMissingColumns=True), coefficients)
    return found.select("symbol", "date", "sector", "forecast", "one_month_fwd")


def current_ranking(long: DataFrame, universe: DataFrame, scored: WalkForward) -> DataFrame:
    """Group scores, alpha and its quintile within the sector for every symbol with a factor
    value in the latest month, with the weights of the last month whose returns are known.

    Alpha is null in a sector without group weights.
    """
    z = latest_zscores(long, universe)
    last = F.col("date") == scored.dates.agg(F.max("date")).scalar()
    company = ("name", "sector", "sub_sector")
    groups = xs.weighted_composite(
        z, scored.factor_weights.where(last), ("sector", "group", "factor"), ("symbol", "date", "group"), company
    )
    weights = scored.group_weights.where(last).select("sector", "group", "weight", "lvrb")
    totals = weights.groupBy("sector").agg(F.count("*").alias("weights"))
    wide = groups.groupBy("symbol", "date", *company).agg(
        *[F.max(F.when(F.col("group") == label, F.col("z_score"))).alias(label.lower()) for label in group_labels()]
    )
    alpha = xs.weighted_composite(groups, weights, ("sector", "group"), ("symbol",)).withColumnRenamed("z_score", "alpha")
    known = totals.select(F.col("sector").alias("_sector"), "weights")
    ranked = (
        wide.join(alpha, "symbol")
        .join(known, F.col("sector").eqNullSafe(F.col("_sector")), "left")
        .withColumn("alpha", F.when(F.col("weights") > 0, F.col("alpha")))
    )
    ranked = xs.quintiles(ranked, ("sector",), "alpha")
    return ranked.select("symbol", "date", *company, *[label.lower() for label in group_labels()], "alpha", "quintile")
