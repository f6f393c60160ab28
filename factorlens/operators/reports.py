"""Reports on the score table: IC rankings, quintile returns and spreads, investment
lists, return curves, turnover, coverage and factor redundancy.

Every report reduces the score table with grouped aggregates; ordering windows are used
only on series with one row per month (curves, trailing means), whose length is fixed by
the calendar.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from .. import catalog
from ..functions import NOISE, factor_labels, percent_text, rolling, running
from .cross_section import XS, correlation, quintiles
from .universe import latest_version

ALPHA = catalog.ALPHA_LABEL


def _annualised(mean: Column) -> Column:
    return F.pow(F.lit(1.0) + mean, F.lit(12.0)) - F.lit(1.0)


def score_quintiles(scores: DataFrame) -> DataFrame:
    """Quintile of every score within its month, sector and label."""
    return quintiles(scores, XS)


def quintile_returns(quintiled: DataFrame) -> DataFrame:
    """Annualised mean forward return per label and quintile, pooling months and sectors."""
    q = quintiled.where(F.col("quintile").isNotNull())
    return q.groupBy("group", "factor", "quintile").agg(
        _annualised(F.avg("one_month_fwd")).alias("annual_return")
    )


def _spread(quintiled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ``keys`` with the annualised return of quintiles 1-5 and q5 - q1, null
    where a quintile has no rows, also for a label that has no quintile at all.

    Conditional averages replace a pivot: one aggregation pass, fixed output columns.
    """
    means = [
        _annualised(F.avg(F.when(F.col("quintile") == k, F.col("one_month_fwd")))).alias(f"q{k}")
        for k in range(1, 6)
    ]
    return quintiled.groupBy(*keys).agg(*means).withColumn("fn_f1", F.col("q5") - F.col("q1"))


def quintile_spread_report(quintiled: DataFrame) -> DataFrame:
    """Quintile returns and top-minus-bottom spread per label, largest spread first."""
    s = _spread(quintiled, ("group", "factor"))
    return s.orderBy(F.abs("fn_f1").desc_nulls_last(), "group", "factor")


def sector_quintile_spreads(quintiled: DataFrame) -> DataFrame:
    """Quintile returns and spread of every label within each sector."""
    return _spread(quintiled, ("sector", "group", "factor"))


def factor_ic_report(scores: DataFrame) -> DataFrame:
    """Pooled correlation of each label's score with the forward return, largest first."""
    ic = correlation(scores, ("group", "factor"), out="cor")
    return ic.orderBy(F.abs("cor").desc_nulls_last(), "group", "factor")


def lookahead_report(
    panel: DataFrame, public: DataFrame, zscores: DataFrame, public_zscores: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """How much of each factor's correlation with the next month's return came from figures
    that were not public yet.

    ``panel`` and ``public`` are monthly panels with the same rows, the latter of public
    figures only.  One row per factor: how many values each has, in how many rows they differ,
    and the pooled correlation with either panel's z-scores.
    """
    keys, labels = ["symbol", "date"], ["group", "factor"]
    both = panel.select(*keys, *catalog.FACTOR_COLUMNS).alias("x").join(
        public.select(*keys, *catalog.FACTOR_COLUMNS).alias("y"), keys, "full"
    )

    def counts(key: str) -> Column:
        x, y = F.col(f"x.{key}"), F.col(f"y.{key}")
        close = F.abs(x - y) <= tolerance * F.greatest(F.abs(x), F.abs(y))
        changed = (x.isNotNull() | y.isNotNull()) & ~F.coalesce(close, F.lit(False))
        return F.struct(
            F.lit(key).alias("key"), F.count(x).alias("filled"), F.count(y).alias("filled_public"),
            F.count_if(changed).alias("changed"),
        )

    # one row of 36 counts, also for empty panels
    counted = both.agg(F.array(*map(counts, catalog.FACTOR_COLUMNS)).alias("factors")).select(F.inline("factors"))
    group, factor = factor_labels("key")
    return (
        counted.select(group.alias("group"), factor.alias("factor"), "filled", "filled_public", "changed")
        .join(correlation(zscores, labels, out="cor"), labels, "left")
        .join(correlation(public_zscores, labels, out="cor_public"), labels, "left")
    )


def alpha_rows(scores: DataFrame) -> DataFrame:
    return scores.where((F.col("group") == ALPHA) & (F.col("factor") == ALPHA))


def alpha_quintiles(scores: DataFrame) -> DataFrame:
    """Alpha rows with their quintile within month and sector."""
    return quintiles(alpha_rows(scores), ("date", "sector"))


def invest_list(scores: DataFrame) -> DataFrame:
    """Alpha quintile 5 of each sector on the latest scored month, return as percent text.

    Only the latest month is ranked: its date is a one-row aggregate, broadcast to filter
    the alpha rows before the ranking window.
    """
    alpha = alpha_rows(scores)
    latest = alpha.agg(F.max("date").alias("date"))
    last_month = alpha.join(F.broadcast(latest), "date", "left_semi")
    top = quintiles(last_month, ("date", "sector")).where(F.col("quintile") == 5)
    return top.select(
        "symbol", "name", "sector", "sub_sector", "z_score", percent_text("one_month_fwd").alias("one_month_fwd")
    )


def top_quintile_history(scores: DataFrame) -> DataFrame:
    """Alpha quintile 5 of every sector on every scored month."""
    top = alpha_quintiles(scores).where(F.col("quintile") == 5)
    return top.select("symbol", "date", "sector", "z_score", "one_month_fwd")


def top_quintile_turnover(scores: DataFrame) -> DataFrame:
    """Per scored month after the first: symbols held in the top quintile, those newly
    entered since the previous scored month, and their ratio."""
    dates = alpha_rows(scores).select("date").distinct()
    # One row per month: an ordering window over all of them is small by construction.
    dates = dates.withColumn("prev_date", F.lag("date").over(Window.orderBy("date")))
    top = top_quintile_history(scores).select("symbol", "date")
    prev = top.select("symbol", F.col("date").alias("prev_date"), F.lit(True).alias("_held_before"))
    flagged = top.join(dates, "date").join(prev, ["symbol", "prev_date"], "left")
    counts = flagged.groupBy("date").agg(
        F.count("*").alias("held"),
        F.count(F.when(F.col("_held_before").isNull(), 1)).alias("entered"),
    )
    out = dates.where(F.col("prev_date").isNotNull()).join(counts, "date", "left")
    held = F.coalesce(F.col("held"), F.lit(0)).cast("long")
    entered = F.coalesce(F.col("entered"), F.lit(0)).cast("long")
    return out.select(
        "date",
        held.alias("held"),
        entered.alias("entered"),
        F.when(held > 0, F.try_divide(entered, held)).alias("turnover"),
    )


def cumulative_return(df: DataFrame, keys: Sequence[str], r: str = "one_month_fwd") -> DataFrame:
    """``cum_ret``: product of ``1 + r`` over the series so far, minus 1, in date order;
    null from the first null onward."""
    acc = running(Window.partitionBy(*keys).orderBy("date"))
    complete = F.count(F.col(r)).over(acc) == F.count(F.lit(1)).over(acc)
    return df.withColumn("cum_ret", F.when(complete, F.product(F.lit(1.0) + F.col(r)).over(acc) - F.lit(1.0)))


def _since(df: DataFrame, from_date: dt.date | str) -> DataFrame:
    return df.where(F.col("date") >= F.lit(from_date).cast("date"))


def quintile_curves(quintiled: DataFrame, from_date: dt.date | str = "2020-01-01") -> DataFrame:
    """Equal-weight mean return per label, month and quintile, pooling sectors, then the
    cumulative curve of each label and quintile since ``from_date``."""
    q = quintiled.where(F.col("quintile").isNotNull())
    means = q.groupBy("group", "factor", "date", "quintile").agg(F.avg("one_month_fwd").alias("one_month_fwd"))
    curves = cumulative_return(_since(means, from_date), ("group", "factor", "quintile"))
    return curves.select("group", "factor", "date", "quintile", "one_month_fwd", "cum_ret")


def alpha_quintile_curves(scores: DataFrame, from_date: dt.date | str = "2020-01-01") -> DataFrame:
    """Cumulative equal-weight curve of each alpha quintile since ``from_date``."""
    return quintile_curves(alpha_quintiles(scores), from_date)


def benchmark_curve(market: DataFrame, from_date: dt.date | str = "2020-01-01", n: int = 20) -> DataFrame:
    """Daily rate of the index over the next ``n`` rows, ``(p[t+n] / p[t] - 1) / n``, then
    the cumulative curve since ``from_date``.  The index is one series with one row per
    trading day, so its ordering window is a single small task."""
    order = Window.orderBy("date")
    rate = (F.try_divide(F.lead("adj_close", n).over(order), F.col("adj_close")) - F.lit(1.0)) / F.lit(float(n))
    daily = market.select("date", "adj_close", rate.alias("one_month_fwd"))
    return cumulative_return(_since(daily, from_date), ()).select("date", "adj_close", "one_month_fwd", "cum_ret")


def monthly_ic_series(scores: DataFrame, n: int = 12) -> DataFrame:
    """IC of every label per month, sectors pooled, with its pair count and the mean of
    the last ``n`` monthly ICs."""
    ic = correlation(scores, ("date", "group", "factor"), with_count="n")
    spec = Window.partitionBy("group", "factor").orderBy("date")
    return ic.withColumn("mean_ic_12", rolling(F.avg, "ic", n, spec))


def score_autocorrelation(scores: DataFrame) -> DataFrame:
    """Stability of every score label: per month, the correlation across symbols between
    each symbol's score and its score on its previous scored month, sectors pooled.

    A label whose ranking barely changes from month to month has a correlation near 1
    and needs little trading to follow.  Each symbol's series per label holds one row per
    month, so the ``lag`` window is bounded by the calendar.
    """
    prev = F.lag("z_score").over(Window.partitionBy("symbol", "group", "factor").orderBy("date"))
    paired = scores.withColumn("prev_z_score", prev)
    return correlation(paired, ("date", "group", "factor"), x="z_score", y="prev_z_score",
                       out="autocorrelation", with_count="n")


def factor_coverage_by_month(panel: DataFrame) -> DataFrame:
    """Per panel month and factor column: symbols on that month, those with a value, and
    their share.

    The newest version of each symbol holds one row per month, so plain counts are
    distinct-symbol counts; one aggregation pass counts all 36 columns without the
    row expansion that many distinct aggregates would need.
    """
    newest = latest_version(panel, ("symbol",))
    counts = newest.groupBy("date").agg(
        F.count("symbol").alias("symbols"), *[F.count(c).alias(c) for c in catalog.FACTOR_COLUMNS]
    )
    long = counts.unpivot(["date", "symbols"], list(catalog.FACTOR_COLUMNS), "key", "filled")
    return long.select(
        "date",
        "key",
        F.col("symbols").cast("long").alias("symbols"),
        F.col("filled").cast("long").alias("filled"),
        F.try_divide(F.col("filled"), F.col("symbols")).alias("share"),
    )


def approx_coverage_counts(long: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct scoreable symbols per month (HyperLogLog++, relative standard
    deviation ``rsd``); a fixed-size sketch per month however large the universe."""
    scored = F.col("one_month_fwd").isNotNull() & F.col("value").isNotNull()
    approx = F.approx_count_distinct(F.when(scored, F.col("symbol")), rsd)
    return long.groupBy("date").agg(approx.cast("double").alias("symbols_approx"))


def approx_quintile_breaks(zs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 20/40/60/80 percentiles of the z-scores of every cross-section, from a
    bounded-size quantile sketch per cross-section, with the exact count."""
    z = zs.where(F.col("z_score").isNotNull())
    agg = z.groupBy(*XS).agg(
        F.count("z_score").alias("n"),
        F.percentile_approx("z_score", [0.2, 0.4, 0.6, 0.8], accuracy).alias("_p"),
    )
    return agg.select(*XS, "n", *[F.col("_p")[i].alias(f"p{20 * (i + 1)}") for i in range(4)])


_PAIR_STATS = StructType(
    [StructField("i", LongType()), StructField("j", LongType())]
    + [StructField(c, DoubleType()) for c in ("n", "ma", "mb", "daa", "dbb", "dab")]
)


def _pair_moments(width: int):
    """Per task, for every column pair ``i < j`` over the rows that have both: their
    number, both means, and the sums of squared and multiplied deviations from them.

    With X0 the values zero-filled and M the mask, the pair sums are matrix products:
    ``n = M'M``, ``sa = X0'M``, ``saa = (X0^2)'M``, ``sab = X0'X0``.  Columns are centred
    first, on a value of their own, so a constant one has deviations of exactly 0.
    """
    iu, ju = np.triu_indices(width, k=1)

    def moments(x: np.ndarray) -> np.ndarray:
        m = ~np.isnan(x)
        centre = np.where(m.any(axis=0), x[m.argmax(axis=0), np.arange(width)], 0.0)
        x0 = np.where(m, x - centre, 0.0)
        mf = m.astype(float)
        sums, squares = x0.T @ mf, (x0 * x0).T @ mf
        n = (mf.T @ mf)[iu, ju]
        n1 = np.maximum(n, 1.0)
        sa, sb = sums[iu, ju], sums[ju, iu]
        dab = (x0.T @ x0)[iu, ju] - sa * sb / n1
        daa, dbb = squares[iu, ju] - sa * sa / n1, squares[ju, iu] - sb * sb / n1
        return np.stack([n, centre[iu] + sa / n1, centre[ju] + sb / n1, daa, dbb, dab])

    def merged(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        n = p[0] + q[0]
        share = q[0] / np.maximum(n, 1.0)
        a, b = np.where(p[0] > 0, q[1] - p[1], 0.0), np.where(p[0] > 0, q[2] - p[2], 0.0)
        first = np.where(p[0] > 0, p[1:3], q[1:3])
        both = np.stack([a * a, b * b, a * b]) * p[0] * share
        return np.concatenate([[n], first + share * np.stack([a, b]), p[3:] + q[3:] + both])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for pdf in batches:
            if len(pdf):
                part = moments(pdf.to_numpy(dtype=float, na_value=np.nan))
                total = part if total is None else merged(total, part)
        if total is not None:
            found = pd.DataFrame({"i": iu, "j": ju, **dict(zip(("n", "ma", "mb", "daa", "dbb", "dab"), total, strict=True))})
            yield found[found["n"] > 0]

    return run


def factor_pair_correlations(zs: DataFrame) -> DataFrame:
    """Pooled correlation between the z-scores of every pair of factor labels.

    The z-scores are pivoted to one row per symbol and month (a shuffle on that key);
    each task then reduces its rows to moment sums per pair with matrix products, and the
    per-pair sums are added across tasks.  No pair rows are emitted per symbol, so the
    work is one pass over the rows whatever the number of pairs.
    """
    labels = sorted({catalog.split_label(c) for c in catalog.FACTOR_COLUMNS})
    index = F.create_map(*[x for k, (g, f) in enumerate(labels) for x in (F.lit(f"{g}|{f}"), F.lit(k))])
    keyed = zs.where(F.col("z_score").isNotNull()).withColumn(
        "_k", index[F.concat_ws("|", "group", "factor")]
    )
    wide = keyed.groupBy("symbol", "date").pivot("_k", list(range(len(labels)))).agg(F.first("z_score"))
    wide = wide.select(*[F.col(str(k)).cast("double").alias(f"_l{k}") for k in range(len(labels))])
    parts = wide.mapInPandas(_pair_moments(len(labels)), _PAIR_STATS)
    # Deviations from the parts' means, plus those of the parts' means from one of them.
    pair = Window.partitionBy("i", "j")
    a, b = (F.col(c) - F.min(c).over(pair) for c in ("ma", "mb"))
    n = F.col("n")
    sums = parts.select("i", "j", "n", "daa", "dbb", "dab", a.alias("a"), b.alias("b")).groupBy("i", "j").agg(
        F.sum("n").alias("n"),
        *(F.sum(n * F.col(c)).alias(f"s{c}") for c in "ab"),
        *(F.sum(F.col(f"d{c}{d}") + n * F.col(c) * F.col(d)).alias(f"s{c}{d}") for c, d in ("aa", "bb", "ab")),
    )
    spark = zs.sparkSession
    # The pairs of the fixed label catalog, i < j in (group, factor) order.
    catalog_pairs = spark.createDataFrame(
        [(i, j, *labels[i], *labels[j]) for i in range(len(labels)) for j in range(i + 1, len(labels))],
        "i long, j long, group_a string, factor_a string, group_b string, factor_b string",
    )
    present = zs.select("group", "factor").distinct()
    pa = present.select(F.col("group").alias("group_a"), F.col("factor").alias("factor_a"))
    pb = present.select(F.col("group").alias("group_b"), F.col("factor").alias("factor_b"))
    pairs = catalog_pairs.join(pa, ["group_a", "factor_a"], "left_semi").join(pb, ["group_b", "factor_b"], "left_semi")
    out = pairs.join(sums, ["i", "j"], "left")
    n = F.coalesce("n", F.lit(0.0))
    sa, sb, saa, sbb, sab = (F.col(c) for c in ("sa", "sb", "saa", "sbb", "sab"))
    var_a = F.try_divide(saa - F.try_divide(sa * sa, n), n - 1)
    var_b = F.try_divide(sbb - F.try_divide(sb * sb, n), n - 1)
    sd_a, sd_b = F.sqrt(F.greatest(var_a, F.lit(0.0))), F.sqrt(F.greatest(var_b, F.lit(0.0)))
    cov = F.try_divide(sab - F.try_divide(sa * sb, n), n - 1)
    cor = F.when((n >= 2) & (sd_a >= NOISE) & (sd_b >= NOISE), F.try_divide(cov, sd_a * sd_b))
    return out.select("group_a", "factor_a", "group_b", "factor_b", cor.alias("cor"), n.cast("long").alias("n"))
