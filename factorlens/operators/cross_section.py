"""Cross-sectional scoring: long panel, sector z-scores, information coefficients,
trailing-IC weights, weighted composites and quintiles.

A cross-section is the symbols sharing ``(date, sector, group, factor)``.  Statistics of a
cross-section are computed with ``groupBy`` aggregates (partial aggregation, so no task
holds a whole cross-section) and joined back; the joined tables hold one row per
cross-section, a count bounded by months x sectors x labels, never by the number of
symbols, so they are broadcast and the scores stay where they are.  A null
sector is one sector of its own everywhere, so joins on ``sector`` are null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .. import catalog
from ..functions import NOISE, clip_score, factor_labels, growth, rolling, series, sign, zero_noise
from .projections import factor_projection
from .universe import latest_version

XS = ("date", "sector", "group", "factor")


def forward_return(panel: DataFrame) -> DataFrame:
    """``one_month_fwd``: the symbol's next row's ``adj_close`` over this one, minus 1;
    the next row is used even across skipped months; null on the last row."""
    return panel.withColumn("one_month_fwd", growth(F.lead("adj_close").over(series()), "adj_close"))


def factor_long_panel(panel: DataFrame) -> DataFrame:
    """The newest stored version of each symbol's panel in long form.

    Factor columns a stored panel lacks are padded with nulls.  Forward returns are taken on the wide rows before anything is dropped; then one row
    per non-null factor value, ``key`` naming the factor column.
    """
    newest = latest_version(panel, ("symbol",))
    wide = forward_return(factor_projection(newest))
    long = wide.unpivot(
        ["date", "symbol", "adj_close", "one_month_fwd"], list(catalog.FACTOR_COLUMNS), "key", "value"
    )
    return long.where(F.col("value").isNotNull())


def coverage_counts(long: DataFrame) -> DataFrame:
    """Per date of the long panel, the number of distinct symbols with a forward return and
    a factor value; a date where none qualifies counts 0."""
    scored = F.col("one_month_fwd").isNotNull() & F.col("value").isNotNull()
    return long.groupBy("date").agg(F.count_distinct(F.when(scored, F.col("symbol"))).alias("symbols"))


def coverage_cutoff(counts: DataFrame) -> DataFrame:
    """Flag the latest date whose count is at least the previous date's count.

    ``counts`` has one row per month, a size fixed by the calendar, so the ordering
    window over all dates runs in one small task.
    """
    order = Window.orderBy("date")
    prev = F.lag("symbols").over(order)
    flagged = counts.withColumn("_ok", F.coalesce(F.col("symbols") >= prev, F.lit(False)))
    last_ok = F.max(F.when(F.col("_ok"), F.col("date"))).over(Window.partitionBy())
    return flagged.select(
        "date",
        F.col("symbols").cast("long").alias("symbols"),
        F.coalesce(F.col("date") == last_ok, F.lit(False)).alias("is_cutoff"),
    )


def cutoff_date(coverage: DataFrame) -> DataFrame:
    """One row holding the cutoff date (null when no date qualifies); used as a scalar
    subquery, so the filter needs no join."""
    return coverage.agg(F.max(F.when(F.col("is_cutoff"), F.col("date"))).alias("_cutoff"))


def with_labels(long: DataFrame) -> DataFrame:
    """Readable ``group`` and ``factor`` from the factor column name in ``key``."""
    group, factor = factor_labels("key")
    return long.withColumns({"group": group, "factor": factor})


def attach_universe(long: DataFrame, universe: DataFrame) -> DataFrame:
    """Add each symbol's latest name, sector and sub-sector; unknown symbols get nulls."""
    return long.join(universe.select("symbol", "name", "sector", "sub_sector"), "symbol", "left")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where ``sector`` matches null to null; other keys are equi-keys.
    ``right`` has a row for each cross-section at most."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"]) if k == "sector" else left[k] == r[f"_r_{k}"]
        cond = term if cond is None else cond & term
    return left.join(F.broadcast(r), cond, how).drop(*[f"_r_{k}" for k in keys])


def zscore(df: DataFrame, partition: Sequence[str] = XS, value: str = "value", out: str = "z_score") -> DataFrame:
    """``(value - mean) / sample sd`` within each cross-section; null for a single member
    or a standard deviation below :data:`NOISE`.

    Mean and deviation come from a grouped aggregate joined back on the cross-section
    keys, so a large cross-section is reduced map-side instead of being gathered.
    """
    stats = df.groupBy(*partition).agg(
        F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd")
    )
    j = _null_safe_join(df, stats, partition)
    z = F.when(F.col("_sd") >= NOISE, F.try_divide(F.col(value) - F.col("_mean"), F.col("_sd")))
    return j.withColumn(out, z).drop("_mean", "_sd")


def sector_zscores(long: DataFrame, universe: DataFrame, coverage: DataFrame) -> DataFrame:
    """Sector z-scores of every factor value, standardised before filtering, then kept
    where the forward return is known and the date is on or before the coverage cutoff."""
    labelled = attach_universe(with_labels(long), universe)
    z = zscore(labelled)
    cut = cutoff_date(coverage).scalar()
    kept = z.where(F.col("one_month_fwd").isNotNull() & (cut.isNull() | (F.col("date") <= cut)))
    return kept.select(
        "symbol", "date", "name", "sector", "sub_sector", "group", "factor", "value", "z_score", "one_month_fwd"
    )


def _pair_moments(x: Column, y: Column) -> list[Column]:
    both = x.isNotNull() & y.isNotNull()
    mx, my = F.when(both, x), F.when(both, y)
    return [
        F.count(mx).alias("_n"),
        F.covar_samp(mx, my).alias("_cov"),
        F.stddev_samp(mx).alias("_sx"),
        F.stddev_samp(my).alias("_sy"),
    ]


def _corr_from(n: str = "_n") -> Column:
    ok = (F.col(n) >= 2) & (F.col("_sx") >= NOISE) & (F.col("_sy") >= NOISE)
    return F.when(ok, F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")))


def correlation(df: DataFrame, keys: Sequence[str], x: str = "z_score", y: str = "one_month_fwd",
                out: str = "ic", with_count: str | None = None) -> DataFrame:
    """Pearson correlation of ``x`` and ``y`` per group of ``keys`` over complete pairs;
    null with fewer than two pairs or a standard deviation below :data:`NOISE`.

    Both inputs are masked to the same complete pairs before any moment is taken, and the
    ratio is guarded, so constant input gives null rather than an error.
    """
    agg = df.groupBy(*keys).agg(*_pair_moments(F.col(x), F.col(y)))
    cols = [*keys, _corr_from().alias(out)]
    if with_count:
        cols.append(F.col("_n").cast("long").alias(with_count))
    return agg.select(*cols)


def trailing_ic(ic: DataFrame, within: Sequence[str], n: int = 12) -> DataFrame:
    """``trailing_ic``: mean of the last ``n`` ICs of each series, the current one
    included; null unless all ``n`` are known; magnitudes below :data:`NOISE` are 0.

    A series holds one row per month, so its window is bounded by the calendar.
    """
    spec = Window.partitionBy(*within).orderBy("date")
    return ic.withColumn("trailing_ic", zero_noise(rolling(F.avg, "ic", n, spec)))


def ic_weights(trailing: DataFrame, within: Sequence[str]) -> DataFrame:
    """``weight = |t| / sum |t|`` within ``within`` and direction ``lvrb = sign(t)``;
    rows without a weight or a direction are dropped."""
    t = F.col("trailing_ic")
    total = F.sum(F.abs(t)).over(Window.partitionBy(*within))
    w = trailing.withColumns({"weight": F.try_divide(F.abs(t), total), "lvrb": sign(t)})
    return w.where(F.col("weight").isNotNull() & F.col("lvrb").isNotNull())


def factor_ic(zs: DataFrame) -> DataFrame:
    """IC of each factor per month and sector."""
    return correlation(zs, XS)


def factor_weights(ic: DataFrame) -> DataFrame:
    """Weight and sign of each factor within its group, per sector and month."""
    t = trailing_ic(ic, ("sector", "group", "factor"))
    w = ic_weights(t, ("sector", "group", "date"))
    return w.select("sector", "group", "factor", "date", "weight", "lvrb")


def weighted_composite(scores: DataFrame, weights: DataFrame, match: Sequence[str], by: Sequence[str],
                       carry: Sequence[str] = ()) -> DataFrame:
    """``sum(weight * clip(lvrb * z_score))`` per ``by`` over rows that have a weight and a
    z-score; 0, not null, when there are none.  ``carry`` columns are constant within
    ``by`` and pass through.

    Text among them is grouped by: Spark sorts all rows of a task to aggregate text, but adds
    up numbers in a hash table, which holds the groups only."""
    j = _null_safe_join(scores, weights.select(*match, "weight", "lvrb"), match)
    term = F.col("weight") * clip_score(F.col("lvrb") * F.col("z_score"))
    texts = [c for c in carry if c not in by and isinstance(scores.schema[c].dataType, StringType)]
    aggs = [F.coalesce(F.sum(term), F.lit(0.0)).alias("z_score")]
    aggs += [F.first(c, ignorenulls=True).alias(c) for c in carry if c not in texts]
    return j.groupBy(*by, *texts).agg(*aggs).select(*by, "z_score", *carry)


def group_scores(zs: DataFrame, weights: DataFrame) -> DataFrame:
    """Seven group scores per symbol and month, with the symbol's forward return kept in
    ``one_month_fwd`` for the next level's IC."""
    g = weighted_composite(
        zs,
        weights,
        ("sector", "group", "factor", "date"),
        ("symbol", "date", "group"),
        ("name", "sector", "sub_sector", "one_month_fwd"),
    )
    return g.withColumn("factor", F.col("group"))


def group_weights(groups: DataFrame) -> DataFrame:
    """Weight and sign of each group within its sector and month, from the trailing IC
    of the group scores."""
    ic = correlation(groups, ("date", "sector", "group"))
    t = trailing_ic(ic, ("sector", "group"))
    w = ic_weights(t, ("sector", "date"))
    return w.select("sector", "group", F.col("group").alias("factor"), "date", "weight", "lvrb")


def alpha_scores(groups: DataFrame, weights: DataFrame) -> DataFrame:
    """One alpha score per symbol and month from its group scores; group scores are not
    standardised again first."""
    a = weighted_composite(
        groups,
        weights.drop("factor"),
        ("sector", "group", "date"),
        ("symbol", "date"),
        ("name", "sector", "sub_sector", "one_month_fwd"),
    )
    return a.withColumns({"group": F.lit(catalog.ALPHA_LABEL), "factor": F.lit(catalog.ALPHA_LABEL)})


SCORE_COLUMNS = ("symbol", "date", "factor", "group", "z_score", "name", "sector", "sub_sector", "one_month_fwd")


def complete_scores(zs: DataFrame, groups: DataFrame, alpha: DataFrame) -> DataFrame:
    """Factor, group and alpha rows stacked, each with the company fields and forward
    return of its symbol and month.  Each level is unique on its own keys, so the stack
    is a plain union with no distinct."""
    cols = list(SCORE_COLUMNS)
    return zs.select(*cols).unionByName(groups.select(*cols)).unionByName(alpha.select(*cols))


def quintiles(df: DataFrame, partition: Sequence[str], value: str = "z_score", n: int = 5) -> DataFrame:
    """``quintile``: ascending bucket 1..n of ``value`` within ``partition``, ranked on the
    value rounded to 9 decimals with ties by symbol.  With m rows the first ``m mod n``
    buckets hold one extra row; fewer than n rows fill buckets 1..m; a null value gets a
    null bucket and does not shift the others."""
    v = F.col(value)
    spec = Window.partitionBy(*partition, v.isNull()).orderBy(F.round(v, 9), F.col("symbol"))
    return df.withColumn("quintile", F.when(v.isNotNull(), F.ntile(n).over(spec)).cast("long"))
