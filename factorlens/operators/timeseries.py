"""Per-symbol time-series operators on daily and monthly prices.

Inputs are clean price rows ``(symbol, date, adj_close)``: one symbol's latest delivery
with a price.  Offsets and windows count these rows, not calendar days.  Every operator
is a window partitioned by symbol and ordered by date, so a symbol's rows meet in one
task; a symbol holds one row per trading day, which bounds that task whatever the size
of the universe.  The stages of one operator share one partitioning and one sort.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..catalog import MARKET_FACTORS
from ..functions import NOISE, growth, month_label, running, safe_div, series

# Default window lengths: a "year" of 336 trading rows (about 16 months) and its twelfth.
YEAR_ROWS = 336
MONTH_ROWS = 28
BETA_ROWS = 255
ULCER_ROWS = 300
RSI_SHORT = 84
RSI_LONG = 336

# The greatest exponent of a weight; exp() of more than 709 overflows a double.
_MAX_EXPONENT = 300.0


def with_market(clean: DataFrame, market: DataFrame) -> DataFrame:
    """Add the index close of the same date as ``market_close`` (null when missing).

    The index has one row per trading day, so its size is fixed by the calendar (under a
    megabyte for a century).  It is broadcast, whatever size the planner expects, so the price
    rows keep their partitioning: a shuffle join would divide them by date, and the windows
    that follow by symbol once more.
    """
    idx = market.select("date", F.col("adj_close").alias("market_close"))
    return clean.join(F.broadcast(idx), "date", "left")


def daily_returns(clean: DataFrame, market: DataFrame) -> DataFrame:
    """Stock and index close per clean price row, with simple returns against the
    symbol's previous clean price row (not the previous index day)."""
    ts = series()
    return with_market(clean, market).select(
        "symbol",
        "date",
        "adj_close",
        "market_close",
        growth("adj_close", F.lag("adj_close").over(ts)).alias("ret"),
        growth("market_close", F.lag("market_close").over(ts)).alias("market_ret"),
    )


class _Blocks:
    """Trailing windows put together from blocks of a symbol's rows.

    A window of the current and previous ``n - 1`` rows is the end of one block, perhaps some
    whole blocks, and the beginning of the row's own.  The aggregates of these parts are
    running ones, constant work per row, and nothing is ever subtracted, so a value that
    dwarfs the others costs no digits once it has left the window.

    All windows share the blocks, which have the length of the shortest.  Runs of blocks are
    eras, after which exponential weights start again.  Windows over symbols, eras and blocks
    name the same order of rows, so one sort serves them all, and a second one what follows a
    row in its block.
    """

    def __init__(self, *windows: int, restart: int = 1):
        self.size = min(windows)
        self.era_rows = math.ceil(restart / self.size) * self.size
        self.history = Window.partitionBy("symbol").orderBy("_era", "_blk", "date")
        self.era = Window.partitionBy("symbol", "_era").orderBy("_blk", "date")
        self.block = Window.partitionBy("symbol", "_era", "_blk").orderBy("date")
        self.backwards = Window.partitionBy("symbol", "_era", "_blk").orderBy(F.col("date").desc())

    def aggregated(self, df: DataFrame, terms: dict[str, Callable[[WindowSpec], Column]]) -> DataFrame:
        """Add each term over the block up to the row, ``<term>_after`` over what follows the
        row, and ``<term>_block`` over the whole block.  Needs ``_row``."""
        after = self.backwards.rowsBetween(Window.unboundedPreceding, -1)
        whole = self.block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        numbered = df.withColumns(
            {"_blk": F.floor(F.col("_row") / self.size), "_era": F.floor(F.col("_row") / self.era_rows)}
        )
        return numbered.withColumns({f"{name}_after": term(after) for name, term in terms.items()}).withColumns(
            {name: term(running(self.block)) for name, term in terms.items()}
            | {f"{name}_block": term(whole) for name, term in terms.items()}
        )

    def parts(self, name: str, n: int) -> list[Column]:
        """The aggregates that make up the trailing window of ``n`` rows; null for no rows."""
        found = [F.col(name), F.lag(f"{name}_after", n).over(self.history)]
        for back in range(self.size, n, self.size):
            spanned = n - F.col("_row") % self.size > back
            found.append(F.when(spanned, F.lag(f"{name}_block", back).over(self.history)))
        return found


def _total(parts: list[Column]) -> Column:
    return reduce(operator.add, [F.coalesce(part, F.lit(0.0)) for part in parts])


def _masked_moments(prefix: str, x: Column, y: Column, keep: Column) -> dict[str, Column]:
    """Per-row terms of the moment sums of ``x`` and ``y`` over kept rows.

    Excluded rows contribute exact zeros, so a window made only of them sums to exactly 0.
    """
    k = F.coalesce(keep, F.lit(False))
    xv, yv = (F.when(k, v).otherwise(F.lit(0.0)) for v in (x, y))
    return {
        f"{prefix}_n": F.when(k, F.lit(1.0)).otherwise(F.lit(0.0)),
        f"{prefix}_x": xv,
        f"{prefix}_xx": xv * xv,
        f"{prefix}_y": yv,
        f"{prefix}_yy": yv * yv,
        f"{prefix}_xy": xv * yv,
    }


def _pearson_sums(prefix: str) -> Column:
    """Pearson correlation from the trailing moment sums named ``<prefix>_*``.

    Null with fewer than two pairs or a standard deviation below :data:`NOISE`.
    """
    n, sx, sy = F.col(f"{prefix}_n"), F.col(f"{prefix}_x"), F.col(f"{prefix}_y")
    # n (n - 1) times the variances and the covariance
    varx = n * F.col(f"{prefix}_xx") - sx * sx
    vary = n * F.col(f"{prefix}_yy") - sy * sy
    least = n * (n - 1) * F.lit(NOISE * NOISE)
    return F.when((varx > least) & (vary > least), (n * F.col(f"{prefix}_xy") - sx * sy) / F.sqrt(varx * vary))


def _base(df: DataFrame, *, lags: tuple[int, ...] = (), returns: bool = False) -> DataFrame:
    """Row number from 0, price change, lagged prices and, on request, daily returns of stock
    and index: the per-row inputs of every market factor."""
    ts = series()
    cols = [
        (F.row_number().over(ts) - 1).alias("_row"),
        (F.col("adj_close") - F.lag("adj_close").over(ts)).alias("_chg"),
        *[F.lag("adj_close", k).over(ts).alias(f"_lag{k}") for k in lags],
    ]
    if returns:
        cols += [
            growth("adj_close", F.lag("adj_close").over(ts)).alias("ret"),
            growth("market_close", F.lag("market_close").over(ts)).alias("market_ret"),
        ]
    return df.select("*", *cols)


def _rsi_restart(*lengths: int) -> int:
    """The rows after which the weights of :func:`_with_rsi_sums` start again."""
    if min(lengths) < 2:
        raise ValueError("the RSI needs n >= 2")
    return max(*lengths, int(_MAX_EXPONENT / math.log(min(lengths) / (min(lengths) - 1))))


def _with_rsi_sums(df: DataFrame, blocks: _Blocks, *lengths: int) -> DataFrame:
    """Add the weighted sums of gains and of all changes that :func:`_rsi_value` divides.

    Wilder's recursion ``U = U_prev + (gain - U_prev) / n``, seeded with the mean of
    the first n changes, equals a running sum of ``w_j * gain_j`` with
    ``w_j = (n / (n - 1)) ** max(j - n, 0)`` times a factor common to gains and losses,
    which cancels in ``U / (U + D)``.  So the RSI is two running sums, no recursion.

    The weights grow without end, so they restart in every era, and the totals of the two
    eras before are added at what they have decayed to.  What is older is less than the
    rounding error.
    """
    whole = blocks.era.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    change = F.coalesce(F.col("_chg"), F.lit(0.0))

    def grown(n: int, row: Column) -> Column:
        return F.greatest(row - F.lit(n), F.lit(0)) * F.lit(math.log(n / (n - 1)))

    def start(back: int) -> Column:
        return (F.col("_era") - back) * blocks.era_rows

    sums, carried = {}, {}
    for n in lengths:
        weight = F.exp(grown(n, F.col("_row")) - grown(n, start(0)))
        for name, x in ((f"_rsi{n}_up", F.greatest(change, F.lit(0.0))), (f"_rsi{n}_all", F.abs(change))):
            sums[name] = F.sum(weight * x).over(running(blocks.era))
            sums[f"{name}_era"] = F.sum(weight * x).over(whole)
            carried[name] = F.col(name)
            for back in (1, 2):
                earlier = F.coalesce(F.lag(f"{name}_era", back * blocks.era_rows).over(blocks.history), F.lit(0.0))
                carried[name] += earlier * F.exp(grown(n, start(back)) - grown(n, start(0)))
    return df.withColumns(sums).withColumns(carried)


def _rsi_value(n: int) -> Column:
    """RSI from the running weighted sums; null before row ``n + 1`` and with no change."""
    up, total = F.col(f"_rsi{n}_up"), F.col(f"_rsi{n}_all")
    return F.when((F.col("_row") >= n) & (total > 0), F.try_divide(F.lit(100.0) * up, total))


def _moments() -> dict[str, Callable[[WindowSpec], Column]]:
    """Count, mean and variance of the price level, from which those of joined blocks follow."""
    return {
        "_vol_n": lambda spec: F.count("adj_close").over(spec),
        "_vol_mean": lambda spec: F.avg("adj_close").over(spec),
        "_vol_var": lambda spec: F.var_pop("adj_close").over(spec),
    }


def _with_volatility(df: DataFrame, blocks: _Blocks, n: int = YEAR_ROWS) -> DataFrame:
    """Add the sample standard deviation of the price level over ``n`` rows.

    The squared deviations of joined parts are those within each part and those of the
    parts' means from the common mean.  No large sums are subtracted, so prices far above
    the present ones, as before reverse splits, cost no digits.
    """
    parts = {name: blocks.parts(name, n) for name in _moments()}
    places = range(len(parts["_vol_n"]))
    split = df.withColumns({f"{name}_{i}": part for name in parts for i, part in enumerate(parts[name])})
    mean = _total([F.col(f"_vol_n_{i}") * F.col(f"_vol_mean_{i}") for i in places]) / F.lit(float(n))
    apart = [F.col(f"_vol_mean_{i}") - F.col("_mean") for i in places]
    squares = _total([F.col(f"_vol_n_{i}") * (F.col(f"_vol_var_{i}") + apart[i] * apart[i]) for i in places])
    deviation = F.when(F.col("_row") >= n - 1, F.sqrt(squares / F.lit(float(n - 1))))
    return split.withColumn("_mean", mean).withColumn("market_1_y_volatility", deviation)


def _beta_terms() -> dict[str, Callable[[WindowSpec], Column]]:
    both = F.col("ret").isNotNull() & F.col("market_ret").isNotNull()
    up = _masked_moments("_up", F.col("ret"), F.col("market_ret"), both & (F.col("market_ret") >= 0))
    down = _masked_moments("_dn", F.col("ret"), F.col("market_ret"), both & (F.col("market_ret") <= 0))
    return {name: partial(_sum_over, x) for name, x in {**up, **down}.items()}


def _sum_over(x: Column, spec: WindowSpec) -> Column:
    return F.sum(x).over(spec)


def _with_up_down_beta(df: DataFrame, blocks: _Blocks, n: int = BETA_ROWS) -> DataFrame:
    """Add the correlation with the market on up days minus that on down days over ``n`` rows.

    Flat market days count in both; rows with a null return are skipped; null for the
    first ``n - 1`` rows and when either side has under two pairs or no variance.
    """
    summed = df.withColumns({name: _total(blocks.parts(name, n)) for name in _beta_terms()})
    beta = F.when(F.col("_row") >= n - 1, _pearson_sums("_up") - _pearson_sums("_dn"))
    return summed.withColumn("market_up_down_beta", beta)


def momentum_column(long: int = YEAR_ROWS, short: int = MONTH_ROWS) -> Column:
    """``long``-row return minus ``short``-row return; needs ``_lag<long>``, ``_lag<short>``."""
    p = F.col("adj_close")
    return growth(p, F.col(f"_lag{long}")) - growth(p, F.col(f"_lag{short}"))


def _highest() -> dict[str, Callable[[WindowSpec], Column]]:
    return {"_high": lambda spec: F.max("adj_close").over(spec)}


def _with_ulcer_index(df: DataFrame, blocks: _Blocks, n: int = ULCER_ROWS) -> DataFrame:
    """Add ``sqrt(|100 (p - m) / m / n|)`` with m the ``n``-row high: today's drawdown only."""
    high = df.withColumn("_high", F.greatest(*blocks.parts("_high", n)))
    scaled = safe_div(F.lit(100.0) * (F.col("adj_close") - F.col("_high")), "_high") / F.lit(float(n))
    return high.withColumn("market_lt_ulcer_index", F.when(F.col("_row") >= n - 1, F.sqrt(F.abs(scaled))))


def wilder_rsi(clean: DataFrame, short: int = RSI_SHORT, long: int = RSI_LONG) -> DataFrame:
    """RSI over ``short`` and ``long`` rows and their difference, the RSI factor."""
    blocks = _Blocks(max(short, long), restart=_rsi_restart(short, long))
    return (
        _with_rsi_sums(blocks.aggregated(_base(clean), {}), blocks, short, long)
        .select("symbol", "date", _rsi_value(short).alias(f"rsi_{short}"), _rsi_value(long).alias(f"rsi_{long}"))
        .withColumn("market_lt_st_rsi", F.col(f"rsi_{short}") - F.col(f"rsi_{long}"))
    )


def price_volatility(clean: DataFrame, n: int = YEAR_ROWS) -> DataFrame:
    """Trailing ``n``-row sample standard deviation of the price level."""
    blocks = _Blocks(n)
    found = _with_volatility(blocks.aggregated(_base(clean), _moments()), blocks, n)
    return found.select("symbol", "date", "market_1_y_volatility")


def momentum_spread(clean: DataFrame, long: int = YEAR_ROWS, short: int = MONTH_ROWS) -> DataFrame:
    """``long``-row return less ``short``-row return of the price."""
    s = _base(clean, lags=tuple(sorted({long, short})))
    return s.select("symbol", "date", momentum_column(long, short).alias("market_lt_st_momentum"))


def ulcer_index(clean: DataFrame, n: int = ULCER_ROWS) -> DataFrame:
    """Root of the scaled drawdown of today's price below its ``n``-row high."""
    blocks = _Blocks(n)
    found = _with_ulcer_index(blocks.aggregated(_base(clean), _highest()), blocks, n)
    return found.select("symbol", "date", "market_lt_ulcer_index")


def up_down_beta(clean: DataFrame, market: DataFrame, n: int = BETA_ROWS) -> DataFrame:
    """Trailing up-day minus down-day correlation of stock and index returns."""
    blocks = _Blocks(n)
    base = _base(with_market(clean, market), returns=True)
    return _with_up_down_beta(blocks.aggregated(base, _beta_terms()), blocks, n).select("symbol", "date", "market_up_down_beta")


def daily_price_factors(clean: DataFrame, market: DataFrame) -> DataFrame:
    """The five market factors on every clean price row, in one pass over each symbol.

    All windows share the partitioning by symbol and one layout of blocks; a symbol whose
    history is too short keeps its rows, with nulls.  Each factor is finished before the next
    begins, which keeps the rows between the windows narrow.
    """
    blocks = _Blocks(YEAR_ROWS, BETA_ROWS, ULCER_ROWS, restart=_rsi_restart(RSI_SHORT, RSI_LONG))
    s = _base(with_market(clean, market), lags=(MONTH_ROWS, YEAR_ROWS), returns=True)
    s = s.withColumn("market_lt_st_momentum", momentum_column())
    s = blocks.aggregated(s, _beta_terms() | _moments() | _highest())
    for finish in (_with_up_down_beta, _with_volatility, _with_ulcer_index):
        s = finish(s, blocks)
    s = _with_rsi_sums(s, blocks, RSI_SHORT, RSI_LONG)
    s = s.withColumn("market_lt_st_rsi", _rsi_value(RSI_SHORT) - _rsi_value(RSI_LONG))
    return s.select("symbol", "date", "adj_close", *MARKET_FACTORS)


def market_model_factors(clean: DataFrame, market: DataFrame, n: int = BETA_ROWS, recent: int = RSI_SHORT) -> DataFrame:
    """The least-squares line of each stock's daily return on the index's, at every month end.

    The line is fitted on the last ``n`` daily rows where both returns are known.  Returned are
    its intercept and slope, the residuals' sample standard deviation, their sum over the last
    ``recent`` rows, and that sum over the deviation.  All are null with fewer than ``n`` rows,
    fewer than three pairs, or an index that does not move.
    """
    blocks = _Blocks(n, recent)
    known = F.col("ret").isNotNull() & F.col("market_ret").isNotNull()
    terms = {name: partial(_sum_over, x) for name, x in _masked_moments("_m", F.col("market_ret"), F.col("ret"), known).items()}
    s = blocks.aggregated(_base(with_market(clean, market), returns=True), terms)
    s = s.withColumns(
        {name: _total(blocks.parts(name, n)) for name in terms}
        | {f"{name}_recent": _total(blocks.parts(name, recent)) for name in ("_m_n", "_m_x", "_m_y")}
    )
    count, sx, sy = F.col("_m_n"), F.col("_m_x"), F.col("_m_y")
    s = month_end_rows(s).withColumns(
        {
            "_xx": F.when((F.col("_row") >= n - 1) & (count >= 3), F.col("_m_xx") - sx * sx / count),
            "_xy": F.when(count > 0, F.col("_m_xy") - sx * sy / count),
            "_yy": F.when(count > 0, F.col("_m_yy") - sy * sy / count),
        }
    )
    moves = F.col("_xx") > (count - 1) * F.lit(NOISE * NOISE)
    s = s.withColumn("market_slope", F.when(moves, F.col("_xy") / F.col("_xx")))
    s = s.withColumn("market_intercept", (sy - F.col("market_slope") * sx) / F.when(count > 0, count))
    unexplained = F.col("_yy") - F.col("market_slope") * F.col("_xy")
    # what is left of a perfect fit is rounding
    residual = F.when(unexplained > F.col("_yy") * F.lit(1e-13), unexplained).when(unexplained.isNotNull(), F.lit(0.0))
    momentum = F.col("_m_y_recent") - F.col("market_intercept") * F.col("_m_n_recent") - F.col("market_slope") * F.col("_m_x_recent")
    deviation = F.col("market_residual_volatility")
    return (
        s.withColumn("market_residual_volatility", F.sqrt(residual / F.when(count > 1, count - 1)))
        .withColumn("market_residual_momentum", momentum)
        .select(
            "symbol",
            "date",
            "market_intercept",
            "market_slope",
            "market_residual_momentum",
            "market_residual_volatility",
            F.when(deviation >= NOISE, F.col("market_residual_momentum") / deviation).alias("market_residual_ratio"),
        )
    )


def last_of_month(df: DataFrame) -> DataFrame:
    """Each symbol's last row of every calendar month, keeping its own date.

    The month end is found with ``lead`` over the date order the caller's windows
    already sorted by, so no further shuffle or sort is needed.
    """
    nxt = F.col("_next")
    last = nxt.isNull() | (F.trunc(nxt, "month") != F.trunc(F.col("date"), "month"))
    return df.withColumn("_next", F.lead("date").over(series())).where(last).drop("_next")


def month_end_rows(df: DataFrame) -> DataFrame:
    """Each symbol's last row of every calendar month, dated the first of the next month."""
    return last_of_month(df).withColumn("date", month_label("date"))


def month_end_prices(clean: DataFrame) -> DataFrame:
    """Last clean price of every symbol and calendar month, labelled with the first day
    of the next month; the unfinished current month is kept."""
    return month_end_rows(clean.select("symbol", "date", "adj_close"))


def forward_returns(monthly: DataFrame, price: str = "adj_close") -> DataFrame:
    """``one_month_fwd``: the next row's price over this one, minus 1, in date order;
    the next row is used even when months are skipped; null on the last row."""
    return monthly.withColumn("one_month_fwd", growth(F.lead(price).over(series()), price))
