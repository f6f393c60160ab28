"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; no Python UDF is involved.  Division never raises: ANSI mode turns a
zero divisor into an error, and a missing ratio is a null here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Standard deviations and trailing ICs below this magnitude count as zero, so that
# floating-point noise cannot make a constant column look variable.
NOISE = 1e-12


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value when it is a finite number, else null (NaN and infinities become null)."""
    x = col(c)
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den``; null on a null operand or a zero divisor."""
    return F.try_divide(col(num), col(den))


def growth(x: str | Column, prev: str | Column) -> Column:
    """Simple return ``x / prev - 1``; null on a null operand or a zero divisor."""
    return safe_div(x, prev) - F.lit(1.0)


def clip_score(c: str | Column, threshold: float = 3.0) -> Column:
    """Bound to ``[-threshold, threshold]``; null stays null."""
    x = col(c)
    t = F.lit(float(threshold))
    return F.when(x > t, t).when(x < -t, -t).otherwise(x)


def month_label(date: str | Column) -> Column:
    """First day of the month after ``date``, also for a date on the 1st."""
    return F.add_months(F.trunc(col(date), "month"), 1)


def percent_text(c: str | Column) -> Column:
    """``0.1234`` as ``'12.34%'``: rounded half away from zero to two decimals."""
    x = col(c)
    return F.when(x.isNotNull(), F.format_string("%.2f%%", F.round(x * F.lit(100.0), 2)))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / F.lit(86400)).cast("int"))


def age_text(seconds: str | Column) -> Column:
    """Whole seconds as ``'H Hours M Minutes S Seconds'``; hours may exceed 24."""
    s = col(seconds)
    return F.format_string(
        "%d Hours %d Minutes %d Seconds",
        F.floor(s / 3600).cast("long"),
        F.floor((s % 3600) / 60).cast("long"),
        (s % 60).cast("long"),
    )


def factor_labels(key: str | Column) -> tuple[Column, Column]:
    """Readable (group, factor) of a ``<group>_<factor>`` column name.

    Split at the first underscore; the rest has its underscores turned into spaces;
    both parts are title-cased.  ``market_1_y_volatility`` gives
    ``Market`` / ``1 Y Volatility``.
    """
    parts = F.split(col(key), "_", 2)
    group = F.initcap(parts.getItem(0))
    factor = F.initcap(F.regexp_replace(parts.getItem(1), "_", " "))
    return group, factor


def series(keys: Sequence[str] = ("symbol",), order: Sequence[str | Column] = ("date",)) -> WindowSpec:
    """Time-series window: one partition per key, ordered by date."""
    return Window.partitionBy(*keys).orderBy(*order)


def rolling(agg, x: str | Column, n: int, spec: WindowSpec) -> Column:
    """``agg(x)`` over the current and previous ``n - 1`` rows, null unless all ``n`` are non-null."""
    frame = spec.rowsBetween(1 - n, 0)
    return F.when(F.count(col(x)).over(frame) == n, agg(col(x)).over(frame))


def running(spec: WindowSpec) -> WindowSpec:
    return spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def zero_noise(c: str | Column) -> Column:
    """Magnitudes below :data:`NOISE` become exactly 0."""
    x = col(c)
    return F.when(F.abs(x) < NOISE, F.lit(0.0)).otherwise(x)


def sign(c: str | Column) -> Column:
    """``x / |x|``: 1 or -1, null for zero or null."""
    x = col(c)
    return F.when(x > 0, F.lit(1.0)).when(x < 0, F.lit(-1.0))
