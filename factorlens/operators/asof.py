"""Backward as-of alignment of fundamental feeds onto daily price rows.

Every daily row takes, column by column, the latest non-null value of each feed column
dated on or before it, with no age limit.  Different columns may therefore come from
different quarters, and a restated null does not hide an older known value.

Instead of one as-of join per feed, the feed rows are stacked under the price rows of the
same symbol and every column is carried forward with ``last(..., ignorenulls=True)`` over
one window ordered by ``(date, is_price_row)``.  Feed rows dated on a trading day sort
before that day's price row, so they count as known on that day.  The whole alignment is
one shuffle by symbol and one sort, however many feeds are stacked, and the work per task
is bounded by one symbol's history.

A value may become known after the date that it belongs to, as a quarter's figures do.  Its
row is then dated by when it is known, and names the other date in ``BELONGS_TO``.  A row
takes the value of the latest date that it belongs to among those known, so figures filed
late don't replace those of a newer quarter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import running, series

_PRICE_ROW = "_is_price_row"

#: The optional column of feed rows with the date that their values belong to.
BELONGS_TO = "belongs_to"


def stack_feeds(daily: DataFrame, feeds: Sequence[DataFrame]) -> DataFrame:
    """Price rows and feed rows of each symbol in one frame, flagged by ``_is_price_row``.

    Every frame must hold ``symbol`` and ``date``; other columns are matched by name and
    padded with nulls where a frame lacks them.
    """
    out = daily.withColumn(_PRICE_ROW, F.lit(True))
    for feed in feeds:
        out = out.unionByName(feed.withColumn(_PRICE_ROW, F.lit(False)), allowMissingColumns=True)
    return out


def asof_fill(daily: DataFrame, feeds: Sequence[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """Daily rows with every feed column filled by its latest non-null value dated on or
    before the row.

    ``columns`` lists the columns to fill (default: every feed column other than the
    key).  Columns of ``daily`` that are not listed keep their own values.  The result
    has one row per daily row, in the daily frame's columns followed by the filled ones.
    """
    if columns is None:
        seen: list[str] = []
        for feed in feeds:
            seen += [c for c in feed.columns if c not in ("symbol", "date", BELONGS_TO) and c not in seen]
        columns = seen
    daily_cols = [c for c in daily.columns if c not in columns]
    spec = running(series(order=("date", _PRICE_ROW)))
    stacked = stack_feeds(daily, feeds)
    if BELONGS_TO in stacked.columns:
        of = F.coalesce(BELONGS_TO, "date").alias("of")
        filled = [
            F.max(F.when(F.col(c).isNotNull(), F.struct(of, F.col(c).alias("value")))).over(spec)["value"].alias(c)
            for c in columns
        ]
    else:
        filled = [F.last(c, ignorenulls=True).over(spec).alias(c) for c in columns]
    filled = stacked.select(*daily_cols, _PRICE_ROW, *filled)
    return filled.where(F.col(_PRICE_ROW)).drop(_PRICE_ROW)


def carry_forward(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each listed column by its latest non-null value on or before the row,
    within the symbol's rows in date order."""
    spec = running(series())
    fills = {c: F.last(c, ignorenulls=True).over(spec) for c in columns}
    return df.withColumns(fills)
