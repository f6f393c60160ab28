"""Event studies: how stocks move against the market after an announcement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import growth, series
from .timeseries import with_market

HORIZONS = (1, 5, 20, 60)


def latest_announcements(reports: DataFrame) -> DataFrame:
    """One row per symbol and announcement day: the one updated last; no update is oldest."""
    values = [name for name in reports.columns if name not in ("symbol", "date", "updated_from_date")]
    newest = F.max(F.struct("updated_from_date", *values)).alias("newest")
    return reports.groupBy("symbol", "date").agg(newest).select("symbol", "date", "newest.*")


def surprises(reports: DataFrame, clean: DataFrame, market: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Every announcement with known and estimated earnings: its ``surprise``, which is their
    difference over the price before, and ``abnormal_<h>``, the stock's return from that price
    to ``h`` daily rows later less the index's between the same dates.

    The price before is that of the last daily row before the announcement, or of its own day
    if it came after the market closed (``amc``).  Announcements without a positive one are left
    out.  Each symbol's announcements are stacked among its daily rows and take what the last
    daily row before them carries: one shuffle, no join on ranges of dates.
    """
    day = series()
    prices = with_market(clean, market)
    for h in horizons:
        later = [growth(F.lead(name, h).over(day), name) for name in ("adj_close", "market_close")]
        prices = prices.withColumn(f"abnormal_{h}", later[0] - later[1])
    carried = ["adj_close", *(f"abnormal_{h}" for h in horizons)]
    rows = prices.select("symbol", "date", F.lit(1).alias("place"), F.struct(*carried).alias("base"))
    events = latest_announcements(reports).where("eps is not null and eps_estimated is not null")
    # an announcement stands before its own day's row, or after it
    place = F.when(F.col("time") == "amc", 2).otherwise(0)
    stacked = rows.unionByName(
        events.select("symbol", "date", place.alias("place"), (F.col("eps") - F.col("eps_estimated")).alias("difference")),
        allowMissingColumns=True,
    )
    before = F.last("base", ignorenulls=True).over(series(order=("date", "place")))
    return (
        stacked.withColumn("base", before)
        .where("difference is not null and base.adj_close > 0")
        .select("symbol", "date", (F.col("difference") / F.col("base.adj_close")).alias("surprise"), "base.*")
        .drop("adj_close")
    )


def surprise_drift(events: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Mean abnormal return, with its t statistic, for every quintile of surprise and horizon.

    Quintiles are formed within each calendar quarter of announcements, which holds a few of
    every company at most.
    """
    quarter = Window.partitionBy(F.trunc("date", "quarter")).orderBy(F.round("surprise", 9), "symbol", "date")
    horizon = F.explode(F.array(*(F.struct(F.lit(h).cast("long").alias("horizon"), F.col(f"abnormal_{h}").alias("abnormal")) for h in horizons)))
    mean, deviation, count = F.avg("abnormal"), F.stddev_samp("abnormal"), F.count("abnormal")
    return (
        events.withColumn("quintile", F.ntile(5).over(quarter).cast("long"))
        .select("quintile", horizon.alias("at"))
        .select("quintile", "at.*")
        .groupBy("quintile", "horizon")
        .agg(
            count.alias("events"),
            mean.alias("mean_abnormal"),
            F.when(deviation > 0, mean / (deviation / F.sqrt(count))).alias("t_stat"),
        )
    )
