"""Index members, data freshness and the symbol quarantine.

The member history is append-only: each run stamps the whole list with one
``retrieved_date``.  Readers pick versions with aggregates rather than row-number
windows, so a symbol's newest rows are found by a partial aggregate that stays cheap
however many runs accumulate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import age_text, utc_date

MEMBER_VALUES = ("name", "cik", "sector", "sub_sector", "weight", "shares_held")


def latest_run(members: DataFrame) -> DataFrame:
    """Rows of the latest members run (greatest ``retrieved_date`` over the table).

    The newest stamp is a one-row aggregate, so the semi-join broadcasts it.
    """
    newest = members.agg(F.max("retrieved_date").alias("retrieved_date"))
    return members.join(F.broadcast(newest), "retrieved_date", "left_semi")


def current_members(members: DataFrame) -> DataFrame:
    """Distinct symbols of the latest members run."""
    return latest_run(members).select("symbol").distinct()


def latest_universe(members: DataFrame) -> DataFrame:
    """Name, sector and sub-sector of every symbol from its own newest snapshot, even
    when later runs no longer list it.  Values are kept exactly as stored.

    Rows of one run and symbol are identical, so the newest row per symbol is a
    ``max`` over ``(retrieved_date, values)``: a partial aggregate with no skew.
    """
    best = F.max(F.struct("retrieved_date", "name", "sector", "sub_sector")).alias("_m")
    return members.groupBy("symbol").agg(best).select("symbol", "_m.name", "_m.sector", "_m.sub_sector")


def daily_latest_members(members: DataFrame) -> DataFrame:
    """One member row per retrieval day and symbol: the row of that day's last run that
    lists the symbol.  Exact repeats count once."""
    best = F.max(F.struct("retrieved_date", *MEMBER_VALUES)).alias("_m")
    return members.groupBy("retrieved_sys_date", "symbol").agg(best).select(
        "retrieved_sys_date",
        "_m.retrieved_date",
        "symbol",
        *[f"_m.{c}" for c in MEMBER_VALUES],
    )


def member_sector_pairs(members: DataFrame) -> DataFrame:
    """Distinct ``(symbol, company, sector)`` across the daily member versions; the
    member name is exposed as ``company``.  A null sector is a value of its own."""
    daily = daily_latest_members(members)
    return daily.select("symbol", F.col("name").alias("company"), "sector").distinct()


def member_periods(members: DataFrame) -> DataFrame:
    """From when to when each symbol was listed under which company, sector and sub-sector.

    A period is a longest stretch of consecutive runs that list the symbol with the same
    values; nulls equal each other.  It ends with the first run after it, or not yet
    (``valid_to`` null).  ``reason`` tells how it began: with the first run (``start``), after a
    run that doesn't list the symbol (``joined``), or with other values (``changed``).

    Runs are few, one or so a day, so numbering them in one window is no burden.
    """
    values = ("name", "cik", "sector", "sub_sector")
    every_run = Window.partitionBy(F.lit(0)).orderBy("retrieved_date")
    runs = (
        members.select("retrieved_date")
        .distinct()
        .select("retrieved_date", F.row_number().over(every_run).alias("run"), F.lead("retrieved_date").over(every_run).alias("next"))
    )
    listed = members.select("retrieved_date", "symbol", *values).distinct().join(runs, "retrieved_date")
    history = Window.partitionBy("symbol").orderBy("run")
    before, company = F.lag("run").over(history), F.struct(*values)
    reason = (
        F.when(F.col("run") == 1, "start")
        .when(before.isNull() | (before < F.col("run") - 1), "joined")
        .when(~company.eqNullSafe(F.lag(company).over(history)), "changed")
    )
    return (
        listed.withColumn("reason", reason)
        .withColumn("period", F.count("reason").over(history))
        .groupBy("symbol", "period")
        .agg(
            *(F.min_by(name, "run").alias(name) for name in values),
            F.min("retrieved_date").alias("valid_from"),
            F.max_by("next", "run").alias("valid_to"),
            F.count("*").alias("runs"),
            F.min_by("reason", "run").alias("reason"),
        )
        .drop("period")
    )


def join_meta(members: DataFrame, df: DataFrame) -> DataFrame:
    """Company and sector pairs on the left, joined to ``df`` on the columns they share."""
    meta = member_sector_pairs(members)
    shared = [c for c in meta.columns if c in df.columns]
    if not shared:
        raise ValueError("join_meta needs a column shared with the member pairs")
    return meta.join(df, shared, "left")


def fresh_symbols(prices: DataFrame, today: dt.date, days: int = 5) -> DataFrame:
    """Symbols with a price row retrieved (UTC date) from ``today - days`` to ``today``."""
    d = utc_date("retrieved_at")
    lo = F.lit(today - dt.timedelta(days=days)).cast("date")
    hi = F.lit(today).cast("date")
    return prices.where(d.between(lo, hi)).select("symbol").distinct()


def stale_symbols(members: DataFrame, prices: DataFrame, today: dt.date, days: int = 5) -> DataFrame:
    """Current members with no price retrieval in the ``days + 1`` dates up to ``today``,
    including members never delivered at all."""
    return current_members(members).join(fresh_symbols(prices, today, days), "symbol", "left_anti")


def data_age(prices: DataFrame, now: dt.datetime) -> DataFrame:
    """Per symbol, the last retrieval time and its age at ``now`` in whole seconds and as
    ``'H Hours M Minutes S Seconds'``."""
    last = prices.groupBy("symbol").agg(F.max("retrieved_at").alias("last_retrieved"))
    micros = F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros(F.col("last_retrieved"))
    seconds = F.floor(micros / F.lit(1_000_000)).cast("long")
    return last.select("symbol", "last_retrieved", seconds.alias("age_seconds")).withColumn(
        "age_text", age_text("age_seconds")
    )


def symbol_quarantine(
    members: DataFrame,
    prices: DataFrame,
    flagged_feeds: list[DataFrame],
) -> DataFrame:
    """Symbols that must not be scored, one row per ``(symbol, reason)``.

    * ``no_prices``: a current member with no latest-delivery row that has a price;
    * ``nonpositive_price``: a latest-delivery row with ``adj_close <= 0``;
    * ``duplicate_key``: a fundamental feed holds two rows for one key that differ in a
      numeric value (``flagged_feeds`` carry the ``_conflict`` flag of the cleaning).

    ``prices`` are the latest-delivery rows.  Every check is a semi- or anti-join on
    symbol or a distinct, so the list is computed in parallel and one bad symbol never
    stops a batch.
    """
    priced = prices.where(F.col("adj_close").isNotNull()).select("symbol").distinct()
    no_prices = current_members(members).join(priced, "symbol", "left_anti")
    nonpositive = prices.where(F.col("adj_close") <= 0).select("symbol").distinct()
    out = no_prices.withColumn("reason", F.lit("no_prices")).unionByName(
        nonpositive.withColumn("reason", F.lit("nonpositive_price"))
    )
    dup: DataFrame | None = None
    for flagged in flagged_feeds:
        part = flagged.where(F.col("_conflict")).select("symbol")
        dup = part if dup is None else dup.unionByName(part)
    if dup is not None:
        # One distinct over all feeds' conflicting rows: a single small shuffle.
        out = out.unionByName(dup.distinct().withColumn("reason", F.lit("duplicate_key")))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schemas.QUARANTINE.fields])


def without(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Rows of ``df`` whose symbol is not listed in ``symbols``.  The list has a short row for
    each company at most and is broadcast, so the rows stay where they are."""
    return df.join(F.broadcast(symbols.select("symbol").distinct()), "symbol", "left_anti")


def only(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Rows of ``df`` whose symbol is listed in ``symbols``."""
    return df.join(symbols.select("symbol").distinct(), "symbol", "left_semi")


def stamp_snapshot(df: DataFrame, now: dt.datetime) -> DataFrame:
    """Prepend the run's date (UTC) and time as ``retrieved_sys_date`` and ``retrieved_date``."""
    ts: Column = F.lit(now).cast("timestamp")
    return df.select(
        utc_date(ts).alias("retrieved_sys_date"),
        ts.alias("retrieved_date"),
        *[c for c in df.columns if c not in ("retrieved_sys_date", "retrieved_date")],
    )


def latest_version(df: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """All rows of the newest ``retrieved_date`` within each group of ``keys``.

    A filter on a ``max`` over the group keeps every row of that version; picking one row
    with ``row_number`` would lose rows.
    """
    newest = F.max("retrieved_date").over(Window.partitionBy(*keys))
    return df.withColumn("_newest", newest).where(F.col("retrieved_date") == F.col("_newest")).drop("_newest")


def latest_daily_version(df: DataFrame) -> DataFrame:
    """Rows of each retrieval day's last refresh, per symbol."""
    return latest_version(df, ("retrieved_sys_date", "symbol"))

