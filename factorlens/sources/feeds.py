"""Readers of the landed feeds and their cleaning rules.

Every feed is read with its declared schema.  Cleaning is the same for all
fundamental feeds:

* NaN and infinities become null;
* exact repeats (equal key and numeric values) count once, so rows that differ only in
  text or date columns (currency spelling, a later filing date) collapse;
* a symbol with two rows for one key that differ in a numeric value is left out of
  that feed, and :func:`factorlens.operators.universe.symbol_quarantine` lists it.

Prices arrive as repeated full-history deliveries; only each symbol's latest delivery
is used.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import finite
from .store import kept_table, table_state


#: Delivered price rows for each task of work by symbol.  Its sorts and windows then stay within
#: one memory page each, however many symbols there are.
TASK_ROWS = 150_000

#: Tasks of work by symbol on daily rows for each such task on month-end rows, which are far fewer.
DAILY_TASKS = 4


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``root``: a ``<name>.<format>`` file or folder."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """A landed table read with its declared schema: Parquet, CSV (with a header) or JSON
    lines.  Text formats get their dates and times from ISO text."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)


def read_optional(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Like :func:`read_table`, but an absent table reads as an empty one."""
    try:
        return read_table(spark, path, schema, fmt)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def finite_doubles(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities by null in every double column."""
    doubles = set(schemas.double_columns(df.schema))
    return df.select(*[finite(c).alias(c) if c in doubles else F.col(c) for c in df.columns])


def flag_conflicts(df: DataFrame, key: tuple[str, str], values: list[str]) -> DataFrame:
    """Distinct ``key + values`` rows with a ``_conflict`` flag on every row of a symbol
    that has two rows for one key.

    Exact copies are removed first by a distinct whose partial aggregation collapses them
    map-side, so a symbol that owns most of a feed's copies cannot overload one task; only
    the distinct rows, one per key and symbol for clean data, are then gathered by symbol
    for the flag.
    """
    sym, order = key
    rows = finite_doubles(df.select(sym, order, *values)).distinct()
    same_key = F.col(order) == F.lag(order).over(Window.partitionBy(sym).orderBy(order))
    return rows.withColumn(
        "_conflict",
        F.coalesce(F.max(same_key).over(Window.partitionBy(sym)), F.lit(False)),
    )


def clean_feed(df: DataFrame, key: tuple[str, str], values: list[str]) -> DataFrame:
    flagged = flag_conflicts(df, key, values)
    return flagged.where(~F.col("_conflict")).drop("_conflict")


def symbol_tasks(prices: DataFrame) -> int:
    """Into how many tasks work by symbol on stored ``prices`` is divided.  Sizes of shuffled bytes
    say little here, as prices compress well, so it follows the number of rows, which Parquet files
    state without being read.  With fewer tasks than other shuffles have, Spark would divide the
    prices again in every join."""
    return max(int(prices.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-prices.count() // TASK_ROWS))


def latest_price_deliveries(
    prices: DataFrame, start: str | dt.date = "1900-01-01", tasks: int | None = None
) -> DataFrame:
    """Each symbol's latest delivery (greatest ``retrieved_at``, then ``delivery_id``),
    one row per ``(symbol, date)``, non-finite doubles as null, dates before ``start``
    dropped.  Older deliveries contribute nothing, not even dates the latest lacks.

    Each delivery's many rows are first reduced to one by a hash table, where the greatest pair
    per symbol alone would sort them all.  The latest ones are a small row per symbol and are broadcast, so older
    deliveries are dropped where they are read and never shuffled.  The result is divided by symbol into
    ``tasks`` partitions, or as many as the session's shuffles have.
    """
    deliveries = prices.groupBy("symbol", "delivery_id").agg(F.max("retrieved_at").alias("retrieved_at"))
    latest = deliveries.groupBy("symbol").agg(
        F.max(F.struct("retrieved_at", "delivery_id")).getField("delivery_id").alias("delivery_id")
    )
    rows = prices.join(F.broadcast(latest), ["symbol", "delivery_id"], "left_semi").where(
        F.col("date") >= F.lit(start).cast("date")
    )
    cols = [f.name for f in schemas.PRICE_HISTORY.fields]
    # Rows of one delivery that share a date are copies, so one of them is kept.
    rows = finite_doubles(rows.select(*cols))
    divided = rows.repartition("symbol") if tasks is None else rows.repartition(tasks, "symbol")
    return divided.dropDuplicates(["symbol", "date"])


def newest_collection(index_levels: DataFrame) -> DataFrame:
    """Rows of the newest index collection, one per date, without ``collected_date``."""
    newest = index_levels.agg(F.max("collected_date").alias("collected_date"))
    rows = index_levels.join(F.broadcast(newest), "collected_date", "left_semi")
    cols = ["date", "open", "high", "low", "close", "adj_close", "volume"]
    return finite_doubles(rows.select(*cols)).dropDuplicates(["date"])


def employment_feed(filings: DataFrame) -> DataFrame:
    """Head counts per symbol dated by filing date; an empty feed gives an empty table."""
    clean = clean_feed(filings, ("symbol", "filing_date"), ["cik", "employee_count"])
    return clean.select("symbol", F.col("filing_date").alias("date"), "employee_count")


class Feeds:
    """The landed tables of one run, read once and cleaned on demand.

    ``root`` holds one ``<name>.<fmt>`` per landed table (Parquet, CSV or JSON lines);
    ``paths`` overrides single tables with stored Parquet tables.  Every accessor returns
    the same DataFrame object on each call, so one job plan refers to a single scan of
    each table.

    With ``cleaned``, a folder, cleaned feeds are stored there under the state of the landed
    table that they come from, and read from there until that table changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        paths: Mapping[str, str] | None = None,
        start: str = "1900-01-01",
        fmt: str = "parquet",
        cleaned: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.paths = dict(paths or {})
        self.start = start
        self.fmt = fmt
        self.cleaned = cleaned
        self._memo: dict[str, DataFrame] = {}
        self._tasks: int | None = None

    def path(self, name: str) -> str:
        return self.paths.get(name) or table_path(self.root, name, self.fmt)

    def format(self, name: str) -> str:
        return "parquet" if name in self.paths else self.fmt

    def _cached(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def _cleaned(self, name: str, build: Callable[[], DataFrame], label: str = "") -> DataFrame:
        """A cleaned feed, from the store of cleaned feeds if there is one."""
        if self.cleaned is None:
            return build()
        state = table_state(self.spark, self.path(name))
        return kept_table(self.spark, f"{self.cleaned.rstrip('/')}/{name}{label}-{state}", build)

    def raw(self, name: str) -> DataFrame:
        schema = schemas.FEEDS[name]
        reader = read_optional if name == "employee_filings" else read_table
        return self._cached("raw:" + name, lambda: reader(self.spark, self.path(name), schema, self.format(name)))

    def tasks(self) -> int:
        """The :func:`symbol_tasks` of the delivered prices."""
        if self._tasks is None:
            self._tasks = symbol_tasks(self.raw("price_history"))
        return self._tasks

    def by_symbol(self, df: DataFrame) -> DataFrame:
        """``df`` divided like the prices, so that both meet without moving the prices."""
        return df.repartition(self.tasks(), "symbol")

    def months_by_symbol(self, df: DataFrame) -> DataFrame:
        """``df``, month-end rows or what is to meet them, divided into fewer parts than the
        prices.  Work on them then has tasks of its own, whose memory doesn't add to that of the
        work on daily rows."""
        return df.repartition(-(-self.tasks() // DAILY_TASKS), "symbol")

    def prices(self) -> DataFrame:
        """Each symbol's latest delivery: :func:`latest_price_deliveries`."""

        def build() -> DataFrame:
            found = self._cleaned(
                "price_history",
                lambda: latest_price_deliveries(self.raw("price_history"), self.start, self.tasks()),
                f"-from-{self.start}",
            )
            return found if self.cleaned is None else self.by_symbol(found)

        return self._cached("prices", build)

    def clean_prices(self) -> DataFrame:
        """Latest-delivery rows with a price; the daily rows every factor is computed on."""
        return self._cached(
            "clean_prices",
            lambda: self.prices().where(F.col("adj_close").isNotNull()).select("symbol", "date", "adj_close"),
        )

    def market(self) -> DataFrame:
        """The newest collection of the stored index."""
        return self._cached("market", lambda: newest_collection(self.raw("index_levels")))

    def flagged(self, name: str) -> DataFrame:
        """A fundamental feed after the cleaning rules, with the conflict flag kept."""
        key = schemas.FEED_KEYS[name]
        values = [c for c in schemas.numeric_columns(schemas.FEEDS[name]) if c not in key]
        return self._cached(
            "flagged:" + name, lambda: self._cleaned(name, lambda: flag_conflicts(self.raw(name), key, values))
        )

    def fundamentals(self, name: str) -> DataFrame:
        """A fundamental feed after the cleaning rules: one row per key, numeric columns only."""
        return self._cached(
            "clean:" + name, lambda: self.flagged(name).where(~F.col("_conflict")).drop("_conflict")
        )

    def employment(self) -> DataFrame:
        return self._cached(
            "employment",
            lambda: self.fundamentals("employee_filings").select(
                "symbol", F.col("filing_date").alias("date"), "employee_count"
            ),
        )

    def members(self) -> DataFrame:
        return self.raw("members")
