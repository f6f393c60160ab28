"""Refresh jobs: keep the stored member history, quarantine list and factor panel current.

A refresh rebuilds whole symbols: each rebuilt symbol's complete history is recomputed
from its latest delivery and feeds, and its stored panel rows are replaced as a unit,
which also absorbs late and restated data.  All rebuilt symbols are computed in one
distributed plan; a symbol that fails a check is listed in the quarantine with its
reason and skipped, so one bad symbol never stops the batch.

Stored layout under ``root``: ``members`` (history, partitioned by run day), ``quarantine``
(partitioned by run day), ``panel`` (in buckets of symbols), ``cleaned`` (feeds after the
cleaning rules, so that a refresh of few symbols cleans only feeds that changed) and
``reports/<name>``.  Every write is idempotent, so rerunning a stopped job ends with the same
stored tables.  Intermediate tables are removed at the end of each job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..operators import reports as rp
from ..operators import universe as uv
from ..sources import store
from ..sources.feeds import Feeds
from . import panel as pn
from .scoring import score


def members_path(root: str) -> str:
    return f"{root.rstrip('/')}/members"


def panel_path(root: str) -> str:
    return f"{root.rstrip('/')}/panel"


def quarantine_path(root: str) -> str:
    return f"{root.rstrip('/')}/quarantine"


def report_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/reports/{name}"


def record_members(fresh: DataFrame | None, root: str, now: dt.datetime) -> None:
    """Stamp a freshly read member list with the run and append it to the history."""
    if fresh is not None:
        cols = [c for c in schemas.MEMBERS.fieldNames() if c not in ("retrieved_sys_date", "retrieved_date")]
        store.append_snapshot(uv.stamp_snapshot(fresh.select(*cols), now), members_path(root))


def _feeds_with_history(feeds: Feeds, root: str) -> Feeds:
    """The run's feeds with cleaned ones stored under ``root``, reading members from the
    stored history when one exists."""
    spark = feeds.spark
    path = members_path(root)
    known = not store.is_empty(store.read_stored(spark, path, schemas.MEMBERS))
    paths = {**feeds.paths, "members": path} if known else feeds.paths
    return Feeds(spark, feeds.root, paths, feeds.start, feeds.fmt, f"{root.rstrip('/')}/cleaned")


def rebuild(feeds: Feeds, root: str, now: dt.datetime, symbols: DataFrame) -> None:
    """Quarantine check, rebuild of the listed symbols and replacement of their rows."""
    q = store.cut_lineage(pn.quarantine(feeds), "quarantine")
    store.write_quarantine(q, quarantine_path(root), now)
    todo = uv.without(symbols, q)
    store.replace_symbols(pn.panel_for(feeds, now, todo, excluded=q), panel_path(root))


def universe_refresh(feeds: Feeds, root: str, now: dt.datetime, fresh_members: DataFrame | None = None) -> DataFrame:
    """Record the member list, rebuild every current member at once and replace their
    stored rows.  Returns the stored panel after the run."""
    record_members(fresh_members, root, now)
    f = _feeds_with_history(feeds, root)
    with store.job_scope(feeds.spark):
        rebuild(f, root, now, uv.current_members(f.members()))
    return store.read_panel(feeds.spark, panel_path(root))


def stale_members(members: DataFrame, panel: DataFrame, today: dt.date, days: int = 5) -> DataFrame:
    """Current members with no stored panel row refreshed from ``today - days`` to ``today``."""
    lo = F.lit(today - dt.timedelta(days=days)).cast("date")
    recent = panel.where(F.col("retrieved_sys_date").between(lo, F.lit(today).cast("date")))
    return uv.current_members(members).join(recent.select("symbol").distinct(), "symbol", "left_anti")


def stale_member_refresh(
    feeds: Feeds,
    root: str,
    today: dt.date,
    now: dt.datetime,
    fresh_members: DataFrame | None = None,
    days: int = 5,
) -> DataFrame:
    """Rebuild and replace stored rows only of members not refreshed in the last
    ``days + 1`` days.  Returns the stored panel after the run."""
    record_members(fresh_members, root, now)
    f = _feeds_with_history(feeds, root)
    stored = store.read_panel(feeds.spark, panel_path(root))
    with store.job_scope(feeds.spark):
        stale = store.cut_lineage(stale_members(f.members(), stored, today, days), "stale-members")
        rebuild(f, root, now, stale)
    return store.read_panel(feeds.spark, panel_path(root))


def choose_trial_symbols(eligible: DataFrame, seed: int, n: int = 3) -> list[str]:
    """``n`` distinct symbols, chosen by a seeded hash order of the eligible list: the same
    seed and list give the same symbols.  Only the ``n`` chosen symbols leave the
    cluster."""
    order = F.xxhash64(F.col("symbol"), F.lit(int(seed)))
    rows = eligible.select("symbol").distinct().orderBy(order, "symbol").limit(n).collect()
    return [r.symbol for r in rows]


def trial_refresh(feeds: Feeds, root: str, now: dt.datetime, seed: int, n: int = 3) -> DataFrame:
    """Rebuild ``n`` randomly chosen current, unquarantined members and replace their
    stored rows; returns their new rows."""
    spark = feeds.spark
    f = _feeds_with_history(feeds, root)
    with store.job_scope(spark):
        q = store.cut_lineage(pn.quarantine(f), "quarantine")
        chosen = choose_trial_symbols(uv.without(uv.current_members(f.members()), q), seed, n)
        symbols = spark.createDataFrame([(s,) for s in chosen], "symbol string")
        store.replace_symbols(pn.panel_for(f, now, symbols, excluded=q), panel_path(root))
    return store.read_panel(spark, panel_path(root)).where(F.col("symbol").isin(chosen))


def daily_dashboard_run(
    feeds: Feeds,
    root: str,
    today: dt.date,
    now: dt.datetime,
    from_date: dt.date,
    fresh_members: DataFrame | None = None,
) -> DataFrame:
    """The scheduled daily run: refresh stale members, score every stored symbol, then
    write the IC report, the quintile spread report, the investment list, the alpha and
    benchmark curves and the data age banner under ``reports/``.

    Returns one row per written report with its path and row count.
    """
    panel = stale_member_refresh(feeds, root, today, now, fresh_members)
    f = _feeds_with_history(feeds, root)
    with store.job_scope(feeds.spark):
        scores = store.cut_lineage(score(panel, f.members()).scores, "scores")
        quintiled = store.cut_lineage(rp.score_quintiles(scores), "quintiles")
        outputs = {
            "factor_ic_report": rp.factor_ic_report(scores),
            "quintile_spread_report": rp.quintile_spread_report(quintiled),
            "invest_list": rp.invest_list(scores),
            "alpha_quintile_curves": rp.alpha_quintile_curves(scores, from_date),
            "benchmark_curve": rp.benchmark_curve(f.market(), from_date),
            "data_age_report": uv.data_age(f.raw("price_history"), now),
        }
        summary = None
        spark = feeds.spark
        for name, df in outputs.items():
            path = report_path(root, name)
            df.write.mode("overwrite").parquet(path)
            part = spark.read.parquet(path).groupBy().count().select(
                F.lit(name).alias("report"), F.lit(path).alias("path"), F.col("count").cast("long").alias("rows")
            )
            summary = part if summary is None else summary.unionByName(part)
    return summary
