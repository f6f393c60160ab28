"""As-of alignment, stored tables, refresh idempotence and streaming restarts."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from factorlens import schemas
from factorlens.operators.asof import asof_fill
from factorlens.plans import jobs, refresh
from factorlens.sources import feeds, store
from factorlens.sources.feeds import Feeds, table_path
from factorlens.streaming import deliveries as streams

from .compare import assert_same_rows
from .conftest import data_dir

UTC = dt.timezone.utc


def test_asof_fill_column_by_column(spark):
    thu, sat, mon = dt.date(2024, 1, 4), dt.date(2024, 1, 6), dt.date(2024, 1, 8)
    daily = spark.createDataFrame([("X", thu, 10.0), ("X", mon, 11.0)], "symbol string, date date, adj_close double")
    feed = spark.createDataFrame([("X", thu, 1.0, 2.0), ("X", sat, 3.0, None)], "symbol string, date date, a double, b double")
    out = {r.date: (r.a, r.b) for r in asof_fill(daily, [feed]).collect()}
    assert out == {thu: (1.0, 2.0), mon: (3.0, 2.0)}


def panel_row(spark, symbol, month, value, when):
    row = {c: None for c in schemas.PANEL_COLUMNS}
    row.update(retrieved_sys_date=when.date(), retrieved_date=when, date=month, symbol=symbol, adj_close=value)
    return spark.createDataFrame([tuple(row[c] for c in schemas.PANEL_COLUMNS)], schemas.PANEL)


def test_replace_symbols_replaces_whole_symbols(spark, scratch_dir):
    path = os.path.join(scratch_dir, "panel")
    t0, t1 = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 2, 1, tzinfo=UTC)
    a1 = panel_row(spark, "A", dt.date(2023, 11, 1), 1.0, t0)
    a2 = panel_row(spark, "A", dt.date(2023, 12, 1), 2.0, t0)
    b1 = panel_row(spark, "B", dt.date(2023, 12, 1), 3.0, t0)
    store.replace_symbols(a1.unionByName(a2).unionByName(b1), path)
    new_a = panel_row(spark, "A", dt.date(2024, 1, 1), 9.0, t1)
    store.replace_symbols(new_a, path)
    first = store.read_panel(spark, path).toPandas()
    assert sorted(zip(first.symbol, first.adj_close)) == [("A", 9.0), ("B", 3.0)]
    store.replace_symbols(new_a, path)
    assert not store.replace_symbols(new_a.limit(0), path)
    assert_same_rows(store.read_panel(spark, path).toPandas(), first)


def test_snapshot_append_is_idempotent(spark, scratch_dir):
    path = os.path.join(scratch_dir, "members")
    now = dt.datetime(2024, 3, 1, 12, tzinfo=UTC)
    # A made-up member row with blanks, an accent and a null sector.
    fresh = spark.createDataFrame(
        [("AAA", " Café Inc ", 1, None, "x", 0.5, 10)],
        "symbol string, name string, cik long, sector string, sub_sector string, weight double, shares_held long",
    )
    refresh.record_members(fresh, scratch_dir, now)
    refresh.record_members(fresh, scratch_dir, now)
    refresh.record_members(fresh.limit(0), scratch_dir, now + dt.timedelta(days=1))
    got = store.read_stored(spark, path, schemas.MEMBERS).collect()
    assert len(got) == 1 and got[0].name == " Café Inc " and got[0].retrieved_sys_date == dt.date(2024, 3, 1)


def test_market_cache_reloads_only_when_stale(spark, scratch_dir):
    path = os.path.join(scratch_dir, "index")
    src = spark.read.parquet(table_path(data_dir("sf0.001"), "index_levels"))
    calls = []

    def fetch():
        calls.append(1)
        return src.where(F.col("collected_date") == dt.date(2027, 1, 8)).drop("collected_date")

    first = store.market_index_cache(spark, path, dt.date(2027, 1, 9), fetch)
    assert calls and "collected_date" not in first.columns and first.count() > 0
    store.market_index_cache(spark, path, dt.date(2027, 1, 9), fetch)
    assert len(calls) == 1
    with pytest.raises(RuntimeError):
        store.market_index_cache(spark, path, dt.date(2027, 1, 10))


def test_universe_refresh_rerun_gives_same_table(spark, scratch_dir):
    sf = data_dir("sf0.001")
    f = Feeds(spark, sf)
    now = dt.datetime(2027, 1, 8, 12, tzinfo=UTC)
    first = refresh.universe_refresh(f, scratch_dir, now).toPandas()
    second = refresh.universe_refresh(Feeds(spark, sf), scratch_dir, now).toPandas()
    assert_same_rows(second, first)
    quarantined = set(jobs.symbol_quarantine(spark, sf).toPandas().symbol)
    assert not quarantined & set(first.symbol)


def test_trial_refresh_is_seeded(spark):
    sf = data_dir("sf0.001")
    a = set(jobs.trial_refresh(spark, sf, seed=3).toPandas().symbol)
    b = set(jobs.trial_refresh(spark, sf, seed=3).toPandas().symbol)
    assert a == b and 1 <= len(a) <= 3


def land(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))
    return [os.path.join(folder, name, n) for n in os.listdir(os.path.join(folder, name)) if n.endswith(".parquet")]


def test_price_stream_survives_restart_and_late_older_delivery(spark, scratch_dir):
    # Made-up deliveries: delivery 2 restates and drops a date; delivery 1 lands last.
    t1, t2 = dt.datetime(2024, 1, 2, tzinfo=UTC), dt.datetime(2024, 1, 3, tzinfo=UTC)
    d = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(3)]

    def rows(delivery, when, values):
        return [("X", day, None, None, None, None, v, None, delivery, when) for day, v in zip(d, values)]

    new = spark.createDataFrame(rows(2, t2, [1.0, float("nan")]), schemas.PRICE_HISTORY)
    old = spark.createDataFrame(rows(1, t1, [5.0, 6.0, 7.0]), schemas.PRICE_HISTORY)
    staging, landing = os.path.join(scratch_dir, "staging"), os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    snapshot = os.path.join(scratch_dir, "snapshot")
    for name, df in (("a", new), ("b", old)):
        for path in land(df, staging, name):
            os.link(path, os.path.join(landing, f"{name}-{os.path.basename(path)}"))
        streams.start_price_delivery_stream(spark, landing, sink, ckpt, files_per_batch=1).awaitTermination()
        if name == "a":
            assert streams.compact_price_delivery_sink(spark, sink, snapshot) == 0
    expected = [(d[0], 1.0, 2), (d[1], None, 2)]
    out = streams.read_price_delivery_stream(spark, sink).orderBy("date").collect()
    assert [(r.date, r.adj_close, r.delivery_id) for r in out] == expected
    compacted = streams.read_price_delivery_stream(spark, sink, snapshot).orderBy("date").collect()
    assert [(r.date, r.adj_close, r.delivery_id) for r in compacted] == expected



def test_text_formats_read_with_declared_schema(spark, scratch_dir):
    from factorlens.operators.projections import coerce_dates

    src = Feeds(spark, data_dir("sf0.001"))
    for fmt in ("csv", "json"):
        root = os.path.join(scratch_dir, fmt)
        src.raw("key_metrics").write.format(fmt).option("header", True).save(table_path(root, "key_metrics", fmt))
        back = coerce_dates(Feeds(spark, root, fmt=fmt).raw("key_metrics"))
        assert back.schema == schemas.KEY_METRICS
        assert_same_rows(back.toPandas(), src.raw("key_metrics").toPandas())


def test_month_end_stream_follows_latest_delivery(spark, scratch_dir):
    # Made-up deliveries: the newer one lacks February and has no price at the end of January.
    t1, t2 = dt.datetime(2024, 3, 2, tzinfo=UTC), dt.datetime(2024, 3, 3, tzinfo=UTC)

    def rows(delivery, when, values):
        return [("X", day, None, None, None, None, v, None, delivery, when) for day, v in values]

    old = spark.createDataFrame(
        rows(1, t1, [(dt.date(2024, 1, 30), 1.0), (dt.date(2024, 1, 31), 2.0), (dt.date(2024, 2, 28), 3.0)]),
        schemas.PRICE_HISTORY,
    )
    new = spark.createDataFrame(rows(2, t2, [(dt.date(2024, 1, 30), 5.0), (dt.date(2024, 1, 31), None)]),
                                schemas.PRICE_HISTORY)
    staging, landing = os.path.join(scratch_dir, "staging"), os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    for name, df in (("a", old), ("b", new)):
        for path in land(df, staging, name):
            os.link(path, os.path.join(landing, f"{name}-{os.path.basename(path)}"))
        streams.start_month_end_close_stream(spark, landing, sink, ckpt, files_per_batch=1).awaitTermination()
    out = [(r.date, r.adj_close) for r in streams.read_month_end_close_stream(spark, sink).collect()]
    assert out == [(dt.date(2024, 2, 1), 5.0)]


def test_replace_symbols_keeps_symbols_exactly(spark, scratch_dir):
    path = os.path.join(scratch_dir, "panel")
    when = dt.datetime(2024, 1, 1, tzinfo=UTC)
    # Made-up symbols with a class suffix, blanks, lower case and path characters.
    odd = ["BRK.B", " abc ", "abc", "A/B", "x=y", "ÄÖ", "100"]
    rows = None
    for i, sym in enumerate(odd):
        part = panel_row(spark, sym, dt.date(2023, 12, 1), float(i), when)
        rows = part if rows is None else rows.unionByName(part)
    store.replace_symbols(rows, path)
    store.replace_symbols(panel_row(spark, "abc", dt.date(2023, 12, 1), 99.0, when), path)
    got = {r.symbol: r.adj_close for r in store.read_panel(spark, path).collect()}
    assert got == {**{s: float(i) for i, s in enumerate(odd)}, "abc": 99.0}


def test_daily_run_writes_every_report(spark):
    summary = {r.report: r.rows for r in jobs.daily_dashboard_run(spark, data_dir("sf0.01")).collect()}
    assert set(summary) == {"factor_ic_report", "quintile_spread_report", "invest_list", "alpha_quintile_curves",
                            "benchmark_curve", "data_age_report"}
    assert summary["factor_ic_report"] == 44 and summary["data_age_report"] > 0


def test_stale_refresh_rerun_changes_nothing(spark, scratch_dir):
    from factorlens.operators.universe import stamp_snapshot

    sf = data_dir("sf0.001")
    today, now = dt.date(2027, 1, 8), dt.datetime(2027, 1, 8, 12, tzinfo=UTC)
    old = dt.datetime(2026, 12, 1, 9, tzinfo=UTC)
    # A stored panel last refreshed a month ago, so every member is stale.
    store.replace_symbols(stamp_snapshot(jobs.stored_panel(spark, sf), old), refresh.panel_path(scratch_dir))
    first = refresh.stale_member_refresh(Feeds(spark, sf), scratch_dir, today, now).toPandas()
    again = refresh.stale_member_refresh(Feeds(spark, sf), scratch_dir, today, now).toPandas()
    assert_same_rows(again, first)
    members = set(jobs.latest_universe(spark, sf).toPandas().symbol)
    refreshed = set(first[first.retrieved_sys_date == today].symbol)
    assert refreshed and refreshed <= members


def test_older_deliveries_are_dropped_before_any_shuffle_of_prices(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for tables too large to be broadcast
    try:
        prices = Feeds(spark, data_dir("sf0.001")).raw("price_history")
        plan = feeds.latest_price_deliveries(prices)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_tasks_of_the_price_stream_reader_follow_the_rows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(feeds, "TASK_ROWS", 100)
    sink = os.path.join(scratch_dir, "sink")
    prices = Feeds(spark, data_dir("sf0.001")).raw("price_history")
    feeds.latest_price_deliveries(prices).limit(3000).write.parquet(f"{sink}/batch=0")
    assert streams.read_price_delivery_stream(spark, sink).rdd.getNumPartitions() == 30


def test_shared_folder_is_the_sessions_setting(spark):
    folder = store.shared_folder(spark)
    assert spark.conf.get("spark.checkpoint.dir") in folder
    assert store.scratch_path(spark, "x").startswith(folder.rstrip("/") + "/x-")
    assert store.cut_lineage(spark.range(3), "probe").count() == 3


def test_new_deliveries_are_seen_in_the_same_session(spark, scratch_dir):
    source = data_dir("sf0.001")
    for name in os.listdir(source):
        if name.endswith(".parquet"):
            os.symlink(os.path.join(source, name), os.path.join(scratch_dir, name))
    before = jobs.latest_price_deliveries(spark, scratch_dir).select("symbol").distinct().count()
    symbols = [r.symbol for r in jobs.latest_price_deliveries(spark, scratch_dir).select("symbol").distinct().limit(2).collect()]
    fewer = spark.read.parquet(os.path.join(source, "price_history.parquet")).where(F.col("symbol").isin(symbols))
    os.unlink(os.path.join(scratch_dir, "price_history.parquet"))
    fewer.write.parquet(os.path.join(scratch_dir, "price_history.parquet"))
    assert before > 2 == jobs.latest_price_deliveries(spark, scratch_dir).select("symbol").distinct().count()
    assert jobs.stored_panel(spark, scratch_dir).select("symbol").distinct().count() <= 2


def test_stopped_panel_write_leaves_the_old_table(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "panel")
    when = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [panel_row(spark, f"S{i}", dt.date(2023, 12, 1), float(i), when) for i in range(3)]
    store.replace_symbols(rows[0].unionByName(rows[1]).unionByName(rows[2]), path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(store, "_write_manifest", stop)
        store.replace_symbols(panel_row(spark, "S1", dt.date(2024, 1, 1), 9.0, when), path)
    assert {r.symbol: r.adj_close for r in store.read_panel(spark, path).collect()} == {"S0": 0.0, "S1": 1.0, "S2": 2.0}
    before = store.read_panel(spark, path)
    assert len(store.superseded_folders(spark, path)) == 1
    store.replace_symbols(panel_row(spark, "S1", dt.date(2024, 1, 1), 9.0, when), path)
    assert {r.symbol: r.adj_close for r in store.read_panel(spark, path).collect()} == {"S0": 0.0, "S1": 9.0, "S2": 2.0}
    assert {r.adj_close for r in before.collect()} == {0.0, 1.0, 2.0}


def test_second_writer_of_a_panel_fails(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "panel")
    row = panel_row(spark, "A", dt.date(2023, 12, 1), 1.0, dt.datetime(2024, 1, 1, tzinfo=UTC))
    seen = store._read_manifest(spark, path)
    store.replace_symbols(row, path)
    monkeypatch.setattr(store, "_read_manifest", lambda *_: seen)
    with pytest.raises(RuntimeError, match="another job"):
        store.replace_symbols(row, path)


def test_job_scope_removes_its_tables_only(spark):
    kept = store.cut_lineage(spark.range(2), "kept")
    with pytest.raises(ValueError), store.job_scope(spark):
        with store.job_scope(spark):
            inner = store.cut_lineage(spark.range(3), "inner")
        outer = store.cut_lineage(spark.range(4), "outer")
        assert outer.count() == 4
        raise ValueError
    folders = [frame.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0] for frame in (kept, inner, outer)]
    assert [os.path.exists(folder) for folder in folders] == [True, False, False]


def test_only_changed_feeds_are_cleaned_again(spark, scratch_dir, monkeypatch):
    from factorlens.sources import feeds as reader

    source, root = data_dir("sf0.001"), os.path.join(scratch_dir, "landed")
    os.makedirs(root)
    for name in ("ratios", "key_metrics"):
        spark.read.parquet(table_path(source, name)).write.parquet(table_path(root, name))
    cleaned, clean, flag = [], os.path.join(scratch_dir, "cleaned"), reader.flag_conflicts
    monkeypatch.setattr(reader, "flag_conflicts", lambda df, key, values: cleaned.append(values) or flag(df, key, values))

    def read():
        feeds = Feeds(spark, root, cleaned=clean)
        return [feeds.fundamentals(name).toPandas() for name in ("ratios", "key_metrics")]

    first, again = read(), read()
    assert len(cleaned) == 2
    for a, b in zip(first, again):
        assert_same_rows(a, b)
    spark.read.parquet(table_path(source, "ratios")).limit(3).write.mode("append").parquet(table_path(root, "ratios"))
    read()
    assert len(cleaned) == 3 and "quick_ratio" in cleaned[2]


def test_a_stored_stage_leaves_no_shuffle_files(spark):
    def shuffled():
        folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
        return {name for folder in folders for _, _, names in os.walk(folder) for name in names if name.startswith("shuffle_")}

    before = shuffled()
    stored = store.cut_lineage(spark.range(1000).repartition(4, "id"), "probe")
    for _ in range(50):  # files are removed in the background
        if left := shuffled() - before:
            time.sleep(0.2)
    assert not left
    assert stored.count() == 1000
