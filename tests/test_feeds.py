"""How work on prices is divided into tasks."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from factorlens import schemas
from factorlens.operators import cross_section as xs
from factorlens.operators.asof import asof_fill
from factorlens.operators.timeseries import daily_price_factors
from factorlens.operators.universe import without
from factorlens.sources import feeds


def test_tasks_by_symbol_follow_the_delivered_rows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(feeds, "TASK_ROWS", 10)
    given = {
        "symbol": F.concat(F.lit("S"), F.col("id") % 60),
        "date": F.date_add(F.lit("2024-01-01"), (F.col("id") / 60).cast("int")),
        "delivery_id": F.lit(1),
        "retrieved_at": F.lit("2024-02-01 00:00:00"),
        "adj_close": F.col("id") + 1.0,
    }
    rows = spark.range(300).select(
        *[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.PRICE_HISTORY.fields]
    )
    rows.write.parquet(feeds.table_path(scratch_dir, "price_history"))
    f = feeds.Feeds(spark, scratch_dir)
    assert f.prices().count() == 300
    assert f.prices().rdd.getNumPartitions() == 30
    sales = spark.createDataFrame([("S1", 5.0)], "symbol string, sales double").withColumn("date", F.lit("2024-01-02").cast("date"))
    filled = asof_fill(f.clean_prices(), [f.by_symbol(sales)])
    assert filled.rdd.getNumPartitions() == 30
    assert filled.where("sales = 5").count() == 4


def test_scores_stay_in_place_to_meet_figures_of_their_cross_section(spark):
    """Larger tables than those of a test are not broadcast unless that is asked for."""
    values = spark.createDataFrame(
        [("A", None, 1.0), ("B", None, 3.0), ("C", "x", 5.0)], "symbol string, sector string, value double"
    ).withColumns({"date": F.lit("2024-01-01").cast("date"), "group": F.lit("g"), "factor": F.lit("f")})
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, -1)
    try:
        scored = xs.zscore(values)
        assert "SortMergeJoin" not in scored._jdf.queryExecution().executedPlan().toString()
        found = {row.symbol: row.z_score and round(row.z_score, 4) for row in scored.collect()}
    finally:
        spark.conf.set(key, before)
    assert found == {"A": -0.7071, "B": 0.7071, "C": None}


def test_rows_of_a_delivery_are_reduced_without_sorting_them(spark):
    prices = spark.createDataFrame([], schemas.PRICE_HISTORY)
    plan = feeds.latest_price_deliveries(prices)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"HashAggregate\(keys=\[symbol#\d+, delivery_id#\d+L\], functions=\[partial_max\(retrieved_at", plan)


def test_daily_prices_stay_in_place_to_meet_the_index_and_the_quarantine(spark):
    prices = spark.range(3).selectExpr("string(id) symbol", "date'2020-01-01' date", "1.0D adj_close").repartition(5, "symbol")
    index = spark.range(3).selectExpr("date_add(date'2020-01-01', int(id)) date", "1.0D adj_close")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = daily_price_factors(without(prices, spark.range(1).selectExpr("string(id) symbol")), index)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "hashpartitioning(date" not in plan
    assert {r.symbol for r in found.collect()} == {"1", "2"}
