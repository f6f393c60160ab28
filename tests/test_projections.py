"""Projections and filters on small hand-made frames."""

from __future__ import annotations

import datetime as dt

from factorlens import catalog
from factorlens.operators import projections as pj


def test_pad_and_project(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1), "A", 1.0, 2.0)],
                               "date date, symbol string, adj_close double, profitability_roe double")
    out = pj.factor_projection(df)
    assert out.columns == ["date", "symbol", "adj_close", *catalog.FACTOR_COLUMNS]
    row = out.first()
    assert row.profitability_roe == 2.0 and row.market_up_down_beta is None


def test_filters_and_ordering(spark):
    rows = [("a", dt.date(2020, 1, d), v) for d, v in ((1, -3.0), (2, None), (3, 1.0), (4, 2.0))]
    df = spark.createDataFrame(rows, "k string, date date, x double")
    assert pj.drop_missing(df, ["x"]).count() == 3
    assert pj.date_range_filter(df, "2020-01-02", dt.date(2020, 1, 3)).count() == 2
    assert [r.x for r in pj.rank_by_magnitude(df, "x", "date").collect()] == [-3.0, 2.0, 1.0, None]
    assert pj.distinct_rows(df, ["k"]).count() == 1


def test_coerce_dates(spark):
    df = spark.createDataFrame([("2020-01-31", 86400.5)], "date string, retrieved_date double")
    row = pj.coerce_dates(df).first()
    assert row.date == dt.date(2020, 1, 31)
    assert row.retrieved_date.replace(tzinfo=None) == dt.datetime(1970, 1, 2, 0, 0, 0, 500000)


def test_join_meta_keeps_every_sector_version(spark):
    from factorlens.operators.universe import join_meta

    # Made-up member history: one symbol changes sector between two days.
    members = spark.createDataFrame(
        [(dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 9), "AAA", "Acme", 1, "Tech", "x", 0.1, 5),
         (dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 9), "AAA", "Acme", 1, "Energy", "x", 0.1, 5)],
        "retrieved_sys_date date, retrieved_date timestamp, symbol string, name string, cik long, "
        "sector string, sub_sector string, weight double, shares_held long",
    )
    scores = spark.createDataFrame([("AAA", 1.5)], "symbol string, z_score double")
    out = join_meta(members, scores).orderBy("sector").collect()
    assert [(r.company, r.sector, r.z_score) for r in out] == [("Acme", "Energy", 1.5), ("Acme", "Tech", 1.5)]
