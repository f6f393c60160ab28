"""Cross-sectional scoring and reports on small hand-made frames, and properties of the
scoring chain on the landed tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorlens import catalog
from factorlens.functions import age_text, clip_score, month_label, percent_text
from factorlens.operators import cross_section as xs
from factorlens.operators import reports as rp
from factorlens.plans import jobs

from .conftest import data_dir

D = dt.date(2020, 1, 1)


def test_zscore_examples(spark):
    rows = [("A", D, "S", "G", "F", 1.0), ("B", D, "S", "G", "F", 2.0), ("C", D, "S", "G", "F", 3.0),
            ("A", D, None, "G", "F", 5.0), ("B", D, None, "G", "F", 5.0)]
    df = spark.createDataFrame(rows, "symbol string, date date, sector string, group string, factor string, value double")
    out = {(r.symbol, r.sector): r.z_score for r in xs.zscore(df).collect()}
    assert out[("A", "S")] == pytest.approx(-1) and out[("B", "S")] == pytest.approx(0)
    assert out[("C", "S")] == pytest.approx(1)
    assert out[("A", None)] is None and out[("B", None)] is None


def test_quintile_examples(spark):
    rows = [(f"S{i}", D, "X", float(i)) for i in range(7)]
    rows += [(f"T{i}", D, "Y", v) for i, v in enumerate([1.0, 2.0, 3.0, None, 7.0])]
    df = spark.createDataFrame(rows, "symbol string, date date, sector string, z_score double")
    q = {r.symbol: r.quintile for r in xs.quintiles(df, ("date", "sector")).collect()}
    assert [q[f"S{i}"] for i in range(7)] == [1, 1, 2, 2, 3, 4, 5]
    assert [q[f"T{i}"] for i in range(5)] == [1, 2, 3, None, 4]


def test_correlation_masks_pairs_and_guards_constants(spark):
    x = [1.0, 2.0, 3.0, None, 7.0]
    y = [2.0, 1.0, 5.0, 9.0, None]
    rows = [("k", a, b) for a, b in zip(x, y)] + [("c", 0.0, v) for v in (1.0, 2.0, 4.0)]
    df = spark.createDataFrame(rows, "key string, z_score double, one_month_fwd double")
    out = {r.key: r.ic for r in xs.correlation(df, ("key",)).collect()}
    assert out["k"] == pytest.approx(0.720577, abs=1e-6)
    assert out["c"] is None


def test_weights_example(spark):
    rows = [("S", "G", f"F{i}", D, t) for i, t in enumerate([0.3, -0.1, None])]
    df = spark.createDataFrame(rows, "sector string, group string, factor string, date date, trailing_ic double")
    w = {r.factor: (r.weight, r.lvrb) for r in xs.ic_weights(df, ("sector", "group", "date")).collect()}
    assert w == {"F0": (pytest.approx(0.75), 1.0), "F1": (pytest.approx(0.25), -1.0)}


def test_composite_example_and_zero_without_weights(spark):
    z = spark.createDataFrame(
        [("A", D, "S", "G", f"F{i}", v) for i, v in enumerate([4.0, 2.0, 1.0])]
        + [("B", D, "T", "G", "F0", 2.0)],
        "symbol string, date date, sector string, group string, factor string, z_score double",
    )
    w = spark.createDataFrame(
        [("S", "G", "F0", D, 0.75, 1.0), ("S", "G", "F1", D, 0.25, -1.0)],
        "sector string, group string, factor string, date date, weight double, lvrb double",
    )
    out = xs.weighted_composite(z, w, ("sector", "group", "factor", "date"), ("symbol", "date", "group"))
    got = {r.symbol: r.z_score for r in out.collect()}
    assert got["A"] == pytest.approx(1.75) and got["B"] == 0.0


def test_composite_adds_up_without_sorting_the_scores(spark):
    z = spark.createDataFrame(
        [("A", D, "S", "G", "F0", 2.0, "Alpha", 0.1), ("A", D, "S", "G", "F1", 1.0, "Alpha", 0.1),
         ("B", D, None, "G", "F0", 2.0, None, None)],
        "symbol string, date date, sector string, group string, factor string, z_score double, name string, one_month_fwd double",
    )
    w = spark.createDataFrame(
        [("S", "G", "F0", D, 0.75, 1.0), ("S", "G", "F1", D, 0.25, -1.0)],
        "sector string, group string, factor string, date date, weight double, lvrb double",
    )
    out = xs.group_scores(z.withColumn("sub_sector", F.col("sector")), w)
    got = {(r.symbol, r.name, r.sector, r.sub_sector, r.one_month_fwd, r.z_score) for r in out.collect()}
    assert got == {("A", "Alpha", "S", "S", 0.1, 1.25), ("B", None, None, None, None, 0.0)}
    assert "SortAggregate" not in out._jdf.queryExecution().executedPlan().toString()


def test_cumulative_return_nulls_from_first_null(spark):
    rows = [("a", D + dt.timedelta(days=i), v) for i, v in enumerate([0.1, -0.5, None, 0.2])]
    df = spark.createDataFrame(rows, "k string, date date, one_month_fwd double")
    out = [r.cum_ret for r in rp.cumulative_return(df, ("k",)).orderBy("date").collect()]
    assert out[0] == pytest.approx(0.1) and out[1] == pytest.approx(-0.45) and out[2:] == [None, None]


def test_coverage_cutoff_example(spark):
    rows = [(D + dt.timedelta(days=31 * i), c) for i, c in enumerate([10, 12, 12, 3])]
    out = xs.coverage_cutoff(spark.createDataFrame(rows, "date date, symbols long")).orderBy("date").collect()
    assert [r.is_cutoff for r in out] == [False, False, True, False]


def test_spread_example(spark):
    rows = [("G", "F", 5, 0.02), ("G", "F", 1, -0.01)]
    df = spark.createDataFrame(rows, "group string, factor string, quintile long, one_month_fwd double")
    r = rp.quintile_spread_report(df).first()
    assert r.q5 == pytest.approx(0.268242, abs=1e-6) and r.q1 == pytest.approx(-0.113615, abs=1e-6)
    assert r.fn_f1 == pytest.approx(0.381857, abs=1e-6) and r.q3 is None


def test_scalar_expressions(spark):
    df = spark.createDataFrame([(-5.0,), (0.5,), (5.0,), (None,)], "x double")
    assert [r[0] for r in df.select(clip_score("x")).collect()] == [-3.0, 0.5, 3.0, None]
    d = spark.createDataFrame([(dt.date(2020, 1, 1),), (dt.date(2020, 1, 31),), (dt.date(2020, 12, 31),)], "d date")
    assert [r[0] for r in d.select(month_label("d")).collect()] == [
        dt.date(2020, 2, 1), dt.date(2020, 2, 1), dt.date(2021, 1, 1)]
    s = spark.createDataFrame([(93784,)], "s long")
    assert s.select(age_text("s")).first()[0] == "26 Hours 3 Minutes 4 Seconds"
    p = spark.createDataFrame([(0.1234,), (-0.01234,), (None,)], "x double")
    assert [r[0] for r in p.select(percent_text("x")).collect()] == ["12.34%", "-1.23%", None]


@pytest.fixture(scope="module")
def scored(spark):
    return jobs.scoring(spark, data_dir("sf0.01"))


def test_factor_weights_sum_to_one(scored):
    sums = scored.factor_weights.groupBy("sector", "group", "date").agg(F.sum("weight").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    gsums = scored.group_weights.groupBy("sector", "date").agg(F.sum("weight").alias("s"))
    assert gsums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_composites_are_bounded_and_never_null(scored):
    comp = scored.scores.where(F.col("group") == F.col("factor"))
    bad = comp.where(F.col("z_score").isNull() | (F.abs("z_score") > 3 + 1e-12))
    assert bad.count() == 0
    assert comp.where(F.col("group") == "alpha").count() == scored.zscores.select("symbol", "date").distinct().count()


def test_zscores_standardised_before_filter(spark):
    long = xs.factor_long_panel(jobs.stored_panel(spark, data_dir("sf0.01")))
    labelled = xs.with_labels(long).withColumn("sector", F.lit("one"))
    z = xs.zscore(labelled).groupBy(*xs.XS).agg(F.avg("z_score").alias("m"), F.stddev_samp("z_score").alias("s"),
                                                 F.count("z_score").alias("n"))
    rows = z.where(F.col("n") >= 2).collect()
    assert rows and all(abs(r.m) < 1e-9 and abs(r.s - 1) < 1e-9 for r in rows)


def test_quintile_sizes_differ_by_at_most_one(spark):
    q = jobs.score_quintiles(spark, data_dir("sf0.01")).where(F.col("quintile").isNotNull())
    sizes = q.groupBy("date", "sector", "group", "factor", "quintile").count()
    spread = sizes.groupBy("date", "sector", "group", "factor").agg((F.max("count") - F.min("count")).alias("d"))
    assert spread.where(F.col("d") > 1).count() == 0


def test_pair_correlations_match_pandas(spark, scored):
    pairs = rp.factor_pair_correlations(scored.zscores).toPandas()
    z = scored.zscores.toPandas()
    wide = z.pivot_table(index=["symbol", "date"], columns=["group", "factor"], values="z_score", aggfunc="first")
    for r in pairs.sample(25, random_state=1).itertuples():
        a, b = wide[(r.group_a, r.factor_a)], wide[(r.group_b, r.factor_b)]
        both = a.notna() & b.notna()
        assert r.n == int(both.sum())
        if r.n >= 2 and a[both].std() > 1e-12 and b[both].std() > 1e-12:
            assert r.cor == pytest.approx(float(np.corrcoef(a[both], b[both])[0, 1]), abs=1e-9)


def test_factor_coverage_counts(spark):
    panel = jobs.stored_panel(spark, data_dir("sf0.01")).toPandas()
    got = rp.factor_coverage_by_month(jobs.stored_panel(spark, data_dir("sf0.01"))).toPandas()
    one = got[got.key == "value_book_price"].set_index("date")
    for d, grp in panel.groupby("date"):
        assert one.loc[d, "symbols"] == grp.symbol.nunique()
        assert one.loc[d, "filled"] == grp.loc[grp.value_book_price.notna(), "symbol"].nunique()
    assert len(got) == panel.date.nunique() * 36


def test_approx_coverage_within_five_percent(spark):
    sf = data_dir("sf0.01")
    exact = {r.date: r.symbols for r in jobs.coverage_cutoff(spark, sf).collect()}
    approx = {r.date: r.symbols_approx for r in jobs.approx_coverage_counts(spark, sf).collect()}
    assert set(exact) == set(approx)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n


def test_approx_quintile_breaks_positions(spark):
    sf = data_dir("sf0.01")
    z = jobs.sector_zscores(spark, sf).toPandas()
    breaks = jobs.approx_quintile_breaks(spark, sf).toPandas()
    z["sector"] = z.sector.fillna("<none>")
    breaks["sector"] = breaks.sector.fillna("<none>")
    groups = {k: np.sort(g.z_score.dropna().to_numpy())
              for k, g in z.groupby(["date", "sector", "group", "factor"], dropna=False)}
    assert len(breaks) == sum(1 for v in groups.values() if len(v))
    for r in breaks.itertuples():
        values = groups[(r.date, r.sector, r.group, r.factor)]
        assert r.n == len(values)
        for q, got in ((0.2, r.p20), (0.4, r.p40), (0.6, r.p60), (0.8, r.p80)):
            target = int(np.ceil(q * r.n))
            hits = np.flatnonzero(values == got) + 1
            assert len(hits) and min(abs(hits - target)) <= max(1, 0.01 * r.n)


def test_score_autocorrelation_small(spark):
    d1, d2 = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    rows = [(s, d1, "G", "F", z) for s, z in (("A", 1.0), ("B", 2.0), ("C", 3.0))]
    rows += [(s, d2, "G", "F", z) for s, z in (("A", 2.0), ("B", 4.0), ("C", 7.0), ("D", 9.0))]
    df = spark.createDataFrame(rows, "symbol string, date date, group string, factor string, z_score double")
    out = {r.date: (r.autocorrelation, r.n) for r in rp.score_autocorrelation(df).collect()}
    assert out[d1] == (None, 0)
    assert out[d2][1] == 3
    assert out[d2][0] == pytest.approx(float(np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1]))


def test_pair_correlation_of_a_constant_factor_is_null(spark):
    labels = sorted({catalog.split_label(c) for c in catalog.FACTOR_COLUMNS})[:3]
    values = [(0.7071, i * i / 7, 3.0 - i) for i in range(7)]
    rows = [(f"S{i}", dt.date(2020, 1, 1), *label, v) for i, row in enumerate(values) for label, v in zip(labels, row)]
    zs = spark.createDataFrame(rows, "symbol string, date date, group string, factor string, z_score double")
    found = {(r.factor_a, r.factor_b): r.cor for r in rp.factor_pair_correlations(zs.repartition(4)).collect()}
    a, b, c = (label[1] for label in labels)
    assert found[a, b] is None and found[a, c] is None
    assert abs(found[b, c] - np.corrcoef([r[1] for r in values], [r[2] for r in values])[0, 1]) < 1e-12


def test_spreads_keep_labels_without_quintiles(spark):
    rows = [("Tech", "Value", "A", 1, 0.01), ("Tech", "Value", "A", 5, 0.02), ("Tech", "Value", "B", None, 0.02)]
    quintiled = spark.createDataFrame(rows, "sector string, group string, factor string, quintile int, one_month_fwd double")
    for report in (rp.quintile_spread_report, rp.sector_quintile_spreads):
        found = {row.factor: row for row in report(quintiled).collect()}
        assert found["A"].fn_f1 == pytest.approx(1.02**12 - 1.01**12) and found["A"].q3 is None
        assert [found["B"][name] for name in ("q1", "q5", "fn_f1")] == [None] * 3
