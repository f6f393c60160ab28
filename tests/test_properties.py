"""Results do not depend on row order, file layout or partitioning of the landed tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from factorlens import schemas
from factorlens.plans import jobs
from factorlens.sources.feeds import table_path

from .compare import assert_same_rows
from .conftest import data_dir


def shuffled_copy(spark, src: str, dst: str) -> None:
    """Every landed table rewritten in random row order across several files."""
    for name in schemas.FEEDS:
        df = spark.read.parquet(table_path(src, name))
        df.orderBy(F.rand(7)).repartition(5).write.parquet(table_path(dst, name))


def test_scores_independent_of_layout(spark, scratch_dir):
    src = data_dir("sf0.001")
    dst = os.path.join(scratch_dir, "landed")
    shuffled_copy(spark, src, dst)
    for job in (jobs.complete_scores, jobs.delivery_restatements, jobs.symbol_quarantine, jobs.factor_pair_correlations):
        assert_same_rows(job(spark, dst).toPandas(), job(spark, src).toPandas(), rtol=1e-9, atol=1e-12)
    panel_a = jobs.stored_panel(spark, dst).drop("retrieved_date", "retrieved_sys_date").toPandas()
    panel_b = jobs.stored_panel(spark, src).drop("retrieved_date", "retrieved_sys_date").toPandas()
    assert_same_rows(panel_a, panel_b, rtol=1e-9, atol=1e-12)
