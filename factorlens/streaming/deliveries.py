"""Structured Streaming consumers of landed price deliveries and member snapshots.

Every micro-batch is written to its own ``batch=<id>`` folder; a retried batch overwrites its
own folder, so a restart from the checkpoint neither loses nor double counts rows.  Readers
fold the folders with the ``max`` that reduced each batch, which is associative, so the result
does not depend on arrival order or batch sizes.

* deliveries: each batch is reduced to every symbol's latest delivery in it, and the reader
  reduces the folders in the same way, so dates that only an older delivery had are dropped,
  exactly as in the batch job.  The stream holds no state, however many symbols and days there are;

The other streams keep, in Spark's checkpointed state store, the best row per key seen so far (a
``max`` over a struct led by the version stamp), and emit only keys whose best row changed:

* month ends: per ``(symbol, month)``, the last clean row of the newest delivery seen in
  that month; the reader keeps months of the symbol's latest delivery, so a restated
  delivery revises every month and months it lacks disappear;
* members: newest ``(name, sector, sub_sector)`` per symbol by ``retrieved_date``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from .. import schemas
from ..functions import month_label
from ..sources.feeds import finite_doubles, latest_price_deliveries, symbol_tasks

def _batch_writer(sink: str, reduce: Callable[[DataFrame], DataFrame] | None) -> Callable[[DataFrame, int], None]:
    def write(changes: DataFrame, batch_id: int) -> None:
        (reduce(changes) if reduce else changes).write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={batch_id}")

    return write


def _run(
    rows: DataFrame, sink: str, checkpoint: str, available_now: bool, reduce: Callable[[DataFrame], DataFrame] | None = None
) -> StreamingQuery:
    writer = rows.writeStream.outputMode("update").foreachBatch(_batch_writer(sink, reduce))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _price_stream(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schemas.PRICE_HISTORY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return finite_doubles(reader.parquet(source))


def start_price_delivery_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    start: str = "1900-01-01",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Consume price files landing in ``source``; keep each symbol's latest delivery in every
    batch.  A delivery may be split among batches."""
    rows = _price_stream(spark, source, files_per_batch)
    return _run(rows, sink, checkpoint, available_now, partial(latest_price_deliveries, start=start))


def _written(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(StructType([*schemas.PRICE_HISTORY.fields, StructField("batch", LongType())])).parquet(sink)


def compact_price_delivery_sink(spark: SparkSession, sink: str, snapshot: str) -> int:
    """Fold every folder written so far into one table at ``snapshot`` (a new path), so readers
    scan the snapshot plus newer batches instead of every batch ever written.  Returns the last
    batch folded; the folders are left in place.
    """
    last = _written(spark, sink).agg(F.max("batch")).first()[0]
    rows = _written(spark, sink).where(F.col("batch") <= F.lit(last))
    folded = latest_price_deliveries(rows, tasks=symbol_tasks(rows))
    folded.withColumn("batch", F.lit(last).cast("bigint")).write.parquet(snapshot)
    return int(last)


def read_price_delivery_stream(spark: SparkSession, sink: str, snapshot: str | None = None) -> DataFrame:
    """Each symbol's latest delivery, one row per ``(symbol, date)``, from the folders of
    :func:`start_price_delivery_stream` (and a compacted ``snapshot``)."""
    rows = _written(spark, sink)
    if snapshot is not None:
        folded = _written(spark, snapshot)
        # a filter on the batch prunes whole folders
        rows = folded.unionByName(rows.where(F.col("batch") > F.lit(folded.agg(F.max("batch")).first()[0])))
    latest = latest_price_deliveries(rows.drop("batch"), tasks=symbol_tasks(rows))
    return latest.select(
        "symbol", "date", "open", "high", "low", "close", "adj_close", "volume", "delivery_id", "retrieved_at"
    )


def start_month_end_close_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    start: str = "1900-01-01",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Consume price files landing in ``source``; keep, per symbol and month, the best row
    by ``(retrieved_at, delivery_id, has a price, date)``: the last clean row of the newest
    delivery that has any row in that month.  State is one row per symbol and month,
    however many deliveries arrive."""
    rows = _price_stream(spark, source, files_per_batch).where(F.col("date") >= F.lit(start).cast("date"))
    best = F.max(
        F.struct("retrieved_at", "delivery_id", F.col("adj_close").isNotNull().alias("clean"), "date", "adj_close")
    ).alias("best")
    return _run(rows.groupBy("symbol", month_label("date").alias("month")).agg(best), sink, checkpoint, available_now)


def read_month_end_close_stream(spark: SparkSession, sink: str) -> DataFrame:
    """Month-end closes of each symbol's latest delivery, labelled with the first day of
    the next month, from the change folders of :func:`start_month_end_close_stream`.

    A month whose best row belongs to an older delivery is one the latest delivery lacks,
    so it is dropped, as is a month where the latest delivery has no price."""
    changes = spark.read.schema(
        "symbol string, month date, best struct<retrieved_at:timestamp,delivery_id:bigint,"
        "clean:boolean,date:date,adj_close:double>"
    ).parquet(sink)
    rows = changes.groupBy("symbol", "month").agg(F.max("best").alias("best"))
    key = F.struct("best.retrieved_at", "best.delivery_id")
    latest = rows.groupBy("symbol").agg(F.max(key).alias("_latest"))
    kept = rows.join(latest, "symbol").where((key == F.col("_latest")) & F.col("best.clean"))
    return kept.select("symbol", F.col("month").alias("date"), F.col("best.adj_close").alias("adj_close"))


def start_member_snapshot_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Consume member snapshot files landing in ``source``; keep each symbol's newest
    company fields."""
    reader = spark.readStream.schema(schemas.MEMBERS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(source)
    best = F.max(F.struct("retrieved_date", "name", "sector", "sub_sector")).alias("best")
    return _run(rows.groupBy("symbol").agg(best), sink, checkpoint, available_now)


def read_member_snapshot_stream(spark: SparkSession, sink: str) -> DataFrame:
    """Newest name, sector and sub-sector per symbol from the change folders of
    :func:`start_member_snapshot_stream`."""
    changes = spark.read.schema(
        "symbol string, best struct<retrieved_date:timestamp,name:string,sector:string,sub_sector:string>"
    ).parquet(sink)
    rows = changes.groupBy("symbol").agg(F.max("best").alias("best"))
    return rows.select("symbol", "best.name", "best.sector", "best.sub_sector")
