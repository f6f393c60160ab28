"""Stored tables: the member history, the factor panel, the quarantine list and the
market index copy, plus the shared folder used to cut long lineages.

Writes are whole-partition operations, so a retried or repeated job ends with the same
stored tables:

* the member history is appended one run at a time, partitioned by run day, and a run
  whose stamp is already stored is not appended again;
* the panel is kept in buckets of symbols.  A write rewrites the buckets of the incoming
  symbols in a new folder and then puts a new manifest in place, which names the folder of
  every bucket.  Readers follow the newest manifest, so they see a write as a whole or not at
  all, and of two writers at once the later one fails.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import schemas

_CHECKPOINT_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


_local_folders: dict[object, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder: the one given to ``setCheckpointDir``, or else
    named by ``spark.checkpoint.dir``.

    A local session without either gets one fresh local folder.  On a cluster executors
    would each write to their own disk there, so a missing setting is an error.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get(_CHECKPOINT_CONF, None)
    if root:
        return root
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(f"set {_CHECKPOINT_CONF} to a folder that all executors share")
    key = context.applicationId
    if key not in _local_folders:
        _local_folders[key] = tempfile.mkdtemp(prefix="factorlens-")
    return _local_folders[key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one job's stored tables."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


#: Folders that :func:`cut_lineage` wrote since the current :func:`job_scope` began.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def job_scope(spark: SparkSession) -> Iterator[None]:
    """A job whose intermediate tables are removed at its end, also when it fails.

    Only what :func:`cut_lineage` wrote within the scope is removed, so a job's result must
    not read from there: a refresh returns its stored table.  Scopes may be nested.
    """
    made: list[str] = []
    outer = _made.set(made)
    try:
        yield
    finally:
        _made.reset(outer)
        for path in made:
            files, found = _file_system(spark, path)
            files.delete(found, True)


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the shared checkpoint folder
    and return a frame reading it.

    The table survives the loss of executors, unlike cached or local copies, and every
    consumer reads it (column-pruned) instead of recomputing its whole plan.  Unlike an
    RDD checkpoint, which computes its input once to count and again to save, the write
    computes it once.  What it shuffled is removed at its end, so the shuffles of a long chain
    of tables don't add up on the executors' disks.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    if (made := _made.get()) is not None:
        made.append(path)
    before = spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, before)
    return spark.read.parquet(path)


def is_empty(df: DataFrame) -> bool:
    return df.isEmpty()


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table in its declared column order; an absent table reads as empty."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _file_system(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists.  Storage errors are raised: a table that cannot be read is
    not an empty one."""
    files, found = _file_system(spark, path)
    return bool(files.exists(found))


def folder_state(spark: SparkSession, path: str) -> tuple:
    """The names, sizes and change times of the tables in a folder, which differ once any
    of them has changed."""
    files, found = _file_system(spark, path)
    return tuple(
        sorted(
            (table.getPath().getName(), table.getModificationTime(), files.getContentSummary(table.getPath()).getLength())
            for table in files.listStatus(found)
        )
    )


def table_state(spark: SparkSession, path: str) -> str:
    """A short text that differs once a landed table has changed; an absent one has its own."""
    if not _exists(spark, path):
        return "absent"
    files, found = _file_system(spark, path)
    content = files.getContentSummary(found)
    state = (files.getFileStatus(found).getModificationTime(), content.getLength(), content.getFileCount())
    return hashlib.sha256(repr(state).encode()).hexdigest()[:16]


def kept_table(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table stored at ``path``, which is built and written if there is none.

    It is written under another name and renamed once complete, so a stopped write leaves
    nothing at ``path``; if another run was faster, its table stays.
    """
    if not _exists(spark, path):
        writing = f"{path}-{uuid.uuid4().hex[:12]}"
        build().write.parquet(writing)
        files, found = _file_system(spark, path)
        if _exists(spark, path) or not files.rename(_file_system(spark, writing)[1], found):
            files.delete(_file_system(spark, writing)[1], True)
    return spark.read.parquet(path)


def append_snapshot(df: DataFrame, path: str) -> bool:
    """Append a stamped member snapshot to the history at ``path``, partitioned by
    ``retrieved_sys_date``.

    Nothing is written for an empty snapshot, or when a run with the same stamp is already
    stored, so rerunning a stopped job does not append it twice.  Returns whether rows
    were written.
    """
    spark = df.sparkSession
    if is_empty(df):
        return False
    stamps = df.select("retrieved_date").distinct()
    stored = read_stored(spark, path, schemas.MEMBERS)
    if not is_empty(stored.join(stamps, "retrieved_date", "left_semi")):
        return False
    df.select(*schemas.MEMBERS.fieldNames()).write.mode("append").partitionBy("retrieved_sys_date").parquet(path)
    return True


#: Buckets of symbols in a newly stored panel.
PANEL_BUCKETS = 64


def _manifests(spark: SparkSession, path: str) -> list[str]:
    """The manifests of the panel at ``path``, oldest first."""
    folder = f"{path.rstrip('/')}/manifests"
    if not _exists(spark, folder):
        return []
    files, found = _file_system(spark, folder)
    names = [status.getPath().getName() for status in files.listStatus(found)]
    return sorted(f"{folder}/{name}" for name in names if name.endswith(".json"))


def _read_manifest(spark: SparkSession, path: str) -> dict:
    """Which folder holds each bucket, and into how many buckets symbols are divided."""
    manifests = _manifests(spark, path)
    if not manifests:
        return {"version": 0, "buckets": PANEL_BUCKETS, "folders": {}}
    files, found = _file_system(spark, manifests[-1])
    stream = files.open(found)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _write_manifest(spark: SparkSession, path: str, manifest: dict) -> None:
    """Put a new manifest in place at once; an error if another writer took its number."""
    final = f"{path.rstrip('/')}/manifests/{manifest['version']:012d}.json"
    files, draft = _file_system(spark, f"{final}-{uuid.uuid4().hex[:12]}")
    stream = files.create(draft)
    stream.write(bytearray(json.dumps(manifest).encode()))
    stream.close()
    if _exists(spark, final) or not files.rename(draft, _file_system(spark, final)[1]):
        files.delete(draft, False)
        raise RuntimeError(f"another job has written to {path} meanwhile; run this one again")


def replace_symbols(df: DataFrame, path: str) -> None:
    """Replace all stored panel rows of each incoming symbol with the incoming rows.

    Months that the new rows lack go too, and every other symbol keeps its rows.  Writing the
    same rows again gives the same table; an empty input leaves the table as it is.

    Only the buckets of incoming symbols are read and written again.  What was stored before
    stays where it is: see :func:`superseded_folders`.
    """
    spark = df.sparkSession
    manifest = _read_manifest(spark, path)
    bucket = F.pmod(F.xxhash64("symbol"), F.lit(manifest["buckets"])).cast("int")
    with job_scope(spark):
        incoming = cut_lineage(df.select(*schemas.PANEL_COLUMNS), "incoming-panel")
        # at most one row for each bucket
        touched = {str(row.bucket) for row in incoming.select(bucket.alias("bucket")).distinct().collect()}
        if not touched:
            return
        stored = _read_buckets(spark, path, {b: f for b, f in manifest["folders"].items() if b in touched})
        kept = stored.join(incoming.select("symbol").distinct(), "symbol", "left_anti")
        folder = f"data/{manifest['version'] + 1:012d}-{uuid.uuid4().hex[:12]}"
        (
            kept.select(*schemas.PANEL_COLUMNS)
            .unionByName(incoming)
            .withColumn("bucket", bucket)
            .repartition(len(touched), "bucket")
            .sortWithinPartitions("bucket", "symbol", "date")
            .write.partitionBy("bucket")
            .parquet(f"{path.rstrip('/')}/{folder}")
        )
    folders = manifest["folders"] | {b: f"{folder}/bucket={b}" for b in touched}
    _write_manifest(spark, path, manifest | {"version": manifest["version"] + 1, "folders": folders})


def _read_buckets(spark: SparkSession, path: str, folders: dict[str, str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schemas.PANEL)
    paths = [f"{path.rstrip('/')}/{folder}" for folder in folders.values()]
    return spark.read.schema(schemas.PANEL).parquet(*paths).select(*schemas.PANEL_COLUMNS)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """The panel as of the last complete write; an absent one reads as empty."""
    return _read_buckets(spark, path, _read_manifest(spark, path)["folders"])


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of the panel that its newest manifest no longer names.

    Jobs that began before the last write may still read them; whoever looks after the
    storage can remove them once those have ended.
    """
    used = {folder.split("/")[1] for folder in _read_manifest(spark, path)["folders"].values()}
    data = f"{path.rstrip('/')}/data"
    if not _exists(spark, data):
        return []
    files, found = _file_system(spark, data)
    names = [status.getPath().getName() for status in files.listStatus(found)]
    return sorted(f"{data}/{name}" for name in names if name not in used)


def import_text_panel(spark: SparkSession, source: str, path: str, aside: str) -> None:
    """Store a panel with text dates and epoch seconds as a typed table at ``path``, all
    versions of it, and its rows with unreadable dates or times unchanged at ``aside``.

    Exact repeats count once; NaN and infinities become null.
    """
    from ..operators.projections import coerce_dates
    from .feeds import finite_doubles, read_table

    rows = read_table(spark, source, schemas.TEXT_PANEL)
    checked = coerce_dates(rows.distinct().withColumn("stored", F.struct(*rows.columns)))
    unreadable = F.greatest(*[F.col(name).isNull() for name in ("retrieved_sys_date", "retrieved_date", "date")])
    finite_doubles(checked.where(~unreadable).drop("stored")).write.parquet(path)
    checked.where(unreadable).select("stored.*").write.parquet(aside)


def write_quarantine(df: DataFrame, path: str, now: dt.datetime) -> None:
    """Store a run's quarantine list, stamped with the run and partitioned by run day;
    rerunning the same day replaces that day's list."""
    from ..operators.universe import stamp_snapshot

    (
        stamp_snapshot(df.select("symbol", "reason"), now)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("retrieved_sys_date")
        .parquet(path)
    )


def market_index_cache(
    spark: SparkSession,
    path: str,
    today: dt.date,
    fetch: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Serve the market index from its stored copy at ``path``.

    When the newest stored collection predates ``today`` (or nothing is stored),
    ``fetch()`` loads the full history again and it overwrites the store stamped
    ``collected_date = today``.  Otherwise the stored copy is read as it is.  The result
    is the newest collection, one row per date, without ``collected_date``.
    """
    from .feeds import newest_collection

    newest = None
    if _exists(spark, path):
        newest = read_stored(spark, path, schemas.INDEX_LEVELS).agg(F.max("collected_date")).first()[0]
    if newest is None or newest < today:
        if fetch is None:
            raise RuntimeError(
                f"the stored market index at {path} was collected on {newest}, before {today}; "
                "pass fetch= to reload it"
            )
        fresh = fetch().select("date", "open", "high", "low", "close", "adj_close", "volume")
        fresh.withColumn("collected_date", F.lit(today).cast("date")).write.mode("overwrite").parquet(path)
    return newest_collection(read_stored(spark, path, schemas.INDEX_LEVELS))

