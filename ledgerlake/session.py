"""Session defaults and shared working folders.

Jobs write intermediate tables, stream checkpoints and file-table outputs under
the folder the cluster names in ``spark.checkpoint.dir``. On a cluster that must
be a shared file system (HDFS, S3, ABFS...), because executors can be lost and
any task may run on any host. Only a local master (a laptop or a unit test) may
leave it unset; then we pick a local folder ourselves. Working folders are removed
when the Python process ends, as long as its session still runs.
"""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

#: Settings a job should run with. Adaptive execution re-plans joins and
#: coalesces small shuffle partitions at run time; skew-join splitting protects
#: the joins keyed by customer, where one customer may hold a large share.
#: Streaming state lives in RocksDB (off the JVM heap, checkpointed as
#: changelogs), so large windowed and trailing-frame state does not press on
#: executor memory.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerlake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with :data:`RECOMMENDED_CONF` applied.

    ``master`` is left to ``spark-submit`` when None. The web UI is switched off:
    batch jobs are observed through the event log instead.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the context).
    If neither is set, a local master gets a fresh local folder; on a cluster that
    is an error, because the executors would not share it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


#: Most bytes in a batch of rows that a Python function gets; it holds several times that while it works on them.
BATCH_BYTES = 8 << 20


def _write(df: DataFrame, path: str) -> None:
    with session_conf(df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)):
        df.write.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet to the shared checkpoint folder and continue from there.

    Used where an expensive input feeds several branches of a plan: it is computed
    once, each branch reads only the columns it needs, and a lost executor costs no
    recomputation from the source.
    """
    path = fresh_dir(df.sparkSession, "table")
    _write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, for a table that takes much room: it is removed at the end of the block."""
    path = fresh_dir(df.sparkSession, "table")
    _write(df, path)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        _remove(df.sparkSession, path)
        _folders.remove(path)


_folders: list[str] = []


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under :func:`checkpoint_root`, removed when the process ends."""
    _folders.append(f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}")
    return _folders[-1]


@atexit.register
def _remove_folders() -> None:
    session = SparkSession.getActiveSession()
    if session and _folders:
        for folder in _folders:
            _remove(session, folder)


def _remove(session: SparkSession, folder: str) -> None:
    """Removes a folder that :func:`fresh_dir` named."""
    path = session._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(session._jsc.hadoopConfiguration()).delete(path, True)


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str, *more: tuple[str, str]) -> Iterator[None]:
    """Set SQL settings while a DataFrame is built or a query started, then restore them.

    Settings that Spark captures when it analyses an expression (duplicate-key
    handling of ``try_parse_json``) or when a streaming query starts (shuffle
    partitions, no-data batches) stay with that plan or query afterwards.
    """
    settings = [(key, value), *more]
    previous = [(k, spark.conf.get(k, None)) for k, _ in settings]
    for k, v in settings:
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, old in previous:
            if old is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, old)
