"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package relies on. Adaptive execution re-plans
# joins and partition counts from runtime sizes and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (de-duplication, windowed counts) lives in RocksDB, off
    # the JVM heap, so large state does not pressure executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    The checkpoint folder named by the cluster (``spark.checkpoint.dir``)
    is kept; ``checkpoint_dir`` is used only when the session has none, as
    in a local test run. It must be a folder every executor can reach.
    """
    builder = SparkSession.builder.master(master).appName("stationcast")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    named = spark.conf.get("spark.checkpoint.dir", None)
    _context_checkpoint_dir(spark, set_to=named or checkpoint_dir)
    return spark


def _context_checkpoint_dir(spark: SparkSession, set_to: str | None = None) -> str | None:
    """The SparkContext's checkpoint folder (set it first when ``set_to`` is
    given and none is set); None on sessions without a local context, such
    as Spark Connect, where the server owns the folder."""
    try:
        context = spark.sparkContext
    except Exception:
        return None
    if set_to and not context.getCheckpointDir():
        context.setCheckpointDir(set_to)
    return context.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep intermediate tables write below it.
    It is read from the session and never invented here, because a folder
    local to one machine would not survive the loss of that machine.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        _context_checkpoint_dir(spark, set_to=named)
        return named.rstrip("/")
    current = _context_checkpoint_dir(spark)
    if not current:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return current.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/stationcast/{name}-{uuid.uuid4().hex[:12]}"


# Tasks that list the folders of a table together.
LISTING_TASKS = 256


@contextmanager
def folders_listed_together(spark: SparkSession) -> Iterator[None]:
    """Readers made within list many folders in each task. A table with folders
    for each station has so many that Spark's task for each (up to 10,000 at a
    time) takes far longer to start than to run. A limit set in the session stays."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, str(LISTING_TASKS))
    try:
        yield
    finally:
        spark.conf.unset(name)


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back, for rows that a job
    reads several times: they are computed once and survive a lost executor."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
