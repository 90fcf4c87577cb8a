"""Session settings, the shared work folder, and lineage cuts.

Jobs keep materialised intermediate tables (centroids, stores, stream state
and outputs) in the cluster's shared folder named by ``spark.checkpoint.dir``.
The setting is read from the session; only a local-mode session without it
gets a fresh temporary folder, so tests need no cluster storage.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

UTC = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so wall times stay as written."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


@contextmanager
def open_writers(spark: SparkSession, most: int = 500) -> Iterator[None]:
    """Text written to folders by column values goes straight to its files, up to ``most`` of them open in a task.

    Otherwise Spark first sorts all rows of a task by folder in memory. Only for
    text formats: an open Parquet file holds its rows in memory itself.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "")
    return str(master).startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context). A local session without one gets a new temporary folder;
    a cluster session without one raises, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
        )
    local = tempfile.mkdtemp(prefix="loganomaly-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/loganomaly-work/{name}-{uuid.uuid4().hex[:12]}"


def materialize_counted(df: DataFrame, name: str = "table") -> tuple[DataFrame, int]:
    """Write ``df`` once as a Parquet table in the shared folder; read it back.

    This cuts the lineage (a lost executor never forces the plan above to be
    recomputed) in a single job, and the row count is observed during the
    write itself, so no second pass is needed to learn it.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.parquet(path)
    n = int(obs.get.get("n", 0))
    return spark.read.schema(df.schema).parquet(path), n


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as a table in the shared folder and read it back."""
    return materialize_counted(df, name)[0]


def materialize_spread(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once for iterative re-reading, spread over at least all cores.

    Iterative algorithms read the same table many times; when its plan has
    fewer partitions than the cluster has cores, it is repartitioned before
    the single write, so every later pass runs on all cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return materialize(df, name)
