"""Date-partitioned Parquet stores (features, results, quarantine, centroids).

A store is a folder ``root/date=YYYY-MM-DD/`` per batch. Replacing one batch
is a static overwrite of that one folder: an empty input leaves the batch
empty (a dynamic partition overwrite would keep the old rows), and no other
date is touched. Writing many batches at once uses a dynamic partition
overwrite, which replaces exactly the dates present in the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_PARTITION = "date"


def batch_path(root: str, date) -> str:
    return f"{root.rstrip('/')}/{DATE_PARTITION}={date}"


def replace_batch(df: DataFrame, root: str, date) -> str:
    """Replace batch ``date`` of the store at ``root`` with ``df``; returns its folder.

    A ``date`` or ``batch_date`` column is dropped first: the folder carries it.
    """
    path = batch_path(root, date)
    body = df.drop(DATE_PARTITION, "batch_date")
    body.write.mode("overwrite").parquet(path)
    return path


def write_batches(
    df: DataFrame, root: str, date_col: str = "batch_date", dates: DataFrame | None = None, part: int | None = None,
) -> set:
    """Write every batch of ``df`` under ``root/date=…``, replacing only those dates; returns the dates written.

    With ``part`` they lie one level deeper, in ``root/date=…/part=…``, and only
    that part of each date is replaced.

    ``dates`` holds the dates that the run covers in its first column. One of
    them without rows in ``df`` is emptied, so a rerun leaves no old rows.
    """
    out = df.withColumnRenamed(date_col, DATE_PARTITION) if date_col != DATE_PARTITION else df
    # The dates written are noted during the write, so nothing is computed twice to find them.
    seen, levels = Observation(), [DATE_PARTITION]
    if part is not None:
        out, levels = out.withColumn("part", F.lit(part)), [DATE_PARTITION, "part"]
    (
        out.observe(seen, F.collect_set(DATE_PARTITION).alias("dates")).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*levels)
        .parquet(root)
    )
    written = set(seen.get.get("dates", []))
    if dates is not None:
        for row in dates.select(F.col(dates.columns[0]).alias("covered")).where("covered is not null").distinct().collect():
            if row["covered"] not in written:
                empty = df.sparkSession.createDataFrame([], df.drop(date_col).schema)
                empty.write.mode("overwrite").parquet(batch_path(root, row["covered"]) + ("" if part is None else f"/part={part}"))
    return written


def rows_per_date(date: Column, dates: int) -> Column:
    """How many rows each date has, as an aggregate that can be observed during a write: an array of ``item`` and ``count``.

    Its counts are estimates only when there are more values than it may track; here
    it may track ``dates`` dates and null, so up to that many are counted exactly.
    """
    most = F.lit(dates + 1)
    return F.call_function("approx_top_k", date, most, most)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a folder was written to its end: its writer left the success marker."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def read_store(spark: SparkSession, root: str, schema: T.StructType, date_as: str = "batch_date") -> DataFrame:
    """Read a store with an explicit schema; the folder date becomes ``date_as``.

    Raises when the store does not exist.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(DATE_PARTITION, T.DateType())])
    df = spark.read.schema(full).parquet(root)
    if date_as != DATE_PARTITION:
        df = df.withColumnRenamed(DATE_PARTITION, date_as)
    return df.select(date_as, *schema.fieldNames())


def read_batch(spark: SparkSession, root: str, date, schema: T.StructType) -> DataFrame:
    """One batch of a store, without the date column."""
    return spark.read.schema(schema).parquet(batch_path(root, date))


def file_count(spark: SparkSession, path: str) -> int:
    """Number of non-empty data files under ``path`` (hidden and marker files excluded)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path").where(~F.regexp_extract("path", r"[^/]*$", 0).rlike(r"^[._]")).count()
