"""The landing area: flat batch folders of raw lines, and the file listing.

Landing copies every line of a date's files, unchanged, into one flat
folder per date, replacing what was there; broken and blank lines are
kept, so the folder holds exactly what arrived. Lines are written and read
with ``\\n`` as the only separator, so a stray carriage return inside a line
is not taken for a line break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loganomaly.session import open_writers
from loganomaly.sources.store import batch_path

#: Most lines of one compressed file.
LINES_PER_FILE = 1_000_000


def land_lines(lines: DataFrame, root: str, date, line_col: str = "line") -> str:
    """Overwrite ``root/date=D`` with the lines as text files; returns the folder."""
    path = batch_path(root, date)
    lines.select(F.col(line_col).alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)
    return path


def land_files(spark: SparkSession, source: str, root: str, date) -> str:
    """Copy every line of the files matched by ``source`` (a folder or glob, for
    example the class folders of one date) into the flat folder ``root/date=D``.

    Raises when nothing matches ``source``.
    """
    lines = spark.read.option("lineSep", "\n").text(source).select(F.col("value").alias("line"))
    return land_lines(lines, root, date)


def date_folder(path: Column) -> Column:
    """The date of the ``date=yyyy-MM-dd`` folder that a file lies in, at any depth; null without one."""
    return F.regexp_extract(path, r"/date=(\d{4}-\d{2}-\d{2})/", 1).try_cast("date")


def dated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Every line (``value``) of all files in ``date=…`` folders below ``source``, with its ``date``; raises when ``source`` is missing."""
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(source)
    return text.select("value", date_folder(F.col("_metadata.file_path")).alias("date")).where("date is not null")


def land_area(spark: SparkSession, source: str, root: str) -> dict:
    """Copy all lines of every ``date=…`` folder below ``source`` into one flat folder a date below ``root``.

    Class folders and other folders within a date are taken together. The copy
    is compressed with gzip, since it repeats all that already lies in ``source``. Returns
    the number of files of each date, empty ones aside; files outside such folders are left
    alone. Raises when ``source`` is missing.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    files = dict(listing.select(date_folder(F.col("path")).alias("date")).where("date is not null").groupBy("date").count().collect())
    # Compressed files are read whole by one task each, so their length is bounded.
    with open_writers(spark):
        (
            dated_lines(spark, source).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("lineSep", "\n")
            .option("compression", "gzip").option("maxRecordsPerFile", LINES_PER_FILE).partitionBy("date").text(root)
        )
    return files


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """A landed folder read back as text, one row per line (``line``)."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def file_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def is_data_file(path: Column, size_bytes: Column) -> Column:
    """A usable records file: ends in ``.json`` or ``.jsonl``, is not hidden, is not empty."""
    name = file_name(path)
    return (
        (name.endswith(".json") | name.endswith(".jsonl"))
        & ~name.startswith(".")
        & (size_bytes > 0)
    )


def listing_counts(listing: DataFrame) -> DataFrame:
    """Per landing date: files named like JSON, usable data files and their bytes."""
    name = file_name(F.col("path"))
    data = is_data_file(F.col("path"), F.col("size_bytes"))
    return listing.groupBy("batch_date").agg(
        F.count_if(name.contains(".json")).cast("bigint").alias("listed_json"),
        F.count_if(data).cast("bigint").alias("data_files"),
        F.coalesce(F.sum(F.when(data, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
    )


def file_audit(listing: DataFrame, records: DataFrame, lines: DataFrame) -> DataFrame:
    """Every listed file with the rows read from it.

    Positions are counted per (file, line) with map-side partial counts, so
    repeated lines collapse before the shuffle; the per-file counts are
    partial again, so one very large file does not load one task; the join
    with the listing moves per-file counts only.
    """
    positions = records.select("file_id", "line_no").unionByName(lines.select("file_id", "line_no"))
    per_line = positions.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_line.groupBy("file_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count("line_no").cast("bigint").alias("distinct_lines"),
    )
    joined = listing.join(per_file, "file_id", "left")
    return joined.select(
        "file_id", "batch_date", "path", "size_bytes",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("distinct_lines", F.lit(0)).cast("bigint").alias("distinct_lines"),
        is_data_file(F.col("path"), F.col("size_bytes")).alias("is_data"),
    )
