"""Streaming sources: arriving log lines, parsed and typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loganomaly.operators.features import preprocess
from loganomaly.schemas import LOG_LINES_SCHEMA
from loganomaly.sources.jsonl import parse_json_lines


def log_line_stream(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of log-line rows (``file_id, line_no, batch_date, arrival_time, line``)
    from Parquet files arriving in the folder ``path``, oldest files first.

    ``glob`` restricts the files read (for a folder holding other tables).
    """
    reader = spark.readStream.schema(LOG_LINES_SCHEMA).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def parsed_records(lines: DataFrame) -> DataFrame:
    """Raw records of non-blank lines, with position, landing date and arrival time."""
    return parse_json_lines(lines, keep=("file_id", "line_no", "batch_date", "arrival_time"))


def valid_features(lines: DataFrame) -> DataFrame:
    """Feature rows of valid records, with ``batch_date`` and ``arrival_time`` first."""
    records = parsed_records(lines).where(~F.col("broken"))
    return preprocess(records, keep=["batch_date", "arrival_time"])
