"""Readers for the project's tables, stored as Parquet in one folder.

``tables_dir`` holds ``access_logs.parquet``, ``log_lines.parquet``,
``landed_files.parquet`` and ``detector_settings.parquet``. Each reader names
its columns explicitly, so Catalyst prunes every other column at the scan.
A missing table raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCESS_LOGS = "access_logs"
LOG_LINES = "log_lines"
LANDED_FILES = "landed_files"
DETECTOR_SETTINGS = "detector_settings"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw request records as landed: position, batch date and text fields."""
    return read_table(spark, tables_dir, ACCESS_LOGS).select(
        "file_id", "line_no", "batch_date", "timestamp", "ip", "method", "url",
        "status", "response_time", "label",
    )


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw JSON Lines text of the edge feed with arrival times."""
    return read_table(spark, tables_dir, LOG_LINES).select(
        "file_id", "line_no", "batch_date", "arrival_time", "line"
    )


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing of the landing area."""
    return read_table(spark, tables_dir, LANDED_FILES).select(
        "file_id", "batch_date", "path", "folder", "size_bytes", "modified_at"
    )


def detector_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored detector parameter sets."""
    return read_table(spark, tables_dir, DETECTOR_SETTINGS).select(
        "setting_id", "name", "threshold", "top_k", "latency_scale", "hour_scale",
        "error_weight", "method_scale", "error_floor",
    )
