"""Publishing stores as SQL tables.

The results store is registered as an external Parquet table. Dropping it
keeps the files; registering infers the schema from the data and fails when
the folder is missing, so a missing store never reads as zero anomalies.
A newly registered partitioned table lists no partitions until they are
recovered, so registration always recovers and refreshes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RESULTS_TABLE = "detected_anomalies"
#: Records scored against a fixed centroid, without the published batches.
LIVE_TABLE = "live_scored_records"

#: What recovering partitions reports for a table that has none.
NOT_PARTITIONED = "NOT_A_PARTITIONED_TABLE"


def nothing_written(error: AnalysisException) -> bool:
    """True when a read failed because its folder is missing or holds no data file yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def refresh_table(spark: SparkSession, name: str) -> None:
    """Reload partitions and the file list of a registered table."""
    try:
        spark.catalog.recoverPartitions(name)
    except AnalysisException as error:
        if error.getCondition() != NOT_PARTITIONED:
            raise
    spark.catalog.refreshTable(name)


def add_partitions(spark: SparkSession, name: str, partitions: list[dict]) -> None:
    """Make new partitions of a registered table known, without listing all the others."""
    if partitions:
        specs = " ".join("PARTITION (" + ", ".join(f"`{k}` = '{v}'" for k, v in p.items()) + ")" for p in partitions)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
    spark.catalog.refreshTable(name)


def register_table(spark: SparkSession, path: str, name: str = RESULTS_TABLE) -> DataFrame:
    """(Re)register ``path`` as external table ``name`` and return the table.

    Raises if ``path`` holds no readable Parquet data.
    """
    spark.read.parquet(path).schema  # raises PATH_NOT_FOUND / UNABLE_TO_INFER_SCHEMA
    drop_table(spark, name)
    spark.catalog.createTable(name, path=path, source="parquet")
    refresh_table(spark, name)
    return spark.table(name)


def query_table(spark: SparkSession, sql: str) -> DataFrame:
    """Run SQL against published tables; errors propagate."""
    return spark.sql(sql)
