"""Keyed upsert of records into a date-partitioned Parquet table.

Incoming rows replace stored rows with the same key and new keys are
inserted. Only the date partitions that hold an incoming row, or a stored
row whose key arrives again, are rewritten; the merged rows of those dates
are checkpointed to the shared folder first, so the table can be
overwritten while its old files are no longer read. Merging the same input
twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loganomaly.session import materialize
from loganomaly.sources import store
from loganomaly.sources.catalog import nothing_written


def _read_target(spark: SparkSession, root: str, schema: T.StructType, date_col: str) -> DataFrame | None:
    body = T.StructType([f for f in schema.fields if f.name != date_col])
    try:
        return store.read_store(spark, root, body, date_as=date_col).select(*schema.fieldNames())
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return None


def merge_by_key(
    spark: SparkSession,
    incoming: DataFrame,
    root: str,
    keys: Sequence[str],
    schema: T.StructType,
    date_col: str = "batch_date",
) -> None:
    """Upsert ``incoming`` into the table at ``root`` (partitioned by ``date_col``)."""
    keys = list(keys)
    rows = incoming.select(*schema.fieldNames()).dropDuplicates(keys)
    existing = _read_target(spark, root, schema, date_col)
    dates = None
    if existing is None:
        merged = rows
    else:
        incoming_keys = rows.select(*keys)
        # Written before the table changes: a date may lose its last row to another one.
        dates = materialize(rows.select(date_col).union(
            existing.join(incoming_keys, keys, "left_semi").select(date_col)
        ).distinct(), "merge-dates")
        kept = (
            existing.join(dates, date_col, "left_semi")
            .join(incoming_keys, keys, "left_anti")
            .select(*schema.fieldNames())
        )
        merged = materialize(rows.unionByName(kept))
    store.write_batches(merged, root, date_col, dates)
