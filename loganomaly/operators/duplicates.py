"""Repeated raw records: copies of whole rows and repeated (file, line) keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["batch_date", "file_id", "line_no"]


def duplicate_counts(raw: DataFrame) -> DataFrame:
    """Per batch: ``n_rows, distinct_rows, extra_copies, repeated_keys``.

    Rows are compared on every column, nulls equal to nulls. Grouping by the
    whole row first aggregates partially in every map task, so even a row
    copied millions of times leaves each task as one row with its count; the
    second grouping, by position, then moves distinct rows only.
    """
    cols = raw.columns
    per_row = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy(*KEY).agg(
        F.sum("copies").alias("n"),
        F.count(F.lit(1)).alias("variants"),
    )
    per_batch = per_key.groupBy("batch_date").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum("variants").cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("repeated_keys"),
    )
    return per_batch.select(
        "batch_date", "n_rows", "distinct_rows",
        (F.col("n_rows") - F.col("distinct_rows")).alias("extra_copies"),
        "repeated_keys",
    )
