"""Reports over scored rows: the flagged count and the top-k records.

Top-k reports order flagged rows by score descending, then ``event_time,
ip, response_time, status`` ascending with nulls last. Rows tied on all of
these are identical in every report column, so the report does not depend on
partitioning. A global top-k plans as ``TakeOrderedAndProject`` (a k-row
heap per task, no full sort); a per-batch top-k uses a ranked window whose
filter Spark pushes below the shuffle as a per-task group limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loganomaly.functions.formatting import report_time
from loganomaly.session import materialize


def report_order() -> list[Column]:
    return [
        F.col("anomaly_score").desc_nulls_last(),
        F.col("event_time").asc_nulls_last(),
        F.col("ip").asc_nulls_last(),
        F.col("response_time").asc_nulls_last(),
        F.col("status").asc_nulls_last(),
    ]


def flagged(scored: DataFrame) -> DataFrame:
    """Rows with prediction 1."""
    return scored.where(F.col("prediction") == 1)


def anomaly_stats(scored: DataFrame) -> DataFrame:
    """Exactly one row: ``total_anomalies`` (0 on empty input) and ``status = 'success'``."""
    return scored.agg(
        F.count_if(F.col("prediction") == 1).cast("bigint").alias("total_anomalies")
    ).select("total_anomalies", F.lit("success").alias("status"))


def record_columns() -> list[Column]:
    """Report form of a scored row: ``ip, time, score, resp_time, status``."""
    return [
        F.col("ip"),
        report_time("event_time").alias("time"),
        F.col("anomaly_score").alias("score"),
        F.col("response_time").alias("resp_time"),
        F.col("status").cast("bigint").alias("status"),
    ]


def anomaly_records(scored: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every flagged row in report form; no order and no limit."""
    return flagged(scored).select(*keep, *record_columns())


def top_anomalies(scored: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring flagged rows with ``rank`` 1..k."""
    top = flagged(scored).orderBy(*report_order()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*report_order())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), *record_columns())


def top_anomalies_by(scored: DataFrame, by: Sequence[str], k: int = 10) -> DataFrame:
    """Per value of ``by``, its k highest-scoring flagged rows, ranked."""
    w = Window.partitionBy(*by).orderBy(*report_order())
    ranked = flagged(scored).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*by, F.col("rank").cast("int").alias("rank"), *record_columns())


def top_anomalies_with_total(scored: DataFrame, k: int = 10) -> DataFrame:
    """The top-k report plus ``total_anomalies``, the flagged count of all rows.

    The flagged rows, a small part of all, are written once; the report and
    the exact count both read that table, so the input is scanned only once.
    """
    found = materialize(flagged(scored), "flagged")
    total = found.agg(F.count(F.lit(1))).scalar()
    return top_anomalies(found, k).select("*", total.alias("total_anomalies"))
