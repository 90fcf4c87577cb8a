"""Traffic reports over days, weeks and months from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loganomaly.operators.periods import SUMMARY_SCHEMA, summarize_dates, traffic_over_spans
from loganomaly.plans.common import date_literal
from loganomaly.session import prepare, work_dir
from loganomaly.sources import store, tables

#: A day, a week and four weeks.
SPANS = (1, 7, 28)


def stored_traffic_report(spark: SparkSession, source: str) -> DataFrame:
    """The traffic of the 1, 7 and 28 days up to each date, from the summaries stored at ``source`` alone."""
    return traffic_over_spans(store.read_store(prepare(spark), source, SUMMARY_SCHEMA), SPANS)


def period_traffic_report(spark: SparkSession, tables_dir: str, date=None, root: str | None = None) -> DataFrame:
    """Summarize every landing date under ``root/traffic`` and report from these summaries.

    With ``date``, only that date's records are read and only its summary is
    replaced; the report still covers all dates stored before.
    """
    prepare(spark)
    root = root.rstrip("/") if root else work_dir(spark, "traffic")
    records = tables.access_logs(spark, tables_dir)
    if date is not None:
        records = records.where(F.col("batch_date") == date_literal(date))
    store.write_batches(summarize_dates(records), f"{root}/traffic")
    return stored_traffic_report(spark, f"{root}/traffic")
