"""Validation counts of raw records: what cleaning would drop or null, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loganomaly.functions.parsing import event_time, finite_number, status_code


def validation_counts(raw: DataFrame, by: str = "batch_date") -> DataFrame:
    """Per batch: ``n_rows, missing_time, bad_time, bad_status, bad_latency,
    missing_latency, odd_method, accepted``, from one aggregation pass."""
    ts = F.col("timestamp")
    valid = event_time(ts).isNotNull()
    status_text, rt_text, method = F.col("status"), F.col("response_time"), F.col("method")

    def n(cond):
        return F.count_if(cond).cast("bigint")

    return raw.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        n(ts.isNull()).alias("missing_time"),
        n(ts.isNotNull() & ~valid).alias("bad_time"),
        n(valid & status_text.isNotNull() & status_code(status_text).isNull()).alias("bad_status"),
        n(valid & rt_text.isNotNull() & finite_number(rt_text).isNull()).alias("bad_latency"),
        n(valid & rt_text.isNull()).alias("missing_latency"),
        n(valid & ~F.coalesce(method.isin("GET", "POST"), F.lit(False))).alias("odd_method"),
        n(valid).alias("accepted"),
    )
