"""Traffic over many dates from one small summary a date.

A summary holds exact counts and two sketches: a HyperLogLog of the client
addresses and a KLL sketch of the latencies. Both have a fixed largest size
and can be merged, so clients that come back on another date count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loganomaly.operators.features import annotate

#: Binary logarithm of the HyperLogLog's registers: a standard error of 0.8% in 16 KB.
CLIENT_REGISTERS = 14
#: Size of the latency sketch: ranks are off by about 0.3% of the values.
LATENCY_SKETCH = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

SUMMARY_SCHEMA = T.StructType([
    T.StructField("valid_rows", T.LongType()), T.StructField("errors", T.LongType()), T.StructField("clients", T.BinaryType()),
    T.StructField("n", T.LongType()), T.StructField("latencies", T.BinaryType()),
])


def summarize_dates(raw: DataFrame) -> DataFrame:
    """One summary for each ``batch_date`` of the raw records, also where none of its rows is valid."""
    rows = annotate(raw, keep=["batch_date"])
    latency = F.when(F.col("valid"), F.col("response_time"))
    # The sketch skips empty texts; with a character in front an empty address counts as one.
    client = F.when(F.col("valid"), F.concat(F.lit("="), "ip"))
    return rows.groupBy("batch_date").agg(
        F.count_if("valid").alias("valid_rows"),
        F.count_if(F.col("valid") & (F.col("is_error") == 1.0)).alias("errors"),
        F.hll_sketch_agg(client, CLIENT_REGISTERS).alias("clients"),
        F.count(latency).alias("n"),
        F.kll_sketch_agg_double(latency, LATENCY_SKETCH).alias("latencies"),
    )


def traffic_over_spans(summaries: DataFrame, spans: Sequence[int]) -> DataFrame:
    """For each summarized date and span: the traffic of the ``span_days`` calendar days that end with it.

    Columns: batch_date, span_days, valid_rows, errors, distinct_ips, n (rows
    with a latency), p50, p90, p99 (null when n is 0). Days without a summary
    add nothing.
    """
    span = F.explode(F.array(*[F.lit(int(s)) for s in spans]))
    # A date's summary goes to every span it lies in, so the join is on equal dates.
    parts = summaries.withColumn("span_days", span).withColumn(
        "end", F.explode(F.sequence("batch_date", F.date_add("batch_date", F.col("span_days") - 1))))
    ends = summaries.select(F.col("batch_date").alias("end"))
    merged = parts.join(ends, "end", "left_semi").groupBy(F.col("end").alias("batch_date"), "span_days").agg(
        F.sum("valid_rows").alias("valid_rows"), F.sum("errors").alias("errors"),
        F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("distinct_ips"),
        F.sum("n").alias("n"), F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("latencies"))).alias("latencies"),
    )
    return merged.select(
        "batch_date", "span_days", "valid_rows", "errors", "distinct_ips", "n",
        *[F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("latencies", F.lit(q))).alias(name) for name, q in QUANTILES.items()])
