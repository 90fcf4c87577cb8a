"""Structured Streaming jobs over arriving log lines.

Totals are streaming aggregations: Spark keeps one row for each key in its
RocksDB state store, on disk and in the checkpoint, and each micro-batch writes
the keys that it changed into its own folder ``<out>/mb=<batch id>``. There is
no watermark, so late rows count however late they arrive, and one odd
timestamp cannot close a window for others.

A replayed micro-batch (after a failure, or a restart from the checkpoint)
reads the same input files and replaces what it wrote before, so nothing is
lost or counted twice. The row-level sinks (raw records, features) use Spark's
file sink, whose commit log makes appends exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loganomaly.functions.scoring import threshold_flag, weighted_distance
from loganomaly.operators import reports as rep
from loganomaly.params import DetectorParams, DEFAULT_PARAMS
from loganomaly.schemas import PARSED_LINE_COLUMNS, SCORED_SCHEMA
from loganomaly.sources import catalog, store
from loganomaly.sources.jsonl import is_blank
from loganomaly.streaming.sources import parsed_records, valid_features

LIVE_TRIGGER = "10 seconds"


@dataclass(frozen=True)
class Centroid:
    """A fixed, previously fitted centroid (four means)."""

    mean_response_time: float
    mean_hour: float
    mean_is_error: float
    mean_method_idx: float


def score_fixed(features: DataFrame, c: Centroid, params: DetectorParams = DEFAULT_PARAMS) -> DataFrame:
    """Score feature rows against a fixed centroid; ``batch_date`` is kept first."""
    score = weighted_distance(
        "response_time", "hour", "is_error", "method_idx",
        F.lit(c.mean_response_time), F.lit(c.mean_hour), F.lit(c.mean_is_error), F.lit(c.mean_method_idx),
        params,
    )
    scored = features.select(
        "batch_date", "ip", "event_time", F.col("status").cast("bigint").alias("status"),
        "response_time", "label", score.alias("anomaly_score"),
    )
    return scored.select(
        "*",
        threshold_flag("anomaly_score", params.threshold).alias("prediction"),
        F.lit(0).alias("cluster"),
    )


def _start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str | None,
    name: str,
    mode: str = "append",
) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


# ---------------------------------------------------------------- totals

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def totals_job(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    totals: Callable[[DataFrame], DataFrame],
    trigger: str | None = None,
    name: str = "totals",
) -> StreamingQuery:
    """Keep the grouped ``totals`` of all lines so far; each micro-batch writes the rows that it changed."""
    conf = lines.sparkSession.conf
    before = conf.get(STATE_STORE)
    # The stream takes over the setting when it starts; the session keeps its own.
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return _start(totals(lines), lambda rows, n: rows.write.mode("overwrite").parquet(f"{out}/mb={n}"), checkpoint, trigger, name, "update")
    finally:
        conf.set(STATE_STORE, before)


def read_totals(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    """The latest row of each key (empty when nothing was written)."""
    try:
        rows = spark.read.parquet(out)
    except AnalysisException as error:
        if not catalog.nothing_written(error):
            raise
        return spark.createDataFrame([], schema)
    values = [c for c in rows.columns if c not in (*keys, "mb")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "mb").alias("latest")).select(*keys, "latest.*")


def anomaly_counts(c: Centroid, params: DetectorParams = DEFAULT_PARAMS) -> Callable[[DataFrame], DataFrame]:
    """Per landing date: records, flagged ones and null scores against a fixed centroid."""
    def totals(lines: DataFrame) -> DataFrame:
        return score_fixed(valid_features(lines), c, params).groupBy("batch_date").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("prediction") == 1).alias("flagged"),
            F.count_if(F.col("anomaly_score").isNull()).alias("null_scores"),
        )
    return totals


def hourly_counts(lines: DataFrame) -> DataFrame:
    """Requests, errors and server errors of each hour of event time."""
    return valid_features(lines).groupBy(F.date_trunc("hour", "event_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("is_error") == 1.0).alias("errors"),
        F.count_if(F.col("status") >= 500).alias("server_errors"),
    )


def late_arrivals(lines: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per landing date: records, late ones, and the largest delay in whole seconds."""
    delay_us = F.unix_micros(F.col("arrival_time").cast("timestamp")) - F.unix_micros("event_time")
    return valid_features(lines).groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(delay_us > F.lit(late_after_seconds * 1_000_000)).alias("late"),
        F.max(F.floor(delay_us / F.lit(1_000_000.0))).cast("bigint").alias("max_delay_seconds"),
    )


def ip_counts(lines: DataFrame) -> DataFrame:
    """Requests, errors and last event time of each client address."""
    return valid_features(lines).groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("is_error") == 1.0).alias("errors"),
        F.max("event_time").alias("last_seen"),
    )


def deliveries(lines: DataFrame) -> DataFrame:
    """First arrival and number of deliveries of each line that is not blank."""
    return lines.where(~is_blank(F.col("line"))).groupBy("line").agg(
        F.min(F.col("arrival_time").cast("timestamp")).alias("first_arrival"),
        F.count(F.lit(1)).alias("deliveries"),
    )


# ---------------------------------------------------------------- live report

def live_report_job(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    c: Centroid,
    params: DetectorParams = DEFAULT_PARAMS,
    trigger: str | None = LIVE_TRIGGER,
    name: str = "live_anomaly_report",
) -> StreamingQuery:
    """Keep the flagged count and the top k of all lines so far.

    Each micro-batch adds its own rows to the report of the one before. Reports
    take turns in two folders, so the last complete one is always there, and
    their size does not grow with the time the stream runs.
    """
    spark = lines.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = rep.flagged(score_fixed(valid_features(batch), c, params)).drop("batch_date").persist()
        try:
            total, rows = found.count(), found
            if batch_id:
                last = spark.read.parquet(_turn(out, batch_id - 1)).where(F.col("batch") == batch_id - 1)
                total += last.select("total").first()["total"]
                rows = found.unionByName(last.select(F.inline("top")))
            top = rows.orderBy(*rep.report_order()).limit(params.top_k)
            top.agg(F.collect_list(F.struct(*found.columns)).alias("top")).select(
                F.lit(batch_id).cast("long").alias("batch"), F.lit(total).cast("long").alias("total"), "top",
            ).write.mode("overwrite").parquet(_turn(out, batch_id))
        finally:
            found.unpersist()

    return _start(lines, handle, checkpoint, trigger, name)


def _turn(out: str, batch_id: int) -> str:
    return f"{out}/turn={batch_id % 2}"


def read_live_report(spark: SparkSession, out: str, k: int = 10) -> DataFrame:
    """The latest complete report: the top k with the total count; no rows before the first one."""
    reports = [spark.read.parquet(_turn(out, n)) for n in (0, 1) if store.is_complete(spark, _turn(out, n))]
    if not reports:
        return rep.top_anomalies(spark.createDataFrame([], SCORED_SCHEMA), k).withColumn("total_anomalies", F.lit(0).cast("long"))
    latest = reduce(DataFrame.unionByName, reports).orderBy(F.desc("batch")).limit(1)
    total = latest.first()["total"]
    return rep.top_anomalies(latest.select(F.inline("top")), k).withColumn("total_anomalies", F.lit(total).cast("long"))


# ---------------------------------------------------------------- row sinks

def ingest_job(lines: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append parsed records to a table partitioned by landing date (exactly-once file sink)."""
    records = parsed_records(lines).drop("arrival_time")
    writer = (
        records.writeStream.queryName("ingest_lines").format("parquet")
        .option("checkpointLocation", checkpoint).partitionBy("batch_date")
    )
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start(out)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(*PARSED_LINE_COLUMNS)


def preprocess_job(lines: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append feature rows to the feature store partitioned by landing date."""
    feats = valid_features(lines).drop("arrival_time")
    writer = (
        feats.writeStream.queryName("stream_preprocess").format("parquet")
        .option("checkpointLocation", checkpoint).partitionBy("batch_date")
    )
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start(out)


def scored_sink_job(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    c: Centroid,
    params: DetectorParams = DEFAULT_PARAMS,
    table: str | None = catalog.LIVE_TABLE,
    trigger: str | None = None,
    feed: str | None = None,
) -> StreamingQuery:
    """Append scored records under ``date=D/part=N``, N being the micro-batch; refresh the table after each write.

    With ``feed``, the rows are one side of a table shared with others and lie below ``feed=…``.
    """
    spark = lines.sparkSession
    known: list[bool] = []
    within = {} if feed is None else {"feed": feed}

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = score_fixed(valid_features(batch), c, params)
        dates = store.write_batches(scored, "/".join([out, *(f"{k}={v}" for k, v in within.items())]), part=batch_id)
        if table and dates:
            if known:
                catalog.add_partitions(spark, table, [within | {"date": d, "part": batch_id} for d in dates])
            else:
                catalog.register_table(spark, out, table)
                known.append(True)

    return _start(lines, handle, checkpoint, trigger, "stream_scored_sink")


def read_scored_sink(spark: SparkSession, out: str) -> DataFrame:
    df = spark.read.parquet(out).withColumnRenamed("date", "batch_date")
    return df.select(
        "batch_date", "ip", "event_time", "status", "response_time", "label",
        "anomaly_score", "prediction", "cluster",
    )
