"""Streaming jobs over the log-line feed of a table folder.

Each job streams ``log_lines`` from the folder, processes everything available, and returns its final result
read back from its output. The same job functions run continuously when
given a processing-time trigger. Outputs and checkpoints go to a fresh
folder in the shared work area unless ``root`` is given; running again
with the same ``root`` resumes from the checkpoint.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from loganomaly.operators import reports as rep
from loganomaly.operators.centroid import fit_centroids
from loganomaly.plans.batch import stored_centroid
from loganomaly.plans.common import features_all, resolve_date, scored_all
from loganomaly.session import prepare, work_dir
from loganomaly.sources import catalog, store, tables
from loganomaly.streaming import jobs
from loganomaly.streaming.dashboard import Dashboard
from loganomaly.streaming.sources import log_line_stream, valid_features

# A pattern that only the table's own name matches: a stream reads folders, and this
# one finds the table as a single file and as a folder of part files.
LOG_LINES_PATH = f"{tables.LOG_LINES}.parque[t]"


def _lines(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return log_line_stream(spark, f"{tables_dir}/{LOG_LINES_PATH}", max_files_per_trigger=max_files_per_trigger)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def fixed_centroid(
    spark: SparkSession, tables_dir: str, date=None, centroids: str | None = None
) -> jobs.Centroid:
    """The centroid of landing batch ``date`` (default: the earliest), fitted beforehand.

    Four numbers: the model a live scorer applies to every arriving record.
    With ``centroids`` (the folder ``fit_centroid`` wrote) the stored row is
    used; otherwise the batch is fitted now.
    """
    date = resolve_date(tables.access_logs(spark, tables_dir), date)
    if centroids is not None:
        row = stored_centroid(spark, centroids, date).first()
        if row is None:
            raise ValueError(f"no stored centroid for batch {date}")
    else:
        row = fit_centroids(features_all(spark, tables_dir, date=date), by=[]).first()
    return jobs.Centroid(
        float(row["mean_response_time"]), float(row["mean_hour"]),
        float(row["mean_is_error"]), float(row["mean_method_idx"]),
    )


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    return root.rstrip("/") if root else work_dir(spark, name)


def _totals(spark, tables_dir, root, name, totals, keys, schema) -> DataFrame:
    prepare(spark)
    root = _root(spark, root, name)
    _run(jobs.totals_job(_lines(spark, tables_dir), f"{root}/out", f"{root}/checkpoint", totals, name=name))
    return jobs.read_totals(spark, f"{root}/out", keys, schema)


def stream_ingest_lines(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Arriving lines parsed into a raw records table partitioned by landing date."""
    prepare(spark)
    root = _root(spark, root, "stream_ingest_lines")
    _run(jobs.ingest_job(_lines(spark, tables_dir), f"{root}/records", f"{root}/checkpoint"))
    return jobs.read_ingested(spark, f"{root}/records")


def stream_preprocess(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Arriving lines turned into feature rows, appended by landing date."""
    prepare(spark)
    root = _root(spark, root, "stream_preprocess")
    _run(jobs.preprocess_job(_lines(spark, tables_dir), f"{root}/features", f"{root}/checkpoint"))
    feats = spark.read.parquet(f"{root}/features")
    return feats.select(
        "batch_date", "ip", "event_time", "label", "response_time", "hour", "is_error", "method_idx", "status"
    )


def stream_anomaly_count(spark: SparkSession, tables_dir: str, date=None, root: str | None = None) -> DataFrame:
    """Running records, flagged and null-score counts per landing date, fixed centroid."""
    prepare(spark)
    c = fixed_centroid(spark, tables_dir, date)
    return _totals(
        spark, tables_dir, root, "stream_anomaly_count", jobs.anomaly_counts(c),
        ["batch_date"], "batch_date date, records bigint, flagged bigint, null_scores bigint",
    )


def stream_hourly_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Requests, errors and server errors per event-time hour, late rows included."""
    return _totals(
        spark, tables_dir, root, "stream_hourly_counts", jobs.hourly_counts, ["window_start"],
        "window_start timestamp, requests bigint, errors bigint, server_errors bigint",
    )


def stream_late_arrivals(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per landing date: records, those arriving over an hour late, the largest delay."""
    return _totals(
        spark, tables_dir, root, "stream_late_arrivals", jobs.late_arrivals, ["batch_date"],
        "batch_date date, records bigint, late bigint, max_delay_seconds bigint",
    )


def stream_ip_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Running requests, errors and last event time per client address."""
    return _totals(
        spark, tables_dir, root, "stream_ip_counts", jobs.ip_counts, ["ip"],
        "ip string, requests bigint, errors bigint, last_seen timestamp",
    )


def stream_dedup_deliveries(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each distinct non-blank line once, with its first arrival and delivery count."""
    return _totals(
        spark, tables_dir, root, "stream_dedup_deliveries", jobs.deliveries, ["line"],
        "line string, first_arrival timestamp, deliveries bigint",
    )


def stream_scored_sink(spark: SparkSession, tables_dir: str, date=None, root: str | None = None) -> DataFrame:
    """Arriving records scored against a fixed centroid and appended to the results store."""
    prepare(spark)
    c = fixed_centroid(spark, tables_dir, date)
    root = _root(spark, root, "stream_scored_sink")
    _run(jobs.scored_sink_job(_lines(spark, tables_dir), f"{root}/results", f"{root}/checkpoint", c))
    return jobs.read_scored_sink(spark, f"{root}/results")


def live_anomaly_report(
    spark: SparkSession, tables_dir: str, date=None, root: str | None = None
) -> DataFrame:
    """The flagged count and the top-ten report of all lines that have arrived.

    ``start_dashboard`` keeps such a report current until it is stopped.
    """
    prepare(spark)
    c = fixed_centroid(spark, tables_dir, date)
    root = _root(spark, root, "live_anomaly_report")
    q = jobs.live_report_job(_lines(spark, tables_dir), f"{root}/out", f"{root}/checkpoint", c, trigger=None)
    _run(q)
    return jobs.read_live_report(spark, f"{root}/out")


def start_dashboard(
    spark: SparkSession, tables_dir: str, date=None, root: str | None = None, trigger: str | None = jobs.LIVE_TRIGGER
) -> Dashboard:
    """Publish all batches and the live feed as one table and return the running dashboard.

    Both sides have partitions of their own in ``detected_anomalies``, so each
    can run again without repeating its rows or removing the other's. Starting
    again with the same ``root`` goes on from the checkpoint.
    """
    prepare(spark)
    root = _root(spark, root, "dashboard")
    c = fixed_centroid(spark, tables_dir, date)
    dates = tables.access_logs(spark, tables_dir).select("batch_date")
    store.write_batches(scored_all(spark, tables_dir), f"{root}/results/feed=batch", dates=dates, part=0)
    catalog.register_table(spark, f"{root}/results")
    return Dashboard(spark, jobs.scored_sink_job(
        _lines(spark, tables_dir), f"{root}/results", f"{root}/checkpoint", c, table=catalog.RESULTS_TABLE, trigger=trigger, feed="live"))


def live_dashboard_service(spark: SparkSession, tables_dir: str, date=None, root: str | None = None) -> DataFrame:
    """The dashboard's report over the shared table once the live feed has caught up."""
    service = start_dashboard(spark, tables_dir, date, root, trigger=None)
    _run(service.query)
    return service.report()


def batch_live_report(spark: SparkSession, tables_dir: str, c: jobs.Centroid, k: int = 10) -> DataFrame:
    """The live report computed as one batch over all log lines."""
    feats = valid_features(tables.log_lines(spark, tables_dir))
    return rep.top_anomalies_with_total(jobs.score_fixed(feats, c), k)


def _report_json(report: DataFrame) -> str:
    rows = report.orderBy("rank").collect()
    return json.dumps([
        {k: r[k] for k in ("rank", "ip", "time", "score", "resp_time", "status")} for r in rows
    ])


def _same_top(a: str, b: str, rel: float = 1e-9) -> bool:
    x, y = json.loads(a), json.loads(b)
    if len(x) != len(y):
        return False
    for r, s in zip(x, y):
        for key in ("rank", "ip", "time", "resp_time", "status"):
            if r[key] != s[key]:
                return False
        if abs(r["score"] - s["score"]) > rel * max(1.0, abs(s["score"])):
            return False
    return True


def stream_batch_agreement(spark: SparkSession, tables_dir: str, date=None, root: str | None = None) -> DataFrame:
    """Reconcile the streamed live report with the same report done as one batch.

    Both reports are at most ten rows and one count, so they are compared on
    the driver.
    """
    prepare(spark)
    c = fixed_centroid(spark, tables_dir, date)
    streamed = live_anomaly_report(spark, tables_dir, date, root)
    batched = batch_live_report(spark, tables_dir, c)
    s_total = streamed.select("total_anomalies").first()
    b_total = batched.select("total_anomalies").first()
    s_n = 0 if s_total is None else int(s_total[0])
    b_n = 0 if b_total is None else int(b_total[0])
    s_top, b_top = _report_json(streamed), _report_json(batched)
    rows = [
        ("total_anomalies", str(s_n), str(b_n), s_n == b_n),
        ("top10", s_top, b_top, _same_top(s_top, b_top)),
    ]
    return spark.createDataFrame(rows, "measure string, stream_value string, batch_value string, agree boolean")
