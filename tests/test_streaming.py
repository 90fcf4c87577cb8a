"""Streaming jobs: several micro-batches, restart from the checkpoint, replay, batch agreement."""

from __future__ import annotations

import json
import os
import re
from datetime import datetime, timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import duck, tables_dir
from loganomaly.plans import reports, streams
from loganomaly.sources.jsonl import parse_json_lines
from loganomaly.streaming import jobs
from loganomaly.streaming.sources import log_line_stream, valid_features

PARTS = 4


def feed_parts(spark, sf="sf0.001"):
    """The log-line table split into four arrival-ordered parts."""
    lines = spark.read.parquet(f"{tables_dir(sf)}/log_lines.parquet")
    order = Window.orderBy("arrival_time", "file_id", "line_no")
    ranked = lines.withColumn("part", F.ntile(PARTS).over(order))
    return lines, [ranked.where(F.col("part") == p).drop("part") for p in range(1, PARTS + 1)]


def arrive(part, feed):
    """A new file lands in the feed folder."""
    part.coalesce(1).write.mode("append").parquet(feed)


def stream(spark, feed):
    return log_line_stream(spark, feed, max_files_per_trigger=1)


def run(q):
    q.awaitTermination()
    assert q.exception() is None


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


def test_ingest_survives_restart_and_equals_batch(spark, scratch):
    lines, parts = feed_parts(spark)
    feed = f"{scratch}/feed"
    out, ckpt = f"{scratch}/records", f"{scratch}/ckpt"
    for part in parts[:2]:
        arrive(part, feed)
    run(jobs.ingest_job(stream(spark, feed), out, ckpt))
    for part in parts[2:]:
        arrive(part, feed)
    run(jobs.ingest_job(stream(spark, feed), out, ckpt))
    got = jobs.read_ingested(spark, out)
    want = parse_json_lines(lines, keep=("file_id", "line_no", "batch_date"))
    assert rows(got) == rows(want, got.columns)


def _plain_rows(folder):
    """Valid records of the feed by plain Python: landing date, arrival, event time, address, status."""
    found = []
    for day, arrival, line in duck(folder).execute("SELECT batch_date, arrival_time, line FROM log_lines").fetchall():
        try:
            record = json.loads(line)
        except ValueError:
            continue
        text = record.get("timestamp") if isinstance(record, dict) else None
        if not isinstance(text, str) or not re.match(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", text, re.ASCII):
            continue
        try:
            time = datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            continue
        status = str(record.get("status")).strip()
        number = float(status) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", status, re.ASCII) else None
        found.append((day, arrival, time, record.get("ip"), int(number) if number is not None and abs(number) < 2 ** 31 else None))
    return found


def _plain_totals(folder):
    hours, days, ips, lines = {}, {}, {}, {}
    for day, arrival, time, ip, status in _plain_rows(folder):
        error = status is not None and status >= 400
        h = hours.setdefault(time.replace(minute=0, second=0), [0, 0, 0])
        h[0], h[1], h[2] = h[0] + 1, h[1] + error, h[2] + (status is not None and status >= 500)
        late = (arrival - time) // timedelta(seconds=1)
        d = days.setdefault(day, [0, 0, late])
        d[0], d[1], d[2] = d[0] + 1, d[1] + (arrival - time > timedelta(hours=1)), max(d[2], late)
        i = ips.setdefault(ip, [0, 0, time])
        i[0], i[1], i[2] = i[0] + 1, i[1] + error, max(i[2], time)
    for arrival, line in duck(folder).execute("SELECT arrival_time, line FROM log_lines").fetchall():
        if line.strip(" \t\n\v\f\r"):
            seen = lines.setdefault(line, [arrival, 0])
            seen[0], seen[1] = min(seen[0], arrival), seen[1] + 1
    return {"hourly_counts": hours, "late_arrivals": days, "ip_counts": ips, "deliveries": lines}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_totals_equal_plain_python_after_a_restart(spark, scratch, sf):
    _, parts = feed_parts(spark, sf)
    arrive(parts[0], f"{scratch}/feed")
    arrive(parts[1], f"{scratch}/feed")
    want = _plain_totals(tables_dir(sf))
    for name in want:
        run(jobs.totals_job(stream(spark, f"{scratch}/feed"), f"{scratch}/{name}", f"{scratch}/{name}-ckpt", getattr(jobs, name)))
    arrive(parts[2], f"{scratch}/feed")
    arrive(parts[3], f"{scratch}/feed")
    for name, totals in want.items():
        run(jobs.totals_job(stream(spark, f"{scratch}/feed"), f"{scratch}/{name}", f"{scratch}/{name}-ckpt", getattr(jobs, name)))
        key = {"hourly_counts": "window_start", "late_arrivals": "batch_date", "ip_counts": "ip", "deliveries": "line"}[name]
        got = jobs.read_totals(spark, f"{scratch}/{name}", [key], "").collect()
        assert {r[0]: list(r[1:]) for r in got} == totals, name
        assert len(got) == len(totals) and len(os.listdir(f"{scratch}/{name}")) >= PARTS
    assert spark.conf.get(jobs.STATE_STORE) != jobs.ROCKSDB


def test_the_dashboard_joins_history_and_live_feed(spark, scratch):
    sf = tables_dir("sf0.001")
    first = [tuple(r) for r in streams.live_dashboard_service(spark, sf, root=scratch).orderBy("rank").collect()]
    both = reports.anomaly_stats(spark, sf).first()[0] + streams.stream_anomaly_count(spark, sf).agg(F.sum("flagged")).first()[0]
    assert len(first) == 10 and {r[-1] for r in first} == {both}
    sides = spark.table("detected_anomalies").groupBy("feed").count().collect()
    service = streams.start_dashboard(spark, sf, root=scratch, trigger="1 second")
    shown = []

    def show(rows):
        shown.append([tuple(r) for r in rows])
        if len(shown) == 2:
            service.stop()

    service.watch(show, seconds=0.5)
    assert shown == [first, first] and not service.query.isActive
    assert sorted(spark.table("detected_anomalies").groupBy("feed").count().collect()) == sorted(sides)
    spark.sql("DROP TABLE detected_anomalies")
    with pytest.raises(AnalysisException):
        service.report()


def test_live_report_equals_batch_after_restart(spark, scratch):
    lines, parts = feed_parts(spark)
    sf = tables_dir("sf0.001")
    c = streams.fixed_centroid(spark, sf)
    feed, out, ckpt = f"{scratch}/feed", f"{scratch}/live", f"{scratch}/ckpt"
    for part in parts[:3]:
        arrive(part, feed)
    run(jobs.live_report_job(stream(spark, feed), out, ckpt, c, trigger=None))
    arrive(parts[3], feed)
    run(jobs.live_report_job(stream(spark, feed), out, ckpt, c, trigger=None))
    got = jobs.read_live_report(spark, out).orderBy("rank").collect()
    want = streams.batch_live_report(spark, sf, c).orderBy("rank").collect()
    assert len(got) == len(want) > 0
    for g, w in zip(got, want):
        assert (g["rank"], g["ip"], g["time"], g["resp_time"], g["status"], g["total_anomalies"]) == (
            w["rank"], w["ip"], w["time"], w["resp_time"], w["status"], w["total_anomalies"])
        assert g["score"] == pytest.approx(w["score"], rel=1e-9)


def test_stream_batch_agreement_reports_agree(spark):
    result = {r["measure"]: r for r in streams.stream_batch_agreement(spark, tables_dir("sf0.001")).collect()}
    assert result["total_anomalies"]["agree"] and result["top10"]["agree"]


def test_scored_sink_matches_batch_scores(spark, scratch):
    sf = tables_dir("sf0.001")
    c = streams.fixed_centroid(spark, sf)
    got = streams.stream_scored_sink(spark, sf, root=scratch)
    want = jobs.score_fixed(valid_features(spark.read.parquet(f"{sf}/log_lines.parquet")), c)
    assert got.count() == want.count()
    assert rows(got, ["batch_date", "ip", "prediction"]) == rows(want, ["batch_date", "ip", "prediction"])


def test_a_half_written_report_is_not_read(spark, scratch):
    sf = tables_dir("sf0.001")
    c = streams.fixed_centroid(spark, sf)
    feed, out, ckpt = f"{scratch}/feed", f"{scratch}/live", f"{scratch}/ckpt"
    for part in feed_parts(spark)[1][:2]:
        arrive(part, feed)
    run(jobs.live_report_job(stream(spark, feed), out, ckpt, c, trigger=None))
    totals = [spark.read.parquet(f"{out}/turn={n}").first()["total"] for n in (0, 1)]
    assert jobs.read_live_report(spark, out).first()["total_anomalies"] == totals[1] > totals[0]
    os.rename(f"{out}/turn=1/_SUCCESS", f"{scratch}/marker")
    assert jobs.read_live_report(spark, out).first()["total_anomalies"] == totals[0]


def test_live_report_runs_on_its_ten_second_trigger(spark, scratch):
    lines, parts = feed_parts(spark)
    sf = tables_dir("sf0.001")
    c = streams.fixed_centroid(spark, sf)
    feed, out, ckpt = f"{scratch}/feed", f"{scratch}/live", f"{scratch}/ckpt"
    for part in parts:
        arrive(part, feed)
    q = jobs.live_report_job(stream(spark, feed), out, ckpt, c)
    try:
        assert q.isActive
        q.processAllAvailable()
    finally:
        q.stop()
    assert q.exception() is None
    got = jobs.read_live_report(spark, out).orderBy("rank").collect()
    want = streams.batch_live_report(spark, sf, c).orderBy("rank").collect()
    assert [r["ip"] for r in got] == [r["ip"] for r in want]
    assert got[0]["total_anomalies"] == want[0]["total_anomalies"]
