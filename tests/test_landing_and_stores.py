"""Landing, JSON parsing, stores, reruns, merge, publishing and JSON export."""

from __future__ import annotations

import json
import os
import time

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import tables_dir
from loganomaly.plans import batch, landing, reports
from loganomaly.schemas import ACCESS_LOGS_SCHEMA
from loganomaly.sources import catalog, store
from loganomaly.sources.jsonl import parse_json_lines, write_class_folders

# Raw lines made up for the test, covering the dirt a JSON Lines feed carries.
LINES = [
    '{"timestamp": "2026-03-01T10:00:00.5", "ip": "10.0.0.1", "method": "GET", "url": "/caf\\u00e9\\/x", "status": 200, "response_time": 120, "label": 0}',
    '{"label": 1, "response_time": 1.5e3, "status": "404", "url": "/", "method": "POST", "ip": "10.0.0.2", "timestamp": "2026-03-01T11:00:00"}',
    '{"timestamp": "2026-03-01T12:00:00", "ip": null, "status": NaN, "response_time": Infinity, "label": "1", "agent": {"name": "x"}, "source": "edge"}',
    '{"timestamp": "2026-03-01T13:00:00", "ip": "10.0.0.3"',
    '{broken',
    '127.0.0.1 - - [01/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 12',
    '',
    '   ',
    '{"timestamp": "2026-03-01T14:00:00", "ip": "10.0.0.4"} trailing',
    '{}',
]


def lines_frame(spark, lines):
    rows = [(1, i + 1, "2026-03-01", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id long, line_no long, batch_date string, line string").withColumn(
        "batch_date", F.col("batch_date").cast("date")
    )


def test_parse_json_lines(spark):
    got = {r["line_no"]: r for r in parse_json_lines(lines_frame(spark, LINES), keep=("file_id", "line_no")).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 9, 10]
    assert got[1]["url"] == "/café/x" and got[1]["status"] == "200" and got[1]["label"] == 0
    assert not got[1]["broken"]
    assert float(got[2]["response_time"]) == 1500.0 and got[2]["status"] == "404" and got[2]["label"] == 1
    assert got[3]["ip"] is None and got[3]["status"] == "NaN" and got[3]["response_time"] == "Infinity"
    assert got[3]["label"] == 1 and not got[3]["broken"]
    for n in (4, 5, 6, 9):
        assert got[n]["broken"] and got[n]["timestamp"] is None and got[n]["ip"] is None
    assert not got[10]["broken"] and got[10]["timestamp"] is None


def test_land_raw_files_keeps_every_line_and_overwrites(spark, scratch):
    sf = tables_dir("sf0.001")
    first = sorted(r["line"] for r in landing.land_raw_files(spark, sf, root=scratch).collect())
    again = sorted(r["line"] for r in landing.land_raw_files(spark, sf, root=scratch).collect())
    lines = spark.read.parquet(f"{sf}/log_lines.parquet")
    d = lines.agg(F.min("batch_date")).first()[0]
    want = sorted(r["line"] for r in lines.where(F.col("batch_date") == d).collect())
    assert first == want == again


def _listing(root):
    out = {}
    for base, _dirs, files in os.walk(root):
        for f in files:
            p = os.path.join(base, f)
            out[os.path.relpath(p, root)] = (os.path.getsize(p), os.path.getmtime(p))
    return out


def test_rerun_replaces_only_its_date_also_when_empty(spark, scratch):
    sf = tables_dir("sf0.001")
    batch.run_all_batches(spark, sf, root=scratch)
    before = store.read_store(spark, f"{scratch}/results", batch.SCORED_SCHEMA).count()
    dates = sorted(r[0] for r in spark.read.parquet(f"{sf}/access_logs.parquet").select("batch_date").distinct().collect())
    d = dates[0]
    others = {k: v for k, v in _listing(f"{scratch}/results").items() if not k.startswith(f"date={d}")}
    raw = spark.read.parquet(f"{sf}/access_logs.parquet").where(F.col("batch_date") == F.lit(d))
    for _ in range(2):
        batch.rerun_date(spark, raw, scratch, d)
    assert store.read_store(spark, f"{scratch}/results", batch.SCORED_SCHEMA).count() == before
    batch.rerun_date(spark, raw.limit(0), scratch, d)
    after = store.read_store(spark, f"{scratch}/results", batch.SCORED_SCHEMA)
    assert after.where(F.col("batch_date") == F.lit(d)).count() == 0
    assert {k: v for k, v in _listing(f"{scratch}/results").items() if not k.startswith(f"date={d}")} == others


def test_run_batch_is_safe_to_rerun(spark, scratch):
    sf = tables_dir("sf0.001")
    first = batch.run_batch(spark, sf, root=scratch)
    n = first.count()
    second = batch.run_batch(spark, sf, root=scratch)
    assert second.count() == n > 0
    assert spark.sql(f"SELECT count(*) FROM {catalog.RESULTS_TABLE}").first()[0] == n


def test_missing_inputs_raise(spark, scratch):
    with pytest.raises(AnalysisException):
        batch.run_batch(spark, scratch + "/nothing-here", root=scratch)
    with pytest.raises(AnalysisException):
        catalog.register_table(spark, scratch + "/no-results", "never_registered")
    with pytest.raises(AnalysisException):
        catalog.query_table(spark, "SELECT count(*) FROM table_that_was_never_published").collect()


def test_publish_again_gives_same_rows(spark, scratch):
    sf = tables_dir("sf0.001")
    a = batch.publish_results_table(spark, sf, root=scratch).count()
    catalog.register_table(spark, f"{scratch}/results")
    assert spark.table(catalog.RESULTS_TABLE).count() == a


def test_merge_is_idempotent_and_order_free(spark, scratch):
    from loganomaly.operators.merge import merge_by_key

    sf = tables_dir("odd")
    raw = spark.read.parquet(f"{sf}/access_logs.parquet")
    keys = ["file_id", "line_no"]
    half_a, half_b = raw.where("file_id % 2 = 0"), raw.where("file_id % 2 = 1")

    def merged(root, parts):
        for p in parts:
            merge_by_key(spark, p, root, keys, ACCESS_LOGS_SCHEMA)
        back = store.read_store(spark, root, T.StructType(
            [f for f in ACCESS_LOGS_SCHEMA.fields if f.name != "batch_date"]))
        return sorted(tuple(r) for r in back.select(*ACCESS_LOGS_SCHEMA.fieldNames()).collect())

    once = merged(f"{scratch}/a", [raw])
    assert merged(f"{scratch}/a", [raw]) == once
    assert merged(f"{scratch}/b", [half_a, half_b]) == once
    assert merged(f"{scratch}/c", [half_b, half_a]) == once
    assert len(once) == raw.select(*keys).distinct().count()


def test_export_reports_json_matches_reports(spark, scratch):
    sf = tables_dir("sf0.001")
    docs = {r["report"]: json.loads(r["json"]) for r in landing.export_reports_json(spark, sf, root=scratch).collect()}
    stats = reports.anomaly_stats(spark, sf).first()
    assert docs["stats"] == {"total_anomalies": stats["total_anomalies"], "status": "success"}
    top = reports.top_anomalies(spark, sf).orderBy("rank").collect()
    assert [d["ip"] for d in docs["anomalies"]] == [r["ip"] for r in top]
    assert [d["score"] for d in docs["anomalies"]] == pytest.approx([r["score"] for r in top])
    assert all("status" in d for d in docs["anomalies"])
    assert os.path.isdir(scratch)


def test_parse_log_lines_against_python_json(spark):
    sf = tables_dir("odd")
    got = {(r["file_id"], r["line_no"], r["line"]): r for r in
           landing.parse_log_lines(spark, sf).join(
               spark.read.parquet(f"{sf}/log_lines.parquet"), ["file_id", "line_no", "batch_date"]).collect()}
    checked = 0
    for (_, _, line), r in got.items():
        try:
            obj = json.loads(line, parse_constant=lambda c: c)
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            assert not r["broken"], line
            for key in ("timestamp", "ip", "method", "url"):
                v = obj.get(key)
                if isinstance(v, str):
                    assert r[key] == v
            if isinstance(obj.get("status"), (int, float)) and not isinstance(obj.get("status"), bool):
                assert float(r["status"]) == float(obj["status"])
            checked += 1
        elif line.strip():
            assert r["broken"], line
    assert checked > 0


def test_class_folders_land_and_score_like_the_table(spark, scratch):
    sf = tables_dir("sf0.001")
    folders = f"{scratch}/landing"
    landing.write_jsonl_batches(spark, sf, root=folders)
    raw = spark.read.parquet(f"{sf}/access_logs.parquet")
    d = raw.agg(F.min("batch_date")).first()[0]
    got = batch.run_landed_files(spark, f"{folders}/date={d}/*/*.json", d, f"{scratch}/pipeline")
    want = batch.detect_batch(spark, sf, date=d, root=f"{scratch}/direct")
    cols = ["ip", "event_time", "status", "response_time", "label", "prediction"]

    def key(t):
        return tuple((v is None, str(v)) for v in t)

    assert sorted((tuple(r) for r in got.select(*cols).collect()), key=key) == sorted(
        (tuple(r) for r in want.select(*cols).collect()), key=key)
    assert store.file_count(spark, f"{scratch}/pipeline/raw/date={d}") >= 1
    with pytest.raises(AnalysisException):
        batch.run_landed_files(spark, f"{scratch}/no-such-folder/*.json", d, f"{scratch}/pipeline")


def test_stored_centroids_score_like_freshly_fitted_ones(spark, scratch):
    from loganomaly.plans import streams

    sf = tables_dir("sf0.001")
    batch.fit_centroid(spark, sf, root=scratch)
    stored = batch.score_with_centroid(spark, sf, centroids=f"{scratch}/centroids")
    fresh = batch.score_with_centroid(spark, sf)
    cols = ["batch_date", "ip", "event_time", "anomaly_score", "prediction"]

    def key(t):
        return tuple((v is None, str(v)) for v in t)

    a = sorted((tuple(r) for r in stored.select(*cols).collect()), key=key)
    b = sorted((tuple(r) for r in fresh.select(*cols).collect()), key=key)
    assert len(a) == len(b) > 0
    for x, y in zip(a, b):
        assert x[:3] == y[:3] and x[4] == y[4]
        assert (x[3] is None and y[3] is None) or x[3] == pytest.approx(y[3], rel=1e-9)
    from dataclasses import astuple

    kept = astuple(streams.fixed_centroid(spark, sf, centroids=f"{scratch}/centroids"))
    assert kept == pytest.approx(astuple(streams.fixed_centroid(spark, sf)), rel=1e-12)


def test_class_folders_are_written_as_records_come(spark, scratch):
    """No task holds all its records: the first ones are in files before the last one is there."""
    root = f"{scratch}/out"

    def records(batches):
        # Records made up for the test; long urls, so that they leave the Python process at once.
        for batch in batches:
            frame = batch.to_pandas()
            for _ in range(20):
                yield pa.RecordBatch.from_pandas(frame.assign(url="x" * 200_000), batch.schema, preserve_index=False)
            until = time.time() + 20
            while not (begun := any(f.startswith("part-") for _, _, files in os.walk(root) for f in files)) and time.time() < until:
                time.sleep(0.1)
            yield pa.RecordBatch.from_pandas(frame.assign(url="last, begun" if begun else "last, not begun"), batch.schema, preserve_index=False)

    fields = "batch_date date, timestamp string, ip string, method string, url string, status string, response_time string, label long"
    first = spark.sql("SELECT date'2026-03-01' batch_date, '' timestamp, '' ip, '' method, '' url, '' status, '' response_time, 0L label")
    setting = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    write_class_folders(first.mapInArrow(records, fields), root)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == setting
    urls = [r["url"] for r in spark.read.json(root).select("url").collect()]
    assert len(urls) == 21 and "last, begun" in urls
