"""The command line runs a job and writes its result."""

from __future__ import annotations

from conftest import tables_dir
from loganomaly.__main__ import jobs, main


def test_every_job_is_reachable_from_the_command_line():
    names = set(jobs())
    assert {"top_anomalies", "run_batch", "live_anomaly_report", "learned_threshold"} <= names
    assert len(names) >= 64
    assert "fixed_centroid" not in names and "batch_live_report" not in names


def test_cli_writes_the_result(spark, scratch):
    out = f"{scratch}/top"
    assert main(["top_anomalies", tables_dir("sf0.001"), "--out", out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert main(["anomaly_stats", tables_dir("sf0.001"), "--show", "1"]) == 0
