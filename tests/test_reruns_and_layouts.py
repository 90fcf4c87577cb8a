"""Tables stored as folders, reruns into an existing root, quiet streams, and k-means laws."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conftest import tables_dir
from loganomaly.operators import clustering
from loganomaly.__main__ import main
from loganomaly.operators.merge import merge_by_key
from loganomaly.plans import batch, landing, reports, streams
from loganomaly.schemas import RAW_FIELDS
from loganomaly.sources import store
from loganomaly.sources.jsonl import write_class_folders
from loganomaly.streaming import jobs


def _as_folders(spark, scratch):
    """The small tables with log_lines as a folder of part files."""
    source = tables_dir("sf0.001")
    for name in ("access_logs", "landed_files", "detector_settings", "log_lines"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_streams_read_a_table_stored_as_a_folder(spark, scratch):
    folder = _as_folders(spark, scratch)
    for job in (streams.stream_anomaly_count, streams.stream_hourly_counts):
        want = sorted(map(tuple, job(spark, tables_dir("sf0.001")).collect()), key=str)
        assert want and sorted(map(tuple, job(spark, folder).collect()), key=str) == want


def test_a_date_without_rows_is_emptied(spark, scratch):
    root = f"{scratch}/store"
    both = spark.sql("select date'2026-03-01' batch_date, 1 x union all select date'2026-03-02', 2")
    store.write_batches(both, root)
    store.write_batches(both.where("x = 2"), root, dates=both.select("batch_date"))
    assert [r["x"] for r in spark.read.parquet(root).collect()] == [2]


def test_reports_leave_other_folders_alone(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/centroids")
    assert landing.export_reports_json(spark, tables_dir("sf0.001"), root=scratch).count() == 2
    assert spark.read.parquet(f"{scratch}/centroids").count() == 3
    assert sorted(os.listdir(scratch)) == ["centroids", "reports"]


def test_a_class_folder_without_rows_is_emptied(spark, scratch):
    fields = ", ".join(f"'x' {c}" for c in RAW_FIELDS if c != "label")
    both = spark.sql(f"select explode(array(date'2026-03-01', date'2026-03-02')) batch_date, {fields}").crossJoin(
        spark.sql("select explode(array(0L, 1L)) label"))
    root = f"{scratch}/jsonl"
    write_class_folders(both, root)
    write_class_folders(both.where("label = 0 and batch_date = date'2026-03-01'"), root)
    left = spark.read.json(root).select(F.col("date").cast("string"), "label").collect()
    assert sorted(map(tuple, left)) == [("2026-03-01", 0), ("2026-03-02", 0), ("2026-03-02", 1)]


def test_a_key_that_moves_to_another_date_is_stored_once(spark, scratch):
    first = spark.sql("select 1L k, date'2026-03-01' batch_date, 'old' v")
    moved = spark.sql("select 1L k, date'2026-03-02' batch_date, 'new' v")
    for rows in (first, moved):
        merge_by_key(spark, rows, f"{scratch}/t", ["k"], first.schema)
    assert [r["v"] for r in spark.read.parquet(f"{scratch}/t").collect()] == ["new"]


def test_reports_read_published_results(spark, scratch):
    tables = tables_dir("sf0.001")
    batch.run_all_batches(spark, tables, root=scratch)
    results = f"{scratch}/results"
    for job in (reports.anomaly_stats, reports.top_anomalies, landing.export_reports_json):
        assert sorted(map(tuple, job(spark, tables, results=results).collect())) == sorted(map(tuple, job(spark, tables).collect()))
        with pytest.raises(AnalysisException):
            job(spark, tables, results=f"{scratch}/missing").collect()


def test_command_line_lands_json_files(spark, scratch):
    landing.write_jsonl_batches(spark, tables_dir("sf0.001"), root=f"{scratch}/in")
    date = sorted(os.listdir(f"{scratch}/in"))[-1]
    args = ["run_landed_files", f"{scratch}/in/{date}/*/*.json", "--date", date.removeprefix("date=")]
    with pytest.raises(SystemExit):
        main(args)
    assert main([*args, "--root", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out/results").count() > 0


def test_a_quiet_stream_reports_nothing(spark, scratch):
    lines = spark.sql("select 1L file_id, 1L line_no, date'2026-03-01' batch_date, timestamp_ntz'2026-03-01 10:00:00' arrival_time, '{broken' line")
    lines.write.parquet(f"{scratch}/log_lines.parquet")
    for batch in range(3):
        lines.write.mode("append").parquet(f"{scratch}/log_lines.parquet")
        assert streams.stream_ip_counts(spark, scratch, root=f"{scratch}/ips").count() == 0
        centroid = jobs.Centroid(0.0, 0.0, 0.0, 0.0)
        feed = streams._lines(spark, scratch)
        jobs.live_report_job(feed, f"{scratch}/live", f"{scratch}/ckpt", centroid, trigger=None).awaitTermination()
        assert jobs.read_live_report(spark, f"{scratch}/live").count() == 0
    assert streams.stream_dedup_deliveries(spark, scratch).first()["deliveries"] == 4


def test_centers_are_the_means_of_their_members(spark):
    spread = np.random.default_rng(1).uniform(size=(5000, 4))
    pts = spark.createDataFrame(spread.tolist(), clustering.POINT_COLUMNS)
    centers = np.array(clustering.fit_centers(pts))
    nearest = ((spread[:, None] - centers) ** 2).sum(2).argmin(1)
    for i, center in enumerate(centers):
        assert np.allclose(spread[nearest == i].mean(0), center, atol=1e-9)


def test_fewer_points_than_centers(spark):
    pts = spark.createDataFrame([[float(i)] * 4 for i in (0, 1, 5)] * 3, clustering.POINT_COLUMNS)
    table = clustering.cluster_table(pts, clustering.fit_centers(pts)).collect()
    assert len(table) == 4 and sorted(r["size"] for r in table) == [0, 3, 3, 3]
