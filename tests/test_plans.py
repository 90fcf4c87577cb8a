"""Physical plans: JVM-only scoring, checked broadcast, bounded top-k, pruned scans."""

from __future__ import annotations

from conftest import tables_dir
from loganomaly.plans import reports
from loganomaly.plans.common import scored_all


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_python_and_broadcasts_centroids(spark):
    scored = scored_all(spark, tables_dir("sf0.001"))
    plan = plan_of(scored)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_top_k_is_take_ordered(spark):
    top = reports.top_anomalies(spark, tables_dir("sf0.001"))
    assert "TakeOrderedAndProject" in plan_of(top)


def test_scan_reads_only_needed_columns(spark):
    df = reports.anomaly_stats(spark, tables_dir("sf0.001"))
    df.collect()
    schemas = [line.split("ReadSchema: ")[1] for line in plan_of(df).split("\n") if "ReadSchema: " in line]
    assert schemas
    for schema in schemas:
        assert "url" not in schema and "file_id" not in schema and "line_no" not in schema


def test_per_batch_top_k_limits_before_shuffle(spark):
    df = reports.top_anomalies_by_batch(spark, tables_dir("sf0.001"))
    df.collect()
    assert "WindowGroupLimit" in plan_of(df)


def test_small_side_falls_back_to_a_shuffle_join_beyond_its_bound(spark):
    from pyspark.sql import functions as F

    from loganomaly.operators.centroid import fit_centroids
    from loganomaly.operators.joins import attach_small
    from loganomaly.plans.common import features_all

    feats = features_all(spark, tables_dir("sf0.001"))
    cents = fit_centroids(feats, ["batch_date"])
    narrow = attach_small(feats, cents, ["batch_date"])
    assert "BroadcastHashJoin" in plan_of(narrow)
    cols = ["batch_date", "ip", "event_time", "mean_response_time"]
    b = sorted(map(tuple, narrow.select(*cols).fillna("").collect()), key=str)
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wide = attach_small(feats, cents, ["batch_date"], max_broadcast_rows=0)
        assert "SortMergeJoin" in plan_of(wide)
        a = sorted(map(tuple, wide.select(*cols).fillna("").collect()), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    assert a == b and len(a) == feats.count()
    assert narrow.where(F.col("mean_hour").isNull()).count() == 0
