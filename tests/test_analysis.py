"""Approximate reports within their error bounds, iterative fits against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from conftest import duck, tables_dir
from loganomaly.operators import classifier
from loganomaly.plans import analysis
from loganomaly.plans.common import features_all, scored_all
from loganomaly.plans.sql import sql_for


def _duck_features(sf_dir: str):
    con = duck(sf_dir)
    prelude = sql_for("run_all_batches").split("\nSELECT batch_date, ip")[0]
    return con.execute(prelude + "\nSELECT * FROM features").df()


def _rank_ok(values: np.ndarray, v: float, q: float, e: float) -> bool:
    n = len(values)
    return (values <= v).sum() >= (q - e) * n and (values >= v).sum() >= (1 - q - e) * n


def test_approx_score_quantiles_rank_error_and_order(spark):
    scored = scored_all(spark, tables_dir("sf0.01")).where("anomaly_score IS NOT NULL")
    pdf = scored.select("batch_date", "anomaly_score").toPandas()
    groups = {k: g["anomaly_score"].to_numpy() for k, g in pdf.groupby("batch_date")}
    for r in analysis.approx_score_quantiles(spark, tables_dir("sf0.01")).collect():
        vals = groups[r["batch_date"]]
        assert r["p50"] <= r["p90"] <= r["p99"] <= r["p999"]
        for q, c in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"), (0.999, "p999")):
            assert _rank_ok(vals, r[c], q, 0.0005), (r["batch_date"], c)


def _brute_robust(pdf, max_iter=20):
    out = {}
    for d, g in pdf.groupby("batch_date"):
        rt, h, e, m = (g[c].to_numpy(dtype=float) for c in ("response_time", "hour", "is_error", "method_idx"))
        members = np.ones(len(g), dtype=bool)
        k = 0
        while True:
            def mean(x):
                sel = x[members & ~np.isnan(x)]
                return float(sel.mean()) if len(sel) else 0.0
            c = (mean(rt), mean(h), mean(e), mean(m))
            s = np.sqrt(((rt - c[0]) / 5000) ** 2 + ((h - c[1]) / 24) ** 2 + ((e - c[2]) * 5) ** 2 + ((m - c[3]) / 2) ** 2)
            nxt = ~(s > 2.0)
            if (nxt == members).all() or k == max_iter:
                out[d] = (k, c, int((~nxt).sum()))
                break
            members, k = nxt, k + 1
    return out


def test_robust_centroid_matches_brute_force(spark):
    sf = tables_dir("sf0.001")
    pdf = features_all(spark, sf).select("batch_date", "response_time", "hour", "is_error", "method_idx").toPandas()
    pdf["response_time"] = pdf["response_time"].astype(float)
    want = _brute_robust(pdf)
    got = {r["batch_date"]: r for r in analysis.robust_centroid(spark, sf).collect()}
    assert set(got) == set(want)
    for d, (k, c, flagged) in want.items():
        r = got[d]
        assert r["iterations"] == k and r["flagged"] == flagged
        for name, v in zip(("mean_response_time", "mean_hour", "mean_is_error", "mean_method_idx"), c):
            assert r[name] == pytest.approx(v, rel=1e-9, abs=1e-9)


def test_kmeans_laws(spark, scratch):
    sf = tables_dir("sf0.001")
    table = analysis.kmeans_request_clusters(spark, sf, root=scratch).orderBy("cluster").collect()
    assert len(table) == 4
    pts = features_all(spark, sf).where("response_time IS NOT NULL").toPandas()
    x = np.column_stack([pts["response_time"] / 5000, pts["hour"] / 24, pts["is_error"] * 5, pts["method_idx"] / 2])
    centers = np.array([[r["c1"], r["c2"], r["c3"], r["c4"]] for r in table])
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    assert sum(r["size"] for r in table) == len(x)
    for i, r in enumerate(table):
        members = x[nearest == i]
        assert len(members) == r["size"]
        if len(members):
            assert np.allclose(members.mean(axis=0), centers[i], rtol=1e-6, atol=1e-9)
    assert all(r["size"] > 0 for r in table)


def test_kmeans_scores_flag_the_farthest_share(spark):
    rows = analysis.kmeans_anomaly_scores(spark, tables_dir("sf0.001")).collect()
    dists = sorted(r["distance"] for r in rows if r["distance"] is not None)
    flagged = [r["distance"] for r in rows if r["prediction"] == 1]
    assert all(r["distance"] is not None for r in rows if r["prediction"] == 1)
    assert 0 < len(flagged) <= 0.02 * len(dists) + 1
    kept = [r["distance"] for r in rows if r["prediction"] == 0 and r["distance"] is not None]
    assert min(flagged) >= max(kept)


def test_label_classifier_beats_the_majority_guess(spark):
    out = analysis.label_classifier(spark, tables_dir("sf0.01")).where("label IS NOT NULL").toPandas()
    accuracy = float((out["prediction"] == out["label"]).mean())
    majority = max(float(out["label"].mean()), 1 - float(out["label"].mean()))
    assert accuracy > majority
    tp = int(((out["prediction"] == 1) & (out["label"] == 1)).sum())
    assert tp > 0 and not math.isnan(accuracy)


def test_training_rows_are_dealt_out_by_number(spark, scratch):
    spark.range(20_000).selectExpr("1.0 AS f_latency").coalesce(1).write.parquet(scratch + "/rows")
    stored = spark.read.parquet(scratch + "/rows")
    dealt = classifier.in_small_tasks(stored, 1000)
    sizes = dealt.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(sizes) == 20 and sum(sizes) == 20_000 and max(sizes) < 1500
    assert classifier.in_small_tasks(stored, 100_000).rdd.getNumPartitions() == stored.rdd.getNumPartitions()


def test_threshold_learning_is_the_same_with_many_small_slices(spark):
    from loganomaly.operators.thresholds import best_f1_threshold

    scored = scored_all(spark, tables_dir("sf0.001"))
    one = sorted(tuple(r) for r in best_f1_threshold(scored).collect())
    many = sorted(tuple(r) for r in best_f1_threshold(scored, slice_rows=7).collect())
    assert len(one) == len(many) > 0
    for a, b in zip(one, many):
        assert a[0] == b[0] and a[5] == b[5]
        assert a[1:5] == pytest.approx(b[1:5])


def test_sweep_and_settings_laws(spark):
    from pyspark.sql import functions as F

    from loganomaly.plans import reports

    sf = tables_dir("sf0.01")
    flagged = {r[0]: r[1] for r in scored_all(spark, sf).groupBy("batch_date")
               .agg(F.count_if(F.col("prediction") == 1)).collect()}
    sweep = {}
    for r in reports.threshold_sweep(spark, sf).collect():
        sweep.setdefault(r["batch_date"], []).append((r["threshold"], r["flagged"]))
    for d, pairs in sweep.items():
        counts = [n for _, n in sorted(pairs)]
        assert counts == sorted(counts, reverse=True)
        assert dict(pairs)[2.0] == flagged.get(d, 0)
    default = spark.read.parquet(f"{sf}/detector_settings.parquet").where(
        (F.col("threshold") == 2.0) & (F.col("latency_scale") == 5000.0) & (F.col("hour_scale") == 24.0)
        & (F.col("error_weight") == 5.0) & (F.col("method_scale") == 2.0) & (F.col("error_floor") == 400)
    ).select("setting_id").collect()
    assert default
    ids = {r[0] for r in default}
    for r in analysis.score_with_settings(spark, sf).collect():
        if r["setting_id"] in ids:
            assert r["flagged"] == flagged.get(r["batch_date"], 0)
