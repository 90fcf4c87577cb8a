"""Approximate profiles, threshold learning, alternative detectors and settings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loganomaly.functions.scoring import weighted_distance
from loganomaly.operators import classifier, clustering
from loganomaly.operators.iterative import robust_centroids
from loganomaly.operators.joins import attach_small
from loganomaly.operators.thresholds import best_f1_threshold
from loganomaly.plans.common import date_literal, features_all, scored_all
from loganomaly.session import materialize, materialize_spread, prepare, work_dir
from loganomaly.sources import tables

# Relative standard error of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error is about 1/accuracy of the rows.
LATENCY_ACCURACY = 10_000
SCORE_ACCURACY = 100_000
# Largest number of parameter sets scored in one pass.
SETTINGS_PER_PASS = 16


def approx_distinct_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date: exact valid rows and an HLL++ estimate of distinct addresses."""
    feats = features_all(spark, tables_dir)
    return feats.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.approx_count_distinct("ip", DISTINCT_RSD).cast("bigint").alias("distinct_ips"),
    )


def approx_heavy_hitter_ips(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Addresses sending at least ``share`` of all valid requests, with their counts.

    A first pass keeps a frequent-item sketch of at most ``2 / share`` addresses
    in each task, which loses none that frequent. A second pass counts these
    candidates exactly, so no other address is ever shuffled.
    """
    feats = features_all(spark, tables_dir).select("ip")
    candidates = feats.where("ip is not null").freqItems(["ip"], share / 2).first()[0] or []
    counts = feats.groupBy(F.when(F.col("ip").isin(candidates), F.col("ip")).alias("ip")).agg(F.count(F.lit(1)).alias("est_requests"))
    counts = materialize(counts, "frequent-addresses")
    n = counts.agg(F.sum("est_requests")).scalar()
    return counts.where(F.col("ip").isNotNull() & (F.col("est_requests") >= F.lit(share) * n))


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date: approximate p50, p90, p99 latency (Greenwald-Khanna sketches)."""
    feats = features_all(spark, tables_dir).where(F.col("response_time").isNotNull())
    agg = feats.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("response_time", [0.5, 0.9, 0.99], LATENCY_ACCURACY).alias("q"),
    )
    return agg.select("batch_date", "n", *[F.col("q")[i].alias(c) for i, c in enumerate(["p50", "p90", "p99"])])


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date: approximate score percentiles p50, p90, p99, p99.9."""
    scored = scored_all(spark, tables_dir).where(F.col("anomaly_score").isNotNull())
    agg = scored.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("anomaly_score", [0.5, 0.9, 0.99, 0.999], SCORE_ACCURACY).alias("q"),
    )
    names = ["p50", "p90", "p99", "p999"]
    return agg.select("batch_date", "n", *[F.col("q")[i].alias(c) for i, c in enumerate(names)])


def robust_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date: the centroid refitted on unflagged rows until stable."""
    return robust_centroids(features_all(spark, tables_dir))


def learned_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date: the score threshold with the best F1 against the labels."""
    return best_f1_threshold(scored_all(spark, tables_dir))


def setting_scores(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[tuple[Row, Column]]]:
    """All valid rows with the means of their batch, and each stored parameter set with its score of a row.

    Parameter sets are a small configuration table read to the driver. Each is
    a column over the same rows, so all are scored without multiplying rows.
    """
    prepare(spark)
    settings = tables.detector_settings(spark, tables_dir).orderBy("setting_id").collect()
    feats = features_all(spark, tables_dir)

    def err(floor) -> Column:
        return F.when(F.col("status") >= F.lit(int(floor)), F.lit(1.0)).otherwise(F.lit(0.0))

    floors = sorted({int(s["error_floor"]) for s in settings})
    means = {"m1": F.col("response_time"), "m2": F.col("hour"), "m4": F.col("method_idx")} | {f"m3_{f}": err(f) for f in floors}
    cents = feats.groupBy("batch_date").agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(name) for name, c in means.items()])
    return attach_small(feats, cents, ["batch_date"]), [
        (s, weighted_distance(
            "response_time", "hour", err(s["error_floor"]), "method_idx",
            "m1", "m2", f"m3_{int(s['error_floor'])}", "m4",
            latency_scale=float(s["latency_scale"]), hour_scale=float(s["hour_scale"]),
            error_weight=float(s["error_weight"]), method_scale=float(s["method_scale"])))
        for s in settings]


def score_with_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch scored under each stored parameter set: valid rows, flags, top score.

    All sets are scored in two passes over the rows (means, then scores); sets
    beyond ``SETTINGS_PER_PASS`` go to further passes.
    """
    rows, scores = setting_scores(spark, tables_dir)
    dates = tables.access_logs(spark, tables_dir).select("batch_date").distinct()
    parts = []
    for start in range(0, len(scores), SETTINGS_PER_PASS):
        chunk = scores[start:start + SETTINGS_PER_PASS]
        per_batch = rows.groupBy("batch_date").agg(
            F.count(F.lit(1)).alias("valid_rows"),
            *[F.count_if(score > F.lit(float(s["threshold"]))).alias(f"flagged_{i}") for i, (s, score) in enumerate(chunk)],
            *[F.max(score).alias(f"top_{i}") for i, (_, score) in enumerate(chunk)])
        pairs = F.array(*[
            F.struct(
                F.lit(int(s["setting_id"])).cast("bigint").alias("setting_id"),
                F.coalesce(F.col(f"flagged_{i}"), F.lit(0)).cast("bigint").alias("flagged"),
                F.col(f"top_{i}").alias("top_score"),
            )
            for i, (s, _) in enumerate(chunk)
        ])
        valid_rows = F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows")
        parts.append(dates.join(per_batch, "batch_date", "left").select("batch_date", valid_rows, F.inline(pairs)))
    return reduce(DataFrame.unionByName, parts).select("setting_id", "batch_date", "valid_rows", "flagged", "top_score")


def _fit_request_clusters(spark: SparkSession, tables_dir: str, k: int = 4):
    feats = features_all(spark, tables_dir)
    # Points are written once; k-means and the refinement steps re-read them.
    pts = materialize_spread(clustering.points(feats), "kmeans-points")
    return feats, pts, clustering.fit_centers(pts, k=k)


def kmeans_request_clusters(spark: SparkSession, tables_dir: str, k: int = 4, root: str | None = None) -> DataFrame:
    """Four clusters of requests on the scaled features; centers stored as a model table."""
    _, pts, centers = _fit_request_clusters(spark, tables_dir, k)
    table = clustering.cluster_table(pts, centers)
    path = f"{root or work_dir(spark, 'kmeans')}/centers"
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def kmeans_anomaly_scores(
    spark: SparkSession, tables_dir: str, k: int = 4, share: float = 0.01
) -> DataFrame:
    """Each request's distance to its nearest fitted center; the farthest ``share`` flagged.

    Anomalous traffic can form a cluster of its own, so a fixed distance
    would miss it; instead the cut is the approximate (1 - share) quantile
    of all distances, one sketch pass, applied as a scalar subquery.
    """
    feats, pts, centers = _fit_request_clusters(spark, tables_dir, k)
    _, dist = clustering.nearest(centers)
    cut = pts.select(dist.alias("d")).agg(F.percentile_approx("d", 1.0 - share, SCORE_ACCURACY)).scalar()
    return clustering.distance_scores(feats, centers, cut, keep=["batch_date"])


def label_classifier(spark: SparkSession, tables_dir: str, test_date=None) -> DataFrame:
    """Train on the labels of every batch before ``test_date`` (default: the last) and predict it."""
    feats = features_all(spark, tables_dir)
    if test_date is None:
        test_date = feats.agg(F.max("batch_date")).first()[0]
    day = date_literal(test_date)
    model = classifier.train(feats.where(F.col("batch_date") < day))
    test = feats.where(F.col("batch_date") == day)
    return classifier.predict(model, test).select(
        "batch_date", "ip", "event_time", F.col("status").cast("bigint").alias("status"),
        "response_time", "label", "probability", "prediction",
    )
