"""k-means over the scaled request features, and distance-to-nearest-center scores.

A request's point is ``(response_time/5000, hour/24, is_error*5,
method_idx/2)``: the detector's own scaling, so Euclidean distance here is
the detector's distance. Spark ML's k-means (k-means|| seeding) fits the
centers; Lloyd steps written as DataFrame aggregates then run until the
assignment is a fixed point, so every row is nearest its own center and
each center is the mean of its members. Only the k centers (model
parameters) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loganomaly.params import DetectorParams, DEFAULT_PARAMS
from loganomaly.session import materialize_spread

POINT_COLUMNS = ["p1", "p2", "p3", "p4"]


def points(features: DataFrame, params: DetectorParams = DEFAULT_PARAMS, keep: Sequence[str] = ()) -> DataFrame:
    """Scaled points of rows with a latency."""
    return features.where(F.col("response_time").isNotNull()).select(
        *keep,
        (F.col("response_time") / params.latency_scale).alias("p1"),
        (F.col("hour") / params.hour_scale).alias("p2"),
        (F.col("is_error") * params.error_weight).alias("p3"),
        (F.col("method_idx") / params.method_scale).alias("p4"),
    )


def _sq_dist(center: Sequence[float]) -> Column:
    terms = [(F.col(p) - F.lit(float(c))) * (F.col(p) - F.lit(float(c))) for p, c in zip(POINT_COLUMNS, center)]
    return terms[0] + terms[1] + terms[2] + terms[3]


def nearest(centers: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(cluster index, distance) of the nearest center; ties go to the lower index."""
    d = [_sq_dist(c) for c in centers]
    best_d = F.least(*d) if len(d) > 1 else d[0]
    idx = F.lit(len(d) - 1)
    for i in range(len(d) - 2, -1, -1):
        idx = F.when(d[i] == best_d, F.lit(i)).otherwise(idx)
    return idx.cast("int"), F.sqrt(best_d)


def _assign_stats(pts: DataFrame, centers: list[list[float]]) -> list[tuple[int, list[float]]]:
    cluster, _ = nearest(centers)
    stats = pts.select(cluster.alias("cluster"), "weight", *POINT_COLUMNS).groupBy("cluster").agg(
        *[(F.sum(F.col(p) * F.col("weight")) / F.sum("weight")).alias(p) for p in POINT_COLUMNS])
    return [(r["cluster"], [r[p] for p in POINT_COLUMNS]) for r in stats.collect()]


def fit_centers(pts: DataFrame, k: int = 4, seed: int = 7, most_steps: int = 10_000) -> list[list[float]]:
    """``k`` centers of a k-means fit refined to a Lloyd fixed point.

    Equal points are fitted once, weighted by their number. With fewer than
    ``k`` distinct points the last center is repeated; a repeated center has
    no members. Raises when ``most_steps`` steps do not reach a fixed point.
    """
    weighted = materialize_spread(pts.groupBy(*POINT_COLUMNS).agg(F.count(F.lit(1)).alias("weight")), "kmeans-weighted")
    few = weighted.limit(k + 1).select(*POINT_COLUMNS).collect()
    if len(few) <= k:
        centers = [list(map(float, r)) for r in sorted(few)] or [[0.0] * len(POINT_COLUMNS)]
    else:
        vec = VectorAssembler(inputCols=POINT_COLUMNS, outputCol="features").transform(weighted)
        model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, weightCol="weight").fit(vec)
        centers = [list(map(float, c)) for c in model.clusterCenters()]
    centers += [centers[-1]] * (k - len(centers))
    for _ in range(most_steps):
        new = [list(c) for c in centers]
        for i, mean in _assign_stats(weighted, centers):
            new[i] = mean
        moved = max(
            abs(a - b) / max(1.0, abs(b)) for c0, c1 in zip(centers, new) for a, b in zip(c0, c1)
        )
        centers = new
        if moved <= 1e-12:
            return centers
    raise RuntimeError(f"k-means reached no fixed point in {most_steps} steps")


def cluster_table(pts: DataFrame, centers: list[list[float]]) -> DataFrame:
    """One row per center: ``cluster, c1..c4, size``, centers as the mean of their members."""
    cluster, _ = nearest(centers)
    spark = pts.sparkSession
    model = spark.createDataFrame(
        [(i, *c) for i, c in enumerate(centers)],
        "cluster int, m1 double, m2 double, m3 double, m4 double",
    )
    members = pts.select(cluster.alias("cluster"), *POINT_COLUMNS).groupBy("cluster").agg(
        *[F.avg(p).alias(f"c{j + 1}") for j, p in enumerate(POINT_COLUMNS)],
        F.count(F.lit(1)).alias("size"),
    )
    out = model.join(members, "cluster", "left")
    return out.select(
        "cluster",
        *[F.coalesce(F.col(f"c{j}"), F.col(f"m{j}")).alias(f"c{j}") for j in range(1, 5)],
        F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"),
    ).orderBy("cluster")


def distance_scores(
    features: DataFrame,
    centers: list[list[float]],
    threshold: float | Column = 2.0,
    params: DetectorParams = DEFAULT_PARAMS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Each row's nearest cluster and its distance; flagged when the distance exceeds ``threshold``.

    ``threshold`` may be a number or a Column (for example a scalar subquery).
    Rows without a latency get a null cluster and distance and are not flagged.
    """
    has_rt = F.col("response_time").isNotNull()
    pts = features.select(
        "*",
        (F.col("response_time") / params.latency_scale).alias("p1"),
        (F.col("hour") / params.hour_scale).alias("p2"),
        (F.col("is_error") * params.error_weight).alias("p3"),
        (F.col("method_idx") / params.method_scale).alias("p4"),
    )
    cluster, dist = nearest(centers)
    return pts.select(
        *keep,
        "ip", "event_time", F.col("status").cast("bigint").alias("status"), "response_time", "label",
        F.when(has_rt, cluster).alias("cluster"),
        F.when(has_rt, dist).alias("distance"),
        F.when(has_rt & (dist > (threshold if isinstance(threshold, Column) else F.lit(threshold))), F.lit(1))
        .otherwise(F.lit(0)).alias("prediction"),
    )
