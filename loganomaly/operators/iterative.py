"""Iterative refits of the centroid.

``robust_centroids`` refits each batch's centroid on the rows it does not
flag, until the unflagged set stops changing. Membership of a row in
``S(k+1)`` is a function of the centroid ``Ck`` alone, so an iteration needs
no per-row state: it joins the distinct feature values, with their counts, to the current and previous centroids
(one small row per batch still iterating), counts rows whose flag changed,
and aggregates the next centroid over unflagged rows, all in one pass with
map-side partial aggregation. Converged batches leave the loop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loganomaly.functions.scoring import weighted_distance
from loganomaly.operators.centroid import FEATURE_FOR_MEAN
from loganomaly.operators.joins import attach_small
from loganomaly.params import DetectorParams, DEFAULT_PARAMS
from loganomaly.schemas import CENTROID_COLUMNS
from loganomaly.session import materialize

PREV = {c: f"prev_{c}" for c in CENTROID_COLUMNS}


def _flag(params: DetectorParams, means: list[str]) -> Column:
    score = weighted_distance("response_time", "hour", "is_error", "method_idx", *means, params)
    return F.coalesce(score > F.lit(params.threshold), F.lit(False))


def _mean(member: Column, feature: str) -> Column:
    """The mean of a feature over the rows that ``weight`` counts; 0.0 when there are none."""
    known = member & F.col(feature).isNotNull()
    total = F.sum(F.when(known, F.col(feature) * F.col("weight")))
    return F.coalesce(total / F.sum(F.when(known, F.col("weight"))), F.lit(0.0))


def robust_centroids(
    features: DataFrame,
    by: str = "batch_date",
    params: DetectorParams = DEFAULT_PARAMS,
    max_iterations: int = 20,
) -> DataFrame:
    """Per batch: ``iterations``, the four means of the final centroid, ``flagged``."""
    # A flag depends on the four features alone, so rows equal in them are
    # counted once and every iteration reads only the distinct ones.
    names = list(FEATURE_FOR_MEAN.values())
    feats = materialize(features.groupBy(by, *names).agg(F.count(F.lit(1)).alias("weight")), "robust-features")
    start = feats.groupBy(by).agg(*[_mean(F.lit(True), src).alias(name) for name, src in FEATURE_FOR_MEAN.items()])
    state = start.select("*", *[F.lit(None).cast("double").alias(PREV[c]) for c in CENTROID_COLUMNS])
    finished: list[DataFrame] = []
    for k in range(max_iterations + 1):
        joined = attach_small(feats, state, [by])
        now = _flag(params, CENTROID_COLUMNS)
        before = F.lit(False) if k == 0 else _flag(params, [PREV[c] for c in CENTROID_COLUMNS])
        step = joined.groupBy(by).agg(
            F.count_if(now != before).alias("changed"),
            F.sum(F.when(now, F.col("weight")).otherwise(0)).cast("bigint").alias("flagged"),
            *[_mean(~now, src).alias(f"next_{name}") for name, src in FEATURE_FOR_MEAN.items()],
        )
        # The only table written per iteration: one row per batch still iterating.
        step = materialize(step.join(state.select(by, *CENTROID_COLUMNS), by), "robust-step")
        stop = (F.col("changed") == 0) | F.lit(k == max_iterations)
        finished.append(
            step.where(stop).select(
                by, F.lit(k).cast("int").alias("iterations"), *CENTROID_COLUMNS, "flagged"
            )
        )
        state = step.where(~stop).select(
            by,
            *[F.col(f"next_{c}").alias(c) for c in CENTROID_COLUMNS],
            *[F.col(c).alias(PREV[c]) for c in CENTROID_COLUMNS],
        )
        if state.isEmpty():
            break
    return reduce(DataFrame.unionByName, finished)
