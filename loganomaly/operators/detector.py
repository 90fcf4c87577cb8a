"""Scoring requests against their batch centroid.

``detect`` fits the centroid of each batch and scores every request of that
batch against it. The plan is two passes over the features: a partial
aggregate for the centroids (checkpointed, a few bytes per batch), then a
map-only pass joining each row to its batch's centroid by broadcast. No log
row is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loganomaly.functions.scoring import threshold_flag, weighted_distance
from loganomaly.operators.centroid import fit_centroids
from loganomaly.operators.joins import attach_small
from loganomaly.params import DetectorParams, DEFAULT_PARAMS


def _score_projection(with_centroid: DataFrame, by: Sequence[str], keep: Sequence[str], params: DetectorParams) -> DataFrame:
    score = weighted_distance(
        "response_time", "hour", "is_error", "method_idx",
        "mean_response_time", "mean_hour", "mean_is_error", "mean_method_idx",
        params,
    )
    scored = with_centroid.select(
        *by,
        *keep,
        "ip",
        "event_time",
        F.col("status").cast("bigint").alias("status"),
        "response_time",
        "label",
        score.alias("anomaly_score"),
    )
    return scored.select(
        *by,
        *keep,
        "ip", "event_time", "status", "response_time", "label", "anomaly_score",
        threshold_flag("anomaly_score", params.threshold).alias("prediction"),
        F.lit(0).alias("cluster"),
    )


def score_against(
    features: DataFrame,
    centroids: DataFrame,
    by: Sequence[str] = ("batch_date",),
    params: DetectorParams = DEFAULT_PARAMS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score feature rows against given centroids.

    With ``by`` non-empty, each row meets the centroid of its own key (rows
    whose key has no centroid are dropped); the per-key centroid table is
    joined by broadcast only when its row count is within bounds. With ``by``
    empty, ``centroids`` must hold exactly one row and every row is scored
    against it.
    Output: ``*by, *keep`` then the scored columns
    ``ip, event_time, status, response_time, label, anomaly_score, prediction, cluster``.
    """
    means = centroids.select(*by, "mean_response_time", "mean_hour", "mean_is_error", "mean_method_idx")
    if by:
        joined = attach_small(features, means, by)
    else:
        # One centroid for all rows is a fixed-size model (four numbers): fit it,
        # then apply it as literals, which keeps scoring and any filter on the
        # flag inside generated code.
        row = means.first()
        joined = features.select(
            "*",
            *[F.lit(float(row[c]) if row is not None and row[c] is not None else 0.0).alias(c)
              for c in ("mean_response_time", "mean_hour", "mean_is_error", "mean_method_idx")],
        )
    return _score_projection(joined, by, keep, params)


def detect(
    features: DataFrame,
    by: Sequence[str] = ("batch_date",),
    params: DetectorParams = DEFAULT_PARAMS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Fit each batch's centroid over its rows and score the same rows.

    The centroid averages all rows, anomalies included, so adding rows moves
    every score of the batch. If more than about 40% of a batch are errors the
    error term alone flags every successful request; this is the detector's
    defined behaviour.
    """
    return score_against(features, fit_centroids(features, by), by, params, keep)
