"""The batch centroid: the mean request profile scores are measured from.

Means are taken over all valid rows of a batch, anomalies included, of
``response_time`` (nulls skipped), ``hour``, ``is_error`` and ``method_idx``;
a mean over no values is 0.0. The aggregate is partial on the map side, so
one hot batch costs one partial row per task in the shuffle, never its rows.
Never compute it as an unpartitioned window: that moves a whole batch to
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


FEATURE_FOR_MEAN = {
    "mean_response_time": "response_time",
    "mean_hour": "hour",
    "mean_is_error": "is_error",
    "mean_method_idx": "method_idx",
}


def centroid_aggregates(valid: Column | None = None) -> list[Column]:
    """``n_rows`` and the four means; ``valid`` restricts them to valid rows."""

    def only(c: str) -> Column:
        return F.col(c) if valid is None else F.when(valid, F.col(c))

    n_rows = F.count(F.lit(1)) if valid is None else F.count_if(valid)
    return [n_rows.alias("n_rows")] + [
        F.coalesce(F.avg(only(src)), F.lit(0.0)).alias(name)
        for name, src in FEATURE_FOR_MEAN.items()
    ]


def fit_centroids(features: DataFrame, by: Sequence[str] = ("batch_date",)) -> DataFrame:
    """One centroid row per value of ``by`` over valid feature rows.

    Columns: ``*by, n_rows, mean_response_time, mean_hour, mean_is_error,
    mean_method_idx``. With ``by`` empty the result is one row.
    """
    if by:
        return features.groupBy(*by).agg(*centroid_aggregates())
    return features.agg(*centroid_aggregates())


def fit_centroids_annotated(annotated: DataFrame, by: Sequence[str] = ("batch_date",)) -> DataFrame:
    """Centroids from annotated raw rows, so batches without valid rows get 0.0."""
    return annotated.groupBy(*by).agg(*centroid_aggregates(F.col("valid")))
