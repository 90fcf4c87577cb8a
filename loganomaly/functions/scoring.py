"""The anomaly score and the flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loganomaly.params import DetectorParams, DEFAULT_PARAMS


def _c(x: Column | str | float) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def weighted_distance(
    response_time: Column | str,
    hour: Column | str,
    is_error: Column | str,
    method_idx: Column | str,
    m_response_time: Column | str,
    m_hour: Column | str,
    m_is_error: Column | str,
    m_method_idx: Column | str,
    params: DetectorParams = DEFAULT_PARAMS,
    latency_scale: Column | float | None = None,
    hour_scale: Column | float | None = None,
    error_weight: Column | float | None = None,
    method_scale: Column | float | None = None,
) -> Column:
    """Weighted Euclidean distance of a request's features from a centroid.

    ``sqrt(((rt-m1)/ls)^2 + ((h-m2)/hs)^2 + ((e-m3)*ew)^2 + ((m-m4)/ms)^2)``:
    the error term is multiplied, the others divided. A null latency gives a
    null score. Scales may be columns (per parameter set) or numbers.
    """
    ls = _c(params.latency_scale if latency_scale is None else latency_scale)
    hs = _c(params.hour_scale if hour_scale is None else hour_scale)
    ew = _c(params.error_weight if error_weight is None else error_weight)
    ms = _c(params.method_scale if method_scale is None else method_scale)
    d1 = (_c(response_time) - _c(m_response_time)) / ls
    d2 = (_c(hour) - _c(m_hour)) / hs
    d3 = (_c(is_error) - _c(m_is_error)) * ew
    d4 = (_c(method_idx) - _c(m_method_idx)) / ms
    return F.sqrt(d1 * d1 + d2 * d2 + d3 * d3 + d4 * d4)


def threshold_flag(score: Column | str, threshold: Column | float = 2.0) -> Column:
    """1 when the score is strictly above the threshold, else 0; null gives 0."""
    return F.when(_c(score) > _c(threshold), F.lit(1)).otherwise(F.lit(0))
