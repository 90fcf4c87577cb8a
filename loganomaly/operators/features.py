"""Cleaning and request features.

``annotate`` types every raw record and marks whether its time is valid
without dropping anything, so that counts of raw, valid and bad rows come out
of one pass. ``preprocess`` keeps the valid rows and the feature columns. Both
are narrow transformations: no shuffle, and the parsing stays in generated
code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loganomaly.functions.parsing import (
    error_flag,
    event_time,
    finite_number,
    method_index,
    status_code,
)
from loganomaly.schemas import FEATURE_COLUMNS


def feature_columns(raw: DataFrame, error_floor: int | Column = 400) -> dict[str, Column]:
    """Feature expressions over the text columns of a raw record frame."""
    ts = event_time(F.col("timestamp"))
    status = status_code(F.col("status"))
    return {
        "ip": F.col("ip"),
        "event_time": ts,
        "label": F.col("label").cast("bigint"),
        "response_time": finite_number(F.col("response_time")),
        "hour": F.hour(ts),
        "is_error": error_flag(status, error_floor),
        "method_idx": method_index(F.col("method")),
        "status": status,
    }


def annotate(raw: DataFrame, keep: Sequence[str] = (), error_floor: int | Column = 400) -> DataFrame:
    """Every raw row with its features and a ``valid`` flag (time parsed)."""
    cols = feature_columns(raw, error_floor)
    typed = raw.select(
        *[F.col(c) for c in keep],
        *[expr.alias(name) for name, expr in cols.items()],
    )
    return typed.withColumn("valid", F.col("event_time").isNotNull())


def preprocess(raw: DataFrame, keep: Sequence[str] = (), error_floor: int | Column = 400) -> DataFrame:
    """Valid rows only, with ``keep`` columns first and then the eight features.

    Columns: ``ip, event_time, label, response_time, hour, is_error,
    method_idx, status``. Repeated rows are all kept; there is no key.
    """
    cols = feature_columns(raw, error_floor)
    typed = raw.select(
        *[F.col(c) for c in keep],
        *[expr.alias(name) for name, expr in cols.items()],
    )
    return typed.where(F.col("event_time").isNotNull()).select(*keep, *FEATURE_COLUMNS)


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows whose time is not valid, unchanged, with the reason.

    ``missing_time`` for a null time, ``bad_time`` otherwise. Together with
    ``preprocess`` this accounts for every raw row exactly once.
    """
    ts = event_time(F.col("timestamp"))
    reason = F.when(F.col("timestamp").isNull(), F.lit("missing_time")).otherwise(F.lit("bad_time"))
    return raw.where(ts.isNull()).select(*raw.columns, reason.alias("reason"))
