"""Shared plan fragments over a folder of project tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loganomaly.operators.detector import detect
from loganomaly.operators.features import preprocess
from loganomaly.params import DetectorParams, DEFAULT_PARAMS
from loganomaly.schemas import FEATURE_COLUMNS, SCORED_SCHEMA
from loganomaly.session import prepare
from loganomaly.sources import store, tables


def features_all(spark: SparkSession, tables_dir: str, keep: Sequence[str] = (), date=None) -> DataFrame:
    """Features of every valid access-log row, with ``batch_date`` and raw ``keep`` columns first.

    With ``date``, only that landing batch is read (the filter reaches the scan).
    """
    prepare(spark)
    raw = tables.access_logs(spark, tables_dir)
    if date is not None:
        raw = raw.where(F.col("batch_date") == date_literal(date))
    raw_keep = [c for c in keep if c not in FEATURE_COLUMNS]
    return preprocess(raw, keep=["batch_date", *raw_keep])


def scored_all(
    spark: SparkSession,
    tables_dir: str,
    keep: Sequence[str] = (),
    params: DetectorParams = DEFAULT_PARAMS,
    date=None,
) -> DataFrame:
    """Every batch scored against its own centroid: ``batch_date, *keep``, scored columns.

    A batch's centroid depends only on its own rows, so restricting to
    ``date`` before fitting gives the same scores for that batch.
    """
    feats = features_all(spark, tables_dir, keep, date)
    return detect(feats, by=["batch_date"], params=params, keep=keep)


def published_flagged(spark: SparkSession, results: str, date=None) -> DataFrame:
    """The flagged rows of a published results store; raises when it does not exist."""
    prepare(spark)
    flagged = store.read_store(spark, results, SCORED_SCHEMA).where(F.col("prediction") == 1)
    return flagged if date is None else flagged.where(F.col("batch_date") == date_literal(date))


def resolve_date(df: DataFrame, date, column: str = "batch_date"):
    """``date`` as given, else the earliest value of ``column`` in ``df``."""
    if date is not None:
        return date
    row = df.agg(F.min(column).alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError(f"no {column} to choose a default from")
    return row["d"]


def date_literal(date) -> F.Column:
    return F.lit(str(date)).cast("date")
