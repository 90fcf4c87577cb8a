"""Batch jobs that write stores and publish the results table.

Store layout under a job root (by default a fresh folder in the shared work
area): ``raw/date=D`` landed lines, ``features/date=D``, ``results/date=D``,
``quarantine/date=D``, ``validation/date=D`` and ``centroids``. Every job
that replaces a date replaces only that date, so reruns add nothing and
other dates stay untouched.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loganomaly.operators.centroid import centroid_aggregates, fit_centroids_annotated
from loganomaly.operators.detector import detect, score_against
from loganomaly.operators.features import annotate, preprocess, quarantine
from loganomaly.operators.validation import validation_counts
from loganomaly.params import DEFAULT_PARAMS, DetectorParams
from loganomaly.plans.common import date_literal, features_all, resolve_date
from loganomaly.schemas import ACCESS_LOGS_SCHEMA, FEATURES_SCHEMA, SCORED_SCHEMA
from loganomaly.session import prepare, work_dir
from loganomaly.sources import catalog, store, tables
from loganomaly.sources.jsonl import read_json_records
from loganomaly.sources.landing import land_files, land_lines

log = logging.getLogger("loganomaly")


@dataclass
class BatchRun:
    """Outcome of scoring one batch: where results went and what was counted."""

    date: object
    path: str
    flagged: int
    null_scores: int


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    return root.rstrip("/") if root else work_dir(spark, name)


def _access_logs_of(spark: SparkSession, tables_dir: str, date) -> DataFrame:
    raw = tables.access_logs(spark, tables_dir)
    return raw.where(F.col("batch_date") == date_literal(date))


def store_features(raw: DataFrame, root: str, date) -> str:
    """Clean one batch of raw records and replace its feature set."""
    return store.replace_batch(preprocess(raw), f"{root}/features", date)


def score_and_store(
    spark: SparkSession, root: str, date, params: DetectorParams = DEFAULT_PARAMS
) -> BatchRun:
    """Fit and score batch ``date`` from its stored features; replace its results.

    The flagged and null-score counts are observed during the write itself,
    so counting costs no extra pass.
    """
    feats = store.read_batch(spark, f"{root}/features", date, FEATURES_SCHEMA)
    scored = detect(feats, by=[], params=params)
    obs = Observation()
    observed = scored.observe(
        obs,
        F.count_if(F.col("prediction") == 1).alias("flagged"),
        F.count_if(F.col("anomaly_score").isNull()).alias("null_scores"),
    )
    path = store.replace_batch(observed, f"{root}/results", date)
    counts = obs.get
    run = BatchRun(date, path, int(counts.get("flagged", 0)), int(counts.get("null_scores", 0)))
    log.info("batch %s scored: %d flagged, %d null scores", date, run.flagged, run.null_scores)
    return run


def preprocess_batch(spark: SparkSession, tables_dir: str, date=None, root: str | None = None) -> DataFrame:
    """Clean landing batch ``date`` (default: the earliest) and write its features under date=D.

    Returns the written feature set, read back.
    """
    prepare(spark)
    date = resolve_date(tables.access_logs(spark, tables_dir), date)
    root = _root(spark, root, "preprocess_batch")
    path = store_features(_access_logs_of(spark, tables_dir, date), root, date)
    return spark.read.schema(FEATURES_SCHEMA).parquet(path)


def detect_batch(spark: SparkSession, tables_dir: str, date=None, root: str | None = None) -> DataFrame:
    """Fit batch ``date``'s centroid and score its requests; write results under date=D.

    Returns the written results, read back. Flagged and null-score counts are
    logged.
    """
    prepare(spark)
    date = resolve_date(tables.access_logs(spark, tables_dir), date)
    root = _root(spark, root, "detect_batch")
    store_features(_access_logs_of(spark, tables_dir, date), root, date)
    run = score_and_store(spark, root, date)
    return spark.read.schema(SCORED_SCHEMA).parquet(run.path)


def fit_centroid(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Fit every landing batch's centroid and store them as a table.

    One row per batch date of access_logs (0.0 means where a batch has no
    valid rows): ``batch_date, n_rows, mean_response_time, mean_hour,
    mean_is_error, mean_method_idx``.
    """
    prepare(spark)
    root = _root(spark, root, "fit_centroid")
    ann = annotate(tables.access_logs(spark, tables_dir), keep=["batch_date"])
    cents = fit_centroids_annotated(ann)
    path = f"{root}/centroids"
    cents.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_all_batches(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Score every landing date as its own batch; write features and results by date.

    Scoring reads the written feature store, so raw text is parsed once.
    Returns the results store read back, with ``batch_date`` first.
    """
    prepare(spark)
    root = _root(spark, root, "run_all_batches")
    dates = tables.access_logs(spark, tables_dir).select("batch_date")
    store.write_batches(features_all(spark, tables_dir), f"{root}/features", dates=dates)
    feats = store.read_store(spark, f"{root}/features", FEATURES_SCHEMA)
    store.write_batches(detect(feats, by=["batch_date"]), f"{root}/results", dates=dates)
    return store.read_store(spark, f"{root}/results", SCORED_SCHEMA)


def rerun_date(spark: SparkSession, raw: DataFrame, root: str, date) -> BatchRun:
    """Run one date again from its raw records, replacing exactly that date."""
    store_features(raw, root, date)
    return score_and_store(spark, root, date)


def rerun_batch(spark: SparkSession, tables_dir: str, date=None, root: str | None = None) -> DataFrame:
    """Write all batches, then run ``date`` again twice; return the whole results store.

    The result equals a single run: the date is replaced, not appended.
    """
    prepare(spark)
    date = resolve_date(tables.access_logs(spark, tables_dir), date)
    root = _root(spark, root, "rerun_batch")
    run_all_batches(spark, tables_dir, root)
    for _ in range(2):
        rerun_date(spark, _access_logs_of(spark, tables_dir, date), root, date)
    return store.read_store(spark, f"{root}/results", SCORED_SCHEMA)


def run_batch(spark: SparkSession, tables_dir: str, date=None, root: str | None = None) -> DataFrame:
    """Entry job for one date: raw lines to published results, safe to rerun.

    Lands the date's log lines in one flat folder, reads them as JSON with
    the explicit text schema, writes features and results under date=D,
    publishes validation counts, and registers and refreshes the results
    table. Returns the published rows of that date.
    """
    prepare(spark)
    lines_all = tables.log_lines(spark, tables_dir)
    date = resolve_date(lines_all, date)
    root = _root(spark, root, "run_batch")
    lines = lines_all.where(F.col("batch_date") == date_literal(date))
    landed = land_lines(lines, f"{root}/raw", date)
    return process_landed(spark, landed, root, date)


def run_landed_files(spark: SparkSession, source: str, date, root: str) -> DataFrame:
    """The same job for JSON Lines files on storage: land the files matched by
    ``source`` (for example ``…/date=D/*/*.json``, the class folders of one date)
    in one flat folder, then process it like ``run_batch``. Raises when nothing
    matches ``source``.
    """
    prepare(spark)
    landed = land_files(spark, source, f"{root.rstrip('/')}/raw", date)
    return process_landed(spark, landed, root.rstrip("/"), date)


def process_landed(spark: SparkSession, landed: str, root: str, date) -> DataFrame:
    """Read a landed flat folder with the explicit text schema and run the batch.

    Publishes validation counts, replaces the date's features and results,
    registers and refreshes ``detected_anomalies``, and returns its rows of
    ``date``.
    """
    log.info("batch %s landed in %d files", date, store.file_count(spark, landed))
    records = read_json_records(spark, landed)
    store.replace_batch(validation_counts(records.withColumn("batch_date", date_literal(date))),
                        f"{root}/validation", date)
    store_features(records, root, date)
    score_and_store(spark, root, date)
    table = catalog.register_table(spark, f"{root}/results", catalog.RESULTS_TABLE)
    return table.where(F.col("date") == date_literal(date)).drop("date")


def publish_results_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write all scored batches by date, register them as ``detected_anomalies``, query it."""
    prepare(spark)
    root = _root(spark, root, "publish_results_table")
    run_all_batches(spark, tables_dir, root)
    catalog.register_table(spark, f"{root}/results", catalog.RESULTS_TABLE)
    return catalog.query_table(spark, f"SELECT * FROM {catalog.RESULTS_TABLE}")


def quarantine_bad_records(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Raw records that cleaning drops, with the reason, written under date=batch_date."""
    prepare(spark)
    root = _root(spark, root, "quarantine")
    records = tables.access_logs(spark, tables_dir)
    store.write_batches(quarantine(records), f"{root}/quarantine", dates=records.select("batch_date"))
    body = [f for f in ACCESS_LOGS_SCHEMA.fields if f.name != "batch_date"]
    schema = T.StructType(body + [T.StructField("reason", T.StringType())])
    back = store.read_store(spark, f"{root}/quarantine", schema)
    return back.select(*ACCESS_LOGS_SCHEMA.fieldNames(), "reason")


def stored_centroid(spark: SparkSession, centroids: str, date) -> DataFrame:
    """Batch ``date``'s row of a centroid table written by ``fit_centroid``."""
    table = spark.read.parquet(centroids)
    return table.where(F.col("batch_date") == date_literal(date)).drop("batch_date")


def score_with_centroid(
    spark: SparkSession, tables_dir: str, date=None, centroids: str | None = None
) -> DataFrame:
    """Score every valid record of every date against batch ``date``'s fixed centroid.

    With ``centroids`` (the folder ``fit_centroid`` wrote), the stored centroid
    is used as is; otherwise it is fitted from the batch first.
    """
    prepare(spark)
    date = resolve_date(tables.access_logs(spark, tables_dir), date)
    feats = features_all(spark, tables_dir)
    if centroids is not None:
        fixed = stored_centroid(spark, centroids, date)
    else:
        fixed = feats.where(F.col("batch_date") == date_literal(date)).agg(*centroid_aggregates())
    return score_against(feats, fixed, by=[], keep=["batch_date"])


def rebatch_by_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches formed by the event date instead of the landing date, each with its centroid."""
    feats = features_all(spark, tables_dir).withColumn("date", F.to_date("event_time")).drop("batch_date")
    return detect(feats, by=["date"])
