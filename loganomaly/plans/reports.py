"""Reports over scored batches.

"Scored rows" are every valid access-log record scored against the centroid
of its own landing date. Repeated rows each count everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loganomaly.operators import profiles
from loganomaly.operators import reports as rep
from loganomaly.operators.centroid import centroid_aggregates
from loganomaly.operators.detector import detect, score_against
from loganomaly.operators.features import annotate
from loganomaly.operators.validation import validation_counts
from loganomaly.params import DEFAULT_PARAMS, DetectorParams
from loganomaly.plans.common import features_all, published_flagged, scored_all
from loganomaly.schemas import CENTROID_COLUMNS, FEATURE_COLUMNS
from loganomaly.session import materialize, prepare
from loganomaly.sources import tables

SWEEP_THRESHOLDS = [0.5 * i for i in range(1, 13)]


def single_batch_top_anomalies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The whole log as one batch with one centroid: its k most anomalous requests.

    Columns: ``rank, ip, time, score, resp_time, status, total_anomalies``,
    where ``total_anomalies`` counts every flagged row of the batch.
    """
    feats = features_all(spark, tables_dir).drop("batch_date")
    scored = detect(feats, by=[], params=DEFAULT_PARAMS)
    return rep.top_anomalies_with_total(scored, k)


def _scored_for(spark: SparkSession, tables_dir: str, date=None, results: str | None = None) -> DataFrame:
    """The scored rows that a dashboard report needs.

    With ``results``, the folder of a published results store, only its
    flagged rows are read; a missing store raises. Otherwise the raw tables
    are scored.
    """
    return scored_all(spark, tables_dir, date=date) if results is None else published_flagged(spark, results, date)


def top_anomalies(
    spark: SparkSession, tables_dir: str, date=None, k: int = 10, results: str | None = None
) -> DataFrame:
    """The k highest-scoring flagged requests over all batches (or batch ``date``)."""
    return rep.top_anomalies(_scored_for(spark, tables_dir, date, results), k)


def anomaly_stats(spark: SparkSession, tables_dir: str, date=None, results: str | None = None) -> DataFrame:
    """One row: the number of flagged requests (all batches or batch ``date``) and ``'success'``."""
    return rep.anomaly_stats(_scored_for(spark, tables_dir, date, results))


def top_anomalies_by_batch(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per landing date, its k highest-scoring flagged requests, ranked."""
    return rep.top_anomalies_by(scored_all(spark, tables_dir), ["batch_date"], k)


def anomaly_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flagged request of every batch in report form, with its label."""
    scored = scored_all(spark, tables_dir)
    return rep.flagged(scored).select("batch_date", *rep.record_columns(), F.col("label"))


def false_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled anomalies the detector did not flag (null scores included)."""
    scored = scored_all(spark, tables_dir)
    return scored.where((F.col("label") == 1) & (F.col("prediction") == 0))


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date and hour: requests, errors, mean latency, flagged."""
    return profiles.hourly_traffic(scored_all(spark, tables_dir, keep=["hour", "is_error"]))


def anomalies_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client address over all batches."""
    return profiles.by_ip(scored_all(spark, tables_dir))


def ip_batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date and client address."""
    return profiles.ip_batch_profile(scored_all(spark, tables_dir, keep=["is_error"]))


def url_anomaly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested URL over all batches."""
    return profiles.url_counts(scored_all(spark, tables_dir, keep=["url"]))


def top_flagged_ips(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k client addresses with the most flagged requests."""
    return profiles.top_flagged_ips(scored_all(spark, tables_dir), k)


def busiest_ip_minutes(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k busiest (client, minute) pairs: floods no score feature measures."""
    return profiles.busiest_ip_minutes(features_all(spark, tables_dir), k)


def slowest_requests(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k slowest scored requests with their scores."""
    return profiles.slowest_requests(scored_all(spark, tables_dir), k)


def status_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date and typed status (null its own row): valid requests."""
    return profiles.status_code_counts(features_all(spark, tables_dir))


def method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date and method code: valid requests."""
    return profiles.method_mix(features_all(spark, tables_dir))


def error_rate_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date: share of valid requests with an error status."""
    return profiles.error_rate(features_all(spark, tables_dir))


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date and day lag: valid requests whose event date differs."""
    return profiles.late_rows(features_all(spark, tables_dir))


def latency_stats_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date: exact latency count, mean, min, max, sample stddev."""
    return profiles.latency_stats(features_all(spark, tables_dir))


def detection_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date: confusion counts, precision and recall against labels."""
    return profiles.detection_quality(scored_all(spark, tables_dir))


def score_distribution(spark: SparkSession, tables_dir: str, width: float = 0.25) -> DataFrame:
    """Per landing date: histogram of scores in bins of ``width``."""
    return profiles.score_histogram(scored_all(spark, tables_dir), width)


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date and threshold 0.5, 1.0, ..., 6.0: rows that would be flagged."""
    return profiles.threshold_sweep(scored_all(spark, tables_dir), SWEEP_THRESHOLDS)


def flagged_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date and class folder of the source file: scored, flagged, labelled.

    Scored rows are first reduced to one row per (batch_date, file_id), so the
    join with the file listing moves per-file counts, never requests, and
    adaptive execution broadcasts the listing when it is small.
    """
    scored = scored_all(spark, tables_dir, keep=["file_id"])
    per_file = scored.groupBy("batch_date", "file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("prediction") == 1).cast("bigint").alias("flagged"),
        F.count_if(F.col("label") == 1).cast("bigint").alias("labelled_anomalies"),
    )
    listing = tables.landed_files(spark, tables_dir).select("file_id", "folder")
    joined = per_file.join(listing, "file_id", "left")
    return joined.groupBy("batch_date", "folder").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("flagged").cast("bigint").alias("flagged"),
        F.sum("labelled_anomalies").cast("bigint").alias("labelled_anomalies"),
    )


def batch_totals(
    spark: SparkSession, tables_dir: str, params: DetectorParams = DEFAULT_PARAMS
) -> DataFrame:
    """One row per landing date of access_logs, also dates without valid rows.

    Columns: ``batch_date, raw_rows, valid_rows``, the four centroid means
    (0.0 without values), ``flagged, null_scores, max_score``. Two passes:
    the centroid aggregate (which also counts raw and valid rows) and the
    scoring aggregate.
    """
    prepare(spark)
    raw = tables.access_logs(spark, tables_dir)
    ann = annotate(raw, keep=["batch_date"])
    cents = materialize(
        ann.groupBy("batch_date").agg(
            F.count(F.lit(1)).alias("raw_rows"), *centroid_aggregates(F.col("valid"))
        )
    )
    feats = ann.where(F.col("valid")).select("batch_date", *FEATURE_COLUMNS)
    scored = score_against(feats, cents, by=["batch_date"], params=params)
    per = scored.groupBy("batch_date").agg(
        F.count_if(F.col("prediction") == 1).cast("bigint").alias("flagged"),
        F.count_if(F.col("anomaly_score").isNull()).cast("bigint").alias("null_scores"),
        F.max("anomaly_score").alias("max_score"),
    )
    joined = cents.join(per, "batch_date", "left")
    return joined.select(
        "batch_date",
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.col("n_rows").cast("bigint").alias("valid_rows"),
        *CENTROID_COLUMNS,
        F.coalesce("flagged", F.lit(0)).cast("bigint").alias("flagged"),
        F.coalesce("null_scores", F.lit(0)).cast("bigint").alias("null_scores"),
        "max_score",
    )


def anomaly_count_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date: raw, valid, flagged and unscorable (null latency) requests."""
    return batch_totals(spark, tables_dir).select(
        "batch_date", "raw_rows", "valid_rows", "flagged", "null_scores"
    )


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date: volume, validity, centroid, flagged count, highest score."""
    return batch_totals(spark, tables_dir).select(
        "batch_date", "raw_rows", "valid_rows", *CENTROID_COLUMNS, "flagged", "max_score"
    )


def centroid_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch centroid minus the previous landing date's, and their scaled distance.

    The window runs over the centroid table, one row per date.
    """
    feats = features_all(spark, tables_dir)
    cents = feats.groupBy("batch_date").agg(*centroid_aggregates()).drop("n_rows")
    w = Window.orderBy("batch_date")
    deltas = {
        f"d_{c[len('mean_'):]}": F.col(c) - F.lag(c).over(w) for c in CENTROID_COLUMNS
    }
    with_d = cents.select("batch_date", *CENTROID_COLUMNS, *[v.alias(k) for k, v in deltas.items()])
    p = DEFAULT_PARAMS
    dist = F.sqrt(
        (F.col("d_response_time") / p.latency_scale) ** 2
        + (F.col("d_hour") / p.hour_scale) ** 2
        + (F.col("d_is_error") * p.error_weight) ** 2
        + (F.col("d_method_idx") / p.method_scale) ** 2
    )
    return with_d.select("*", dist.alias("distance"))


def validate_raw_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date: rows by problem kind, so bad input is visible."""
    prepare(spark)
    return validation_counts(tables.access_logs(spark, tables_dir))
