"""Learning a score threshold from labels.

For every candidate threshold ``t`` (each distinct score of a batch) the
counts of labelled anomalies and normals scored strictly above ``t`` are
running sums over the scores in descending order. A single window over a
whole batch would put the batch in one task, so the running sums are a
distributed prefix sum: the distinct scores are range-partitioned by
(batch, score descending) into slices of at most ``SLICE_ROWS`` rows, each
slice is written once with its slice number (range boundaries are sampled,
so they must not be recomputed), running sums are taken within each slice,
and each slice's offset is the sum of the earlier slices of its batch, a
window over one row per slice. No task ever holds more than one slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loganomaly.operators.joins import attach_small
from loganomaly.session import materialize, materialize_counted

# Most distinct scores one slice (one task's window partition) may hold.
SLICE_ROWS = 1_000_000


def best_f1_threshold(scored: DataFrame, by: str = "batch_date", slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Per batch: the threshold with the highest F1 against label 1 (ties: smallest).

    Rows with a null label are left out; null scores count as not flagged.
    Columns: ``by, threshold, f1, precision, recall, flagged``.
    """
    labelled = scored.where(F.col("label").isNotNull())
    # One row per distinct score of a batch, written once: every later step
    # reads this table instead of scoring the rows again.
    per_score, n = materialize_counted(
        labelled.groupBy(by, "anomaly_score").agg(
            F.count_if(F.col("label") == 1).alias("pos"),
            F.count_if(F.col("label") != 1).alias("neg"),
        ),
        "scores",
    )
    positives = per_score.groupBy(by).agg(F.sum("pos").alias("P"))
    cands = per_score.where(F.col("anomaly_score").isNotNull())
    slices = max(1, -(-n // slice_rows))
    if slices == 1:
        # Every distinct score fits one slice: no range partitioning needed.
        sliced = cands.withColumn("slice", F.lit(0))
    else:
        sliced = materialize(
            cands.repartitionByRange(slices, F.col(by).asc(), F.col("anomaly_score").desc())
            .withColumn("slice", F.spark_partition_id()),
            "score-slices",
        )
    totals = sliced.groupBy(by, "slice").agg(F.sum("pos").alias("spos"), F.sum("neg").alias("sneg"))
    earlier = Window.partitionBy(by).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        by, "slice",
        F.coalesce(F.sum("spos").over(earlier), F.lit(0)).alias("opos"),
        F.coalesce(F.sum("sneg").over(earlier), F.lit(0)).alias("oneg"),
    ).join(positives, by)
    inside = Window.partitionBy(by, "slice").orderBy(F.col("anomaly_score").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = sliced.select(
        by, "slice", "anomaly_score",
        F.coalesce(F.sum("pos").over(inside), F.lit(0)).alias("lpos"),
        F.coalesce(F.sum("neg").over(inside), F.lit(0)).alias("lneg"),
    )
    counts = attach_small(local, offsets, [by, "slice"]).select(
        by,
        F.col("anomaly_score").alias("threshold"),
        (F.col("opos") + F.col("lpos")).alias("tp"),
        (F.col("oneg") + F.col("lneg")).alias("fp"),
        F.col("P"),
    )
    tp, fp, P = F.col("tp"), F.col("fp"), F.col("P")
    fn = P - tp
    f1 = F.when(tp == 0, F.lit(0.0)).otherwise((2.0 * tp) / (2.0 * tp + fp + fn))
    scored_t = counts.select(
        by, "threshold", f1.alias("f1"),
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(P > 0, tp / P).alias("recall"),
        (tp + fp).cast("bigint").alias("flagged"),
    )
    best = scored_t.groupBy(by).agg(
        F.max_by(
            F.struct("threshold", "f1", "precision", "recall", "flagged"),
            F.struct(F.col("f1"), (-F.col("threshold")).alias("neg_t")),
        ).alias("b")
    )
    return best.select(by, "b.threshold", "b.f1", "b.precision", "b.recall", "b.flagged")
