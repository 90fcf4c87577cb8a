"""A supervised anomaly classifier trained on ground-truth labels.

Gradient-boosted trees (Spark ML) learn ``label`` from the request
features of past batches and predict a later batch. Boosted trees keep no
training summary, so the fitted model holds no reference to the session and
serialises into tasks cleanly. Besides the four detector
features it sees the typed status code, which separates error bursts the
distance score only sees through one flag. Missing latency or status are
encoded as -1 with an indicator, since trees take no nulls.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loganomaly.session import materialize_spread

INPUTS = ["f_latency", "f_latency_missing", "hour", "is_error", "method_idx", "f_status"]
#: Most training rows of one task on average; boosting keeps some 300 bytes a row in memory and reads them once a tree level.
ROWS_PER_TASK = 1_000_000


def model_inputs(features: DataFrame) -> DataFrame:
    return features.select(
        "*",
        F.coalesce(F.col("response_time"), F.lit(-1.0)).alias("f_latency"),
        F.col("response_time").isNull().cast("double").alias("f_latency_missing"),
        F.coalesce(F.col("status").cast("double"), F.lit(-1.0)).alias("f_status"),
    )


def in_small_tasks(rows: DataFrame, most: int = ROWS_PER_TASK) -> DataFrame:
    """A stored table dealt out evenly to tasks of about ``most`` rows.

    Spark cuts files by bytes, but the few distinct values of the inputs pack
    into two or three bytes a row, so a task would get tens of millions.
    """
    parts = -(-rows.count() // most)
    if parts <= rows.rdd.getNumPartitions():
        return rows
    return rows.repartition(parts, F.monotonically_increasing_id())


def train(features: DataFrame, seed: int = 11, max_iter: int = 20, max_depth: int = 5) -> PipelineModel:
    """Fit on labelled rows (label 0 or 1).

    Boosting passes over the training rows once per tree, so the model
    inputs are written once to the shared folder (no raw text is parsed
    again), and spread over all cores when they arrive in fewer partitions.
    """
    rows = model_inputs(features).where(F.col("label").isin(0, 1)).select(
        *INPUTS, F.col("label").cast("double").alias("target")
    )
    rows = in_small_tasks(materialize_spread(rows, "classifier-inputs"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=INPUTS, outputCol="x"),
            GBTClassifier(featuresCol="x", labelCol="target", maxIter=max_iter, maxDepth=max_depth, seed=seed),
        ]
    )
    return pipeline.fit(rows)


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Rows with ``probability`` of an anomaly and ``prediction`` (0/1)."""
    out = model.transform(model_inputs(features))
    return out.select(
        *features.columns,
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )
