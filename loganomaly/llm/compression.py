"""Compressed sizes under two zstandard dictionaries, and their calibration.

Text that resembles a dictionary compresses further with it. Two dictionaries,
one per class, therefore turn any text into numbers that tell the classes
apart, and a logistic curve fitted on labelled texts turns those numbers into
a probability. Only the fit sees labels, and only a bounded sample of them.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loganomaly.session import materialize

#: Levels for a trained dictionary and for a raw one. The lower level indexes only some
#: positions of a raw dictionary, so that short matches depend on where a word stands in it.
TRAINED_LEVEL, RAW_LEVEL = 3, 6


@lru_cache(maxsize=8)
def compressor(dictionary: bytes, raw: bool) -> zstandard.ZstdCompressor:
    """A compressor with one dictionary, made once in each Python process."""
    kind = zstandard.DICT_TYPE_RAWCONTENT if raw else zstandard.DICT_TYPE_AUTO
    return zstandard.ZstdCompressor(
        level=RAW_LEVEL if raw else TRAINED_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary, dict_type=kind),
        write_content_size=False,
        write_dict_id=False,
    )


def windows(text: str | None, size: int, step: int) -> list[bytes]:
    """Windows over the whole UTF-8 text; an empty or missing text has one empty window."""
    data = (text or "").encode("utf-8", "replace")
    return [data[i:i + size] for i in range(0, max(1, len(data) - size + step), step)]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, most_docs: int) -> DataFrame:
    """At most ``most_docs`` labelled documents (text, label, part), written once.

    ``learn`` selects the rows of ``labels`` that may be learned from. The
    sample is taken by a hash of the id from the labels that have a document,
    so its size is bounded before it is broadcast to the documents. ``part`` is
    0 for the half that builds dictionaries and 1 for the half that calibrates.
    """
    mixed = F.xxhash64(F.lit("sample"), "doc_id")
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & learn)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(mixed, "doc_id").limit(most_docs)
        .select(F.col("doc_id").alias("labelled_id"), "label", F.pmod(mixed, F.lit(2)).alias("part"))
    )
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    return materialize(found.select("text", "label", "part"), "labelled-sample")


class Logistic:
    """Logistic regression on a few standardised features, fitted by Newton steps."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, ridge: float = 0.01) -> None:
        x = np.asarray(features, float)
        y = np.asarray(labels, float)
        self.mean = x.mean(axis=0)
        self.scale = np.maximum(x.std(axis=0), 1e-9)
        z = self._standard(x)
        self.weights = np.zeros(z.shape[1])
        penalty = ridge * np.eye(len(self.weights))
        for _ in range(50):
            p = self._curve(z)
            slope = z.T @ (y - p) - penalty @ self.weights
            bend = (z * (p * (1 - p))[:, None]).T @ z + penalty
            step = np.linalg.solve(bend, slope)
            self.weights += step
            if np.abs(step).max() < 1e-8:
                break

    def _standard(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), np.clip((x - self.mean) / self.scale, -8, 8)])

    def _curve(self, z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z @ self.weights, -30, 30)))

    def probability(self, features: np.ndarray) -> np.ndarray:
        return self._curve(self._standard(np.asarray(features, float)))


class Constant:
    """Gives one probability to all texts: the answer when labels hold a single class, or none."""

    def __init__(self, value: float) -> None:
        self.value = value

    def probability(self, features: np.ndarray) -> np.ndarray:
        return np.full(len(features), self.value)


def calibrate(rows: list, n_features: int) -> Logistic | Constant:
    """Fit the curve on (features, label) rows."""
    y = np.array([r["label"] for r in rows], float)
    if len(set(y)) < 2:
        return Constant(float(y[0]) if len(y) else 0.5)
    return Logistic(np.array([r["features"] for r in rows], float).reshape(len(rows), n_features), y)
