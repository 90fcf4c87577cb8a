"""Text quality from the sizes a text compresses to under a good and a bad dictionary."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loganomaly.llm.compression import (
    Constant, Logistic, calibrate, compressor, labelled_sample, windows,
)

WINDOW = 256


@dataclass(frozen=True)
class QualityModel:
    """Two trained dictionaries and the curve that turns their sizes into a probability."""

    good: bytes
    bad: bytes
    curve: Logistic | Constant


def _features(text: str | None, good: bytes, bad: bytes) -> tuple[float, float]:
    """The normalised difference of the compressed sizes, and the compression ratio."""
    with_good, with_bad = compressor(good, False), compressor(bad, False)
    parts = windows(text, WINDOW, WINDOW)
    a = sum(len(with_good.compress(p)) for p in parts)
    b = sum(len(with_bad.compress(p)) for p in parts)
    return (b - a) / (a + b), a / max(1, sum(map(len, parts)) + 8 * len(parts))


def _dictionary(sample: DataFrame, label: int, size: int, most_windows: int) -> bytes:
    """A dictionary trained on a bounded number of windows of one class, drawn by hash from whole texts."""
    pieces = F.expr("transform(sequence(0, greatest(length(text) - 1, 0), 512), i -> substring(text, i + 1, 512))")
    rows = (
        sample.where((F.col("label") == label) & (F.col("part") == 0))
        .select(F.explode(pieces).alias("piece")).where("piece <> ''")
        .orderBy(F.xxhash64("piece"), "piece").limit(most_windows).collect()
    )
    data = [r["piece"].encode("utf-8", "replace") for r in rows]
    try:
        return zstandard.train_dictionary(size, data).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on: the texts themselves serve as the dictionary.
        return b"".join(data)[-size:] or b"\n" * 8


def fit_quality(
    docs: DataFrame, labels: DataFrame, learn: Column,
    most_docs: int = 16_000, dictionary_bytes: int = 65_536, most_windows: int = 8_000,
) -> QualityModel:
    """Fit the classifier on at most ``most_docs`` of the labelled documents that ``learn`` selects.

    One half of them builds the two dictionaries, the other half calibrates
    the score. Labels that hold one class only give that class as a constant
    score; without any labels the score is 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", learn, most_docs)
    good, bad = (_dictionary(sample, label, dictionary_bytes, most_windows) for label in (1, 0))
    measure = F.pandas_udf(
        lambda texts: pd.Series([list(_features(t, good, bad)) for t in texts]), "array<double>")
    rows = sample.where("part = 1").select("label", measure("text").alias("features")).collect()
    return QualityModel(good, bad, calibrate(rows, 2))


def quality_score(model: QualityModel) -> Callable[[Column], Column]:
    """A column function: the probability that a whole text is of good quality.

    Empty and missing texts are scored as an empty window; the score is never null.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            sizes = np.array([_features(t, model.good, model.bad) for t in texts]).reshape(-1, 2)
            yield pd.Series(model.curve.probability(sizes))

    return score
