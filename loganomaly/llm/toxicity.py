"""Toxic passages found by how far short windows compress under toxic dictionaries.

Abuse is often a few words in a long, ordinary text, so whole-text sizes hide
it. Each text is cut into short overlapping windows, and each window is
compressed with a dictionary of ordinary text, and with four or more that hold the same
ordinary text and, before it, what marks toxic documents. The first holds the
most telling whole words. The second is built from the toxic documents without
such words and holds beginnings of words, which are telling where they pile up,
as in languages that inflect or compound. The others hold all further words
and beginnings that are too frequent in toxic text to be there by chance, so
rare abuse counts too; in the first two they would blur the strongest terms.
Ordinary windows come out equally long; a window with abuse gets shorter.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loganomaly.llm.compression import (
    Constant, Logistic, calibrate, compressor, labelled_sample, windows,
)
from loganomaly.session import materialize

WINDOW, STEP = 64, 48
#: Letters of the shortest and the longest beginning of a word that is looked at.
BEGINNING = 4, 8
#: The chance, over all terms together, that one enters without marking toxic text.
FALSE_TERM = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """The ordinary and the toxic dictionaries, and the curve over their differences."""

    ordinary: bytes
    toxic: tuple[bytes, ...]
    curve: Logistic | Constant


def _features(text: str | None, ordinary: bytes, toxic: tuple[bytes, ...]) -> list[float]:
    """Bytes saved by each toxic dictionary: the best window, the best three together, and the mean."""
    parts = windows((text or "").lower(), WINDOW, STEP)
    plain = [len(compressor(ordinary, True).compress(w)) for w in parts]
    found: list[float] = []
    for dictionary in toxic:
        marked = compressor(dictionary, True)
        saved = sorted(size - len(marked.compress(w)) for size, w in zip(plain, parts))
        found += [float(saved[-1]), float(sum(saved[-3:])), sum(saved) / len(saved)]
    return found


def _chance(df1: int, df0: int, n1: int, n0: int) -> float:
    """How likely ``df1`` or more of a term's documents are toxic if it does not depend on the label.

    ``df1`` is above the number to be expected.
    """
    def ways(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    df = df1 + df0
    part = total = math.exp(ways(n1, df1) + ways(n0, df0) - ways(n1 + n0, df))
    # Above the expected number each further document is less likely, so the sum soon stands still.
    for k in range(df1, min(df, n1)):
        part *= (n1 - k) * (df - k) / ((k + 1) * (n0 - df + k + 1))
        total += part
        if part < 1e-9 * total:
            break
    return total


def _telling(docs: DataFrame, terms: Column, least_share: float, most_terms: int) -> tuple[list[str], list[str]]:
    """Terms that mark toxic documents, the strongest first; none begins with another.

    A term is weighed by the z-score of its document frequency in toxic
    against ordinary text. The first list has those from ``least_share`` of the
    highest score on, but at most ``most_terms``; the second has all others that
    are significant by themselves.
    """
    n1, n0 = docs.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not n1 or not n0:
        return [], []
    counts = (
        docs.select("label", F.explode(F.array_distinct(terms)).alias("term")).where("term <> ''").groupBy("term")
        .agg(F.sum("label").alias("df1"), F.sum(1 - F.col("label")).alias("df0")).where("df1 >= 2")
    )
    pooled = (F.col("df1") + F.col("df0")) / F.lit(n1 + n0)
    z = (F.col("df1") / n1 - F.col("df0") / n0) / F.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n0) + 1e-12)
    scored = materialize(counts.withColumn("z", z).where("z > 0"), "toxic-terms")
    n_terms, best = scored.agg(F.count(F.lit(1)), F.max("z")).first()
    if not n_terms:
        return [], []
    chance = F.udf(lambda df1, df0: _chance(df1, df0, n1, n0), "double")
    ranked = (
        scored.where((F.col("z") >= least_share * best) | (chance("df1", "df0") * n_terms < FALSE_TERM))
        .orderBy(F.desc("z"), F.desc(F.length("term")), "term").select("term", "z").collect()
    )
    strong: list[str] = []
    others: list[str] = []
    begun: set[str] = set()
    for term, score in ranked:
        chosen = strong if score >= least_share * best and len(strong) < most_terms else others
        starts = {term[:n] for n in range(1, len(term) + 1)}
        if term not in begun and starts.isdisjoint(strong) and starts.isdisjoint(others):
            chosen.append(term)
            begun |= starts
    return strong, others


def _dictionaries(sample: DataFrame, marked_share: float, begun_share: float, most_words: int) -> tuple[bytes, tuple[bytes, ...]]:
    """The ordinary dictionary, and the toxic ones with their strongest terms last."""
    known = sample.where("part = 0").withColumn("words", F.split(F.lower("text"), r"[^\p{L}]+"))
    common = (
        known.where("label = 0").select(F.explode(F.array_distinct("words")).alias("word")).where("word <> ''")
        .groupBy("word").count().orderBy(F.desc("count"), "word").limit(most_words).collect()
    )
    ordinary = "".join(f" {r['word']} " for r in reversed(common)).encode() or b" " * 8
    words, more_words = _telling(known, F.col("words"), marked_share, most_words)
    unmarked = known.where(~F.arrays_overlap("words", F.array(*map(F.lit, words)))) if words else known
    beginnings = F.flatten(F.transform("words", lambda w: F.transform(
        F.sequence(F.lit(BEGINNING[0]), F.lit(BEGINNING[1])), lambda n: F.when(F.length(w) >= n, F.substr(w, F.lit(1), n)).otherwise(""))))
    begun, more_begun = _telling(unmarked, beginnings, begun_share, most_words)
    # Further terms fill as many dictionaries as they need, since a long one would blur its first terms.
    more = [(end, terms[i:i + most_words]) for end, terms in ((" ", more_words), ("", more_begun)) for i in range(0, max(1, len(terms)), most_words)]
    texts = [[f" {w}{end}" for w in reversed(terms)] for end, terms in ((" ", words), ("", begun), *more)]
    return ordinary, tuple("".join(t).encode() + ordinary for t in texts)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, learn: Column,
    most_docs: int = 16_000, marked_share: float = 0.4, begun_share: float = 0.6, most_words: int = 500,
) -> ToxicityModel:
    """Fit on at most ``most_docs`` of the labelled documents that ``learn`` selects.

    One half builds the dictionaries, the other half calibrates the threshold
    curve. ``most_words`` is the number of terms in one dictionary; no
    significant term is left out. Labels of a single class give a constant score; none give 0.5.
    """
    sample = labelled_sample(docs, labels, "toxic", learn, most_docs)
    ordinary, toxic = _dictionaries(sample, marked_share, begun_share, most_words)
    measure = F.pandas_udf(
        lambda texts: pd.Series([_features(t, ordinary, toxic) for t in texts]), "array<double>")
    rows = sample.where("part = 1").select("label", measure("text").alias("features")).collect()
    return ToxicityModel(ordinary, toxic, calibrate(rows, 3 * len(toxic)))


def toxicity_score(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function: the probability that a whole text is toxic.

    Empty and missing texts are scored as an empty window; the score is never null.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            saved = np.array([_features(t, model.ordinary, model.toxic) for t in texts]).reshape(-1, 3 * len(model.toxic))
            yield pd.Series(model.curve.probability(saved))

    return score
