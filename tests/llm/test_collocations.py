"""Phrases against a plain count, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from loganomaly.llm import collocations as own


def _want(rows: list[tuple], most_words: int, least: int, top: int) -> set:
    found: dict = {}
    for lang, text in rows:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, most_words + 1):
                counts.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in found.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in chosen.items():
            if any(100 * b >= 50 * a for q, b in chosen.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))):
                continue
            score, k = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])}
    return out


@pytest.mark.parametrize("most_words, block", [(3, 4 << 20), (4, 2000)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, most_words, block):
    monkeypatch.setattr(own, "BLOCK_BYTES", block)
    rng = random.Random(11)
    bits = ["new york", "New York city", "a", "b", "the", "é", "É", " x", "漢", "a a", "of the", "-", "'s", "\x00"]
    rows = [(rng.choice(["en", "de", None]), "".join(
        rng.choice(bits) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "?"]) for _ in range(rng.randint(0, 60)))) for _ in range(200)]
    rows += [("en", None), ("en", ""), ("xx", " ,."), (None, "the " * 5000)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(3)
    found = own.collocations(docs, most_words, least=10, top=40)
    assert {tuple(r) for r in found.collect()} == _want(rows, most_words, 10, 40)
    assert own.collocations(docs.limit(0)).count() == 0
