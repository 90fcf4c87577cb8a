"""Aligned tokens against a plain comparison of all byte ranges, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from loganomaly.llm import alignment
from loganomaly.llm.pieces import read_tokenizer, tokenizer_path

BITS = ["the ", "tokenization", " ", "  ", "\n", "\t", "é", "漢字", "😀", "<|endoftext|>", "</s>", "unbelievable", "12345", "...", "'s", "\x00"]


def test_galloping_finds_the_same_places_as_a_plain_search():
    rng = np.random.default_rng(2)
    for n, m in ((0, 0), (1, 5), (500, 20), (2000, 1999), (50, 3000)):
        values, sought = (np.sort(rng.choice(10_000, k, replace=False)) for k in (n, m))
        if n:
            assert (alignment.gallop(values, sought) == np.searchsorted(values, sought)).all()


def _tokens(texts: list) -> list:
    a = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    alphabet = {chr(c): c for c in printable}
    alphabet |= {chr(256 + n): c for n, c in enumerate(c for c in range(256) if c not in printable)}
    out = []
    for text in texts:
        if not text:
            out.append(None)
            continue
        x = [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids]
        y = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]]
        whole = f" {text}".encode()
        out.append((x, y) if b"".join(t for _, t in x) == whole == b"".join(t for _, t in y) else None)
    return out


@pytest.mark.parametrize("held", [1_000_000, 40])
def test_alignment_equals_a_plain_comparison(spark, monkeypatch, held):
    monkeypatch.setattr(alignment, "HELD_PAIRS", held)
    monkeypatch.setattr(alignment, "CHUNK_BYTES", 300)
    rng = random.Random(5)
    texts = ["".join(rng.choices(BITS, k=rng.randint(1, 30))) for _ in range(60)] + [None, "", " ", "a▁b", "the " * 3000]
    texts += texts[:3]
    links, want, count = [], {}, Counter()
    for i, pair in enumerate(_tokens(texts)):
        found, spans = [], []
        for tokens in pair or ((), ()):
            at = 0
            spans.append([(k, at, at := at + len(t)) for k, t in tokens])
        found = [(a, b) for a, x, y in spans[0] for b, u, v in spans[1] if x < v and u < y] if i != 64 else []
        if i == 64:  # the long one: its tokens come in the same order, so a merge is enough
            j = 0
            for a, x, y in spans[0]:
                while spans[1][j][2] <= x:
                    j += 1
                k = j
                while k < len(spans[1]) and spans[1][k][1] < y:
                    found.append((a, spans[1][k][0]))
                    k += 1
        common = sorted({y for *_, y in spans[0]} & {y for *_, y in spans[1]})
        groups = [[",".join(str(k) for k, x, y in s if begin < y <= end) for s in spans] for begin, end in zip([0, *common], common)]
        text = ";".join("|".join(g) for g in groups)
        want[i] = [len(spans[0]), len(spans[1]), len(common), len(found), hashlib.sha256(text.encode()).hexdigest() if pair else ""]
        links.append(found)
        count.update(set(found))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "", 1)], "doc_id long, text string, n_a int").repartition(3)
    found = {r["doc_id"]: r for r in alignment.align_tokens(docs, read_tokenizer(tokenizer_path("byte_bpe_50k.json")), model).collect()}
    assert len(found) == len(texts) + 1
    for i, (n_a, n_b, n_groups, n_links, digest) in want.items():
        r = found[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups_sha256"]) == (n_a, n_b, n_groups, n_links, digest), texts[i]
        assert r["n_best"] == sum(count[p] == best[p[0]] for p in links[i]) and r["count_sum"] == sum(count[p] for p in links[i])
    assert alignment.align_tokens(docs.limit(0), read_tokenizer(tokenizer_path("byte_bpe_50k.json")), model).count() == 0
