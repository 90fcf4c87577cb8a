"""The corpus operators against brute force and round trips, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loganomaly.llm import bpe, exact_dedup, minhash, mixing, repeats, sharding, token_files, vectors
from loganomaly.llm.components import components
from loganomaly.llm.compression import labelled_sample
from loganomaly.llm.exact_dedup import drop_copies, mark_copies
from loganomaly.llm.pieces import piece_encoder, plain_tokenizer, read_tokenizer, tokenizer_path
from loganomaly.llm.quality import fit_quality, quality_score
from loganomaly.llm.toxicity import fit_toxicity, toxicity_score

WORDS = [a + b + c for a in ("ba", "ko", "ri", "tu") for b in ("lan", "mer", "sot") for c in ("", "ne", "pi", "za")]
SCHEMA = "doc_id long, text string, source string, kept string, size string"


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, nulls, blanks, a repeated row, a null id, a very long text."""
    rng = random.Random(4)
    texts = [_text(rng, rng.randint(1, 80)) for _ in range(60)]
    texts += texts[:10] + [t.replace("ba", "BA") for t in texts[10:15]]
    texts += [f"{t} end" for t in texts[20:30]] + [_text(rng, 30_000), None, "", "  \n", "one"]
    found = [(i, t, rng.choice(["a", "b", None]), "x", "y") for i, t in enumerate(texts)]
    return [*found, found[3], (None, texts[0], "a", "x", "y")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("sent", [exact_dedup.MOST_SENT, 0])
def test_exact_copies(spark, docs, rows, sent, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MOST_SENT", sent)
    # The document that stays comes three times, once alone and once with other copies.
    rows = rows + [rows[40]] * 2 + [rows[63]] * 2
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    marked = mark_copies(docs).collect()
    groups: dict = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(-1 if doc_id is None else doc_id)
    assert len(marked) == len(rows)
    for r in marked:
        same = groups[r["text"] or ""]
        assert (r["keep_id"], r["group_size"]) == (max(same), len(same))
        assert r["text_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()
    assert sum(r["kept"] for r in marked) == len(groups)
    left = drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert mark_copies(docs.limit(0)).count() == 0


def _shingles(text: str | None, n: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("block", [1000, 4])
def test_near_duplicates(docs, rows, block, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_DOCS", block)
    monkeypatch.setattr(minhash, "SHOWN", 1)
    sets = {i: _shingles(t, 2) for i, t, *_ in rows if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for i, x in sets.items():
            for j, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = minhash.near_duplicates(docs, 2, 80).collect()
    assert len(found) == len(rows)
    for r in found:
        if r["doc_id"] is None:
            assert r["component_id"] is None and r["kept"]
        else:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), group[r["doc_id"]])


def test_every_text_of_a_repeated_id_keeps_its_links(spark):
    rng = random.Random(6)
    one, other = _text(rng, 60), _text(rng, 60)
    made = spark.createDataFrame([(5, one), (5, other), (7, f"{other} end"), (8, other), (9, one)], "doc_id long, text string")
    found = minhash.near_duplicates(made).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(5, 5), (7, 5), (8, 5), (9, 5)} and len(found) == 5
    assert minhash.near_duplicates(made.limit(0)).count() == 0


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20] + [(50, 60), (55, 60)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 21)}, **{i: 21 for i in range(22, 41)}, 55: 50, 60: 50}


@pytest.mark.parametrize("shard", [4 << 20, 500])
def test_repeated_strings(spark, shard, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard)
    rng = random.Random(2)
    shared = _text(rng, 60)
    texts = [_text(rng, 20) + shared[rng.randint(0, 90):] + _text(rng, 5) for _ in range(8)] + ["ab" * 200, None, "", shared[:99]]
    seen: set = set()
    want = {}
    for i, text in enumerate(texts):
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k:k + 100])
        want[i] = bytes(c for k, c in enumerate(data) if k not in gone)
    # Rows that occur several times keep what one such row would keep.
    made = [*enumerate(texts), (0, texts[0]), (3, texts[3]), (3, texts[3])]
    found = repeats.cut_repeats(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], bytes(r["kept"])) for r in found) == sorted((i, want[i]) for i, _ in made)


ODD_PIECES = ["a", "the", "ing", " ", "  ", "\n", " ", " ", "é", "́", "'s", "'", "!!", "12", "漢字", "😀", "<|endoftext|>", "<|", "X", "\x1c"]


def test_bpe_equals_the_tokenizer():
    rng = random.Random(5)
    texts = ["".join(rng.choices(ODD_PIECES, k=rng.randint(0, 50))) for _ in range(1500)]
    texts += ["".join(rng.choices(p, k=2000)) for p in (["a"], ["the", "ing"], ["é", "漢"], [" "], ["!", "?"], ["a", "'s", "9"])]
    for name, folds in (("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)):
        definition = read_tokenizer(tokenizer_path(name))
        tokenizer = plain_tokenizer(definition)
        codec = piece_encoder(definition, True) if folds else bpe.BpeCodec(definition, leaf_bytes=32)
        found = codec.encode(pa.array([*texts, None]))
        want = [e.ids for e in tokenizer.encode_batch([*texts, ""], add_special_tokens=False)]
        assert [x.tolist() for x in found] == want
        if not folds:
            assert [codec.decode(x) for x in found] == [tokenizer.decode(x, skip_special_tokens=False) for x in want]


def test_encoded_documents_keep_their_columns(spark, docs, rows):
    definition = read_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    found = bpe.encode_documents(docs.withColumn("token_ids", F.lit("old")), definition)
    assert found.columns == [*docs.columns, "token_ids"]
    tokenizer = plain_tokenizer(definition)
    want = [(*r, tokenizer.encode(r[1] or "", add_special_tokens=False).ids) for r in rows]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert bpe.encode_documents(docs.limit(0), definition).count() == 0


def test_packed_blocks_round_trip():
    rng = np.random.default_rng(3)
    for ids in (rng.integers(0, 50_000, 3000), np.r_[np.zeros(500), 2 ** 32 - 1], np.full(130, 7), np.arange(65)):
        segment = token_files.encode_blocks(ids.astype(np.uint32), 1000) | {"n_ids": len(ids)}
        assert (token_files.decode_blocks(segment, 1000) == ids).all()


def test_token_files(spark, docs, rows, scratch):
    definition = read_tokenizer(tokenizer_path("word_bpe_49k.json"))
    token_files.write_token_files(docs, f"{scratch}/ids", definition, end_id=2, folds=True)
    found = token_files.read_token_files(spark, f"{scratch}/ids", "check", "long", token_files.ids_crc32).collect()
    ordered = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    want, start = [], 0
    for doc_id, text, *_ in ordered:
        ids = [*plain_tokenizer(definition).encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == want


def test_mix_reaches_its_targets(docs, rows):
    found = mixing.plan_mix(docs).collect()
    assert len(found) == len(rows)
    for source in ("a", "b", None):
        own = [r for r in found if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert own[0]["target"] <= 3 * own[0]["source_size"]
    assert all(r["taken"] <= 3 * r["size"] and all(0 <= p <= 1 for p in r["positions"]) for r in found)
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_shards_keep_groups_together(docs, rows):
    found = sharding.assign_shards(docs, 5).collect()
    assert len(found) == len(rows)
    shards: dict = {}
    for r in found:
        shards.setdefault(r["text"] or "", set()).add(r["shard"])
    assert all(len(s) == 1 for s in shards.values())
    for shard in range(5):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_best_fit_takes_the_tightest_bin():
    rng = random.Random(1)
    sizes = sorted((rng.randint(1, 60) for _ in range(300)), reverse=True)
    free: list[int] = []
    want = []
    for size in sizes:
        fits = [f for f in free if f >= size]
        k = free.index(min(fits)) if fits else len(free)
        free[k:k + 1] = [(free[k] if fits else 100) - size]
        want.append(min(fits) if fits else 100)
    left = [100] * 300
    for size, b, room in zip(sizes, sharding.best_fit(sizes, 100), want):
        assert left[b] == room
        left[b] -= size


def test_vector_links(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 16))
    x = np.concatenate([base, base[:80] + rng.normal(size=(80, 16)) * 0.3, base[:1], base[:1]]).astype("float32")
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    made = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame(made, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    links = np.array([found[i]["n_links"] for i in range(len(x))])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.98 * near.sum()
    assert all(found[1000 + i]["n_links"] == 0 and found[1000 + i]["kept"] for i in range(len(odd)))


@pytest.mark.parametrize("directions", [4, 64])
def test_vector_links_across_many_cells(spark, directions, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_VECTORS", 4)
    rng = np.random.default_rng(7)
    base = rng.normal(size=(1200, directions)) @ rng.normal(size=(directions, 256))
    x = np.concatenate([base, base[:400] + rng.normal(size=(400, directions)) @ rng.normal(size=(directions, 256)) * 0.3])
    made = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    links = sum(r["n_links"] for r in vectors.near_vectors(made).select("n_links").collect())
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9).sum() - len(x)
    assert 0.98 * near <= links <= near


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(9)
    texts, labels = [], []
    for i in range(600):
        words = rng.choices(WORDS, k=rng.randint(20, 60))
        bad, toxic = rng.random() < 0.3, rng.random() < 0.3
        if toxic:
            words[rng.randrange(len(words))] = "grobfuzz"
        texts.append((i, " ".join(f"{w}%%%" if bad else w for w in words)))
        labels.append((i, int(not bad), int(toxic)))
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    known = spark.createDataFrame([*labels, (5000, None, None)], "doc_id long, quality int, toxic int")
    learn = F.col("doc_id") % 3 != 0
    scored = docs.select(
        "doc_id", quality_score(fit_quality(docs, known, learn))("text").alias("quality"),
        toxicity_score(fit_toxicity(docs, known, learn))("text").alias("toxic")).collect()
    assert all(0 <= r["quality"] <= 1 and 0 <= r["toxic"] <= 1 for r in scored)
    held = {r["doc_id"]: r for r in scored if r["doc_id"] < 900 and r["doc_id"] % 3 == 0}
    assert np.mean([(held[i]["quality"] >= 0.5) == q for i, q, _ in labels if i in held]) > 0.95
    assert np.mean([(held[i]["toxic"] >= 0.5) == t for i, _, t in labels if i in held]) > 0.95
    none = fit_quality(docs, known.limit(0), learn)
    assert {r[0] for r in docs.select(quality_score(none)("text")).collect()} == {0.5}


def test_rare_toxic_words_count_beside_common_ones(spark):
    # Made-up words stand for abuse: one in most toxic texts, one in a few, one in very few.
    rng = random.Random(3)
    made = []
    for i in range(3000):
        words = rng.choices(WORDS, k=rng.randint(20, 40))
        mark = rng.choices(["grobfuzz", "snarkwig", "plodvexer"], [86, 11, 3])[0] if rng.random() < 0.4 else None
        if mark:
            words[rng.randrange(len(words))] = mark
        made.append((i, " ".join(words), int(mark is not None), mark))
    docs = spark.createDataFrame(made, "doc_id long, text string, toxic int, mark string")
    model = fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), F.col("doc_id") % 3 != 0)
    rare = docs.where("doc_id % 3 = 0 and mark = 'plodvexer'").select(toxicity_score(model)("text").alias("score")).collect()
    assert len(rare) > 5 and np.mean([r["score"] >= 0.5 for r in rare]) > 0.8


def test_documents_without_usable_labels_are_kept(spark, docs, rows, scratch):
    schema = "doc_id long, quality int, toxic int"
    # None, of other documents only, and of a single class.
    for k, labels in enumerate([[], [(10_000 + i, i % 2, 0) for i in range(50)], [(i, 0, 0) for i in range(40)]]):
        spark.createDataFrame(labels, schema).write.parquet(f"{scratch}/{k}/labels.parquet")
        assert corpus_pipeline.good_documents(spark, docs, f"{scratch}/{k}").count() == len(rows)


def test_labels_of_other_documents_take_no_room_in_the_sample(spark):
    docs = spark.range(30).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    labels = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality"))
    assert labelled_sample(docs, labels, "quality", F.lit(True), 30).count() == 30
