"""Word pairs and longer phrases that occur together far more often than their parts would.

Most phrases are rare, and a first pass finds out which: it counts hashes of
words and pairs and keeps a filter of the frequent ones. Longer phrases can
only be frequent where all pairs in them are. The others are counted in sorted runs:
each task sorts the phrases of a large block of text and sends each of them
once, with its count, to where all counts of a phrase are added. Frequent phrases then make one stream of counts, which
is read in two orders. In prefix order it runs beside the phrases sorted by
their first words, in suffix order beside those sorted by their last words, so
merge joins hand every phrase the counts of both its parts. Longer phrases hand
their own count on in the same two orders to the phrases that they extend.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loganomaly.llm.bloom import filter_bits, occurs_in_numpy
from loganomaly.llm.shingles import mix
from loganomaly.llm.textbytes import end_to_end
from loganomaly.session import materialize, materialize_counted

#: Bytes of text whose phrases are counted together before they are sent on.
BLOCK_BYTES = 4 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes that end a piece of text, which no phrase crosses, and bytes between words.
_STOP = np.zeros(256, bool)
_STOP[list(b".,;:!?\n\v\f\r")] = True
_GAP = _STOP.copy()
_GAP[[9, 32]] = True


def _words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The words of texts laid end to end as numbers, what they stand for, and the piece of each."""
    solid = ~_GAP[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = np.append(0, ends[:-1])
    heads = heads[heads < len(data)]
    begins[heads] = solid[heads]
    at = np.flatnonzero(begins)
    letters = _LOWER[data[solid]]
    offsets = np.append(np.cumsum(solid)[at] - 1, len(letters)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    piece = np.cumsum(_STOP[data])[at] + np.searchsorted(ends, at, side="right")
    return words.indices.to_numpy(zero_copy_only=False).astype(np.int64), words.dictionary, piece


def _hashes(lang: str, names: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w, len(lang)) for w in names.to_pylist()], np.uint64) ^ np.uint64(xxhash.xxh3_64_intdigest(lang))


def _pairs(hashed: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(hashed[first]) * np.uint64(0x9E3779B97F4A7C15) + hashed[second])


def phrase_hashes(lang: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and pairs in these texts, and how often each occurs."""
    word, names, piece = _words(*end_to_end(texts))
    if not len(word):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashed = _hashes(lang, names)
    at = np.flatnonzero(piece[:-1] == piece[1:])
    pairs, counts = np.unique(word[at] * len(names) + word[at + 1], return_counts=True)
    return (np.append(hashed, _pairs(hashed, pairs // len(names), pairs % len(names))),
            np.append(np.bincount(word, minlength=len(names)), counts))


def count_phrases(
    lang: str, texts: pa.Array, most_words: int, may_count: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases of one to ``most_words`` words in these texts with their counts, one array for each length.

    First comes a null with the number of all words. Phrases that ``may_count`` rules out, by the hash of a word or pair, are left out.
    """
    word, names, piece = _words(*end_to_end(texts))
    if not len(word):
        return
    yield pa.nulls(1, pa.binary()), np.array([len(word)])
    hashed = _hashes(lang, names)
    known = may_count(hashed)
    yield names.filter(pa.array(known)), np.bincount(word, minlength=len(names))[known]
    # Each place has the number of the phrase that begins there, if it may be frequent.
    phrase, good, parts = word, known[word], np.arange(len(names))[:, None]
    for size in range(2, most_words + 1):
        at = np.flatnonzero(good[:-1] & good[1:] & (piece[:len(good) - 1] == piece[size - 1:]))
        keys, number, counts = np.unique(phrase[at] * len(names) + word[at + size - 1], return_inverse=True, return_counts=True)
        parts = np.column_stack([parts[keys // len(names)], keys % len(names)])
        known = may_count(_pairs(hashed, parts[:, 0], parts[:, 1])) if size == 2 else np.ones(len(keys), bool)
        phrase, good = np.zeros(len(good) - 1, np.int64), np.zeros(len(good) - 1, bool)
        phrase[at], good[at] = number, known[number]
        if not known.any():
            return
        yield pc.binary_join_element_wise(*(names.take(pa.array(p[known])) for p in parts.T), b" "), counts[known]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """The texts of rows (lang, text), some BLOCK_BYTES of one language at a time."""
    held: dict[str, list[pa.Array]] = {}
    size: dict[str, int] = {}
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            texts = batch.column(1).filter(pc.equal(langs.indices, k)).cast(pa.large_binary())
            ends = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)))
            begin = 0
            while begin < len(texts):
                room = BLOCK_BYTES - size.get(lang, 0) + ends[begin]
                end = min(len(texts), int(np.searchsorted(ends[1:], room)) + 1)
                held.setdefault(lang, []).append(texts.slice(begin, end - begin))
                size[lang] = size.get(lang, 0) + int(ends[end] - ends[begin])
                begin = end
                if size[lang] >= BLOCK_BYTES:
                    size.pop(lang)
                    yield lang, pa.concat_arrays(held.pop(lang))
    for lang, texts in held.items():
        yield lang, pa.concat_arrays(texts)


def phrase_counts(docs: DataFrame, most_words: int, least: int) -> DataFrame:
    """Phrases that occur ``least`` times or more in a language: lang, phrase, n, words.

    The row of a language without a phrase has the number of all its words.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _blocks(batches):
            found, n = phrase_hashes(lang, texts)
            yield pa.RecordBatch.from_pydict({"hash": found.view(np.int64), "n": n})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _blocks(batches):
            for words, (phrases, counts) in enumerate(count_phrases(lang, texts, most_words, may_count)):
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(counts)), phrases.cast(pa.string()), pa.array(counts, pa.int64()), pa.repeat(pa.scalar(words, pa.int32()), len(counts))],
                    ["lang", "phrase", "n", "words"])

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    often = rows.mapInArrow(hashes, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    often, n_often = materialize_counted(often.select("hash"), "frequent-hashes")
    may_count = occurs_in_numpy(often, filter_bits(n_often))
    found = rows.mapInArrow(count, "lang string, phrase string, n long, words int")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= least))


def collocations(
    docs: DataFrame, most_words: int = 3, least: int = 10, inside_percent: int = 50, top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has lang and text. A-Z count as lower case; phrases of two to
    ``most_words`` words never cross punctuation or line ends. ``a`` is how
    often a phrase occurs, ``l`` and ``r`` its two parts and ``n`` all words of
    its language. The score is a * a / (l * r) in millionths, for the cut into
    two parts that gives the lowest. Phrases under ``least`` occurrences do not
    count, nor do those that lie within a longer phrase in ``inside_percent``
    percent of their occurrences. A missing language counts as ``und``, a
    missing text as an empty one; a language without such phrases has no rows.
    """
    counts = materialize(phrase_counts(docs, most_words, least), "phrase-counts")
    totals = counts.where("phrase is null").select(F.col("lang").alias("of_lang"), F.col("n").alias("all_words"))
    frequent = counts.where("phrase is not null")
    longer = frequent.where("words > 1")

    def first(k: F.Column) -> F.Column:
        return F.array_join(F.slice(F.split("phrase", " "), F.lit(1), k), " ")

    def rest(k: F.Column) -> F.Column:
        return F.array_join(F.slice(F.split("phrase", " "), k + 1, F.col("words") - k), " ")

    cuts = longer.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    part = frequent.select(F.col("lang").alias("part_lang"), F.col("phrase").alias("part"), F.col("n").alias("of_part")).hint("merge")

    def beside(rows: DataFrame, name: str, words: F.Column) -> DataFrame:
        return rows.withColumn("sought", words).join(
            part, (F.col("lang") == F.col("part_lang")) & (F.col("sought") == F.col("part"))).select(*rows.columns, F.col("of_part").alias(name))

    both = beside(beside(cuts, "l", first(F.col("k"))), "r", rest(F.col("k")))
    exact = both.selectExpr(
        "*", "(1000000BD * cast(a as decimal(18,0)) * cast(a as decimal(18,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0))) as score")
    scored = exact.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Longer phrases hold at least as many occurrences as still longer ones, so one word more is enough to look at.
    inner = longer.where("words > 2")
    around = (
        inner.select("lang", first(F.col("words") - 1).alias("inner"), "n")
        .unionByName(inner.select("lang", rest(F.lit(1)).alias("inner"), "n"))
        .groupBy(F.col("lang").alias("inner_lang"), "inner").agg(F.max("n").alias("longer")).hint("merge")
    )
    kept = scored.join(around, (F.col("lang") == F.col("inner_lang")) & (F.col("phrase") == F.col("inner")), "left").where(
        F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(F.broadcast(totals), F.col("lang") == F.col("of_lang")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("all_words").alias("n"), "cut.score")
