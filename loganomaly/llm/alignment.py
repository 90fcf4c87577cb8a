"""Aligning the tokens of two tokenizers by the bytes that they cover.

Two tokenizations of one text agree wherever a token of each ends at the same
byte. The shorter list of token ends drives a galloping search into the longer
one. Ends found in both cut the text into groups, and the rank of each end in
the other list tells which tokens overlap it. Pairs of ids that overlap are
counted over the whole corpus, to tell how usual each link of a document is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loganomaly.llm.bpe import token_bytes
from loganomaly.llm.pieces import PieceEncoder, ragged
from loganomaly.session import materialize

#: Bytes of text that are aligned at a time, and the most documents among them.
CHUNK_BYTES, CHUNK_DOCS = 1 << 20, 2000
#: Parts that id pairs are counted in, and pairs whose counts a task holds at a time.
SLICES, HELD_PAIRS = 256, 1_000_000
#: Chunks of documents whose pairs one task looks up.
TASK_CHUNKS = 32


def gallop(values: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """For each of the ascending ``sought`` the index of the first of the ascending ``values`` not below it.

    All searches run side by side. Each starts where an even spread between its
    neighbours would have it, widens its range by doubling steps and then
    halves it. The neighbours, every 32nd one, are searched for first.
    """
    if len(sought) > 64:
        known = np.arange(0, len(sought), 32)
        low = np.interp(np.arange(len(sought)), known, gallop(values, sought[::32])).astype(np.int64)
    else:
        low = np.arange(len(sought)) * len(values) // max(1, len(sought))
    high = low.copy()
    step, open_ = 1, np.flatnonzero((low > 0) & (values[low - 1] >= sought))
    while len(open_):
        high[open_] = low[open_] - 1
        low[open_] = np.maximum(0, low[open_] - step)
        step, open_ = 2 * step, open_[(low[open_] > 0) & (values[low[open_] - 1] >= sought[open_])]
    step, open_ = 1, np.flatnonzero((high < len(values)) & (values[np.minimum(high, len(values) - 1)] < sought))
    while len(open_):
        low[open_] = high[open_] + 1
        high[open_] = np.minimum(len(values), high[open_] + step)
        step, open_ = 2 * step, open_[(high[open_] < len(values)) & (values[np.minimum(high[open_], len(values) - 1)] < sought[open_])]
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = values[middle] < sought[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
        open_ = open_[low[open_] < high[open_]]
    return low


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How two ways to cut the same bytes lie over each other, from the ascending ends of their parts.

    Returns the parts of a and of b that end together, and all pairs of parts
    that overlap, as indices.
    """
    if len(b_ends) < len(a_ends):
        b_common, a_common, b, a = overlaps(b_ends, a_ends)
        return a_common, b_common, a, b
    rank = gallop(b_ends, a_ends)
    together = b_ends[rank] == a_ends
    # A part reaches from where the one before it ended to the part of b that holds its own end.
    first = np.append(0, rank + together)[:-1]
    counts = rank - first + 1
    a = np.repeat(np.arange(len(a_ends)), counts)
    b = np.arange(len(a)) - np.repeat(np.cumsum(counts) - counts - first, counts)
    return np.flatnonzero(together), rank[together], a, b


def _table(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte strings laid end to end, with the start and length of each."""
    lengths = np.array([len(w) for w in words], np.int64)
    return np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths, lengths


class Aligner:
    """Encodes texts with a byte-level BPE (a) and a sentencepiece model (b) and lines up their tokens."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.a = PieceEncoder(definition)
        self.a.tokenizer.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = token_bytes(definition)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = _table([
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        sizes = len(self.a_bytes[1]), len(pieces)
        # Ids of a are dealt to slices in turn, since the frequent ones follow each other.
        self.turn = -(-sizes[0] // SLICES)
        self.slice_codes = self.turn * sizes[1]
        self.decimals = _table([b"%d," % i for i in range(max(sizes))])

    def _code(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """A number for each pair of ids; pairs of one slice, and in it those of one id of a, follow each other."""
        return (a % SLICES * self.turn + a // SLICES) * len(self.b_bytes[1]) + b

    def _groups(self, a: np.ndarray, b: np.ndarray, a_common: np.ndarray, b_common: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The SHA-256 of the groups of each document; ``sizes`` has its number of tokens of both kinds."""
        a_counts, b_counts = np.diff(a_common, prepend=-1), np.diff(b_common, prepend=-1)
        ids, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        a_at = np.arange(len(a)) + np.repeat(b_common + 1 - b_counts, a_counts)
        b_at = np.arange(len(b)) + np.repeat(a_common + 1, b_counts)
        ids[a_at], ids[b_at] = a, b
        marks[a_at[a_common]], marks[b_at[b_common]] = ord("|"), ord(";")
        table, starts, lengths = self.decimals
        ends = np.cumsum(lengths[ids])
        text = ragged(table, starts[ids], lengths[ids])
        text[ends - 1] = marks
        stops = ends[np.cumsum(sizes) - 1]
        return [hashlib.sha256(text[begin:end - 1]).hexdigest() for begin, end in zip([0, *stops], stops)]

    def align(self, texts: list[str]) -> tuple[dict[str, np.ndarray | list], np.ndarray, np.ndarray, np.ndarray]:
        """Measures of each text, and the different id pairs of all: their text, code and number of links."""
        measures: dict = {c: np.zeros(len(texts), np.int64) for c in ("n_a", "n_b", "n_groups", "n_links")}
        digests = [""] * len(texts)
        a_ids = self.a.encode(pa.array([f" {t}" if t else "" for t in texts], pa.string()))
        b_ids = [np.array(x, np.int64) for x in self.b.encode(texts, num_threads=1)]
        same = []
        for k, text in enumerate(texts):
            want = f" {text}".encode("utf-8", "replace")
            if text and all(ragged(table, starts[x], lengths[x]).tobytes() == want
                            for x, (table, starts, lengths) in ((a_ids[k], self.a_bytes), (b_ids[k], self.b_bytes))):
                same.append(k)
        none = np.empty(0, np.int64)
        if not same:
            return measures | {"groups_sha256": digests}, none, none, none
        n_a, n_b = (np.array([len(x[k]) for k in same]) for x in (a_ids, b_ids))
        a, b = (np.concatenate([x[k] for k in same]).astype(np.int64) for x in (a_ids, b_ids))
        # The ends of all texts go on from one another, so one search serves them all.
        a_common, b_common, left, right = overlaps(np.cumsum(self.a_bytes[2][a]), np.cumsum(self.b_bytes[2][b]))
        owner = np.repeat(same, n_a)
        found = n_a, n_b, np.bincount(owner[a_common], minlength=len(texts))[same], np.bincount(owner[left], minlength=len(texts))[same]
        for name, values in zip(measures, found):
            measures[name][same] = values
        for k, digest in zip(same, self._groups(a, b, a_common, b_common, n_a + n_b)):
            digests[k] = digest
        space = SLICES * self.slice_codes
        keys, times = np.unique(owner[left] * space + self._code(a[left], b[right]), return_counts=True)
        return measures | {"groups_sha256": digests}, keys // space, keys % space, times


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each code once, with the sum of its counts."""
    order = np.argsort(joined := np.concatenate(codes), kind="stable")
    joined = joined[order]
    first = np.flatnonzero(np.append(True, joined[1:] != joined[:-1]))[:len(joined)]
    return joined[first], np.add.reduceat(np.concatenate(counts)[order], first) if len(first) else joined


_DOCS = "array<struct<doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string>>"


def _cut(codes: np.ndarray, width: int) -> Iterator[tuple[int, slice]]:
    """The slices that sorted codes fall into, with the range of each."""
    edges = np.searchsorted(codes, np.arange(SLICES + 1) * width)
    return ((k, slice(x, y)) for k, (x, y) in enumerate(zip(edges[:-1], edges[1:])) if x < y)


def _pair_counts(chunks: DataFrame, width: int) -> DataFrame:
    """How many documents link each pair of ids: one row for each slice of pairs, codes and counts packed."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]

        def sent() -> pa.RecordBatch:
            total, n = _merged(codes, counts)
            parts = [(k, total[at].tobytes(), n[at].tobytes()) for k, at in _cut(total, width)]
            return pa.RecordBatch.from_arrays(
                [pa.array(list(x), t) for x, t in zip(zip(*parts), (pa.int32(), pa.binary(), pa.binary()))] if parts
                else [pa.array([], t) for t in (pa.int32(), pa.binary(), pa.binary())], ["slice", "codes", "counts"])

        for batch in batches:
            for packed in batch.column(0).to_pylist():
                found = np.unique(np.frombuffer(packed, np.int64), return_counts=True)
                codes.append(found[0])
                counts.append(found[1])
                if sum(map(len, codes)) > 4 * HELD_PAIRS:
                    codes[:], counts[:] = ([x] for x in _merged(codes, counts))
                    if len(codes[0]) > HELD_PAIRS:
                        yield sent()
                        codes[:], counts[:] = codes[:0], counts[:0]
                        codes.append(np.empty(0, np.int64))
                        counts.append(np.empty(0, np.int64))
        yield sent()

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for k, codes, counts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                new = np.frombuffer(codes, np.int64), np.frombuffer(counts, np.int64)
                held[k] = _merged(*([x, y] for x, y in zip(held[k], new))) if k in held else new
        for k, (codes, counts) in held.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "codes": [codes.tobytes()], "counts": [counts.tobytes()]})

    packed = "slice int, codes binary, counts binary"
    return chunks.select("codes").mapInArrow(partial, packed).repartition("slice").mapInArrow(total, packed)


def align_tokens(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Per document how its tokens in two vocabularies lie over each other.

    ``definition`` is a byte-level BPE in JSON (a), ``model`` a sentencepiece
    model that puts a space before the text (b), so a gets that space too.
    Returns doc_id, n_a and n_b (tokens), n_groups (stretches between common
    ends), n_links (pairs of tokens that overlap), n_best (links to the id of b
    that most documents link with that id of a), count_sum (over all links, how
    many documents have one between the same ids) and groups_sha256 (of the
    groups written as ``a1,a2|b1;a3|b2``). Texts that are missing or empty, or
    that b does not give back byte by byte, have no tokens and an empty digest.
    Special tokens written in a text are plain text.
    """
    def chunks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, number = _aligner(definition, model), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ends, begin = np.cumsum([len(t) for t in texts]), 0
            while begin < len(texts):
                reach = (ends[begin - 1] if begin else 0) + CHUNK_BYTES
                end = min(begin + CHUNK_DOCS, max(begin + 1, int(np.searchsorted(ends, reach, side="right"))))
                measures, owner, codes, times = own.align(texts[begin:end])
                rows = pa.StructArray.from_arrays(
                    [batch.column(0).slice(begin, end - begin), *map(pa.array, measures.values())], ["doc_id", *measures])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, end - begin], pa.int32()), rows),
                     pa.array([codes.tobytes()]), pa.array([owner.astype(np.uint16).tobytes()]), pa.array([times.astype(np.uint32).tobytes()])],
                    ["chunk", "docs", "codes", "owners", "times"])
                number, begin = number + 1, end

    width = _aligner(definition, model).slice_codes
    chunks = materialize(docs.select("doc_id", "text").mapInArrow(
        chunks_of, f"chunk long, docs {_DOCS}, codes binary, owners binary, times binary"), "aligned-tokens")
    counts = materialize(_pair_counts(chunks, width), "id-pairs")

    # Counts are dealt out in parts that fit a task; a few parts go to several tasks each, so that all have work.
    n_pairs = counts.agg(F.sum(F.octet_length("codes"))).first()[0] or 0
    parts = int(min(SLICES, max(1, -(-n_pairs // (8 * HELD_PAIRS)))))
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, parts, chunks.count() // TASK_CHUNKS)
    copies = -(-tasks // parts)

    def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = -(-np.arange(parts + 1) * SLICES // parts) * width
        for batch in batches:
            for row in batch.to_pylist():
                codes, owners, times = (np.frombuffer(row[c], t) for c, t in (("codes", np.int64), ("owners", np.uint16), ("times", np.uint32)))
                part = np.searchsorted(edges, codes, side="right") - 1
                for k in np.unique(part):
                    of = part == k
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([k], pa.int32()), "copy": pa.array([row["chunk"] % copies], pa.int32()), "chunk": [row["chunk"]],
                        "codes": [codes[of].tobytes()], "owners": [owners[of].tobytes()], "times": [times[of].tobytes()]})

    known = counts.select(
        F.floor(F.col("slice") * parts / SLICES).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"),
        F.lit(-1).cast("long").alias("chunk"), "codes", F.lit(None).cast("binary").alias("owners"), F.col("counts").alias("times"))
    asked = chunks.select("chunk", "codes", "owners", "times").mapInArrow(
        by_part, "part int, copy int, chunk long, codes binary, owners binary, times binary")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, table = None, [], None
        for batch in batches:
            for row in batch.to_pylist():
                codes = np.frombuffer(row["codes"], np.int64)
                if place != (row["part"], row["copy"]):
                    place, held, table = (row["part"], row["copy"]), [], None
                if row["chunk"] < 0:
                    held.append((codes, np.frombuffer(row["times"], np.int64)))
                    continue
                if table is None:
                    pairs, n = _merged(*map(list, zip(*held)))
                    of_a = pairs // (width // _turn)
                    first = np.flatnonzero(np.append(True, of_a[1:] != of_a[:-1]))
                    best = np.repeat(np.maximum.reduceat(n, first), np.diff(np.append(first, len(n))))
                    table = pairs, n, n == best
                at = np.searchsorted(table[0], codes)
                owners, times = np.frombuffer(row["owners"], np.uint16), np.frombuffer(row["times"], np.uint32).astype(np.int64)
                own, begin = np.unique(np.sort(owners), return_index=True)
                order = np.argsort(owners, kind="stable")
                yield pa.RecordBatch.from_pydict({
                    "chunk": np.full(len(own), row["chunk"]), "place": own.astype(np.int32),
                    "n_best": np.add.reduceat((times * table[2][at])[order], begin),
                    "count_sum": np.add.reduceat((times * table[1][at])[order], begin)})

    _turn = _aligner(definition, model).turn
    sums = (
        known.unionByName(asked).repartition(max(tasks, parts * copies), "part", "copy").sortWithinPartitions("part", "copy", "chunk")
        .mapInArrow(look_up, "chunk long, place int, n_best long, count_sum long")
        .groupBy(F.col("chunk").alias("in_chunk"), F.col("place").alias("at")).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    )
    rows = chunks.select("chunk", F.posexplode("docs").alias("place", "doc"))
    zero = F.lit(0).cast("long")
    return rows.join(sums, (F.col("chunk") == F.col("in_chunk")) & (F.col("place") == F.col("at")), "left").select(
        "doc.doc_id", "doc.n_a", "doc.n_b", "doc.n_groups", "doc.n_links",
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "doc.groups_sha256")
