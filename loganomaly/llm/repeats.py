"""Removing long byte strings that already occurred earlier in the corpus.

Every 100-byte string holds many 32-byte grams, and the one with the smallest
hash is its anchor. Equal strings have equal anchors, so a string can only
repeat if its anchor does. A Bloom filter over all anchors clears most of the
corpus in one pass. The strings around the remaining anchors are shuffled by
anchor, which brings equal strings to one place, and cut into shards of
bounded size. Each shard gets a suffix array by refining the order of its
suffixes from 8 to 100 bytes, where strings with a common prefix of 100 bytes
share a rank. An anchor that fills more than one shard hands the sorted
fingerprints of its strings on, and later shards find theirs in them by
binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loganomaly.llm.bloom import filter_bits, occurs, occurs_in_numpy
from loganomaly.llm.frames import text_of
from loganomaly.llm.pieces import ragged
from loganomaly.llm.textbytes import end_to_end
from loganomaly.session import materialize

LENGTH, GRAM = 100, 32
#: Bytes of text that are searched for anchors at a time, few enough to stay in a cache, and bytes of one shard.
CHUNK_BYTES, SHARD_BYTES = 1 << 18, 4 << 20
_BYTE = np.random.default_rng(8).integers(0, 1 << 63, 256, np.uint64)
#: Positions take half of an anchor's key, which is room for the longest text that a row can hold.
_ROOM = np.uint64((1 << 32) - 1)


def _doubled(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes (a power of two) from every position."""
    h = _BYTE[data]
    step = 1
    while step < width:
        h = h[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + h[step:]
        step *= 2
    return (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)


def _anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: its hash, the first string and the number of strings."""
    none = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none
    gram = _doubled(data, GRAM)
    least = (gram & ~_ROOM) | np.arange(len(gram), dtype=np.uint64)
    span, left = 1, LENGTH - GRAM + 1
    while 2 * span <= left:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if left > span:
        least = np.minimum(least[:-(left - span)], least[left - span:])
    place = (least & _ROOM).astype(np.int64)
    inside = np.ones(len(place), bool)
    edges = ends[:-1]
    cross = (edges[:, None] - np.arange(1, LENGTH)).ravel()
    inside[cross[(cross >= 0) & (cross < len(place))]] = False
    new = inside.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    stop = np.append(first[1:], len(place))
    total = np.append(0, np.cumsum(inside))
    return gram[place[first]].view(np.int64), first, total[stop] - total[first]


def _chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about CHUNK_BYTES of text."""
    begin, size = 0, 0
    for i, x in enumerate(texts.cast(pa.large_binary())):
        size += 0 if x.as_buffer() is None else x.as_buffer().size
        if size >= CHUNK_BYTES:
            yield begin, i + 1
            begin, size = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def _rank(keys: np.ndarray) -> np.ndarray:
    """For each key the number of smaller ones."""
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order][1:] != keys[order][:-1])
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    return rank


def suffix_ranks(data: np.ndarray) -> np.ndarray:
    """The rank of every suffix among all by its first 64 bytes; equal ones share a rank.

    Sorted by 8 bytes first; each round then doubles the length by looking up
    the rank of what follows, and only suffixes that still share a rank move.
    """
    padded = np.append(data, np.zeros(64, np.uint8)).astype(np.uint64)
    word = np.zeros(len(data), np.uint64)
    for k in range(8):
        word = (word << np.uint64(8)) | padded[k:k + len(data)]
    rank = _rank(word)
    n = len(data)
    for length in (8, 16, 32):
        shared = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
        if not len(shared):
            break
        after = shared + length
        follow = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        keys = rank[shared] * (n + 1) + follow
        order = np.argsort(keys, kind="stable")
        moved, keys = shared[order], keys[order]
        old, at = rank[moved], np.arange(len(moved))
        group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), at, 0))
        inner = np.maximum.accumulate(np.where(np.append(True, keys[1:] != keys[:-1]), at, 0))
        rank[moved] = old + inner - group
    return rank


def repeated_strings(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each of the 100-byte strings at ``starts`` whether an earlier one of them is equal."""
    rank = suffix_ranks(data)
    keys = rank[starts] * len(data) + rank[starts + LENGTH - 64]
    order = np.argsort(keys, kind="stable")
    found = np.zeros(len(starts), bool)
    found[order[1:]] = keys[order][1:] == keys[order][:-1]
    return found


def _spans(places: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes covered by strings at ascending ``places``: owner, begin, end."""
    new = np.append(True, (owner[1:] != owner[:-1]) | (places[1:] > places[:-1] + LENGTH))[:len(places)]
    last = np.append(np.flatnonzero(new)[1:], len(places)) - 1
    return owner[new], places[new], places[last] + LENGTH


_STRINGS = "anchor long, doc_id long, text_hash long, start long, part binary"
_RUNS = "doc_id long, text_hash long, begin long, end long"


def _find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated bytes from rows sorted by anchor, document and start."""
    held: list[pa.RecordBatch] = []
    size = 0
    seen_anchor, seen = None, np.empty(0, np.uint64)
    last = None

    def once(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Without the strings of repeated rows, which follow those of the first such row."""
        nonlocal last
        keys = np.column_stack([batch.column(i).to_numpy() for i in range(4)])
        new = (keys != np.vstack([keys[:1] if last is None else last, keys[:-1]])).any(1)
        new[0] |= last is None
        last = keys[-1:]
        return batch if new.all() else batch.filter(pa.array(new))

    def shard(rows: pa.Table) -> pa.RecordBatch:
        nonlocal seen_anchor, seen
        anchor, doc, text, start = (rows.column(i).to_numpy() for i in range(4))
        part = rows.column(4).combine_chunks()
        size = pc.binary_length(part).to_numpy(zero_copy_only=False)
        # Rows equal to an earlier one repeat as a whole. The strings of one row differ from each
        # other, so only anchors with several different rows need a closer look.
        first = np.unique(part.dictionary_encode().indices.to_numpy(zero_copy_only=False), return_index=True)[1]
        whole = np.delete(np.arange(len(part)), first)
        first.sort()
        _, turn, times = np.unique(anchor[first], return_inverse=True, return_counts=True)
        first = first[(times[turn] > 1) | (anchor[first] == seen_anchor) | (anchor[first] == anchor[-1])]
        copied = doc[whole], text[whole], start[whole], start[whole] + size[whole]
        anchor, doc, text, start = anchor[first], doc[first], text[first], start[first]
        data, ends = end_to_end(part.take(pa.array(first)))
        lengths = np.diff(ends, prepend=0)
        counts = lengths - LENGTH + 1
        inner = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
        owner = np.repeat(np.arange(len(lengths)), counts)
        starts = (ends - lengths)[owner] + inner
        again = repeated_strings(data, starts)
        # What is known of an anchor that may go on in the next shard.
        hashed = _doubled(data, 64)

        def prints(of: int) -> tuple[np.ndarray, np.ndarray]:
            mine = np.flatnonzero(anchor[owner] == of)
            return mine, hashed[starts[mine]] * np.uint64(0xD6E8FEB86659FD93) + hashed[starts[mine] + LENGTH - 64]

        if anchor[0] == seen_anchor:
            mine, found = prints(seen_anchor)
            again[mine] |= seen[np.minimum(np.searchsorted(seen, found), len(seen) - 1)] == found
        seen = np.union1d(seen if anchor[-1] == seen_anchor else seen[:0], prints(anchor[-1])[1])
        seen_anchor = anchor[-1]
        row, begin, end = _spans((start[owner] + inner)[again], owner[again])
        found = doc[row], text[row], begin, end
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x)) for x in zip(copied, found)], ["doc_id", "text_hash", "begin", "end"])

    for batch in map(once, filter(len, batches)):
        if not len(batch):
            continue
        held.append(batch)
        size += batch.nbytes
        if size >= SHARD_BYTES:
            yield shard(pa.Table.from_batches(held))
            held, size = [], 0
    if size:
        yield shard(pa.Table.from_batches(held))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans of bytes that repeat an earlier string: doc_id, text_hash, begin, end; they may overlap."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in _chunks(batch.column(0)):
                yield pa.RecordBatch.from_pydict({"anchor": _anchors(*end_to_end(batch.column(0).slice(begin, end - begin)))[0]})

    texts = docs.where("doc_id is not null").select("doc_id", text_of(docs).alias("text"))
    hashes = materialize(texts.select("text").mapInArrow(anchors, "anchor long"), "anchors")
    repeats = occurs_in_numpy(hashes, filter_bits(hashes.count()), least=2)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in _chunks(batch.column(2)):
                rows = batch.slice(begin, end - begin)
                data, ends = end_to_end(rows.column(2))
                anchor, first, count = _anchors(data, ends)
                anchor, first, count = (x[repeats(anchor)] for x in (anchor, first, count))
                row = np.searchsorted(ends, first, side="right")
                lengths = count + LENGTH - 1
                offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchor, "doc_id": rows.column(0).to_numpy()[row], "text_hash": rows.column(1).to_numpy()[row],
                    "start": first - np.append(0, ends)[row],
                    "part": pa.Array.from_buffers(pa.binary(), len(first), [
                        None, pa.py_buffer(offsets), pa.py_buffer(ragged(data, first, lengths))])})

    found = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(strings, _STRINGS)
    return found.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "text_hash", "start").mapInArrow(_find_spans, _RUNS)


def _merged(begins: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """The union of spans, in order."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(zip(begins, ends)):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((begin, end))
    return out


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Per document what is left of its text (``kept``, binary) without strings that occurred earlier.

    Returns doc_id, n_bytes, n_removed, n_spans and kept. A byte is removed
    when a string of 100 bytes that covers it also starts earlier: in a
    document with a smaller doc_id, or earlier in the same one. A missing text
    is empty. Rows without a doc_id have no place in that order and are left
    whole; rows equal in doc_id and text count as one document.
    """
    keyed = docs.select("doc_id", text_of(docs).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    spans = materialize(repeated_spans(docs), "repeated-spans")
    by_doc = spans.groupBy(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash")).agg(
        F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    cut = occurs(spans.select(F.xxhash64("doc_id", "text_hash")).distinct(), filter_bits(docs.count()))
    name = F.xxhash64("doc_id", "text_hash")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, begins, ends in zip(*(batch.column(i).to_pylist() for i in range(4))):
                data, at, kept = text.encode("utf-8", "replace"), 0, []
                runs = _merged(begins or [], ends or [])
                for begin, end in runs:
                    kept.append(data[at:begin])
                    at = end
                kept = b"".join([*kept, data[at:]])
                rows.append((doc_id, len(data), len(data) - len(kept), len(runs), kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(),) * 4 + (pa.binary(),))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    clean = keyed.where(~cut(name)).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    touched = keyed.where(cut(name)).join(
        by_doc, (F.col("doc_id") == F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")), "left")
    return clean.unionByName(touched.select("doc_id", "text", "begins", "ends").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
