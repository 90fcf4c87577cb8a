"""Bloom filters built by Spark tasks from a column of hashes.

A filter tells for each hash whether it certainly occurs fewer than ``least``
times. Its size is bounded by the caller: a fuller filter lets more rows
through, it never loses one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICES = 256
PROBES = 2
#: Hashes whose slots a task sends at a time.
SENT_HASHES = 1 << 20
#: 32 MB, the most that a filter may take when it is broadcast.
MOST_BITS = 1 << 28


def filter_bits(n_rows: int, most_bits: int = MOST_BITS) -> int:
    """A filter size of about 16 bits a row, a power of two, up to the bound."""
    return min(most_bits, max(1 << 16, 1 << int(16 * n_rows).bit_length()))


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The filter slots of each hash, one row per probe."""
    h = hashes.astype(np.int64).view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(h + np.uint64(i) * step) & np.uint64(bits - 1) for i in range(PROBES)])


def _bitmap(hashes: DataFrame, bits: int, least: int) -> np.ndarray:
    """The slots that were hit at least ``least`` (1 or 2) times, as a packed bitmap.

    Each task sends its slots as packed positions per slice of the filter, a
    few bytes a row; each slice is counted where its positions arrive, batch
    by batch.
    """
    width = bits // SLICES

    def hit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def sent() -> pa.RecordBatch:
            slots = np.sort(_slots(np.concatenate(held), bits).ravel())
            ends = np.searchsorted(slots, np.arange(0, bits + 1, width, dtype=np.uint64))
            part = [(slots[a:b] % np.uint64(width)).astype("<u4").tobytes() for a, b in zip(ends[:-1], ends[1:])]
            return pa.RecordBatch.from_pydict({
                "slice": pa.array(range(SLICES), pa.int32()), "data": pa.array(part, pa.binary())})

        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False))
            if sum(map(len, held)) >= SENT_HASHES:
                yield sent()
                held = []
        if held:
            yield sent()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen = hits.setdefault(k, np.zeros(width, np.uint8))
                slots, times = np.unique(np.frombuffer(data, "<u4"), return_counts=True)
                seen[slots] = np.minimum(2, seen[slots] + np.minimum(times, 2))
        yield pa.RecordBatch.from_pydict({
            "slice": pa.array(list(hits), pa.int32()),
            "data": pa.array([np.packbits(x >= least).tobytes() for x in hits.values()], pa.binary())})

    found = (
        hashes.mapInArrow(hit, "slice int, data binary").repartition("slice")
        .mapInArrow(count, "slice int, data binary").collect()
    )
    by_slice = {r["slice"]: bytes(r["data"]) for r in found}
    return np.frombuffer(b"".join(by_slice.get(k, bytes(width // 8)) for k in range(SLICES)), np.uint8)


def occurs_in_numpy(hashes: DataFrame, bits: int, least: int = 1) -> Callable[[np.ndarray], np.ndarray]:
    """The test of ``occurs`` for arrays of hashes inside a task."""
    shared = hashes.sparkSession.sparkContext.broadcast(_bitmap(hashes, bits, least))

    def test(h: np.ndarray) -> np.ndarray:
        slots = _slots(h, bits)
        bit = (7 - (slots & np.uint64(7))).astype(np.uint8)
        return ((shared.value[slots >> np.uint64(3)] >> bit) & 1).all(axis=0)

    return test


def occurs(hashes: DataFrame, bits: int, least: int = 1) -> Callable[[Column], Column]:
    """A column function: may this hash occur ``least`` times in the one long column of ``hashes``?

    A false answer is certain; nulls in the tested column are not allowed.
    """
    held = occurs_in_numpy(hashes, bits, least)
    return F.pandas_udf(lambda h: pd.Series(held(h.to_numpy())), "boolean")


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in the one long column ``dropped_id`` of ``dropped``.

    Only rows that the filter cannot clear are shuffled to the exact join;
    rows without a doc_id stay.
    """
    hashed = F.coalesce(F.xxhash64("doc_id"), F.lit(0))
    may_drop = occurs(dropped.select(F.xxhash64("dropped_id")), filter_bits(dropped.count()))
    unsure = docs.where(may_drop(hashed)).join(dropped, F.col("doc_id") == F.col("dropped_id"), "left_anti")
    return docs.where(~may_drop(hashed)).unionByName(unsure)
