"""Files of token ids in patched frame-of-reference blocks.

Ids are laid end to end in ascending document order and cut into blocks. A
block stores its smallest id, and each id's distance from it in as many bits
as most of them need; the few larger distances are cut to that width and kept
whole in an exception list. A file is a Parquet table of segments, so that any
store Spark can write to will do. A segment holds whole documents: their ids
and lengths, the packed blocks, and the place where each block starts.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loganomaly.llm.pieces import piece_encoder

BLOCK_IDS = 32_768
SEGMENT_IDS = 1 << 20
#: Share of a block's distances, in percent, that the packed width has to hold.
PERCENTILE = 99

SEGMENT = pa.schema([
    ("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("minimums", pa.list_(pa.int64())), ("widths", pa.list_(pa.int32())), ("starts", pa.list_(pa.int64())),
    ("packed", pa.binary()), ("exception_places", pa.list_(pa.int64())), ("exceptions", pa.list_(pa.int64())),
])
_SEGMENT_DDL = (
    "part int, first long, n_ids long, doc_ids array<long>, lengths array<long>, minimums array<long>, "
    "widths array<int>, starts array<long>, packed binary, exception_places array<long>, exceptions array<long>")


def _lanes(width: int) -> Iterator[tuple[int, int, int]]:
    """For each of 64 values packed into ``width`` words: its number, its word and its first bit there."""
    return ((i, *divmod(i * width, 64)) for i in range(64))


def pack(values: np.ndarray, width: int) -> bytes:
    """Values below 2**width in ``width`` bits each, 64 of them to ``width`` 64-bit words."""
    rows = np.zeros((-(-len(values) // 64), 64), np.uint64)
    rows.ravel()[:len(values)] = values
    words = np.zeros((width, len(rows)), np.uint64)
    for i, word, bit in _lanes(width):
        if width:
            words[word] |= rows[:, i] << np.uint64(bit)
            if bit + width > 64:
                words[word + 1] |= rows[:, i] >> np.uint64(64 - bit)
    return words.astype("<u8").tobytes()


def unpack(data: bytes, width: int, n: int) -> np.ndarray:
    """The ``n`` values that ``pack`` wrote."""
    if not width:
        return np.zeros(n, np.uint64)
    words = np.frombuffer(data, "<u8").reshape(width, -1)
    rows = np.empty((words.shape[1], 64), np.uint64)
    for i, word, bit in _lanes(width):
        rows[:, i] = words[word] >> np.uint64(bit)
        if bit + width > 64:
            rows[:, i] |= words[word + 1] << np.uint64(64 - bit)
    return rows.ravel()[:n] & np.uint64((1 << width) - 1)


def encode_blocks(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> dict:
    """The columns of a segment that hold ``ids``."""
    out: dict = {k: [] for k in ("minimums", "widths", "starts", "exception_places", "exceptions")}
    packed, at = [], 0
    for begin in range(0, len(ids), block_ids):
        block = ids[begin:begin + block_ids].astype(np.uint64)
        least = block.min()
        far = block - least
        width = int(np.partition(far, (len(far) - 1) * PERCENTILE // 100)[(len(far) - 1) * PERCENTILE // 100]).bit_length()
        odd = np.flatnonzero(far >> np.uint64(width))
        data = pack(far & np.uint64((1 << width) - 1), width)
        out["minimums"].append(int(least))
        out["widths"].append(width)
        out["starts"].append(at)
        out["exception_places"] += (odd + begin).tolist()
        out["exceptions"] += far[odd].tolist()
        packed.append(data)
        at += len(data)
    return out | {"packed": b"".join(packed)}


def decode_blocks(segment: dict, block_ids: int = BLOCK_IDS) -> np.ndarray:
    """The ids of a segment."""
    n, data = segment["n_ids"], segment["packed"]
    ids = np.empty(n, np.uint64)
    ends = [*segment["starts"][1:], len(data)]
    for k, (start, end, width) in enumerate(zip(segment["starts"], ends, segment["widths"])):
        begin = k * block_ids
        ids[begin:begin + block_ids] = unpack(data[start:end], width, min(block_ids, n - begin))
    ids[np.array(segment["exception_places"], np.int64)] = np.array(segment["exceptions"], np.uint64)
    return (ids + np.repeat(np.array(segment["minimums"], np.uint64), block_ids)[:n]).astype(np.uint32)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, folds: bool = False) -> None:
    """Tokenize all ``docs`` and write their ids to ``path`` in ascending doc_id order.

    Each document ends with ``end_id``; a missing or empty text is that id
    alone. Rows without a doc_id come first, and rows that share one are
    ordered by their text. ``folds`` says that the tokenizer ignores case and
    the amount of white space.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, n = TaskContext.get().partitionId(), 0, 0
        names: list = []
        texts: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            row = {"part": part, "first": first, "n_ids": len(ids), "doc_ids": names, "lengths": [len(x) for x in texts]}
            return pa.RecordBatch.from_pylist([row | encode_blocks(ids)], SEGMENT)

        encoder = piece_encoder(definition, folds)
        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                names.append(name)
                texts.append(np.append(ids, np.uint32(end_id)).astype(np.uint32))
                n += len(ids) + 1
                if n >= SEGMENT_IDS:
                    yield segment()
                    first, n, names, texts = first + n, 0, [], []
        if names:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, _SEGMENT_DDL).write.option("compression", "none").parquet(path)


def read_token_files(
    spark: SparkSession, path: str, name: str, kind: str, measure: Callable[[np.ndarray], object],
) -> DataFrame:
    """One row per document of the files: doc_id, start, n_tokens and ``measure`` of its ids.

    ``start`` is the number of ids of all documents before it.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = decode_blocks(row), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "part": pa.array([row["part"]] * len(ends), pa.int32()),
                    "local": pa.array(row["first"] + ends - lengths, pa.int64()),
                    "n_tokens": pa.array(lengths, pa.int64()),
                    name: [measure(x) for x in np.split(ids, ends[:-1])],
                })

    files = spark.read.parquet(path)
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select(F.col("part").alias("of_part"), before.alias("before"))
    rows = files.mapInArrow(documents, f"doc_id long, part int, local long, n_tokens long, {name} {kind}")
    return rows.join(parts, F.col("part") == F.col("of_part")).select(
        "doc_id", (F.col("before") + F.col("local")).alias("start"), "n_tokens", name)


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of token ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
