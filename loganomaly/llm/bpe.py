"""Byte-level BPE of whole texts, exact also for text that never splits.

Tokenizers cut text at spaces and merge bytes within each piece. A piece
without a place to cut, such as a long run of letters, can be as long as the
document. It is encoded as a tree: its halves are encoded apart, down to short
leaves, and joined again. Around each join a window that reaches into both
sides is encoded anew and grows until it agrees with the left side on its
first token and with the right side on its last one. Every neighbouring pair
of tokens then stands as the merge rules leave it, which makes the whole
sequence the one that encoding in one go gives.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from loganomaly.llm.pieces import PieceEncoder, plain_tokenizer, ragged

LEAF_BYTES = 1024
#: Documents that are encoded at a time.
SLICE_DOCS = 500


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=2)
def token_bytes(definition: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens laid end to end, with the start and length of each."""
    tokenizer = plain_tokenizer(definition)
    alphabet, special = _byte_alphabet(), tokenizer.get_added_tokens_decoder()
    words = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for token, i in tokenizer.get_vocab().items():
        words[i] = token.encode() if i in special else bytes(map(alphabet.__getitem__, token))
    lengths = np.array([len(w) for w in words], np.int64)
    return np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths, lengths


def _join(tokenizer: Tokenizer, lengths: np.ndarray, data: bytes, left: tuple, right: tuple) -> tuple:
    """Join two encoded neighbours, each (first byte, ids), by growing a window around the join."""
    (begin, a), (middle, b) = left, right
    a_at = begin + np.append(0, np.cumsum(lengths[a]))
    b_at = middle + np.append(0, np.cumsum(lengths[b]))
    reach = 4
    while True:
        i, j = max(0, len(a) - reach), min(len(b), reach)
        while i and data[a_at[i]] & 0xC0 == 0x80:  # a token may end within a character
            i -= 1
        while j < len(b) and data[b_at[j]] & 0xC0 == 0x80:
            j += 1
        window = np.array(tokenizer.encode(data[a_at[i]:b_at[j]].decode(), add_special_tokens=False).ids)
        if (i == 0 or window[0] == a[i]) and (j == len(b) or window[-1] == b[j - 1]):
            return begin, np.concatenate([a[:i], window, b[j:]])
        reach *= 2


def tree_encode(tokenizer: Tokenizer, lengths: np.ndarray, text: str, leaf_bytes: int = LEAF_BYTES) -> np.ndarray:
    """The token ids of one unsplit run of text, by halves and joins."""
    data = text.encode()
    cuts = list(range(0, len(data), leaf_bytes)) or [0]
    for k, at in enumerate(cuts):
        while at < len(data) and data[at] & 0xC0 == 0x80:
            at -= 1
        cuts[k] = at
    leaves = [data[x:y].decode() for x, y in zip(cuts, [*cuts[1:], len(data)])]
    level = [(x, np.array(e.ids, np.int64)) for x, e in
             zip(cuts, tokenizer.encode_batch_fast(leaves, add_special_tokens=False))]
    while len(level) > 1:
        joined = [_join(tokenizer, lengths, data, x, y) for x, y in zip(level[::2], level[1::2])]
        level = joined + level[2 * len(joined):]
    return level[0][1]


class BpeCodec:
    """Encodes texts to token ids and back as the tokenizer itself does."""

    def __init__(self, definition: str, leaf_bytes: int = LEAF_BYTES) -> None:
        self.table, self.starts, self.lengths = token_bytes(definition)
        self.leaf_bytes = leaf_bytes
        self.encoder = PieceEncoder(definition, self._long_piece, 4 * leaf_bytes)
        special = {t.content: i for i, t in self.encoder.tokenizer.get_added_tokens_decoder().items()}
        self.special = special
        self.split = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def _long_piece(self, tokenizer: Tokenizer, piece: str) -> list[int]:
        """Special tokens first, then runs that the tokenizer would not split; long ones by the tree."""
        ids: list[int] = []
        for part in self.split.split(piece) if self.split else [piece]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            short: list[str] = []
            for _, (begin, end) in tokenizer.pre_tokenizer.pre_tokenize_str(part):
                run = part[begin:end]
                if len(run) < self.leaf_bytes:
                    short.append(run)
                    continue
                ids += [i for e in tokenizer.encode_batch_fast(short, add_special_tokens=False) for i in e.ids]
                short = []
                ids += tree_encode(tokenizer, self.lengths, run, self.leaf_bytes).tolist()
            ids += [i for e in tokenizer.encode_batch_fast(short, add_special_tokens=False) for i in e.ids]
        return ids

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The token ids of each text; a missing text counts as an empty one."""
        return self.encoder.encode(texts)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no valid UTF-8 become replacement characters."""
        return ragged(self.table, self.starts[ids], self.lengths[ids]).tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> BpeCodec:
    """One codec for each tokenizer in a Python process."""
    return BpeCodec(definition)


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with the token ids of each whole text in ``token_ids`` (array of int).

    A missing or empty text has no tokens. An input column ``token_ids`` is replaced.
    """
    docs = docs.drop("token_ids")
    columns, at = docs.columns, docs.columns.index("text")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slices(batches):
            ids = codec(definition).encode(rows.column(at))
            ends = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
            flat = np.concatenate([np.empty(0, np.uint32), *ids]).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], names=[*columns, "token_ids"])

    return docs.mapInArrow(encoded, T.StructType([*docs.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, so that the ids of a whole batch are never held at once."""
    for batch in batches:
        for begin in range(0, len(batch), SLICE_DOCS):
            yield batch.slice(begin, SLICE_DOCS)


def round_trip_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Per document the number of tokens, and digests of its ids and of the text decoded from them.

    Ids are digested as little-endian unsigned 32-bit integers, text as UTF-8,
    both as SHA-256 in lower-case hex.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(definition)
        for batch in _slices(batches):
            ids = own.encode(batch.column(1))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0),
                "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(own.decode(x).encode()).hexdigest() for x in ids], pa.string()),
            })

    return docs.select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
