"""Tokenizing whole columns of text by encoding each distinct piece once.

A token never spans the place where white space follows something else, or
where punctuation follows a letter, so a text may be cut there and its pieces
encoded alone. Few pieces are distinct:
each is encoded once by the tokenizers library and then looked up, for many
texts at a time, with numpy and Arrow.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loganomaly.llm.textbytes import SPACE, end_to_end

#: Bytes of text that are cut and looked up at a time, and the most memory that pieces may take.
CHUNK_BYTES = 1 << 20
MOST_PIECE_BYTES = 48 << 20
#: New pieces that are encoded at a time.
LEARNED = 4096
#: What Python needs for one remembered piece besides its bytes and ids.
_PIECE_COST = 180

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
#: White space outside ASCII, as the last bytes of its UTF-8 form: it continues a run of white space.
_WIDE_SPACE = [
    c.encode() for c in ["\x85", "\xa0", "\u1680", "\u2028", "\u2029", "\u202f", "\u205f", "\u3000", *map(chr, range(0x2000, 0x200B))]
]
#: Punctuation that, after an ASCII letter, always starts a token of its own.
_MARKS = b".,;:!?%&$#*()"
_WIDE_2 = np.array([int.from_bytes(c, "big") for c in _WIDE_SPACE if len(c) == 2])
_WIDE_3 = np.array([int.from_bytes(c, "big") for c in _WIDE_SPACE if len(c) == 3])


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``values[start:start + length]``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


def read_tokenizer(path: str) -> str:
    """The definition of a tokenizer, read by the driver and sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def plain_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer without truncation and padding, on one thread: Spark runs a task for each core already."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceEncoder:
    """Encodes texts to token ids through a memory of distinct pieces.

    ``long_piece`` encodes pieces of at least ``long_bytes`` in place of the
    tokenizer. ``folds`` says that the tokenizer ignores case and the amount
    of white space, so that pieces can be compared without them.
    """

    def __init__(
        self, definition: str, long_piece: Callable[[Tokenizer, str], list[int]] | None = None,
        long_bytes: int = 4096, folds: bool = False,
    ) -> None:
        self.tokenizer = plain_tokenizer(definition)
        self.long_piece = long_piece
        self.long_bytes = long_bytes
        self.fold = np.arange(256, dtype=np.uint8)
        if folds:
            self.fold[65:91] += 32
            self.fold[9:14] = 32
        special = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values()).encode()
        self.marks = np.zeros(256, bool)
        self.marks[[c for c in _MARKS if c not in special]] = True
        suffix = json.loads(definition)["model"].get("end_of_word_suffix") if folds else None
        self.word_end = None
        if suffix:
            vocabulary = self.tokenizer.get_vocab()
            self.word_end = np.zeros(max(vocabulary.values()) + 1, bool)
            self.word_end[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.empty(1 << 16, np.uint32)
        self.used = 0
        self.memory = 0
        self.starts = np.zeros(1 << 16, np.int64)
        self.lengths = np.zeros(1 << 16, np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of single words, many to a call: the last token of each word shows where it ends."""
        lines = [" ".join(words[i:i + 64]) for i in range(0, len(words), 64)]
        found = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        flat = np.concatenate([np.empty(0, np.uint32), *(np.array(e.ids, np.uint32) for e in found)])
        return flat, np.diff(np.flatnonzero(self.word_end[flat]), prepend=-1)

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of any pieces, one by one."""
        texts = [p.decode("utf-8", "replace") for p in pieces]
        is_long = [self.long_piece is not None and len(p) >= self.long_bytes for p in pieces]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(
            ["" if x else t for x, t in zip(is_long, texts)], add_special_tokens=False)]
        for i in np.flatnonzero(is_long):
            found[i] = self.long_piece(self.tokenizer, texts[i])
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _learn(self, pieces: list[bytes]) -> None:
        words = [p for p in pieces if p.isascii() and p.strip().isalpha()] if self.word_end is not None else []
        if words:
            self._keep(words, *self._encode_words([w.decode().strip() for w in words]))
            pieces = [p for p in pieces if p not in self.known]
        self._keep(pieces, *self._encode_pieces(pieces))

    def _keep(self, pieces: list[bytes], flat: np.ndarray, lengths: np.ndarray) -> None:
        first, n = len(self.known), len(self.known) + len(pieces)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        while n > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
        self.ids[self.used:self.used + len(flat)] = flat
        self.starts[first:n] = self.used + np.cumsum(lengths) - lengths
        self.lengths[first:n] = lengths
        self.used += len(flat)
        self.memory += _PIECE_COST * len(pieces) + sum(map(len, pieces)) + 4 * len(flat)
        self.known.update(zip(pieces, range(first, n)))

    def _encode(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts laid end to end in ``data``, and the number of tokens of each."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(ends), np.int64)
        data = self.fold[data]
        space = SPACE[data]
        cut = np.empty(len(data), bool)
        cut[0] = True
        np.logical_and(space[1:], ~space[:-1], out=cut[1:])
        after = np.flatnonzero(cut[1:] & (data[:-1] >= 0x80)) + 1
        last = [data[after - k].astype(np.int64) for k in (3, 2, 1)]
        pair = (last[1] << 8) | last[2]
        cut[after[np.isin(pair, _WIDE_2) | np.isin((last[0] << 16) | pair, _WIDE_3)]] = False
        cut[1:] |= self.marks[data[1:]] & _LETTER[data[:-1]]
        starts = ends[:-1]
        cut[0] = True
        cut[starts[starts < len(data)]] = True
        at = np.flatnonzero(cut)
        offsets = np.append(at, len(data)).astype(np.int32)
        pieces = pa.Array.from_buffers(
            pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if self.memory > MOST_PIECE_BYTES:
            self._forget()
        new = [p for p in distinct if p not in self.known]
        for begin in range(0, len(new), LEARNED):
            self._learn(new[begin:begin + LEARNED])
        where = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[
            pieces.indices.to_numpy(zero_copy_only=False)]
        lengths = self.lengths[where]
        total = np.append(0, np.cumsum(lengths))[np.searchsorted(at, np.append(0, ends))]
        return ragged(self.ids, self.starts[where], lengths), np.diff(total)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The token ids of each text; a missing text counts as an empty one."""
        out: list[np.ndarray] = []
        sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        begin = 0
        while begin < len(sizes):
            reach = (ends[begin - 1] if begin else 0) + CHUNK_BYTES
            stop = max(begin + 1, int(np.searchsorted(ends, reach, side="right")))
            ids, counts = self._encode(*end_to_end(texts.slice(begin, stop - begin)))
            out += np.split(ids, np.cumsum(counts)[:-1])
            begin = stop
        return out


@lru_cache(maxsize=2)
def piece_encoder(definition: str, folds: bool = False) -> PieceEncoder:
    """One encoder for each tokenizer in a Python process, so that batches share what it remembers."""
    return PieceEncoder(definition, folds=folds)
