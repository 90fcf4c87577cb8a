"""Word shingles of whole columns of text as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from loganomaly.llm.textbytes import SPACE, end_to_end

CHUNK_TEXTS = 200
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(33))


def _word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of texts laid end to end, and the number of words of each text."""
    solid = ~SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = np.append(0, ends[:-1])
    heads = heads[heads < len(data)]
    begins[heads] = solid[heads]
    at = np.flatnonzero(begins)
    letters = _LOWER[data[solid]]
    offsets = np.append(np.cumsum(solid)[at] - 1, len(letters)).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    distinct = np.array([xxhash.xxh3_64_intdigest(w) for w in words.dictionary.to_pylist()], np.uint64)
    counts = np.diff(np.searchsorted(at, np.append(0, ends)))
    return distinct[words.indices.to_numpy(zero_copy_only=False)], counts


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The distinct shingles of ``words`` words of each whole text, A-Z in lower case.

    A text with fewer words has its whole sequence as its one shingle; one
    without words, or a missing one, has none.
    """
    out: list[np.ndarray] = []
    for begin in range(0, len(texts), CHUNK_TEXTS):
        hashes, counts = _word_hashes(*end_to_end(texts.slice(begin, CHUNK_TEXTS)))
        for text in np.split(hashes, np.cumsum(counts)[:-1]):
            n = min(words, len(text))
            if not n:
                out.append(np.empty(0, np.uint64))
                continue
            shingle = np.full(len(text) - n + 1, n, np.uint64)
            for k in range(n):
                shingle = mix(shingle * np.uint64(0x9E3779B97F4A7C15) + text[k:len(text) - n + 1 + k])
            out.append(np.unique(shingle))
    return out
