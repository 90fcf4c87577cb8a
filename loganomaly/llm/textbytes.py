"""Texts of an Arrow column as bytes laid end to end, for work with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: True for the bytes of ASCII white space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def end_to_end(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the end of each; a missing text counts as an empty one."""
    parts = [b"" if x is None else x for x in texts.cast(pa.large_binary()).to_pylist()]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(x) for x in parts], dtype=np.int64)
