"""Joining a small per-key table to a large one.

The small side is computed once and written as a table to the shared
folder, its rows counted during that write. Only when the count is within ``max_broadcast_rows``
is it broadcast, so the large side is joined map-side with no shuffle.
Beyond that bound the join falls back to a shuffle join, where adaptive
execution splits a hot key (one batch can hold a third of all rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loganomaly.session import materialize_counted

# A per-batch centroid row is about 60 bytes; a million of them is ~60 MB.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def attach_small(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """``big`` joined with ``small`` on ``keys``, broadcasting only a small side."""
    small, n = materialize_counted(small, "small-side")
    if n <= max_broadcast_rows:
        return big.join(F.broadcast(small), list(keys), how)
    return big.join(small, list(keys), how)
