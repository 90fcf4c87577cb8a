"""Connected components of a graph of links, as repeated joins of DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loganomaly.session import materialize


def _nearest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of each node to the smallest of them.

    With ``both_ways`` larger neighbours of a node are linked to the smallest
    node around it; without, a node and its smaller neighbours are.
    """
    if both_ways:
        links = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a"))).distinct()
    least = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("least"))
    joined = links.join(least, F.col("b") == F.col("node"))
    if both_ways:
        moved = joined.where("a > b").select(F.least("least", "b").alias("a"), F.col("a").alias("b"))
    else:
        moved = joined.where("a > least").select(F.col("least").alias("a"), F.col("a").alias("b")).unionByName(
            least.select(F.col("least").alias("a"), F.col("node").alias("b")))
    return moved.where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The component (its smallest id) of every linked node but the smallest: (node, component).

    ``links`` has two long columns ``a`` < ``b``. Every round first links the
    neighbours of each node to the smallest of them and then each node to its
    own smallest neighbour, until only stars are left. No step gathers a
    component in one place, and each round is written to the shared folder.
    """
    links = materialize(links.where("a < b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component"))
        seen = state
        links = materialize(_nearest(_nearest(links, True), False), "links")


class Sets:
    """Disjoint sets of the numbers below ``n``, for the few items that one task compares."""

    def __init__(self, n: int) -> None:
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def union(self, x: int, y: int) -> bool:
        """Join the sets of x and y; false when they were one already."""
        x, y = self.find(x), self.find(y)
        self.parent[max(x, y)] = min(x, y)
        return x != y

    def roots(self) -> np.ndarray:
        return np.array([self.find(x) for x in range(len(self.parent))], np.int64)
