"""Even shards from indivisible groups by best-fit-decreasing packing.

Documents with equal text stay together. Groups go to bins from the largest
to the smallest, each into the fullest bin that still has room for it, which
a balanced tree over the free space of the bins finds. Only large groups are
packed one by one: the others are first gathered into bundles by a hash, so
that the packing sees a bounded number of items however many documents there
are, and a bundle is still too small to tilt a shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loganomaly.llm.frames import spare_names, text_of
from loganomaly.session import materialize

#: Items packed for each shard, at most twice as many.
ITEMS_PER_SHARD = 128
#: Rows of a shard that are numbered in one sorted group.
SLICE_ROWS = 10_000
OVERHEAD = 16


class FreeSpace:
    """Bins in a binary tree over their free space: as deep as the capacity has bits, whatever the order of use."""

    def __init__(self, capacity: int) -> None:
        self.depth = max(1, capacity.bit_length())
        self.counts: dict[tuple[int, int], int] = {}
        self.bins: dict[int, list[int]] = {}

    def _count(self, free: int, by: int) -> None:
        for level in range(self.depth + 1):
            node = (level, free >> level)
            self.counts[node] = self.counts.get(node, 0) + by

    def add(self, free: int, number: int) -> None:
        self.bins.setdefault(free, []).append(number)
        self._count(free, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (free space, bin) of the fullest bin with at least ``size`` free."""
        has = self.counts.get
        level = 0
        while not has((level, size >> level)):  # up to the first subtree at or right of ``size``
            while level <= self.depth and (size >> level) & 1:
                level += 1
            if level > self.depth:
                return None
            size = ((size >> level) + 1) << level
        node = size >> level
        while level:
            level -= 1
            node = 2 * node + (0 if has((level, 2 * node)) else 1)
        self._count(node, -1)
        return node, self.bins[node].pop()


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size; ``sizes`` descend and none exceeds ``capacity``."""
    tree, bins, n = FreeSpace(capacity), [], 0
    for size in sizes:
        free, number = tree.take_tightest(size) or (capacity, n)
        n = max(n, number + 1)
        tree.add(free - size, number)
        bins.append(number)
    return bins


def pack_evenly(sizes: list[int], n_bins: int, steps: int = 12) -> list[int]:
    """The bin of each size (descending) under the smallest capacity found to need at most ``n_bins``.

    A size that is more than an even share of what is left gets a bin of its own.
    """
    left, alone = sum(sizes), 0
    while alone < min(n_bins - 1, len(sizes)) and sizes[alone] * (n_bins - alone) >= left:
        left -= sizes[alone]
        alone += 1
    rest, bins = sizes[alone:], n_bins - alone
    low = max(-(-left // bins), rest[0] if rest else 0)
    high, best = low, best_fit(rest, low)
    while max(best, default=0) >= bins:
        high += max(1, high // 64)
        best = best_fit(rest, high)
    for _ in range(steps):
        middle = (low + high) // 2
        if middle == high:
            break
        tried = best_fit(rest, middle)
        if max(tried, default=0) < bins:
            high, best = middle, tried
        else:
            low = middle + 1
    return [*range(alone), *(alone + b for b in best)]


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """All rows of ``docs`` with a shard from 0 to ``n_shards`` - 1 and a slot in it.

    Adds ``size`` (UTF-8 bytes of the text and 16 more), ``shard`` and ``slot``
    (gapless from 0 in each shard); input columns of those names are replaced.
    Shards are near equal in size, except where a group of equal texts alone
    is larger than an even share. A missing text equals an empty one.
    """
    docs = docs.drop("size", "shard", "slot")
    group, bundle, slot_slice, order = spare_names(docs, "text_group", "bundle", "slot_slice", "slot_order")
    n_bundles = n_shards * ITEMS_PER_SHARD
    digest = F.md5(text_of(docs).cast("binary"))
    sized = docs.select("*", (F.octet_length(text_of(docs)) + OVERHEAD).cast("long").alias("size"), digest.alias(group)).withColumn(
        bundle, F.pmod(F.xxhash64(group), F.lit(n_bundles)).cast("int"))

    groups = materialize(
        sized.groupBy(group, bundle).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")), "text-groups")
    totals = groups.agg(F.sum("size").alias("size"), F.sum("n").alias("n")).first()
    least = (totals["size"] or 0) // n_bundles + 1
    large = [(r[group], None, r["size"]) for r in groups.where(F.col("size") >= least).collect()]
    small = groups.where(F.col("size") < least).groupBy(bundle).agg(F.sum("size").alias("size")).collect()
    items = sorted([*large, *((None, r[bundle], r["size"]) for r in small)], key=lambda x: (-x[2], x[0] or "", x[1] or 0))
    shards = pack_evenly([x[2] for x in items], n_shards)
    spark = docs.sparkSession
    by_group = spark.createDataFrame([(x[0], s) for x, s in zip(items, shards) if x[0]], "of_group string, group_shard int")
    by_bundle = spark.createDataFrame(
        [(x[1], s) for x, s in zip(items, shards) if x[0] is None], "of_bundle int, bundle_shard int")

    # Both tables have at most n_bundles rows.
    n_slices = 1 + (totals["n"] or 0) // (SLICE_ROWS * n_shards)
    mixed = F.xxhash64(F.lit("slot"), "doc_id", group)
    placed = (
        sized.join(F.broadcast(by_group), F.col(group) == F.col("of_group"), "left")
        .join(F.broadcast(by_bundle), F.col(bundle) == F.col("of_bundle"), "left")
        .select(*docs.columns, "size", F.coalesce("group_shard", "bundle_shard").alias("shard"),
                mixed.alias(order), F.pmod(mixed, F.lit(n_slices)).alias(slot_slice))
    )
    running = Window.partitionBy("of_shard").orderBy("of_slice")
    starts = (
        placed.groupBy(F.col("shard").alias("of_shard"), F.col(slot_slice).alias("of_slice"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("of_shard", "of_slice", (F.sum("n").over(running) - F.col("n")).alias("slice_start"))
    )
    here = F.row_number().over(Window.partitionBy("shard", slot_slice).orderBy(order, "doc_id"))
    return (
        placed.join(starts, (F.col("shard") == F.col("of_shard")) & (F.col(slot_slice) == F.col("of_slice")))
        .select(*docs.columns, "size", "shard", (F.col("slice_start") + here - 1).cast("long").alias("slot"))
    )
