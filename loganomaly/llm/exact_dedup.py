"""Exact deduplication in which only rows that may have a copy are shuffled.

The first pass puts a hash of every text into a Bloom filter that remembers
whether a slot was hit once or more often. A text whose slots were all hit
more than once may have a copy; every other text certainly has none. The
second pass sends only the SHA-256 of the possible copies through a shuffle,
where it decides, and lets all other rows pass straight through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loganomaly.llm.bloom import MOST_BITS, filter_bits, occurs
from loganomaly.llm.frames import spare_names, text_of
from loganomaly.session import materialize_counted

#: Groups of copies that are sent to all executors at once, about 15 MB; more are joined by a shuffle.
MOST_SENT = 100_000


def mark_copies(docs: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """All rows of ``docs``, each marked with the copy of its text that stays.

    Adds ``keep_id`` (the largest doc_id with the same text), ``group_size``,
    ``kept`` and ``text_sha256``; input columns of those names are replaced.
    A missing text equals an empty one. When the kept doc_id occurs in several
    rows of the group, exactly one of them stays. A null doc_id is smaller
    than any other, so it stays only where no row with an id has that text.

    The filter has 16 bits for each row, but at most ``most_bits``, which
    bounds what is broadcast. A fuller filter lets more rows shuffle; the
    result is the same.
    """
    docs = docs.drop("keep_id", "group_size", "kept", "text_sha256")
    (hashed,) = spare_names(docs, "text_hash")
    hashes = docs.select(F.xxhash64(text_of(docs)))
    may_repeat = occurs(hashes, filter_bits(docs.count(), most_bits), least=2)
    rows = docs.select(
        "*", F.xxhash64(text_of(docs)).alias(hashed),
        F.sha2(text_of(docs).cast("binary"), 256).alias("text_sha256"))
    single = rows.where(~may_repeat(hashed)).select(
        *docs.columns, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    possible = rows.where(may_repeat(hashed))
    # Counted by id first, so that the copies of one text never meet in one task.
    by_id = possible.groupBy("text_sha256", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    last = by_id.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "n")).alias("last"), F.sum("n").alias("group_size"))
    (repeats,) = spare_names(docs, "keep_id_rows")
    groups, n_groups = materialize_counted(last.where("group_size > 1").select(
        "text_sha256", F.col("last.doc_id").alias("keep_id"), "group_size", F.col("last.n").alias(repeats)), "copy-groups")
    alone = F.col("group_size").isNull()
    several = possible.join(F.broadcast(groups) if n_groups <= MOST_SENT else groups, "text_sha256", "left").select(
        *docs.columns, F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), (alone | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256", F.coalesce(repeats, F.lit(1)).alias(repeats))
    if groups.where(F.col(repeats) > 1).isEmpty():
        return single.unionByName(several.drop(repeats))
    # Rows that repeat the kept doc_id are told apart by a number among themselves.
    again = F.col("kept") & (F.col(repeats) > 1)
    number = F.row_number().over(Window.partitionBy("text_sha256").orderBy("group_size"))
    return single.unionByName(several.where(~again).drop(repeats)).unionByName(
        several.where(again).withColumn("kept", number == 1).drop(repeats))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without the copies, with the columns of ``docs``."""
    return mark_copies(docs).where("kept").select(*docs.columns)
