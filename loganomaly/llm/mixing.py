"""Mixing sources to target weights along a curriculum that changes over time.

Every source gets a share of all words by its weight, but no source is
repeated more often than a limit allows. Its share is spent along a schedule:
early in training some sources are read faster, late in training others.
Integrating the schedule gives the words a source has delivered by any time;
inverting that gives each pass over a document its place in the training
order, and sorting by place gives the order itself. All of it is DataFrame
work on a few numbers per document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loganomaly.llm.frames import n_words, spare_names, text_of
from loganomaly.session import materialize

#: Documents whose running word count is taken in one sorted group.
SLICE_ROWS = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[float], slopes: Sequence[float], most_repeats: int) -> DataFrame:
    """The word target of each source, from rows (source, size) with one row per source.

    Sources in code point order, null last, take ``weights`` and ``slopes`` in
    turn. All words are shared by weight; a share above ``most_repeats`` times
    the source's own words stops there and the excess is shared again. Sorting
    by the ratio of that limit to the weight puts the stopped sources first,
    so running sums find the final level in one pass over the sources.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    limit = F.col("source_size") * most_repeats
    by_ratio = Window.orderBy("ratio", "turn", "source")
    before = F.coalesce(F.sum("limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - before) / F.sum("weight").over(
        by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ranked = (
        sizes.withColumn("turn", turn).withColumn("limit", limit)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("turn")))
        .withColumn("slope", F.element_at(F.array(*map(F.lit, map(float, slopes))), F.col("turn")))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
    )
    final = F.max(F.when(F.col("ratio") > F.col("level"), F.col("level"))).over(everything)
    target = F.least(F.col("limit").cast("double"), F.coalesce(final * F.col("weight"), F.col("limit").cast("double")))
    return ranked.select("source", "source_size", "slope", target.alias("target"))


def _time_of(share: Column, slope: Column) -> Column:
    """The time by which a source has delivered this share of its words.

    A source is read at the rate 1 + slope * (2 t - 1), so that by time t it
    has delivered (1 - slope) t + slope t^2; this is the inverse of that.
    """
    flat = 1 - slope
    return 2 * share / (flat + F.sqrt(flat * flat + 4 * slope * share))


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), slopes: Sequence[float] = (-0.5, 0.0, 0.5),
    most_repeats: int = 3,
) -> DataFrame:
    """All rows of ``docs`` with the words that the mix takes of each.

    Adds ``size`` (words), ``source_size``, ``target`` (both of its source),
    ``taken`` (words taken, repeats counted) and ``positions`` (the place in
    training, 0 to 1, of each time the document is read); input columns of
    those names are replaced. Documents of a source are read in the order of
    a hash of their id, so reruns agree. The last one of a source is cut where
    its target is reached, so ``taken`` adds up to the target; it is read once
    more when more than half of it is taken. Texts without words take none and
    are read as often as their source is read in full.
    """
    docs = docs.drop("size", "source_size", "target", "taken", "positions")
    key, slot, order, begin, wanted, slope, full = spare_names(
        docs, "source_key", "slice", "read_order", "words_before", "words_wanted", "slope", "full_passes")
    n_slices = 1 + docs.count() // SLICE_ROWS
    mixed = F.xxhash64(F.lit("order"), "doc_id")
    sized = docs.select(
        "*", n_words(text_of(docs)).alias("size"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias(key),
        mixed.alias(order), F.pmod(mixed, F.lit(n_slices)).alias(slot))

    slices = materialize(sized.groupBy("source", key, slot).agg(F.sum("size").alias("size")), "source-slices")
    targets = source_targets(
        slices.groupBy("source").agg(F.sum("size").alias("source_size")), weights, slopes, most_repeats)
    running = Window.partitionBy(key).orderBy(slot)
    starts = (
        slices.select("source", key, slot, (F.sum("size").over(running) - F.col("size")).alias("slice_start"))
        .join(targets.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source")))
        .select(F.col(key).alias("of_key"), F.col(slot).alias("of_slice"), "slice_start", "source_size", "target",
                F.round("target").cast("long").alias(wanted), F.col("slope").alias(slope))
    )
    in_slice = Window.partitionBy(key, slot).orderBy(order, "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.join(starts, (F.col(key) == F.col("of_key")) & (F.col(slot) == F.col("of_slice")))
        .withColumn(begin, F.col("slice_start") + F.coalesce(F.sum("size").over(in_slice), F.lit(0)))
        .withColumn(full, F.when(F.col("source_size") > 0, F.floor(F.col(wanted) / F.col("source_size"))).otherwise(0))
    )
    # What the last, incomplete reading of the source still needs when it comes to this document.
    rest = F.col(wanted) - F.col(full) * F.col("source_size") - F.col(begin)
    passes = F.col(full) + F.when(rest * 2 > F.col("size"), 1).otherwise(0)

    def place(reading: Column) -> Column:
        return _time_of((reading * F.col("source_size") + F.col(begin)) / F.greatest(F.col(wanted), F.lit(1)), F.col(slope))

    return placed.select(
        *docs.columns, "size", "source_size", "target",
        (F.col(full) * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).cast("long").alias("taken"),
        F.when(passes > 0, F.transform(F.sequence(F.lit(0).cast("long"), passes.cast("long") - 1), place))
        .otherwise(F.array().cast("array<double>")).alias("positions"))


def in_training_order(planned: DataFrame) -> DataFrame:
    """Rows of ``plan_mix`` range-sorted by the place of their first reading; unread ones come first."""
    first = F.get("positions", F.lit(0))
    return planned.repartitionByRange(first, "doc_id").sortWithinPartitions(first, "doc_id")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix reads them: one row per reading, in training order, with the same columns."""
    planned = plan_mix(docs)
    (place,) = spare_names(planned, "place")
    read = planned.select(*docs.columns, F.explode("positions").alias(place))
    return read.repartitionByRange(place, "doc_id").sortWithinPartitions(place, "doc_id").select(*docs.columns)
