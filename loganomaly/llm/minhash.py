"""Near-duplicate documents: banded MinHash, odd sketches, exact confirmation.

Each document is reduced to the set of its word shingles. MinHash samples of
the set, taken in bands, bring similar documents into the same buckets, and
documents that are connected through buckets form a neighbourhood, outside of
which none of them has a link. Within it, documents are compared by odd
sketches: the samples folded into a bitmap that keeps the parity of each bit.
The number of ones in the XOR of two sketches tells high similarities apart
precisely. Pairs that may reach the threshold are confirmed on the full sets,
unless other links connect them already.

Large neighbourhoods are compared in blocks of bounded size. Some members are
shown to every block, which connects the blocks of one large group of copies;
only documents that stay outside the main group meet the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loganomaly.llm.bloom import filter_bits, occurs
from loganomaly.llm.components import Sets, components
from loganomaly.llm.shingles import shingle_sets
from loganomaly.operators.joins import attach_small
from loganomaly.session import materialize

#: A pair at the threshold of 0.8 misses all bands once in 3 million times.
BANDS, ROWS = 64, 7
SKETCH_BITS = 1024
#: Documents that are measured at a time; more would only take more memory.
SLICE_DOCS = 200
BLOCK_DOCS = 1000
#: Members that every block of a large neighbourhood sees, on average.
SHOWN = 16
#: A sketch estimates similarity with an error of about 0.03; no pair this far below the threshold can reach it.
MARGIN = 0.2

_RANDOM = np.random.default_rng(20)
_FLIP = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, np.uint32)
_FACTOR = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The samples of one non-empty set: for each hash function the smallest value."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(x), 256):
        np.minimum(least, ((x[k:k + 256] ^ _FLIP) * _FACTOR).min(axis=0), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The parity of the number of samples that fall on each bit, packed."""
    place = (samples.astype(np.uint64) + (np.arange(len(samples), dtype=np.uint64) << np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return np.packbits(np.bincount((place >> np.uint64(54)).astype(np.int64), minlength=SKETCH_BITS) & 1)


def similarity(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of one sketch with several, all as 64-bit words."""
    ones = np.bitwise_count(sketch ^ others).sum(axis=1, dtype=np.int64)
    odd = np.minimum(2 * ones / SKETCH_BITS, 0.999)
    return 1 + SKETCH_BITS * np.log1p(-odd) / (4 * BANDS * ROWS)


def _features(docs: DataFrame, words: int) -> DataFrame:
    """Per document: number of shingles, a hash of the set and of the text, band hashes and the odd sketch."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), SLICE_DOCS):
                rows = batch.slice(begin, SLICE_DOCS)
                sets = shingle_sets(rows.column(2), words)
                samples = [min_hashes(s) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column(0), "text_hash": rows.column(1),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "node": pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets], pa.int64()),
                    "bands": pa.array([None if x is None else [
                        xxhash.xxh3_64_intdigest(row.tobytes(), k) - (1 << 63) for k, row in enumerate(x.reshape(BANDS, ROWS))]
                        for x in samples], pa.list_(pa.int64())),
                    "sketch": pa.array([None if x is None else odd_sketch(x).tobytes() for x in samples], pa.binary()),
                })

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        measure, "doc_id long, text_hash long, n_shingles long, node long, bands array<long>, sketch binary")


def _compare(threshold: int, words: int):
    """A function on the documents of one block that returns links which connect its groups.

    ``threshold`` is in percent. Documents with the same ``known`` group count
    as connected already.
    """
    def links(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("node").sort_values("node", ignore_index=True)
        ids = block["node"].to_numpy()
        sketches = np.frombuffer(b"".join(block["sketch"]), np.uint64).reshape(len(ids), -1)
        sets = shingle_sets(pa.array(block["text"], pa.string()), words)
        groups, first = Sets(len(ids)), {}
        for i, known in enumerate(block["known"]):
            groups.union(first.setdefault(known, i), i)
        found = []
        for i in range(1, len(ids)):
            near = similarity(sketches[i], sketches[:i])
            for j in np.flatnonzero(near >= threshold / 100 - MARGIN)[np.argsort(-near[near >= threshold / 100 - MARGIN], kind="stable")]:
                if groups.find(i) == groups.find(j):
                    continue
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= threshold * (len(sets[i]) + len(sets[j]) - both):
                    groups.union(i, j)
                    found.append((ids[j], ids[i]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return links


def near_duplicates(docs: DataFrame, words: int = 5, threshold: int = 80) -> DataFrame:
    """The group of near duplicates of every document: doc_id, n_shingles, component_id, kept.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``threshold`` percent. A group is all
    that links connect; ``component_id`` is its smallest doc_id, and the
    document of that id is ``kept``. Documents without words have no links.
    Rows without a doc_id cannot be linked by it: they stay, each on its own,
    with a null ``component_id``. Rows that repeat a doc_id are documents of
    their own, each with the links of its own text.
    """
    features = materialize(_features(docs, words), "shingle-features")
    named = features.where("doc_id is not null and node is not null")
    # One document, the first, stands for all with the same set of shingles. Only sets that
    # the filter cannot clear are looked up, so a large group of copies goes no further.
    may_repeat = occurs(named.select("node"), filter_bits(features.count()), least=2)
    possible = named.where(may_repeat("node"))
    first = materialize(
        possible.groupBy(F.col("node").alias("set")).agg(
            F.min(F.struct("doc_id", "text_hash")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "equal-sets")
    copies = possible.join(first, F.col("node") == F.col("set"), "left")
    stands = named.where(~may_repeat("node")).unionByName(
        copies.where("set is null or struct(doc_id, text_hash) = first").select(*named.columns))
    stands = materialize(stands, "different-sets")

    banded = stands.select("node", F.explode("bands").alias("band"))
    may_meet = occurs(stands.select(F.explode("bands")), filter_bits(BANDS * stands.count()), least=2)
    met = banded.where(may_meet("band"))
    buckets = met.groupBy(F.col("band").alias("bucket")).agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last")
    shared = met.join(buckets, F.col("band") == F.col("bucket")).where("a < node").select("a", F.col("node").alias("b"))

    groups = components(_confirmed(docs, stands, components(shared), words, threshold))
    # Groups are named by their smallest doc_id; so are copies that have no other links.
    members = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    ids = stands.select(F.col("node").alias("of_node"), "doc_id").join(members, F.col("of_node") == F.col("node"))
    least = ids.groupBy(F.col("component").alias("of_component")).agg(F.min("doc_id").alias("least_id"))
    linked = members.join(least, F.col("component") == F.col("of_component")).select("node", "least_id")
    alone = first.join(members.select("node"), F.col("set") == F.col("node"), "left_anti").select(
        F.col("set").alias("node"), F.col("first.doc_id").alias("least_id"))
    named_by = attach_small(features.select("doc_id", "n_shingles", "node"), linked.unionByName(alone), ["node"], "left")
    return named_by.select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("least_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _confirmed(docs: DataFrame, stands: DataFrame, around: DataFrame, words: int, threshold: int) -> DataFrame:
    """Links between documents with different sets that connect all near duplicates."""
    place = around.unionByName(around.select(F.col("component").alias("node"), "component").distinct())
    counts = place.groupBy(F.col("component").alias("hood")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    mixed = F.xxhash64("node")
    blocks = F.ceil(F.col("n") / BLOCK_DOCS).cast("int")
    place = materialize(
        place.join(counts, F.col("component") == F.col("hood"))
        .select(F.col("node"), "hood", blocks.alias("blocks"), F.pmod(mixed, blocks).cast("int").alias("block"),
                (F.pmod(F.xxhash64(mixed), F.col("n")) < SHOWN).alias("shown")), "neighbourhoods")

    # Filters of bounded size keep all other documents out of the shuffles.
    placed = occurs(place.select(F.xxhash64("node")), filter_bits(place.count()))
    chosen = materialize(
        place.join(stands.where(placed(F.xxhash64("node"))).select(F.col("node").alias("of_node"), "doc_id", "text_hash", "sketch"),
                   F.col("node") == F.col("of_node")).drop("of_node"), "near-candidates")
    wanted = occurs(chosen.select(F.xxhash64("doc_id", "text_hash")), filter_bits(chosen.count()))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").alias("of_id"), F.xxhash64("text").alias("of_hash"), "text")
    texts = texts.where(wanted(F.xxhash64("of_id", "of_hash")))
    items = materialize(
        chosen.join(texts, (F.col("doc_id") == F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")))
        .select("node", "text", "sketch", "hood", "blocks", "block", "shown"), "near-texts")

    compare = _compare(threshold, words)
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = items.withColumn("block", F.explode(F.when(F.col("shown"), everywhere).otherwise(F.array("block"))))
    links = materialize(
        dealt.withColumn("known", F.col("node")).groupBy("hood", "block").applyInPandas(compare, "a long, b long"), "links")

    large = items.where("blocks > 1")
    if large.isEmpty():
        return links
    groups = components(links)
    known = materialize(
        large.join(groups.withColumnRenamed("node", "of_node"), F.col("node") == F.col("of_node"), "left")
        .select(*items.columns, F.coalesce("component", "node").alias("known")), "near-groups")
    main = known.groupBy("hood", "known").agg(F.count(F.lit(1)).alias("n")).groupBy(F.col("hood").alias("in_hood")).agg(
        F.max_by("known", "n").alias("main"))
    outside = known.join(main, F.col("hood") == F.col("in_hood")).where("known <> main").select(*known.columns)
    # Each block of documents outside the main group meets every block of the neighbourhood.
    numbers = F.sequence(F.lit(0), F.col("blocks") - 1)
    rest = outside.select("*", F.col("block").alias("row"), F.explode(numbers).alias("column"))
    rows = outside.select(F.col("hood").alias("in_hood"), F.col("block").alias("row")).distinct()
    whole = known.join(rows, F.col("hood") == F.col("in_hood")).select(*known.columns, "row", F.col("block").alias("column"))
    more = rest.unionByName(whole).groupBy("hood", "row", "column").applyInPandas(compare, "a long, b long")
    return links.unionByName(materialize(more, "links"))
