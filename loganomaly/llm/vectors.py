"""Near-duplicate vectors through an inverted multi-index.

Each vector is cut in two halves, and each half has a codebook of its own. The
pairs of codes form a grid of cells far finer than either codebook. A query
visits cells from the nearest on, in the order of the summed distances of
their halves, as far as sampled vectors have to look to meet nearly all of
their neighbours. Every vector met there is verified by its exact cosine.

A query travels once to each left code that it visits, together with the right
codes to look at there, and not once to each cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loganomaly.llm.components import components
from loganomaly.session import materialize

#: Vectors that codebooks are fitted on, and the fewest of them to a code.
SAMPLE, CODE_SAMPLES = 20_000, 4
#: Vectors to a cell of the grid, on average. Smaller cells would have a query visit more of them.
CELL_VECTORS = 100
#: Vectors of one left code that a task holds at a time, and queries that it compares with them at once.
MEMBERS, QUERIES = 4000, 500
#: The share of all links that a query looks far enough to find.
RECALL = 0.99
#: Vectors whose neighbours among all rows show how far to look, steps to a squared distance of one,
#: and the fewest vectors with neighbours that can show it.
PROBES, STEPS, LEAST_LINKED = 2000, 1024, 30
_DRAWN = 2 ** 24


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all codes."""
    return np.maximum(0, (points ** 2).sum(1)[:, None] - 2 * points @ codes.T + (codes ** 2).sum(1))


def _past(x: np.ndarray, codes: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """For both halves of unit vectors, how much farther each code is than the nearest."""
    half = x.shape[1] // 2
    return [d - d.min(1, keepdims=True) for d in (_distances(x[:, :half], codes[0]), _distances(x[:, half:], codes[1]))]


def codebook(points: np.ndarray, n_codes: int, steps: int = 15) -> np.ndarray:
    """Codes for one half by Lloyd's algorithm from a fixed random start."""
    codes = points[np.random.default_rng(5).choice(len(points), min(n_codes, len(points)), replace=False)]
    for _ in range(steps):
        nearest = _distances(points, codes).argmin(1)
        sums = np.zeros_like(codes)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(codes))[:, None]
        codes = np.where(counts > 0, sums / np.maximum(counts, 1), codes)
    return codes


def nearest_cells(left: np.ndarray, right: np.ndarray, within: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multi-sequence traversal for many queries: the cells up to ``within`` farther than the nearest.

    ``left`` and ``right`` say how much farther than the nearest each code of a
    half is. Returns query, left code and, for each such pair, which right
    codes to visit: the farther the left code, the fewer right ones are left.
    """
    query, code = np.nonzero(left <= within)
    return query, code, right[query] <= (within - left[query, code])[:, None]


def _invented_steps(sample: np.ndarray, codes: tuple[np.ndarray, np.ndarray], least: float) -> np.ndarray:
    """How far past its nearest cell a query has to look for neighbours exactly at the threshold.

    Each sampled vector is given such a neighbour on its way to another sampled
    vector, and so in a direction in which the vectors really vary. This holds
    where the rows have too few near pairs to learn from.
    """
    side = np.roll(sample, 1, axis=0)
    side = side - (side * sample).sum(1, keepdims=True) * sample
    side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-12)
    other = least * sample + np.sqrt(1 - least ** 2) * side
    rows = np.arange(len(sample))
    return np.ceil(sum(d[rows, t.argmin(1)] for d, t in zip(_past(sample, codes), _past(other, codes))) * STEPS)


def _reach(classes: DataFrame, dense: Callable, sample: np.ndarray, ids: np.ndarray, codes: tuple[np.ndarray, np.ndarray], least: float) -> float:
    """How far past its nearest cell a query has to look to find ``RECALL`` of its neighbours among all rows.

    Each sampled vector with neighbours counts the same, however many it has,
    so one large group of copies does not decide for all others.
    """
    probes, past = sample[:PROBES], _past(sample[:PROBES], codes)
    half = probes.shape[1] // 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(probes), 8 * STEPS + 2), np.int32)
        for batch in batches:
            for begin in range(0, len(batch), QUERIES):
                part = batch.slice(begin, QUERIES)
                x = _unit(dense(part.column(0).to_pylist()))
                row, probe = np.nonzero((x @ probes.T >= least) & (part.column(1).to_numpy()[:, None] != ids[:PROBES]))
                left, right = _distances(x[row, :half], codes[0]).argmin(1), _distances(x[row, half:], codes[1]).argmin(1)
                np.add.at(total, (probe, np.ceil((past[0][probe, left] + past[1][probe, right]) * STEPS).astype(np.int64)), 1)
        probe, step = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"probe": probe, "step": step, "n": total[probe, step].astype(np.int64)})

    found = (
        classes.select("embedding", "class_id").mapInArrow(count, "probe long, step long, n long")
        .groupBy("probe", "step").agg(F.sum("n").alias("n")).toPandas()
    )
    share = found["n"] / found.groupby("probe")["n"].transform("sum")
    steps = found["step"].to_numpy(np.float64)
    if found["probe"].nunique() < LEAST_LINKED:
        invented = _invented_steps(sample, codes, least)
        steps, share = np.append(steps, invented), np.append(share, np.full(len(invented), LEAST_LINKED / len(invented)))
    order = np.argsort(steps, kind="stable")
    known = np.cumsum(np.asarray(share)[order])
    return float(steps[order][min(np.searchsorted(known, RECALL * known[-1]), len(known) - 1)]) / STEPS


def _joined(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the rows ``a`` and columns ``b`` of a matrix of near pairs as all its pairs do."""
    rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    near, a, b = near[np.ix_(rows, columns)], a[rows], b[columns]
    least_a, least_b, far = a, b, np.iinfo(np.int64).max
    while len(a):
        new_a = np.minimum(least_a, np.where(near, least_b, far).min(1))
        new_b = np.minimum(least_b, np.where(near, new_a[:, None], far).min(0))
        if (new_a == least_a).all() and (new_b == least_b).all():
            break
        least_a, least_b = new_a, new_b
    small, large = np.append(least_a, least_b), np.append(a, b)
    return small[small < large], large[small < large]


def _search(codes: tuple[np.ndarray, np.ndarray], kind: type, within: float, least: float):
    """A function on rows sorted by left code and block, the members of a block before its queries.

    It returns links found for single vectors, and links that connect groups.
    """
    def unit(rows: pa.RecordBatch) -> np.ndarray:
        return _unit(np.frombuffer(b"".join(rows.column("vector").to_pylist()), kind).reshape(len(rows), -1))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, members = None, [], None
        for batch in batches:
            keys = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(batch)]):
                if (keys[begin, :2] != place).any() if place is not None else True:
                    place, held, members = keys[begin, :2], [], None
                part = batch.slice(begin, end - begin)
                if not keys[begin, 2]:
                    held.append(part)
                    continue
                if members is None and held:
                    rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                    members = unit(rows), *(rows.column(c).to_numpy() for c in ("vec_id", "weight", "right"))
                for at in range(0, len(part) if members else 0, QUERIES):
                    yield compare(part.slice(at, QUERIES), *members)

    def compare(query: pa.RecordBatch, x: np.ndarray, ids: np.ndarray, weight: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
        y = unit(query)
        names, own_weight, own_left, own_right = (query.column(c).to_numpy() for c in ("vec_id", "weight", "left", "right"))
        visits = np.unpackbits(np.frombuffer(b"".join(query.column("visits").to_pylist()), np.uint8).reshape(len(query), -1), axis=1).view(bool)
        near = (y @ x.T >= least) & visits[:, right] & (names[:, None] != ids)
        met = np.flatnonzero(near.any(0))
        i, j = np.nonzero(near[:, met])
        # A pair that only the query's own search meets is counted for both sides here.
        back = _past(x[met], codes)
        alone = back[0][j, own_left[i]] + back[1][j, own_right[i]] > within
        other = np.bincount(j[alone], own_weight[i[alone]], len(met)).astype(np.int64)
        counted = near @ weight
        a, b = _joined(near, names, ids)
        some, more = counted > 0, other > 0
        return pa.RecordBatch.from_pydict({
            "vec_id": np.concatenate([names[some], ids[met][more], a]),
            "other": np.append(np.full(some.sum() + more.sum(), -1), b),
            "n": np.concatenate([counted[some], other[more], np.zeros(len(a), np.int64)])})

    return links


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Links between vectors with a cosine of at least ``least``: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id and embedding (array of float or double).
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest vec_id that links reach. Vectors that are null, empty, zero or
    hold a null or non-finite component have no links; missing dimensions of
    shorter vectors count as zero. A null vec_id stays null and unlinked.
    """
    rows = vectors.select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    # Equal vectors are searched for once, with the number of their rows as weight.
    classes = materialize(
        usable.groupBy("embedding").agg(F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("weight")), "vector-classes")
    n, size = classes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    size += size % 2
    half = size // 2

    single = dict(classes.dtypes)["embedding"] == "array<float>"

    def dense(lists: list) -> np.ndarray:
        out = np.zeros((len(lists), size), np.float32 if single else np.float64)
        for row, values in zip(out, lists):
            row[:len(values)] = values
        return out

    drawn = classes.orderBy(F.xxhash64("class_id")).limit(SAMPLE).select("embedding", "class_id").toPandas()
    sample = _unit(dense(drawn["embedding"].tolist()))
    n_codes = int(max(1, min(len(sample) / CODE_SAMPLES, np.sqrt(n / CELL_VECTORS))))
    codes = codebook(sample[:, :half], n_codes), codebook(sample[:, half:], n_codes)
    within = _reach(classes, dense, sample, drawn["class_id"].to_numpy(), codes, least)
    step = int(np.clip(_DRAWN // n_codes ** 2, 16, 500))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), step):
                part = batch.slice(begin, step)
                vectors = dense(part.column(0).to_pylist())
                past = _past(_unit(vectors), codes)
                query, code, cells = nearest_cells(*past, within)
                ends = np.searchsorted(query, np.arange(len(part) + 1)).astype(np.int32)
                visits = pa.StructArray.from_arrays([
                    pa.array(code.astype(np.int32)), pa.array([v.tobytes() for v in np.packbits(cells, axis=1)], pa.binary())], ["code", "cells"])
                yield pa.RecordBatch.from_pydict({
                    "vec_id": part.column(1), "weight": part.column(2), "vector": pa.array([v.tobytes() for v in vectors], pa.binary()),
                    "left": past[0].argmin(1).astype(np.int32), "right": past[1].argmin(1).astype(np.int32),
                    "visited": pa.ListArray.from_arrays(pa.array(ends), visits)})

    placed = materialize(
        classes.select("embedding", "class_id", "weight").mapInArrow(
            place, "vec_id long, weight long, vector binary, left int, right int, visited array<struct<code:int,cells:binary>>"), "vector-cells")
    # One row for each left code, so this table is small whatever the number of vectors.
    blocks = placed.groupBy(F.col("left").alias("at")).agg(F.ceil(F.count(F.lit(1)) / MEMBERS).cast("int").alias("blocks"))
    rows_of = ["vec_id", "weight", "vector", "left", "right"]
    members = placed.join(F.broadcast(blocks), F.col("left") == F.col("at")).select(
        F.col("at").alias("code"), F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"), F.lit(False).alias("asks"),
        *rows_of, F.lit(None).cast("binary").alias("visits"))
    asked = placed.select(*rows_of, F.inline("visited"))
    queries = asked.join(F.broadcast(blocks), F.col("code") == F.col("at")).select(
        "code", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("asks"),
        *rows_of, F.col("cells").alias("visits"))
    found = materialize(
        members.unionByName(queries).repartition(F.col("code"), F.col("block")).sortWithinPartitions("code", "block", "asks")
        .mapInArrow(_search(codes, np.float32 if single else np.float64, within, least), "vec_id long, other long, n long"), "vector-links")

    counts = found.where("other < 0").groupBy(F.col("vec_id").alias("counted")).agg(F.sum("n").alias("n"))
    groups = components(found.where("other >= 0").select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    named = (
        classes.join(counts, F.col("class_id") == F.col("counted"), "left")
        .join(groups, F.col("class_id") == F.col("node"), "left")
        .select(F.col("embedding").alias("of_embedding"), (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                F.coalesce("component", "class_id").alias("component_id"))
    )
    linked = usable.join(named, F.col("embedding") == F.col("of_embedding")).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    return linked.unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
