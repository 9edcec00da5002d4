"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors are close in angle exactly if they are close in space. They are
projected on their leading principal directions, laid on a grid as wide as the
largest distance of a link, and sorted by grid cell. Intervals of this order
are joined pair by pair. A vector goes only to intervals whose bounding box it
can reach, and within a pair both intervals are halved again and again, and
halves that are provably too far apart are skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.components import component_roots, local_roots
from tablewatch.sources.tables import stored

#: Principal directions in use; the grid order follows the first GRID of them.
DIRECTIONS, GRID = 16, 4
#: Vectors that the directions are fitted on. They change only the speed.
FITTED = 10_000
#: Vectors in an interval, and the most intervals; beyond, intervals grow.
INTERVAL, MOST_INTERVALS = 4096, 2048
#: Vectors compared at once.
LEAF = 512
#: How far rounding may move a float32 cosine or a projected distance.
SLACK = 1e-4


def _unit(vectors: pa.Array | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    flat = pa.concat_arrays([x.flatten() for x in vectors.chunks]) if isinstance(vectors, pa.ChunkedArray) else vectors.flatten()
    rows = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(kind)


def _directions(vectors: DataFrame) -> np.ndarray:
    """The leading principal directions of a bounded sample by hash."""
    rows = vectors.orderBy(F.xxhash64("vector"), "first").limit(FITTED).select("vector").toArrow()["vector"]
    unit = _unit(rows)
    _, found = np.linalg.eigh(np.cov(unit.T).reshape(unit.shape[1], -1))
    return found[:, ::-1][:, :DIRECTIONS]


def _gap(low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray) -> np.ndarray:
    """The least distance between boxes, along the last axis."""
    apart = np.maximum(np.maximum(low_a - high_b, low_b - high_a), 0)
    return np.sqrt((apart**2).sum(axis=-1))


class _IntervalJoin:
    """Links among the rows of two intervals, or within one."""

    def __init__(self, unit: np.ndarray, copies: np.ndarray, places: np.ndarray, cosine: float, reach: float) -> None:
        self.unit, self.short, self.copies, self.places = unit, unit.astype(np.float32), copies, places
        self.cosine, self.reach = cosine, reach
        self.links = np.zeros(len(unit), np.int64)
        self.pairs: list[tuple[np.ndarray, np.ndarray]] = []

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        if not len(a) or not len(b):
            return
        x, y = self.places[a], self.places[b]
        if _gap(x.min(axis=0), x.max(axis=0), y.min(axis=0), y.max(axis=0)) > self.reach:
            return
        if max(len(a), len(b)) <= LEAF:
            self._compare(a, b)
            return
        halves = lambda z: (z[: len(z) // 2], z[len(z) // 2 :]) if len(z) > LEAF else (z,)
        same = a is b
        first, second = halves(a), halves(b)
        for i, left in enumerate(first):
            for j, right in enumerate(second):
                if not same or i < j:
                    self.join(left, right)
                elif i == j:
                    self.join(left, left)

    def _compare(self, a: np.ndarray, b: np.ndarray) -> None:
        near = self.short[a] @ self.short[b].T >= self.cosine - SLACK
        if a is b:
            np.fill_diagonal(near, False)
        if not near.any():
            return
        near &= self.unit[a] @ self.unit[b].T >= self.cosine
        self.links[a] += near @ self.copies[b]
        if a is not b:
            self.links[b] += near.T @ self.copies[a]
        rows, columns = np.nonzero(near)
        both = np.concatenate([a, b])
        root = local_roots(len(both), rows, columns + len(a))
        self.pairs.append((both, both[root]))


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """(id, n_links, component_id, kept) for every vector: how many others
    have a cosine of at least ``cosine`` with it, the smallest id that it
    reaches over such links, and whether that is its own.

    Vectors that are null or zero, hold null or non-finite numbers or have
    another length than most link with nothing. Equal vectors are compared
    once and counted with their copies. Rows without an id are left out.
    """
    rows = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    fit = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = stored(rows.select("id", F.when(fit, F.col("vector")).alias("vector")), "vectors")
    usual = rows.where(F.col("vector").isNotNull()).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = rows.where(F.size("vector") == (usual.n if usual else -1))
    distinct = stored(usable.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct_vectors")
    linked, roots = _links(distinct, cosine) if usual else (None, None)
    if linked is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    least = roots.groupBy("root").agg(F.min("node").alias("component"))
    labels = roots.join(stored(least, "components"), "root").select(F.col("node").alias("first"), "component")
    facts = stored(
        distinct.join(linked, "first", "left").join(labels, "first", "left").select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        ),
        "vector_facts",
    )
    found = rows.join(facts, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    return found.withColumn("kept", F.col(id_col) == F.col("component_id"))


def _links(distinct: DataFrame, cosine: float) -> tuple[DataFrame, DataFrame]:
    """Per distinct vector its number of links, copies counted, and the roots
    of the linked ones."""
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + SLACK
    axes = _directions(distinct)
    names = [f"p{i}" for i in range(axes.shape[1])]

    @F.arrow_udf("array<double>")
    def project(found: pa.Array) -> pa.Array:
        return pa.array(list(_unit(found) @ axes), pa.list_(pa.float64()))

    intervals = int(min(MOST_INTERVALS, -(-distinct.count() // INTERVAL)))
    placed = distinct.withColumn("place", project("vector"))
    cells = [F.floor(F.col("place")[i] / reach) for i in range(min(GRID, len(names)))]
    ordered = placed.repartitionByRange(intervals, *cells, F.col("place")[0], "first")
    ordered = stored(ordered.withColumn("interval", F.spark_partition_id()), "grid_order")
    sides = [f(F.col("place")[i]).alias(f"{n}{f.__name__}") for f in (F.min, F.max) for i, n in enumerate(names)]
    boxes = np.array([list(x) for x in ordered.groupBy("interval").agg(*sides).orderBy("interval").collect()], np.float64)
    at, low, high = boxes[:, 0].astype(np.int32), boxes[:, 1 : 1 + len(names)], boxes[:, 1 + len(names) :]

    @F.arrow_udf("array<int>")
    def reached(places: pa.Array) -> pa.Array:
        points = places.flatten().to_numpy(zero_copy_only=False).reshape(len(places), -1)
        return pa.array([at[_gap(x, x, low, high) <= reach] for x in points], pa.list_(pa.int32()))

    own, other = F.col("interval"), F.col("other")
    visits = ordered.withColumn("other", F.explode(reached("place"))).select(
        F.least(own, other).alias("lower"), F.greatest(own, other).alias("upper"), "interval", "first", "copies", "vector", "place"
    )

    def join(rows: pa.Table) -> pa.Table:
        places = np.array(rows["place"].to_pylist(), np.float64)
        cell = np.floor(places[:, :GRID] / reach)
        order = np.lexsort([places[:, 0], *cell.T[::-1]])
        rows, places = rows.take(pa.array(order)), places[order]
        first, side = rows["first"].to_numpy(), rows["interval"].to_numpy()
        pair = _IntervalJoin(_unit(rows["vector"]), rows["copies"].to_numpy(), places, cosine, reach)
        a, b = np.flatnonzero(side == rows["lower"][0].as_py()), np.flatnonzero(side == rows["upper"][0].as_py())
        pair.join(a, a if rows["lower"][0] == rows["upper"][0] else b)
        x, y = (np.concatenate([*z, np.empty(0, np.int64)]).astype(np.int64) for z in (zip(*pair.pairs) if pair.pairs else ([], [])))
        root = local_roots(len(first), x, y)
        tied = pair.links > 0
        return pa.table({"first": first[tied], "links": pair.links[tied], "root": first[root[tied]]})

    found = stored(visits.groupBy("lower", "upper").applyInArrow(join, "first long, links long, root long"), "vector_links")
    linked = stored(found.groupBy("first").agg(F.sum("links").alias("links")), "vector_degrees")
    return linked, component_roots(found.select(F.col("first").alias("a"), F.col("root").alias("b")))
