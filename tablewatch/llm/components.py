"""Connected components of a link table, by contraction.

In every round each node moves to the neighbour of least random rank (or
stays), and links between the nodes that remain go on to the next round. The
expected number of nodes falls by a constant factor each time, chains
included, so a few rounds do. All work is joins and map-side combined
aggregations; no component is gathered in one place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.sources.tables import stored


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): two nodes have the
    same root exactly if links connect them. Repeated links, loops and either
    direction are fine; a null end links nothing."""
    left = stored(links.select("a", "b").where(F.col("a") != F.col("b")).distinct(), "links")
    moves: list[DataFrame] = []
    while not left.isEmpty():
        near = left.union(left.select("b", "a")).toDF("node", "other")
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(len(moves))), F.col(c).alias("at"))
        best = near.groupBy("node").agg(F.min(rank("other")).alias("best"))
        moved = stored(best.select("node", F.least("best", rank("node"))["at"].alias("root")), "moves")
        to = lambda end: moved.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
        left = stored(
            left.join(to("a"), "a").join(to("b"), "b")
            .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
            .where(F.col("a") != F.col("b"))
            .distinct(),
            "links",
        )
        moves.append(moved)
    if not moves:
        return left.toDF("node", "root")
    out = moves[0]
    for later in moves[1:]:
        step = later.toDF("root", "next")
        out = out.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return out


def local_roots(n: int, a: np.ndarray, b: np.ndarray, known: np.ndarray | None = None) -> np.ndarray:
    """The smallest connected position of each of ``n`` positions under the
    links a[i] - b[i], within one task, and those that gave ``known``."""
    root = np.arange(n) if known is None else known
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b = x[apart], y[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root = up
