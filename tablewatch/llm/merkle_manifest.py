"""A Merkle manifest of a table: one digest that proves every row.

Each row is a leaf. The leaves of a group stand in ascending order of their
ids, and every eight neighbours become the digest of the next level, up to one
digest per group. The groups' digests, in order of the groups, form one more
tree with the digest of the whole table on top.

No leaf is sorted to find its place. The ids of a group are a bitmap, stored
as its words of 64 ids that aren't empty, and a directory counts the set bits
before each word. An id's place is that count plus the bits below it in its own
word. Places address the slots of the tree's nodes, so that each level is one
aggregation by node, however large a group is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.operators.ordering import with_position
from tablewatch.sources.tables import stored

#: Children of a node are 2 ** NODE_BITS.
NODE_BITS = 3
#: Entries of the directory under one entry of the next are 2 ** FAN_BITS.
FAN_BITS = 9
PATH = "array<struct<before:string,after:string>>"


def leaf_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256, in hex, of a row: of each value its UTF-8 size, a colon and
    the value as text, or ``-`` for null, so that no two rows read alike."""

    def field(c: str | Column) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def _from_bit(i: int, bit: Column) -> Column:
    """The long ``i``, shifted left by a column of bits."""
    return F.call_function("shiftleft", F.lit(i).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))


def _places(rows: DataFrame) -> DataFrame:
    """(group, word, bits, before, total): the words of every group's bitmap,
    the ids of the group before each, and all its ids."""
    words = rows.groupBy("group", F.shiftright("id", 6).alias("word")).agg(F.bit_or(_from_bit(1, F.col("id"))).alias("bits"))
    words = stored(words, "bitmap_words")
    levels = [words.select("group", F.col("word").alias("key"), F.bit_count("bits").cast("long").alias("n"))]
    low, high = words.agg(F.min("word"), F.max("word")).first()
    while low is not None and high - low >= 1 << FAN_BITS:
        up = levels[-1].groupBy("group", F.shiftright("key", FAN_BITS).alias("key")).agg(F.sum("n").alias("n"))
        levels.append(stored(up, "bitmap_directory"))
        low, high = low >> FAN_BITS, high >> FAN_BITS
    whole = Window.partitionBy("group")
    earlier = lambda w: F.coalesce(F.sum("n").over(w.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    found = levels[-1].select("group", "key", earlier(whole).alias("before"), F.sum("n").over(whole).alias("total"))
    for level in reversed(levels[:-1]):
        above = found.select("group", F.col("key").alias("up"), F.col("before").alias("start"), "total")
        near = level.withColumn("up", F.shiftright("key", FAN_BITS))
        near = near.withColumn("before", earlier(Window.partitionBy("group", "up")))
        found = near.join(above, ["group", "up"]).select("group", "key", (F.col("start") + F.col("before")).alias("before"), "total")
    return words.join(found.withColumnRenamed("key", "word"), ["group", "word"])


def _levels(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each level over ``nodes`` (group, at, digest, total), and
    per group its last digest. A run (group, at, slots, total) holds up to
    eight digests; a digest that is alone in its level stays as it is."""
    levels = []
    while True:
        slot = F.col("at").bitwiseAND(F.lit((1 << NODE_BITS) - 1))
        slots = [F.min(F.when(slot == i, F.col("digest"))) for i in range(1 << NODE_BITS)]
        runs = nodes.groupBy("group", F.shiftright("at", NODE_BITS).alias("at")).agg(F.array(*slots).alias("slots"), F.max("total").alias("total"))
        levels.append(stored(runs, "merkle_level"))
        digest = F.when(F.col("total") > 1, F.sha2(F.array_join("slots", ""), 256)).otherwise(F.col("slots")[0])
        total = F.shiftright(F.col("total") + ((1 << NODE_BITS) - 1), NODE_BITS)
        nodes = levels[-1].select("group", "at", digest.alias("digest"), total.alias("total"))
        most = -(-most >> NODE_BITS)
        if most <= 1:
            return levels, nodes.select("group", "digest")


def _with_siblings(at: Column) -> Column:
    """The path above a run, after the siblings of its slot ``at``."""
    slot = at.bitwiseAND(F.lit((1 << NODE_BITS) - 1)).cast("int")
    own = F.struct(
        F.array_join(F.slice("slots", 1, slot), "").alias("before"),
        F.array_join(F.slice("slots", slot + 2, 1 << NODE_BITS), "").alias("after"),
    )
    return F.when(F.col("total") > 1, F.concat(F.array(own), F.col("path"))).otherwise(F.col("path"))


def _runs_with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest runs, each with the siblings on its way up (``path``) and
    the other columns of ``tops`` (group, path, ...)."""
    kept = [c for c in tops.columns if c not in ("group", "path")]
    above = tops.withColumn("at", F.lit(0).cast("long"))
    for runs in reversed(levels[1:]):
        slots = runs.join(above, ["group", "at"]).withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit((1 << NODE_BITS) - 1))))
        at = F.shiftleft("at", NODE_BITS) + F.col("slot")
        slots = slots.where(F.col("slots")[F.col("slot")].isNotNull())
        above = slots.select("group", at.alias("at"), _with_siblings(at).alias("path"), *kept)
    return levels[0].join(above, ["group", "at"])


def merkle_manifest(
    rows: DataFrame, leaf: Column, id_col: str = "doc_id", group_col: str = "lang", keep: Mapping[str, Column] | None = None
) -> DataFrame:
    """(id, leaf, path, subroot, root, and ``keep``) for every row.

    ``leaf`` is a row's digest. ``subroot`` is the digest of its group, ``root``
    that of the table, and ``path`` lists the digests that ``folded`` needs to
    get from the leaf to the root: per level those before and after it.
    ``keep`` names more columns, computed from ``rows``.

    Null is a group of its own, the first. An id names one leaf of a group: of
    rows that share both, repeated rows are one leaf, and of different ones only
    that with the smallest digest is in the tree, so the others don't fold to
    the root. A row without an id has no place: its path and digests above are
    null. Without rows the result is empty.
    """
    keep = keep or {}
    # Null sorts first as the empty text, and can be joined.
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    facts = rows.select(
        F.col(id_col).alias("id"), group.alias("group"), leaf.alias("leaf"), *[c.alias(name) for name, c in keep.items()]
    )
    facts = stored(facts, "merkle_leaves")
    named = facts.where(F.col("id").isNotNull())
    words = _places(named.select("group", "id"))
    below = F.bitwise_not(_from_bit(-1, F.col("id")))
    placed = named.withColumn("word", F.shiftright("id", 6)).join(words, ["group", "word"])
    placed = stored(
        placed.select("id", "group", "leaf", *keep, (F.col("before") + F.bit_count(F.col("bits").bitwiseAND(below))).alias("place"), "total"),
        "merkle_places",
    )
    most = placed.agg(F.max("total")).first()[0] or 0
    leaves = placed.select("group", F.col("place").alias("at"), F.col("leaf").alias("digest"), "total")
    levels, subroots = _levels(leaves, most)
    groups = stored(with_position(subroots, [F.col("group")], "place"), "merkle_groups")
    most = groups.count()
    nodes = groups.select(F.lit("").alias("group"), (F.col("place") - 1).cast("long").alias("at"), "digest", F.lit(most).cast("long").alias("total"))
    upper, root = _levels(nodes, most)
    start = root.select("group", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    top = _runs_with_paths(upper, start).drop("group")
    tops = groups.withColumn("at", F.shiftright(F.col("place") - 1, NODE_BITS)).join(top, "at")
    tops = tops.select("group", F.col("digest").alias("subroot"), "root", _with_siblings(F.col("place") - 1).alias("path"))
    runs = _runs_with_paths(levels, stored(tops, "merkle_tops")).withColumnRenamed("at", "run")
    found = placed.drop("total").withColumn("run", F.shiftright("place", NODE_BITS)).join(runs, ["group", "run"])
    found = found.select(F.col("id").alias(id_col), "leaf", _with_siblings(F.col("place")).alias("path"), "subroot", "root", *keep)
    lost = facts.where(F.col("id").isNull()).withColumnRenamed("id", id_col).drop("group")
    return found.unionByName(lost, allowMissingColumns=True)


def folded(leaf: Column, path: str = "path") -> Column:
    """The root that ``leaf`` gives with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def proof_digest(path: str = "path") -> Column:
    """SHA-256 of all siblings of ``path``, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)
