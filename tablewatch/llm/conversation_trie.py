"""A prefix tree of conversations: which beginnings are shared, and how much
work a cache of them saves.

Every distinct sequence of first turns is a node. Sums over the subtrees come
from parallel tree contraction: in every round, chains that end in a leaf are
raked into the node above them, and other unary chains are compressed into
their last node. Afterwards the compressed nodes are expanded again, last round
first, which gives each its own sum.

A node is named by its depth and its label, the member whose hashed id is
least. So a chain usually keeps one label, and on the way from any leaf to the
root the label changes about as often as a random order sets new records:
logarithmically often, whatever the tree looks like. That bounds the rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.sources.tables import stored

#: A chain is compressed in blocks of at most 2 ** BLOCK_BITS depths, which
#: grow by as many bits in every round.
BLOCK_BITS = 12


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv, depth, a, b, up_a, up_b, size, last) for every turn of ``turns``
    (conv, turn, role, text): a fingerprint of the turns up to it and of those
    before it, and whether it is the last.

    A fingerprint is the exclusive or of 128-bit hashes of place and turn, so
    that a conversation can be cut into partitions and put together again,
    however long it is.
    """
    order = ["conv", "turn", "role", "text"]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    digest = F.sha2(F.concat_ws(":", F.octet_length("role"), "role", "text"), 256)
    number = lambda start: F.conv(F.substring(digest, start, 15), 16, 10).cast("long")
    rows = stored(
        turns.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .select(
            "conv", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"),
            number(1).alias("x"), number(16).alias("y"), F.octet_length("text").cast("long").alias("size"),
        ),
        "ordered_turns",
    )
    of_part, earlier = ["conv", "part"], Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(of_part).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    sizes = sizes.select(
        *of_part, "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("conv")).alias("all")
    )
    depth = F.col("row") - F.col("first") + F.col("before") + 1
    placed = rows.join(sizes, of_part).select(*of_part, depth.alias("depth"), "x", "y", "size", (depth == F.col("all")).alias("last"))
    placed = stored(
        placed.withColumns({"x": F.xxhash64("depth", "x", "y"), "y": F.xxhash64("y", "depth", "x")}), "placed_turns"
    )
    sums = placed.groupBy(of_part).agg(F.bit_xor("x").alias("sum_x"), F.bit_xor("y").alias("sum_y"))
    carried = lambda c: F.coalesce(F.bit_xor(c).over(earlier), F.lit(0))
    sums = sums.select(*of_part, carried("sum_x").alias("from_x"), carried("sum_y").alias("from_y"))
    so_far = Window.partitionBy(of_part).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    running = lambda c: F.bit_xor(c).over(so_far).bitwiseXOR(F.col(f"from_{c}"))
    found = placed.join(sums, of_part).withColumns({"a": running("x"), "b": running("y")})
    up = lambda c, own: F.col(c).bitwiseXOR(F.col(own)).alias(f"up_{c}")
    return found.select("conv", "depth", "a", "b", up("a", "x"), up("b", "y"), "size", "last")


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """(a, b, ends_sha256) per node of ``ends`` (a, b, conv): SHA-256 of the
    ids in ascending order, joined by commas. A digest can't be split, but a
    task gets the ids of a node in ready blocks and holds one at a time."""
    blocks = ends.groupBy("a", "b", F.shiftright("conv", BLOCK_BITS).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if node != (a, b):
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield rows(done)
        if node:
            yield rows([(*node, state.hexdigest())])

    def rows(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
        columns = zip(*found) if found else ([], [], [])
        types = pa.int64(), pa.int64(), pa.string()
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["a", "b", "ends_sha256"])

    ordered = blocks.repartition("a", "b").sortWithinPartitions("a", "b", "block").select("a", "b", "ids")
    return ordered.mapInArrow(digest, "a long, b long, ends_sha256 string")


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(label, depth, *values) for every node of ``nodes`` (label, depth,
    up_label, up_depth, kids, *values): the sum of each value over the node
    and all below it. ``kids`` is the number of children."""
    live, rounds = nodes, []
    while True:
        bits = min(BLOCK_BITS * (len(rounds) + 1), 62)
        block = ["label", "block"]
        live = live.withColumn("block", F.shiftright(F.col("depth").cast("long"), bits))
        down = Window.partitionBy(block).orderBy("depth")
        follows = (F.col("up_label") == F.col("label")) & (F.col("up_depth") == F.lag("depth").over(down)) & (F.lag("kids").over(down) == 1)
        live = live.withColumn("head", ~F.coalesce(follows, F.lit(False)))
        live = live.withColumn("chain", F.sum(F.col("head").cast("int")).over(down))
        chain = Window.partitionBy(*block, "chain")
        up = chain.orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
        end, top = (lambda c: F.first(c).over(up)), (lambda c: F.first(c).over(chain.orderBy("depth")))
        found = live.select(
            "label", "depth", "head", *values, "kids", end("depth").alias("end"), (end("kids") == 0).alias("raked"),
            top("up_label").alias("up_label"), top("up_depth").alias("up_depth"),
            *[F.sum(v).over(up).alias(f"sum_{v}") for v in values],
            *[(F.sum(v).over(up) - end(v)).alias(f"over_{v}") for v in values],
        )
        found = stored(found, "contraction_round")
        rounds.append(found)
        ends = found.where(~F.col("raked") & (F.col("depth") == F.col("end")))
        if ends.isEmpty():
            break
        # What raked and compressed chains leave to the node above them.
        given = [F.sum(F.when(F.col("raked"), F.col(f"sum_{v}")).otherwise(F.col(f"over_{v}"))).alias(f"more_{v}") for v in values]
        given = found.where("head").groupBy(F.col("up_label").alias("label"), F.col("up_depth").alias("depth")).agg(*given, F.count_if("raked").alias("gone"))
        more = lambda c: F.coalesce(F.col(c), F.lit(0))
        live = ends.select("label", "depth", "up_label", "up_depth", "kids", *values).join(given, ["label", "depth"], "left").select(
            "label", "depth", "up_label", "up_depth", (F.col("kids") - more("gone")).alias("kids"), *[(F.col(v) + more(f"more_{v}")).alias(v) for v in values]
        )
    known = None
    for found in reversed(rounds):
        raked = found.where("raked").select("label", "depth", *[F.col(f"sum_{v}").alias(v) for v in values])
        pressed = found.where(~F.col("raked") & (F.col("depth") != F.col("end")))
        if known is not None and not pressed.isEmpty():
            ends = known.select("label", F.col("depth").alias("end"), *values)
            pressed = pressed.drop(*values).join(ends, ["label", "end"])
            pressed = pressed.select("label", "depth", *[(F.col(v) + F.col(f"over_{v}")).alias(v) for v in values])
            raked = raked.union(stored(pressed, "expanded_nodes"))
        known = raked if known is None else known.union(raked)
    return known


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one
    included: ``conv_id``, its smallest member; ``depth``, its turns;
    ``parent_conv_id``; ``n_convs``, its members; ``n_children``;
    ``n_leaves``, the nodes without children in its subtree;
    ``saved_tokens``, the UTF-8 bytes of last texts that its subtree holds
    once instead of once per member; ``ends_sha256``, the digest of the ids
    that end here.

    Turns are ordered by ``turn_col``, null first, and equal ones by role and
    text; a repeated row is one more turn. Null roles and texts are empty.
    ``conversations`` lists the ids to count, those without turns included;
    without it, all ids of ``turns`` count. Rows without an id are left out.
    Without conversations the result is empty.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    turns = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), text(role_col).alias("role"), text(text_col).alias("text")
    )
    prefixes = stored(_prefixes(turns), "conversation_prefixes")
    if conversations is None:
        all_convs = prefixes.where("last").select("conv")
    else:
        all_convs = conversations.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).cast("long").alias("conv")).distinct()
    roots = all_convs.join(prefixes.where("last").select("conv", "last"), "conv", "left").select(
        "conv", *[F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b")], *[F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")],
        F.lit(0).cast("long").alias("size"), F.col("last").isNull().alias("last"),
    )
    members = prefixes.union(roots)
    nodes = members.groupBy("a", "b").agg(
        F.min("depth").alias("depth"), F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.min("up_a").alias("up_a"),
        F.min("up_b").alias("up_b"), F.min("size").alias("size"), F.min(F.struct(F.xxhash64("conv"), "conv"))["conv"].alias("label"),
    )
    nodes = stored(nodes, "trie_nodes")
    kids = nodes.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("kids"))
    above = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"), F.col("label").alias("up_label"))
    nodes = nodes.join(kids, ["a", "b"], "left").join(above, ["up_a", "up_b"], "left").select(
        "a", "b", "label", "depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("kids", F.lit(0).cast("long")).alias("kids"),
        "up_label", (F.col("depth") - 1).alias("up_depth"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    )
    nodes = stored(nodes, "trie_nodes")
    leaf = (F.col("kids") == 0).cast("long").alias("n_leaves")
    sums = subtree_sums(nodes.select("label", "depth", "up_label", "up_depth", "kids", leaf, "saved_tokens"), ["n_leaves", "saved_tokens"])
    ends = _digests_of_ends(members.where("last").select("a", "b", "conv"))
    return nodes.drop("saved_tokens").join(sums, ["label", "depth"]).join(ends, ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.col("kids").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
