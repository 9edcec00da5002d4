"""Near-duplicate texts by SimHash fingerprints, found by ball hashing.

Two fingerprints that differ in at most d bits share a variant within d/2
flipped bits of both. So every distinct fingerprint is sent to all its
variants, and those that meet there link. To keep the shuffle small, variants
travel by their leading bits: a fingerprint goes once to each bucket of
leading bits that its variants reach, and the task of a bucket writes out the
variants below it. Buckets that would hold too many variants are dealt by
further bits, down to single variants if need be.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.common import small_batches, utf8
from tablewatch.llm.components import component_roots, local_roots
from tablewatch.sources.tables import stored

#: Leading bits that each dealing of the buckets adds.
STEP = 8
#: Variants that one bucket may hold before it is dealt by further bits.
BUCKET_VARIANTS = 16_000_000
#: Variants that a task writes out at once.
BLOCK_VARIANTS = 1_000_000
#: Shingles hashed at once, to bound the memory of very long texts.
BLOCK_SHINGLES = 100_000


def simhash(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of the text's word shingles, repeats included.

    Words are cut at ASCII white space after A-Z became lower case. A bit is 1
    if it is set in over half of the shingles' XXH64 values (seed 42). A
    shorter text is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=starts[1:])
    size = min(shingle_words, len(words))
    begin, end = starts[: len(words) - size + 1], starts[size:] - 1
    ones = np.zeros(64, np.int64)
    for at in range(0, len(begin), BLOCK_SHINGLES):
        part = slice(at, at + BLOCK_SHINGLES)
        hashes = [xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in zip(begin[part].tolist(), end[part].tolist())]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(begin), bitorder="little").view("<u8")[0])


def _fingerprint(shingle_words: int):
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(x, shingle_words) for x in utf8(texts)], np.uint64).view(np.int64))

    return fingerprint


def _ball(bits: int, flips: int) -> np.ndarray:
    """All masks of ``bits`` bits with at most ``flips`` set."""
    chosen = (c for k in range(min(flips, bits) + 1) for c in combinations(range(bits), k))
    return np.array([sum(1 << i for i in c) for c in chosen], np.uint64)


def _roots_in(prints: np.ndarray, flips: np.ndarray, bits: int, max_distance: int) -> np.ndarray:
    """The smallest position that each fingerprint reaches over others that
    share a variant and are near. ``flips`` are the leading bits already
    flipped; the lowest ``bits`` bits are still free."""
    radius, root, todo = max_distance // 2, np.arange(len(prints)), [(np.arange(len(prints)), flips, bits)]
    while todo:
        rows, done, free = todo.pop()
        left = radius - np.bitwise_count(done).astype(np.int64)
        balls = {k: _ball(free, k) for k in np.unique(left).tolist()}
        if len(rows) < 2:
            continue
        if free and sum(len(balls[k]) * int((left == k).sum()) for k in balls) > BLOCK_VARIANTS:
            bit = np.uint64(1 << (free - 1))
            value = (prints[rows] ^ done) & bit
            for side in (np.uint64(0), bit):
                same = value == side
                reach = same | (left > 0)
                todo.append((rows[reach], np.where(same, done, done ^ bit)[reach], free - 1))
            continue
        variants = [((prints[rows] ^ done)[left == k][:, None] ^ balls[k]).ravel() for k in balls]
        owners = np.concatenate([np.repeat(rows[left == k], len(balls[k])) for k in balls])
        variants = np.concatenate(variants)
        order = np.argsort(variants)
        variants, owners = variants[order], owners[order]
        same = np.flatnonzero(variants[1:] == variants[:-1])
        a, b = owners[same], owners[same + 1]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_distance
        root = local_roots(len(prints), a[near], b[near], root)
    return root


def _linked_buckets(buckets: DataFrame, bits: int, max_distance: int) -> DataFrame:
    def link(rows: pa.Table) -> pa.Table:
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        root = _roots_in(prints, rows["flips"].to_numpy().view(np.uint64), bits, max_distance)
        tied = root != np.arange(len(root))
        return pa.table({"a": prints[tied].view(np.int64), "b": prints[root[tied]].view(np.int64)})

    return buckets.groupBy("bucket").applyInArrow(link, "a long, b long")


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect the distinct values of ``fingerprint`` as
    all pairs within ``max_distance`` bits would; not every pair is listed."""
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be even: both fingerprints flip half of it")
    radius, found = max_distance // 2, []
    rows = prints.select("fingerprint", F.lit(0).cast("long").alias("flips"))
    for free in range(64 - STEP, -1, -STEP):
        masks = F.array(*[F.lit(int(np.uint64(int(m) << free).view(np.int64))) for m in _ball(STEP, radius)])
        rows = (
            rows.select("fingerprint", "flips", F.explode(masks).alias("more"))
            .select("fingerprint", F.col("flips").bitwiseXOR(F.col("more")).alias("flips"))
            .where(F.bit_count("flips") <= radius)
            .withColumn("bucket", F.shiftrightunsigned(F.col("fingerprint").bitwiseXOR(F.col("flips")), free))
        )
        below = F.lit(0)
        for k in range(radius + 1):
            below = F.when(F.bit_count("flips") == radius - k, len(_ball(free, k))).otherwise(below)
        large = stored(
            rows.groupBy("bucket").agg(F.sum(below).alias("n")).where(F.col("n") > (BUCKET_VARIANTS if free else 2**62)).select("bucket"),
            "large_buckets",
        )
        found.append(_linked_buckets(rows.join(large, "bucket", "left_anti"), free, max_distance))
        if large.isEmpty():
            break
        rows = rows.join(large, "bucket", "left_semi").drop("bucket")
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """(id, fingerprint, component_id) for every document: its SimHash as 16
    hex digits, and the smallest id that it reaches over fingerprints that
    differ in at most ``max_distance`` bits, its own included.

    Null, empty and blank texts have fingerprint 0, which links like any
    other. Repeated rows stay, in one component. Rows without an id get a
    component only through others. Without rows the result is empty.
    """
    small_batches(docs.sparkSession)
    prints = stored(docs.select(F.col(id_col), _fingerprint(shingle_words)(F.col(text_col)).alias("fingerprint")), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "distinct_fingerprints")
    roots = component_roots(fingerprint_links(first, max_distance))
    rooted = stored(
        first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")),
        "rooted_fingerprints",
    )
    least = stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    members = stored(rooted.join(least, "root").select("fingerprint", "component_id"), "members")
    return prints.join(members, "fingerprint").select(
        id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
