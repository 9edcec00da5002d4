"""Removing passages that an earlier document already holds, byte by byte.

A passage is any string of ``min_bytes``. Each is assigned to an anchor, the
short gram inside it with the least hash, so equal passages have equal anchors
wherever they stand. The passages of one anchor form a segment of the text.

1. Segments travel as hashes. Of equal segments all but those of the first
   document go. Where an anchor has several different segments, passages may
   still be equal in part of them.
2. Only such segments travel as text. Their contexts after and before the
   anchor are sorted as suffixes (see ``deep_shallow``), and the order shows
   which passages are equal, to the byte.

Both times a task first settles what it can among its own documents and sends
on one representative, so no passage gathers all its copies anywhere. Anchors
with very many different segments send each passage by its own hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.common import fresh
from tablewatch.llm.deep_shallow import groups_by_depth
from tablewatch.sources.tables import stored

#: Passages of a text that are looked at together.
BLOCK = 1 << 18
#: Segments that a task compares among themselves before it sends them on.
SETTLED_AT_ONCE = 1_000_000
#: Different segments of one anchor that may be compared together. A task takes
#: an anchor for crowded beyond its share of them.
MOST_TOGETHER = 200_000
#: Bytes of text whose segments are compared in one task.
BYTES_PER_BUCKET = 1 << 24

KEPT_BITS = np.uint64(0xFFFFFFFFFFFF0000)
_A, _B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
SEGMENT = np.dtype([("anchor", "<u8"), ("hash", "<u8"), ("doc", "<i8"), ("copy", "<i8"), ("start", "<i8"), ("left", "u1"), ("n", "u1")])
#: What tasks say about a segment, ``n`` passages from ``start`` on of which
#: the anchor lies ``left`` bytes behind the first: remove those in ``mask``
#: (state 0), look at its text (1), or at each of its passages (2).
FINDING = "bucket long, doc long, copy long, start long, left int, n int, anchor long, mask long, state int, packed binary"
REMOVE, COMPARE, COMPARE_EACH, PACKED = 0, 1, 2, 3


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ^ (a >> np.uint64(29))) * _A + b * _B


def _gram_size(min_bytes: int) -> int:
    return max(16, min_bytes - 63)


def _segments(text: bytes, min_bytes: int) -> Iterator[np.ndarray]:
    """The segments of one text, without ``doc`` and ``copy``."""
    octets = np.frombuffer(text, np.uint8)
    gram = _gram_size(min_bytes)
    for begin in range(0, len(text) - min_bytes + 1, BLOCK):
        part = octets[begin : begin + BLOCK + min_bytes - 1].astype(np.uint64)
        hashes, size = (part + np.uint64(1)) * _B, 1
        while 2 * size <= gram:
            hashes, size = _mixed(hashes[: len(hashes) - size], hashes[size:]), 2 * size
        pieces = hashes
        grams = _mixed(pieces[: len(part) - gram + 1], pieces[gram - size :]) if size < gram else pieces
        grams = grams ^ (grams >> np.uint64(32))
        # The place in the low bits lets the first of equal grams win.
        low = np.uint64((1 << 19) - 1)
        least, reach, span = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, min_bytes - gram + 1
        while 2 * reach <= span:
            least, reach = np.minimum(least[: len(least) - reach], least[reach:]), 2 * reach
        if reach < span:
            least = np.minimum(least[: len(least) - (span - reach)], least[span - reach :])
        anchor = (least & low).astype(np.int64)
        start = np.flatnonzero(np.diff(anchor, prepend=-1))
        stop = np.append(start[1:], len(anchor)) - 1
        anchor, last = anchor[start], stop + min_bytes - size
        out = np.zeros(len(start), SEGMENT)
        out["anchor"], out["start"], out["left"], out["n"] = grams[anchor], start + begin, anchor - start, stop - start + 1
        # Pieces that cover the whole segment, each hashed with its turn.
        value = _mixed(out["left"].astype(np.uint64), out["n"].astype(np.uint64)) + pieces[last]
        for at in range(0, 2 * min_bytes - gram, size):
            value = _mixed(value, pieces[np.minimum(start + at, last)])
        out["hash"] = value ^ (value >> np.uint64(31))
        # 48 bits of each are plenty, and zeros pack well.
        out["anchor"] &= KEPT_BITS
        out["hash"] &= KEPT_BITS
        yield out


def _first(found: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by ``keys`` and then by document: where groups of equal
    keys begin, and the first document of each row's group."""
    new = np.ones(len(found), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return new, found["doc"][np.flatnonzero(new)][np.cumsum(new) - 1]


def _findings(rows: np.ndarray, state: int, mask: np.ndarray | int = -1, bucket: np.ndarray | int = 0) -> pa.RecordBatch:
    full = lambda value: np.broadcast_to(np.asarray(value, np.int64), len(rows))
    return _batch(
        full(bucket), rows["doc"], rows["copy"], rows["start"], rows["left"].astype(np.int32), rows["n"].astype(np.int32),
        rows["anchor"].view(np.int64), full(mask), full(state).astype(np.int32), pa.nulls(len(rows), pa.binary()),
    )


def _batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    names = [c.split()[0] for c in FINDING.split(", ")]
    return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(np.ascontiguousarray(c)) for c in columns], names=names)


def _pack(rows: np.ndarray) -> bytes:
    # Bytes of equal rank stand together, as most are alike.
    planes = np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), -1).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(SEGMENT.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(SEGMENT).ravel()


def _settled(rows: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Compares the segments of one task's documents: findings about what is
    decided, and the rest packed for each bucket of anchors."""
    rows = rows[np.lexsort((rows["doc"], rows["hash"], rows["anchor"]))]
    new, first = _first(rows, rows["anchor"], rows["hash"])
    later = rows["doc"] > first
    spread = np.arange(later.sum()) % buckets
    yield _findings(rows[later], REMOVE, bucket=spread)
    new_anchor = _first(rows, rows["anchor"])[0]
    kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_anchor))[np.cumsum(new_anchor) - 1]
    crowded = kinds > max(1, MOST_TOGETHER // buckets)
    apart = rows[crowded & ~later]
    yield _findings(apart, COMPARE_EACH, bucket=np.arange(len(apart)) % buckets)
    # One segment without passages tells the others that an anchor is crowded.
    signs = rows[crowded & new_anchor].copy()
    signs["n"] = 0
    sent = np.concatenate([rows[~crowded & ~later], signs])
    bucket = (sent["anchor"] >> np.uint64(32)).astype(np.int64) % buckets
    sent, bucket = sent[np.argsort(bucket, kind="stable")], np.sort(bucket)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    packed = [_pack(part) for part in np.split(sent, cuts[1:])] if len(sent) else []
    zero = np.zeros(len(cuts), np.int64)
    small = zero.astype(np.int32)
    yield _batch(bucket[cuts], zero, zero, zero, small, small, zero, zero, small + PACKED, pa.array(packed, pa.binary()))


def _compared(rows: pa.Table) -> pa.Table:
    """The findings about all segments of one bucket of anchors."""
    known = rows.filter(pc.not_equal(rows["state"], PACKED))
    packed = rows.filter(pc.equal(rows["state"], PACKED))["packed"].to_pylist()
    if not packed:
        return known.drop(["bucket", "packed"])
    found = np.concatenate([_unpack(p) for p in packed])
    sign = found["n"] == 0
    signed, found = np.unique(found["anchor"][sign]), found[~sign]
    found = found[np.lexsort((found["doc"], found["hash"], found["anchor"]))]
    crowded = np.isin(found["anchor"], signed)
    new, first = _first(found, found["anchor"], found["hash"])
    each = np.cumsum(_first(found, found["anchor"])[0])
    later = found["doc"] > first
    several = (np.bincount(each, new)[each] > 1) & ~later
    out = _findings(found[later], REMOVE), _findings(found[several & ~crowded], COMPARE), _findings(found[crowded & ~later], COMPARE_EACH)
    return pa.concat_tables([known, pa.Table.from_batches(out)]).drop(["bucket", "packed"])


def _parts(lists: pa.ListArray) -> Iterator[list[np.ndarray]]:
    """The fields of each list of structs; of a null none have values."""
    columns = [np.asarray(c) for c in lists.flatten().flatten()]
    ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    for begin, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
        yield [c[begin:end] for c in columns]


def _fetched(min_bytes: int, buckets: int):
    """Cuts the texts of open segments out of their documents."""
    names = ["bucket", "doc", "copy", "start", "left", "n", "text", "mask"]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, passages = [], {}
            docs, copies = (batch.column(c).to_pylist() for c in ("doc", "copy"))
            for i, wanted in enumerate(_parts(batch.column("wanted"))):
                doc, copy, text = docs[i], copies[i], batch.column("text")[i].as_py()
                for start, left, n, anchor, state in zip(*(c.tolist() for c in wanted)):
                    if state == COMPARE:
                        rows.append(((anchor >> 32) % buckets, doc, copy, start, left, n, text[start : start + n + min_bytes - 1], 0))
                        continue
                    for at in range(start, start + n):
                        passages.setdefault(text[at : at + min_bytes], []).append((doc, copy, at))
            for passage, places in passages.items():
                first = min(places)[0]
                bucket = (xxhash.xxh3_64_intdigest(passage) >> 32) % buckets
                rows += [(bucket, doc, copy, at, 0, 1, None if doc > first else passage, int(doc > first)) for doc, copy, at in places]
            columns = zip(*rows) if rows else [[]] * len(names)
            types = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.binary(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return fetch


def _sorted_out(min_bytes: int):
    """Finds the passages that an earlier document holds by sorting."""

    def sort_out(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        texts = rows["text"].to_pylist()
        mask = rows["mask"].to_numpy().copy()
        doc, left, n = (rows[c].to_numpy() for c in ("doc", "left", "n"))
        open_ = np.flatnonzero([t is not None for t in texts])
        if len(open_):
            doc_, left_, n_ = doc[open_], left[open_].astype(np.int64), n[open_].astype(np.int64)
            after = [texts[i][k:][:min_bytes] for i, k in zip(open_, left_)]
            before = [texts[i][:k][::-1] for i, k in zip(open_, left_)]
            after, before = (groups_by_depth(_matrix(side), np.array(list(map(len, side)))) for side in (after, before))
            hits = np.zeros(len(open_), np.int64)
            for depth in range(int(left_.max()) + 1):
                # Passages that begin ``depth`` bytes before their anchor.
                have = np.flatnonzero((depth <= left_) & (depth > left_ - n_))
                a, b, owner = after(min_bytes - depth)[have], before(depth)[have], doc_[have]
                order = np.lexsort((owner, b, a))
                a, b, owner = a[order], b[order], owner[order]
                new = np.ones(len(a), bool)
                new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
                late = have[order[owner > owner[np.flatnonzero(new)][np.cumsum(new) - 1]]]
                hits[late] |= np.int64(1) << (left_[late] - depth)
            mask[open_] = hits
        rows = pa.table({"doc": doc, "copy": rows["copy"], "start": rows["start"], "mask": mask})
        return rows.filter(pc.not_equal(rows["mask"], 0))

    return sort_out


def _matrix(texts: list[bytes]) -> np.ndarray:
    width = max(1, *map(len, texts))
    return np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(-1, width)


def _cut(min_bytes: int):
    @F.arrow_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, (start, mask, n) in zip(texts.cast(pa.binary()), _parts(found)):
            text = text.as_py() or b""
            if not len(start):
                out.append((text, 0, 0))
                continue
            bits = np.arange(int(n.max()))
            hit = (bits < n[:, None]) & (mask[:, None] >> bits & 1 == 1)
            gone = np.unique((start[:, None] + bits)[hit])
            begin = np.append(True, np.diff(gone) > min_bytes)
            starts, ends = gone[begin], gone[np.append(begin[1:], True)] + min_bytes
            kept = [text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)])]
            out.append((b"".join(kept), int((ends - starts).sum()), len(starts)))
        kept, removed, spans = zip(*out) if out else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], names=["kept", "n_removed", "n_spans"])

    return cut


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 50) -> DataFrame:
    """``docs`` with ``kept``, the UTF-8 bytes of the text without every byte
    that lies in a string of ``min_bytes`` which also starts in a document of a
    smaller id; ``n_removed``, the bytes that went; and ``n_spans``, the runs
    they formed. Columns of these names are replaced.

    Strings are judged on the texts as given, whether or not they stay there,
    and never reach from one document into the next. ``kept`` may cut a
    character in two. A null text is empty. Rows of the same id are no earlier
    than each other. Rows without an id keep their text and take none from
    others. Without rows the result is empty.
    """
    if not 32 <= min_bytes <= 255:
        raise ValueError("min_bytes must lie between 32 and 255")
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("kept", "n_removed", "n_spans") and c not in (id_col, text_col)])
    named = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    again = stored(named.groupBy("doc").agg(F.count("*").alias("n")).where("n > 1").select("doc", F.lit(True).alias("again")), "repeated_ids")
    # Rows of one id differ by their text, whose hash keeps them apart.
    copy = lambda text: F.when(F.col("again"), F.xxhash64(text)).otherwise(0).cast("long").alias("copy")
    texts = named.join(again, "doc", "left").select("doc", copy("text"), F.col("text").cast("binary").alias("text"))
    size = named.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(8, -(-size // BYTES_PER_BUCKET))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            for i in range(len(batch)):
                text = batch.column("text")[i].as_py()
                for found in _segments(text, min_bytes):
                    found["doc"], found["copy"] = batch.column("doc")[i].as_py(), batch.column("copy")[i].as_py()
                    waiting.append(found)
                    n += len(found)
                if n >= SETTLED_AT_ONCE:
                    yield from _settled(np.concatenate(waiting), buckets)
                    waiting, n = [], 0
        if waiting:
            yield from _settled(np.concatenate(waiting), buckets)

    types = FINDING.removeprefix("bucket long, ").removesuffix(", packed binary")
    found = stored(texts.mapInArrow(look, FINDING).groupBy("bucket").applyInArrow(_compared, types), "passage_findings")
    one = ["doc", "copy"]
    wanted = found.where(F.col("state") != REMOVE).groupBy(one).agg(F.collect_list(F.struct("start", "left", "n", "anchor", "state")).alias("wanted"))
    fetched = texts.join(wanted, one).mapInArrow(_fetched(min_bytes, buckets), "bucket long, doc long, copy long, start long, left int, n int, text binary, mask long")
    sorted_out = fetched.groupBy("bucket").applyInArrow(_sorted_out(min_bytes), "doc long, copy long, start long, mask long")
    sorted_out = sorted_out.withColumn("n", F.lit(64))
    removed = found.where(F.col("state") == REMOVE).select(*one, "start", "mask", "n").union(sorted_out.select(*one, "start", "mask", "n"))
    owner, other, spans, cut = (fresh(docs, c) for c in ("owner", "copy", "spans", "cut"))
    removed = removed.groupBy(F.col("doc").alias(owner), F.col("copy").alias(other)).agg(F.collect_list(F.struct("start", "mask", "n")).alias(spans))
    flag = fresh(docs, "again")
    rows = docs.join(again.select(F.col("doc").alias(owner), F.col("again").alias(flag)), F.col(id_col) == F.col(owner), "left").drop(owner)
    rows = rows.withColumn(other + "_", F.when(F.col(flag), F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))).otherwise(0).cast("long"))
    rows = rows.join(removed, (F.col(id_col) == F.col(owner)) & (F.col(other + "_") == F.col(other)), "left")
    rows = rows.withColumn(cut, _cut(min_bytes)(F.col(text_col), F.col(spans)))
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns], f"{cut}.kept", f"{cut}.n_removed", f"{cut}.n_spans")
