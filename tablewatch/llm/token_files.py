"""Tokenised documents as compact binary blocks.

The ids of whole documents are written in ascending order of document id.
They are stored in patched frame-of-reference blocks: a block subtracts its
smallest id and packs the rest at a width that fits most of them; the few that
need more bits stand in a list of exceptions. Each stored row is a segment of
whole documents with an index of its blocks, so readers can work in parallel
and seek to any block.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext
from tokenizers import Tokenizer

from tablewatch.llm.piece_memo import PieceMemo

BLOCK = 4096
#: Share of a block's ids, in percent, that the packed width has to fit.
FIT = 90
#: Ids after which a segment ends, at the next end of a document.
SEGMENT = 1_000_000
#: Smallest id, ids in a 64-bit word, ids, exceptions.
_HEAD = struct.Struct("<IBHH")
SEGMENTS = "shard int, part int, doc_ids array<long>, sizes array<long>, n_ids long, block_starts array<int>, blocks binary"


def pack_block(ids: np.ndarray) -> bytes:
    """Up to BLOCK ids (unsigned 32-bit) as one block."""
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype(np.uint64)
    width = max(1, int(np.partition(rest, at := (len(ids) - 1) * FIT // 100)[at]).bit_length())
    lanes = 64 // width
    width = 64 // lanes
    wide = np.flatnonzero(rest >> np.uint64(min(width, 63)))
    values = rest[wide].astype("<u4")
    rest[wide] = 0
    table = np.zeros(-(-len(ids) // lanes) * lanes, np.uint64)
    table[: len(ids)] = rest
    table = table.reshape(-1, lanes)
    words = table[:, 0].copy()
    for lane in range(1, lanes):
        words |= table[:, lane] << np.uint64(lane * width)
    return _HEAD.pack(low, lanes, len(ids), len(wide)) + words.astype("<u8").tobytes() + wide.astype("<u2").tobytes() + values.tobytes()


def unpack_block(data: bytes, at: int = 0) -> np.ndarray:
    """The ids of the block that starts at ``at``."""
    low, lanes, n, exceptions = _HEAD.unpack_from(data, at)
    width, at = 64 // lanes, at + _HEAD.size
    words = np.frombuffer(data, "<u8", -(-n // lanes), at)
    at += words.nbytes
    mask = np.uint64((1 << width) - 1)
    table = np.empty((len(words), lanes), np.uint32)
    for lane in range(lanes):
        table[:, lane] = (words >> np.uint64(lane * width)) & mask
    ids = table.ravel()[:n]
    ids[np.frombuffer(data, "<u2", exceptions, at)] = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
    return ids + np.uint32(low)


class ByteLevelEncoder:
    """Ids of whole texts as ``Tokenizer.encode`` gives them, without special
    tokens around them, for a byte-level BPE model without normaliser.

    The tokenizer's own splitter always cuts before a space between two other
    characters, so a text is cut there first and each piece is encoded once.
    The same goes for a line break between two other characters. A piece of
    letters, with or without a closing mark, is at most two words; others go
    through the splitter, and so do whole texts in which white space meets a
    space. Texts that hold an added token, such as ``<|endoftext|>``, go through
    the tokenizer itself, which gives it an id of its own.
    """

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        if tokenizer.normalizer is not None or type(tokenizer.pre_tokenizer).__name__ != "ByteLevel":
            raise ValueError("a byte-level BPE tokenizer without normaliser is needed")
        self.tokenizer, self.added = tokenizer, [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.split, self.model = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model
        self.letters = _SplitterLetters(self.split)
        self.line_break, self.space = self.letters[ord("\n")], self.letters[ord(" ")]
        self.tokens = PieceMemo(lambda word: b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(word)]))
        self.starts = PieceMemo(self._piece)
        self.pieces = PieceMemo(self._after_space)

    def whole(self, text: str) -> bytes:
        return b"".join([self.tokens[word] for word, _ in self.split(text)]) if text else b""

    def _after_space(self, piece: str) -> bytes:
        word = piece.rstrip(".,;:!?")
        if word.isascii() and word.isalpha():
            # The splitter writes these letters as they are.
            ids = self.tokens[self.space + word]
            return ids if word == piece else ids + self.tokens[piece[len(word) :]]
        if not piece or piece[0].isspace():
            raise _SpaceMeetsSpace
        return self._piece(piece, " ")

    def _piece(self, piece: str, before: str = "") -> bytes:
        word = piece.rstrip(".,;:!?")
        if word.isalpha():
            marks = piece[len(word) :]
            ids = self.tokens[(before + word).translate(self.letters)]
            return ids + self.tokens[marks] if marks else ids
        first, *lines = piece.split("\n")
        if lines and first and all(lines) and not any(x[0].isspace() or x[-1].isspace() for x in (first, *lines)):
            line_break = self.tokens[self.line_break]
            return line_break.join([self._piece(first, before), *map(self.starts.__getitem__, lines)])
        return self.whole(before + piece)

    def encode(self, text: str) -> bytes:
        for token in self.added:
            if token in text:
                return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        start, *pieces = text.split(" ")
        try:
            return self.starts[start] + b"".join(map(self.pieces.__getitem__, pieces))
        except _SpaceMeetsSpace:
            return self.whole(text)


class _SpaceMeetsSpace(Exception):
    pass


class _SplitterLetters(dict):
    """Code point -> how the splitter writes the bytes of that character."""

    def __init__(self, split: Callable[[str], list]) -> None:
        super().__init__()
        self.split = split

    def __missing__(self, code: int) -> str:
        self[code] = written = "".join(word for word, _ in self.split(chr(code)))
        return written


_ENCODERS: dict[str, ByteLevelEncoder] = {}


def byte_level_encoder(path: str) -> Callable[[], ByteLevelEncoder]:
    """Makes the encoder of a tokenizer file, once in each Python worker."""

    def make() -> ByteLevelEncoder:
        if path not in _ENCODERS:
            _ENCODERS[path] = ByteLevelEncoder(path)
        return _ENCODERS[path]

    return make


def _segment(shard: int, part: int, doc_ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts), "<u4")
    blocks = [pack_block(ids[at : at + BLOCK]) for at in range(0, len(ids), BLOCK)]
    starts = np.cumsum([0, *map(len, blocks[:-1])])
    row = [[shard], [part], [doc_ids], [[len(x) // 4 for x in texts]], [len(ids)], [starts.tolist()], [b"".join(blocks)]]
    kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int32()), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(v, t) for v, t in zip(row, kinds)],
        names=["shard", "part", "doc_ids", "sizes", "n_ids", "block_starts", "blocks"],
    )


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the ids, each document closed by
    ``end_id``, under ``path``, in ascending order of ``id_col``.

    Null and empty texts are written as the end id alone. Rows of the same id
    stand next to each other; rows without an id are left out. The tokenizer
    file must lie at ``tokenizer_path`` on every executor.
    """
    make, end = byte_level_encoder(tokenizer_path), struct.pack("<I", end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, part = make(), TaskContext.get().partitionId(), 0
        ids: list[int] = []
        texts: list[bytes] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                ids.append(doc_id)
                texts.append(encoder.encode(text.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT:
                    yield _segment(shard, part, ids, texts)
                    ids, texts, size, part = [], [], 0, part + 1
        if ids:
            yield _segment(shard, part, ids, texts)

    chosen = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = chosen.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(encode, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, shard, part, place, n_ids, ids) per document: ``ids`` as
    little-endian 32-bit integers, the end id included, and ``place``, the
    number of ids before it in its segment. See ``with_starts``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = row["blocks"]
                ids = np.concatenate([unpack_block(data, at) for at in row["block_starts"]]).astype("<u4")
                ends = np.cumsum(row["sizes"])
                n, starts = len(ends), ends - row["sizes"]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "shard": pa.array([row["shard"]] * n, pa.int32()),
                        "part": pa.array([row["part"]] * n, pa.int32()),
                        "place": pa.array(starts, pa.int64()),
                        "n_ids": pa.array(row["sizes"], pa.int64()),
                        "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    }
                )

    rows = spark.read.schema(SEGMENTS).parquet(path)
    return rows.mapInArrow(decode, "doc_id long, shard int, part int, place long, n_ids long, ids binary")


def with_starts(found: DataFrame, path: str) -> DataFrame:
    """``found``, rows of ``read_token_files(path)`` or columns made from
    them, with ``start``, the ids of all documents before each, for
    ``shard``, ``part`` and ``place``. Take what you need of the ids first,
    so that they don't travel."""
    segments = found.sparkSession.read.schema(SEGMENTS).parquet(path).select("shard", "part", "n_ids")
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard: as many as the writing job had tasks.
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before(Window.orderBy("shard"))), F.lit(0)).alias("shard_start")
    )
    inside = F.coalesce(F.sum("n_ids").over(before(Window.partitionBy("shard").orderBy("part"))), F.lit(0))
    starts = segments.select("shard", "part", inside.alias("part_start")).join(shards, "shard")
    return (
        found.join(starts, ["shard", "part"])
        .withColumn("start", F.col("shard_start") + F.col("part_start") + F.col("place"))
        .drop("shard", "part", "place", "shard_start", "part_start")
    )
