"""Dropping lines that many documents share: menus, footers, licence texts.

The distinct line keys of every document are exploded and hashed, the
distinct documents of each key are counted, and documents are put together
again from the lines that stay, in their order.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.common import fresh, utf8
from tablewatch.sources.tables import stored

#: ASCII white space, which a line's key lacks at both ends.
BLANKS = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The 128-bit hash of a line without outer white space and with A-Z in
    lower case; None if that has fewer than ``min_chars`` characters."""
    key = line.strip(BLANKS)
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key.lower())


def _keys_of(min_chars: int):
    @F.arrow_udf("array<binary>")
    def keys(texts: pa.Array) -> pa.Array:
        found = ({line_key(line, min_chars) for line in text.split(b"\n")} for text in utf8(texts))
        return pa.array([list(x - {None}) for x in found], pa.list_(pa.binary()))

    return keys


def _without(min_chars: int):
    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def kept(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        out, before, gone = [], [], []
        for text, keys in zip(utf8(texts), dropped.to_pylist()):
            lines = text.split(b"\n")
            if keys:
                keys = set(keys)
                stay = [x for x in lines if line_key(x, min_chars) not in keys]
                text = b"\n".join(stay)
            out.append(text)
            before.append(len(lines))
            gone.append(len(lines) - len(stay) if keys else 0)
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())],
            names=["text", "n_lines", "n_dropped"],
        )

    return kept


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines are split at ``\\n`` and compared without outer white space and
    ASCII case. Those of at least ``min_chars`` characters that enough
    documents share go, except in the document of the largest id that holds
    them, where every occurrence stays. Adds ``n_lines``, the lines before,
    and ``n_dropped``; input columns of these names are replaced.

    A null text has one empty line and becomes empty. Rows of the same id
    count as one document. Rows without an id keep all their lines and do
    not count. Without rows the result is empty.
    """
    owner, key = F.col(id_col).alias("owner"), F.explode(_keys_of(min_chars)(F.col(text_col))).alias("key")
    lines = stored(docs.where(F.col(id_col).isNotNull()).select(owner, key), "line_keys")
    shared = stored(
        lines.groupBy("key")
        .agg(F.count_distinct("owner").alias("n"), F.max("owner").alias("keeper"))
        .where(F.col("n") >= min_docs)
        .select("key", "keeper"),
        "shared_lines",
    )
    ident, keys, kept = fresh(docs, "owner"), fresh(docs, "dropped_keys"), fresh(docs, "kept")
    dropped = (
        lines.join(shared, "key")
        .where(F.col("owner") != F.col("keeper"))
        .groupBy(F.col("owner").alias(ident))
        .agg(F.collect_set("key").alias(keys))
    )
    counts = {"n_lines", "n_dropped"}
    columns = [
        F.col(f"{kept}.text").alias(c) if c == text_col else F.col(f"`{c}`")
        for c in docs.columns
        if c.lower() not in counts
    ]
    return (
        docs.join(dropped, F.col(id_col) == F.col(ident), "left")
        .withColumn(kept, _without(min_chars)(F.col(text_col), F.col(keys)))
        .select(*columns, f"{kept}.n_lines", f"{kept}.n_dropped")
    )
