"""A content-addressed web archive.

Pages become WARC records. The archive keeps the exact header of every record
in one table, and in another the payload bytes, once for each SHA-256. Equal
payloads are revisits of the page with the smallest id. Reading joins both
tables into the original records and checks each payload against its digest.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import posixpath
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.sources.tables import stored

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Unpacked payloads that a task hands back together.
BLOCK_BYTES = 1 << 24
RECORDS = "header string, payload_sha256 binary"
PAYLOADS = "payload_sha256 binary, packed binary"


def _packed(payload: str) -> Column:
    @F.arrow_udf("binary")
    def pack(payloads: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor().compress
        return pa.array([compress(x) for x in payloads.to_pylist()], pa.binary())

    return pack(F.col(payload))


def _unpacked(packed: str) -> Column:
    @F.arrow_udf("binary")
    def unpack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decompress, block, size = zstandard.ZstdDecompressor().decompress, [], 0
        for payload in (x for batch in batches for x in batch):
            block.append(decompress(payload.as_py()))
            size += len(block[-1])
            if size >= BLOCK_BYTES:
                yield pa.array(block, pa.binary())
                block, size = [], 0
        yield pa.array(block, pa.binary())

    return unpack(F.col(packed))


def _facts_of(packed: str) -> Column:
    """Size, SHA-256 and SHA-1 of packed payloads, unpacked one at a time."""

    @F.arrow_udf("size long, sha256 binary, sha1 string")
    def facts(payloads: pa.Array) -> pa.Array:
        decompress, found = zstandard.ZstdDecompressor().decompress, []
        for payload in payloads:
            data = decompress(payload.as_py())
            found.append((len(data), hashlib.sha256(data).digest(), base64.b32encode(hashlib.sha1(data).digest()).decode()))
        size, sha256, sha1 = zip(*found) if found else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(size, pa.int64()), pa.array(sha256, pa.binary()), pa.array(sha1, pa.string())], names=["size", "sha256", "sha1"])

    return facts(F.col(packed))


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column as web archives write it."""

    @F.arrow_udf("string")
    def base32(digests: pa.Array) -> pa.Array:
        return pa.array([x and base64.b32encode(x).decode() for x in digests.to_pylist()], pa.string())

    return base32(F.unhex(F.sha1(payload)))


def write_archive(
    pages: DataFrame, path: str, captured: dt.datetime, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_payload: int = 0
) -> None:
    """Write one record per page under ``path``, a new folder.

    Of pages with equal payloads of at least ``min_payload`` bytes, the one
    with the smallest id is a response and the others revisit it. A null page
    has an empty payload, a null address no target line. Control characters
    and spaces in addresses are percent-encoded. Rows without an id are left
    out; repeated rows give repeated records.
    """
    pages = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload")
    )
    digest = F.unhex(F.sha2("payload", 256)).alias("payload_sha256")
    facts = stored(
        pages.select("id", "url", F.length("payload").alias("size"), digest, base32_sha1(F.col("payload")).alias("sha1")), "page_facts"
    )
    firsts = stored(facts.groupBy("payload_sha256").agg(F.min("id").alias("first")), "first_pages")
    revisit = (F.col("id") != F.col("first")) & (F.col("size") >= min_payload)
    address = F.col("url")
    for code in [*range(33), 127]:
        address = F.replace(address, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("id")),
        line("WARC-Date", F.lit(captured.strftime("%Y-%m-%dT%H:%M:%SZ"))),
        F.coalesce(line("WARC-Target-URI", address), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn("first")), line("WARC-Profile", F.lit(REVISIT)))).otherwise(""),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"),
    )
    facts.join(firsts, "payload_sha256").select(header.alias("header"), "payload_sha256").write.parquet(posixpath.join(path, "records"))
    # Packed one by one, payloads stay small in every shuffle as well.
    packed = pages.select(digest, _packed("payload").alias("packed")).groupBy("payload_sha256").agg(F.any_value("packed").alias("packed"))
    packed.write.option("compression", "none").parquet(posixpath.join(path, "payloads"))


def _records(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, record_type, refers_to, header, payload_sha256)."""
    page = lambda name: F.nullif(F.regexp_extract("header", rf"\r\n{name}: <urn:page:(-?\d+)>\r\n", 1), F.lit("")).cast("long")
    return spark.read.schema(RECORDS).parquet(posixpath.join(path, "records")).select(
        page("WARC-Record-ID").alias("page_id"),
        F.regexp_extract("header", r"\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        "header",
        "payload_sha256",
    )


def _sound(whole: Column, value: Column) -> Column:
    return F.when(whole, value).otherwise(F.raise_error(F.lit("a payload of the archive is damaged or missing")))


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, record_type, refers_to, header, payload_bytes,
    payload_digest) for every record: the size and base32 SHA-1 of its payload,
    for a revisit of the one that it refers to.

    Every stored payload is unpacked, verified and digested once, and only the
    figures are joined to the records, however many share it. A payload that
    doesn't match its digest, or is missing, fails the read.
    """
    stored_once = spark.read.schema(PAYLOADS).parquet(posixpath.join(path, "payloads"))
    facts = stored_once.select("payload_sha256", _facts_of("packed").alias("facts"))
    joined = _records(spark, path).join(facts, "payload_sha256", "left")
    whole = F.col("facts.sha256") == F.col("payload_sha256")
    return joined.select(
        "page_id", "record_type", "refers_to", "header",
        _sound(whole, F.col("facts.size")).alias("payload_bytes"), F.col("facts.sha1").alias("payload_digest"),
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, record_type, refers_to, header, payload) for every record.
    A revisit has the payload that it refers to. A payload that doesn't match
    its digest, or is missing, fails the read. ``archive_index`` gives sizes
    and digests without a copy of the payload for each record."""
    payloads = spark.read.schema(PAYLOADS).parquet(posixpath.join(path, "payloads"))
    # Unpacked before the join: once each, and as a join's output one by one.
    payloads = payloads.select("payload_sha256", _unpacked("packed").alias("payload"))
    whole = F.unhex(F.sha2("payload", 256)) == F.col("payload_sha256")
    payloads = payloads.select("payload_sha256", _sound(whole, F.col("payload")).alias("payload"))
    return _records(spark, path).join(payloads, "payload_sha256", "left").select(
        "page_id", "record_type", "refers_to", "header", _sound(F.col("payload").isNotNull(), F.col("payload")).alias("payload")
    )


def record_bytes() -> Column:
    """A column over ``read_archive``: the record as it stands in a WARC file."""
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return F.concat(F.col("header").cast("binary"), body, F.lit(b"\r\n\r\n"))
