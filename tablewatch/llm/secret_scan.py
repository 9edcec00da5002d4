"""Secret scans that never read the same text twice.

Every version of a file is a blob, known by the SHA-256 of its text. A ledger
remembers which rules, in which version, have seen which blob and what they
found. A scan reads one copy of each blob that some rule has yet to see,
appends the findings to the ledger and joins them back to every document that
holds the blob.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.sources.tables import stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, the least length of ``group`` for a
    match to count, and lower-case strings of which every match holds one.
    A changed rule needs a new version."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    hints: tuple[str, ...] = ()
    flags: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"

    def spans(self, text: str, lower: str) -> list[tuple[int, int]]:
        """Start and end, in characters, of the leftmost matches that don't
        overlap, without those that are too short."""
        if self.hints and not any(x in lower for x in self.hints):
            return []
        found = re.finditer(self.pattern, text, self.flags)
        return [m.span() for m in found if m.end(self.group) - m.start(self.group) >= self.least]


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6, group=2, hints=("passw", "secret", "token", "api"), flags=re.IGNORECASE | re.ASCII,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20, hints=("akia",)),
    # Runs shorter than 24 never count, so the pattern itself passes over them.
    Rule("hex", r"[0-9a-f]{24,}", least=24),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", least=1, hints=("private key-----",)),
)

LEDGER = "blob binary, rules array<string>, found array<struct<rule:string,kind:string,begin:int,end:int>>"


def _scan(rules: Sequence[Rule]):
    by_key = {r.key: r for r in rules}

    @F.arrow_udf("array<struct<rule:string,kind:string,begin:int,end:int>>")
    def scan(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        out = []
        for text, keys in zip(texts.to_pylist(), wanted.to_pylist()):
            text = text or ""
            lower = text.lower()
            out.append(
                [
                    {"rule": k, "kind": by_key[k].kind, "begin": a, "end": b}
                    for k in keys
                    for a, b in by_key[k].spans(text, lower)
                ]
            )
        kind = pa.struct([("rule", pa.string()), ("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32())])
        return pa.array(out, pa.list_(kind))

    return scan


def scan_secrets(
    docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, blob, found) for every document: the digest of its text and the
    secrets in it, as an array of (rule, kind, begin, end) in no set order.

    ``ledger`` is a folder in shared storage; it is made by the first scan and
    grows by what each scan reads. Null texts count as empty. Rows of the same
    id may hold different texts, as versions of one path do. Rows without an
    id are left out.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blob = F.unhex(F.sha2("text", 256))
    blobs = stored(docs.select("id", blob.alias("blob")), "blobs")
    path = posixpath.join(ledger, "scans")
    # An empty append makes the folder, so that a first scan has one to read.
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(path)
    known = spark.read.schema(LEDGER).parquet(path)
    keys = F.array(*[F.lit(r.key) for r in rules])
    seen = known.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    unseen = stored(
        blobs.groupBy("blob").agg(F.min("id").alias("id"))
        .join(seen, "blob", "left")
        .select("id", "blob", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
        .where(F.size("rules") > 0),
        "unseen_blobs",
    )
    texts = docs.join(unseen, "id").where(blob == F.col("blob"))
    texts.select("blob", "rules", _scan(rules)("text", "rules").alias("found")).write.mode("append").parquet(path)
    current = F.filter(F.flatten(F.collect_set("found")), lambda x: F.array_contains(keys, x["rule"]))
    findings = stored(
        spark.read.schema(LEDGER).parquet(path).where(F.size("found") > 0).groupBy("blob").agg(F.array_distinct(current).alias("found")),
        "secret_findings",
    )
    nothing = F.array().cast(findings.schema["found"].dataType)
    return blobs.join(findings, "blob", "left").select(F.col("id").alias(id_col), "blob", F.coalesce("found", nothing).alias("found"))
