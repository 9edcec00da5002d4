"""Ready-made runs of the corpus operators: each reads whole tables of a
folder and returns a report with one row per input row."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.llm import (
    decontamination,
    language_id,
    line_dedup,
    passage_dedup,
    quality,
    secret_scan,
    sentencepiece_text,
    simhash,
    token_files,
    vector_dedup,
    web_archive,
)
from tablewatch.sources.tables import read_table, run_folder


def _sha256(text: str) -> F.Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them at least three documents
    share and so go, and the digest of the text that stays."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint over four-word shingles and the
    group of near-duplicates (4 bits or fewer apart) that it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def _held_out(part: int, parts: int) -> F.Column:
    """Whether the id's checksum has remainder ``part``: such rows are kept
    out of training, so that results on them are honest."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words lie inside ten-word windows of
    benchmark items, and which items."""
    found, name = decontamination.benchmark_overlap(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    items = F.array_join(F.array_sort(F.col(f"{name}.items").cast("array<string>")), ",")
    return found.select(
        "doc_id", f"{name}.n_words", f"{name}.n_hit",
        F.size(f"{name}.items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.col(f"{name}.n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language by letter profiles learned from four fifths
    of the documents, and how close the profile is."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _held_out(0, 5))
    prototypes = language_id.language_prototypes(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_id.identify(docs, prototypes).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality score, learned from the labels of three
    quarters of the documents, and whether it is good enough to keep."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    machine = quality.fit_quality(docs, labels.where(~_held_out(2, 4)), "quality", metadata=("n_chars",))
    score = quality.quality_score(docs, machine, metadata=("n_chars",))
    return docs.select("doc_id", _held_out(2, 4).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )


def token_files_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents as token ids, in ascending order of their ids,
    and reads the files back: per document its place, length and checksum.
    ``tokenizers`` is the folder of the tokenizer files, else TOKENIZER_DIR."""
    path = run_folder(spark, "token_files")
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer)
    found = token_files.read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_files.with_starts(found, path).select("doc_id", "start", F.col("n_ids").alias("n_tokens"), "ids_crc32")


def sentencepiece_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: its SentencePiece ids, the text decoded from them, and
    whether two libraries agree on the ids."""
    docs = read_table(spark, folder, "documents")
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = docs.select("doc_id", sentencepiece_text.encode_and_decode(docs, model).alias("found"))
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"), "found.ids", "found.decoded", "found.agrees")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to a web archive and reads it back: per page the size
    and digest of its payload, and which page it repeats, if any."""
    path = run_folder(spark, "web_archive")
    web_archive.write_archive(read_table(spark, folder, "pages"), path, dt.datetime(2024, 1, 31, 6))
    return web_archive.archive_index(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the secrets in its text, as kind:start:end."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"), run_folder(spark, "secret_ledger"))
    kinds = [r.kind for r in secret_scan.RULES]
    place = lambda x: F.array_position(F.array(*map(F.lit, kinds)), x["kind"])
    ordered = F.array_sort(F.transform("found", lambda x: F.struct(x["begin"], place(x), x["end"], x["kind"].alias("kind"))))
    found = found.select("doc_id", ordered.alias("found"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["begin"], x["end"])), ",")
    base = F.filter("found", lambda x: x["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: how many others have a cosine of 0.95 or more with it,
    and the group that such links connect."""
    return vector_dedup.similar_vectors(read_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its bytes lie in passages of 50 bytes that an
    earlier document holds, and the digest of the bytes that stay."""
    kept = passage_dedup.drop_repeated_passages(read_table(spark, folder, "documents"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return kept.select("doc_id", n_bytes, "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
