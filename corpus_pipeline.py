"""The training corpus, from raw documents to token ids.

Each stage takes what the one before kept. Run it with
``corpus_pipeline.run(spark, folder)``, where the folder holds the tables
``documents`` and ``benchmark``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.llm import decontamination, language_id, line_dedup, sentencepiece_text, simhash
from tablewatch.llm.common import fresh
from tablewatch.sources.tables import read_table, stored

#: Texts of fewer characters resemble no language reliably.
SHORT_TEXT = 40


def known_language(spark: SparkSession, docs: DataFrame, folder: str, wanted: Sequence[str] | None = None) -> DataFrame:
    """Documents in one of the ``wanted`` languages, by default in any that
    the labelled texts teach. ``lang`` becomes the language found, so later
    stages and readers see it for unlabelled texts too.

    Null texts and those without letters have no language and go. A text too
    short to tell keeps its label, if it has one. Without any labelled text to
    learn from, all documents stay as they are.
    """
    prototypes = language_id.language_prototypes(docs)
    if not prototypes:
        return docs
    found = fresh(docs, "found")
    docs_found = docs.withColumn(found, language_id.identify(docs, prototypes))
    unsure = (F.length("text") < SHORT_TEXT) & F.col("lang").isNotNull()
    lang = F.when(unsure, F.col("lang")).otherwise(F.col(f"{found}.lang"))
    kept = docs_found.where(F.col(f"{found}.lang") != language_id.UNKNOWN).withColumn("lang", lang)
    if wanted is not None:
        kept = kept.where(F.col("lang").isin(list(wanted)))
    return kept.select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that they share with others."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row from each group of near-duplicates: one of the smallest id, or
    any if none has an id. So repeated ids don't keep a group's copies, and a
    row without an id goes only if it resembles another."""
    row = fresh(docs, "row")
    # Row numbers hold only for one reading, so they are written down.
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row"))
    groups = simhash.near_duplicates(rows.select(rank.alias("rank"), "text"), "rank", shingle_words=4, max_distance=4)
    first = groups.where(F.col("rank.row") == F.col("component_id.row")).select(F.col("rank.row").alias(row))
    return rows.join(first, row, "left_semi").select(docs.columns)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    kept = decontamination.decontaminate(docs, read_table(spark, folder, "benchmark"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Per document its SentencePiece ids, whether they give its text, and
    whether the SentencePiece library itself finds the same ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # Workers that still hold the memory of earlier stages remember no words.
    found = docs.select("doc_id", "text", sentencepiece_text.encode_and_decode(docs, model, remembered=0).alias("found"))
    return found.select(
        "doc_id",
        F.size("found.ids").cast("long").alias("n_tokens"),
        "found.ids",
        (F.coalesce("text", F.lit("")) == F.col("found.decoded")).alias("round_trip"),
        "found.agrees",
    )


STAGES = [
    ("language ID", known_language),
    ("line dedup", own_lines),
    ("SimHash near-dedup", one_of_each),
    ("benchmark decontamination", clean_of_benchmark),
    ("SentencePiece encoding and decoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus/{name.replace(' ', '_')}")
    return docs
