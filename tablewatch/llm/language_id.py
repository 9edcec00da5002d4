"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are
bound into one vector: the first two are rotated by two and by one places and
all three multiplied. The sum of a text's bound vectors is its profile, the
sum over all texts of a language that language's prototype, and a text gets
the language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.common import slices, small_batches

DIMENSIONS = 1024
UNKNOWN = "und"
#: Letters below this code point have codes of their own; others share codes.
LATIN, CODES = 0x180, 512
#: Characters that are profiled at once.
BLOCK_CHARS = 200_000


@lru_cache(1)
def _letter_codes() -> np.ndarray:
    """For each code point a code of 1 to 511, without case; 0: no letter."""
    codes = np.zeros(0x110000, np.uint16)
    own = {c: i for i, c in enumerate((c for c in range(LATIN) if chr(c).isalpha() and chr(c).lower() == chr(c)), 1)}
    for c in range(0x33480):
        if chr(c).isalpha():
            low = ord(chr(c).lower()[0])
            codes[c] = own.get(low) or 1 + len(own) + low % (CODES - 1 - len(own))
    return codes


@lru_cache(1)
def _letter_vectors() -> np.ndarray:
    """The vectors of all codes, rotated by 0, 1 and 2 places."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (CODES, DIMENSIONS))
    return np.stack([np.roll(letters, k, axis=1) for k in range(3)])


def _trigrams(text: str) -> np.ndarray:
    """The codes of all runs of three, with one gap between words."""
    codes = _letter_codes()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
    codes = codes[(codes != 0) | np.append(True, codes[:-1] != 0)].astype(np.int32)
    return (codes[:-2] * CODES + codes[1:-1]) * CODES + codes[2:]


def _bound(trigrams: np.ndarray) -> np.ndarray:
    plain, once, twice = _letter_vectors()
    return twice[trigrams // CODES**2] * once[trigrams // CODES % CODES] * plain[trigrams % CODES]


def profiles(texts: list[str | None]) -> np.ndarray:
    """One profile per text; all zero for a text without letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    start = 0
    while start < len(texts):
        end = size = 0
        grams = []
        for end in range(start, len(texts)):
            grams.append(_trigrams(texts[end] or ""))
            size += len(grams[-1])
            if size > BLOCK_CHARS:
                break
        known, at = np.unique(np.concatenate(grams), return_inverse=True)
        rows = np.repeat(np.arange(len(grams)), list(map(len, grams)))
        counts = np.bincount(rows * len(known) + at, minlength=len(grams) * len(known)).reshape(len(grams), -1)
        if len(known):
            out[start : end + 1] = counts.astype(np.float32) @ _bound(known).astype(np.float32)
        start = end + 1
    return out


def _summed(batches):
    """Per language the sum of the profiles of a partition's texts."""
    totals: dict[str, np.ndarray] = {}
    for batch in (part for whole in batches for part in slices(whole)):
        languages, texts = batch[0].to_pylist(), batch[1].to_pylist()
        for language in set(languages):
            known, n = np.unique(
                np.concatenate([_trigrams(x) for x, y in zip(texts, languages) if y == language]), return_counts=True
            )
            total = totals.setdefault(language, np.zeros(DIMENSIONS))
            for at in range(0, len(known), 8192):
                total += n[at : at + 8192] @ _bound(known[at : at + 8192]).astype(np.float64)
    for language, total in totals.items():
        yield pa.RecordBatch.from_pydict({"language": [language], "total": [total.tolist()]})


def language_prototypes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """A unit vector per language, from every text with a language. Texts are
    summed where they are; only one vector per language and partition
    moves."""
    small_batches(docs.sparkSession)
    known = docs.select(lang_col, text_col).where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sums = known.mapInArrow(_summed, "language string, total array<double>")
    rows = (
        sums.select("language", F.posexplode("total").alias("place", "value"))
        .groupBy("language", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("language")
        .agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("total"))
    )
    found = {r.language: np.array([x.value for x in r.total]) for r in rows.collect()}
    return {k: v / np.linalg.norm(v) for k, v in sorted(found.items()) if v.any()}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text"):
    """A column of ``docs``: a struct of ``lang``, the language with the
    closest prototype, and ``score``, the cosine with it (negative: 0).

    A null text, one without letters and any text without prototypes get
    ``und`` and score 0. Between equal cosines the first name wins.
    """
    names = [*prototypes, UNKNOWN]
    columns = np.array(list(prototypes.values()), np.float32).reshape(-1, DIMENSIONS).T

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = profiles(texts.to_pylist())
        size = np.linalg.norm(found, axis=1)
        cosines = np.hstack([found @ columns, np.zeros((len(found), 1), np.float32)]) / np.maximum(size, 1e-9)[:, None]
        best = np.where(size > 0, cosines[:, : max(1, len(names) - 1)].argmax(axis=1), len(names) - 1)
        score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(np.float64)
        return pa.StructArray.from_arrays([pa.array([names[i] for i in best], pa.string()), pa.array(score)], names=["lang", "score"])

    return predict(F.col(text_col))
