"""Document quality by a factorisation machine.

A text's features are its hashed words, statistics of its structure and any
numeric metadata. The machine weighs every feature and, through a short
vector for each, every pair of features. The sum over all pairs of products
equals half of (square of the sum - sum of the squares), so a score takes time
linear in the number of features.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.common import small_batches, utf8

#: Buckets of hashed words; the structure and metadata features follow them.
BUCKETS = 1 << 16
STRUCTURE = 8
METADATA = 8
FACTORS = 8
_LETTERS = bytes(c for c in range(256) if chr(c).isalpha() or c >= 128)
_DIGITS = b"0123456789"
_UPPER = bytes(range(65, 91))
_SPACE = b" \t\n\r\x0b\x0c"


def features(text: bytes, metadata: list[float | None]) -> tuple[np.ndarray, np.ndarray]:
    """The indices and values of a text's features. The words' values have
    unit length together; each other feature lies about between 0 and 1."""
    words = text.split()
    counts = Counter(words)
    lines = text.split(b"\n")
    size, n = max(len(text), 1), max(len(words), 1)
    letters = size - len(text.translate(None, _LETTERS))
    symbols = len(text.translate(None, _LETTERS + _DIGITS + _SPACE))
    structure = [
        1.0 if words else 0.0,
        (size - len(text.translate(None, _UPPER))) / max(letters, 1),
        min(1.0, 4 * symbols / size),
        len(counts) / n,
        max(0, max(counts.values(), default=0) - 1) / n,
        min(1.0, sum(map(len, words)) / n / 20),
        len(set(lines)) / len(lines),
        min(1.0, float(np.log1p(len(words))) / 12),
    ]
    extra = [0.0 if x is None or not np.isfinite(x) else min(1.0, float(np.log1p(abs(x))) / 16) for x in metadata]
    at = np.fromiter((crc32(w) % BUCKETS for w in counts), np.int32, len(counts))
    value = np.sqrt(np.fromiter(counts.values(), np.float32, len(counts)))
    value /= max(float(np.sqrt((value**2).sum())), 1.0)
    tail = np.arange(BUCKETS, BUCKETS + STRUCTURE + len(extra), dtype=np.int32)
    return np.concatenate([at, tail]), np.concatenate([value, np.array(structure + extra, np.float32)])


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, at: np.ndarray, value: np.ndarray) -> float:
        vectors = self.factors[at] * value[:, None]
        pairs = (vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum() / 2
        return float(self.bias + self.weights[at] @ value + pairs)

    @classmethod
    def fit(cls, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.02) -> FactorisationMachine:
        """Logistic loss, mini-batches in a fixed random order, and steps
        scaled by each parameter's past gradients (Adagrad)."""
        random, size = np.random.default_rng(11), BUCKETS + STRUCTURE + METADATA
        machine = cls(0.0, np.zeros(size, np.float32), random.normal(0, 0.05, (size, FACTORS)).astype(np.float32))
        past_w, past_v, past_b = np.full(size, 1e-3, np.float32), np.full((size, FACTORS), 1e-3, np.float32), 1e-3
        for _ in range(epochs):
            order = random.permutation(len(rows))
            for start in range(0, len(order), batch):
                chosen = order[start : start + batch]
                at = np.concatenate([rows[i][0] for i in chosen])
                value = np.concatenate([rows[i][1] for i in chosen])
                first = np.cumsum([0, *(len(rows[i][0]) for i in chosen[:-1])])
                row = np.repeat(np.arange(len(chosen)), [len(rows[i][0]) for i in chosen])
                vectors = machine.factors[at] * value[:, None]
                sums = np.add.reduceat(vectors, first)
                pairs = (sums**2 - np.add.reduceat(vectors**2, first)).sum(axis=1) / 2
                margin = machine.bias + np.add.reduceat(machine.weights[at] * value, first) + pairs
                error = ((1 / (1 + np.exp(-margin)) - labels[chosen]) / len(chosen)).astype(np.float32)
                places, where = np.unique(at, return_inverse=True)
                step_w, step_v = np.zeros(len(places), np.float32), np.zeros((len(places), FACTORS), np.float32)
                np.add.at(step_w, where, error[row] * value)
                np.add.at(step_v, where, (error[row] * value)[:, None] * (sums[row] - vectors))
                past_w[places] += step_w**2
                past_v[places] += step_v**2
                past_b += float(error.sum()) ** 2
                machine.weights[places] -= rate * step_w / np.sqrt(past_w[places])
                machine.factors[places] -= rate * step_v / np.sqrt(past_v[places])
                machine.bias -= rate * float(error.sum()) / past_b**0.5
        return machine


def _numbers(columns: tuple[str, ...]) -> F.Column:
    if len(columns) > METADATA:
        raise ValueError(f"at most {METADATA} metadata columns")
    return F.array(*[F.col(c).cast("double") for c in columns]).cast("array<double>")


def fit_quality(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", metadata: tuple[str, ...] = (), max_labels: int = 6000
) -> FactorisationMachine:
    """A machine fitted on ``labels`` (id, 0 or 1) of ``docs``.

    At most ``max_labels`` labelled rows are used, drawn by a hash of the id,
    so that they and their features fit on the driver. Null labels, labels
    without a document and repeated labels of an id beyond the first drop out.
    """
    small_batches(docs.sparkSession)
    drawn = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("labelled"))
        .agg(F.min(label_col).cast("float").alias("label"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(max_labels)
    )

    @F.arrow_udf("at array<int>, value array<float>")
    def extract(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        found = [features(x, y) for x, y in zip(utf8(texts), numbers.to_pylist())]
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], pa.list_(pa.int32())), pa.array([x for _, x in found], pa.list_(pa.float32()))],
            names=["at", "value"],
        )

    # The labels drawn are at most max_labels rows, so they can be broadcast.
    rows = docs.join(F.broadcast(drawn), F.col(id_col) == F.col("labelled")).select(
        "labelled", "label", extract(F.col(text_col), _numbers(metadata)).alias("f")
    )
    table = rows.select("labelled", "label", "f.at", "f.value").toArrow().sort_by("labelled")
    pairs = [(np.array(a.values), np.array(v.values)) for a, v in zip(table["at"], table["value"])]
    return FactorisationMachine.fit(pairs, np.array(table["label"], np.float32)) if pairs else FactorisationMachine(
        0.0, np.zeros(BUCKETS + STRUCTURE + METADATA, np.float32), np.zeros((BUCKETS + STRUCTURE + METADATA, FACTORS), np.float32)
    )


def quality_score(docs: DataFrame, machine: FactorisationMachine, text_col: str = "text", metadata: tuple[str, ...] = ()) -> F.Column:
    """A column of ``docs``: the probability of label 1, from 0 to 1. Null
    texts count as empty, and null metadata as 0."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def score(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        margins = [shared.value.margin(*features(x, y)) for x, y in zip(utf8(texts), numbers.to_pylist())]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(margins, np.float64), -500, 500))))

    return score(F.col(text_col), _numbers(metadata))
