"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


#: Rows of an Arrow batch that are worked on at once, to save memory.
SLICE_ROWS = 500


def slices(batch: pa.Array | pa.RecordBatch) -> Iterator[pa.Array | pa.RecordBatch]:
    """``batch`` in parts of SLICE_ROWS rows."""
    for start in range(0, len(batch), SLICE_ROWS):
        yield batch.slice(start, SLICE_ROWS)


def small_batches(spark: SparkSession) -> None:
    """Lowers the session's Arrow batches to SLICE_ROWS rows. The default of
    10,000 long texts is held several times over, by Spark and by Python."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= SLICE_ROWS:
        spark.conf.set(setting, SLICE_ROWS)


def fresh(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text; a null counts as empty."""
    return [x or b"" for x in texts.cast(pa.binary()).to_pylist()]
