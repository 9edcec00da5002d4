"""Running counts over arriving files, with Structured Streaming.

Each micro-batch writes the counts so far into ``<sink>/epoch=<n>/<attempt>``.
A batch replayed after a failure first looks for a complete attempt in its own
epoch's folder and writes nothing if there is one, so every epoch counts
exactly once; an attempt that died part-way has no ``_SUCCESS`` marker and is
never read. A batch looks at no more than its own and the previous epoch, so
the thousandth costs what the first did. Progress and state live in the
checkpoint folder: a restarted query resumes from the last committed batch, so
no file is counted twice or skipped.

Watermarks are not needed: the keys are calendar dates and the aggregates
stay one row per (date[, label]), so state does not grow with the rows.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch import presets
from tablewatch.sources.incidents import parse_log_lines
from tablewatch.sources.versions import _fs


def _epoch_path(sink: str, epoch_id: int) -> str:
    return posixpath.join(sink, f"epoch={epoch_id:012d}")


def complete_attempt(spark: SparkSession, sink: str, epoch_id: int) -> str | None:
    """The first complete attempt at an epoch, if there is one."""
    folder = _epoch_path(sink, epoch_id)
    fs, p, jvm = _fs(spark, folder)
    if not fs.exists(p):
        return None
    names = sorted(status.getPath().getName() for status in fs.listStatus(p))
    done = (n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(posixpath.join(folder, n, "_SUCCESS"))))
    return next((posixpath.join(folder, n) for n in done), None)


def write_epoch_once(batch: DataFrame, sink: str, epoch_id: int) -> None:
    """Write one micro-batch's output unless a complete attempt exists."""
    if complete_attempt(batch.sparkSession, sink, epoch_id) is None:
        batch.write.mode("error").parquet(posixpath.join(_epoch_path(sink, epoch_id), uuid.uuid4().hex))


def _epoch_writer(sink: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch_once(batch, sink, epoch_id)

    return write


def latest_epoch(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The newest complete epoch written by a counting stream."""
    fs, p, _ = _fs(spark, sink)
    names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    for epoch in sorted((int(n.removeprefix("epoch=")) for n in names if n.startswith("epoch=")), reverse=True):
        if path := complete_attempt(spark, sink, epoch):
            return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


RAW_COUNTS_SCHEMA = "trip_date date, raw_total bigint, null_fare_count bigint, null_distance_count bigint"


#: Bytes of files that a micro-batch takes, one file at least.
BATCH_BYTES = 1 << 30


def _arriving_files(spark: SparkSession, schema: str, source: str, glob: str | None, files_per_batch: int | None) -> DataFrame:
    """The rows of arriving Parquet files. A micro-batch has a fixed cost, so it
    takes files by their size, and many small files don't make many batches;
    ``files_per_batch`` limits their number instead."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def _trigger(writer, every: str | None):
    """Run until the files present are processed, or keep running with a
    micro-batch every ``every`` (for example '60 seconds')."""
    return writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)


def raw_counts_query(
    spark: SparkSession,
    source_dir: str,
    sink: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
):
    """Start the raw-counts stream over trip files arriving in ``source_dir``
    (a folder or a path glob such as ``landing/load*``; ``glob`` filters
    file names) and run it until every file present has been processed."""
    trips = _arriving_files(spark, presets.RAW_TRIP_SCHEMA, source_dir, glob, files_per_batch)
    counts = trips.groupBy(F.to_date(presets.RAW_PICKUP_COLUMN).alias("trip_date")).agg(
        F.count(F.lit(1)).alias("raw_total"),
        F.count_if(F.col(presets.RAW_FARE_COLUMN).isNull()).alias("null_fare_count"),
        F.count_if(F.col(presets.RAW_DISTANCE_COLUMN).isNull()).alias("null_distance_count"),
    )
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(_epoch_writer(sink))
    return _trigger(writer, every).start()


def raw_counts_stream(spark: SparkSession, source_dir: str, sink: str, checkpoint: str, glob: str = "*.parquet") -> DataFrame:
    """Process every arrived trip file and return the running counts."""
    q = raw_counts_query(spark, source_dir, sink, checkpoint, glob)
    q.awaitTermination()
    return latest_epoch(spark, sink, RAW_COUNTS_SCHEMA)


FEED_SCHEMA = "incident_date date, severity string, incident_count bigint"
LOG_TABLE_SCHEMA = "line_id bigint, log_file string, line string"


def incident_feed_query(
    spark: SparkSession,
    log_dir: str,
    sink: str,
    quarantine: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
):
    """Start the incident-feed stream over log-line files (line_id, log_file,
    line) arriving in ``log_dir``. Malformed lines are appended to
    ``quarantine`` with their line ids; blank lines are dropped; accepted
    incidents are counted per (created date, severity)."""
    parsed = parse_log_lines(_arriving_files(spark, LOG_TABLE_SCHEMA, log_dir, glob, files_per_batch))

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            bad = batch.filter(F.col("kind") == "malformed").select("line_id", "log_file", "line")
            write_epoch_once(bad, quarantine, epoch_id)
            good = batch.filter(
                (F.col("kind") == "incident") & F.col("created_at").isNotNull() & F.col("severity").isNotNull()
            )
            partial = good.groupBy(F.to_date("created_at").alias("incident_date"), "severity").agg(
                F.count(F.lit(1)).alias("incident_count")
            )
            if epoch_id:
                before = complete_attempt(batch.sparkSession, sink, epoch_id - 1)
                if before is None:
                    raise FileNotFoundError(f"no counts of epoch {epoch_id - 1} in {sink}")
                partial = _summed(partial.unionByName(batch.sparkSession.read.schema(FEED_SCHEMA).parquet(before)))
            write_epoch_once(partial, sink, epoch_id)
        finally:
            batch.unpersist()

    writer = parsed.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, every).start()


def incident_feed(spark: SparkSession, log_dir: str, sink: str, quarantine: str, checkpoint: str, glob: str = "*.parquet") -> DataFrame:
    """Process every arrived log file and return the counts so far."""
    q = incident_feed_query(spark, log_dir, sink, quarantine, checkpoint, glob)
    q.awaitTermination()
    return latest_epoch(spark, sink, FEED_SCHEMA)


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("incident_date", "severity").agg(F.sum("incident_count").cast("bigint").alias("incident_count"))
