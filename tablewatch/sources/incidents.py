"""The incident store (Parquet) and the incident log (JSON lines).

Both are append-only. The store is a folder of Parquet files; an append
writes new files for the incident ids not already stored (an anti-join
against the store's id column), so repeating a run adds nothing. The log is
a folder of JSON-lines files, one new file set per append, never rewritten.
"""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.functions import is_json_object, iso_utc_text, round_to, utc_from_iso
from tablewatch.operators.ordering import with_position

INCIDENT_SCHEMA = (
    "incident_id string, run_id string, check_name string, check_type string, column_name string, "
    "failure_rate double, root_cause string, confidence string, suggested_fix string, severity string, "
    "needs_human_review boolean, created_at timestamp_ntz"
)
INCIDENT_COLUMNS = [c.split()[0] for c in INCIDENT_SCHEMA.split(", ")]
JSON_FIELDS = [
    "incident_id",
    "run_id",
    "check_name",
    "check_type",
    "column_name",
    "failure_rate",
    "failure_rate_pct",
    "root_cause",
    "confidence",
    "suggested_fix",
    "severity",
    "needs_human_review",
    "created_at",
]




@dataclass
class SinkOutcome:
    sink: str
    path: str
    ok: bool
    rows: int | None
    error: str | None = None


def with_rate_pct(incidents: DataFrame) -> DataFrame:
    """Add ``failure_rate_pct = round_to(rate * 100, 2)``; null and NaN stay."""
    return incidents.withColumn("failure_rate_pct", round_to(F.col("failure_rate") * F.lit(100.0), 2))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored incidents with the declared schema. A missing store is an
    empty table; any other fault is raised, as an append that took a damaged
    store for an empty one would store everything again."""
    try:
        return spark.read.schema(INCIDENT_SCHEMA).parquet(path).select(*INCIDENT_COLUMNS)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], INCIDENT_SCHEMA)


def readable_store(spark: SparkSession, path: str) -> DataFrame:
    """The store as reports read it: a damaged one is empty, like a missing
    one. Counting reads the footer of every file, and so finds the damage."""
    try:
        rows = read_store(spark, path)
        rows.count()
        return rows
    except Exception:  # damage shows as many kinds of error
        return spark.createDataFrame([], INCIDENT_SCHEMA)


def incident_rows(incidents: DataFrame) -> DataFrame:
    """Stored incidents with the rate as a percentage (the report input)."""
    return with_rate_pct(incidents.select(*INCIDENT_COLUMNS))


def load_incidents(incidents: DataFrame) -> DataFrame:
    """Every stored incident for reporting, with the rate as a percentage and
    its place newest first (ties by incident id)."""
    df = incident_rows(incidents)
    return with_position(
        df, [F.col("created_at").desc_nulls_last(), F.col("incident_id").asc_nulls_last()]
    )


def load_incidents_path(spark: SparkSession, path: str) -> DataFrame:
    return load_incidents(read_store(spark, path))


LOG_SCHEMA = (
    "incident_id string, run_id string, check_name string, check_type string, column_name string, "
    "failure_rate double, failure_rate_pct double, root_cause string, confidence string, "
    "suggested_fix string, severity string, needs_human_review boolean, created_at string"
)


def parse_log_lines(lines: DataFrame, line_column: str = "line") -> DataFrame:
    """Classify log lines: ``kind`` is 'blank', 'malformed' or 'incident', and
    incident lines carry their typed fields.

    A line is an incident when it is exactly one JSON object (the bare NaN the
    writer emits counts as a number). Fields map by name; absent ones are
    null, extras ignored, a field of the wrong type null. ``created_at`` with
    an offset becomes UTC wall-clock time; without one it is taken as UTC.
    """
    line = F.col(line_column)
    blank = F.coalesce(F.trim(F.regexp_replace(line, r"[\s]", "")) == "", F.lit(True))
    kind = F.when(blank, F.lit("blank")).when(is_json_object(line, allow_nan=True), F.lit("incident")).otherwise(
        F.lit("malformed")
    )
    parsed = F.from_json(line, LOG_SCHEMA, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"})
    # Text fields also take other values as their JSON text; only text counts.
    kinds = F.from_json(line, "map<string,variant>", {"allowNonNumericNumbers": "true"})
    text = [c.split()[0] for c in LOG_SCHEMA.split(", ") if c.endswith(" string")]

    def field(name: str) -> Column:
        value = F.col(f"_j.{name}")
        if name not in text:
            return value
        return F.when(F.col("_k").isNull() | (F.schema_of_variant(F.col("_k")[name]) == "STRING"), value)

    return lines.select("*", kind.alias("kind"), parsed.alias("_j"), kinds.alias("_k")).select(
        *lines.columns,
        "kind",
        *[field(f).alias(f) for f in JSON_FIELDS if f != "created_at"],
        utc_from_iso(field("created_at")).alias("created_at"),
    )


def load_incidents_json(log: DataFrame, quarantine_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed incidents from the log's lines, and the malformed lines set
    aside with their ``line_id``. Blank lines are skipped; a bad line never
    empties the load. With ``quarantine_path`` the malformed lines are also
    written there."""
    parsed = parse_log_lines(log)
    good = parsed.filter(F.col("kind") == "incident").select(
        "line_id", *[c for c in INCIDENT_COLUMNS], "failure_rate_pct"
    )
    bad = parsed.filter(F.col("kind") == "malformed").select("line_id", *[c for c in log.columns if c != "line_id"])
    if quarantine_path is not None:
        bad.write.mode("error").parquet(quarantine_path)
    return good, bad


def append_incidents(spark: SparkSession, batch: DataFrame, store_path: str) -> tuple[DataFrame, SinkOutcome]:
    """Append the batch's incidents whose id is not stored yet, once per id.

    Returns the rows added (read back from the files this append wrote) and
    the sink's outcome. A failing write is reported, not raised.
    """
    candidates = batch.select(*INCIDENT_COLUMNS).dropDuplicates(["incident_id"])
    part = f"append-{uuid.uuid4().hex}"
    staging = posixpath.join(store_path.rstrip("/") + "_appends", part)
    try:
        known = read_store(spark, store_path).select("incident_id")
        fresh = candidates.join(known, "incident_id", "left_anti")
        fresh.write.mode("error").parquet(staging)
        written = spark.read.schema(INCIDENT_SCHEMA).parquet(staging)
        written.write.mode("append").parquet(store_path)
        added = spark.read.schema(INCIDENT_SCHEMA).parquet(staging)
        return added, SinkOutcome("incident_store", store_path, True, added.count())
    except Exception as err:
        return spark.createDataFrame([], INCIDENT_SCHEMA), SinkOutcome(
            "incident_store", store_path, False, None, f"{type(err).__name__}: {err}"
        )


def incident_json_lines(incidents: DataFrame) -> DataFrame:
    """One JSON object per incident: the stored fields plus the percentage,
    ``created_at`` as ISO-8601 UTC text with microseconds, nulls kept."""
    df = with_rate_pct(incidents.select(*INCIDENT_COLUMNS))
    fields = [F.col(f) if f != "created_at" else iso_utc_text(F.col("created_at")).alias("created_at") for f in JSON_FIELDS]
    return df.select(
        "incident_id",
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("line"),
    )


def append_incidents_json(spark: SparkSession, added: DataFrame, log_path: str) -> tuple[DataFrame, SinkOutcome]:
    """Write the added incidents as new JSON-lines files in the log folder."""
    lines = incident_json_lines(added)
    try:
        lines.select("line").write.mode("append").text(log_path)
        return lines, SinkOutcome("incident_log", log_path, True, added.count())
    except Exception as err:
        return lines, SinkOutcome("incident_log", log_path, False, None, f"{type(err).__name__}: {err}")


def read_log_folder(spark: SparkSession, log_path: str) -> DataFrame:
    """The log folder's lines as (line_id, log_file, line)."""
    text = spark.read.text(log_path).select(
        F.input_file_name().alias("log_file"), F.col("value").alias("line")
    )
    return text.withColumn("line_id", F.monotonically_increasing_id())
