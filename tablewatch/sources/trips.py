"""Trip sources: counting, loading and resolving the raw trip table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewatch import presets
from tablewatch.functions import wall_clock
from tablewatch.sources import versions


def read_declared(spark: SparkSession, path: str, schema: str = presets.RAW_TRIP_SCHEMA) -> DataFrame:
    """Read a trip source with its declared schema, never inferred."""
    return spark.read.schema(schema).parquet(path)


def source_row_count(spark: SparkSession, path: str) -> DataFrame:
    """One row: the number of source rows, or 0 when the source is missing or
    unreadable. Counting reads only Parquet footers' row counts where the
    format allows, and never caps the count."""
    try:
        df = spark.read.parquet(path)
        n = df.count()
    except Exception:
        n = 0
    return spark.createDataFrame([(int(n),)], "source_rows bigint")


def stamp_load(df: DataFrame, run_id: str, loaded_at: dt.datetime) -> DataFrame:
    """Replace the load stamps on every row; other columns are unchanged."""
    # nullif keeps the stamps nullable, so stamped and unstamped tables share a schema.
    return df.withColumns(
        {
            "_run_id": F.nullif(F.lit(run_id), F.lit(None).cast("string")),
            "_loaded_at": F.nullif(wall_clock(loaded_at), F.lit(None).cast("timestamp_ntz")),
        }
    )


def ingest_trips(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    run_id: str,
    loaded_at: dt.datetime,
) -> DataFrame:
    """Load a trip batch: read with the declared schema, stamp run id and
    load time, replace the raw table at ``target_path``, and report source
    and loaded counts.

    The source rows are counted by an observation on the write itself, so the
    source is scanned once; the loaded count is read back from the written
    table. The raw table is versioned (see :mod:`tablewatch.sources.versions`):
    each load publishes a complete new version and readers see the newest,
    so a rerun, or a rerun after a stop part-way, leaves exactly one copy of
    the rows visible and never appends.
    """
    observed = Observation("ingest")
    source = read_declared(spark, source_path).observe(observed, F.count(F.lit(1)).alias("rows"))
    written = versions.publish(stamp_load(source, run_id, loaded_at), target_path)
    source_rows = int(observed.get["rows"])
    loaded_rows = spark.read.parquet(written).count()
    return spark.createDataFrame(
        [(run_id, loaded_at, source_rows, int(loaded_rows))],
        "run_id string, loaded_at timestamp_ntz, source_rows bigint, loaded_rows bigint",
    )


def as_declared(df: DataFrame, schema: str = presets.RAW_TRIP_SCHEMA) -> DataFrame:
    """The rows under the declared names and types. Names match whatever their
    case, an absent column is null and an unknown one is ignored."""
    delivered = {c.lower(): c for c in df.columns}
    declared = (field.split() for field in schema.split(", "))
    return df.select(*[
        (F.col(f"`{delivered[name.lower()]}`") if name.lower() in delivered else F.lit(None)).cast(kind).alias(name)
        for name, kind in declared
    ])


def ingest_files(spark: SparkSession, paths: list[str], target_path: str) -> DataFrame:
    """Load deliveries (Parquet files or folders) of differing forms into one raw
    table, which replaces the one at ``target_path``, and return its rows. Each
    row keeps the run id and load time that it was delivered with.

    Each delivery's form is read from its footer; deliveries of one form then
    share a scan, so the plan grows with the forms and not with the files.
    """
    forms: dict[tuple, list[str]] = {}
    for path in paths:
        form = tuple((f.name, f.dataType.simpleString()) for f in spark.read.parquet(path).schema)
        forms.setdefault(form, []).append(path)
    rows = spark.createDataFrame([], presets.RAW_TRIP_SCHEMA)
    for alike in forms.values():
        rows = rows.unionByName(as_declared(spark.read.parquet(*alike)))
    return spark.read.parquet(versions.publish(rows, target_path))


def resolve_source(raw: DataFrame, target: str, now: dt.datetime) -> DataFrame:
    """The raw rows for a target: ``prod`` reads the loaded table unchanged;
    ``dev`` reads the file directly and stamps ``_run_id = 'dev-direct'`` and
    ``_loaded_at = now``. Both give the same columns and types."""
    columns = [c.split()[0] for c in presets.RAW_TRIP_SCHEMA.split(", ")]
    types = dict(c.split() for c in presets.RAW_TRIP_SCHEMA.split(", "))
    if target == "prod":
        out = raw
    elif target == "dev":
        out = stamp_load(raw, "dev-direct", now)
    else:
        raise ValueError(f"unknown target: {target}")
    return out.select(*[F.col(c).cast(types[c]).alias(c) for c in columns])
