"""Versioned tables: replace a table in full without deleting anything.

A table is a folder of versions ``v=<sortable time>_<id>``. Publishing
writes a new version next to the old ones; readers take the newest complete
version (one with Spark's ``_SUCCESS`` marker). A job that dies part-way
leaves an incomplete version that readers never see, and a rerun simply
publishes again, so a load replaces rather than appends.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def publish(df: DataFrame, root: str) -> str:
    """Write ``df`` as the newest version of the table at ``root``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = posixpath.join(root.rstrip("/"), f"v={stamp}_{uuid.uuid4().hex[:12]}")
    df.write.mode("error").parquet(path)
    return path


def current(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version, or None when there is none."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return None
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(name)
    if not names:
        return None
    return posixpath.join(root.rstrip("/"), max(names))


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    path = current(spark, root)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
