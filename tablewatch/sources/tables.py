"""Reading input tables and choosing where jobs write.

Tables are Parquet datasets named ``<folder>/<name>.parquet``. Jobs that
write (loads, marts, incident stores, stream state) write under the shared
folder that the cluster names in ``spark.checkpoint.dir``; each run takes a
fresh sub-folder so concurrent or repeated runs never clobber each other.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one Parquet table; the schema comes from the files."""
    return spark.read.parquet(table_path(folder, name))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    A local session that names none gets a folder under its warehouse. On a
    cluster that folder could lie on one machine's disk, so there the
    setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved in the shared checkpoint folder, with
    its lineage cut; meant for small intermediate results read several
    times. Survives the loss of any executor, unlike a local checkpoint."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return posixpath.join(shared_root(spark), "tablewatch", job, uuid.uuid4().hex)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder and read
    back: its lineage is cut, later plans know its size, and it survives the
    loss of any executor."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
