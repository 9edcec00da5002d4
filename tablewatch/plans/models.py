"""Publishing the warehouse models, and keeping the daily mart current.

``materialize_models`` publishes staging as a named view and rebuilds the
mart as a table that the mart reads from that view by name. The mart is a
versioned table (see :mod:`tablewatch.sources.versions`), so a rebuild
replaces it in full and a failed rebuild leaves the previous version
visible.

``merge_daily_mart`` is the incremental form: for one load it recomputes only
the pickup dates that the load touches, from every row loaded up to and
including it, and upserts those dates into the stored mart.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch import presets
from tablewatch.functions import wall_clock
from tablewatch.operators.metrics import daily_mart, daily_mart_from_staged
from tablewatch.operators.staging import stage_trips
from tablewatch.sources import versions

MART_SCHEMA = (
    "trip_date date, total_trips bigint, avg_fare double, p95_fare double, avg_distance double, "
    "p95_distance double, avg_passengers double, total_revenue double, avg_total_amount double, "
    "tip_rate double, null_fare_pct double, null_distance_pct double, updated_at timestamp_ntz"
)


def publish_staging(raw: DataFrame, now: dt.datetime, view: str = presets.STAGED_MODEL) -> DataFrame:
    """Publish the staged trips as a named temporary view."""
    staged = stage_trips(raw, now)
    staged.createOrReplaceTempView(view)
    return staged


def materialize_models(spark: SparkSession, raw: DataFrame, now: dt.datetime, warehouse: str) -> DataFrame:
    """Publish ``stg_trips`` (view) and rebuild ``daily_trip_mart`` (table,
    read from the view by name). Reports each model with the rows visible
    under its name afterwards; the mart is also registered as a view."""
    publish_staging(raw, now)
    mart = daily_mart_from_staged(spark.table(presets.STAGED_MODEL), raw, now)
    root = posixpath.join(warehouse, presets.MART_MODEL)
    path = versions.publish(mart, root)
    spark.read.parquet(path).createOrReplaceTempView(presets.MART_MODEL)
    staged_rows = spark.table(presets.STAGED_MODEL).count()
    mart_rows = spark.table(presets.MART_MODEL).count()
    return spark.createDataFrame(
        [(presets.STAGED_MODEL, "view", int(staged_rows)), (presets.MART_MODEL, "table", int(mart_rows))],
        "model_name string, materialized string, row_count bigint",
    )


def merge_daily_mart(
    spark: SparkSession,
    trips: DataFrame,
    mart_root: str,
    run_id: str,
    now: dt.datetime,
) -> DataFrame:
    """Upsert the dates that load ``run_id`` touches into the stored mart.

    The rows loaded up to and including the run are filtered to the touched
    pickup dates (calendar dates, so few) in the scan, before any shuffle, so the work is proportional to those
    dates. Untouched dates keep their stored rows. The new mart is published
    as a new version; rerunning the same load recomputes the same values.
    """
    pickup = F.col(presets.RAW_PICKUP_COLUMN)
    load = trips.filter(F.col("_run_id") == run_id)
    found = load.agg(F.max("_loaded_at").alias("at"), F.collect_set(F.to_date(pickup)).alias("days")).first()
    days = sorted(found["days"])
    if days:
        # The range reaches the scan; the list then keeps the exact dates.
        scoped = trips.filter(
            (F.col("_loaded_at") <= wall_clock(found["at"]))
            & (pickup >= F.lit(days[0])) & (pickup < F.lit(days[-1] + dt.timedelta(days=1)))
            & F.to_date(pickup).isin(days)
        )
    else:
        scoped = trips.limit(0)
    fresh = daily_mart(scoped, now)
    stored = versions.read_current(spark, mart_root, MART_SCHEMA)
    if stored is None:
        stored = spark.createDataFrame([], MART_SCHEMA)
    kept = stored.filter(~F.col("trip_date").isin(days)) if days else stored
    merged = kept.unionByName(fresh.select(*kept.columns))
    path = versions.publish(merged, mart_root)
    return spark.read.parquet(path)
