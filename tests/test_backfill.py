"""The incident history made from past loads."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tablewatch.plans import jobs
from tablewatch.sources.tables import read_table


def _by_run(rows):
    out = {}
    for r in rows:
        out.setdefault(r.run_id, {})[r.incident_id] = r
    return out


def test_loads_are_checked_as_if_alone(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "taxi_trips")
    runs = sorted(r[0] for r in raw.select("_run_id").distinct().collect())
    kept, broken = runs[:4], runs[2]
    # One payment type made too large for its staged type, for this test.
    one = raw.where(F.col("_run_id") == broken).agg(F.min("trip_id")).first()[0]
    large = F.when((F.col("trip_id") == one) & (F.col("_run_id") == broken), F.lit(2**40)).otherwise(F.col("payment_type"))
    raw.where(F.col("_run_id").isin(kept)).withColumn("payment_type", large).write.parquet(str(tmp_path / "taxi_trips.parquet"))
    for name in ("column_tests", "expectations"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    folder = str(tmp_path)
    got = jobs.backfill_runs(spark, folder).collect()
    assert len({r.incident_id for r in got}) == len(got)
    found = _by_run(got)
    trips = read_table(spark, folder, "taxi_trips")
    ex, tests = read_table(spark, folder, "expectations"), jobs._tests(spark, folder)
    for run in kept:
        alone = trips.where(F.col("_run_id") == run)
        want = {(r.check_name, r.check_type, r.column_name, r.failure_rate) for r in jobs._failures_of(alone, ex, tests, run).collect()}
        assert {(r.check_name, r.check_type, r.column_name, r.failure_rate) for r in found.get(run, {}).values()} == want
        assert {r.created_at for r in found.get(run, {}).values()} <= {alone.agg(F.max("_loaded_at")).first()[0]}
    assert "build_models" in {r.check_name for r in found[broken].values()}


def test_a_history_of_no_loads_is_empty(spark, sf001, tmp_path):
    read_table(spark, sf001, "taxi_trips").limit(0).write.parquet(str(tmp_path / "taxi_trips.parquet"))
    for name in ("column_tests", "expectations"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    assert jobs.backfill_runs(spark, str(tmp_path)).isEmpty()
