"""Model publishing, the incremental mart, the daily job, and plan shapes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablewatch import presets
from tablewatch.operators import expectations as E
from tablewatch.operators import metrics as M
from tablewatch.operators.targets import trip_targets
from tablewatch.plans import jobs
from tablewatch.plans import models as MODELS
from tablewatch.plans import quality_run as QR
from tablewatch.sources import incidents as INC
from tablewatch.sources import versions

NOW = dt.datetime(2024, 1, 31, 6, 0, 0)


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="tablewatch-test-")


def _rows(df, drop=("updated_at",)):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


def test_merging_loads_in_order_equals_a_full_rebuild(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    runs = raw.groupBy("_run_id").agg(F.max("_loaded_at").alias("at")).orderBy("at").collect()
    root = os.path.join(_fresh(), "mart")
    # Start from the state after all but the last four loads, then merge those four in order.
    cut = runs[-4]["at"]
    versions.publish(M.daily_mart(raw.filter(F.col("_loaded_at") < F.lit(cut)), NOW), root)
    for run in runs[-4:]:
        merged = MODELS.merge_daily_mart(spark, raw, root, run["_run_id"], NOW)
    assert _rows(merged) == _rows(M.daily_mart(raw, NOW))
    again = MODELS.merge_daily_mart(spark, raw, root, runs[-1]["_run_id"], NOW + dt.timedelta(hours=1))
    assert _rows(again) == _rows(merged)


def test_merge_from_empty_touches_only_the_loads_dates(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    first = raw.groupBy("_run_id").agg(F.min("_loaded_at").alias("at")).orderBy("at").first()["_run_id"]
    merged = MODELS.merge_daily_mart(spark, raw, os.path.join(_fresh(), "mart"), first, NOW)
    touched = {r[0] for r in raw.filter(F.col("_run_id") == first).select(F.to_date(presets.RAW_PICKUP_COLUMN)).distinct().collect()}
    assert {r.trip_date for r in merged.collect()} <= touched


def test_materialize_models_reports_visible_rows(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    warehouse = _fresh()
    first = sorted(map(tuple, MODELS.materialize_models(spark, raw, NOW, warehouse).collect()))
    second = sorted(map(tuple, MODELS.materialize_models(spark, raw, NOW, warehouse).collect()))
    assert first == second
    assert dict((r[0], r[2]) for r in first)["daily_trip_mart"] == M.daily_mart(raw, NOW).count()


def test_quality_run_stores_each_incident_once(spark, sf001):
    work = _fresh()
    store = os.path.join(work, "store")
    spark.read.parquet(f"{sf001}/incidents.parquet").write.parquet(store)
    before = INC.read_store(spark, store).count()
    args = dict(
        spark=spark,
        source_path=f"{sf001}/taxi_trips.parquet",
        expectations_table=spark.read.parquet(f"{sf001}/expectations.parquet"),
        column_tests=spark.read.parquet(f"{sf001}/column_tests.parquet"),
        models=spark.read.parquet(f"{sf001}/model_definitions.parquet"),
        store_path=store,
        log_path=os.path.join(work, "log"),
        outbox_path=os.path.join(work, "outbox"),
        run_id="run-test",
        now=NOW,
        as_of=NOW.date(),
    )
    first = QR.quality_run(work=os.path.join(work, "stages1"), **args)
    added = first.added.count()
    assert added > 0 and all(s.ok for s in first.sinks)
    assert INC.read_store(spark, store).count() == before + added
    assert spark.read.text(os.path.join(work, "log")).count() == added
    assert spark.read.parquet(os.path.join(work, "outbox")).count() == added
    second = QR.quality_run(work=os.path.join(work, "stages2"), **args)
    assert second.added.count() == 0
    assert INC.read_store(spark, store).count() == before + added


def test_quality_run_reports_a_stage_that_cannot_run(spark, sf001):
    work = _fresh()
    broken_tests = spark.createDataFrame([("x",)], "nothing string")
    report = QR.quality_run(
        spark,
        f"{sf001}/taxi_trips.parquet",
        spark.read.parquet(f"{sf001}/expectations.parquet"),
        broken_tests,
        spark.read.parquet(f"{sf001}/model_definitions.parquet"),
        os.path.join(work, "store"),
        os.path.join(work, "log"),
        os.path.join(work, "outbox"),
        os.path.join(work, "stages"),
        "run-broken",
        NOW,
        NOW.date(),
    )
    added = report.added.collect()
    assert "run_contracts" in report.stage_errors
    assert any(r.check_name == "run_contracts" and r.column_name == "unknown" and r.failure_rate == 1.0 for r in added)
    assert any(r.check_type == "expectation" for r in added)


def _plan(df) -> str:
    """The executed plan; with adaptive execution, only its final form."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_a_suite_scans_its_table_once(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    targets = trip_targets(raw, NOW)
    specs = [s for s in E.load_specs(spark.read.parquet(f"{sf001}/expectations.parquet"))
             if s.table_name in (presets.CAST_MODEL, presets.STAGED_MODEL) and s.expectation_type != E.UNIQUE_PROPORTION]
    df = E.run_checks(specs, targets)
    df.collect()
    assert _plan(df).count("FileScan parquet") == 1


def test_no_python_in_staging_mart_or_checks(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    targets = trip_targets(raw, NOW)
    for df in (M.daily_mart(raw, NOW), E.all_suites(spark.read.parquet(f"{sf001}/expectations.parquet"), targets)):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_filters_reach_the_parquet_scan(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    plan = M.daily_metrics(jobs.S.stage_trips(raw, NOW))._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in plan or "IsNotNull(tpep_pickup_datetime)" in plan
    assert "ReadSchema" in plan and "congestion_surcharge" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_approximate_distinct_on_odd_rows(spark, odd):
    raw = spark.read.parquet(f"{odd}/taxi_trips.parquet")
    cast = trip_targets(raw, NOW)[presets.CAST_MODEL]
    approx = {r.column_name: r.approx_distinct for r in E.approx_unique_proportions(cast).collect()}
    for column in cast.base.columns:
        exact = cast.base.filter(~jobs.E.is_missing(cast.base, column)).select(column).distinct().count()
        assert abs(approx[column] - exact) <= 0.05 * exact, column


def test_check_families_together_equal_each_alone(spark, odd):
    raw = spark.read.parquet(f"{odd}/taxi_trips.parquet")
    targets = trip_targets(raw, NOW)
    from tablewatch.operators import contracts as C

    tests = C.load_tests(spark.read.parquet(f"{odd}/column_tests.parquet"))
    specs = E.load_specs(spark.read.parquet(f"{odd}/expectations.parquet"))
    together_c, together_e = QR.run_check_families(tests, specs, targets)
    assert sorted(map(tuple, together_c.collect()), key=repr) == sorted(map(tuple, C.run_tests(tests, targets).collect()), key=repr)
    assert sorted(map(tuple, together_e.collect()), key=repr) == sorted(map(tuple, E.run_checks(specs, targets).collect()), key=repr)


def test_results_do_not_depend_on_the_session_time_zone(spark, odd):
    names = ["daily_mart", "cast_and_rename", "load_incidents_json", "failure_trend_7d", "filter_incidents", "incident_kpis"]

    def run():
        return {n: sorted(map(tuple, getattr(jobs, n)(spark, odd).collect()), key=repr) for n in names}

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for n in names:
        assert repr(other[n]) == repr(utc[n]), n


def test_both_check_families_share_one_scan(spark, sf001):
    from tablewatch.operators import contracts as C
    from tablewatch.operators.targets import shared_summary

    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    targets = trip_targets(raw, NOW)
    tests = C.load_tests(spark.read.parquet(f"{sf001}/column_tests.parquet"))
    specs = [s for s in E.load_specs(spark.read.parquet(f"{sf001}/expectations.parquet"))
             if s.table_name in (presets.CAST_MODEL, presets.STAGED_MODEL)]
    contract_sets, _ = C.compile_tests([t for t in tests if t.model_name == presets.STAGED_MODEL], targets)
    suite_sets, _ = E.compile_by_base(specs, targets)
    combined = [c for c in contract_sets + suite_sets if c.structs]
    assert len({id(c.base) for c in combined}) == 1
    seen = {}
    for c in combined:
        for agg in c.aggs:
            seen.setdefault(str(agg), agg)
    plan = combined[0].base.agg(*seen.values())
    plan.collect()
    assert _plan(plan).count("FileScan parquet") == 1
    assert shared_summary(combined).count() == 1


def test_a_missing_source_becomes_an_incident(spark, sf001):
    work = _fresh()
    table = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    report = QR.quality_run(
        spark, os.path.join(work, "no_such_source"), table("expectations"), table("column_tests"), table("model_definitions"),
        *(os.path.join(work, x) for x in ("store", "log", "outbox", "stages")), "run-missing", NOW, NOW.date(),
    )
    assert not report.succeeded and "ingest_trips" in report.stage_errors
    assert any(r.check_name == "ingest_trips" and r.failure_rate == 1.0 for r in report.added.collect())
