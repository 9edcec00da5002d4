"""The daily run's report: a clean run, and one fault at a time. The trips are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tablewatch import presets
from tablewatch.operators import contracts as C
from tablewatch.operators import expectations as E
from tablewatch.operators.incidents import union_failures
from tablewatch.operators.targets import trip_targets
from tablewatch.plans import quality_run as QR
from tablewatch.sources import incidents as INC

NOW = dt.datetime(2024, 1, 31, 6)
SPECS = (
    "suite_name string, table_name string, position int, expectation_type string, column_name string, "
    "min_value double, max_value double, mostly double, notes string"
)
TESTS = (
    "test_id string, model_name string, column_name string, test_name string, accepted_values array<string>, quote boolean, expression string"
)


def _trip(i, loaded=30, fare=9.5, payment=1):
    start = dt.datetime(2024, 1, loaded - 1, 8, i % 60)
    end = start + dt.timedelta(minutes=12)
    return (i, 1, start, end, 1.0, 2.5, 1.0, "N", 7, 8, payment, fare, 0.0, 0.5, 1.0, 0.0, 0.3, fare + 1.8, 0.0, 0.0, f"run-{loaded}", dt.datetime(2024, 1, loaded, 6))


def _trips(spark, rows):
    return spark.createDataFrame(rows, presets.RAW_TRIP_SCHEMA)


def _specs(spark, *rows):
    return spark.createDataFrame([(*r, None) for r in rows], SPECS)


@pytest.fixture(scope="module")
def inputs(spark):
    work = tempfile.mkdtemp(prefix="tablewatch-test-")
    source = os.path.join(work, "trips")
    _trips(spark, [_trip(i) for i in range(40)]).write.parquet(source)
    specs = _specs(spark, ("s", presets.STAGED_MODEL, 1, E.NOT_NULL, "fare_amount", None, None, 1.0), ("s", presets.STAGED_MODEL, 2, "unheard_of", "x", None, None, None))
    tests = spark.createDataFrame([("t", presets.MART_MODEL, "trip_date", C.UNIQUE, None, None, None)], TESTS)
    models = spark.createDataFrame([("m", "marts", "table", "select fare_amount", NOW)], "model_name string, layer string, materialized string, definition string, updated_at timestamp_ntz")
    return source, specs, tests, models


def _run(spark, inputs, **changed):
    work = tempfile.mkdtemp(prefix="tablewatch-test-")
    paths = {name: os.path.join(work, name) for name in ("store_path", "log_path", "outbox_path", "work")}
    source, specs, tests, models = inputs
    args = dict(source_path=source, expectations_table=specs, column_tests=tests, models=models, run_id="run", now=NOW, as_of=NOW.date(), **paths)
    report = QR.quality_run(spark, **(args | changed))
    return report, {r.stage: r for r in report.stages(spark).collect()}


def test_a_clean_run_is_ok_in_every_stage(spark, inputs):
    report, stages = _run(spark, inputs)
    assert [(s, stages[s].position, stages[s]["items"]) for s in QR.STAGES] == [
        ("ingest", 1, 40), ("models", 2, 2), ("contracts", 3, 1), ("suites", 4, 1), ("incident_store", 5, 0), ("incident_log", 6, 0), ("alerts", 7, 0)
    ]
    assert {(r.status, r.failures, r.error, r.run_status) for r in stages.values()} == {("ok", 0, None, "ok")}
    assert report.succeeded


def test_a_missing_source_is_an_incident_and_the_rest_runs(spark, inputs):
    report, stages = _run(spark, inputs, source_path="/nowhere/trips")
    assert (stages["ingest"]["items"], stages["ingest"].failures) == (0, 1) and "/nowhere/trips" in stages["ingest"].error
    assert stages["models"]["items"] == 2 and stages["contracts"]["items"] == 1
    assert "ingest_trips" in {r.check_name for r in report.added.collect()}
    assert {stages[s]["items"] for s in QR.STAGES[4:]} == {report.added.count()}
    assert {r.run_status for r in stages.values()} == {"failed"} and not report.succeeded


def test_a_blocked_write_is_reported_and_stops_no_other(spark, inputs):
    blocked = tempfile.NamedTemporaryFile(delete=False).name
    failing = _specs(spark, ("s", presets.STAGED_MODEL, 1, E.BETWEEN, "fare_amount", 100.0, None, 1.0))
    report, stages = _run(spark, inputs, expectations_table=failing, outbox_path=os.path.join(blocked, "outbox"))
    assert (stages["alerts"]["items"], stages["alerts"].failures) == (0, 1) and stages["alerts"].error
    assert stages["incident_store"]["items"] == stages["incident_log"]["items"] == report.added.count() == 1


def test_a_damaged_store_reads_as_empty_but_is_not_appended_to(spark, inputs):
    store = tempfile.mkdtemp(prefix="tablewatch-test-")
    with open(os.path.join(store, "part-0.parquet"), "wb") as file:
        file.write(b"not parquet at all")
    assert INC.load_incidents(INC.readable_store(spark, store)).count() == 0
    failing = _specs(spark, ("s", presets.STAGED_MODEL, 1, E.BETWEEN, "fare_amount", 100.0, None, 1.0))
    _, stages = _run(spark, inputs, expectations_table=failing, store_path=store)
    assert stages["incident_store"].status == "failed" and stages["suites"].failures == 1


def test_a_value_that_cannot_be_cast_stops_only_its_own_checks(spark):
    targets = trip_targets(_trips(spark, [_trip(1), _trip(2, payment=2**40), _trip(3, fare=-1.0)]), NOW)
    specs = E.load_specs(_specs(
        spark,
        ("s", presets.CAST_MODEL, 1, E.BETWEEN, "fare_amount", 0.0, None, 1.0),
        ("s", presets.CAST_MODEL, 2, E.NOT_NULL, "payment_type", None, None, 1.0),
    ))
    tests = [C.ColumnTest("t", presets.CAST_MODEL, "fare_amount", C.POSITIVE, None, None, None)]
    contracts, suites, _ = QR.run_all_checks(tests, specs, targets)
    assert {r.position: r.status for r in suites.collect()} == {1: "failed", 2: "skipped"}
    table = _specs(spark, *[(s.suite_name, s.table_name, s.position, s.expectation_type, s.column_name, s.min_value, None, 1.0) for s in specs])
    both = union_failures(C.contract_failures(contracts, "run"), E.suite_failures(table, targets, "run", results=suites))
    assert sorted(r.check_name for r in both.collect()) == [E.BETWEEN, C.POSITIVE]


def test_suites_whose_names_look_alike_stay_apart(spark):
    targets = trip_targets(_trips(spark, [_trip(1), _trip(2, fare=50.0)]), NOW)
    rows = [(name, presets.CAST_MODEL, 1, E.BETWEEN, "fare_amount", None, top, 1.0) for name, top in (("a-b", 10.0), ("a_b", 60.0))]
    found = {r.suite_name: r.failure_rate for r in E.all_suites(_specs(spark, *rows), targets).collect()}
    assert found == {"a-b": 0.5, "a_b": 0.0}

