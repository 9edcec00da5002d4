"""Caller-defined checks, and column tests over values that can't be cast."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablewatch.operators.contracts import load_tests
from tablewatch.operators.custom_checks import run_custom_checks
from tablewatch.operators.expectations import load_specs
from tablewatch.operators.targets import Target
from tablewatch.plans import jobs
from tablewatch.plans.quality_run import run_all_checks
from tablewatch.sources.tables import read_table

SPECS = (
    "suite_name string, table_name string, position int, expectation_type string, column_name string, "
    "min_value double, max_value double, mostly double"
)
TESTS = (
    "test_id string, model_name string, column_name string, test_name string, "
    "accepted_values array<string>, quote boolean, expression string"
)


def test_own_kinds_of_both_families(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (-4, "a")], "n int, s string")
    targets = {"t": Target("t", rows), "positive": Target("positive", rows, F.col("n") > 0)}
    specs = spark.createDataFrame(
        [("s", "t", 1, "is_a", "s", None, None, 0.5), ("s", "positive", 2, "is_a", "s", None, None, 0.5),
         ("s", "t", 3, "is_a", None, None, None, None), ("s", "t", 4, "other", "s", None, None, None)], SPECS)
    tests = spark.createDataFrame(
        [("x", "t", "n", "not_negative", None, None, None), ("y", "positive", "n", "not_negative", None, None, None),
         ("z", "t", "gone", "not_negative", None, None, None)], TESTS)
    found = run_custom_checks(
        specs, tests, targets, {"is_a": lambda c: c.isNull() | (c != "a")}, {"not_negative": lambda c: c < 0}
    )
    assert {r.check_id: tuple(r)[3:] for r in found.collect()} == {
        "s#1": (4, 2, 0.5, True), "s#2": (3, 2, 2 / 3, False), "s#3": (None,) * 4,
        "x": (4, 1, 0.25, False), "y": (3, 0, 0.0, True), "z": (None,) * 4,
    }


def test_registered_kinds_run_on_the_odd_tables(spark, odd):
    kinds = read_table(spark, odd, "column_tests").where("test_name = 'relationships'").count()
    found = jobs.custom_checks(spark, odd).collect()
    assert sum(r.family == "contract" for r in found) == kinds


def test_an_uncastable_value_stops_only_the_tests_that_read_it(spark, sf001, tmp_path):
    # One payment type made too large for its staged type, for this test.
    trips = read_table(spark, sf001, "taxi_trips")
    one = trips.agg(F.min("trip_id")).first()[0]
    large = F.when(F.col("trip_id") == one, F.lit(2**40)).otherwise(F.col("payment_type"))
    trips.withColumn("payment_type", large).write.parquet(str(tmp_path / "taxi_trips.parquet"))
    os.symlink(os.path.join(sf001, "column_tests.parquet"), tmp_path / "column_tests.parquet")
    want = {r.test_id: r for r in jobs.run_contracts(spark, sf001).collect()}
    got = {r.test_id: r for r in jobs.run_contracts(spark, str(tmp_path)).collect()}
    reads_it = {k for k, r in want.items() if r.column_name == "payment_type" and r.status != "skipped"}
    assert reads_it and all(got[k].status == "skipped" for k in reads_it)
    assert all(got[k] == want[k] for k in want.keys() - reads_it)
    (failure,) = [r for k, r in got.items() if k not in want]
    assert (failure.model_name, failure.column_name, failure.failure_rate) == ("stg_trips", "unknown", 1.0)


def test_own_kinds_run_within_the_suites_and_column_tests(spark, sf001):
    expectations, column_tests = read_table(spark, sf001, "expectations"), read_table(spark, sf001, "column_tests")
    targets = jobs._targets(spark, sf001)
    specs, tests = load_specs(expectations, kinds=jobs.OWN_EXPECTATIONS), load_tests(column_tests, jobs.OWN_TESTS)
    results, suites, _ = run_all_checks(tests, specs, targets)
    got = {("contract", r.test_id): (r.status, r.failure_rate) for r in results.collect()}
    got |= {("expectation", f"{r.suite_name}#{r.position}"): (r.status, r.failure_rate) for r in suites.collect()}
    alone = [r for r in jobs.custom_checks(spark, sf001).collect() if r.success is not None]
    assert alone
    for r in alone:
        status, rate = got[r.family, r.check_id]
        assert status == ("passed" if r.success else "failed") and rate == pytest.approx(r.failure_rate, abs=1e-6)
    plain, plain_suites, _ = run_all_checks(load_tests(column_tests), load_specs(expectations), targets)
    own = {(r.family, r.check_id) for r in alone}
    for r in plain.collect():
        assert ("contract", r.test_id) in own or got["contract", r.test_id] == (r.status, r.failure_rate)
    for r in plain_suites.collect():
        key = ("expectation", f"{r.suite_name}#{r.position}")
        assert key in own or got[key] == (r.status, r.failure_rate)


def test_built_in_kinds_cannot_be_redefined(spark, sf001):
    with pytest.raises(ValueError, match="not_null"):
        load_tests(read_table(spark, sf001, "column_tests"), {"not_null": lambda c: c.isNull()})
