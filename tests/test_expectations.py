"""Expectation semantics on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tablewatch.operators import expectations as E
from tablewatch.operators.targets import Target


def _target(spark, rows, schema, key=("k",)):
    df = spark.createDataFrame(rows, schema)
    return {"t": Target("t", df, None, list(key))}


def _spec(position, kind, column=None, lo=None, hi=None, mostly=None, suite="s"):
    return E.Expectation(suite, "t", position, kind, column, lo, hi, mostly)


def _run(specs, targets):
    return {r.position: r for r in E.run_checks(specs, targets).collect()}


def test_not_null_tolerance_is_inclusive(spark):
    rows = [(i, None if i == 0 else float(i)) for i in range(100)]
    targets = _target(spark, rows, "k int, v double")
    r = _run([_spec(1, E.NOT_NULL, "v", mostly=0.99)], targets)[1]
    assert r.status == "passed" and r.failure_rate == 0.01


def test_ten_percent_fails_at_ninety_percent(spark):
    rows = [(i, None if i < 10 else float(i)) for i in range(100)]
    targets = _target(spark, rows, "k int, v double")
    r = _run([_spec(1, E.NOT_NULL, "v", mostly=0.9)], targets)[1]
    # 1.0 - 0.9 is slightly below 0.1 in doubles, so exactly 10% fails.
    assert r.status == "failed" and r.failure_rate == 0.1


def test_between_counts_missing_and_out_of_range(spark):
    values = [0.0, 500.0, 500.01, -1.0, None, float("nan")]
    targets = _target(spark, list(enumerate(values)), "k int, v double")
    r = _run([_spec(1, E.BETWEEN, "v", 0.0, 500.0)], targets)[1]
    assert r.failure_rate == 0.666667 and r.observed_value == 0.666667 and not r.success


def test_between_with_one_bound(spark):
    targets = _target(spark, [(1, -1.0), (2, 5.0), (3, 1e9)], "k int, v double")
    r = _run([_spec(1, E.BETWEEN, "v", lo=0.0)], targets)[1]
    assert r.failure_rate == round(1 / 3, 6)


def test_unique_proportion(spark):
    targets = _target(spark, [(1, 1), (2, 1), (3, 2), (4, None)], "k int, v int")
    r = _run([_spec(1, E.UNIQUE_PROPORTION, "v", lo=0.6)], targets)[1]
    assert (r.observed_value, r.success, r.failure_rate) == (0.5, False, 0.5)


def test_unique_proportion_above_max_rate_is_one(spark):
    targets = _target(spark, [(1, 1), (2, 2)], "k int, v int")
    r = _run([_spec(1, E.UNIQUE_PROPORTION, "v", lo=0.0, hi=0.5)], targets)[1]
    assert (r.success, r.failure_rate) == (False, 1.0)


def test_row_count_bounds_and_max_honoured(spark):
    targets = _target(spark, [(i, i) for i in range(5)], "k int, v int")
    res = _run(
        [_spec(1, E.ROW_COUNT, lo=3.0), _spec(2, E.ROW_COUNT, lo=1.0, hi=4.0), _spec(3, E.ROW_COUNT)], targets
    )
    assert (res[1].success, res[1].observed_value, res[1].column_name) == (True, 5.0, "table")
    assert (res[2].success, res[2].failure_rate) == (False, 1.0)
    assert res[3].success


def test_empty_table(spark):
    targets = _target(spark, [], "k int, v double")
    res = _run(
        [_spec(1, E.NOT_NULL, "v"), _spec(2, E.BETWEEN, "v", 0.0, 1.0), _spec(3, E.UNIQUE_PROPORTION, "v")], targets
    )
    assert res[1].status == "failed" and res[1].failure_rate is None and res[1].observed_value is None
    assert res[2].status == "failed" and res[2].failure_rate is None
    assert res[3].observed_value == 0.0


def test_unknown_type_and_column_are_skipped(spark):
    targets = _target(spark, [(1, 1.0)], "k int, v double")
    res = _run([_spec(1, "expect_something_else", "v"), _spec(2, E.NOT_NULL, "nope")], targets)
    assert res[1].status == "skipped" and res[1].success is None and "unknown" in res[1].skip_reason
    assert res[2].status == "skipped" and "nope" in res[2].skip_reason


def test_fused_suite_equals_checks_run_singly(spark):
    rows = [(i, None if i % 7 == 0 else float(i % 13), i % 5) for i in range(200)]
    targets = _target(spark, rows, "k int, v double, w int")
    specs = [
        _spec(1, E.NOT_NULL, "v", mostly=0.9),
        _spec(2, E.BETWEEN, "v", 1.0, 10.0, 0.5),
        _spec(3, E.UNIQUE_PROPORTION, "w", 0.01),
        _spec(4, E.ROW_COUNT, lo=100.0),
    ]
    fused = {r.position: r.asDict() for r in E.run_checks(specs, targets).collect()}
    for s in specs:
        alone = E.run_checks([s], targets).collect()[0].asDict()
        assert alone == fused[s.position]


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(i, None if i % 3 == 0 else float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, v double")
    specs = [_spec(1, E.NOT_NULL, "v"), _spec(2, E.UNIQUE_PROPORTION, "v")]
    a = E.run_checks(specs, {"t": Target("t", df.coalesce(1), None, ["k"])}).collect()
    b = E.run_checks(specs, {"t": Target("t", df.repartition(7), None, ["k"])}).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_samples_are_first_ten_in_key_order(spark):
    rows = [(i, None) for i in range(25, 0, -2)] + [(100 + i, 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, "k int, v double")
    targets = {"t": Target("t", df, None, ["k"])}
    samples = E.offending_samples([_spec(1, E.NOT_NULL, "v")], targets).collect()
    ranked = sorted((r.sample_rank, r.k) for r in samples)
    assert [k for _, k in ranked] == [1, 3, 5, 7, 9, 11, 13, 15, 17, 19]


def test_suite_failures_carry_json_samples(spark):
    rows = [(1, None, "a"), (2, 5.0, "b"), (3, None, "c")]
    df = spark.createDataFrame(rows, "k int, v double, s string")
    ex = spark.createDataFrame(
        [("s", "t", 1, E.NOT_NULL, "v", None, None, None)],
        "suite_name string, table_name string, position int, expectation_type string, column_name string, "
        "min_value double, max_value double, mostly double",
    )
    out = E.suite_failures(ex, {"t": Target("t", df, None, ["k"])}, "run-1").collect()
    assert len(out) == 1
    assert out[0].sample_bad_rows == ['{"k":1,"v":null,"s":"a"}', '{"k":3,"v":null,"s":"c"}']
    assert out[0].check_type == "expectation" and out[0].run_id == "run-1"


def test_suite_summary_counts_skipped_apart(spark):
    results = spark.createDataFrame(
        [("s", 1, "passed"), ("s", 2, "failed"), ("s", 3, "skipped"), ("only_skipped", 1, "skipped")],
        "suite_name string, position int, status string",
    )
    ex = spark.createDataFrame([("s", "t"), ("only_skipped", "t")], "suite_name string, table_name string")
    rows = {r.suite_name: r for r in E.suite_summary(results, ex, "r").collect()}
    assert (rows["s"].total_expectations, rows["s"].skipped, rows["s"].success) == (2, 1, False)
    assert rows["only_skipped"].success and rows["only_skipped"].total_expectations == 0


def test_single_check_operators(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, float("nan")), (4, 2000.0)], "k int, v double")
    t = Target("t", df, None, ["k"])
    nn = {r.column_name: r for r in E.expect_not_null(t, 1.0).collect()}
    assert nn["v"].missing_count == 2 and nn["k"].success
    b = E.expect_between(t, "v", 0.0, 1000.0, 0.5).collect()[0]
    assert (b.bad_count, b.failure_rate, b.success) == (3, 0.75, False)
    rc = E.expect_row_count(t, 1.0, 3.0).collect()[0]
    assert (rc.row_count, rc.success, rc.failure_rate) == (4, False, 1.0)
    up = E.expect_unique_proportion(t, "v", 0.1, None).collect()[0]
    assert (up.distinct_count, up.observed_value) == (2, 0.5)


def test_approximate_distinct_within_five_percent(spark):
    df = spark.range(20000).select((F.col("id") % 12345).alias("a"), F.col("id").cast("double").alias("b"))
    out = {r.column_name: r.approx_distinct for r in E.approx_unique_proportions(Target("t", df, None, [])).collect()}
    assert abs(out["a"] - 12345) / 12345 <= 0.05
    assert abs(out["b"] - 20000) / 20000 <= 0.05


def test_sketches_of_two_loads_merge_without_a_rescan(spark):
    loads = [spark.range(a, b).select(F.col("id"), (F.col("id") % 7).cast("double").alias("day")) for a, b in ((0, 20_000), (15_000, 40_000))]
    sketches = [E.distinct_sketches(Target("t", load, None, [])) for load in loads]
    found = {r.column_name: r for r in E.sketched_proportions(E.merged_sketches(sketches[0].union(sketches[1]))).collect()}
    assert abs(found["id"].approx_distinct / 40_000 - 1) < 0.05 and found["day"].approx_distinct == 7
    assert found["id"].row_count == 45_000
