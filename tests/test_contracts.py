"""Column contracts, checked against a brute-force pandas evaluation."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewatch.operators import contracts as C
from tablewatch.operators.targets import Target, trip_targets

NOW = dt.datetime(2024, 1, 31, 6, 0, 0)


def _tests(spark, rows):
    return C.load_tests(
        spark.createDataFrame(
            rows,
            "test_id string, model_name string, column_name string, test_name string, "
            "accepted_values array<string>, quote boolean, expression string",
        )
    )


def _brute_failing(df: pd.DataFrame, t: C.ColumnTest):
    s = df[t.column_name]
    present = s.notna() & ~s.map(lambda v: isinstance(v, float) and math.isnan(v))
    notnull = s.map(lambda v: v is not None and not (isinstance(v, float) and pd.isna(v) and not math.isnan(v)))
    if t.test_name == "not_null":
        return int(s.map(lambda v: v is None or (v is pd.NaT)).sum())
    if t.test_name == "unique":
        vals = s[notnull]
        return int(len(vals) - vals.nunique(dropna=False))
    if t.test_name == "accepted_values":
        if t.quote is False:
            ok = {float(v) for v in t.accepted_values}
            return int(sum(1 for v in s if v is not None and float(v) not in ok))
        return int(sum(1 for v in s if v is not None and str(v) not in set(t.accepted_values)))
    if t.test_name == "positive_value":
        return int(sum(1 for v in s if v is not None and v <= 0))
    raise AssertionError(t.test_name)


def test_declared_tests_match_brute_force(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    targets = trip_targets(raw, NOW)
    tests = C.load_tests(spark.read.parquet(f"{sf001}/column_tests.parquet"))
    results = {r.test_id: r for r in C.run_tests(tests, targets).collect()}
    frames = {name: pd.DataFrame([r.asDict() for r in t.rows().collect()]) for name, t in targets.items()}
    for t in tests:
        r = results[t.test_id]
        if t.test_name not in C.KNOWN_TESTS or t.column_name not in frames[t.model_name].columns:
            assert r.status == "skipped" and r.failing_rows is None
            continue
        if t.test_name == "expression_is_true":
            continue
        expected = _brute_failing(frames[t.model_name], t)
        assert r.failing_rows == expected, t.test_id
        assert r.status == ("passed" if expected == 0 else "failed")
        n = len(frames[t.model_name])
        assert r.failure_rate == pytest.approx(round(expected / n, 6))


def test_expressions_null_passes(spark):
    df = spark.createDataFrame([(1, 5.0, 4.0), (2, 3.0, 4.0), (3, None, 4.0), (4, -1.0, None)], "k int, a double, b double")
    targets = {"m": Target("m", df, None, ["k"])}
    tests = _tests(spark, [
        ("e1", "m", "a", "expression_is_true", None, None, ">= b"),
        ("e2", "m", "a", "expression_is_true", None, None, "between 0 and 10"),
        ("e3", "m", "a", "expression_is_true", None, None, ">= no_such_column"),
    ])
    res = {r.test_id: r for r in C.run_tests(tests, targets).collect()}
    assert res["e1"].failing_rows == 1
    assert res["e2"].failing_rows == 1
    assert res["e3"].status == "skipped"


def test_accepted_values_numeric_and_text(spark):
    df = spark.createDataFrame(
        [(1, 1.0, "Y"), (2, 7.0, "y"), (3, None, None), (4, 2.0, "N "), (5, 7.0, "N")], "k int, v double, f string"
    )
    targets = {"m": Target("m", df, None, ["k"])}
    tests = _tests(spark, [
        ("a1", "m", "v", "accepted_values", ["1", "2"], False, None),
        ("a2", "m", "f", "accepted_values", ["Y", "N"], True, None),
    ])
    out = sorted(map(tuple, C.accepted_values_violations(tests, targets).collect()))
    assert out == [("a1", "7", 2), ("a2", "N ", 1), ("a2", "y", 1)]


def test_numeric_list_on_text_counts_non_numbers_as_unaccepted(spark):
    df = spark.createDataFrame([(1, "1"), (2, "2.0"), (3, "x"), (4, None)], "k int, v string")
    targets = {"m": Target("m", df, None, ["k"])}
    tests = _tests(spark, [("a", "m", "v", "accepted_values", ["1", "2"], False, None)])
    assert C.run_tests(tests, targets).collect()[0].failing_rows == 1
    assert [tuple(r) for r in C.accepted_values_violations(tests, targets).collect()] == [("a", "x", 1)]


def test_unique_lists_repeated_values(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None), (5, None)], "k int, v string")
    targets = {"m": Target("m", df, None, ["k"])}
    tests = _tests(spark, [("u", "m", "v", "unique", None, None, None)])
    assert [tuple(r) for r in C.unique_violations(tests, targets).collect()] == [("u", "a", 2)]
    assert C.run_tests(tests, targets).collect()[0].failing_rows == 1


def test_unknown_tests_and_columns_are_skipped(spark):
    df = spark.createDataFrame([(1, 1.0)], "k int, v double")
    targets = {"m": Target("m", df, None, ["k"])}
    tests = _tests(spark, [
        ("x1", "m", "v", "relationships", None, None, None),
        ("x2", "m", "missing", "not_null", None, None, None),
        ("x3", "other", "v", "not_null", None, None, None),
    ])
    assert {r.status for r in C.run_tests(tests, targets).collect()} == {"skipped"}


def test_contract_failures_one_per_failed_test(spark):
    results = spark.createDataFrame(
        [("t1", "m", "c", "not_null", "failed", 3, 0.3), ("t2", "m", "c", "unique", "passed", 0, 0.0),
         ("t3", "m", "c", "odd", "skipped", None, None)],
        C.RESULT_SCHEMA,
    )
    out = C.contract_failures(results, "run").collect()
    assert len(out) == 1 and out[0].observed_value == 3.0 and out[0].sample_bad_rows == []


def test_build_failure_rows(spark):
    rows = C.build_failure_rows(spark, ["daily_trip_mart"]).collect()
    assert rows[0].column_name == "unknown" and rows[0].failure_rate == 1.0 and rows[0].status == "failed"
