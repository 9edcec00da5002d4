"""Drift between loads, suggested suites and checks that share offending rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tablewatch import presets
from tablewatch.operators import expectations as E
from tablewatch.operators.distributions import load_drift, suggest_suite
from tablewatch.operators.ordering import running_totals
from tablewatch.plans import jobs
from tablewatch.sources.tables import read_table


def test_running_totals_across_ranges(spark):
    rows = [(k, v, v % 7 + 1) for k in ("a", "b") for v in range(400)] + [("c", 1, 5)]
    got = running_totals(spark.createDataFrame(rows, "k string, v int, n int"), ["k"], "v", ["n"]).collect()
    assert len(got) == len(rows)
    for r in got:
        group = [n for k, v, n in rows if k == r.k and v <= r.v]
        assert r.n_so_far == sum(group) and r.n_total == sum(n for k, _, n in rows if k == r.k)


def test_drift_of_small_loads(spark):
    rows = [(1, 1.0, None), (1, 1.0, 2.0), (1, 3.0, 2.0), (2, 1.0, float("nan")), (2, 2.0, None), (9, 7.0, 2.0), (None, 9.0, 9.0)]
    rows = [(d and dt.datetime(2024, 1, d, 5), x, y) for d, x, y in rows]
    table = spark.createDataFrame(rows, "_loaded_at timestamp_ntz, x double, y double")
    got = {(r.load_date.day, r.column_name): tuple(r)[2:] for r in load_drift(table, ["x", "y"]).collect()}
    assert got.pop((2, "x")) == pytest.approx((2, 3, 1 / 3))
    assert got == {(1, "x"): (3, 0, None), (1, "y"): (2, 0, None), (2, "y"): (0, 2, None), (9, "x"): (1, 2, 1.0), (9, "y"): (1, 0, None)}
    assert load_drift(table.limit(0), ["x", "y"]).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drift_matches_comparing_all_values(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    raw = read_table(spark, folder, "taxi_trips")
    columns = [c for c, kind in raw.dtypes if kind == "double"]
    loads = defaultdict(list)
    dates = set()
    for r in raw.select("_loaded_at", *columns).collect():
        if r._loaded_at is not None:
            dates.add(r._loaded_at.date())
            for c in columns:
                if r[c] is not None and r[c] == r[c]:
                    loads[r._loaded_at.date(), c].append(r[c])
    got = {(r.load_date, r.column_name): r for r in jobs.load_drift(spark, folder).collect()}
    assert got.keys() == {(d, c) for d in dates for c in columns}
    for (day, c), r in got.items():
        now = loads[day, c]
        before = [v for back in range(1, 8) for v in loads[day - dt.timedelta(days=back), c]]
        assert (r.current_count, r.baseline_count) == (len(now), len(before))
        if now and before:
            a, b = Counter(now), Counter(before)
            below_a = below_b = 0
            most = 0.0
            for v in sorted(a | b):
                below_a, below_b = below_a + a[v], below_b + b[v]
                most = max(most, abs(below_a / len(now) - below_b / len(before)))
            assert r.drift == pytest.approx(most, abs=1e-12)
        else:
            assert r.drift is None


def test_suggested_ranges_and_tolerances(spark):
    rows = [(i, float(i), None if i % 4 == 0 else "x") for i in range(1, 2001)] + [(0, None, None)]
    table = spark.createDataFrame(rows, "id int, v double, s string")
    got = [tuple(r)[2:] for r in suggest_suite(table, "t", "first", ["id"]).orderBy("position").collect()]
    assert got == [
        (1, E.NOT_NULL, "id", None, None, 1.0), (2, E.NOT_NULL, "v", None, None, 0.999),
        (3, E.BETWEEN, "v", 2.0, 1998.0, 0.998), (4, E.NOT_NULL, "s", None, None, 0.749),
    ]
    assert suggest_suite(table.limit(0), "t", "first", []).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_suggested_suite_passes_and_is_tight(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    suite = jobs.suggest_suite(spark, folder).cache()
    targets = jobs._targets(spark, folder)
    assert {r.status for r in E.run_suite(suite, targets, "suggested").collect()} == {"passed"}
    stricter = suite.where("mostly < 1").withColumn("mostly", F.round(F.col("mostly") + 0.001, 3))
    assert {r.status for r in E.run_suite(stricter, targets, "suggested").collect()} <= {"failed"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_overlap_matches_comparing_row_sets(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    failed = {(r.suite_name, r.position) for r in jobs.all_suites(spark, folder).collect() if r.status == "failed"}
    tests = {r.test_id for r in jobs.run_contracts(spark, folder).collect() if r.status == "failed"}
    targets = jobs._targets(spark, folder)
    rows = targets[presets.CAST_MODEL].base.withColumn("staged", F.coalesce(targets[presets.STAGED_MODEL].condition, F.lit(False))).collect()
    offending = {}
    for s in E.load_specs(read_table(spark, folder, "expectations")):
        if (s.suite_name, s.position) in failed and s.table_name != presets.MART_MODEL and s.expectation_type in E.ROW_CHECKS:
            low = -float("inf") if s.min_value is None else s.min_value
            high = float("inf") if s.max_value is None else s.max_value
            ok = lambda v: v is not None and v == v and (s.expectation_type == E.NOT_NULL or low <= v <= high)
            offending[f"expectation:{s.suite_name}#{s.position}"] = {
                i for i, r in enumerate(rows) if (r.staged or s.table_name == presets.CAST_MODEL) and not ok(r[s.column_name])
            }
    for t in read_table(spark, folder, "column_tests").collect():
        if t.test_id in tests and t.model_name == presets.STAGED_MODEL and t.test_name in ("not_null", "accepted_values", "positive_value"):
            values = {float(v) if t.quote is False else v for v in t.accepted_values or [] if v is not None}
            bad = {
                "not_null": lambda v: v is None,
                "accepted_values": lambda v: v is not None and v not in values,
                "positive_value": lambda v: v is not None and v <= 0,
            }[t.test_name]
            offending[f"contract:{t.test_id}"] = {i for i, r in enumerate(rows) if r.staged and bad(r[t.column_name])}
    want = {
        (a, b): (len(offending[a]), len(offending[b]), len(both), len(both) / len(offending[a] | offending[b]))
        for a, b in combinations(sorted(offending), 2)
        if (both := offending[a] & offending[b])
    }
    got = {tuple(r[:2]): tuple(r[2:]) for r in jobs.failure_overlap(spark, folder).collect()}
    assert want and {k: v for k, v in got.items() if set(k) <= offending.keys()} == want
