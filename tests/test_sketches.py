"""Daily percentiles from mergeable sketches."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablewatch.operators.metrics import load_sketches, p95_of_sketches
from tablewatch.operators.staging import stage_trips
from tablewatch.plans import jobs
from tablewatch.sources.tables import read_table


def _fits(value, values):
    shares = {v: sum(x <= v for x in values) / len(values) for v in set(values)}
    good = {v for v, share in shares.items() if 0.94 <= share <= 0.96}
    return value in good if good else value == min(v for v, share in shares.items() if share >= 0.95)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_percentiles_lie_near_their_rank(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    days = defaultdict(lambda: ([], []))
    for r in jobs.stage_trips(spark, folder).collect():
        for values, v in zip(days[r.pickup_datetime.date()], (r.fare_amount, r.trip_distance)):
            if v is not None:
                values.append(v)
    got = {r.trip_date: r for r in jobs.daily_p95_approx(spark, folder).collect()}
    assert got.keys() == days.keys()
    for day, (fares, distances) in days.items():
        assert _fits(got[day].p95_fare, fares) and _fits(got[day].p95_distance, distances)


def test_small_tied_and_large_days(spark):
    days = {1: [1.0] * 16 + [2.0], 2: [5.0] * 93 + [6.0] * 7, 3: [float(i) for i in range(30000)], 4: [3.0], 5: []}
    rows = [(dt.datetime(2024, 1, d), "run", v, None) for d, values in days.items() for v in values or [None]]
    schema = "pickup_datetime timestamp_ntz, _run_id string, fare_amount double, trip_distance double"
    got = {r.trip_date.day: r for r in p95_of_sketches(load_sketches(spark.createDataFrame(rows, schema))).collect()}
    assert {r.p95_distance for r in got.values()} == {None} and got[5].p95_fare is None
    assert all(_fits(got[d].p95_fare, values) for d, values in days.items() if values and d != 3)
    assert 0.94 * 30000 <= got[3].p95_fare + 1 <= 0.96 * 30000


def test_a_late_load_needs_only_its_own_rows(spark, sf001):
    staged = stage_trips(read_table(spark, sf001, "taxi_trips"), jobs.NOW)
    last = staged.agg(F.max("_run_id")).first()[0]
    earlier = load_sketches(staged.where(F.col("_run_id") != last))
    merged = p95_of_sketches(earlier.unionByName(load_sketches(staged.where(F.col("_run_id") == last))))
    assert sorted(merged.collect()) == sorted(jobs.daily_p95_approx(spark, sf001).collect())
