"""Staging casts and filters, and the daily metrics."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewatch import presets
from tablewatch.operators import metrics as M
from tablewatch.operators import staging as S

NOW = dt.datetime(2024, 1, 31, 6, 0, 0)
T0 = dt.datetime(2024, 1, 10, 8, 0, 0)


def _raw(spark, rows):
    """Raw trips from (trip_id, pickup, dropoff, passengers, distance, fare, tip, total)."""
    full = [
        (tid, 1, p, d, pc, dist, 1.0, "N", 132, 10, 1, fare, 0.5, 0.5, tip, 0.0, 1.0, total, 2.5, 0.0, "r1", T0)
        for tid, p, d, pc, dist, fare, tip, total in rows
    ]
    return spark.createDataFrame(full, presets.RAW_TRIP_SCHEMA)


def test_casts_round_half_to_even_and_rename(spark):
    raw = _raw(spark, [(1, T0, T0 + dt.timedelta(minutes=5), 2.5, 1.0, 10.0, 0.0, 12.0),
                       (2, T0, T0 + dt.timedelta(minutes=5), 3.5, 1.0, 10.0, 0.0, 12.0)])
    out = {r.trip_id: r for r in S.cast_and_rename(raw, NOW).collect()}
    assert out[1].passenger_count == 2 and out[2].passenger_count == 4
    assert out[1].vendor_id == 1 and out[1].dq_loaded_at == NOW
    assert S.cast_and_rename(raw, NOW).columns[:3] == ["trip_id", "vendor_id", "pickup_location_id"]


def test_uncastable_value_fails_the_job(spark):
    raw = _raw(spark, [(1, T0, T0, float("nan"), 1.0, 10.0, 0.0, 12.0)])
    with pytest.raises(Exception):
        S.cast_and_rename(raw, NOW).collect()


def test_staging_filters(spark):
    later = T0 + dt.timedelta(minutes=3)
    raw = _raw(spark, [
        (1, T0, later, 1.0, 1.0, 0.0, 0.0, 1.0),             # zero fare
        (2, T0, T0, 1.0, 1.0, 5.0, 0.0, 1.0),                # dropoff equals pickup
        (3, T0, later, 1.0, 1.0, float("nan"), 0.0, 1.0),    # NaN fare counts as positive
        (4, T0, later, None, 1.0, 5.0, 0.0, 1.0),            # no passenger count
        (5, T0, later, 1.0, float("nan"), 5.0, 0.0, 1.0),    # NaN distance is present
        (6, None, later, 1.0, 1.0, 5.0, 0.0, 1.0),           # no pickup
        (7, T0, later, 1.0, 1.0, 5.0, 0.0, 1.0),
        (7, T0, later, 1.0, 1.0, 5.0, 0.0, 1.0),             # an exact repeat stays
    ])
    kept = sorted(r.trip_id for r in S.stage_trips(raw, NOW).collect())
    assert kept == [3, 5, 7, 7]


def test_p95_interpolates(spark):
    rows = [(i, T0, T0 + dt.timedelta(minutes=1), 1.0, v, v, 0.0, v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0])]
    out = M.daily_p95(S.stage_trips(_raw(spark, rows), NOW)).collect()[0]
    assert out.p95_fare == pytest.approx(8.95) and out.p95_distance == pytest.approx(8.95)


def test_p95_of_one_value(spark):
    rows = [(1, T0, T0 + dt.timedelta(minutes=1), 1.0, 4.0, 7.5, 0.0, 9.0)]
    out = M.daily_p95(S.stage_trips(_raw(spark, rows), NOW)).collect()[0]
    assert out.p95_fare == 7.5


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 4), float(rng.randint(0, 60)) / 4) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g int, v double")
    for q in (0.0, 0.5, 0.95, 1.0):
        got = {r.g: r.p for r in M.exact_percentiles(df, {"g": F.col("g")}, {"p": "v"}, q).collect()}
        for g in range(5):
            vals = np.array([v for gg, v in rows if gg == g])
            assert got[g] == pytest.approx(float(np.quantile(vals, q)), rel=1e-12, abs=1e-12)


def test_tip_rate_counts_null_as_no_tip(spark):
    later = T0 + dt.timedelta(minutes=1)
    rows = [(1, T0, later, 1.0, 1.0, 5.0, 2.0, 8.0), (2, T0, later, 1.0, 1.0, 5.0, 0.0, 8.0), (3, T0, later, 1.0, 1.0, 5.0, None, 8.0)]
    out = M.daily_tip_rate(S.stage_trips(_raw(spark, rows), NOW)).collect()[0]
    assert out.tip_rate == pytest.approx(1 / 3)
    mart = M.daily_mart(_raw(spark, rows), NOW).collect()[0]
    assert mart.tip_rate == 0.3333


def test_mart_skips_days_without_clean_trips_but_null_counts_keep_them(spark):
    later = T0 + dt.timedelta(minutes=1)
    other = T0 + dt.timedelta(days=1)
    rows = [(1, T0, later, 1.0, 1.0, 5.0, 0.0, 8.0), (2, other, other + dt.timedelta(minutes=1), 1.0, 1.0, None, 0.0, 8.0)]
    raw = _raw(spark, rows)
    mart_dates = [r.trip_date for r in M.daily_mart(raw, NOW).collect()]
    assert mart_dates == [T0.date()]
    counts = {r.trip_date: r for r in M.daily_null_counts(raw).collect()}
    assert counts[other.date()].null_fare_count == 1


def test_mart_forms_agree(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    fused = M.daily_mart(raw, NOW).collect()
    staged = M.daily_mart_from_staged(S.stage_trips(raw, NOW), raw, NOW).collect()
    assert fused == staged


def test_rounding_is_half_away_from_zero(spark):
    from tablewatch.functions import round_to

    df = spark.createDataFrame([(2.5,), (-2.5,), (0.125,), (1.005,)], "x double")
    got = [r.y for r in df.select(round_to(F.col("x"), 0).alias("y")).collect()]
    assert got[:2] == [3.0, -3.0]
    got2 = [r.y for r in df.select(round_to(F.col("x"), 2).alias("y")).collect()]
    assert got2[2] == 0.13 and got2[3] == 1.0


def test_inject_faults_is_repeatable(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    cast = S.cast_and_rename(raw, NOW)
    a = S.inject_faults(cast).collect()
    b = S.inject_faults(cast).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    assert len(a) == cast.count() + 1
    extra = [r for r in a if r.trip_id == -1]
    assert len(extra) == 1 and extra[0].vendor_id == 3
    nulled = [r for r in a if r.trip_id != -1 and r.fare_amount is None]
    expected = sum(1 for r in cast.collect() if r.fare_amount is None or S.md5_bucket_text("drill", "fare", r.trip_id) < 0.15)
    assert len(nulled) == expected


def test_shortest_text_reads_back_without_exponent(spark):
    from tablewatch.functions import shortest_double_text

    values = [15.0, 3.03, 0.0001, 1.5e-05, 12345678.5, 1e7, -2.5e-7, 0.0, 123456789012.25]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(shortest_double_text(F.col("x")).alias("t")).collect()]
    assert got[:2] == ["15.0", "3.03"]
    for value, text in zip(values, got):
        assert float(text) == value and "E" not in text and "." in text
