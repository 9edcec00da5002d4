"""Trips set aside by staging: every raw row is there or staged, never both."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tablewatch import presets
from tablewatch.operators import staging as S
from tablewatch.plans import jobs

NOW = dt.datetime(2024, 1, 31, 6)


def test_rejected_and_staged_trips_make_up_the_table(spark, odd):
    raw = spark.read.parquet(f"{odd}/taxi_trips.parquet")
    rejected = jobs.rejected_trips(spark, odd)
    assert rejected.columns == [*raw.columns, "reasons"]
    staged = spark.table(presets.STAGED_MODEL)
    key = lambda df: sorted((r.trip_id, r._loaded_at) for r in df.select("trip_id", "_loaded_at").collect())
    assert sorted(key(rejected) + key(staged)) == key(raw)
    if rejected.where(F.array_contains("reasons", "not_castable")).isEmpty():
        assert key(staged) == key(S.stage_trips(raw, NOW))


def test_all_reasons_are_given_in_order(spark):
    # Made-up trips, each a change to a sound one.
    start = dt.datetime(2024, 1, 2, 8)
    sound = dict(
        tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=5), passenger_count=1.0, trip_distance=1.0,
        fare_amount=5.0, RatecodeID=1.0, payment_type=1,
    )
    cases = [
        ({}, []),
        ({"fare_amount": math.nan, "trip_distance": math.nan}, []),
        ({"passenger_count": 2147483647.4}, []),
        ({"passenger_count": 2147483647.6}, ["not_castable"]),
        ({"RatecodeID": math.nan}, ["not_castable"]),
        ({"payment_type": 2**31, "fare_amount": 0.0}, ["fare_not_positive", "not_castable"]),
        ({"tpep_dropoff_datetime": start}, ["dropoff_not_after_pickup"]),
        (dict.fromkeys(sound), presets.MISSING_REASONS),
    ]
    names = [c.split()[0] for c in presets.RAW_TRIP_SCHEMA.split(", ")]
    rows = [tuple(({"trip_id": i} | sound | change).get(n) for n in names) for i, (change, _) in enumerate(cases)]
    found = {r.trip_id: r.reasons for r in S.with_reasons(spark.createDataFrame(rows, presets.RAW_TRIP_SCHEMA)).collect()}
    assert found == {i: reasons for i, (_, reasons) in enumerate(cases)}
