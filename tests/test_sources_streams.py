"""Incident store and log round trips, loads, and the counting streams.

Incident rows and log lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablewatch import presets
from tablewatch.operators import metrics as M
from tablewatch.sources import incidents as INC
from tablewatch.sources import trips as TRIPS
from tablewatch.sources import versions
from tablewatch.streaming import counts as STREAM

NOW = dt.datetime(2024, 1, 31, 6, 0, 0)


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="tablewatch-test-")


def _incident_rows(spark):
    return spark.createDataFrame(
        [
            ("i1", "r", "not_null", "contract", "fare", 0.1523, "cause ✓", "high", "fix", "critical", True, dt.datetime(2024, 1, 3, 6, 0, 0, 123456)),
            ("i2", "r", "unique", "contract", None, float("nan"), "cause", None, "fix", "info", None, dt.datetime(2024, 1, 3, 7)),
        ],
        INC.INCIDENT_SCHEMA,
    )


def test_append_is_exactly_once(spark):
    store = os.path.join(_fresh(), "store")
    batch = _incident_rows(spark)
    added, outcome = INC.append_incidents(spark, batch.unionByName(batch), store)
    assert outcome.ok and added.count() == 2
    again, outcome2 = INC.append_incidents(spark, batch, store)
    assert outcome2.ok and again.count() == 0
    assert INC.read_store(spark, store).count() == 2


def test_missing_store_reads_empty(spark):
    assert INC.read_store(spark, os.path.join(_fresh(), "absent")).count() == 0
    assert INC.load_incidents_path(spark, os.path.join(_fresh(), "absent")).columns[0] == "position"


def test_json_lines_round_trip(spark):
    folder = _fresh()
    rows = _incident_rows(spark)
    _, outcome = INC.append_incidents_json(spark, rows, os.path.join(folder, "log"))
    assert outcome.ok
    lines = INC.read_log_folder(spark, os.path.join(folder, "log"))
    assert all("+00:00" in r.line and "\n" not in r.line for r in lines.collect())
    good, bad = INC.load_incidents_json(lines)
    assert bad.count() == 0
    back = {r.incident_id: r for r in good.collect()}
    assert back["i1"].created_at == dt.datetime(2024, 1, 3, 6, 0, 0, 123456)
    assert back["i1"].failure_rate_pct == 15.23 and back["i1"].root_cause == "cause ✓"
    assert back["i2"].column_name is None and back["i2"].failure_rate != back["i2"].failure_rate


def test_log_with_blank_and_malformed_lines(spark):
    lines = spark.createDataFrame(
        [
            (1, "f", '{"incident_id": "a", "severity": "info", "created_at": "2024-01-02T03:04:05+01:00"}'),
            (2, "f", ""),
            (3, "f", "\t"),
            (4, "f", "{'incident_id': 'b'}"),
            (5, "f", '{"incident_id": "c", "failure_rate": NaN, "created_at": "2024-01-02T03:04:05"}'),
            (6, "f", '{"incident_id": "d", "confidence": "hi'),
            (7, "f", '{"incident_id": "e", "failure_rate": "high", "extra": 1}'),
        ],
        "line_id bigint, log_file string, line string",
    )
    good, bad = INC.load_incidents_json(lines)
    got = {r.incident_id: r for r in good.collect()}
    assert sorted(got) == ["a", "c", "e"]
    assert got["a"].created_at == dt.datetime(2024, 1, 2, 2, 4, 5)
    assert got["c"].created_at == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert got["e"].failure_rate is None
    assert sorted(r.line_id for r in bad.collect()) == [4, 6]


def test_ingest_replaces_and_counts(spark, sf001):
    target = os.path.join(_fresh(), "raw")
    source = f"{sf001}/taxi_trips.parquet"
    first = TRIPS.ingest_trips(spark, source, target, "run-a", NOW).collect()[0]
    assert first.source_rows == first.loaded_rows == spark.read.parquet(source).count()
    TRIPS.ingest_trips(spark, source, target, "run-a", NOW)
    current = versions.read_current(spark, target)
    assert current.count() == first.source_rows
    assert {r._run_id for r in current.select("_run_id").distinct().collect()} == {"run-a"}


def test_source_count_of_missing_source_is_zero(spark):
    assert TRIPS.source_row_count(spark, os.path.join(_fresh(), "none.parquet")).collect()[0].source_rows == 0


def test_resolve_source_branches_share_a_schema(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    prod = TRIPS.resolve_source(raw, "prod", NOW)
    dev = TRIPS.resolve_source(raw, "dev", NOW)
    assert prod.schema == dev.schema
    assert dev.select("_run_id").distinct().collect()[0][0] == "dev-direct"


def test_raw_counts_stream_resumes_without_double_counting(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    work = _fresh()
    landing = os.path.join(work, "landing")
    runs = [r._run_id for r in raw.select("_run_id").distinct().orderBy("_run_id").collect()]
    half = len(runs) // 2
    for i, run in enumerate(runs[:half]):
        raw.filter(F.col("_run_id") == run).write.parquet(os.path.join(landing, f"load{i:03d}.parquet"))
    sink, checkpoint = os.path.join(work, "sink"), os.path.join(work, "checkpoint")
    STREAM.raw_counts_stream(spark, os.path.join(landing, "load*"), sink, checkpoint)
    for i, run in enumerate(runs[half:], start=half):
        raw.filter(F.col("_run_id") == run).write.parquet(os.path.join(landing, f"load{i:03d}.parquet"))
    result = STREAM.raw_counts_stream(spark, os.path.join(landing, "load*"), sink, checkpoint)
    STREAM.raw_counts_stream(spark, os.path.join(landing, "load*"), sink, checkpoint)
    again = STREAM.latest_epoch(spark, sink, STREAM.RAW_COUNTS_SCHEMA)
    expected = sorted(map(tuple, M.daily_null_counts(raw).collect()), key=repr)
    assert sorted(map(tuple, result.collect()), key=repr) == expected
    assert sorted(map(tuple, again.collect()), key=repr) == expected


def test_small_files_share_a_micro_batch(spark, sf001):
    for name, stream in (("taxi_trips", STREAM.raw_counts_stream), ("incident_log", STREAM.incident_feed)):
        work = _fresh()
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(12).write.parquet(os.path.join(work, "landing"))
        folders = ("sink", "checkpoint") if name == "taxi_trips" else ("sink", "quarantine", "checkpoint")
        stream(spark, os.path.join(work, "landing"), *[os.path.join(work, x) for x in folders])
        assert [x for x in os.listdir(os.path.join(work, "sink")) if x.startswith("epoch=")] == ["epoch=000000000000"]


def test_incident_feed_equals_batch(spark, odd):
    log = spark.read.parquet(f"{odd}/incident_log.parquet")
    work = _fresh()
    landing = os.path.join(work, "landing")
    log.filter("line_id <= 200").write.parquet(os.path.join(landing, "log_a.parquet"))
    log.filter("line_id > 200").write.parquet(os.path.join(landing, "log_b.parquet"))
    args = (os.path.join(work, "sink"), os.path.join(work, "quarantine"), os.path.join(work, "checkpoint"))
    streamed = STREAM.incident_feed(spark, os.path.join(landing, "log_*"), *args)
    good, bad = INC.load_incidents_json(log)
    batch = (
        good.filter(F.col("created_at").isNotNull() & F.col("severity").isNotNull())
        .groupBy(F.to_date("created_at").alias("incident_date"), "severity")
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
    quarantined = spark.read.parquet(os.path.join(work, "quarantine"))
    assert quarantined.count() == bad.count() > 0
    rerun = STREAM.incident_feed(spark, os.path.join(landing, "log_*"), *args)
    assert sorted(map(tuple, rerun.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_continuous_trigger_keeps_counting_until_stopped(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    work = _fresh()
    landing = os.path.join(work, "landing")
    raw.write.parquet(os.path.join(landing, "load000.parquet"))
    sink, checkpoint = os.path.join(work, "sink"), os.path.join(work, "checkpoint")
    query = STREAM.raw_counts_query(spark, os.path.join(landing, "load*"), sink, checkpoint, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = STREAM.latest_epoch(spark, sink, STREAM.RAW_COUNTS_SCHEMA)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, M.daily_null_counts(raw).collect()), key=repr)


def test_command_line_lists_every_job():
    from tablewatch.__main__ import job_names

    names = job_names()
    assert "quality_run" in names and "daily_mart" in names and len(names) == len(set(names)) >= 60


def test_log_fields_of_the_wrong_type_are_null(spark):
    # Made-up lines.
    lines = [
        '{"incident_id": "a", "check_name": 5, "column_name": {"x": 1}, "failure_rate": NaN, "severity": "info"}',
        '{"incident_id": true, "check_name": "5", "root_cause": null, "failure_rate": "0.5", "created_at": 7}',
    ]
    log = spark.createDataFrame([(i, "f", line) for i, line in enumerate(lines)], "line_id long, log_file string, line string")
    first, second = INC.load_incidents_json(log)[0].orderBy("line_id").collect()
    assert (first.incident_id, first.check_name, first.column_name, first.severity) == ("a", None, None, "info")
    assert (second.incident_id, second.check_name, second.failure_rate, second.created_at) == (None, "5", None, None)
