"""Registered jobs without result SQL, checked against brute-force Python
over the same tables, exact round trips and stated laws."""

from __future__ import annotations

import hashlib
import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewatch.operators import expectations as E
from tablewatch.plans import jobs


@pytest.fixture(scope="module")
def cast_rows(spark, odd):
    return pd.DataFrame([r.asDict() for r in jobs.cast_and_rename(spark, odd).collect()])


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT


def test_sample_bad_rows_are_the_first_offenders(spark, odd, cast_rows):
    specs = {s.position: s for s in E.load_specs(spark.read.parquet(f"{odd}/expectations.parquet"), "trips_staged")}
    staged = jobs.stage_trips(spark, odd)
    rows = pd.DataFrame([r.asDict() for r in staged.collect()])
    got = jobs.sample_bad_rows(spark, odd).collect()
    by_check: dict[int, list] = {}
    for r in got:
        by_check.setdefault(r.position, []).append((r.sample_rank, r.trip_id, r._loaded_at))
    for position, samples in by_check.items():
        spec = specs[position]
        col = rows[spec.column_name]
        bad = col.map(_missing)
        if spec.expectation_type == E.BETWEEN:
            if spec.min_value is not None:
                bad |= col.map(lambda v: not _missing(v) and v < spec.min_value)
            if spec.max_value is not None:
                bad |= col.map(lambda v: not _missing(v) and v > spec.max_value)
        expected = rows[bad].sort_values(["trip_id", "_loaded_at"]).head(10)
        got_keys = [(t, l) for _, t, l in sorted(samples)]
        assert got_keys == [(t, l.to_pydatetime()) for t, l in zip(expected.trip_id, expected._loaded_at)]


def test_suite_by_day_equals_the_suite_on_each_day(spark, sf001):
    by_day = {(r.trip_date, r.position): r for r in jobs.suite_by_day(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    day = sorted({d for d, _ in by_day if d is not None})[3]
    one_day = raw.filter(F.to_date("tpep_pickup_datetime") == F.lit(day))
    alone = E.run_suite(spark.read.parquet(f"{sf001}/expectations.parquet"), jobs.trip_targets(one_day, jobs.NOW), jobs.SUITE)
    for r in alone.collect():
        d = by_day[(day, r.position)]
        assert (d.status, d.failure_rate, d.observed_value) == (r.status, r.failure_rate, r.observed_value)


def test_not_null_and_expression_counts(spark, odd, cast_rows):
    staged = pd.DataFrame([r.asDict() for r in jobs.stage_trips(spark, odd).collect()])
    nn = {r.test_id: r.failing_rows for r in jobs.test_not_null(spark, odd).collect()}
    assert nn["not_null_stg_trips_vendor_id"] == int(staged.vendor_id.map(_missing).sum())
    assert nn["not_null_stg_trips_dq_loaded_at"] == 0
    expr = {r.test_id: r.failing_rows for r in jobs.test_expression(spark, odd).collect()}
    distance = [t for t in expr if t.startswith("expression_is_true_stg_trips_trip_distance")][0]
    assert expr[distance] == int((staged.trip_distance < 0).sum())
    total = [t for t in expr if t.startswith("expression_is_true_stg_trips_total_amount")][0]
    both = staged.dropna(subset=["total_amount", "fare_amount"])
    assert expr[total] == int((both.total_amount < both.fare_amount).sum())


def test_incident_ids_are_sha256_of_the_failure(spark, sf001):
    for r in jobs.build_incidents(spark, sf001).collect():
        text = "|".join([r.run_id, r.check_type, r.check_name, r.column_name, f"{r.failure_rate:.6f}"])
        assert r.incident_id == hashlib.sha256(text.encode()).hexdigest()
        assert r.created_at == jobs.NOW and r.confidence == "low" and r.needs_human_review is True


def test_json_lines_parse_back_to_the_added_incidents(spark, sf001):
    lines = {r.incident_id: json.loads(r.line) for r in jobs.append_incidents_json(spark, sf001).collect()}
    built = {r.incident_id: r for r in jobs.build_incidents(spark, sf001).collect()}
    stored = {r.incident_id for r in spark.read.parquet(f"{sf001}/incidents.parquet").select("incident_id").collect()}
    assert set(lines) == set(built) - stored
    for incident_id, obj in lines.items():
        assert obj["created_at"] == "2024-01-31T06:00:00.000000+00:00"
        assert obj["failure_rate_pct"] == round(built[incident_id].failure_rate * 100 + 1e-12, 2)
        assert list(obj) == ["incident_id", "run_id", "check_name", "check_type", "column_name", "failure_rate",
                             "failure_rate_pct", "root_cause", "confidence", "suggested_fix", "severity",
                             "needs_human_review", "created_at"]


def test_append_keeps_the_store_and_adds_new_ids_once(spark, odd):
    store = jobs.append_incidents(spark, odd).collect()
    before = spark.read.parquet(f"{odd}/incidents.parquet").collect()
    assert len(store) >= len(before)
    added = len(store) - len(before)
    new_ids = {r.incident_id for r in jobs.build_incidents(spark, odd).collect()} - {r.incident_id for r in before}
    assert added == len(new_ids)


def test_alert_payloads_have_eight_blocks(spark, odd):
    for r in jobs.alert_payloads(spark, odd).collect():
        blocks = json.loads(r.payload)["blocks"]
        assert len(blocks) == 8 and blocks[0]["type"] == "header" and blocks[-1]["type"] == "actions"
        style = blocks[-1]["elements"][0]["style"]
        assert style == ("primary" if r.severity == "critical" else "default")


def test_reports_render_every_section(spark, sf001):
    context = {(r.check_name, r.column_name): r for r in jobs.build_context(spark, sf001).collect()}
    for r in jobs.render_report(spark, sf001).collect():
        found = context[r.check_name, r.column_name]
        assert f"Why does `{r.column_name}` fail" in r.report_text and "critical:" in r.report_text
        assert found.failure_rate_pct in r.report_text and found.model_sql in r.report_text
        assert all(sample in r.report_text for sample in found.sample_bad_rows)
        assert all(f"* {p.date} {p.avg_failure_rate:.4f}" in r.report_text for p in found.recent_trend_7d)
        assert ("has not failed this check" in r.report_text) == (not found.trend_available)


def test_quality_run_adds_only_new_incidents(spark, sf001):
    added = jobs.quality_run(spark, sf001).collect()
    stored = {r.incident_id for r in spark.read.parquet(f"{sf001}/incidents.parquet").select("incident_id").collect()}
    built = {r.incident_id for r in jobs.build_incidents(spark, sf001).collect()}
    assert {r.incident_id for r in added} == built - stored


def test_contract_failures_match_failed_tests(spark, sf001):
    results = {r.test_id: r for r in jobs.run_contracts(spark, sf001).collect()}
    failures = jobs.contract_failures(spark, sf001).collect()
    failed = [r for r in results.values() if r.status == "failed"]
    assert sorted((f.check_name, f.column_name, f.failure_rate) for f in failures) == sorted(
        (r.test_name, r.column_name, r.failure_rate) for r in failed
    )


def test_redelivered_records_match_brute_force(spark, odd):
    raw = pd.DataFrame([r.asDict() for r in spark.read.parquet(f"{odd}/taxi_trips.parquet").collect()])
    first = raw.groupby("trip_id")["_loaded_at"].transform("min")
    raw["again"] = raw["_loaded_at"] > first
    key_cols = [c for c in raw.columns if c != "again"]
    filled = raw[key_cols].astype(str)
    copies = filled.groupby(key_cols).size().reset_index(name="n")
    copies["extra"] = copies["n"] - 1
    expected_copies = copies.groupby("_run_id")["extra"].sum().to_dict()
    got = {r.run_id: r for r in jobs.redelivered_records(spark, odd).collect()}
    for run_id, rows in raw.groupby("_run_id"):
        r = got[run_id]
        assert r.rows == len(rows)
        assert r.redelivered_rows == int(rows["again"].sum())
        assert r.exact_copy_rows == int(expected_copies.get(run_id, 0))
        assert r.redelivered_share == round(r.redelivered_rows / r.rows + 1e-15, 6) or abs(r.redelivered_share - r.redelivered_rows / r.rows) < 1e-6


def test_late_loads_match_brute_force(spark, odd):
    raw = pd.DataFrame([r.asDict() for r in spark.read.parquet(f"{odd}/taxi_trips.parquet").collect()])
    pickup = raw["tpep_pickup_datetime"].dt.normalize()
    load = raw["_loaded_at"].dt.normalize()
    raw["late"] = pickup.notna() & ((load - pickup).dt.days >= 2)
    raw["pickup_date"] = pickup.dt.date
    got = {r.run_id: r for r in jobs.late_loads(spark, odd).collect()}
    for run_id, rows in raw.groupby("_run_id"):
        r = got[run_id]
        late = rows[rows["late"]]
        assert (r.rows, r.late_rows) == (len(rows), len(late))
        assert r.reopened_dates == late["pickup_date"].nunique()
        assert r.earliest_late_date == (min(late["pickup_date"]) if len(late) else None)


def test_streams_read_tables_of_many_files(spark, sf001, tmp_path):
    for name in ("taxi_trips", "incident_log"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(jobs.raw_counts_stream(spark, str(tmp_path))) == rows(jobs.daily_null_counts(spark, sf001))
    assert rows(jobs.raw_counts_stream(spark, sf001)) == rows(jobs.daily_null_counts(spark, sf001))
    feed = rows(jobs.incident_feed(spark, sf001))
    assert feed and rows(jobs.incident_feed(spark, str(tmp_path))) == feed


def test_suite_by_day_has_only_days_of_the_target(spark, sf01):
    days = {r.trip_date for r in jobs.suite_by_day(spark, sf01).collect()}
    staged = jobs.stage_trips(spark, sf01).selectExpr("to_date(pickup_datetime) AS d").distinct()
    assert days == {r.d for r in staged.collect()}


def test_positions_have_no_gaps_with_all_columns_read(spark):
    from pyspark.sql import functions as F

    from tablewatch.operators.ordering import with_position

    rows = spark.range(0, 250_000, 1, 7).select(F.xxhash64("id").alias("key"), F.md5(F.col("id").cast("string")).alias("text"))
    got = with_position(rows, [F.col("key").desc()]).toPandas().sort_values("position")
    assert got.position.tolist() == list(range(1, 250_001))
    assert got.key.is_monotonic_decreasing and got.text.nunique() == 250_000
