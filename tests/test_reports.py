"""Incident reports and enrichment on small hand-built histories.

The incidents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tablewatch.operators import enrichment as EN
from tablewatch.operators import reports as R
from tablewatch.sources import incidents as INC

AS_OF = dt.date(2024, 1, 31)


def _incidents(spark, rows):
    """Rows of (id, check_type, column, rate, confidence, severity, review, created_at)."""
    full = [
        (i, "run", "check", ct, col, rate, "cause", conf, "fix", sev, rev, ts)
        for i, ct, col, rate, conf, sev, rev, ts in rows
    ]
    return spark.createDataFrame(full, INC.INCIDENT_SCHEMA)


def _ts(day, h=12, m=0, s=0):
    return dt.datetime(2024, 1, day, h, m, s)


def test_filter_range_is_inclusive_of_the_end_date(spark):
    df = _incidents(spark, [
        ("a", "contract", "c", 0.1, "high", "info", True, dt.datetime(2024, 1, 31, 23, 59, 59)),
        ("b", "contract", "c", 0.1, "high", "info", True, dt.datetime(2024, 2, 1, 0, 0, 0)),
        ("c", "contract", "c", 0.1, "high", "info", True, dt.datetime(2024, 1, 1, 0, 0, 0)),
        ("d", "contract", "c", 0.1, "high", "info", True, dt.datetime(2023, 12, 31, 23, 59, 59)),
    ])
    assert sorted(r.incident_id for r in R.filter_incidents(df, AS_OF).collect()) == ["a", "c"]


def test_filter_lists_and_review_flag(spark):
    df = _incidents(spark, [
        ("a", "contract", "c", 0.1, "high", "info", True, _ts(5)),
        ("b", "expectation", "c", 0.1, "high", "Critical", False, _ts(5)),
        ("c", None, "c", 0.1, "high", "info", None, _ts(5)),
        ("d", "", "c", 0.1, "high", None, True, _ts(5)),
    ])
    default = sorted(r.incident_id for r in R.filter_incidents(df, AS_OF).collect())
    assert default == ["a"]
    no_severity = sorted(r.incident_id for r in R.filter_incidents(df, AS_OF, severities=[]).collect())
    assert no_severity == ["a", "b", "d"]
    review = sorted(r.incident_id for r in R.filter_incidents(df, AS_OF, severities=[], check_types=[], review_only=True).collect())
    assert review == ["a", "d"]
    half_range = R.filter_incidents(df, AS_OF, start=dt.date(2030, 1, 1), end=None, default_range=False, severities=[], check_types=[])
    assert half_range.count() == 4


def test_kpis(spark):
    df = _incidents(spark, [
        ("a", "contract", "c", 0.1, "high", "critical", True, _ts(3, 7, 5)),
        ("b", "contract", "c", 0.1, "medium", "info", True, _ts(4, 9, 30)),
        ("c", "contract", "c", 0.1, "weird", "info", True, _ts(2)),
    ])
    k = R.incident_kpis(df).collect()[0]
    assert (k.total_incidents, k.critical_count, k.avg_confidence, k.last_run) == (3, 1, "high", "2024-01-04 09:30 UTC")
    k2 = R.incident_kpis(_incidents(spark, [("a", "contract", "c", 0.1, "medium", "info", True, _ts(3)),
                                            ("b", "contract", "c", 0.1, "low", "info", True, _ts(3))])).collect()[0]
    assert k2.avg_confidence == "medium"
    k3 = R.incident_kpis(_incidents(spark, [("a", "contract", "c", 0.1, None, "info", True, _ts(3))])).collect()[0]
    assert k3.avg_confidence == "low"
    empty = R.incident_kpis(_incidents(spark, [])).collect()[0]
    assert (empty.total_incidents, empty.avg_confidence, empty.last_run) == (0, "N/A", "No runs yet")


def test_dense_trend_has_ninety_rows_even_when_empty(spark):
    df = _incidents(spark, [
        ("a", "contract", "c", 0.1, "high", "critical", True, _ts(30)),
        ("b", "contract", "c", 0.1, "high", "critical", True, _ts(30, 13)),
        ("c", "contract", "c", 0.1, "high", "Critical", True, _ts(30)),
        ("d", "contract", "c", 0.1, "high", "info", True, dt.datetime(2023, 12, 1)),
    ])
    rows = R.severity_trend_dense(df, AS_OF).collect()
    assert len(rows) == 90
    counts = {(r.incident_date, r.severity): r.incident_count for r in rows}
    assert counts[(dt.date(2024, 1, 30), "critical")] == 2 and sum(counts.values()) == 2
    assert len(R.severity_trend_dense(_incidents(spark, []), AS_OF).collect()) == 90


def test_sorting_puts_unknown_last_both_ways(spark):
    df = _incidents(spark, [
        ("a", "contract", "c", 0.3, "high", "critical", True, _ts(3)),
        ("b", "contract", "c", float("nan"), "low", "info", True, _ts(4)),
        ("c", "contract", "c", None, "odd", "odd", True, _ts(5)),
        ("d", "contract", "c", 0.1, "medium", "warning", True, _ts(6)),
    ])
    df = INC.with_rate_pct(df)

    def order(by, asc):
        return [r.incident_id for r in R.sort_incidents(df, by, asc).orderBy("position").collect()]

    assert order("time", False) == ["d", "c", "b", "a"]
    assert order("failure_rate", True) == ["d", "a", "b", "c"]
    assert order("failure_rate", False) == ["a", "d", "b", "c"]
    assert order("severity", False) == ["b", "d", "a", "c"]
    assert order("confidence", True) == ["a", "d", "b", "c"]


def test_positions_are_one_based_and_dense(spark):
    rows = [(f"i{i:03d}", "contract", "c", 0.1, "high", "info", True, _ts(1 + i % 28, i % 24)) for i in range(200)]
    ranked = INC.load_incidents(_incidents(spark, rows)).collect()
    assert sorted(r.position for r in ranked) == list(range(1, 201))
    by_pos = [r.created_at for r in sorted(ranked, key=lambda r: r.position)]
    assert by_pos == sorted(by_pos, reverse=True)


def test_distinct_check_types_code_point_order(spark):
    df = _incidents(spark, [
        (str(i), ct, "c", 0.1, "high", "info", True, _ts(2)) for i, ct in enumerate(["b", "B", "", None, "a", "b"])
    ])
    assert [(r.position, r.check_type) for r in R.distinct_check_types(df).collect()] == [
        (1, ""), (2, "B"), (3, "a"), (4, "b")
    ]


def test_display_and_label(spark):
    df = INC.with_rate_pct(_incidents(spark, [
        ("a", "contract", "fare", 0.15, "high", "critical", True, _ts(3, 7, 5, 9)),
        ("b", "contract", None, 0.0303, "high", None, None, _ts(3)),
    ]))
    shown = {r.check_type + r.failure_pct: r for r in R.incident_display(df).collect()}
    assert "contract15.0%" in shown and "contract3.03%" in shown
    assert shown["contract15.0%"].time == "2024-01-03 07:05" and shown["contract15.0%"].needs_review == "Yes"
    assert shown["contract3.03%"].needs_review is None
    label = R.incident_detail(df, "a").collect()[0].label
    assert label == "2024-01-03 07:05  |  CRITICAL  |  check  |  col: fare"
    assert R.incident_detail(df, "b").collect()[0].label == "2024-01-03 12:00  |    |  check  |  "
    assert R.incident_detail(df, "zzz").count() == 0


def test_trend_window_starts_at_midnight(spark):
    df = _incidents(spark, [
        ("a", "contract", "fare", 0.2, "high", "info", True, dt.datetime(2024, 1, 24, 0, 0, 0)),
        ("b", "contract", "fare", 0.4, "high", "info", True, dt.datetime(2024, 1, 23, 23, 59, 59)),
        ("c", "contract", "fare", float("nan"), "high", "info", True, dt.datetime(2024, 1, 24, 5)),
        ("d", "contract", None, 0.4, "high", "info", True, dt.datetime(2024, 1, 25)),
    ])
    rows = EN.failure_trend_7d(df, AS_OF).collect()
    assert [(r.trend_date, r.avg_failure_rate) for r in rows] == [(dt.date(2024, 1, 24), 0.2)]


def test_attach_trend_gives_empty_arrays(spark):
    failures = spark.createDataFrame([("c1", "fare"), ("c2", None)], "check_name string, column_name string")
    trend = spark.createDataFrame(
        [("fare", "c1", dt.date(2024, 1, 26), 0.2), ("fare", "c1", dt.date(2024, 1, 25), 0.1)],
        "column_name string, check_name string, trend_date date, avg_failure_rate double",
    )
    got = {r.check_name: r for r in EN.attach_trend(failures, trend).collect()}
    assert [p.date for p in got["c1"].recent_trend_7d] == ["2024-01-25", "2024-01-26"] and got["c1"].trend_available
    assert got["c2"].recent_trend_7d == [] and not got["c2"].trend_available


def test_attribution(spark):
    models = spark.createDataFrame(
        [("m_a", "select fare, fare from t"), ("m_b", "FARE fare fare fare -- fare"), ("m_c", "tip tip"),
         ("m_d", "tip tip"), ("stg_trips", "staging")],
        "model_name string, definition string",
    )
    cols = spark.createDataFrame([("fare",), ("tip",), ("nowhere",), (None,)], "column_name string")
    got = {r.column_name: r for r in EN.attribute_model(cols, models).collect()}
    assert (got["fare"].model_name, got["fare"].occurrences) == ("m_b", 5)
    assert got["tip"].model_name == "m_c"
    assert (got["nowhere"].model_name, got["nowhere"].occurrences, got["nowhere"].model_sql) == ("stg_trips", 0, "staging")
    without_default = EN.attribute_model(cols, models.filter(F.col("model_name") != "stg_trips")).collect()
    assert {r.column_name: r.model_sql for r in without_default}["nowhere"] == EN.MODEL_NOT_FOUND


def test_sanitize_cuts_strings_not_numbers(spark):
    long = "é" * 130
    samples = [f'{{"s":"{long}","n":1.5,"b":true,"z":null}}'] * 12
    df = spark.createDataFrame([("c", "col", samples), ("d", "col", None)], "check_name string, column_name string, sample_bad_rows array<string>")
    got = {r.check_name: r for r in EN.sanitize_samples(df).collect()}
    assert got["c"].sample_count == 10
    assert got["c"].sample_bad_rows[0] == '{"s":"' + "é" * 120 + '","n":1.5,"b":true,"z":null}'
    assert got["d"].sample_bad_rows == [] and got["d"].sample_count == 0


def test_attribution_counts_like_plain_search(spark, monkeypatch):
    pick = random.Random(2)
    names = sorted({"".join(pick.choices("aAb_\\E", k=pick.randint(1, 4))) for _ in range(60)})
    texts = {f"m{i}": "".join(pick.choices("aAbB_\\eE ", k=pick.randint(0, 200))) for i in range(9)}
    columns = spark.createDataFrame([(n,) for n in names] + [(None,), ("",)], "column_name string")
    models = spark.createDataFrame([*texts.items(), ("none", None)], "model_name string, definition string")
    for size in (EN.NAMES_PER_BLOCK, 7):
        monkeypatch.setattr(EN, "NAMES_PER_BLOCK", size)
        found = {r.column_name: (r.model_name, r.occurrences) for r in EN.attribute_model(columns, models).collect()}
        for n in names:
            best = max(texts, key=lambda m: (texts[m].lower().count(n.lower()), -int(m[1:])))
            n_best = texts[best].lower().count(n.lower())
            assert found[n] == ((best, n_best) if n_best else ("stg_trips", 0))
        assert found[""] == ("stg_trips", 0) and len(found) == len(names) + 1
