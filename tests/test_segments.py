"""The breakdown of failed checks by where their offending rows come from."""

from __future__ import annotations

from collections import Counter

import pytest

from tablewatch import presets
from tablewatch.operators import expectations as E
from tablewatch.plans import jobs
from tablewatch.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_segments_match_counting_row_by_row(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    expectations = read_table(spark, folder, "expectations")
    failed = {
        (r.suite_name, r.position) for r in jobs.all_suites(spark, folder).collect() if r.status == "failed"
    }
    targets = jobs._targets(spark, folder)
    rows = {name: targets[name].rows().collect() for name in (presets.CAST_MODEL, presets.STAGED_MODEL)}
    want = {}
    for s in E.load_specs(expectations):
        if (s.suite_name, s.position) not in failed or s.table_name not in rows or s.expectation_type not in E.ROW_CHECKS:
            continue

        def offends(v):
            if v is None or v != v:
                return True
            low = s.min_value is not None and s.expectation_type == E.BETWEEN and v < s.min_value
            return low or (s.max_value is not None and s.expectation_type == E.BETWEEN and v > s.max_value)

        bad_rows = [r for r in rows[s.table_name] if offends(r[s.column_name])]
        for column in presets.SEGMENT_COLUMNS:
            text = lambda r: None if r[column] is None else str(r[column])
            total, bad = Counter(map(text, rows[s.table_name])), Counter(map(text, bad_rows))
            for value, n in bad.items():
                want[s.suite_name, s.position, column, value] = (total[value], n, n / total[value], n / len(bad_rows))
    got = jobs.fault_segments(spark, folder).collect()
    assert want and len(got) == len(want)
    assert {tuple(r[:4]): tuple(r[4:]) for r in got} == want


def test_latest_trips_of_its_own_output_changes_nothing(spark, sf001):
    from tablewatch.operators.metrics import latest_trips

    once = jobs.latest_trips(spark, sf001)
    assert once.count() == read_table(spark, sf001, "taxi_trips").select("trip_id").distinct().count()
    assert latest_trips(once).exceptAll(once).isEmpty()
    plan = once._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in plan


def test_latest_trips_sorts_whole_rows_only_after_the_shuffle(spark, sf001):
    once = jobs.latest_trips(spark, sf001)
    once.collect()
    final = once._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # Without records delivered very often, whole rows are read once.
    sorting, none = final.split("FileScan")
    assert "Sort" in sorting and "Sort" not in sorting.rsplit("Exchange", 1)[1]
    assert "EmptyRelation" in none


def test_latest_trips_keeps_the_newest_row_of_records_delivered_very_often(spark):
    from tablewatch.operators.metrics import BUSY_ROWS, latest_trips

    n = 2 * BUSY_ROWS + 10
    # Made up for the test: one trip has every even row, each other trip two rows.
    rows = spark.range(n, numPartitions=4).selectExpr(
        "if(id % 2 = 0, -1, id div 4) AS trip_id",
        "timestamp_ntz '2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, id div 4) AS _loaded_at",
        "lpad(id, 9, '0') AS _run_id",
        "id AS fare",
    ).unionByName(
        spark.range(1).selectExpr("null AS trip_id", "null AS _loaded_at", "'0' AS _run_id", "-5L AS fare")
    )
    got = {r.trip_id: r.fare for r in latest_trips(rows).collect()}
    newest = {}
    for i in range(n):
        newest[-1 if i % 2 == 0 else i // 4] = i
    assert got == newest | {None: -5}
    assert latest_trips(rows).count() == len(newest) + 1
