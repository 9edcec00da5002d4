"""Where the offending rows of failed checks come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.operators.contracts import value_text
from tablewatch.operators.expectations import ROW_CHECKS, load_specs, run_checks, violation
from tablewatch.operators.targets import Target

SCHEMA = (
    "suite_name string, position int, segment_column string, segment_value string, "
    "segment_rows bigint, bad_rows bigint, bad_rate double, bad_share double"
)


def fault_segments(expectations: DataFrame, targets: dict[str, Target], segments: list[str]) -> DataFrame:
    """For every failed not-null or range check on ``targets`` and every
    value of the ``segments`` columns that has an offending row: the rows
    with that value, the offending ones among them, and their share of all
    that offend the check. A null is a value of its own.

    The suites run first, so that only failed checks are broken down. Rows
    are counted per combination of segment values, map-side, and only those
    counts are unfolded into one row per segment column.
    """
    spark = expectations.sparkSession
    specs = [s for s in load_specs(expectations) if s.table_name in targets and s.expectation_type in ROW_CHECKS]
    if not specs:
        return spark.createDataFrame([], SCHEMA)
    results = run_checks(specs, targets).filter(F.col("status") == "failed")
    failed = {(r["suite_name"], r["position"]) for r in results.select("suite_name", "position").collect()}
    by_base: dict[int, list] = {}
    for spec in specs:
        if (spec.suite_name, spec.position) in failed:
            target = targets[spec.table_name]
            by_base.setdefault(id(target.base), []).append((spec, target))
    out = spark.createDataFrame([], SCHEMA)
    for checks in by_base.values():
        out = out.unionByName(_break_down(checks, segments))
    return out


def _break_down(checks: list, segments: list[str]) -> DataFrame:
    """The segments of checks whose targets share one base table."""
    base = checks[0][1].base
    names = {t.name: f"_rows{i}" for i, t in enumerate({t.name: t for _, t in checks}.values())}
    counts = {names[t.name]: F.count_if(t.within(F.lit(True))) for _, t in checks}
    counts |= {f"_bad{i}": F.count_if(t.within(violation(s, base))) for i, (s, t) in enumerate(checks)}
    combined = base.groupBy(*segments).agg(*[c.alias(n) for n, c in counts.items()])
    values = F.array(*[
        F.struct(F.lit(c).alias("segment_column"), value_text(base, c).alias("segment_value")) for c in segments
    ])
    per_value = (
        combined.select(F.inline(values), *counts)
        .groupBy("segment_column", "segment_value")
        .agg(*[F.sum(n).alias(n) for n in counts])
    )
    per_check = F.array(*[
        F.struct(
            F.lit(s.suite_name).alias("suite_name"),
            F.lit(s.position).cast("int").alias("position"),
            F.col(names[t.name]).alias("segment_rows"),
            F.col(f"_bad{i}").alias("bad_rows"),
        )
        for i, (s, t) in enumerate(checks)
    ])
    found = per_value.select("segment_column", "segment_value", F.inline(per_check)).filter(F.col("bad_rows") > 0)
    whole = F.sum("bad_rows").over(Window.partitionBy("suite_name", "position", "segment_column"))
    return found.select(
        "suite_name", "position", "segment_column", "segment_value", "segment_rows", "bad_rows",
        (F.col("bad_rows") / F.col("segment_rows")).alias("bad_rate"),
        (F.col("bad_rows") / whole).alias("bad_share"),
    )
