"""Checks of kinds that the caller defines, beside the built-in ones.

A kind is a name and a rule: a function from a column to the condition under
which its value offends. Expectations and column tests of that name then run
over their targets, with the tolerance of their family.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.operators.contracts import load_tests
from tablewatch.operators.expectations import Rule, load_specs
from tablewatch.operators.targets import Target

SCHEMA = (
    "family string, check_id string, column_name string, row_count bigint, "
    "failing_rows bigint, failure_rate double, success boolean"
)


def run_custom_checks(
    expectations: DataFrame,
    column_tests: DataFrame,
    targets: dict[str, Target],
    expectation_types: dict[str, Rule],
    test_types: dict[str, Rule],
) -> DataFrame:
    """One row per expectation or column test of a given kind: the target's
    rows, the offending ones and whether the check passed. Expectations allow
    a share of ``1.0 - mostly`` and fail without rows; column tests allow no
    offending row. A check without its column or table has no numbers.

    All checks over one base table share one aggregation.
    """
    spark = expectations.sparkSession
    checks = [
        ("expectation", f"{s.suite_name}#{s.position}", s.column_name, s.table_name, expectation_types[s.expectation_type], s.mostly)
        for s in load_specs(expectations)
        if s.expectation_type in expectation_types
    ] + [
        ("contract", t.test_id, t.column_name, t.model_name, test_types[t.test_name], None)
        for t in load_tests(column_tests)
        if t.test_name in test_types
    ]
    idle, by_base = [], {}
    for check in checks:
        family, check_id, column, table = check[:4]
        if table in targets and column in targets[table].base.columns:
            by_base.setdefault(id(targets[table].base), []).append(check)
        else:
            idle.append((family, check_id, column, None, None, None, None))
    out = spark.createDataFrame(idle, SCHEMA)
    for group in by_base.values():
        counts, results = [], []
        for i, (family, check_id, column, table, rule, mostly) in enumerate(group):
            target = targets[table]
            offends = F.coalesce(rule(F.col(column)), F.lit(False))
            counts += [
                F.count_if(target.within(F.lit(True))).alias(f"_rows{i}"),
                F.count_if(target.within(offends)).alias(f"_bad{i}"),
            ]
            rows, bad = F.col(f"_rows{i}"), F.col(f"_bad{i}")
            rate = F.try_divide(bad.cast("double"), rows.cast("double"))
            allowed = F.lit(1.0) - F.lit(1.0 if mostly is None else mostly)
            success = F.coalesce(rate <= allowed, F.lit(False)) if family == "expectation" else bad == 0
            results.append(F.struct(
                F.lit(family).alias("family"), F.lit(check_id).alias("check_id"), F.lit(column).alias("column_name"),
                rows.alias("row_count"), bad.alias("failing_rows"), rate.alias("failure_rate"), success.alias("success"),
            ))
        out = out.unionByName(targets[group[0][3]].base.agg(*counts).select(F.inline(F.array(*results))))
    return out
