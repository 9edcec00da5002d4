"""Which failed checks share their offending rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.operators import contracts, expectations
from tablewatch.operators.targets import Target
from tablewatch.sources.tables import checkpointed

SCHEMA = "check_a string, check_b string, rows_a bigint, rows_b bigint, rows_both bigint, overlap double"


def failure_overlap(
    specs: list[expectations.Expectation], tests: list[contracts.ColumnTest], targets: dict[str, Target]
) -> DataFrame:
    """For every two of the given failed checks with a common offending row: the
    rows that offend each, those that offend both, and their share of all that
    offend either. An overlap of 1 means one fault behind both checks.

    Only rows of one base table can be common, so each is read once. Its rows
    are counted per combination of checks that they offend, before any shuffle,
    and pairs are made from the combinations alone.
    """
    offending: dict[int, tuple[DataFrame, list[Column]]] = {}
    for family, check_id, target, condition in [
        *[("expectation", f"{s.suite_name}#{s.position}", s.table_name, expectations.violation(s, targets[s.table_name].base)) for s in specs],
        *[("contract", t.test_id, t.model_name, contracts.offends(t, targets[t.model_name].base)) for t in tests],
    ]:
        target = targets[target]
        _, found = offending.setdefault(id(target.base), (target.base, []))
        found.append(F.when(target.within(condition), F.lit(f"{family}:{check_id}")))
    spark = next(iter(targets.values())).base.sparkSession
    out = spark.createDataFrame([], SCHEMA)
    for base, found in offending.values():
        out = out.unionByName(_pairs(base.select(F.array_sort(F.array_distinct(F.array_compact(F.array(*found)))).alias("checks"))))
    return out


def _pairs(rows: DataFrame) -> DataFrame:
    """The pairs among the ``checks`` that rows offend."""
    combined = rows.where(F.size("checks") > 0).groupBy("checks").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        combined.select("n", "checks", F.explode("checks").alias("check_a"))
        .select("n", "check_a", F.explode("checks").alias("check_b"))
        .where("check_a <= check_b")
        .groupBy("check_a", "check_b")
        .agg(F.sum("n").alias("rows_both"))
    )
    # One row per pair of checks; a check paired with itself has its own total.
    pairs = checkpointed(pairs)
    alone = pairs.where("check_a = check_b")
    totals = lambda side: alone.select(F.col("check_a").alias(f"check_{side}"), F.col("rows_both").alias(f"rows_{side}"))
    found = pairs.where("check_a < check_b").join(totals("a"), "check_a").join(totals("b"), "check_b")
    either = F.col("rows_a") + F.col("rows_b") - F.col("rows_both")
    return found.select("check_a", "check_b", "rows_a", "rows_b", "rows_both", (F.col("rows_both") / either).alias("overlap"))
