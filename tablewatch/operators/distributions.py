"""Distributions of column values: how they move from load to load, and the
checks that they suggest.

Both reports need exact shares of values up to a bound. Rows are first counted
per distinct value, and running totals are then taken over those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablewatch.functions import is_missing
from tablewatch.operators import expectations as E
from tablewatch.operators.ordering import running_totals
from tablewatch.sources.tables import checkpointed

BASELINE_DAYS = 7


def _value_counts(df: DataFrame, keys: list[Column], columns: list[str]) -> DataFrame:
    """Rows per key and distinct non-missing value of each column, as doubles."""
    values = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.when(~is_missing(df, c), F.col(c).cast("double")).alias("value")) for c in columns
    ])
    unfolded = df.select(*keys, F.inline(values)).where(F.col("value").isNotNull())
    return unfolded.groupBy(*[c for c in unfolded.columns]).agg(F.count(F.lit(1)).alias("n"))


def load_drift(raw: DataFrame, columns: list[str], loaded_at: str = "_loaded_at") -> DataFrame:
    """Per load date and column, how far the load's values lie from those of the
    seven days before: the largest gap between the two cumulative distributions
    (the two-sample Kolmogorov-Smirnov statistic), from 0 for equal ones to 1
    for disjoint ones. Null if either side has no values. Rows without a load
    time belong to no load.

    A day's value counts serve its own load and the seven after it, so the table
    is read once for all of them.
    """
    raw = raw.where(F.col(loaded_at).isNotNull())
    day = F.to_date(loaded_at).alias("load_date")
    # One row per calendar date.
    dates = checkpointed(raw.select(day).distinct())
    later = F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS))).alias("lag")
    shared = _value_counts(raw, [day], columns).select("*", later).withColumn("load_date", F.date_add("load_date", F.col("lag")))
    sides = {"current": F.col("lag") == 0, "baseline": F.col("lag") > 0}
    counts = (
        shared.join(dates, "load_date", "left_semi")
        .groupBy("load_date", "column_name", "value")
        .agg(*[F.sum(F.when(own, F.col("n")).otherwise(0)).alias(side) for side, own in sides.items()])
    )
    totals = running_totals(counts, ["load_date", "column_name"], "value", list(sides))
    share = lambda side: F.try_divide(F.col(f"{side}_so_far"), F.col(f"{side}_total"))
    gaps = totals.groupBy("load_date", "column_name").agg(
        *[F.max(f"{side}_total").alias(f"{side}_count") for side in sides],
        F.max(F.abs(share("current") - share("baseline"))).alias("drift"),
    )
    every = dates.select("load_date", F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    zero = lambda side: F.coalesce(f"{side}_count", F.lit(0)).cast("bigint").alias(f"{side}_count")
    return every.join(gaps, ["load_date", "column_name"], "left").select("load_date", "column_name", *map(zero, sides), "drift")


def suggest_suite(rows: DataFrame, table_name: str, suite_name: str, without_range: list[str]) -> DataFrame:
    """A first suite for a table, which its present rows pass: no column may miss
    more values than now, and numeric ones stay between their 0.1% and 99.9%
    quantiles as often as now. ``without_range`` names columns, such as keys,
    whose range means nothing. An empty table suggests nothing."""
    numeric = [f.name for f in rows.schema if isinstance(f.dataType, NumericType) and f.name not in without_range]
    total = F.count(F.lit(1)).alias("rows")
    present = [F.count_if(~is_missing(rows, c)).alias(f"present_{i}") for i, c in enumerate(rows.columns)]
    kept = F.array(*[
        F.struct(F.lit(i).alias("place"), F.lit(c).alias("column_name"), F.col(f"present_{i}").alias("kept"))
        for i, c in enumerate(rows.columns)
    ])
    columns = checkpointed(rows.agg(total, *present).where("rows > 0").select("rows", F.inline(kept)))
    bound = F.lit(None).cast("double")
    checks = columns.select("*", F.lit(E.NOT_NULL).alias("expectation_type"), bound.alias("min_value"), bound.alias("max_value"))
    if numeric:
        counts = running_totals(_value_counts(rows, [], numeric), ["column_name"], "value", ["n"])
        at_least = lambda per_mille: F.col("n_so_far") * 1000 >= F.col("n_total") * per_mille
        reached = lambda per_mille, c: F.min(F.when(at_least(per_mille), F.col(c)))
        below_low = F.max(F.when(~at_least(1), F.col("n_so_far")))
        ranges = counts.groupBy("column_name").agg(
            reached(1, "value").alias("min_value"),
            reached(999, "value").alias("max_value"),
            (reached(999, "n_so_far") - F.coalesce(below_low, F.lit(0))).alias("kept"),
        )
        ranges = columns.drop("kept").join(ranges, "column_name").withColumn("expectation_type", F.lit(E.BETWEEN))
        checks = checks.unionByName(ranges)
    rate = (F.col("rows") - F.col("kept")).cast("double") / F.col("rows").cast("double")
    # The strictest tolerance, in thousandths, by the rule that suites apply.
    passes = lambda k: F.col("rate") <= F.lit(1.0) - k / F.lit(1000.0)
    mostly = F.array_max(F.filter(F.sequence(F.lit(0), F.lit(1000)), passes)) / F.lit(1000.0)
    # At most two rows per column.
    order = Window.partitionBy("suite_name").orderBy("place", F.col("expectation_type") == E.BETWEEN)
    return checks.withColumn("rate", rate).withColumn("suite_name", F.lit(suite_name)).select(
        "suite_name", F.lit(table_name).alias("table_name"), F.row_number().over(order).alias("position"),
        "expectation_type", "column_name", "min_value", "max_value", mostly.alias("mostly"),
    )
