"""Check targets: the tables that suites and column tests run against.

A target is a base DataFrame, an optional row condition and an ordering key.
Targets that share a base (the cast trips, and the staged trips, which are
the cast trips under the staging condition) are checked in one aggregation
over one scan: the condition moves inside each aggregate instead of
becoming a separate filtered plan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch import presets
from tablewatch.operators.metrics import daily_mart
from tablewatch.operators.staging import cast_and_rename
from tablewatch.sources.tables import checkpointed


@dataclass
class Target:
    name: str
    base: DataFrame
    condition: Column | None = None
    key: list[str] = field(default_factory=list)

    def rows(self) -> DataFrame:
        """The target's rows as a plain DataFrame."""
        return self.base if self.condition is None else self.base.filter(self.condition)

    def within(self, cond: Column) -> Column:
        """``cond`` restricted to the target's rows (false outside them)."""
        if self.condition is None:
            return cond
        return self.condition & cond


@dataclass
class CompiledChecks:
    """Checks over one base table, compiled to aggregate columns of a single
    aggregation and result structs read from its row(s); ``separate`` holds
    results that need a pass of their own (exact distinct counts)."""

    base: DataFrame
    aggs: list[Column]
    structs: list[Column]
    separate: list[DataFrame] = field(default_factory=list)
    group: list[Column] = field(default_factory=list)
    # Exact distinct counts, all served by one distinct_pass over the base:
    # the items, the columns read from its row, and the result structs.
    distinct_items: list = field(default_factory=list)
    distinct_columns: list[Column] = field(default_factory=list)
    distinct_structs: list[Column] = field(default_factory=list)

    def summary(self) -> DataFrame:
        grouped = self.base.groupBy(*self.group) if self.group else self.base.groupBy()
        return grouped.agg(*self.aggs)

    def result(self, summary: DataFrame | None = None, distinct: DataFrame | None = None) -> DataFrame:
        """The result rows, from ``summary`` and ``distinct`` when they have
        been computed already (they must hold this object's aggregates and
        distinct keys)."""
        parts = list(self.separate)
        if self.structs:
            row = summary if summary is not None else self.summary()
            names = [row.columns[i] for i in range(len(self.group))]
            parts.insert(0, row.select(*names, F.inline(F.array(*self.structs))))
        if self.distinct_items:
            counts = distinct if distinct is not None else distinct_pass(self.base, self.distinct_items)
            parts.append(counts.select(*self.distinct_columns).select(F.inline(F.array(*self.distinct_structs))))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def shared_summary(compiled: list[CompiledChecks]) -> DataFrame:
    """One aggregation over a base for several compiled check sets (of
    different families), checkpointed: it is one row, read once per set."""
    base = compiled[0].base
    if any(c.base is not base or c.group for c in compiled):
        raise ValueError("shared summaries need one base and no grouping")
    seen: dict[str, Column] = {}
    for c in compiled:
        for agg in c.aggs:
            seen.setdefault(str(agg), agg)
    return checkpointed(base.agg(*seen.values()))


@dataclass(frozen=True)
class DistinctItem:
    """One exact distinct count wanted from a base table: the distinct
    values of ``column`` on the target's rows where ``present`` holds."""

    key: str
    target: Target
    column: str
    present: Column


def value_typed(df: DataFrame, column: str) -> Column:
    """A column's value for distinct counting (floating zero normalised, as
    Spark's distinct does)."""
    from pyspark.sql.types import FractionalType

    c = F.col(column)
    if isinstance(df.schema[column].dataType, FractionalType):
        c = F.when(c == F.lit(0.0), F.lit(0.0)).otherwise(c)
    return c


def distinct_pass(base: DataFrame, items: list[DistinctItem]) -> DataFrame:
    """Exact distinct counts for several columns and targets of one base
    table, as one row with a map column ``_counts``:

    * ``rows:<target>`` -> rows of the target,
    * ``n:<key>`` -> rows where the item's value is present,
    * ``d:<key>`` -> distinct present values.

    Each item is one column-pruned pass: rows are counted per value with a
    one-long buffer (map-side combined), then the values are counted, so no
    other aggregate is ever keyed by the distinct column. (Unfolding all
    items into one pass of (item, value) pairs reads the table once, but
    costs more in row expansion than the extra narrow scans.)
    """
    parts = []
    for item in items:
        target = item.target
        per_value = base.groupBy(F.when(target.within(item.present), value_typed(base, item.column)).alias("_v")).agg(
            F.count_if(target.within(F.lit(True))).alias("_n")
        )
        totals = per_value.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("_v").isNotNull(), F.col("_n"))), F.lit(0)).alias("present"),
            F.count("_v").alias("distinct"),
        )
        parts.append(
            totals.select(
                F.explode(
                    F.array(
                        F.struct(F.lit(f"rows:{target.name}").alias("k"), F.col("rows").cast("bigint").alias("n")),
                        F.struct(F.lit(f"n:{item.key}").alias("k"), F.col("present").cast("bigint").alias("n")),
                        F.struct(F.lit(f"d:{item.key}").alias("k"), F.col("distinct").cast("bigint").alias("n")),
                    )
                ).alias("_e")
            ).select("_e.k", "_e.n")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    per_key = out.groupBy("k").agg(F.max("n").alias("n"))
    return per_key.agg(F.map_from_entries(F.collect_list(F.struct("k", "n"))).alias("_counts"))


def counted(key: str) -> Column:
    """A count from :func:`distinct_pass`'s map (0 when the key is absent)."""
    return F.coalesce(F.element_at(F.col("_counts"), F.lit(key)), F.lit(0)).cast("bigint")


def staging_condition() -> Column:
    """The staging filters as one condition over cast trips: required columns
    present, a positive fare, dropoff strictly after pickup."""
    cond = F.lit(True)
    for c in presets.REQUIRED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return (
        cond
        & (F.col(presets.FARE_COLUMN) > F.lit(0.0))
        & (F.col(presets.DROPOFF_COLUMN) > F.col(presets.PICKUP_COLUMN))
    )


def trip_targets(raw: DataFrame, now: dt.datetime, mart: DataFrame | None = None) -> dict[str, Target]:
    """The three trip models as targets. ``mart`` may be a materialised mart;
    by default it is computed from ``raw``."""
    cast = cast_and_rename(raw, now)
    return {
        presets.CAST_MODEL: Target(presets.CAST_MODEL, cast, None, presets.TRIP_KEY),
        presets.STAGED_MODEL: Target(presets.STAGED_MODEL, cast, staging_condition(), presets.TRIP_KEY),
        presets.MART_MODEL: Target(
            presets.MART_MODEL, mart if mart is not None else daily_mart(raw, now), None, presets.MART_KEY
        ),
    }
