"""1-based positions over a total order, without a single-task window.

A window with no partition puts every row in one task. Instead the rows are
range-partitioned and sorted once, and stored with a row number that holds
their partition and their place in it. Each place is then offset by the sizes
of the partitions before, which is one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.sources.tables import stored

# monotonically_increasing_id() keeps the place in the lower 33 bits.
PLACE_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1-based place in ``order`` (ties in ``order``
    are broken arbitrarily but consistently)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # Stored, so that places and partition sizes come from the same rows.
    rows = stored(ranged.withColumn("_row", F.monotonically_increasing_id()), "positions")
    part = F.shiftright("_row", PLACE_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_row").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    # At most n rows, so they can be broadcast.
    out = rows.join(F.broadcast(offsets), part == F.col("_part"))
    return out.select((F.col("_offset") + place + 1).cast("int").alias(name), *[F.col(c) for c in df.columns])


def running_totals(df: DataFrame, keys: list[str], value: str, counts: list[str]) -> DataFrame:
    """``df`` with two more columns per name in ``counts``: its total over the
    group's rows up to this one in order of ``value`` (``<name>_so_far``), and
    over the whole group (``<name>_total``). Keys are not null, and a group holds
    each value once.

    Groups may be larger than a task can take: ranges of the rows are totalled
    apart, and each is offset by the ranges before.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, so that a range keeps its rows.
    rows = stored(df.repartitionByRange(ranges, *keys, value).withColumn("_range", F.spark_partition_id()), "running_totals")
    sizes = rows.groupBy(*keys, "_range").agg(*[F.sum(c).alias(c) for c in counts])
    group = Window.partitionBy(*keys)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *keys, "_range",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}_before") for c in counts],
        *[F.sum(c).over(group).alias(f"{c}_total") for c in counts],
    )
    within = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.select("*", *[F.sum(c).over(within).alias(f"_{c}_within") for c in counts]).join(offsets, [*keys, "_range"])
    return placed.select(
        *df.columns,
        *[(F.col(f"_{c}_before") + F.col(f"_{c}_within")).alias(f"{c}_so_far") for c in counts],
        *[f"{c}_total" for c in counts],
    )
