"""Daily trip metrics and the daily mart.

Every aggregate here is a two-phase hash aggregation (partial per task, then
final after the shuffle), so a hot date (one day can hold a third of all
rows) is combined map-side before anything moves. The exact percentile is
built from per-(date, value) counts and a running sum over the distinct
values of each date, which spills to disk instead of holding a day's values
in one in-memory buffer as ``percentile`` would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch import presets
from tablewatch.functions import round_to, wall_clock
from tablewatch.operators.staging import cast_and_rename, stage_trips

MART_COLUMNS = [
    "trip_date",
    "total_trips",
    "avg_fare",
    "p95_fare",
    "avg_distance",
    "p95_distance",
    "avg_passengers",
    "total_revenue",
    "avg_total_amount",
    "tip_rate",
    "null_fare_pct",
    "null_distance_pct",
    "updated_at",
]


def _trip_date(column: str) -> Column:
    return F.to_date(F.col(column)).alias("trip_date")


def daily_null_counts(
    raw: DataFrame,
    pickup: str = presets.RAW_PICKUP_COLUMN,
    fare: str = presets.RAW_FARE_COLUMN,
    distance: str = presets.RAW_DISTANCE_COLUMN,
) -> DataFrame:
    """Per pickup date of the unfiltered rows: row count and null fares and
    distances. Null pickups form their own null-date group."""
    return raw.groupBy(_trip_date(pickup)).agg(
        F.count(F.lit(1)).alias("raw_total"),
        F.count_if(F.col(fare).isNull()).alias("null_fare_count"),
        F.count_if(F.col(distance).isNull()).alias("null_distance_count"),
    )


def daily_null_rates(raw: DataFrame, **columns: str) -> DataFrame:
    """Null fare and distance fractions per non-null pickup date, to 4 places."""
    counts = daily_null_counts(raw, **columns).filter(F.col("trip_date").isNotNull())
    return counts.select(
        "trip_date",
        round_to(F.col("null_fare_count") / F.col("raw_total"), 4).alias("null_fare_pct"),
        round_to(F.col("null_distance_count") / F.col("raw_total"), 4).alias("null_distance_pct"),
    )


def daily_metrics(staged: DataFrame) -> DataFrame:
    """Per pickup date of clean trips: count, means and summed revenue, unrounded."""
    return staged.groupBy(_trip_date(presets.PICKUP_COLUMN)).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.avg(presets.FARE_COLUMN).alias("avg_fare"),
        F.avg(presets.DISTANCE_COLUMN).alias("avg_distance"),
        F.avg(presets.PASSENGER_COLUMN).alias("avg_passengers"),
        F.avg(presets.TOTAL_COLUMN).alias("avg_total_amount"),
        F.sum(presets.TOTAL_COLUMN).alias("total_revenue"),
    )


def _tip_share(tip: str) -> Column:
    """Share of rows with a positive tip; a null tip counts as none."""
    return F.avg(F.when(F.col(tip) > F.lit(0.0), F.lit(1.0)).otherwise(F.lit(0.0)))


def daily_tip_rate(staged: DataFrame, tip: str = presets.TIP_COLUMN) -> DataFrame:
    return staged.groupBy(_trip_date(presets.PICKUP_COLUMN)).agg(_tip_share(tip).alias("tip_rate"))


def exact_percentiles(
    df: DataFrame,
    keys: dict[str, Column],
    measures: dict[str, str],
    q: float,
) -> DataFrame:
    """Exact continuous percentile ``q`` of several columns per group; the
    group's ``keys`` lead each result row.

    Non-null values are sorted v0..v(k-1); at p = q(k-1) the result is
    v[floor p] + (p - floor p)(v[ceil p] - v[floor p]).

    Plan: one scan stacks the measures into (group, measure, value) rows,
    counts them per distinct value (map-side combined), takes a running
    count over each group's distinct values, and picks the two ranks around
    p. Only distinct values per group ever meet in one task.
    """
    names = list(measures)
    stacked = df.select(
        *[c.alias(k) for k, c in keys.items()],
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("measure"), F.col(measures[n]).cast("double").alias("value"))
                    for n in names
                ]
            )
        ).alias("_m"),
    ).select(*keys, "_m.measure", "_m.value")
    counts = (
        stacked.filter(F.col("value").isNotNull())
        .groupBy(*keys, "measure", "value")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    part = Window.partitionBy(*keys, "measure")
    running = part.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        *keys,
        "measure",
        "value",
        (F.sum("_c").over(running) - F.col("_c")).alias("_first"),
        (F.sum("_c").over(running) - F.lit(1)).alias("_last"),
        F.sum("_c").over(part).alias("_k"),
    )
    pos = F.lit(q) * (F.col("_k") - F.lit(1)).cast("double")
    picked = ranked.select(
        *keys,
        "measure",
        pos.alias("_p"),
        F.when((F.col("_first") <= F.floor(pos)) & (F.floor(pos) <= F.col("_last")), F.col("value")).alias("_lo"),
        F.when((F.col("_first") <= F.ceil(pos)) & (F.ceil(pos) <= F.col("_last")), F.col("value")).alias("_hi"),
    )
    per_measure = picked.groupBy(*keys, "measure").agg(
        F.max("_p").alias("_p"), F.max("_lo").alias("_lo"), F.max("_hi").alias("_hi")
    )
    value = F.col("_lo") + (F.col("_p") - F.floor(F.col("_p"))) * (F.col("_hi") - F.col("_lo"))
    return per_measure.groupBy(*keys).agg(
        *[F.max(F.when(F.col("measure") == n, value)).alias(n) for n in names]
    )


def daily_p95(staged: DataFrame) -> DataFrame:
    """Exact 95th percentile of fare and distance per pickup date."""
    return _trip_p95(staged, {"trip_date": F.to_date(F.col(presets.PICKUP_COLUMN))})


def _trip_p95(staged: DataFrame, keys: dict[str, Column]) -> DataFrame:
    measures = {"p95_fare": presets.FARE_COLUMN, "p95_distance": presets.DISTANCE_COLUMN}
    return exact_percentiles(staged, keys, measures, 0.95)


# Values that a quantile sketch keeps per level: a rank error below 0.1%. Up to
# as many values it is exact.
SKETCH_SIZE = 4096


def load_sketches(staged: DataFrame, run: str = "_run_id") -> DataFrame:
    """A quantile sketch of fare and distance per pickup date and load run.

    Sketches are small and merge, so a table of them takes a late load as new
    rows: no trip of an earlier load is read again.
    """
    sketch = lambda c, name: F.kll_sketch_agg_double(c, SKETCH_SIZE).alias(name)
    return staged.groupBy(_trip_date(presets.PICKUP_COLUMN), run).agg(
        sketch(presets.FARE_COLUMN, "fare_sketch"), sketch(presets.DISTANCE_COLUMN, "distance_sketch")
    )


def p95_of_sketches(sketches: DataFrame) -> DataFrame:
    """The 95th percentile of fare and distance per pickup date, as a value that
    94% to 96% of the day's values don't exceed. Where ties or a small day leave
    none, it is the smallest that 95% don't exceed."""
    names = {"p95_fare": "fare_sketch", "p95_distance": "distance_sketch"}
    merged = sketches.groupBy("trip_date").agg(*[F.kll_merge_agg_double(c, SKETCH_SIZE).alias(c) for c in names.values()])

    def p95(sketch: str) -> Column:
        size = F.kll_sketch_get_n_double(sketch)
        at = lambda *shares: F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, shares)))
        # Large sketches keep clear of the limits by their rank error.
        found = F.when(size <= SKETCH_SIZE, at(0.94, 0.95, 0.96 + 1e-9)).otherwise(at(0.941, 0.95, 0.959))
        # The value at 95% may cover more than 96%, and the one before it fit.
        return F.when(size > 0, F.when(found[1] < found[2], found[1]).otherwise(found[0]))

    return merged.select("trip_date", *[p95(c).alias(name) for name, c in names.items()])


def daily_p95_approx(staged: DataFrame) -> DataFrame:
    """Approximate 95th percentile per pickup date from mergeable sketches, for
    days too large to sort."""
    return p95_of_sketches(load_sketches(staged))


def join_daily_quality(metrics: DataFrame, null_counts: DataFrame) -> DataFrame:
    """Attach raw counts to each clean daily row; the null-date row never matches."""
    return metrics.join(null_counts, "trip_date", "left").select(
        "trip_date", "total_trips", "raw_total", "null_fare_count", "null_distance_count"
    )


def _clean_condition() -> Column:
    cond = F.lit(True)
    for c in presets.REQUIRED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond & (F.col(presets.FARE_COLUMN) > F.lit(0.0)) & (
        F.col(presets.DROPOFF_COLUMN) > F.col(presets.PICKUP_COLUMN)
    )


def trip_measures(raw: DataFrame, now: dt.datetime, keys: dict[str, Column] | None = None) -> DataFrame:
    """The mart's measures before rounding, per group of cast trips with a
    clean trip; by default the groups are pickup dates.

    One pass over the cast rows computes the raw null counts and every clean
    measure together (clean rows are selected inside the aggregates), so the
    clean and raw sides share a scan and a shuffle and need no join; the
    percentiles take a second, column-pruned scan. Both results are one row
    per group; adaptive execution turns their join into a broadcast once it
    has measured them and they are small.
    """
    keys = keys or {"trip_date": F.to_date(F.col(presets.PICKUP_COLUMN))}
    cast = cast_and_rename(raw, now)
    clean = _clean_condition()

    def when_clean(c: str) -> Column:
        return F.when(clean, F.col(c))

    measures = (
        cast.groupBy(*[c.alias(k) for k, c in keys.items()])
        .agg(
            F.count_if(clean).alias("total_trips"),
            F.avg(when_clean(presets.FARE_COLUMN)).alias("avg_fare"),
            F.avg(when_clean(presets.DISTANCE_COLUMN)).alias("avg_distance"),
            F.avg(when_clean(presets.PASSENGER_COLUMN)).alias("avg_passengers"),
            F.sum(when_clean(presets.TOTAL_COLUMN)).alias("total_revenue"),
            F.avg(when_clean(presets.TOTAL_COLUMN)).alias("avg_total_amount"),
            F.avg(F.when(clean, F.when(F.col(presets.TIP_COLUMN) > F.lit(0.0), F.lit(1.0)).otherwise(F.lit(0.0)))).alias("tip_rate"),
            F.count(F.lit(1)).alias("raw_total"),
            F.count_if(F.col(presets.FARE_COLUMN).isNull()).alias("null_fare_count"),
            F.count_if(F.col(presets.DISTANCE_COLUMN).isNull()).alias("null_distance_count"),
        )
        .filter(F.col("total_trips") > 0)
    )
    return measures.join(_trip_p95(stage_trips(raw, now), keys), list(keys), "left")


def daily_mart(raw: DataFrame, now: dt.datetime) -> DataFrame:
    """The daily trip mart: one row per pickup date with a clean trip."""
    return _round_mart(trip_measures(raw, now), now)


def load_marts(raw: DataFrame, now: dt.datetime, name: str, load: Column) -> DataFrame:
    """The daily mart of every ``load`` (its date or run, for example) as if its
    rows were all there are; the load leads each row under ``name``."""
    keys = {name: load, "trip_date": F.to_date(F.col(presets.PICKUP_COLUMN))}
    return _round_mart(trip_measures(raw, now, keys), now, name)


def zone_mart(raw: DataFrame, now: dt.datetime, zone: str = presets.PICKUP_ZONE_COLUMN) -> DataFrame:
    """The daily mart's measures per pickup date and pickup zone, unrounded.
    A busy zone is combined map-side and stays one row."""
    keys = {"trip_date": F.to_date(F.col(presets.PICKUP_COLUMN)), zone: F.col(zone)}
    rates = _null_rates(trip_measures(raw, now, keys)).withColumn("updated_at", wall_clock(now))
    return rates.select("trip_date", zone, *MART_COLUMNS[1:])


def _null_rates(measures: DataFrame) -> DataFrame:
    return measures.withColumns({
        f"null_{name}_pct": F.try_divide(F.col(f"null_{name}_count"), F.col("raw_total")) for name in ("fare", "distance")
    })


#: The mart's measures that tell of faults in the feed.
QUALITY_SIGNALS = ("p95_fare", "p95_distance", "null_fare_pct", "null_distance_pct")


def mart_spikes(raw: DataFrame, now: dt.datetime, factor: float = 1.5) -> DataFrame:
    """Per mart date and quality signal: its value, its mean over the mart
    dates of the seven calendar days before, and whether the value is more
    than ``factor`` times that mean. Later dates never change a row."""
    signals = F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).alias("value")) for s in QUALITY_SIGNALS])
    rows = _null_rates(trip_measures(raw, now)).select("trip_date", F.inline(signals))
    week = Window.partitionBy("signal").orderBy(F.unix_date("trip_date")).rangeBetween(-7, -1)
    return rows.withColumn("baseline", F.avg("value").over(week)).withColumn(
        "is_spike", F.col("value") > F.lit(factor) * F.col("baseline")
    )


#: Records are counted in so many groups of keys, and a group of more rows than
#: ``BUSY_ROWS`` may hold a record that was delivered very often.
KEY_GROUPS, BUSY_ROWS = 1 << 16, 100_000


def latest_trips(
    raw: DataFrame, record_key: str = "trip_id", loaded_at: str = "_loaded_at", run: str = "_run_id"
) -> DataFrame:
    """Every record once, as its latest load delivered it (the greatest run
    id where loads share a time).

    Whole rows are sorted after the shuffle, in partitions of a bounded size,
    and not in the tasks that read them, which may be large. Only for records
    that were delivered very often does each reading task first keep its
    newest row, so that their rows do not gather in one task.
    """
    newest = Window.partitionBy(record_key).orderBy(F.col(loaded_at).desc_nulls_last(), F.col(run).desc_nulls_last())

    def first(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_place", F.row_number().over(newest)).filter(F.col("_place") == 1).drop("_place")

    group = F.pmod(F.hash(record_key), F.lit(KEY_GROUPS))
    sizes = raw.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_rows"))
    busy = F.broadcast(sizes.filter(F.col("_rows") > BUSY_ROWS).select("_group"))
    rest = raw.join(busy, group == F.col("_group"), "left_anti").repartition(record_key)
    return first(rest).union(first(raw.join(busy, group == F.col("_group"), "left_semi")))


def daily_mart_from_staged(staged: DataFrame, raw: DataFrame, now: dt.datetime) -> DataFrame:
    """The daily mart from a published staging view and the raw rows: clean
    metrics, tip rate and percentiles from ``staged``, null rates from
    ``raw``, joined by pickup date (one row per date on each side)."""
    clean = staged.groupBy(_trip_date(presets.PICKUP_COLUMN)).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.avg(presets.FARE_COLUMN).alias("avg_fare"),
        F.avg(presets.DISTANCE_COLUMN).alias("avg_distance"),
        F.avg(presets.PASSENGER_COLUMN).alias("avg_passengers"),
        F.sum(presets.TOTAL_COLUMN).alias("total_revenue"),
        F.avg(presets.TOTAL_COLUMN).alias("avg_total_amount"),
        _tip_share(presets.TIP_COLUMN).alias("tip_rate"),
    )
    joined = clean.join(daily_p95(staged), "trip_date", "left").join(daily_null_counts(raw), "trip_date", "left")
    return _round_mart(joined, now)


def _round_mart(daily: DataFrame, now: dt.datetime, *more_keys: str) -> DataFrame:
    return daily.select(
        *more_keys,
        "trip_date",
        F.col("total_trips").cast("bigint").alias("total_trips"),
        round_to(F.col("avg_fare"), 2).alias("avg_fare"),
        round_to(F.col("p95_fare"), 2).alias("p95_fare"),
        round_to(F.col("avg_distance"), 2).alias("avg_distance"),
        round_to(F.col("p95_distance"), 2).alias("p95_distance"),
        round_to(F.col("avg_passengers"), 2).alias("avg_passengers"),
        round_to(F.col("total_revenue"), 2).alias("total_revenue"),
        round_to(F.col("avg_total_amount"), 2).alias("avg_total_amount"),
        round_to(F.col("tip_rate"), 4).alias("tip_rate"),
        round_to(F.try_divide(F.col("null_fare_count"), F.col("raw_total")), 4).alias("null_fare_pct"),
        round_to(F.try_divide(F.col("null_distance_count"), F.col("raw_total")), 4).alias("null_distance_pct"),
        wall_clock(now).alias("updated_at"),
    ).orderBy("trip_date")


def redelivered_records(
    raw: DataFrame,
    record_key: str = "trip_id",
    run: str = "_run_id",
    loaded_at: str = "_loaded_at",
) -> DataFrame:
    """Per load run: its rows, the rows whose record was already delivered by
    an earlier load (same key, earlier load time), the rows that repeat
    another row of the same run exactly, and the share of re-delivered rows.

    Rows that share record and run are copies. So rows are first counted per
    record and load, which is combined map-side and moves no other column;
    a record then has one line per load, and its first load time is found
    among those. Both kinds inflate the daily mart, which keeps every row.
    """
    loads = raw.groupBy(record_key, run, loaded_at).agg(F.count(F.lit(1)).alias("n"))
    first = F.min(loaded_at).over(Window.partitionBy(record_key))
    per_run = loads.withColumn("again", F.col(loaded_at) > first).groupBy(run).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("again"), F.col("n")).otherwise(0)).alias("redelivered_rows"),
        F.sum(F.col("n") - 1).alias("exact_copy_rows"),
        F.max(loaded_at).alias("loaded_at"),
    )
    return per_run.select(
        F.col(run).alias("run_id"),
        "loaded_at",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("redelivered_rows").cast("bigint").alias("redelivered_rows"),
        F.col("exact_copy_rows").cast("bigint").alias("exact_copy_rows"),
        round_to(F.col("redelivered_rows") / F.col("rows"), 6).alias("redelivered_share"),
    )


def late_loads(
    raw: DataFrame,
    days: int = 2,
    pickup: str = presets.RAW_PICKUP_COLUMN,
    run: str = "_run_id",
    loaded_at: str = "_loaded_at",
) -> DataFrame:
    """Per load run: its rows, the rows picked up ``days`` or more days before
    the load date, their share, how many earlier pickup dates they reopen in
    the daily mart, and the earliest of them. One grouping by run; the only
    distinct count is over calendar dates, a few per run."""
    pickup_date = F.to_date(F.col(pickup))
    late = pickup_date.isNotNull() & (F.datediff(F.to_date(F.col(loaded_at)), pickup_date) >= F.lit(days))
    return raw.groupBy(F.col(run).alias("run_id")).agg(
        F.max(loaded_at).alias("loaded_at"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        round_to(F.count_if(late) / F.count(F.lit(1)), 6).alias("late_share"),
        F.count_distinct(F.when(late, pickup_date)).cast("bigint").alias("reopened_dates"),
        F.min(F.when(late, pickup_date)).alias("earliest_late_date"),
    )
