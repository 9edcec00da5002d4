"""Incident reports: filters, headline figures, daily counts and listings.

All inputs are the incident history as loaded by
:func:`tablewatch.sources.incidents.load_incidents` (without its position
column). Nothing is collected: each report is a DataFrame, and the only
aggregates are small (one row, or one row per date and severity).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.functions import wall_clock
from tablewatch.operators.ordering import with_position

SEVERITIES = ["critical", "warning", "info"]
# Rank of each label when sorting; unknown labels sort last.
SEVERITY_RANK = {"critical": 0, "warning": 1, "info": 2}
CONFIDENCE_RANK = {"high": 0, "medium": 1, "low": 2}
# Score of each confidence label when averaging, and the cut-offs back to a label.
CONFIDENCE_SCORE = {"high": 3, "medium": 2, "low": 1}


def _lookup(column: Column, table: dict) -> Column:
    out = None
    for label, value in table.items():
        out = (F.when(column == label, F.lit(value))) if out is None else out.when(column == label, F.lit(value))
    return out


def distinct_check_types(incidents: DataFrame) -> DataFrame:
    """Sorted distinct non-null check types (empty text included), ranked."""
    distinct = incidents.filter(F.col("check_type").isNotNull()).select("check_type").distinct()
    return with_position(distinct, [F.col("check_type").cast("binary").asc()]).orderBy("position")


def filter_incidents(
    incidents: DataFrame,
    as_of: dt.date,
    start: dt.date | None = None,
    end: dt.date | None = None,
    severities: list[str] | None = None,
    check_types: list[str] | None = None,
    review_only: bool = False,
    default_range: bool = True,
) -> DataFrame:
    """Keep incidents with ``start <= created_at < end + 1 day``, a listed
    severity and check type, and, when ``review_only``, a review flag.

    ``start`` and ``end`` default to ``as_of - 30 days`` and ``as_of`` when
    ``default_range``; a range with one end missing is no filter. An empty
    severity or check-type list is no filter; ``check_types=None`` means every
    type present, which keeps exactly the rows with a non-null type. Null
    values fail an active filter.
    """
    if default_range and start is None and end is None:
        start, end = as_of - dt.timedelta(days=30), as_of
    cond = F.lit(True)
    if start is not None and end is not None:
        lo = dt.datetime.combine(start, dt.time())
        hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
        created = F.col("created_at")
        cond = cond & (created >= wall_clock(lo)) & (created < wall_clock(hi))
    if severities is None:
        severities = list(SEVERITIES)
    if severities:
        cond = cond & F.coalesce(F.col("severity").isin(severities), F.lit(False))
    if check_types is None:
        cond = cond & F.col("check_type").isNotNull()
    elif check_types:
        cond = cond & F.coalesce(F.col("check_type").isin(check_types), F.lit(False))
    if review_only:
        cond = cond & F.coalesce(F.col("needs_human_review"), F.lit(False))
    return incidents.filter(cond)


def incident_display(incidents: DataFrame) -> DataFrame:
    """The eight display columns of a report table."""
    from tablewatch.functions import shortest_double_text

    return incidents.select(
        F.date_format("created_at", "yyyy-MM-dd HH:mm").alias("time"),
        "severity",
        "check_type",
        "check_name",
        "column_name",
        F.concat(shortest_double_text(F.col("failure_rate_pct")), F.lit("%")).alias("failure_pct"),
        "confidence",
        F.when(F.col("needs_human_review"), F.lit("Yes"))
        .when(~F.col("needs_human_review"), F.lit("No"))
        .alias("needs_review"),
    )


def incident_label() -> Column:
    """'<time>  |  <SEVERITY>  |  <check>  |  col: <column>'; null parts empty."""
    parts = [
        F.date_format("created_at", "yyyy-MM-dd HH:mm"),
        F.upper("severity"),
        F.col("check_name"),
        F.concat(F.lit("col: "), F.col("column_name")),
    ]
    return F.concat_ws("  |  ", *[F.coalesce(p, F.lit("")) for p in parts])


def incident_detail(incidents: DataFrame, incident_id: str) -> DataFrame:
    """Every stored row of one incident, with its selection label."""
    return incidents.filter(F.col("incident_id") == incident_id).select(
        incident_label().alias("label"), *[c for c in incidents.columns if c != "position"]
    )


def incident_kpis(incidents: DataFrame) -> DataFrame:
    """Total, critical count, average confidence label and latest time."""
    score = _lookup(F.col("confidence"), CONFIDENCE_SCORE)
    agg = incidents.agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.count_if(F.col("severity") == "critical").alias("critical_count"),
        F.avg(score).alias("_score"),
        F.max("created_at").alias("_last"),
    )
    label = (
        F.when(F.col("total_incidents") == 0, F.lit("N/A"))
        .when(F.col("_score") >= 2.5, F.lit("high"))
        .when(F.col("_score") >= 1.5, F.lit("medium"))
        .otherwise(F.lit("low"))
    )
    return agg.select(
        F.col("total_incidents").cast("bigint"),
        F.col("critical_count").cast("bigint"),
        label.alias("avg_confidence"),
        F.coalesce(
            F.concat(F.date_format("_last", "yyyy-MM-dd HH:mm"), F.lit(" UTC")), F.lit("No runs yet")
        ).alias("last_run"),
    )


def severity_daily_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per created date and severity (null severity ignored)."""
    return (
        incidents.filter(F.col("severity").isNotNull())
        .groupBy(F.to_date("created_at").alias("incident_date"), "severity")
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .filter(F.col("incident_date").isNotNull())
    )


def severity_trend_dense(incidents: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Counts on the grid of the last ``days`` dates x the three severities,
    zero where none: exactly ``days * 3`` rows. The grid is generated by
    Spark from two literals (no driver-side list), and the counts are joined
    onto it; both sides are a few dozen rows."""
    spark = incidents.sparkSession
    first = as_of - dt.timedelta(days=days - 1)
    grid = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(as_of))).alias("incident_date")
    ).select("incident_date", F.explode(F.array(*[F.lit(s) for s in SEVERITIES])).alias("severity"))
    counts = severity_daily_counts(incidents)
    return grid.join(counts, ["incident_date", "severity"], "left").select(
        "incident_date", "severity", F.coalesce(F.col("incident_count"), F.lit(0)).cast("bigint").alias("incident_count")
    )


def sort_incidents(incidents: DataFrame, sort_by: str = "time", ascending: bool = False) -> DataFrame:
    """Order incidents by time, failure rate, severity rank or confidence
    rank; null keys, NaN rates and unknown labels last in both directions;
    ties by incident id. Adds the 1-based ``position``.

    The position comes from a range-partitioned numbering, so no single
    task sees every row.
    """
    if sort_by == "time":
        key = F.col("created_at")
    elif sort_by == "failure_rate":
        key = F.when(~F.isnan("failure_rate"), F.col("failure_rate"))
    elif sort_by == "severity":
        key = _lookup(F.col("severity"), SEVERITY_RANK)
    elif sort_by == "confidence":
        key = _lookup(F.col("confidence"), CONFIDENCE_RANK)
    else:
        raise ValueError(f"unknown sort key: {sort_by}")
    order = key.asc_nulls_last() if ascending else key.desc_nulls_last()
    cols = [c for c in incidents.columns if c != "position"]
    keyed = incidents.select(*cols, key.alias("_key"))
    order = F.col("_key").asc_nulls_last() if ascending else F.col("_key").desc_nulls_last()
    ranked = with_position(keyed, [order, F.col("incident_id").asc_nulls_last()])
    return ranked.select("position", *cols)


def failure_episodes(incidents: DataFrame) -> DataFrame:
    """Lasting problems: per check and column, each unbroken series of
    calendar dates with an incident, its days, its distinct incidents and its
    largest failure rate.

    Copies of an incident are folded first, then incidents into dates, both
    map-side; only the dates of a problem meet in one task.
    """
    problem = ["check_name", "column_name"]
    rate = F.col("failure_rate")
    once = incidents.groupBy(*problem, F.to_date("created_at").alias("day"), "incident_id").agg(
        F.max(F.when(~F.isnan(rate), rate)).alias("peak")
    )
    days = once.groupBy(*problem, "day").agg(F.count(F.lit(1)).alias("n"), F.max("peak").alias("peak"))
    # Within a series, the date and its rank grow alike.
    place = F.row_number().over(Window.partitionBy(*problem).orderBy("day"))
    return (
        days.withColumn("series", F.unix_date("day") - place)
        .groupBy(*problem, "series")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.sum("n").alias("incident_count"),
            F.max("peak").alias("peak_failure_rate"),
        )
        .drop("series")
    )
