"""Incidents and alerts built from failure contexts and their diagnoses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.functions import fixed_decimals, round_to, wall_clock
from tablewatch.operators.diagnosis import DIAGNOSIS_FIELDS, fallback_struct

FAILURE_SCHEMA = (
    "check_name string, check_type string, column_name string, failure_rate double, "
    "observed_value double, sample_bad_rows array<string>, run_id string, error_output string"
)
FAILURE_COLUMNS = [c.split()[0] for c in FAILURE_SCHEMA.split(", ")]


def union_failures(*sides: DataFrame | None) -> DataFrame:
    """All failures of a run in one table, duplicates kept; a side that is
    missing counts as empty and missing columns are null."""
    present = [s for s in sides if s is not None]
    if not present:
        raise ValueError("no failure tables given")
    out = None
    for side in present:
        cols = [
            F.col(c) if c in side.columns else F.lit(None).cast(t).alias(c)
            for c, t in (x.split(" ", 1) for x in FAILURE_SCHEMA.split(", "))
        ]
        side = side.select(*cols)
        out = side if out is None else out.unionByName(side)
    return out


def incident_id(run_id: Column, check_type: Column, check_name: Column, column_name: Column, failure_rate: Column) -> Column:
    """Repeatable id: hex SHA-256 of run id, check type, check name, column
    and the rate as six-decimal text, joined with '|'. Identical failures
    share an id, so storing a rerun adds nothing."""
    rate_text = round_to(failure_rate, 6).cast("decimal(38,6)").cast("string")
    return F.sha2(F.concat_ws("|", run_id, check_type, check_name, column_name, rate_text), 256)


def build_incidents(context: DataFrame, diagnoses: DataFrame | None, now: dt.datetime) -> DataFrame:
    """Flatten each context and its diagnosis into a 12-column incident.

    ``diagnoses`` carries ``incident_key`` (the context's id) and the five
    diagnosis fields; contexts without one get the fallback diagnosis.
    """
    keyed = context.withColumn(
        "incident_id",
        incident_id(F.col("run_id"), F.col("check_type"), F.col("check_name"), F.col("column_name"), F.col("failure_rate")),
    )
    if diagnoses is not None:
        diag = diagnoses.select(F.col("incident_key").alias("incident_id"), F.struct(*DIAGNOSIS_FIELDS).alias("_d")).dropDuplicates(["incident_id"])
        keyed = keyed.join(diag, "incident_id", "left")
        d = F.coalesce(F.col("_d"), fallback_struct())
    else:
        d = fallback_struct()
    keyed = keyed.withColumn("_diag", d)
    return keyed.select(
        "incident_id",
        "run_id",
        "check_name",
        "check_type",
        "column_name",
        "failure_rate",
        *[F.col(f"_diag.{f}").alias(f) for f in DIAGNOSIS_FIELDS],
        wall_clock(now).alias("created_at"),
    )


# The mark before a message's title; other labels get none.
SEVERITY_MARK = {"critical": "\u2716 ", "warning": "\u25b2 ", "info": "\u2022 "}


def alert_payloads(incidents: DataFrame, dashboard_url: str) -> DataFrame:
    """One chat message per incident, for a reader who has to decide whether
    to act now: what failed and how badly, what to try, why, who decides, and
    where it is recorded. ``payload`` is the message as JSON, eight blocks."""
    text = lambda value, kind="mrkdwn": F.struct(F.lit(kind).alias("type"), value.alias("text"))
    section = lambda value: F.struct(F.lit("section").alias("type"), text(value).alias("text"))
    named = lambda column, other: F.coalesce(F.nullif(F.col(column), F.lit("")), F.lit(other))

    mark = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in SEVERITY_MARK.items() for x in kv]), F.col("severity")), F.lit(""))
    share = F.coalesce(F.concat(fixed_decimals(F.col("failure_rate") * F.lit(100.0), 2), F.lit("% of rows")), F.lit("not measured"))
    facts = [
        F.concat(F.lit("Affected: "), share),
        F.concat(F.lit("Column: "), named("column_name", "the whole table")),
        F.concat(F.lit("Severity: "), named("severity", "not graded")),
        F.concat(F.lit("Diagnosis is "), named("confidence", "of unknown"), F.lit(" confidence")),
    ]
    review = F.when(F.col("needs_human_review"), "Do not apply the fix before someone has read the sample rows.").otherwise(
        "The fix can be applied without a review."
    )
    button = F.struct(
        F.lit("button").alias("type"),
        text(F.lit("Open the incident list"), "plain_text").alias("text"),
        F.lit(dashboard_url).alias("url"),
        F.when(F.col("severity") == "critical", "primary").otherwise("default").alias("style"),
    )
    blocks = [
        F.struct(F.lit("header").alias("type"), text(F.concat(mark, named("check_name", "a check"), F.lit(" failed")), "plain_text").alias("text")),
        F.struct(F.lit("section").alias("type"), F.array(*map(text, facts)).alias("fields")),
        section(F.concat(F.lit("Try first: "), named("suggested_fix", "no fix was suggested"))),
        section(F.concat(F.lit("Because: "), named("root_cause", "the cause is not known"))),
        section(review),
        F.struct(F.lit("divider").alias("type")),
        F.struct(
            F.lit("context").alias("type"),
            F.array(text(F.concat(F.lit("incident "), F.col("incident_id"), F.lit(" from load "), F.col("run_id")))).alias("elements"),
        ),
        F.struct(F.lit("actions").alias("type"), F.array(button).alias("elements")),
    ]
    payload = F.concat(F.lit('{"blocks":['), F.concat_ws(",", *map(F.to_json, blocks)), F.lit("]}"))
    return incidents.select("incident_id", "run_id", "severity", F.lit(len(blocks)).alias("block_count"), payload.alias("payload"))
