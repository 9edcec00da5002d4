"""Incident enrichment: history trends, model attribution, sanitised samples
and the diagnosis context and request text of each failure.

Everything is a join or aggregation over a failures table; nothing loops
over failures on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch import presets
from tablewatch.functions import fixed_decimals, iso_utc_text, round_to, wall_clock
from tablewatch.sources.tables import checkpointed

TREND_TYPE = "array<struct<date:string,avg_failure_rate:double>>"
MODEL_NOT_FOUND = "Model SQL not found."
# Column names that one automaton looks for. More names make more blocks, and
# every model text is read once per block.
NAMES_PER_BLOCK = 100_000


def failure_trend_7d(incidents: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Mean failure rate per (column, check, created date) from
    ``as_of - days`` 00:00 up to, not including, ``as_of + 1 day`` 00:00;
    null and NaN rates skipped, rounded to 6 places."""
    lo = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    hi = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    created = F.col("created_at")
    rate = F.when(~F.isnan("failure_rate"), F.col("failure_rate"))
    return (
        incidents.filter(
            F.col("column_name").isNotNull()
            & (created >= wall_clock(lo))
            & (created < wall_clock(hi))
        )
        .groupBy("column_name", "check_name", F.to_date(created).alias("trend_date"))
        .agg(round_to(F.avg(rate), 6).alias("avg_failure_rate"))
    )


def attach_trend(failures: DataFrame, trend: DataFrame) -> DataFrame:
    """Each distinct (column, check) of the failures with its trend points in
    date order, and whether any exist. A null column gets an empty trend."""
    keys = failures.select("column_name", "check_name").distinct()
    points = trend.select(
        "column_name",
        "check_name",
        F.struct(F.date_format("trend_date", "yyyy-MM-dd").alias("date"), F.col("avg_failure_rate")).alias("_pt"),
    )
    joined = keys.join(points, ["column_name", "check_name"], "left")
    return joined.groupBy("column_name", "check_name").agg(
        F.array_sort(F.collect_list("_pt")).cast(TREND_TYPE).alias("recent_trend_7d")
    ).select("column_name", "check_name", "recent_trend_7d", (F.size("recent_trend_7d") > 0).alias("trend_available"))


def _occurrences(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Per text the positions of the names in it, with how often each occurs
    without overlapping itself. One automaton finds all names of a block in a
    single pass over a text."""
    known, automaton = None, None
    for text_part, names_part in texts:
        found = []
        for text, names in zip(text_part, names_part):
            names = names.as_py()
            if names != known:
                known, automaton, places = names, ahocorasick.Automaton(), {}
                for place, name in enumerate(names):
                    places.setdefault(name, []).append(place)
                for name, same in places.items():
                    automaton.add_word(name, (len(name), same))
                automaton.make_automaton()
            counts: dict[int, int] = {}
            ends: dict[int, int] = {}
            for last, (size, same) in automaton.iter(text.as_py()):
                if last - size >= ends.get(same[0], -1):
                    ends[same[0]] = last
                    for place in same:
                        counts[place] = counts.get(place, 0) + 1
            found.append([{"place": place, "n": n} for place, n in counts.items()])
        yield pa.array(found, pa.list_(pa.struct([("place", pa.int32()), ("n", pa.int64())])))


def _occurrence_scores(names: DataFrame, models: DataFrame) -> DataFrame:
    """(column_name, model_name, occurrences) for every pair with at least one
    non-overlapping, case-insensitive occurrence of the name in the model's
    text. Zero pairs are never emitted."""
    names = names.filter(F.length("column_name") > 0)
    blocks = max(1, -(-names.count() // NAMES_PER_BLOCK))
    block = F.pmod(F.xxhash64("column_name"), F.lit(blocks)).alias("block")
    lists = names.groupBy(block).agg(F.array_sort(F.collect_list("column_name")).alias("names"))
    texts = models.where(F.col("definition").isNotNull()).select(
        "model_name", F.lower("definition").alias("text"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    )
    count = F.arrow_udf(_occurrences, "array<struct<place:int,n:bigint>>")
    found = texts.join(lists, "block").select(
        "model_name", "names", count(F.col("text"), F.transform("names", F.lower)).alias("found")
    )
    found = found.select("model_name", "names", F.explode("found").alias("hit"))
    return found.select(F.col("names")[F.col("hit.place")].alias("column_name"), "model_name", F.col("hit.n").alias("occurrences"))


def attribute_model(columns: DataFrame, models: DataFrame, default_model: str = presets.STAGED_MODEL) -> DataFrame:
    """For each distinct non-null column name, the model whose definition
    mentions it most often (ties to the smallest model name); when no model
    mentions it, ``default_model`` with 0 occurrences. ``model_sql`` is the
    chosen model's text, or a not-found note when that model is absent.

    The names stay data: they meet the texts in blocks, and any number of them
    is handled exactly. An empty name occurs nowhere.
    """
    names_df = checkpointed(columns.filter(F.col("column_name").isNotNull()).select("column_name").distinct())
    scores = _occurrence_scores(names_df, models)
    w = Window.partitionBy("column_name").orderBy(F.col("occurrences").desc(), F.col("model_name").asc())
    best = scores.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")
    chosen = names_df.join(best, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("model_name"), F.lit(default_model)).alias("model_name"),
        F.coalesce(F.col("occurrences"), F.lit(0)).cast("bigint").alias("occurrences"),
    )
    texts = models.select("model_name", F.col("definition").alias("model_sql"))
    return chosen.join(texts, "model_name", "left").select(
        "column_name", "model_name", "occurrences", F.coalesce(F.col("model_sql"), F.lit(MODEL_NOT_FOUND)).alias("model_sql")
    )


def sanitize_sample_array(samples: Column, max_rows: int = 10, max_chars: int = 120) -> Column:
    """The first ``max_rows`` JSON objects, each with every string value cut
    to ``max_chars`` characters; other values unchanged. Null becomes empty."""
    def cut(sample: Column) -> Column:
        fields = F.from_json(sample, "map<string,variant>")
        trimmed = F.transform_values(
            fields,
            lambda _k, v: F.when(
                F.schema_of_variant(v) == "STRING",
                F.substring(v.cast("string"), 1, max_chars).cast("variant"),
            ).otherwise(v),
        )
        return F.to_json(trimmed)

    kept = F.slice(F.coalesce(samples, F.array().cast("array<string>")), 1, max_rows)
    return F.transform(kept, cut)


def sanitize_samples(failures: DataFrame) -> DataFrame:
    out = failures.select("check_name", "column_name", sanitize_sample_array(F.col("sample_bad_rows")).alias("sample_bad_rows"))
    return out.withColumn("sample_count", F.size("sample_bad_rows").cast("int"))


CONTEXT_SCHEMA = (
    "run_id string, run_timestamp string, check_name string, check_type string, column_name string, "
    "failure_rate double, failure_rate_pct string, sample_bad_rows array<string>, sample_bad_rows_count int, "
    "model_sql string, recent_trend_7d array<struct<date:string,avg_failure_rate:double>>, trend_available boolean"
)


def build_context(
    failures: DataFrame,
    incidents: DataFrame,
    models: DataFrame,
    run_id: str,
    now: dt.datetime,
    as_of: dt.date,
    default_model: str = presets.STAGED_MODEL,
) -> DataFrame:
    """The diagnosis context of every failure: names defaulted to 'unknown',
    the rate to 6 places and as a percentage label, sanitised samples, the
    likely model's text and the recent trend of the same column and check.

    Trends and attributions are computed once per distinct (column, check)
    and joined back, so the work grows with distinct keys, not failures.
    """
    base = failures.select(
        F.col("column_name").alias("_column"),
        F.col("check_name").alias("_check"),
        F.coalesce("check_name", F.lit("unknown")).alias("check_name"),
        F.coalesce("check_type", F.lit("unknown")).alias("check_type"),
        F.coalesce("column_name", F.lit("unknown")).alias("column_name"),
        F.coalesce("failure_rate", F.lit(0.0)).alias("_rate"),
        sanitize_sample_array(F.col("sample_bad_rows")).alias("sample_bad_rows"),
    )
    # By the names as they came: a missing name has no history.
    trend = attach_trend(failures, failure_trend_7d(incidents, as_of)).select(
        F.col("column_name").alias("_column"), F.col("check_name").alias("_check"), "recent_trend_7d", "trend_available"
    )
    attributed = attribute_model(base, models, default_model).select("column_name", "model_sql")
    ctx = base.join(trend, ["_column", "_check"], "left").join(attributed, "column_name", "left")
    return ctx.select(
        F.lit(run_id).alias("run_id"),
        iso_utc_text(wall_clock(now)).alias("run_timestamp"),
        "check_name",
        "check_type",
        "column_name",
        round_to(F.col("_rate"), 6).alias("failure_rate"),
        F.concat(fixed_decimals(F.col("_rate") * F.lit(100.0), 2), F.lit("%")).alias("failure_rate_pct"),
        "sample_bad_rows",
        F.size("sample_bad_rows").cast("int").alias("sample_bad_rows_count"),
        F.coalesce("model_sql", F.lit(MODEL_NOT_FOUND)).alias("model_sql"),
        F.coalesce("recent_trend_7d", F.array().cast(TREND_TYPE)).alias("recent_trend_7d"),
        F.coalesce("trend_available", F.lit(False)).alias("trend_available"),
    )


# What an answer may say, and how to grade a failure: by what this engine does
# with the rows it concerns.
ANSWER = """\
Answer with a single JSON object:
* severity - one of
    info: the feed always has about this share of such rows, nobody needs to act today
    warning: staging drops these rows, so the daily mart is thinner than it should be
    critical: these rows reach the daily mart, or a whole day is missing from it
* root_cause - text: what went wrong, and where it entered
* suggested_fix - text: the first change to try
* confidence - high if the rows below prove the cause, medium if they fit it, else low
* needs_human_review - true if the fix could lose data, else false"""


def _compared_with_before(rate: Column, trend: Column) -> Column:
    """How today's rate stands against the mean of the days before."""
    total = F.aggregate(trend, F.lit(0.0), lambda sum_, day: sum_ + F.coalesce(day["avg_failure_rate"], F.lit(0.0)))
    times = F.try_divide(rate, F.try_divide(total, F.size(trend).cast("double")))
    return (
        F.when(times > 1.5, F.concat(fixed_decimals(times, 1), F.lit(" times the mean of these days: it is getting worse.")))
        .when(times < 0.67, F.lit("Well below the mean of these days: it is getting better."))
        .otherwise(F.lit("About the mean of these days: a lasting fault."))
    )


def render_report(context: DataFrame) -> DataFrame:
    """The diagnosis request text of each failure context.

    It opens with what is asked and how to answer, severity guide included.
    Then comes the evidence: the failure in one sentence, its days before and
    whether it is getting worse, the rows that fail, and the SQL that most
    likely made the column.
    """
    kind = F.when(F.col("check_type") == "contract", "allows no bad row").otherwise("allows a share of bad rows")
    failure = F.format_string(
        "%s of `%s` break the check `%s`, which %s. Found by run %s at %s.",
        "failure_rate_pct", "column_name", "check_name", kind, "run_id", "run_timestamp",
    )
    day = lambda p: F.concat(F.lit("* "), p["date"], F.lit(" "), fixed_decimals(p["avg_failure_rate"], 4))
    before = F.when(
        F.col("trend_available"),
        F.concat_ws("\n", F.transform("recent_trend_7d", day), _compared_with_before(F.col("failure_rate"), F.col("recent_trend_7d"))),
    ).otherwise("This column has not failed this check in the last week.")
    rows = F.when(F.size("sample_bad_rows") > 0, F.array_join("sample_bad_rows", "\n")).otherwise(
        "None: the check concerns the table as a whole, or only counts were kept."
    )
    part = lambda title, body: F.concat(F.lit(f"## {title}\n"), body)
    text = F.concat_ws(
        "\n\n",
        F.format_string("Why does `%s` fail, and what should be changed first?", "column_name"),
        F.lit(ANSWER),
        part("The failure", failure),
        part("The days before", before),
        part("Rows that fail", rows),
        part("Where the column comes from", F.concat(F.lit("```sql\n"), F.col("model_sql"), F.lit("\n```"))),
    )
    return context.select("run_id", "check_name", "check_type", "column_name", "failure_rate", text.alias("report_text"))
