"""Expectation suites: declarative checks with a tolerance.

A suite is a small table of specs (type, column, bounds, ``mostly``). The
specs are read once on the driver, which is bounded configuration, and
compiled to aggregate Columns. All checks over one base table are evaluated
by a single aggregation, so a suite costs one scan however many checks it
holds; the result row is then turned into one row per check with ``inline``.

Types understood:

* ``expect_column_values_to_not_be_null``: share of missing values.
* ``expect_column_values_to_be_between``: share of values missing, below
  ``min_value`` or above ``max_value`` (inclusive, either bound optional).
* ``expect_table_row_count_to_be_between``: the row count within bounds.
* ``expect_column_proportion_of_unique_values_to_be_between``: distinct
  non-missing values over ``max(rows, 1)`` within bounds.

A value is missing when null, or NaN in a floating column. The first two
pass when the unrounded rate is at most ``1.0 - mostly`` (``mostly``
defaults to 1.0) and fail on an empty table with a null rate. Reported rates
and observed values are rounded half away from zero to 6 places. An unknown
type, or a column the target lacks, is reported as skipped with its reason.

Callers may add types of their own: a name and a rule that says which values of
the column offend. They run in the same aggregation, with the tolerance of the
first two.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablewatch.functions import is_missing, json_options, round_to
from tablewatch.operators.targets import CompiledChecks, DistinctItem, Target, counted, value_typed
from tablewatch.sources.tables import checkpointed

NOT_NULL = "expect_column_values_to_not_be_null"
BETWEEN = "expect_column_values_to_be_between"
ROW_COUNT = "expect_table_row_count_to_be_between"
UNIQUE_PROPORTION = "expect_column_proportion_of_unique_values_to_be_between"
KNOWN_TYPES = (NOT_NULL, BETWEEN, ROW_COUNT, UNIQUE_PROPORTION)
ROW_CHECKS = (NOT_NULL, BETWEEN)

# From a column to the condition under which its value offends.
Rule = Callable[[Column], Column]

# Specs are configuration; refuse a spec table that is clearly data.
MAX_SPECS = 100_000

RESULT_SCHEMA = (
    "suite_name string, position int, expectation_type string, column_name string, "
    "status string, success boolean, failure_rate double, observed_value double, skip_reason string"
)
RESULT_COLUMNS = [c.split()[0] for c in RESULT_SCHEMA.split(", ")]


@dataclass(frozen=True)
class Expectation:
    suite_name: str
    table_name: str
    position: int
    expectation_type: str
    column_name: str | None
    min_value: float | None
    max_value: float | None
    mostly: float | None
    # The rule of a type that the caller defines.
    rule: Rule | None = None

    @property
    def checks_rows(self) -> bool:
        """Whether single rows can offend the check."""
        return self.rule is not None or self.expectation_type in ROW_CHECKS


def own_kinds(kinds: dict[str, Rule] | None, built_in: tuple[str, ...]) -> dict[str, Rule]:
    """The caller's check kinds; none may take the name of a built-in one."""
    taken = sorted(set(kinds or {}) & set(built_in))
    if taken:
        raise ValueError(f"built-in checks can't be redefined: {taken}")
    return kinds or {}


def load_specs(
    expectations: DataFrame, suite_name: str | None = None, kinds: dict[str, Rule] | None = None
) -> list[Expectation]:
    """Read the (small) spec table; one spec per distinct row, in suite order.
    ``kinds`` are the caller's own expectation types."""
    kinds = own_kinds(kinds, KNOWN_TYPES)
    df = expectations
    if suite_name is not None:
        df = df.filter(F.col("suite_name") == suite_name)
    cols = ["suite_name", "table_name", "position", "expectation_type", "column_name", "min_value", "max_value", "mostly"]
    rows = df.select(*cols).distinct().limit(MAX_SPECS + 1).collect()
    if len(rows) > MAX_SPECS:
        raise ValueError(f"more than {MAX_SPECS} expectations; a spec table this large is not configuration")
    specs = [
        Expectation(
            r.suite_name,
            r.table_name,
            int(r.position),
            r.expectation_type,
            r.column_name,
            _num(r.min_value),
            _num(r.max_value),
            _num(r.mostly),
            kinds.get(r.expectation_type),
        )
        for r in rows
    ]
    return sorted(specs, key=lambda s: (s.suite_name, s.position))


def _num(v):
    if v is None:
        return None
    v = float(v)
    return None if v != v else v


def skip_reason(spec: Expectation, df: DataFrame) -> str | None:
    if spec.rule is None and spec.expectation_type not in KNOWN_TYPES:
        return f"unknown expectation type: {spec.expectation_type}"
    if spec.expectation_type == ROW_COUNT:
        return None
    if spec.column_name is None or spec.column_name not in df.columns:
        return f"column not found: {spec.column_name}"
    if spec.expectation_type == BETWEEN and not isinstance(df.schema[spec.column_name].dataType, NumericType):
        return f"column is not numeric: {spec.column_name}"
    return None


def violation(spec: Expectation, df: DataFrame) -> Column:
    """Row-level condition: this row offends the check."""
    if spec.rule is not None:
        return F.coalesce(spec.rule(F.col(spec.column_name)), F.lit(False))
    missing = is_missing(df, spec.column_name)
    if spec.expectation_type == NOT_NULL:
        return missing
    c = F.col(spec.column_name)
    cond = missing
    if spec.min_value is not None:
        cond = cond | (c < F.lit(spec.min_value))
    if spec.max_value is not None:
        cond = cond | (c > F.lit(spec.max_value))
    return cond


def checked_column(spec: Expectation) -> str | None:
    """The column that results name; row counts concern the whole table."""
    return "table" if spec.expectation_type == ROW_COUNT else spec.column_name


def _agg_name(kind: str, spec: Expectation) -> str:
    # Other characters are spelt out, so that no two suites share a name.
    suite = re.sub(r"[^A-Za-z0-9]", lambda c: f"_{ord(c[0])}_", spec.suite_name)
    return f"_{kind}_{suite}_{spec.position}"


def _result_struct(spec: Expectation, target: Target, reason: str | None) -> Column:
    """Struct of one check's result, from the aggregate columns."""
    base = [
        F.lit(spec.suite_name).cast("string").alias("suite_name"),
        F.lit(spec.position).cast("int").alias("position"),
        F.lit(spec.expectation_type).cast("string").alias("expectation_type"),
        F.lit(checked_column(spec)).cast("string").alias("column_name"),
    ]
    if reason is not None:
        return F.struct(
            *base,
            F.lit("skipped").alias("status"),
            F.lit(None).cast("boolean").alias("success"),
            F.lit(None).cast("double").alias("failure_rate"),
            F.lit(None).cast("double").alias("observed_value"),
            F.lit(reason).cast("string").alias("skip_reason"),
        )
    rows = F.col(_rows_name(target))
    t = spec.expectation_type
    if spec.checks_rows:
        rate = F.try_divide(F.col(_agg_name("bad", spec)).cast("double"), rows.cast("double"))
        mostly = 1.0 if spec.mostly is None else spec.mostly
        success = F.coalesce(rate <= (F.lit(1.0) - F.lit(mostly)), F.lit(False))
        failure_rate = round_to(rate, 6)
        observed = failure_rate
    elif t == ROW_COUNT:
        ok = F.lit(True)
        if spec.min_value is not None:
            ok = ok & (rows >= F.lit(spec.min_value))
        if spec.max_value is not None:
            ok = ok & (rows <= F.lit(spec.max_value))
        success = ok
        failure_rate = F.when(ok, F.lit(0.0)).otherwise(F.lit(1.0))
        observed = rows.cast("double")
    else:
        prop = F.col(_agg_name("distinct", spec)).cast("double") / F.greatest(rows, F.lit(1)).cast("double")
        low = F.lit(0.0 if spec.min_value is None else spec.min_value)
        above = F.lit(False) if spec.max_value is None else prop > F.lit(spec.max_value)
        success = (prop >= low) & ~above
        failure_rate = F.when(success, F.lit(0.0)).when(above, F.lit(1.0)).otherwise(round_to(F.lit(1.0) - prop, 6))
        observed = round_to(prop, 6)
    return F.struct(
        *base,
        F.when(success, F.lit("passed")).otherwise(F.lit("failed")).alias("status"),
        success.alias("success"),
        failure_rate.cast("double").alias("failure_rate"),
        observed.cast("double").alias("observed_value"),
        F.lit(None).cast("string").alias("skip_reason"),
    )


def _rows_name(target: Target) -> str:
    return f"_rows_{target.name}"


def _aggregates(spec: Expectation, target: Target) -> list[Column]:
    df = target.base
    if spec.checks_rows:
        return [F.count_if(target.within(violation(spec, df))).alias(_agg_name("bad", spec))]
    return []


def distinct_and_rows(target: Target, column: str, group: list[Column] | None, distinct_name: str, rows_name: str) -> DataFrame:
    """Distinct non-missing values of ``column`` and the target's row count
    (per group), in one pass: rows are counted per (group, value) with a
    one-long buffer, then the values are counted. Keeping distinct counts
    out of the fused aggregate stops Spark from keying every other check's
    buffer by the distinct column."""
    df = target.base
    present = target.within(~is_missing(df, column))
    keys = list(group or [])
    per_value = df.groupBy(*keys, F.when(present, F.col(column)).alias("_v")).agg(
        F.count_if(target.within(F.lit(True))).alias("_n")
    )
    names = [per_value.columns[i] for i in range(len(keys))]
    return per_value.groupBy(*names).agg(
        F.sum("_n").alias(rows_name), F.count("_v").alias(distinct_name)
    )


def compile_checks(
    checks: list[tuple[Expectation, Target]],
    group: list[Column] | None = None,
) -> CompiledChecks:
    """Compile checks whose targets share one base DataFrame. Row-level
    checks and row counts become aggregates of one aggregation; each
    distinct-count check is a separate pass."""
    if not checks:
        raise ValueError("no checks to evaluate")
    base = checks[0][1].base
    targets = {}
    for _, target in checks:
        targets.setdefault(target.name, target)
    aggs: list[Column] = [F.count_if(t.within(F.lit(True))).alias(_rows_name(t)) for t in targets.values()]
    structs = []
    separate = []
    items, columns, distinct_structs = [], {}, []
    for spec, target in checks:
        reason = skip_reason(spec, target.base)
        if reason is None and spec.expectation_type == UNIQUE_PROPORTION:
            if group:
                rows = distinct_and_rows(target, spec.column_name, group, _agg_name("distinct", spec), _rows_name(target))
                names = [rows.columns[i] for i in range(len(group))]
                separate.append(rows.select(*names, F.inline(F.array(_result_struct(spec, target, None)))))
                continue
            key = _agg_name("distinct", spec)
            items.append(DistinctItem(key, target, spec.column_name, ~is_missing(base, spec.column_name)))
            columns[key] = counted(f"d:{key}").alias(key)
            columns[_rows_name(target)] = counted(f"rows:{target.name}").alias(_rows_name(target))
            distinct_structs.append(_result_struct(spec, target, None))
            continue
        if reason is None:
            aggs.extend(_aggregates(spec, target))
        structs.append(_result_struct(spec, target, reason))
    return CompiledChecks(
        base, aggs, structs, separate, list(group or []), items, list(columns.values()), distinct_structs
    )


def evaluate(
    checks: list[tuple[Expectation, Target]],
    group: list[Column] | None = None,
) -> DataFrame:
    """Evaluate checks whose targets share one base DataFrame. With
    ``group``, every group is checked as a whole table and the group
    columns lead each result row."""
    return compile_checks(checks, group).result()


def compile_by_base(specs: list[Expectation], targets: dict[str, Target]) -> tuple[list[CompiledChecks], list[Expectation]]:
    """Compiled checks per distinct base table, and the specs whose target
    table is unknown."""
    by_base: dict[int, list[tuple[Expectation, Target]]] = {}
    unknown: list[Expectation] = []
    for spec in specs:
        target = targets.get(spec.table_name)
        if target is None:
            unknown.append(spec)
            continue
        by_base.setdefault(id(target.base), []).append((spec, target))
    return [compile_checks(c) for c in by_base.values()], unknown


def unknown_target_rows(spark, unknown: list[Expectation]) -> DataFrame:
    rows = [
        (s.suite_name, s.position, s.expectation_type, s.column_name, "skipped", None, None, None,
         f"unknown table: {s.table_name}")
        for s in unknown
    ]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def run_checks(specs: list[Expectation], targets: dict[str, Target], group: list[Column] | None = None) -> DataFrame:
    """Evaluate specs against named targets: one aggregation per distinct
    base table, the per-base results unioned. A spec whose target is unknown
    is skipped."""
    by_base: dict[int, list[tuple[Expectation, Target]]] = {}
    unknown: list[Expectation] = []
    for spec in specs:
        target = targets.get(spec.table_name)
        if target is None:
            unknown.append(spec)
            continue
        by_base.setdefault(id(target.base), []).append((spec, target))
    parts = [evaluate(checks, group) for checks in by_base.values()]
    if unknown:
        if group:
            raise ValueError(f"unknown target tables: {sorted({s.table_name for s in unknown})}")
        parts.append(unknown_target_rows(next(iter(targets.values())).base.sparkSession, unknown))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_every_check(specs: list[Expectation], targets: dict[str, Target]) -> DataFrame:
    """:func:`run_checks`, computed at once. If a value of some column can't be
    read, the checks run one by one, each over its own columns, and only those
    that still can't run are skipped."""
    spark = next(iter(targets.values())).base.sparkSession
    if not specs:
        return spark.createDataFrame([], RESULT_SCHEMA)
    try:
        return checkpointed(run_checks(specs, targets).select(*RESULT_COLUMNS))
    except PySparkException:
        rows = []
    for spec in specs:
        try:
            rows += run_checks([spec], targets).select(*RESULT_COLUMNS).collect()
        except PySparkException as err:
            reason = f"a value can't be read: {err.getCondition()}"
            rows.append((spec.suite_name, spec.position, spec.expectation_type, checked_column(spec), "skipped", None, None, None, reason))
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def run_suite(
    expectations: DataFrame, targets: dict[str, Target], suite_name: str, kinds: dict[str, Rule] | None = None
) -> DataFrame:
    """Every expectation of one suite over its whole target, one row each.
    ``kinds`` are the caller's own expectation types."""
    specs = load_specs(expectations, suite_name, kinds)
    if not specs:
        spark = expectations.sparkSession
        return spark.createDataFrame([], RESULT_SCHEMA)
    return run_checks(specs, targets).select(*RESULT_COLUMNS)


def all_suites(expectations: DataFrame, targets: dict[str, Target]) -> DataFrame:
    """Every suite against its own target in one job; suites sharing a base
    table share its scan."""
    specs = load_specs(expectations)
    return run_checks(specs, targets).select(*RESULT_COLUMNS)


def suite_by_day(expectations: DataFrame, targets: dict[str, Target], suite_name: str, date_column: str) -> DataFrame:
    """A suite evaluated separately for each calendar date of ``date_column``
    that the target's rows have (null dates form one group)."""
    specs = load_specs(expectations, suite_name)
    targets = {name: replace(t, base=t.rows(), condition=None) for name, t in targets.items()}
    out = run_checks(specs, targets, group=[F.to_date(F.col(date_column)).alias("trip_date")])
    return out.select(
        "trip_date", "position", "expectation_type", "column_name", "status", "success", "failure_rate", "observed_value"
    )


def suite_summary(results: DataFrame, expectations: DataFrame, run_id: str) -> DataFrame:
    """Per suite: passed, failed and skipped counts, and success when none failed."""
    tables = expectations.groupBy("suite_name").agg(F.min("table_name").alias("table_name"))
    counts = results.groupBy("suite_name").agg(
        F.count_if(F.col("status") == "passed").alias("passed"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
    )
    return counts.join(tables, "suite_name", "left").select(
        "suite_name",
        "table_name",
        F.lit(run_id).alias("run_id"),
        (F.col("passed") + F.col("failed")).alias("total_expectations"),
        "passed",
        "failed",
        "skipped",
        (F.col("failed") == 0).alias("success"),
    )


def offending_samples(specs: list[Expectation], targets: dict[str, Target], limit: int = 10) -> DataFrame | None:
    """Up to ``limit`` offending rows per check of single rows, in target
    key order: suite_name, position, sample_rank and the row as JSON plus its
    key columns. Pass only the checks that failed.

    Checks whose targets share a base table take one pass over it. Only the
    key and a hash of each offending row are ranked, and Spark cuts the ranks
    before the shuffle. A second pass fetches the chosen rows: at most
    ``limit`` per check, so they can be broadcast.
    """
    by_base: dict[int, list[tuple[Expectation, Target]]] = {}
    for spec in specs:
        target = targets.get(spec.table_name)
        if target is None or not spec.checks_rows or skip_reason(spec, target.base) is not None:
            continue
        by_base.setdefault(id(target.base), []).append((spec, target))
    parts = []
    for group in by_base.values():
        base = group[0][1].base
        key = group[0][1].key
        check = lambda s: F.struct(F.lit(s.suite_name).alias("suite_name"), F.lit(s.position).alias("position"))
        tags = F.array(*[F.when(t.within(violation(s, base)), check(s)) for s, t in group])
        # Rows that share a key are told apart by their values.
        row = F.xxhash64(*[F.col(c) for c in base.columns])
        offending = base.select(
            *[F.col(k).alias(f"_key{i}") for i, k in enumerate(key)], row.alias("_hash"),
            F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("_check"),
        ).select("_check.suite_name", "_check.position", "_hash", *[f"_key{i}" for i in range(len(key))])
        order = [F.col(f"_key{i}").asc_nulls_last() for i in range(len(key))]
        w = Window.partitionBy("suite_name", "position").orderBy(*order, "_hash")
        chosen = offending.withColumn("sample_rank", F.row_number().over(w)).filter(F.col("sample_rank") <= limit)
        same = row == F.col("_hash")
        for i, k in enumerate(key):
            same = same & F.col(k).eqNullSafe(F.col(f"_key{i}"))
        # Read once by every task, so computed first.
        fetched = base.join(F.broadcast(chosen), same).dropDuplicates(["suite_name", "position", "sample_rank"])
        parts.append(
            fetched.select(
                "suite_name", "position", "sample_rank",
                F.to_json(F.struct(*base.columns), json_options()).alias("row_json"),
                *[F.col(k) for k in key],
            )
        )
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _failed(specs: list[Expectation], results: DataFrame) -> list[Expectation]:
    """The specs whose check failed; results are one row per spec."""
    failed = {(r.suite_name, r.position) for r in results.filter(F.col("status") == "failed").select("suite_name", "position").collect()}
    return [s for s in specs if (s.suite_name, s.position) in failed]


def sample_bad_rows(expectations: DataFrame, targets: dict[str, Target], suite_name: str, limit: int = 10) -> DataFrame:
    """First offending rows of each failed not-null or range check of a suite."""
    specs = load_specs(expectations, suite_name)
    samples = offending_samples(_failed(specs, run_checks(specs, targets)), targets, limit) if specs else None
    spark = expectations.sparkSession
    schema = "suite_name string, position int, sample_rank int, trip_id bigint, _loaded_at timestamp_ntz"
    if samples is None:
        return spark.createDataFrame([], schema)
    return samples.select(
        "suite_name", "position", F.col("sample_rank").cast("int"), "trip_id", "_loaded_at"
    )


FAILURE_SCHEMA = (
    "check_name string, check_type string, column_name string, failure_rate double, "
    "observed_value double, sample_bad_rows array<string>, run_id string, error_output string"
)


def suite_failures(
    expectations: DataFrame,
    targets: dict[str, Target],
    run_id: str,
    suite_name: str | None = None,
    limit: int = 10,
    results: DataFrame | None = None,
    kinds: dict[str, Rule] | None = None,
) -> DataFrame:
    """One failure record per failed expectation, with up to ``limit``
    offending rows as JSON objects for checks of single rows. ``results`` may
    pass the suites' results when they are computed already; ``kinds`` are
    the caller's own expectation types."""
    specs = load_specs(expectations, suite_name, kinds)
    spark = expectations.sparkSession
    if not specs:
        return spark.createDataFrame([], FAILURE_SCHEMA)
    results = checkpointed(run_checks(specs, targets) if results is None else results)
    failed = results.filter(F.col("status") == "failed")
    samples = offending_samples(_failed(specs, results), targets, limit)
    try:
        samples = samples and checkpointed(samples)
    except PySparkException:
        # A row that can't be read in full stops the samples, not the failures.
        samples = None
    if samples is not None:
        lists = samples.groupBy("suite_name", "position").agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("sample_rank", "row_json"))),
                lambda s: s["row_json"],
            ).alias("sample_bad_rows")
        )
        failed = failed.join(lists, ["suite_name", "position"], "left")
    else:
        failed = failed.withColumn("sample_bad_rows", F.lit(None).cast("array<string>"))
    return failed.select(
        F.col("expectation_type").alias("check_name"),
        F.lit("expectation").alias("check_type"),
        "column_name",
        "failure_rate",
        "observed_value",
        F.coalesce(F.col("sample_bad_rows"), F.array().cast("array<string>")).alias("sample_bad_rows"),
        F.lit(run_id).alias("run_id"),
        F.lit(None).cast("string").alias("error_output"),
    )


def validation_sample(target: Target, limit: int) -> Target:
    """The target cut to its first ``limit`` rows in key order."""
    rows = target.rows().orderBy(*[F.col(k).asc_nulls_last() for k in target.key]).limit(limit)
    return Target(target.name, rows, None, target.key)


def _pass_rule(rate: Column, mostly: float | None) -> Column:
    return F.coalesce(rate <= (F.lit(1.0) - F.lit(1.0 if mostly is None else mostly)), F.lit(False))


def expect_not_null(target: Target, mostly: float | None = 1.0) -> DataFrame:
    """Missing share of every column of the target, in one aggregation."""
    rows = target.rows()
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_missing(rows, c)).alias(f"_m{i}") for i, c in enumerate(rows.columns)
    ]
    structs = []
    for i, c in enumerate(rows.columns):
        rate = F.try_divide(F.col(f"_m{i}").cast("double"), F.col("_rows").cast("double"))
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_rows").cast("bigint").alias("row_count"),
                F.col(f"_m{i}").cast("bigint").alias("missing_count"),
                round_to(rate, 6).alias("failure_rate"),
                _pass_rule(rate, mostly).alias("success"),
            )
        )
    return rows.agg(*aggs).select(F.inline(F.array(*structs)))


def expect_between(
    target: Target, column: str, min_value: float | None, max_value: float | None, mostly: float | None
) -> DataFrame:
    """Share of rows missing or outside inclusive bounds, for one column."""
    rows = target.rows()
    spec = Expectation("", target.name, 0, BETWEEN, column, min_value, max_value, mostly)
    agg = rows.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(violation(spec, rows)).alias("bad_count"))
    rate = F.try_divide(F.col("bad_count").cast("double"), F.col("row_count").cast("double"))
    return agg.select(
        F.lit(column).alias("column_name"),
        F.col("row_count").cast("bigint"),
        F.col("bad_count").cast("bigint"),
        round_to(rate, 6).alias("failure_rate"),
        _pass_rule(rate, mostly).alias("success"),
    )


def expect_row_count(target: Target, min_value: float | None, max_value: float | None) -> DataFrame:
    """The row count against optional bounds."""
    rows = target.rows()
    agg = rows.agg(F.count(F.lit(1)).alias("row_count"))
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & (F.col("row_count") >= F.lit(min_value))
    if max_value is not None:
        ok = ok & (F.col("row_count") <= F.lit(max_value))
    return agg.select(
        F.col("row_count").cast("bigint"),
        ok.alias("success"),
        F.when(ok, F.lit(0.0)).otherwise(F.lit(1.0)).alias("failure_rate"),
    )


def expect_unique_proportion(
    target: Target, column: str, min_value: float | None, max_value: float | None
) -> DataFrame:
    """Distinct non-missing values over max(rows, 1), against optional bounds."""
    rows = target.rows()
    agg = rows.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.when(~is_missing(rows, column), F.col(column))).alias("distinct_count"),
    )
    prop = F.col("distinct_count").cast("double") / F.greatest(F.col("row_count"), F.lit(1)).cast("double")
    low = F.lit(0.0 if min_value is None else min_value)
    above = F.lit(False) if max_value is None else prop > F.lit(max_value)
    success = (prop >= low) & ~above
    return agg.select(
        F.lit(column).alias("column_name"),
        F.col("distinct_count").cast("bigint"),
        F.col("row_count").cast("bigint"),
        round_to(prop, 6).alias("observed_value"),
        success.alias("success"),
        F.when(success, F.lit(0.0)).when(above, F.lit(1.0)).otherwise(round_to(F.lit(1.0) - prop, 6)).alias("failure_rate"),
    )


def distinct_sketches(target: Target, precision: int = 14) -> DataFrame:
    """One row: the target's ``rows`` and per column a sketch of its distinct
    non-missing values, all from one aggregation. Store it for each load; see
    :func:`merged_sketches`. ``precision`` 14 errs by about 1%."""
    rows = target.rows()
    value = lambda c: F.when(~is_missing(rows, c), F.xxhash64(value_typed(rows, c)))
    return rows.agg(F.count(F.lit(1)).alias("rows"), *[F.hll_sketch_agg(value(c), precision).alias(f"sketch_{c}") for c in rows.columns])


def merged_sketches(sketches: DataFrame) -> DataFrame:
    """The sketches of several loads as one, without reading their rows again."""
    return sketches.agg(F.sum("rows").alias("rows"), *[F.hll_union_agg(c).alias(c) for c in sketches.columns if c != "rows"])


def approx_unique_proportions(target: Target) -> DataFrame:
    """Approximate distinct non-missing values of every column, and their
    share of the rows."""
    return sketched_proportions(distinct_sketches(target))


def sketched_proportions(sketches: DataFrame) -> DataFrame:
    """Distinct values and their share per column, from one row of sketches."""
    found = lambda c: F.coalesce(F.hll_sketch_estimate(c), F.lit(0)).cast("bigint")
    columns = [
        F.struct(
            F.lit(c.removeprefix("sketch_")).alias("column_name"),
            found(c).alias("approx_distinct"),
            F.col("rows").alias("row_count"),
            (found(c).cast("double") / F.greatest("rows", F.lit(1)).cast("double")).alias("observed_value"),
        )
        for c in sketches.columns
        if c != "rows"
    ]
    return sketches.select(F.inline(F.array(*columns)))
