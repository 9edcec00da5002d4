"""Column contracts: declared tests per model column, with zero tolerance.

A test fails when any row offends it. Test types:

* ``not_null``: rows whose value is null (NaN is a value).
* ``unique``: non-null rows minus distinct non-null values.
* ``accepted_values``: rows whose non-null value is outside a list; with
  ``quote`` false values compare as numbers, otherwise as exact text.
* ``expression_is_true``: rows where ``<column> <expression>`` is false; a
  null result passes.
* ``positive_value``: rows whose non-null value is ``<= 0``.

Callers may add types of their own: a name and a rule that says which values of
the column offend.

Like the suites, every test over one model is one aggregate of a single
aggregation, so a model costs one scan. The detail listings (offending
values, repeated values, non-positive rows) explode each row once per test
it offends and group by (test, value), so one pass serves every test and
the grouping is combined map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, FractionalType, NumericType, TimestampNTZType, TimestampType

from tablewatch.functions import round_to
from tablewatch.operators.expectations import Rule, own_kinds
from tablewatch.operators.targets import CompiledChecks, DistinctItem, Target, counted, value_typed
from tablewatch.sources.tables import checkpointed

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
EXPRESSION = "expression_is_true"
POSITIVE = "positive_value"
KNOWN_TESTS = (NOT_NULL, UNIQUE, ACCEPTED_VALUES, EXPRESSION, POSITIVE)
MAX_TESTS = 100_000

RESULT_SCHEMA = (
    "test_id string, model_name string, column_name string, test_name string, "
    "status string, failing_rows bigint, failure_rate double"
)
RESULT_COLUMNS = [c.split()[0] for c in RESULT_SCHEMA.split(", ")]
BUILD_TEST = "build_models"


@dataclass(frozen=True)
class ColumnTest:
    test_id: str
    model_name: str
    column_name: str
    test_name: str
    accepted_values: tuple[str, ...] | None
    quote: bool | None
    expression: str | None
    # The rule of a type that the caller defines.
    rule: Rule | None = None


def load_tests(column_tests: DataFrame, kinds: dict[str, Rule] | None = None) -> list[ColumnTest]:
    """Read the (small) declared tests table. ``kinds`` are the caller's own
    test types."""
    kinds = own_kinds(kinds, KNOWN_TESTS)
    cols = ["test_id", "model_name", "column_name", "test_name", "accepted_values", "quote", "expression"]
    rows = column_tests.select(*cols).limit(MAX_TESTS + 1).collect()
    if len(rows) > MAX_TESTS:
        raise ValueError(f"more than {MAX_TESTS} column tests; a test table this large is not configuration")
    tests = [
        ColumnTest(
            r.test_id,
            r.model_name,
            r.column_name,
            r.test_name,
            None if r.accepted_values is None else tuple(r.accepted_values),
            r.quote,
            r.expression,
            kinds.get(r.test_name),
        )
        for r in rows
    ]
    return sorted(tests, key=lambda t: t.test_id)


def _accepted(test: ColumnTest, df: DataFrame) -> Column:
    c = F.col(test.column_name)
    values = [v for v in (test.accepted_values or ()) if v is not None]
    if test.quote is False:
        # A value that is not a number equals no listed number.
        numbers = [float(v) for v in values]
        return F.coalesce(c.try_cast("double").isin(numbers), F.lit(False))
    return F.coalesce(c.cast("string").isin(values), F.lit(False))


def skip_reason(test: ColumnTest, target: Target | None) -> str | None:
    if test.rule is None and test.test_name not in KNOWN_TESTS:
        return f"unknown test: {test.test_name}"
    if target is None:
        return f"unknown model: {test.model_name}"
    df = target.base
    if test.column_name not in df.columns:
        return f"column not found: {test.column_name}"
    if test.test_name == ACCEPTED_VALUES and test.quote is False:
        try:
            [float(v) for v in (test.accepted_values or ()) if v is not None]
        except ValueError:
            return "accepted values are not numbers"
    if test.test_name == POSITIVE and not isinstance(df.schema[test.column_name].dataType, NumericType):
        return f"column is not numeric: {test.column_name}"
    if test.test_name == EXPRESSION:
        try:
            df.select(_expression(test)).schema
        except (AnalysisException, Exception) as err:
            return f"invalid expression: {type(err).__name__}"
    return None


def _expression(test: ColumnTest) -> Column:
    return F.expr(f"`{test.column_name}` {test.expression}")


def offends(test: ColumnTest, df: DataFrame) -> Column:
    """Row-level condition: this row counts against the test (for ``unique``,
    only non-null rows, which all count toward the total)."""
    c = F.col(test.column_name)
    if test.rule is not None:
        return F.coalesce(test.rule(c), F.lit(False))
    if test.test_name == NOT_NULL:
        return c.isNull()
    if test.test_name == ACCEPTED_VALUES:
        return c.isNotNull() & ~_accepted(test, df)
    if test.test_name == EXPRESSION:
        return F.coalesce(~_expression(test), F.lit(False))
    if test.test_name == POSITIVE:
        return c.isNotNull() & (c <= F.lit(0))
    return c.isNotNull()


def _name(test: ColumnTest, kind: str) -> str:
    return f"_test_{kind}_{abs(hash(test.test_id))}"


def _repeats(test: ColumnTest, target: Target, group: list[Column]) -> DataFrame:
    """The result of a uniqueness test in every group. Rows are first counted
    per value, so that a frequent value is one row of the shuffle."""
    base = target.base
    value = F.when(target.within(F.col(test.column_name).isNotNull()), value_typed(base, test.column_name))
    values = base.groupBy(*group, value.alias("_v")).agg(F.count_if(target.within(F.lit(True))).alias("_n"))
    names = values.columns[: len(group)]
    present = F.coalesce(F.sum(F.when(F.col("_v").isNotNull(), F.col("_n"))), F.lit(0))
    totals = values.groupBy(*names).agg(F.sum("_n").alias("_rows"), (present - F.count("_v")).alias("_repeats"))
    return totals.select(*names, F.inline(F.array(_result(test, F.col("_repeats"), F.col("_rows")))))


def compile_tests(
    tests: list[ColumnTest], targets: dict[str, Target], group: list[Column] | None = None
) -> tuple[list[CompiledChecks], list[tuple[ColumnTest, str]]]:
    """Tests compiled per distinct base table (one aggregation each; each
    uniqueness test a pass of its own), and the tests that are skipped with
    their reasons. With ``group``, every group is tested as a whole table and
    the group columns lead each result row."""
    by_base: dict[int, list[tuple[ColumnTest, Target]]] = {}
    skipped: list[tuple[ColumnTest, str]] = []
    for test in tests:
        target = targets.get(test.model_name)
        reason = skip_reason(test, target)
        if reason is not None:
            skipped.append((test, reason))
            continue
        by_base.setdefault(id(target.base), []).append((test, target))
    compiled = []
    for checks in by_base.values():
        base = checks[0][1].base
        rows_cols: dict[str, str] = {}
        aggs = []
        structs = []
        items, columns, distinct_structs, separate = [], {}, [], []
        for test, target in checks:
            if test.test_name == UNIQUE and group:
                separate.append(_repeats(test, target, group))
                continue
            if test.test_name == UNIQUE:
                key = _name(test, "u")
                items.append(DistinctItem(key, target, test.column_name, F.col(test.column_name).isNotNull()))
                failing = counted(f"n:{key}") - counted(f"d:{key}")
                columns[key] = failing.alias(key)
                rows_name = f"_test_rows_{target.name}"
                columns[rows_name] = counted(f"rows:{target.name}").alias(rows_name)
                distinct_structs.append(_result(test, F.col(key), F.col(rows_name)))
                continue
            if target.name not in rows_cols:
                rows_cols[target.name] = f"_test_rows_{target.name}"
                aggs.append(F.count_if(target.within(F.lit(True))).alias(rows_cols[target.name]))
            aggs.append(F.count_if(target.within(offends(test, base))).alias(_name(test, "n")))
            structs.append(_result(test, F.col(_name(test, "n")), F.col(rows_cols[target.name])))
        compiled.append(CompiledChecks(base, aggs, structs, separate, list(group or []), items, list(columns.values()), distinct_structs))
    return compiled, skipped


def skipped_rows(spark, skipped: list[tuple[ColumnTest, str]]) -> DataFrame:
    return spark.createDataFrame(
        [(t.test_id, t.model_name, t.column_name, t.test_name, "skipped", None, None) for t, _ in skipped],
        RESULT_SCHEMA,
    )


def run_tests(tests: list[ColumnTest], targets: dict[str, Target]) -> DataFrame:
    """One result row per declared test: status, failing rows, and the share
    of the model's rows that fail."""
    compiled, skipped = compile_tests(tests, targets)
    spark = next(iter(targets.values())).base.sparkSession
    parts = [c.result() for c in compiled]
    if skipped:
        parts.append(skipped_rows(spark, skipped))
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*RESULT_COLUMNS)


def run_every_test(tests: list[ColumnTest], targets: dict[str, Target]) -> tuple[DataFrame, list[str]]:
    """:func:`run_tests`, computed at once, and the models that can't be read
    in full.

    A value that can't be cast stops every test that shares its scan. The
    tests then run one by one, each reading only its own columns; those that
    still can't run are skipped.
    """
    try:
        return checkpointed(run_tests(tests, targets)), []
    except PySparkException:
        rows, broken = [], set()
    for test in tests:
        try:
            rows += run_tests([test], targets).collect()
        except PySparkException:
            rows.append((test.test_id, test.model_name, test.column_name, test.test_name, "skipped", None, None))
            broken.add(test.model_name)
    spark = next(iter(targets.values())).base.sparkSession
    return spark.createDataFrame(rows, RESULT_SCHEMA), sorted(broken)


def _result(test: ColumnTest, failing: Column, rows: Column) -> Column:
    return F.struct(
        F.lit(test.test_id).alias("test_id"),
        F.lit(test.model_name).alias("model_name"),
        F.lit(test.column_name).alias("column_name"),
        F.lit(test.test_name).alias("test_name"),
        F.when(failing == 0, F.lit("passed")).otherwise(F.lit("failed")).alias("status"),
        failing.cast("bigint").alias("failing_rows"),
        round_to(F.try_divide(failing.cast("double"), rows.cast("double")), 6).alias("failure_rate"),
    )


def build_failure_rows(spark, failed_models: list[str]) -> DataFrame:
    """One failed result per model that could not be built: column 'unknown',
    rate 1.0."""
    return spark.createDataFrame(
        [(f"{BUILD_TEST}_{m}", m, "unknown", BUILD_TEST, "failed", None, 1.0) for m in failed_models],
        RESULT_SCHEMA,
    )


def value_text(df: DataFrame, column: str) -> Column:
    """A value as text: integers as digits (also whole floating values),
    dates as yyyy-MM-dd."""
    c = F.col(column)
    t = df.schema[column].dataType
    if isinstance(t, FractionalType):
        whole = ~F.isnan(c) & (c == F.floor(c)) & (F.abs(c) < F.lit(1e18))
        return F.when(whole, c.cast("bigint").cast("string")).otherwise(c.cast("string"))
    if isinstance(t, (TimestampNTZType, TimestampType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
    if isinstance(t, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def _tagged_values(tests: list[ColumnTest], targets: dict[str, Target], kind: str) -> DataFrame | None:
    """(test_id, value) for every row that counts against a test of ``kind``,
    one pass per model."""
    parts = []
    by_model: dict[str, list[ColumnTest]] = {}
    for t in tests:
        if t.test_name == kind and skip_reason(t, targets.get(t.model_name)) is None:
            by_model.setdefault(t.model_name, []).append(t)
    for model, group in by_model.items():
        rows = targets[model].rows()
        tags = F.array(
            *[
                F.when(offends(t, rows), F.struct(F.lit(t.test_id).alias("test_id"), value_text(rows, t.column_name).alias("value")))
                for t in group
            ]
        )
        parts.append(
            rows.select(F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("_t")).select("_t.test_id", "_t.value")
        )
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accepted_values_violations(tests: list[ColumnTest], targets: dict[str, Target]) -> DataFrame:
    """Each non-null value outside the accepted set, with its count."""
    tagged = _tagged_values(tests, targets, ACCEPTED_VALUES)
    if tagged is None:
        spark = next(iter(targets.values())).base.sparkSession
        return spark.createDataFrame([], "test_id string, value string, occurrences bigint")
    return tagged.groupBy("test_id", "value").agg(F.count(F.lit(1)).alias("occurrences"))


def unique_violations(tests: list[ColumnTest], targets: dict[str, Target]) -> DataFrame:
    """Each non-null value held by more than one row, with its count."""
    tagged = _tagged_values(tests, targets, UNIQUE)
    if tagged is None:
        spark = next(iter(targets.values())).base.sparkSession
        return spark.createDataFrame([], "test_id string, value string, occurrences bigint")
    return (
        tagged.groupBy("test_id", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def positive_violations(tests: list[ColumnTest], targets: dict[str, Target], context: list[str]) -> DataFrame:
    """Every non-positive value of each positive-value test, with the row's
    key and context columns."""
    parts = []
    for t in tests:
        if t.test_name != POSITIVE or skip_reason(t, targets.get(t.model_name)) is not None:
            continue
        rows = targets[t.model_name].rows()
        parts.append(
            rows.filter(offends(t, rows)).select(
                F.lit(t.test_id).alias("test_id"),
                F.col("trip_id"),
                F.col(t.column_name).cast("double").alias("value"),
                *[F.col(c) for c in context],
            )
        )
    if not parts:
        spark = next(iter(targets.values())).base.sparkSession
        return spark.createDataFrame(
            [],
            "test_id string, trip_id bigint, value double, pickup_datetime timestamp_ntz, "
            "dropoff_datetime timestamp_ntz, trip_distance double, vendor_id int",
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def contract_failures(results: DataFrame, run_id: str) -> DataFrame:
    """A failure record per failed test, with the share of offending rows."""
    return results.filter(F.col("status") == "failed").select(
        F.col("test_name").alias("check_name"),
        F.lit("contract").alias("check_type"),
        "column_name",
        "failure_rate",
        F.col("failing_rows").cast("double").alias("observed_value"),
        F.array().cast("array<string>").alias("sample_bad_rows"),
        F.lit(run_id).alias("run_id"),
        F.lit(None).cast("string").alias("error_output"),
    )
