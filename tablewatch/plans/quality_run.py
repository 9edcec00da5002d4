"""The daily quality job: load, build models, check, diagnose, store.

Stages run in order; each stage's small result (check results, failures,
new incidents) is written to the run's folder and read back, which both
cuts the lineage and makes a stage's failure visible at that stage. A stage
that cannot run becomes a failure record of its own, and the other check
family still runs. Incident ids are repeatable, so rerunning the job with
the same parameters stores nothing new.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch import presets
from tablewatch.operators import contracts, expectations
from tablewatch.operators.diagnosis import DiagnosisFn, diagnose_failures, diagnosis_from_replies
from tablewatch.operators.enrichment import build_context, render_report
from tablewatch.operators.incidents import FAILURE_SCHEMA, alert_payloads, build_incidents, incident_id, union_failures
from tablewatch.operators.targets import Target, distinct_pass, shared_summary, staging_condition
from tablewatch.plans.models import materialize_models
from tablewatch.sources import incidents as store
from tablewatch.sources.trips import ingest_trips
from tablewatch.sources import versions
from tablewatch.sources.tables import checkpointed


#: The stages of a run, in order.
STAGES = ("ingest", "models", "contracts", "suites", "incident_store", "incident_log", "alerts")
STAGE_SCHEMA = "position int, stage string, status string, items bigint, failures bigint, error string, run_status string"


@dataclass
class RunReport:
    run_id: str
    added: DataFrame
    sinks: list = field(default_factory=list)
    # Stage -> (items, failures, error), entered as each stage ends.
    ledger: dict = field(default_factory=dict)
    stage_errors: dict = field(default_factory=dict)
    checks_failed: bool = False
    # The diagnosis of each failure and how it came about; None if no service was asked.
    diagnoses: DataFrame | None = None

    @property
    def succeeded(self) -> bool:
        """Every stage ran, every check passed and every write worked."""
        return not self.stage_errors and not self.checks_failed and all(s.ok for s in self.sinks)

    def enter(self, stage: str, items: int, failures: int = 0) -> None:
        self.ledger[stage] = (int(items), int(failures), None)

    def enter_error(self, stage: str, error: Exception | str) -> None:
        """The stage could not run or write."""
        self.ledger[stage] = (0, 1, error if isinstance(error, str) else f"{type(error).__name__}: {error}")

    def enter_sink(self, stage: str, outcome: store.SinkOutcome) -> None:
        self.sinks.append(outcome)
        if outcome.ok:
            self.enter(stage, outcome.rows)
        else:
            self.enter_error(stage, outcome.error)

    def stages(self, spark: SparkSession) -> DataFrame:
        """One row per stage: what it handled, what failed, and why it could
        not run, with the status of the whole run."""
        run = "failed" if any(failures for _, failures, _ in self.ledger.values()) else "ok"
        rows = []
        for place, stage in enumerate(STAGES, 1):
            items, failures, error = self.ledger[stage]
            rows.append((place, stage, "failed" if failures else "ok", items, failures, error, run))
        return spark.createDataFrame(rows, STAGE_SCHEMA)


def _checked(results: DataFrame) -> tuple[int, int]:
    """How many checks ran, and how many of them failed."""
    return tuple(results.agg(F.count_if(F.col("status") != "skipped"), F.count_if(F.col("status") == "failed")).first())


def _stage_failure(spark: SparkSession, check_name: str, check_type: str, run_id: str, err: Exception) -> DataFrame:
    text = f"{type(err).__name__}: {err}"
    return spark.createDataFrame(
        [(check_name, check_type, "unknown", 1.0, None, [], run_id, text)], FAILURE_SCHEMA
    )


def _persist(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


def quality_run(
    spark: SparkSession,
    source_path: str,
    expectations_table: DataFrame,
    column_tests: DataFrame,
    models: DataFrame,
    store_path: str,
    log_path: str,
    outbox_path: str,
    work: str,
    run_id: str,
    now: dt.datetime,
    as_of: dt.date,
    diagnose: DiagnosisFn | None = None,
    dashboard_url: str = "http://localhost:8501",
    expectation_kinds: dict[str, expectations.Rule] | None = None,
    test_kinds: dict[str, expectations.Rule] | None = None,
    add_details: Callable[[DataFrame], DataFrame] | None = None,
) -> RunReport:
    """Run the whole job and return the incidents it added.

    ``expectation_kinds`` and ``test_kinds`` are the caller's own checks; they
    run and fail like the built-in ones. ``diagnose`` is asked about every
    failure, by its report text, check and column names, and what
    ``add_details`` adds: more columns on the same rows.
    """
    report = RunReport(run_id, None)
    failures: list[DataFrame] = []

    raw_root = posixpath.join(work, "raw_trips")
    try:
        loaded = ingest_trips(spark, source_path, raw_root, run_id, now).first()["loaded_rows"]
        report.enter("ingest", loaded)
        raw = versions.read_current(spark, raw_root)
    except Exception as err:
        # Nothing was loaded, and the later stages report on that.
        report.stage_errors["ingest_trips"] = err
        report.enter_error("ingest", err)
        failures.append(_stage_failure(spark, "ingest_trips", "load", run_id, err))
        raw = spark.createDataFrame([], presets.RAW_TRIP_SCHEMA)

    mart = None
    try:
        report.enter("models", materialize_models(spark, raw, now, posixpath.join(work, "warehouse")).count())
        mart = spark.table(presets.MART_MODEL)
    except Exception as err:
        report.stage_errors["build_models"] = err
        report.enter_error("models", err)
        failures.append(_stage_failure(spark, contracts.BUILD_TEST, "contract", run_id, err))

    cast_targets = _targets(raw, now, mart)
    contract_results, suite_results = None, None
    try:
        contract_results, suite_results = run_check_families(
            contracts.load_tests(column_tests, test_kinds),
            expectations.load_specs(expectations_table, kinds=expectation_kinds),
            cast_targets,
        )
        contract_results = _persist(contract_results, posixpath.join(work, "contract_results"))
        suite_results = _persist(suite_results, posixpath.join(work, "suite_results"))
    except Exception:
        # Fused evaluation failed: run each family on its own so that one
        # family's failure does not stop the other.
        contract_results, suite_results = None, None
    try:
        if contract_results is None:
            tests = contracts.load_tests(column_tests, test_kinds)
            found, broken = contracts.run_every_test(tests, cast_targets)
            found = found.unionByName(contracts.build_failure_rows(spark, broken))
            contract_results = _persist(found, posixpath.join(work, "contract_results_alone"))
        report.enter("contracts", *_checked(contract_results.where(F.col("test_name") != contracts.BUILD_TEST)))
        failures.append(contracts.contract_failures(contract_results, run_id))
    except Exception as err:
        report.stage_errors["run_contracts"] = err
        report.enter_error("contracts", err)
        failures.append(_stage_failure(spark, "run_contracts", "contract", run_id, err))

    try:
        if suite_results is None:
            specs = expectations.load_specs(expectations_table, kinds=expectation_kinds)
            suite_results = _persist(expectations.run_every_check(specs, cast_targets), posixpath.join(work, "suite_results_alone"))
        suite_failed = _persist(
            expectations.suite_failures(expectations_table, cast_targets, run_id, results=suite_results, kinds=expectation_kinds),
            posixpath.join(work, "suite_failures"),
        )
        report.enter("suites", *_checked(suite_results))
        failures.append(suite_failed)
    except Exception as err:
        report.stage_errors["run_suites"] = err
        report.enter_error("suites", err)
        failures.append(_stage_failure(spark, "run_suites", "expectation", run_id, err))

    all_failures = _persist(union_failures(*failures), posixpath.join(work, "failures"))
    report.checks_failed = not all_failures.isEmpty()
    context_path = posixpath.join(work, "context")
    try:
        history = store.read_store(spark, store_path)
        context = _persist(build_context(all_failures, history, models, run_id, now, as_of), context_path)
    except Exception:
        # The store can't be read; the append below reports that.
        history = spark.createDataFrame([], store.INCIDENT_SCHEMA)
        context = _persist(build_context(all_failures, history, models, run_id, now, as_of), f"{context_path}_alone")
    diagnoses = None
    if diagnose is not None:
        keyed = render_report(context).withColumn(
            "incident_key",
            incident_id(F.col("run_id"), F.col("check_type"), F.col("check_name"), F.col("column_name"), F.col("failure_rate")),
        )
        keyed = keyed.dropDuplicates(["incident_key"])
        requests = keyed if add_details is None else add_details(keyed)
        details = ("check_name", "column_name", *[c for c in requests.columns if c not in keyed.columns])
        replies = diagnose_failures(requests, "incident_key", "report_text", diagnose, details=details)
        replies = _persist(replies, posixpath.join(work, "replies"))
        recorded = replies.select(
            F.monotonically_increasing_id().alias("request_id"), "request_key", "reply_text", "error_kind"
        )
        validated = diagnosis_from_replies(recorded).join(recorded.select("request_id", "request_key"), "request_id")
        diagnoses = report.diagnoses = validated.withColumnRenamed("request_key", "incident_key")
    batch = build_incidents(context, diagnoses, now)

    added, outcome = store.append_incidents(spark, batch, store_path)
    report.enter_sink("incident_store", outcome)
    _, log_outcome = store.append_incidents_json(spark, added, log_path)
    report.enter_sink("incident_log", log_outcome)
    try:
        alert_payloads(added, dashboard_url).write.mode("append").parquet(outbox_path)
        alerts = store.SinkOutcome("alert_outbox", outbox_path, True, added.count())
    except Exception as err:
        alerts = store.SinkOutcome("alert_outbox", outbox_path, False, None, f"{type(err).__name__}: {err}")
    report.enter_sink("alerts", alerts)
    report.added = added
    return report


def run_all_checks(
    tests: list[contracts.ColumnTest], specs: list[expectations.Expectation], targets: dict[str, Target]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """:func:`run_check_families`, computed at once, and the models that can't
    be read in full: a value that can't be cast stops only the checks that
    read its column."""
    try:
        return *map(checkpointed, run_check_families(tests, specs, targets)), []
    except PySparkException:
        results, broken = contracts.run_every_test(tests, targets)
        return results, expectations.run_every_check(specs, targets), broken


def run_check_families(
    tests: list[contracts.ColumnTest],
    specs: list[expectations.Expectation],
    targets: dict[str, Target],
) -> tuple[DataFrame, DataFrame]:
    """Column tests and expectations evaluated together: every check of
    either family over one base table is an aggregate of a single
    aggregation, and every exact distinct count over it comes from one more
    pass, so the staged and cast trips are scanned twice for both families,
    however many checks they hold. Returns (contract results, suite results)."""
    contract_sets, skipped = contracts.compile_tests(tests, targets)
    suite_sets, unknown = expectations.compile_by_base(specs, targets)
    by_base: dict[int, list] = {}
    for compiled in contract_sets + suite_sets:
        by_base.setdefault(id(compiled.base), []).append(compiled)
    summaries, distincts = {}, {}
    for key, group in by_base.items():
        with_aggs = [c for c in group if c.structs]
        if with_aggs:
            summaries[key] = shared_summary(with_aggs)
        items = [item for c in group for item in c.distinct_items]
        if items:
            distincts[key] = checkpointed(distinct_pass(group[0].base, items))
    spark = next(iter(targets.values())).base.sparkSession

    def gather(sets, extra, schema, columns):
        parts = [c.result(summaries.get(id(c.base)), distincts.get(id(c.base))) for c in sets]
        if extra is not None:
            parts.append(extra)
        if not parts:
            return spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*columns)

    contract_results = gather(
        contract_sets, contracts.skipped_rows(spark, skipped) if skipped else None,
        contracts.RESULT_SCHEMA, contracts.RESULT_COLUMNS,
    )
    suite_results = gather(
        suite_sets, expectations.unknown_target_rows(spark, unknown) if unknown else None,
        expectations.RESULT_SCHEMA, expectations.RESULT_COLUMNS,
    )
    return contract_results, suite_results


def _targets(raw: DataFrame, now: dt.datetime, mart: DataFrame | None) -> dict[str, Target]:
    from tablewatch.operators.staging import cast_and_rename

    cast = cast_and_rename(raw, now)
    targets = {
        presets.CAST_MODEL: Target(presets.CAST_MODEL, cast, None, presets.TRIP_KEY),
        presets.STAGED_MODEL: Target(presets.STAGED_MODEL, cast, staging_condition(), presets.TRIP_KEY),
    }
    if mart is not None:
        targets[presets.MART_MODEL] = Target(presets.MART_MODEL, mart, None, presets.MART_KEY)
    return targets
