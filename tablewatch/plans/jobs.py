"""Runnable jobs: one function per query, each taking a session and the folder
that holds the input tables (``<folder>/<table>.parquet``).

The jobs fix their parameters to the run being examined: the watched month
is January 2024 and its last scheduled run is at 2024-01-31 06:00 UTC. Jobs
that write (loads, marts, incident stores, logs, stream state) write into a
fresh folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch import presets
from tablewatch.functions import wall_clock
from tablewatch.operators import contracts as C
from tablewatch.operators import diagnosis as D
from tablewatch.operators import enrichment as EN
from tablewatch.operators import expectations as E
from tablewatch.operators import metrics as M
from tablewatch.operators import reports as R
from tablewatch.operators import staging as S
from tablewatch.operators import distributions as DIST
from tablewatch.operators.custom_checks import run_custom_checks
from tablewatch.operators.incidents import alert_payloads as _alert_payloads
from tablewatch.operators.incidents import build_incidents as _build_incidents
from tablewatch.operators.incidents import incident_id as _incident_id
from tablewatch.operators.incidents import union_failures as _union_failures
from tablewatch.operators.overlap import failure_overlap as shared_faults
from tablewatch.operators.segments import fault_segments as fault_sources
from tablewatch.operators.suite_trend import suite_trend as load_by_load
from tablewatch.operators.targets import Target, trip_targets
from tablewatch.plans import models as MODELS
from tablewatch.plans import quality_run as QR
from tablewatch.plans.backfill import backfill
from tablewatch.sources import incidents as INC
from tablewatch.sources import trips as TRIPS
from tablewatch.sources import versions
from tablewatch.sources.tables import checkpointed, read_table, run_folder, table_path
from tablewatch.streaming import counts as STREAM

NOW = dt.datetime(2024, 1, 31, 6, 0, 0)
AS_OF = dt.date(2024, 1, 31)
RUN_ID = "scheduled__2024-01-31T06:00:00+00:00"
SUITE = "trips_staged"
CAST_SUITE = "trips_cast"
DASHBOARD_URL = "http://localhost:8501"


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_trips")


def _targets(spark: SparkSession, folder: str, materialize_mart: bool = False) -> dict[str, Target]:
    """The trip targets. The mart stays lazy (computed only if a check reads
    it) unless ``materialize_mart``: jobs whose checks read it several times
    compute it once and checkpoint it, as it is one row per date."""
    raw = _raw(spark, folder)
    if materialize_mart:
        return trip_targets(raw, NOW, mart=checkpointed(M.daily_mart(raw, NOW)))
    return trip_targets(raw, NOW)


def _built_targets(raw: DataFrame) -> tuple[dict[str, Target], list[str]]:
    """Targets after building the models: the mart is materialised first and
    the checks read the stored mart. A model that fails to build is left out
    and reported."""
    spark = raw.sparkSession
    targets = trip_targets(raw, NOW, mart=spark.createDataFrame([], MODELS.MART_SCHEMA))
    failed: list[str] = []
    try:
        path = versions.publish(M.daily_mart(raw, NOW), posixpath.join(run_folder(spark, "models"), presets.MART_MODEL))
        targets[presets.MART_MODEL] = Target(presets.MART_MODEL, spark.read.parquet(path), None, presets.MART_KEY)
    except Exception:
        failed.append(presets.MART_MODEL)
        del targets[presets.MART_MODEL]
    return targets, failed


def _incidents(spark: SparkSession, folder: str) -> DataFrame:
    return INC.read_store(spark, table_path(folder, "incidents"))


def _report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The incident history as reports read it, filtered with the default
    report settings."""
    return R.filter_incidents(INC.incident_rows(_incidents(spark, folder)), AS_OF)


# Sources and staging


def source_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return TRIPS.source_row_count(spark, table_path(folder, "taxi_trips"))


def ingest_trips(spark: SparkSession, folder: str) -> DataFrame:
    target = posixpath.join(run_folder(spark, "ingest"), "raw_trips")
    return TRIPS.ingest_trips(spark, table_path(folder, "taxi_trips"), target, RUN_ID, NOW)


def ingest_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Load deliveries whose columns have changed over time."""
    return TRIPS.ingest_files(spark, paths, posixpath.join(run_folder(spark, "ingest_files"), "raw_trips"))


def resolve_source(spark: SparkSession, folder: str) -> DataFrame:
    return TRIPS.resolve_source(_raw(spark, folder), "dev", NOW)


def cast_and_rename(spark: SparkSession, folder: str) -> DataFrame:
    return S.cast_and_rename(_raw(spark, folder), NOW)


def require_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return S.require_not_null(S.cast_and_rename(_raw(spark, folder), NOW))


def sanity_filter(spark: SparkSession, folder: str) -> DataFrame:
    return S.sanity_filter(S.cast_and_rename(_raw(spark, folder), NOW))


def stage_trips(spark: SparkSession, folder: str) -> DataFrame:
    MODELS.publish_staging(_raw(spark, folder), NOW)
    return spark.table(presets.STAGED_MODEL)


def rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Stages every trip that can be staged, and stores the others in a
    quarantine table with the reasons, so that they can be repaired."""
    trips = S.with_reasons(_raw(spark, folder))
    quarantine = posixpath.join(run_folder(spark, "rejected_trips"), "quarantine")
    trips.filter(F.size("reasons") > 0).write.parquet(quarantine)
    MODELS.publish_staging(trips.filter(F.size("reasons") == 0).drop("reasons"), NOW)
    return spark.read.parquet(quarantine)


def materialize_model(spark: SparkSession, folder: str) -> DataFrame:
    return MODELS.materialize_models(spark, _raw(spark, folder), NOW, run_folder(spark, "warehouse"))


def inject_faults(spark: SparkSession, folder: str) -> DataFrame:
    return S.inject_faults(S.cast_and_rename(_raw(spark, folder), NOW), seed="drill")


# Daily metrics


def daily_mart(spark: SparkSession, folder: str) -> DataFrame:
    root = posixpath.join(run_folder(spark, "daily_mart"), presets.MART_MODEL)
    path = versions.publish(M.daily_mart(_raw(spark, folder), NOW), root)
    return spark.read.parquet(path).orderBy("trip_date")


def daily_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return M.daily_null_counts(_raw(spark, folder))


def daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.daily_metrics(S.stage_trips(_raw(spark, folder), NOW))


def daily_p95(spark: SparkSession, folder: str) -> DataFrame:
    return M.daily_p95(S.stage_trips(_raw(spark, folder), NOW))


def daily_p95_approx(spark: SparkSession, folder: str) -> DataFrame:
    return M.daily_p95_approx(S.stage_trips(_raw(spark, folder), NOW))


def daily_tip_rate(spark: SparkSession, folder: str) -> DataFrame:
    return M.daily_tip_rate(S.stage_trips(_raw(spark, folder), NOW))


def daily_null_rates(spark: SparkSession, folder: str) -> DataFrame:
    return M.daily_null_rates(_raw(spark, folder))


def join_daily_quality(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return M.join_daily_quality(M.daily_metrics(S.stage_trips(raw, NOW)), M.daily_null_counts(raw))


def daily_mart_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest load into a stored mart that holds every earlier
    load: the stored state is first published from the rows loaded before
    it (stamped with the time of the previous load), then the latest load
    recomputes only the dates it touches and upserts them."""
    raw = _raw(spark, folder)
    root = posixpath.join(run_folder(spark, "mart_merge"), presets.MART_MODEL)
    last = raw.groupBy("_run_id").agg(F.max("_loaded_at").alias("at")).orderBy(F.desc("at"), F.desc("_run_id")).first()
    if last is None:
        return spark.createDataFrame([], MODELS.MART_SCHEMA)
    earlier = raw.filter(F.col("_loaded_at") < wall_clock(last["at"]))
    previous = earlier.agg(F.max("_loaded_at").alias("at")).first()["at"]
    if previous is not None:
        versions.publish(M.daily_mart(earlier, previous), root)
    return MODELS.merge_daily_mart(spark, raw, root, last["_run_id"], NOW).orderBy("trip_date")


def zone_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The mart per pickup date and zone, rebuilt in full."""
    root = posixpath.join(run_folder(spark, "zone_mart"), "zone_trip_mart")
    return spark.read.parquet(versions.publish(M.zone_mart(_raw(spark, folder), NOW), root))


def mart_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return M.mart_spikes(_raw(spark, folder), NOW)


def latest_trips(spark: SparkSession, folder: str) -> DataFrame:
    return M.latest_trips(_raw(spark, folder))


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per load run, the rows it delivered again after an earlier load and
    its exact repeated rows."""
    return M.redelivered_records(_raw(spark, folder))


def late_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Per load run, the rows that arrived two or more days after pickup and
    the mart dates they reopen."""
    return M.late_loads(_raw(spark, folder))


def _arriving(folder: str, name: str) -> str:
    """The table as a stream reads it: a pattern, since streams take a single
    file only by pattern, that also fits a folder of part files."""
    return posixpath.join(folder, f"{name}.{{parquet}}")


def raw_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = run_folder(spark, "raw_counts_stream")
    return STREAM.raw_counts_stream(
        spark, _arriving(folder, "taxi_trips"), posixpath.join(work, "counts"), posixpath.join(work, "checkpoint")
    )


# Expectation suites


def run_suite(spark: SparkSession, folder: str) -> DataFrame:
    return E.run_suite(read_table(spark, folder, "expectations"), _targets(spark, folder), SUITE)


def all_suites(spark: SparkSession, folder: str) -> DataFrame:
    return E.all_suites(read_table(spark, folder, "expectations"), _targets(spark, folder, materialize_mart=True))


def suite_summary(spark: SparkSession, folder: str) -> DataFrame:
    ex = read_table(spark, folder, "expectations")
    return E.suite_summary(E.all_suites(ex, _targets(spark, folder, materialize_mart=True)), ex, RUN_ID)


def suite_failures(spark: SparkSession, folder: str) -> DataFrame:
    return E.suite_failures(read_table(spark, folder, "expectations"), _targets(spark, folder), RUN_ID, SUITE)


def sample_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    return E.sample_bad_rows(read_table(spark, folder, "expectations"), _targets(spark, folder), SUITE)


def suite_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return E.suite_by_day(read_table(spark, folder, "expectations"), _targets(spark, folder), SUITE, presets.PICKUP_COLUMN)


def suite_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Every check's failure rate per load date, beside its incidents."""
    return load_by_load(read_table(spark, folder, "expectations"), _raw(spark, folder), _incidents(spark, folder), NOW)


def validation_sample(spark: SparkSession, folder: str) -> DataFrame:
    targets = _targets(spark, folder)
    capped = {name: E.validation_sample(t, 50_000) for name, t in targets.items()}
    return E.run_suite(read_table(spark, folder, "expectations"), capped, SUITE)


def fault_drill(spark: SparkSession, folder: str) -> DataFrame:
    targets = _targets(spark, folder)
    faulty = S.inject_faults(targets[presets.CAST_MODEL].base, seed="drill")
    targets[presets.CAST_MODEL] = Target(presets.CAST_MODEL, faulty, None, presets.TRIP_KEY)
    return E.run_suite(read_table(spark, folder, "expectations"), targets, CAST_SUITE)


def fault_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The sources of the trips that offend the failed checks."""
    trips = {name: t for name, t in _targets(spark, folder).items() if name != presets.MART_MODEL}
    return fault_sources(read_table(spark, folder, "expectations"), trips, presets.SEGMENT_COLUMNS)


def failure_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """The failed checks over trips that share offending trips."""
    trips = {name: t for name, t in _targets(spark, folder).items() if name != presets.MART_MODEL}
    specs = [s for s in E.load_specs(read_table(spark, folder, "expectations")) if s.table_name in trips and s.checks_rows]
    tests = [t for t in _tests(spark, folder) if t.model_name == presets.STAGED_MODEL and t.test_name != C.UNIQUE]
    results, suites, _ = QR.run_all_checks(tests, specs, trips)
    failed = {r.test_id for r in results.where("status = 'failed'").collect()}
    failed_specs = {(r.suite_name, r.position) for r in suites.where("status = 'failed'").collect()}
    return shared_faults(
        [s for s in specs if (s.suite_name, s.position) in failed_specs], [t for t in tests if t.test_id in failed], trips
    )


def load_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each load's measures lie from those of the week before."""
    raw = _raw(spark, folder)
    return DIST.load_drift(raw, [name for name, kind in raw.dtypes if kind == "double"])


def suggest_suite(spark: SparkSession, folder: str) -> DataFrame:
    """A first suite for the cast trips, from their own values."""
    rows = _targets(spark, folder)[presets.CAST_MODEL].rows()
    return DIST.suggest_suite(rows, presets.CAST_MODEL, "suggested", ["trip_id"])


def expect_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return E.expect_not_null(_targets(spark, folder)[presets.CAST_MODEL], 1.0)


def expect_between(spark: SparkSession, folder: str) -> DataFrame:
    return E.expect_between(_targets(spark, folder)[presets.CAST_MODEL], presets.FARE_COLUMN, 0.0, 1000.0, 0.999)


def expect_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return E.expect_row_count(_targets(spark, folder)[presets.STAGED_MODEL], 1000.0, None)


def expect_unique_proportion(spark: SparkSession, folder: str) -> DataFrame:
    return E.expect_unique_proportion(_targets(spark, folder)[presets.STAGED_MODEL], presets.PICKUP_COLUMN, 0.01, None)


def unique_proportion_approx(spark: SparkSession, folder: str) -> DataFrame:
    return E.approx_unique_proportions(_targets(spark, folder)[presets.CAST_MODEL])


# Column contracts


def _tests(spark: SparkSession, folder: str) -> list[C.ColumnTest]:
    return C.load_tests(read_table(spark, folder, "column_tests"))


def run_contracts(spark: SparkSession, folder: str) -> DataFrame:
    targets, failed = _built_targets(_raw(spark, folder))
    results, broken = C.run_every_test(_tests(spark, folder), targets)
    failed = sorted({*failed, *broken})
    if failed:
        results = results.unionByName(C.build_failure_rows(spark, failed))
    return results


def contract_failures(spark: SparkSession, folder: str) -> DataFrame:
    return C.contract_failures(run_contracts(spark, folder), RUN_ID)


def _test_counts(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    targets, _ = _built_targets(_raw(spark, folder))
    tests = [t for t in _tests(spark, folder) if t.test_name == kind]
    return C.run_every_test(tests, targets)[0].filter(F.col("status") != "skipped").select("test_id", "failing_rows")


def test_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return _test_counts(spark, folder, C.NOT_NULL)


def test_expression(spark: SparkSession, folder: str) -> DataFrame:
    return _test_counts(spark, folder, C.EXPRESSION)


def test_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    targets, _ = _built_targets(_raw(spark, folder))
    return C.accepted_values_violations(_tests(spark, folder), targets)


def test_unique(spark: SparkSession, folder: str) -> DataFrame:
    targets, _ = _built_targets(_raw(spark, folder))
    return C.unique_violations(_tests(spark, folder), targets)


def test_positive(spark: SparkSession, folder: str) -> DataFrame:
    targets = _targets(spark, folder)
    staged_only = {presets.STAGED_MODEL: targets[presets.STAGED_MODEL]}
    return C.positive_violations(_tests(spark, folder), staged_only, presets.POSITIVE_CONTEXT)


def union_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Every contract and expectation failure of the run; both families
    share one aggregation per table."""
    return _failures_of(_raw(spark, folder), read_table(spark, folder, "expectations"), _tests(spark, folder), RUN_ID)


def _failures_of(raw: DataFrame, ex: DataFrame, tests: list[C.ColumnTest], run_id: str) -> DataFrame:
    targets, failed = _built_targets(raw)
    results, suite_results, broken = QR.run_all_checks(tests, E.load_specs(ex), targets)
    failed = sorted({*failed, *broken})
    if failed:
        results = results.unionByName(C.build_failure_rows(raw.sparkSession, failed))
    suites = E.suite_failures(ex, targets, run_id, results=suite_results)
    return _union_failures(C.contract_failures(results, run_id), suites)


def backfill_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The incidents that daily runs would have stored for every past load."""
    ex, tests = read_table(spark, folder, "expectations"), _tests(spark, folder)
    store = posixpath.join(run_folder(spark, "backfill"), "incidents")
    outcome = backfill(_raw(spark, folder), E.load_specs(ex), tests, store, lambda raw, run: _failures_of(raw, ex, tests, run))
    _require(outcome)
    return INC.read_store(spark, store)


# Check kinds of our own: flags are Y or N, vendors are known.
OWN_EXPECTATIONS = {"expect_column_values_to_match_regex": lambda c: c.isNull() | ~c.cast("string").isin("Y", "N")}
OWN_TESTS = {"relationships": lambda c: c.isNotNull() & ~F.coalesce(c.try_cast("double").isin(1.0, 2.0), F.lit(False))}


def custom_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The checks of our own kinds alone."""
    targets = _targets(spark, folder)
    return run_custom_checks(
        read_table(spark, folder, "expectations"),
        read_table(spark, folder, "column_tests"),
        targets,
        OWN_EXPECTATIONS,
        OWN_TESTS,
    )


# Incident reports


def load_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return INC.load_incidents(INC.readable_store(spark, table_path(folder, "incidents")))


def load_incidents_json(spark: SparkSession, folder: str) -> DataFrame:
    """The typed rows of the incident log; malformed lines are stored apart."""
    good, malformed = INC.load_incidents_json(read_table(spark, folder, "incident_log"))
    malformed.write.parquet(run_folder(spark, "incident_log_quarantine"))
    return good


def filter_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return _report_rows(spark, folder)


def incident_display(spark: SparkSession, folder: str) -> DataFrame:
    return R.incident_display(_report_rows(spark, folder))


def incident_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The detail view of the most recent incident (smallest id on a tie)."""
    rows = INC.incident_rows(_incidents(spark, folder))
    newest = rows.orderBy(F.col("created_at").desc_nulls_last(), F.col("incident_id").asc_nulls_last())
    first = newest.select("incident_id").first()
    return R.incident_detail(rows, first["incident_id"] if first else "")


def incident_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return R.incident_kpis(_report_rows(spark, folder))


def severity_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.severity_daily_counts(_report_rows(spark, folder))


def severity_trend_dense(spark: SparkSession, folder: str) -> DataFrame:
    return R.severity_trend_dense(_report_rows(spark, folder), AS_OF)


def failure_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return R.failure_episodes(_incidents(spark, folder))


def distinct_check_types(spark: SparkSession, folder: str) -> DataFrame:
    return R.distinct_check_types(_incidents(spark, folder))


def sort_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return R.sort_incidents(_report_rows(spark, folder), "time", False)


def incident_feed(spark: SparkSession, folder: str) -> DataFrame:
    work = run_folder(spark, "incident_feed")
    return STREAM.incident_feed(
        spark,
        _arriving(folder, "incident_log"),
        posixpath.join(work, "counts"),
        posixpath.join(work, "quarantine"),
        posixpath.join(work, "checkpoint"),
    )


# Enrichment, diagnosis and incidents


def failure_trend_7d(spark: SparkSession, folder: str) -> DataFrame:
    return EN.failure_trend_7d(_incidents(spark, folder), AS_OF)


def _failures(spark: SparkSession, folder: str) -> DataFrame:
    """The run's failures, computed once and checkpointed: later steps read
    them several times, and they are one row per failed check."""
    return checkpointed(union_failures(spark, folder))


def attach_trend(spark: SparkSession, folder: str) -> DataFrame:
    return EN.attach_trend(_failures(spark, folder), EN.failure_trend_7d(_incidents(spark, folder), AS_OF))


def attribute_model(spark: SparkSession, folder: str) -> DataFrame:
    return EN.attribute_model(_incidents(spark, folder), read_table(spark, folder, "model_definitions"))


def sanitize_samples(spark: SparkSession, folder: str) -> DataFrame:
    failures = E.suite_failures(read_table(spark, folder, "expectations"), _targets(spark, folder, materialize_mart=True), RUN_ID)
    return EN.sanitize_samples(failures)


def build_context(spark: SparkSession, folder: str) -> DataFrame:
    context = EN.build_context(
        _failures(spark, folder), _incidents(spark, folder), read_table(spark, folder, "model_definitions"),
        RUN_ID, NOW, AS_OF,
    )
    return checkpointed(context)


def render_report(spark: SparkSession, folder: str) -> DataFrame:
    return EN.render_report(build_context(spark, folder))


def diagnose_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Replies for every failure context; with no diagnosis model configured
    each reply is the no-key error that validation turns into the fallback."""
    reports = render_report(spark, folder).withColumn(
        "request_key",
        _incident_id(F.col("run_id"), F.col("check_type"), F.col("check_name"), F.col("column_name"), F.col("failure_rate")),
    )
    return D.diagnose_failures(reports, "request_key", "report_text", None)


def parse_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    return D.parse_diagnosis(read_table(spark, folder, "diagnosis_replies"))


def validate_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    return D.validate_diagnosis(D.parse_diagnosis(read_table(spark, folder, "diagnosis_replies")))


def diagnosis_from_replies(spark: SparkSession, folder: str) -> DataFrame:
    return D.diagnosis_from_replies(read_table(spark, folder, "diagnosis_replies"))


def build_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return _build_incidents(build_context(spark, folder), None, NOW)


def alert_payloads(spark: SparkSession, folder: str) -> DataFrame:
    payloads = _alert_payloads(_incidents(spark, folder), DASHBOARD_URL)
    outbox = posixpath.join(run_folder(spark, "alert_outbox"), "outbox")
    payloads.write.mode("error").parquet(outbox)
    return spark.read.parquet(outbox)


def _store_copy(spark: SparkSession, folder: str) -> str:
    """A run's incident store, created from the stored incidents table."""
    store = posixpath.join(run_folder(spark, "incident_store"), "incidents")
    _incidents(spark, folder).write.mode("error").parquet(store)
    return store


def _require(outcome: INC.SinkOutcome) -> None:
    """Fail the job if a write did."""
    if not outcome.ok:
        raise RuntimeError(f"{outcome}")


def append_incidents(spark: SparkSession, folder: str) -> DataFrame:
    store = _store_copy(spark, folder)
    _require(INC.append_incidents(spark, build_incidents(spark, folder), store)[1])
    return INC.read_store(spark, store)


def append_incidents_json(spark: SparkSession, folder: str) -> DataFrame:
    store = _store_copy(spark, folder)
    added, outcome = INC.append_incidents(spark, build_incidents(spark, folder), store)
    _require(outcome)
    log = posixpath.join(posixpath.dirname(store), "incident_log")
    _require(INC.append_incidents_json(spark, added, log)[1])
    lines = spark.read.text(log).select(F.col("value").alias("line"))
    return lines.select(F.get_json_object("line", "$.incident_id").alias("incident_id"), "line")


def daily_run(spark: SparkSession, folder: str, diagnose: D.DiagnosisFn | None = None, **options) -> QR.RunReport:
    """The whole daily job, and whether it succeeded. ``options`` are further
    arguments of the job, such as own check kinds."""
    work = run_folder(spark, "quality_run")
    store = posixpath.join(work, "incidents")
    _incidents(spark, folder).write.mode("error").parquet(store)
    return QR.quality_run(
        spark,
        table_path(folder, "taxi_trips"),
        read_table(spark, folder, "expectations"),
        read_table(spark, folder, "column_tests"),
        read_table(spark, folder, "model_definitions"),
        store,
        posixpath.join(work, "incident_log"),
        posixpath.join(work, "alert_outbox"),
        posixpath.join(work, "stages"),
        RUN_ID,
        NOW,
        AS_OF,
        diagnose,
        **options,
    )


def diagnosed_run(spark: SparkSession, folder: str, diagnose: D.DiagnosisFn = D.replayed) -> DataFrame:
    """The daily job with our own check kinds, each failure diagnosed by a
    service; by default the one that answers from the replies on record.
    Returns the new incidents and how each diagnosis came about."""
    recorded = read_table(spark, folder, "diagnosis_replies")
    report = daily_run(
        spark, folder, diagnose, expectation_kinds=OWN_EXPECTATIONS, test_kinds=OWN_TESTS,
        add_details=lambda requests: D.with_recorded_reply(requests, recorded),
    )
    status = report.diagnoses.select(F.col("incident_key").alias("incident_id"), F.col("status").alias("diagnosis_status"))
    return report.added.join(status, "incident_id")


def quality_run(spark: SparkSession, folder: str) -> DataFrame:
    return daily_run(spark, folder).added


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the daily job went, stage by stage."""
    return daily_run(spark, folder).stages(spark)
