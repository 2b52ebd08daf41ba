"""One job per named query: ``job(spark, root) -> DataFrame``.

``root`` is a folder holding the input tables as ``{name}.parquet``. Jobs that
store results write them under a fresh folder inside the session's checkpoint
root (see :mod:`puntuale.session`) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puntuale.operators import analytics as A
from puntuale.operators import connections as C
from puntuale.operators import feed_health as H
from puntuale.operators import fleet as FT
from puntuale.operators import flatten as FL
from puntuale.operators import graph as G
from puntuale.operators import models as ML
from puntuale.operators import punctuality as P
from puntuale.operators import quality as Q
from puntuale.operators import reports as R
from puntuale.operators import service_day as SD
from puntuale.operators import staging as ST
from puntuale.operators import timetable as TT
from puntuale.operators import timetable_checks as TC
from puntuale.plans import ingest as IN
from puntuale.plans import mart as M
from puntuale.plans import merge as MG
from puntuale.plans import views as V
from puntuale.session import run_folder
from puntuale.sources import feed as FD
from puntuale.sources.tables import read_table

# Dashboard defaults: the date range shown, the route picked for the trend, ranking parameters.
REPORT_START, REPORT_END = "2025-11-01", "2025-11-30"
TREND_LABEL = "02 — Stazione Centrale - Università"
MIN_OBSERVATIONS, WORST_K = 100, 10
# The span of the realtime feed, for timetable coverage.
FEED_START, FEED_END = "2025-10-01", "2025-12-31"
# Storage day of the last rows seen by the first of two incremental mart runs.
FIRST_RUN_LAST_FOLDER_DAY = "2025-11-15"
# Months converted by the archive backfill, and the catalog names of the registered flat tables.
BACKFILL_FIRST_MONTH, BACKFILL_LAST_MONTH = "2025-09", "2026-01"
RAW_TABLE_NAMES = {"trip_updates": "trip_updates_raw", "vehicle_position": "vehicle_positions_raw"}
# Last day of the training data of the learned models; later days are the test set.
LAST_TRAIN_DAY = "2025-12-15"


def _staged_trip_updates(spark: SparkSession, root: str) -> DataFrame:
    return ST.stage_trip_updates(read_table(spark, root, "trip_updates"), read_table(spark, root, "route_aliases"))


def _staged_vehicle_positions(spark: SparkSession, root: str) -> DataFrame:
    return ST.stage_vehicle_positions(read_table(spark, root, "vehicle_positions"),
                                      read_table(spark, root, "route_aliases"))


def _flagged(spark: SparkSession, root: str) -> DataFrame:
    return P.flag_on_time(P.stop_observations(_staged_trip_updates(spark, root)))


def _mart(spark: SparkSession, root: str) -> DataFrame:
    return P.otp_mart(read_table(spark, root, "trip_updates"), read_table(spark, root, "route_aliases"),
                      read_table(spark, root, "stop_times"))


def _weighted(spark: SparkSession, root: str) -> DataFrame:
    return P.weighted_matches(_flagged(spark, root), ST.stage_stop_times(read_table(spark, root, "stop_times")))


def _report(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    """The route report over the mart stored at ``mart``, or over one computed from the trip updates."""
    rows = _mart(spark, root) if mart is None else M.read_mart(spark, mart)
    return R.route_report(rows, read_table(spark, root, "routes"))


# Staging ---------------------------------------------------------------------------------------

def stage_trip_updates(spark: SparkSession, root: str) -> DataFrame:
    return _staged_trip_updates(spark, root)


def stage_vehicle_positions(spark: SparkSession, root: str) -> DataFrame:
    return _staged_vehicle_positions(spark, root)


def stage_routes(spark: SparkSession, root: str) -> DataFrame:
    return ST.stage_routes(read_table(spark, root, "routes"))


def stage_stops(spark: SparkSession, root: str) -> DataFrame:
    return ST.stage_stops(read_table(spark, root, "stops"))


def stage_stop_times(spark: SparkSession, root: str) -> DataFrame:
    return ST.stage_stop_times(read_table(spark, root, "stop_times"))


def normalize_route_ids(spark: SparkSession, root: str) -> DataFrame:
    aliases = read_table(spark, root, "route_aliases")
    return ST.route_mapping_counts(read_table(spark, root, "trip_updates"), aliases, "trip_updates").unionByName(
        ST.route_mapping_counts(read_table(spark, root, "vehicle_positions"), aliases, "vehicle_positions"))


# Punctuality -----------------------------------------------------------------------------------

def latest_stop_reports(spark: SparkSession, root: str) -> DataFrame:
    return P.latest_stop_reports(_staged_trip_updates(spark, root))


def stop_observations(spark: SparkSession, root: str) -> DataFrame:
    return P.stop_observations(_staged_trip_updates(spark, root))


def flag_on_time(spark: SparkSession, root: str) -> DataFrame:
    return _flagged(spark, root).select("trip_id", "stop_id", "stop_sequence", "dt", "route_id",
                                        "arrival_delay", "is_on_time")


def match_schedule(spark: SparkSession, root: str) -> DataFrame:
    return P.match_schedule(_flagged(spark, root), ST.stage_stop_times(read_table(spark, root, "stop_times")))


def daily_route_otp(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root)


# Reports ---------------------------------------------------------------------------------------
# ``mart`` names a stored mart to report on; without it the mart is computed from the trip updates.

def route_labels(spark: SparkSession, root: str) -> DataFrame:
    return R.route_labels(read_table(spark, root, "routes"))


def route_report(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    return _report(spark, root, mart)


def _report_for_range(spark: SparkSession, root: str, start: str, end: str, mart: str | None) -> DataFrame:
    """The route report for ``[start, end]``: from the stored mart, or computed only from raw rows of those days."""
    if mart is not None:
        return _report(spark, root, mart)
    trip_updates = M.rows_for_days(read_table(spark, root, "trip_updates"), start, end)
    rows = P.otp_mart(trip_updates, read_table(spark, root, "route_aliases"), read_table(spark, root, "stop_times"))
    return R.route_report(rows, read_table(spark, root, "routes"))


def filter_report_dates(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    return R.filter_report_dates(_report_for_range(spark, root, REPORT_START, REPORT_END, mart), REPORT_START,
                                 REPORT_END)


def otp_kpis(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    return R.otp_kpis(_report(spark, root, mart))


def network_trend(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    return R.network_trend(_report(spark, root, mart))


def route_trend(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    return R.route_trend(_report(spark, root, mart), TREND_LABEL)


def route_totals(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    return R.route_totals(_report(spark, root, mart))


def routes_with_min_observations(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    return R.with_min_observations(R.route_totals(_report(spark, root, mart)), MIN_OBSERVATIONS)


def worst_routes(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    return R.worst_routes(_report(spark, root, mart), MIN_OBSERVATIONS, WORST_K)


def otp_captions(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    return R.otp_captions(R.worst_routes(_report(spark, root, mart), MIN_OBSERVATIONS, WORST_K))


def date_bounds(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    return R.date_bounds(_report(spark, root, mart))


def route_options(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    return R.route_options(_report(spark, root, mart))


def report_by_day(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    return R.report_by_day(_report(spark, root, mart))


# Quality checks --------------------------------------------------------------------------------

def quality_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The staged, intermediate and mart models the quality rules run on."""
    staged = _staged_trip_updates(spark, root)
    return {
        "stg_trip_updates": staged,
        "stg_vehicle_positions": _staged_vehicle_positions(spark, root),
        "stg_routes": ST.stage_routes(read_table(spark, root, "routes")),
        "stg_stops": ST.stage_stops(read_table(spark, root, "stops")),
        "stg_stop_times": ST.stage_stop_times(read_table(spark, root, "stop_times")),
        "int_trip_updates": P.stop_observations(staged),
        "mart_otp_summary": _mart(spark, root),
    }


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_not_null(_staged_trip_updates(spark, root), ["entity_id", "trip_id", "stop_id", "feed_at"])


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    def one(table: str, column: str) -> DataFrame:
        found = Q.check_unique(read_table(spark, root, table), column)
        return found.select(F.lit(table).alias("table_name"), F.col(column).alias("value"), "occurrences")
    return one("routes", "route_id").unionByName(one("stops", "stop_id")).unionByName(
        one("route_aliases", "route_id_rt"))


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_unique_combination(_staged_trip_updates(spark, root), ["entity_id", "feed_at"])


def check_range(spark: SparkSession, root: str) -> DataFrame:
    rules = [r for r in Q.DEFAULT_RULES if r.check == "accepted_range"]
    return Q.range_report({"stg_trip_updates": _staged_trip_updates(spark, root),
                           "stg_vehicle_positions": _staged_vehicle_positions(spark, root)}, rules)


def run_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    return Q.evaluate_rules(quality_models(spark, root))


# Analyses --------------------------------------------------------------------------------------

def stop_daily_otp(spark: SparkSession, root: str) -> DataFrame:
    return A.stop_daily_otp(_weighted(spark, root))


def route_hourly_otp(spark: SparkSession, root: str) -> DataFrame:
    return A.route_hourly_otp(_weighted(spark, root))


def worst_trips(spark: SparkSession, root: str) -> DataFrame:
    return A.worst_trips(_weighted(spark, root))


def monthly_route_otp(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_route_otp(_mart(spark, root))


def route_otp_day_change(spark: SparkSession, root: str) -> DataFrame:
    return A.route_otp_day_change(_mart(spark, root))


def rolling_7day_route_otp(spark: SparkSession, root: str) -> DataFrame:
    return A.rolling_route_otp(_mart(spark, root), 7)


def delay_distribution_by_route(spark: SparkSession, root: str) -> DataFrame:
    return A.delay_distribution_by_route(_weighted(spark, root))


def approx_delay_quantiles_by_route(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_delay_quantiles_by_route(match_schedule(spark, root))


def unmatched_observations(spark: SparkSession, root: str) -> DataFrame:
    return A.unmatched_observations(P.stop_observations(_staged_trip_updates(spark, root)),
                                    ST.stage_stop_times(read_table(spark, root, "stop_times")))


# Feed health -----------------------------------------------------------------------------------

def feed_coverage_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return H.feed_coverage_by_hour(read_table(spark, root, "trip_updates"))


def late_arriving_rows(spark: SparkSession, root: str) -> DataFrame:
    return H.late_arriving_rows(read_table(spark, root, "trip_updates"))


def repeated_polls(spark: SparkSession, root: str) -> DataFrame:
    return H.repeated_polls(read_table(spark, root, "trip_updates"), "trip_updates").unionByName(
        H.repeated_polls(read_table(spark, root, "vehicle_positions"), "vehicle_positions"))


def vehicle_position_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    return H.vehicle_position_quality_daily(_staged_vehicle_positions(spark, root))


def vehicle_speed_by_route(spark: SparkSession, root: str) -> DataFrame:
    return H.vehicle_speed_by_route(_staged_vehicle_positions(spark, root))


def vehicle_trip_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return H.vehicle_trip_conflicts(read_table(spark, root, "vehicle_positions"))


def latest_vehicle_positions(spark: SparkSession, root: str) -> DataFrame:
    return H.latest_vehicle_positions(_staged_vehicle_positions(spark, root))


def approx_distinct_vehicles_per_day(spark: SparkSession, root: str) -> DataFrame:
    return H.approx_distinct_vehicles_per_day(read_table(spark, root, "vehicle_positions"))


def fleet_size_by_period(spark: SparkSession, root: str) -> DataFrame:
    path = f"{run_folder(spark, 'fleet-size')}/daily_summaries"
    FT.daily_fleet_summaries(read_table(spark, root, "vehicle_positions")).write.parquet(path)
    return FT.fleet_size_by_period(spark.read.parquet(path))


# Timetable -------------------------------------------------------------------------------------

def duplicate_timetable_keys(spark: SparkSession, root: str) -> DataFrame:
    return TT.duplicate_timetable_keys(read_table(spark, root, "stop_times"))


def scheduled_trips_per_day(spark: SparkSession, root: str) -> DataFrame:
    return TT.scheduled_trips_per_day(read_table(spark, root, "trips"), read_table(spark, root, "calendar_dates"),
                                      FEED_START, FEED_END)


def observed_vs_scheduled_trips(spark: SparkSession, root: str) -> DataFrame:
    return TT.observed_vs_scheduled_trips(read_table(spark, root, "trip_updates"), read_table(spark, root, "trips"),
                                          read_table(spark, root, "calendar_dates"), FEED_START, FEED_END)


def route_stop_overlap(spark: SparkSession, root: str) -> DataFrame:
    return TT.route_stop_overlap(read_table(spark, root, "trips"), read_table(spark, root, "stop_times"))


def timetable_validation(spark: SparkSession, root: str) -> DataFrame:
    return TC.timetable_validation(*(read_table(spark, root, name) for name in (
        "stop_times", "trips", "routes", "stops", "calendar_dates")))


# Snapshot documents ----------------------------------------------------------------------------

def _members(spark: SparkSession, root: str, entity: str | None = None) -> DataFrame:
    files = read_table(spark, root, "feed_files")
    if entity is not None:
        files = files.where(F.col("archive").startswith(f"{entity}_"))
    return FD.distinct_members(files)


def parse_feed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return FD.feed_snapshots(FD.parse_members(_members(spark, root)))


def entities_of_kind(spark: SparkSession, root: str) -> DataFrame:
    return FL.entities_of_kind(FD.parse_members(_members(spark, root)))


def flatten_trip_updates(spark: SparkSession, root: str) -> DataFrame:
    return FL.flatten_trip_updates(FD.parse_members(_members(spark, root, FD.TRIP_UPDATE_ENTITY)))


def flatten_vehicle_positions(spark: SparkSession, root: str) -> DataFrame:
    return FL.flatten_vehicle_positions(FD.parse_members(_members(spark, root, FD.VEHICLE_POSITION_ENTITY)))


def feed_key_spelling(spark: SparkSession, root: str) -> DataFrame:
    return FD.key_spelling(_members(spark, root))


def archive_month_keys(spark: SparkSession, root: str) -> DataFrame:
    return FD.month_keys(FD.parse_members(_members(spark, root)))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    per_member = FL.member_yield(FD.parse_members(_members(spark, root)))
    return per_member.groupBy("archive").agg(
        F.count(F.lit(1)).alias("members"), F.count_if("parsed").alias("documents"),
        F.sum("entities").cast("bigint").alias("entities"), F.sum("rows").cast("bigint").alias("rows"))


# Stored mart -----------------------------------------------------------------------------------

def mart_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The mart's inputs: flat trip updates, the alias seed and the timetable."""
    return (read_table(spark, root, "trip_updates"), read_table(spark, root, "route_aliases"),
            read_table(spark, root, "stop_times"))


def first_run_rows(trip_updates: DataFrame) -> DataFrame:
    """The rows seen by the first of two incremental runs: storage days up to the cut."""
    return trip_updates.where(F.col("dt") <= F.lit(FIRST_RUN_LAST_FOLDER_DAY).cast("date"))


def build_otp_mart(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "build-otp-mart")
    run = M.build_mart(spark, *mart_inputs(spark, root), f"{folder}/mart_otp_summary")
    run.checks.write.mode("overwrite").parquet(f"{folder}/mart_checks")
    return run.mart


def write_otp_mart(spark: SparkSession, root: str) -> DataFrame:
    path = f"{run_folder(spark, 'write-otp-mart')}/mart_otp_summary"
    M.write_mart(_mart(spark, root), path)
    return M.read_mart(spark, path)


def _two_incremental_runs(spark: SparkSession, root: str, path: str) -> DataFrame:
    trip_updates, aliases, stop_times = mart_inputs(spark, root)
    M.refresh_mart(spark, first_run_rows(trip_updates), aliases, stop_times, path)
    return M.refresh_mart(spark, trip_updates, aliases, stop_times, path).mart


def refresh_otp_mart(spark: SparkSession, root: str) -> DataFrame:
    return _two_incremental_runs(spark, root, f"{run_folder(spark, 'refresh-otp-mart')}/mart_otp_summary")


def full_refresh_otp_mart(spark: SparkSession, root: str) -> DataFrame:
    path = f"{run_folder(spark, 'full-refresh-otp-mart')}/mart_otp_summary"
    return M.build_mart(spark, *mart_inputs(spark, root), path).mart


def after_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    trip_updates, aliases, stop_times = mart_inputs(spark, root)
    first = P.otp_mart(first_run_rows(trip_updates), aliases, stop_times)
    hwm = first.agg(F.max("dt")).first()[0]
    return M.observations_after(trip_updates, aliases, hwm)


def incremental_drift(spark: SparkSession, root: str) -> DataFrame:
    incremental = _two_incremental_runs(spark, root, f"{run_folder(spark, 'incremental-drift')}/mart_otp_summary")
    return M.mart_drift(incremental, _mart(spark, root))


def gated_mart_build(spark: SparkSession, root: str) -> DataFrame:
    names = ("trip_updates", "vehicle_positions", "routes", "stops", "stop_times", "route_aliases")
    tables = {n: read_table(spark, root, n) for n in names}
    folder = run_folder(spark, "gated-mart-build")
    return M.gated_build(spark, tables, f"{folder}/mart_otp_summary", checks_path=f"{folder}/checks")


def strict_mart_build(spark: SparkSession, root: str) -> DataFrame:
    names = ("trip_updates", "vehicle_positions", "routes", "stops", "stop_times", "route_aliases")
    folder = run_folder(spark, "strict-mart-build")
    return M.strict_build(spark, {n: read_table(spark, root, n) for n in names}, f"{folder}/mart_otp_summary",
                          f"{folder}/build")


# Ingestion -------------------------------------------------------------------------------------

def _ingest(spark: SparkSession, root: str, entity: str) -> DataFrame:
    out = run_folder(spark, f"ingest-{entity}")
    audit = IN.ingest_entity(spark, read_table(spark, root, "feed_files"), entity, out)
    audit.write.mode("overwrite").parquet(f"{out}/audit/{entity}")
    return IN.read_flat(spark, out, entity)


def ingest_trip_update_files(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, FD.TRIP_UPDATE_ENTITY)


def ingest_vehicle_position_files(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, FD.VEHICLE_POSITION_ENTITY)


def backfill_feed_months(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "backfill")
    audit = IN.backfill(spark, read_table(spark, root, "feed_files"), out, BACKFILL_FIRST_MONTH, BACKFILL_LAST_MONTH)
    audit.write.mode("overwrite").parquet(f"{out}/audit")
    return spark.read.parquet(f"{out}/audit")


def register_feed_tables(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "backfill")
    IN.backfill(spark, read_table(spark, root, "feed_files"), out, BACKFILL_FIRST_MONTH,
                BACKFILL_LAST_MONTH).collect()
    return IN.register_tables(spark, out, RAW_TABLE_NAMES)


def quarantine_bad_feed_files(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "quarantine")
    bad = FD.bad_members(FD.parse_members(_members(spark, root))).withColumn("month", FD.archive_month())
    (bad.write.mode("overwrite").partitionBy("month").parquet(f"{out}/members"))
    stored = spark.read.schema("archive string, member_path string, reason string, month string").parquet(
        f"{out}/members")
    stored.groupBy("archive").agg(F.count(F.lit(1)).alias("quarantined")).write.mode("overwrite").parquet(
        f"{out}/per_archive")
    return stored.select("archive", "member_path", "reason")


# Views and merges ------------------------------------------------------------------------------

def register_model_views(spark: SparkSession, root: str) -> DataFrame:
    return V.register_views(spark, root)


def merge_stop_reports_increment(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "merge-stop-reports")
    trip_updates, aliases = read_table(spark, root, "trip_updates"), read_table(spark, root, "route_aliases")
    cutoff = F.lit(FIRST_RUN_LAST_FOLDER_DAY).cast("date")
    stored_path = f"{folder}/latest_stop_reports"
    MG.write_latest(P.latest_stop_reports(ST.stage_trip_updates(trip_updates.where(F.col("dt") <= cutoff), aliases)),
                    stored_path, replace_all=True)
    batch = ST.stage_trip_updates(trip_updates.where(F.col("dt") > cutoff), aliases)
    return MG.merge_latest_reports(spark, stored_path, batch, f"{folder}/staged_merge")


def stop_network_components(spark: SparkSession, root: str) -> DataFrame:
    return G.stop_network_components(read_table(spark, root, "stop_times"))


def dashboard_for_range(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    return R.dashboard(_report_for_range(spark, root, REPORT_START, REPORT_END, mart), REPORT_START, REPORT_END, "All",
                       MIN_OBSERVATIONS, WORST_K)


def dashboard_from_stored_mart(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    """The dashboard of one route over all stored days; without ``mart``, one is stored first by two incremental runs."""
    if mart is None:
        mart = f"{run_folder(spark, 'dashboard-mart')}/mart_otp_summary"
        _two_incremental_runs(spark, root, mart)
    return R.dashboard(_report(spark, root, mart), None, None, TREND_LABEL, MIN_OBSERVATIONS, WORST_K)


# Learned models and time-of-service analyses ---------------------------------------------------

def model_rows(spark: SparkSession, root: str, path: str) -> DataFrame:
    """The models' rows with their features, stored once at ``path`` because training reads them many times."""
    ML.model_rows(_flagged(spark, root), stage_stop_times(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def delay_prediction_model(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "delay-model")
    return ML.delay_model(model_rows(spark, root, f"{folder}/rows"), LAST_TRAIN_DAY, f"{folder}/model",
                          f"{folder}/predictions")


def on_time_classifier(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "on-time-model")
    return ML.on_time_model(model_rows(spark, root, f"{folder}/rows"), LAST_TRAIN_DAY, f"{folder}/model",
                            f"{folder}/predictions")


def service_day_otp(spark: SparkSession, root: str) -> DataFrame:
    return SD.service_day_otp(_staged_trip_updates(spark, root),
                              ST.stage_stop_times(read_table(spark, root, "stop_times")))


def arrival_times_from_positions(spark: SparkSession, root: str) -> DataFrame:
    return SD.arrivals_from_positions(read_table(spark, root, "vehicle_positions"),
                                      read_table(spark, root, "route_aliases"), read_table(spark, root, "stop_times"),
                                      P.stop_observations(_staged_trip_updates(spark, root)))


def null_delay_losses(spark: SparkSession, root: str) -> DataFrame:
    return A.null_delay_losses(_staged_trip_updates(spark, root), stage_stop_times(spark, root))


def headway_regularity(spark: SparkSession, root: str) -> DataFrame:
    return A.headway_regularity(P.latest_stop_reports(_staged_trip_updates(spark, root)), stage_stop_times(spark, root))


def route_delay_growth(spark: SparkSession, root: str) -> DataFrame:
    return A.route_delay_growth(_weighted(spark, root))


def stop_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    return SD.stop_dwell_times(read_table(spark, root, "vehicle_positions"), read_table(spark, root, "route_aliases"))


def route_delay_growth_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return A.route_delay_growth(_weighted(spark, root), by_hour=True)


def route_otp_by_service_pattern(spark: SparkSession, root: str) -> DataFrame:
    return TT.route_otp_by_service_pattern(_weighted(spark, root), read_table(spark, root, "trips")).select(
        "route_id", "service_id", F.col("total_observations").cast("bigint"), F.col("on_time_count").cast("bigint"),
        "otp_pct")


def first_last_trip_punctuality(spark: SparkSession, root: str) -> DataFrame:
    return SD.first_last_trip_punctuality(_staged_trip_updates(spark, root), stage_stop_times(spark, root),
                                          read_table(spark, root, "trips"), read_table(spark, root, "calendar_dates"))


def arrival_prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return A.arrival_prediction_accuracy(_staged_trip_updates(spark, root))


def trip_retiming_advice(spark: SparkSession, root: str) -> DataFrame:
    return A.trip_retiming_advice(_weighted(spark, root))


def missed_connections(spark: SparkSession, root: str) -> DataFrame:
    return C.missed_connections(P.latest_stop_reports(_staged_trip_updates(spark, root)))
