"""The stored daily route OTP mart: full builds, incremental refreshes and gated builds.

Layout: Parquet partitioned by ``dt`` (one folder per UTC day, NULL day in the
default partition), rows sorted by ``route_id`` inside each day.

An incremental refresh reads the stored mart's latest day H first, then
computes only days after H from the raw rows and replaces just those day
partitions (dynamic partition overwrite), so it never reads and overwrites
the same partition in one step. Late rows for days up to H are ignored until a
full refresh, which replaces the whole mart.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puntuale.operators import punctuality as P
from puntuale.operators import quality as Q
from puntuale.operators import staging as ST
from puntuale.plans.storage import has_data_files
from puntuale.schemas import MART

MART_RULES = tuple(r for r in Q.DEFAULT_RULES if r.model == "mart_otp_summary")


def write_mart(mart: DataFrame, path: str, replace_all: bool = True) -> None:
    """Write the mart partitioned by day, each day's rows sorted by route.

    ``replace_all`` replaces the whole stored mart (days no longer produced
    disappear); otherwise only the day partitions present in ``mart`` are
    replaced and an empty ``mart`` changes nothing. The mart holds one row
    per day and route, so gathering a day into one task keeps one file per day.
    """
    (mart.repartition("dt").sortWithinPartitions("dt", "route_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "static" if replace_all else "dynamic")
     .partitionBy("dt").parquet(path))


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """The stored mart with its declared column types and order."""
    return spark.read.schema(MART).parquet(path).select(*MART.fieldNames())


def high_water_mark(spark: SparkSession, path: str) -> _dt.date | None:
    """Latest non-NULL day in the stored mart; None when there is no mart or it has no rows."""
    if not has_data_files(spark, path):
        return None
    return read_mart(spark, path).agg(F.max("dt")).first()[0]


def day_start_epoch(day: _dt.date) -> int:
    return int(_dt.datetime.combine(day, _dt.time(), _dt.UTC).timestamp())


def after_high_water_mark(trip_updates: DataFrame, hwm: _dt.date | None) -> tuple[DataFrame, object]:
    """Raw rows that can contribute to days after ``hwm`` and the matching day predicate.

    The day is part of the dedup key, so cutting raw rows at the UTC midnight
    after ``hwm`` changes no later day; unlike the derived day, this filter on
    the epoch column reaches the Parquet scan.
    """
    if hwm is None:
        return trip_updates, F.col("dt").isNotNull()
    lo = day_start_epoch(hwm + _dt.timedelta(days=1))
    return trip_updates.where(F.col("feed_timestamp") >= lo), F.col("dt") > F.lit(hwm)


def rows_for_days(trip_updates: DataFrame, start: _dt.date | str, end: _dt.date | str) -> DataFrame:
    """Raw rows whose feed time falls on a UTC day in ``[start, end]``.

    The day is part of the dedup key, so marts and reports for those days are
    the same when computed from these rows only; the epoch filter reaches
    the Parquet scan.
    """
    first = _dt.date.fromisoformat(start) if isinstance(start, str) else start
    last = _dt.date.fromisoformat(end) if isinstance(end, str) else end
    ts = F.col("feed_timestamp")
    return trip_updates.where((ts >= day_start_epoch(first)) & (ts < day_start_epoch(last + _dt.timedelta(days=1))))


def mart_checks(mart: DataFrame) -> DataFrame:
    """The mart's own checks: day and route not NULL, (day, route) unique."""
    return Q.evaluate_rules({"mart_otp_summary": mart}, MART_RULES)


@dataclass
class MartRun:
    """What a build or refresh did: the stored mart, its checks, the watermark it started from."""

    mart: DataFrame
    checks: DataFrame
    high_water_mark: _dt.date | None
    full: bool


def build_mart(spark: SparkSession, trip_updates: DataFrame, aliases: DataFrame, stop_times: DataFrame,
               path: str) -> MartRun:
    """First or full build: compute the mart from all rows and replace any stored mart whole."""
    write_mart(P.otp_mart(trip_updates, aliases, stop_times), path, replace_all=True)
    stored = read_mart(spark, path)
    return MartRun(stored, mart_checks(stored), None, True)


def refresh_mart(spark: SparkSession, trip_updates: DataFrame, aliases: DataFrame, stop_times: DataFrame,
                 path: str) -> MartRun:
    """Incremental refresh: add only days strictly after the stored mart's latest day.

    A missing or empty mart counts as a first run. Repeating a refresh over the
    same input changes nothing.
    """
    hwm = high_water_mark(spark, path)
    if hwm is None:
        return build_mart(spark, trip_updates, aliases, stop_times, path)
    rows, newer = after_high_water_mark(trip_updates, hwm)
    write_mart(P.otp_mart(rows, aliases, stop_times).where(newer), path, replace_all=False)
    stored = read_mart(spark, path)
    return MartRun(stored, mart_checks(stored), hwm, False)


def observations_after(trip_updates: DataFrame, aliases: DataFrame, hwm: _dt.date | None) -> DataFrame:
    """Arrival observations newer than ``hwm``: the input of an incremental run."""
    rows, newer = after_high_water_mark(trip_updates, hwm)
    return P.stop_observations(ST.stage_trip_updates(rows, aliases)).where(newer)


def mart_drift(incremental: DataFrame, full: DataFrame) -> DataFrame:
    """Mart keys whose counts differ between an incremental and a full build, NULL keys matching."""
    i = incremental.select(F.col("dt").alias("_i_dt"), F.col("route_id").alias("_i_route"),
                           F.col("total_observations").alias("incremental_observations"),
                           F.col("on_time_count").alias("incremental_on_time"))
    f = full.select(F.col("dt").alias("_f_dt"), F.col("route_id").alias("_f_route"),
                    F.col("total_observations").alias("full_observations"),
                    F.col("on_time_count").alias("full_on_time"))
    key = F.col("_i_dt").eqNullSafe(F.col("_f_dt")) & F.col("_i_route").eqNullSafe(F.col("_f_route"))
    joined = i.join(f, key, "full_outer")
    differs = (~F.col("incremental_observations").eqNullSafe(F.col("full_observations"))
               | ~F.col("incremental_on_time").eqNullSafe(F.col("full_on_time")))
    return joined.where(differs).select(
        F.coalesce("_i_dt", "_f_dt").alias("dt"), F.coalesce("_i_route", "_f_route").alias("route_id"),
        "incremental_observations", "incremental_on_time", "full_observations", "full_on_time")


# Model graph of the build: each model and the models it reads.
MODEL_INPUTS: Mapping[str, tuple[str, ...]] = {
    "stg_trip_updates": (), "stg_vehicle_positions": (), "stg_routes": (), "stg_stops": (),
    "stg_stop_times": (), "int_trip_updates": ("stg_trip_updates",),
    "mart_otp_summary": ("int_trip_updates", "stg_stop_times"),
}


def gated_build(spark: SparkSession, tables: Mapping[str, DataFrame], mart_path: str,
                rules: tuple[Q.Rule, ...] = Q.DEFAULT_RULES, checks_path: str | None = None) -> DataFrame:
    """Build the models in order, check each, and skip models whose inputs failed an error check.

    ``tables`` holds trip_updates, vehicle_positions, routes, stops,
    stop_times and route_aliases. The mart is written only when it is built.
    Returns one row per model: status, and the number of failing error and
    warn checks (NULL when skipped). With ``checks_path``, every check result
    of the built models, warnings included, is stored there.
    """
    aliases = tables["route_aliases"]
    definitions = {
        "stg_trip_updates": lambda m: ST.stage_trip_updates(tables["trip_updates"], aliases),
        "stg_vehicle_positions": lambda m: ST.stage_vehicle_positions(tables["vehicle_positions"], aliases),
        "stg_routes": lambda m: ST.stage_routes(tables["routes"]),
        "stg_stops": lambda m: ST.stage_stops(tables["stops"]),
        "stg_stop_times": lambda m: ST.stage_stop_times(tables["stop_times"]),
        "int_trip_updates": lambda m: P.stop_observations(m["stg_trip_updates"]),
        "mart_otp_summary": lambda m: P.otp_by(P.weighted_matches(P.flag_on_time(m["int_trip_updates"]),
                                                                  m["stg_stop_times"]), ["dt", "route_id"]),
    }
    built: dict[str, DataFrame] = {}
    blocked: set[str] = set()
    rows = []
    check_rows = []
    for model, inputs in MODEL_INPUTS.items():
        if any(i in blocked for i in inputs):
            blocked.add(model)
            rows.append((model, "skipped", None, None))
            continue
        df = definitions[model](built)
        if model == "mart_otp_summary":
            write_mart(df.select(*MART.fieldNames()), mart_path, replace_all=True)
            df = read_mart(spark, mart_path)
        built[model] = df
        model_rules = tuple(r for r in rules if r.model == model)
        results = Q.evaluate_rules({model: df}, model_rules).collect() if model_rules else []
        check_rows.extend(tuple(r) for r in results)
        errors = sum(1 for r in results if r.severity == "error" and r.violations > 0)
        warns = sum(1 for r in results if r.severity == "warn" and r.violations > 0)
        if errors:
            blocked.add(model)
        rows.append((model, "built", errors, warns))
    if checks_path is not None:
        spark.createDataFrame(check_rows, "model string, check_name string, column_names string, severity string, "
                                          "violations bigint, status string").write.mode("overwrite").parquet(checks_path)
    return spark.createDataFrame(rows, "model string, status string, error_failures bigint, warn_failures bigint")


# Columns that error-level rules require, by raw table: rows lacking one can be set aside before a strict build.
REQUIRED_COLUMNS: Mapping[str, tuple[str, ...]] = {
    "trip_updates": ("feed_timestamp", "entity_id", "trip_id", "stop_id", "route_id"),
    "vehicle_positions": ("entity_id", "trip_id", "vehicle_id"),
}


def _set_aside(rows: DataFrame, required: tuple[str, ...], path: str) -> DataFrame:
    """Store the rows lacking a required column, each with its ``reasons``, and return the others."""
    reasons = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in required]),
                       lambda reason: reason.isNotNull())
    rows.withColumn("reasons", reasons).where(F.size("reasons") > 0).write.mode("overwrite").parquet(path)
    return rows.dropna(subset=list(required))


def strict_build(spark: SparkSession, tables: Mapping[str, DataFrame], mart_path: str, work_path: str,
                 set_aside: bool = True) -> DataFrame:
    """Build the mart, check every model, and publish the mart only when no error-level rule is violated.

    With ``set_aside``, rows that lack a required column are stored under
    ``{work_path}/set_aside`` and left out before the newest reports are chosen,
    so an older complete report replaces a rejected newer one. The observations
    and the mart are stored under ``work_path`` first, where the checks read them.
    All check results are stored in ``{work_path}/checks``; then an error-level
    violation raises :class:`~puntuale.operators.quality.QualityError` and leaves
    the mart at ``mart_path`` as it was. Warnings never stop the build.
    """
    tables = dict(tables)
    if set_aside:
        for name, required in REQUIRED_COLUMNS.items():
            tables[name] = _set_aside(tables[name], required, f"{work_path}/set_aside/{name}")
    staged = ST.stage_trip_updates(tables["trip_updates"], tables["route_aliases"])
    stop_times = ST.stage_stop_times(tables["stop_times"])
    P.stop_observations(staged).write.mode("overwrite").parquet(f"{work_path}/observations")
    observations = spark.read.parquet(f"{work_path}/observations")
    write_mart(P.otp_by(P.weighted_matches(P.flag_on_time(observations), stop_times), ["dt", "route_id"]),
               f"{work_path}/mart")
    mart = read_mart(spark, f"{work_path}/mart")
    Q.evaluate_rules({
        "stg_trip_updates": staged,
        "stg_vehicle_positions": ST.stage_vehicle_positions(tables["vehicle_positions"], tables["route_aliases"]),
        "stg_routes": ST.stage_routes(tables["routes"]), "stg_stops": ST.stage_stops(tables["stops"]),
        "stg_stop_times": stop_times, "int_trip_updates": observations, "mart_otp_summary": mart,
    }).write.mode("overwrite").parquet(f"{work_path}/checks")
    Q.assert_no_errors(spark.read.parquet(f"{work_path}/checks"))
    write_mart(mart, mart_path)
    return read_mart(spark, mart_path)
