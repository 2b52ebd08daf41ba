"""Time-of-service analyses: OTP by true service day and arrivals inferred from vehicle positions.

GTFS clock times count from "noon minus 12 hours" of the service day in local
time and may pass 24:00 for trips running after midnight. Both analyses turn
such a text time into seconds and anchor it to a service date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puntuale.functions import epoch_to_timestamp, local_wall_clock, pct_half_up
from puntuale.functions.expressions import SERVICE_TIME_ZONE, utc_day_of_epoch
from puntuale.operators.punctuality import (REPORT_ORDER, TIMETABLE_KEY, flag_on_time, latest_per_key,
                                            timetable_copies, weighted_matches)
from puntuale.operators.staging import STAGE_TRIP_UPDATES_CTE, normalize_route_ids
from puntuale.operators.timetable import scheduled_trip_days

# Vehicle status meaning the vehicle stands at the stop: the GTFS-RT name or its numeric code.
STOPPED_AT = ("STOPPED_AT", "1")


def clock_seconds(text: Column) -> Column:
    """Seconds after the service day's start of an ``H:MM:SS`` or ``HH:MM:SS`` text time; NULL if malformed."""
    pattern = r"^\s*(\d{1,3}):(\d{2}):(\d{2})\s*$"
    parts = [F.regexp_extract(text, pattern, i).cast("long") for i in (1, 2, 3)]
    return F.when(text.rlike(pattern), parts[0] * 3600 + parts[1] * 60 + parts[2])


def service_day_start_epoch(service_date: Column, time_zone: str = SERVICE_TIME_ZONE) -> Column:
    """Epoch seconds of noon minus 12 hours, local time, on ``service_date``."""
    noon = F.make_timestamp_ntz(F.year(service_date), F.month(service_date), F.dayofmonth(service_date),
                                F.lit(12), F.lit(0), F.lit(0))
    utc_noon = F.convert_timezone(F.lit(time_zone), F.lit("UTC"), noon)
    return F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), utc_noon) - F.lit(12 * 3600)


def service_date_of(arrival_epoch: Column, scheduled_seconds: Column, feed_epoch: Column) -> Column:
    """The service date whose schedule a reported arrival belongs to.

    Subtracting the scheduled offset from the arrival gives the service day's
    start, shifted by the delay; adding 12 hours before taking the local date
    makes the result robust to delays, summer-time changes and clock errors of
    up to half a day. The reported delay itself is not used, since outliers
    would move the day. Without a scheduled time it is the local date of the feed.
    """
    return F.coalesce(F.to_date(local_wall_clock(arrival_epoch - scheduled_seconds + F.lit(12 * 3600))),
                      F.to_date(local_wall_clock(feed_epoch)))


def service_day_otp(staged: DataFrame, staged_stop_times: DataFrame) -> DataFrame:
    """Daily route OTP keyed by service date instead of UTC feed day.

    Each staged report is anchored to its timetable row's scheduled arrival,
    the newest report per stop visit and service date is kept, NULL delays are
    dropped after that, and matches are weighted by timetable copies as in the mart.
    """
    scheduled = (staged_stop_times.groupBy(*TIMETABLE_KEY).agg(F.min(clock_seconds(F.col("scheduled_arrival"))).alias("_sched")))
    arrival = F.coalesce(F.unix_seconds("arrived_at"), F.unix_seconds("feed_at"))
    anchored = (staged.join(scheduled, list(TIMETABLE_KEY))
                .withColumn("service_date", service_date_of(arrival, F.col("_sched"), F.unix_seconds("feed_at")))
                .drop("_sched"))
    latest = latest_per_key(anchored, ["trip_id", "stop_id", "stop_sequence", "service_date"], REPORT_ORDER)
    observations = latest.where(F.col("arrival_delay").isNotNull() & F.col("service_date").isNotNull())
    weighted = observations.join(timetable_copies(staged_stop_times), list(TIMETABLE_KEY))
    on_time = F.col("arrival_delay").between(-1, 5)
    return (weighted.groupBy("service_date", "route_id")
            .agg(F.sum("copies").cast("bigint").alias("total_observations"),
                 F.sum(F.when(on_time, F.col("copies")).otherwise(0)).cast("bigint").alias("on_time_count"))
            .withColumn("otp_pct", pct_half_up("on_time_count", "total_observations")))


def arrivals_from_positions(vehicle_positions: DataFrame, aliases: DataFrame, stop_times: DataFrame,
                            observations: DataFrame) -> DataFrame:
    """Stop arrivals inferred from vehicles reported standing at a stop, where trip updates give none.

    A visit is (trip, service date from ``start_date``, sequence, stop); its
    arrival is the earliest time a vehicle was reported stopped there (the
    vehicle's own timestamp, or the feed time when that is unknown). The
    delay in minutes compares it with the scheduled arrival on that service
    date. Visits already observed by a trip update on the same UTC day are left out.
    """
    vp = normalize_route_ids(vehicle_positions, aliases)
    stamp = F.when(F.col("vehicle_timestamp") > 0, F.col("vehicle_timestamp")).otherwise(F.col("feed_timestamp"))
    stopped = (vp.where(F.col("current_status").isin(*STOPPED_AT) & F.col("trip_id").isNotNull()
                        & F.col("stop_id").isNotNull() & F.col("current_stop_sequence").isNotNull()
                        & F.col("start_date").rlike(r"^\d{8}$") & stamp.isNotNull())
               .select("trip_id", "route_id", "stop_id", F.col("current_stop_sequence").alias("stop_sequence"),
                       F.to_date("start_date", "yyyyMMdd").alias("service_date"), stamp.alias("_ts")))
    visits = stopped.groupBy("trip_id", "stop_id", "stop_sequence", "service_date").agg(
        F.min("_ts").alias("_arrival"), F.min("route_id").alias("route_id"))
    scheduled = (stop_times.where(F.col("arrival_time").isNotNull())
                 .groupBy(*TIMETABLE_KEY).agg(F.min_by("arrival_time", clock_seconds(F.col("arrival_time"))).alias("scheduled_arrival")))
    timed = visits.join(scheduled, list(TIMETABLE_KEY)).withColumn(
        "_scheduled_epoch", service_day_start_epoch(F.col("service_date")) + clock_seconds(F.col("scheduled_arrival")))
    timed = timed.withColumn("dt", F.date_from_unix_date(F.floor(F.col("_arrival") / 86400).cast("int")))
    covered = observations.select("trip_id", "stop_id", "stop_sequence", "dt")
    missing = timed.join(covered, ["trip_id", "stop_id", "stop_sequence", "dt"], "left_anti")
    return missing.select(
        "trip_id", "route_id", "stop_id", "stop_sequence", "service_date", "scheduled_arrival",
        epoch_to_timestamp("_arrival").alias("observed_arrival_at"),
        ((F.col("_arrival") - F.col("_scheduled_epoch")) / F.lit(60.0)).alias("delay_minutes"))


def stop_dwell_times(vehicle_positions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Time vehicles stand at stops, per route and local (Europe/Rome) hour of arrival.

    A dwell is one (vehicle, trip, service date, sequence, stop) visit with
    reports of the vehicle standing at the stop (without a service date, the UTC
    day of the report separates the visits); it lasts from the first to the
    last such report (a lower bound, given the polling interval). Per route and
    hour: dwells, their mean in seconds (exact integer sums) and the longest.
    The first step is a partial aggregation per visit, so a busy vehicle or
    route does not load one task.
    """
    vp = normalize_route_ids(vehicle_positions, aliases)
    stamp = F.when(F.col("vehicle_timestamp") > 0, F.col("vehicle_timestamp")).otherwise(F.col("feed_timestamp"))
    stopped = vp.where(F.col("current_status").isin(*STOPPED_AT) & F.col("vehicle_id").isNotNull()
                       & F.col("trip_id").isNotNull() & F.col("stop_id").isNotNull()
                       & F.col("current_stop_sequence").isNotNull() & stamp.isNotNull()
                       & F.col("route_id").isNotNull())
    undated = F.when(F.col("start_date").isNull(), utc_day_of_epoch(stamp)).alias("_day")
    visits = (stopped.groupBy("vehicle_id", "trip_id", "start_date", undated, "current_stop_sequence", "stop_id")
              .agg(F.min(stamp).alias("_first"), F.max(stamp).alias("_last"), F.min("route_id").alias("route_id")))
    dwell = F.col("_last") - F.col("_first")
    hour = F.hour(local_wall_clock(F.col("_first"))).alias("hour")
    return (visits.select("route_id", hour, dwell.alias("_dwell")).groupBy("route_id", "hour")
            .agg(F.count(F.lit(1)).alias("dwells"), F.sum("_dwell").alias("_total"),
                 F.max("_dwell").alias("max_dwell_sec"))
            .select("route_id", "hour", "dwells", (F.col("_total").cast("double") / F.col("dwells")).alias(
                "mean_dwell_sec"), "max_dwell_sec"))


# Local hour at which the operating day changes: reports before it belong to the day before.
OPERATING_DAY_START_HOUR = 4


def first_last_trip_punctuality(staged: DataFrame, staged_stop_times: DataFrame, trips: DataFrame,
                                calendar_dates: DataFrame) -> DataFrame:
    """OTP of each route's first and last scheduled trips of the operating day.

    The first and last trips come from the timetable, observed or not: those
    with the earliest and the latest first departure among the route's trips
    whose service runs that date, ties going to the lowest trip id. They are few
    rows per date and route, joined to the newest report of each stop visit.
    """
    local = local_wall_clock(F.unix_seconds("feed_at"))
    dated = staged.where(F.col("feed_at").isNotNull()).withColumn(
        "service_date", F.to_date(F.timestamp_add("HOUR", F.lit(-OPERATING_DAY_START_HOUR), local)))
    latest = latest_per_key(dated, [*TIMETABLE_KEY, "service_date"], REPORT_ORDER)
    matched = weighted_matches(flag_on_time(latest.where(F.col("arrival_delay").isNotNull())), staged_stop_times)

    starts = (staged_stop_times.groupBy("trip_id").agg(F.min(clock_seconds(F.col("scheduled_departure"))).alias("_start"))
              .where(F.col("_start").isNotNull()))
    ends = (scheduled_trip_days(trips, calendar_dates).join(starts, "trip_id").groupBy("service_date", "route_id")
            .agg(F.min(F.struct("_start", "trip_id"))["trip_id"].alias("first"),
                 F.min(F.struct(-F.col("_start"), "trip_id"))["trip_id"].alias("last"))
            .select("service_date", "route_id", F.explode(F.create_map(
                F.lit("first"), "first", F.lit("last"), "last")).alias("position", "trip_id")))
    return (matched.drop("route_id").join(ends, ["trip_id", "service_date"]).groupBy("route_id", "position")
            .agg(F.count_distinct("service_date").alias("days"), F.sum("copies").alias("total_observations"),
                 F.sum(F.when(F.col("is_on_time"), F.col("copies")).otherwise(0)).alias("on_time_count"))
            .withColumn("otp_pct", pct_half_up("on_time_count", "total_observations")))


# Equivalent DuckDB SQL over the input tables, which the tests compare with the Spark jobs.
FIRST_LAST_TRIP_PUNCTUALITY_SQL = f"""
WITH {STAGE_TRIP_UPDATES_CTE},
dated AS (
    SELECT *, CAST(timezone('Europe/Rome', timezone('UTC', feed_at)) - INTERVAL 4 HOUR AS DATE) AS service_date
    FROM stage_trip_updates WHERE feed_at IS NOT NULL
),
latest AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (PARTITION BY trip_id, stop_id, stop_sequence, service_date
                               ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in REPORT_ORDER)}) = 1
),
pairs AS (
    SELECT l.trip_id, l.service_date, l.arrival_delay BETWEEN -1 AND 5 AS is_on_time
    FROM latest l JOIN stop_times s USING (trip_id, stop_id, stop_sequence) WHERE l.arrival_delay IS NOT NULL
),
starts AS (
    SELECT trip_id, min(CAST(split_part(departure_time, ':', 1) AS INTEGER) * 3600
                        + CAST(split_part(departure_time, ':', 2) AS INTEGER) * 60
                        + CAST(split_part(departure_time, ':', 3) AS INTEGER)) AS start
    FROM stop_times WHERE departure_time IS NOT NULL GROUP BY trip_id
),
runs AS (
    SELECT service_id, CAST(strptime(date, '%Y%m%d') AS DATE) AS service_date FROM calendar_dates
    GROUP BY ALL HAVING bool_or(exception_type = 1) AND NOT bool_or(exception_type = 2)
),
scheduled AS (
    SELECT DISTINCT r.service_date, t.route_id, t.trip_id, s.start
    FROM trips t JOIN runs r USING (service_id) JOIN starts s USING (trip_id)
),
ends AS (
    SELECT 'first' AS position, * FROM scheduled
    QUALIFY row_number() OVER (PARTITION BY service_date, route_id ORDER BY start, trip_id) = 1
    UNION ALL
    SELECT 'last', * FROM scheduled
    QUALIFY row_number() OVER (PARTITION BY service_date, route_id ORDER BY start DESC, trip_id) = 1
)
SELECT e.route_id, e.position, count(DISTINCT e.service_date) AS days, count(*) AS total_observations,
       count(*) FILTER (WHERE is_on_time) AS on_time_count,
       round(CAST(count(*) FILTER (WHERE is_on_time) AS DOUBLE) / count(*) * 100 * 100) / 100 AS otp_pct
FROM pairs p JOIN ends e USING (trip_id, service_date) GROUP BY e.route_id, e.position"""
STOP_DWELL_TIMES_SQL = """
WITH vp AS (
    SELECT v.*, coalesce(a.route_id_static, v.route_id) AS route_key,
           CASE WHEN v.vehicle_timestamp > 0 THEN v.vehicle_timestamp ELSE v.feed_timestamp END AS stamp
    FROM vehicle_positions v LEFT JOIN route_aliases a ON v.route_id = a.route_id_rt
),
visits AS (
    SELECT vehicle_id, trip_id, start_date, current_stop_sequence, stop_id,
           CASE WHEN start_date IS NULL THEN CAST(make_timestamp(stamp * 1000000) AS DATE) END AS undated_day,
           min(stamp) AS first_at, max(stamp) AS last_at, min(route_key) AS route_id
    FROM vp
    WHERE current_status IN ('STOPPED_AT', '1') AND vehicle_id IS NOT NULL AND trip_id IS NOT NULL
      AND stop_id IS NOT NULL AND current_stop_sequence IS NOT NULL AND stamp IS NOT NULL AND route_key IS NOT NULL
    GROUP BY ALL
)
SELECT route_id,
       CAST(hour(timezone('Europe/Rome', timezone('UTC', make_timestamp(first_at * 1000000)))) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS dwells,
       CAST(sum(last_at - first_at) AS DOUBLE) / count(*) AS mean_dwell_sec,
       max(last_at - first_at) AS max_dwell_sec
FROM visits GROUP BY ALL"""
