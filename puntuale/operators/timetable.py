"""Timetable analyses: duplicate keys, scheduled service per day, feed coverage, route overlap."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puntuale.functions import local_wall_clock
from puntuale.operators.punctuality import LATEST_STOP_REPORTS_CTE, TIMETABLE_KEY, otp_by

# Calendar exception types: the service runs (added) or is removed on that date.
SERVICE_ADDED, SERVICE_REMOVED = 1, 2


def duplicate_timetable_keys(stop_times: DataFrame) -> DataFrame:
    """Timetable match keys occurring more than once, with their number of copies."""
    return (stop_times.groupBy(*TIMETABLE_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def service_runs(calendar_dates: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """(service_id, service_date) pairs where the service runs: added and not removed that date.

    Both dates limit the result to ``[start, end]``; without them it holds the whole calendar.
    """
    dated = calendar_dates.withColumn("service_date", F.to_date("date", "yyyyMMdd"))
    if start is not None and end is not None:
        dated = dated.where(F.col("service_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    flags = dated.groupBy("service_id", "service_date").agg(
        F.max((F.col("exception_type") == SERVICE_ADDED).cast("int")).alias("_added"),
        F.max((F.col("exception_type") == SERVICE_REMOVED).cast("int")).alias("_removed"))
    return flags.where((F.col("_added") == 1) & (F.col("_removed") == 0)).select("service_id", "service_date")


def scheduled_trip_days(trips: DataFrame, calendar_dates: DataFrame, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    """(trip_id, route_id, service_date) for every scheduled trip, in ``[start, end]`` when given."""
    runs = service_runs(calendar_dates, start, end)
    return trips.select("trip_id", "route_id", "service_id").join(runs, "service_id").drop("service_id")


def scheduled_trips_per_day(trips: DataFrame, calendar_dates: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct scheduled trips and routes per date with at least one scheduled trip."""
    return (scheduled_trip_days(trips, calendar_dates, start, end).groupBy("service_date")
            .agg(F.count_distinct("trip_id").alias("trips"), F.count_distinct("route_id").alias("routes")))


def observed_vs_scheduled_trips(trip_updates: DataFrame, trips: DataFrame, calendar_dates: DataFrame,
                                start: str, end: str) -> DataFrame:
    """Per date: scheduled trips, those seen in the feed on that local (Europe/Rome) date, and the share.

    The feed is first cut to epochs that can fall on a local date in range
    (a day of margin each side), a filter that reaches the Parquet scan.
    """
    lo = int(_dt.datetime.combine(_dt.date.fromisoformat(start), _dt.time(), _dt.UTC).timestamp()) - 86400
    hi = int(_dt.datetime.combine(_dt.date.fromisoformat(end), _dt.time(), _dt.UTC).timestamp()) + 2 * 86400
    ts = F.col("feed_timestamp")
    seen = (trip_updates.where(F.col("trip_id").isNotNull() & (ts >= lo) & (ts < hi))
            .select("trip_id", F.to_date(local_wall_clock(ts)).alias("service_date")).distinct()
            .withColumn("_seen", F.lit(1)))
    scheduled = scheduled_trip_days(trips, calendar_dates, start, end).select("trip_id", "service_date").distinct()
    return (scheduled.join(seen, ["trip_id", "service_date"], "left").groupBy("service_date")
            .agg(F.count(F.lit(1)).alias("scheduled_trips"), F.count("_seen").alias("observed_trips"))
            .withColumn("observed_share", F.col("observed_trips") / F.col("scheduled_trips")))


def route_stop_overlap(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Pairs of routes serving common stops: shared stops and Jaccard similarity of their stop sets.

    The self-join on stop id works on distinct (route, stop) pairs, so its
    size per stop is bounded by the square of the routes serving that stop,
    a timetable dimension that does not grow with the realtime data.
    """
    route_stops = (stop_times.where(F.col("stop_id").isNotNull()).select("trip_id", "stop_id")
                   .join(trips.select("trip_id", "route_id"), "trip_id").select("route_id", "stop_id").distinct())
    sizes = route_stops.groupBy("route_id").agg(F.count(F.lit(1)).alias("_size"))
    a = route_stops.select(F.col("route_id").alias("route_a"), "stop_id")
    b = route_stops.select(F.col("route_id").alias("route_b"), "stop_id")
    shared = (a.join(b, "stop_id").where(F.col("route_a") < F.col("route_b"))
              .groupBy("route_a", "route_b").agg(F.count(F.lit(1)).alias("shared_stops")))
    sa = sizes.select(F.col("route_id").alias("route_a"), F.col("_size").alias("_size_a"))
    sb = sizes.select(F.col("route_id").alias("route_b"), F.col("_size").alias("_size_b"))
    union = F.col("_size_a") + F.col("_size_b") - F.col("shared_stops")
    return (shared.join(sa, "route_a").join(sb, "route_b")
            .select("route_a", "route_b", "shared_stops", (F.col("shared_stops") / union).alias("jaccard")))


# Equivalent DuckDB SQL over the input tables, which the tests compare with the Spark jobs.
FEED_SPAN = ("2025-10-01", "2025-12-31")
DUPLICATE_TIMETABLE_KEYS_SQL = """
SELECT trip_id, stop_id, stop_sequence, CAST(count(*) AS BIGINT) AS copies
FROM stop_times GROUP BY ALL HAVING count(*) > 1"""
_SCHEDULED_CTE = f"""
runs AS (
    SELECT service_id, strptime(date, '%Y%m%d')::DATE AS service_date FROM calendar_dates
    GROUP BY ALL HAVING bool_or(exception_type = 1) AND NOT bool_or(exception_type = 2)
),
scheduled AS (
    SELECT t.trip_id, t.route_id, r.service_date FROM trips t JOIN runs r ON t.service_id = r.service_id
    WHERE r.service_date BETWEEN DATE '{FEED_SPAN[0]}' AND DATE '{FEED_SPAN[1]}'
)"""
SCHEDULED_TRIPS_PER_DAY_SQL = f"""WITH {_SCHEDULED_CTE}
SELECT service_date, CAST(count(DISTINCT trip_id) AS BIGINT) AS trips, CAST(count(DISTINCT route_id) AS BIGINT) AS routes
FROM scheduled GROUP BY service_date"""
OBSERVED_VS_SCHEDULED_TRIPS_SQL = f"""WITH {_SCHEDULED_CTE},
seen AS (
    SELECT DISTINCT trip_id,
           CAST(timezone('Europe/Rome', timezone('UTC', make_timestamp(feed_timestamp * 1000000))) AS DATE) AS service_date
    FROM trip_updates WHERE trip_id IS NOT NULL AND feed_timestamp IS NOT NULL
),
pairs AS (SELECT DISTINCT trip_id, service_date FROM scheduled)
SELECT p.service_date, CAST(count(*) AS BIGINT) AS scheduled_trips, CAST(count(s.trip_id) AS BIGINT) AS observed_trips,
       count(s.trip_id) / count(*) AS observed_share
FROM pairs p LEFT JOIN seen s ON p.trip_id = s.trip_id AND p.service_date = s.service_date
GROUP BY p.service_date"""
ROUTE_STOP_OVERLAP_SQL = """
WITH rs AS (SELECT DISTINCT t.route_id, st.stop_id FROM stop_times st JOIN trips t ON st.trip_id = t.trip_id
            WHERE st.stop_id IS NOT NULL),
     sizes AS (SELECT route_id, count(*) AS n FROM rs GROUP BY route_id),
     shared AS (SELECT a.route_id AS route_a, b.route_id AS route_b, count(*) AS shared_stops
                FROM rs a JOIN rs b ON a.stop_id = b.stop_id AND a.route_id < b.route_id GROUP BY ALL)
SELECT s.route_a, s.route_b, CAST(s.shared_stops AS BIGINT) AS shared_stops,
       s.shared_stops / (za.n + zb.n - s.shared_stops) AS jaccard
FROM shared s JOIN sizes za ON s.route_a = za.route_id JOIN sizes zb ON s.route_b = zb.route_id"""


def route_otp_by_service_pattern(weighted: DataFrame, trips: DataFrame) -> DataFrame:
    """OTP per route and timetable service (weekday, Saturday, holiday, ...) of the observed trip.

    Each matched observation takes the service_id of its trip; trip ids are
    unique in the timetable, so the join adds no rows. Counts are weighted
    by timetable copies as in the mart; OTP rounds halves away from zero.
    """
    services = trips.select("trip_id", "service_id")
    return otp_by(weighted.join(services, "trip_id"), ["route_id", "service_id"])


ROUTE_OTP_BY_SERVICE_PATTERN_SQL = f"""WITH {LATEST_STOP_REPORTS_CTE}
SELECT m.route_id, t.service_id, CAST(count(*) AS BIGINT) AS total_observations,
       CAST(count(*) FILTER (WHERE m.is_on_time) AS BIGINT) AS on_time_count,
       round(CAST(count(*) FILTER (WHERE m.is_on_time) AS DOUBLE) / count(*) * 100 * 100) / 100 AS otp_pct
FROM match_schedule m JOIN trips t ON m.trip_id = t.trip_id
GROUP BY m.route_id, t.service_id"""
