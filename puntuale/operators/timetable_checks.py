"""Faults of a yearly timetable: broken references, impossible times and missing positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puntuale.operators.service_day import clock_seconds


def _unknown(rule: str, rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Items of ``column`` that the same column of ``known`` lacks, one per row."""
    return rows.select(column).join(known.select(column).distinct(), column, "left_anti").select(
        F.lit(rule).alias("rule"), F.col(column).alias("item_id"))


def timetable_validation(stop_times: DataFrame, trips: DataFrame, routes: DataFrame, stops: DataFrame,
                         calendar_dates: DataFrame) -> DataFrame:
    """Number of violations per ``rule`` and ``item_id``; a clean timetable gives no rows.

    - ``unknown_trip``, ``unknown_stop``: stop visits whose trip or stop is not listed.
    - ``unknown_route``, ``unknown_service``: trips whose route or service is not listed.
    - ``trip_without_stops``: trips that visit no stop.
    - ``stop_conflict``: sequence numbers for which a trip names different stops.
    - ``time_reversal``: visits that arrive after they depart, or before the trip departed from an earlier stop.
      The latest departure so far runs along each trip, so every visit is compared once.
    - ``no_position``: stops without a latitude or longitude, or with 0 for one.

    Ids compare as exact text and repeated rows each count. Missing times never offend.
    """
    arrival, departure = clock_seconds(F.col("arrival_time")), clock_seconds(F.col("departure_time"))
    earlier = Window.partitionBy("trip_id").orderBy("stop_sequence").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.max("departure").over(earlier)
    timed = stop_times.select("trip_id", "stop_sequence", arrival.alias("arrival"), departure.alias("departure"))
    reversed_times = timed.withColumn("latest", latest).where("arrival > departure or arrival < latest")
    conflicts = stop_times.groupBy("trip_id", "stop_sequence").agg(
        F.min("stop_id").alias("first"), F.max("stop_id").alias("last")).where("first <> last")
    misplaced = stops.where("stop_lat is null or stop_lon is null or stop_lat = 0 or stop_lon = 0")
    faults = [_unknown("unknown_trip", stop_times, "trip_id", trips), _unknown("unknown_stop", stop_times, "stop_id", stops),
              _unknown("unknown_route", trips, "route_id", routes),
              _unknown("unknown_service", trips, "service_id", calendar_dates),
              _unknown("trip_without_stops", trips, "trip_id", stop_times)]
    faults += [rows.select(F.lit(rule).alias("rule"), F.col(column).alias("item_id"))
               for rule, rows, column in (("stop_conflict", conflicts, "trip_id"), ("time_reversal", reversed_times, "trip_id"),
                                          ("no_position", misplaced, "stop_id"))]
    found = faults[0]
    for fault in faults[1:]:
        found = found.unionByName(fault)
    return found.groupBy("rule", "item_id").agg(F.count(F.lit(1)).alias("violations"))


def _sql_seconds(column: str) -> str:
    return " + ".join(f"CAST(split_part({column}, ':', {k}) AS INTEGER) * {unit}" for k, unit in ((1, 3600), (2, 60), (3, 1)))


TIMETABLE_VALIDATION_SQL = f"""
WITH timed AS (SELECT trip_id, stop_sequence, {_sql_seconds('arrival_time')} AS arrival,
                      {_sql_seconds('departure_time')} AS departure FROM stop_times),
faults AS (
  SELECT 'unknown_trip' AS rule, trip_id AS item_id FROM stop_times WHERE trip_id NOT IN (SELECT trip_id FROM trips)
  UNION ALL SELECT 'unknown_stop', stop_id FROM stop_times WHERE stop_id NOT IN (SELECT stop_id FROM stops)
  UNION ALL SELECT 'unknown_route', route_id FROM trips WHERE route_id NOT IN (SELECT route_id FROM routes)
  UNION ALL SELECT 'unknown_service', service_id FROM trips WHERE service_id NOT IN (SELECT service_id FROM calendar_dates)
  UNION ALL SELECT 'trip_without_stops', trip_id FROM trips WHERE trip_id NOT IN (SELECT trip_id FROM stop_times)
  UNION ALL SELECT 'stop_conflict', trip_id FROM stop_times GROUP BY trip_id, stop_sequence HAVING count(DISTINCT stop_id) > 1
  UNION ALL SELECT 'time_reversal', trip_id FROM timed t WHERE arrival > departure
    OR EXISTS (SELECT 1 FROM timed e WHERE e.trip_id = t.trip_id AND e.stop_sequence < t.stop_sequence AND e.departure > t.arrival)
  UNION ALL SELECT 'no_position', stop_id FROM stops
    WHERE stop_lat IS NULL OR stop_lon IS NULL OR stop_lat = 0 OR stop_lon = 0)
SELECT rule, item_id, count(*) AS violations FROM faults GROUP BY ALL"""
