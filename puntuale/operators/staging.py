"""Staging: route id normalisation and typed projections of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puntuale.functions import epoch_to_timestamp, prefer_alias, to_coordinate


def normalize_route_ids(df: DataFrame, aliases: DataFrame, column: str = "route_id") -> DataFrame:
    """Map realtime route ids to timetable ids through the alias seed, one hop, exact text.

    A left join on ``column = route_id_rt``: a matched row takes
    ``route_id_static``, an unmatched or NULL id stays as it is, and an alias
    listed twice repeats the row. The seed is a small hand-kept table, so the
    planner broadcasts it by its measured size and the large side is not shuffled.
    """
    seed = aliases.select(F.col("route_id_rt").alias("_alias_rt"), F.col("route_id_static").alias("_alias_static"))
    joined = df.join(seed, df[column] == seed["_alias_rt"], "left")
    return joined.withColumn(column, prefer_alias("_alias_static", column)).drop("_alias_rt", "_alias_static")


def stage_trip_updates(trip_updates: DataFrame, aliases: DataFrame) -> DataFrame:
    """Flat trip updates with normalised route ids and instants instead of epoch seconds."""
    return normalize_route_ids(trip_updates, aliases).select(
        "entity_id", "trip_id", "route_id", "stop_sequence", "stop_id", "arrival_delay",
        epoch_to_timestamp("arrival_time").alias("arrived_at"),
        "departure_delay",
        epoch_to_timestamp("departure_time").alias("departed_at"),
        "trip_delay",
        epoch_to_timestamp("feed_timestamp").alias("feed_at"),
    )


def stage_vehicle_positions(vehicle_positions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Flat vehicle positions with normalised route ids and instants instead of epoch seconds."""
    return normalize_route_ids(vehicle_positions, aliases).select(
        "entity_id", "trip_id", "route_id", "vehicle_id", "vehicle_label", "latitude",
        "longitude", "speed", "current_stop_sequence", "stop_id",
        epoch_to_timestamp("vehicle_timestamp").alias("recorded_at"),
        epoch_to_timestamp("feed_timestamp").alias("feed_at"),
    )


def stage_routes(routes: DataFrame) -> DataFrame:
    """Route id, both names and type, values unchanged."""
    return routes.select("route_id", "route_short_name", "route_long_name", F.col("route_type").cast("bigint"))


def stage_stops(stops: DataFrame) -> DataFrame:
    """Stop id and name unchanged, coordinates as doubles."""
    return stops.select("stop_id", "stop_name", to_coordinate("stop_lat").alias("stop_lat"),
                        to_coordinate("stop_lon").alias("stop_lon"))


def stage_stop_times(stop_times: DataFrame) -> DataFrame:
    """The timetable match key plus scheduled times kept as text (hours may pass 24)."""
    return stop_times.select(
        "trip_id", "stop_id",
        F.col("arrival_time").alias("scheduled_arrival"),
        F.col("departure_time").alias("scheduled_departure"),
        "stop_sequence",
    )


def route_mapping_counts(df: DataFrame, aliases: DataFrame, source: str) -> DataFrame:
    """Rows per (raw route id, normalised route id) of one realtime table."""
    raw = df.select(F.col("route_id").alias("raw_route_id"), "route_id")
    return (normalize_route_ids(raw, aliases)
            .groupBy("raw_route_id", "route_id").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), "raw_route_id", "route_id", "rows"))


# Equivalent DuckDB SQL over the input tables, which the tests compare with the Spark jobs.
STAGE_TRIP_UPDATES_CTE = """
stage_trip_updates AS (
    SELECT tu.entity_id, tu.trip_id, coalesce(a.route_id_static, tu.route_id) AS route_id,
           tu.stop_sequence, tu.stop_id, tu.arrival_delay,
           make_timestamp(tu.arrival_time * 1000000) AS arrived_at,
           tu.departure_delay,
           make_timestamp(tu.departure_time * 1000000) AS departed_at,
           tu.trip_delay,
           make_timestamp(tu.feed_timestamp * 1000000) AS feed_at
    FROM trip_updates tu LEFT JOIN route_aliases a ON tu.route_id = a.route_id_rt
)"""

STAGE_VEHICLE_POSITIONS_CTE = """
stage_vehicle_positions AS (
    SELECT vp.entity_id, vp.trip_id, coalesce(a.route_id_static, vp.route_id) AS route_id,
           vp.vehicle_id, vp.vehicle_label, vp.latitude, vp.longitude, vp.speed,
           vp.current_stop_sequence, vp.stop_id,
           make_timestamp(vp.vehicle_timestamp * 1000000) AS recorded_at,
           make_timestamp(vp.feed_timestamp * 1000000) AS feed_at
    FROM vehicle_positions vp LEFT JOIN route_aliases a ON vp.route_id = a.route_id_rt
)"""

STAGE_TRIP_UPDATES_SQL = f"WITH {STAGE_TRIP_UPDATES_CTE} SELECT * FROM stage_trip_updates"
STAGE_VEHICLE_POSITIONS_SQL = f"WITH {STAGE_VEHICLE_POSITIONS_CTE} SELECT * FROM stage_vehicle_positions"
STAGE_ROUTES_SQL = "SELECT route_id, route_short_name, route_long_name, CAST(route_type AS BIGINT) AS route_type FROM routes"
STAGE_STOPS_SQL = ("SELECT stop_id, stop_name, CAST(stop_lat AS DOUBLE) AS stop_lat, "
                   "CAST(stop_lon AS DOUBLE) AS stop_lon FROM stops")
STAGE_STOP_TIMES_SQL = ("SELECT trip_id, stop_id, arrival_time AS scheduled_arrival, "
                        "departure_time AS scheduled_departure, stop_sequence FROM stop_times")
NORMALIZE_ROUTE_IDS_SQL = """
SELECT 'trip_updates' AS source, t.route_id AS raw_route_id,
       coalesce(a.route_id_static, t.route_id) AS route_id, CAST(count(*) AS BIGINT) AS rows
FROM trip_updates t LEFT JOIN route_aliases a ON t.route_id = a.route_id_rt
GROUP BY 1, 2, 3
UNION ALL
SELECT 'vehicle_positions', v.route_id, coalesce(a.route_id_static, v.route_id), CAST(count(*) AS BIGINT)
FROM vehicle_positions v LEFT JOIN route_aliases a ON v.route_id = a.route_id_rt
GROUP BY 1, 2, 3
"""
