"""Transfers between routes that the timetable offers and delays break."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puntuale.operators.punctuality import LATEST_STOP_REPORTS_SQL

# Seconds a rider needs to change buses, and the longest planned wait, both included.
SHORTEST_CHANGE, LONGEST_WAIT = 120, 600
# Stretches of time that are searched on their own, so that a busy stop is spread over many tasks.
STRETCH = 6 * 3600


def missed_connections(reports: DataFrame, shortest: int = SHORTEST_CHANGE, longest: int = LONGEST_WAIT) -> DataFrame:
    """Planned and missed transfers per stop and pair of routes, from the newest report of each stop visit.

    An arrival connects to the first departure that each other route has
    scheduled at the stop ``shortest`` to ``longest`` seconds after the scheduled
    arrival. The connection is missed when that bus left before the arrival. The
    arrivals and departures of a stop are merged in time order, and each arrival
    takes the departure that follows it, so no pairs are formed and dropped again.
    """
    known = reports.where("trip_id is not null and stop_id is not null and route_id is not null")
    arrived, departed = F.unix_seconds("arrived_at"), F.unix_seconds("departed_at")
    # An arrival stands where its rider is ready to leave.
    arrivals = known.where("arrived_at is not null and arrival_delay is not null").select(
        "stop_id", F.col("route_id").alias("from_route_id"), arrived.alias("arrived"),
        (arrived - 60 * F.col("arrival_delay") + shortest).alias("at")).withColumn("stretch", F.floor(F.col("at") / STRETCH))
    scheduled = departed - 60 * F.col("departure_delay")
    wait = longest - shortest
    departures = known.where("departed_at is not null and departure_delay is not null").select(
        "stop_id", F.col("route_id").alias("to_route_id"), "trip_id", "stop_sequence", departed.alias("departed"),
        scheduled.alias("at")).withColumn("stretch", F.explode(F.array_distinct(F.array(
            F.floor((F.col("at") - wait) / STRETCH), F.floor(F.col("at") / STRETCH)))))
    served = departures.select("stop_id", "stretch", "to_route_id").distinct()
    events = arrivals.join(served, ["stop_id", "stretch"]).where("from_route_id <> to_route_id").unionByName(
        departures, allowMissingColumns=True)
    # Going back in time, the departure seen last is the next one; departures at the same second come before arrivals.
    backwards = Window.partitionBy("stop_id", "stretch", "to_route_id").orderBy(
        F.desc("at"), F.col("from_route_id").isNotNull(), F.desc("trip_id"), F.col("stop_sequence").desc_nulls_first(),
        F.desc("departed")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.last(F.when(F.col("from_route_id").isNull(), F.struct("at", "departed")), ignorenulls=True).over(backwards)
    found = events.withColumn("next", following).where(
        F.col("from_route_id").isNotNull() & (F.col("next.at") - F.col("at") <= wait))
    return found.groupBy("stop_id", "from_route_id", "to_route_id").agg(
        F.count(F.lit(1)).alias("connections"), F.count_if(F.col("next.departed") < F.col("arrived")).alias("missed")
    ).withColumn("missed_pct", F.col("missed") / F.col("connections") * 100)


MISSED_CONNECTIONS_SQL = f"""
WITH reports AS (SELECT *, row_number() OVER () AS n FROM ({LATEST_STOP_REPORTS_SQL})
                 WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND route_id IS NOT NULL),
arrivals AS (SELECT *, arrived_at - arrival_delay * INTERVAL 1 MINUTE AS planned FROM reports
             WHERE arrived_at IS NOT NULL AND arrival_delay IS NOT NULL),
departures AS (SELECT *, departed_at - departure_delay * INTERVAL 1 MINUTE AS planned FROM reports
               WHERE departed_at IS NOT NULL AND departure_delay IS NOT NULL),
ranked AS (SELECT a.stop_id, a.route_id AS from_route_id, d.route_id AS to_route_id, d.departed_at < a.arrived_at AS late,
                  row_number() OVER (PARTITION BY a.n, d.route_id ORDER BY d.planned, d.trip_id,
                                     d.stop_sequence NULLS LAST, d.departed_at) AS place
           FROM arrivals a JOIN departures d ON a.stop_id = d.stop_id AND a.route_id <> d.route_id
            AND d.planned BETWEEN a.planned + INTERVAL 2 MINUTE AND a.planned + INTERVAL 10 MINUTE)
SELECT stop_id, from_route_id, to_route_id, count(*) AS connections, count(*) FILTER (WHERE late) AS missed,
       count(*) FILTER (WHERE late) / count(*) * 100 AS missed_pct
FROM ranked WHERE place = 1 GROUP BY ALL"""
