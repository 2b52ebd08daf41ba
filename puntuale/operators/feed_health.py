"""Measures of the realtime feed itself: coverage, lateness, repeats, vehicle data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puntuale.functions import utc_day, utc_day_of_epoch
from puntuale.operators.punctuality import latest_per_key
from puntuale.operators.quality import LATITUDE_RANGE, LONGITUDE_RANGE, SPEED_RANGE, outside_range
from puntuale.operators.staging import STAGE_VEHICLE_POSITIONS_CTE


def feed_coverage_by_hour(trip_updates: DataFrame) -> DataFrame:
    """Snapshots (distinct feed times) and rows per UTC day and hour; hours without data are absent."""
    ts = F.col("feed_timestamp")
    return (trip_updates.where(ts.isNotNull())
            .select(utc_day_of_epoch(ts).alias("day"),
                    F.floor(F.pmod(ts, F.lit(86400)) / F.lit(3600)).cast("int").alias("hour"), ts)
            .groupBy("day", "hour")
            .agg(F.count_distinct("feed_timestamp").alias("snapshots"), F.count(F.lit(1)).alias("rows")))


def late_arriving_rows(trip_updates: DataFrame) -> DataFrame:
    """Per storage day: all rows, rows stored after their UTC feed day, and the largest lag in hours."""
    ts = F.col("feed_timestamp")
    late = utc_day_of_epoch(ts) < F.col("dt")
    folder_start = F.unix_date("dt").cast("long") * F.lit(86400) + F.col("hour").cast("long") * F.lit(3600)
    lag_hours = F.floor((folder_start - ts) / F.lit(3600))
    return (trip_updates.groupBy("dt")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
                 F.max(F.when(late, lag_hours)).cast("bigint").alias("max_lag_hours")))


# Shares that rows are dealt into before exact repeats are counted. Spark writes up to 200 without sorting them in memory.
REPEAT_SHARES = 200


def repeated_polls(df: DataFrame, source: str) -> DataFrame:
    """Per storage day: rows, rows after collapsing exact repeats (NULLs equal), and repeats.

    Few rows are repeats, so collapsing them where they are read would hold nearly
    every row of a file in memory. Rows are dealt by their content first, and each
    task groups a small share. Fractions take no part in the dealing, because
    0.0 and -0.0 are equal but would be dealt apart.
    """
    exact = [name for name, kind in df.dtypes if kind not in ("double", "float")]
    distinct_rows = df.repartition(REPEAT_SHARES, *exact).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (distinct_rows.groupBy("dt")
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(source).alias("source"), "dt", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated")))


def vehicle_position_quality_daily(staged_positions: DataFrame) -> DataFrame:
    """Per UTC feed day: positions, positions outside the city box, impossible speeds."""
    bad_position = outside_range("latitude", *LATITUDE_RANGE) | outside_range("longitude", *LONGITUDE_RANGE)
    return (staged_positions.where(F.col("feed_at").isNotNull()).withColumn("day", utc_day("feed_at"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("positions"), F.count_if(bad_position).alias("bad_position"),
                 F.count_if(outside_range("speed", *SPEED_RANGE)).alias("bad_speed")))


# Speeds are summed as exact decimals so the mean does not depend on the order rows are added in.
EXACT_SPEED = "decimal(38,10)"


def vehicle_speed_by_route(staged_positions: DataFrame) -> DataFrame:
    """Per route: positions, plausible speeds, their mean and maximum, and the share of stopped vehicles."""
    speed = F.col("speed")
    valid = speed.between(*SPEED_RANGE)
    counts = staged_positions.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(valid).alias("valid_speeds"),
        F.sum(F.when(valid, speed).cast(EXACT_SPEED)).alias("_speed_sum"),
        F.max(F.when(valid, speed)).alias("max_speed"),
        F.count_if(speed == 0).alias("_stopped"))
    share = F.when(F.col("valid_speeds") > 0, F.col("_stopped") / F.col("valid_speeds"))
    mean = F.when(F.col("valid_speeds") > 0, F.col("_speed_sum").cast("double") / F.col("valid_speeds"))
    return counts.select("route_id", "positions", "valid_speeds", mean.alias("mean_speed"), "max_speed",
                         share.alias("stopped_share"))


def vehicle_trip_conflicts(vehicle_positions: DataFrame) -> DataFrame:
    """Vehicles reported on two or more distinct trips in one snapshot."""
    rows = vehicle_positions.where(F.col("vehicle_id").isNotNull() & F.col("trip_id").isNotNull()
                                   & F.col("feed_timestamp").isNotNull())
    return (rows.groupBy("vehicle_id", "feed_timestamp")
            .agg(F.count_distinct("trip_id").alias("trips"), F.min("trip_id").alias("first_trip"),
                 F.max("trip_id").alias("last_trip"))
            .where(F.col("trips") >= 2))


POSITION_ORDER = ("feed_at", "recorded_at", "trip_id", "route_id", "latitude", "longitude", "speed")


def latest_vehicle_positions(staged_positions: DataFrame) -> DataFrame:
    """The newest position of each vehicle on each UTC day."""
    rows = (staged_positions.where(F.col("vehicle_id").isNotNull() & F.col("feed_at").isNotNull())
            .withColumn("day", utc_day("feed_at")))
    return latest_per_key(rows, ["vehicle_id", "day"], POSITION_ORDER).select(
        "vehicle_id", "day", "feed_at", "recorded_at", "trip_id", "route_id", "latitude", "longitude", "speed")


def approx_distinct_vehicles_per_day(vehicle_positions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Positions and a HyperLogLog++ estimate of distinct vehicles per UTC feed day."""
    ts = F.col("feed_timestamp")
    return (vehicle_positions.where(ts.isNotNull()).withColumn("day", utc_day_of_epoch(ts)).groupBy("day")
            .agg(F.count(F.lit(1)).alias("positions"),
                 F.approx_count_distinct("vehicle_id", rsd).alias("vehicles_estimate")))


# Equivalent DuckDB SQL over the input tables, which the tests compare with the Spark jobs.
_DAY = "(DATE '1970-01-01' + CAST(floor(feed_timestamp / 86400) AS INTEGER))"
FEED_COVERAGE_BY_HOUR_SQL = f"""
SELECT {_DAY} AS day, CAST(floor((feed_timestamp % 86400) / 3600) AS INTEGER) AS hour,
       CAST(count(DISTINCT feed_timestamp) AS BIGINT) AS snapshots, CAST(count(*) AS BIGINT) AS rows
FROM trip_updates WHERE feed_timestamp IS NOT NULL GROUP BY ALL"""
LATE_ARRIVING_ROWS_SQL = f"""
SELECT dt, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE {_DAY} < dt) AS BIGINT) AS late_rows,
       CAST(max(CASE WHEN {_DAY} < dt THEN floor(((dt - DATE '1970-01-01') * 86400 + hour * 3600 - feed_timestamp) / 3600)
                END) AS BIGINT) AS max_lag_hours
FROM trip_updates GROUP BY dt"""
REPEATED_POLLS_SQL = """
WITH t AS (SELECT dt, count(*) AS n FROM trip_updates GROUP BY ALL),
     v AS (SELECT dt, count(*) AS n FROM vehicle_positions GROUP BY ALL)
SELECT 'trip_updates' AS source, dt, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated FROM t GROUP BY dt
UNION ALL
SELECT 'vehicle_positions', dt, CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT), CAST(sum(n) - count(*) AS BIGINT)
FROM v GROUP BY dt"""
REPEATED_POLLS_SQL = REPEATED_POLLS_SQL.replace(
    "SELECT dt, count(*) AS n FROM trip_updates GROUP BY ALL",
    "SELECT dt, count(*) AS n FROM trip_updates GROUP BY feed_timestamp, entity_id, trip_id, route_id, stop_sequence, "
    "stop_id, arrival_delay, arrival_time, departure_delay, departure_time, schedule_relationship, trip_delay, dt, hour"
).replace(
    "SELECT dt, count(*) AS n FROM vehicle_positions GROUP BY ALL",
    "SELECT dt, count(*) AS n FROM vehicle_positions GROUP BY feed_timestamp, entity_id, trip_id, route_id, start_date, "
    "vehicle_id, vehicle_label, latitude, longitude, speed, current_stop_sequence, stop_id, current_status, "
    "vehicle_timestamp, congestion_level, dt, hour")
VEHICLE_POSITION_QUALITY_DAILY_SQL = f"""WITH {STAGE_VEHICLE_POSITIONS_CTE}
SELECT CAST(feed_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS positions,
       CAST(count(*) FILTER (WHERE latitude < 40.9 OR latitude > 41.3 OR longitude < 16.6 OR longitude > 17.1) AS BIGINT) AS bad_position,
       CAST(count(*) FILTER (WHERE speed < 0 OR speed > 120) AS BIGINT) AS bad_speed
FROM stage_vehicle_positions WHERE feed_at IS NOT NULL GROUP BY ALL"""
VEHICLE_SPEED_BY_ROUTE_SQL = f"""WITH {STAGE_VEHICLE_POSITIONS_CTE}
SELECT route_id, CAST(count(*) AS BIGINT) AS positions,
       CAST(count(*) FILTER (WHERE speed BETWEEN 0 AND 120) AS BIGINT) AS valid_speeds,
       CAST(sum(CASE WHEN speed BETWEEN 0 AND 120 THEN CAST(speed AS DECIMAL(38,10)) END) AS DOUBLE)
           / count(*) FILTER (WHERE speed BETWEEN 0 AND 120) AS mean_speed,
       max(CASE WHEN speed BETWEEN 0 AND 120 THEN speed END) AS max_speed,
       CASE WHEN count(*) FILTER (WHERE speed BETWEEN 0 AND 120) > 0
            THEN count(*) FILTER (WHERE speed = 0) / count(*) FILTER (WHERE speed BETWEEN 0 AND 120) END AS stopped_share
FROM stage_vehicle_positions GROUP BY route_id"""
VEHICLE_TRIP_CONFLICTS_SQL = """
SELECT vehicle_id, feed_timestamp, CAST(count(DISTINCT trip_id) AS BIGINT) AS trips,
       min(trip_id) AS first_trip, max(trip_id) AS last_trip
FROM vehicle_positions
WHERE vehicle_id IS NOT NULL AND trip_id IS NOT NULL AND feed_timestamp IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT trip_id) >= 2"""
_POSITION_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in POSITION_ORDER)
LATEST_VEHICLE_POSITIONS_SQL = f"""WITH {STAGE_VEHICLE_POSITIONS_CTE}
SELECT vehicle_id, day, feed_at, recorded_at, trip_id, route_id, latitude, longitude, speed FROM (
    SELECT *, CAST(feed_at AS DATE) AS day,
           row_number() OVER (PARTITION BY vehicle_id, CAST(feed_at AS DATE) ORDER BY {_POSITION_ORDER_SQL}) AS _rank
    FROM stage_vehicle_positions WHERE vehicle_id IS NOT NULL AND feed_at IS NOT NULL)
WHERE _rank = 1"""
