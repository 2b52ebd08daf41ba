"""SQL views over the staging and intermediate models, recomputed from the current files whenever they are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puntuale.operators.punctuality import REPORT_ORDER
from puntuale.sources.tables import table_path


def view_queries(root: str) -> dict[str, str]:
    """Spark SQL of each view over the tables under ``root``; later views may read earlier ones.

    The text names the tables by path, so a view lists their files anew at each
    reading. A view made from a DataFrame would keep the files of its creation.
    """
    def table(name: str) -> str:
        return "parquet.`" + table_path(root, name).replace("`", "``") + "`"

    newest = ", ".join(f"{c} DESC NULLS LAST" for c in REPORT_ORDER)
    return {
        "stg_trip_updates": f"""
            SELECT entity_id, trip_id, coalesce(route_id_static, route_id) AS route_id, stop_sequence, stop_id,
                   arrival_delay, timestamp_seconds(arrival_time) AS arrived_at, departure_delay,
                   timestamp_seconds(departure_time) AS departed_at, trip_delay,
                   timestamp_seconds(feed_timestamp) AS feed_at
            FROM {table('trip_updates')} LEFT JOIN {table('route_aliases')} ON route_id = route_id_rt""",
        "stg_vehicle_positions": f"""
            SELECT entity_id, trip_id, coalesce(route_id_static, route_id) AS route_id, vehicle_id, vehicle_label,
                   latitude, longitude, speed, current_stop_sequence, stop_id,
                   timestamp_seconds(vehicle_timestamp) AS recorded_at, timestamp_seconds(feed_timestamp) AS feed_at
            FROM {table('vehicle_positions')} LEFT JOIN {table('route_aliases')} ON route_id = route_id_rt""",
        "stg_routes": f"""
            SELECT route_id, route_short_name, route_long_name, CAST(route_type AS BIGINT) AS route_type
            FROM {table('routes')}""",
        "stg_stops": f"""
            SELECT stop_id, stop_name, CAST(stop_lat AS DOUBLE) AS stop_lat, CAST(stop_lon AS DOUBLE) AS stop_lon
            FROM {table('stops')}""",
        "stg_stop_times": f"""
            SELECT trip_id, stop_id, arrival_time AS scheduled_arrival, departure_time AS scheduled_departure,
                   stop_sequence
            FROM {table('stop_times')}""",
        "int_trip_updates": f"""
            WITH dated AS (
                SELECT *, date_from_unix_date(CAST(floor(unix_seconds(feed_at) / 86400) AS INT)) AS dt
                FROM stg_trip_updates),
            ranked AS (
                SELECT *, row_number() OVER (PARTITION BY trip_id, stop_id, stop_sequence, dt ORDER BY {newest}) AS place
                FROM dated)
            SELECT * EXCEPT (place) FROM ranked WHERE place = 1 AND arrival_delay IS NOT NULL""",
    }


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the temporary views, replacing those of the same names.

    Returns each view's name and the rows read through it by name.
    """
    queries = view_queries(root)
    for name, query in queries.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    counts = [spark.table(name).agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("rows"))
              for name in queries]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
