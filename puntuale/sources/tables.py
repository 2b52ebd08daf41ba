"""Stored input tables, one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The realtime, timetable and seed tables the jobs read.
TABLE_NAMES = (
    "trip_updates", "vehicle_positions", "feed_files", "stop_times", "trips",
    "routes", "stops", "calendar_dates", "route_aliases",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(table_path(root, name))
