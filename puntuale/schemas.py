"""Explicit schemas of the stored and parsed tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def struct_of(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TRIP_UPDATES = struct_of(
    ("feed_timestamp", L), ("entity_id", S), ("trip_id", S), ("route_id", S),
    ("stop_sequence", L), ("stop_id", S), ("arrival_delay", L), ("arrival_time", L),
    ("departure_delay", L), ("departure_time", L), ("schedule_relationship", S),
    ("trip_delay", L), ("dt", T.DateType()), ("hour", I),
)

VEHICLE_POSITIONS = struct_of(
    ("feed_timestamp", L), ("entity_id", S), ("trip_id", S), ("route_id", S),
    ("start_date", S), ("vehicle_id", S), ("vehicle_label", S), ("latitude", D),
    ("longitude", D), ("speed", D), ("current_stop_sequence", L), ("stop_id", S),
    ("current_status", S), ("vehicle_timestamp", L), ("congestion_level", S),
    ("dt", T.DateType()), ("hour", I),
)

# GTFS stop_times.txt, bound by position in this order.
STOP_TIMES = struct_of(
    ("trip_id", S), ("arrival_time", S), ("departure_time", S), ("stop_id", S),
    ("stop_sequence", L), ("stop_headsign", S), ("pickup_type", L), ("drop_off_type", L),
    ("shape_dist_traveled", D), ("timepoint", S),
)

ROUTE_ALIASES = struct_of(("route_id_rt", S), ("route_id_static", S))

MART = struct_of(
    ("dt", T.DateType()), ("route_id", S), ("total_observations", L),
    ("on_time_count", L), ("otp_pct", D),
)

# One snapshot document with the canonical key spelling of the feed.
# Enumerated codes (schedule relationship, status, congestion) may be numbers
# or names in the feed, so they are read as text.
_TRIP = struct_of(("TripId", S), ("RouteId", S), ("StartDate", S))
_STOP_EVENT = struct_of(("Delay", L), ("Time", L))
_STOP_TIME_UPDATE = struct_of(
    ("StopSequence", L), ("StopId", S), ("Arrival", _STOP_EVENT),
    ("Departure", _STOP_EVENT), ("schedule_relationship", S),
)
_TRIP_UPDATE = struct_of(
    ("Trip", _TRIP), ("Delay", L), ("StopTimeUpdates", T.ArrayType(_STOP_TIME_UPDATE)),
)
_VEHICLE_POSITION = struct_of(
    ("Trip", _TRIP), ("Vehicle", struct_of(("Id", S), ("Label", S))),
    ("Position", struct_of(("Latitude", D), ("Longitude", D), ("Speed", D))),
    ("CurrentStopSequence", L), ("StopId", S), ("CurrentStatus", S),
    ("Timestamp", L), ("congestion_level", S),
)
FEED_DOCUMENT = struct_of(
    ("header", struct_of(("Timestamp", L))),
    ("Entities", T.ArrayType(struct_of(("Id", S), ("TripUpdate", _TRIP_UPDATE), ("Vehicle", _VEHICLE_POSITION)))),
)


def field_names(schema: T.DataType) -> set[str]:
    """Every field name at any depth of a schema."""
    names: set[str] = set()
    if isinstance(schema, T.StructType):
        for field in schema.fields:
            names.add(field.name)
            names |= field_names(field.dataType)
    elif isinstance(schema, T.ArrayType):
        names |= field_names(schema.elementType)
    return names
