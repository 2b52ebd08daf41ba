"""A hand-worked case: twelve trip updates whose mart, KPIs, trend, labels and ranking are known.

All rows are made up for the test. Times are UTC in October 2025.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from puntuale.schemas import ROUTE_ALIASES, STOP_TIMES, TRIP_UPDATES


def _epoch(day: int, hms: str) -> int:
    h, m, s = map(int, hms.split(":"))
    return int(dt.datetime(2025, 10, day, h, m, s, tzinfo=dt.UTC).timestamp())


# trip, route, stop, sequence, day, time, delay
UPDATES = [
    ("T1", "R1", "S1", 1, 1, "08:00:00", 9),
    ("T1", "R1", "S1", 1, 1, "08:00:30", 5),
    ("T1", "R1", "S2", 2, 1, "08:05:00", -1),
    ("T1", "R1", "S3", 3, 1, "08:10:00", 6),
    ("T2", "X2", "S1", 1, 1, "09:00:00", -2),
    ("T2", "X2", "S2", 2, 1, "09:05:00", 0),
    ("T2", "X2", "S2", 2, 1, "09:05:30", None),
    ("T9", "R1", "S1", 1, 1, "10:00:00", 0),
    ("T1", "R1", "S2", 7, 1, "10:05:00", 0),
    ("T3", "R3", "S1", 1, 1, "23:59:30", 1),
    ("T3", "R3", "S1", 1, 2, "00:00:00", 7),
]
TIMETABLE_KEYS = [("T1", "S1", 1), ("T1", "S2", 2), ("T1", "S3", 3), ("T2", "S1", 1), ("T2", "S2", 2), ("T3", "S1", 1)]

EXPECTED_MART = {
    (dt.date(2025, 10, 1), "R1"): (3, 2, 66.67),
    (dt.date(2025, 10, 1), "R2"): (1, 0, 0.0),
    (dt.date(2025, 10, 1), "R3"): (1, 1, 100.0),
    (dt.date(2025, 10, 2), "R3"): (1, 0, 0.0),
}


def tables(spark: SparkSession):
    rows = []
    for i, (trip, route, stop, seq, day, hms, delay) in enumerate(UPDATES):
        ts = _epoch(day, hms)
        rows.append((ts, f"E{i}", trip, route, seq, stop, delay, ts, delay, ts + 30, "0", 0,
                     dt.date(2025, 10, day), int(hms[:2])))
    trip_updates = spark.createDataFrame(rows, TRIP_UPDATES)
    stop_times = spark.createDataFrame(
        [(t, "08:00:00", "08:00:00", s, q, None, None, None, None, None) for t, s, q in TIMETABLE_KEYS], STOP_TIMES)
    aliases = spark.createDataFrame([("X2", "R2")], ROUTE_ALIASES)
    routes = spark.createDataFrame(
        [("R1", "01", "Centre - Port", 3), ("R2", "02", "", 3)],
        "route_id string, route_short_name string, route_long_name string, route_type bigint")
    return trip_updates, aliases, stop_times, routes
