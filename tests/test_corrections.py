"""Hand-worked cases: reruns that leave a month empty, bodies with trailing text, and visit-level analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from puntuale.operators import analytics, service_day

REPORT = ("entity_id string, trip_id string, route_id string, stop_sequence long, stop_id string, arrival_delay long, "
          "arrived_at timestamp, departure_delay long, departed_at timestamp, trip_delay long, feed_at timestamp")


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 10, 6, hour, minute)


def report(trip: str, seq: int, delay: int | None, arrived: dt.datetime | None, feed_at: dt.datetime) -> tuple:
    return ("e", trip, "5", seq, "s", delay, arrived, None, None, None, feed_at)


def timetable(spark, *rows):
    return spark.createDataFrame(rows, "trip_id string, stop_id string, stop_sequence long, scheduled_arrival string")


def test_losses_count_scheduled_visits_only(spark):
    staged = spark.createDataFrame([report("a", 1, 2, None, at(8)), report("a", 1, None, None, at(9)),
                                    report("b", 1, 2, None, at(8)), report("b", 1, None, None, at(9)),
                                    report("c", 1, None, None, at(9))], REPORT)
    lost = analytics.null_delay_losses(staged, timetable(spark, ("a", "s", 1, "08:00:00"), ("c", "s", 1, "08:00:00")))
    assert [tuple(r) for r in lost.collect()] == [(dt.date(2025, 10, 6), "5", 1)]


def test_headways_run_between_trips(spark):
    # Trip a is reported at two sequences of the stop, b has no delay, and x is not in the timetable.
    latest = spark.createDataFrame([report("a", 1, 0, at(8), at(8)), report("a", 9, 0, at(8, 5), at(8)),
                                    report("b", 1, None, at(8, 10), at(8)), report("x", 1, 0, at(8, 12), at(8)),
                                    report("c", 1, 0, at(8, 30), at(8))], REPORT).withColumn("dt", F.to_date("feed_at"))
    planned = timetable(spark, ("a", "s", 1, None), ("a", "s", 9, None), ("b", "s", 1, None), ("c", "s", 1, None))
    row = analytics.headway_regularity(latest, planned).first()
    assert (row["arrivals"], row["headways"], row["mean_headway_sec"]) == (3, 2, 900.0)


def test_service_day_keeps_unscheduled_times_and_ignores_outlier_delays(spark):
    staged = spark.createDataFrame([report("a", 1, 999, at(8), at(8)), report("b", 1, 0, at(9), at(9))], REPORT)
    planned = timetable(spark, ("a", "s", 1, "10:00:00"), ("b", "s", 1, None))
    rows = service_day.service_day_otp(staged, planned).collect()
    assert [(r["service_date"], r["total_observations"], r["on_time_count"]) for r in rows] == [(dt.date(2025, 10, 6), 2, 1)]


def test_dwells_without_a_service_date_are_split_by_day(spark):
    first = int(dt.datetime(2025, 10, 6, 8, tzinfo=dt.UTC).timestamp())
    stamps = [first, first + 20, first + 86400, first + 86440]
    positions = spark.createDataFrame(
        [("v", "t", "5", None, 1, "s", "STOPPED_AT", stamp, stamp) for stamp in stamps],
        "vehicle_id string, trip_id string, route_id string, start_date string, current_stop_sequence long, stop_id string, "
        "current_status string, vehicle_timestamp long, feed_timestamp long")
    aliases = spark.createDataFrame([], "route_id_rt string, route_id_static string")
    assert [tuple(r) for r in service_day.stop_dwell_times(positions, aliases).collect()] == [("5", 10, 2, 30.0, 40)]
