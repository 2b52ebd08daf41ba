"""Timetable faults, corrected tables, missed transfers and fleet sizes on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import random
import zipfile

import pytest

from puntuale.operators.connections import missed_connections
from puntuale.operators.fleet import daily_fleet_summaries, fleet_size_by_period
from puntuale.operators.timetable_checks import timetable_validation
from puntuale.plans.timetable_load import load_timetable, replace_tables

VISITS = "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence long"
HEADER = ("trip_id,arrival_time,departure_time,stop_id,stop_sequence,stop_headsign,pickup_type,drop_off_type,"
          "shape_dist_traveled,timepoint\n")


def faults(spark, visits, trips, routes=("5",), stops=(("a", 44.0, 11.0), ("b", 44.0, 11.0)), services=("FER",)):
    found = timetable_validation(
        spark.createDataFrame(visits, VISITS), spark.createDataFrame(trips, "trip_id string, route_id string, service_id string"),
        spark.createDataFrame([(r,) for r in routes], "route_id string"),
        spark.createDataFrame(list(stops), "stop_id string, stop_lat double, stop_lon double"),
        spark.createDataFrame([(s,) for s in services], "service_id string"))
    return {tuple(r) for r in found.collect()}


def test_a_clean_timetable_has_no_faults(spark):
    visits = [("t", "23:59:00", "24:00:00", "a", 1), ("t", None, None, "b", 2), ("t", "24:00:00", "25:00:00", "a", 3)]
    assert faults(spark, visits, [("t", "5", "FER")]) == set()


def test_each_timetable_fault_is_found(spark):
    visits = [("t", "08:00:00", "08:30:00", "a", 1), ("t", "08:10:00", "08:10:00", "b", 2), ("t", "08:20:00", None, "a", 3),
              ("t", None, None, "a", 4), ("t", None, None, "b", 4), ("u", "09:01:00", "9:00:00", "a", 1),
              ("ghost", None, None, "a", 1), ("u", None, None, "nowhere", 2), ("u", None, None, "nowhere", 2)]
    trips = [("t", "5", "FER"), ("u", "05", "FER"), ("idle", "5", "SAB")]
    assert faults(spark, visits, trips, stops=[("a", 44.0, 11.0), ("b", 0.0, 11.0)]) == {
        ("unknown_trip", "ghost", 1), ("unknown_stop", "nowhere", 2), ("unknown_route", "05", 1), ("unknown_service", "SAB", 1),
        ("trip_without_stops", "idle", 1), ("stop_conflict", "t", 1), ("time_reversal", "t", 2), ("time_reversal", "u", 1),
        ("no_position", "b", 1)}


def test_missed_connections_equal_a_nested_loop(spark):
    draw, start = random.Random(5), dt.datetime(2025, 10, 6, 5, 30)
    reports = []
    for n in range(300):
        arrived = start + dt.timedelta(seconds=30 * draw.randrange(120))
        reports.append((f"t{n % 40}", draw.choice(["s", "s", "r", None]), draw.choice("123"), draw.choice([None, 1, 2]),
                        draw.choice([None, arrived, arrived]), draw.choice([None, 0, 4]),
                        arrived + dt.timedelta(seconds=30), draw.choice([None, 0, 3])))
    expected = {}
    for _, stop, route, _, arrived, delay, _, _ in reports:
        if stop is None or arrived is None or delay is None:
            continue
        planned = arrived - dt.timedelta(minutes=delay)
        following = {}
        for trip, other_stop, other, sequence, _, _, departed, late in reports:
            if other_stop == stop and other != route and late is not None:
                at = departed - dt.timedelta(minutes=late)
                if 120 <= (at - planned).total_seconds() <= 600:
                    following.setdefault(other, []).append((at, trip, sequence is None, sequence or 0, departed))
        for other, departures in following.items():
            counts = expected.setdefault((stop, route, other), [0, 0])
            counts[0] += 1
            counts[1] += min(departures)[-1] < arrived
    rows = spark.createDataFrame(reports, "trip_id string, stop_id string, route_id string, stop_sequence long, "
                                          "arrived_at timestamp, arrival_delay long, departed_at timestamp, departure_delay long")
    got = {tuple(r[:3]): [r.connections, r.missed] for r in missed_connections(rows).collect()}
    assert len(expected) > 6 and got == expected


def test_fleet_sizes_count_a_vehicle_once_per_range(spark):
    monday = int(dt.datetime(2025, 9, 29, tzinfo=dt.UTC).timestamp())
    seen = [(monday + 86400 * day, f"v{vehicle}") for day in range(9) for vehicle in range(100 * day, 100 * day + 1000)]
    positions = spark.createDataFrame(seen + [(monday, None), (None, "lost")], "feed_timestamp long, vehicle_id string")
    exact = {("week", dt.date(2025, 9, 29)): (7, 7001, 1600), ("week", dt.date(2025, 10, 6)): (2, 2000, 1100),
             ("month", dt.date(2025, 9, 1)): (2, 2001, 1100), ("month", dt.date(2025, 10, 1)): (7, 7000, 1600),
             ("all", dt.date(2025, 9, 29)): (9, 9001, 1800)}
    got = {(r.period, r.first_day): r for r in fleet_size_by_period(daily_fleet_summaries(positions)).collect()}
    assert set(got) == set(exact)
    for key, (days, rows, vehicles) in exact.items():
        assert (got[key].days, got[key].positions) == (days, rows)
        assert abs(got[key].vehicles_estimate - vehicles) <= 0.05 * vehicles


def test_single_tables_are_replaced_and_misfits_change_nothing(spark, scratch):
    for table in ("routes", "stops"):
        spark.createDataFrame([("old",)], f"{table[:-1]}_id string").write.parquet(f"{scratch}/tables/{table}")

    def put(name: str, text: str) -> None:
        with open(f"{scratch}/{name}.txt", "w", encoding="utf-8") as file:
            file.write(text)

    put("routes", 'route_id,route_short_name,route_type\n01, 02 ,3\n1,"a ""b"", c",\n\n')
    put("stop_times", HEADER + "t,25:10:00,,a,1,,0,,,\n\n")
    for _ in range(2):
        assert {tuple(r) for r in replace_tables(spark, scratch, f"{scratch}/tables").collect()} == {
            ("routes", True, 2), ("stops", False, 1), ("stop_times", True, 1)}
    routes = {tuple(r) for r in spark.read.parquet(f"{scratch}/tables/routes").collect()}
    assert routes == {("01", " 02 ", 3), ("1", 'a "b", c', None)}
    put("routes", "route_id\nnew\n")
    put("stop_times", HEADER.replace("stop_id", "stop") + "t,25:10:00,,a,1,,0,,,\n")
    with pytest.raises(Exception):
        replace_tables(spark, scratch, f"{scratch}/tables")
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/tables/routes").collect()} == routes


def test_blank_lines_of_an_archive_are_no_rows(spark, scratch):
    with zipfile.ZipFile(f"{scratch}/timetable.zip", "w") as archive:
        archive.writestr("routes.txt", "route_id,route_type\n01,3\n\n2\n\n")
    assert [tuple(r) for r in load_timetable(spark, f"{scratch}/timetable.zip", f"{scratch}/tables").collect()] == [("routes", 2)]
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/tables/routes").collect()} == {("01", 3), ("2", None)}
