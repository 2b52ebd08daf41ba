"""Stop network components against union-find, and the timetable readers' text rules."""

from __future__ import annotations

import os
import zipfile

import pytest

from puntuale.operators.graph import stop_network_components
from puntuale.plans.timetable_load import load_timetable
from puntuale.schemas import STOP_TIMES
from puntuale.sources.timetable import read_route_aliases, read_schedule_table, read_stop_times


def _union_find(visits, stops):
    parent = {s: s for s in stops}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_trip = {}
    for trip, seq, stop in visits:
        by_trip.setdefault(trip, {}).setdefault(seq, set()).add(stop)
    for seqs in by_trip.values():
        order = sorted(seqs)
        for a, b in zip(order, order[1:]):
            for x in seqs[a]:
                for y in seqs[b]:
                    parent[find(x)] = find(y)
    groups = {}
    for s in stops:
        groups.setdefault(find(s), []).append(s)
    return {s: (min(g), len(g)) for g in groups.values() for s in g}


def test_components_match_union_find(spark):
    # Made-up timetable: two lines sharing stop B, a separate pair, an isolated stop, a repeated row.
    visits = [("t1", 1, "C"), ("t1", 2, "B"), ("t1", 10, "A"), ("t2", 5, "B"), ("t2", 6, "D"), ("t3", 1, "X"),
              ("t3", 3, "Y"), ("t3", 3, "Y"), ("t4", 1, "Z"), ("t5", 1, "E"), ("t5", 2, "E"), ("t5", 4, "D")]
    df = spark.createDataFrame([(t, None, None, s, q, None, None, None, None, None) for t, q, s in visits], STOP_TIMES)
    got = {r.stop_id: (r.component, r.component_size) for r in stop_network_components(df).collect()}
    assert got == _union_find(visits, {s for _, _, s in visits})
    assert got["Z"] == ("Z", 1) and got["A"] == ("A", 5)


HEADER = ",".join(STOP_TIMES.fieldNames())


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_stop_times_reader_keeps_text(spark, scratch):
    # Made-up stop_times file with a byte-order mark, a doubled quote, a time past 24:00 and empty fields.
    path = _write(f"{scratch}/stop_times.txt",
                  "﻿" + HEADER + '\nT1,25:10:00,7:05:00,01,3,"say ""hi""",,1,2.5,\n')
    row = read_stop_times(spark, path).first()
    assert (row.trip_id, row.arrival_time, row.departure_time, row.stop_id, row.stop_sequence) == \
        ("T1", "25:10:00", "7:05:00", "01", 3)
    assert row.stop_headsign == 'say "hi"' and row.pickup_type is None and row.timepoint is None


def test_stop_times_reader_rejects_reordered_header(spark, scratch):
    names = STOP_TIMES.fieldNames()
    path = _write(f"{scratch}/bad.txt", ",".join([names[1], names[0], *names[2:]]) + "\nT1,x,,,1,,,,,\n")
    with pytest.raises(Exception):
        read_stop_times(spark, path).collect()


def test_timetable_reader_by_header_and_missing_file(spark, scratch):
    # Made-up routes file with a quoted comma, an accent and padding spaces.
    path = _write(f"{scratch}/routes.txt", "route_id,route_short_name,route_long_name,route_type\n"
                                           "2,02,\"  Città, Alta \",3\n")
    row = read_schedule_table(spark, path, "routes").first()
    assert (row.route_short_name, row.route_long_name, row.route_type) == ("02", "  Città, Alta ", 3)
    assert read_schedule_table(spark, f"{scratch}/absent.txt", "routes") is None


def test_alias_reader_keeps_spaces_and_repeats(spark, scratch):
    # Made-up alias seed with a repeated line and a trailing space.
    path = _write(f"{scratch}/aliases.csv", "route_id_rt,route_id_static\nCLX,LX\nCLX,LX\nN01 ,N1\n")
    assert [tuple(r) for r in read_route_aliases(spark, path).collect()] == [("CLX", "LX"), ("CLX", "LX"),
                                                                           ("N01 ", "N1")]


def test_archive_load_skips_absent_members_and_fails_without_archive(spark, scratch):
    # Made-up timetable archive holding two of its members.
    archive = f"{scratch}/gtfs_static_2025.zip"
    with zipfile.ZipFile(archive, "w") as z:
        z.writestr("routes.txt", "route_id,route_short_name,route_long_name,route_type\n1,01,,3\n")
        z.writestr("stop_times.txt", HEADER + "\nT1,24:00:00,24:01:00,S1,1,,,,,\n")
    counts = {r.table_name: r.rows for r in load_timetable(spark, archive, f"{scratch}/tables").collect()}
    assert counts == {"routes": 1, "stop_times": 1}
    assert spark.read.parquet(f"{scratch}/tables/routes").first().route_short_name == "01"
    assert not os.path.exists(f"{scratch}/tables/trips")
    with pytest.raises(FileNotFoundError):
        load_timetable(spark, f"{scratch}/missing.zip", f"{scratch}/other")


def test_archive_records_are_spread_over_partitions(spark, scratch):
    import zipfile

    from puntuale.sources.timetable import read_schedule_archive

    with zipfile.ZipFile(f"{scratch}/timetable.zip", "w") as archive:
        archive.writestr("routes.txt", "route_id,route_type\n" + "".join(f"r{i},3\n" for i in range(500)))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        routes = read_schedule_archive(spark, f"{scratch}/timetable.zip")["routes"]
        assert routes.count() == 500
        assert routes.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).filter(bool).count() > 1
    finally:
        spark.conf.set(setting, before)
