"""Queries without equivalent SQL, checked against exact or plain-Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import re

from pyspark.sql import functions as F

from puntuale import jobs
from puntuale.operators import service_day as SD
from puntuale.plans import ingest as IN
from puntuale.plans import mart as M
from puntuale.plans.storage import list_children
from puntuale.sources.tables import read_table


def test_approx_distinct_vehicles_within_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    est = {r.day: (r.positions, r.vehicles_estimate) for r in jobs.approx_distinct_vehicles_per_day(spark, root).collect()}
    vp = read_table(spark, root, "vehicle_positions").where("feed_timestamp is not null")
    exact = {r.day: (r.n, r.v) for r in vp.groupBy(F.date_from_unix_date(F.floor(F.col("feed_timestamp") / 86400)
                                                                          .cast("int")).alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("vehicle_id").alias("v")).collect()}
    assert set(est) == set(exact)
    for day, (n, v) in exact.items():
        assert est[day][0] == n
        assert abs(est[day][1] - v) <= (1 if v < 20 else 0.05 * v)


def test_approx_quantiles_rank_condition(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    delays = collections.defaultdict(list)
    for r in jobs.match_schedule(spark, root).select("route_id", "arrival_delay").collect():
        delays[r.route_id].append(r.arrival_delay)
    for r in jobs.approx_delay_quantiles_by_route(spark, root).collect():
        values = sorted(delays[r.route_id])
        n = len(values)
        assert r.observations == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.95, r.p95)):
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            tol = max(1, 0.01 * n)
            assert first - tol <= q * n <= last + tol


def _python_docs(spark, root):
    files = read_table(spark, root, "feed_files").select("file_id", "archive", "member_path", "body").collect()
    first = {}
    for r in sorted(files):
        first.setdefault((r.archive, r.member_path), r.body)
    docs = {}
    for key, body in first.items():
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        docs[key] = doc if isinstance(doc, dict) else None
    return docs


def test_key_spelling_month_keys_and_audit(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    docs = _python_docs(spark, root)
    spelling = collections.Counter((a, k) for (a, _), d in docs.items() if d is not None for k in set(d))
    assert {(r.archive, r.key_name): r.documents for r in jobs.feed_key_spelling(spark, root).collect()} == spelling
    months = {(r.archive, r.member_path): (r.archive_month, r.folder_month, r.feed_month)
              for r in jobs.archive_month_keys(spark, root).collect()}
    for (a, m), d in docs.items():
        header = next((v for k, v in (d or {}).items() if k.lower() == "header"), None) or {}
        ts = next((v for k, v in header.items() if k.lower() == "timestamp"), None)
        feed = dt.datetime.fromtimestamp(ts, dt.UTC).strftime("%Y-%m") if ts is not None else None
        assert months[(a, m)] == (re.search(r"\d{4}-\d{2}", a).group(), m[3:10], feed)
    audit = {r.archive: r for r in jobs.load_audit(spark, root).collect()}
    for archive in {a for a, _ in docs}:
        mine = [d for (a, _), d in docs.items() if a == archive]
        assert audit[archive].members == len(mine)
        assert audit[archive].documents == sum(d is not None for d in mine)


def test_register_again_shows_new_months(spark, data_dir, scratch):
    files = read_table(spark, os.path.join(data_dir, "sf0.001"), "feed_files")
    IN.backfill(spark, files, scratch, "2025-10", "2025-10").collect()
    first = {r.table_name: r for r in IN.register_tables(spark, scratch, {"trip_updates": "tu_raw_test"}).collect()}
    assert first["tu_raw_test"].months == 1
    IN.backfill(spark, files, scratch, "2025-11", "2025-12").collect()
    again = {r.table_name: r for r in IN.register_tables(spark, scratch, {"trip_updates": "tu_raw_test"}).collect()}
    assert again["tu_raw_test"].months == 3
    assert again["tu_raw_test"].rows == IN.read_flat(spark, scratch, "trip_updates").count()


def test_views_are_replaced_and_read_by_name(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    jobs.register_model_views(spark, root).collect()
    n = spark.sql("SELECT count(*) FROM int_trip_updates").first()[0]
    assert n == jobs.stop_observations(spark, root).count()
    spark.range(3).createOrReplaceTempView("int_trip_updates")
    jobs.register_model_views(spark, root).collect()
    assert spark.sql("SELECT count(*) FROM int_trip_updates").first()[0] == n


def test_service_date_anchoring(spark):
    # Made-up visit: scheduled 25:10:00 on the service day of 1 October, arriving two minutes late.
    arrival = int(dt.datetime(2025, 10, 1, 23, 12, tzinfo=dt.UTC).timestamp())
    row = spark.range(1).select(
        SD.clock_seconds(F.lit("25:10:00")).alias("secs"), SD.clock_seconds(F.lit("7:05:00")).alias("early"),
        SD.clock_seconds(F.lit("bad")).alias("bad"),
        SD.service_date_of(F.lit(arrival), F.lit(25 * 3600 + 600), F.lit(2)).alias("day"),
        SD.service_day_start_epoch(F.lit(dt.date(2025, 10, 26))).alias("dst_start")).first()
    assert (row.secs, row.early, row.bad) == (90600, 25500, None)
    assert row.day == dt.date(2025, 10, 1)
    # On the day summer time ends, local noon is 11:00 UTC, so noon minus 12h is 23:00 UTC the day before.
    assert row.dst_start == int(dt.datetime(2025, 10, 25, 23, 0, tzinfo=dt.UTC).timestamp())


def test_service_day_totals_cover_matched_observations(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    by_service = jobs.service_day_otp(spark, root).agg(F.sum("total_observations")).first()[0]
    by_utc = jobs.daily_route_otp(spark, root).agg(F.sum("total_observations")).first()[0]
    assert by_service > 0 and abs(by_service - by_utc) <= 0.1 * by_utc


def test_gated_build_skips_and_keeps_stored_mart(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    names = ("trip_updates", "vehicle_positions", "routes", "stops", "stop_times", "route_aliases")
    tables = {n: read_table(spark, root, n) for n in names}
    clean = dict(tables, trip_updates=tables["trip_updates"].where(
        "entity_id is not null and trip_id is not null and stop_id is not null and feed_timestamp is not null"))
    path = f"{scratch}/mart"
    status = {r.model: r.status for r in M.gated_build(spark, clean, path).collect()}
    mart_rows = M.read_mart(spark, path).count()
    built_all = all(s == "built" for s in status.values())
    dirty = {r.model: r.status for r in M.gated_build(spark, tables, path, checks_path=f"{scratch}/checks").collect()}
    assert dirty["mart_otp_summary"] == "skipped" and dirty["int_trip_updates"] == "skipped"
    assert M.read_mart(spark, path).count() == mart_rows
    assert spark.read.parquet(f"{scratch}/checks").where("model = 'stg_trip_updates'").count() == 6
    assert built_all or status["mart_otp_summary"] == "skipped"
    assert list_children(spark, path)


def test_arrivals_from_positions_match_python(spark):
    from puntuale.schemas import STOP_TIMES, VEHICLE_POSITIONS

    def epoch(h, m, s=0, day=1):
        return int(dt.datetime(2025, 10, day, h, m, s, tzinfo=dt.UTC).timestamp())
    # Made-up positions: trip T1 stands at S1 twice (earliest counts), passes S2 without stopping,
    # stands at S3 (already covered by a trip update), and trip T2 stands at S1 after midnight UTC.
    positions = [
        (epoch(6, 0), "v1", "T1", "CLX", "20251001", "V1", "Bus 1", 41.0, 16.8, 0.0, 1, "S1", "STOPPED_AT", epoch(5, 59), "0"),
        (epoch(6, 1), "v1", "T1", "CLX", "20251001", "V1", "Bus 1", 41.0, 16.8, 0.0, 1, "S1", "1", 0, "0"),
        (epoch(6, 5), "v1", "T1", "CLX", "20251001", "V1", "Bus 1", 41.0, 16.8, 9.0, 2, "S2", "IN_TRANSIT_TO", epoch(6, 5), "0"),
        (epoch(6, 9), "v1", "T1", "CLX", "20251001", "V1", "Bus 1", 41.0, 16.8, 0.0, 3, "S3", "STOPPED_AT", epoch(6, 9), "0"),
        (epoch(0, 20, day=2), "v2", "T2", "9", "20251001", "V2", "Bus 2", 41.0, 16.8, 0.0, 1, "S1", "STOPPED_AT", None, "0"),
    ]
    vp = spark.createDataFrame([(*p, dt.date(2025, 10, 1), 6) for p in positions], VEHICLE_POSITIONS)
    stop_times = spark.createDataFrame(
        [("T1", "08:00:00", "08:00:00", "S1", 1, None, None, None, None, None),
         ("T1", "08:09:00", "08:09:00", "S3", 3, None, None, None, None, None),
         ("T2", "26:15:00", "26:15:00", "S1", 1, None, None, None, None, None)], STOP_TIMES)
    aliases = spark.createDataFrame([("CLX", "LX")], "route_id_rt string, route_id_static string")
    observed = spark.createDataFrame([("T1", "S3", 3, dt.date(2025, 10, 1))],
                                     "trip_id string, stop_id string, stop_sequence bigint, dt date")
    got = {(r.trip_id, r.stop_id): r for r in SD.arrivals_from_positions(vp, aliases, stop_times, observed).collect()}
    assert set(got) == {("T1", "S1"), ("T2", "S1")}
    # 1 October is summer time (UTC+2): 08:00 local is 06:00 UTC, and 26:15 is 00:15 UTC on 2 October.
    assert got[("T1", "S1")].delay_minutes == -1.0 and got[("T1", "S1")].route_id == "LX"
    assert got[("T2", "S1")].delay_minutes == 5.0 and got[("T2", "S1")].service_date == dt.date(2025, 10, 1)
