"""Storage laws: partitioned mart writes, incremental refresh, full refresh, merges, ingestion reruns."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from puntuale.operators import punctuality as P
from puntuale.operators import staging as ST
from puntuale.plans import ingest as IN
from puntuale.plans import mart as M
from puntuale.plans import merge as MG
from puntuale.plans.storage import list_children
from puntuale.sources.tables import read_table


def _inputs(spark, root):
    return (read_table(spark, root, "trip_updates"), read_table(spark, root, "route_aliases"),
            read_table(spark, root, "stop_times"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_write_mart_partitions_by_day(spark, data_dir, scratch):
    import pyarrow.parquet as pq
    root = os.path.join(data_dir, "odd")
    mart = P.otp_mart(*_inputs(spark, root))
    path = f"{scratch}/mart"
    M.write_mart(mart, path)
    assert _rows(M.read_mart(spark, path)) == _rows(mart)
    stored = {}
    for part in (p for p in list_children(spark, path) if p.startswith("dt=")):
        day = part[3:]
        for name in (n for n in os.listdir(f"{path}/{part}") if n.endswith(".parquet")):
            routes = pq.ParquetFile(f"{path}/{part}/{name}").read().column("route_id").to_pylist()
            assert routes == sorted(routes, key=lambda r: (r is not None, r or ""))
            stored.setdefault(day, []).extend(routes)
    expected = {}
    for r in mart.collect():
        expected.setdefault("__HIVE_DEFAULT_PARTITION__" if r.dt is None else r.dt.isoformat(), []).append(r.route_id)
    assert {d: sorted(v, key=repr) for d, v in stored.items()} == {d: sorted(v, key=repr) for d, v in expected.items()}


def test_refresh_ignores_late_rows_and_is_idempotent(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    tu, aliases, stop_times = _inputs(spark, root)
    path = f"{scratch}/mart"
    first = M.refresh_mart(spark, tu.where("dt <= '2025-11-15'"), aliases, stop_times, path)
    assert first.full and first.high_water_mark is None
    before = _rows(first.mart.where("dt <= '2025-11-15'"))
    second = M.refresh_mart(spark, tu, aliases, stop_times, path)
    assert second.high_water_mark == dt.date(2025, 11, 15) or second.high_water_mark <= dt.date(2025, 11, 15)
    assert _rows(second.mart.where("dt <= '2025-11-15'")) == before
    full = P.otp_mart(tu, aliases, stop_times)
    hwm = second.high_water_mark
    assert _rows(second.mart.where(F.col("dt") > F.lit(hwm))) == _rows(full.where(F.col("dt") > F.lit(hwm)))
    again = _rows(M.refresh_mart(spark, tu, aliases, stop_times, path).mart)
    assert again == _rows(second.mart)


def test_empty_stored_mart_counts_as_first_run(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    tu, aliases, stop_times = _inputs(spark, root)
    path = f"{scratch}/mart"
    M.write_mart(P.otp_mart(tu, aliases, stop_times).limit(0), path)
    run = M.refresh_mart(spark, tu, aliases, stop_times, path)
    assert run.full and _rows(run.mart) == _rows(P.otp_mart(tu, aliases, stop_times))


def test_full_refresh_removes_days_no_longer_produced(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    tu, aliases, stop_times = _inputs(spark, root)
    path = f"{scratch}/mart"
    M.build_mart(spark, tu, aliases, stop_times, path)
    M.build_mart(spark, tu.where("dt <= '2025-10-31'"), aliases, stop_times, path)
    assert M.read_mart(spark, path).where("dt > '2025-11-02'").count() == 0


def test_merge_equals_full_dedup_and_is_idempotent(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    tu, aliases = read_table(spark, root, "trip_updates"), read_table(spark, root, "route_aliases")
    stored = f"{scratch}/latest"
    MG.write_latest(P.latest_stop_reports(ST.stage_trip_updates(tu.where("dt <= '2025-11-15'"), aliases)),
                    stored, replace_all=True)
    batch = ST.stage_trip_updates(tu.where("dt > '2025-11-15'"), aliases)
    merged = _rows(MG.merge_latest_reports(spark, stored, batch, f"{scratch}/staging1"))
    assert merged == _rows(P.latest_stop_reports(ST.stage_trip_updates(tu, aliases)))
    assert _rows(MG.merge_latest_reports(spark, stored, batch, f"{scratch}/staging2")) == merged


def test_a_merge_reads_its_batch_once_and_adds_new_days(spark, scratch):
    # Reports made up for the test: three stop visits on three days, one day without a feed time.
    rows = [("e1", "t1", 1, 0, 1_760_000_000), ("e1", "t1", 1, 3, 1_760_000_060), ("e1", "t1", 1, 4, 1_760_100_000),
            ("e1", "t2", 1, 9, None)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    raw = spark.createDataFrame(rows, "entity_id string, trip_id string, stop_sequence long, arrival_delay long, at long")
    reports = raw.select("entity_id", "trip_id", F.lit("r").alias("route_id"), "stop_sequence", F.lit("s").alias("stop_id"),
                         "arrival_delay", F.timestamp_seconds("at").alias("feed_at"),
                         *[F.lit(None).cast(t).alias(c) for c, t in (("arrived_at", "timestamp"), ("departure_delay", "long"),
                                                                     ("departed_at", "timestamp"), ("trip_delay", "long"))])
    stored = f"{scratch}/latest"
    MG.write_latest(P.latest_stop_reports(reports.where("arrival_delay = 0")), stored, replace_all=True)
    batch = reports.where("arrival_delay > 0")
    merged = MG.merge_latest_reports(spark, stored, batch.mapInPandas(counted, batch.schema), f"{scratch}/staging")
    assert sorted(r.arrival_delay for r in merged.collect()) == [3, 4, 9]
    assert read.value == 3


def test_ingest_rerun_replaces_only_its_months(spark, data_dir, scratch):
    files = read_table(spark, os.path.join(data_dir, "odd"), "feed_files")
    IN.ingest_entity(spark, files, "trip_updates", scratch).collect()
    everything = _rows(IN.read_flat(spark, scratch, "trip_updates"))
    audit = {r.month: r for r in IN.ingest_entity(spark, files, "trip_updates", scratch, ["2025-11"]).collect()}
    assert set(audit) == {"2025-11"}
    assert _rows(IN.read_flat(spark, scratch, "trip_updates")) == everything


def test_backfill_skips_missing_months(spark, data_dir, scratch):
    files = read_table(spark, os.path.join(data_dir, "sf0.001"), "feed_files")
    audit = IN.backfill(spark, files, scratch, "2025-09", "2026-01").collect()
    assert {r.month for r in audit} == {"2025-10", "2025-11", "2025-12"}
    assert "month=2025-09" not in list_children(spark, f"{scratch}/trip_updates")
    assert sum(r.rows for r in audit if r.entity == "trip_updates") == IN.read_flat(spark, scratch,
                                                                                     "trip_updates").count()


def test_epoch_cut_equals_day_filter(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    tu, aliases, stop_times = _inputs(spark, root)
    hwm = P.otp_mart(tu.where("dt <= '2025-11-15'"), aliases, stop_times).agg(F.max("dt")).first()[0]
    cut = M.observations_after(tu, aliases, hwm)
    full = P.stop_observations(ST.stage_trip_updates(tu, aliases)).where(F.col("dt") > F.lit(hwm))
    assert _rows(cut) == _rows(full)
    assert _rows(M.observations_after(tu, aliases, None)) == _rows(
        P.stop_observations(ST.stage_trip_updates(tu, aliases)).where("dt is not null"))


def test_drift_lists_exactly_the_differing_keys(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    tu, aliases, stop_times = _inputs(spark, root)
    path = f"{scratch}/mart"
    M.refresh_mart(spark, tu.where("dt <= '2025-11-15'"), aliases, stop_times, path)
    incremental = M.refresh_mart(spark, tu, aliases, stop_times, path).mart
    full = P.otp_mart(tu, aliases, stop_times)
    i = {(r.dt, r.route_id): (r.total_observations, r.on_time_count) for r in incremental.collect()}
    f = {(r.dt, r.route_id): (r.total_observations, r.on_time_count) for r in full.collect()}
    expected = {k for k in set(i) | set(f) if i.get(k) != f.get(k)}
    drift = {(r.dt, r.route_id): r for r in M.mart_drift(incremental, full).collect()}
    assert set(drift) == expected
    for k, r in drift.items():
        assert (r.incremental_observations, r.incremental_on_time) == (i.get(k) or (None, None))
        assert (r.full_observations, r.full_on_time) == (f.get(k) or (None, None))
