"""Results do not depend on the session time zone or the number of partitions; plans have the intended shape."""

from __future__ import annotations

import os

from puntuale import jobs
from puntuale.operators import reports as R
from puntuale.plans import mart as M


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_time_zone_invariance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    before = {n: _rows(getattr(jobs, n)(spark, root)) for n in ("daily_route_otp", "route_hourly_otp",
                                                                  "observed_vs_scheduled_trips", "late_arriving_rows")}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = {n: _rows(getattr(jobs, n)(spark, root)) for n in before}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert after == before


def test_partition_count_invariance(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    before = _rows(jobs.latest_stop_reports(spark, root))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert _rows(jobs.latest_stop_reports(spark, root)) == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_plans_a_partial_group_limit(spark, data_dir):
    plan = _plan(jobs.stop_observations(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_no_python_in_core_plans(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for name in ("daily_route_otp", "route_report", "run_quality_checks", "worst_routes"):
        plan = _plan(getattr(jobs, name)(spark, root))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_date_filter_prunes_mart_partitions(spark, data_dir, scratch):
    path = f"{scratch}/mart"
    M.write_mart(jobs.daily_route_otp(spark, os.path.join(data_dir, "sf0.001")), path)
    plan = _plan(R.filter_report_dates(M.read_mart(spark, path), "2025-11-01", "2025-11-30"))
    assert "PartitionFilters: [isnotnull(dt" in plan and "2025-11-01" in plan


def test_epoch_filter_reaches_scan(spark, data_dir):
    import datetime as dt
    rows, _ = M.after_high_water_mark(
        spark.read.parquet(os.path.join(data_dir, "sf0.001", "trip_updates.parquet")), dt.date(2025, 11, 15))
    assert "PushedFilters: [IsNotNull(feed_timestamp), GreaterThanOrEqual(feed_timestamp" in _plan(rows)


def test_replaying_a_snapshot_changes_no_mart_row(spark, data_dir):
    from pyspark.sql import functions as F

    from puntuale.operators import punctuality as P
    from puntuale.sources.tables import read_table
    root = os.path.join(data_dir, "sf0.001")
    tu, aliases, stop_times = (read_table(spark, root, n) for n in ("trip_updates", "route_aliases", "stop_times"))
    snapshot = tu.where(F.col("feed_timestamp").isNotNull()).agg(F.min("feed_timestamp")).first()[0]
    replayed = tu.unionByName(tu.where(F.col("feed_timestamp") == snapshot))
    assert _rows(P.otp_mart(replayed, aliases, stop_times)) == _rows(P.otp_mart(tu, aliases, stop_times))


def test_incremental_runs_over_whole_days_equal_a_full_build(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from puntuale.functions import utc_day_of_epoch
    from puntuale.operators import punctuality as P
    from puntuale.sources.tables import read_table
    root = os.path.join(data_dir, "sf0.001")
    tu, aliases, stop_times = (read_table(spark, root, n) for n in ("trip_updates", "route_aliases", "stop_times"))
    on_time_rows = tu.where(utc_day_of_epoch(F.col("feed_timestamp")) == F.col("dt"))
    path = f"{scratch}/mart"
    for last in ("2025-10-20", "2025-11-15", "2025-12-31"):
        M.refresh_mart(spark, on_time_rows.where(F.col("dt") <= F.lit(last).cast("date")), aliases, stop_times, path)
    assert _rows(M.read_mart(spark, path)) == _rows(P.otp_mart(on_time_rows, aliases, stop_times))


def test_report_date_range_reaches_scan(spark, data_dir):
    plan = _plan(jobs.filter_report_dates(spark, os.path.join(data_dir, "sf0.001")))
    assert "GreaterThanOrEqual(feed_timestamp,1761955200), LessThan(feed_timestam" in plan


def test_mart_plan_broadcasts_lookups_and_shuffles_once_by_visit(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.daily_route_otp(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("trip_id" in s and "stop_id" in s and "stop_sequence" in s for s in shuffles)
    assert "SortMergeJoin" not in plan
