"""Reports over a stored mart, views over growing tables, and builds that fail on error-level checks."""

from __future__ import annotations

import os

import pytest

from puntuale import jobs
from puntuale.__main__ import main
from puntuale.operators.quality import QualityError
from puntuale.plans import mart as M
from puntuale.plans import views
from puntuale.sources.tables import read_table

BUILD_TABLES = ("trip_updates", "vehicle_positions", "routes", "stops", "stop_times", "route_aliases")


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_reports_read_the_stored_mart_only(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    M.write_mart(jobs.daily_route_otp(spark, root), f"{scratch}/mart")
    for job in (jobs.otp_kpis, jobs.worst_routes, jobs.dashboard_for_range, jobs.filter_report_dates):
        stored = job(spark, root, f"{scratch}/mart")
        assert not any("trip_updates" in path for path in stored.inputFiles())
        assert rows(stored) == rows(job(spark, root))
    main(["network_trend", root, f"{scratch}/out", "--mart", f"{scratch}/mart"])
    assert rows(spark.read.parquet(f"{scratch}/out")) == rows(jobs.network_trend(spark, root))
    with pytest.raises(SystemExit):
        main(["stage_routes", root, f"{scratch}/out", "--mart", f"{scratch}/mart"])


def test_dashboard_of_the_stored_mart_has_every_panel(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    found = jobs.dashboard_from_stored_mart(spark, root).collect()
    assert {r.panel for r in found} == {"kpi", "trend", "worst"}
    trend = sorted((r.position, r.label) for r in found if r.panel == "trend")
    assert [p for p, _ in trend] == list(range(1, len(trend) + 1)) and trend == sorted(trend, key=lambda r: r[1])


def test_views_see_rows_added_later(spark, data_dir, scratch):
    for name in BUILD_TABLES:
        read_table(spark, os.path.join(data_dir, "sf0.001"), name).limit(5).write.parquet(f"{scratch}/{name}.parquet")
    before = {r.view_name: r.rows for r in views.register_views(spark, scratch).collect()}
    read_table(spark, os.path.join(data_dir, "sf0.001"), "routes").limit(2).write.mode("append").parquet(
        f"{scratch}/routes.parquet")
    assert spark.table("stg_routes").count() == before["stg_routes"] + 2


@pytest.mark.parametrize("view, job", [("stg_trip_updates", jobs.stage_trip_updates), ("int_trip_updates", jobs.stop_observations),
                                       ("stg_vehicle_positions", jobs.stage_vehicle_positions)])
def test_views_hold_the_rows_of_the_models(spark, data_dir, view, job):
    root = os.path.join(data_dir, "odd")
    views.register_views(spark, root)
    expected = job(spark, root)
    assert spark.table(view).dtypes == expected.dtypes
    assert spark.table(view).exceptAll(expected).isEmpty() and expected.exceptAll(spark.table(view)).isEmpty()


def test_strict_build_publishes_only_without_errors(spark, data_dir, scratch):
    tables = {n: read_table(spark, os.path.join(data_dir, "sf0.01"), n) for n in BUILD_TABLES}
    complete = tables["trip_updates"].dropna(subset=list(M.REQUIRED_COLUMNS["trip_updates"]))
    built = M.strict_build(spark, tables, f"{scratch}/mart", f"{scratch}/first")
    assert rows(built) == rows(M.P.otp_mart(complete, tables["route_aliases"], tables["stop_times"]))
    aside = spark.read.parquet(f"{scratch}/first/set_aside/trip_updates")
    assert aside.count() == tables["trip_updates"].count() - complete.count() > 0
    assert aside.where("size(reasons) = 0").isEmpty()
    checks = spark.read.parquet(f"{scratch}/first/checks")
    assert checks.where("status = 'warn'").count() > 0 and checks.where("status = 'error'").isEmpty()

    published = rows(built)
    with pytest.raises(QualityError, match="stg_trip_updates.not_null"):
        M.strict_build(spark, tables, f"{scratch}/mart", f"{scratch}/second", set_aside=False)
    assert rows(M.read_mart(spark, f"{scratch}/mart")) == published
    assert spark.read.parquet(f"{scratch}/second/checks").count() == 26
