"""The hand-worked case and the rounding rules of the mart and the reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from puntuale.functions import pct_half_even, pct_half_up
from puntuale.operators import punctuality as P
from puntuale.operators import reports as R
from tests import golden


@pytest.fixture(scope="module")
def report(spark):
    trip_updates, aliases, stop_times, routes = golden.tables(spark)
    mart = P.otp_mart(trip_updates, aliases, stop_times)
    return mart, R.route_report(mart, routes)


def test_golden_mart(report):
    mart, _ = report
    got = {(r.dt, r.route_id): (r.total_observations, r.on_time_count, r.otp_pct) for r in mart.collect()}
    assert got == golden.EXPECTED_MART


def test_golden_match_rows_equal_weighted_counts(spark):
    trip_updates, aliases, stop_times, _ = golden.tables(spark)
    from puntuale.operators.staging import stage_stop_times, stage_trip_updates
    flagged = P.flag_on_time(P.stop_observations(stage_trip_updates(trip_updates, aliases)))
    by_rows = P.daily_route_otp(P.match_schedule(flagged, stage_stop_times(stop_times)))
    assert sorted(map(tuple, by_rows.collect())) == sorted(map(tuple, P.otp_mart(trip_updates, aliases,
                                                                                  stop_times).collect()))


def test_golden_kpis_trend_labels(report):
    _, rep = report
    kpi = R.otp_kpis(rep).first()
    assert (kpi.total_observations, kpi.on_time_count, kpi.otp_pct, kpi.routes, kpi.days) == (6, 3, 50.0, 3, 2)
    trend = {r.dt: r.otp_pct for r in R.network_trend(rep).collect()}
    assert trend == {dt.date(2025, 10, 1): 60.0, dt.date(2025, 10, 2): 0.0}
    labels = {r.route_id: r.route_label for r in rep.select("route_id", "route_label").distinct().collect()}
    assert labels == {"R1": "01 — Centre - Port", "R2": "R2", "R3": "R3"}


def test_golden_worst_routes(report):
    _, rep = report
    two = [(r.rank, r.route_id, r.otp_pct) for r in R.worst_routes(rep, min_obs=2).collect()]
    assert two == [(1, "R3", 50.0), (2, "R1", 66.7)]
    zero = [(r.rank, r.route_id, r.otp_pct) for r in R.worst_routes(rep, min_obs=0).collect()]
    assert zero[0] == (1, "R2", 0.0)
    captions = [r.caption for r in R.otp_captions(R.worst_routes(rep, min_obs=2)).collect()]
    assert captions == ["50.0% (2 obs)", "66.7% (3 obs)"]


def test_empty_range_gives_zero_kpis_and_no_trend(report):
    _, rep = report
    empty = R.filter_report_dates(rep, "2026-01-01", "2026-01-31")
    kpi = R.otp_kpis(empty).first()
    assert tuple(kpi) == (0, 0, 0.0, 0, 0)
    assert R.network_trend(empty).count() == 0 and R.worst_routes(empty).count() == 0
    panels = R.dashboard(rep, "2026-01-01", "2026-01-31").collect()
    assert [(p.panel, p.position, p.total_observations) for p in panels] == [("kpi", 1, 0)]


def test_date_filter_forms(report):
    _, rep = report
    assert R.filter_report_dates(rep, "2025-10-02", "2025-10-02").count() == 1
    assert R.filter_report_dates(rep, "2025-10-02").count() == 1
    assert R.filter_report_dates(rep).count() == 4


@pytest.mark.parametrize("part,whole,up,even", [(1, 32, 3.13, 3.12), (23, 4000, 0.57, 0.57), (1, 8, 12.5, 12.5),
                                                (2, 3, 66.67, 66.67)])
def test_rounding(spark, part, whole, up, even):
    row = spark.range(1).select(pct_half_up(F.lit(part), F.lit(whole), 2).alias("up"),
                                pct_half_even(F.lit(part), F.lit(whole), 2).alias("even")).first()
    assert (row.up, row.even) == (up, even)
