"""Dashboard reports over the mart: labels, date filter, KPIs, trends and rankings.

Every roll-up is a ratio of summed counts, never an average of percentages.
The mart rounds halves away from zero; these reports round halves to even.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puntuale.functions import otp_caption, pct_half_even, route_label
from puntuale.operators.punctuality import LATEST_STOP_REPORTS_CTE

DateLike = _dt.date | str | None

REPORT_COLUMNS = ("dt", "route_id", "route_short_name", "route_long_name", "total_observations",
                  "on_time_count", "otp_pct", "route_label")


def route_labels(routes: DataFrame) -> DataFrame:
    """Display label of every timetable route."""
    return routes.select("route_id", route_label("route_id", "route_short_name", "route_long_name").alias("route_label"))


def route_report(mart: DataFrame, routes: DataFrame) -> DataFrame:
    """Every mart row with the route's names and label; unknown routes keep NULL names."""
    names = routes.select("route_id", "route_short_name", "route_long_name")
    joined = mart.join(names, "route_id", "left")
    return joined.select(
        "dt", "route_id", "route_short_name", "route_long_name", "total_observations", "on_time_count", "otp_pct",
        route_label("route_id", "route_short_name", "route_long_name").alias("route_label"))


def filter_report_dates(report: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Both dates: inclusive range. Only a start: on or after it. Neither: any non-NULL day.

    Applied to a stored mart partitioned by ``dt`` this prunes partitions.
    """
    dt = F.col("dt")
    if start is not None and end is not None:
        cond = dt.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    elif start is not None:
        cond = dt >= F.lit(start).cast("date")
    elif end is not None:
        cond = dt <= F.lit(end).cast("date")
    else:
        cond = dt.isNotNull()
    return report.where(cond)


def otp_kpis(report: DataFrame) -> DataFrame:
    """One row: summed counts, overall OTP to 1 place (0.0 without observations), routes and days."""
    rows = report.where(F.col("dt").isNotNull())
    totals = rows.agg(
        F.coalesce(F.sum("total_observations"), F.lit(0)).cast("bigint").alias("total_observations"),
        F.coalesce(F.sum("on_time_count"), F.lit(0)).cast("bigint").alias("on_time_count"),
        F.count_distinct("route_id").alias("routes"),
        F.count_distinct("dt").alias("days"))
    pct = F.when(F.col("total_observations") > 0,
                 pct_half_even("on_time_count", "total_observations", 1)).otherwise(F.lit(0.0))
    return totals.select("total_observations", "on_time_count", pct.alias("otp_pct"), "routes", "days")


def network_trend(report: DataFrame) -> DataFrame:
    """Per day over all routes: summed counts and OTP to 2 places, halves to even."""
    return (report.where(F.col("dt").isNotNull()).groupBy("dt")
            .agg(F.sum("on_time_count").cast("bigint").alias("on_time_count"),
                 F.sum("total_observations").cast("bigint").alias("total_observations"))
            .withColumn("otp_pct", pct_half_even("on_time_count", "total_observations", 2)))


def route_trend(report: DataFrame, label: str) -> DataFrame:
    """Daily mart rows of the routes whose label equals ``label`` exactly, with the stored OTP."""
    return (report.where(F.col("dt").isNotNull() & (F.col("route_label") == F.lit(label)))
            .select("dt", "route_id", "total_observations", "on_time_count", "otp_pct"))


def route_totals(report: DataFrame) -> DataFrame:
    """Per route id and label over all days: summed counts and OTP to 1 place, halves to even."""
    return (report.where(F.col("dt").isNotNull() & F.col("route_id").isNotNull())
            .groupBy("route_id", "route_label")
            .agg(F.sum("on_time_count").cast("bigint").alias("on_time_count"),
                 F.sum("total_observations").cast("bigint").alias("total_observations"))
            .withColumn("otp_pct", pct_half_even("on_time_count", "total_observations", 1)))


def with_min_observations(totals: DataFrame, min_obs: int = 100) -> DataFrame:
    """Routes whose summed observations reach ``min_obs`` (a HAVING filter, threshold included)."""
    if not 0 <= min_obs <= 5000:
        raise ValueError("min_obs must lie in 0..5000")
    return totals.where(F.col("total_observations") >= F.lit(min_obs))


def worst_routes(report: DataFrame, min_obs: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` qualifying routes with the lowest rounded OTP; ties by route id, then label.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``): each
    task keeps its own k best rows, so only ``k`` rows per task reach the
    final sort. The rank window then runs over those ``k`` rows only.
    """
    order = [F.col("otp_pct").asc(), F.col("route_id").asc(), F.col("route_label").asc_nulls_first()]
    top = with_min_observations(route_totals(report), min_obs).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "route_id", "route_label",
                      "on_time_count", "total_observations", "otp_pct")


def otp_captions(worst: DataFrame) -> DataFrame:
    """Caption text for each ranked route, e.g. ``61.5% (1,234 obs)``."""
    return worst.select("rank", "route_id", otp_caption("otp_pct", "total_observations").alias("caption"))


def date_bounds(report: DataFrame) -> DataFrame:
    """First and last non-NULL day of the report."""
    return report.agg(F.min("dt").alias("first_day"), F.max("dt").alias("last_day"))


def route_options(report: DataFrame) -> DataFrame:
    """Distinct non-NULL labels with their 1-based position in code-point order.

    There is one label per timetable route, so the ordering window holds a
    bounded, small set after the distinct.
    """
    labels = report.where(F.col("route_label").isNotNull()).select("route_label").distinct()
    return labels.select(F.row_number().over(Window.orderBy("route_label")).alias("position"), "route_label")


def report_by_day(report: DataFrame) -> DataFrame:
    """The report in ascending day order, NULL day first."""
    return report.orderBy(F.col("dt").asc_nulls_first())


# Equivalent DuckDB SQL over the input tables, which the tests compare with the Spark jobs.
ROUTE_REPORT_CTE = LATEST_STOP_REPORTS_CTE + """,
route_labels AS (
    SELECT route_id,
           CASE WHEN route_long_name IS NOT NULL AND route_long_name <> ''
                THEN CASE WHEN route_short_name IS NULL THEN route_long_name
                          ELSE route_short_name || ' — ' || route_long_name END
                ELSE route_id END AS route_label
    FROM routes
),
route_report AS (
    SELECT m.dt, m.route_id, r.route_short_name, r.route_long_name, m.total_observations, m.on_time_count,
           m.otp_pct, coalesce(l.route_label, m.route_id) AS route_label
    FROM daily_route_otp m LEFT JOIN routes r ON m.route_id = r.route_id
         LEFT JOIN route_labels l ON m.route_id = l.route_id
),
route_totals AS (
    SELECT route_id, route_label, CAST(sum(on_time_count) AS BIGINT) AS on_time_count,
           CAST(sum(total_observations) AS BIGINT) AS total_observations,
           round_even(CAST(sum(on_time_count) AS DOUBLE) / sum(total_observations) * 100 * 10, 0) / 10 AS otp_pct
    FROM route_report WHERE dt IS NOT NULL AND route_id IS NOT NULL GROUP BY route_id, route_label
),
worst_routes AS (
    SELECT CAST(row_number() OVER (ORDER BY otp_pct, route_id, route_label) AS INTEGER) AS rank,
           route_id, route_label, on_time_count, total_observations, otp_pct
    FROM route_totals WHERE total_observations >= 100
    ORDER BY otp_pct, route_id, route_label LIMIT 10
)"""

ROUTE_LABELS_SQL = f"WITH {ROUTE_REPORT_CTE} SELECT * FROM route_labels"
ROUTE_REPORT_SQL = f"WITH {ROUTE_REPORT_CTE} SELECT * FROM route_report"
REPORT_BY_DAY_SQL = f"WITH {ROUTE_REPORT_CTE} SELECT * FROM route_report ORDER BY dt NULLS FIRST"
FILTER_REPORT_DATES_SQL = (f"WITH {ROUTE_REPORT_CTE} SELECT * FROM route_report "
                           "WHERE dt BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'")
OTP_KPIS_SQL = f"""WITH {ROUTE_REPORT_CTE}
SELECT CAST(coalesce(sum(total_observations), 0) AS BIGINT) AS total_observations,
       CAST(coalesce(sum(on_time_count), 0) AS BIGINT) AS on_time_count,
       CASE WHEN coalesce(sum(total_observations), 0) > 0
            THEN round_even(CAST(sum(on_time_count) AS DOUBLE) / sum(total_observations) * 100 * 10, 0) / 10
            ELSE 0.0 END AS otp_pct,
       CAST(count(DISTINCT route_id) AS BIGINT) AS routes, CAST(count(DISTINCT dt) AS BIGINT) AS days
FROM route_report WHERE dt IS NOT NULL"""
NETWORK_TREND_SQL = f"""WITH {ROUTE_REPORT_CTE}
SELECT dt, CAST(sum(on_time_count) AS BIGINT) AS on_time_count,
       CAST(sum(total_observations) AS BIGINT) AS total_observations,
       round_even(CAST(sum(on_time_count) AS DOUBLE) / sum(total_observations) * 100 * 100, 0) / 100 AS otp_pct
FROM route_report WHERE dt IS NOT NULL GROUP BY dt"""
ROUTE_TREND_SQL = f"""WITH {ROUTE_REPORT_CTE}
SELECT dt, route_id, total_observations, on_time_count, otp_pct FROM route_report
WHERE dt IS NOT NULL AND route_label = '02 — Stazione Centrale - Università'"""
ROUTE_TOTALS_SQL = f"WITH {ROUTE_REPORT_CTE} SELECT * FROM route_totals"
ROUTES_WITH_MIN_OBSERVATIONS_SQL = f"WITH {ROUTE_REPORT_CTE} SELECT * FROM route_totals WHERE total_observations >= 100"
WORST_ROUTES_SQL = f"WITH {ROUTE_REPORT_CTE} SELECT * FROM worst_routes"
OTP_CAPTIONS_SQL = f"""WITH {ROUTE_REPORT_CTE}
SELECT rank, route_id, printf('%.1f', otp_pct) || '% (' || format('{{:,}}', total_observations) || ' obs)' AS caption
FROM worst_routes"""
DATE_BOUNDS_SQL = f"WITH {ROUTE_REPORT_CTE} SELECT min(dt) AS first_day, max(dt) AS last_day FROM route_report"
ROUTE_OPTIONS_SQL = f"""WITH {ROUTE_REPORT_CTE}
SELECT CAST(row_number() OVER (ORDER BY route_label) AS INTEGER) AS position, route_label
FROM (SELECT DISTINCT route_label FROM route_report WHERE route_label IS NOT NULL)"""


def dashboard(report: DataFrame, start: DateLike, end: DateLike, route: str = "All", min_obs: int = 100,
              k: int = 10) -> DataFrame:
    """The dashboard's figures for one date range as one result of three panels.

    'kpi' (one row), 'trend' (one row per day: the network trend for route
    'All', else the chosen route label's stored rows) and 'worst' (the ranked
    routes). Each panel keeps its own rounding.
    """
    base = filter_report_dates(report, start, end)
    kpi = otp_kpis(base).select(F.lit("kpi").alias("panel"), F.lit(1).alias("position"),
                                F.lit(None).cast("string").alias("label"), "total_observations", "on_time_count",
                                "otp_pct")
    daily = network_trend(base) if route == "All" else route_trend(base, route)
    order = ["dt"] if route == "All" else ["dt", "route_id"]
    trend = daily.select(F.lit("trend").alias("panel"),
                         F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                         F.col("dt").cast("string").alias("label"), "total_observations", "on_time_count",
                         "otp_pct")
    worst = worst_routes(base, min_obs, k).select(
        F.lit("worst").alias("panel"), F.col("rank").cast("int").alias("position"),
        F.col("route_label").alias("label"), "total_observations", "on_time_count", "otp_pct")
    return kpi.unionByName(trend).unionByName(worst)


DASHBOARD_FOR_RANGE_SQL = f"""WITH {ROUTE_REPORT_CTE},
base AS (SELECT * FROM route_report WHERE dt BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'),
base_totals AS (
    SELECT route_id, route_label, CAST(sum(on_time_count) AS BIGINT) AS on_time_count,
           CAST(sum(total_observations) AS BIGINT) AS total_observations,
           round_even(CAST(sum(on_time_count) AS DOUBLE) / sum(total_observations) * 100 * 10, 0) / 10 AS otp_pct
    FROM base WHERE route_id IS NOT NULL GROUP BY route_id, route_label
),
base_worst AS (
    SELECT CAST(row_number() OVER (ORDER BY otp_pct, route_id, route_label) AS INTEGER) AS rank, *
    FROM base_totals WHERE total_observations >= 100 ORDER BY otp_pct, route_id, route_label LIMIT 10
)
SELECT 'kpi' AS panel, 1 AS position, CAST(NULL AS VARCHAR) AS label,
       CAST(coalesce(sum(total_observations), 0) AS BIGINT) AS total_observations,
       CAST(coalesce(sum(on_time_count), 0) AS BIGINT) AS on_time_count,
       CASE WHEN coalesce(sum(total_observations), 0) > 0
            THEN round_even(CAST(sum(on_time_count) AS DOUBLE) / sum(total_observations) * 100 * 10, 0) / 10
            ELSE 0.0 END AS otp_pct
FROM base
UNION ALL
SELECT 'trend', CAST(row_number() OVER (ORDER BY dt) AS INTEGER), CAST(dt AS VARCHAR),
       CAST(sum(total_observations) AS BIGINT), CAST(sum(on_time_count) AS BIGINT),
       round_even(CAST(sum(on_time_count) AS DOUBLE) / sum(total_observations) * 100 * 100, 0) / 100
FROM base GROUP BY dt
UNION ALL
SELECT 'worst', rank, route_label, total_observations, on_time_count, otp_pct FROM base_worst"""
