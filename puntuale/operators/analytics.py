"""Punctuality analyses beyond the mart: per stop, hour, trip, month, rolling and delay bands.

Queries over matched observations join to the timetable's distinct keys with a
``copies`` weight (see :func:`~puntuale.operators.punctuality.weighted_matches`),
which counts exactly like the row-multiplying match while keeping the join's
build side to one row per timetable key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puntuale.functions import local_wall_clock, pct_half_up
from puntuale.operators.punctuality import (EARLIEST_ON_TIME, LATEST_ON_TIME, LATEST_STOP_REPORTS_CTE, REPORT_ORDER,
                                            STOP_VISIT_KEY, TIMETABLE_KEY, otp_by, with_feed_day)
from puntuale.operators.quality import DELAY_RANGE


def stop_daily_otp(weighted: DataFrame) -> DataFrame:
    """Observations, on-time count and OTP (2 places, halves away from zero) per UTC day and stop."""
    return otp_by(weighted, ["dt", "stop_id"])


def route_hourly_otp(weighted: DataFrame) -> DataFrame:
    """OTP per route and Europe/Rome hour of day of the report's feed time."""
    timed = weighted.where(F.col("feed_at").isNotNull()).withColumn(
        "hour", F.hour(local_wall_clock(F.unix_seconds("feed_at"))))
    return otp_by(timed, ["route_id", "hour"])


def worst_trips(weighted: DataFrame, min_obs: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` timetable trips with the lowest unrounded OTP among those with ``min_obs`` observations.

    Ordered by OTP ascending, then observations descending, then trip id; a
    top-k, so each task forwards at most ``k`` rows to the final sort.
    """
    per_trip = (weighted.groupBy("trip_id")
                .agg(F.sum("copies").alias("total_observations"),
                     F.sum(F.when(F.col("is_on_time"), F.col("copies")).otherwise(0)).alias("on_time_count"))
                .where(F.col("total_observations") >= F.lit(min_obs))
                .withColumn("otp_pct", F.col("on_time_count") / F.col("total_observations") * F.lit(100.0)))
    order = [F.col("otp_pct").asc(), F.col("total_observations").desc(), F.col("trip_id").asc()]
    top = per_trip.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "trip_id",
                      F.col("total_observations").cast("bigint"), F.col("on_time_count").cast("bigint"), "otp_pct")


def monthly_route_otp(mart: DataFrame) -> DataFrame:
    """Mart rows rolled up to calendar months per route as ratios of summed counts."""
    return (mart.where(F.col("dt").isNotNull()).withColumn("month", F.trunc("dt", "month"))
            .groupBy("month", "route_id")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.sum("total_observations").cast("bigint").alias("total_observations"),
                 F.sum("on_time_count").cast("bigint").alias("on_time_count"))
            .withColumn("otp_pct", pct_half_up("on_time_count", "total_observations")))


def route_otp_day_change(mart: DataFrame) -> DataFrame:
    """Each route's daily OTP beside that of its previous day with data.

    The window partitions the mart by route; the mart holds one row per route
    and day, so a partition is bounded by the number of days.
    """
    w = Window.partitionBy("route_id").orderBy("dt")
    rows = mart.where(F.col("dt").isNotNull() & F.col("route_id").isNotNull())
    return (rows.select("dt", "route_id", "otp_pct",
                        F.lag("dt").over(w).alias("prev_dt"), F.lag("otp_pct").over(w).alias("prev_otp_pct"))
            .withColumn("change", F.col("otp_pct") - F.col("prev_otp_pct")))


def rolling_route_otp(mart: DataFrame, days: int = 7) -> DataFrame:
    """Per mart row, sums over the same route's rows in the last ``days`` calendar days, and their OTP."""
    w = (Window.partitionBy("route_id").orderBy(F.unix_date("dt")).rangeBetween(-(days - 1), 0))
    rows = mart.where(F.col("dt").isNotNull() & F.col("route_id").isNotNull())
    return (rows.select("dt", "route_id",
                        F.sum("total_observations").over(w).cast("bigint").alias("observations_7d"),
                        F.sum("on_time_count").over(w).cast("bigint").alias("on_time_7d"))
            .withColumn("otp_pct_7d", pct_half_up("on_time_7d", "observations_7d")))


# Delay bands in minutes; values outside the accepted range are 'invalid' before any other band.
INVALID_BELOW, INVALID_ABOVE = -60, 120


def delay_band(delay: str = "arrival_delay"):
    d = F.col(delay)
    return (F.when((d < INVALID_BELOW) | (d > INVALID_ABOVE), "invalid")
            .when(d < -1, "early").when(d <= 5, "on_time").when(d <= 15, "late").otherwise("very_late"))


def delay_distribution_by_route(weighted: DataFrame) -> DataFrame:
    """Observations per route and delay band, with the band's share of the route's observations.

    The share's window runs over the aggregated rows (routes x 5 bands), not over observations.
    """
    counts = (weighted.withColumn("band", delay_band()).groupBy("route_id", "band")
              .agg(F.sum("copies").cast("bigint").alias("observations")))
    total = F.sum("observations").over(Window.partitionBy("route_id"))
    return counts.withColumn("share", F.col("observations") / total)


def approx_delay_quantiles_by_route(matched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact observation count and approximate median, 90th and 95th percentile delay per route.

    ``percentile_approx`` keeps a mergeable sketch per route and task, so a
    route holding a large share of the rows is summarised map-side; its rank
    error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("arrival_delay", [0.5, 0.9, 0.95], accuracy)
    return (matched.groupBy("route_id").agg(F.count(F.lit(1)).alias("observations"), q.alias("_q"))
            .select("route_id", "observations", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p95")))


def unmatched_observations(observations: DataFrame, staged_stop_times: DataFrame) -> DataFrame:
    """Observations without a timetable row, per day, route and reason (unknown trip or stop visit).

    Rows with a NULL key can never match, so they are classified directly and
    never enter a join: a NULL-heavy key cannot pile up in one join partition.
    """
    keys = staged_stop_times.select(*TIMETABLE_KEY).distinct()
    trips = staged_stop_times.where(F.col("trip_id").isNotNull()).select("trip_id").distinct() \
        .withColumn("_known_trip", F.lit(True))
    keyed = F.col("trip_id").isNotNull() & F.col("stop_id").isNotNull() & F.col("stop_sequence").isNotNull()
    unmatched = observations.where(keyed).join(keys, list(TIMETABLE_KEY), "left_anti")
    no_trip = observations.where(F.col("trip_id").isNull()).withColumn("reason", F.lit("unknown_trip"))
    partial_key = observations.where(F.col("trip_id").isNotNull() & ~keyed)
    reason = F.when(F.col("_known_trip"), "unknown_stop_visit").otherwise("unknown_trip")
    classified = (unmatched.unionByName(partial_key).join(trips, "trip_id", "left").withColumn("reason", reason)
                  .drop("_known_trip"))
    return (classified.unionByName(no_trip).groupBy("dt", "route_id", "reason")
            .agg(F.count(F.lit(1)).alias("observations")))


# Equivalent DuckDB SQL over the input tables, which the tests compare with the Spark jobs.
_OTP_SQL = ("CAST(count(*) AS BIGINT) AS total_observations, CAST(count(*) FILTER (WHERE is_on_time) AS BIGINT) AS on_time_count, "
            "round(CAST(count(*) FILTER (WHERE is_on_time) AS DOUBLE) / count(*) * 100 * 100) / 100 AS otp_pct")
STOP_DAILY_OTP_SQL = f"WITH {LATEST_STOP_REPORTS_CTE} SELECT dt, stop_id, {_OTP_SQL} FROM match_schedule GROUP BY ALL"
ROUTE_HOURLY_OTP_SQL = f"""WITH {LATEST_STOP_REPORTS_CTE}, hourly AS (
    SELECT o.route_id, CAST(hour(timezone('Europe/Rome', timezone('UTC', o.feed_at))) AS INTEGER) AS hour,
           o.arrival_delay BETWEEN -1 AND 5 AS is_on_time
    FROM stop_observations o JOIN stop_times st
      ON o.trip_id = st.trip_id AND o.stop_id = st.stop_id AND o.stop_sequence = st.stop_sequence
    WHERE o.feed_at IS NOT NULL)
SELECT route_id, hour, {_OTP_SQL} FROM hourly GROUP BY ALL"""
WORST_TRIPS_SQL = f"""WITH {LATEST_STOP_REPORTS_CTE}, per_trip AS (
    SELECT trip_id, CAST(count(*) AS BIGINT) AS total_observations, CAST(count(*) FILTER (WHERE is_on_time) AS BIGINT) AS on_time_count,
           CAST(count(*) FILTER (WHERE is_on_time) AS DOUBLE) / count(*) * 100 AS otp_pct
    FROM match_schedule GROUP BY trip_id HAVING count(*) >= 20)
SELECT CAST(row_number() OVER (ORDER BY otp_pct, total_observations DESC, trip_id) AS INTEGER) AS rank,
       trip_id, total_observations, on_time_count, otp_pct
FROM per_trip ORDER BY otp_pct, total_observations DESC, trip_id LIMIT 20"""
MONTHLY_ROUTE_OTP_SQL = f"""WITH {LATEST_STOP_REPORTS_CTE}
SELECT CAST(date_trunc('month', dt) AS DATE) AS month, route_id, CAST(count(*) AS BIGINT) AS days,
       CAST(sum(total_observations) AS BIGINT) AS total_observations, CAST(sum(on_time_count) AS BIGINT) AS on_time_count,
       round(CAST(sum(on_time_count) AS DOUBLE) / sum(total_observations) * 100 * 100) / 100 AS otp_pct
FROM daily_route_otp WHERE dt IS NOT NULL GROUP BY ALL"""
ROUTE_OTP_DAY_CHANGE_SQL = f"""WITH {LATEST_STOP_REPORTS_CTE}
SELECT dt, route_id, otp_pct, lag(dt) OVER w AS prev_dt, lag(otp_pct) OVER w AS prev_otp_pct,
       otp_pct - lag(otp_pct) OVER w AS change
FROM daily_route_otp WHERE dt IS NOT NULL AND route_id IS NOT NULL
WINDOW w AS (PARTITION BY route_id ORDER BY dt)"""
ROLLING_7DAY_ROUTE_OTP_SQL = f"""WITH {LATEST_STOP_REPORTS_CTE}, r AS (
    SELECT dt, route_id,
           CAST(sum(total_observations) OVER w AS BIGINT) AS observations_7d,
           CAST(sum(on_time_count) OVER w AS BIGINT) AS on_time_7d
    FROM daily_route_otp WHERE dt IS NOT NULL AND route_id IS NOT NULL
    WINDOW w AS (PARTITION BY route_id ORDER BY dt RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))
SELECT *, round(CAST(on_time_7d AS DOUBLE) / observations_7d * 100 * 100) / 100 AS otp_pct_7d FROM r"""
DELAY_DISTRIBUTION_BY_ROUTE_SQL = f"""WITH {LATEST_STOP_REPORTS_CTE}, banded AS (
    SELECT route_id, CASE WHEN arrival_delay < -60 OR arrival_delay > 120 THEN 'invalid'
                          WHEN arrival_delay < -1 THEN 'early' WHEN arrival_delay <= 5 THEN 'on_time'
                          WHEN arrival_delay <= 15 THEN 'late' ELSE 'very_late' END AS band
    FROM match_schedule)
SELECT route_id, band, CAST(count(*) AS BIGINT) AS observations,
       count(*) / sum(count(*)) OVER (PARTITION BY route_id) AS share
FROM banded GROUP BY route_id, band"""
UNMATCHED_OBSERVATIONS_SQL = f"""WITH {LATEST_STOP_REPORTS_CTE}
SELECT o.dt, o.route_id,
       CASE WHEN o.trip_id IN (SELECT trip_id FROM stop_times WHERE trip_id IS NOT NULL)
            THEN 'unknown_stop_visit' ELSE 'unknown_trip' END AS reason,
       CAST(count(*) AS BIGINT) AS observations
FROM stop_observations o
WHERE NOT EXISTS (SELECT 1 FROM stop_times st WHERE st.trip_id = o.trip_id AND st.stop_id = o.stop_id
                                               AND st.stop_sequence = o.stop_sequence)
GROUP BY ALL"""


def null_delay_losses(staged: DataFrame, staged_stop_times: DataFrame) -> DataFrame:
    """Scheduled stop visits missing from the observations because their newest report has no delay
    although an older report of the same visit and day had one, per UTC day and route.

    One aggregation per visit finds the newest report and whether any had a delay.
    """
    newest = F.max(F.struct(*REPORT_ORDER)).alias("_newest")
    visits = with_feed_day(staged).where(F.col("dt").isNotNull()).groupBy(*STOP_VISIT_KEY).agg(
        newest, F.max(F.col("arrival_delay").isNotNull()).alias("_had_delay"))
    lost = (visits.where(F.col("_had_delay") & F.col("_newest.arrival_delay").isNull())
            .join(staged_stop_times.select(*TIMETABLE_KEY), list(TIMETABLE_KEY), "left_semi"))
    return lost.groupBy("dt", F.col("_newest.route_id").alias("route_id")).agg(F.count(F.lit(1)).alias("lost_visits"))


NULL_DELAY_LOSSES_SQL = f"""WITH {LATEST_STOP_REPORTS_CTE},
had_delay AS (SELECT DISTINCT trip_id, stop_id, stop_sequence, CAST(feed_at AS DATE) AS dt
              FROM stage_trip_updates WHERE arrival_delay IS NOT NULL)
SELECT l.dt, l.route_id, CAST(count(*) AS BIGINT) AS lost_visits
FROM latest_stop_reports l JOIN had_delay h
  ON l.trip_id = h.trip_id AND l.stop_id = h.stop_id AND l.stop_sequence = h.stop_sequence AND l.dt = h.dt
WHERE l.arrival_delay IS NULL
  AND EXISTS (SELECT 1 FROM stop_times st WHERE st.trip_id = l.trip_id AND st.stop_id = l.stop_id
                                            AND st.stop_sequence = l.stop_sequence)
GROUP BY ALL"""


def headway_regularity(latest_reports: DataFrame, staged_stop_times: DataFrame) -> DataFrame:
    """Gaps between consecutive arrivals of a route's trips at a stop on one UTC day.

    From the newest report of every scheduled visit, with or without a delay;
    a trip counts once per stop, with its first arrival. Per (dt, route_id,
    stop_id) with at least two arrivals: arrivals, headways, their mean and
    population standard deviation in seconds, and the coefficient of variation
    (0 = perfectly even service). A window group holds one day's trips of a
    route at one stop. Statistics come from exact integer sums of the gaps.
    """
    visits = (latest_reports.where(F.col("arrived_at").isNotNull() & F.col("route_id").isNotNull()
                                   & F.col("stop_id").isNotNull() & F.col("dt").isNotNull())
              .join(staged_stop_times.select(*TIMETABLE_KEY), list(TIMETABLE_KEY), "left_semi"))
    rows = visits.groupBy("dt", "route_id", "stop_id", "trip_id").agg(F.min("arrived_at").alias("arrived_at"))
    w = Window.partitionBy("dt", "route_id", "stop_id").orderBy("arrived_at", "trip_id")
    secs = F.unix_seconds("arrived_at")
    gaps = rows.select("dt", "route_id", "stop_id", (secs - F.lag(secs).over(w)).alias("_gap"))
    stats = gaps.groupBy("dt", "route_id", "stop_id").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count("_gap").alias("headways"),
        F.sum("_gap").alias("_s1"), F.sum(F.col("_gap") * F.col("_gap")).alias("_s2"))
    m = F.col("headways").cast("double")
    mean = F.col("_s1").cast("double") / m
    std = F.sqrt((F.col("headways") * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double")) / m
    return (stats.where(F.col("headways") > 0)
            .select("dt", "route_id", "stop_id", "arrivals", "headways", mean.alias("mean_headway_sec"),
                    std.alias("stddev_headway_sec"),
                    F.when(F.col("_s1") > 0, std / mean).alias("headway_cv")))


HEADWAY_REGULARITY_SQL = f"""WITH {LATEST_STOP_REPORTS_CTE},
arrivals AS (
    SELECT dt, route_id, stop_id, trip_id, min(arrived_at) AS arrived_at FROM latest_stop_reports l
    WHERE arrived_at IS NOT NULL AND route_id IS NOT NULL AND stop_id IS NOT NULL AND dt IS NOT NULL
      AND EXISTS (SELECT 1 FROM stop_times st WHERE st.trip_id = l.trip_id AND st.stop_id = l.stop_id
                                                AND st.stop_sequence = l.stop_sequence)
    GROUP BY dt, route_id, stop_id, trip_id
),
gaps AS (
    SELECT dt, route_id, stop_id,
           epoch(arrived_at)::BIGINT - lag(epoch(arrived_at)::BIGINT)
               OVER (PARTITION BY dt, route_id, stop_id ORDER BY arrived_at, trip_id) AS gap
    FROM arrivals
),
stats AS (
    SELECT dt, route_id, stop_id, CAST(count(*) AS BIGINT) AS arrivals, CAST(count(gap) AS BIGINT) AS headways,
           CAST(sum(gap) AS BIGINT) AS s1, CAST(sum(gap * gap) AS BIGINT) AS s2
    FROM gaps GROUP BY dt, route_id, stop_id
)
SELECT dt, route_id, stop_id, arrivals, headways, CAST(s1 AS DOUBLE) / headways AS mean_headway_sec,
       sqrt(CAST(headways * s2 - s1 * s1 AS DOUBLE)) / headways AS stddev_headway_sec,
       CASE WHEN s1 > 0 THEN (sqrt(CAST(headways * s2 - s1 * s1 AS DOUBLE)) / headways)
                             / (CAST(s1 AS DOUBLE) / headways) END AS headway_cv
FROM stats WHERE headways > 0"""


def route_delay_growth(weighted: DataFrame, by_hour: bool = False) -> DataFrame:
    """Mean arrival delay per route and stop sequence over matched observations in the accepted range,
    and its growth from the route's previous sequence with data.

    With ``by_hour`` the rows are also split by the Europe/Rome hour of the
    report, and growth is taken within each route and hour. The mean is an
    exact integer sum over a count, so it does not depend on row order. The
    growth window runs over the aggregated rows, not over observations.
    """
    in_range = F.col("arrival_delay").between(INVALID_BELOW, INVALID_ABOVE)
    rows = weighted.where(in_range & F.col("route_id").isNotNull())
    keys = ["route_id"]
    if by_hour:
        rows = rows.where(F.col("feed_at").isNotNull()).withColumn(
            "hour", F.hour(local_wall_clock(F.unix_seconds("feed_at"))))
        keys.append("hour")
    per_sequence = (rows.groupBy(*keys, "stop_sequence")
                    .agg(F.sum("copies").alias("observations"),
                         F.sum(F.col("arrival_delay") * F.col("copies")).alias("_delay_sum"))
                    .withColumn("mean_delay", F.col("_delay_sum").cast("double") / F.col("observations")))
    w = Window.partitionBy(*keys).orderBy("stop_sequence")
    return per_sequence.select(
        *keys, "stop_sequence", F.col("observations").cast("bigint"), "mean_delay",
        (F.col("mean_delay") - F.lag("mean_delay").over(w)).alias("delay_growth"))


ROUTE_DELAY_GROWTH_SQL = f"""WITH {LATEST_STOP_REPORTS_CTE},
per_sequence AS (
    SELECT route_id, stop_sequence, CAST(count(*) AS BIGINT) AS observations,
           CAST(sum(arrival_delay) AS DOUBLE) / count(*) AS mean_delay
    FROM match_schedule WHERE arrival_delay BETWEEN -60 AND 120 AND route_id IS NOT NULL
    GROUP BY route_id, stop_sequence
)
SELECT route_id, stop_sequence, observations, mean_delay,
       mean_delay - lag(mean_delay) OVER (PARTITION BY route_id ORDER BY stop_sequence) AS delay_growth
FROM per_sequence"""

ROUTE_DELAY_GROWTH_BY_HOUR_SQL = f"""WITH {LATEST_STOP_REPORTS_CTE},
hourly AS (
    SELECT o.route_id, CAST(hour(timezone('Europe/Rome', timezone('UTC', o.feed_at))) AS INTEGER) AS hour,
           o.stop_sequence, o.arrival_delay
    FROM stop_observations o JOIN stop_times st
      ON o.trip_id = st.trip_id AND o.stop_id = st.stop_id AND o.stop_sequence = st.stop_sequence
    WHERE o.feed_at IS NOT NULL AND o.route_id IS NOT NULL AND o.arrival_delay BETWEEN -60 AND 120
),
per_sequence AS (
    SELECT route_id, hour, stop_sequence, CAST(count(*) AS BIGINT) AS observations,
           CAST(sum(arrival_delay) AS DOUBLE) / count(*) AS mean_delay
    FROM hourly GROUP BY route_id, hour, stop_sequence
)
SELECT route_id, hour, stop_sequence, observations, mean_delay,
       mean_delay - lag(mean_delay) OVER (PARTITION BY route_id, hour ORDER BY stop_sequence) AS delay_growth
FROM per_sequence"""


# Whole minutes by which a trip's schedule may be shifted.
RETIMING_SHIFTS = range(-10, 11)


def trip_retiming_advice(weighted: DataFrame) -> DataFrame:
    """The shift of each trip's schedule that would have put most of its observed arrivals on time.

    One pass counts, per trip, the arrivals on time under every shift; the best
    count wins, ties going to the shift nearest to 0 and then to the earlier one.
    """
    def on_time_after(shift: int):
        delay = F.col("arrival_delay") - shift
        return F.sum(F.when(delay.between(EARLIEST_ON_TIME, LATEST_ON_TIME), F.col("copies")).otherwise(0))

    counts = weighted.groupBy("trip_id").agg(F.sum("copies").alias("total_observations"),
                                             *[on_time_after(s).alias(f"_n{s}") for s in RETIMING_SHIFTS])
    best = F.array_max(F.array(*[F.struct(F.col(f"_n{s}").alias("n"), F.lit(-abs(s)).alias("near"),
                                          F.lit(-s).alias("back")) for s in RETIMING_SHIFTS]))
    return counts.withColumn("_best", best).select(
        "trip_id", (-F.col("_best.back")).alias("shift_minutes"), "total_observations",
        F.col("_n0").alias("on_time_count"), F.col("_best.n").alias("on_time_after_shift"))


TRIP_RETIMING_ADVICE_SQL = f"""WITH {LATEST_STOP_REPORTS_CTE},
counts AS (
    SELECT trip_id, CAST(s AS INTEGER) AS shift_minutes, count(*) AS total_observations,
           count(*) FILTER (WHERE arrival_delay BETWEEN -1 AND 5) AS on_time_count,
           count(*) FILTER (WHERE arrival_delay - s BETWEEN -1 AND 5) AS on_time_after_shift
    FROM match_schedule, range(-10, 11) shifts(s) GROUP BY trip_id, s
)
SELECT * FROM counts QUALIFY row_number() OVER (
    PARTITION BY trip_id ORDER BY on_time_after_shift DESC, abs(shift_minutes), shift_minutes) = 1"""


# A newest report counts as the actual arrival when it gives a time at most this many seconds ahead of itself.
SETTLED_WITHIN_SECONDS = 180


def arrival_prediction_accuracy(staged: DataFrame) -> DataFrame:
    """Error of the feed's predicted arrival times, per route and time ahead of the actual arrival.

    The newest report of a stop visit gives the actual arrival if it was made at
    the arrival or shortly before; the visit's earlier reports are the
    predictions. A visit has few reports, so one window over the visit key
    carries the newest one to the others without a join.
    """
    usable = (F.col("arrived_at").isNotNull()
              & (F.col("arrival_delay").isNull() | F.col("arrival_delay").between(*DELAY_RANGE)))
    reports = with_feed_day(staged.dropna(subset=[*TIMETABLE_KEY, "feed_at"])).withColumn("_usable", usable)
    newest = Window.partitionBy(*STOP_VISIT_KEY).orderBy(*[F.col(c).desc_nulls_last() for c in REPORT_ORDER])
    last = F.first(F.struct("route_id", "feed_at", "arrived_at", "_usable")).over(newest)
    feed, arrived = F.unix_seconds("feed_at"), F.unix_seconds("arrived_at")
    actual, settled = F.unix_seconds("_last.arrived_at"), F.unix_seconds("_last.feed_at")
    predictions = (reports.withColumn("_last", last)
                   .where(F.col("_usable") & F.col("_last._usable") & (actual - settled <= SETTLED_WITHIN_SECONDS)
                          & (feed < settled) & (feed <= actual))
                   .select(*STOP_VISIT_KEY, F.col("_last.route_id").alias("route_id"), (actual - feed).alias("_ahead"),
                           (actual - arrived).alias("_error")).distinct())
    ahead = (F.when(F.col("_ahead") < 300, "0-5").when(F.col("_ahead") < 600, "5-10")
             .when(F.col("_ahead") < 900, "10-15").otherwise("15+"))
    return (predictions.groupBy("route_id", ahead.alias("ahead"))
            .agg(F.count(F.lit(1)).alias("predictions"), F.sum("_error").alias("_sum"),
                 F.sum(F.abs("_error")).alias("_abs"))
            .select("route_id", "ahead", "predictions", (F.col("_sum") / F.col("predictions")).alias("mean_error"),
                    (F.col("_abs") / F.col("predictions")).alias("mean_abs_error")))


ARRIVAL_PREDICTION_ACCURACY_SQL = f"""WITH {LATEST_STOP_REPORTS_CTE},
arrivals AS (
    SELECT trip_id, stop_id, stop_sequence, dt, route_id, arrived_at AS actual, feed_at AS settled
    FROM latest_stop_reports
    WHERE arrived_at IS NOT NULL AND coalesce(arrival_delay, 0) BETWEEN -60 AND 120
      AND arrived_at <= feed_at + INTERVAL 180 SECOND
),
predictions AS (
    SELECT DISTINCT a.*, s.feed_at, s.arrived_at
    FROM arrivals a JOIN stage_trip_updates s
      ON s.trip_id = a.trip_id AND s.stop_id = a.stop_id AND s.stop_sequence = a.stop_sequence
     AND CAST(s.feed_at AS DATE) = a.dt AND s.feed_at < a.settled AND s.feed_at <= a.actual
    WHERE s.arrived_at IS NOT NULL AND coalesce(s.arrival_delay, 0) BETWEEN -60 AND 120
),
errors AS (
    SELECT route_id, epoch(actual) - epoch(feed_at) AS ahead_seconds, epoch(actual) - epoch(arrived_at) AS error
    FROM predictions
)
SELECT route_id, CASE WHEN ahead_seconds < 300 THEN '0-5' WHEN ahead_seconds < 600 THEN '5-10'
                      WHEN ahead_seconds < 900 THEN '10-15' ELSE '15+' END AS ahead,
       count(*) AS predictions, sum(error) / count(*) AS mean_error, sum(abs(error)) / count(*) AS mean_abs_error
FROM errors GROUP BY ALL"""
