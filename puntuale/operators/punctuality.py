"""Newest report per stop visit, arrival observations, timetable matching and daily OTP."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puntuale.functions import pct_half_up, utc_day
from puntuale.operators.staging import STAGE_TRIP_UPDATES_CTE, stage_stop_times, stage_trip_updates

# A stop visit on one UTC day; route_id is deliberately not part of it.
STOP_VISIT_KEY = ("trip_id", "stop_id", "stop_sequence", "dt")
# The newest report wins; the remaining columns break ties so the choice is deterministic.
REPORT_ORDER = ("feed_at", "entity_id", "route_id", "arrival_delay", "arrived_at",
                "departure_delay", "departed_at", "trip_delay")
TIMETABLE_KEY = ("trip_id", "stop_id", "stop_sequence")
# Punctuality window in minutes, both ends included.
EARLIEST_ON_TIME, LATEST_ON_TIME = -1, 5


def latest_per_key(df: DataFrame, keys: Sequence[str], order_desc: Sequence[str]) -> DataFrame:
    """Keep the whole row that sorts first per key, ordering each column descending, NULLs last.

    ``row_number() = 1`` is planned with a partial ``WindowGroupLimit`` before
    the shuffle, so each map task forwards only its own winner per key and a
    key with very many reports does not load one reducer.
    """
    order = [F.col(c).desc_nulls_last() for c in order_desc]
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def with_feed_day(staged: DataFrame) -> DataFrame:
    """Add ``dt``, the UTC calendar day of ``feed_at``."""
    return staged.withColumn("dt", utc_day("feed_at"))


def latest_stop_reports(staged: DataFrame) -> DataFrame:
    """The newest staged report per stop visit and UTC day, NULL delays still included."""
    return latest_per_key(with_feed_day(staged), STOP_VISIT_KEY, REPORT_ORDER)


def stop_observations(staged: DataFrame) -> DataFrame:
    """Arrival observations: newest report per stop visit and day, then drop NULL delays.

    The order matters: when the newest report has no delay the stop is absent
    for that day, even if an older report had one.
    """
    return latest_stop_reports(staged).where(F.col("arrival_delay").isNotNull())


def flag_on_time(observations: DataFrame, earliest: int = EARLIEST_ON_TIME, latest: int = LATEST_ON_TIME) -> DataFrame:
    """Add ``is_on_time``: the raw delay lies in ``[earliest, latest]``."""
    return observations.withColumn("is_on_time", F.col("arrival_delay").between(earliest, latest))


def match_schedule(flagged: DataFrame, staged_stop_times: DataFrame) -> DataFrame:
    """Inner join with the timetable on trip, stop and sequence; a key listed k times gives k rows."""
    timetable = staged_stop_times.select(*TIMETABLE_KEY)
    return flagged.join(timetable, list(TIMETABLE_KEY), "inner").select(
        "dt", "route_id", "trip_id", "stop_id", "stop_sequence", "arrival_delay", "is_on_time")


def timetable_copies(staged_stop_times: DataFrame) -> DataFrame:
    """Distinct timetable keys with the number of rows carrying each.

    Joining observations to this instead of the raw timetable gives the same
    counts as :func:`match_schedule` (each observation weighs ``copies``) while
    the build side shrinks to one row per key and no rows are multiplied.
    """
    return (staged_stop_times.where(F.col("trip_id").isNotNull() & F.col("stop_id").isNotNull()
                                    & F.col("stop_sequence").isNotNull())
            .groupBy(*TIMETABLE_KEY).agg(F.count(F.lit(1)).alias("copies")))


def weighted_matches(flagged: DataFrame, staged_stop_times: DataFrame) -> DataFrame:
    """Matched observations with a ``copies`` weight, one row per observation."""
    return flagged.join(timetable_copies(staged_stop_times), list(TIMETABLE_KEY), "inner")


def otp_by(weighted: DataFrame, keys: Sequence[str], digits: int = 2) -> DataFrame:
    """Observations, on-time count and OTP (halves away from zero) per ``keys``, from weighted matches."""
    return (weighted.groupBy(*keys)
            .agg(F.sum("copies").alias("total_observations"),
                 F.sum(F.when(F.col("is_on_time"), F.col("copies")).otherwise(F.lit(0))).alias("on_time_count"))
            .withColumn("otp_pct", pct_half_up("on_time_count", "total_observations", digits)))


def daily_route_otp(matched: DataFrame) -> DataFrame:
    """Per UTC day and route: observations, on-time count and OTP to 2 places, from match rows."""
    return (matched.groupBy("dt", "route_id")
            .agg(F.count(F.lit(1)).alias("total_observations"),
                 F.count_if(F.col("is_on_time")).alias("on_time_count"))
            .withColumn("otp_pct", pct_half_up("on_time_count", "total_observations")))


def otp_mart(trip_updates: DataFrame, aliases: DataFrame, stop_times: DataFrame) -> DataFrame:
    """The daily route OTP mart from the flat trip updates, alias seed and timetable."""
    flagged = flag_on_time(stop_observations(stage_trip_updates(trip_updates, aliases)))
    return otp_by(weighted_matches(flagged, stage_stop_times(stop_times)), ["dt", "route_id"]).select(
        "dt", "route_id", F.col("total_observations").cast("bigint"),
        F.col("on_time_count").cast("bigint"), "otp_pct")


# Equivalent DuckDB SQL over the input tables, which the tests compare with the Spark jobs.
_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in REPORT_ORDER)
LATEST_STOP_REPORTS_CTE = STAGE_TRIP_UPDATES_CTE + f""",
latest_stop_reports AS (
    SELECT * EXCLUDE (_rank) FROM (
        SELECT s.*, CAST(s.feed_at AS DATE) AS dt,
               row_number() OVER (PARTITION BY s.trip_id, s.stop_id, s.stop_sequence, CAST(s.feed_at AS DATE)
                                  ORDER BY {_ORDER_SQL}) AS _rank
        FROM stage_trip_updates s)
    WHERE _rank = 1
),
stop_observations AS (SELECT * FROM latest_stop_reports WHERE arrival_delay IS NOT NULL),
flag_on_time AS (
    SELECT *, arrival_delay BETWEEN {EARLIEST_ON_TIME} AND {LATEST_ON_TIME} AS is_on_time FROM stop_observations
),
match_schedule AS (
    SELECT f.dt, f.route_id, f.trip_id, f.stop_id, f.stop_sequence, f.arrival_delay, f.is_on_time
    FROM flag_on_time f JOIN stop_times st
      ON f.trip_id = st.trip_id AND f.stop_id = st.stop_id AND f.stop_sequence = st.stop_sequence
),
daily_route_otp AS (
    SELECT dt, route_id, CAST(count(*) AS BIGINT) AS total_observations,
           CAST(count(*) FILTER (WHERE is_on_time) AS BIGINT) AS on_time_count,
           round(CAST(count(*) FILTER (WHERE is_on_time) AS DOUBLE) / count(*) * 100 * 100) / 100 AS otp_pct
    FROM match_schedule GROUP BY dt, route_id
)"""

LATEST_STOP_REPORTS_SQL = f"WITH {LATEST_STOP_REPORTS_CTE} SELECT * FROM latest_stop_reports"
STOP_OBSERVATIONS_SQL = f"WITH {LATEST_STOP_REPORTS_CTE} SELECT * FROM stop_observations"
FLAG_ON_TIME_SQL = (f"WITH {LATEST_STOP_REPORTS_CTE} SELECT trip_id, stop_id, stop_sequence, dt, route_id, "
                    "arrival_delay, is_on_time FROM flag_on_time")
MATCH_SCHEDULE_SQL = f"WITH {LATEST_STOP_REPORTS_CTE} SELECT * FROM match_schedule"
DAILY_ROUTE_OTP_SQL = f"WITH {LATEST_STOP_REPORTS_CTE} SELECT * FROM daily_route_otp"
