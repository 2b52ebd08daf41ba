"""Scalar column expressions.

All time handling is independent of ``spark.sql.session.timeZone``: days and
hours are derived from epoch seconds, and local wall-clock times go through
``TIMESTAMP_NTZ`` values, which carry no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# The transit network's local time zone.
SERVICE_TIME_ZONE = "Europe/Rome"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(c: ColumnLike) -> Column:
    """Whole epoch seconds to an instant; NULL stays NULL and 0 is 1970-01-01 UTC."""
    return F.timestamp_seconds(_col(c))


def utc_day_of_epoch(c: ColumnLike) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(86400)).cast("int"))


def utc_day(ts: ColumnLike) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return utc_day_of_epoch(F.unix_seconds(_col(ts)))


def utc_wall_clock(epoch_seconds: ColumnLike) -> Column:
    """UTC wall-clock time of epoch seconds, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", _col(epoch_seconds), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def local_wall_clock(epoch_seconds: ColumnLike, time_zone: str = SERVICE_TIME_ZONE) -> Column:
    """Local wall-clock time of epoch seconds in ``time_zone``, as ``TIMESTAMP_NTZ``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_wall_clock(epoch_seconds))


def prefer_alias(mapped: ColumnLike, original: ColumnLike) -> Column:
    """The mapped value when there is one, else the original."""
    return F.coalesce(_col(mapped), _col(original))


def to_coordinate(c: ColumnLike) -> Column:
    """Strict cast to double: NULL stays NULL, 0.0 stays 0.0, bad text raises under ANSI mode."""
    return _col(c).cast("double")


def _ratio_pct(part: ColumnLike, whole: ColumnLike) -> Column:
    return _col(part).cast("double") / _col(whole).cast("double") * F.lit(100.0)


def pct_half_up(part: ColumnLike, whole: ColumnLike, digits: int = 2) -> Column:
    """``part / whole * 100`` rounded to ``digits`` places, halves away from zero.

    The scaled form (multiply, round to an integer, divide) rounds the double
    value itself, so 23 of 4,000 gives 0.57 rather than the 0.58 that rounding
    the decimal text of 0.575 would give.
    """
    scale = float(10**digits)
    return F.round(_ratio_pct(part, whole) * F.lit(scale), 0) / F.lit(scale)


def pct_half_even(part: ColumnLike, whole: ColumnLike, digits: int = 1) -> Column:
    """``part / whole * 100`` rounded to ``digits`` places, halves to even (1 of 32 gives 3.12)."""
    scale = float(10**digits)
    return F.rint(_ratio_pct(part, whole) * F.lit(scale)) / F.lit(scale)


# Separator between a route's short and long name in display labels: an em dash (U+2014) with spaces.
LABEL_SEPARATOR = " — "


def route_label(route_id: ColumnLike, short_name: ColumnLike, long_name: ColumnLike) -> Column:
    """Display label: ``short — long`` when the long name is non-empty, the long name alone
    when the short name is NULL, otherwise the route id. Names are used verbatim."""
    short, long_ = _col(short_name), _col(long_name)
    named = F.when(short.isNull(), long_).otherwise(F.concat(short, F.lit(LABEL_SEPARATOR), long_))
    return F.when(long_.isNotNull() & (long_ != F.lit("")), named).otherwise(_col(route_id))


def otp_caption(pct: ColumnLike, observations: ColumnLike) -> Column:
    """Caption such as ``61.5% (1,234 obs)``."""
    return F.format_string("%.1f%% (%s obs)", _col(pct), F.format_number(_col(observations), 0))


def month_key(day: ColumnLike) -> Column:
    """``YYYY-MM`` of a date."""
    return F.substring(_col(day).cast("string"), 1, 7)
