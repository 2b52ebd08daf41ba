"""The newest-report choice against a plain-Python ordering, on random rows with NULLs and ties."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from puntuale.operators import punctuality as P

T0 = dt.datetime(2025, 10, 1, 23, 59, tzinfo=dt.UTC)
small = st.one_of(st.none(), st.integers(min_value=-2, max_value=2))
text = st.one_of(st.none(), st.sampled_from(["a", "b", "B", "é"]))
instant = st.one_of(st.none(), st.integers(min_value=0, max_value=3).map(lambda m: T0 + dt.timedelta(minutes=m)))
row = st.tuples(text, st.sampled_from(["T1", "T2"]), text, st.sampled_from([1, 2]), st.sampled_from(["S1"]),
                small, instant, small, instant, small, instant)

COLUMNS = ("entity_id", "trip_id", "route_id", "stop_sequence", "stop_id", "arrival_delay", "arrived_at",
           "departure_delay", "departed_at", "trip_delay", "feed_at")
SCHEMA = ("entity_id string, trip_id string, route_id string, stop_sequence bigint, stop_id string, "
          "arrival_delay bigint, arrived_at timestamp, departure_delay bigint, departed_at timestamp, "
          "trip_delay bigint, feed_at timestamp")


def _desc_nulls_last(value):
    if value is None:
        return (0, 0)
    if isinstance(value, str):
        return (1, tuple(value.encode("utf-8")))
    if isinstance(value, dt.datetime):
        return (1, value.timestamp())
    return (1, value)


def python_latest(rows):
    groups = {}
    for r in rows:
        d = dict(zip(COLUMNS, r))
        day = d["feed_at"].date() if d["feed_at"] else None
        groups.setdefault((d["trip_id"], d["stop_id"], d["stop_sequence"], day), []).append(d)
    winners = set()
    for key, members in groups.items():
        best = max(members, key=lambda d: tuple(_desc_nulls_last(d[c]) for c in P.REPORT_ORDER))
        winners.add(tuple(best[c] for c in COLUMNS) + (key[3],))
    return winners


@settings(max_examples=25, deadline=None)
@given(st.lists(row, min_size=1, max_size=30))
def test_newest_report_matches_python(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {_epochs(tuple(r[c] for c in COLUMNS) + (r.dt,)) for r in P.latest_stop_reports(df).collect()}
    assert got == {_epochs(t) for t in python_latest(rows)}


def _epochs(values: tuple) -> tuple:
    """Instants as epoch seconds, so naive local and aware values compare alike."""
    return tuple(v.timestamp() if isinstance(v, dt.datetime) else v for v in values)
