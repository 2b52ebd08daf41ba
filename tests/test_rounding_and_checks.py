"""Property tests of the two rounding rules, and the quality gate."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from puntuale.functions import pct_half_even, pct_half_up
from puntuale.operators import quality as Q


def _half_up(part: int, whole: int, digits: int) -> float:
    scaled = part / whole * 100.0 * 10**digits
    return math.floor(scaled + 0.5) / 10**digits if scaled - math.floor(scaled) == 0.5 else round(scaled) / 10**digits


def _half_even(part: int, whole: int, digits: int) -> float:
    return round(part / whole * 100.0 * 10**digits) / 10**digits


pairs = st.integers(min_value=1, max_value=50_000).flatmap(
    lambda whole: st.tuples(st.integers(min_value=0, max_value=whole), st.just(whole)))


@settings(max_examples=30, deadline=None)
@given(st.lists(pairs, min_size=1, max_size=40))
def test_rounding_matches_python_on_the_double_value(spark, values):
    df = spark.createDataFrame(values, "part long, whole long")
    rows = df.select("part", "whole", pct_half_up("part", "whole", 2).alias("up"),
                     pct_half_even("part", "whole", 1).alias("even")).collect()
    for r in rows:
        assert r.up == _half_up(r.part, r.whole, 2)
        assert r.even == _half_even(r.part, r.whole, 1)


def test_gate_raises_only_on_error_rules(spark):
    # Made-up rows: one NULL id (an error rule) and one speed out of range (a warning).
    df = spark.createDataFrame([("a", 10.0), (None, 500.0)], "vehicle_id string, speed double")
    warn = (Q.Rule("m", "accepted_range", ("speed",), "warn", 0.0, 120.0),)
    Q.assert_no_errors(Q.evaluate_rules({"m": df}, warn))
    with pytest.raises(Q.QualityError):
        Q.assert_no_errors(Q.evaluate_rules({"m": df}, warn + (Q.Rule("m", "not_null", ("vehicle_id",)),)))
    rows = {r.check_name: (r.violations, r.status) for r in Q.evaluate_rules(
        {"m": df}, warn + (Q.Rule("m", "not_null", ("vehicle_id",)),)).collect()}
    assert rows == {"accepted_range": (1, "warn"), "not_null": (1, "error")}
