"""Work on large feeds stays small for each task: repeats are counted in shares, and each hour is one file."""

from __future__ import annotations

import glob
import json

from puntuale.operators import feed_health as H


def test_repeats_are_counted_in_shares_of_the_rows(spark):
    rows = [("a", 0.0, "2025-10-01"), ("a", -0.0, "2025-10-01"), ("b", None, "2025-10-01"), ("b", None, "2025-10-01"),
            ("b", 1.0, "2025-10-01"), (None, 1.0, None)]
    table = spark.createDataFrame(rows, "entity_id string, speed double, dt string")
    counted = H.repeated_polls(table, "made_up")
    assert {tuple(r) for r in counted.collect()} == {("made_up", "2025-10-01", 5, 3, 2), ("made_up", None, 1, 1, 0)}
    plan = H.repeated_polls(table, "made_up")._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate"), "no row is grouped before it is dealt"
