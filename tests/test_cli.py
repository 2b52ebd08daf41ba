"""The command-line entry runs a query and stores its result."""

from __future__ import annotations

import os

from puntuale import jobs
from puntuale.__main__ import available_queries, main


def test_cli_writes_the_query_result(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    main(["daily_route_otp", root, f"{scratch}/out"])
    stored = spark.read.parquet(f"{scratch}/out")
    expected = jobs.daily_route_otp(spark, root)
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    assert "quality_models" not in available_queries() and "worst_routes" in available_queries()
