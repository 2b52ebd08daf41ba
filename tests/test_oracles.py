"""Every job with equivalent DuckDB SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from tests.frames import assert_same_rows, duckdb_over
from tests.oracle_cases import CASES


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_equivalent_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, root).toPandas(), duckdb_over(root).execute(sql).df())
