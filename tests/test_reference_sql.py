"""Queries against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import duck, rows_of_duck, rows_of_spark
from fluxguard.plans import queries as Q
from fluxguard.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", ["hourly_rollup", "check_param_changes", "upsert_model_params", "ewma_baseline",
                                  "latest_readings", "daily_device_summary", "rotate_secrets",
                                  "register_devices", "series_gaps"])
def test_odd_tables_match_reference_sql(spark, odd, name):
    got = rows_of_spark(getattr(Q, name)(spark, odd))
    want = rows_of_duck(duck(odd), SQL[name])
    assert got == want
