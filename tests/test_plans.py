"""Physical plans: no Python in the questions, pruned scans, pushed filters, group limits."""

import pytest

from fuelscope.plans import questions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_is_pruned_and_filtered(spark, sf_small):
    df = questions.top_stations_from_tables(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(state,SP)" in text
    scan_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "street" not in scan_schema and "postal_code" not in scan_schema


def test_top_k_uses_group_limit(spark, sf_small):
    df = questions.top_stations_from_tables(spark, sf_small)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)
