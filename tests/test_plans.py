"""Plan shape: no Python in the hot path, filters and projections reach the scans."""

from __future__ import annotations

import re

import pytest

from txlab.plans import features as fq
from txlab.plans import lines, transactions as tx

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "query",
    [
        fq.as_of_hourly_stats,
        fq.driver_activity_v3,
        fq.driver_activity_v5,
        fq.batch_scoring_features,
        fq.online_features_with_ttl,
        lines.line_quality_report,
        lines.duplicate_lines_across_files,
        tx.clean_transactions_query,
        tx.defects_by_file,
    ],
)
def test_no_python_in_plans(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_user_function_is_arrow_batched(spark, sf001):
    plan = _plan(fq.on_demand_user_function(spark, sf001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def _scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_time_bounds_reach_the_scan(spark, sf001):
    scans = _scans(_plan(fq.batch_scoring_features(spark, sf001)))
    stats = [s for s in scans if "created:timestamp" in s]
    assert stats and all("LessThanOrEqual(event_timestamp" in s and "GreaterThanOrEqual(event_timestamp" in s for s in stats)


def test_only_needed_columns_are_read(spark, sf001):
    scans = _scans(_plan(fq.as_of_match_rate(spark, sf001)))
    schemas = [re.search(r"ReadSchema: (struct<[^>]*>)", s).group(1) for s in scans]
    # the spine is read for its key and time only; the history also for what breaks ties
    assert "struct<driver_id:bigint,event_timestamp:timestamp>" in schemas
    assert "struct<driver_id:bigint,event_timestamp:timestamp,created:timestamp,conv_rate:float,acc_rate:float,avg_daily_trips:bigint>" in schemas
    assert not any("label_driver_reported_satisfaction" in s for s in schemas)
