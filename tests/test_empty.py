"""Operators on empty inputs give empty or zero results, never errors."""

from __future__ import annotations

from datetime import timedelta

from txlab.operators.asof import point_in_time_join
from txlab.operators.latest import newest_per_key
from txlab.operators.metrics import evaluate, roc_auc
from txlab.operators.promotion import current_aliases, promotion_history
from txlab.plans import transactions as tx

LINES = "file STRING, line_no INT, value STRING"
HISTORY = "driver_id BIGINT, event_timestamp TIMESTAMP, created TIMESTAMP, conv_rate FLOAT"
RUNS = "run_id STRING, experiment STRING, finished_at TIMESTAMP, auc DOUBLE, accuracy DOUBLE, f1 DOUBLE, registered INT"


def test_cleaning_empty_lines(spark):
    lines = spark.createDataFrame([], LINES)
    assert tx.clean_transactions(lines).count() == 0
    assert tx.defect_counts(lines).count() == 0
    assert {r["stage"]: r["rows"] for r in tx.stage_counts(lines).collect()} == dict.fromkeys(tx.STAGES, 0)
    assert tx.classify(lines).count() == 0


def test_as_of_with_empty_sides(spark):
    spine = spark.createDataFrame([(1, None)], "driver_id BIGINT, event_timestamp TIMESTAMP")
    history = spark.createDataFrame([], HISTORY)
    out = point_in_time_join(spine, history, ["driver_id"], ["conv_rate"], ttl=timedelta(days=1)).collect()
    assert len(out) == 1 and out[0]["conv_rate"] is None
    empty_spine = spark.createDataFrame([], "driver_id BIGINT, event_timestamp TIMESTAMP")
    assert point_in_time_join(empty_spine, history, ["driver_id"], ["conv_rate"]).count() == 0


def test_newest_and_promotion_on_nothing(spark):
    assert newest_per_key(spark.createDataFrame([], HISTORY), ["driver_id"], ["event_timestamp"]).count() == 0
    runs = spark.createDataFrame([], RUNS)
    assert promotion_history(runs).count() == 0 and current_aliases(runs).count() == 0


def test_metrics_on_nothing(spark):
    df = spark.createDataFrame([], "label INT, score DOUBLE, prediction INT")
    assert roc_auc(df).first()["auc"] is None
    row = evaluate(df).first()
    assert row["rows"] == 0 and row["auc"] is None and row["accuracy"] is None
