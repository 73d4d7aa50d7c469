"""The stored model registry with several writers, and tables that they update together."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from txlab.plans.registry import read_registry, register_runs
from txlab.sources.versions import read_latest, update_latest

RUNS = (
    "run_id STRING, experiment STRING, finished_at TIMESTAMP, model_path STRING, auc DOUBLE, best_num_trees INT,"
    " best_max_depth INT, registered INT"
)


def test_retrainings_at_once_lose_no_version(spark, scratch):
    run = lambda i: (f"run{i}", "fraud", datetime(2025, 3, 1, i), f"models/{i}", 0.9 + i / 100, 10, 5, 1)
    register = lambda i: register_runs(spark.createDataFrame([run(i)], RUNS), f"{scratch}/registry")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(register, range(8)))
    rows = read_registry(spark, f"{scratch}/registry").orderBy("version").collect()
    assert [r["version"] for r in rows] == list(range(1, 9)) and {r["run_id"] for r in rows} == {f"run{i}" for i in range(8)}
    assert [r["run_id"] for r in rows if r["alias"] == "champion"] == ["run7"]
    register(3)  # registering again changes nothing
    assert read_registry(spark, f"{scratch}/registry").count() == 8


def test_a_claim_without_a_version_is_reported(spark, scratch):
    root = f"{scratch}/t"
    add = lambda rows: spark.range(3) if rows is None else rows.union(spark.range(1))
    assert [update_latest(spark, root, add) for _ in range(2)] == [1, 2]
    open(f"{root}/_claims/000003", "w").close()  # its writer died
    with pytest.raises(TimeoutError, match="_claims"):
        update_latest(spark, root, add, patience=0.3)
    os.remove(f"{root}/_claims/000003")
    assert update_latest(spark, root, add) == 3 and read_latest(spark, root).agg(F.count("*")).first()[0] == 5
