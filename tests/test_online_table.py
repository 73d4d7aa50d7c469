"""The bucketed online table and the feature log under failures, replays and late rows."""

from __future__ import annotations

import glob
import os
import random
from datetime import datetime, timedelta, timezone

from tests.conftest import check_against_sql
from txlab.plans import features
from txlab.plans.feature_log import log_features, read_log
from txlab.plans.online_table import HISTORY_SCHEMA, merge_online, read_online
from txlab.sources.keyed import merge_newest, read_keyed

START = datetime(2025, 2, 1, tzinfo=timezone.utc)


def _folders(root):
    return {os.path.relpath(p, root) for p in glob.glob(f"{root}/data/*/bucket=*")}


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, scratch):
    schema, root = "id BIGINT, at INT, v STRING", f"{scratch}/t"
    assert read_keyed(spark, root, schema).count() == 0
    rows = [(i, 1, "old") for i in range(200)] + [(None, 9, "no key")]
    assert merge_newest(spark.createDataFrame(rows, schema), root, ["id"], ["at"], buckets=8) == list(range(8))
    before = _folders(root)
    push = spark.createDataFrame([(3, 2, "new"), (3, 0, "late"), (3, 2, None)], schema)
    touched = merge_newest(push, root, ["id"], ["at"])
    assert len(touched) == 1 and len(_folders(root) - before) == 1
    expected = [(i, 2, "new") if i == 3 else (i, 1, "old") for i in range(200)]
    assert sorted(map(tuple, read_keyed(spark, root, schema).collect())) == expected
    assert merge_newest(push, root, ["id"], ["at"]) == touched  # a replay
    assert sorted(map(tuple, read_keyed(spark, root, schema).collect())) == expected
    assert merge_newest(push.where("false"), root, ["id"], ["at"]) == []


def test_an_unfinished_merge_is_never_read(spark, scratch):
    schema, root = "id BIGINT, at INT", f"{scratch}/t"
    merge_newest(spark.createDataFrame([(1, 1)], schema), root, ["id"], ["at"])
    # What a job leaves that dies after writing its buckets: data that no index names.
    spark.createDataFrame([(1, 5, 0)], "id BIGINT, at INT, bucket INT").write.partitionBy("bucket").parquet(f"{root}/data/dead")
    assert [tuple(r) for r in read_keyed(spark, root, schema).collect()] == [(1, 1)]


def test_any_order_of_merges_gives_the_newest_rows(spark, scratch):
    hours = lambda n: START + timedelta(hours=n)
    pick = random.Random(4)
    rows = [(pick.randrange(20), hours(pick.randrange(9)), hours(pick.randrange(20)), pick.choice([None, 0.5]), 0.25, i) for i in range(300)]
    newest = {}
    for r in rows:
        rank = (r[1], r[2], r[3] is not None, r[3] or 0, r[5])
        newest[r[0]] = max(newest.get(r[0], (rank, r)), (rank, r))
    pick.shuffle(rows)
    for i in range(0, 300, 100):
        merge_online(spark.createDataFrame(rows[i : i + 100], HISTORY_SCHEMA), f"{scratch}/online")
    found = {r["driver_id"]: r["avg_daily_trips"] for r in read_online(spark, f"{scratch}/online").collect()}
    assert found == {k: r[5] for k, (_, r) in newest.items()}


def test_rows_that_arrive_late_reach_the_online_table(spark, tables):
    check_against_sql(features.materialize_by_arrival(spark, tables), tables, features.MATERIALIZE_BY_ARRIVAL_SQL)


def test_a_retry_completes_a_half_logged_run(spark, scratch):
    served, log = spark.range(100).withColumnRenamed("id", "driver_id"), f"{scratch}/log"
    log_features(served, "other", log, START)
    log_features(served.where("driver_id < 40"), "mine", log, START)  # as if it had died halfway
    log_features(served, "mine", log, START)
    log_features(served, "mine", log, START + timedelta(seconds=1))
    rows = read_log(spark, log)
    assert rows.columns == ["driver_id", "service_name", "served_at", "log_date"]
    counts = {(r["service_name"], r["served_at"].second): r["count"] for r in rows.distinct().groupBy("service_name", "served_at").count().collect()}
    assert counts == {("other", 0): 100, ("mine", 0): 100, ("mine", 1): 100} and rows.count() == 300
