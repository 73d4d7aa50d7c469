"""Point-in-time join: fixed edge cases and agreement with a brute-force range join."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from functools import reduce

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from txlab.operators import asof
from txlab.operators.asof import point_in_time_join


def brute_force_as_of(spine, history, keys, features, ttl, ts="event_timestamp", created="created"):
    """The same result by a range join and max -- quadratic, for checking only."""
    s = spine.withColumn("__id", F.monotonically_increasing_id()).persist()
    row = F.struct(F.col(ts).alias("t"), F.col(created).alias("c"), *[F.col(f) for f in features]).alias("r")
    hist = history.select(*[F.col(k).alias(f"h_{k}") for k in keys], row)
    cond = [F.col(k) == F.col(f"h_{k}") for k in keys] + [F.col("r.t") <= F.col(ts)]
    if ttl is not None:
        cond.append(F.col("r.t") >= F.col(ts) - F.lit(ttl))
    best = s.join(hist, reduce(lambda a, b: a & b, cond), "left").groupBy("__id").agg(F.max("r").alias("r"))
    return s.join(best, "__id").select(*spine.columns, *[F.col(f"r.{f}").alias(f) for f in features])

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def h(hours: float) -> datetime:
    return T0 + timedelta(hours=hours)


HISTORY = [
    (1, h(10), h(10), 0.1),
    (1, h(10), h(11), 0.2),
    (1, h(38), h(38), 0.4),
    (1, h(40), h(40), None),
    (2, h(50), h(50), 0.5),
]
HISTORY_SCHEMA = "k BIGINT, event_timestamp TIMESTAMP, created TIMESTAMP, v DOUBLE"


@pytest.mark.parametrize(
    "key, at, expected",
    [
        (1, 9, None),  # only future rows
        (2, 49, None),
        (1, 10, 0.2),  # equal time matches, later created wins
        (1, 34, 0.2),  # exactly at the time-to-live
        (1, 35, None),  # expired
        (1, 41, None),  # newest row holds NULL; older values are not carried
        (3, 10, None),  # unknown key
    ],
)
def test_edge_cases(spark, key, at, expected):
    history = spark.createDataFrame(HISTORY, HISTORY_SCHEMA)
    spine = spark.createDataFrame([(key, h(at))], "k BIGINT, event_timestamp TIMESTAMP")
    out = point_in_time_join(spine, history, ["k"], ["v"], ttl=timedelta(hours=24)).collect()
    assert len(out) == 1 and out[0]["v"] == expected


def test_repeated_and_null_spine_rows_pass_through(spark):
    history = spark.createDataFrame(HISTORY, HISTORY_SCHEMA)
    spine = spark.createDataFrame(
        [(1, h(10), "a"), (1, h(10), "a"), (None, h(10), "b"), (1, None, "c")],
        "k BIGINT, event_timestamp TIMESTAMP, tag STRING",
    )
    out = point_in_time_join(spine, history, ["k"], ["v"], ttl=timedelta(hours=24))
    assert out.columns == ["k", "event_timestamp", "tag", "v"]
    rows = sorted((r["tag"], r["v"]) for r in out.collect())
    assert rows == [("a", 0.2), ("a", 0.2), ("b", None), ("c", None)]


def _random_tables(spark, seed: int, hot_share: float = 0.4):
    rnd = random.Random(seed)
    hist, spine = [], []
    for _ in range(600):
        k = 0 if rnd.random() < hot_share else rnd.randint(1, 12)
        t = h(rnd.randint(0, 24 * 6) + rnd.choice([0, 0.5]))
        created = t + timedelta(minutes=rnd.choice([0, 0, 5]))
        hist.append((k, t, created, rnd.choice([None, round(rnd.random(), 3)]), rnd.choice([None, rnd.randint(0, 5)])))
    for _ in range(300):
        k = rnd.choice([None, 0, 0, rnd.randint(1, 14)])
        t = rnd.choice([None, h(rnd.randint(-10, 24 * 7))])
        spine.append((k, t, rnd.randint(0, 3)))
    hist += hist[:20]  # repeated history rows
    spine += spine[:10]  # repeated spine rows
    h_df = spark.createDataFrame(hist, "k BIGINT, event_timestamp TIMESTAMP, created TIMESTAMP, a DOUBLE, b INT")
    s_df = spark.createDataFrame(spine, "k BIGINT, event_timestamp TIMESTAMP, x INT")
    return s_df, h_df


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("ttl_hours", [24, 5, None])
def test_matches_brute_force(spark, seed, ttl_hours):
    spine, history = _random_tables(spark, seed)
    ttl = timedelta(hours=ttl_hours) if ttl_hours else None
    fast = point_in_time_join(spine, history, ["k"], ["a", "b"], ttl=ttl)
    slow = brute_force_as_of(spine, history, ["k"], ["a", "b"], ttl=ttl)
    assert_same_rows(fast.toPandas(), slow.toPandas())


@pytest.mark.parametrize("bucket_hours", [1, 7, 24, 100])
def test_bucket_width_does_not_change_the_answer(spark, bucket_hours):
    spine, history = _random_tables(spark, 3)
    ttl = timedelta(hours=24)
    base = point_in_time_join(spine, history, ["k"], ["a", "b"], ttl=ttl).toPandas()
    other = point_in_time_join(spine, history, ["k"], ["a", "b"], ttl=ttl, bucket=timedelta(hours=bucket_hours))
    assert_same_rows(other.toPandas(), base)


def test_never_reads_the_future(spark):
    spine, history = _random_tables(spark, 4)
    out = point_in_time_join(
        spine, history.withColumn("seen_at", history["event_timestamp"]), ["k"], ["seen_at"], ttl=None
    )
    bad = out.where("seen_at > event_timestamp").count()
    assert bad == 0
    assert out.count() == spine.count()


def test_plan_has_no_python_and_no_global_window(spark):
    spine, history = _random_tables(spark, 5)
    plan = point_in_time_join(spine, history, ["k"], ["a"])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SinglePartition" not in plan


def test_several_sources_in_one_pass(spark):
    from txlab.operators.asof import AsOfSource, point_in_time_join_many

    spine, history = _random_tables(spark, 8)
    _, other = _random_tables(spark, 9, hot_share=0.1)
    sources = [
        AsOfSource(history, {"a": "a1", "b": "b1"}, timedelta(hours=24), matched_flag="m1"),
        AsOfSource(other, {"a": "a2"}, timedelta(hours=5)),
    ]
    both = point_in_time_join_many(spine, ["k"], sources)
    one = brute_force_as_of(spine, history, ["k"], ["a", "b"], timedelta(hours=24))
    two = brute_force_as_of(spine, other, ["k"], ["a"], timedelta(hours=5))
    expected = one.toPandas().rename(columns={"a": "a1", "b": "b1"})
    expected["a2"] = None
    got = both.select(*spine.columns, "a1", "b1").toPandas()
    assert_same_rows(got, expected.drop(columns=["a2"]))
    got2 = both.select(*spine.columns, F.col("a2").alias("a")).toPandas()
    assert_same_rows(got2, two.toPandas())
    assert both.where("NOT m1 AND (a1 IS NOT NULL OR b1 IS NOT NULL)").count() == 0


def test_composite_keys_match_brute_force(spark):
    spine, history = _random_tables(spark, 10)
    spine2 = spine.withColumn("k2", (F.col("x") % 2).cast("bigint"))
    history2 = history.withColumn("k2", (F.coalesce(F.col("b"), F.lit(0)) % 2).cast("bigint"))
    fast = point_in_time_join(spine2, history2, ["k", "k2"], ["a", "b"], ttl=timedelta(hours=30))
    slow = brute_force_as_of(spine2, history2, ["k", "k2"], ["a", "b"], timedelta(hours=30))
    assert_same_rows(fast.toPandas(), slow.toPandas())


def test_ties_go_to_one_row_whichever_features_are_asked_for(spark):
    t = datetime(2025, 3, 1, 12)
    history = spark.createDataFrame([(1, t, t, 0.9, 5), (1, t, t, 0.5, 50)], "k INT, event_timestamp TIMESTAMP, created TIMESTAMP, a DOUBLE, b INT")
    spine = spark.createDataFrame([(1, t)], "k INT, event_timestamp TIMESTAMP")
    assert point_in_time_join(spine, history, ["k"], ["a", "b"]).first()["b"] == 5
    assert point_in_time_join(spine, history, ["k"], ["b"]).first()["b"] == 5


def test_a_day_is_24_hours_where_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # 30 March 2025 has 23 hours there
    try:
        rows = spark.sql("SELECT 1 AS k, TIMESTAMP '2025-03-29 12:00:00+00:00' AS event_timestamp, 7 AS a")
        spine = spark.sql(
            "SELECT 1 AS k, id, timestamp_micros(unix_micros(TIMESTAMP '2025-03-29 12:00:00+00:00') + id * 60000000L)"
            " AS event_timestamp FROM VALUES (1410), (1440), (1441) AS t(id)"
        )
        found = point_in_time_join(spine, rows, ["k"], ["a"], created=None).collect()
        assert {r["id"]: r["a"] for r in found} == {1410: 7, 1440: 7, 1441: None}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("most_rows", [1, 10, 150])
def test_cutting_busy_buckets_does_not_change_the_answer(spark, most_rows):
    spine, history = _random_tables(spark, 11, hot_share=0.9)
    fast = point_in_time_join(spine, history, ["k"], ["a", "b"], most_rows=most_rows)
    slow = brute_force_as_of(spine, history, ["k"], ["a", "b"], timedelta(hours=24))
    assert_same_rows(fast.toPandas(), slow.toPandas())


def test_a_key_with_a_million_rows_in_six_hours_is_spread(spark):
    """Most rows fall into the first hour; pieces follow the rows, not the clock."""
    second = F.when(F.col("id") % 10 == 0, F.col("id") % 21600).otherwise(F.col("id") % 3600)
    at = F.timestamp_micros(F.lit(1_735_689_600_000_000) + second * 1_000_000 + F.col("id") % 1000).alias("event_timestamp")
    history = spark.range(1_000_000).select(F.lit(1).alias("k"), at, F.col("id").alias("v"))
    spine = spark.range(0, 1_000_000, 997).select(F.lit(1).alias("k"), at)
    times = history.select("k", F.col("event_timestamp").alias(asof._T), F.lit(0).alias(asof._B))
    width = 6 * 3_600_000_000
    pieces = asof._cut(times, asof._cuts(times, ["k"], width, 50_000), ["k"], width).groupBy(asof._PIECE).count()
    sizes = [r["count"] for r in pieces.collect()]
    assert sum(sizes) == 1_000_000 and max(sizes) < 100_000
    found = point_in_time_join(spine, history, ["k"], ["v"], created=None, most_rows=50_000).toPandas()
    past = history.toPandas().sort_values(["event_timestamp", "v"])
    expected = pd.merge_asof(spine.toPandas().sort_values("event_timestamp"), past.drop(columns="k"), on="event_timestamp")
    assert_same_rows(found, expected)
