"""Feature catalog, derived features, retrieval, snapshots and serving."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, check_against_sql
from txlab.functions.derived import efficiency_metrics, performance_metrics, request_features
from txlab.plans import features as fq
from txlab.plans.catalog import EXAMPLE_CATALOG
from txlab.plans.retrieval import historical_features, resolve


def test_derived_feature_values(spark):
    df = spark.createDataFrame([(0.5, 0.25, 9), (None, 0.25, 9)], "conv_rate FLOAT, acc_rate FLOAT, avg_daily_trips BIGINT")
    out = df.select(
        *[c.alias(n) for n, c in performance_metrics().items()], *[c.alias(n) for n, c in efficiency_metrics().items()]
    ).collect()
    assert out[0]["combined_rating"] == pytest.approx(0.4) and out[0]["performance_score"] == pytest.approx(0.921034, abs=1e-6)
    assert out[0]["quality_index"] == pytest.approx(0.425) and out[0]["efficiency_score"] == pytest.approx(0.978599, abs=1e-6)
    assert out[1]["combined_rating"] is None and out[1]["performance_score"] is None
    assert out[1]["quality_index"] == pytest.approx(0.075) and out[1]["efficiency_score"] == pytest.approx(0.172694, abs=1e-6)


def test_request_features_are_double_and_null_aware(spark):
    df = spark.createDataFrame([(0.5, 1, None)], "conv_rate FLOAT, val_to_add BIGINT, val_to_add_2 BIGINT")
    row = df.select(*[c.alias(n) for n, c in request_features().items()]).first()
    assert row["conv_rate_plus_val1"] == 1.5 and row["conv_rate_plus_val2"] is None


def test_bare_name_clash_is_an_error():
    refs = ["driver_hourly_stats:conv_rate", "driver_quality_stats:conv_rate"]
    with pytest.raises(ValueError):
        resolve(refs, EXAMPLE_CATALOG)
    assert [o[0] for o in resolve(refs, EXAMPLE_CATALOG, full_feature_names=True).outputs] == [
        "driver_hourly_stats__conv_rate",
        "driver_quality_stats__conv_rate",
    ]


def test_services_expand_in_order():
    assert EXAMPLE_CATALOG.service_refs("driver_activity_v1") == [
        "driver_hourly_stats:conv_rate",
        "transformed_conv_rate:conv_rate_plus_val1",
        "transformed_conv_rate:conv_rate_plus_val2",
    ]


def test_derived_inputs_are_fetched_but_not_returned(spark, sf001):
    spine = fq._spine(spark, sf001)
    out = historical_features(spine, ["transformed_conv_rate:conv_rate_plus_val1"], fq.driver_sources(spark, sf001))
    assert out.columns == spine.columns + ["conv_rate_plus_val1"]
    assert out.where(F.col("conv_rate_plus_val1").isNotNull()).count() > 0


SQL_CASES = {
    "as_of_hourly_stats": fq.AS_OF_HOURLY_STATS_SQL,
    "as_of_match_rate": fq.AS_OF_MATCH_RATE_SQL,
    "historical_training_frame": fq.HOURLY_WITH_REQUEST_FEATURES_SQL,
    "historical_full_feature_names": fq.FULL_FEATURE_NAMES_SQL,
    "history_quality_frame": fq.HISTORY_QUALITY_FRAME_SQL,
    "driver_activity_v1": fq.HOURLY_CONV_RATE_WITH_REQUEST_FEATURES_SQL,
    "driver_activity_v2": fq.HOURLY_WITH_REQUEST_FEATURES_SQL,
    "driver_activity_v3": fq.FRESH_WITH_REQUEST_FEATURES_SQL,
    "driver_activity_v4": fq.HOURLY_WITH_PERFORMANCE_SQL,
    "driver_activity_v5": fq.QUALITY_ACTIVITY_WITH_EFFICIENCY_SQL,
    "batch_scoring_features": fq.BATCH_SCORING_SQL,
    "materialize_snapshot": fq.SNAPSHOT_AT_SPAN_END_SQL,
    "materialize_incremental": fq.SNAPSHOT_AT_SPAN_END_SQL,
    "online_features_query": fq.ONLINE_ACC_RATE_WITH_REQUEST_FEATURES_SQL,
    "online_service_v1": fq.ONLINE_CONV_RATE_WITH_REQUEST_FEATURES_SQL,
    "online_efficiency": fq.ONLINE_EFFICIENCY_SQL,
    "online_features_with_ttl": fq.ONLINE_WITH_TTL_SQL,
    "online_features_after_push": fq.ONLINE_FRESH_WITH_REQUEST_FEATURES_SQL,
    "online_fresh_features_with_ttl": fq.ONLINE_FRESH_WITH_TTL_SQL,
    "log_served_features": fq.LOG_SERVED_FEATURES_SQL,
    "daily_materialize_replay": fq.DAILY_MATERIALIZE_REPLAY_SQL,
    "on_demand_user_function": fq.ON_DEMAND_USER_FUNCTION_SQL,
    "feature_history_profile": fq.FEATURE_HISTORY_PROFILE_SQL,
    "feature_time_range": fq.FEATURE_TIME_RANGE_SQL,
    "feature_freshness": fq.FEATURE_FRESHNESS_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_queries_match_sql(spark, tables, name):
    check_against_sql(getattr(fq, name)(spark, tables), tables, SQL_CASES[name])


def test_served_rows_are_logged_once(spark, sf001):
    log = fq.log_served_features(spark, sf001)
    served = fq.driver_activity_v2(spark, sf001).count()
    assert log.count() == served
    assert {r["log_date"].isoformat() for r in log.select("log_date").distinct().collect()} == {"2025-03-03"}


def test_daily_replay_ends_at_the_snapshot(spark, sf001):
    days = fq.daily_materialize_replay(spark, sf001).orderBy("day").collect()
    assert len(days) == 30
    snapshot = fq.materialize_snapshot(spark, sf001).count()
    assert days[-1]["drivers"] == snapshot
    assert all(a["drivers"] <= b["drivers"] for a, b in zip(days, days[1:]))


def test_on_demand_function_keeps_rows(spark, sf001):
    out = fq.on_demand_user_function(spark, sf001)
    assert out.count() == fq._spine(spark, sf001).count()
    row = out.where("conv_rate IS NOT NULL AND acc_rate > 0").first()
    assert math.isclose(row["conv_to_acc"], row["conv_rate"] / row["acc_rate"], rel_tol=1e-6)


def test_odd_tables_run(spark, odd):
    for name in ["as_of_hourly_stats", "driver_activity_v3", "online_features_with_ttl", "batch_scoring_features"]:
        df = getattr(fq, name)(spark, odd)
        assert df.count() >= 0
    spine = fq._spine(spark, odd)
    assert fq.as_of_hourly_stats(spark, odd).count() == spine.count()


def test_same_answer_as_plain_window(spark, sf001):
    """The bucketed plan equals a single window per driver (the textbook as-of join)."""
    from pyspark.sql import Window

    spine = fq._spine(spark, sf001)
    stats = fq.driver_sources(spark, sf001)["driver_stats"]
    union = spine.withColumn("side", F.lit(1)).unionByName(
        stats.withColumn("side", F.lit(0)).withColumn(
            "row", F.struct("event_timestamp", "created", "conv_rate", "acc_rate", "avg_daily_trips")
        ),
        allowMissingColumns=True,
    )
    w = Window.partitionBy("driver_id").orderBy("event_timestamp", "side", "row").rowsBetween(Window.unboundedPreceding, 0)
    won = union.withColumn("win", F.last("row", True).over(w)).where("side = 1")
    ok = F.col("win.event_timestamp") >= F.col("event_timestamp") - F.expr("INTERVAL 1 DAY")
    plain = won.select(
        *spine.columns, *[F.when(ok, F.col(f"win.{c}")).alias(c) for c in ["conv_rate", "acc_rate", "avg_daily_trips"]]
    )
    assert_same_rows(fq.as_of_hourly_stats(spark, sf001).toPandas(), plain.toPandas())
