"""What the feature log tells about serving: its volume, and whether it agrees with the history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlab.operators.asof import point_in_time_join
from txlab.operators.metrics import with_below
from txlab.plans.features import FEATURES, MID_SPAN, driver_sources
from txlab.sources.files import table


def feature_log_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct drivers served per service and log date."""
    log = table(spark, folder, "feature_log")
    return log.groupBy("service_name", "log_date").agg(
        F.count("*").alias("rows"), F.count_distinct("driver_id").alias("drivers")
    )


def served_feature_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per service and day, how the served ``conv_rate`` differs from the history as of serving.

    ``driver_activity_v3`` serves the fresh view, whose history includes pushed events.
    """
    log = table(spark, folder, "feature_log").select("service_name", "log_date", "served_at", "driver_id", "conv_rate")
    sources = driver_sources(spark, folder)
    fresh = F.col("service_name") == "driver_activity_v3"
    parts = [
        point_in_time_join(log.where(which), sources[name], ["driver_id"], {"conv_rate": "expected"}, spine_ts="served_at")
        for which, name in ((fresh, "driver_stats_fresh"), (~fresh, "driver_stats"))
    ]
    served, expected = F.col("conv_rate"), F.col("expected")
    return parts[0].unionByName(parts[1]).groupBy("service_name", "log_date").agg(
        F.count("*").alias("rows"),
        F.count_if(~served.eqNullSafe(expected)).alias("differing_rows"),
        F.count_if(served.isNull() & expected.isNotNull()).alias("missing_rows"),
        F.avg(F.abs(served.cast("double") - expected.cast("double"))).alias("mean_difference"),
    )


def distribution_distance(served: DataFrame, history: DataFrame, by: str, features: Sequence[str]) -> DataFrame:
    """Kolmogorov-Smirnov distance of served values from the history, per ``by`` and feature.

    That is the greatest difference between the shares of either side's values up to any
    point.  It is exact: between two served values only the history's share moves, so it
    is taken at each served value and just below.  Returns ``by``, feature, served_values
    and distance, NULL where either side has no values; NULL and NaN count as none.
    """

    def counted(df: DataFrame, ids: list[str]) -> DataFrame:
        values = df.select(*ids, *[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in features])
        return values.unpivot(ids, list(features), "feature", "value").where("value is not null").groupBy(*ids, "feature", "value").agg(F.count("*").alias("n"))

    mine, past = counted(served, [by]), counted(history, [])
    points = past.union(mine.select("feature", "value", F.lit(0).cast("long"))).groupBy("feature", "value").agg(F.sum("n").alias("past"))
    met = with_below(mine, "value", ["n"], [by, "feature"]).join(with_below(points, "value", ["past"], ["feature"]), ["feature", "value"])
    met = met.join(past.groupBy("feature").agg(F.sum("n").alias("all_past")), "feature")
    met = met.join(mine.groupBy(by, "feature").agg(F.sum("n").alias("all")), [by, "feature"])
    gap = lambda n, past: F.abs(n / F.col("all") - past / F.col("all_past"))
    below = gap(F.col("n_below"), F.col("past_below"))
    at = gap(F.col("n_below") + F.col("n"), F.col("past_below") + F.col("past"))
    distances = met.groupBy(by, "feature").agg(F.max(F.greatest(below, at)).alias("distance"))
    every = served.select(by).distinct().select(by, F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    sizes = mine.groupBy(by, "feature").agg(F.sum("n").alias("served_values"))
    return every.join(sizes, [by, "feature"], "left").join(distances, [by, "feature"], "left").select(
        by, "feature", F.coalesce("served_values", F.lit(0)).alias("served_values"), "distance"
    )


def served_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each day's served values lie from the history of the first half of the span."""
    log = table(spark, folder, "feature_log").where(F.col("log_date") >= F.lit(MID_SPAN.date()))
    history = table(spark, folder, "driver_stats").where(F.col("event_timestamp") < F.lit(MID_SPAN))
    return distribution_distance(log, history, "log_date", FEATURES)


# Expected results (DuckDB) of the jobs above.
FEATURE_LOG_BY_DAY_SQL = """
SELECT service_name, log_date, count(*) AS rows, count(DISTINCT driver_id) AS drivers
FROM feature_log GROUP BY ALL"""
SERVED_FEATURE_CONSISTENCY_SQL = """
WITH l AS (SELECT *, row_number() OVER () AS id FROM feature_log),
h AS (SELECT 0 AS pushed, * FROM driver_stats UNION ALL SELECT 1, * FROM driver_pushes),
m AS (SELECT l.id, h.conv_rate AS expected, row_number() OVER (PARTITION BY l.id ORDER BY h.event_timestamp DESC,
        h.created DESC, h.conv_rate DESC NULLS LAST, h.acc_rate DESC NULLS LAST, h.avg_daily_trips DESC NULLS LAST) AS rn
      FROM l JOIN h ON l.driver_id = h.driver_id AND (h.pushed = 0 OR l.service_name = 'driver_activity_v3')
       AND h.event_timestamp BETWEEN l.served_at - INTERVAL 24 HOUR AND l.served_at)
SELECT service_name, log_date, count(*) AS rows,
       count(*) FILTER (WHERE conv_rate IS DISTINCT FROM expected) AS differing_rows,
       count(*) FILTER (WHERE conv_rate IS NULL AND expected IS NOT NULL) AS missing_rows,
       avg(abs(CAST(conv_rate AS DOUBLE) - CAST(expected AS DOUBLE))) AS mean_difference
FROM l LEFT JOIN (SELECT * FROM m WHERE rn = 1) USING (id) GROUP BY ALL"""
