"""A stored training frame that follows its feature history.

Rows of the frame lie in buckets by the day of their time.  History arrives late and gets
corrected, so a refresh both adds the newest spine rows and looks at stored ones again,
but only on days that history rows which came since the last refresh can reach.  Each
stored row keeps the history row that it took its features from: the newest one known is
the newer of that and the newest that has arrived since.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from txlab.operators.asof import point_in_time_join
from txlab.plans.catalog import driver_hourly_stats
from txlab.plans.online_table import HISTORY_COLUMNS
from txlab.sources.buckets import read_buckets, read_index, replace_buckets
from txlab.sources.files import table
from txlab.sources.storage import fresh_dir

UTC = timezone.utc
FIRST_REFRESH, LAST_REFRESH = datetime(2025, 2, 2, tzinfo=UTC), datetime(2025, 3, 3, tzinfo=UTC)
FEATURES = driver_hourly_stats.features
TTL = driver_hourly_stats.ttl
NO_DAY = -(2**31)  # bucket of rows without a time
#: The history row behind a frame row's features; comparing two of them tells the newer.
SOURCE = [c for c in HISTORY_COLUMNS if c != "driver_id"]


def _day(time: Column) -> Column:
    """Days from 1970 to a time, in UTC."""
    return F.coalesce(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"), F.lit(NO_DAY))


def _frame_schema(spine: DataFrame, history: DataFrame) -> StructType:
    source = history.select(F.struct(*SOURCE).alias("_source")).schema["_source"].dataType
    return StructType([*spine.schema]).add("_source", source).add("revisions", IntegerType())


def _days(rows: DataFrame, days: Column) -> set[int]:
    """The distinct days in an array column; few, whatever the number of rows."""
    return {r["day"] for r in rows.select(F.explode(days).alias("day")).distinct().collect()}


def refresh_frame(spine: DataFrame, history: DataFrame, root: str, at: datetime) -> None:
    """Bring the frame at ``root`` up to what was known at ``at``.

    Spine rows with times from the last refresh to ``at``, exclusive, join the frame, at the
    first refresh also all earlier ones and those without a time.  Every row has the newest
    statistics of its driver from the day before its time, among history rows written before
    ``at``.  ``revisions`` counts the refreshes that changed a stored row's features.
    Refreshing again for the same or an earlier time changes nothing.
    """
    spark, index = spine.sparkSession, read_index(spine.sparkSession, root)
    micros = (at - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)
    if index.state is not None and index.state >= micros:
        return
    schema, time = _frame_schema(spine, history), F.col("event_timestamp")
    known = history.select(*HISTORY_COLUMNS).where(F.col("created") < F.lit(at))
    if index.state is None:
        joining, reached = spine.where(time.isNull() | (time < F.lit(at))), set()
    else:
        last = datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=index.state)
        joining = spine.where((time >= F.lit(last)) & (time < F.lit(at)))
        arrived = F.col("created") >= F.lit(last)
        reached = _days(known.where(arrived), F.sequence(_day(time), _day(time + F.lit(TTL))))
        known = known.where(arrived | (time >= F.lit(last - TTL)))
    touched = _days(joining, F.array(_day(time))) | (reached & index.folders.keys())

    stored = read_buckets(spark, root, schema, {d: index.folders[d] for d in touched if d in index.folders})
    rows = stored.unionByName(joining, allowMissingColumns=True)
    found = point_in_time_join(rows, known, ["driver_id"], {c: f"_new_{c}" for c in SOURCE}, TTL, matched_flag="_found")
    new = F.when(F.col("_found"), F.struct(*[F.col(f"_new_{c}").alias(c) for c in SOURCE]))
    newest = found.withColumn("_newest", F.greatest("_source", new))
    same = F.lit(True)
    for feature in FEATURES:
        same = same & F.col(f"_source.{feature}").eqNullSafe(F.col(f"_newest.{feature}"))
    revisions = F.when(F.col("revisions").isNull(), 0).otherwise(F.col("revisions") + (~same).cast("int"))
    frame = newest.select(*spine.columns, F.col("_newest").alias("_source"), revisions.alias("revisions"))
    replace_buckets(frame, _day(time), root, index, touched, micros)


def read_frame(spine: DataFrame, history: DataFrame, root: str) -> DataFrame:
    """The frame at ``root``: the columns of ``spine``, the features and ``revisions``."""
    spark = spine.sparkSession
    rows = read_buckets(spark, root, _frame_schema(spine, history), read_index(spark, root).folders)
    return rows.select(*spine.columns, *[F.col(f"_source.{f}").alias(f) for f in FEATURES], "revisions")


def refresh_training_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a training frame for a month, refreshed every midnight, and return it."""
    spine, history, root = table(spark, folder, "driver_spine"), table(spark, folder, "driver_stats"), fresh_dir(spark, "training-frame")
    at = FIRST_REFRESH
    while at <= LAST_REFRESH:
        refresh_frame(spine, history, root, at)
        at += timedelta(days=1)
    return read_frame(spine, history, root)


# Expected result (DuckDB): every refresh recomputed from the whole history known to it.
REFRESH_TRAINING_FRAME_SQL = """
WITH spine AS (SELECT row_number() OVER () AS id, * FROM driver_spine),
r AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-02-02 00:00:00+00', TIMESTAMPTZ '2025-03-03 00:00:00+00', INTERVAL 24 HOUR)) AS moment),
known AS (
  SELECT s.id, r.moment, h.conv_rate, h.acc_rate, h.avg_daily_trips,
         row_number() OVER (PARTITION BY s.id, r.moment ORDER BY h.event_timestamp DESC NULLS LAST, h.created DESC,
           h.conv_rate DESC NULLS LAST, h.acc_rate DESC NULLS LAST, h.avg_daily_trips DESC NULLS LAST) AS place
  FROM spine s JOIN r ON s.event_timestamp IS NULL OR s.event_timestamp < r.moment
  LEFT JOIN driver_stats h ON h.driver_id = s.driver_id AND h.created < r.moment
    AND h.event_timestamp BETWEEN s.event_timestamp - INTERVAL 24 HOUR AND s.event_timestamp),
steps AS (
  SELECT *, row_number() OVER w > 1 AND (conv_rate IS DISTINCT FROM lag(conv_rate) OVER w
    OR acc_rate IS DISTINCT FROM lag(acc_rate) OVER w OR avg_daily_trips IS DISTINCT FROM lag(avg_daily_trips) OVER w) AS revised
  FROM known WHERE place = 1 WINDOW w AS (PARTITION BY id ORDER BY moment)),
changes AS (SELECT id, count(*) FILTER (WHERE revised)::INT AS revisions FROM steps GROUP BY id)
SELECT s.driver_id, s.event_timestamp, s.label_driver_reported_satisfaction, s.val_to_add, s.val_to_add_2,
       k.conv_rate, k.acc_rate, k.avg_daily_trips, c.revisions
FROM steps k JOIN changes c USING (id) JOIN spine s USING (id) WHERE k.moment = TIMESTAMPTZ '2025-03-03 00:00:00+00'"""
