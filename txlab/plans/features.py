"""Driver feature jobs: point-in-time retrieval, snapshots and online serving.

Each public function of ``(spark, folder)`` runs one named job over the
driver tables in ``folder`` (``driver_stats``, ``driver_pushes``,
``driver_spine``, ``online_requests``) and returns its result as a
DataFrame.  Outputs that a job must persist go to a fresh folder under the
session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlab.operators.asof import point_in_time_join
from txlab.operators.latest import newest_per_key
from txlab.operators.on_demand import apply_on_demand
from txlab.plans.catalog import EXAMPLE_CATALOG, driver_hourly_stats
from txlab.plans.feature_log import log_features, read_log
from txlab.plans.online_table import HISTORY_COLUMNS, merge_online, read_online
from txlab.plans.retrieval import features_as_of, historical_features, online_features, snapshot
from txlab.sources.files import table
from txlab.sources.storage import fresh_dir
from txlab.sources.versions import read_latest, version_path, write_version

UTC = timezone.utc
# End of the data span; default "now" of the demo jobs.
SPAN_END = datetime(2025, 3, 3, tzinfo=UTC)
# Previous materialization of the incremental demo.
MID_SPAN = datetime(2025, 2, 16, tzinfo=UTC)
# Instant of the expiring online lookup.
TTL_LOOKUP_AT = datetime(2025, 3, 2, 12, tzinfo=UTC)
# Previous run of the materialization by arrival.
LAST_ARRIVAL = datetime(2025, 3, 2, 12, tzinfo=UTC)
# Days replayed by the daily materialization.
REPLAY_FIRST_DAY, REPLAY_LAST_DAY = date(2025, 2, 1), date(2025, 3, 2)

HOURLY = ["driver_hourly_stats:conv_rate", "driver_hourly_stats:acc_rate", "driver_hourly_stats:avg_daily_trips"]
CONV_PLUS = ["transformed_conv_rate:conv_rate_plus_val1", "transformed_conv_rate:conv_rate_plus_val2"]
FEATURES = ["conv_rate", "acc_rate", "avg_daily_trips"]


def driver_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """History sources of the example catalog.

    The fresh source is the batch history plus every pushed event.
    """
    stats = table(spark, folder, "driver_stats").select(*HISTORY_COLUMNS)
    pushes = table(spark, folder, "driver_pushes").select(*HISTORY_COLUMNS)
    return {"driver_stats": stats, "driver_stats_fresh": stats.unionByName(pushes)}


def _spine(spark, folder) -> DataFrame:
    return table(spark, folder, "driver_spine")


# ---------------------------------------------------------------------------
# Historical retrieval


def as_of_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Each spine row with the newest hourly statistics known at its time (one-day TTL)."""
    return historical_features(_spine(spark, folder), HOURLY, driver_sources(spark, folder))


def as_of_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """How many spine rows find statistics within the time-to-live, and the share that do not."""
    stats = table(spark, folder, "driver_stats")
    joined = point_in_time_join(
        _spine(spark, folder).select("driver_id", "event_timestamp"),
        stats,
        keys=["driver_id"],
        features={"conv_rate": "__conv_rate"},
        ttl=driver_hourly_stats.ttl,
        matched_flag="matched",
    )
    counts = joined.agg(
        F.count(F.lit(1)).alias("spine_rows"),
        F.count_if(F.col("matched")).alias("matched"),
    )
    return counts.select(
        "spine_rows",
        "matched",
        (F.col("spine_rows") - F.col("matched")).alias("unmatched"),
        F.coalesce(
            F.try_divide(F.col("spine_rows") - F.col("matched"), F.col("spine_rows").cast("double")),
            F.lit(0.0),
        ).alias("missing_ratio"),
    )


def historical_training_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Training frame: spine rows, hourly statistics as of each row, request-derived features."""
    return historical_features(_spine(spark, folder), HOURLY + CONV_PLUS, driver_sources(spark, folder))


def historical_full_feature_names(spark: SparkSession, folder: str) -> DataFrame:
    """``conv_rate`` from three views under view-qualified names."""
    refs = [
        "driver_hourly_stats:conv_rate",
        "driver_quality_stats:conv_rate",
        "driver_hourly_stats_fresh:conv_rate",
    ]
    return historical_features(_spine(spark, folder), refs, driver_sources(spark, folder), full_feature_names=True)


def history_quality_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Every history row as a spine: quality, activity and efficiency known at its own time."""
    sources = driver_sources(spark, folder)
    spine = sources["driver_stats"].select("driver_id", "event_timestamp")
    refs = EXAMPLE_CATALOG.service_refs("driver_activity_v5")
    return historical_features(spine, refs, sources)


def service_features(spark: SparkSession, folder: str, service: str) -> DataFrame:
    """Historical retrieval of a whole feature service over the spine."""
    refs = EXAMPLE_CATALOG.service_refs(service)
    return historical_features(_spine(spark, folder), refs, driver_sources(spark, folder))


def driver_activity_v1(spark: SparkSession, folder: str) -> DataFrame:
    """Service v1 (hourly conversion rate + request features); served rows are logged."""
    served = service_features(spark, folder, "driver_activity_v1")
    path = fresh_dir(spark, "feature-log")
    log_features(served, "driver_activity_v1", path, SPAN_END)
    return read_log(spark, path).select(*served.columns)


def driver_activity_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Service v2: all hourly statistics plus request-derived features."""
    return service_features(spark, folder, "driver_activity_v2")


def driver_activity_v3(spark: SparkSession, folder: str) -> DataFrame:
    """Service v3 over the fresh view (batch history plus every pushed event)."""
    return service_features(spark, folder, "driver_activity_v3")


def driver_activity_v4(spark: SparkSession, folder: str) -> DataFrame:
    """Service v4: hourly statistics plus performance metrics."""
    return service_features(spark, folder, "driver_activity_v4")


def driver_activity_v5(spark: SparkSession, folder: str) -> DataFrame:
    """Service v5: quality and activity views plus efficiency metrics."""
    return service_features(spark, folder, "driver_activity_v5")


def batch_scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every spine driver looked up at one common instant, the end of the span."""
    return features_as_of(_spine(spark, folder), HOURLY + CONV_PLUS, driver_sources(spark, folder), SPAN_END)


def log_served_features(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows served by service v1 into a fresh date-partitioned log and return the log."""
    served = service_features(spark, folder, "driver_activity_v1")
    path = fresh_dir(spark, "feature-log")
    log_features(served, "driver_activity_v1", path, SPAN_END)
    log_features(served, "driver_activity_v1", path, SPAN_END)
    return read_log(spark, path).select(*served.columns, "service_name", "served_at", "log_date")


# ---------------------------------------------------------------------------
# Snapshots (materialization)


def materialize(history: DataFrame, end: datetime, start: datetime | None = None) -> DataFrame:
    """Newest hourly-statistics row per driver with event time in ``[start, end]``."""
    return snapshot(history.select(*HISTORY_COLUMNS), driver_hourly_stats, end=end, start=start)


def merge_snapshot(previous: DataFrame | None, history: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Merge history rows with ``start <= event time <= end`` into the previous snapshot."""
    new = history.select(*HISTORY_COLUMNS).where(
        (F.col("event_timestamp") >= F.lit(start)) & (F.col("event_timestamp") <= F.lit(end))
    )
    rows = new if previous is None else previous.select(*HISTORY_COLUMNS).unionByName(new)
    return newest_per_key(rows, ["driver_id"], ["event_timestamp", "created"])


def materialize_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the online table as a new complete version and return it."""
    root = fresh_dir(spark, "online-table")
    write_version(materialize(table(spark, folder, "driver_stats"), SPAN_END), root)
    return read_latest(spark, root)


def materialize_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Bring a mid-span snapshot up to date by merging only the newer history rows."""
    stats = table(spark, folder, "driver_stats")
    root = fresh_dir(spark, "online-table")
    write_version(materialize(stats, MID_SPAN), root)
    write_version(merge_snapshot(read_latest(spark, root), stats, MID_SPAN, SPAN_END), root)
    return read_latest(spark, root)


def materialize_arrived(history: DataFrame, online: str, start: datetime | None, end: datetime) -> None:
    """Merge the history rows written from ``start`` to ``end``, exclusive, into the online table.

    Rows are chosen by when they were written, not by what time they are about, so one that
    reports late or corrects an earlier row isn't missed.
    """
    arrived = F.col("created") < F.lit(end)
    merge_online(history.where(arrived if start is None else arrived & (F.col("created") >= F.lit(start))), online)


def materialize_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Build the online table from what had arrived at noon, then merge what arrived by midnight."""
    stats, online = table(spark, folder, "driver_stats"), fresh_dir(spark, "online-table")
    materialize_arrived(stats, online, None, LAST_ARRIVAL)
    materialize_arrived(stats, online, LAST_ARRIVAL, SPAN_END)
    return read_online(spark, online)


def daily_materialize_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the online table day by day, one snapshot version per day.

    Each day reads the previous version, merges that day's history rows and
    writes the next version.  The per-day row says how many drivers the
    snapshot holds and how many rows the day changed.
    """
    stats = table(spark, folder, "driver_stats").select(*HISTORY_COLUMNS)
    root = fresh_dir(spark, "online-table")
    day_rows = []
    previous = None
    d = REPLAY_FIRST_DAY
    while d <= REPLAY_LAST_DAY:
        lo = datetime(d.year, d.month, d.day, tzinfo=UTC)
        hi = lo + timedelta(days=1)
        new = stats.where((F.col("event_timestamp") >= F.lit(lo)) & (F.col("event_timestamp") < F.lit(hi)))
        tagged = new.withColumn("__day", F.lit(1))
        if previous is not None:
            tagged = previous.withColumn("__day", F.lit(0)).unionByName(tagged)
        merged = newest_per_key(tagged, ["driver_id"], ["event_timestamp", "created", "__day"])
        version = write_version(merged, root)
        current = spark.read.parquet(version_path(root, version))
        counts = current.agg(F.count(F.lit(1)).alias("drivers"), F.count_if(F.col("__day") == 1).alias("changed"))
        day_rows.append(counts.select(F.lit(d).alias("day"), "drivers", "changed"))
        previous = current.drop("__day")
        d += timedelta(days=1)
    out = day_rows[0]
    for part in day_rows[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# Online serving


def _requests(spark, folder) -> DataFrame:
    return table(spark, folder, "online_requests")


def _online(spark, folder, refs, end=SPAN_END, at=None) -> DataFrame:
    sources = driver_sources(spark, folder)
    snaps = {name: materialize(df, end) for name, df in sources.items()}
    return online_features(_requests(spark, folder), refs, snaps, at=at)


def online_features_query(spark: SparkSession, folder: str) -> DataFrame:
    """Latest acceptance rate and conversion-rate features for each request row."""
    return _online(spark, folder, ["driver_hourly_stats:acc_rate"] + CONV_PLUS)


def online_service_v1(spark: SparkSession, folder: str) -> DataFrame:
    """Serve requests with service v1 and log the served rows."""
    served = _online(spark, folder, EXAMPLE_CATALOG.service_refs("driver_activity_v1"))
    path = fresh_dir(spark, "feature-log")
    log_features(served, "driver_activity_v1", path, SPAN_END)
    return read_log(spark, path).select(*served.columns)


def online_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Latest conversion rate, daily trips and efficiency score per request row."""
    refs = [
        "driver_quality_stats:conv_rate",
        "driver_activity_stats:avg_daily_trips",
        "realtime_driver_metrics:efficiency_score",
    ]
    return _online(spark, folder, refs)


def online_features_with_ttl(spark: SparkSession, folder: str) -> DataFrame:
    """Serve as of a given instant, hiding values older than the one-day time-to-live."""
    return _online(spark, folder, HOURLY, end=TTL_LOOKUP_AT, at=TTL_LOOKUP_AT)


def online_fresh_features_with_ttl(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the fresh view (history plus pushes) as of a given instant, hiding values
    older than the one-day time-to-live."""
    refs = [
        "driver_hourly_stats_fresh:conv_rate",
        "driver_hourly_stats_fresh:acc_rate",
        "driver_hourly_stats_fresh:avg_daily_trips",
    ]
    return _online(spark, folder, refs, end=TTL_LOOKUP_AT, at=TTL_LOOKUP_AT)


def online_features_after_push(spark: SparkSession, folder: str) -> DataFrame:
    """Service v3 over the fresh view once every push has reached the online table."""
    return _online(spark, folder, EXAMPLE_CATALOG.service_refs("driver_activity_v3"))


# ---------------------------------------------------------------------------
# User-supplied on-demand function


def conversion_to_acceptance(frame):
    """Example user function: ratio of conversion to acceptance rate and a trip band."""
    import numpy as np
    import pandas as pd

    conv = frame["conv_rate"].astype("float64")
    acc = frame["acc_rate"].astype("float64")
    ratio = np.where(acc > 0, conv / acc.where(acc > 0, 1.0), np.nan)
    trips = frame["avg_daily_trips"]
    band = pd.cut(trips, bins=[-np.inf, 10, 30, np.inf], labels=["low", "mid", "high"]).astype("object")
    band = band.where(trips.notna(), None)
    return pd.DataFrame({"conv_to_acc": pd.Series(ratio).where(conv.notna() & acc.notna(), None), "trip_band": band})


def on_demand_user_function(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly statistics as of each spine row, plus a user's pandas transformation of them."""
    frame = as_of_hourly_stats(spark, folder)
    return apply_on_demand(
        frame, conversion_to_acceptance, FEATURES, "conv_to_acc DOUBLE, trip_band STRING"
    )


# ---------------------------------------------------------------------------
# Profiles of the history


def feature_history_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, repeated rows, drivers, missing values, time range and late rows of the history."""
    stats = table(spark, folder, "driver_stats").select(*HISTORY_COLUMNS)
    late = F.unix_micros("created") - F.unix_micros("event_timestamp") > 86_400_000_000
    return stats.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*HISTORY_COLUMNS))).alias("duplicates"),
        F.count_distinct("driver_id").alias("drivers"),
        F.count_if(F.col("conv_rate").isNull()).alias("null_conv_rate"),
        F.count_if(F.col("acc_rate").isNull()).alias("null_acc_rate"),
        F.count_if(F.col("avg_daily_trips").isNull()).alias("null_avg_daily_trips"),
        F.min("event_timestamp").alias("earliest_event"),
        F.max("event_timestamp").alias("latest_event"),
        F.count_if(late).alias("late_rows"),
    )


def feature_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver at the end of the span: newest event time, its age in seconds and
    whether the online value would have expired under the one-day time-to-live."""
    snap = materialize(table(spark, folder, "driver_stats"), SPAN_END)
    age = F.unix_micros(F.lit(SPAN_END).cast("timestamp")) - F.unix_micros("event_timestamp")
    return snap.select(
        "driver_id",
        F.col("event_timestamp").alias("newest_event"),
        (age / 1_000_000).alias("age_seconds"),
        (age > int(driver_hourly_stats.ttl.total_seconds()) * 1_000_000).alias("expired"),
    )


def feature_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest event time of the history, its row count and newest write."""
    return table(spark, folder, "driver_stats").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("event_timestamp").alias("earliest_event"),
        F.max("event_timestamp").alias("latest_event"),
        F.max("created").alias("latest_created"),
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables as views under their own names) stating what
# the retrieval jobs return; the tests compare the jobs with it.


def _as_of_sql(history: str, features: list[str], extra: str = "", spine: str = "driver_spine") -> str:
    picked = ", ".join(f"h.{f}" for f in FEATURES)
    feats = ", ".join(features)
    return f"""
WITH spine AS (SELECT *, row_number() OVER () AS rid FROM {spine}),
cand AS (
  SELECT s.rid, {picked},
         row_number() OVER (PARTITION BY s.rid ORDER BY h.event_timestamp DESC, h.created DESC,
           h.conv_rate DESC NULLS LAST, h.acc_rate DESC NULLS LAST,
           h.avg_daily_trips DESC NULLS LAST) AS rn
  FROM spine s JOIN {history} h
    ON h.driver_id = s.driver_id
   AND h.event_timestamp BETWEEN s.event_timestamp - INTERVAL 1 DAY AND s.event_timestamp
),
won AS (SELECT s.*, c.conv_rate, c.acc_rate, c.avg_daily_trips, c.rid IS NOT NULL AS matched
        FROM spine s LEFT JOIN cand c ON c.rid = s.rid AND c.rn = 1)
SELECT {feats}{extra} FROM won"""


_SPINE_COLS = ["driver_id", "event_timestamp", "label_driver_reported_satisfaction", "val_to_add", "val_to_add_2"]
_PLUS = (
    ", CAST(conv_rate AS DOUBLE) + CAST(val_to_add AS DOUBLE) AS conv_rate_plus_val1"
    ", CAST(conv_rate AS DOUBLE) + CAST(val_to_add_2 AS DOUBLE) AS conv_rate_plus_val2"
)
_PERFORMANCE = (
    ", 0.6 * CAST(conv_rate AS DOUBLE) + 0.4 * CAST(acc_rate AS DOUBLE) AS combined_rating"
    ", (0.6 * CAST(conv_rate AS DOUBLE) + 0.4 * CAST(acc_rate AS DOUBLE))"
    " * ln(1 + CAST(avg_daily_trips AS DOUBLE)) AS performance_score"
)
_QUALITY = "(0.7 * coalesce(CAST(conv_rate AS DOUBLE), 0) + 0.3 * coalesce(CAST(acc_rate AS DOUBLE), 0))"
_EFFICIENCY = (
    f", {_QUALITY} AS quality_index"
    f", {_QUALITY} * ln(1 + coalesce(CAST(avg_daily_trips AS DOUBLE), 0)) AS efficiency_score"
)
_FRESH = "(SELECT * FROM driver_stats UNION ALL SELECT * FROM driver_pushes)"

AS_OF_HOURLY_STATS_SQL = _as_of_sql("driver_stats", _SPINE_COLS + FEATURES)
HOURLY_WITH_REQUEST_FEATURES_SQL = _as_of_sql("driver_stats", _SPINE_COLS + FEATURES, _PLUS)
HOURLY_CONV_RATE_WITH_REQUEST_FEATURES_SQL = _as_of_sql("driver_stats", _SPINE_COLS + ["conv_rate"], _PLUS)
FRESH_WITH_REQUEST_FEATURES_SQL = _as_of_sql(_FRESH, _SPINE_COLS + FEATURES, _PLUS)
HOURLY_WITH_PERFORMANCE_SQL = _as_of_sql("driver_stats", _SPINE_COLS + FEATURES, _PERFORMANCE)
QUALITY_ACTIVITY_WITH_EFFICIENCY_SQL = _as_of_sql("driver_stats", _SPINE_COLS + FEATURES, _EFFICIENCY)
HISTORY_QUALITY_FRAME_SQL = _as_of_sql(
    "driver_stats",
    ["driver_id", "event_timestamp"] + FEATURES,
    _EFFICIENCY,
    spine="(SELECT driver_id, event_timestamp FROM driver_stats)",
)
FULL_FEATURE_NAMES_SQL = f"""
WITH hourly AS ({_as_of_sql("driver_stats", _SPINE_COLS + ["conv_rate"], ", rid")}),
fresh AS ({_as_of_sql(_FRESH, ["rid", "conv_rate"])})
SELECT h.driver_id, h.event_timestamp, h.label_driver_reported_satisfaction, h.val_to_add, h.val_to_add_2,
       h.conv_rate AS driver_hourly_stats__conv_rate, h.conv_rate AS driver_quality_stats__conv_rate,
       f.conv_rate AS driver_hourly_stats_fresh__conv_rate
FROM hourly h JOIN fresh f USING (rid)"""
AS_OF_MATCH_RATE_SQL = f"""
WITH j AS ({_as_of_sql("driver_stats", ["matched"])})
SELECT count(*) AS spine_rows, count(*) FILTER (WHERE matched) AS matched,
       count(*) FILTER (WHERE NOT matched) AS unmatched,
       coalesce(count(*) FILTER (WHERE NOT matched) / nullif(count(*), 0), 0.0) AS missing_ratio
FROM j"""

_NEWEST = """
SELECT driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips FROM (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY event_timestamp DESC, created DESC,
    conv_rate DESC NULLS LAST, acc_rate DESC NULLS LAST, avg_daily_trips DESC NULLS LAST) AS rn
  FROM {src} WHERE driver_id IS NOT NULL AND event_timestamp <= TIMESTAMPTZ '{end}')
WHERE rn = 1"""
SNAPSHOT_AT_SPAN_END_SQL = _NEWEST.format(src="driver_stats", end="2025-03-03 00:00:00+00")


def _online_sql(select: str, src: str = "driver_stats", end: str = "2025-03-03 00:00:00+00", where: str = "") -> str:
    snap = _NEWEST.format(src=src, end=end)
    return f"""
WITH snap AS ({snap}),
served AS (SELECT r.driver_id, r.val_to_add, r.val_to_add_2,
                  s.event_timestamp, s.conv_rate, s.acc_rate, s.avg_daily_trips
           FROM online_requests r LEFT JOIN snap s ON s.driver_id = r.driver_id {where})
SELECT {select} FROM served"""


_REQ = "driver_id, val_to_add, val_to_add_2"
ONLINE_ACC_RATE_WITH_REQUEST_FEATURES_SQL = _online_sql(f"{_REQ}, acc_rate{_PLUS}")
ONLINE_CONV_RATE_WITH_REQUEST_FEATURES_SQL = _online_sql(f"{_REQ}, conv_rate{_PLUS}")
ONLINE_EFFICIENCY_SQL = _online_sql(
    f"{_REQ}, conv_rate, avg_daily_trips, {_QUALITY} * ln(1 + coalesce(CAST(avg_daily_trips AS DOUBLE), 0)) AS efficiency_score"
)
ONLINE_WITH_TTL_SQL = _online_sql(
    f"{_REQ}, conv_rate, acc_rate, avg_daily_trips",
    end="2025-03-02 12:00:00+00",
    where="AND s.event_timestamp >= TIMESTAMPTZ '2025-03-01 12:00:00+00'",
)
ONLINE_FRESH_WITH_TTL_SQL = _online_sql(
    f"{_REQ}, conv_rate, acc_rate, avg_daily_trips",
    src=_FRESH,
    end="2025-03-02 12:00:00+00",
    where="AND s.event_timestamp >= TIMESTAMPTZ '2025-03-01 12:00:00+00'",
)
ONLINE_FRESH_WITH_REQUEST_FEATURES_SQL = _online_sql(f"{_REQ}, conv_rate, acc_rate, avg_daily_trips{_PLUS}", src=_FRESH)
BATCH_SCORING_SQL = f"""
WITH snap AS ({_NEWEST.format(src="driver_stats", end="2025-03-03 00:00:00+00")}
              AND event_timestamp >= TIMESTAMPTZ '2025-03-02 00:00:00+00')
SELECT sp.driver_id, TIMESTAMPTZ '2025-03-03 00:00:00+00' AS event_timestamp, sp.label_driver_reported_satisfaction,
       sp.val_to_add, sp.val_to_add_2, s.conv_rate, s.acc_rate, s.avg_daily_trips,
       CAST(s.conv_rate AS DOUBLE) + CAST(sp.val_to_add AS DOUBLE) AS conv_rate_plus_val1,
       CAST(s.conv_rate AS DOUBLE) + CAST(sp.val_to_add_2 AS DOUBLE) AS conv_rate_plus_val2
FROM driver_spine sp LEFT JOIN snap s ON s.driver_id = sp.driver_id"""
FEATURE_TIME_RANGE_SQL = """
SELECT count(*) AS rows, min(event_timestamp) AS earliest_event, max(event_timestamp) AS latest_event,
       max(created) AS latest_created FROM driver_stats"""
FEATURE_HISTORY_PROFILE_SQL = """
SELECT count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM driver_stats)) AS duplicates,
       count(DISTINCT driver_id) AS drivers,
       count(*) FILTER (WHERE conv_rate IS NULL) AS null_conv_rate,
       count(*) FILTER (WHERE acc_rate IS NULL) AS null_acc_rate,
       count(*) FILTER (WHERE avg_daily_trips IS NULL) AS null_avg_daily_trips,
       min(event_timestamp) AS earliest_event, max(event_timestamp) AS latest_event,
       count(*) FILTER (WHERE created > event_timestamp + INTERVAL 1 DAY) AS late_rows
FROM driver_stats"""
LOG_SERVED_FEATURES_SQL = f"""
WITH served AS ({HOURLY_CONV_RATE_WITH_REQUEST_FEATURES_SQL})
SELECT *, 'driver_activity_v1' AS service_name, TIMESTAMPTZ '2025-03-03 00:00:00+00' AS served_at,
       DATE '2025-03-03' AS log_date
FROM served"""
DAILY_MATERIALIZE_REPLAY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-02-01', DATE '2025-03-03', INTERVAL 1 DAY) t(d)),
rows AS (SELECT driver_id, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day FROM driver_stats
         WHERE driver_id IS NOT NULL),
firsts AS (SELECT driver_id, min(day) AS first_day FROM rows GROUP BY driver_id)
SELECT days.day,
       (SELECT count(*) FROM firsts WHERE first_day <= days.day) AS drivers,
       (SELECT count(DISTINCT driver_id) FROM rows WHERE rows.day = days.day) AS changed
FROM days"""
ON_DEMAND_USER_FUNCTION_SQL = f"""
WITH f AS ({AS_OF_HOURLY_STATS_SQL})
SELECT *, CASE WHEN acc_rate > 0 THEN CAST(conv_rate AS DOUBLE) / CAST(acc_rate AS DOUBLE) END AS conv_to_acc,
       CASE WHEN avg_daily_trips IS NULL THEN NULL WHEN avg_daily_trips <= 10 THEN 'low'
            WHEN avg_daily_trips <= 30 THEN 'mid' ELSE 'high' END AS trip_band
FROM f"""
FEATURE_FRESHNESS_SQL = f"""
WITH snap AS ({SNAPSHOT_AT_SPAN_END_SQL})
SELECT driver_id, event_timestamp AS newest_event,
       (epoch_us(TIMESTAMPTZ '2025-03-03 00:00:00+00') - epoch_us(event_timestamp)) / 1000000 AS age_seconds,
       epoch_us(TIMESTAMPTZ '2025-03-03 00:00:00+00') - epoch_us(event_timestamp) > 86400000000 AS expired
FROM snap"""

MATERIALIZE_BY_ARRIVAL_SQL = """
SELECT driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips FROM (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY event_timestamp DESC, created DESC,
    conv_rate DESC NULLS LAST, acc_rate DESC NULLS LAST, avg_daily_trips DESC NULLS LAST) AS newest
  FROM driver_stats WHERE created < TIMESTAMPTZ '2025-03-03 00:00:00+00')
WHERE newest = 1"""
