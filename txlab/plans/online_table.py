"""The stored online table: the newest feature row of every driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txlab.sources.keyed import merge_newest, read_keyed

HISTORY_COLUMNS = ["driver_id", "event_timestamp", "created", "conv_rate", "acc_rate", "avg_daily_trips"]
HISTORY_SCHEMA = (
    "driver_id BIGINT, event_timestamp TIMESTAMP, created TIMESTAMP, conv_rate FLOAT, acc_rate FLOAT,"
    " avg_daily_trips BIGINT"
)


def merge_online(rows: DataFrame, online: str) -> None:
    """Bring the online table at ``online`` up to date with history rows, however late and in whatever order they come."""
    merge_newest(rows.select(*HISTORY_COLUMNS), online, ["driver_id"], ["event_timestamp", "created"])


def read_online(spark: SparkSession, online: str) -> DataFrame:
    """The newest row of every driver merged so far."""
    return read_keyed(spark, online, HISTORY_SCHEMA)
