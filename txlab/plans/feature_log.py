"""Feature logging: served rows go to a date-partitioned table, one partition per run."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def log_features(served: DataFrame, service: str, path: str, served_at: datetime) -> None:
    """Log served rows with ``service_name``, ``served_at`` and ``log_date``.

    The table is partitioned by ``log_date`` (the UTC date of ``served_at``) and ``run``,
    the service and instant.  A run's partition is replaced as a whole, so logging again
    after a failure leaves every row once, whatever the failed attempt had written.
    """
    stamp = F.lit(served_at).cast("timestamp")
    day = F.lit(served_at.astimezone(timezone.utc).date() if served_at.tzinfo else served_at.date())
    run = F.format_string("%s-%d", F.lit(service), F.unix_micros(stamp))
    rows = served.withColumns({"service_name": F.lit(service), "served_at": stamp, "log_date": day, "run": run})
    by_run = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log_date", "run")
    by_run.parquet(path)


def read_log(spark, path: str) -> DataFrame:
    """The log with ``log_date`` as a DATE column."""
    return spark.read.parquet(path).drop("run").withColumn("log_date", F.col("log_date").cast("date"))
