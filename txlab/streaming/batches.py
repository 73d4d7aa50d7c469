"""Idempotent micro-batch outputs.

Structured Streaming may run a micro-batch again after a failure or
restart.  Every batch therefore writes its output to its own folder
``<table>/batch=<id>`` with overwrite, so a replay replaces rather than
adds.  State carried between batches is read only from folders of earlier
batch ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlab.sources.storage import path_exists


def batch_path(table_path: str, batch_id: int) -> str:
    return f"{table_path.rstrip('/')}/batch={batch_id:09d}"


def write_batch(df: DataFrame, table_path: str, batch_id: int, by: Sequence[str] = ()) -> None:
    """Write (or rewrite) one batch's rows, in folders by the columns ``by``."""
    df.write.mode("overwrite").partitionBy(*by).parquet(batch_path(table_path, batch_id))


def read_batches(spark: SparkSession, table_path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all batches (or only those before ``before``), without the batch column."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(f"{schema}, batch INT").parquet(table_path)
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df.drop("batch")
