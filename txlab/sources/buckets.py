"""Tables in numbered buckets, of which a change rewrites only some.

A change writes new copies of the buckets that it touches to a folder of its own, then a
new version of a small index that names the current folder of each bucket.  Readers see
the old table until that index is complete.  Replaced copies stay on disk, where running
readers may still need them.  One writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from txlab.sources.versions import read_latest, write_version

INDEX = "bucket INT, folder STRING, state BIGINT"


@dataclass(frozen=True)
class Index:
    """The current folder of every bucket that has rows, and a number that describes the whole table."""

    folders: dict[int, str] = field(default_factory=dict)
    state: int | None = None


def read_index(spark: SparkSession, root: str) -> Index:
    """The index of the table at ``root``, one small row per bucket; empty before the first change."""
    index = read_latest(spark, f"{root}/index")
    rows = index.collect() if index is not None else []
    return Index({r["bucket"]: r["folder"] for r in rows}, rows[0]["state"] if rows else None)


def read_buckets(spark: SparkSession, root: str, schema, folders: dict[int, str]) -> DataFrame:
    """The rows of the buckets that ``folders``, all or part of an index, lists."""
    paths = [f"{root}/{folder}/bucket={bucket}" for bucket, folder in folders.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def replace_buckets(rows: DataFrame, bucket: Column, root: str, index: Index, touched: Iterable[int], state: int) -> None:
    """Make ``rows`` the new contents of the ``touched`` buckets, each of which has some, and set the table's state."""
    touched, folder = list(touched), f"data/{uuid.uuid4().hex}"
    if touched:
        rows.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{root}/{folder}")
    folders = index.folders | dict.fromkeys(touched, folder)
    entries = [(b, f, state) for b, f in folders.items()]
    write_version(rows.sparkSession.createDataFrame(entries, INDEX).coalesce(1), f"{root}/index")
