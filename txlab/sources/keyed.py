"""Tables of one row per key that are brought up to date by rewriting only what changes.

Rows lie in hash buckets; a merge rewrites those that it touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlab.operators.latest import newest_per_key
from txlab.sources.buckets import read_buckets, read_index, replace_buckets


def read_keyed(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The current rows of the table at ``root``; none before the first merge."""
    return read_buckets(spark, root, schema, read_index(spark, root).folders)


def merge_newest(rows: DataFrame, root: str, keys: Sequence[str], order: Sequence[str], buckets: int = 16) -> list[int]:
    """Merge ``rows`` into the table at ``root`` and return the buckets that were rewritten.

    For each key the row greatest by ``order``, then by the other columns, stays, so
    merging the same rows again, in any order, leaves the same table.  Rows with a NULL key
    are ignored.  ``buckets`` counts when the table is new; a bucket should fit in a task.
    One writer per table is assumed.
    """
    spark, index = rows.sparkSession, read_index(rows.sparkSession, root)
    buckets = index.state or buckets
    rows = rows.dropna(subset=list(keys))
    home = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    touched = sorted(r["bucket"] for r in rows.select(home.alias("bucket")).distinct().collect())
    if not touched:
        return []
    before = read_buckets(spark, root, rows.schema, {b: index.folders[b] for b in touched if b in index.folders})
    newest = newest_per_key(rows.unionByName(before), keys, order)
    replace_buckets(newest, home, root, index, touched, buckets)
    return touched
