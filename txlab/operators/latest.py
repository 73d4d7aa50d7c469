"""Newest row per key.

"Newest" means greatest by an ordering list, then by the remaining columns,
with NULL lowest everywhere.  The rule is a ``max`` over a struct, so Spark
plans it as a partial aggregate on every task followed by a final one: a hot
key collapses to one row per task before the shuffle instead of landing
whole in one task, as a ``row_number`` window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_struct(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Struct of the non-key columns, ordered so that ``max`` picks the newest row."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    return F.struct(*[F.col(c) for c in list(order) + rest])


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct key (NULL keys dropped): the row greatest by
    ``order``, then by the other columns.  Column order is kept."""
    present = df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)) if keys else F.lit(True))
    best = present.groupBy(*keys).agg(F.max(newest_struct(df, keys, order)).alias("_newest"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_newest.`{c}`").alias(c) for c in df.columns])
