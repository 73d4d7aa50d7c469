"""Joins in which one key may hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_facts(
    rows: DataFrame, facts: DataFrame, key: list[str], count: str, share: float = 1e-4, total: int | None = None
) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which holds one row per key and in ``count`` how many rows have it.

    Keys with more than ``share`` of all rows, fewer than ``1 / share`` keys whatever the
    input, are broadcast, and their rows stay spread.  The other rows meet their fact by a
    shuffle.  ``total`` is the number of all rows, added up from ``facts`` if not given.
    ``facts`` is read up to three times, so it should be cheap to compute again.
    """
    if total is None:
        total = facts.agg(F.sum(count)).first()[0] or 0
    frequent, names = F.col(count) > total * share, [c for c in facts.columns if c not in key]
    hot = facts.where(frequent).select(*key, F.struct(*names).alias("_hot"))
    # Frequent keys have a number here that none of their rows gets.  A plain 0 for the others would be
    # moved out of the join's keys, and all rows of a frequent key would go to one task again.
    cold = facts.select(*key, F.when(frequent, -1).otherwise(0).alias("_spread"), F.struct(*names).alias("_cold"))
    spread = F.when(F.col("_hot").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(*rows.columns), F.lit(4096)).cast("int"))
    met = rows.join(F.broadcast(hot), key, "left").withColumn("_spread", spread).join(cold, [*key, "_spread"], "left")
    fact = met.withColumn("_fact", F.coalesce("_hot", "_cold")).where("_fact is not null")
    return fact.select(*rows.columns, *[F.col(f"_fact.`{c}`") for c in names])
