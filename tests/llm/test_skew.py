"""Joins with keys that many rows share."""

import re

from pyspark.sql import functions as F

from txlab.llm.skew import join_facts


def test_rows_of_a_frequent_key_find_their_fact_and_stay_spread(spark):
    """Also where the facts are worked out in the same plan, so that Spark knows how they are dealt."""
    rows = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k"), "id")
    facts = rows.groupBy("k").agg(F.count("*").alias("n"), F.max("id").alias("last")).where("k != 1")
    found = join_facts(rows, facts, ["k"], "n", share=1e-3)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join LeftOuter, .*_spread#\d+ = _spread#\d+", plan)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.join(facts, "k").select("k", "id", "n", "last").collect()))
