"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlab.sources.storage import fresh_dir


def connected_components(links: DataFrame) -> DataFrame:
    """For every node ``a`` of ``links(a, b)`` but the smallest of its component, that smallest node as ``b``.

    In each round nodes pass on the smallest neighbour they know, first to greater
    neighbours, then to smaller ones, until every link leads to the smallest node.  The
    number of rounds grows with the logarithm of the longest path.  Each round's links are
    written, so a lost executor costs only its own tasks.
    """
    spark = links.sparkSession

    def written(df: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "links")
        df.where("a <> b").distinct().write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    state = lambda df: tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before, now = None, state(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"))
        down = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smallest = down.groupBy("a").agg(F.min("b").alias("m"))
        links = written(down.join(smallest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))).select("col.*"))
        before, now = now, state(links)
    return links
