"""Links between rows that are too many for one machine: finding them in groups, following them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlab.llm.skew import join_facts
from txlab.sources import fresh_dir

LINKS = "a binary, b binary"


def in_blocks(rows: DataFrame, group: str, size: str, most: int) -> DataFrame:
    """Deal the rows of each group into meetings of two blocks of about ``most`` rows each.

    ``size`` names the column with the number of rows in the group.  Any two rows of a
    group meet somewhere, in the same block (``side`` 0 for both) or as sides 0 and 1.
    Adds ``meeting`` and ``side``.
    """
    blocks = F.ceil(F.col(size) / most).cast("int")
    dealt = rows.withColumn("_blocks", blocks).withColumn("_mine", F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    return (
        dealt.withColumn("_other", other)
        .withColumn("side", (F.col("_mine") > F.col("_other")).cast("int"))
        .withColumn("meeting", F.xxhash64(group, F.least("_mine", "_other"), F.greatest("_mine", "_other")))
        .drop("_blocks", "_mine", "_other")
    )


def link_meetings(rows: DataFrame, linked: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Links (a, b) that connect what ``linked`` finds within each meeting of ``rows(meeting, side, node, ...)``.

    ``linked`` gets a meeting's rows and returns a symmetric matrix of truth values.  Of
    the links it finds only enough are returned to keep connected rows connected.
    """
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary())])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for meeting in _runs(batches, "meeting"):
            if len(meeting) < 2:
                continue
            found = linked(meeting)
            side = meeting["side"].to_numpy()
            if side.any():  # rows of the same block meet elsewhere
                found &= side[:, None] != side[None, :]
            a, b = spanning_forest(found)
            if len(a):
                node = meeting["node"].combine_chunks()
                yield pa.RecordBatch.from_arrays([node.take(pa.array(a)), node.take(pa.array(b))], schema=schema)

    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(links, LINKS).distinct()


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with the same key, also across batches; groups of one row may be left out."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        ends = np.append(starts[1:], len(keys))
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(starts, ends):
            if end == len(keys):
                held.append(batch.slice(start))
            elif held:
                yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
                held = []
            elif end - start > 1:
                yield pa.Table.from_batches([batch.slice(start, end - start)])
    if held:
        yield pa.Table.from_batches(held)


def spanning_forest(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect all rows that ``linked`` connects, without cycles."""
    new = np.ones(len(linked), bool)
    a, b = [], []
    for start in range(len(linked)):
        if not new[start]:
            continue
        new[start] = False
        frontier = [start]
        while frontier:
            at = frontier.pop()
            reached = np.flatnonzero(linked[at] & new)
            new[reached] = False
            a.extend([at] * len(reached))
            b.extend(reached.tolist())
            frontier.extend(reached.tolist())
    return a, b


def connected(links: DataFrame) -> DataFrame:
    """Which nodes of ``links(a, b)`` hang together: (node, root), root being the least node reachable.

    Each pass hooks every node's larger neighbours, then its smaller ones, to the least
    node next to it, so the links shrink to stars in a number of passes that grows with
    the logarithm of the longest chain.  Each pass is written to the session's shared folder.
    The many links of a star's centre stay spread over tasks.
    """
    spark = links.sparkSession

    def written(df: DataFrame) -> tuple[DataFrame, tuple]:
        path = fresh_dir(spark, "links")
        df.write.parquet(path)
        out = spark.read.schema(df.schema).parquet(path)
        mark = out.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return out, tuple(mark)

    now, mark = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while mark[0]:
        both, n = now.union(now.select("b", "a")), F.count("*").alias("n")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), n)
        hooked = join_facts(both, least, ["a"], "n", total=2 * mark[0]).where("b > a")
        large = hooked.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("least"), n)
        hooked = join_facts(large, low, ["a"], "n", total=mark[0]).where("b != least")
        small = hooked.select("b", "least").union(low.select("a", "least"))
        last = mark
        now, mark = written(small.toDF("a", "b").distinct())
        if mark == last:
            break
    roots = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())
