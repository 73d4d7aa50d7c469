"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlab.llm.box_tree import BoxTree

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


class Best:
    """The ``k`` best vectors with a score between ``low`` and ``high`` per cent of ``of``, or with any score."""

    def __init__(self, k: int, positive_id: int | None, of: int | None, low: int, high: int):
        self.k, self.positive_id, self.of = k, positive_id, of
        self.low, self.high = (low * of, high * of) if of is not None else (-np.inf, np.inf)
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    def wanted(self, least: float, greatest: float) -> bool:
        """Whether scores from ``least`` to ``greatest`` may change the result; an equal score may, by its id."""
        full = len(self.scores) == self.k
        return 100 * greatest >= self.low and 100 * least <= self.high and not (full and greatest < self.scores[-1])

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (100 * scores >= self.low) & (100 * scores <= self.high)
        if len(self.scores) == self.k:
            fits &= scores >= self.scores[-1]
        if not fits.any():
            return
        scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        new = np.append(True, (scores[1:] != scores[:-1]) | (ids[1:] != ids[:-1]))
        self.scores, self.ids = scores[new][: self.k], ids[new][: self.k]


class Anchor:
    """A vector that looks for others of its own label, or of any other label."""

    def __init__(self, row: dict, k: int, same_label: bool, low: int, high: int):
        self.id, self.label, self.vector, self.same_label = row["vec_id"], row["label"], row["vector"], same_label
        aims = [(p["vec_id"], p["score"]) for p in row["positives"]] if row["positives"] is not None else [(None, None)]
        self.best = [Best(k, *aim, low, high) for aim in aims]

    def wanted(self, least: float, greatest: float) -> bool:
        return any(best.wanted(least, greatest) for best in self.best)

    def search(self, tree: BoxTree, bounds: list, number: int) -> None:
        for leaf in tree.best_first(bounds, number, self.wanted):
            ids, scores = tree.ids[leaf], tree.vectors[leaf] @ self.vector
            ours = ((tree.labels[leaf] == self.label) == self.same_label) & (ids != self.id)
            scores, ids = scores[ours], ids[ours]
            for best in self.best:
                best.add(scores, ids)

    def found(self) -> Iterator[tuple]:
        for best in self.best:
            for vec_id, score in zip(best.ids.tolist(), best.scores.tolist()):
                yield self.id, best.positive_id, best.of, vec_id, int(score)


def _answers(anchors: list[Anchor]) -> pa.RecordBatch:
    columns = list(zip(*[row for anchor in anchors for row in anchor.found()])) or [[]] * 5
    names = [field.split()[0] for field in FOUND.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _best_matches(rows: DataFrame, anchors: DataFrame, plan: tuple[int, int], k: int, same_label: bool, low: int, high: int) -> DataFrame:
    """The ``k`` best ``rows`` for every anchor, or for every one of its ``positives`` where it has some.

    Anchors are dealt into groups and rows into shards, both by hash, and each group meets
    each shard in a task.  A task holds its group of anchors and one Arrow batch of rows at
    a time, over which it builds a tree; what is found in one batch prunes the next.
    Sorting by the first coordinate makes each batch a slab of the space.
    """
    groups, shards = plan
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = anchors.select("*", deal(groups).alias("group"), F.lit(0).alias("side")).withColumn("shard", each(shards))
    asked = rows.select("*", deal(shards).alias("shard"), F.lit(1).alias("side")).withColumn("group", each(groups))
    met = asking.unionByName(asked, allowMissingColumns=True).withColumn("dims", F.size("vector"))
    tasks = min(groups * shards, 20_000)
    key = ["dims", "group", "shard"]
    dealt = met.repartitionById(tasks, (F.col("group") * shards + F.col("shard")) % tasks)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, here = None, []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in [*key, "side"]], axis=1)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                part, at = batch.slice(start, end - start), tuple(keys[start, :3])
                if at != now:
                    yield _answers(here)
                    now, here = at, []
                vectors = part.column("vector").flatten().to_numpy().reshape(len(part), at[0])
                if keys[start, 3] == 0:
                    facts = part.select(["vec_id", "label", "positives"]).to_pylist()
                    here += [Anchor({**row, "vector": v}, k, same_label, low, high) for row, v in zip(facts, vectors)]
                elif here:
                    tree = BoxTree(part.column("vec_id").to_numpy(), part.column("label").to_numpy(), vectors)
                    bounds = tree.bounds(np.stack([anchor.vector for anchor in here]))
                    for number, anchor in enumerate(here):
                        anchor.search(tree, bounds, number)
        yield _answers(here)

    first = F.get("vector", F.lit(0))
    found = dealt.sortWithinPartitions(*key, "side", first).mapInArrow(search, FOUND)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score nearly as high.

    ``vectors`` has vec_id, label (a whole number) and embedding; anchors are the rows for
    which ``is_anchor`` holds.  An anchor's positives are the ``positives`` other rows of
    its label with the highest inner product; the negatives of a positive are the rows of
    other labels that score between ``low`` and ``high`` per cent of it.  Components are
    rounded down to multiples of 1/``scale`` and scores count in those units, so they are
    exact (below 2**53) and ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows take no part if their vec_id, label, embedding or any component is NULL or not
    finite.  Vectors of unlike lengths never meet.  Rows that repeat a vec_id and a vector
    count once; of anchors that share a vec_id, the one with the greatest label and vector asks.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector")]
    rows = vectors.where(usable).select(*columns)
    anchors = vectors.where(usable & is_anchor).select(*columns).groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("it"))
    anchors = anchors.select("vec_id", "it.*")
    sizes = vectors.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors")).first()
    plan = max(ceil(sizes["anchors"] / 4096), 1), min(max(ceil(sizes["rows"] / 8192), 1), 256)

    score = F.struct(F.col("vec_id"), F.col("score"))
    no_aims = F.lit(None).cast("array<struct<vec_id:bigint,score:bigint>>")
    near = _best_matches(rows, anchors.withColumn("positives", no_aims), plan, positives, True, low, high)
    aims = near.groupBy("anchor_id").agg(F.collect_list(score).alias("positives"))
    aiming = anchors.join(aims, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    hard = _best_matches(rows, aiming, plan, negatives, False, low, high)
    return hard.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
