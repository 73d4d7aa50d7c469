"""Reproducible splits, exact samples and permutations.

Everything is driven by a seeded 64-bit hash of a key column, so results
depend only on the seed and the key -- never on partitioning or row order.
Global positions (for exact sample sizes and gap-free numbering) come from
cutting the hash range into many equal buckets: bucket sizes are counted,
a small table of bucket offsets is broadcast (its size is fixed by the
bucket count), and rows are numbered inside their bucket.  Hash buckets are
even by construction, so no bucket is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITION_BITS = 16  # 65,536 hash buckets for global positions


def seeded_hash(key: Column | str, seed: int, salt: str = "") -> Column:
    c = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(f"{salt}:{seed}"), c)


def unit_interval(key: Column | str, seed: int, salt: str = "") -> Column:
    """A uniform number in [0, 1) fixed by the key and the seed."""
    return F.shiftrightunsigned(seeded_hash(key, seed, salt), 11).cast("double") / float(1 << 53)


def split_side(key: str, weights: Sequence[float] = (0.8, 0.2), names: Sequence[str] = ("train", "test"), seed: int = 42) -> Column:
    """The side of each row for a split with the given weights."""
    total = float(sum(weights))
    u = unit_interval(key, seed, "split")
    side = None
    edge = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        edge += w / total
        side = (F.when(u < edge, name) if side is None else side.when(u < edge, name))
    return side.otherwise(names[-1]) if side is not None else F.lit(names[-1])


def split(df: DataFrame, key: str | None, weights: Sequence[float] = (0.8, 0.2), seed: int = 42) -> list[DataFrame]:
    """Disjoint parts of about the given shares; together they are the input.

    With a key the parts depend only on the key and the seed; without one
    Spark's ``randomSplit`` is used, whose parts also depend on partitioning.
    """
    if key is None:
        return df.randomSplit(list(weights), seed)
    names = [f"part{i}" for i in range(len(weights))]
    tagged = df.withColumn("__side", split_side(key, weights, names, seed))
    return [tagged.where(F.col("__side") == n).drop("__side") for n in names]


def fold_of(key: str, folds: int = 3, seed: int = 42) -> Column:
    """Cross-validation fold 0..folds-1 of each row."""
    return F.floor(unit_interval(key, seed, "fold") * folds).cast("int")


def with_positions(df: DataFrame, key: str, seed: int = 42, bits: int = POSITION_BITS, name: str = "position") -> DataFrame:
    """Number rows 0..n-1 in a seeded random order, plus ``__n``, the row count.

    Ties of the hash (equal keys) are broken by the whole row.
    """
    h = seeded_hash(key, seed, "order")
    rows = df.withColumns({"__h": h, "__b": F.shiftrightunsigned(h, 64 - bits)})
    counts = rows.groupBy("__b").agg(F.count(F.lit(1)).alias("__c"))
    everything = Window.partitionBy()
    offsets = counts.withColumns(
        {
            "__off": F.coalesce(
                F.sum("__c").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
            "__n": F.sum("__c").over(everything),
        }
    ).drop("__c")
    inside = Window.partitionBy("__b").orderBy("__h", key, F.struct(*[F.col(c) for c in df.columns]))
    numbered = rows.join(F.broadcast(offsets), on="__b", how="inner").withColumn(
        name, F.col("__off") + F.row_number().over(inside) - 1
    )
    return numbered.drop("__h", "__b", "__off")


def sample_exact(df: DataFrame, key: str, fraction: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Exactly ``round(fraction * n)`` rows without replacement, and the rest.

    Halves round up.  The same seed gives the same rows whatever the
    partitioning or row order.
    """
    numbered = with_positions(df, key, seed)
    k = F.round(F.lit(fraction) * F.col("__n"))
    inside = numbered.where(F.col("position") < k).select(*df.columns)
    outside = numbered.where(F.col("position") >= k).select(*df.columns)
    return inside, outside


def holdout(df: DataFrame, sample: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is not in ``sample``."""
    return df.join(sample.select(key), on=key, how="left_anti")


def shuffle_with_ids(df: DataFrame, key: str, seed: int = 42, fmt: str = "tx_%08d", name: str = "new_id") -> DataFrame:
    """Permute rows and number them gap-free from 0 as formatted ids."""
    numbered = with_positions(df, key, seed)
    return numbered.withColumn(name, F.format_string(fmt, F.col("position"))).drop("position", "__n")
