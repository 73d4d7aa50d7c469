"""Classification metrics as DataFrame aggregates.

The exact ROC AUC needs, for every score, the number of negatives with a
lower score: a running sum in global score order.  A window without a
partition would put the whole table in one task, so scores are first cut
into ranges; each range is summed on its own and a small table of per-range
totals supplies the offsets.  Repeated scores collapse into one row per
distinct score before any of this.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlab.sources.storage import fresh_dir

EXACT = "decimal(38,0)"


def _prepare(df: DataFrame, score: str, label: str, by: Sequence[str]) -> DataFrame:
    return df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        *by, F.col(score).cast("double").alias("__s"), (F.col(label) == 1).cast("long").alias("__pos")
    )


def _score_ranges(rows: DataFrame, ranges: int) -> DataFrame:
    """Tag each row with a score range index; ranges follow score order.

    Range edges are approximate quantiles of the score -- at most
    ``ranges - 1`` numbers reach the driver -- so ranges hold similar row
    counts.  NaN scores sort last, as in Spark's ordering.
    """
    edges = rows.approxQuantile("__s", [i / ranges for i in range(1, ranges)], 0.001) if ranges > 1 else []
    splits = sorted({e for e in edges if e == e})
    if not splits:
        return rows.withColumn("__r", F.when(F.isnan("__s"), 1.0).otherwise(0.0))
    bucketizer = Bucketizer(
        splits=[float("-inf"), *splits, float("inf")], inputCol="__s", outputCol="__r", handleInvalid="keep"
    )
    return bucketizer.transform(rows)


def _auc_from_blocks(blocks: DataFrame, by: Sequence[str], below: Column) -> DataFrame:
    """AUC per group from blocks of tied scores with ``pos``, ``neg`` and negatives below."""
    twice = F.col("pos").cast(EXACT) * (below.cast(EXACT) * 2 + F.col("neg").cast(EXACT))
    sums = blocks.groupBy(*by).agg(
        F.sum(twice).alias("__num"), F.sum("pos").alias("__p"), F.sum("neg").alias("__n")
    )
    auc = F.when(
        (F.col("__p") > 0) & (F.col("__n") > 0),
        F.col("__num").cast("double") / (F.col("__p").cast(EXACT) * F.col("__n").cast(EXACT) * 2).cast("double"),
    )
    return sums.select(*by, auc.alias("auc"))


def with_below(
    per_value: DataFrame, value: str, sums: Sequence[str], by: Sequence[str] = (), ranges: int | None = None
) -> DataFrame:
    """Add to one row per value (and ``by`` group) ``<sum>_below``: the total of the rows with a smaller value.

    The rows are written once and cut into ranges of about a million values each, or into
    ``ranges``.  Totals run inside every range, and over the ranges' own totals, so no task
    holds more than one range, or one row per range.
    """
    spark, by = per_value.sparkSession, list(by)

    def written(df: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "scores")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    rows = written(per_value)
    ranges = ranges or -(-rows.count() // 1_000_000)
    order = Window.partitionBy(*by, "__r").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    running = lambda window: {f"{c}_below": F.coalesce(F.sum(c).over(window), F.lit(0)) for c in sums}
    if ranges <= 1:
        return rows.withColumn("__r", F.lit(0)).withColumns(running(order)).drop("__r")
    # Which range a row is in depends on a sample, so that is written as well.
    rows = written(rows.repartitionByRange(ranges, value).withColumn("__r", F.spark_partition_id()))
    before = Window.partitionBy(*by).orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*by, "__r").agg(*[F.sum(c).alias(c) for c in sums]).withColumns(running(before))
    offsets = totals.select(*[F.col(c).alias(f"__{c}") for c in by], F.col("__r").alias("__range"), *[F.col(f"{c}_below").alias(f"__{c}") for c in sums])
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in by] + [F.col("__r") == F.col("__range")]
    inside = rows.withColumns(running(order)).join(offsets, reduce(Column.__and__, same))
    return inside.select(*per_value.columns, *[(F.col(f"{c}_below") + F.col(f"__{c}")).alias(f"{c}_below") for c in sums])


def _per_score(df: DataFrame, score: str, label: str, by: Sequence[str]) -> DataFrame:
    """Positive and negative rows of every distinct score ``__s``."""
    return _prepare(df, score, label, by).groupBy(*by, "__s").agg(
        F.sum("__pos").alias("pos"), (F.count(F.lit(1)) - F.sum("__pos")).alias("neg")
    )


def roc_auc(df: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """Exact area under the ROC curve, per ``by`` group.

    The probability that a random positive scores above a random negative,
    ties counting one half; NULL when a class is absent.  Exact integer
    sums, one division at the end.
    """
    blocks = with_below(_per_score(df, score, label, by), "__s", ["neg"], by, ranges)
    return _auc_from_blocks(blocks, by, F.col("neg_below"))


def compare_auc(df: DataFrame, champion: str, challenger: str, label: str = "label") -> DataFrame:
    """AUC of two scores of the same rows, the challenger's gain and that gain's standard error, as one row.

    A positive's place is the share of negatives scoring below it, a negative's the share
    of positives above it, ties counting one half.  How places shift from one score to the
    other varies among the positives and among the negatives, and the two variances give
    the error (DeLong's estimate).  Rows lacking a score or the label take no part.
    """
    rows = df.dropna(subset=[champion, challenger, label]).select(
        F.col(champion).cast("double").alias("old"), F.col(challenger).cast("double").alias("new"), (F.col(label) == 1).alias("positive")
    )
    rows = rows.groupBy("old", "new", "positive").agg(F.count("*").alias("n"))
    count = lambda flag: F.coalesce(F.sum(F.when(flag, F.col("n"))), F.lit(0))
    counts = [count(F.col("positive")).alias("pos"), count(~F.col("positive")).alias("neg")]
    p, n = rows.agg(*counts).first()
    for score in ("old", "new"):
        blocks = with_below(rows.groupBy(score).agg(*counts), score, ["pos", "neg"])
        below = F.try_divide(F.col("neg_below") + F.col("neg") / 2, F.lit(n))
        above = F.try_divide(F.lit(p) - F.col("pos_below") - F.col("pos") / 2, F.lit(p))
        places = blocks.select(score, below.alias("below"), above.alias("above"))
        place = F.when(F.col("positive"), F.col("below")).otherwise(F.col("above")).alias(f"{score}_place")
        rows = rows.join(places, score).select(*rows.columns, place)

    def total(value: Column, positive: bool) -> Column:
        return F.sum(F.when(F.col("positive") == positive, F.col("n") * value))

    def variance(size: int, positive: bool) -> Column:
        """Sample variance of the shifts of one class, divided by its size."""
        shift = F.col("new_place") - F.col("old_place")
        around = total(shift * shift, positive) - total(shift, positive) * total(shift, positive) / size
        return F.greatest(around, F.lit(0.0)) / (size - 1) / size

    auc = lambda score: total(F.col(f"{score}_place"), True) / p if p and n else F.lit(None).cast("double")
    error = F.sqrt(variance(p, True) + variance(n, False)) if min(p, n) >= 2 else F.lit(None).cast("double")
    result = rows.agg(auc("old").alias("champion_auc"), auc("new").alias("challenger_auc"), error.alias("standard_error"))
    return result.select("champion_auc", "challenger_auc", (F.col("challenger_auc") - F.col("champion_auc")).alias("gain"), "standard_error")


def binned_roc_auc(
    df: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = (), bins: int = 1000
) -> DataFrame:
    """ROC AUC from at most ``bins`` score ranges of about equal size.

    Each range counts as one block of tied scores, so only per-range counts
    travel; suits inputs too large for the exact version.
    """
    by = list(by)
    rows = _prepare(df, score, label, by)
    tagged = _score_ranges(rows, bins)
    blocks = tagged.groupBy(*by, "__r").agg(
        F.sum("__pos").alias("pos"), (F.count(F.lit(1)) - F.sum("__pos")).alias("neg")
    )
    before = Window.partitionBy(*by).orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__below", F.coalesce(F.sum("neg").over(before), F.lit(0)))
    return _auc_from_blocks(blocks, by, F.col("__below"))


def accuracy(df: DataFrame, prediction: str = "prediction", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """Share of rows whose prediction equals the label; NULL for no rows."""
    hit = F.coalesce((F.col(prediction) == F.col(label)), F.lit(False)).cast("double")
    return df.groupBy(*by).agg(F.avg(hit).alias("accuracy"))


def weighted_f1(df: DataFrame, prediction: str = "prediction", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """Per-class F1 averaged with weights equal to each true class's size.

    Precision of a class never predicted is 0; F1 is 0 when precision and
    recall are both 0.  Works on the confusion counts only.
    """
    by = list(by)
    conf = df.groupBy(*by, F.col(label).alias("__l"), F.col(prediction).alias("__p")).agg(F.count(F.lit(1)).alias("n"))
    actual = conf.groupBy(*by, F.col("__l").alias("__c")).agg(
        F.sum("n").alias("actual"), F.coalesce(F.sum(F.when(F.col("__l") == F.col("__p"), F.col("n"))), F.lit(0)).alias("tp")
    )
    predicted = conf.groupBy(*by, F.col("__p").alias("__c")).agg(F.sum("n").alias("predicted"))
    per_class = actual.join(predicted, on=[*by, "__c"], how="left")
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted").cast("double")), F.lit(0.0))
    recall = F.col("tp").cast("double") / F.col("actual").cast("double")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    return per_class.withColumn("__f1", f1).groupBy(*by).agg(
        (F.sum(F.col("actual") * F.col("__f1")) / F.sum("actual")).alias("f1")
    )


def evaluate(
    df: DataFrame,
    score: str = "score",
    prediction: str = "prediction",
    label: str = "label",
    by: Sequence[str] = (),
) -> DataFrame:
    """Rows, exact AUC, accuracy and weighted F1 per ``by`` group (one row without groups)."""
    keys = list(by) or ["__all"]
    data = df if by else df.withColumn("__all", F.lit(1))
    out = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    for part in (
        roc_auc(data, score, label, keys),
        accuracy(data, prediction, label, keys),
        weighted_f1(data, prediction, label, keys),
    ):
        out = out.join(part, on=keys, how="left")
    if by:
        return out
    # Without groups there is always one row, also for no input.
    one = data.sparkSession.range(1).select(F.lit(1).alias("__all"))
    whole = one.join(out, on="__all", how="left").drop("__all")
    return whole.withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)))
