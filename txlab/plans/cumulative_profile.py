"""Quality profile of all raw lines received so far, from stored summaries of each batch.

A batch of files is read once.  Its summary counts lines per length and holds a sketch of
the distinct lines of each length; summaries add up, so a profile of any number of batches
never goes back to the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlab.sources.files import table
from txlab.sources.storage import fresh_dir

SUMMARY = "length INT, n BIGINT, sketch BINARY, batch STRING"
#: Sketches of 2**16 registers: the distinct count's standard error is 0.4%.
REGISTERS_LOG2 = 16


def summarize_batches(lines: DataFrame, store: str) -> None:
    """Store a summary of each batch of ``lines(batch, value)``; a batch delivered again replaces its summary."""
    hashed = lines.select("batch", F.length("value").alias("length"), F.xxhash64("value").alias("hash"))
    summary = hashed.groupBy("batch", "length").agg(
        F.count("*").alias("n"), F.hll_sketch_agg("hash", REGISTERS_LOG2).alias("sketch")
    )
    by_batch = summary.repartition("batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by_batch.partitionBy("batch").parquet(store)


def profiles_so_far(spark: SparkSession, store: str, lo: int = 20, hi: int = 5000) -> DataFrame:
    """For every stored batch the profile of all lines of it and the batches before, in order of their names."""
    stored = spark.read.schema(SUMMARY).parquet(store)
    so_far = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per batch
    per_batch = stored.groupBy("batch").agg(
        F.sum("n").alias("total"),
        F.sum(F.when(F.col("length") < lo, F.col("n")).otherwise(0)).alias("short"),
        F.sum(F.when(F.col("length") > hi, F.col("n")).otherwise(0)).alias("long"),
        F.sum(F.col("length") * F.col("n")).alias("chars"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    sums = per_batch.select(
        "batch",
        F.row_number().over(Window.orderBy("batch")).alias("at"),
        *[F.sum(c).over(so_far).alias(c) for c in ("total", "short", "long", "chars")],
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("distinct_estimate"),
    ).withColumn("mean_length", F.col("chars") / F.col("total"))

    # Lines of each length after each batch: as many rows as there are lengths times batches.
    every = stored.select("length").distinct().select("length", F.explode(F.sequence(F.lit(1), F.lit(per_batch.count()))).alias("at"))
    counted = stored.join(sums.select("batch", "at"), "batch").select("length", "at", "n")
    running = Window.partitionBy("length").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lengths = every.join(counted, ["length", "at"], "left").select("length", "at", F.sum("n").over(running).alias("n"))
    mean = F.col("mean_length")
    far = (F.col("length") > 3.0 * mean) | (F.col("length") < 0.3 * mean)
    outliers = lengths.join(sums.select("at", "mean_length"), "at").groupBy("at").agg(
        F.coalesce(F.sum(F.when(far, F.col("n"))), F.lit(0)).alias("outliers")
    )
    return sums.join(outliers, "at").select(
        "batch", "total", "short", "long", "mean_length", "outliers", "distinct_estimate",
        (F.col("total") - F.col("distinct_estimate")).alias("duplicates_estimate"),
    )


def cumulative_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each day's raw files and profile what had been received by then.

    A file's day is its name up to the last underscore.
    """
    day = F.regexp_replace("file", r"_[^_]*\z", "").alias("batch")
    store = fresh_dir(spark, "line-summaries")
    summarize_batches(table(spark, folder, "tx_lines").select(day, "value"), store)
    return profiles_so_far(spark, store)


# Expected result (DuckDB); the distinct counts are exact here.
CUMULATIVE_QUALITY_REPORT_SQL = r"""
WITH l AS (SELECT regexp_replace(file, '_[^_]*$', '') AS batch, value, length(value) AS len FROM tx_lines),
     m AS (SELECT b.batch, avg(l.len) AS mean FROM (SELECT DISTINCT batch FROM l) b JOIN l ON l.batch <= b.batch GROUP BY b.batch)
SELECT m.batch, count(*) AS total, count(*) FILTER (WHERE len < 20) AS short, count(*) FILTER (WHERE len > 5000) AS long,
       any_value(mean) AS mean_length, count(*) FILTER (WHERE len > 3.0 * mean OR len < 0.3 * mean) AS outliers,
       count(DISTINCT value) AS distinct_estimate, count(*) - count(DISTINCT value) AS duplicates_estimate
FROM m JOIN l ON l.batch <= m.batch GROUP BY m.batch"""
