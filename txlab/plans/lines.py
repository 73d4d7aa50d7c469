"""Raw transaction text lines: quality profiles and line cleaning.

The input is a line table -- one row per line with ``file`` and ``value``
(and ``line_no`` where known), as read from a folder of daily text files
by :func:`txlab.sources.read_lines`.  Each public function of
``(spark, folder)`` runs one named job over the ``tx_lines`` table in
``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlab.operators.profile import (
    LONG_ABOVE,
    SHORT_BELOW,
    length_between,
    length_histogram as histogram,
    mean_outliers,
    quality_report,
    with_length,
)
from txlab.sources.files import read_lines, table
from txlab.sources.storage import fresh_dir


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "tx_lines")


def clean_lines(lines: DataFrame, lo: int = SHORT_BELOW, hi: int = LONG_ABOVE) -> DataFrame:
    """Keep lines of ``lo``..``hi`` characters, one row per distinct line.

    Columns ``value``, ``len`` and ``file``, the smallest file name holding
    the line, so the result does not depend on file order or partitioning.
    A line repeated many times collapses on each task before the shuffle.
    """
    kept = lines.where(length_between("value", lo, hi))
    return kept.groupBy("value").agg(F.min("file").alias("file")).select(
        "value", F.length("value").cast("int").alias("len"), "file"
    )


def clean_lines_job(lines: DataFrame, output: str) -> dict[str, int]:
    """Clean lines, overwrite a Parquet table at ``output`` and report counts."""
    before = lines.count()
    cleaned = clean_lines(lines)
    cleaned.write.mode("overwrite").parquet(output)
    after = lines.sparkSession.read.parquet(output).count()
    return {"before": before, "after": after}


def clean_lines_from_folder(spark: SparkSession, raw: str, output: str) -> dict[str, int]:
    """Read every text file of ``raw`` as lines tagged with their file, clean, write Parquet."""
    return clean_lines_job(read_lines(spark, raw), output)


def profile_folder(spark: SparkSession, raw: str) -> DataFrame:
    """The one-row line profile of every text file of ``raw``."""
    return quality_report(read_lines(spark, raw))


def line_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of all raw lines as one row."""
    return quality_report(raw_lines(spark, folder))


def approx_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The line profile with an estimated distinct count (HyperLogLog)."""
    r = quality_report(raw_lines(spark, folder), approximate=True)
    return r.select(
        "total",
        "short",
        "long",
        "mean_length",
        "outliers",
        (F.col("total") - F.col("duplicates")).alias("distinct_estimate"),
        F.col("duplicates").alias("duplicates_estimate"),
    )


def quality_report_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """The line profile computed separately for every file."""
    return quality_report(raw_lines(spark, folder), by=["file"])


def clean_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw lines into a fresh Parquet table and return it."""
    output = fresh_dir(spark, "clean-lines")
    clean_lines_job(raw_lines(spark, folder), output)
    return spark.read.parquet(output)


def length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per line length."""
    return histogram(raw_lines(spark, folder))


def shortest_lengths(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` smallest line lengths with their counts (NULL length first)."""
    return histogram(raw_lines(spark, folder)).orderBy(F.col("len").asc_nulls_first()).limit(k)


def mean_length_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Mean line length of every file."""
    return raw_lines(spark, folder).groupBy("file").agg(F.avg(F.length("value")).alias("avg_len"))


def length_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Lines far from the mean length: above 3x or below 0.3x."""
    lines = with_length(raw_lines(spark, folder))
    return mean_outliers(lines).select("file", "line_no", "value", "len")


def duplicate_lines_across_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines occurring more than once: copies, files holding them and the file cleaning keeps."""
    lines = raw_lines(spark, folder).where(F.col("value").isNotNull())
    return (
        lines.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file").alias("files"),
            F.min("file").alias("kept_file"),
        )
        .where(F.col("copies") >= 2)
        .select("value", "copies", "files", "kept_file", F.length("value").cast("int").alias("len"))
    )


# Expected-result SQL (DuckDB) for the line jobs, used by the tests.

LINE_QUALITY_REPORT_SQL = """
WITH l AS (SELECT value, length(value) AS len FROM tx_lines),
m AS (SELECT avg(len) AS mean FROM l)
SELECT count(*) AS total, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE len < 20) AS short, count(*) FILTER (WHERE len > 5000) AS long,
       coalesce(count(*) FILTER (WHERE value IS NULL) / nullif(count(*), 0), 0.0) AS missing_ratio,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT value FROM tx_lines)) AS duplicates,
       (SELECT mean FROM m) AS mean_length,
       count(*) FILTER (WHERE len > 3 * (SELECT mean FROM m) OR len < 0.3 * (SELECT mean FROM m)) AS outliers
FROM l"""
QUALITY_REPORT_BY_FILE_SQL = """
WITH l AS (SELECT file, value, length(value) AS len FROM tx_lines),
m AS (SELECT file, avg(len) AS mean, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS d
      FROM l GROUP BY file)
SELECT l.file, count(*) AS total, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE len < 20) AS short, count(*) FILTER (WHERE len > 5000) AS long,
       count(*) FILTER (WHERE value IS NULL) / count(*) AS missing_ratio,
       count(*) - any_value(m.d) AS duplicates, any_value(m.mean) AS mean_length,
       count(*) FILTER (WHERE len > 3 * m.mean OR len < 0.3 * m.mean) AS outliers
FROM l JOIN m USING (file) GROUP BY l.file"""
CLEAN_LINES_SQL = """
SELECT value, CAST(length(value) AS INTEGER) AS len, min(file) AS file FROM tx_lines
WHERE value IS NOT NULL AND length(value) BETWEEN 20 AND 5000 GROUP BY value"""
LENGTH_HISTOGRAM_SQL = "SELECT CAST(length(value) AS INTEGER) AS len, count(*) AS count FROM tx_lines GROUP BY 1"
SHORTEST_LENGTHS_SQL = LENGTH_HISTOGRAM_SQL + " ORDER BY len NULLS FIRST LIMIT 20"
MEAN_LENGTH_BY_FILE_SQL = "SELECT file, avg(length(value)) AS avg_len FROM tx_lines GROUP BY file"
LENGTH_OUTLIERS_SQL = """
WITH m AS (SELECT avg(length(value)) AS mean FROM tx_lines)
SELECT file, line_no, value, CAST(length(value) AS INTEGER) AS len FROM tx_lines, m
WHERE length(value) > 3 * m.mean OR length(value) < 0.3 * m.mean"""
DUPLICATE_LINES_SQL = """
SELECT value, count(*) AS copies, count(DISTINCT file) AS files, min(file) AS kept_file,
       CAST(length(value) AS INTEGER) AS len
FROM tx_lines WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"""
