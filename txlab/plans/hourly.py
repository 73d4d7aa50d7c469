"""The hourly sum job: headerless one-field CSV files -> one-row Parquet total.

The files are read with a fixed schema of one 32-bit integer column, so a line
counts by its text before the first comma and only if that is a plain integer.
Comment lines (first character ``#``) and empty lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlab.sources.files import read_typed_csv, table
from txlab.sources.storage import fresh_dir

FIELD_SCHEMA = "field INT"


def field_values(lines: DataFrame, col: str = "value") -> DataFrame:
    """``field`` of every data line of a table of lines, read as the files are."""
    v = F.col(col)
    data = lines.where(v.isNotNull() & (v != "") & ~v.startswith("#"))
    return data.select(F.from_csv(v, F.lit(FIELD_SCHEMA), {"quote": ""}).field.alias("field"))


def column_sum(df: DataFrame, col: str = "field") -> DataFrame:
    """Sum of a column ignoring NULLs, as a 64-bit ``result``; NULL when nothing counts."""
    return df.agg(F.sum(F.col(col).cast("bigint")).alias("result"))


def sum_job(spark: SparkSession, source: str, output: str) -> None:
    """Sum the field of every CSV file in ``source``; overwrite a one-row Parquet table."""
    column_sum(read_typed_csv(spark, source, FIELD_SCHEMA)).coalesce(1).write.mode("overwrite").parquet(output)


def hourly_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Total of the integer field over all hourly lines, written as one-row Parquet."""
    output = fresh_dir(spark, "hourly-sum")
    lines = table(spark, folder, "hourly_lines")
    column_sum(field_values(lines)).coalesce(1).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


_DIGITS = "translate(f, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789')"
# Expected-result SQL (DuckDB) for the sum job; covers ASCII and Arabic-Indic digits.
HOURLY_SUM_SQL = f"""
WITH l AS (SELECT split_part(value, ',', 1) AS f FROM hourly_lines
           WHERE value IS NOT NULL AND value <> '' AND NOT starts_with(value, '#'))
SELECT CAST(sum(CASE WHEN regexp_full_match(f, '[+-]?\\p{{Nd}}+') THEN TRY_CAST({_DIGITS} AS INTEGER) END) AS BIGINT) AS result
FROM l"""
