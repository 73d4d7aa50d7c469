"""Readers and writers for the file formats the jobs receive and produce.

Paths may use any Hadoop filesystem scheme (``s3a://``, ``hdfs://``,
``file:``).  Readers return lazy DataFrames; writers run one job.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan Parquet; filters and projections reach the scan."""
    return spark.read.parquet(path)


def _source_file() -> Column:
    return F.col("_metadata.file_path")


def read_lines(spark: SparkSession, path: str | list[str], line_numbers: bool = False) -> DataFrame:
    """Read text files (files, folders or globs) as one row per line.

    Columns ``file`` (the file's path) and ``value`` (the line without its line break; a
    blank line is ``""``).  Sub-folders (daily folders, say) are read too, and large files
    are split across tasks.  With ``line_numbers=True`` a 1-based ``line_no`` is added:
    lines are numbered inside each split, and a small table of the splits' line counts
    tells how many lines stand before them.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    if not line_numbers:
        return lines.select(_source_file().alias("file"), "value")
    numbered = lines.select(
        _source_file().alias("file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_at"),
        "value",
    )
    splits = numbered.groupBy("file", "_split").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    splits = splits.select("file", "_split", (before - F.col("_first")).alias("_shift"))
    line_no = (F.col("_at") + F.col("_shift") + 1).cast("int").alias("line_no")
    return numbered.join(splits, ["file", "_split"]).select("file", line_no, "value")


def stack_by_header(lines: DataFrame, names: Sequence[str], sep: str = "\t") -> DataFrame:
    """Turn ``lines(file, line_no, value)`` of delimited files into one table of text columns.

    The first line of a file that isn't blank names its fields; a later line's field goes
    to the column of that name, wherever it stands in the file.  Blank lines are skipped,
    quotes are ordinary text, and an empty or absent field is NULL.
    """
    data = lines.where(~F.col("value").rlike(r"^[ \t]*\z"))
    headers = data.groupBy("file").agg(F.min(F.struct("line_no", "value")).alias("_first"))
    names_of = F.split("_first.value", sep_pattern(sep), -1).alias("_names")
    headers = headers.select("file", F.col("_first.line_no").alias("_top"), names_of)
    rows = data.join(headers, "file").where(F.col("line_no") > F.col("_top"))
    fields = F.split("value", sep_pattern(sep), -1)
    place = {n: F.array_position("_names", n).cast("int") for n in names}
    found = {n: F.when(place[n] > 0, F.get(fields, place[n] - 1)) for n in names}
    return rows.select("file", *[F.nullif(found[n], F.lit("")).alias(n) for n in names])


def file_headers(spark: SparkSession, folder: str, glob: str = "*") -> dict[str, list[str]]:
    """Files of ``folder`` matching ``glob``, grouped by their first line.

    The first line of each file is found by a distributed scan: the split
    that starts a file yields its lines in order, so the line with the
    smallest row id of that split is the header.  Only one row per file
    reaches the driver.
    """
    lines = (
        spark.read.option("pathGlobFilter", glob)
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("rid"),
            "value",
        )
        .where(F.col("start") == 0)
    )
    firsts = lines.groupBy("file").agg(F.min_by("value", "rid").alias("header")).collect()
    groups: dict[str, list[str]] = {}
    for row in sorted(firsts, key=lambda r: r["file"]):
        groups.setdefault(row["header"], []).append(row["file"])
    return groups


def read_delimited(
    spark: SparkSession, folder: str, sep: str = "\t", glob: str = "*.txt"
) -> DataFrame:
    """Stack delimited files with header lines, every column as text, tagged with their file.

    Files are picked by name pattern.  Files with the same header are read
    together; groups with different headers are stacked by column name, a
    column missing from a file becoming NULL.
    """
    frames = [
        spark.read.option("header", True).option("sep", sep).csv(paths).withColumn("file", _source_file())
        for paths in file_headers(spark, folder, glob).values()
    ]
    if not frames:
        raise FileNotFoundError(f"no files matching {glob!r} in {folder}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_positional_csv(
    spark: SparkSession, path: str, names: Sequence[str], sep: str = ","
) -> DataFrame:
    """Read comma-separated text, skip each file's first line, name fields by position.

    Every field stays text, exactly as written.  ``n_fields`` counts the
    fields of each line so that callers can reject lines of the wrong shape;
    missing fields are NULL and extra fields are dropped.  The split is done
    on whole lines, so the count stays right whatever columns a later step
    selects.
    """
    lines = (
        spark.read.option("header", True)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema("value STRING")
        .csv(path)
        .select(_source_file().alias("file"), "value")
    )
    return split_fields(lines, names, sep)


def split_fields(lines: DataFrame, names: Sequence[str], sep: str = ",") -> DataFrame:
    """Split ``value`` on every ``sep`` into named text fields plus ``n_fields``."""
    parts = F.split(F.col("value"), sep_pattern(sep), -1)
    fields = {name: F.get(parts, i) for i, name in enumerate(names)}
    return lines.withColumn("n_fields", F.size(parts).cast("int")).withColumns(fields)


def sep_pattern(sep: str) -> str:
    """A regular expression matching the literal separator."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def read_typed_csv(
    spark: SparkSession, path: str, schema: str | T.StructType, comment: str = "#"
) -> DataFrame:
    """Read headerless CSV with a fixed schema, sub-folders included; comment lines are skipped.

    Values that do not parse become NULL (permissive mode); quotes are ordinary text.
    """
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .option("quote", "")
        .option("header", False)
        .option("comment", comment)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header line and inferred column types."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str | T.StructType) -> DataFrame:
    """A literal table with an explicit schema, for requests and spines."""
    return spark.createDataFrame(list(rows), schema=schema)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a Parquet table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append to a Parquet table."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# Timestamps are written in UTC with microseconds so that reading back gives
# the same instant; doubles are written by Spark's shortest exact form.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header line; NULL becomes an empty field."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
