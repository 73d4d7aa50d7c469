"""Streaming sources for landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def line_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Lines of text files landing in ``folder`` and its sub-folders as a stream of ``(file, value)``.

    Large files are read in splits.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(folder).select(F.col("_metadata.file_path").alias("file"), "value")


def file_stream(spark: SparkSession, folder: str, max_files: int = 1000) -> DataFrame:
    """Paths of files landing in ``folder`` and its sub-folders, at most ``max_files`` in a batch.

    Nothing of the files is read: a job that needs a whole batch at once, to number its
    lines say, reads the files itself.
    """
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", True).option("maxFilesPerTrigger", max_files)
    return reader.schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY").load(folder).select("path")


def field_file_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The integer ``field`` of headerless CSV files landing in ``folder``, comment lines skipped."""
    reader = spark.readStream.schema("field INT").option("header", False).option("quote", "").option("comment", "#")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.option("recursiveFileLookup", True).csv(folder)
