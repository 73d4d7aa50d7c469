"""Lines that many documents share, such as menus and licences, dropped from all but one document."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlab.llm.skew import join_facts
from txlab.sources import fresh_dir, table

BLANKS = " \t\n\v\f\r"


def _numbered_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """Place and 128-bit hash (``a``, ``b``) of every line whose normal form has ``least_chars`` or more."""
    normal = F.translate(F.btrim("line", F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("position", "line"))
    keys = lines.withColumn("key", normal).where(F.length("key") >= least_chars)
    return keys.select("doc_id", "version", "position", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"))


def _without(lines: Column, lost: Column) -> Column:
    """An array without the elements at the ascending positions ``lost``: the runs between them, put together."""
    edges = F.concat(F.array(F.lit(-1)), lost, F.array(F.size(lines)))
    run = lambda i: F.slice(lines, F.get(edges, i) + 2, F.get(edges, i + 1) - F.get(edges, i) - 1)
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(lost)), run))


def drop_shared_lines(docs: DataFrame, documents: int = 3, least_chars: int = 20) -> DataFrame:
    """Texts of ``docs(doc_id, text, ...)`` without the lines that ``documents`` or more of them share.

    Lines are compared without ASCII white space at their ends and with A-Z in lower case;
    those shorter than ``least_chars`` always stay.  A shared line stays in the largest
    doc_id that holds it, each time it occurs there.

    Returns doc_id, n_lines (before dropping), n_dropped and text, one row per row.  A NULL
    text is an empty one and has one empty line.  Rows that share a doc_id count as one
    document.  Rows without a doc_id don't count, and lose what others share.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = _numbered_lines(docs, least_chars)
    found = lines.groupBy("a", "b").agg(
        F.count_distinct("doc_id").alias("n_documents"), F.max("doc_id").alias("last_id"), F.count("*").alias("n")
    )
    path = fresh_dir(spark, "shared-lines")
    found.where(F.col("n_documents") >= documents).write.parquet(path)
    shared = spark.read.schema(found.schema).parquet(path)
    lost = (
        join_facts(lines, shared, ["a", "b"], "n")
        .where(~F.col("doc_id").eqNullSafe(F.col("last_id")))
        .groupBy(F.col("doc_id").alias("of"), F.col("version").alias("lost_version"))
        .agg(F.sort_array(F.collect_set("position")).alias("lost"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("lost_version"))
    parts = F.split("text", "\n")
    return docs.join(lost, same, "left").select(
        "doc_id",
        F.size(parts).cast("long").alias("n_lines"),
        F.coalesce(F.size("lost"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("lost").isNull(), F.col("text")).otherwise(F.array_join(_without(parts, F.col("lost")), "\n")).alias("text"),
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document has and loses, and a digest of what stays."""
    kept = drop_shared_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
