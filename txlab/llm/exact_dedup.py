"""Exact duplicate texts, found without ever gathering a group of copies in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlab.llm.skew import join_facts
from txlab.llm.text import SPACE
from txlab.sources import fresh_dir, table


def _with_content(docs: DataFrame) -> DataFrame:
    content = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " ")
    return docs.select("doc_id", content.alias("content")).withColumn("text_sha256", F.sha2("content", 256))


def duplicate_groups(docs: DataFrame, salts: int = 16) -> DataFrame:
    """One row per distinct text of ``docs(doc_id, text)``: text_sha256, n_bytes, keep_id, group_size.

    Copies are combined three times, each time by digest and full content: inside
    each map task, among the tasks that share a salt, and among the salts.  A text
    that makes up a third of all rows thus leaves every task as one row.
    """
    salted = (
        _with_content(docs)
        .groupBy("text_sha256", "content", (F.spark_partition_id() % salts).alias("salt"))
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return (
        salted.groupBy("text_sha256", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .select("text_sha256", F.octet_length("content").alias("n_bytes"), "keep_id", "group_size")
    )


def exact_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """For every row of ``docs(doc_id, text, ...)`` the row that stays for its text.

    Returns doc_id, keep_id, group_size, kept, text_sha256.  Texts are equal when they
    are identical after each run of ASCII white space becomes one space; a NULL text
    equals an empty one.  The smallest doc_id stays.  Rows that repeat a doc_id each
    count in group_size and share one verdict.  A NULL doc_id stays only in a group
    without any other id.  An empty table gives an empty result.
    """
    spark, groups, path = docs.sparkSession, duplicate_groups(docs, salts), fresh_dir(docs.sparkSession, "texts")
    groups.write.parquet(path)
    groups = spark.read.schema(groups.schema).parquet(path)
    rows = _with_content(docs).select("doc_id", "text_sha256", F.octet_length("content").alias("n_bytes"))
    return join_facts(rows, groups, ["text_sha256", "n_bytes"], "group_size").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns unchanged.

    Rows that repeat both the text and the doc_id that stays are reduced to one.
    """
    content = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " ")
    named = lambda doc_id: F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("id")
    rows = docs.select(
        F.struct("*").alias("row"), F.sha2(content, 256).alias("digest"), F.octet_length(content).alias("size"), named("doc_id")
    )
    groups = duplicate_groups(docs, salts)
    stays = groups.select(F.col("text_sha256").alias("digest"), F.col("n_bytes").alias("size"), named("keep_id"))
    # With the id in the key the copies of a text are spread, and the last step needs no other shuffle.
    key = ["digest", "size", "id"]
    return rows.join(stays, key, "left_semi").dropDuplicates(key).select("row.*")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(table(spark, folder, "documents"))
