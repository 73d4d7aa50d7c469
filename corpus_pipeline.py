"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, folder)`` and returns what is left of ``docs``; the last
returns the packed sequences.  ``python corpus_pipeline.py FOLDER OUTPUT`` runs them all
over ``FOLDER/documents.parquet``.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from txlab.llm import exact_dedup, near_dedup, packing, quality_rules, secret_scan
from txlab.sources import fresh_dir, table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break the quality rules."""
    return quality_rules.drop_low_quality(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts."""
    return secret_scan.redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next reads it."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        result, path = stage(spark, docs, folder), fresh_dir(spark, "stage")
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
