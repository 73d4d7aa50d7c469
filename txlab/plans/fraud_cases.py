"""Fraudulent transactions grouped into cases for investigation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlab.operators.components import connected_components
from txlab.plans.transactions import clean_transactions
from txlab.sources.files import table
from txlab.sources.storage import fresh_dir

DAY = 86_400_000_000  # microseconds


def links_within_a_day(rows: DataFrame, key: str) -> DataFrame:
    """Links ``(a, b)`` that connect the same transactions as linking all with equal ``key`` at most 24 hours apart.

    Transactions of one UTC day are all that close, so each is linked to one of them; then
    only the last of a day and the first of the next day need a look.
    """
    at = rows.select(F.col("transaction_id").alias("a"), key, F.unix_micros("tx_datetime").alias("at")).withColumn("day", F.floor(F.col("at") / DAY))
    in_day = at.select("a", F.min("a").over(Window.partitionBy(key, "day")).alias("b"))
    days = at.groupBy(key, "day").agg(F.min("a").alias("a"), F.min("at").alias("first"), F.max("at").alias("last"))
    earlier = Window.partitionBy(key).orderBy("day")
    days = days.select("a", F.lag("a").over(earlier).alias("b"), (F.col("first") - F.lag("last").over(earlier)).alias("gap"))
    return in_day.union(days.where(F.col("gap") <= DAY).select("a", "b"))


def with_case(fraud: DataFrame) -> DataFrame:
    """Add ``case_id``, the smallest transaction_id of all transactions connected through customers or terminals."""
    links = reduce(DataFrame.union, [links_within_a_day(fraud, key) for key in ("customer_id", "terminal_id")])
    cases = connected_components(links).select(F.col("a").alias("transaction_id"), F.col("b").alias("case_id"))
    case = F.coalesce("case_id", "transaction_id").alias("case_id")
    return fraud.join(cases, "transaction_id", "left").select(*fraud.columns, case)


def fraud_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Write every clean fraudulent transaction with its case, and return one row per case."""
    fraud = clean_transactions(table(spark, folder, "tx_lines")).where("tx_fraud = 1")
    path = fresh_dir(spark, "fraud-cases")
    fraud.write.parquet(f"{path}/fraud")
    with_case(spark.read.schema(fraud.schema).parquet(f"{path}/fraud")).write.parquet(f"{path}/cases")
    return spark.read.parquet(f"{path}/cases").groupBy("case_id").agg(
        F.min("tx_datetime").alias("first_time"),
        F.max("tx_datetime").alias("last_time"),
        F.count("*").alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("terminal_id").alias("terminals"),
        F.sum("tx_amount").alias("total_amount"),
    )
