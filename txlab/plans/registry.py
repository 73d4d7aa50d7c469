"""The stored model registry: one row per version of every model.

The registry is a versioned table, so readers always see a finished state.
Registering continues from the stored versions: a version keeps its number
and run for ever, and a run that is registered again changes nothing.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlab.operators.promotion import registered_runs
from txlab.sources.files import table
from txlab.sources.storage import fresh_dir
from txlab.sources.versions import read_latest, update_latest

COLUMNS = ["model_name", "version", "run_id", "finished_at", "model_path", "auc", "best_num_trees", "best_max_depth"]
SCHEMA = (
    "model_name STRING, version INT, run_id STRING, finished_at TIMESTAMP, model_path STRING, auc DOUBLE,"
    " best_num_trees INT, best_max_depth INT, took STRING"
)


def register_runs(runs: DataFrame, registry: str) -> None:
    """Add registered runs with an AUC to the registry as their models' next versions.

    Within one call runs are ordered by finish time.  A version takes the
    champion alias if it beats every earlier version, else the challenger alias.  Several
    jobs may register at once; each continues from what the others stored.
    """
    def add(stored: DataFrame | None) -> DataFrame:
        stored = spark.createDataFrame([], SCHEMA) if stored is None else stored
        new = registered_runs(runs).join(stored.select("run_id"), "run_id", "left_anti")
        known = stored.groupBy("model_name").agg(F.max("version").alias("last"), F.max("auc").alias("best"))
        order = Window.partitionBy("model_name").orderBy("finished_at", "run_id")
        earlier = F.max("auc").over(order.rowsBetween(Window.unboundedPreceding, -1))
        best = F.greatest("best", earlier)  # NULL only where both are
        versions = new.join(known, "model_name", "left").select(
            "*",
            (F.coalesce("last", F.lit(0)) + F.row_number().over(order)).cast("int").alias("version"),
            F.when(best.isNull() | (F.col("auc") > best), "champion").otherwise("challenger").alias("took"),
        )
        return stored.unionByName(versions.select(*COLUMNS, "took"))

    spark = runs.sparkSession
    update_latest(spark, registry, add)


def read_registry(spark: SparkSession, registry: str) -> DataFrame:
    """Every version with the alias it holds now: an alias belongs to the last version that took it."""
    stored = read_latest(spark, registry)
    last = Window.partitionBy("model_name", "took")
    holds = F.col("version") == F.max("version").over(last)
    return stored.select(*COLUMNS, F.when(holds, F.col("took")).alias("alias"))


def champion_path(spark: SparkSession, registry: str, model_name: str) -> str | None:
    """Where the current champion of a model is saved."""
    row = read_registry(spark, registry).where((F.col("model_name") == model_name) & (F.col("alias") == "champion")).first()
    return row["model_path"] if row else None


def model_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Register the logged runs day by day and return the stored registry."""
    runs, registry = table(spark, folder, "model_runs"), fresh_dir(spark, "registry")
    micros = F.unix_micros("finished_at")
    day = F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int"))
    first, last = runs.agg(F.min(day), F.max(day)).first()
    register_runs(runs.where("false"), registry)
    for i in range((last - first).days + 1 if first else 0):
        register_runs(runs.where(day == F.lit(first + timedelta(days=i))), registry)
    return read_registry(spark, registry)
