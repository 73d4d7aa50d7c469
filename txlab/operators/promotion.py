"""Model promotion as a replay over the runs table.

Every registered run with a metric becomes the next version of its
experiment's model.  A version is champion if it is the first or beats
every earlier version strictly; otherwise it is challenger (ties too).
A runs table holds one row per training run, so it stays small next to
the data the runs were trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def registered_runs(runs: DataFrame, metric: str = "auc") -> DataFrame:
    """Registered runs with a metric, exact copies once, with their model name."""
    return (
        runs.distinct()
        .where((F.col("registered") == 1) & F.col(metric).isNotNull())
        .withColumn("model_name", F.concat(F.col("experiment"), F.lit("_model")))
    )


def promotion_history(runs: DataFrame, metric: str = "auc") -> DataFrame:
    """Version, alias, best earlier metric and percent gain of every registered run."""
    r = registered_runs(runs, metric)
    order = Window.partitionBy("model_name").orderBy("finished_at", "run_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumns(
        {
            "version": F.row_number().over(order).cast("int"),
            "best_before": F.max(metric).over(earlier),
        }
    )
    champion = F.col("best_before").isNull() | (F.col(metric) > F.col("best_before"))
    alias = F.when(champion, "champion").otherwise("challenger")
    gain = F.when(
        champion & F.col("best_before").isNotNull(),
        F.try_divide((F.col(metric) - F.col("best_before")) * 100.0, F.col("best_before")),
    )
    return r.withColumns({"alias": alias, "gain_pct": gain})


def current_aliases(runs: DataFrame, metric: str = "auc") -> DataFrame:
    """The newest holder of each alias of each model, with its metrics."""
    h = promotion_history(runs, metric)
    best = h.groupBy("model_name", "alias").agg(
        F.max_by(F.struct("version", "run_id", "finished_at", "auc", "accuracy", "f1"), F.col("version")).alias("__r")
    )
    return best.select("model_name", "alias", *[F.col(f"__r.{c}").alias(c) for c in ["version", "run_id", "finished_at", "auc", "accuracy", "f1"]])
