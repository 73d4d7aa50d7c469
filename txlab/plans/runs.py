"""The runs table: evaluated training runs, and promotion replays over it.

Runs are rows of an append-only Parquet table with the run id, experiment,
name, finish time, metrics, chosen parameters, model path and whether the
run was offered for promotion.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlab.operators.metrics import evaluate
from txlab.operators.promotion import current_aliases as aliases
from txlab.operators.promotion import promotion_history as history
from txlab.sources.files import table

RUN_COLUMNS = ["run_id", "experiment", "run_name", "finished_at", "rows", "auc", "accuracy", "f1"]
RUN_SCHEMA = (
    "run_id STRING, experiment STRING, run_name STRING, finished_at TIMESTAMP, rows BIGINT, auc DOUBLE, accuracy DOUBLE,"
    " f1 DOUBLE, best_num_trees INT, best_max_depth INT, model_path STRING, registered INT"
)


def log_run(
    quality: DataFrame,
    experiment: str,
    run_name: str,
    runs_path: str,
    num_trees: int | None = None,
    max_depth: int | None = None,
    model_path: str | None = None,
    registered: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Append a run with its parameters and its one-row ``quality`` to the runs table; returns the logged row."""
    spark, run_id = quality.sparkSession, run_id or uuid.uuid4().hex
    q = quality.first()
    finished = datetime.now(timezone.utc)
    row = (run_id, experiment, run_name, finished, q["rows"], q["auc"], q["accuracy"], q["f1"])
    row += (num_trees, max_depth, model_path, int(registered))
    spark.createDataFrame([row], RUN_SCHEMA).write.mode("append").parquet(runs_path)
    return spark.read.schema(RUN_SCHEMA).parquet(runs_path).where(F.col("run_id") == run_id)


def record_run(
    predictions: DataFrame,
    experiment: str,
    run_name: str,
    runs_path: str,
    score: str = "score",
    prediction: str = "prediction",
    label: str = "label",
    **parameters,
) -> DataFrame:
    """Evaluate predictions, append the run to the runs table and return the logged row.

    ``parameters`` are those of :func:`log_run`.
    """
    quality = evaluate(predictions, score, prediction, label)
    return log_run(quality, experiment, run_name, runs_path, **parameters).select(*RUN_COLUMNS)


def promotion_history(spark: SparkSession, folder: str) -> DataFrame:
    """Replay promotion over the logged runs: version, alias and AUC gain per registered run."""
    h = history(table(spark, folder, "model_runs"))
    return h.select("model_name", "version", "run_id", "finished_at", "auc", "alias", "best_before", "gain_pct")


def current_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Current champion and challenger of every model, with their metrics."""
    return aliases(table(spark, folder, "model_runs"))


_REGISTERED = """(SELECT DISTINCT * FROM model_runs WHERE registered = 1 AND auc IS NOT NULL)"""
PROMOTION_HISTORY_SQL = f"""
WITH r AS (SELECT *, experiment || '_model' AS model_name FROM {_REGISTERED}),
v AS (SELECT *, CAST(row_number() OVER w AS INTEGER) AS version,
             max(auc) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
      FROM r WINDOW w AS (PARTITION BY model_name ORDER BY finished_at, run_id))
SELECT model_name, version, run_id, finished_at, auc,
       CASE WHEN best_before IS NULL OR auc > best_before THEN 'champion' ELSE 'challenger' END AS alias,
       best_before,
       CASE WHEN best_before IS NOT NULL AND auc > best_before AND best_before <> 0
            THEN 100 * (auc - best_before) / best_before END AS gain_pct
FROM v"""
CURRENT_ALIASES_SQL = f"""
WITH h AS ({PROMOTION_HISTORY_SQL}),
m AS (SELECT h.*, r.accuracy, r.f1 FROM h JOIN {_REGISTERED} r USING (run_id)),
k AS (SELECT *, row_number() OVER (PARTITION BY model_name, alias ORDER BY version DESC) AS rk FROM m)
SELECT model_name, alias, version, run_id, finished_at, auc, accuracy, f1 FROM k WHERE rk = 1"""
