"""The fraud model judged on what came after its training data: week by week, and on the newest transactions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlab.functions.derived import fill_missing
from txlab.operators.metrics import evaluate
from txlab.plans.runs import log_run, record_run
from txlab.plans.training import DEFAULT_DEPTH, DEFAULT_TREES, LABEL, complete_rows, feature_columns, fit_classifier, load_model, save_model, score
from txlab.plans.transaction_history import transaction_history_features
from txlab.sources.files import from_rows, table
from txlab.sources.storage import fresh_dir

TEST_WEEKS = [datetime(2025, 2, day, tzinfo=timezone.utc) for day in (10, 17, 24)]
#: Transactions from here on are new.
SCORED_FROM = datetime(2025, 2, 24, tzinfo=timezone.utc)
HISTORY_FEATURES = ["tx_amount", "customer_tx_1d", "customer_tx_7d", "customer_mean_amount_7d", "terminal_tx_7d", "terminal_fraud_rate_7d"]
RESULT = "week_start DATE, train_rows BIGINT, test_rows BIGINT, auc DOUBLE, accuracy DOUBLE, f1 DOUBLE"


def _labels(rows: DataFrame, label: str) -> tuple:
    """Number of rows, and the smallest and greatest label."""
    return tuple(rows.agg(F.count("*"), F.min(label), F.max(label)).first())


def backtest(df: DataFrame, weeks: list[datetime], runs: str, timestamp: str = "timestamp") -> DataFrame:
    """For each week fit the default forest on all earlier rows, evaluate it on the week's and log the run at ``runs``.

    Rows lacking a feature are left out.  Metrics are NULL without test rows or where the
    training rows have a single label.
    """
    spark, features = df.sparkSession, feature_columns(df)
    rows, out = complete_rows(df, features), []
    for start in weeks:
        train = rows.where(F.col(timestamp) < F.lit(start))
        test = rows.where((F.col(timestamp) >= F.lit(start)) & (F.col(timestamp) < F.lit(start + timedelta(days=7))))
        (n_train, least, most), n_test = _labels(train, LABEL), test.count()
        if n_test and least != most:
            scored = score(fit_classifier(train, features=features), test)
            quality = evaluate(scored, "probability", "prediction", LABEL)
        else:
            quality = spark.createDataFrame([(n_test, None, None, None)], "rows BIGINT, auc DOUBLE, accuracy DOUBLE, f1 DOUBLE")
        run = log_run(quality, "backtest", f"{start:%Y-%m-%d}", runs, DEFAULT_TREES, DEFAULT_DEPTH).first()
        out.append((start.date(), n_train, n_test, run["auc"], run["accuracy"], run["f1"]))
    return from_rows(spark, out, RESULT)


def backtest_fraud_model(spark: SparkSession, folder: str) -> DataFrame:
    """How well a model trained on everything before a week does in that week, for three weeks."""
    return backtest(table(spark, folder, "card_tx"), TEST_WEEKS, fresh_dir(spark, "runs"))


def score_since(rows: DataFrame, start: datetime, path: str) -> DataFrame:
    """Train on clean transactions with their history from before ``start`` and score the others.

    Model, logged run and scored rows are written below ``path``.  Missing history counts
    as 0.  Where all training rows share a label it is every row's probability.
    """
    transaction = [c for c in rows.columns if not c.startswith(("customer_tx", "customer_mean", "terminal_tx", "terminal_fraud"))]
    rows = rows.withColumns(fill_missing([(c, t) for c, t in rows.dtypes if c in HISTORY_FEATURES]))
    train, new = rows.where(F.col("tx_datetime") < F.lit(start)), rows.where(F.col("tx_datetime") >= F.lit(start))
    n, least, most = _labels(train, "tx_fraud")
    if n and least != most:
        save_model(fit_classifier(train.withColumnRenamed("tx_fraud", LABEL), features=HISTORY_FEATURES), f"{path}/model")
        scored = score(load_model(f"{path}/model"), new)
    else:
        known = F.lit(least)
        scored = new.withColumns({"probability": known.cast("double"), "prediction": known.cast("int")})
    scored.select(*transaction, "probability", "prediction").write.parquet(f"{path}/scores")
    scores = rows.sparkSession.read.parquet(f"{path}/scores")
    record_run(
        scores, "new_transactions", f"{start:%Y-%m-%d}", f"{path}/runs", "probability", "prediction", "tx_fraud",
        num_trees=DEFAULT_TREES, max_depth=DEFAULT_DEPTH, model_path=f"{path}/model",
    )
    return scores


def score_new_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """From raw transaction files to fraud scores of the newest week."""
    path = fresh_dir(spark, "new-transactions")
    transaction_history_features(spark, folder).write.parquet(f"{path}/history")
    return score_since(spark.read.parquet(f"{path}/history"), SCORED_FROM, path)
