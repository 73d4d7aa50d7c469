"""Fraud-model jobs over the labelled transaction table (``card_tx``).

Split by a seeded hash of the transaction id, choose numeric feature
columns, standardize by the training rows, fit a random forest (or a
logistic regression), tune it by cross-validation, score, evaluate, save
and promote.  Each public function of ``(spark, folder)`` runs one named
job over the tables in ``folder``.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlab.operators.metrics import evaluate, roc_auc, with_below
from txlab.operators.profile import class_balance as balance, null_profile as nulls
from txlab.operators.sampling import fold_of, sample_exact, shuffle_with_ids, split_side
from txlab.plans.registry import champion_path, read_registry, register_runs
from txlab.plans.runs import log_run
from txlab.sources.files import read_inferred_csv, table, write_csv
from txlab.sources.storage import fresh_dir
from txlab.sources.versions import read_latest

LABEL = "fraud"
KEY = "transaction_id"
SEED = 42
TRAIN_SHARE = 0.8
# Search grid of the forest: number of trees and maximum depth.
GRID_TREES = (10, 20)
GRID_DEPTH = (5, 10)
FOLDS = 3
DEFAULT_TREES, DEFAULT_DEPTH = 10, 5
MODEL_TYPES = ("rf", "lr")

log = logging.getLogger(__name__)

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType, T.BooleanType)


def feature_columns(df: DataFrame, label: str = LABEL, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric and boolean columns other than the label and ``exclude``, in table order."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, _NUMERIC) and f.name != label and f.name not in exclude
    ]


def with_side(df: DataFrame, key: str = KEY, seed: int = SEED) -> DataFrame:
    """Add ``side``: ``train`` or ``test``, about 80/20, fixed by the key and seed."""
    return df.withColumn("side", split_side(key, (TRAIN_SHARE, 1 - TRAIN_SHARE), ("train", "test"), seed))


def complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows with every feature present (NaN counts as missing)."""
    types = dict(df.dtypes)
    ok = F.lit(True)
    for c in features:
        cond = F.col(c).isNotNull()
        if types[c] in ("float", "double"):
            cond = cond & ~F.isnan(F.col(c))
        ok = ok & cond
    return df.where(ok)


def standardize(train: DataFrame, df: DataFrame, features: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Centre and scale ``features`` by the training mean and sample standard deviation.

    Statistics use non-NULL training values; a constant column gives 0 and
    a NULL value stays NULL.  The statistics are one small row.
    """
    stats = train.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in features],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}") for c in features],
    ).first()
    cols = {}
    for c in features:
        mean, std = stats[f"m_{c}"], stats[f"s_{c}"]
        centred = F.col(c).cast("double") - F.lit(mean)
        z = F.lit(0.0) if not std else centred / F.lit(std)
        cols[f"{prefix}{c}"] = F.when(F.col(c).isNotNull(), z)
    return df.withColumns(cols)


def classifier_pipeline(
    features: Sequence[str],
    model_type: str = "rf",
    num_trees: int = DEFAULT_TREES,
    max_depth: int = DEFAULT_DEPTH,
    seed: int = SEED,
    label: str = LABEL,
) -> Pipeline:
    """Assembler -> scaler (training mean and sample deviation) -> classifier."""
    if model_type not in MODEL_TYPES:
        raise ValueError(f"model type must be one of {MODEL_TYPES}, not {model_type!r}")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features_raw", handleInvalid="error")
    scaler = StandardScaler(inputCol="features_raw", outputCol="features", withMean=True, withStd=True)
    if model_type == "rf":
        model = RandomForestClassifier(
            featuresCol="features", labelCol=label, numTrees=num_trees, maxDepth=max_depth, seed=seed
        )
    else:
        model = LogisticRegression(featuresCol="features", labelCol=label, regParam=0.0, maxIter=100)
    return Pipeline(stages=[assembler, scaler, model])


def fit_classifier(train: DataFrame, model_type: str = "rf", seed: int = SEED, features: Sequence[str] | None = None) -> PipelineModel:
    """Fit assembler -> scaler -> classifier (forest of 10 trees of depth 5, or logistic)."""
    return classifier_pipeline(features or feature_columns(train), model_type, seed=seed).fit(train)


def tune(train: DataFrame, features: Sequence[str] | None = None, seed: int = SEED, parallelism: int = 4):
    """Cross-validate the forest grid, refit the best point on all of ``train``.

    Returns the fitted model, the chosen ``(num_trees, max_depth)`` and every
    point's mean AUC.
    """
    features = list(features or feature_columns(train))
    results = cross_validate(train, features, seed=seed, parallelism=parallelism)
    n, d = choose(results)
    return classifier_pipeline(features, "rf", n, d, seed).fit(train), (n, d), results


def save_model(model: PipelineModel, path: str) -> None:
    """Overwrite the saved pipeline at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` (of class 1) and ``prediction`` (probability > 0.5)."""
    scored = model.transform(df)
    p = vector_to_array(F.col("probability"))[1]
    return scored.withColumns({"probability": p, "prediction": (p > 0.5).cast("int")}).drop(
        "features_raw", "features", "rawPrediction"
    )


def prepared(df: DataFrame, features: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame, list[str]]:
    """Train and test rows with complete features, and the feature names."""
    features = list(features or feature_columns(df))
    rows = complete_rows(with_side(df), features)
    return rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test"), features


def fit_and_report(df: DataFrame, model_type: str = "rf") -> DataFrame:
    """Fit on the train side, report train/test rows, holdout AUC and accuracy."""
    train, test, features = prepared(df)
    train = train.persist()
    model = fit_classifier(train, model_type, features=features)
    scored = score(model, test)
    quality = evaluate(scored, "probability", "prediction", LABEL)
    n_train = train.count()
    train.unpersist()
    return quality.select(
        F.lit(n_train).cast("bigint").alias("train_rows"),
        F.col("rows").alias("test_rows"),
        "auc",
        "accuracy",
    )


def cross_validate(
    train: DataFrame,
    features: Sequence[str],
    trees: Sequence[int] = GRID_TREES,
    depths: Sequence[int] = GRID_DEPTH,
    folds: int = FOLDS,
    seed: int = SEED,
    parallelism: int = 4,
) -> list[tuple[int, int, float]]:
    """Mean held-out exact AUC of every grid point over hashed folds.

    The grid-point and fold fits are independent Spark jobs; up to
    ``parallelism`` of them run at once over the cached training rows.
    """
    data = train.withColumn("__fold", fold_of(KEY, folds, seed)).persist()
    tasks = [(n, d, k) for n in trees for d in depths for k in range(folds)]

    def held_out_auc(task):
        n, d, k = task
        model = classifier_pipeline(features, "rf", n, d, seed).fit(data.where(F.col("__fold") != k))
        scored = score(model, data.where(F.col("__fold") == k))
        return roc_auc(scored, "probability", LABEL).first()["auc"]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        aucs = dict(zip(tasks, pool.map(held_out_auc, tasks)))
    data.unpersist()
    results = []
    for n in trees:
        for d in depths:
            known = [aucs[(n, d, k)] for k in range(folds) if aucs[(n, d, k)] is not None]
            results.append((n, d, sum(known) / len(known) if known else None))
    return results


def choose(results: list[tuple[int, int, float]]) -> tuple[int, int]:
    """Greatest mean AUC; ties go to fewer trees, then smaller depth."""
    best = sorted(results, key=lambda r: (-(r[2] if r[2] is not None else float("-inf")), r[0], r[1]))[0]
    return best[0], best[1]


# ---------------------------------------------------------------------------
# Named jobs over card_tx


def _card(spark, folder) -> DataFrame:
    return table(spark, folder, "card_tx")


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every column of the labelled table."""
    return nulls(_card(spark, folder))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, fraud rows and fraud percentage."""
    return balance(_card(spark, folder), LABEL)


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the labelled table."""
    return _card(spark, folder).limit(n)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """The side of every labelled transaction, fixed by its id and the seed."""
    return with_side(_card(spark, folder)).select(KEY, "side")


def training_split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and fraud rows of the whole table and of each side."""
    df = with_side(_card(spark, folder))
    sides = df.groupBy(F.col("side").alias("part")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("positives")
    )
    whole = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("positives")).select(
        F.lit("all").alias("part"), "rows", "positives"
    )
    return whole.unionByName(sides)


def sample_training_share(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 80% sample written as CSV (with the holdout as its own table); returns the sample."""
    df = _card(spark, folder)
    sample, rest = sample_exact(df, KEY, TRAIN_SHARE, SEED)
    out = fresh_dir(spark, "training-sample")
    write_csv(sample, f"{out}/train_csv")
    rest.write.mode("overwrite").parquet(f"{out}/holdout")
    back = read_inferred_csv(spark, f"{out}/train_csv")
    return back.select(*[F.col(f.name).cast(f.dataType) for f in df.schema.fields])


def holdout_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left out of the exact 80% sample."""
    return sample_exact(_card(spark, folder), KEY, TRAIN_SHARE, SEED)[1]


def renumber_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """New gap-free ids in a seeded random order."""
    df = _card(spark, folder).select(KEY)
    return shuffle_with_ids(df, KEY, SEED, "tx_%08d", "new_id").select(
        F.col(KEY).alias("old_transaction_id"), F.col("new_id").alias(KEY)
    )


def select_feature_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The model's feature columns in table order."""
    names = feature_columns(_card(spark, folder))
    return spark.createDataFrame(list(enumerate(names, start=1)), "position INT, column_name STRING")


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """The ten features centred and scaled over the whole table."""
    df = _card(spark, folder)
    features = feature_columns(df)
    return standardize(df, df, features).select(KEY, *[f"z_{c}" for c in features])


def export_transactions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table as CSV with a header and read it back with inferred types."""
    df = _card(spark, folder)
    out = fresh_dir(spark, "export-csv")
    write_csv(df, out)
    back = read_inferred_csv(spark, out)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in df.schema.fields])


def fit_forest_default(spark: SparkSession, folder: str) -> DataFrame:
    """Default forest (10 trees, depth 5) with holdout AUC and accuracy."""
    return fit_and_report(_card(spark, folder), "rf")


def fit_logistic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Unregularized logistic regression with holdout AUC and accuracy."""
    return fit_and_report(_card(spark, folder), "lr")


def tune_forest(spark: SparkSession, folder: str) -> DataFrame:
    """3-fold cross-validation over the grid; the chosen point is refitted on all train rows."""
    train, _, features = prepared(_card(spark, folder))
    train = train.persist()
    _, (n, d), results = tune(train, features)
    train.unpersist()
    rows = [(a, b, m, (a, b) == (n, d)) for a, b, m in results]
    return spark.createDataFrame(rows, "num_trees INT, max_depth INT, mean_auc DOUBLE, chosen BOOLEAN")


def score_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Score test rows with the saved-and-reloaded default forest; the scores are written as a table."""
    train, test, features = prepared(_card(spark, folder))
    out = fresh_dir(spark, "scoring")
    classifier_pipeline(features).fit(train).write().overwrite().save(f"{out}/model")
    model = PipelineModel.load(f"{out}/model")
    scored = score(model, test).select(KEY, "probability", "prediction")
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def score_drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily view of the default model on its test rows: rows, mean fraud probability,
    predicted and actual fraud rates, by UTC day of the transaction time."""
    train, test, features = prepared(_card(spark, folder))
    scored = score(classifier_pipeline(features).fit(train), test)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    return scored.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("prediction").cast("double")).alias("predicted_rate"),
        F.avg(F.col(LABEL).cast("double")).alias("fraud_rate"),
    )


def retrain(
    df: DataFrame,
    experiment: str,
    model_path: str,
    runs_path: str,
    registry: str | None = None,
    run_name: str | None = None,
    model_type: str = "rf",
) -> DataFrame:
    """Scheduled retraining: split, check NULLs, tune, evaluate, save, log and promote.

    The forest is tuned over the grid by cross-validation and refitted on all
    training rows; the logistic model is fitted as is.  The newest model always
    overwrites ``model_path``; the run is appended to the Parquet runs table at
    ``runs_path``.  With a ``registry`` the run becomes its model's next version, with
    a model folder of its own there, and champion when its AUC beats every earlier
    version's.  Returns the run's summary row.
    """
    spark = df.sparkSession
    features = feature_columns(df)
    for r in nulls(df.select(*features)).collect():
        if r["nulls"]:
            log.warning("feature %s has %d NULL values; those rows are left out", r["column_name"], r["nulls"])
    train, test, _ = prepared(df, features)
    train = train.persist()
    if model_type == "rf":
        model, (n, d), _ = tune(train, features)
    else:
        n, d = None, None
        model = fit_classifier(train, model_type, features=features)
    n_train = train.count()
    train.unpersist()
    save_model(model, model_path)
    run_id = uuid.uuid4().hex
    kept = f"{registry}/models/{run_id}" if registry else model_path
    if registry:
        save_model(model, kept)
    quality = evaluate(score(model, test), "probability", "prediction", LABEL)
    name = run_name or f"{model_type}_{datetime.now(timezone.utc):%Y%m%d_%H%M}"
    run = log_run(quality, experiment, name, runs_path, n, d, kept, registry is not None, run_id)
    alias = None
    if registry:
        register_runs(run, f"{registry}/versions")
        alias = read_latest(spark, f"{registry}/versions").where(F.col("run_id") == run_id).first()["took"]
    return run.select(
        "experiment",
        F.lit(n_train).cast("bigint").alias("train_rows"),
        F.col("rows").alias("test_rows"),
        "best_num_trees",
        "best_max_depth",
        "auc",
        "accuracy",
        "f1",
        F.lit(alias).cast("string").alias("alias"),
    )


def load_champion(spark: SparkSession, registry: str, experiment: str) -> PipelineModel | None:
    """The current champion of an experiment that :func:`retrain` registers."""
    path = champion_path(spark, f"{registry}/versions", f"{experiment}_model")
    return load_model(path) if path else None


def retrain_fraud_model(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain the fraud_detection model over card_tx as the next version after the runs logged so far."""
    out = fresh_dir(spark, "retrain")
    register_runs(table(spark, folder, "model_runs"), f"{out}/registry/versions")
    return retrain(_card(spark, folder), "fraud_detection", f"{out}/model", f"{out}/runs", f"{out}/registry")


def score_with_champion(spark: SparkSession, folder: str) -> DataFrame:
    """Register a logistic model and a forest, then score every transaction with the champion.

    Rows that lack a feature have no probability.  The scores are written as a table.
    """
    card, out = _card(spark, folder), fresh_dir(spark, "champion")
    train, test, features = prepared(card)
    for model_type in ("lr", "rf"):
        model, path = fit_classifier(train, model_type, features=features), f"{out}/models/{model_type}"
        save_model(model, path)
        trees, depth = (DEFAULT_TREES, DEFAULT_DEPTH) if model_type == "rf" else (None, None)
        quality = evaluate(score(model, test), "probability", "prediction", LABEL)
        register_runs(log_run(quality, "fraud_detection", model_type, f"{out}/runs", trees, depth, path, True), f"{out}/versions")
    best = read_registry(spark, f"{out}/versions").where("alias = 'champion'").first()
    scored = score(load_model(best["model_path"]), complete_rows(card, features)).select(KEY, "probability", "prediction")
    result = card.select(KEY).join(scored, KEY, "left").select(KEY, F.lit(best["version"]).alias("version"), "probability", "prediction")
    result.write.parquet(f"{out}/scores")
    return spark.read.schema(result.schema).parquet(f"{out}/scores")


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Per probability decile of the default forest's test rows: rows, mean probability and fraud rate.

    A row's decile follows from the share of test rows with a smaller probability, so
    equal probabilities share one.
    """
    train, test, features = prepared(_card(spark, folder))
    scored = score(classifier_pipeline(features).fit(train), test)
    per_score = scored.groupBy("probability").agg(
        F.count("*").alias("n"), F.count_if(F.col(LABEL) == 1).alias("fraud")
    )
    below = with_below(per_score, "probability", ["n"])
    total = scored.agg(F.count("*")).first()[0]
    decile = (1 + F.floor(10 * F.col("n_below") / total)).cast("int")
    return below.groupBy(decile.alias("decile")).agg(
        F.sum("n").alias("rows"),
        (F.sum(F.col("probability") * F.col("n")) / F.sum("n")).alias("mean_probability"),
        (F.sum("fraud") / F.sum("n")).alias("fraud_rate"),
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the jobs whose result is fixed by the input.

_FEATURES = [
    "amount", "hour_of_day", "day_of_week", "distance_from_home", "distance_from_last_transaction",
    "ratio_to_median_purchase_price", "repeat_retailer", "used_chip", "used_pin_number", "online_order",
]
_CARD_COLUMNS = ["transaction_id", "timestamp"] + _FEATURES + ["fraud"]
EXPORT_TRANSACTIONS_CSV_SQL = "SELECT * FROM card_tx"
SELECT_FEATURE_COLUMNS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i}, '{c}')" for i, c in enumerate(_FEATURES, start=1)
) + ") t(position, column_name)"
STANDARDIZE_FEATURES_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg(CAST({c} AS DOUBLE)) AS m_{c}, stddev_samp(CAST({c} AS DOUBLE)) AS s_{c}" for c in _FEATURES
) + " FROM card_tx) SELECT transaction_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN coalesce(s_{c}, 0) = 0 THEN 0.0 ELSE (CAST({c} AS DOUBLE) - m_{c}) / s_{c} END AS z_{c}"
    for c in _FEATURES
) + " FROM card_tx, s"
NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in ("amount", "distance_from_home", "distance_from_last_transaction", "ratio_to_median_purchase_price") else "")
    + f") AS nulls FROM card_tx"
    for c in _CARD_COLUMNS
)
CLASS_BALANCE_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE fraud = 1) AS positives,
       100.0 * count(*) FILTER (WHERE fraud = 1) / nullif(count(fraud), 0) AS percent_positive
FROM card_tx"""
