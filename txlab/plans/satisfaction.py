"""A linear model of how satisfied drivers report to be, from their features."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlab.plans.features import FEATURES, batch_scoring_features, historical_training_frame
from txlab.plans.training import complete_rows, load_model, save_model
from txlab.sources.storage import fresh_dir

LABEL = "label_driver_reported_satisfaction"
INPUTS = [*FEATURES, "conv_rate_plus_val1", "conv_rate_plus_val2"]


def fit_least_squares(train: DataFrame, features: list[str], label: str, path: str) -> bool:
    """Fit a linear function with intercept, nothing regularized, and save it; False if there are no rows."""
    rows = complete_rows(train, features).where(F.col(label).isNotNull()).withColumn(label, F.col(label).cast("double"))
    if rows.isEmpty():
        return False
    inputs = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    save_model(Pipeline(stages=[inputs, LinearRegression(labelCol=label, solver="normal")]).fit(rows), path)
    return True


def predict_driver_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the features as of each report, then score all drivers with their current ones."""
    path = fresh_dir(spark, "satisfaction")
    current = batch_scoring_features(spark, folder)
    if fit_least_squares(historical_training_frame(spark, folder), INPUTS, LABEL, f"{path}/model"):
        scored = load_model(f"{path}/model").transform(current)
    else:
        scored = current.withColumn("prediction", F.lit(None).cast("double"))
    known = F.when(F.forall(F.array(*[F.col(c).isNotNull() for c in INPUTS]), lambda x: x), F.col("prediction"))
    scored.select("driver_id", "val_to_add", "val_to_add_2", known.alias("predicted_satisfaction")).write.parquet(f"{path}/scores")
    return spark.read.parquet(f"{path}/scores")
