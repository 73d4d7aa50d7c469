"""Cases, backtests, satisfaction scores and drift against their definitions, computed plainly."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from txlab.plans import backtest, satisfaction, served_features
from txlab.plans.features import FEATURES, batch_scoring_features, historical_training_frame
from txlab.plans.fraud_cases import fraud_cases, with_case
from txlab.plans.transactions import clean_transactions
from txlab.sources.files import table


def test_cases_are_all_connected_transactions(spark, tables):
    fraud = clean_transactions(table(spark, tables, "tx_lines")).where("tx_fraud = 1").toPandas()
    head = list(range(len(fraud)))

    def find(i):
        while head[i] != i:
            i = head[i]
        return i

    ids, times = fraud.transaction_id.to_numpy(), fraud.tx_datetime.to_numpy()
    for key in ("transaction_id", "customer_id", "terminal_id"):
        for rows in fraud.groupby(key).indices.values():
            for i in rows:
                for j in rows[rows < i]:
                    if key == "transaction_id" or abs(times[i] - times[j]) <= np.timedelta64(24, "h"):
                        head[find(i)] = find(j)
    fraud["case"] = [find(i) for i in range(len(fraud))]
    expected = {
        (g.transaction_id.min(), g.tx_datetime.min(), g.tx_datetime.max(), len(g), g.customer_id.nunique(), g.terminal_id.nunique(), round(g.tx_amount.sum(), 6))
        for _, g in fraud.groupby("case")
    }
    found = fraud_cases(spark, tables).withColumn("total_amount", F.round("total_amount", 6)).toPandas()
    assert set(found.itertuples(index=False, name=None)) == expected


def test_a_long_chain_is_one_case(spark):
    """Every transaction is a day after the last, exactly; then one comes a second too late."""
    rows = spark.range(200).select(
        (1000 - F.col("id")).alias("transaction_id"), (F.col("id") / 2).cast("int").alias("customer_id"), ((F.col("id") + 1) / 2).cast("int").alias("terminal_id"),
        F.timestamp_seconds(F.col("id") * 86400 + F.when(F.col("id") >= 150, 1).otherwise(0)).alias("tx_datetime"),
    )
    assert {tuple(r) for r in with_case(rows).groupBy("case_id").count().collect()} == {(851, 150), (801, 50)}


def test_backtest_trains_on_the_past_only(spark, data_root, scratch):
    df = table(spark, os.path.join(data_root, "sf0.01"), "card_tx")
    found = backtest.backtest(df, backtest.TEST_WEEKS, f"{scratch}/runs").toPandas()
    full = df.dropna().toPandas()
    starts = pd.to_datetime(found.week_start)
    assert found.train_rows.tolist() == [(full.timestamp < s).sum() for s in starts]
    assert found.test_rows.tolist() == [((full.timestamp >= s) & (full.timestamp < s + pd.Timedelta(days=7))).sum() for s in starts]
    assert (found.auc > 0.9).all() and (found.accuracy > 0.9).all() and spark.read.parquet(f"{scratch}/runs").count() == 3
    one_label = backtest.backtest(df.where("fraud = 0"), backtest.TEST_WEEKS[:1], f"{scratch}/none").first()
    assert one_label["train_rows"] > 0 and one_label["auc"] is None


def test_new_transactions_are_scored(spark, tables):
    found = backtest.score_new_transactions(spark, tables)
    clean = clean_transactions(table(spark, tables, "tx_lines"))
    new = clean.where(F.col("tx_datetime") >= F.lit(backtest.SCORED_FROM))
    assert found.select(*clean.columns).exceptAll(new).count() == new.exceptAll(found.select(*clean.columns)).count() == 0
    assert found.where("probability between 0 and 1 and prediction = int(probability > 0.5)").count() == new.count()


def test_one_label_is_every_probability(spark, scratch):
    row = "1L id, timestamp_seconds({}) tx_datetime, 1.0D tx_amount, {} tx_fraud, 0L customer_tx_1d, 0L customer_tx_7d, 0D customer_mean_amount_7d, 0L terminal_tx_7d, 0D terminal_fraud_rate_7d"
    old, new = (spark.sql("SELECT " + row.format(at, fraud)) for at, fraud in ((0, 1), (1_750_000_000, 0)))
    assert tuple(backtest.score_since(old.union(new), backtest.SCORED_FROM, f"{scratch}/a").first())[-2:] == (1.0, 1)
    assert tuple(backtest.score_since(new, backtest.SCORED_FROM, f"{scratch}/b").first())[-2:] == (None, None)


def test_satisfaction_is_the_least_squares_fit(spark, tables):
    inputs = satisfaction.INPUTS
    train = historical_training_frame(spark, tables).select(*inputs, satisfaction.LABEL).toPandas().dropna().astype(float)
    design = lambda df: np.column_stack([np.ones(len(df)), df[inputs].astype(float)])
    weights = np.linalg.lstsq(design(train), train[satisfaction.LABEL], rcond=None)[0]
    current = batch_scoring_features(spark, tables).toPandas()
    keys = ["driver_id", "val_to_add", "val_to_add_2"]
    current["expected"] = design(current) @ weights
    found = satisfaction.predict_driver_satisfaction(spark, tables).toPandas().sort_values([*keys, "predicted_satisfaction"])
    current = current.sort_values([*keys, "expected"])
    assert found.predicted_satisfaction.isna().any()
    np.testing.assert_allclose(found.predicted_satisfaction.to_numpy(float), current.expected.to_numpy(float), rtol=1e-6)


def test_drift_is_the_greatest_difference_of_shares(spark, tables):
    found = served_features.served_feature_drift(spark, tables).toPandas().set_index(["log_date", "feature"])
    log, history = (table(spark, tables, t).toPandas() for t in ("feature_log", "driver_stats"))
    history = history[history.event_timestamp < "2025-02-16"]
    log = log[pd.to_datetime(log.log_date) >= "2025-02-16"]
    assert len(found) == 3 * log.log_date.nunique()
    for (day, feature), row in found.iterrows():
        mine = np.sort(log[log.log_date == day][feature].dropna().to_numpy(float))
        past = np.sort(history[feature].dropna().to_numpy(float))
        assert row.served_values == len(mine)
        if len(mine):
            every = np.concatenate([mine, past])
            share = lambda side: np.searchsorted(side, every, "right") / len(side)
            assert row.distance == pytest.approx(np.abs(share(mine) - share(past)).max(), abs=1e-9)
        else:
            assert np.isnan(row.distance)
