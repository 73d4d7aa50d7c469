"""Splits, exact samples, permutations, feature choice, scaling and models."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.conftest import check_against_sql
from txlab.operators.promotion import promotion_history
from txlab.plans.registry import model_registry, read_registry, register_runs
from txlab.plans.runs import RUN_SCHEMA
from txlab.operators.sampling import holdout, sample_exact, shuffle_with_ids
from txlab.plans import training as tr


def _ids(df, col="transaction_id"):
    return {r[col] for r in df.select(col).collect()}


def test_split_is_fixed_by_key(spark, sf001):
    card = tr._card(spark, sf001)
    a = tr.with_side(card).select("transaction_id", "side")
    b = tr.with_side(card.repartition(5).orderBy(F.rand(3))).select("transaction_id", "side")
    assert a.exceptAll(b).count() == 0
    counts = {r["part"]: r for r in tr.training_split_counts(spark, sf001).collect()}
    assert counts["train"]["rows"] + counts["test"]["rows"] == counts["all"]["rows"]
    assert counts["train"]["positives"] + counts["test"]["positives"] == counts["all"]["positives"]


def test_split_shares_on_larger_table(spark, data_root):
    card = tr._card(spark, f"{data_root}/sf0.1")
    c = {r["part"]: r for r in tr.training_split_counts(spark, f"{data_root}/sf0.1").collect()}
    share = c["train"]["rows"] / c["all"]["rows"]
    assert abs(share - 0.8) <= 0.01
    whole = c["all"]["positives"] / c["all"]["rows"]
    for side in ("train", "test"):
        assert abs(c[side]["positives"] / c[side]["rows"] - whole) <= 0.01
    assert card.count() == c["all"]["rows"]


def test_exact_sample_size_and_independence(spark, sf001):
    card = tr._card(spark, sf001)
    n = card.count()
    sample, rest = sample_exact(card, "transaction_id", 0.8, 42)
    other, _ = sample_exact(card.repartition(7), "transaction_id", 0.8, 42)
    assert sample.count() == int(0.8 * n + 0.5)
    assert _ids(sample) == _ids(other)
    assert not (_ids(sample) & _ids(rest)) and len(_ids(sample) | _ids(rest)) == n
    assert _ids(holdout(card, sample, "transaction_id")) == _ids(rest)


@pytest.mark.parametrize("n, fraction, expected", [(5, 0.5, 3), (3, 0.5, 2), (1, 0.8, 1), (0, 0.8, 0)])
def test_halves_round_up(spark, n, fraction, expected):
    df = spark.createDataFrame([(f"k{i}",) for i in range(n)], "transaction_id STRING")
    assert sample_exact(df, "transaction_id", fraction)[0].count() == expected


def test_renumbering_is_a_permutation(spark, sf001):
    card = tr._card(spark, sf001).select("transaction_id")
    n = card.count()
    out = shuffle_with_ids(card, "transaction_id", 42, "tx_%08d", "new_id")
    ids = sorted(r["new_id"] for r in out.collect())
    assert ids == [f"tx_{i:08d}" for i in range(n)]
    again = shuffle_with_ids(card.repartition(3), "transaction_id", 42, "tx_%08d", "new_id")
    assert out.exceptAll(again).count() == 0


def test_feature_choice_skips_text_time_and_label(spark, sf001):
    card = tr._card(spark, sf001)
    assert tr.feature_columns(card) == [
        "amount", "hour_of_day", "day_of_week", "distance_from_home", "distance_from_last_transaction",
        "ratio_to_median_purchase_price", "repeat_retailer", "used_chip", "used_pin_number", "online_order",
    ]
    flagged = card.withColumn("flag", F.lit(True))
    assert "flag" in tr.feature_columns(flagged) and "transaction_id" not in tr.feature_columns(flagged)


def test_standardized_columns_have_unit_scale(spark, sf001):
    z = tr.standardize_features(spark, sf001)
    stats = z.agg(F.avg("z_amount"), F.stddev_samp("z_amount"), F.count("z_distance_from_last_transaction")).first()
    assert abs(stats[0]) < 1e-9 and stats[1] == pytest.approx(1.0)
    const = spark.createDataFrame([(1.0,), (1.0,), (None,)], "x DOUBLE")
    assert [r["z_x"] for r in tr.standardize(const, const, ["x"]).collect()] == [0.0, 0.0, None]


def test_csv_export_round_trips(spark, sf001):
    out = tr.export_transactions_csv(spark, sf001)
    card = tr._card(spark, sf001)
    assert out.schema == card.schema
    assert out.exceptAll(card).count() == 0 and card.exceptAll(out).count() == 0


def test_forest_quality_and_reload(spark, sf001, scratch):
    train, test, features = tr.prepared(tr._card(spark, sf001))
    model = tr.classifier_pipeline(features).fit(train)
    scored = tr.score(model, test).select("transaction_id", "probability")
    model.write().overwrite().save(f"{scratch}/m")
    again = tr.score(PipelineModel.load(f"{scratch}/m"), test).select("transaction_id", "probability")
    assert scored.exceptAll(again).count() == 0
    report = tr.fit_forest_default(spark, sf001).first()
    assert report["auc"] >= 0.95 and report["accuracy"] >= 0.95


def test_unknown_model_type_is_an_error():
    with pytest.raises(ValueError):
        tr.classifier_pipeline(["a"], "svm")


def test_choice_breaks_ties_to_smaller_models():
    assert tr.choose([(20, 10, 0.9), (10, 10, 0.9), (10, 5, 0.8)]) == (10, 10)


def test_logistic_quality(spark, sf001):
    report = tr.fit_logistic_model(spark, sf001).first()
    assert report["auc"] >= 0.95 and report["accuracy"] >= 0.95


def test_tuning_laws(spark, sf001):
    rows = tr.tune_forest(spark, sf001).collect()
    assert sorted((r["num_trees"], r["max_depth"]) for r in rows) == [(10, 5), (10, 10), (20, 5), (20, 10)]
    assert sum(r["chosen"] for r in rows) == 1
    assert all(r["mean_auc"] >= 0.95 for r in rows)
    best = max(rows, key=lambda r: (r["mean_auc"], -r["num_trees"], -r["max_depth"]))
    assert best["chosen"]


def test_retrain_logs_saves_and_promotes(spark, sf001, scratch):
    card = tr._card(spark, sf001)
    # Made-up earlier runs: one weak, one unbeatable, in different experiments.
    when = datetime(2025, 1, 1, tzinfo=timezone.utc)
    earlier = [("a" * 32, "fraud_detection", "weak", when, 9, 0.5, 0.5, 0.5, None, None, "x", 1),
               ("b" * 32, "other", "perfect", when, 9, 1.0, 1.0, 1.0, None, None, "y", 1)]
    runs, registry = f"{scratch}/runs", f"{scratch}/registry"
    spark.createDataFrame(earlier, RUN_SCHEMA).write.parquet(runs)
    register_runs(spark.read.parquet(runs), f"{registry}/versions")
    out = tr.retrain(card, "fraud_detection", f"{scratch}/model", runs, registry, model_type="lr").first()
    assert out["alias"] == "champion" and out["auc"] >= 0.95
    assert tr.retrain(card, "other", f"{scratch}/model", runs, registry, model_type="lr").first()["alias"] == "challenger"
    assert tr.retrain(card, "fraud_detection", f"{scratch}/model", runs, model_type="lr").first()["alias"] is None
    logged = spark.read.parquet(runs)
    assert logged.count() == 5 and logged.where("registered = 1").count() == 4
    # A replay over the runs table tells the same story as the stored registry.
    replay = promotion_history(logged).select("model_name", "version", "run_id", "alias")
    stored = spark.read.parquet(f"{registry}/versions/version=000003").select("model_name", "version", "run_id", "took")
    assert sorted(map(tuple, replay.collect())) == sorted(map(tuple, stored.collect()))
    assert PipelineModel.load(f"{scratch}/model") is not None
    champion = tr.load_champion(spark, registry, "fraud_detection")
    assert tr.score(champion, tr.prepared(card)[1]).count() == out["test_rows"]


def test_registry_continues_from_its_stored_versions(spark, tables, scratch):
    by_day = model_registry(spark, tables)
    register_runs(spark.read.parquet(f"{tables}/model_runs.parquet"), f"{scratch}/once")
    assert sorted(map(str, by_day.collect())) == sorted(map(str, read_registry(spark, f"{scratch}/once").collect()))
    register_runs(spark.read.parquet(f"{tables}/model_runs.parquet"), f"{scratch}/once")
    assert sorted(map(str, by_day.collect())) == sorted(map(str, read_registry(spark, f"{scratch}/once").collect()))


def test_calibration_deciles(spark, sf001):
    rows = tr.score_calibration(spark, sf001).orderBy("decile").collect()
    assert sum(r["rows"] for r in rows) == tr.fit_forest_default(spark, sf001).first()["test_rows"]
    means = [r["mean_probability"] for r in rows]
    assert means == sorted(set(means)) and rows[-1]["decile"] <= 10


def test_score_drift_by_day_covers_every_test_row(spark, sf001):
    drift = tr.score_drift_by_day(spark, sf001)
    _, test, _ = tr.prepared(tr._card(spark, sf001))
    rows = drift.collect()
    assert sum(r["rows"] for r in rows) == test.count()
    assert all(0.0 <= r["mean_probability"] <= 1.0 and 0.0 <= r["fraud_rate"] <= 1.0 for r in rows)


@pytest.mark.parametrize(
    "query, sql",
    [
        (tr.export_transactions_csv, tr.EXPORT_TRANSACTIONS_CSV_SQL),
        (tr.select_feature_columns, tr.SELECT_FEATURE_COLUMNS_SQL),
        (tr.standardize_features, tr.STANDARDIZE_FEATURES_SQL),
        (tr.null_profile, tr.NULL_PROFILE_SQL),
        (tr.class_balance, tr.CLASS_BALANCE_SQL),
    ],
)
def test_table_jobs_match_sql(spark, tables, query, sql):
    check_against_sql(query(spark, tables), tables, sql)


def test_positions_are_gap_free_with_repeated_keys(spark):
    from txlab.operators.sampling import with_positions

    # made-up rows: repeated keys, a NULL key and identical rows
    rows = [("a", 1), ("a", 2), ("a", 2), ("b", 1), (None, 3), (None, 3)]
    df = spark.createDataFrame(rows, "k STRING, v INT")
    first = sorted(r["position"] for r in with_positions(df, "k").collect())
    assert first == list(range(len(rows)))
    again = with_positions(df.repartition(3), "k").select("k", "v", "position")
    assert with_positions(df, "k").select("k", "v", "position").exceptAll(again).count() == 0


def test_champion_scores_every_row(spark, sf001):
    card, scored = tr._card(spark, sf001), tr.score_with_champion(spark, sf001)
    auc = {t: tr.fit_and_report(card, t).first()["auc"] for t in ("lr", "rf")}
    assert {r["version"] for r in scored.select("version").distinct().collect()} == {2 if auc["rf"] > auc["lr"] else 1}
    assert scored.select("transaction_id").exceptAll(card.select("transaction_id")).count() == 0 and scored.count() == card.count()
    incomplete = card.where("distance_from_last_transaction is null").count()
    assert scored.where("probability is null and prediction is null").count() == incomplete
