"""Metrics, promotion replay and the runs table."""

from __future__ import annotations

import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import check_against_sql
from txlab.operators.metrics import accuracy, binned_roc_auc, compare_auc, evaluate, roc_auc, weighted_f1, with_below
from txlab.operators.promotion import current_aliases, promotion_history
from txlab.plans import runs as run_jobs


def _scored(spark, seed=3, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        label = int(rnd.random() < 0.2)
        score = round(rnd.gauss(1.0 + label, 1.0), 1)  # rounding makes ties
        rows.append((label, score, int(score > 1.5), rnd.randint(0, 1)))
    return spark.createDataFrame(rows, "label INT, score DOUBLE, prediction INT, g INT")


def _pairs_auc(rows):
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_auc_equals_pair_count(spark):
    df = _scored(spark)
    rows = [(r["label"], r["score"]) for r in df.collect()]
    assert roc_auc(df).first()["auc"] == pytest.approx(_pairs_auc(rows), rel=1e-12)
    for ranges in (1, 3, 50):
        assert roc_auc(df, ranges=ranges).first()["auc"] == pytest.approx(_pairs_auc(rows), rel=1e-12)


def test_auc_equals_mllib_exact(spark):
    df = _scored(spark, 5)
    mllib = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(
        df.withColumn("label", F.col("label").cast("double"))
    )
    assert roc_auc(df).first()["auc"] == pytest.approx(mllib, rel=1e-9)


def test_auc_ignores_monotone_transforms_and_missing_class(spark):
    df = _scored(spark, 7)
    a = roc_auc(df).first()["auc"]
    b = roc_auc(df.withColumn("score", F.exp("score") * 3 + 1)).first()["auc"]
    assert a == pytest.approx(b, rel=1e-12)
    assert roc_auc(df.where("label = 0")).first()["auc"] is None


def test_binned_auc_is_close(spark):
    df = _scored(spark, 11, 2000).withColumn("score", F.col("score") + F.rand(1) / 100)
    exact = roc_auc(df).first()["auc"]
    assert binned_roc_auc(df).first()["auc"] == pytest.approx(exact, rel=0.01)


def test_grouped_auc_matches_each_group(spark):
    df = _scored(spark, 13)
    by = {r["g"]: r["auc"] for r in roc_auc(df, by=["g"]).collect()}
    for g in (0, 1):
        assert by[g] == pytest.approx(roc_auc(df.where(F.col("g") == g)).first()["auc"], rel=1e-12)


def test_weighted_f1_case(spark):
    rows = [(0, 0)] * 3 + [(0, 1), (1, 0), (1, 1)]
    df = spark.createDataFrame(rows, "label INT, prediction INT")
    assert weighted_f1(df).first()["f1"] == pytest.approx(2 / 3)
    assert accuracy(df).first()["accuracy"] == pytest.approx(4 / 6)


def test_weighted_f1_equals_mllib(spark):
    df = _scored(spark, 17)
    mllib = MulticlassClassificationEvaluator(metricName="f1", labelCol="label", predictionCol="prediction").evaluate(
        df.select(F.col("label").cast("double").alias("label"), F.col("prediction").cast("double").alias("prediction"))
    )
    assert weighted_f1(df).first()["f1"] == pytest.approx(mllib, rel=1e-12)


def test_absent_predicted_class_gives_precision_zero(spark):
    df = spark.createDataFrame([(0, 0), (1, 0)], "label INT, prediction INT")
    # class 0: precision 1/2, recall 1 -> F1 2/3; class 1: never predicted -> 0
    assert weighted_f1(df).first()["f1"] == pytest.approx(1 / 3)


def _runs(spark, aucs, experiment="e"):
    """Made-up training runs for the tests."""
    t0 = datetime(2025, 1, 1)
    rows = [(f"r{i}", experiment, f"n{i}", t0 + timedelta(hours=i), a, 0.9, 0.8, 1) for i, a in enumerate(aucs)]
    return spark.createDataFrame(
        rows,
        "run_id STRING, experiment STRING, run_name STRING, finished_at TIMESTAMP, auc DOUBLE, accuracy DOUBLE,"
        " f1 DOUBLE, registered INT",
    )


def test_promotion_case(spark):
    h = promotion_history(_runs(spark, [0.80, 0.70, 0.75, 0.80, 0.90])).orderBy("version").collect()
    assert [r["alias"] for r in h] == ["champion", "challenger", "challenger", "challenger", "champion"]
    assert h[-1]["gain_pct"] == pytest.approx(12.5) and h[0]["best_before"] is None
    cur = {r["alias"]: r["version"] for r in current_aliases(_runs(spark, [0.80, 0.70, 0.75, 0.80, 0.90])).collect()}
    assert cur == {"champion": 5, "challenger": 4}


def test_promotion_skips_unregistered_failed_and_copies(spark):
    runs = _runs(spark, [0.8, None, 0.9])
    runs = runs.unionByName(runs.where("run_id = 'r0'")).withColumn(
        "registered", F.when(F.col("run_id") == "r2", 0).otherwise(F.col("registered"))
    )
    assert [r["run_id"] for r in promotion_history(runs).collect()] == ["r0"]


def test_zero_best_gives_null_gain(spark):
    h = promotion_history(_runs(spark, [0.0, 0.5])).orderBy("version").collect()
    assert h[1]["alias"] == "champion" and h[1]["gain_pct"] is None


def test_record_run_appends(spark, scratch):
    df = _scored(spark)
    path = f"{scratch}/runs"
    a = run_jobs.record_run(df, "exp", "first", path).first()
    run_jobs.record_run(df, "exp", "second", path)
    assert spark.read.parquet(path).count() == 2
    assert len(a["run_id"]) == 32 and a["rows"] == df.count()
    e = evaluate(df).first()
    assert a["auc"] == e["auc"] and a["f1"] == e["f1"]


def test_run_queries_match_sql(spark, tables):
    check_against_sql(run_jobs.promotion_history(spark, tables), tables, run_jobs.PROMOTION_HISTORY_SQL)
    check_against_sql(run_jobs.current_aliases(spark, tables), tables, run_jobs.CURRENT_ALIASES_SQL)


def _compared(rows):
    """AUCs, gain and standard error from the definition, pair by pair; ``rows`` are (label, old, new)."""
    places = {0: [], 1: []}
    for label, *scores in rows:
        share = [
            sum(1.0 if (s > t) == bool(label) and s != t else 0.5 if s == t else 0.0 for m, *other in rows if m != label for t in [other[k]])
            / sum(m != label for m, *_ in rows)
            for k, s in enumerate(scores)
        ]
        places[label].append(share)
    aucs = [statistics.fmean(p[k] for p in places[1]) for k in (0, 1)]
    error = sum(statistics.variance(new - old for old, new in side) / len(side) for side in places.values()) ** 0.5
    return aucs[0], aucs[1], aucs[1] - aucs[0], error


def test_comparing_models_follows_the_definition(spark):
    rnd = random.Random(8)
    rows = [(int(rnd.random() < 0.3), round(rnd.random(), 1), round(rnd.gauss(0, 1), 1)) for _ in range(150)]
    df = spark.createDataFrame(rows, "label INT, old DOUBLE, new DOUBLE")
    result = tuple(compare_auc(df, "old", "new").first())
    assert result == pytest.approx(_compared(rows), rel=1e-9)
    back = tuple(compare_auc(df.withColumn("old", F.exp("old")), "new", "old").first())
    assert back == pytest.approx((result[1], result[0], -result[2], result[3]), rel=1e-9)
    assert compare_auc(df, "old", "old").first()["standard_error"] == 0


def test_comparing_needs_two_rows_of_each_class(spark):
    rows = [(1, 0.1, 0.2), (0, 0.3, 0.1), (0, 0.5, 0.9), (1, None, 0.5), (None, 0.5, 0.5)]
    df = spark.createDataFrame(rows, "label INT, old DOUBLE, new DOUBLE")
    assert tuple(compare_auc(df, "old", "new").first()) == (0.0, 0.5, 0.5, None)
    assert tuple(compare_auc(df.where("label = 0"), "old", "new").first()) == (None,) * 4
    assert tuple(compare_auc(df.where("false"), "old", "new").first()) == (None,) * 4


@pytest.mark.parametrize("ranges", [None, 1, 7])
def test_running_totals_over_ranges(spark, ranges):
    rows = [(g, float(v), v % 5) for g in ("a", None) for v in random.Random(2).sample(range(1000), 300)] + [("a", float("nan"), 1)]
    found = with_below(spark.createDataFrame(rows, "g STRING, v DOUBLE, n LONG"), "v", ["n"], ["g"], ranges).collect()
    smaller = lambda v, w: v < w or (v == v and w != w)
    assert len(found) == len(rows)
    assert all(r["n_below"] == sum(n for g, v, n in rows if g == r["g"] and smaller(v, r["v"])) for r in found)
