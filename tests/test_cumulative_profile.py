"""Profiles from stored batch summaries against profiles of the lines themselves."""

from __future__ import annotations

from tests.conftest import assert_same_rows, duck
from txlab.plans.cumulative_profile import CUMULATIVE_QUALITY_REPORT_SQL, cumulative_quality_report, profiles_so_far, summarize_batches


def test_profile_after_each_day_matches_the_lines(spark, tables):
    found = cumulative_quality_report(spark, tables).toPandas().sort_values("batch", ignore_index=True)
    exact = duck(tables).execute(CUMULATIVE_QUALITY_REPORT_SQL).df().sort_values("batch", ignore_index=True)
    estimates = ["distinct_estimate", "duplicates_estimate"]
    assert_same_rows(found.drop(columns=estimates), exact.drop(columns=estimates))
    assert ((found.distinct_estimate / exact.distinct_estimate - 1).abs() < 0.02).all()
    assert (found.distinct_estimate + found.duplicates_estimate == found.total).all()


def test_a_batch_delivered_again_or_late_counts_once(spark, scratch):
    store, lines = f"{scratch}/s", lambda rows: spark.createDataFrame(rows, "batch STRING, value STRING")
    day1, day3 = [("d/1", "x" * 30)] * 3, [("d/3", "x" * 30), ("d/3", "é" * 200), ("d/3", "")]
    summarize_batches(lines(day3), store)
    summarize_batches(lines(day1), store)
    summarize_batches(lines(day3), store)
    rows = [tuple(r) for r in profiles_so_far(spark, store).orderBy("batch").collect()]
    assert rows == [("d/1", 3, 0, 0, 30.0, 0, 1, 2), ("d/3", 6, 1, 0, 320 / 6, 2, 3, 3)]


def test_no_lines_give_no_profile(spark, scratch):
    summarize_batches(spark.createDataFrame([], "batch STRING, value STRING"), f"{scratch}/none")
    assert profiles_so_far(spark, f"{scratch}/none").count() == 0
