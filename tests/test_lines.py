"""Line profiles and line cleaning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import check_against_sql
from txlab.operators.profile import filter_length, quality_report
from txlab.plans import lines

LINE_SCHEMA = "file STRING, line_no INT, value STRING"


def _lines(spark, values, files=None):
    files = files or ["f1"] * len(values)
    return spark.createDataFrame([(f, i + 1, v) for i, (f, v) in enumerate(zip(files, values))], LINE_SCHEMA)


def test_length_bounds_are_inclusive_and_count_characters(spark):
    values = [None, "", "a" * 19, "a" * 20, "a" * 5000, "a" * 5001, "ü" * 20]
    kept = filter_length(_lines(spark, values)).select(F.length("value").alias("n")).collect()
    assert sorted(r["n"] for r in kept) == [20, 20, 5000]


def test_duplicates_count_null_as_one_value(spark):
    report = quality_report(_lines(spark, ["a", "a", None, None])).first()
    assert report["duplicates"] == 2 and report["nulls"] == 2 and report["missing_ratio"] == 0.5


def test_empty_input_gives_zero_counts(spark):
    report = quality_report(spark.createDataFrame([], LINE_SCHEMA)).first()
    assert report["total"] == 0 and report["duplicates"] == 0 and report["outliers"] == 0
    assert report["missing_ratio"] == 0.0 and report["mean_length"] is None


def test_clean_keeps_smallest_file_and_is_idempotent(spark):
    line = "x" * 25
    df = _lines(spark, [line, line, "short", "y" * 30], ["b.txt", "a.txt", "a.txt", "c.txt"])
    once = lines.clean_lines(df)
    assert sorted(tuple(r) for r in once.collect()) == [(line, 25, "a.txt"), ("y" * 30, 30, "c.txt")]
    again = lines.clean_lines(once.withColumn("line_no", F.lit(1)))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in once.collect())


def test_outliers_are_strict(spark):
    # mean is 10: 30 is not above 3x, 3 is not below 0.3x
    df = _lines(spark, ["a" * 30, "a" * 3, "a" * 4, "a" * 3])
    report = quality_report(df).first()
    assert report["mean_length"] == 10.0 and report["outliers"] == 0


def test_queries_match_sql(spark, tables):
    cases = {
        lines.line_quality_report: lines.LINE_QUALITY_REPORT_SQL,
        lines.quality_report_by_file: lines.QUALITY_REPORT_BY_FILE_SQL,
        lines.clean_lines_query: lines.CLEAN_LINES_SQL,
        lines.length_histogram: lines.LENGTH_HISTOGRAM_SQL,
        lines.shortest_lengths: lines.SHORTEST_LENGTHS_SQL,
        lines.mean_length_by_file: lines.MEAN_LENGTH_BY_FILE_SQL,
        lines.length_outliers: lines.LENGTH_OUTLIERS_SQL,
        lines.duplicate_lines_across_files: lines.DUPLICATE_LINES_SQL,
    }
    for query, sql in cases.items():
        check_against_sql(query(spark, tables), tables, sql)


def test_approximate_distinct_is_close(spark, sf001):
    approx = lines.approx_quality_report(spark, sf001).first()
    exact = lines.line_quality_report(spark, sf001).first()
    distinct = exact["total"] - exact["duplicates"]
    assert abs(approx["distinct_estimate"] - distinct) <= 0.02 * distinct
    assert approx["outliers"] == exact["outliers"] and approx["mean_length"] == exact["mean_length"]
