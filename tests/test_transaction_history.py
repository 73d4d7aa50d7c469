"""Transaction history features against range windows in SQL."""

from datetime import datetime, timezone

from tests.conftest import assert_same_rows, duck
from txlab.plans import transaction_history as th
from txlab.plans.transactions import clean_transactions
from txlab.sources.files import table
from txlab.streaming.jobs import TYPED_SCHEMA


def test_history_matches_range_windows(spark, tables):
    clean = clean_transactions(table(spark, tables, "tx_lines")).toPandas()
    con = duck(tables)
    con.register("clean", clean)
    assert_same_rows(th.transaction_history_features(spark, tables).toPandas(), con.execute(th.HISTORY_FEATURES_SQL).df(), 1e-7)


def test_amounts_of_any_size_keep_their_means(spark):
    """Tiny amounts beside huge ones outside the window, and rows that differ only in which field is NULL."""
    day = lambda d, s=0: datetime(2025, 2, d, 12, 0, s, tzinfo=timezone.utc)
    rows = [
        (1, day(1), 7, 3, 1e30, 0, 0, 0, 0), (2, day(2), 7, 3, 1e30, 0, 0, 1, 0), (3, day(9, 1), 7, 3, 4e-10, 0, 0, 0, 0),
        (4, day(10), 7, 3, 2e-10, 0, 0, 0, 0), (5, day(11), 7, 3, 1.0, None, 5, 0, 0), (5, day(11), 7, 3, 1.0, 5, None, 0, 0),
        (6, day(18), 7, 3, 1.0, 0, 0, 0, 0), (7, day(8), 7, 3, 1.7e308, 0, 0, 0, 0),
    ]
    clean = spark.createDataFrame(rows, TYPED_SCHEMA)
    found = th.with_history(clean)
    assert found.count() == len(rows)
    by_id = {r["transaction_id"]: r for r in found.collect()}
    assert by_id[3]["customer_mean_amount_7d"] == 1.7e308 and by_id[2]["customer_mean_amount_7d"] == 1e30
    assert by_id[7]["customer_mean_amount_7d"] == 1e30 and by_id[7]["customer_tx_7d"] == 2  # exactly seven days back counts
    assert by_id[6]["customer_mean_amount_7d"] == 1.0 and by_id[6]["customer_tx_7d"] == 2  # exactly seven days back twice
    small = th.with_history(clean.where("transaction_id in (1, 2, 3, 4, 5)"))
    means = {r["transaction_id"]: r["customer_mean_amount_7d"] for r in small.collect()}
    assert means[4] == 4e-10 and abs(means[5] - 3e-10) < 1e-22


def test_raw_lines_are_cleaned_once(spark, scratch):
    """The features read stored clean rows, not the raw lines again for each history."""
    lines = [("raw/a.txt", 1, "header"), ("raw/a.txt", 2, "5,2025-02-01 10:00:00,1,2,3.5,36000,0,0,0")]
    spark.createDataFrame(lines, "file STRING, line_no INT, value STRING").write.parquet(f"{scratch}/tx_lines.parquet")
    found = th.transaction_history_features(spark, scratch)
    assert found.count() == 1
    assert not [f for f in found.inputFiles() if "tx_lines" in f]


def test_each_window_copies_a_row_only_once(spark, capsys):
    """The part of a window in the row's own day comes from the row itself, not from another copy."""
    rows = spark.createDataFrame([(1, 2, 3, 4)], "transaction_id LONG, row_hash LONG, customer_id LONG, at LONG")
    th.history_totals(rows, "customer_id", [1, 7], {"customer_tx": "1L"}).explain()
    plan = capsys.readouterr().out
    assert "explode([1,7])" in plan and "explode([0" not in plan
