"""File sources and sinks, versioned tables, the sum job and the stream jobs."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from txlab.plans import hourly
from txlab.plans.online_table import merge_online
from txlab.sources.files import read_lines, read_positional_csv, stack_by_header
from txlab.sources.versions import latest_version, read_latest, write_version
from txlab.streaming import jobs
from txlab.streaming.sources import field_file_stream, file_stream, line_stream


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_read_lines_numbers_lines_per_file(spark, scratch):
    _write(f"{scratch}/raw/a.txt", "h\nx\n\ny\n")
    _write(f"{scratch}/raw/b.txt", "h\nz")
    rows = sorted((os.path.basename(r["file"]), r["line_no"], r["value"]) for r in read_lines(spark, f"{scratch}/raw", True).collect())
    assert rows == [("a.txt", 1, "h"), ("a.txt", 2, "x"), ("a.txt", 3, ""), ("a.txt", 4, "y"), ("b.txt", 1, "h"), ("b.txt", 2, "z")]
    assert read_lines(spark, f"{scratch}/raw").count() == 6


def test_positional_csv_skips_header_and_flags_shape(spark, scratch):
    _write(f"{scratch}/tx/a.txt", "# a,b,c\n1,2,3\n1,2\n")
    df = read_positional_csv(spark, f"{scratch}/tx", ["a", "b", "c"])
    got = sorted((r["n_fields"], r["a"], r["c"]) for r in df.select("n_fields", "a", "c").collect())
    assert got == [(2, "1", None), (3, "1", "3")]


def test_versions_switch_only_when_whole(spark, scratch):
    root = f"{scratch}/snap"
    assert read_latest(spark, root) is None
    write_version(spark.range(3), root)
    write_version(spark.range(5), root)
    assert latest_version(spark, root) == 2 and read_latest(spark, root).count() == 5
    write_version(spark.range(9), root, 2)  # replaying a finished version changes nothing
    assert read_latest(spark, root).count() == 5


def test_sum_rules(spark, scratch):
    lines = spark.createDataFrame([(v,) for v in ["#c", "1", "2,9", "x", "1.5", "", " 4"]], "value STRING")
    assert hourly.column_sum(hourly.field_values(lines)).first()["result"] == 3
    empty = spark.createDataFrame([], "value STRING")
    assert hourly.column_sum(hourly.field_values(empty)).first()["result"] is None


def test_sum_job_over_files(spark, scratch):
    _write(f"{scratch}/in/2025-01-01/0100.csv", "#field\n1\n2,9\nx\n")
    _write(f"{scratch}/in/2025-01-01/0200.csv", "40\n\n3000000000\n-2\n")
    hourly.sum_job(spark, f"{scratch}/in/*", f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").first()["result"] == 41


def test_running_sum_survives_restart(spark, scratch):
    land, out, ckpt = f"{scratch}/land", f"{scratch}/total", f"{scratch}/ckpt"
    _write(f"{land}/a.csv", "1\n2\n")
    jobs.running_sum(field_file_stream(spark, land), out, ckpt).awaitTermination()
    _write(f"{land}/b.csv", "#x\n10\n")
    jobs.running_sum(field_file_stream(spark, land), out, ckpt).awaitTermination()
    jobs.running_sum(field_file_stream(spark, land), out, ckpt).awaitTermination()
    assert read_latest(spark, out).first()["result"] == 13


PUSH = "driver_id BIGINT, event_timestamp TIMESTAMP, created TIMESTAMP, conv_rate FLOAT, acc_rate FLOAT, avg_daily_trips BIGINT"


def _t(day, hour=0):
    return datetime(2025, 3, day, hour, tzinfo=timezone.utc)


def test_push_online_keeps_newest_whatever_the_order(spark, scratch):
    root, land, ckpt = f"{scratch}/online", f"{scratch}/land", f"{scratch}/ckpt"
    merge_online(spark.createDataFrame([(1, _t(1), _t(1), 0.1, 0.1, 1)], PUSH), root)
    batches = [
        [(1, _t(3), _t(3), 0.3, 0.3, 3)],
        [(1, _t(2), _t(4), 0.2, 0.2, 2), (2, _t(2), _t(2), 0.5, 0.5, 5)],  # late event for driver 1
        [(1, _t(3), _t(3), 0.3, 0.3, 3)],  # replayed push
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, PUSH).write.mode("overwrite").parquet(f"{land}/b{i}")
        stream = spark.readStream.schema(PUSH).parquet(f"{land}/*")
        jobs.push_online(stream, root, ckpt).awaitTermination()
    got = {r["driver_id"]: r["conv_rate"] for r in jobs.latest_online(spark, root).collect()}
    assert set(got) == {1, 2} and abs(got[1] - 0.3) < 1e-6
    assert abs(got[2] - 0.5) < 1e-6


def test_pushes_leave_the_existing_history_readable(spark, scratch):
    land, hist, ckpt, online = f"{scratch}/land", f"{scratch}/hist", f"{scratch}/ckpt", f"{scratch}/online"
    old = spark.createDataFrame([(i, _t(1), _t(1), 0.5, 0.5, i) for i in range(50)], PUSH)
    old.write.parquet(hist)
    spark.createDataFrame([(1, _t(2), _t(2), 0.1, 0.1, 1)], PUSH).write.parquet(f"{land}/a")
    events = lambda: spark.readStream.schema(PUSH).parquet(f"{land}/*")
    jobs.push_offline(events(), hist, ckpt).awaitTermination()
    jobs.push_offline(events(), hist, ckpt).awaitTermination()  # a restart without news
    spark.createDataFrame([(1, _t(2), _t(2), 0.1, 0.1, 1)], PUSH).write.parquet(f"{land}/b")
    jobs.push_offline(events(), hist, ckpt).awaitTermination()
    assert jobs.read_history(spark, hist).count() == 52
    assert spark.read.parquet(hist).count() == 50  # a reader that doesn't know of pushes loses nothing

    # The same events to both stores; running every batch again from the start changes nothing.
    merge_online(old, online)
    for checkpoint in (f"{scratch}/both", f"{scratch}/again"):
        jobs.push_to_both(events(), online, f"{scratch}/hist2", checkpoint).awaitTermination()
        assert jobs.read_history(spark, f"{scratch}/hist2").count() == 2
        newest = {r["driver_id"]: r["avg_daily_trips"] for r in jobs.latest_online(spark, online).collect()}
        assert len(newest) == 50 and newest[1] == 1


def test_line_numbers_in_a_file_of_many_splits(spark, scratch):
    text = "".join(f"line {i}" + ("\r\n", "\n", "\r")[i % 3] for i in range(1, 5001))
    _write(f"{scratch}/many/sub/a.txt", text)
    _write(f"{scratch}/many/b.txt", "only\n\nlast")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        rows = read_lines(spark, f"{scratch}/many", line_numbers=True).collect()
        plain = read_lines(spark, f"{scratch}/many").count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == plain == 5003
    assert all(r["value"] == f"line {r['line_no']}" for r in rows if r["file"].endswith("a.txt"))
    assert {(r["line_no"], r["value"]) for r in rows if r["file"].endswith("b.txt")} == {(1, "only"), (2, ""), (3, "last")}


def test_files_are_stacked_by_their_own_headers(spark):
    lines = [("a", 1, " \t"), ("a", 2, "id\tnote\tid"), ("a", 4, '1\t "x" #\t9'), ("a", 3, ""), ("a", 5, "2"),
             ("b", 1, "note\tother\tid"), ("b", 2, "y\tz\t3\textra"), ("b", 3, "\t\t4"), ("c", 1, "id")]
    rows = stack_by_header(spark.createDataFrame(lines, "file STRING, line_no INT, value STRING"), ["id", "note", "gone"])
    assert sorted(map(tuple, rows.collect()), key=str) == [
        ("a", "1", ' "x" #', None), ("a", "2", None, None), ("b", "3", "y", None), ("b", "4", None, None)
    ]


def test_clean_lines_stream_writes_each_line_once(spark, scratch):
    land, out, ckpt = f"{scratch}/land", f"{scratch}/clean", f"{scratch}/ckpt"
    line = "a valid line of twenty+ characters"
    _write(f"{land}/1.txt", f"{line}\nshort\n{line}\n")
    jobs.clean_lines_stream(line_stream(spark, land), out, ckpt).awaitTermination()
    _write(f"{land}/2.txt", f"{line}\nanother valid line, long enough\n")
    jobs.clean_lines_stream(line_stream(spark, land), out, ckpt).awaitTermination()
    values = sorted(r["value"] for r in spark.read.parquet(out).collect())
    assert values == sorted(["another valid line, long enough", line])


def test_transaction_stream_equals_batch(spark, scratch):
    from txlab.plans import transactions as tx

    # Made-up transaction files for the test.
    header = ",".join(tx.FIELDS)
    good = "1,2025-02-01 00:00:00,10,20,5.5,0,0,0,0"
    files = {
        "1.txt": f"{header}\n{good}\n{good}\nbad\n",
        "2.txt": f"{header}\n{good}\n3,2025-02-01 00:00:00,10,20,-1,0,0,0,0\n4,x,1,1,1,0,0,0,0\n",
    }
    land, out, ckpt = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ckpt"
    for name, text in files.items():
        _write(f"{land}/{name}", text)
        jobs.clean_transactions_stream(file_stream(spark, land), out, ckpt).awaitTermination()
    counts = {r["reason"]: r["rows"] for r in jobs.defect_totals(spark, out).collect()}
    assert counts == {"duplicate": 2, "structure": 1, "rule": 1, "missing": 1}
    accepted = spark.read.parquet(f"{out}/accepted")
    assert accepted.count() == 1


def test_known_rows_are_marked_without_a_job_of_their_own(spark):
    """Classified rows are costly, so a batch takes them once, to write them."""
    checked = spark.range(3).selectExpr("id AS a", "id AS b", "date'2025-02-01' AS day", "CAST(NULL AS STRING) AS reason")
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "known-rows")
    try:
        marked = jobs._without_seen(checked, checked.where("a = 1").drop("reason"), [date(2025, 2, 1)])
        assert not context.statusTracker().getJobIdsForGroup("known-rows")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert {r["a"]: r["reason"] for r in marked.collect()} == {0: None, 1: "duplicate", 2: None}


def test_delimited_files_with_different_headers_stack_by_name(spark, scratch):
    _write(f"{scratch}/d/a.txt", "id\tamount\n1\t2.5\n")
    _write(f"{scratch}/d/b.txt", "amount\tid\tnote\n7\t2\tx\n")
    _write(f"{scratch}/d/skip.csv", "id\n9\n")
    from txlab.sources.files import read_delimited

    rows = sorted((r["id"], r["amount"], r["note"]) for r in read_delimited(spark, f"{scratch}/d").collect())
    assert rows == [("1", "2.5", None), ("2", "7", "x")]


def test_jobs_from_raw_folders(spark, scratch):
    from txlab.plans import lines, transactions as tx

    # Made-up raw transaction files for the test.
    header = ",".join(tx.FIELDS)
    good = "1,2025-02-01 00:00:00,10,20,5.5,0,0,0,0"
    _write(f"{scratch}/raw/2025-02-01_000.txt", f"{header}\n{good}\n\nshort\n")
    _write(f"{scratch}/raw/2025-02-02_000.txt", f"# {header}\n{good}\n2,2025-02-02 00:00:00,10,20,1.0,0,0,0,0\n")
    counts = lines.clean_lines_from_folder(spark, f"{scratch}/raw", f"{scratch}/clean_lines")
    assert counts["before"] == 7 and counts["after"] == 4
    stages = {r["stage"]: r["rows"] for r in tx.clean_transactions_from_folder(spark, f"{scratch}/raw", f"{scratch}/clean_tx", f"{scratch}/q").collect()}
    assert stages == {"read": 4, "well_formed": 3, "distinct": 2, "complete": 2, "valid": 2}
    assert spark.read.parquet(f"{scratch}/clean_tx").count() == 2
    assert sorted(r["reason"] for r in spark.read.parquet(f"{scratch}/q").collect()) == ["duplicate", "structure"]


def test_command_line_sum(spark, scratch):
    from txlab.__main__ import main

    _write(f"{scratch}/in/a.csv", "1\n2\n")
    assert main(["hourly-sum", "--input", f"{scratch}/in", "--output", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").first()["result"] == 3


def test_command_line_materialize_and_features(spark, scratch, sf001):
    from txlab.__main__ import main
    from txlab.plans import features as fq

    history, online = f"{sf001}/driver_stats.parquet", f"{scratch}/online"
    assert main(["materialize", "--history", history, "--online", online, "--end", "2025-02-16T00:00:00"]) == 0
    assert main(["materialize", "--history", history, "--online", online, "--end", "2025-03-03T00:00:00",
                 "--start", "2025-02-16T00:00:00"]) == 0
    assert jobs.latest_online(spark, online).exceptAll(fq.materialize_snapshot(spark, sf001)).count() == 0
    out = f"{scratch}/served"
    assert main(["features", "--spine", f"{sf001}/driver_spine.parquet", "--history", history,
                 "--service", "driver_activity_v2", "--output", out]) == 0
    assert spark.read.parquet(out).exceptAll(fq.driver_activity_v2(spark, sf001)).count() == 0


def test_command_line_retrain(spark, scratch, sf001):
    from pyspark.ml import PipelineModel

    from txlab.__main__ import main
    from txlab.sources.files import table, write_csv

    write_csv(table(spark, sf001, "card_tx"), f"{scratch}/train_csv")
    args = ["retrain", "--input", f"{scratch}/train_csv", "--output", f"{scratch}/model", "--runs", f"{scratch}/runs",
            "--model-type", "lr", "--experiment-name", "fraud_detection", "--auto-register", "--run-name", "nightly"]
    assert main(args) == 0
    assert main(args) == 0
    runs = spark.read.parquet(f"{scratch}/runs").orderBy("finished_at").collect()
    assert [r["run_name"] for r in runs] == ["nightly", "nightly"] and all(r["registered"] == 1 for r in runs)
    assert runs[0]["auc"] >= 0.95 and PipelineModel.load(f"{scratch}/model") is not None


def test_typed_csv_skips_comments_and_nulls_bad_values(spark, scratch):
    from txlab.sources.files import read_typed_csv

    _write(f"{scratch}/typed/a.csv", "#field,other\n1,x\n2\nabc,y\n3000000000,z\n")
    rows = [tuple(r) for r in read_typed_csv(spark, f"{scratch}/typed", "field INT, other STRING").collect()]
    assert len(rows) == 4 and set(rows) == {(1, "x"), (2, None), (None, "y"), (None, "z")}


def test_a_landed_file_of_many_splits_is_cleaned(spark, scratch):
    """Large files land in two batches, the second repeating rows of the first; the result is the batch job's."""
    from txlab.plans import transactions as tx

    # Made-up transaction files for the test.
    row = lambda i, fraud="0": f"{i},2025-02-{i % 5 + 1:02d} 00:00:{i % 60:02d},{i % 7},{i % 11},{i}.5,{i},,{fraud},0"
    header = ",".join(tx.FIELDS)
    first = [header, *[row(i) for i in range(900)], *[row(i) for i in range(0, 900, 9)], "too,short", row(5, ""), row(6, "2")]
    second = [header, *[row(i) for i in range(600, 1200)], row(5, ""), row(7, "2"), "x,2025-02-01 00:00:00,1,1,1,1,1,0,0"]
    land, out = f"{scratch}/land", f"{scratch}/out"
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        for name, lines in (("a", first), ("b", second)):
            _write(f"{land}/{name}.txt", "\n".join(lines))
            jobs.clean_transactions_stream(file_stream(spark, land), out, f"{scratch}/ckpt").awaitTermination()
        # Running every batch again from the start changes nothing.
        jobs.clean_transactions_stream(file_stream(spark, land, 1), out, f"{scratch}/again").awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    raw = read_lines(spark, land, line_numbers=True)
    accepted = spark.read.schema(jobs.TYPED_SCHEMA).parquet(f"{out}/accepted/batch=*")
    assert accepted.exceptAll(tx.clean_transactions(raw)).count() == 0 and accepted.count() == 1200
    counts = lambda df: {r["reason"]: r["rows"] for r in df.collect()}
    assert counts(jobs.defect_totals(spark, out)) == counts(tx.defect_counts(raw)) == {"structure": 1, "missing": 1, "duplicate": 401, "rule": 3}
