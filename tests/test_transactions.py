"""Transaction cleaning: causes, laws and agreement with SQL."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import check_against_sql
from txlab.plans import transactions as tx

# Made-up transaction lines for the tests.
HEADER = ",".join(tx.FIELDS)
GOOD = "1,2025-02-01 00:00:00,10,20,5.5,0,0,0,0"


def _lines(spark, body, file="raw/a.txt"):
    rows = [(file, 1, HEADER)] + [(file, i + 2, v) for i, v in enumerate(body)]
    return spark.createDataFrame(rows, "file STRING, line_no INT, value STRING")


def _reasons(spark, body):
    return {(r["line_no"], r["reason"]) for r in tx.classify(_lines(spark, body)).collect()}


def test_first_cause_wins(spark):
    body = [
        GOOD,
        GOOD,  # duplicate of line 2
        "1,2025-02-01 00:00:00,10,20,5.5,0,0",  # too few fields
        "2,2025-02-30 00:00:00,10,20,5.5,0,0,0,0",  # impossible date -> missing
        "3,2025-02-01 00:00:00,10,20,-1,0,0,0,0",  # negative amount -> rule
        "4,2025-02-01 00:00:00,10,20,0,,,0,0",  # amount 0 and NULL times stay
        "5,2025-02-01 00:00:00,10,20,1,0,0,,0",  # NULL label fails its rule
        "",  # empty line is not a row
        "1.0,2025-2-1 0:00:00, 10 ,20,5.5,0,0,0,0",  # same typed row as line 2
    ]
    got = _reasons(spark, body)
    assert got == {(2, None), (3, "duplicate"), (4, "structure"), (5, "missing"), (6, "rule"), (7, None), (8, "rule"), (10, "duplicate")}


def test_header_starting_with_hash_costs_no_row(spark):
    rows = [("f", 1, "# " + HEADER), ("f", 2, GOOD)]
    df = spark.createDataFrame(rows, "file STRING, line_no INT, value STRING")
    assert tx.clean_transactions(df).count() == 1


def test_duplicate_is_the_later_copy_across_files(spark):
    a = _lines(spark, [GOOD], "raw/a.txt")
    b = _lines(spark, [GOOD], "raw/b.txt")
    got = {(r["file"], r["reason"]) for r in tx.classify(a.unionByName(b)).collect()}
    assert got == {("raw/a.txt", None), ("raw/b.txt", "duplicate")}


def test_structure_is_flagged_even_when_few_columns_are_selected(spark):
    parsed = tx.parse_fields(_lines(spark, ["1,2,3", GOOD + ",extra"]).where("line_no > 1"))
    assert sorted(r["structure_ok"] for r in parsed.select("structure_ok").collect()) == [False, False]


def test_laws_on_table(spark, sf001):
    lines = tx._lines(spark, sf001)
    rows = tx.transaction_rows(lines).count()
    clean = tx.clean_transactions(lines)
    defects = tx.defect_counts(lines).agg(F.sum("rows")).first()[0]
    assert clean.count() + defects == rows
    assert clean.count() == clean.distinct().count()
    stages = [r["rows"] for r in tx.stage_counts(lines).collect()]
    assert stages == sorted(stages, reverse=True)
    by_file = tx.defects_by_file(spark, sf001).groupBy("reason").agg(F.sum("rows").alias("rows"))
    assert sorted(map(tuple, by_file.collect())) == sorted(map(tuple, tx.defect_counts(lines).collect()))


def test_rerun_on_output_changes_nothing(spark, sf001):
    clean = tx.clean_transactions(tx._lines(spark, sf001))
    text = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in tx.FIELDS])
    as_lines = clean.select(F.lit("f").alias("file"), F.lit(2).alias("line_no"), text.alias("value"))
    again = tx.clean_transactions(as_lines)
    assert again.exceptAll(clean).count() == 0 and clean.exceptAll(again).count() == 0


def test_queries_match_sql(spark, tables):
    cases = {
        tx.parse_transaction_fields: tx.PARSE_TRANSACTION_FIELDS_SQL,
        tx.type_transaction_fields: tx.TYPE_TRANSACTION_FIELDS_SQL,
        tx.clean_transactions_query: tx.CLEAN_TRANSACTIONS_SQL,
        tx.transaction_defects: tx.TRANSACTION_DEFECTS_SQL,
        tx.quarantine_bad_transactions: tx.QUARANTINE_SQL,
        tx.cleaning_stage_counts: tx.CLEANING_STAGE_COUNTS_SQL,
        tx.defects_by_file: tx.DEFECTS_BY_FILE_SQL,
        tx.customer_transaction_profile: tx.CUSTOMER_TRANSACTION_PROFILE_SQL,
        tx.terminal_defect_rate: tx.TERMINAL_DEFECT_RATE_SQL,
        tx.daily_transaction_summary: tx.DAILY_TRANSACTION_SUMMARY_SQL,
    }
    for query, sql in cases.items():
        check_against_sql(query(spark, tables), tables, sql)
