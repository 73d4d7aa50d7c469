"""Raw transaction files -> typed, de-duplicated, complete, rule-abiding rows.

Stages, in order: split each line on every comma and require nine fields
(``structure``); type the fields leniently; require the key fields
(``missing``); keep the first of each group of identical typed rows across
all files (``duplicate``); apply the value rules (``rule``).  Each dropped
row is charged to the first cause that applies.

Each public function of ``(spark, folder)`` runs one named job over the
``tx_lines`` table in ``folder``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlab.functions.parsing import finite_double, parse_datetime, whole_number
from txlab.sources.files import read_lines, split_fields, table
from txlab.sources.storage import fresh_dir

# Field names of a transaction line, in file order.
FIELDS = [
    "transaction_id",
    "tx_datetime",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_time_seconds",
    "tx_time_days",
    "tx_fraud",
    "tx_fraud_scenario",
]
INTEGER_TYPES = {
    "transaction_id": "bigint",
    "customer_id": "bigint",
    "terminal_id": "bigint",
    "tx_time_seconds": "bigint",
    "tx_time_days": "int",
    "tx_fraud": "int",
    "tx_fraud_scenario": "int",
}
REQUIRED = ["transaction_id", "tx_datetime", "customer_id", "terminal_id", "tx_amount"]
REASONS = ["structure", "missing", "duplicate", "rule"]
STAGES = ["read", "well_formed", "distinct", "complete", "valid"]


def rules() -> dict[str, Column]:
    """Value rules of a clean transaction; a NULL value fails its rule."""
    return {
        "amount_not_negative": F.col("tx_amount") >= 0,
        "fraud_is_flag": F.col("tx_fraud").isin(0, 1),
        "scenario_not_negative": F.col("tx_fraud_scenario") >= 0,
    }


def passes_rules() -> Column:
    return reduce(lambda a, b: a & b, [F.coalesce(c, F.lit(False)) for c in rules().values()])


def has_required() -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in REQUIRED])


def transaction_rows(lines: DataFrame) -> DataFrame:
    """Data rows of the raw files: every line but each file's first and the empty ones."""
    return lines.where((F.col("line_no") > 1) & (F.col("value") != ""))


def parse_fields(rows: DataFrame) -> DataFrame:
    """Split rows into the nine text fields by position, with ``n_fields`` and ``structure_ok``."""
    parsed = split_fields(rows, FIELDS, ",")
    return parsed.withColumn("structure_ok", F.col("n_fields") == 9)


def type_fields(parsed: DataFrame) -> DataFrame:
    """Typed columns in place of the text fields.

    Rows with the wrong number of fields are typed as far as their fields
    go; every later step treats them by ``structure_ok`` alone.  (Wrapping
    each parser in a test of ``structure_ok`` would triple the generated
    code per row for no change in any result.)
    """
    typed = {}
    for name in FIELDS:
        if name == "tx_datetime":
            typed[name] = parse_datetime(name)
        elif name == "tx_amount":
            typed[name] = finite_double(name)
        else:
            typed[name] = whole_number(name, INTEGER_TYPES[name])
    return parsed.withColumns(typed)


def typed_rows(lines: DataFrame) -> DataFrame:
    """``file``, ``line_no``, ``value``, ``structure_ok`` and the nine typed columns."""
    return type_fields(parse_fields(transaction_rows(lines))).select(
        "file", "line_no", "value", "structure_ok", *FIELDS
    )


def row_cause() -> Column:
    """Causes decided by the row alone: structure, then missing."""
    return F.when(~F.col("structure_ok"), "structure").when(~has_required(), "missing")


def with_checks(lines: DataFrame) -> DataFrame:
    """Typed rows plus the per-row cause so far, the rule verdict and the typed-row key."""
    return typed_rows(lines).withColumns(
        {"__pre": row_cause(), "__valid": passes_rules(), "__key": F.struct(*FIELDS)}
    )


def groups_of(checked: DataFrame) -> DataFrame:
    """Checked rows grouped by typed values, with their count, first cause so far and validity.

    Every stage count and defect count follows from this table.  Grouping
    collapses repeated rows on each task before the shuffle; the cause and
    rule flags are aggregates, so later filters on them stay above the
    aggregate instead of re-evaluating the typing below it.
    """
    return checked.groupBy("structure_ok", *FIELDS).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("__pre").alias("pre"),
        F.max("__valid").alias("valid"),
    )


def row_groups(lines: DataFrame) -> DataFrame:
    """:func:`groups_of` straight from raw lines."""
    return groups_of(with_checks(lines))


def clean_from_groups(g: DataFrame) -> DataFrame:
    return g.where(F.col("pre").isNull() & F.col("valid")).select(*FIELDS)


def clean_transactions(lines: DataFrame) -> DataFrame:
    """One row per distinct typed row that is complete and passes every rule."""
    return clean_from_groups(row_groups(lines))


def defects_from_groups(g: DataFrame) -> DataFrame:
    kept = F.col("pre").isNull()
    counts = g.agg(
        F.sum(F.when(F.col("pre") == "structure", F.col("n"))).alias("structure"),
        F.sum(F.when(F.col("pre") == "missing", F.col("n"))).alias("missing"),
        F.sum(F.when(kept, F.col("n") - 1)).alias("duplicate"),
        F.count_if(kept & ~F.col("valid")).alias("rule"),
    )
    long = counts.unpivot([], REASONS, "reason", "rows")
    return long.where(F.col("rows") > 0).select("reason", F.col("rows").cast("bigint"))


def defect_counts(lines: DataFrame) -> DataFrame:
    """Dropped rows per first cause; causes with no rows are left out."""
    return defects_from_groups(row_groups(lines))


def stages_from_groups(g: DataFrame) -> DataFrame:
    formed = F.col("structure_ok")
    counts = g.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("read"),
        F.coalesce(F.sum(F.when(formed, F.col("n"))), F.lit(0)).alias("well_formed"),
        F.count_if(formed).alias("distinct"),
        F.count_if(F.col("pre").isNull()).alias("complete"),
        F.count_if(F.col("pre").isNull() & F.col("valid")).alias("valid"),
    )
    return counts.unpivot([], STAGES, "stage", "rows").select("stage", F.col("rows").cast("bigint"))


def stage_counts(lines: DataFrame) -> DataFrame:
    """Row counts after each cleaning stage: read, well_formed, distinct, complete, valid."""
    return stages_from_groups(row_groups(lines))


def classify_checked(checked: DataFrame) -> DataFrame:
    """Every checked row with its first cause of rejection, NULL when kept.

    A duplicate is a complete row typed-identical to one with a smaller
    ``(file, line_no)``.  Each group of identical rows is reduced to its
    first position by a partial-then-final aggregate (a group holding a
    third of all rows is one row after it), and those positions are joined
    back on ``(file, line_no)``, which is unique per line, so neither side of
    the join has a hot key.
    """
    formed = checked.where(F.col("structure_ok"))
    firsts = (
        formed.groupBy("__key")
        .agg(F.min(F.struct("file", "line_no")).alias("__first"))
        .select(F.col("__first.file").alias("file"), F.col("__first.line_no").alias("line_no"), F.lit(True).alias("__is_first"))
    )
    reason = F.coalesce(
        F.col("__pre"),
        F.when(F.col("__is_first").isNull(), "duplicate"),
        F.when(~F.col("__valid"), "rule"),
    )
    cols = ["file", "line_no", "value", *FIELDS]
    kept = formed.join(firsts, on=["file", "line_no"], how="left").select(*cols, reason.alias("reason"))
    broken = checked.where(~F.col("structure_ok")).select(*cols, F.lit("structure").alias("reason"))
    return kept.unionByName(broken)


def classify(lines: DataFrame) -> DataFrame:
    """Every data row with its first cause of rejection, NULL when kept."""
    return classify_checked(with_checks(lines))


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected rows: ``file``, ``line_no``, ``value`` and ``reason``."""
    return classify(lines).where(F.col("reason").isNotNull()).select("file", "line_no", "value", "reason")


def clean_transactions_job(lines: DataFrame, output: str, quarantine_path: str | None = None) -> DataFrame:
    """Write clean rows to ``output`` (and rejects to ``quarantine_path``); return stage counts.

    Rows are grouped by their typed values once, and that table, without the raw lines,
    gives both the clean rows and the counts.  Only a quarantine needs every row again,
    so only then are the typed rows written before they are grouped.
    """
    spark = lines.sparkSession
    checked = checked_once(lines) if quarantine_path else with_checks(lines)
    groups = _written(groups_of(checked), "transaction-groups")
    clean_from_groups(groups).write.mode("overwrite").parquet(output)
    if quarantine_path:
        rejected = classify_checked(checked).where(F.col("reason").isNotNull())
        rejected.select("file", "line_no", "value", "reason").write.mode("overwrite").parquet(quarantine_path)
    return spark.createDataFrame(stages_from_groups(groups).collect(), "stage STRING, rows BIGINT")


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the session's shared folder."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_transactions_from_folder(
    spark: SparkSession, raw: str, output: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read the raw files of ``raw`` with line numbers, clean them and write Parquet.

    Returns the stage counts (read, well_formed, distinct, complete, valid).
    """
    return clean_transactions_job(read_lines(spark, raw, line_numbers=True), output, quarantine_path)


# ---------------------------------------------------------------------------
# Named jobs over the tx_lines table


def _lines(spark, folder) -> DataFrame:
    return table(spark, folder, "tx_lines")


def parse_transaction_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows split into the nine text fields, flagging the wrong field count."""
    parsed = parse_fields(transaction_rows(_lines(spark, folder)))
    return parsed.select("file", "line_no", "n_fields", *FIELDS, "structure_ok")


def type_transaction_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Typed columns of the well-formed rows."""
    typed = typed_rows(_lines(spark, folder))
    return typed.where(F.col("structure_ok")).select("file", "line_no", *FIELDS)


def clean_transactions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw transactions into a fresh Parquet table and return it."""
    output = fresh_dir(spark, "clean-transactions")
    clean_transactions_job(_lines(spark, folder), output).collect()
    return spark.read.parquet(output)


def transaction_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped rows per first cause."""
    return defect_counts(_lines(spark, folder))


def checked_once(lines: DataFrame) -> DataFrame:
    """Checked rows, typed once and written, for jobs that read them as groups and as rows."""
    return _written(with_checks(lines).drop("__key"), "typed-rows").withColumn("__key", F.struct(*FIELDS))


def quarantine_bad_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Write every rejected row with its cause to a fresh quarantine table and return it."""
    output = fresh_dir(spark, "quarantine")
    rejected = classify_checked(checked_once(_lines(spark, folder))).where(F.col("reason").isNotNull())
    rejected.select("file", "line_no", "value", "reason").write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def cleaning_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts after each cleaning stage."""
    return stage_counts(_lines(spark, folder))


def defects_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped rows per file and cause."""
    return (
        classify_checked(checked_once(_lines(spark, folder)))
        .where(F.col("reason").isNotNull())
        .groupBy("file", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def terminal_defect_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per terminal of the raw feed: rows, rows kept and rows rejected by first cause.

    Rows with the wrong number of fields have no terminal (NULL).  One
    grouped aggregate over the classified rows; a busy terminal collapses on
    each task before the shuffle.
    """
    classified = classify_checked(checked_once(_lines(spark, folder)))
    terminal = F.when(F.coalesce(F.col("reason"), F.lit("")) != "structure", F.col("terminal_id"))
    return classified.groupBy(terminal.alias("terminal_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reason").isNull()).alias("kept"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
    )


def customer_transaction_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer over clean transactions: count, fraud count, amounts and active span.

    One grouped aggregate; a customer holding a large share of all rows
    collapses to one partial row per task before the shuffle.
    """
    clean = clean_transactions(_lines(spark, folder))
    return clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("tx_fraud") == 1).alias("frauds"),
        F.sum("tx_amount").alias("total_amount"),
        F.avg("tx_amount").alias("mean_amount"),
        F.max("tx_amount").alias("max_amount"),
        F.countDistinct("terminal_id").alias("terminals"),
        F.min("tx_datetime").alias("first_seen"),
        F.max("tx_datetime").alias("last_seen"),
    )


def daily_transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of the transaction time: clean transactions, frauds, fraud rate and amount."""
    clean = clean_transactions(_lines(spark, folder))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("tx_datetime") / 86400).cast("int"))
    return clean.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("tx_fraud") == 1).alias("frauds"),
        (F.count_if(F.col("tx_fraud") == 1) / F.count(F.lit(1))).alias("fraud_rate"),
        F.sum("tx_amount").alias("total_amount"),
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the transaction jobs, used by the tests.

_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DT = r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"


def _sql_int(x: str, dtype: str) -> str:
    d = f"TRY_CAST(trim({x}) AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match(trim({x}), '{_NUM}') AND {d} = floor({d}) "
        f"THEN TRY_CAST({d} AS {dtype}) END"
    )


def _sql_double(x: str) -> str:
    d = f"TRY_CAST(trim({x}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match(trim({x}), '{_NUM}') AND isfinite({d}) THEN {d} END"


def _sql_ts(x: str) -> str:
    parts = [f"CAST(regexp_extract(trim({x}), '^{_DT}$', {i}) AS INTEGER)" for i in range(1, 7)]
    y, mo, d, h, mi, s = parts
    text = (
        f"printf('%04d-%02d-%02d %02d:%02d:%02d+00', {y}, {mo}, {d}, {h}, {mi}, {s})"
    )
    return (
        f"CASE WHEN regexp_full_match(trim({x}), '{_DT}') AND {h} < 24 AND {mi} < 60 AND {s} < 60 "
        f"AND TRY_CAST(printf('%04d-%02d-%02d', {y}, {mo}, {d}) AS DATE) IS NOT NULL "
        f"THEN CAST({text} AS TIMESTAMPTZ) END"
    )


_SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER"}
_TYPED = ",\n  ".join(
    f"CASE WHEN n_fields = 9 THEN "
    + (
        _sql_ts(f"p[{i + 1}]")
        if name == "tx_datetime"
        else _sql_double(f"p[{i + 1}]")
        if name == "tx_amount"
        else _sql_int(f"p[{i + 1}]", _SQL_TYPES[INTEGER_TYPES[name]])
    )
    + f" END AS {name}"
    for i, name in enumerate(FIELDS)
)
_COLS = ", ".join(FIELDS)
_REQ = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED)
_RULES = "coalesce(tx_amount >= 0, false) AND coalesce(tx_fraud IN (0, 1), false) AND coalesce(tx_fraud_scenario >= 0, false)"

PARSED_ROWS_SQL = """
WITH r AS (SELECT file, line_no, value, string_split(value, ',') AS p FROM tx_lines
           WHERE line_no > 1 AND value <> '')
SELECT file, line_no, value, p, CAST(len(p) AS INTEGER) AS n_fields FROM r"""
TYPED_ROWS_SQL = f"""
WITH parsed AS ({PARSED_ROWS_SQL})
SELECT file, line_no, value, n_fields = 9 AS structure_ok,
  {_TYPED}
FROM parsed"""
PARSE_TRANSACTION_FIELDS_SQL = f"""
WITH parsed AS ({PARSED_ROWS_SQL})
SELECT file, line_no, n_fields, {", ".join(f"p[{i + 1}] AS {n}" for i, n in enumerate(FIELDS))},
       n_fields = 9 AS structure_ok
FROM parsed"""
TYPE_TRANSACTION_FIELDS_SQL = f"""
WITH t AS ({TYPED_ROWS_SQL})
SELECT file, line_no, {_COLS} FROM t WHERE structure_ok"""
CLEAN_TRANSACTIONS_SQL = f"""
WITH t AS ({TYPED_ROWS_SQL})
SELECT DISTINCT {_COLS} FROM t WHERE structure_ok AND {_REQ} AND {_RULES}"""
CLASSIFIED_ROWS_SQL = f"""
WITH t AS ({TYPED_ROWS_SQL}),
k AS (SELECT *, row_number() OVER (PARTITION BY {_COLS} ORDER BY file, line_no) AS copy FROM t
      WHERE structure_ok AND {_REQ})
SELECT file, line_no, value, 'structure' AS reason, NULL AS terminal_id FROM t WHERE NOT structure_ok
UNION ALL SELECT file, line_no, value, 'missing', terminal_id FROM t WHERE structure_ok AND NOT ({_REQ})
UNION ALL SELECT file, line_no, value, CASE WHEN copy > 1 THEN 'duplicate' WHEN NOT ({_RULES}) THEN 'rule' END,
       terminal_id
FROM k"""
TRANSACTION_DEFECTS_SQL = f"""
WITH c AS ({CLASSIFIED_ROWS_SQL})
SELECT reason, count(*) AS rows FROM c WHERE reason IS NOT NULL GROUP BY reason"""
QUARANTINE_SQL = f"""
WITH c AS ({CLASSIFIED_ROWS_SQL})
SELECT file, line_no, value, reason FROM c WHERE reason IS NOT NULL"""
DEFECTS_BY_FILE_SQL = f"""
WITH c AS ({CLASSIFIED_ROWS_SQL})
SELECT file, reason, count(*) AS rows FROM c WHERE reason IS NOT NULL GROUP BY file, reason"""
CLEANING_STAGE_COUNTS_SQL = f"""
WITH t AS ({TYPED_ROWS_SQL}),
d AS (SELECT DISTINCT {_COLS} FROM t WHERE structure_ok)
SELECT 'read' AS stage, (SELECT count(*) FROM t) AS rows
UNION ALL SELECT 'well_formed', (SELECT count(*) FROM t WHERE structure_ok)
UNION ALL SELECT 'distinct', (SELECT count(*) FROM d)
UNION ALL SELECT 'complete', (SELECT count(*) FROM d WHERE {_REQ})
UNION ALL SELECT 'valid', (SELECT count(*) FROM d WHERE {_REQ} AND {_RULES})"""
CUSTOMER_TRANSACTION_PROFILE_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL})
SELECT customer_id, count(*) AS transactions, count(*) FILTER (WHERE tx_fraud = 1) AS frauds,
       sum(tx_amount) AS total_amount, avg(tx_amount) AS mean_amount, max(tx_amount) AS max_amount,
       count(DISTINCT terminal_id) AS terminals, min(tx_datetime) AS first_seen, max(tx_datetime) AS last_seen
FROM c GROUP BY customer_id"""
DAILY_TRANSACTION_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL})
SELECT CAST(tx_datetime AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS transactions,
       count(*) FILTER (WHERE tx_fraud = 1) AS frauds,
       count(*) FILTER (WHERE tx_fraud = 1) / count(*) AS fraud_rate, sum(tx_amount) AS total_amount
FROM c GROUP BY 1"""
TERMINAL_DEFECT_RATE_SQL = f"""
WITH c AS ({CLASSIFIED_ROWS_SQL})
SELECT CAST(terminal_id AS BIGINT) AS terminal_id, count(*) AS rows, count(*) FILTER (WHERE reason IS NULL) AS kept,
       count(*) FILTER (WHERE reason = 'structure') AS structure, count(*) FILTER (WHERE reason = 'missing') AS missing,
       count(*) FILTER (WHERE reason = 'duplicate') AS duplicate, count(*) FILTER (WHERE reason = 'rule') AS rule
FROM c GROUP BY 1"""
