"""What was known of a transaction's customer and terminal just before it happened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlab.plans.transactions import clean_transactions
from txlab.sources.files import table
from txlab.sources.storage import fresh_dir

DAY = 86_400_000_000  # microseconds
#: What tells clean rows apart: rows that share an id are few, so a 64-bit hash of all columns tells those apart.
ROW = ["transaction_id", "row_hash"]


def history_totals(rows: DataFrame, key: str, days: list[int], values: dict[str, str]) -> DataFrame:
    """Totals over the earlier rows with the same key, for windows of some days before each row.

    ``rows`` has the columns ``ROW`` and a time ``at`` in microseconds; ``values`` maps output
    names to expressions to add up.  Returns ``ROW`` and, per value and window, ``<name>_<days>d``: the
    total over rows from ``at`` less the window, inclusive, to ``at``, exclusive.

    A window is the end of the day in which it starts, the whole days between and the
    beginning of the row's own day.  The three are added and nothing is ever taken away, so
    a total keeps its precision beside much greater amounts outside its window.  Running
    totals are taken within each key and day, so a key with very many rows is spread over
    as many tasks as it has days.
    """
    names, day = list(values), F.floor(F.col("at") / DAY).alias("day")
    present = rows.where(F.col(key).isNotNull()).select(*ROW, key, "at", *[F.expr(e).alias(n) for n, e in values.items()])
    earlier = Window.partitionBy(key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    own_day = present.select("*", day).select(*ROW, key, "day", *[F.sum(n).over(earlier).alias(n) for n in names])

    per_day = present.groupBy(key, day).agg(*[F.sum(n).alias(n) for n in names])
    between = {d: Window.partitionBy(key).orderBy("day").rangeBetween(1 - d, -1) for d in days if d > 1}
    whole = per_day.select(key, "day", *[F.sum(n).over(w).alias(f"{n}_{d}d_whole") for n in names for d, w in between.items()])
    own_day = own_day.join(whole, [key, "day"]).drop(key, "day")

    types = dict(present.dtypes)
    back = F.explode(F.array(*[F.lit(d) for d in days])).alias("back")
    starts = present.select(*ROW, key, "at", back).withColumn("at", F.col("at") - F.col("back") * DAY)
    starts = starts.withColumns({n: F.lit(None).cast(types[n]) for n in names})
    both = starts.unionByName(present.drop(*ROW), allowMissingColumns=True).select("*", day)
    # At equal times an event counts for the windows that start there.
    is_event = F.col("back").isNull()
    since = Window.partitionBy(key, "day").orderBy(F.desc("at"), F.desc(is_event)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_day = both.select(*ROW, "back", *[F.sum(n).over(since).alias(n) for n in names]).where(~is_event)

    def total(n: str, d: int) -> Column:
        mine = F.when(F.coalesce("back", F.lit(d)) == d, F.col(n))
        days_between = F.sum(f"{n}_{d}d_whole") if d > 1 else F.lit(None)
        return (F.coalesce(F.sum(mine), F.lit(0)) + F.coalesce(days_between, F.lit(0))).alias(f"{n}_{d}d")

    parts = own_day.unionByName(first_day, allowMissingColumns=True)
    return parts.groupBy(*ROW).agg(*[total(n, d) for n in names for d in days])


def with_history(clean: DataFrame) -> DataFrame:
    """Distinct clean transactions with their customer's and terminal's history over the days before."""
    values = [part for c in clean.columns for part in (F.col(c), F.col(c).isNull())]  # a hash alone passes over NULLs
    rows = clean.withColumns({"row_hash": F.xxhash64(*values), "at": F.unix_micros("tx_datetime")})
    customer = history_totals(rows, "customer_id", [1, 7], {"customer_tx": "1L", "customer_amount": "tx_amount"})
    terminal = history_totals(rows, "terminal_id", [7], {"terminal_tx": "1L", "terminal_fraud": "cast(tx_fraud as long)"})
    share = lambda total, n: F.try_divide(F.col(total).cast("double"), F.col(n).cast("double"))
    return rows.join(customer, ROW, "left").join(terminal, ROW, "left").select(
        *clean.columns,
        "customer_tx_1d",
        "customer_tx_7d",
        share("customer_amount_7d", "customer_tx_7d").alias("customer_mean_amount_7d"),
        "terminal_tx_7d",
        share("terminal_fraud_7d", "terminal_tx_7d").alias("terminal_fraud_rate_7d"),
    )


def transaction_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw transactions and add what was known just before each.

    The clean rows are written first: each history reads them several times, and parsing
    the lines costs more than all else.
    """
    clean, path = clean_transactions(table(spark, folder, "tx_lines")), fresh_dir(spark, "clean-transactions")
    clean.write.parquet(path)
    return with_history(spark.read.schema(clean.schema).parquet(path))


# Expected result (DuckDB) over the clean transactions as a table ``clean``.
HISTORY_FEATURES_SQL = """
SELECT *, count(*) OVER c1 AS customer_tx_1d, count(*) OVER c7 AS customer_tx_7d, avg(tx_amount) OVER c7 AS customer_mean_amount_7d,
       count(*) OVER t7 AS terminal_tx_7d, avg(CAST(tx_fraud AS DOUBLE)) OVER t7 AS terminal_fraud_rate_7d
FROM clean WINDOW
  c1 AS (PARTITION BY customer_id ORDER BY tx_datetime RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
  c7 AS (PARTITION BY customer_id ORDER BY tx_datetime RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
  t7 AS (PARTITION BY terminal_id ORDER BY tx_datetime RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""
