"""Data-quality profiles: counts, missing values, duplicates, lengths.

Profiles are single aggregates wherever possible, so one scan feeds every
metric and Spark combines partial results on each task before shuffling.
Whole-table figures that depend on another figure (outliers against the
mean) are built from the length histogram, whose size is bounded by the
longest line, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHORT_BELOW, LONG_ABOVE = 20, 5000  # valid lines have 20..5000 characters
OUTLIER_LOW, OUTLIER_HIGH = 0.3, 3.0  # outliers lie outside 0.3x..3x the mean length


def with_length(df: DataFrame, col: str = "value", name: str = "len") -> DataFrame:
    """Add the length of ``col`` in characters (NULL for NULL)."""
    return df.withColumn(name, F.length(F.col(col)).cast("int"))


def length_between(col: Column | str, lo: int = SHORT_BELOW, hi: int = LONG_ABOVE) -> Column:
    """Non-NULL values whose length lies in ``[lo, hi]``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & F.length(c).between(lo, hi)


def filter_length(df: DataFrame, col: str = "value", lo: int = SHORT_BELOW, hi: int = LONG_ABOVE) -> DataFrame:
    """Keep rows whose ``col`` is non-NULL with ``lo <= length <= hi``."""
    return df.where(length_between(col, lo, hi))


def missing_ratio(nulls: Column, total: Column) -> Column:
    """NULLs over rows; 0 for an empty table."""
    return F.coalesce(F.try_divide(nulls.cast("double"), total.cast("double")), F.lit(0.0))


def duplicate_count(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows minus distinct value combinations (NULL counts as one value)."""
    return df.agg((F.count(F.lit(1)) - F.count_distinct(F.struct(*cols))).alias("duplicates"))


def length_histogram(df: DataFrame, col: str = "value") -> DataFrame:
    """Rows per length; NULL values form one row with ``len`` NULL."""
    return df.groupBy(F.length(F.col(col)).cast("int").alias("len")).agg(F.count(F.lit(1)).alias("count"))


def mean_outliers(df: DataFrame, col: str = "len", lo: float = OUTLIER_LOW, hi: float = OUTLIER_HIGH) -> DataFrame:
    """Rows strictly above ``hi`` x mean or strictly below ``lo`` x mean of ``col``.

    The mean is a scalar subquery, computed once by its own job.
    """
    mean = df.agg(F.avg(F.col(col))).scalar()
    c = F.col(col)
    return df.where((c > F.lit(hi) * mean) | (c < F.lit(lo) * mean))


def validity_counts(df: DataFrame, col: str = "value", lo: int = SHORT_BELOW, hi: int = LONG_ABOVE) -> DataFrame:
    """NULL, short (length < ``lo``) and long (length > ``hi``) values, in one pass."""
    n = F.length(F.col(col))
    return df.agg(
        F.count_if(F.col(col).isNull()).alias("nulls"),
        F.count_if(n < lo).alias("short"),
        F.count_if(n > hi).alias("long"),
    )


def mean_length(df: DataFrame, col: str = "value") -> DataFrame:
    """Mean length over all non-NULL values, repeats included."""
    return df.agg(F.avg(F.length(F.col(col))).alias("mean_length"))


def mean_length_by_file(df: DataFrame, col: str = "value", by: str = "file") -> DataFrame:
    """Mean length per source file."""
    return df.groupBy(by).agg(F.avg(F.length(F.col(col))).alias("avg_len"))


def time_range(df: DataFrame, col: str = "event_timestamp") -> DataFrame:
    """Earliest and latest value of a time column."""
    return df.agg(F.min(col).alias("earliest"), F.max(col).alias("latest"))


def stage_counts(**frames: DataFrame) -> DataFrame:
    """Row count of each named frame, one ``(stage, rows)`` row per frame, in order."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows") for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(df: DataFrame) -> DataFrame:
    """NULLs (and floating NaNs) per column, as ``(column_name, nulls)`` rows."""
    types = dict(df.dtypes)

    def missing(c: str) -> Column:
        cond = F.col(c).isNull()
        if types[c] in ("float", "double"):
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond).alias(c)

    wide = df.agg(*[missing(c) for c in df.columns])
    return wide.unpivot([], df.columns, "column_name", "nulls")


def class_balance(df: DataFrame, label: str = "fraud") -> DataFrame:
    """Rows, positive rows and percent positive among labelled rows."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 1).alias("positives"),
        (F.try_divide(F.count_if(F.col(label) == 1).cast("double"), F.count(F.col(label)).cast("double")) * 100.0).alias(
            "percent_positive"
        ),
    )


def _report_from_histogram(hist: DataFrame, by: Sequence[str], lo: int, hi: int, out_lo: float, out_hi: float) -> DataFrame:
    """Finish a line profile from ``(by..., len, count, distinct)`` rows.

    The mean comes from the histogram itself, which holds one row per
    distinct length only, through a window per group (or over the whole
    histogram).
    """
    n = F.col("count")
    weighted = F.when(F.col("len").isNotNull(), F.col("len") * n)
    counted = F.when(F.col("len").isNotNull(), n)
    # One histogram row per distinct length: even without groups this window
    # holds a bounded number of rows, and it avoids a separate job for the mean.
    whole = Window.partitionBy(*by)
    mean = F.try_divide(F.sum(weighted).over(whole).cast("double"), F.sum(counted).over(whole).cast("double"))
    h = hist.withColumn("mean_length", mean)
    out = (F.col("len") > F.lit(out_hi) * F.col("mean_length")) | (F.col("len") < F.lit(out_lo) * F.col("mean_length"))
    aggs = [
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(F.col("len").isNull(), n)), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("len") < lo, n)), F.lit(0)).cast("bigint").alias("short"),
        F.coalesce(F.sum(F.when(F.col("len") > hi, n)), F.lit(0)).cast("bigint").alias("long"),
        F.coalesce(F.sum("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
        F.max("mean_length").alias("mean_length"),
        F.coalesce(F.sum(F.when(out, n)), F.lit(0)).cast("bigint").alias("outliers"),
    ]
    return h.groupBy(*by).agg(*aggs)


def line_profile(
    lines: DataFrame,
    by: Sequence[str] = (),
    col: str = "value",
    lo: int = SHORT_BELOW,
    hi: int = LONG_ABOVE,
    out_lo: float = OUTLIER_LOW,
    out_hi: float = OUTLIER_HIGH,
    approximate: bool = False,
    rsd: float = 0.01,
    sketches: int = 64,
) -> DataFrame:
    """Quality profile of text lines, overall or per ``by`` group.

    Columns: ``by``..., total, nulls, short, long, distinct, mean_length,
    outliers.  Exact distinct counts group by the line itself (repeated
    lines collapse on each task before the shuffle).  With ``approximate``
    the distinct count comes from HyperLogLog sketches instead, so there is
    no shuffle by line: values are split into ``sketches`` hash groups that
    share no value, each is sketched, and the estimates add up.  Their
    independent errors average out (about ``rsd / sqrt(sketches)`` overall)
    while memory stays at ``sketches`` small sketches per group and task.
    """
    by = list(by)
    length = F.length(F.col(col)).cast("int").alias("len")
    null_as_value = F.max(F.col(col).isNull().cast("int"))
    if approximate:
        hist = lines.groupBy(*by, length).agg(F.count(F.lit(1)).alias("count"), F.lit(0).alias("distinct"))
        report = _report_from_histogram(hist, by, lo, hi, out_lo, out_hi).drop("distinct")
        part = F.pmod(F.xxhash64(F.col(col)), F.lit(sketches)).alias("__sketch")
        parts = lines.groupBy(*by, part).agg(
            F.approx_count_distinct(F.col(col), rsd).alias("__d"), null_as_value.alias("__null")
        )
        estimate = F.coalesce(F.sum("__d"), F.lit(0)) + F.coalesce(F.max("__null"), F.lit(0))
        if not by:
            return report.withColumn("distinct", parts.agg(estimate).scalar())
        per_group = parts.groupBy(*by).agg(estimate.alias("distinct"))
        return report.join(per_group, on=by, how="left")
    per_value = lines.groupBy(*by, F.col(col)).agg(F.count(F.lit(1)).alias("count"))
    hist = per_value.groupBy(*by, F.length(F.col(col)).cast("int").alias("len")).agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).alias("distinct")
    )
    return _report_from_histogram(hist, by, lo, hi, out_lo, out_hi)


def quality_report(lines: DataFrame, by: Sequence[str] = (), approximate: bool = False, col: str = "value") -> DataFrame:
    """One profile row (per group): counts, missing ratio, duplicates, mean length, outliers."""
    p = line_profile(lines, by=by, col=col, approximate=approximate)
    return p.select(
        *by,
        "total",
        "nulls",
        "short",
        "long",
        missing_ratio(F.col("nulls"), F.col("total")).alias("missing_ratio"),
        (F.col("total") - F.col("distinct")).alias("duplicates"),
        "mean_length",
        "outliers",
    )
